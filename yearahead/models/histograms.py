"""Task-level kernels for large tree fits: bin the rows and aggregate their residuals per bin.

A node is identified by its path from the root, as ``(feature, bin, goes_right)`` steps. A tree is
either a leaf value or ``(feature, bin, left, right)``; rows at or below the split bin go left.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from yearahead.session import register_pickle_by_value

register_pickle_by_value(__name__)

PACKED_SCHEMA = "stock string, bins binary, labels binary"
BLOCK_SCHEMA = "bins binary, labels binary"

# Target rows per block: enough to amortise the per-call overhead even for deep nodes.
_BLOCK_ROWS = 200_000

# Number of records appended to a block at a time.
_RECORDS_PER_STEP = 500

# The bin matrix, of shape (n_features, n_rows), and the residual of each row.
Block = tuple[np.ndarray, np.ndarray]


def _bin_type(edges: Sequence[np.ndarray]) -> np.dtype:
    return np.min_scalar_type(max(map(len, edges)))


def _split_to_binary_array(values: np.ndarray, sizes: Sequence[int]) -> pa.BinaryArray:
    """Split ``values`` into consecutive binary chunks with the row counts given in ``sizes``."""
    offsets = (np.append(0, np.cumsum(sizes)) * values[:1].nbytes).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def _concat_bytes(chunks: pa.ChunkedArray) -> bytes:
    return b"".join(chunks.to_numpy())


def pack_by_stock(batch: pa.RecordBatch, edges: Sequence[np.ndarray]) -> pa.RecordBatch:
    """Bin rows of ``(stock, [label, <features>])`` and pack them into one record per stock."""
    stocks, vectors = batch.columns
    labels, *features = vectors.flatten().to_numpy().reshape(len(batch), -1).T.copy()
    stocks = stocks.dictionary_encode(null_encoding="encode")
    stock_ids = stocks.indices.to_numpy()
    order = np.argsort(stock_ids, kind="stable")
    sizes = np.bincount(stock_ids)
    bins = np.empty((len(features), len(stock_ids)), _bin_type(edges))
    for bin_ids, values, thresholds in zip(bins, features, edges):
        # With so few edges, counting those below a value is several times faster than searching.
        (values > thresholds[:, None]).view(np.uint8).sum(
            axis=0, dtype=bin_ids.dtype, out=bin_ids
        )
    packed = [
        _split_to_binary_array(values[order], sizes) for values in (bins.T, labels)
    ]
    return pa.record_batch([stocks.dictionary, *packed], ["stock", "bins", "labels"])


def merge_into_blocks(
    batches: Iterable[pa.RecordBatch], edges: Sequence[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Merge ``(bins, labels, ticker_effect)`` records into one record per block.

    The ticker effect is binned and appended as the last feature.
    """

    def build_block(buffered: list[pa.RecordBatch]) -> pa.RecordBatch:
        bins, labels, effects = pa.Table.from_batches(buffered).columns
        sizes = pc.binary_length(labels).to_numpy() // 8
        dtype = _bin_type(edges)
        out = np.empty((len(edges), sizes.sum()), dtype)
        out[:-1] = (
            np.frombuffer(_concat_bytes(bins), dtype)
            .reshape(sizes.sum(), len(edges) - 1)
            .T
        )
        out[-1] = np.repeat(np.searchsorted(edges[-1], effects.to_numpy()), sizes)
        return pa.record_batch(
            [[out.tobytes()], [_concat_bytes(labels)]], ["bins", "labels"]
        )

    buffered, n_rows = [], 0
    for batch in batches:
        for start in range(0, len(batch), _RECORDS_PER_STEP):
            buffered.append(batch.slice(start, _RECORDS_PER_STEP))
            n_rows += pc.binary_length(buffered[-1]["labels"]).to_numpy().sum() // 8
            if n_rows >= _BLOCK_ROWS:
                yield build_block(buffered)
                buffered, n_rows = [], 0
    if buffered:
        yield build_block(buffered)


def decode_block(record: tuple[bytes, bytes], edges: Sequence[np.ndarray]) -> Block:
    """Decode a record from :func:`merge_into_blocks` into its bin and label arrays."""
    bins, labels = record
    return np.frombuffer(bins, _bin_type(edges)).reshape(len(edges), -1), np.frombuffer(
        labels
    )


def _assign_leaf_indices(
    tree: tuple | float, bins: np.ndarray, values: list[float]
) -> np.ndarray:
    """Append the tree's leaf values to ``values`` and return each row's index into that list."""
    if not isinstance(tree, tuple):
        values.append(tree)
        return np.min_scalar_type(len(values)).type(len(values) - 1)
    feature, split_bin, *children = tree
    left, right = (_assign_leaf_indices(child, bins, values) for child in children)
    return left + (bins[feature] > split_bin).view(np.uint8) * (right - left)


def subtract(block: Block, trees: Sequence[tuple | float]) -> Block:
    """Return the block with the predictions of ``trees`` subtracted from its residuals."""
    bins, residuals = block
    for tree in trees:
        leaf_values: list[float] = []
        leaf_indices = _assign_leaf_indices(tree, bins, leaf_values)
        residuals = residuals - np.take(leaf_values, leaf_indices)
    return bins, residuals


def summarise(block: Block, paths: Sequence[tuple], n_bins: int) -> np.ndarray:
    """Return a row per node: residual counts and sums by feature and bin, then sum of squares."""
    bins, residuals = block
    summary = np.empty((len(paths), 2 * len(bins) * n_bins + 1))
    for node_stats, path in zip(summary, paths):
        node_bins, node_residuals = bins, residuals
        if path:
            mask = np.ones(len(residuals), bool)
            for feature, split_bin, goes_right in path:
                mask &= (
                    bins[feature] > split_bin
                    if goes_right
                    else bins[feature] <= split_bin
                )
            row_indices = np.flatnonzero(mask)
            node_bins = bins.take(row_indices, axis=1)
            node_residuals = residuals.take(row_indices)
        counts, sums = node_stats[:-1].reshape(2, len(bins), n_bins)
        # Aggregate two features in one joint histogram when it is small, which halves the work.
        step = 2 if n_bins**2 < len(node_residuals) else 1
        for first in range(0, len(bins), step):
            last = min(first + step, len(bins)) - 1
            width = n_bins if last > first else 1
            cells = node_bins[first].astype(np.min_scalar_type(n_bins**2))
            cells = (cells * width + node_bins[last] if last > first else cells).astype(
                np.intp
            )
            for histogram, weights in ((counts, None), (sums, node_residuals)):
                joint = np.bincount(cells, weights, n_bins * width).reshape(
                    n_bins, width
                )
                histogram[last], histogram[first] = joint.sum(axis=0), joint.sum(axis=1)
        node_stats[-1] = np.square(node_residuals).sum()
    return summary
