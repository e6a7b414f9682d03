"""Sets of word shingles as 64-bit hashes, and their SuperMinHash signatures."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from yearahead.llm.arrays import (
    flatten,
    lengths_to_offsets,
    parent_indices,
    iter_chunks,
    concat_ranges,
    extract_runs,
    splitmix64,
)

CHUNK_BYTES = 1 << 20
SIGNATURE_SIZE = 256

_GOLDEN_RATIO = 0x9E3779B97F4A7C15
_EMPTY = np.uint64(2**64 - 1)


def compute_shingle_sets(
    texts: pa.Array, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with offsets.

    Texts are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
    ``n_words`` words yields one shingle, and a text with no words yields none.
    """
    data, offsets = flatten(pc.ascii_lower(texts))
    words, offsets = extract_runs(
        data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    )
    words = words.dictionary_encode()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad each text so that short texts still form a complete shingle.
    lengths = np.diff(offsets)
    n_texts = len(offsets) - 1
    padded = np.insert(
        hashes[words.indices.to_numpy()], np.repeat(offsets[1:], n_words - 1), 0
    )
    counts = np.maximum(lengths - n_words + 1, lengths > 0)
    starts = concat_ranges(offsets[:-1] + (n_words - 1) * np.arange(n_texts), counts)
    shingles = np.zeros(len(starts), np.uint64)
    offsets = lengths_to_offsets(counts)
    for step in range(n_words):
        shingles = splitmix64(shingles + padded[starts + step])

    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets]


def _draw_slot_for_rank(
    shingles: np.ndarray, rank: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's Fisher-Yates swap index and value (``rank`` plus a random fraction)."""
    random_bits = splitmix64(shingles + np.uint64((rank + 1) * _GOLDEN_RATIO % 2**64))
    offset = (random_bits & np.uint64(2**32 - 1)) * np.uint64(
        SIGNATURE_SIZE - rank
    ) >> np.uint64(32)
    return rank + offset.view(np.int64), np.uint64(
        rank << 55
    ) | random_bits >> np.uint64(9)


def super_minhash(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute a SuperMinHash signature of ``SIGNATURE_SIZE`` values for each set.

    The fraction of equal slots in two signatures estimates the Jaccard similarity of their sets.
    Following Ertl (2017), each shingle assigns the ranks 0, 1, ..., each plus a random fraction, to
    slots using its own Fisher-Yates permutation, and each slot keeps the minimum. All shingles are
    processed one rank at a time. A set stops early once its slots are full, because later ranks
    cannot lower any value.
    """
    size, counts = SIGNATURE_SIZE, np.diff(offsets)
    signatures = np.full((len(counts), size), _EMPTY)
    first_slot = parent_indices(offsets) * size
    # Rank 0 needs no permutation arrays, and completes the large sets that would need the most.
    swap, value = _draw_slot_for_rank(shingles, 0)
    np.minimum.at(signatures.ravel(), first_slot + swap, value)
    unfinished = (signatures.max(axis=1) == _EMPTY) & (counts > 0)
    mask = np.repeat(unfinished, counts)
    active_sets = np.flatnonzero(unfinished)
    shingles = shingles[mask]
    first_slot = first_slot[mask]
    perm_start = np.arange(mask.sum()) * size
    permutations = np.tile(np.arange(size, dtype=np.uint8), len(shingles))
    permutations[perm_start + swap[mask]] = 0

    for rank in range(1, size):
        if not len(active_sets):
            break
        swap, value = _draw_slot_for_rank(shingles, rank)
        swap_pos = perm_start + swap
        np.minimum.at(signatures.ravel(), first_slot + permutations[swap_pos], value)
        permutations[swap_pos] = permutations[perm_start + rank]
        unfinished = signatures[active_sets].max(axis=1) == _EMPTY
        if not unfinished.all():
            mask = np.repeat(unfinished, counts[active_sets])
            active_sets = active_sets[unfinished]
            shingles = shingles[mask]
            first_slot = first_slot[mask]
            perm_start = perm_start[mask]
    return signatures


def rows_per_band(threshold: float, miss_rate: float) -> int:
    """Return the largest band size with a false-negative rate <= ``miss_rate`` at ``threshold``."""
    for band_size in range(SIGNATURE_SIZE, 0, -1):
        if (1 - threshold**band_size) ** (SIGNATURE_SIZE // band_size) <= miss_rate:
            return band_size
    raise ValueError(f"the signature is too short for a threshold of {threshold}")


def compute_band_keys(signatures: np.ndarray, band_size: int) -> np.ndarray:
    """Hash each band of ``band_size`` slots to an LSH bucket key, seeded with the band index."""
    n_bands = SIGNATURE_SIZE // band_size
    keys = np.arange(n_bands, dtype=np.uint64)
    for row in range(band_size):
        keys = splitmix64(keys + signatures[:, row : n_bands * band_size : band_size])
    return keys.view(np.int64)


def min_shingle_hash(text: str | Column, n_words: int = 5) -> Column:
    """Return a text's minimum shingle hash (0 if no words), usually shared by near-duplicates."""

    @arrow_udf("long")
    def compute_min_hash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_chunks(batches, CHUNK_BYTES):
            shingles, offsets = compute_shingle_sets(texts, n_words)
            min_hashes = np.append(shingles.view(np.int64), 0)[offsets[:-1]]
            yield pa.array(min_hashes * (np.diff(offsets) > 0))

    return compute_min_hash(text)
