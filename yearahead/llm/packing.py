"""Pack documents into training sequences with minimal padding and no unnecessary splits."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    expr,
    from_json,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from yearahead.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    parent_indices,
    iter_chunks,
)
from yearahead.llm.frames import (
    cache_per_worker,
    unwrap_row,
    limit_arrow_batch_size,
    wrap_row,
)
from yearahead.llm.packing_plan import Layout, plan_layouts
from yearahead.llm.tokenizer import CHUNK_BYTES, BatchEncoder, read_tokenizer
from yearahead.operators.ranking import with_running_total
from yearahead.session import broadcast_if_small, materialize, small_table

# Target window partition size when numbering pieces, so that common lengths do not cause skew.
_PIECES_PER_PART = 256


def tokenize_and_split(
    docs: DataFrame, capacity: int, eos_id: int, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenize ``(doc_id, text)`` rows, append ``eos_id`` and split those that exceed ``capacity``.

    Returns ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and ``ids`` (token ids encoded as
    little-endian uint32). Only a document's first piece can be shorter than ``capacity``.
    A null or empty text yields one piece containing only the EOS token. Every row is treated as a
    separate document, even if it is a duplicate or has a null id. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    limit_arrow_batch_size(docs.sparkSession)
    get_encoder = cache_per_worker(
        docs.sparkSession, BatchEncoder, read_tokenizer(tokenizer_path), eos_id
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches, CHUNK_BYTES, "text"):
            token_ids, offsets = get_encoder().encode(batch["text"])
            n_tokens = np.diff(offsets)
            piece_offsets = lengths_to_offsets(-(-n_tokens // capacity))
            doc_idx = parent_indices(piece_offsets)
            piece_idx = np.arange(len(doc_idx)) - piece_offsets[doc_idx]
            start = np.maximum(
                piece_idx * capacity - (-n_tokens % capacity)[doc_idx], 0
            )
            bounds = np.append(offsets[doc_idx] + start, len(token_ids))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": start,
                    "length": np.diff(bounds),
                    "ids": to_binary_array(token_ids.astype("<u4", copy=False), bounds),
                }
            )

    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def _iter_slots(layouts: Sequence[Layout]) -> Iterator[tuple[int, ...]]:
    """Yield the piece index range, target sequences and offset for each layout and length."""
    n_assigned: dict[int, int] = {}
    first_sequence = 0
    for pieces, n_sequences in layouts:
        offset = 0
        for length, count in pieces.items():
            start = n_assigned.get(length, 0)
            n_assigned[length] = start + count * n_sequences
            yield length, start, n_assigned[length], first_sequence, n_sequences, offset
            offset += count * length
        first_sequence += n_sequences


def pack_pieces(
    pieces: DataFrame, capacity: int, keys: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    Only the length histogram is collected to the driver, where exact-fit and best-fit packing
    produce a small slot table. Pieces of each length are assigned to slots by the hash of their
    ``keys``, so results are deterministic. Duplicate rows each get a slot. Empty input returns an
    empty DataFrame. Other columns pass through; existing ``sequence_id`` and ``offset`` columns are
    overwritten. Raises ``ValueError`` for null or out-of-range lengths.
    """
    pieces = materialize(
        wrap_row(pieces, length=col("length").cast("long"), draw=xxhash64(*keys))
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    slots = list(_iter_slots(plan_layouts(counts, capacity)))
    schema = "length long, first long, end long, sequence long, n_sequences long, offset long"
    slots = broadcast_if_small(
        small_table(pieces.sparkSession, slots, schema), len(slots)
    )

    salts_per_length = [
        1 + counts.get(length, 0) // _PIECES_PER_PART for length in range(capacity + 1)
    ]
    n_salts = from_json(lit(str(salts_per_length)), "array<long>")[
        col("length").cast("int")
    ]
    pieces = pieces.withColumn("part", pmod("draw", n_salts))
    part_counts = pieces.groupBy("length", "part").count()
    part_counts = with_running_total(part_counts, ["length"], ["part"], col("count"))
    index_in_part = (
        row_number().over(Window.partitionBy("length", "part").orderBy("draw")) - 1
    )
    packed = (
        pieces.withColumn("within_part", index_in_part)
        .join(part_counts, ["length", "part"])
        .withColumn("number", expr("before + within_part"))
        .join(slots, "length")
        .filter("number >= first AND number < end")
        .selectExpr(
            "row",
            "sequence + (number - first) % n_sequences AS sequence_id",
            "offset + (number - first) div n_sequences * length AS offset",
        )
    )
    return unwrap_row(packed, "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces to one row per sequence with ``ids``, ``doc_ids`` and ``offsets``."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
