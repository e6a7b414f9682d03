"""Near-duplicate detection using SuperMinHash LSH banding and exact Jaccard verification.

Documents that share an LSH bucket are candidates. A single bucket may hold a third of the corpus,
so candidate pairs are never materialized. Instead, each stage narrows the input to the next:

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Compare each document with one pivot, the most central member of its buckets. This connects most
   of each duplicate cluster with one comparison per member.
3. In buckets that still span multiple components, prune members with too many unique shingles to
   reach the threshold. This removes documents that only share boilerplate.
4. Compare all remaining cross-component pairs, in groups of bounded size (cells).

No stage loses connectivity between matching candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from yearahead.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten,
    lengths_to_offsets,
    iter_chunks,
    concat_ranges,
)
from yearahead.llm.components import connected_components
from yearahead.llm.frames import unwrap_row, limit_arrow_batch_size, wrap_row
from yearahead.llm.shingles import (
    CHUNK_BYTES,
    compute_band_keys,
    rows_per_band,
    compute_shingle_sets,
    super_minhash,
)
from yearahead.operators.joins import skew_aware_left_join, salted_join
from yearahead.session import broadcast_if_small, materialize

# Per-document overhead, in shingles, so that cells of short documents stay small.
_DOCUMENT_WEIGHT = 64


@dataclass(frozen=True)
class SimilaritySpec:
    """Documents match if the Jaccard similarity of their shingle sets is at least ``threshold``.

    ``miss_rate`` bounds the probability that a pair exactly at the threshold shares no bucket; more
    similar pairs are missed far less often. ``block_shingles`` is the approximate number of
    shingles on each side of a cell and does not affect results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-5
    block_shingles: int = 1 << 18

    def reached(self, overlap: Column | np.ndarray, size_sum: Column | np.ndarray):
        """Check the threshold exactly, given two sets' intersection size and summed sizes."""
        ratio = Fraction(self.threshold).limit_denominator(10_000)
        return overlap * ratio.denominator >= (size_sum - overlap) * ratio.numerator


def _iter_shingle_sets(
    batches: Iterator[pa.RecordBatch], n_words: int
) -> Iterator[tuple]:
    """Yield the id and set digest columns, shingles and offsets for each chunk of documents."""
    for batch in iter_chunks(batches, CHUNK_BYTES, "text"):
        shingles, offsets = compute_shingle_sets(batch["text"], n_words)
        digests = [
            xxhash.xxh3_128_digest(shingles[a:b]) for a, b in pairwise(offsets.tolist())
        ]
        yield {"id": batch["id"], "digest": digests}, shingles, offsets


def _compute_sketches(texts: DataFrame, similarity: SimilaritySpec) -> DataFrame:
    band_size = rows_per_band(similarity.threshold, similarity.miss_rate)

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns, shingles, offsets in _iter_shingle_sets(
            batches, similarity.shingle_words
        ):
            buckets = to_list_array(
                compute_band_keys(super_minhash(shingles, offsets), band_size)
            )
            yield pa.record_batch(
                columns | {"size": np.diff(offsets), "buckets": buckets}
            )

    return texts.mapInArrow(
        sketch_batches, "id long, digest binary, size long, buckets array<long>"
    )


def _recompute_shingle_sets(
    texts: DataFrame, candidates: DataFrame, similarity: SimilaritySpec
) -> DataFrame:
    """Recompute shingle sets from ``texts`` for the ``(id, digest)`` rows in ``candidates``."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns, shingles, offsets in _iter_shingle_sets(
            batches, similarity.shingle_words
        ):
            yield pa.record_batch(
                columns | {"shingles": to_binary_array(shingles, offsets)}
            )

    candidates = broadcast_if_small(materialize(candidates))
    candidate_texts = texts.join(candidates, "id", "left_semi")
    sets = candidate_texts.mapInArrow(
        shingle_batches, "id long, digest binary, shingles binary"
    )
    return sets.join(candidates, ["id", "digest"], "left_semi").drop("digest")


def _verify(cells: DataFrame, sets: DataFrame, similarity: SimilaritySpec) -> DataFrame:
    """Compare ``probe`` documents with ``target`` documents in each ``cell`` and return the edges.

    Pairs in the same ``component`` are skipped, including those merged earlier in the cell. The
    result is a spanning forest with the same connected components as the full match graph.
    """

    def find_edges(cell: pa.Table) -> pa.Table:
        ids, component, is_probe, is_target = (
            cell[name].to_numpy().copy()
            for name in ("id", "component", "probe", "target")
        )
        hashes, offsets = flatten(cell["shingles"].combine_chunks(), np.uint64)
        encoded = pa.array(hashes).dictionary_encode()
        shingles = encoded.indices.to_numpy()
        sizes = np.diff(offsets)
        in_probe = np.zeros(len(encoded.dictionary), np.int32)
        edges = [np.empty((0, 2), np.int64)]
        for doc in np.flatnonzero(is_probe):
            is_target[doc] = False
            size_mask = similarity.reached(
                np.minimum(sizes, sizes[doc]), sizes + sizes[doc]
            )
            candidates = np.flatnonzero(
                is_target & size_mask & (component != component[doc])
            )
            if not len(candidates):
                continue
            probe_shingles = shingles[offsets[doc] : offsets[doc + 1]]
            in_probe[probe_shingles] = 1
            hits = in_probe[
                shingles[concat_ranges(offsets[candidates], sizes[candidates])]
            ]
            in_probe[probe_shingles] = 0
            overlap = np.add.reduceat(hits, lengths_to_offsets(sizes[candidates])[:-1])
            matches = candidates[
                similarity.reached(overlap, sizes[candidates] + sizes[doc])
            ]
            matched_components, first = np.unique(component[matches], return_index=True)
            component[np.isin(component, matched_components)] = component[doc]
            edges.append(
                np.column_stack([np.full(len(first), ids[doc]), ids[matches[first]]])
            )
        left, right = np.concatenate(edges).T
        return pa.table({"left": left, "right": right})

    cell_sets = salted_join(materialize(cells), sets, "id", spread="cell")
    return materialize(
        cell_sets.groupBy("cell").applyInArrow(find_edges, "left long, right long")
    )


def _join_buckets(members: DataFrame, buckets: DataFrame) -> DataFrame:
    """Inner-join members to ``buckets``, using its ``n_members`` column to handle skew."""
    members = members.drop(*(name for name in buckets.columns if name != "bucket"))
    joined = skew_aware_left_join(
        members, buckets, "bucket", weight="n_members", spread="id"
    )
    return joined.filter(col("n_members").isNotNull())


def _n_blocks(weight: Column, similarity: SimilaritySpec) -> Column:
    return ceil(weight / similarity.block_shingles)


def _with_pivots(members: DataFrame) -> DataFrame:
    """Add each bucket's ``pivot``: the member whose buckets have the largest total size."""
    total_bucket_size = F.sum("n_members").over(Window.partitionBy("id"))
    pivots = (
        members.withColumn(
            "pivot", struct(total_bucket_size.alias("reach"), "id", "size")
        )
        .groupBy("bucket")
        .agg(F.max("pivot").alias("pivot"), count("*").alias("n_members"))
    )
    return _join_buckets(members, pivots)


def _build_pivot_cells(members: DataFrame, similarity: SimilaritySpec) -> DataFrame:
    """Build cells that pair each document with the pivot it shares the most buckets with."""
    size = col("size")
    pivot_size = col("pivot.size")
    n_cells = _n_blocks(
        col("pivot.reach") * (pivot_size + _DOCUMENT_WEIGHT), similarity
    )
    targets = materialize(
        members.filter("id != pivot.id")
        .filter(similarity.reached(least(size, pivot_size), size + pivot_size))
        .groupBy("id", "pivot")
        .count()
        .groupBy("id")
        .agg(F.max(struct("count", "pivot"))["pivot"].alias("pivot"))
        .withColumn("cell", xxhash64("pivot.id", pmod(xxhash64("id"), n_cells)))
    )
    pivots = targets.selectExpr("cell", "pivot.id AS id", "true AS probe").distinct()
    cells = targets.selectExpr("cell", "id", "false AS probe").unionByName(pivots)
    return cells.selectExpr("*", "NOT probe AS target", "id AS component")


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Keep members of buckets that span multiple components, adding the bucket's ``least_size``."""
    buckets = members.groupBy("bucket").agg(
        (F.min("component") != F.max("component")).alias("mixed"),
        F.min("size").alias("least_size"),
        count("*").alias("n_members"),
    )
    return _join_buckets(members, buckets.filter("mixed").drop("mixed"))


def _prune_by_overlap(
    members: DataFrame, sets: DataFrame, similarity: SimilaritySpec
) -> DataFrame:
    """Drop members with too few shared shingles to match any document in their bucket."""
    ids = broadcast_if_small(materialize(members.select("id").distinct()))
    hashes = expr(
        "transform(sequence(1, length(shingles), 8), at -> xxhash64(substring(shingles, at, 8)))"
    )
    unshared_counts = (
        sets.join(ids, "id")
        .select("id", explode(hashes).alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("id").alias("id"), F.max("id").alias("last_id"))
        .filter("id = last_id")
        .groupBy("id")
        .agg(count("*").alias("n_alone"))
    )
    size, shared = col("size"), col("shared")
    members = members.join(unshared_counts, "id", "left")
    members = members.withColumn("shared", size - coalesce("n_alone", lit(0)))
    members = _filter_unresolved_buckets(
        materialize(members.filter(similarity.reached(shared, size + shared)))
    )
    return members.filter(similarity.reached(shared, size + col("least_size")))


def _build_all_pairs_cells(members: DataFrame, similarity: SimilaritySpec) -> DataFrame:
    """Build cells covering all pairs in a bucket, except within its largest component by weight.

    Buckets with the same pivot are merged because their members mostly overlap.
    """
    members = members.selectExpr(
        "pivot.id AS bucket", "id", "size", "component"
    ).distinct()
    weight = F.sum(col("size") + _DOCUMENT_WEIGHT).alias("weight")
    buckets = (
        members.groupBy("bucket", "component")
        .agg(weight, count("*").alias("n_members"))
        .groupBy("bucket")
        .agg(
            F.max(struct("weight", "component"))["component"].alias("main"),
            _n_blocks(F.max("weight"), similarity).alias("main_blocks"),
            _n_blocks(F.sum("weight") - F.max("weight"), similarity).alias(
                "other_blocks"
            ),
            F.sum("n_members").alias("n_members"),
        )
        .filter("other_blocks > 0")
    )
    return (
        _join_buckets(members, buckets)
        .selectExpr(
            "*",
            """IF(component = main, other_blocks + pmod(xxhash64(id), main_blocks),
                  pmod(xxhash64(id), other_blocks)) AS block""",
            "explode(sequence(0, other_blocks + IF(component = main, 0, main_blocks) - 1)) AS mate",
        )
        .selectExpr(
            "xxhash64(bucket, least(block, mate), greatest(block, mate)) AS cell",
            "id",
            "component",
            "block <= mate AS probe",
            "block >= mate AS target",
        )
    )


def _find_components(
    texts: DataFrame, sketches: DataFrame, similarity: SimilaritySpec
) -> DataFrame:
    """Return ``id`` and ``component`` for each distinct shingle set that matches another."""
    members = sketches.select("id", "size", explode("buckets").alias("bucket"))
    shared_buckets = (
        members.groupBy("bucket")
        .agg(count("*").alias("n_members"))
        .filter("n_members > 1")
    )
    members = _with_pivots(materialize(_join_buckets(members, shared_buckets)))
    candidates = sketches.join(members.select("id").distinct(), "id").select(
        "id", "digest"
    )
    sets = materialize(_recompute_shingle_sets(texts, candidates, similarity))

    pivot_edges = _verify(_build_pivot_cells(members, similarity), sets, similarity)
    members = members.join(connected_components(pivot_edges), "id", "left")
    members = materialize(members.withColumn("component", coalesce("component", "id")))
    members = materialize(
        _prune_by_overlap(
            materialize(_filter_unresolved_buckets(members)), sets, similarity
        )
    )
    pairwise_edges = _verify(
        _build_all_pairs_cells(members, similarity), sets, similarity
    )
    return connected_components(pivot_edges.unionByName(pairwise_edges))


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilaritySpec = SimilaritySpec()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per ``(doc_id, text)`` row.

    Each connected component is labelled with its smallest id, and that document is kept. Texts are
    compared without truncation; null, empty and whitespace-only texts never match. Rows with a null
    id have no component and are kept. Duplicate rows each produce an output row, and different
    texts with the same id may be treated as one document. Empty input returns an empty DataFrame.
    Other columns are ignored.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        col("doc_id").cast("long").alias("id"), col("text").cast("string")
    )
    sketches = materialize(_compute_sketches(texts, similarity))
    unique_sketches = materialize(
        sketches.filter("id IS NOT NULL AND size > 0")
        .groupBy("digest", "size", "buckets")
        .agg(F.min("id").alias("id"), count("*").alias("n_copies"))
    )
    duplicate_groups = (
        unique_sketches.join(
            _find_components(texts, unique_sketches, similarity), "id", "left"
        )
        .filter("n_copies > 1 OR component IS NOT NULL")
        .select("digest", "n_copies", coalesce("component", "id").alias("component"))
    )
    rows = sketches.select("id", "digest", "size")
    return skew_aware_left_join(
        rows, duplicate_groups, "digest", weight="n_copies", spread="id"
    ).selectExpr(
        "id AS doc_id",
        "size AS n_shingles",
        "IF(id IS NULL, NULL, coalesce(component, id)) AS component_id",
        "coalesce(id = component, true) AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySpec = SimilaritySpec()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving its columns.

    Among rows with the same id, the one whose text sorts first is kept. Rows with a null id are
    always kept.
    """
    duplicate_ids = materialize(
        find_near_duplicate_groups(docs, similarity)
        .groupBy(col("doc_id").alias("id"))
        .agg(F.max("kept").alias("kept"), count("*").alias("n_rows"))
        .filter("id IS NOT NULL AND (n_rows > 1 OR NOT kept)")
    )
    rows = wrap_row(docs, id=col("doc_id").cast("long"), text=coalesce("text", lit("")))
    unique_rows = rows.join(
        broadcast_if_small(duplicate_ids), "id", "left_anti"
    ).select("row")
    if (repeated_ids := duplicate_ids.filter("kept")).isEmpty():
        return unwrap_row(unique_rows)
    rows_by_id = rows.join(broadcast_if_small(repeated_ids), "id", "left_semi").groupBy(
        "id"
    )
    return unwrap_row(
        unique_rows.union(
            rows_by_id.agg(min_by("row", "text").alias("row")).select("row")
        )
    )
