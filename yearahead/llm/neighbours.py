"""Approximate nearest neighbour search using multi-probe cross-polytope LSH and exact re-ranking.

Vectors and queries are shuffled by bucket, and buckets are split into cells of bounded size. Each
cell emits only its top-k matches per query, so candidate pairs are never materialized as rows.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    exists,
    explode,
    forall,
    greatest,
    lit,
    nvl,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from yearahead.llm.arrays import to_list_array
from yearahead.llm.cross_polytope import CrossPolytopeLSH
from yearahead.llm.frames import bounded_sample
from yearahead.operators.joins import skew_aware_left_join
from yearahead.session import MAX_BROADCAST_ROWS, materialize

logger = logging.getLogger(__name__)

_MATCHES_SCHEMA = "query_id long, vec_id long, score double"
_VALUES_PER_STEP = 1 << 21


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``(id, vector)`` for rows with a non-null id and a finite, non-zero vector."""
    vector = col("embedding")
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    return embeddings.filter(
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    ).select(col("vec_id").cast("long").alias("id"), vector.alias("vector"))


def _to_matrix(rows: pa.Table | pa.RecordBatch, dimension: int) -> np.ndarray:
    return (
        pc.list_flatten(rows["vector"])
        .to_numpy()
        .astype(np.float64)
        .reshape(-1, dimension)
    )


def _find_k_nearest(
    queries: pa.Table, candidates: pa.Table | pa.RecordBatch, dimension: int, k: int
) -> pa.Table:
    """Find each query's ``k`` nearest: shortlist by matrix product, re-rank by exact distance."""
    query_ids = queries["id"].to_numpy()
    ids = candidates["id"].to_numpy()
    query_vectors = _to_matrix(queries, dimension)
    vectors = _to_matrix(candidates, dimension)
    squared_norms = (vectors**2).sum(axis=1)
    mask = query_ids[:, None] != ids
    if len(ids) > k:
        approx_scores = np.where(
            mask, squared_norms - 2 * query_vectors @ vectors.T, np.inf
        )
        tolerance = 1e-12 * (squared_norms.max() + (query_vectors**2).sum(axis=1))
        mask &= (
            approx_scores
            <= (np.partition(approx_scores, k - 1)[:, k - 1] + tolerance)[:, None]
        )
    query_idx, vec_idx = np.nonzero(mask)
    scores = np.empty(len(vec_idx))
    step = max(1, _VALUES_PER_STEP // dimension)
    for i in range(0, len(vec_idx), step):
        differences = (
            query_vectors[query_idx[i : i + step]] - vectors[vec_idx[i : i + step]]
        )
        scores[i : i + step] = np.sqrt((differences**2).sum(axis=1))
    order = np.lexsort((ids[vec_idx], scores, query_idx))
    top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
    return pa.table(
        {
            "query_id": query_ids[query_idx[top_k]],
            "vec_id": ids[vec_idx[top_k]],
            "score": scores[top_k],
        }
    )


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` distinct matches per query. Tasks prune the rest before the shuffle."""
    rank = dense_rank().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k).distinct()


class NeighbourIndex:
    """An LSH index over ``(vec_id, embedding)`` rows for Euclidean k-nearest-neighbour search.

    Every valid row is indexed in ``n_tables`` hash tables. The number of probes needed to reach
    ``target_recall`` is calibrated against brute-force ground truth for ``n_trials`` sampled rows.
    The resulting ``n_probes`` and measured ``recall`` are exposed as attributes.

    Rows are excluded, as both candidates and queries, if their id is null or their vector is null,
    all zeros, has a non-finite component or is not of the most common dimension. Duplicate ids are
    resolved by keeping the vector that sorts first. Other columns are ignored.
    """

    def __init__(
        self,
        embeddings: DataFrame,
        k: int = 10,
        target_recall: float = 0.98,
        n_tables: int = 8,
        n_trials: int = 256,
        bucket_rows: int = 256,
        cell_rows: int = 2048,
        seed: int = 0,
    ) -> None:
        if k < 1:
            raise ValueError("k must be at least 1")
        self.k, self._cell_rows = k, cell_rows
        dim_counts = (
            _filter_valid_vectors(embeddings)
            .groupBy(size("vector").alias("length"))
            .count()
        )
        self.dimension = (dim_counts.orderBy(desc("count"), "length").first() or [1])[0]
        # Ties are broken by id, so only the k + 1 smallest ids of identical vectors can be returned.
        row_num = row_number().over(Window.partitionBy("vector").orderBy("id"))
        vectors = (
            self._one_per_id(embeddings)
            .withColumn("turn", row_num)
            .filter(col("turn") <= k + 1)
        )
        vectors = materialize(vectors.drop("turn"))
        self._n_rows = vectors.count()

        sample = bounded_sample(vectors, n_trials, "id").toArrow()
        centroid = _to_matrix(sample, self.dimension).sum(axis=0) / max(len(sample), 1)
        self._hashes = CrossPolytopeLSH(
            centroid, self._n_rows // bucket_rows, n_tables, seed
        )
        self._rows = materialize(self._with_buckets(vectors, 1))
        self.n_probes, self.recall = self._calibrate(sample, target_recall)
        logger.info(
            "%d probes per table give a recall of %.3f", self.n_probes, self.recall
        )

    def search(self, queries: DataFrame) -> DataFrame:
        """Return ``query_id``, 1-based ``rank``, ``vec_id`` and the exact distance as ``score``.

        A query never matches its own id. Ties are broken by the smaller id. Queries with fewer than
        ``k`` matches are retried with more probes until they have ``k`` or all buckets are probed.
        """
        queries = self._one_per_id(queries)
        n_probes = self.n_probes
        results = []
        while True:
            matches = materialize(
                _top_k_matches(self._probe(queries, n_probes), self.k)
            )
            completed_ids = matches.filter(col("rank") == self.k).select("query_id")
            queries = materialize(
                queries.join(completed_ids.toDF("id"), "id", "left_anti")
            )
            if n_probes >= self._hashes.n_buckets or queries.isEmpty():
                break
            results.append(matches.join(completed_ids, "query_id", "left_semi"))
            n_probes *= 4
        for result in results:
            matches = matches.unionByName(result)
        return matches

    def exact_search(self, queries: pa.Table) -> DataFrame:
        """Like :meth:`search` but by brute force, for a small table of ``(id, vector)`` queries."""
        dimension, k = self.dimension, self.k

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _find_k_nearest(queries, batch, dimension, k).to_batches()

        return _top_k_matches(
            self._rows.select("id", "vector").mapInArrow(scan, _MATCHES_SCHEMA), k
        )

    def _one_per_id(self, embeddings: DataFrame) -> DataFrame:
        valid_vectors = _filter_valid_vectors(embeddings).filter(
            size("vector") == self.dimension
        )
        return valid_vectors.groupBy("id").agg(F.min("vector").alias("vector"))

    def _with_buckets(self, vectors: DataFrame, n_probes: int) -> DataFrame:
        lsh, dimension = self._hashes, self.dimension
        step = max(1, _VALUES_PER_STEP // (4 * max(dimension, 16) * n_probes))

        def assign_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in (
                    batch.slice(start, step) for start in range(0, len(batch), step)
                ):
                    buckets = lsh.buckets(_to_matrix(chunk, dimension), n_probes)
                    yield chunk.append_column("buckets", to_list_array(buckets))

        vector_type = vectors.schema["vector"].dataType.simpleString()
        return vectors.mapInArrow(
            assign_buckets, f"id long, vector {vector_type}, buckets array<long>"
        )

    def _calibrate(self, sample: pa.Table, target_recall: float) -> tuple[int, float]:
        ground_truth = broadcast(
            self.exact_search(sample).withColumnRenamed("vec_id", "id")
        )
        missed: dict[int, list[set[int]]] = {}
        for row in (
            self._rows.join(ground_truth, "id").select("query_id", "buckets").collect()
        ):
            missed.setdefault(row.query_id, []).append(set(row.buckets))
        vectors = dict(
            zip(sample["id"].to_pylist(), _to_matrix(sample, self.dimension))
        )

        n_probes = 1
        n_neighbours = max(1, sum(map(len, missed.values())))
        while True:
            for query_id in list(filter(missed.get, missed)):
                probed = set(
                    self._hashes.buckets(vectors[query_id][None], n_probes)[0].tolist()
                )
                missed[query_id] = [
                    buckets
                    for buckets in missed[query_id]
                    if probed.isdisjoint(buckets)
                ]
            recall = 1 - sum(map(len, missed.values())) / n_neighbours
            if recall >= target_recall or n_probes >= self._hashes.n_buckets:
                return n_probes, recall
            n_probes = math.ceil(1.3 * n_probes)

    def _probe(self, queries: DataFrame, n_probes: int) -> DataFrame:
        candidates, probes = (
            df.select("id", "vector", explode("buckets").alias("bucket"))
            for df in (self._rows, materialize(self._with_buckets(queries, n_probes)))
        )
        bucket_sizes = materialize(
            candidates.groupBy("bucket")
            .agg(count("*").alias("n_rows"))
            .join(
                probes.groupBy("bucket").agg(count("*").alias("n_asked")),
                "bucket",
                "full",
            )
        )
        if (probed_buckets := bucket_sizes.dropna()).count() <= MAX_BROADCAST_ROWS:
            candidates = candidates.join(
                broadcast(probed_buckets), "bucket", "left_semi"
            )
        skewed_buckets = bucket_sizes.filter(
            greatest("n_rows", "n_asked") > self._cell_rows
        )

        def group_by_cell(df: DataFrame, own_col: str, other_col: str) -> GroupedData:
            """Salt each row, replicate it across the other side's salts and group by cell."""
            n_salts, n_replicas = (
                ceil(nvl(n, lit(1)) / self._cell_rows) for n in (own_col, other_col)
            )
            salted = (
                skew_aware_left_join(
                    df, skewed_buckets, "bucket", weight=own_col, spread="id"
                )
                .withColumn(own_col, pmod(xxhash64("id"), n_salts))
                .withColumn(other_col, explode(sequence(lit(0), n_replicas - 1)))
            )
            cell = xxhash64("bucket", "n_rows", "n_asked").alias("cell")
            return salted.select(cell, "id", "vector").groupBy("cell")

        dimension, k = self.dimension, self.k
        cells = group_by_cell(probes, "n_asked", "n_rows").cogroup(
            group_by_cell(candidates, "n_rows", "n_asked")
        )
        return cells.applyInArrow(
            lambda left, right: _find_k_nearest(left, right, dimension, k),
            _MATCHES_SCHEMA,
        )
