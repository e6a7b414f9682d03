"""Tests that the approximate nearest neighbour index has high recall and exact distances."""

from math import inf, nan

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import run_corpus_sql
from yearahead.llm.cross_polytope import CrossPolytopeLSH, hadamard_transform
from yearahead.llm.jobs import find_nearest_embeddings, read_corpus_table
from yearahead.llm.neighbours import NeighbourIndex
from yearahead.llm.sql import EXACT_NEIGHBOURS_SQL
from yearahead.session import small_table

SCHEMA = "vec_id long, embedding array<double>"


def test_fast_transform_matches_hadamard_matrix():
    matrix = np.ones((1, 1))
    for _ in range(4):
        matrix = np.kron(matrix, [[1, 1], [1, -1]])
    np.testing.assert_allclose(hadamard_transform(np.eye(16)), matrix / 4)


def test_probes_start_at_query_bucket_and_cover_all_buckets():
    lsh = CrossPolytopeLSH(np.zeros(10), n_buckets=300, n_tables=3, seed=0)
    vectors = np.random.default_rng(0).normal(size=(20, 10))
    probes = lsh.buckets(vectors, lsh.n_buckets)
    assert (probes[:, :: lsh.n_buckets] == lsh.buckets(7 * vectors)).all()
    assert (np.sort(probes) == np.arange(3 * 256)).all()


def test_recall_on_sample_embeddings(spark, large_dir):
    embeddings = read_corpus_table(spark, large_dir, "embeddings")
    exact = run_corpus_sql(EXACT_NEIGHBOURS_SQL, embeddings=embeddings).to_pandas()
    approximate = (
        find_nearest_embeddings(spark, large_dir)
        .toPandas()
        .sort_values(["query_id", "score"])
    )
    matched = approximate.merge(exact, on=["query_id", "vec_id"])
    assert list(approximate["rank"]) == list(range(1, 11)) * exact.query_id.nunique()
    assert len(matched) >= 0.9 * len(exact)
    np.testing.assert_allclose(matched.score_x, matched.score_y, rtol=1e-12)


def test_unnormalized_vectors_in_skewed_clusters_need_few_probes(spark):
    rng = np.random.default_rng(0)
    centroids = 5 + rng.normal(size=(100, 24)) * rng.uniform(0.5, 3, (100, 1))
    vectors = centroids[rng.integers(-50, 100, 3000).clip(0)] + rng.normal(
        0, 0.1, (3000, 24)
    )
    embeddings = small_table(spark, list(enumerate(vectors.tolist())), SCHEMA)
    index = NeighbourIndex(embeddings, bucket_rows=8, cell_rows=16)
    neighbours = index.search(embeddings.where("vec_id % 50 = 0")).toPandas()
    hits = 0
    for query_id, matches in neighbours.groupby("query_id"):
        nearest = np.linalg.norm(vectors - vectors[query_id], axis=1).argsort()[1:11]
        hits += len(set(nearest) & set(matches.vec_id))
    assert len(neighbours) == 600 and hits >= 0.9 * 600
    assert index.recall >= 0.97 and index.n_probes <= 3


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1, 0]),
        (1, [1, 0]),
        (2, [-2, 4]),
        (3, [-2, -4]),
        (3, [-2, -4]),
        (4, [-9, 0]),
    ]
    invalid_vectors = [None, [], [0, 0], [1, None], [nan, 1], [-inf, 1], [1, 1, 1]]
    embeddings = small_table(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1, 1])], SCHEMA
    )
    embeddings = embeddings.withColumns(
        dict.fromkeys(["id", "vector", "bucket", "rank"], lit("mine"))
    )
    neighbours = NeighbourIndex(embeddings).search(
        embeddings.where("vec_id = 0 OR vec_id >= 10")
    )
    assert sorted(neighbours.collect()) == [
        (0, 1, 1, 0),
        (0, 2, 2, 5),
        (0, 3, 3, 5),
        (0, 4, 4, 10),
    ]


def test_ties_between_duplicate_vectors_are_broken_by_smallest_id(spark):
    embeddings = spark.range(500).selectExpr(
        "id AS vec_id", "array(0.1F, 0.7F) AS embedding"
    )
    neighbours = NeighbourIndex(embeddings, k=3).search(
        embeddings.where("vec_id IN (1, 400)")
    )
    assert [row.vec_id for row in sorted(neighbours.collect())] == [0, 2, 3, 0, 1, 2]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    rows = small_table(spark, rows, SCHEMA)
    assert NeighbourIndex(rows).search(rows).count() == 0
