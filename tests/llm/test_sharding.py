"""Tests that the external shuffle matches Fisher-Yates and produces balanced shards."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import col, lit, size

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_docs_df,
    generate_text,
    load_texts_by_id,
)
from tests.test_query_plans import get_query_plan
from yearahead.llm.jobs import shard_documents
from yearahead.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from yearahead.session import small_table


def assert_balanced_contiguous_shards(rows, n_shards: int) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    counts = [len(slots_by_shard[shard]) for shard in range(n_shards)]
    assert sum(counts) == len(rows) and max(counts) - min(counts) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def create_sequential_docs(spark, n: int):
    return spark.range(n).selectExpr("id AS doc_id", "string(id) AS text")


def test_fisher_yates_expression_matches_in_place_shuffle(spark):
    rng = random.Random(0)
    cases = [
        [rng.randint(0, step) for step in range(n)] for n in (1, 2, 3, 5, 16, 17, 400)
    ]
    cases += [[0] * 33, list(range(33)), [0, *range(64)]]
    df = small_table(spark, [(draws,) for draws in cases], "draws array<int>")
    positions_col = fisher_yates(size("draws"), lambda step: col("draws")[step])
    for draws, positions in df.select("draws", positions_col).collect():
        items = list(range(len(draws)))
        for step, swap_idx in enumerate(draws):
            items[step], items[swap_idx] = items[swap_idx], items[step]
        assert [items[position] for position in positions] == list(range(len(draws)))


def test_shard_files_contain_all_documents_in_slot_order(spark, small_dir, tmp_path):
    rows = shard_documents(spark, small_dir, str(tmp_path)).collect()
    encoded = {
        doc_id: text.encode()
        for doc_id, text in load_texts_by_id(spark, small_dir).items()
    }
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in encoded.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert_balanced_contiguous_shards(rows, 24)
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        slots = np.concatenate(
            [pq.read_table(f)["slot"] for f in sorted(shard_dir.glob("part-*"))]
        )
        assert list(slots) == list(range(len(slots)))


def test_shuffle_order_is_uncorrelated_and_deterministic_per_seed(spark):
    docs = create_sequential_docs(spark, 20_000)
    sharded = shuffle_into_shards(docs, 1, bucket_bytes=10_000)
    order = sharded.toPandas().sort_values("slot").doc_id.to_numpy()
    assert abs(np.corrcoef(order, np.arange(len(order)))[0, 1]) < 0.03
    assert abs(np.corrcoef(order[1:], order[:-1])[0, 1]) < 0.03
    assert_same_rows(
        shuffle_into_shards(docs.repartition(3), 1, bucket_bytes=10_000), sharded
    )
    assert (
        shuffle_into_shards(docs, 1, seed=1, bucket_bytes=10_000)
        .intersect(sharded)
        .count()
        < 10
    )


def test_plan_shuffles_records_once_without_python_udfs(spark):
    plan = get_query_plan(
        shuffle_into_shards(create_sequential_docs(spark, 100), 4), "formatted"
    )
    exchanges = [
        node for node in plan.split("\n\n") if ") Exchange" in node and "row#" in node
    ]
    assert len(exchanges) == 1 and "Python" not in plan and "Arrow" not in plan


def test_edge_case_and_duplicate_rows_get_unique_slots(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(50_000)]),
        *[(None, None), (7, "again")] * 20,
    ]
    conflicting_cols = dict.fromkeys(
        ["row", "bucket", "task", "count", "before", "size"], lit("kept")
    )
    docs = small_table(spark, rows, DOCS_SCHEMA).withColumns(conflicting_cols)
    sharded = shuffle_into_shards(
        docs.withColumn("SHARD", lit("old")), 5, bucket_bytes=50_000
    )
    assert sharded.columns == [*docs.columns, "shard", "slot"]
    assert Counter(row[:-2] for row in sharded.collect()) == Counter(
        map(tuple, docs.collect())
    )
    assert_balanced_contiguous_shards(sharded.collect(), 5)


def test_handles_fewer_documents_than_shards_and_empty_input(spark, tmp_path):
    assert_balanced_contiguous_shards(
        shuffle_into_shards(create_sequential_docs(spark, 3), 24).collect(), 24
    )
    empty_df = shuffle_into_shards(create_docs_df(spark, []), 24)
    assert write_shards(empty_df, str(tmp_path / "shards")).count() == 0
