"""Tests for resampling sources to target sizes using full copies plus a seeded random sample."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, run_corpus_sql
from tests.test_query_plans import get_query_plan
from yearahead.llm import mixing
from yearahead.llm.jobs import mix_sources, compute_mixing_rates, read_corpus_table
from yearahead.llm.sql import SOURCE_TARGETS_SQL
from yearahead.session import small_table

SCHEMA = "doc_id long, source string, text string"


def compute_target_sizes(spark, sizes: dict, **settings) -> dict:
    docs = small_table(spark, sizes.items(), "source string, size long")
    return dict(
        compute_mixing_rates(docs, col("size"), **settings)[
            "source", "target"
        ].collect()
    )


def test_targets_match_reference_sql(spark, small_dir):
    documents = read_corpus_table(spark, small_dir, "documents")
    mixed = mix_sources(spark, small_dir)
    expected = run_corpus_sql(SOURCE_TARGETS_SQL, documents=documents)
    assert_same_rows(mixed.select(*expected.column_names), expected)
    assert mixed.filter("taken NOT IN (0, size, 2 * size)").isEmpty()
    assert "Python" not in get_query_plan(mixed) and "Arrow" not in get_query_plan(
        mixed
    )


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark):
    # In code point order the sources are B, a, é, null, with weights 3, 1, 2, 3. With 1,500 words, B is
    # capped first and null only after B's excess is redistributed; the other two split the remaining 980.
    targets = compute_target_sizes(spark, {"a": 340, None: 250, "B": 10, "é": 400})
    assert targets == pytest.approx({"B": 20, "a": 980 / 3, "é": 1960 / 3, None: 500})


def test_empty_sources_get_zero_target_and_budget_may_go_unused(spark):
    assert compute_target_sizes(spark, {"a": 0, "b": None}) == {"a": 0, "b": 0}
    assert compute_target_sizes(spark, {"a": 0, "b": 10}, budget=5) == {"a": 0, "b": 20}


def test_skewed_sources_are_resampled_close_to_their_targets(spark):
    source = "array('hot', 'hot', 'small', 'unlisted')[int(id % 4)] AS source"
    docs = spark.range(60_000).selectExpr("id AS doc_id", source)
    source_sizes = mixing.compute_source_sizes(docs, lit(1))
    rates = mixing.with_sampling_rates(
        mixing.with_named_weights(source_sizes, {"hot": 1, "small": 4})
    )
    mixed = mixing.resample_corpus(docs, rates)
    copy_counts = mixed.groupBy("source", "doc_id").count().groupBy("source")
    summary = copy_counts.agg(F.sum("count"), F.min("count"), F.max("count"))
    stats_by_source = {source: stats for source, *stats in summary.collect()}
    assert stats_by_source["hot"] == [pytest.approx(12_000, rel=0.03), 1, 1]
    assert stats_by_source["small"] == [pytest.approx(48_000, rel=0.01), 3, 4]
    assert "unlisted" not in stats_by_source
    assert_same_rows(mixing.resample_corpus(docs.repartition(5), rates), mixed)
    assert not mixing.resample_corpus(docs, rates, seed=1).exceptAll(mixed).isEmpty()


def test_edge_case_and_duplicate_rows_are_upsampled_unchanged(spark):
    rows = [
        (n, None if n % 2 else "", text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, generate_text(50_000)])
    ]
    rows += [(None, "s", "no id"), (50, "s", "twice"), (50, "s", "twice")]
    conflicting_cols = dict.fromkeys(
        ["row", "copies", "rate", "target", "draw", "key_0", "a.b"], lit(1)
    )
    docs = small_table(spark, rows, SCHEMA).withColumns(conflicting_cols)
    mixed = mixing.resample_corpus(
        docs, compute_mixing_rates(docs, mixing.word_count("text"), budget=math.pi)
    )
    assert mixed.columns == docs.columns
    assert Counter(mixed.collect()) == Counter(2 * docs.collect())


def test_empty_input_returns_no_rows(spark):
    docs = small_table(spark, [], SCHEMA)
    assert (
        mixing.resample_corpus(
            docs, compute_mixing_rates(docs, mixing.word_count("text"))
        ).count()
        == 0
    )
