"""End-to-end tests that each corpus pipeline stage processes the previous stage's output."""

from collections import Counter

from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    brute_force_duplicate_groups,
    generate_text,
)
from tests.llm.test_packing import assert_contiguous_packing, expected_pieces
from yearahead.llm.jobs import read_corpus_table
from yearahead.session import small_table
from yearahead.sources.tables import read_result

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_stages(spark, data_dir: str, output_dir) -> list[list]:
    """Run the pipeline and return the input rows followed by each stage's output rows."""
    corpus_pipeline.run(spark, data_dir, str(output_dir))
    stage_dfs = [
        read_result(spark, f"{output_dir}/corpus_pipeline", name)
        for name, _ in corpus_pipeline.STAGES
    ]
    documents = read_corpus_table(spark, data_dir, "documents")
    assert all(df.dtypes == documents.dtypes for df in stage_dfs[:-1])
    return [df.collect() for df in (documents, *stage_dfs)]


def write_tables(spark, data_dir, documents, labels) -> str:
    conflicting_cols = dict.fromkeys(
        ["toxic", "score", "kept", "copies", "length", "row"], lit("mine")
    )
    documents = small_table(spark, documents, DOCUMENTS_SCHEMA).withColumns(
        conflicting_cols
    )
    documents.write.parquet(f"{data_dir}/documents.parquet")
    small_table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_sample_corpus_end_to_end(spark, small_dir, tmp_path):
    raw, filtered, deduped, mixed, packed = run_stages(spark, small_dir, tmp_path)
    assert set(mixed) < set(deduped) < set(filtered) < set(raw)

    labels = read_corpus_table(spark, small_dir, "labels").toPandas()
    retention_rates = (
        labels.doc_id.isin([row.doc_id for row in filtered])
        .groupby(labels.toxic)
        .mean()
    )
    assert retention_rates[0] > 0.99 and retention_rates[1] < 0.15
    groups = brute_force_duplicate_groups(
        {row.doc_id: row.text for row in filtered}, 80
    )
    assert sorted(row.doc_id for row in deduped) == sorted(set(groups.values()))
    n_words_before, n_words_after = (
        sum(len(row.text.split()) for row in rows) for rows in (deduped, mixed)
    )
    assert (
        1.4 < n_words_after / n_words_before < 1.6 and max(Counter(mixed).values()) == 2
    )
    assert Counter(row[:5] for row in packed) == expected_pieces(
        [row[:2] for row in mixed], 2048
    )
    assert_contiguous_packing(packed, 2048)


def test_every_stage_handles_edge_case_rows(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, generate_text(40_000)]
    documents = [(n, text, None, None, None) for n, text in enumerate(texts)] * 2
    documents.append((None, None, None, None, None))
    data_dir = write_tables(
        spark, tmp_path, documents, [(n, 0) for n in range(9)] + [(None, None)]
    )
    raw, filtered, deduped, mixed, packed = run_stages(spark, data_dir, tmp_path)
    assert Counter(filtered) == Counter(raw) and Counter(deduped) == Counter(set(raw))
    assert set(mixed) == set(deduped)
    assert Counter(row[:5] for row in packed) == expected_pieces(
        [row[:2] for row in mixed], 2048
    )


def test_empty_input_produces_empty_stage_outputs(spark, tmp_path):
    assert (
        run_stages(spark, write_tables(spark, tmp_path, [], []), tmp_path) == [[]] * 5
    )
