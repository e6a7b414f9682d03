"""Tests that packing includes every token exactly once in a near-minimal number of sequences."""

import math
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    as_bytes,
    checksum,
    create_docs_df,
    generate_text,
    load_texts_by_id,
    reference_token_ids,
)
from yearahead.llm.jobs import pack_documents, build_packing_report
from yearahead.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from yearahead.llm.packing_plan import plan_layouts
from yearahead.session import small_table


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_fit = min((space for space in free_space if space >= length), default=None)
        if best_fit is not None:
            free_space.remove(best_fit)
        free_space.append((best_fit or capacity) - length)
    return len(free_space)


def assert_contiguous_packing(rows, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def expected_pieces(docs, capacity: int) -> Counter:
    pieces = Counter()
    for doc_id, text in docs:
        ids = reference_token_ids(text, 0)
        ends = sorted(range(len(ids), 0, -capacity))
        for piece_idx, (start, end) in enumerate(zip([0, *ends], ends)):
            pieces[doc_id, piece_idx, start, end - start, checksum(ids[start:end])] += 1
    return pieces


@settings(max_examples=300, deadline=None)
@given(
    st.integers(1, 40).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_plan_uses_each_piece_once_and_respects_capacity(case):
    capacity, lengths = case
    layouts = plan_layouts(Counter(lengths), capacity)
    packed_counts = Counter()
    for layout in layouts:
        assert 0 < layout.n_tokens <= capacity and layout.n_sequences > 0
        packed_counts.update(
            {length: n * layout.n_sequences for length, n in layout.pieces.items()}
        )
    assert packed_counts == Counter(lengths)


def test_exact_fit_layouts_outperform_best_fit_decreasing():
    lengths = [51] * 6 + [27] * 6 + [26] * 6 + [23] * 12
    assert best_fit_decreasing(lengths, 100) == 11
    assert plan_layouts(Counter(lengths), 100) == [
        ({51: 1, 26: 1, 23: 1}, 6),
        ({27: 2, 23: 2}, 3),
    ]


def test_plan_stays_compact_for_trillions_of_pieces():
    counts = {length: 10**12 // length for length in range(1, 2049)}
    layouts = plan_layouts(counts, 2048)
    n_tokens = sum(length * count for length, count in counts.items())
    assert len(layouts) < 10_000
    assert sum(layout.n_sequences for layout in layouts) < 1.0001 * n_tokens / 2048


def test_sample_corpus_packing_is_near_optimal(spark, small_dir):
    rows = pack_documents(spark, small_dir).collect()
    expected = expected_pieces(load_texts_by_id(spark, small_dir).items(), 2048)
    assert Counter(row[:5] for row in rows) == expected
    assert (
        assert_contiguous_packing(rows, 2048)
        <= math.ceil(sum(row.length for row in rows) / 2048) + 1
    )


def test_packs_edge_case_long_and_duplicate_documents(spark):
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, generate_text(30_000)),
        (21, " a" * 15),
        (22, " a" * 31),
    ]
    docs += [(None, "no id"), *[(30, "the same row")] * 40]
    rows = build_packing_report(
        small_table(spark, docs, DOCS_SCHEMA), capacity=16
    ).collect()
    assert Counter(row[:5] for row in rows) == expected_pieces(docs, 16)
    assert_contiguous_packing(rows, 16)


def test_assembled_sequences_concatenate_document_token_ids(spark):
    texts = [generate_text(n, n) for n in range(1, 30)]
    sequences = assemble_sequences(
        pack_pieces(tokenize_and_split(create_docs_df(spark, texts), 256, 7), 256)
    )
    seen_doc_ids = []
    for row in sequences.collect():
        assert row.ids == b"".join(
            as_bytes(reference_token_ids(texts[n], 7)) for n in row.doc_ids
        )
        seen_doc_ids += row.doc_ids
    assert sorted(seen_doc_ids) == list(range(len(texts)))


def test_packing_is_unaffected_by_partitioning_and_conflicting_column_names(spark):
    pieces = spark.range(500).selectExpr(
        "id AS doc_id", "0 AS piece", "1 + id * id % 37 AS length"
    )
    conflicting_cols = dict.fromkeys(
        ["row", "draw", "part", "count", "first", "Offset"], lit("kept")
    )
    packed = pack_pieces(pieces.repartition(7).withColumns(conflicting_cols), 64)
    assert (
        packed.select("row", "draw", "part", "count", "first").distinct().count() == 1
    )
    assert_same_rows(
        packed.select(*pieces.columns, "sequence_id", "offset"), pack_pieces(pieces, 64)
    )


def test_empty_input_returns_no_pieces(spark):
    assert build_packing_report(create_docs_df(spark, [])).count() == 0


@pytest.mark.parametrize("length", [None, 0, 65])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="no length"):
        pack_pieces(
            small_table(spark, [(1, 0, length)], "doc_id long, piece int, length long"),
            64,
        )
