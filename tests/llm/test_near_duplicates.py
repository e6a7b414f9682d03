"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_docs_df,
    brute_force_duplicate_groups,
    generate_text,
    run_corpus_sql,
    reference_shingles,
    reference_connected_components,
    load_texts_by_id,
    generate_words,
)
from yearahead import session
from yearahead.llm import near_duplicates
from yearahead.llm.arrays import lengths_to_offsets, splitmix64
from yearahead.llm.components import connected_components
from yearahead.llm.jobs import find_near_duplicates, read_corpus_table
from yearahead.llm.near_duplicates import (
    SimilaritySpec,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from yearahead.llm.shingles import SIGNATURE_SIZE, compute_shingle_sets, super_minhash
from yearahead.llm.sql import NEAR_DUPLICATE_GROUPS_SQL
from yearahead.operators import joins
from yearahead.session import small_table


def apply_random_edits(words: list[str], n_edits: int, seed: int) -> str:
    edited = list(words)
    for index in random.Random(seed).sample(range(len(edited)), n_edits):
        edited[index] = f"edit{seed}"
    return " ".join(edited)


def assert_equals_brute_force(df, texts: dict, threshold_pct: int) -> None:
    groups = brute_force_duplicate_groups(texts, threshold_pct)
    expected = [
        (n, len(reference_shingles(text)), groups[n], groups[n] == n)
        for n, text in texts.items()
    ]
    assert sorted(df.collect()) == sorted(expected)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("aAbÉé \n\x0b\x1c\xa0") | st.none(), max_size=5))
def test_shingle_hashing_preserves_set_and_intersection_sizes(texts):
    hashes, offsets = compute_shingle_sets(pa.array(texts, pa.string()), 5)
    hash_sets = [set(part.tolist()) for part in np.split(hashes, offsets[1:])[:-1]]
    assert list(np.diff(offsets)) == [len(reference_shingles(text)) for text in texts]
    assert [len(a & b) for a in hash_sets for b in hash_sets] == [
        len(reference_shingles(a) & reference_shingles(b)) for a in texts for b in texts
    ]


def test_super_minhash_early_stopping_matches_full_computation():
    def compute_full_signature(elements: np.ndarray) -> list[int]:
        signature = [2**64 - 1] * SIGNATURE_SIZE
        steps = np.arange(1, SIGNATURE_SIZE + 1, dtype=np.uint64) * np.uint64(
            0x9E3779B97F4A7C15
        )
        for element in elements:
            permutation = list(range(SIGNATURE_SIZE))
            for rank, hash_value in enumerate(splitmix64(element + steps).tolist()):
                swap_idx = rank + (hash_value % 2**32 * (SIGNATURE_SIZE - rank) >> 32)
                permutation[rank], permutation[swap_idx] = (
                    permutation[swap_idx],
                    permutation[rank],
                )
                signature[permutation[rank]] = min(
                    signature[permutation[rank]], rank << 55 | hash_value >> 9
                )
        return signature

    offsets = lengths_to_offsets([1, 0, 7, 900, 60])
    elements = splitmix64(np.arange(offsets[-1], dtype=np.uint64))
    expected = [
        compute_full_signature(part) for part in np.split(elements, offsets[1:-1])
    ]
    assert super_minhash(elements, offsets).tolist() == expected


def test_super_minhash_is_unbiased_with_lower_variance_than_minhash():
    elements = splitmix64(np.arange(1000 * 60, dtype=np.uint64)).reshape(1000, 60)
    offsets = lengths_to_offsets([45] * 1000)
    left, right = (
        super_minhash(part.ravel(), offsets)
        for part in (elements[:, :45], elements[:, 15:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.25 / SIGNATURE_SIZE


def test_sample_corpus_groups_match_brute_force_and_reference_sql(spark, small_dir):
    groups = find_near_duplicates(spark, small_dir)
    assert_equals_brute_force(groups, load_texts_by_id(spark, small_dir), 85)
    documents = read_corpus_table(spark, small_dir, "documents")
    assert_same_rows(
        groups, run_corpus_sql(NEAR_DUPLICATE_GROUPS_SQL, documents=documents)
    )


@pytest.mark.parametrize("block_shingles, n_broadcast", [(2000, 0), (1 << 18, 10_000)])
def test_handles_transitive_matches_large_clusters_boilerplate_and_edge_cases(
    spark, monkeypatch, block_shingles, n_broadcast
):
    monkeypatch.setattr(joins, "BROADCAST_KEYS", n_broadcast)
    monkeypatch.setattr(session, "MAX_BROADCAST_ROWS", n_broadcast)
    chain_words = generate_words(400, 1)
    base_words = generate_words(150, 2)
    long_doc_words = generate_words(40_000, 3)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b C",
        "a\tB  c",
        "É",
        "é",
        "la " * 9,
        "la " * 90,
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(300, 0, -6)]
    texts += [apply_random_edits(base_words, 1 + seed % 4, seed) for seed in range(150)]
    texts += [
        f"{generate_text(80, 4)} {generate_text(4 + seed % 20, 100 + seed)}"
        for seed in range(120)
    ]
    texts += [
        " ".join(long_doc_words),
        apply_random_edits(long_doc_words, 300, 0),
        " ".join(long_doc_words[:20_000] + generate_words(20_000, 5)),
    ]
    # Boundary cases: 17 of 20 shingles exactly meets the threshold; 84 of 99 falls just below it.
    texts += [
        generate_text(24, 6),
        generate_text(21, 6),
        generate_text(103, 7),
        generate_text(88, 7),
    ]
    groups = find_near_duplicate_groups(
        create_docs_df(spark, texts),
        SimilaritySpec(0.85, block_shingles=block_shingles),
    )
    assert_equals_brute_force(groups, dict(enumerate(texts)), 85)


def test_large_cluster_needs_about_one_comparison_per_document(spark, monkeypatch):
    original_verify = near_duplicates._verify
    candidate_counts = []

    def verify_spy(cells, *args):
        candidate_counts.append(cells.count())
        return original_verify(cells, *args)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    base_words = generate_words(200)
    texts = [apply_random_edits(base_words, 3, seed) for seed in range(1500)] + [
        " ".join(base_words)
    ] * 1500
    texts += [
        f"{generate_text(100, 1)} {generate_text(30, 10 + seed)}"
        for seed in range(1500)
    ]
    groups = find_near_duplicate_groups(
        create_docs_df(spark, texts), SimilaritySpec(0.85)
    )
    assert groups.filter("kept").count() == 1 + 1500
    assert sum(candidate_counts) < len(texts)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    base_words = generate_words(100)
    rows = [
        (5, apply_random_edits(base_words, 1, 0)),
        (3, " ".join(base_words)),
        (3, " ".join(base_words)),
        (7, None),
        (8, None),
    ]
    rows += [
        (None, " ".join(base_words)),
        (None, " ".join(base_words)),
        (9, "one text"),
        (9, "another text"),
    ]
    conflicting_cols = dict.fromkeys(
        ["id", "row", "kept", "size", "digest"], lit("mine")
    )
    deduped = drop_near_duplicates(
        small_table(spark, rows, DOCS_SCHEMA).withColumns(conflicting_cols)
    )
    expected = [rows[n] + ("mine",) * 5 for n in (1, 3, 4, 5, 6, 8)]
    assert Counter(map(tuple, deduped.collect())) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_docs_df(spark, [])).count() == 0


def test_finds_connected_components_spanning_multiple_tasks(spark):
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(-300, 0)] + [(1000, n) for n in range(700, 1000)]
    edges += [(rng.randrange(1, 600), rng.randrange(1, 600)) for _ in range(300)]
    actual = connected_components(
        small_table(spark, edges, "left long, right long"), 200
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(actual.collect()) == sorted(expected.items())
