"""Tests that fingerprints give unbiased Jaccard similarity estimates, even for short texts."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    jaccard,
    generate_text,
    generate_words,
)
from tests.test_query_plans import get_query_plan
from yearahead.llm.fingerprints import Fingerprinter, with_fingerprints
from yearahead.session import small_table


def estimate_similarities(
    spark, pairs, fingerprinter: Fingerprinter = Fingerprinter()
) -> np.ndarray:
    df = small_table(spark, pairs, "a string, b string").repartition(1)
    df = df.withColumns({column: fingerprinter.fingerprint(column) for column in "ab"})
    return np.array(
        [row[0] for row in df.select(fingerprinter.likeness("a", "b")).collect()]
    )


@pytest.mark.parametrize("bits", [1, 8])
@pytest.mark.parametrize("n_words, shift", [(7, 1), (34, 10), (604, 60)])
def test_jaccard_estimates_are_unbiased(spark, n_words, shift, bits):
    word_lists = [generate_words(n_words + shift, seed) for seed in range(200)]
    pairs = [
        (" ".join(words[shift:]), " ".join(words[:n_words])) for words in word_lists
    ]
    errors = estimate_similarities(spark, pairs, Fingerprinter(bits=bits)) - [
        jaccard(*pair) for pair in pairs
    ]
    assert abs(errors.mean()) < 0.02 and errors.std() < 0.1


def test_hash_collisions_do_not_inflate_similarity_of_unrelated_texts(spark):
    pairs = [
        (generate_text(n, seed), generate_text(n, seed + 500))
        for n in (2, 200)
        for seed in range(300)
    ]
    estimates = estimate_similarities(spark, pairs, Fingerprinter(bits=4))
    assert estimates.min() == 0 and estimates.mean() < 0.02 and estimates.max() < 0.15


def test_equal_word_sequences_have_equal_fingerprints(spark):
    pairs = [
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS),
        (None, " \n"),
        ("A  b\tC", "a b c"),
    ]
    assert (estimate_similarities(spark, pairs) == 1).all()


def test_long_texts_are_not_truncated(spark):
    prefix = generate_text(50_000)
    (estimate,) = estimate_similarities(
        spark,
        [
            (
                f"{prefix} {generate_text(50_000, 1)}",
                f"{prefix} {generate_text(50_000, 2)}",
            )
        ],
    )
    assert estimate == pytest.approx(1 / 3, abs=0.12)


def test_preserves_rows_and_columns_without_python_udfs(spark):
    docs = create_docs_df(spark, EDGE_CASE_TEXTS * 2).withColumns(
        {"fingerprint": lit(1), "x": lit(2)}
    )
    df = with_fingerprints(docs, Fingerprinter(n_bins=64, bits=2))
    assert [(len(row.fingerprint), row.x) for row in df.collect()] == [
        (16, 2)
    ] * docs.count()
    assert "Python" not in get_query_plan(df) and "Arrow" not in get_query_plan(df)
    assert with_fingerprints(create_docs_df(spark, [])).count() == 0


def test_null_fingerprint_gives_null_similarity(spark):
    df = small_table(spark, [(bytes(128), None)], "a binary, b binary")
    assert df.select(Fingerprinter().likeness("a", "b")).first()[0] is None


@pytest.mark.parametrize(
    "settings", [{"n_bins": 100}, {"bits": 3}, {"shingle_words": 0}]
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        Fingerprinter(**settings)
