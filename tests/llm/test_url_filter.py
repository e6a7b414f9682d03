"""Tests for rule-based URL filtering and the fallback tree model trained on labelled URLs."""

import random

import pytest
from pyspark.sql.functions import expr, lit

from tests.compare import assert_same_rows
from tests.llm.corpus import run_corpus_sql, generate_words
from yearahead.llm.jobs import URL_RULES, filter_urls, read_corpus_table
from yearahead.llm.sql import URL_RULE_MATCHES_SQL
from yearahead.llm.url_filter import (
    UrlModel,
    classify_urls,
    extract_lexical_features,
    train_url_model,
    with_rule_matches,
)
from yearahead.session import small_table

LABELLED_URLS_SCHEMA = "url string, blocked boolean"

# All URLs in this file are synthetic.
RULE_CASES = [
    (
        "http://M.Example.ORG/en/12?x=/#y",
        "m.example.org",
        "/en/12",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
    ("http://notexample.org/es/1", "notexample.org", "/es/1", "org/", "allow"),
    ("http://example.org/ES/1", "example.org", "/ES/1", "org/", "allow"),
    ("http://example.org?to=/es/", "example.org", "", None, None),
    ("x://com/de/http://a.org/", "com", "/de/http://a.org/", "com/de/", "block"),
    ("http://É.example.com:80/fr/\n", "É.example.com:80", "/fr/\n", None, None),
    ("example.org/es/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def generate_labelled_urls(n: int, seed: int) -> list[tuple]:
    """Generate (url, blocked) rows: benign pages, and blocked trackers, random hosts and downloads."""
    rng, rows = random.Random(seed), []
    for host, page in zip(generate_words(n, seed), generate_words(n, seed + 1)):
        token = f"{rng.getrandbits(64):x}"
        blocked_urls = [
            f"http://{host}.example/{page}?a={token[:3]}&b=1&c=2&d=3",
            f"http://{token}.example/{page}",
            f"http://{host}.example/{page}.exe",
        ]
        allowed_url = f"http://{host}.example/{page}" + rng.choice(
            ["", ".htm", "/2020/1", "?page=2"]
        )
        rows.append(
            (rng.choice(blocked_urls), True)
            if rng.random() < 0.4
            else (allowed_url, False)
        )
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *generate_labelled_urls(1500, seed=0),
        (None, False),
        ("http://unlabelled.example/", None),
    ]
    return train_url_model(
        small_table(spark, rows, LABELLED_URLS_SCHEMA), max_rows=1000, n_trees=5
    )


def test_longest_matching_rule_takes_precedence(spark):
    pages_df = small_table(spark, [case[:1] for case in RULE_CASES], "url string")
    assert [
        tuple(row) for row in with_rule_matches(pages_df, URL_RULES).collect()
    ] == RULE_CASES


def test_lexical_features_match_hand_computed_values(spark):
    features = extract_lexical_features(lit("a://b-1.b-1./x/22?k=v&w"))
    actual = spark.range(1).withColumns(features).drop("id", "entropy").first().asDict()
    assert actual == {
        "length": 23,
        "host_length": 8,
        "path_length": 5,
        "host_depth": 2,
        "path_depth": 2,
        "host_hyphens": 2,
        "digit_ratio": 4 / 23,
        "host_entropy": 2.0,
        "n_parameters": 2,
    }


def test_classifies_unseen_urls_accurately(spark, model):
    classified_df = classify_urls(
        small_table(spark, generate_labelled_urls(500, seed=9), LABELLED_URLS_SCHEMA),
        model,
    )
    assert classified_df.filter("blocked = (verdict = 'block')").count() >= 490


def test_save_overwrites_previous_model_and_preserves_predictions(
    spark, model, tmp_path
):
    pages_df = small_table(
        spark, generate_labelled_urls(50, seed=9), LABELLED_URLS_SCHEMA
    )
    for saved_model in (model, UrlModel(model.suffixes.limit(0), block_rate=1.0)):
        saved_model.save(spark, str(tmp_path))
        loaded_model = UrlModel.load(spark, str(tmp_path))
        assert_same_rows(
            classify_urls(pages_df, loaded_model), classify_urls(pages_df, saved_model)
        )


def test_classifies_edge_case_long_and_duplicate_urls(spark, model):
    urls = [case[:1] for case in RULE_CASES] * 2 + [
        ("http://a.example/" + "é7/" * 50_000,)
    ]
    conflicting_cols = ["row", "features", "probability", "key", "fit", "Verdict"]
    pages_df = small_table(spark, urls, "url string").withColumns(
        dict.fromkeys(conflicting_cols, lit(1))
    )
    rows = classify_urls(pages_df, model, URL_RULES).collect()
    rule_verdicts = {url: verdict for url, *_, verdict in RULE_CASES if verdict}
    assert len(rows) == len(urls) and {row[1:6] for row in rows} == {(1,) * 5}
    for row in rows:
        assert 0 <= row.block_score <= 1
        assert row.verdict == rule_verdicts.get(
            row.url, "block" if row.block_score > 0.5 else "allow"
        )
    assert classify_urls(pages_df.limit(0), model).count() == 0


@pytest.mark.parametrize("labels, verdict", [([], "allow"), ([("u", True)], "block")])
def test_empty_or_single_class_training_data_gives_constant_verdict(
    spark, labels, verdict
):
    model = train_url_model(small_table(spark, labels, LABELLED_URLS_SCHEMA))
    assert (
        classify_urls(small_table(spark, [("v",)], "url string"), model).first().verdict
        == verdict
    )


def test_job_rules_match_reference_sql_and_model_agrees_with_rules(spark, small_dir):
    classified_df = filter_urls(spark, small_dir)
    expected = run_corpus_sql(
        URL_RULE_MATCHES_SQL, pages=read_corpus_table(spark, small_dir, "pages")
    )
    rule_verdicts_df = classified_df.withColumn(
        "verdict", expr("IF(rule IS NULL, NULL, verdict)")
    )
    assert_same_rows(rule_verdicts_df.drop("block_score"), expected)
    agreement_expr = "avg(int((block_score > 0.5) = (verdict = 'block')))"
    assert rule_verdicts_df.selectExpr(agreement_expr).first()[0] > 0.9
