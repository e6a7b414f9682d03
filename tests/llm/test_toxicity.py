"""Tests for text deobfuscation and toxicity classification.

All texts in this file, including the insults and their obfuscations, are synthetic test data.
"""

import random
from itertools import product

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
    generate_text,
    generate_words,
)
from yearahead.llm.characters import (
    BOUNDARY,
    N_CONTEXTS,
    N_SYMBOLS,
    from_code_points,
    to_code_points,
)
from yearahead.llm.deobfuscation import Deobfuscator, with_deobfuscated_text
from yearahead.llm.jobs import read_corpus_table, score_toxicity
from yearahead.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    toxicity_score,
    train_toxicity_model,
)
from yearahead.session import small_table

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["idiot", "loser", "stupid", "worthless", "clown", "fool"]
VOCABULARY = [
    *generate_words(400),
    *"you are a good little class well known in room".split(),
]

OBFUSCATION_CASES = {
    "you 1d10t": "you idiot",
    "1o$3r!": "loser!",
    "C10WN, f00l": "clown, fool",
    "stuuuuupid": "stupid",
    "worthlesssss foooool": "worthless fool",
    "you i d i o t.": "you idiot.",
    "s.t.u.p.i.d l-o-s-e-r": "stupid loser",
    "s t u p 1 d c l 0 w n": "stupid clown",
    "id\u200biot": "idiot",
    "$tuuup!d": "stupid",
    "st*p*d f**l": "stupid fool",
    "l#s3r, i*d*i*o*t": "loser, idiot",
    "\N{CYRILLIC SMALL LETTER ES}l\N{GREEK SMALL LETTER OMICRON}wn": "clown",
    "ＩＤＩＯＴ": "idiot",
}


def generate_clean_text(seed: int, n_words: int = 60) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n_words))


@pytest.fixture(scope="module")
def model(spark):
    texts = [generate_clean_text(n) for n in range(900)]
    for n in range(0, 900, 5):
        texts[n] += " " + " ".join(random.Random(n).sample(INSULTS, 1 + n % 3))
    labels = [(n, int(n % 5 == 0)) for n in range(900)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (9999, 1),
    ]
    return train_toxicity_model(
        create_docs_df(spark, texts + EDGE_CASE_TEXTS),
        small_table(spark, labels, LABELS_SCHEMA),
    )


@pytest.fixture(scope="module")
def decoder(model):
    return Deobfuscator(*model.spelling)


def deobfuscate_texts(decoder, texts) -> list[str]:
    return from_code_points(*decoder.restore(pa.array(texts, pa.string()))).to_pylist()


def scores(spark, model, texts) -> list[float]:
    scored_df = create_docs_df(spark, texts).select(
        "doc_id", toxicity_score(spark, model)
    )
    return [score for _, score in sorted(scored_df.collect())]


def test_deobfuscates_leetspeak_spacing_and_repeated_letters(spark, model):
    docs_df = create_docs_df(spark, [*OBFUSCATION_CASES, None]).withColumn(
        "restored", lit(0)
    )
    result_df = with_deobfuscated_text(docs_df, model.spelling).select(
        "text", "restored"
    )
    assert dict(result_df.collect()) == OBFUSCATION_CASES | {None: ""}


def test_preserves_unobfuscated_text(decoder):
    texts = [
        "you are good! a well-known little class, in room 101.",
        "$5 + 3.50 = 1337",
        "漢字 😀",
    ]
    assert deobfuscate_texts(decoder, texts) == texts


def test_preserves_non_latin_scripts_emphasis_and_arithmetic(decoder):
    texts = [
        "сорок сорок, και το",
        "a *good* **class** in c# or #room",
        "2*3 = 6",
        "* good",
    ]
    assert deobfuscate_texts(decoder, texts) == texts


def test_character_model_probabilities_sum_to_one(model):
    context_rows, costs = model.spelling
    in_word_rows = np.setdiff1d(context_rows, context_rows[BOUNDARY])
    np.testing.assert_allclose(
        np.exp(-costs[in_word_rows].astype(float)).sum(axis=1), 1, atol=0.01
    )


@settings(max_examples=150, deadline=None)
@given(st.text("ldo10$.!*", min_size=1, max_size=6))
def test_viterbi_finds_minimum_cost_path(model, decoder, text):
    code_points, bounds = to_code_points(pa.array([text]))
    candidates, costs = decoder._lattice(code_points, bounds)
    candidate_costs = [
        {candidate: cost for candidate, cost in zip(*row) if np.isfinite(cost)}
        for row in zip(candidates.tolist(), costs.tolist())
    ]

    def compute_path_cost(path) -> float:
        total = sum(
            choices[candidate] for choices, candidate in zip(candidate_costs, path)
        )
        context = 0
        for symbol in [
            *(
                int(decoder.symbols[code_point])
                for code_point in path
                if code_point < 128
            ),
            BOUNDARY,
        ]:
            total += float(model.spelling.costs[model.spelling.rows[context], symbol])
            context = (context * N_SYMBOLS + symbol) % N_CONTEXTS if symbol else 0
        return total

    best_path = decoder._viterbi(candidates, costs, bounds).tolist()
    assert compute_path_cost(best_path) == pytest.approx(
        min(map(compute_path_cost, product(*candidate_costs)))
    )


@settings(max_examples=100, deadline=None)
@given(st.lists(st.text("aio1 .!*\néα") | st.none(), max_size=6))
def test_batch_deobfuscation_matches_per_text_results(decoder, texts):
    assert deobfuscate_texts(decoder, texts) == [
        deobfuscate_texts(decoder, [text])[0] for text in texts
    ]


def test_obfuscated_and_plain_insults_have_equal_scores(spark, model):
    obfuscated_texts, plain_texts = (
        [f"{generate_clean_text(1)} {suffix}" for suffix in suffixes]
        for suffixes in zip(*OBFUSCATION_CASES.items())
    )
    actual = scores(spark, model, obfuscated_texts)
    assert actual == scores(spark, model, plain_texts) and min(actual) >= 0.7
    assert (
        max(
            scores(
                spark, model, [generate_clean_text(seed) for seed in range(1000, 1200)]
            )
        )
        < 0.7
    )


def test_scores_edge_case_and_long_texts_without_truncation(spark, model):
    long_text = generate_clean_text(0, 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a1" * 50_000,
        long_text,
        f"{long_text} {' '.join(INSULTS)}",
    ]
    actual = scores(spark, model, texts)
    assert all(0 <= score <= 1 for score in actual)
    assert actual[0] == actual[1] < 0.7 and actual[-2] < actual[-1]


def test_drop_toxic_preserves_clean_rows(spark, model):
    rows = [
        (1, generate_clean_text(1)),
        (1, generate_clean_text(1)),
        (None, None),
        (2, "you stupid 1d10t"),
    ]
    docs_df = small_table(spark, rows, DOCS_SCHEMA).withColumn("score", lit("mine"))
    assert drop_toxic(docs_df, model).collect() == docs_df.collect()[:3]


def test_model_save_and_load_preserves_scores(spark, model, tmp_path):
    model.save(spark, str(tmp_path))
    loaded_model = ToxicityModel.load(spark, str(tmp_path))
    texts = [*OBFUSCATION_CASES, *EDGE_CASE_TEXTS]
    assert scores(spark, loaded_model, texts) == scores(spark, model, texts)


def test_training_handles_empty_and_single_class_data(spark, tmp_path):
    empty_model = train_toxicity_model(
        create_docs_df(spark, []), small_table(spark, [], LABELS_SCHEMA)
    )
    empty_model.save(spark, str(tmp_path))
    assert scores(spark, ToxicityModel.load(spark, str(tmp_path)), ["1d10t"]) == [0.5]
    assert scores(spark, empty_model, [None, "1d10t"]) == [0.5, 0.5]
    assert scores(spark, empty_model, []) == []
    docs_df = create_docs_df(spark, [None, "", generate_text(9)])
    single_class_model = train_toxicity_model(
        docs_df, small_table(spark, [(0, 0), (2, 0)], LABELS_SCHEMA)
    )
    assert max(scores(spark, single_class_model, [None, "1d10t"])) < 0.5


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, large_dir):
    labels_df = read_corpus_table(spark, large_dir, "labels")
    held_out_pdf = (
        score_toxicity(spark, large_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert held_out_pdf[held_out_pdf.toxic == 1].predicted.mean() > 0.85
    assert held_out_pdf[held_out_pdf.toxic == 0].predicted.mean() < 0.005


def test_held_out_labels_do_not_leak_into_scores(spark, tiny_dir, tmp_path):
    scored_df = score_toxicity(spark, tiny_dir)
    labels_df = read_corpus_table(spark, tiny_dir, "labels").join(scored_df, "doc_id")
    flipped_labels_df = labels_df.selectExpr(
        "doc_id", "IF(held_out, 1 - toxic, toxic) AS toxic"
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = read_corpus_table(spark, tiny_dir, "documents").drop("lang", "source")
    docs_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(score_toxicity(spark, str(tmp_path)), scored_df)
