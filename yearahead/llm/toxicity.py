"""Toxicity scoring of deobfuscated text.

The model learns a lexicon from labelled, deobfuscated texts: the words and stems that are strongly
overrepresented in toxic documents. A logistic regression maps the precision and density of a
text's lexicon matches to a probability. It is fitted on leave-one-out lexicon counts, so that
training features are computed as they would be for unseen texts.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col

from yearahead.llm.arrays import (
    to_list_array,
    flatten,
    parent_indices,
    iter_chunks,
    extract_runs,
)
from yearahead.llm.characters import (
    BOUNDARY,
    CHUNK_BYTES,
    CharacterModel,
    from_code_points,
    to_code_points,
    build_symbol_table,
    train_character_model,
)
from yearahead.llm.deobfuscation import Deobfuscator, with_deobfuscated_text
from yearahead.llm.frames import (
    bounded_sample,
    cache_per_worker,
    limit_arrow_batch_size,
)
from yearahead.llm.shingles import min_shingle_hash
from yearahead.session import materialize
from yearahead.sources import filesystem

THRESHOLD = 0.7

_MODEL_FILE = "model.npz"
_STEM_LENGTHS = (4, 5, 7)
_MAX_TERM_LENGTH = 64

# The features are text length, the highest word precisions, and the number of words per page that
# reach each precision level. Words below the noise level are ignored.
_N_STRONGEST = 3
_WORDS_PER_PAGE = 200
_NOISE_LEVEL = 0.1
_PRECISION_LEVELS = (0.35, 0.6, 0.8, 0.95)
_N_FEATURES = 1 + _N_STRONGEST + len(_PRECISION_LEVELS)

# Pseudo-count for smoothing a term's precision towards the base rate of toxic examples.
_PRIOR_USES = 5.0
_RIDGE = 0.1


class _WordOccurrences(NamedTuple):
    """Occurrence counts (``times``) per ``(text, word)`` pair, and each word's ``terms``.

    ``terms`` holds one array of full words, followed by one array per stem length.
    """

    text: np.ndarray
    word: np.ndarray
    times: np.ndarray
    terms: list[pa.Array]

    @classmethod
    def of(
        cls, code_points: np.ndarray, offsets: np.ndarray, symbols: np.ndarray
    ) -> _WordOccurrences:
        words, word_offsets = extract_runs(
            code_points, offsets, symbols.take(code_points, mode="clip") != BOUNDARY
        )
        words = words.dictionary_encode()
        terms = [from_code_points(*flatten(words.dictionary, np.uint32))]
        for length in _STEM_LENGTHS:
            stems = pc.utf8_slice_codeunits(terms[0], 0, length)
            wildcard_stems = pc.binary_join_element_wise(stems, "", "*")
            terms.append(pc.if_else(pc.equal(stems, terms[0]), None, wildcard_stems))
        pair_keys = parent_indices(word_offsets) << 32 | words.indices.to_numpy()
        pair_keys, counts = np.unique(pair_keys, return_counts=True)
        return cls(pair_keys >> 32, pair_keys & 2**32 - 1, counts, terms)


def _count_terms(examples: DataFrame) -> DataFrame:
    """Count each term in toxic and clean examples. Each distinct word counts once per example."""
    symbols = build_symbol_table()

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches, CHUNK_BYTES, "restored"):
            occurrences = _WordOccurrences.of(
                *to_code_points(batch["restored"]), symbols
            )
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[occurrences.text]
            counts = {
                name: np.bincount(
                    occurrences.word[mask], minlength=len(occurrences.terms[0])
                )
                for name, mask in (("n_toxic", is_toxic), ("n_clean", ~is_toxic))
            }
            for terms in occurrences.terms:
                yield pa.record_batch({"term": terms} | counts).drop_null()

    partial_counts = examples.mapInArrow(
        count_batches, "term string, n_toxic long, n_clean long"
    )
    return partial_counts.groupBy("term").agg(
        *(F.sum(n).alias(n) for n in ("n_toxic", "n_clean"))
    )


@dataclass(frozen=True)
class Lexicon:
    """``terms`` with their ``n_toxic`` and ``n_clean`` counts. Stems end in ``*``."""

    terms: pa.Table
    toxic_share: float

    def _precision(
        self, occurrences: _WordOccurrences, labels: np.ndarray | None
    ) -> np.ndarray:
        """Return each occurrence's highest term precision, rescaled from [base rate, 1] to [0, 1]."""
        max_precision = np.full(len(occurrences.word), self.toxic_share)
        for terms in occurrences.terms:
            term_idx = (
                pc.index_in(terms, self.terms["term"])
                .fill_null(-1)
                .to_numpy()[occurrences.word]
            )
            matches = np.flatnonzero(term_idx >= 0)
            text_idx = occurrences.text[matches]
            term_idx = term_idx[matches]
            n_toxic = self.terms["n_toxic"].to_numpy()[term_idx]
            n_total = self.terms["n_clean"].to_numpy()[term_idx] + n_toxic
            if labels is not None:
                pair_keys = text_idx << 32 | term_idx
                _, pair_idx, pair_counts = np.unique(
                    pair_keys, return_inverse=True, return_counts=True
                )
                n_toxic = n_toxic - pair_counts[pair_idx] * labels[text_idx]
                n_total = n_total - pair_counts[pair_idx]
            precision = (n_toxic + _PRIOR_USES * self.toxic_share) / (
                n_total + _PRIOR_USES
            )
            max_precision[matches] = np.maximum(max_precision[matches], precision)
        return (max_precision - self.toxic_share) / max(1 - self.toxic_share, 1e-9)

    def features(
        self,
        code_points: np.ndarray,
        offsets: np.ndarray,
        symbols: np.ndarray,
        labels: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return one feature row per text, using leave-one-out counts if ``labels`` is given."""
        occurrences = _WordOccurrences.of(code_points, offsets, symbols)
        n_texts = len(offsets) - 1
        precision = self._precision(occurrences, labels)
        matches = np.flatnonzero(precision > _NOISE_LEVEL)
        matches = matches[np.lexsort((-precision[matches], occurrences.text[matches]))]
        text_idx, counts, precision = (
            occurrences.text[matches],
            occurrences.times[matches],
            precision[matches],
        )

        rank = np.arange(len(text_idx)) - np.searchsorted(text_idx, text_idx)
        top_scores = np.zeros((n_texts, _N_STRONGEST))
        is_top = rank < _N_STRONGEST
        top_scores[text_idx[is_top], rank[is_top]] = -np.log1p(-precision[is_top])
        n_pages = (
            0.1
            + np.bincount(occurrences.text, occurrences.times, n_texts)
            / _WORDS_PER_PAGE
        )
        densities = [
            np.log1p(
                np.bincount(text_idx, counts * (precision >= level), n_texts) / n_pages
            )
            for level in _PRECISION_LEVELS
        ]
        return np.column_stack([np.log(n_pages), top_scores, *densities])


def _predict_probability(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh((weights[0] + (features * weights[1:]).sum(axis=1)) / 2)


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit ridge logistic regression with damped Newton steps. The first weight is the intercept."""
    inputs = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(inputs.shape[1])
    penalty = _RIDGE * np.eye(inputs.shape[1])
    for _ in range(100):
        probabilities = _predict_probability(features, weights)
        hessian = (inputs.T * (probabilities * (1 - probabilities))) @ inputs + penalty
        step = np.linalg.solve(
            hessian, inputs.T @ (labels - probabilities) - penalty @ weights
        )
        weights += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return weights


@dataclass(frozen=True)
class ToxicityModel:
    """A character model of the corpus, a lexicon of toxic terms and logistic regression weights."""

    spelling: CharacterModel
    lexicon: Lexicon
    weights: np.ndarray

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model as a new version in ``folder`` for scoring future corpora."""
        terms, buffer = self.lexicon.terms, io.BytesIO()
        np.savez_compressed(
            buffer,
            **self.spelling._asdict(),
            term=np.array(terms["term"].to_pylist(), str),
            n_toxic=terms["n_toxic"].to_numpy(),
            n_clean=terms["n_clean"].to_numpy(),
            toxic_share=self.lexicon.toxic_share,
            weights=self.weights,
        )
        with filesystem.new_version(spark, folder) as version_dir:
            filesystem.write_bytes(
                spark, f"{version_dir}/{_MODEL_FILE}", buffer.getvalue()
            )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ToxicityModel:
        """Load the latest model version from ``folder``."""
        path = f"{filesystem.latest_version(spark, folder)}/{_MODEL_FILE}"
        arrays = np.load(io.BytesIO(filesystem.read_bytes(spark, path)))
        terms = pa.table(
            {name: arrays[name] for name in ("term", "n_toxic", "n_clean")}
        )
        char_model = CharacterModel(arrays["rows"], arrays["costs"])
        return cls(
            char_model, Lexicon(terms, float(arrays["toxic_share"])), arrays["weights"]
        )


def _examples(
    docs: DataFrame, labels: DataFrame, char_model: CharacterModel, n: int
) -> DataFrame:
    """Sample up to ``n`` labelled texts, drop most near-duplicates and deobfuscate the rest."""
    labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    labels = materialize(
        labels.dropna().join(docs.select("doc_id").distinct(), "doc_id")
    )
    sampled_labels = broadcast(bounded_sample(labels, n, "doc_id"))
    labelled = docs.select("doc_id", col("text").cast("string")).join(
        sampled_labels, "doc_id"
    )
    # Duplicates of one toxic text would make all of its rare words look toxic. Near-duplicates
    # usually share their minimum shingle hash, so deduplicate on that.
    duplicate_groups = labelled.groupBy(
        "toxic", min_shingle_hash("text").alias("family")
    )
    deduplicated = duplicate_groups.agg(F.min("text").alias("text"))
    return materialize(
        with_deobfuscated_text(deduplicated, char_model).select(
            "restored", "toxic", "family"
        )
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_terms: int = 100_000,
) -> ToxicityModel:
    """Train a toxicity model from ``(doc_id, text)`` rows and ``(doc_id, toxic)`` labels.

    The character model is trained on all documents. The classifier is fitted on at most
    ``max_examples`` labelled documents, and its lexicon has at most ``max_terms`` entries. Null
    labels and labels with no matching document are ignored, and a document with conflicting labels
    is treated as toxic. Without any labels, every score is 0.5.
    """
    char_model = train_character_model(docs)
    symbols = build_symbol_table()
    examples = _examples(docs, labels, char_model, max_examples)
    base_rate = examples.agg(avg(col("toxic").cast("double"))).first()[0] or 0.0
    n_toxic = col("n_toxic")
    n_total = col("n_toxic") + col("n_clean")
    lift = (n_toxic - base_rate * n_total) / (n_total + _PRIOR_USES)
    term_counts = _count_terms(examples).filter(F.length("term") <= _MAX_TERM_LENGTH)
    candidates = term_counts.filter(lift > (1 - base_rate) * _NOISE_LEVEL / 2)
    terms = (
        candidates.orderBy(lift.desc(), "term")
        .limit(max_terms)
        .toArrow()
        .combine_chunks()
    )
    get_lexicon = cache_per_worker(docs.sparkSession, Lexicon, terms, base_rate)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches, CHUNK_BYTES, "restored"):
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
            batch_features = get_lexicon().features(
                *to_code_points(batch["restored"]), symbols, is_toxic
            )
            yield batch.set_column(0, "features", to_list_array(batch_features))

    training_data = examples.mapInArrow(
        extract_features, "features array<double>, toxic boolean, family long"
    )
    training_data = (
        training_data.orderBy("family", "toxic").limit(max_examples).toArrow()
    )
    features = (
        pc.list_flatten(training_data["features"]).to_numpy().reshape(-1, _N_FEATURES)
    )
    weights = _fit_logistic_regression(features, training_data["toxic"].to_numpy())
    return ToxicityModel(char_model, Lexicon(terms, base_rate), weights)


def toxicity_score(
    spark: SparkSession, model: ToxicityModel, text_col: str = "text"
) -> Column:
    """Return the probability, from 0 to 1, that each text is toxic. Requires no shuffle.

    Texts are never truncated. The score depends only on the text, so identical texts score the
    same. A null is treated as an empty string.
    """
    limit_arrow_batch_size(spark)
    get_deobfuscator = cache_per_worker(spark, Deobfuscator, *model.spelling)
    weights = model.weights
    get_lexicon = cache_per_worker(
        spark, Lexicon, model.lexicon.terms, model.lexicon.toxic_share
    )

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_chunks(batches, CHUNK_BYTES):
            features = get_lexicon().features(
                *get_deobfuscator().restore(texts), get_deobfuscator().symbols
            )
            yield pa.array(_predict_probability(features, weights))

    return score(col(text_col).cast("string"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows whose ``text`` scores below ``threshold``, preserving duplicates and all columns."""
    return docs.filter(toxicity_score(docs.sparkSession, model) < threshold)
