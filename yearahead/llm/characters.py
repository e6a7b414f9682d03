"""Conversion between text and code point arrays, and a character n-gram language model."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from string import ascii_lowercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from yearahead.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    parent_indices,
    iter_chunks,
)
from yearahead.llm.frames import limit_arrow_batch_size

CHUNK_BYTES = 2 << 20

# The model's alphabet: the word boundary, a-z with accents removed, and any other letter.
BOUNDARY, N_SYMBOLS = 0, 28
NGRAM_ORDER = 5
N_CONTEXTS = N_SYMBOLS ** (NGRAM_ORDER - 1)

_PLAIN_WORD_PATTERN = r"""^["'(]*\pL+[.,;:!?"')]*$"""


def build_symbol_table() -> np.ndarray:
    """Map each Basic Multilingual Plane code point to a symbol. Look up with ``mode="clip"``."""

    def to_symbol(char: str) -> int:
        if not char.isalpha():
            return BOUNDARY
        return ascii_lowercase.find(unicodedata.normalize("NFD", char)[0]) % 27 + 1

    return np.array(
        [to_symbol(chr(code_point)) for code_point in range(1 << 16)], np.uint8
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and offsets of the lowercased texts, replacing invalid UTF-8."""
    raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    lowercased = [text.decode(errors="replace").lower() for text in raw_texts]
    code_points = np.frombuffer("".join(lowercased).encode("utf-32-le"), np.uint32)
    return code_points, lengths_to_offsets([*map(len, lowercased)])


def from_code_points(code_points: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert code points and offsets back to an Arrow string array."""
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    return to_binary_array(data, byte_offsets[offsets]).cast(pa.string())


def _count_char_ngrams(texts: pa.Array, symbol_table: np.ndarray) -> pa.Table:
    """Count character n-grams in plain words only, to avoid learning obfuscated spellings."""
    tokens = pc.value_counts(pc.ascii_split_whitespace(texts).flatten())
    tokens = tokens.filter(
        pc.match_substring_regex(tokens.field("values"), _PLAIN_WORD_PATTERN)
    )
    chars, offsets = to_code_points(
        pc.binary_join_element_wise(tokens.field("values"), "", " ")
    )
    word_idx = parent_indices(offsets)
    counts = tokens.field("counts").to_numpy().copy()
    symbols = symbol_table.take(chars, mode="clip").astype(np.int32)
    is_triple = (
        (chars[2:] == chars[1:-1])
        & (chars[2:] == chars[:-2])
        & (symbols[2:] != BOUNDARY)
    )
    counts[word_idx[2:][is_triple]] = 0

    ngrams = symbols.copy()
    in_word = np.ones(len(symbols), bool)
    for lag in range(1, NGRAM_ORDER):
        lagged = np.roll(symbols, lag)
        in_word &= lagged != BOUNDARY
        ngrams += lagged * in_word * N_SYMBOLS**lag
    ngram_counts = pa.table({"gram": ngrams, "n": counts[word_idx]}).filter(
        (ngrams > 0) & (counts[word_idx] > 0)
    )
    return ngram_counts.group_by("gram", use_threads=False).aggregate([("n", "sum")])


class CharacterModel(NamedTuple):
    """N-gram model where ``costs[rows[context], symbol]`` is ``-log P(symbol | context)``.

    A context is up to four symbols since the last word boundary, encoded in base ``N_SYMBOLS``.
    The fixed alphabet limits the model to 40 MB regardless of corpus size.
    """

    rows: np.ndarray
    costs: np.ndarray

    @classmethod
    def from_counts(cls, ngrams: np.ndarray, counts: np.ndarray) -> CharacterModel:
        """Build a model from n-gram counts using interpolated Witten-Bell smoothing."""
        rows = np.zeros(1, np.int32)
        probs = np.full((1, N_SYMBOLS), 1 / N_SYMBOLS, np.float32)
        for length in range(NGRAM_ORDER):
            contexts, context_idx = np.unique(
                ngrams // N_SYMBOLS % N_SYMBOLS**length, return_inverse=True
            )
            symbol_counts = np.zeros((len(contexts), N_SYMBOLS), np.float32)
            np.add.at(
                symbol_counts,
                (context_idx, ngrams % N_SYMBOLS),
                counts.astype(np.float32),
            )
            n_distinct = (symbol_counts > 0).sum(
                axis=1, keepdims=True, dtype=np.float32
            )
            rows = np.tile(rows, N_SYMBOLS**length // len(rows))
            smoothed = symbol_counts + n_distinct * probs[rows[contexts]]
            rows[contexts] = len(probs) + np.arange(len(contexts))
            probs = np.vstack([probs, smoothed / smoothed.sum(axis=1, keepdims=True)])
        costs = -np.log(np.maximum(probs, 1e-30)).astype(np.float16)
        costs[rows[BOUNDARY], BOUNDARY] = 0
        return cls(rows, costs)


def train_character_model(docs: DataFrame) -> CharacterModel:
    """Train a character model on ``text``. A corpus with no words yields a uniform model."""
    limit_arrow_batch_size(docs.sparkSession)
    symbol_table = build_symbol_table()

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches, 2 * CHUNK_BYTES, "text"):
            yield from _count_char_ngrams(batch["text"], symbol_table).to_batches()

    partial_counts = docs.select(col("text").cast("string")).mapInArrow(
        count_ngrams, "gram int, n_sum long"
    )
    totals = (
        partial_counts.groupBy("gram")
        .agg(F.sum("n_sum").alias("n"))
        .toArrow()
        .sort_by("gram")
    )
    return CharacterModel.from_counts(totals["gram"].to_numpy(), totals["n"].to_numpy())
