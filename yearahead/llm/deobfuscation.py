"""Noisy-channel deobfuscation of leetspeak, homoglyphs, masking, spacing and repeated letters.

Each character can be kept, replaced by a letter that it resembles or masks, or deleted. These
candidates form a lattice, and the most likely path through it under the character model is the
deobfuscated text.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from yearahead.llm.arrays import (
    to_binary_array,
    flatten,
    lengths_to_offsets,
    parent_indices,
    iter_chunks,
    concat_ranges,
)
from yearahead.llm.characters import (
    BOUNDARY,
    N_CONTEXTS,
    N_SYMBOLS,
    CHUNK_BYTES,
    CharacterModel,
    from_code_points,
    to_code_points,
    build_symbol_table,
)
from yearahead.llm.frames import cache_per_worker, limit_arrow_batch_size

# Leetspeak characters, mapped to the letters they can represent.
LEET = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "gq",
    "@": "a",
    "$": "s",
    "€": "e",
    "+": "t",
    "!": "il",
    "|": "li",
}
# Leetspeak characters treated as ordinary punctuation unless a letter or digit follows.
PUNCTUATION = "+!|"
# Characters inserted between letters to obfuscate a word, including invisible ones.
SEPARATORS = " .-_*,~/\xad\u200b\u200c\u200d"
# Cyrillic and Greek letters, mapped to the Latin letters they resemble in lower or upper case.
HOMOGLYPHS = dict(
    zip("авекмнорстухѕіјαβεικνορτυχ", "abekmhopctyxsijabeikvoptux", strict=True)
)
# Full-width letters, which Unicode places at a fixed offset from their ASCII equivalents.
FULL_WIDTH = {chr(ord(letter) + 0xFEE0): letter for letter in ascii_lowercase}
# Characters used to mask one or two vowels within a word, mapped to the letters they can replace.
MASKS = {"*": "aeiou", "#": "aeiou"}

# Channel model costs: the negative log probability of each type of candidate.
_AS_LETTER = 1.0
_AS_HIDDEN_LETTER = 2.0
_AS_SIGN = 4.0
_DROP_IN_PATTERN, _DROP_ALONE = 0.7, 7.0

_DROPPED = np.uint32(0xFFFFFFFF)
_MAX_CHUNK = 256
_CHUNKS_PER_PASS = 4096


def _build_char_mask(chars: str) -> np.ndarray:
    mask = np.zeros(1 << 16, bool)
    mask[[*map(ord, chars)]] = True
    return mask


def _shift_right(values: np.ndarray, n: int = 1) -> np.ndarray:
    return np.concatenate([np.zeros(n, values.dtype), values])[: len(values)]


def _shift_left(values: np.ndarray, n: int = 1) -> np.ndarray:
    return np.concatenate([values, np.zeros(n, values.dtype)])[n:]


class Deobfuscator:
    """Vectorized deobfuscator that decodes each distinct word in a batch of texts once."""

    def __init__(self, rows: np.ndarray, costs: np.ndarray) -> None:
        self._rows, self._costs = rows, costs
        self.symbols = build_symbol_table()
        self._is_leet = _build_char_mask("".join(LEET))
        self._is_spacer = _build_char_mask(SEPARATORS)
        self._is_punctuation = _build_char_mask(PUNCTUATION)
        self._is_mask = _build_char_mask("".join(MASKS))
        self._is_latin = _build_char_mask(ascii_lowercase + "".join(FULL_WIDTH))
        self._is_look_alike = _build_char_mask("".join(HOMOGLYPHS | FULL_WIDTH))
        self._is_stand_in = self._is_leet | self._is_mask | self._is_look_alike
        self._in_word = (self.symbols != BOUNDARY) | self._is_leet
        substitutions = LEET | MASKS | HOMOGLYPHS | FULL_WIDTH
        self._letters = np.zeros(
            (1 << 16, max(map(len, substitutions.values()))), np.uint32
        )
        for char, letters in substitutions.items():
            self._letters[ord(char), : len(letters)] = [*map(ord, letters)]

    def restore(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the code points and offsets of the lowercased, deobfuscated texts."""
        code_points, offsets = to_code_points(texts)
        chunk_offsets = self._chunk_starts(code_points, offsets)
        chunks = to_binary_array(code_points, chunk_offsets).dictionary_encode()
        code_points, starts = flatten(chunks.dictionary, np.uint32)
        restored = code_points.copy()
        lengths = np.diff(starts)

        ambiguous = np.flatnonzero(
            np.diff(lengths_to_offsets(self._has_choice(code_points))[starts])
        )
        ambiguous = ambiguous[np.argsort(lengths[ambiguous])]
        for batch_start in range(0, len(ambiguous), _CHUNKS_PER_PASS):
            batch = ambiguous[batch_start : batch_start + _CHUNKS_PER_PASS]
            positions = concat_ranges(starts[batch], lengths[batch])
            batch_offsets = lengths_to_offsets(lengths[batch])
            restored[positions] = self._viterbi(
                *self._lattice(code_points[positions], batch_offsets), batch_offsets
            )

        keep_mask = restored != _DROPPED
        decoded = to_binary_array(
            restored[keep_mask], lengths_to_offsets(keep_mask)[starts]
        )
        code_points, starts = flatten(decoded.take(chunks.indices), np.uint32)
        return code_points, starts[np.searchsorted(chunk_offsets, offsets)]

    def _chunk_starts(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return chunk offsets, splitting after whitespace except in runs like ``a b c``."""
        # Pad each text with a NUL so that patterns cannot match across text boundaries.
        padded = np.insert(code_points, offsets[1:], 0)
        pad_positions = offsets[1:] + np.arange(len(offsets) - 1)
        in_word = self._in_word.take(padded, mode="clip")
        is_isolated = (
            in_word
            & ~_shift_right(in_word)
            & ~_shift_left(in_word & (padded != ord("!")))
        )
        is_letter_gap = (
            (padded == ord(" ")) & _shift_right(is_isolated) & _shift_left(is_isolated)
        )
        in_spaced_word = is_letter_gap & (
            _shift_right(is_letter_gap, 2) | _shift_left(is_letter_gap, 2)
        )
        is_start = np.append(
            True, np.delete((padded <= ord(" ")) & ~in_spaced_word, pad_positions)
        )
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        for chunk_idx in np.flatnonzero(np.diff(starts) > _MAX_CHUNK):
            is_start[starts[chunk_idx] : starts[chunk_idx + 1] : _MAX_CHUNK] = True
        return np.flatnonzero(is_start)

    def _has_choice(self, code_points: np.ndarray) -> np.ndarray:
        """Flag at least one character in every chunk that has multiple possible decodings."""
        in_word = self._in_word.take(code_points, mode="clip")
        is_separator = (
            self._is_spacer.take(code_points, mode="clip")
            & _shift_right(in_word)
            & _shift_left(in_word)
        )
        is_inner_separator = is_separator & (
            (code_points != ord(" ")) | (_shift_left(code_points, 2) == ord(" "))
        )
        is_repeat = in_word & (code_points == _shift_right(code_points))
        return (
            self._is_stand_in.take(code_points, mode="clip")
            | is_inner_separator
            | is_repeat
        )

    def _lattice(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-character candidates (keep, substitute, delete) and costs (inf if invalid)."""
        chunk_idx = parent_indices(offsets)
        clipped = np.minimum(code_points, 0xFFFF)
        continues_chunk = np.append(False, chunk_idx[1:] == chunk_idx[:-1])

        def lag(flags: np.ndarray) -> np.ndarray:
            return _shift_right(flags) & continues_chunk

        def lead(flags: np.ndarray) -> np.ndarray:
            return _shift_left(flags & continues_chunk)

        is_letter = self.symbols[clipped] != BOUNDARY
        is_punctuation = self._is_punctuation[clipped]
        is_word_char = self._in_word[clipped] & ~is_punctuation
        precedes_word_char = lead(is_word_char) | lead(
            self._is_spacer[clipped] & lead(is_word_char)
        )
        chunk_has_letter = (np.bincount(chunk_idx, is_letter) > 0)[chunk_idx]
        is_leet = (
            self._is_leet[clipped]
            & chunk_has_letter
            & (is_word_char | precedes_word_char)
        )
        in_word = is_letter | is_leet
        is_repeat = (
            in_word & continues_chunk & (code_points == _shift_right(code_points))
        )
        is_separator = self._is_spacer[clipped] & lag(in_word) & lead(in_word)
        is_isolated = in_word & ~lag(in_word) & ~lead(in_word)
        is_elongated = is_repeat & (lag(is_repeat) | lead(is_repeat))
        in_pattern = is_elongated | is_separator & lag(is_isolated) & lead(is_isolated)
        # Assume that a word with no Latin letters is in another script rather than obfuscated.
        chunk_has_latin = (np.bincount(chunk_idx, self._is_latin[clipped]) > 0)[
            chunk_idx
        ]
        is_homoglyph = self._is_look_alike[clipped] & chunk_has_latin
        is_mask = self._is_mask[clipped]
        is_masked_letter = is_mask & lag(in_word | is_mask & lag(in_word))
        is_masked_letter &= lead(in_word | is_mask & lead(in_word))

        n_letters = (
            self._letters[clipped[is_leet | is_homoglyph | is_masked_letter]]
            .any(axis=0)
            .sum()
        )
        letters = self._letters[clipped, :n_letters]
        candidates = np.column_stack(
            [code_points, letters, np.full(len(code_points), _DROPPED)]
        )
        costs = np.full(candidates.shape, np.inf, np.float32)
        costs[:, 0] = _AS_SIGN * (is_leet | is_homoglyph | is_masked_letter)
        for replaceable, cost in (
            (is_leet | is_homoglyph, _AS_LETTER),
            (is_masked_letter, _AS_HIDDEN_LETTER),
        ):
            costs[replaceable, 1:-1] = np.where(
                candidates[replaceable, 1:-1] > 0, cost, np.inf
            )
        costs[is_repeat | is_separator, -1] = _DROP_ALONE
        costs[in_pattern, -1] = _DROP_IN_PATTERN
        return candidates, costs

    def _viterbi(
        self, candidates: np.ndarray, costs: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return each character's candidate on the minimum-cost path through its chunk."""
        symbols = self.symbols.take(candidates, mode="clip")
        is_valid = np.isfinite(costs)
        is_last = np.zeros(len(candidates), bool)
        is_last[offsets[1:] - 1] = True
        pos = offsets[:-1]
        context = np.zeros(len(pos), np.int64)
        path_cost = np.zeros(len(pos))
        backpointers = []
        while len(pos):
            parent, choice = np.nonzero(is_valid[pos])
            pos = pos[parent]
            context = context[parent]
            path_cost = path_cost[parent]
            symbol = symbols[pos, choice]
            emits = candidates[pos, choice] != _DROPPED
            path_cost += (
                costs[pos, choice] + emits * self._costs[self._rows[context], symbol]
            )
            next_context = (
                (context * N_SYMBOLS + symbol) % N_CONTEXTS * (symbol != BOUNDARY)
            )
            context = np.where(emits, next_context, context)
            at_end = is_last[pos]
            path_cost += at_end * self._costs[self._rows[context], BOUNDARY]

            state = pos * N_CONTEXTS + context * ~at_end
            order = np.lexsort((path_cost, state))
            best = order[np.diff(state[order], prepend=-1) != 0]
            active = best[~at_end[best]]
            finished = best[at_end[best]]
            survivors = np.concatenate([active, finished])
            backpointers.append(
                (
                    len(active),
                    parent[survivors],
                    pos[survivors],
                    choice[survivors].astype(np.int8),
                )
            )
            pos = pos[active] + 1
            context = context[active]
            path_cost = path_cost[active]

        decoded = np.empty(len(candidates), np.uint32)
        path_idx = np.empty(0, np.int64)
        for n_active, parent, pos, choice in reversed(backpointers):
            path_idx = np.append(path_idx, np.arange(n_active, len(pos)))
            decoded[pos[path_idx]] = candidates[pos[path_idx], choice[path_idx]]
            path_idx = parent[path_idx]
        return decoded


def with_deobfuscated_text(docs: DataFrame, model: CharacterModel) -> DataFrame:
    """Add ``restored``: the full ``text``, lowercased and deobfuscated, or empty if it is null.

    Numbers are preserved, and Greek or Cyrillic words keep their script. Runs of more than 256
    characters without whitespace are decoded in chunks of that length. All rows and columns are
    preserved, except that an existing ``restored`` column is overwritten.
    """
    limit_arrow_batch_size(docs.sparkSession)
    get_deobfuscator = cache_per_worker(docs.sparkSession, Deobfuscator, *model)

    @arrow_udf("string")
    def deobfuscate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_chunks(batches, CHUNK_BYTES):
            yield from_code_points(*get_deobfuscator().restore(texts))

    return docs.withColumn("restored", deobfuscate(col("text").cast("string")))
