"""Batch tokenization of full texts using a Hugging Face ``tokenizers`` definition file."""

from __future__ import annotations

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from yearahead.llm.arrays import to_binary_array, flatten, lengths_to_offsets

CHUNK_BYTES = 4 << 20
_CACHED_WORDS = 1_000_000
_WORDS_PER_CALL = 256


def read_tokenizer(path: str | None = None) -> str:
    """The JSON text of a tokenizer; by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    file = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    return file.read_text(encoding="utf-8")


def _never_merges_words(settings: dict) -> bool:
    """Return whether a space after a non-whitespace character always starts a new token."""
    pre_tokenizer = settings["pre_tokenizer"] or {}
    model = settings["model"]
    return (
        settings["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and all(
            token["content"].isascii()
            and not (" " in token["content"] or token["lstrip"] or token["rstrip"])
            for token in settings["added_tokens"]
        )
    )


class BatchEncoder:
    """Encodes batches of texts to the same ids that ``tokenizers`` returns for each full text.

    Byte-level tokenizers encode words independently, so ids are cached per word and only cache
    misses reach the library, which is several times faster. Other tokenizers encode the full texts.
    """

    def __init__(self, definition: str, end_id: int) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _never_merges_words(json.loads(definition))
        self._end_id = end_id

        vocabulary = self._tokenizer.get_vocab()
        self.max_id = max(end_id, *vocabulary.values())
        self._token_bytes = np.zeros(self.max_id + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._words = self._word_ids = pa.array([], pa.binary())

        # Lookup table of possible whitespace, indexed by a character's last two UTF-8 bytes.
        self._blank = np.zeros((256, 256), bool)
        self._blank[:, : ord(" ") + 1] = True
        for character in filter(str.isspace, map(chr, range(0x80, 0x3001))):
            self._blank[tuple(character.encode()[-2:])] = True

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat uint32 token ids and per-text offsets, appending the end id to each text."""
        ids, offsets = (
            self._word_by_word(texts) if self._by_word else self._whole(texts)
        )
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _library_ids(self, inputs: list, split: bool) -> list[np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        encodings = (
            encode([sequence], split, add_special_tokens=False)[0]
            for sequence in inputs
        )
        return [np.array(encoding.ids, np.uint32) for encoding in encodings]

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = self._library_ids(texts.fill_null("").to_pylist(), split=False)
        return np.concatenate([np.empty(0, np.uint32), *ids]), lengths_to_offsets(
            [*map(len, ids)]
        )

    def _word_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten(texts)
        is_boundary = np.append(data == ord(" "), True)
        spaces = np.flatnonzero(is_boundary[1:-1]) + 1
        is_boundary[spaces[self._blank[data[spaces - 2], data[spaces - 1]]]] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        words = to_binary_array(data, boundaries).dictionary_encode()
        cache_idx = self._remember(words.dictionary)
        ids, word_offsets = flatten(
            self._word_ids.take(cache_idx).take(words.indices), np.uint32
        )
        return ids, word_offsets[np.searchsorted(boundaries, offsets)]

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of distinct ``words``, encoding and caching any misses."""
        if len(self._words) > _CACHED_WORDS or self._words.nbytes > 32 * _CACHED_WORDS:
            # Frequent words are cached early, so evict the newer half.
            half = len(self._words) // 2
            self._words, self._word_ids = self._words[:half], self._word_ids[:half]
        hits = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[hits[hits >= 0]] = np.flatnonzero(hits >= 0)
        if len(misses := words.filter(cache_idx < 0)):
            cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(misses))
            self._words = pa.concat_arrays([self._words, misses])
            self._word_ids = pa.concat_arrays(
                [self._word_ids, self._encode_words(misses)]
            )
        return cache_idx

    def _encode_words(self, words: pa.Array) -> pa.Array:
        texts = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        batches = [
            texts[i : i + _WORDS_PER_CALL]
            for i in range(0, len(texts), _WORDS_PER_CALL)
        ]
        ids = np.concatenate(self._library_ids(batches, split=True))
        byte_offsets = lengths_to_offsets(self._token_bytes[ids])
        return to_binary_array(ids, np.searchsorted(byte_offsets, flatten(words)[1]))
