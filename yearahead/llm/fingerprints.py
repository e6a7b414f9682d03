"""Compact MinHash fingerprints for estimating the Jaccard similarity of texts. Runs in the JVM.

This is one-permutation MinHash (Li, Owen and Zhang, 2012) with optimal densification
(Shrivastava, 2017), keeping only the low bits of each minimum (Li and König, 2010).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    array_position,
    bit_count,
    coalesce,
    conv,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from yearahead.llm.frames import WORD_PATTERN, let

# Number of random probes for an empty bin before falling back to a scan of all non-empty bins.
_QUICK_ATTEMPTS = 4


def _index_sequence(n: int | Column) -> Column:
    return sequence(lit(0), lit(n) - 1)


@dataclass(frozen=True)
class Fingerprinter:
    """Computes fingerprints of ``n_bins * bits`` bits from lowercased ``shingle_words``-grams."""

    n_bins: int = 128
    bits: int = 8
    shingle_words: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if self.n_bins < 32 or self.n_bins.bit_count() != 1:
            raise ValueError("n_bins must be a power of two, at least 32")
        if self.bits not in (1, 2, 4, 8, 16) or self.shingle_words < 1:
            raise ValueError(
                "bits must be 1, 2, 4, 8 or 16, and shingle_words at least 1"
            )

    def fingerprint(self, text: str | Column) -> Column:
        """Return a deterministic binary fingerprint of the full text, without truncation.

        A text with too few words is one shingle. Null, empty and blank texts share a fingerprint.
        """
        words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(WORD_PATTERN), 0)
        hashes = let(
            transform(words, lambda word: xxhash64(word)), self._shingle_hashes
        )
        min_hashes = let(sort_array(hashes), self._least_per_bin)
        return let(let(min_hashes, self._densified), self._packed)

    def likeness(self, left: str | Column, right: str | Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts from their fingerprints.

        Corrects for random collisions (one bin in ``2 ** bits``). Null if either input is null.
        """
        low_bit_mask = sum(1 << shift for shift in range(0, 32, self.bits))

        def add_mismatches(acc: Column, idx: Column) -> Column:
            left_word, right_word = (
                conv(F.hex(substring(side, 4 * idx + 1, 4)), 16, 10).cast("long")
                for side in (left, right)
            )

            def flag_mismatched_bins(diff_bits: Column) -> Column:
                shifted = [shiftright(diff_bits, shift) for shift in range(self.bits)]
                return reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(
                    low_bit_mask
                )

            return acc + bit_count(
                let(left_word.bitwiseXOR(right_word), flag_mismatched_bins)
            )

        n_mismatches = aggregate(
            _index_sequence(self.n_bins * self.bits // 32), lit(0), add_mismatches
        )
        estimate = 1 - n_mismatches / (self.n_bins * (1 - 2.0**-self.bits))
        return let(estimate, lambda value: when(value < 0, 0.0).otherwise(value))

    def _shingle_hashes(self, word_hashes: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            shingle = (
                get(word_hashes, start + offset) for offset in range(self.shingle_words)
            )
            return xxhash64(lit(self.seed), *shingle)

        n_shingles = greatest(size(word_hashes) - self.shingle_words + 1, lit(1))
        return transform(_index_sequence(n_shingles), hash_shingle)

    def _bin(self, value: Column) -> Column:
        return shiftrightunsigned(value, 65 - self.n_bins.bit_length()).cast("int")

    def _least_per_bin(self, sorted_hashes: Column) -> Column:
        def is_first_in_bin(value: Column, idx: Column) -> Column:
            return ~self._bin(value).eqNullSafe(self._bin(get(sorted_hashes, idx - 1)))

        return F.filter(sorted_hashes, is_first_in_bin)

    def _densified(self, min_hashes: Column) -> Column:
        """Fill each empty bin from the first non-empty bin in its probe sequence.

        All texts use the same probe sequences. After a few misses, the non-empty bins are ranked
        by hash instead, which is as uniform as further probing but always terminates. Copied values
        are rehashed so that random collisions in their low bits stay independent across bins.
        """

        def fill_empty_bins(nonempty_bins: Column, values: Column) -> Column:
            def get_fill_value(empty_bin: Column) -> Column:
                def hash_with_bin(salt: Column) -> Column:
                    return xxhash64(lit(self.seed), empty_bin, salt)

                probes = [
                    values[self._bin(hash_with_bin(lit(~n)))]
                    for n in range(_QUICK_ATTEMPTS)
                ]
                ranks = transform(
                    nonempty_bins,
                    lambda bin_: shiftleft(hash_with_bin(bin_), 32) + bin_,
                )
                fallback_bin = array_min(ranks).bitwiseAND(self.n_bins - 1).cast("int")
                return hash_with_bin(coalesce(*probes, values[fallback_bin]))

            return transform(
                values, lambda value, bin_: coalesce(value, get_fill_value(bin_))
            )

        def densify(nonempty_bins: Column) -> Column:
            def get_min_hash(bin_: Column) -> Column:
                return get(
                    min_hashes, (array_position(nonempty_bins, bin_) - 1).cast("int")
                )

            values = transform(_index_sequence(self.n_bins), get_min_hash)
            return let(values, lambda bound: fill_empty_bins(nonempty_bins, bound))

        return let(transform(min_hashes, self._bin), densify)

    def _packed(self, values: Column) -> Column:
        bins_per_word = 32 // self.bits

        def pack_word(idx: Column) -> Column:
            fields = (
                shiftleft(
                    values[idx * bins_per_word + n].bitwiseAND(2**self.bits - 1),
                    n * self.bits,
                )
                for n in range(bins_per_word)
            )
            return lpad(F.hex(sum(fields)), 8, "0")

        return unhex(
            array_join(
                transform(_index_sequence(self.n_bins // bins_per_word), pack_word), ""
            )
        )


def with_fingerprints(
    docs: DataFrame, fingerprinter: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Add the ``fingerprint`` of each row's ``text``, without a shuffle.

    Preserves all rows (including duplicates) and columns, overwriting any existing ``fingerprint``.
    """
    return docs.withColumn("fingerprint", fingerprinter.fingerprint("text"))
