"""Mix sources to target weights by upsampling and downsampling documents. Runs in the JVM."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    sha2,
    try_divide,
    unhex,
    when,
)

from yearahead.llm.frames import WORD_PATTERN, uniform, unwrap_row, wrap_row
from yearahead.operators.joins import skew_aware_left_join
from yearahead.operators.ranking import with_position
from yearahead.session import materialize


def word_count(text: str | Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def compute_source_sizes(docs: DataFrame, size: Column) -> DataFrame:
    """Compute ``n_docs`` and ``source_size`` per ``source`` (including null). Null sizes count as 0."""
    total_size = coalesce(F.sum(size), lit(0)).alias("source_size")
    by_source = docs.groupBy(col("source").cast("string").alias("source"))
    return materialize(by_source.agg(count("*").alias("n_docs"), total_size))


def with_named_weights(
    sources: DataFrame, weights: Mapping[str | None, float], default: float = 0.0
) -> DataFrame:
    """Add a ``weight`` column, looked up by source name."""
    cases = [when(col("source").eqNullSafe(name), weights[name]) for name in weights]
    return sources.withColumn("weight", coalesce(*cases, lit(default)).cast("double"))


def with_round_robin_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add a ``weight`` column, assigned round-robin to sources in code point order, nulls last."""
    flagged = sources.withColumn("unnamed", col("source").isNull())
    weight_idx = (col("position") % len(weights)).cast("int")
    weight = lit([float(weight) for weight in weights])[weight_idx]
    ranked = with_position(flagged, [], ["unnamed", "source"])
    return ranked.select(*sources.columns, weight.alias("weight"))


def with_sampling_rates(
    sources: DataFrame, budget: float = 1.0, max_rate: float = math.inf
) -> DataFrame:
    """Add each weighted source's ``target`` size and the sampling ``rate`` needed to reach it.

    Allocates ``budget`` times the total size by weight, capping each source at ``max_rate`` times
    its own size. The excess is redistributed among uncapped sources, or left unallocated if all
    are capped. A source with no size or weight gets a target and rate of 0.
    """
    if budget < 0 or max_rate < 0:
        raise ValueError("budget and max_rate cannot be negative")
    sources = materialize(sources)
    size = col("source_size")
    weight = greatest("weight", lit(0.0))
    cap = when((size > 0) & (weight > 0), size * float(max_rate)).otherwise(0.0)

    size_per_weight = 0.0
    while True:
        is_capped = weight * size_per_weight >= cap
        remaining_budget, uncapped_weight = sources.agg(
            F.sum(size) * float(budget) - F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if not uncapped_weight or remaining_budget / uncapped_weight <= size_per_weight:
            break
        size_per_weight = remaining_budget / uncapped_weight

    target = least(weight * size_per_weight, cap)
    rate = least(coalesce(try_divide(target, size), lit(0.0)), lit(float(max_rate)))
    return sources.withColumns({"target": target, "rate": rate})


def with_copy_counts(
    docs: DataFrame, rates: DataFrame, seed: int = 0, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add each row's number of ``copies`` in the mix, along with ``source_size`` and ``target``.

    The count is the integer part of the source's rate, plus one if the hash of ``keys`` is below
    the fractional part. Sampling is deterministic, and rows with equal or null keys share a hash.
    Sources missing from ``rates`` get 0 copies. Other columns pass through, but any with the same
    name as an added column are overwritten.
    """
    # Use a digest of the source name as the join key so that the lookup table has fixed-width rows.
    source_key = unhex(sha2(col("source").cast("string"), 256))
    rates = rates.select(
        source_key.alias("source"), "n_docs", "source_size", "target", "rate"
    )
    wrapped = wrap_row(docs, source=source_key, draw=uniform(seed, *keys))
    joined = skew_aware_left_join(
        wrapped, rates, "source", weight="n_docs", spread="draw"
    )
    rate = coalesce("rate", lit(0.0))
    copies = floor(rate) + (col("draw") < rate - floor(rate)).cast("long")
    return unwrap_row(
        joined.withColumn("copies", copies), "source_size", "target", "copies"
    )


def resample_corpus(
    docs: DataFrame, rates: DataFrame, seed: int = 0, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the mixed corpus, repeating each row unchanged according to :func:`with_copy_counts`.

    Null, empty and very long texts get no special handling. Empty input yields empty output.
    """
    key_cols = {f"key_{i}": col(key) for i, key in enumerate(keys)}
    wrapped = wrap_row(docs, source=col("source"), **key_cols)
    sampled = with_copy_counts(wrapped, rates, seed, list(key_cols)).filter(
        "copies > 0"
    )
    return unwrap_row(sampled.select("row", explode(sequence(lit(1), "copies"))))
