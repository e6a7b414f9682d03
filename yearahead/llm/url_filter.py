"""URL classification: hand-written rules first, then gradient-boosted trees on lexical features."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    length,
    lit,
    log1p,
    log2,
    lower,
    regexp_count,
    regexp_extract,
    replace,
    split,
    struct,
    substring_index,
    translate,
    when,
    xxhash64,
)

from yearahead.llm.frames import bounded_sample, let, unwrap_row, wrap_row
from yearahead.operators.joins import skew_aware_left_join
from yearahead.session import materialize
from yearahead.sources import filesystem

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Pseudo-count for smoothing a suffix's block rate towards the overall rate. A suffix with fewer
# URLs is treated as unseen, because its rate would leak the training labels.
_PRIOR_URLS = 20
_TRAINING_ROWS_PER_TASK = 25_000


class UrlRule(NamedTuple):
    """An allow or block rule matching a host, its subdomains and the path prefix ``path``."""

    verdict: str
    host: str
    path: str = ""


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group)


def extract_host(url: Column) -> Column:
    """Extract the host with ASCII letters lowercased, or an empty string if there is none.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path: everything after the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def match_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null if none matches.

    Ties go to the rule listed first.
    """
    cases = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.host + rule.path), lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(*cases, lit(None)).cast("struct<name: string, verdict: string>")


def _entropy(text: Column) -> Column:
    """Compute the Shannon entropy of a text's characters, in bits."""

    def accumulate_entropy(acc: Column, character: Column) -> Column:
        frequency = 1 - length(replace(text, character)) / length(text)
        return acc - let(frequency, lambda p: coalesce(p * log2(p), lit(0.0)))

    characters = array_remove(array_distinct(split(text, "")), "")
    return aggregate(characters, lit(0.0), accumulate_entropy)


def extract_lexical_features(url: Column) -> dict[str, Column]:
    """Return a URL's lexical feature columns, keyed by name. A null is treated as an empty URL."""
    url = coalesce(url, lit(""))
    host, path, query = (_extract_url_part(url, group) for group in (1, 2, 3))

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    return {
        "length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "host_depth": count_matches(host, r"[^.]+"),
        "path_depth": count_matches(path, r"[^/]+"),
        "host_hyphens": count_matches(host, "-"),
        "digit_ratio": count_matches(url, "[0-9]") / greatest(length(url), lit(1)),
        "entropy": let(url, _entropy),
        "host_entropy": let(host, _entropy),
        "n_parameters": count_matches(query, "[^&;]+"),
    }


def _suffix_keys(url: Column) -> dict[str, Column]:
    """Return hashed join keys for the TLD, domain, file extension and (TLD, first directory)."""
    host, path = extract_host(url), extract_path(url)
    tld = substring_index(host, ".", -1)
    return {
        "top_domain": xxhash64(tld),
        "domain": xxhash64(substring_index(host, ".", -2)),
        "file_type": xxhash64(lower(regexp_extract(path, r"\.(\w{1,8})\z", 1))),
        "section": xxhash64(tld, regexp_extract(path, r"^/([^/]*)/", 1)),
    }


@dataclass(frozen=True)
class UrlModel:
    """Gradient-boosted trees, with labelled and blocked URL counts per suffix for target encoding.

    If ``trees`` is None, every URL is scored with the overall ``block_rate``.
    """

    suffixes: DataFrame
    block_rate: float
    trees: GBTClassificationModel | None = None

    def with_features(self, df: DataFrame) -> DataFrame:
        """Return each input row as a ``row`` struct, with a ``features`` vector for its ``url``."""
        url = col("url").cast("string")
        df = wrap_row(df, url=url)
        suffix_feature_names = []
        for kind, key in _suffix_keys(url).items():
            counts = self.suffixes.filter(col("kind") == kind).drop("kind")
            df = skew_aware_left_join(
                df.withColumn("key", key), counts, "key", weight="n_urls", spread="url"
            )
            n_urls, n_blocked = (
                coalesce(name, lit(0)) for name in ("n_urls", "n_blocked")
            )
            smoothed_rate = (n_blocked + _PRIOR_URLS * self.block_rate) / (
                n_urls + _PRIOR_URLS
            )
            suffix_features = {
                f"{kind}_rate": smoothed_rate,
                f"{kind}_size": log1p(n_urls),
            }
            df = df.withColumns(suffix_features).drop("n_urls", "n_blocked")
            suffix_feature_names += suffix_features
        values = array(*extract_lexical_features(url).values(), *suffix_feature_names)
        return df.select("row", array_to_vector(values).alias("features"))

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``block_score``: the probability, from 0 to 1, that ``url`` should be blocked."""
        if self.trees is None:
            return df.withColumn("block_score", lit(self.block_rate))
        predictions = self.trees.transform(self.with_features(df))
        score = vector_to_array("probability")[1]
        return unwrap_row(predictions.withColumn("block_score", score), "block_score")

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model as a new version in ``folder`` for classifying future crawls."""
        metadata = {"block_rate": self.block_rate, "has_trees": self.trees is not None}
        with filesystem.new_version(spark, folder) as version_dir:
            filesystem.write_text(
                spark, f"{version_dir}/model.json", json.dumps(metadata)
            )
            self.suffixes.write.parquet(f"{version_dir}/suffixes")
            if self.trees is not None:
                self.trees.save(f"{version_dir}/trees")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> UrlModel:
        """Load the latest model version from ``folder``."""
        version_dir = filesystem.latest_version(spark, folder)
        metadata = json.loads(filesystem.read_text(spark, f"{version_dir}/model.json"))
        trees = (
            GBTClassificationModel.load(f"{version_dir}/trees")
            if metadata["has_trees"]
            else None
        )
        return cls(
            spark.read.parquet(f"{version_dir}/suffixes"), metadata["block_rate"], trees
        )


def train_url_model(
    labelled: DataFrame,
    max_rows: int = 200_000,
    n_trees: int = 20,
    max_depth: int = 4,
    seed: int = 0,
) -> UrlModel:
    """Train a model on ``(url, blocked)`` rows, ignoring those with a null label.

    Suffix statistics use all labelled rows, and the trees are fitted on at most ``max_rows``. With
    a single class the model always predicts it, and with no labels it allows every URL.
    """
    labelled = labelled.select(
        col("url").cast("string"), col("blocked").cast("boolean")
    )
    labelled = materialize(labelled.dropna(subset="blocked"))
    block_rate = labelled.agg(avg(col("blocked").cast("double"))).first()[0] or 0.0
    keys = _suffix_keys(col("url"))
    suffix_counts = materialize(
        labelled.withColumns(keys)
        .unpivot("blocked", list(keys), "kind", "key")
        .groupBy("kind", "key")
        .agg(count("*").alias("n_urls"), count_if("blocked").alias("n_blocked"))
        .filter(col("n_urls") >= _PRIOR_URLS)
    )
    model = UrlModel(suffix_counts, block_rate)
    if block_rate in (0.0, 1.0):
        return model

    sample = materialize(
        bounded_sample(labelled.distinct(), max_rows, "url", "blocked")
    )
    sample = sample.repartition(1 + sample.count() // _TRAINING_ROWS_PER_TASK)
    label = col("row.blocked").cast("double").alias("label")
    examples = materialize(model.with_features(sample).select("features", label))
    classifier = GBTClassifier(
        maxIter=n_trees, maxDepth=max_depth, stepSize=0.2, seed=seed
    )
    return UrlModel(suffix_counts, block_rate, classifier.fit(examples))


def with_rule_matches(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``host``, ``path``, and the matching ``rule`` and ``verdict`` (both null if no match)."""
    url = col("url").cast("string")
    df = wrap_row(pages, host=extract_host(url), path=extract_path(url))
    df = df.withColumn("fit", match_rule(col("host"), col("path"), rules))
    df = df.withColumns({"rule": col("fit.name"), "verdict": col("fit.verdict")})
    return unwrap_row(df, "host", "path", "rule", "verdict")


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each URL by its matching rule, falling back to the model's score.

    Adds ``block_score`` and the columns of :func:`with_rule_matches`, replacing any columns with
    the same names. Other columns pass through. A null URL, or one without ``://``, has an empty
    host and path and is classified by the model. URLs are never truncated. All rows are preserved,
    including duplicates, and empty input produces empty output.
    """
    model_verdict = when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    scored_pages = with_rule_matches(model.score(pages), rules)
    return scored_pages.withColumn("verdict", coalesce("verdict", model_verdict))
