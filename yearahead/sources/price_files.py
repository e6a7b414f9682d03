"""Load price bars from CSV files into a clean table and a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnull, lit, when, xxhash64

from yearahead.functions.clock import is_valid_timezone
from yearahead.functions.numeric import is_positive
from yearahead.operators.prices import BAR_KEY
from yearahead.operators.versions import version_of
from yearahead.session import materialize, map_concurrently
from yearahead.sources.csv_files import read_csv
from yearahead.sources.tables import SCHEMAS, save_result

CLEAN_FOLDER = "loaded_bars"
QUARANTINE_FOLDER = "quarantined_bars"

_DUPLICATES_PER_CHUNK = 10_000


def read_price_files(spark: SparkSession, path: str) -> DataFrame:
    """Read price bar CSVs with the declared schema, keeping corrupt records in ``raw_line``."""
    schema = f"{SCHEMAS['price_bars']}, raw_line string"
    return read_csv(
        spark, path, schema, mode="PERMISSIVE", columnNameOfCorruptRecord="raw_line"
    )


def _explode_duplicates(row_counts: DataFrame) -> DataFrame:
    """Emit ``copies - 1`` duplicates of each row, chunked across tasks to avoid skew."""
    chunks = row_counts.filter("copies > 1").withColumn(
        "bundle", expr(f"explode(sequence(2, copies, {_DUPLICATES_PER_CHUNK}))")
    )
    copy = expr(
        f"explode(sequence(bundle, least(bundle + {_DUPLICATES_PER_CHUNK} - 1, copies)))"
    )
    return (
        chunks.repartition("bar_id", "bundle")
        .withColumn("copy", copy)
        .drop("bundle", "copy")
    )


def with_verdicts(raw_bars: DataFrame) -> DataFrame:
    """Add a ``verdict`` column with the first validation status that matches each row.

    In order: ``repeat`` (an extra copy of an identical row), ``malformed`` (unparseable, or missing
    its ID, stock or timestamps), ``superseded`` (by a later download of the bar), ``no_close``,
    ``bad_close`` (non-finite or non-positive), ``no_zone`` (no valid IANA time zone), else ``ok``.
    """
    version = version_of("fetched_at", "bar_id")
    is_malformed = version.isNull() | expr(
        "raw_line IS NOT NULL OR stock IS NULL OR ts IS NULL"
    )
    # Malformed rows belong to no bar, so salt them with a row hash to avoid skew on null keys.
    bar_window = Window.partitionBy(
        *BAR_KEY, when(is_malformed, xxhash64(*raw_bars.columns))
    )
    status = (
        when(is_malformed, "malformed")
        .when(version < F.max(version).over(bar_window), "superseded")
        .when(isnull("adj_close"), "no_close")
        .when(~is_positive("adj_close"), "bad_close")
        .when(~is_valid_timezone("tz"), "no_zone")
        .otherwise("ok")
    )
    row_counts = raw_bars.groupBy(*raw_bars.columns).agg(count("*").alias("copies"))
    row_counts = materialize(row_counts.withColumn("verdict", status))
    return row_counts.drop("copies").unionByName(
        _explode_duplicates(row_counts).select(
            *raw_bars.columns, lit("repeat").alias("verdict")
        )
    )


def load_price_files(spark: SparkSession, path: str, output_dir: str) -> DataFrame:
    """Write the valid bars at ``path`` to the clean table and quarantine the rest.

    Each output is saved as a new version that supersedes the previous load. Returns the row count
    and timestamp range per stock and verdict.
    """
    validated = with_verdicts(read_price_files(spark, path))
    outputs = {
        CLEAN_FOLDER: validated.filter("verdict = 'ok'").drop("verdict", "raw_line"),
        QUARANTINE_FOLDER: validated.filter("verdict != 'ok'"),
    }

    def save_output(name: str) -> DataFrame:
        return save_result(outputs[name], output_dir, name)

    clean, quarantined = map_concurrently(spark, save_output, outputs)
    valid = clean.withColumn("verdict", lit("ok"))
    return (
        valid.unionByName(quarantined, allowMissingColumns=True)
        .groupBy("stock", "verdict")
        .agg(
            count("*").alias("n_rows"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
