"""Read and write monthly returns as CSV, in long or wide (one column per ticker) format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    lit,
    monotonically_increasing_id,
    posexplode,
    trim,
)
from pyspark.sql.types import DateType, DoubleType, StructField, StructType

from yearahead.functions.months import truncate_to_month
from yearahead.operators.panel import Panel, pivot_stocks
from yearahead.session import materialize, resolve_output_dir
from yearahead.sources import filesystem, sheets

LONG_RETURNS_FOLDER = "monthly_returns"
WIDE_RETURNS_FILE = "monthly_returns_div.csv"

# Options for a lossless round trip, including tickers with leading or trailing whitespace.
LOSSLESS_CSV = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXXXX",
}


def read_csv(
    spark: SparkSession, path: str, schema: str | StructType, **options
) -> DataFrame:
    """Read CSV files with headers using an explicit schema. Malformed rows fail by default."""
    # With an unused null marker, unquoted empty fields read as null and quoted ones as "".
    read_options = LOSSLESS_CSV | {"mode": "FAILFAST", "nullValue": "\0"} | options
    return spark.read.schema(schema).options(**read_options).csv(path)


def write_long_returns(rows: DataFrame, output_dir: str) -> str:
    """Write ``(stock, date, ret)`` to CSV files in parallel.

    Each write creates a new version, which supersedes the previous one only once it is committed.
    """
    path = f"{output_dir}/{LONG_RETURNS_FOLDER}"
    with filesystem.new_version(rows.sparkSession, path) as version_dir:
        rows.write.options(**LOSSLESS_CSV).csv(version_dir)
    return path


def read_long_returns(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version committed by :func:`write_long_returns`."""
    version_dir = filesystem.latest_version(spark, path)
    return read_csv(spark, version_dir, "stock string, date date, ret double")


def write_wide_returns(rows: DataFrame, tickers: Sequence[str], output_dir: str) -> str:
    """Write a single date-sorted CSV with one column per ticker, overwriting any existing file.

    A single partition is safe: there is only one row per month and one column per listed ticker.
    """
    spark = rows.sparkSession
    staging_dir = resolve_output_dir(spark, None, "wide_returns")
    wide_df = pivot_stocks(rows, tickers).repartition(1).sortWithinPartitions("date")
    wide_df.write.options(**LOSSLESS_CSV).csv(staging_dir)
    (part_file,) = filesystem.glob_paths(spark, staging_dir, "part-*.csv")
    path = f"{output_dir}/{WIDE_RETURNS_FILE}"
    filesystem.copy_file(spark, part_file, path)
    return path


def read_wide_returns(
    spark: SparkSession, path: str, tickers: Sequence[str]
) -> DataFrame:
    """Read a CSV with a date column and the given ticker columns, failing on a header mismatch."""
    fields = [StructField(ticker, DoubleType()) for ticker in tickers]
    schema = StructType([StructField("date", DateType()), *fields])
    return read_csv(spark, path, schema, enforceSchema=False)


def read_wide_panel(spark: SparkSession, path: str) -> Panel:
    """Read a panel from a CSV with a date column followed by arbitrary ticker columns.

    Cells are parsed as in return sheets: time components are ignored and invalid values are treated
    as missing. Duplicates for a stock and month resolve to the last row, then the last column.
    """
    n_columns = spark.read.text(path).first().value.count(",") + 1
    options = LOSSLESS_CSV | {"header": False, "maxColumns": max(2 * n_columns, 20_480)}
    lines = spark.read.options(**options).csv(path).select(array("*").alias("cells"))
    tickers = lit(lines.first().cells).cast("array<string>")
    cells = lines.withColumn("line_no", monotonically_increasing_id()).select(
        "line_no",
        lit(0).alias("sheet_id"),
        truncate_to_month(sheets.parse_leading_date(trim(col("cells")[0]))).alias(
            "date"
        ),
        posexplode("cells").alias("slot", "cell"),
    )
    parsed_cols = {
        "stock": tickers[col("slot")],
        "ret": sheets.parse_numeric_cell(trim("cell")),
    }
    cells = cells.filter("slot > 0 AND date IS NOT NULL").withColumns(parsed_cols)
    return Panel.from_returns(materialize(sheets.sheet_returns(cells)))
