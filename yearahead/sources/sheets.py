"""Parse wide CSV sheets of monthly returns, each with its own ticker columns.

Input rows are ``(sheet_id, line_no, line_text)``. The header is replicated to each block of lines,
so a sheet is never collected into one partition and large sheets are parsed in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    btrim,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    max_by,
    posexplode,
    regexp_extract,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from yearahead.functions.months import truncate_to_month
from yearahead.functions.numeric import finite_or_null

_LINES_PER_BLOCK = 256
_PADDING = " \r"
_LEADING_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
# Stricter than a cast, which would also accept "nan", "0.02d" or hexadecimal numbers.
_DECIMAL_NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _strip(text: Column) -> Column:
    return btrim(text, lit(_PADDING))


def parse_leading_date(cell: Column) -> Column:
    """Parse a cell's leading date, ignoring any time or zone suffix. Return null if invalid."""
    return regexp_extract(cell, _LEADING_DATE, 0).try_cast("date")


def parse_numeric_cell(cell: Column) -> Column:
    """Parse a cell as a finite decimal number. Return null if invalid."""
    return when(cell.rlike(_DECIMAL_NUMBER), finite_or_null(cell.try_cast("double")))


def _value_cells(text: str) -> Column:
    """Split a line into trimmed cells, skipping the first."""
    cells = split(text, ",", -1)
    return transform(F.slice(cells, 2, length(text)), _strip)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines and add the sheet's ``header``, the month as ``date`` and a ``verdict``.

    The verdict is the first match among ``no_header``, ``header``, ``blank``, ``bad_width``
    (cell count differs from the header), ``bad_date`` and ``good``.
    """
    headers = (
        lines.filter("line_no = 1")
        .selectExpr("sheet_id", "line_text AS header")
        .distinct()
    )
    line_date = parse_leading_date(_strip(substring_index("line_text", ",", 1)))
    width, header_width = (
        size(split(text, ",", -1)) for text in ("line_text", "header")
    )
    status = (
        when(isnull("header"), "no_header")
        .when(col("line_no") == 1, "header")
        .when(_strip(coalesce("line_text", lit(""))) == "", "blank")
        .when(width != header_width, "bad_width")
        .when(isnull("date"), "bad_date")
        .otherwise("good")
    )
    lines = lines.withColumn("block", expr(f"line_no div {_LINES_PER_BLOCK}"))
    block_headers = (
        lines.select("sheet_id", "block").distinct().join(headers, "sheet_id")
    )
    return (
        lines.distinct()
        .join(block_headers, ["sheet_id", "block"], "left")
        .drop("block")
        .withColumn("date", truncate_to_month(line_date))
        .withColumn("verdict", status)
    )


def unpivot_cells(classified: DataFrame) -> DataFrame:
    """Unpivot valid lines to one row per ticker column. ``ret`` is null for non-numeric cells."""
    tickers = _value_cells("header")
    raw_values = _value_cells("line_text")
    cells = arrays_zip(tickers.alias("stock"), raw_values.alias("text"))
    return (
        classified.filter("verdict = 'good'")
        .select("sheet_id", "line_no", "date", posexplode(cells).alias("place", "cell"))
        .select(
            "sheet_id",
            "line_no",
            expr("place + 1 AS slot"),
            "cell.stock",
            "date",
            parse_numeric_cell(col("cell.text")).alias("ret"),
        )
    )


def get_malformed_lines(classified: DataFrame) -> DataFrame:
    """Return the lines that are neither valid data nor a header, with their text and verdict."""
    rejected = classified.filter("verdict NOT IN ('good', 'header')")
    return rejected.select("sheet_id", "line_no", "line_text", "verdict")


def summarise_lines(classified: DataFrame) -> DataFrame:
    """Count lines per sheet and verdict, plus the empty and unparseable cells in valid lines."""
    cells = when(col("verdict") == "good", _value_cells("line_text")).otherwise(array())
    n_empty = size(F.filter("unusable", lambda cell: cell == ""))
    return (
        classified.withColumn(
            "unusable", F.filter(cells, lambda cell: parse_numeric_cell(cell).isNull())
        )
        .groupBy("sheet_id", "verdict")
        .agg(
            count("*").alias("n_lines"),
            F.min("line_no").alias("first_line"),
            F.sum(n_empty).alias("n_empty"),
            F.sum(size("unusable") - n_empty).alias("n_junk"),
        )
    )


def sheet_returns(cells: DataFrame) -> DataFrame:
    """Deduplicate cells to one ``(stock, date, ret)`` row per non-empty ticker and month.

    Keeps the last non-null value, ordered by sheet ID, line number and column position.
    """
    sort_key = when(isnotnull("ret"), struct("sheet_id", "line_no", "slot"))
    ticker_cells = cells.filter("stock != ''")
    return ticker_cells.groupBy("stock", "date").agg(
        max_by("ret", sort_key).alias("ret")
    )


def fill_from_sheets(
    supplier_df: DataFrame, cells: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Fill missing supplier returns from :func:`sheet_returns`, keeping existing values.

    ``disputed`` flags sheet values that differ from the supplier's by more than ``tolerance``.
    """
    fallback_df = sheet_returns(cells).dropna().withColumnRenamed("ret", "sheet_ret")
    return (
        supplier_df.filter("ret IS NOT NULL")
        .join(fallback_df, ["stock", "date"], "full")
        .selectExpr(
            "stock",
            "date",
            "coalesce(ret, sheet_ret) AS ret",
            "IF(ret IS NULL, 'sheet', 'supplier') AS source",
            "sheet_ret",
            f"(abs(ret - sheet_ret) > {tolerance}D) IS TRUE AS disputed",
        )
    )
