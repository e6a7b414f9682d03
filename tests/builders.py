"""Builders for small test datasets."""

from datetime import UTC, date, datetime

from yearahead.functions.months import shift_months
from yearahead.operators.panel import Panel
from yearahead.session import small_table
from yearahead.sources.tables import SCHEMAS, table_path

START = date(2020, 1, 1)


def month(offset: int, start: date = START) -> date:
    return shift_months(start, offset)


def utc_datetime(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def utc_midnight(day: date) -> datetime:
    return utc_datetime(day.year, day.month, day.day)


def create_input_df(spark, table_name: str, rows):
    """Create a DataFrame from ``rows`` using the input table's declared schema."""
    return small_table(spark, rows, SCHEMAS[table_name])


def write_input_tables(data_dir, spark, **rows_by_table) -> str:
    """Write each table's rows as Parquet under ``data_dir`` and return the directory path."""
    for name, rows in rows_by_table.items():
        create_input_df(spark, name, rows).coalesce(1).write.parquet(
            table_path(str(data_dir), name)
        )
    return str(data_dir)


def make_return_reports(returns_by_stock: dict, start: date = START) -> list[tuple]:
    """Build reports of consecutive monthly returns, each filed on the first of the next month."""
    records = [
        (stock, n, ret)
        for stock, returns in returns_by_stock.items()
        for n, ret in enumerate(returns)
    ]
    return [
        (report_id, stock, month(n, start), ret, utc_midnight(month(n + 1, start)))
        for report_id, (stock, n, ret) in enumerate(records)
    ]


def make_panel(spark, returns_by_stock: dict, start: date = START) -> Panel:
    """Build a panel from each stock's consecutive monthly returns."""
    rows = [
        (stock, month(offset, start), ret)
        for stock, returns in returns_by_stock.items()
        for offset, ret in enumerate(returns)
    ]
    return Panel.from_returns(
        small_table(spark, rows, "stock string, date date, ret double")
    )


def make_price_bar(
    bar_id: int, stock: str, ts: datetime, close, tz="UTC", fetched_at=None
) -> tuple:
    return (bar_id, stock, ts, tz, close, 100, fetched_at or ts)


def make_monthly_bars(stock: str, closes, first_id: int = 0) -> list[tuple]:
    """Build one price bar per closing price, in consecutive months."""
    return [
        make_price_bar(first_id + n, stock, utc_midnight(month(n)), close)
        for n, close in enumerate(closes)
    ]


def make_return_report(
    report_id: int, stock: str, offset: int, ret, year: int = 2030
) -> tuple:
    return (report_id, stock, month(offset), ret, utc_datetime(year, 1, 1))


def collect_column(df, column: str, *order_by: str) -> list:
    """Collect a column's values, sorted by ``order_by`` (stock and date by default)."""
    return [
        row[column] for row in df.orderBy(*(order_by or ("stock", "date"))).collect()
    ]


def collect_sorted_tuples(df, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted by those columns."""
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]
