"""Jobs that refresh stored tables incrementally instead of rebuilding them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from yearahead.config import DEFAULTS, RunConfig
from yearahead.operators.panel import get_latest_reports
from yearahead.session import resolve_job_dir, resolve_output_dir
from yearahead.sources import sheets
from yearahead.sources.tables import read_table, save_result
from yearahead.stores.features import FeatureStore
from yearahead.stores.prices import BarStore, PanelStore, compare_panels

# Records that arrived before this cutoff form the initial load; the rest are loaded incrementally.
FIRST_BUILD = datetime(2025, 1, 1, tzinfo=UTC)

# The [start, end) range of ``fetched_at`` covered by a load; ``None`` means unbounded.
Load = tuple[datetime | None, datetime | None]

# The 2024 load arrives out of order, and the latest load is delivered twice.
_2024, _2025 = (datetime(year, 1, 1, tzinfo=UTC) for year in (2024, 2025))
YEARLY_LOADS = ((None, _2024), (_2025, None), (_2024, _2025), (_2025, None))


def price_bars_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loads: Sequence[Load] = YEARLY_LOADS,
) -> DataFrame:
    """Upsert batches of raw bars into a table of current bars; load order does not matter.

    One row per ``stock`` and ``ts``, with the current ``bar_id``, ``tz``, ``adj_close``, ``volume``
    and ``fetched_at``, and ``first_fetched_at``.
    """
    store = BarStore(spark, resolve_job_dir(spark, output_dir, "price_bars_upsert"))
    for start, end in loads:
        batch = read_table(spark, data_dir, "price_bars")
        if start is not None:
            batch = batch.filter(col("fetched_at") >= start)
        if end is not None:
            batch = batch.filter(col("fetched_at") < end)
        store.apply(batch)
    return store.read()


def monthly_returns_refresh(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    output_dir: str | None = None,
    first_build: datetime = FIRST_BUILD,
) -> DataFrame:
    """Store the panel as of ``first_build``, refresh it with later bars, and return the diff.

    One row per ``stock`` and month (``date``), with ``ret``, ``old_ret`` and a ``change`` of
    inserted, updated or unchanged.
    """
    raw_bars, universe = (
        read_table(spark, data_dir, name) for name in ("price_bars", "universe")
    )
    job_dir = resolve_job_dir(spark, output_dir, "monthly_returns_refresh")
    store = PanelStore(spark, job_dir, universe, config.data_start)
    store.apply(raw_bars.filter(col("fetched_at") < first_build))
    recomputed, previous_panel = store.apply(
        raw_bars.filter(col("fetched_at") >= first_build)
    )
    return compare_panels(previous_panel, store.read(), within=recomputed)


def feature_table_refresh(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    output_dir: str | None = None,
    first_build: datetime = FIRST_BUILD,
) -> DataFrame:
    """Store features and labels as of ``first_build``, then refresh them with later reports.

    One row per upserted ``stock`` and month (``date``), with a ``change`` of inserted or
    recomputed, the features and ``target``.
    """
    reports = read_table(spark, data_dir, "stock_returns")
    store = FeatureStore(
        spark, resolve_job_dir(spark, output_dir, "feature_table_refresh"), config
    )
    store.apply(reports.filter(col("reported_at") < first_build))
    return store.apply(reports.filter(col("reported_at") >= first_build))


def merge_sheets_into_returns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fill missing supplier returns from other desks' sheets, flag conflicts, and save the result.

    One row per ``stock`` and month (``date``) present in either input, with ``ret``, its
    ``source``, ``sheet_ret`` and ``disputed``.
    """
    supplier_returns = get_latest_reports(read_table(spark, data_dir, "stock_returns"))
    cells = sheets.unpivot_cells(
        sheets.classify_lines(read_table(spark, data_dir, "return_sheets"))
    )
    job_dir = resolve_output_dir(spark, output_dir, "merge_sheets_into_returns")
    return save_result(
        sheets.fill_from_sheets(supplier_returns, cells), job_dir, "merged_returns"
    )
