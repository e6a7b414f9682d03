"""Helpers for comparing results with each other and with reference SQL queries."""

import os

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa

from yearahead.plans.sql import get_statement
from yearahead.sources.tables import SCHEMAS, table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB against the input tables present in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = table_path(data_dir, name)
            if os.path.exists(path):
                files = f"{path}/*.parquet" if os.path.isdir(path) else path
                connection.read_parquet(files).create_view(name)
        return connection.sql(sql).to_arrow_table()


def _normalize_type(dtype: pa.DataType) -> pa.DataType:
    if pa.types.is_timestamp(dtype):
        return pa.timestamp("us")
    if pa.types.is_list(dtype):
        return pa.list_(dtype.value_type)
    return dtype


def _sort_rows(data) -> pa.Table:
    table = data if isinstance(data, pa.Table) else data.toArrow()
    table = table.cast(
        pa.schema([(field.name, _normalize_type(field.type)) for field in table.schema])
    )
    sort_keys = [
        (field.name, "ascending")
        for field in table.schema
        if not (pa.types.is_floating(field.type) or pa.types.is_nested(field.type))
    ]
    return table.sort_by(sort_keys)


def assert_same_rows(actual, expected, rtol: float = 1e-9, atol: float = 1e-11) -> None:
    """Assert that Spark or Arrow tables match in schema, nulls and values, ignoring row order."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for name in actual.column_names:
        left = actual[name].combine_chunks()
        right = expected[name].combine_chunks()
        if pa.types.is_list(left.type):
            assert left.value_lengths().equals(
                right.value_lengths()
            ), f"lengths of {name} differ"
            left, right = left.flatten(), right.flatten()
        assert left.is_null().equals(right.is_null()), f"nulls of {name} differ"
        if pa.types.is_floating(left.type):
            np.testing.assert_allclose(
                left.drop_null(),
                right.drop_null(),
                rtol,
                atol,
                equal_nan=False,
                err_msg=name,
            )
        else:
            assert left.equals(right), f"values of {name} differ"


def run_reference_query(name: str, data_dir: str) -> pd.DataFrame:
    """Run the library's named SQL statement and return the result as a pandas DataFrame."""
    return run_sql(get_statement(name), data_dir).to_pandas()


def load_wide_returns(data_dir: str) -> pd.DataFrame:
    """Load the return panel, pivoted to one row per month and one column per stock."""
    panel = run_reference_query("return_panel", data_dir)
    return panel.pivot(index="date", columns="stock", values="ret")


def assert_matches_tuples(actual, expected: list[tuple], **tolerance: float) -> None:
    """Like :func:`assert_same_rows`, with the expected rows given as tuples."""
    actual = actual if isinstance(actual, pa.Table) else actual.toArrow()
    schema = pa.schema([field.with_nullable(True) for field in actual.schema])
    records = [dict(zip(schema.names, row, strict=True)) for row in expected]
    assert_same_rows(actual, pa.Table.from_pylist(records, schema), **tolerance)
