"""Helpers for comparing Spark results with each other and with DuckDB."""

import io
import os
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from operator import itemgetter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def sample_data_dir(scale_factor: str) -> str:
    """Return the directory of generated tables for a scale factor, such as `sf0.001`."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def run_sql(statement: str, data_dir: str, **table_overrides: pa.Table) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in `data_dir`, with optional table overrides."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem not in table_overrides:
                connection.read_parquet(str(path)).create_view(path.stem)
        for name, table in table_overrides.items():
            connection.register(name, table)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert equal column names, types and rows, ignoring row order. Floats use `tolerance`."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls of {name}"
            actual_col = actual_col.fill_null(0).to_numpy()
            expected_col = expected_col.fill_null(0).to_numpy()
            np.testing.assert_allclose(
                actual_col, expected_col, tolerance, tolerance, False, err_msg=name
            )
        else:
            assert (
                actual_col.equals(expected_col)
                or actual_col.to_pylist() == expected_col.to_pylist()
            ), name


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def index_by_key(df: DataFrame, *key_cols: str) -> dict:
    """Collect rows into a dict keyed by `key_cols`, asserting that the keys are unique."""
    rows = df.collect()
    rows_by_key = {itemgetter(*key_cols)(row): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan with adaptive query execution (AQE) disabled."""
    buffer = io.StringIO()
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        with redirect_stdout(buffer):
            df.select("*").explain(mode)
    return buffer.getvalue()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
