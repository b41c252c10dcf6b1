"""Order-insensitive comparison of query results, with a small tolerance for floats."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from dockpulse.sources.tables import SCHEMAS, table_path


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order."""
    left = _normalize_table(actual)
    right = _normalize_table(expected)
    assert left.schema.names == right.schema.names
    assert left.schema.types == right.schema.types
    assert left.num_rows == right.num_rows
    for name in left.column_names:
        a, b = left[name], right[name]
        if pa.types.is_floating(a.type):
            matches = np.isclose(
                a.to_numpy(), b.to_numpy(), rtol=1e-9, atol=1e-8, equal_nan=True
            )
        else:
            matches = pc.equal(a, b).fill_null(True).to_numpy()
        diffs = np.flatnonzero(
            ~matches | (a.is_null().to_numpy() != b.is_null().to_numpy())
        )[:2]
        assert not len(diffs), (
            name,
            left.take(diffs).to_pylist(),
            right.take(diffs).to_pylist(),
        )


def _normalize_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = {
        name: (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for name, column in zip(table.column_names, table.columns)
    }
    float_cols = [
        name for name, column in columns.items() if pa.types.is_floating(column.type)
    ]
    sort_keys = {
        name: column for name, column in columns.items() if name not in float_cols
    }
    sort_keys.update({name: pc.round(columns[name], 6) for name in float_cols})
    order = pc.sort_indices(
        pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
    )
    return pa.table(columns).take(order)
