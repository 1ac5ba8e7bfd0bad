"""Helpers for comparing Spark results with DuckDB query results."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wordkin.sources.tables import SCHEMAS


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(query))


def _sort_table(table: pa.Table, columns: list[str]) -> pa.Table:
    sort_keys = [name for name in columns if not pa.types.is_floating(table[name].type)]
    return table.select(columns).sort_by([(name, "ascending") for name in sort_keys])


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match in any order, within floating-point tolerance."""
    assert sorted(actual.column_names) == sorted(
        expected.column_names
    ), expected.column_names
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    actual, expected = (
        _sort_table(table, actual.column_names) for table in (actual, expected)
    )
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_timestamp(actual_col.type):
            actual_col = actual_col.cast(pa.int64())
            expected_col = expected_col.cast(pa.int64())
        assert actual_col.type == expected_col.type, (
            name,
            actual_col.type,
            expected_col.type,
        )
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            pairs = zip(actual_col.to_pylist(), expected_col.to_pylist())
            raise AssertionError(f"{name}: {next((x, y) for x, y in pairs if x != y)}")


def assert_matches_sql(df: DataFrame, query: str, data_dir: str | Path) -> None:
    assert_same_table(df.toArrow(), run_sql(query, data_dir))


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())


def rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_write(df: DataFrame, metric: str = "Records", by: str = "") -> int:
    """Execute ``df`` and return its total shuffle write, in ``Records`` or ``Bytes``.

    If ``by`` names a column, count only the shuffles partitioned by that column.
    """

    def sum_shuffle_writes(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_shuffle_writes(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_shuffle_writes(node.plan())
        total = sum(
            sum_shuffle_writes(node.children().apply(i))
            for i in range(node.children().size())
        )
        if (
            node_type == "ShuffleExchangeExec"
            and by in node.outputPartitioning().toString()
        ):
            total += node.metrics().apply(f"shuffle{metric}Written").value()
        return total

    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return sum_shuffle_writes(execution.executedPlan())


def read_sorted_lines(dataset_dir: Path) -> list[str]:
    """Return the sorted lines from all part files of a text dataset."""
    return sorted(
        line
        for part in dataset_dir.glob("part-*")
        for line in part.read_text().splitlines()
    )
