"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from realyield import schemas
from realyield.queries.definitions import build_query_sql

day = date.fromisoformat


def rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with nulls first."""
    return sorted(
        map(tuple, (frame.select(*columns) if columns else frame).collect()),
        key=_row_sort_key,
    )


def _row_sort_key(row: tuple) -> tuple:
    return tuple((value is not None, 0 if value is None else value) for value in row)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return type(left) is type(right) and left == right


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance and other values exactly."""
    assert len(actual) == len(expected)
    float_indices = {
        index
        for row in expected
        for index, value in enumerate(row)
        if isinstance(value, float)
    }

    def exact_columns_first(row: tuple) -> tuple:
        return _row_sort_key(
            tuple(
                row[index]
                for index in sorted(range(len(row)), key=float_indices.__contains__)
            )
        )

    for left, right in zip(
        sorted(actual, key=exact_columns_first),
        sorted(expected, key=exact_columns_first),
    ):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"


def run_reference_sql(data_dir: str, query_name: str) -> duckdb.DuckDBPyConnection:
    """Run a query's reference SQL in DuckDB on the tables in `data_dir` and return the unfetched result."""
    connection = duckdb.connect()
    for table in schemas.INPUT_SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection.execute(build_query_sql(query_name))


def assert_matches_reference_sql(
    result_df: DataFrame, data_dir: str, query_name: str
) -> None:
    expected = run_reference_sql(data_dir, query_name)
    assert result_df.columns == [column[0] for column in expected.description]
    assert_same_rows(list(map(tuple, result_df.collect())), expected.fetchall())


@contextmanager
def settings(spark, values: dict[str, str]):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def get_final_plan(frame: DataFrame) -> str:
    """Execute `frame` and return the final physical plan chosen by adaptive query execution."""
    frame.collect()
    return (
        frame._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


def _sum_plan_metric(
    frame: DataFrame, node_prefix: str | tuple[str, ...], metric_name: str
) -> int:
    """Execute `frame` and sum a metric over the plan nodes whose names start with `node_prefix`."""
    with settings(frame.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        frame.collect()

    def sum_subtree(node) -> int:
        metric = node.metrics().get(metric_name)
        children = node.children()
        node_value = (
            metric.get().value()
            if metric.isDefined() and node.nodeName().startswith(node_prefix)
            else 0
        )
        return node_value + sum(
            sum_subtree(children.apply(index)) for index in range(children.size())
        )

    return sum_subtree(frame._jdf.queryExecution().executedPlan())


def count_shuffled_rows(frame: DataFrame) -> int:
    """Execute `frame` and return the number of rows shuffled."""
    return _sum_plan_metric(frame, "Exchange", "shuffleRecordsWritten")


def count_shuffled_bytes(frame: DataFrame) -> int:
    """Execute `frame` and return the number of bytes shuffled, before compression."""
    return _sum_plan_metric(frame, "Exchange", "dataSize")


def decoded_rows(frame: DataFrame) -> int:
    """Execute `frame` and return the number of Parquet rows scanned, excluding skipped row groups and pages."""
    return _sum_plan_metric(frame, "Scan parquet", "numOutputRows")


def count_joined_rows(frame: DataFrame) -> int:
    """Execute `frame` and return the number of rows output by equi-joins."""
    return _sum_plan_metric(
        frame,
        ("BroadcastHashJoin", "ShuffledHashJoin", "SortMergeJoin"),
        "numOutputRows",
    )
