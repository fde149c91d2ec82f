"""Helpers for comparing Spark results with DuckDB and inspecting query plans."""

import math
import re
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def query(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB with every table in ``data_dir`` registered as a view of the same name."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(
                f"CREATE VIEW {table.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``result`` and the SQL query have the same columns, types and rows, ignoring row order."""
    actual = result.toArrow()
    expected = query(data_dir, sql)
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(_row_tuples(actual), _row_tuples(expected))


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, treating NaNs as equal and comparing doubles with a tolerance."""
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"\n found {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(expected)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plans of all queries run in the block, including writes, checkpoints and micro-batches.

    The yielded list is populated when the block exits.
    """
    store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_next_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            store.executionsList().last().executionId() + 1
            if store.executionsCount()
            else 0
        )

    first_id = get_next_execution_id()
    yield plans
    executions = (
        store.execution(execution_id)
        for execution_id in range(first_id, get_next_execution_id())
    )
    plans += [
        entry.get().physicalPlanDescription().split("\n\n")[0]
        for entry in executions
        if entry.isDefined()
    ]


def count_shuffled_rows(df: DataFrame) -> int:
    """Run a query and return the total number of shuffle records written."""

    def count_written(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return count_written(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        n_written = metric.get().value() if metric.isDefined() else 0
        return n_written + sum(
            count_written(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return count_written(df._jdf.queryExecution().executedPlan().executedPlan())


def max_codegen_method_size(df: DataFrame) -> int:
    """Return the bytecode size of the largest method that Spark generates for a plan without shuffles."""
    explain_output = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "codegen"
    )
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", explain_output)))


def _column_types(table: pa.Table) -> list[tuple]:
    return [
        (f.name, [f.type.value_type] if pa.types.is_list(f.type) else f.type)
        for f in table.schema
    ]


def _row_tuples(table: pa.Table):
    return zip(*(column.to_pylist() for column in table.columns))


def _sort_key(row: tuple) -> tuple:
    """Sort by exact-valued columns first, so that floating-point error cannot reorder rows that differ in them."""
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [_rounded_repr(value) for value in row]


def _rounded_repr(value) -> str:
    if isinstance(value, list):
        return str([_rounded_repr(item) for item in value])
    return f"{value + 0.0:.12g}" if isinstance(value, float) else repr(value)


def _is_close(one, other) -> bool:
    if isinstance(one, (list, tuple)) and isinstance(other, (list, tuple)):
        return len(one) == len(other) and all(map(_is_close, one, other))
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other
