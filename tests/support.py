"""Test helpers for comparing results and running SQL against a data directory."""

import math
from pathlib import Path
from types import SimpleNamespace

import duckdb
from pyspark.sql import DataFrame

from triptych.plans.expected import shared_views


def run_sql(data_dir, statement, query_package=None):
    """Return a DuckDB relation over the tables in ``data_dir``, optionally using a query package's shared views."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection.sql(
        f"WITH {shared_views(query_package.__name__)} {statement}"
        if query_package
        else statement
    )


def collect_sorted_rows(df):
    return sorted((tuple(row.values()) for row in df.toArrow().to_pylist()), key=_order)


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows are equal as multisets, comparing floats within ``tolerance``."""
    actual, expected = (
        (
            collect_sorted_rows(rows)
            if isinstance(rows, DataFrame)
            else sorted(map(tuple, rows), key=_order)
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df, data_dir, statement):
    expected = run_sql(data_dir, statement)
    assert df.columns == expected.columns, f"{df.columns} instead of {expected.columns}"
    assert_same_rows(df, expected.fetchall())


def get_executed_plan(df):
    """Run the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def collect_stage_metrics(spark, job):
    """Run ``job`` and return its stage count, shuffle write bytes, and result bytes sent to the driver."""
    sc = spark._jsc.sc()
    first_stage_id = sc.dagScheduler().nextStageId()
    job()
    sc.listenerBus().waitUntilEmpty()
    stage_ids = [
        stage_id
        for stage_id in range(first_stage_id, sc.dagScheduler().nextStageId())
        if _has_completed_tasks(spark, stage_id)
    ]
    stages = [sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]
    shuffle_bytes = sum(stage.shuffleWriteBytes() for stage in stages)
    result_bytes = sum(stage.resultSize() for stage in stages)
    return SimpleNamespace(
        stages=len(stages), shuffled=shuffle_bytes, returned=result_bytes
    )


def _has_completed_tasks(spark, stage_id):
    stage = spark.sparkContext.statusTracker().getStageInfo(stage_id)
    return stage is not None and stage.numCompletedTasks > 0


def _order(row):
    return [
        (value is None, float(f"{value:.6f}") if isinstance(value, float) else value)
        for value in row
    ]


def _values_match(actual, expected, tolerance):
    if isinstance(actual, (list, tuple)) and expected is not None:
        return len(actual) == len(expected) and all(
            _values_match(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
