"""Test helpers for Spark sessions, datasets and comparing results as multisets of rows."""

import json
import math
import os
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from viewlake.plans.statements import load_statement
from viewlake.session import build_session
from viewlake.sources.datasets import SCHEMAS
from viewlake.sources.literals import to_arrow_table
from viewlake.storage.scratch import create_scratch_folder


def start_session(folder: Path) -> SparkSession:
    """Start a small local session in a non-UTC time zone to expose time-zone-dependent results."""
    spark = build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
            "spark.checkpoint.dir": str(folder / "shared"),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


def data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def write_dataset(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write a Parquet dataset and return its path. Unspecified tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def utc(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the dataset's tables registered as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(folder) / f"{name}.parquet"
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')")
    return connection


def sql_result(folder: str, query: str) -> pa.Table:
    with connect_duckdb(folder) as connection:
        return connection.sql(query).to_arrow_table()


def sql_tuples(folder: str, query: str) -> list[tuple]:
    return _sorted_rows(sql_result(folder, query).columns)


def expected_job_result(folder: str, job_name: str) -> pa.Table:
    """Run a job's reference SQL against a dataset in DuckDB and return the result."""
    return sql_result(folder, load_statement(job_name))


@dataclass
class TaskMetrics:
    """Input and shuffle write metrics summed across Spark tasks."""

    rows_read: int = 0
    rows_shuffled: int = 0
    bytes_shuffled: int = 0


@contextmanager
def capture_task_metrics(spark: SparkSession) -> Iterator[TaskMetrics]:
    """Yield task metrics for jobs run in the block, populated from an event log on exit."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_dir = Path(create_scratch_folder(spark))
    event_log_conf = context.getConf()
    for option in ("compress", "rolling.enabled"):
        event_log_conf.set(f"spark.eventLog.{option}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        event_log_conf,
    )
    listener.start()
    context.listenerBus().addToEventLogQueue(listener)
    totals = TaskMetrics()
    try:
        yield totals
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (log_dir / "events").read_bytes().splitlines()):
        if task_metrics := event.get("Task Metrics"):
            totals.rows_read += task_metrics["Input Metrics"]["Records Read"]
            totals.rows_shuffled += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            totals.bytes_shuffled += task_metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]


class Crash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def crash_after_call(owner: object, name: str) -> Iterator[None]:
    """Temporarily patch a function on a class or module to raise Crash after it completes."""
    original = getattr(owner, name)

    def call_then_crash(*args: object, **kwargs: object) -> None:
        original(*args, **kwargs)
        raise Crash

    with mock.patch.object(owner, name, call_then_crash):
        yield


def collect_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps as UTC datetimes."""
    table = (rows.select(*columns) if columns else rows).toArrow()
    return _sorted_rows(table.columns)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding error."""
    actual, expected = _normalize_for_comparison(actual), _normalize_for_comparison(
        expected
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    for actual_row, expected_row in zip(
        _sorted_rows(actual.columns), _sorted_rows(expected.columns)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def _normalize_for_comparison(rows: DataFrame | pa.Table) -> pa.Table:
    """Convert to Arrow with dates and timestamps as strings, since Python's types stop at year 9999."""
    table = rows if isinstance(rows, pa.Table) else rows.toArrow()
    columns = {}
    for name, column in zip(table.column_names, table.columns, strict=True):
        if pa.types.is_timestamp(column.type):
            column = column.cast(pa.timestamp("us"))
        if pa.types.is_temporal(column.type) or pa.types.is_large_string(column.type):
            column = column.cast(pa.string())
        columns[name] = column
    return pa.table(columns)


def _sorted_rows(columns: list[pa.ChunkedArray]) -> list[tuple]:
    rows = list(zip(*(column.to_pylist() for column in columns), strict=True))
    sort_key_indices = sorted(
        range(len(columns)), key=lambda i: pa.types.is_floating(columns[i].type)
    )
    return sorted(
        rows, key=lambda row: [(row[i] is None, row[i]) for i in sort_key_indices]
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
