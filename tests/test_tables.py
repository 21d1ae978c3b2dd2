"""Tests for catalog table create, append, replace and reopen, including crash recovery."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from tests.samples import make_event_row, make_events_df
from tests.support import Crash, capture_task_metrics, crash_after_call, collect_tuples
from viewlake.sources.literals import create_local_dataframe
from viewlake.storage import scratch
from viewlake.storage.declarations import WATCH_HISTORY
from viewlake.storage.files import Folder
from viewlake.storage.iceberg import IcebergTable
from viewlake.storage.live import LiveTableSpec
from viewlake.storage.parquet import ParquetTable
from viewlake.storage.tables import MissingTableError, TableSpec
from viewlake.storage.versions import TableVersions
from viewlake.storage.warehouse import IncompatibleFolderError, Warehouse

COUNTS_SPEC = TableSpec(
    "test.counts", "total bigint, part int", partition_column="part"
)


def make_counts_df(spark, *rows):
    return create_local_dataframe(spark, rows, "part int, total bigint")


def sum_by_partition(rows):
    return rows.groupBy("part").agg(F.sum("total").alias("total"))


def drop_from_catalog(table):
    table.spark.sql(f"DROP TABLE {table.name}")


def stored(table):
    return collect_tuples(table.read(), "part", "total")


@pytest.fixture
def table(spark, warehouse):
    table = warehouse.create(COUNTS_SPEC)
    table.append(make_counts_df(spark, (1, 10), (2, 20)))
    return table


@pytest.fixture
def live(spark, warehouse):
    live_table = LiveTableSpec(
        "test.live", COUNTS_SPEC.columns, sum_by_partition, "part"
    ).create(warehouse)
    live_table.reset(make_counts_df(spark, (1, 10), (2, 20)))
    return live_table


def test_opening_missing_table_raises(warehouse):
    with pytest.raises(MissingTableError):
        warehouse.table("analytics.nothing")


def test_create_is_noop_for_existing_table(warehouse, table):
    existing_table = warehouse.create(TableSpec(COUNTS_SPEC.name, "other string"))
    assert stored(existing_table) == [(1, 10), (2, 20)]


def test_create_rejects_location_with_unregistered_files(spark, warehouse, table):
    with pytest.raises(FileExistsError):
        Warehouse(spark, warehouse.root, prefix="another_").create(COUNTS_SPEC)


def test_append_writes_zstd_to_day_partition_and_keeps_existing_files(spark, history):
    history.append(
        make_events_df(
            spark, [make_event_row("2024-01-01T23:59:59"), make_event_row("2024-01-02")]
        )
    )
    files_before = set(history.read().inputFiles())
    history.append(make_events_df(spark, [make_event_row("2024-01-01")]))

    (new_file,) = set(history.read().inputFiles()) ^ files_before
    path = Path(new_file.removeprefix("file:"))
    assert path.parent.name == "event_day=2024-01-01"
    assert pq.read_metadata(path).row_group(0).column(0).compression == "ZSTD"


def test_append_rejects_mismatched_column_type(spark, table):
    with pytest.raises(AnalysisException):
        table.append(
            create_local_dataframe(spark, [(1, "12")], "part int, total string")
        )


def test_partition_emptied_by_replace_accepts_appends(spark, table):
    table.replace(make_counts_df(spark, (3, 30)), partitions=["1"])
    assert stored(table) == [(2, 20), (3, 30)]
    table.append(make_counts_df(spark, (1, 11), (3, 31)))
    assert stored(table) == [(1, 11), (2, 20), (3, 30), (3, 31)]


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = make_counts_df(spark, (1, 0), (2, 1)).selectExpr(
        "part", "1 div total AS total"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert stored(table) == [(1, 10), (2, 20)]


def test_live_table_appends_batches_and_compacts_only_affected_partitions(spark, live):
    files_before = set(live.stored.read().inputFiles())
    unaffected_files = live.stored.read(["2"]).inputFiles()
    live.add(make_counts_df(spark, (1, 1), (3, 3)), "batch-1")
    assert files_before < set(live.stored.read().inputFiles())
    assert stored(live) == [(1, 11), (2, 20), (3, 3)]
    live.fold(drained=True)
    assert stored(live.stored) == [(1, 11), (2, 20), (3, 3)]
    assert live.stored.read(["2"]).inputFiles() == unaffected_files


@pytest.mark.parametrize("last_step", ["_write_version", "_alter", "_publish"])
def test_batch_replay_is_idempotent_after_compaction_crash(spark, live, last_step):
    changes_df = make_counts_df(spark, (1, 1), (2, 2), (3, 3))
    live.add(changes_df, "batch-6")
    live.add(changes_df.filter("part = 1"), "batch-7")
    with crash_after_call(ParquetTable, last_step), pytest.raises(Crash):
        live.fold()
    live.add(changes_df, "batch-7")
    assert stored(live) == [(1, 12), (2, 24), (3, 6)]
    live.fold()
    live.add(changes_df, "batch-7")
    assert stored(live) == [(1, 12), (2, 24), (3, 6)]


@pytest.mark.parametrize(
    "spec", [COUNTS_SPEC, replace(COUNTS_SPEC, partition_column=None)]
)
def test_reopen_restores_only_committed_rows(spark, warehouse, spec):
    table = warehouse.create(replace(spec, properties={"owner.team": "data"}))
    table.append(make_counts_df(spark, (1, 1), (2, 2)))
    table.replace(make_counts_df(spark, (1, 10), (3, 30)))
    table.add_column("device", "string")
    table.append(make_counts_df(spark, (1, 11), (4, 40)))
    with crash_after_call(ParquetTable, "_write_version"), pytest.raises(Crash):
        table.replace(make_counts_df(spark, (5, 50)))
    files = set(table.read().inputFiles())
    properties = table.properties()
    drop_from_catalog(table)

    for _ in range(2):
        table = warehouse.reopen(replace(spec, properties=properties))
        assert stored(table) == [(1, 10), (1, 11), (3, 30), (4, 40)]
        assert set(table.read().inputFiles()) == files
    assert "device" in table.read().columns and table.properties() == {
        "owner.team": "data"
    }
    table.append(make_counts_df(spark, (2, 22)))
    assert (2, 22) in stored(table)


def test_reopen_does_not_scan_file_listing(spark, warehouse, table):
    expected_rows = stored(table)
    drop_from_catalog(table)
    with capture_task_metrics(spark) as metrics:
        reopened_table = warehouse.reopen(COUNTS_SPEC)
    assert metrics.rows_read == metrics.rows_shuffled == 0
    assert stored(reopened_table) == expected_rows


@pytest.mark.parametrize(
    "spec", [COUNTS_SPEC, replace(COUNTS_SPEC, partition_column=None)]
)
@pytest.mark.parametrize("appends", [[], [[]], [[(1, None)], [(1, None)]]])
def test_reopen_handles_empty_tables_and_duplicate_nulls(
    spark, warehouse, spec, appends
):
    table = warehouse.create(spec)
    for rows in appends:
        table.append(make_counts_df(spark, *rows))
    drop_from_catalog(table)
    assert stored(warehouse.reopen(spec)) == [row for rows in appends for row in rows]


def test_reopen_rejects_folder_with_corrupt_file(warehouse, tmp_path):
    (tmp_path / "part=1").mkdir()
    # Simulate a truncated Parquet file.
    (tmp_path / "part=1" / "cut-off.parquet").write_bytes(b"PAR1, and no footer")
    with pytest.raises(IncompatibleFolderError):
        warehouse.reopen(COUNTS_SPEC, str(tmp_path))
    assert warehouse.table_names() == []


def test_interrupted_swap_completes_before_next_write(spark, warehouse, table):
    with crash_after_call(TableVersions, "begin_swap"), pytest.raises(Crash):
        table.replace(make_counts_df(spark, (1, 11), (2, 21)))
    table.append(make_counts_df(spark, (1, 12)))
    assert stored(table) == [(1, 11), (1, 12), (2, 21)]
    drop_from_catalog(table)
    assert stored(warehouse.reopen(COUNTS_SPEC)) == [(1, 11), (1, 12), (2, 21)]


@pytest.mark.parametrize(
    "change",
    [
        {"columns": "total string, part int"},
        {"columns": "total bigint, other int, part int"},
        {"partition_column": None},
        {"partition_column": "total"},
        {"name": "test.never_stored"},
    ],
)
def test_reopen_rejects_folder_incompatible_with_spec(warehouse, table, change):
    drop_from_catalog(table)
    with pytest.raises(IncompatibleFolderError):
        warehouse.reopen(replace(COUNTS_SPEC, **change))
    assert warehouse.table_names() == []


def test_add_column_does_not_rewrite_files(table):
    files_before = set(table.read().inputFiles())
    table.add_column("device", "string")
    table.add_column("device", "string")
    assert collect_tuples(table.read(), "part", "device") == [(1, None), (2, None)]
    assert set(table.read().inputFiles()) == files_before


def test_remove_data_files_rejects_unmanaged_paths(spark, warehouse, tmp_path):
    (tmp_path / "given.parquet").touch()
    for path in (str(tmp_path), f"{warehouse.root}/..", f"{warehouse.root}-other"):
        with pytest.raises(PermissionError):
            Folder(spark, path).remove_data_files()
    assert (tmp_path / "given.parquet").exists()


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in scratch.stage_as_parquet(spark.range(3)).inputFiles()
    )
    assert scratch.checkpoint_dataframe(spark.range(3)).count() == 3
    assert list(Path(checkpoint_dir).glob("*/rdd-*"))


def test_iceberg_history_uses_hidden_day_partitioning(spark):
    ddl = IcebergTable.create_statement(
        "lake.analytics.history", WATCH_HISTORY, "s3a://b/h"
    )
    assert "PARTITIONED BY (days(event_ts))" in ddl
    assert "event_day" not in ddl
    # Without the catalog, the statement parses but fails during analysis.
    with pytest.raises(AnalysisException, match="REQUIRES_SINGLE_PART_NAMESPACE"):
        spark.sql(ddl.replace("USING iceberg", "USING parquet"))
