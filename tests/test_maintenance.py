"""Test compaction, purging and admin commands on live tables."""

import os
import time
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from unittest import mock

import pytest

from tests.samples import make_event_row, make_events_df
from tests.support import (
    Crash,
    assert_same_rows,
    capture_task_metrics,
    crash_after_call,
    sql_result,
    sql_tuples,
    collect_tuples,
)
from viewlake.history.cleanup import purge_videos
from viewlake.maintenance.admin import run_command
from viewlake.maintenance.compaction import (
    BackgroundCompaction,
    compact,
    prepare_compaction,
    get_partition_stats,
)
from viewlake.plans import admin
from viewlake.plans.statements import load_statement
from viewlake.sources.literals import create_local_dataframe
from viewlake.storage.declarations import WATCH_HISTORY
from viewlake.storage.files import Folder
from viewlake.storage.parquet import ParquetTable, StaleRewriteError
from viewlake.storage.tables import MissingTableError, TableSpec
from viewlake.storage.warehouse import Warehouse

DAILY_TOTALS_SQL = """
    SELECT event_ts::DATE AS event_day, count(*) AS row_count, count(DISTINCT user_id) AS viewers,
        coalesce(sum(bytes_read), 0)::BIGINT AS bytes_read
    FROM ({rows}) GROUP BY ALL"""


def files_per_partition(table):
    return dict(collect_tuples(get_partition_stats(table), "partition", "data_files"))


@pytest.fixture
def fragmented(spark, history):
    """Return a table with three daily partitions: two with two files each and one with one file."""
    rows = [
        make_event_row("2024-01-01"),
        make_event_row("2024-01-02"),
        make_event_row("2024-01-02", video_id="v2"),
    ]
    history.append(make_events_df(spark, rows))
    history.append(
        make_events_df(spark, [*rows, make_event_row("2024-01-03", video_id="v2")])
    )
    return history


@pytest.mark.parametrize("files_per_wave", [1, 100])
def test_compaction_preserves_rows_and_skips_compact_partitions(
    fragmented, files_per_wave
):
    expected = fragmented.read().toArrow()
    untouched_files = fragmented.read(["2024-01-03"]).inputFiles()
    compact(fragmented, files_per_wave=files_per_wave)
    assert set(files_per_partition(fragmented).values()) == {1}
    assert fragmented.read(["2024-01-03"]).inputFiles() == untouched_files
    assert_same_rows(fragmented.read(), expected)
    assert not list(prepare_compaction(fragmented))


def test_compaction_splits_large_partition_into_balanced_target_size_files(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "a folder"), prefix="with_blank_")
    table = warehouse.create(TableSpec("test.large", "text string"))
    for _ in range(4):
        table.append(spark.range(20_000).selectExpr("uuid() AS text"))
    ((total_bytes,),) = collect_tuples(get_partition_stats(table), "size_bytes")

    compact(table, target_bytes=total_bytes // 3 + 1)

    file_sizes = [size for (size,) in collect_tuples(table.data_files(), "size_bytes")]
    assert len(file_sizes) == 3 and max(file_sizes) < 2 * min(file_sizes)
    assert table.read().distinct().count() == table.read().count() == 80_000


def test_compaction_merges_equal_size_files_into_balanced_files(spark, warehouse):
    table = warehouse.create(TableSpec("test.equal", "text string"))
    df = spark.range(8000, numPartitions=80).selectExpr("md5(string(id % 100)) AS text")
    df.write.insertInto(table.name)
    ((file_count, total_bytes),) = collect_tuples(
        get_partition_stats(table), "data_files", "size_bytes"
    )

    compact(table, target_bytes=total_bytes // 8)

    row_counts = [
        n
        for _, n in collect_tuples(table.read().groupBy("_metadata.file_name").count())
    ]
    assert (file_count, len(row_counts), sum(row_counts)) == (80, 8, 8000) and max(
        row_counts
    ) < 1600


def test_rewrite_preserves_rows_appended_between_prepare_and_commit(spark, fragmented):
    (rewrite,) = prepare_compaction(fragmented)
    fragmented.append(
        make_events_df(
            spark,
            [make_event_row("2024-01-01", "late"), make_event_row("2024-01-04", "new")],
        )
    )
    expected = fragmented.read().toArrow()
    fragmented.commit_rewrite(rewrite)
    assert_same_rows(fragmented.read(), expected)


def set_file_mtimes(files, mtime):
    for file in files:
        os.utime(file.removeprefix("file:"), (mtime, mtime))


def test_commit_after_concurrent_append_does_not_rescan_rewritten_files(spark, history):
    for _ in range(2):
        history.append(make_events_df(spark, [make_event_row("2024-01-01")] * 1000))
    set_file_mtimes(history.read().inputFiles(), 1_000_000)
    (rewrite,) = prepare_compaction(history)
    history.append(make_events_df(spark, [make_event_row("2024-01-01", "late")]))
    with capture_task_metrics(spark) as metrics:
        history.commit_rewrite(rewrite)
    assert 0 < metrics.rows_read < 1000
    assert collect_tuples(history.read().groupBy("user_id").count()) == [
        ("late", 1),
        ("u1", 2000),
    ]


@pytest.mark.parametrize("seconds_later", [-60, 0, 60.999])
def test_rewrite_preserves_null_and_duplicate_rows_regardless_of_file_mtime(
    spark, warehouse, seconds_later
):
    table = warehouse.create(TableSpec("test.texts", "text string"))
    df = create_local_dataframe(spark, [(None,), ("",), ("a",), ("a",)], "text string")
    for _ in range(2):
        table.append(df)
    original_files = set(table.read().inputFiles())
    set_file_mtimes(original_files, 1_000_000)
    (rewrite,) = prepare_compaction(table)
    table.append(df)
    set_file_mtimes(
        set(table.read().inputFiles()) - original_files, 1_000_000 + seconds_later
    )
    table.append(df.limit(0))

    table.commit_rewrite(rewrite)

    assert collect_tuples(table.read().groupBy("text").count()) == [
        ("", 3),
        ("a", 6),
        (None, 3),
    ]


def test_background_compaction_allows_concurrent_appends(spark, fragmented):
    compaction = BackgroundCompaction(fragmented)
    for _ in range(4):
        compaction.upkeep()
        fragmented.append(make_events_df(spark, [make_event_row("2024-01-01", "late")]))
    compaction.finish()
    assert files_per_partition(fragmented)["2024-01-02"] == 1
    assert collect_tuples(fragmented.read().groupBy("user_id").count()) == [
        ("late", 4),
        ("u1", 7),
    ]


@pytest.mark.parametrize("last_step", ["_write_version", "_publish"])
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(fragmented, last_step):
    expected = fragmented.read().toArrow()
    with crash_after_call(ParquetTable, last_step), pytest.raises(Crash):
        compact(fragmented, files_per_wave=1)
    assert_same_rows(fragmented.read(), expected)
    compact(fragmented)
    assert_same_rows(fragmented.read(), expected)
    assert set(files_per_partition(fragmented).values()) == {1}


def test_purge_rewrites_only_affected_partitions_and_invalidates_pending_compaction(
    spark, fragmented
):
    untouched_files = fragmented.read(["2024-01-03"]).inputFiles()
    deleted_ids = [("v1",), ("v1",), ("V2",)]
    videos = create_local_dataframe(spark, deleted_ids, "video_id string")
    (compaction,) = prepare_compaction(fragmented)

    purged_counts = purge_videos(fragmented, videos)

    with pytest.raises(StaleRewriteError):
        fragmented.commit_rewrite(compaction)
    assert collect_tuples(purged_counts) == [
        (date(2024, 1, 1), 2),
        (date(2024, 1, 2), 2),
    ]
    assert collect_tuples(fragmented.read(), "video_id") == [("v2",)] * 3
    assert fragmented.read(["2024-01-03"]).inputFiles() == untouched_files
    assert purge_videos(fragmented, videos).isEmpty()


def test_interrupted_purge_preserves_committed_batches(spark, fragmented):
    videos = create_local_dataframe(spark, [("v1",)], "video_id string")
    original_prepare = fragmented.prepare_rewrite

    def crash_on_second_partition(partitions, transform):
        if "2024-01-02" in partitions:
            raise Crash
        return original_prepare(partitions, transform)

    with mock.patch.object(
        ParquetTable, "prepare_rewrite", side_effect=crash_on_second_partition
    ):
        with pytest.raises(Crash):
            purge_videos(fragmented, videos, files_per_wave=2)

    assert collect_tuples(purge_videos(fragmented, videos)) == [(date(2024, 1, 2), 2)]
    assert collect_tuples(fragmented.read(), "video_id") == [("v2",)] * 3


def expired_files_after(warehouse, days):
    as_of = datetime.now(UTC) + timedelta(days=days)
    report = run_command(warehouse, "expire-snapshots", WATCH_HISTORY.name, clock=as_of)
    return {
        Path(path.removeprefix("file:"))
        for (path,) in collect_tuples(report, "file_path")
    }


def files_on_disk(table):
    return set(Path(table.location.removeprefix("file:")).rglob("*.parquet"))


def referenced_files(table):
    return {
        Path(path.removeprefix("file:"))
        for (path,) in collect_tuples(table.data_files(), "file_path")
    }


def test_retention_starts_at_file_replacement_despite_abandoned_rewrite(
    warehouse, fragmented
):
    expected = fragmented.read().toArrow()
    week_ago = time.time() - 7 * 86_400
    list(prepare_compaction(fragmented))
    for path in files_on_disk(fragmented):
        os.utime(path, (week_ago, week_ago))
    run_command(warehouse, "compact", WATCH_HISTORY.name)
    unreferenced = files_on_disk(fragmented) - referenced_files(fragmented)

    assert len(unreferenced) == 4 + 2
    assert [expired_files_after(warehouse, days) for days in (4, 6, 7)] == [
        set(),
        unreferenced,
        set(),
    ]
    assert files_on_disk(fragmented) == referenced_files(fragmented)
    assert_same_rows(fragmented.read(), expected)


def test_interrupted_snapshot_expiry_completes_on_next_run(warehouse, fragmented):
    compact(fragmented)
    with crash_after_call(Folder, "remove_data_files"), pytest.raises(Crash):
        expired_files_after(warehouse, 6)
    assert len(expired_files_after(warehouse, 6)) == 2
    assert files_on_disk(fragmented) == referenced_files(fragmented)


def test_persistent_warehouse_lists_expired_files_without_deleting_them(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "a lake"), prefix="lasting_")
    history = warehouse.create(WATCH_HISTORY)
    for _ in range(2):
        history.append(make_events_df(spark, [make_event_row("2024-01-01")]))
    original_files = files_on_disk(history)
    compact(history)
    assert expired_files_after(warehouse, 6) == original_files < files_on_disk(history)


def test_rejects_unknown_commands_and_missing_tables(warehouse):
    with pytest.raises(ValueError, match="unknown command"):
        run_command(warehouse, "vacuum")
    with pytest.raises(ValueError, match="needs a table"):
        run_command(warehouse, "compact")
    with pytest.raises(MissingTableError):
        run_command(warehouse, "describe", "analytics.nothing")


def test_compaction_job(spark, odd_data):
    daily_stats = admin.compact_watch_history(spark, odd_data).toArrow()
    expected = sql_result(odd_data, DAILY_TOTALS_SQL.format(rows="FROM watch_history"))
    assert_same_rows(daily_stats.drop(["files_before", "files_after"]), expected)
    assert max(daily_stats["files_before"].to_pylist()) > 1
    assert set(daily_stats["files_after"].to_pylist()) == {1}


def test_ingestion_during_compaction_job(spark, odd_data):
    source_sql = f"FROM watch_history UNION ALL BY NAME FROM ({load_statement('watch_ingest_stream')})"
    calls = []

    def spy_on(method_name):
        def wrapper(table, *args, original=getattr(ParquetTable, method_name)):
            calls.extend([method_name] * table.name.endswith(WATCH_HISTORY.name))
            return original(table, *args)

        return mock.patch.object(ParquetTable, method_name, wrapper)

    with spy_on("append"), spy_on("prepare_rewrite"), spy_on("commit_rewrite"):
        daily_stats = admin.ingest_during_compaction(spark, odd_data).drop("data_files")
    assert calls[-4:] == ["prepare_rewrite", "append", "commit_rewrite", "append"]
    assert_same_rows(
        daily_stats, sql_result(odd_data, DAILY_TOTALS_SQL.format(rows=source_sql))
    )


def test_reclaim_storage_job(spark, odd_data):
    totals_sql = "SELECT count(*), count(DISTINCT user_id), sum(bytes_read)::BIGINT FROM watch_history"
    (totals,) = sql_tuples(odd_data, totals_sql)
    runs = collect_tuples(admin.reclaim_table_storage(spark, odd_data))
    replaced_files, live_files = runs[0][2:4]
    assert replaced_files > live_files > 0
    assert runs == [
        (*run, live_files, *totals)
        for run in [(4, 0, replaced_files), (6, replaced_files, 0), (7, 0, 0)]
    ]


def test_table_profile_job(spark, odd_data):
    profile = admin.table_profile(spark, odd_data)
    expected_sql = "SELECT event_ts::DATE, count(*), 1 FROM watch_history GROUP BY 1"
    assert collect_tuples(
        profile, "event_day", "row_count", "data_files"
    ) == sql_tuples(odd_data, expected_sql)


def test_admin_job(spark, odd_data):
    ((day_count, row_count, video_count),) = sql_tuples(
        odd_data,
        """SELECT count(DISTINCT event_ts::DATE), count(*), (SELECT count(*) FROM video_index)
        FROM watch_history""",
    )
    assert collect_tuples(admin.catalog_admin_run(spark, odd_data)) == [
        ("analytics", "watch_history", 8, "event_day", day_count, row_count, None),
        ("search", "videos", 9, None, 0, video_count, None),
    ]
