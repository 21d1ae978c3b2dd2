"""Tests for the CLI, run in the shared test Spark session."""

import os
import signal
import threading
import time

import pytest

from tests.samples import MessageArchive, video_message, watch_message
from tests.support import (
    assert_same_rows,
    data_dir,
    expected_job_result,
    sql_tuples,
    collect_tuples,
)
from viewlake.cli import main
from viewlake.storage.declarations import VIDEO_STATE, WATCH_HISTORY
from viewlake.videos.state import get_current_documents


@pytest.fixture
def run(spark, warehouse):
    """Return a CLI runner that first drops warehouse tables from the catalog to simulate a new process."""

    def run_command(*args):
        for name in warehouse.table_names():
            spark.sql(f"DROP TABLE {warehouse.prefix}{name}")
        main(
            [
                *map(str, args),
                "--warehouse",
                warehouse.root,
                "--prefix",
                warehouse.prefix,
            ]
        )

    return run_command


def test_builds_compacted_history_from_empty_warehouse(
    spark, run, warehouse, tmp_path, capsys
):
    MessageArchive(spark, tmp_path).send(
        watch_message(), watch_message(version="1.1", device="tv")
    )
    run("create-tables")
    run("ingest-watches", "--archive", tmp_path, "--compact-hours", 168)
    run("backfill", "--archive", tmp_path)
    run("redrive", "--versions", "1.0", "1.1", "--keys", "device")
    for command in ("compact", "expire-snapshots", "describe"):
        run(command, WATCH_HISTORY.name)
    run("list")

    history_df = warehouse.table(WATCH_HISTORY.name).read()
    assert collect_tuples(history_df, "device") == [("tv",), (None,), (None,)]
    assert len(history_df.inputFiles()) == 1
    stdout = capsys.readouterr().out
    assert all(text in stdout for text in ("recovered 1", "zstd", "watch_quarantine"))


def test_syncs_and_exports_videos(spark, run, warehouse, tmp_path):
    archive = MessageArchive(spark, tmp_path / "inbox")
    archive.send(video_message())
    run("create-tables")
    run("sync-videos", "--archive", archive.folder)
    run("fold", VIDEO_STATE.name)
    run("export-videos", "--archive", archive.folder, "--folder", tmp_path / "bulk")

    assert collect_tuples(
        get_current_documents(VIDEO_STATE.create(warehouse)), "video_id"
    ) == [("v1",)]
    exported_text = "".join(
        path.read_text() for path in tmp_path.glob("bulk/*/*/part-*")
    )
    assert exported_text.startswith('{"index":{"_index":"videos","_id":"v1"}}\n')


def test_sigterm_stops_consumer_after_current_batch(spark, run, warehouse, tmp_path):
    def send_sigterm_during_batch():
        while not any(
            query.status["isDataAvailable"] for query in spark.streams.active
        ):
            time.sleep(0.05)
        os.kill(os.getpid(), signal.SIGTERM)

    MessageArchive(spark, tmp_path).send(watch_message())
    run("create-tables")
    threading.Thread(target=send_sigterm_during_batch, daemon=True).start()
    run("ingest-watches", "--archive", tmp_path, "--interval", "1 second")
    assert warehouse.table(WATCH_HISTORY.name).read().count() == 1
    assert not spark.streams.active


@pytest.mark.parametrize(
    ("arguments", "status"),
    [(["describe", "no.table"], 1), (["vacuum"], 2), (["compact"], 2)],
)
def test_invalid_arguments_exit_with_error_status(run, arguments, status):
    with pytest.raises(SystemExit) as exc_info:
        run(*arguments)
    assert exc_info.value.code == status


def test_lists_and_runs_jobs_by_name(spark, odd_data, tmp_path, capsys):
    main(["jobs"])
    assert "table_inventory" in capsys.readouterr().out
    output_path = str(tmp_path / "result")
    main(["run", "table_inventory", "--data", odd_data, "--output", output_path])
    assert_same_rows(
        spark.read.parquet(output_path),
        expected_job_result(odd_data, "table_inventory"),
    )


def test_warns_when_catalog_is_not_persistent(run, caplog):
    run("list")
    assert "the catalog ends with this command" in caplog.text


def test_job_accepts_clock_table_and_folder_options(spark, tmp_path):
    dataset_dir = data_dir("sf0.001")
    table_name = "analytics.watch_history"
    options = [
        "--clock",
        "2030-01-01",
        "--table",
        table_name,
        "--folder",
        f"{tmp_path}/kept",
    ]
    main(
        [
            "run",
            "expire_snapshots",
            "--data",
            dataset_dir,
            "--output",
            f"{tmp_path}/result",
            *options,
        ]
    )

    count_query = f"SELECT table_ref, count(*) - 1 FROM table_snapshots WHERE table_ref = '{table_name}'"
    expired_counts_df = (
        spark.read.parquet(f"{tmp_path}/result").groupBy("table_ref").count()
    )
    assert collect_tuples(expired_counts_df) == sql_tuples(
        dataset_dir, f"{count_query} GROUP BY 1"
    )
    assert list((tmp_path / "kept").rglob("*.parquet"))


def test_rejects_unsupported_job_option(capsys):
    with pytest.raises(SystemExit):
        main(["run", "table_inventory", "--data", "anywhere", "--clock", "2030-01-01"])
    assert "takes no --clock" in capsys.readouterr().err
