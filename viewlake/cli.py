"""Run the consumers, the admin commands and the batch jobs from the command line."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from viewlake.history.loading import backfill, redrive
from viewlake.maintenance.admin import COMMAND_HELP, TABLE_COMMANDS, run_command
from viewlake.maintenance.compaction import BackgroundCompaction
from viewlake.messages.watch import ACCEPTED_VERSIONS
from viewlake.plans.registry import all_jobs
from viewlake.session import build_session
from viewlake.sources.logs import read_archive, stream_archive, stream_kafka
from viewlake.storage import declarations
from viewlake.storage.declarations import (
    TABLE_REGISTRY,
    VIDEO_STATE,
    WATCH_HISTORY,
    WATCH_QUARANTINE,
)
from viewlake.storage.live import LiveTableSpec, LiveTable
from viewlake.storage.tables import MissingTableError
from viewlake.storage.warehouse import IncompatibleFolderError, Warehouse
from viewlake.streaming.batches import run_until_signalled
from viewlake.streaming.video_sync import export_videos, sync_videos
from viewlake.streaming.watch_ingest import ingest_watch_events
from viewlake.videos.bulk_export import MAX_FILE_BYTES

logger = logging.getLogger(__name__)

_MAX_DISPLAY_ROWS = 100
# Maps each 'run' option to the job parameter it sets.
_JOB_OPTIONS = {"clock": "clock", "table": "table_ref", "folder": "folder"}


class UsageError(ValueError):
    """Raised when a command is given an invalid combination of options."""


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s [%(name)s] %(message)s")
    logging.getLogger("viewlake").setLevel(logging.INFO)
    try:
        args.handler(args)
    except (MissingTableError, IncompatibleFolderError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    except UsageError as error:
        parser.error(str(error))


def _run_admin_command(args: Namespace) -> None:
    _output_report(
        run_command(_open_warehouse(args), args.command, args.table, clock=args.clock),
        args.output,
    )


def _ingest_watches(args: Namespace) -> None:
    """stream watch messages into the history table"""
    if args.compact_hours and args.iceberg_catalog:
        raise UsageError("an Iceberg table is compacted by the command 'compact'")
    warehouse = _open_warehouse(args)
    history = warehouse.table(args.table)
    compaction_hook = None
    if args.compact_hours:
        compaction_hook = BackgroundCompaction(
            history, timedelta(hours=args.compact_hours)
        ).upkeep
    query = ingest_watch_events(
        _messages(warehouse.spark, args),
        history,
        warehouse.table(WATCH_QUARANTINE.name),
        warehouse.checkpoint(args.group),
        interval=args.interval,
        versions=args.versions,
        optional_keys=args.keys,
        counts=warehouse.table(declarations.WATCH_COUNTS.name),
        upkeep=compaction_hook,
    )
    run_until_signalled(query)


def _sync_videos(args: Namespace) -> None:
    """stream video messages into the video table"""
    warehouse = _open_warehouse(args)
    query = sync_videos(
        _messages(warehouse.spark, args),
        _open_live_table(warehouse, replace(VIDEO_STATE, name=args.table)),
        warehouse.table(declarations.VIDEO_QUARANTINE.name),
        warehouse.checkpoint(args.group),
        interval=args.interval,
        counts=warehouse.table(declarations.VIDEO_COUNTS.name),
    )
    run_until_signalled(query)


def _export_videos(args: Namespace) -> None:
    """stream video messages into bulk files for a search index"""
    warehouse = _open_warehouse(args)
    query = export_videos(
        _messages(warehouse.spark, args),
        args.index,
        args.folder,
        _open_live_table(warehouse, declarations.EXPORTED_POSITIONS),
        warehouse.table(declarations.EXPORT_QUARANTINE.name),
        warehouse.checkpoint(args.group),
        max_file_bytes=args.file_bytes,
        interval=args.interval,
        counts=warehouse.table(declarations.EXPORT_COUNTS.name),
    )
    run_until_signalled(query)


def _compact_videos(args: Namespace) -> None:
    """store one row per video in a table whose consumer is stopped"""
    _open_live_table(_open_warehouse(args), declarations.LIVE_TABLES[args.table]).fold()


def _backfill(args: Namespace) -> None:
    """append an archived watch log to the history table in one batch"""
    warehouse = _open_warehouse(args)
    messages = read_archive(warehouse.spark, args.archive)
    backfill(
        messages, warehouse.table(args.table), warehouse.table(WATCH_QUARANTINE.name)
    )


def _redrive(args: Namespace) -> None:
    """recover quarantined watch messages under more accepted versions"""
    warehouse = _open_warehouse(args)
    quarantine = warehouse.table(WATCH_QUARANTINE.name)
    history = warehouse.table(args.table)
    print(
        f"recovered {redrive(quarantine, history, args.versions, args.keys).count()} messages"
    )


def _list_jobs(_args: Namespace) -> None:
    """list the jobs that 'run' accepts"""
    for name, job in all_jobs().items():
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(args: Namespace) -> None:
    """run a job on a dataset folder"""
    job = all_jobs()[args.job]
    options = {
        option: value for option in _JOB_OPTIONS if (value := getattr(args, option))
    }
    for option in options:
        if _JOB_OPTIONS[option] not in inspect.signature(job).parameters:
            raise UsageError(f"{args.job} takes no --{option}")
    # A job's working tables only live as long as the application, so avoid any shared metastore.
    spark = build_session({"spark.sql.catalogImplementation": "in-memory"})
    job_kwargs = {_JOB_OPTIONS[option]: value for option, value in options.items()}
    _output_report(job(spark, args.data, **job_kwargs), args.output)


def _open_warehouse(args: Namespace) -> Warehouse:
    """Open the warehouse and re-register stored, declared tables missing from the catalog."""
    warehouse = Warehouse(
        build_session(), args.warehouse, args.prefix, args.iceberg_catalog
    )
    if args.iceberg_catalog is None:
        if warehouse.spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
            logger.warning(
                "the catalog ends with this command; others will find only the declared tables"
            )
        for spec in filter(warehouse.is_stored, TABLE_REGISTRY):
            warehouse.reopen(spec)
    return warehouse


def _open_live_table(warehouse: Warehouse, spec: LiveTableSpec) -> LiveTable:
    return LiveTable(spec, warehouse.table(spec.name))


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _messages(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.archive:
        return stream_archive(spark, args.archive, args.batch_size)
    return stream_kafka(spark, args.brokers, args.topic, args.batch_size)


def _output_report(report: DataFrame, output_path: str | None) -> None:
    if output_path is None:
        report.show(_MAX_DISPLAY_ROWS, truncate=False)
    else:
        report.write.parquet(output_path)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="viewlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Namespace], None], summary: str = ""
    ) -> ArgumentParser:
        command = subparsers.add_parser(name, help=summary or handler.__doc__)
        command.set_defaults(
            handler=handler, table=None, iceberg_catalog=None, clock=None
        )
        return command

    for name, summary in COMMAND_HELP.items():
        command = add_command(name, _run_admin_command, summary)
        _add_output_arg(_add_iceberg_args(_add_warehouse_args(command)))
        if name in TABLE_COMMANDS:
            command.add_argument("table", help="namespace.table")
        if name == "expire-snapshots":
            _add_clock_arg(command)

    command = _add_warehouse_args(
        add_command("ingest-watches", _ingest_watches), WATCH_HISTORY.name
    )
    _add_versions_args(
        _add_source_args(_add_iceberg_args(command), "watch-events", "history-writer")
    )
    command.add_argument(
        "--compact-hours", type=float, help="compact meanwhile, at this pace"
    )

    command = _add_warehouse_args(
        add_command("sync-videos", _sync_videos), VIDEO_STATE.name
    )
    _add_source_args(command, "video-events", "index-writer")

    command = _add_warehouse_args(add_command("export-videos", _export_videos))
    _add_source_args(command, "video-events", "index-exporter")
    command.add_argument("--index", default="videos", help="name of the search index")
    command.add_argument("--folder", required=True, help="gets one subfolder per batch")
    command.add_argument(
        "--file-bytes", type=int, default=MAX_FILE_BYTES, help="limit per file"
    )

    _add_warehouse_args(add_command("fold", _compact_videos)).add_argument(
        "table", choices=declarations.LIVE_TABLES
    )

    command = _add_iceberg_args(
        _add_warehouse_args(add_command("backfill", _backfill), WATCH_HISTORY.name)
    )
    command.add_argument(
        "--archive", required=True, help="Parquet file or folder of messages"
    )

    _add_versions_args(
        _add_warehouse_args(add_command("redrive", _redrive), WATCH_HISTORY.name)
    )

    add_command("jobs", _list_jobs)
    command = _add_output_arg(add_command("run", _run_job))
    command.add_argument("job", choices=all_jobs(), metavar="job")
    command.add_argument("--data", required=True, help="folder of <table>.parquet")
    command.add_argument("--table", help="the one table to work on, instead of all")
    command.add_argument(
        "--folder", help="new folder in which files, models or tables are kept"
    )
    _add_clock_arg(command)
    return parser


def _add_warehouse_args(
    command: ArgumentParser, default_table: str | None = None
) -> ArgumentParser:
    command.add_argument(
        "--warehouse", required=True, help="folder of tables and checkpoints"
    )
    command.add_argument(
        "--prefix", default="", help="prefix of the warehouse's namespaces"
    )
    if default_table is not None:
        command.add_argument("--table", default=default_table, help="the target table")
    return command


def _add_iceberg_args(command: ArgumentParser) -> ArgumentParser:
    command.add_argument(
        "--iceberg-catalog", help="use the Iceberg tables of this catalog"
    )
    return command


def _add_source_args(command: ArgumentParser, topic: str, group: str) -> ArgumentParser:
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument("--brokers", help="Kafka bootstrap servers")
    source.add_argument("--archive", help="Parquet file or folder of messages")
    command.add_argument("--topic", default=topic)
    command.add_argument(
        "--group", default=group, help="consumer group; names the checkpoint"
    )
    command.add_argument(
        "--batch-size", type=int, help="most messages, or files, per batch"
    )
    command.add_argument(
        "--interval", help="such as '1 second'; without it, drain and stop"
    )
    return command


def _add_versions_args(command: ArgumentParser) -> ArgumentParser:
    command.add_argument(
        "--versions", nargs="+", default=ACCEPTED_VERSIONS, help="to accept"
    )
    command.add_argument(
        "--keys", nargs="+", default=(), help="further payload keys to store"
    )
    return command


def _add_clock_arg(command: ArgumentParser) -> ArgumentParser:
    command.add_argument(
        "--clock",
        type=_parse_timestamp,
        help="ISO 8601 time to take as now; default UTC",
    )
    return command


def _add_output_arg(command: ArgumentParser) -> ArgumentParser:
    command.add_argument(
        "--output", help="new folder for the whole result, instead of showing it"
    )
    return command
