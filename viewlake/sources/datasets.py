"""Schemas and reader for a dataset: a directory of service tables stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from viewlake.session import configure
from viewlake.sources.logs import MESSAGE_SCHEMA, read_archive, stream_archive
from viewlake.storage.files import Folder

SCHEMAS = {
    "watch_log": MESSAGE_SCHEMA,
    "video_log": MESSAGE_SCHEMA,
    "watch_history": """
        event_type string, video_id string, user_id string, session_id string,
        bytes_read bigint, event_ts timestamp, ingested_at timestamp""",
    "video_index": """
        video_id string, title string, description string, duration_seconds bigint,
        size_bytes bigint, upload_status string, created_at string, updated_at string,
        indexed_at timestamp""",
    "consumer_commits": """
        consumer_group string, topic string, log_partition bigint, next_offset bigint,
        committed_at timestamp""",
    "catalog_tables": """
        table_ref string, table_namespace string, table_location string,
        schema_fields array<struct<
            field_id int, field_name string, field_type string, is_required boolean>>,
        partition_fields array<struct<source_id int, transform_name string, field_name string>>,
        table_properties array<struct<prop_key string, prop_value string>>,
        current_snapshot_id bigint""",
    "table_snapshots": """
        snapshot_id bigint, table_ref string, parent_id bigint, committed_at timestamp,
        commit_kind string""",
    "snapshot_files": """
        snapshot_id bigint, file_path string, partition_day date, record_count bigint,
        size_bytes bigint""",
    "storage_objects": """
        version_id string, object_path string, entry_kind string, size_bytes bigint,
        storage_class string, modified_at timestamp""",
}


class Dataset:
    """Configures the session and reads a directory's tables with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = folder

    def read(self, name: str) -> DataFrame:
        if SCHEMAS[name] == MESSAGE_SCHEMA:
            return read_archive(self.spark, self._path(name))
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def stream(self, log_name: str) -> DataFrame:
        return stream_archive(self.spark, self._path(log_name))

    def stored_bytes(self, name: str) -> int:
        return Folder(self.spark, self._path(name)).total_bytes()

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
