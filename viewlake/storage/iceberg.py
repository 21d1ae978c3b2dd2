"""Iceberg tables, for sessions that have the Iceberg runtime and a catalog configured.

Iceberg provides atomic commits and maintenance procedures, so each operation is a single statement.
The operations cover the history table: creation, ingestion, compaction and snapshot expiration.
The statements are checked against Spark's parser only; they have not been run against Iceberg.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from viewlake.functions.events import event_day
from viewlake.functions.quoting import quote_identifier, quote_literal
from viewlake.storage.tables import Table, TableSpec, properties_clause


class IcebergTable(Table):
    """An Iceberg table named ``catalog.namespace.table``. ``event_day`` is a hidden partition."""

    @staticmethod
    def create_statement(name: str, spec: TableSpec, location: str) -> str:
        schema, partition_expr = StructType.fromDDL(spec.columns), spec.partition_column
        if partition_expr == "event_day" and "event_ts" in schema.names:
            schema = StructType(
                [field for field in schema if field.name != partition_expr]
            )
            partition_expr = "days(event_ts)"
        partitioning = f"PARTITIONED BY ({partition_expr})" if partition_expr else ""
        return (
            f"CREATE TABLE IF NOT EXISTS {quote_identifier(name)} ({schema.toDDL()}) "
            f"USING iceberg {partitioning} "
            f"LOCATION {quote_literal(location)} {properties_clause(spec.properties)}"
        )

    def read(self) -> DataFrame:
        df = self._current()
        return (
            df.withColumn("event_day", event_day()) if "event_ts" in df.columns else df
        )

    def append(self, rows: DataFrame) -> None:
        rows.to(self._current().schema).writeTo(quote_identifier(self.name)).append()

    def snapshot_count(self) -> int:
        return self.spark.table(quote_identifier(f"{self.name}.snapshots")).count()

    def compact(self) -> DataFrame:
        """Compact small data files toward the table's target file size."""
        return self._call("rewrite_data_files")

    def expire_snapshots(self, older_than: datetime) -> DataFrame:
        """Expire snapshots committed before ``older_than``, except the current one."""
        return self._call(
            "expire_snapshots", f"older_than => TIMESTAMP '{older_than.isoformat()}'"
        )

    def _call(self, procedure: str, *args: str) -> DataFrame:
        catalog, _, table = self.name.partition(".")
        args_sql = ", ".join([f"table => {quote_literal(table)}", *args])
        return self.spark.sql(
            f"CALL {quote_identifier(catalog)}.system.{procedure}({args_sql})"
        )
