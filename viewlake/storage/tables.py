"""Format-independent base classes and helpers for catalog tables."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from viewlake.functions.quoting import quote_identifier, quote_literal

TARGET_FILE_BYTES_PROPERTY = "write.target-file-size-bytes"
MAX_SNAPSHOT_AGE_PROPERTY = "history.expire.max-snapshot-age-ms"
DEFAULT_TARGET_FILE_BYTES = 128 * 1024 * 1024
DEFAULT_MAX_SNAPSHOT_AGE_MS = 5 * 24 * 60 * 60 * 1000


class MissingTableError(LookupError):
    """Raised when a job references a table that does not exist."""


@dataclass(frozen=True)
class TableSpec:
    """The definition of a table. ``columns`` is a DDL string and includes the partition column."""

    name: str
    columns: str
    partition_column: str | None = None
    properties: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Table(ABC):
    """A handle to an existing catalog table."""

    spark: SparkSession
    name: str
    location: str
    partition_column: str | None

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table's current rows."""

    @abstractmethod
    def append(self, rows: DataFrame) -> None:
        """Append rows as new files. Columns are matched by name and must have compatible types."""

    @abstractmethod
    def snapshot_count(self) -> int | None:
        """Return the number of retained snapshots, or None if the format does not support them."""

    def require(self) -> None:
        """Raise :class:`MissingTableError` if the table has been dropped since it was opened."""
        require_table(self.spark, self.name)

    def properties(self) -> dict[str, str]:
        """Return the table properties, excluding the writer options that Spark lists with them."""
        rows = self.spark.sql(
            f"SHOW TBLPROPERTIES {quote_identifier(self.name)}"
        ).collect()
        return {key: value for key, value in rows if not key.startswith("option.")}

    def number_property(self, key: str, default: int) -> int:
        """Parse a property as a non-negative integer, or return ``default`` if unset or invalid."""
        value = self.properties().get(key, "")
        return int(value) if value.isascii() and value.isdigit() else default

    def add_column(self, name: str, data_type: str) -> None:
        """Add a nullable column if missing. Existing files are unchanged and read it as null."""
        if name not in self._current().columns:
            self._alter(f"ADD COLUMNS ({quote_identifier(name)} {data_type})")

    def _current(self) -> DataFrame:
        self.spark.catalog.refreshTable(quote_identifier(self.name))
        return self.spark.table(quote_identifier(self.name))

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {quote_identifier(self.name)} {clause}")


def require_table(spark: SparkSession, name: str) -> None:
    """Raise :class:`MissingTableError` if the table does not exist in the catalog."""
    if not spark.catalog.tableExists(quote_identifier(name)):
        raise MissingTableError(f"table {name} does not exist; create it first")


def properties_clause(properties: Mapping[str, str]) -> str:
    """Build the ``TBLPROPERTIES`` clause for ``CREATE TABLE``, or ``""`` without properties."""
    pairs = ", ".join(
        f"{quote_literal(key)} = {quote_literal(v)}" for key, v in properties.items()
    )
    return f"TBLPROPERTIES ({pairs})" if pairs else ""
