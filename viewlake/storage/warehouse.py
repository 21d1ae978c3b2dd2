"""A warehouse: catalog namespaces whose tables and checkpoints share a root folder."""

from dataclasses import dataclass
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from viewlake.functions.quoting import quote_identifier, quote_literal
from viewlake.session import configure
from viewlake.storage.files import Folder, list_files
from viewlake.storage.iceberg import IcebergTable
from viewlake.storage.parquet import ParquetTable
from viewlake.storage.scratch import create_scratch_folder
from viewlake.storage.tables import Table, TableSpec, require_table
from viewlake.storage.versions import VERSIONS_FOLDER, TableVersions


class IncompatibleFolderError(ValueError):
    """Raised when a folder's files do not match the spec of the table being registered."""


@dataclass(frozen=True)
class Warehouse:
    """Creates and opens tables by their ``namespace.table`` names.

    ``prefix`` is prepended to every namespace in the catalog so that multiple warehouses, such as
    staging and production, can share a metastore. If ``iceberg_catalog`` is set, tables are Iceberg
    tables in that catalog; otherwise they are Parquet tables in the session catalog.
    """

    spark: SparkSession
    root: str
    prefix: str = ""
    iceberg_catalog: str | None = None

    def __post_init__(self) -> None:
        configure(self.spark)

    @classmethod
    def scratch(cls, spark: SparkSession, root: str | None = None) -> "Warehouse":
        """Create an empty warehouse. Without ``root``, files are deleted on application exit."""
        return cls(
            spark,
            root or create_scratch_folder(spark),
            prefix=f"scratch_{uuid4().hex[:12]}_",
        )

    def folder(self, name: str) -> str:
        """Return the path for non-table output, such as export files and models."""
        return f"{self.root}/_output/{name}"

    def checkpoint(self, consumer_group: str) -> str:
        """Return the checkpoint location for a consumer group."""
        return f"{self.root}/_checkpoints/{consumer_group}"

    def create(self, spec: TableSpec) -> Table:
        """Create a table and its namespace. An existing table is left unchanged."""
        if not self._knows(spec):
            location = self._location(spec)
            if Folder(self.spark, location).entries():
                raise FileExistsError(
                    f"{location} holds files unknown to the catalog; reopen it"
                )
            self._declare(spec, location)
        return self.table(spec.name)

    def reopen(self, spec: TableSpec, location: str | None = None) -> ParquetTable:
        """Register an existing Parquet table in the catalog without modifying its data files.

        Superseded files and files from unfinished rewrites are excluded. Columns added since the
        table was declared are restored. An already registered table is left unchanged.
        """
        if self._knows(spec):
            return self.table(spec.name)
        location = location or self._location(spec)
        folders = TableVersions(
            self.spark, location, spec.partition_column
        ).latest_folders()
        added_columns = self._check_files(spec, location, folders)
        self._declare(spec, location)
        table = self.table(spec.name)
        for name, data_type in added_columns.items():
            table.add_column(name, data_type)
        table.point_at(folders)
        return table

    def is_stored(self, spec: TableSpec) -> bool:
        """Return whether the table's location exists in storage, regardless of catalog state."""
        return Folder(self.spark, self._location(spec)).exists()

    def table(self, name: str) -> Table:
        """Open a table, or raise :class:`MissingTableError`."""
        name = self._qualified(name)
        require_table(self.spark, name)
        metadata = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {quote_identifier(name)}"
        ).collect()
        labels = [label for label, _, _ in metadata]
        details = {label: value for label, value, _ in metadata}
        partition_column = None
        if "# Partition Information" in labels:
            partition_column = labels[labels.index("# col_name") + 1]
        elif details.get("Part 0") == "days(event_ts)":
            partition_column = "event_day"
        location = details["Location"].partition(f"/{VERSIONS_FOLDER}/")[0]
        table_class = IcebergTable if self.iceberg_catalog else ParquetTable
        return table_class(self.spark, name, location, partition_column)

    def table_names(self) -> list[str]:
        """List the tables in all of the warehouse's namespaces, excluding views."""
        catalog = quote_identifier(self._catalog())
        return sorted(
            f"{namespace.removeprefix(self.prefix)}.{table.name}"
            for (namespace,) in self.spark.sql(
                f"SHOW NAMESPACES IN {catalog}"
            ).collect()
            if namespace.startswith(self.prefix)
            for table in self.spark.catalog.listTables(f"{catalog}.{namespace}")
            if table.tableType in ("MANAGED", "EXTERNAL")
        )

    def _knows(self, spec: TableSpec) -> bool:
        return self.spark.catalog.tableExists(
            quote_identifier(self._qualified(spec.name))
        )

    def _location(self, spec: TableSpec) -> str:
        return f"{self.root}/{spec.name.replace('.', '/')}"

    def _declare(self, spec: TableSpec, location: str) -> None:
        name = self._qualified(spec.name)
        table_class = IcebergTable if self.iceberg_catalog else ParquetTable
        namespace = quote_identifier(name.rpartition(".")[0])
        namespace_location = quote_literal(location.rpartition("/")[0])
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {namespace_location}"
        )
        self.spark.sql(table_class.create_statement(name, spec, location))
        Folder(self.spark, location).make()

    def _check_files(
        self, spec: TableSpec, location: str, folders: dict[str, str]
    ) -> dict[str, str]:
        """Validate partitioning and schema against ``spec``; return the types of extra columns."""
        names = (
            name
            for name in Folder(self.spark, location).entries()
            if name[0] not in "_."
        )
        partition_columns = {
            name.partition("=")[0] if "=" in name else None for name in names
        }
        if partition_columns - {spec.partition_column}:
            raise IncompatibleFolderError(
                f"{location} is not partitioned as {spec.name} is"
            )
        if not Folder(self.spark, location).exists():
            raise IncompatibleFolderError(f"{location} does not exist")
        reader = self.spark.read.options(mergeSchema=True, recursiveFileLookup=True)
        try:
            dtypes = dict(reader.parquet(*folders.values()).dtypes)
        except (Py4JJavaError, PySparkException) as error:
            # Schema inference fails without files. Checking only on failure avoids a second listing.
            if list_files(self.spark, folders.values()).isEmpty():
                return {}
            raise IncompatibleFolderError(
                f"the files in {location} have no common schema"
            ) from error
        for field in StructType.fromDDL(spec.columns):
            expected_type = field.dataType.simpleString()
            if (
                field.name != spec.partition_column
                and dtypes.pop(field.name, None) != expected_type
            ):
                raise IncompatibleFolderError(
                    f"the files in {location} lack {field.name} {expected_type}"
                )
        return dtypes

    def _catalog(self) -> str:
        return self.iceberg_catalog or "spark_catalog"

    def _qualified(self, name: str) -> str:
        return f"{self._catalog()}.{self.prefix}{name}"
