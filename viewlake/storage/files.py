"""File system operations missing from the DataFrame API, for any storage Spark can access."""

from collections.abc import Collection
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

_temporary_folders: set[str] = set()


def list_files(spark: SparkSession, folders: Collection[str]) -> DataFrame:
    """List files recursively as ``file_path, folder, partition, size_bytes, modified_at``.

    No files are opened. ``partition`` is the value from a ``column=value`` parent folder, or ``""``.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(list(folders)).selectExpr(
        "path AS file_path",
        "regexp_extract(path, '(.*)/') AS folder",
        "regexp_extract(path, '=([^/]*)/[^/]*$') AS partition",
        "length AS size_bytes",
        "modificationTime AS modified_at",
    )


class Folder:
    """A folder on a Hadoop file system. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.name = path.rpartition("/")[2]
        self._spark = spark
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._folder = self._to_path(path)
        self._system = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())

    def full_path(self) -> str:
        """Return the fully qualified path, including the scheme, as it appears in file listings."""
        return self._system.makeQualified(self._folder).toString()

    def exists(self) -> bool:
        return self._system.exists(self._folder)

    def make(self) -> None:
        self._system.mkdirs(self._folder)

    def entries(self) -> dict[str, int]:
        """Map each entry name in the folder to its modification time in milliseconds."""
        if not self.exists():
            return {}
        statuses = self._system.listStatus(self._folder)
        return {
            status.getPath().getName(): status.getModificationTime()
            for status in statuses
        }

    def holds(self, name: str) -> bool:
        return self._system.exists(self._to_path(self._folder, name))

    def holds_file(self, name: str) -> bool:
        return self._system.isFile(self._to_path(self._folder, name))

    def subfolder(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{name}")

    def subfolder_with(self, marker: str) -> "Folder | None":
        """Return the first subfolder containing ``marker`` (a completed write attempt), if any."""
        for name in self.entries():
            if self.holds(f"{name}/{marker}"):
                return self.subfolder(name)
        return None

    def new_subfolder(self) -> "Folder":
        """Return a uniquely named subfolder without creating it."""
        return self.subfolder(uuid4().hex)

    def move_to(self, target: "Folder") -> None:
        """Rename the folder to ``target``, which must not exist."""
        if target.exists() or not self._system.rename(self._folder, target._folder):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def touch(self, name: str) -> None:
        """Write an empty file, overwriting any existing one and updating its modification time."""
        self._system.create(self._to_path(self._folder, name)).close()

    def temporary_folder(self) -> str:
        """Create a subfolder that is deleted on application exit and return its path."""
        folder = self.subfolder(f"viewlake-{uuid4().hex}")
        folder.make()
        self._system.deleteOnExit(folder._folder)
        _temporary_folders.add(folder.full_path())
        return folder._folder.toString()

    def is_temporary(self) -> bool:
        """Return whether this path is within a temporary folder created by this application."""
        path = f"{self.full_path()}/"
        return any(
            path.startswith(f"{temp_root}/") for temp_root in tuple(_temporary_folders)
        )

    def remove_data_files(self) -> None:
        """Delete the folder's Parquet files, non-recursively. Raise unless :meth:`is_temporary`."""
        if not self.is_temporary():
            raise PermissionError(f"{self.path} was not made by this application")
        for name in self.entries():
            if name.endswith(".parquet"):
                self._system.delete(self._to_path(self._folder, name), False)
