"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from viewlake.session import is_local
from viewlake.storage.files import Folder


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="viewlake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a subfolder of the checkpoint folder that is deleted on application exit."""
    return Folder(spark, get_checkpoint_folder(spark)).temporary_folder()


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def stage_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as temporary Parquet files and read it back.

    Slightly more expensive than :func:`checkpoint_dataframe`, but enables column pruning and gives
    the planner accurate size statistics, so it only broadcasts data below the broadcast threshold.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse within the context. Lost cache blocks are recomputed."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
