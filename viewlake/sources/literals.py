"""Build DataFrames from small Python collections, such as catalog metadata and parameters."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def to_arrow_table(rows: Sequence[tuple], schema: str) -> pa.Table:
    """Convert rows to an Arrow table with the given DDL schema."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(struct_type))


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a local relation from rows, using Arrow to avoid starting Python workers."""
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)
