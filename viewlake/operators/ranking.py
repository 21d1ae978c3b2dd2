"""Top-k row selection per key.

Spark applies a filter on ``row_number`` both before and after the shuffle, so each task shuffles
at most ``k`` rows for a hot key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``k`` rows per key in the given order, ranked from 1 in ``rank_column``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_column, row_number).filter(col(rank_column) <= k)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key in the given order."""
    return top_per_key(rows, keys, order_by, 1, "_rank").drop("_rank")


def max_per_key(rows: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the row with the maximum value of ``column`` for each key."""
    return first_per_key(rows, keys, [desc(column)])
