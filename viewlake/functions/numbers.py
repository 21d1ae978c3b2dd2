"""Exact integer arithmetic; dividing as doubles would lose precision beyond 53 bits."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, pmod


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Return ``floor(value / divisor)``. The divisor must be positive."""
    divisor = lit(divisor)
    return call_function("div", value - pmod(value, divisor), divisor)


def ceil_div(value: Column, divisor: Column | int) -> Column:
    """Return ``ceil(value / divisor)``. The divisor must be positive."""
    return -floor_div(-value, divisor)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, treating nulls as 0."""
    return coalesce(F.sum(value), lit(0))
