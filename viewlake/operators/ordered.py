"""Per-key lag, lead and running aggregates that avoid sorting a hot key in a single task.

Non-skewed keys use a regular window. Rows with hot keys are range-partitioned by sort order into
evenly sized slices. Each slice is windowed independently, then values carried between slices are
computed from one summary row per slice and joined back. The result is exact.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from viewlake.operators.skew import find_hot_keys
from viewlake.storage.scratch import checkpoint_dataframe


@dataclass(frozen=True)
class Scan:
    """An ordered window computation that can be evaluated per slice and then merged."""

    within: Callable[[WindowSpec], Column]
    """Computes the partial result within the row's slice."""
    summary: Callable[[Column], Column]
    """Aggregates a slice into a summary for other slices, given the sort key."""
    across: Callable[[Column, WindowSpec], Column]
    """Computes the value carried into a slice from the ordered summaries."""
    merge: Callable[[Column, Column], Column]
    """Combines the ``within`` result with the carried value, which may be null."""


def previous(value: Column) -> Scan:
    """Build a lag scan. ``value`` must be non-null; wrap nullable values in a struct."""
    return Scan(
        within=lag(value).over,
        summary=lambda order: max_by(value, order),
        across=lambda summary, window: lag(summary).over(window),
        merge=coalesce,
    )


def following(value: Column) -> Scan:
    """Build a lead scan. ``value`` must be non-null; wrap nullable values in a struct."""
    return Scan(
        within=lead(value).over,
        summary=lambda order: min_by(value, order),
        across=lambda summary, window: lead(summary).over(window),
        merge=coalesce,
    )


def running_sum(value: Column) -> Scan:
    """Build a running sum that includes the current row. ``value`` must be non-null."""
    return _build_running_scan(
        value, F.sum, lambda partial, carry: partial + coalesce(carry, lit(0))
    )


def running_max(value: Column) -> Scan:
    """Build a running maximum that includes the current row and ignores nulls."""
    return _build_running_scan(value, F.max, greatest)


def running_min(value: Column) -> Scan:
    """Build a running minimum that includes the current row and ignores nulls."""
    return _build_running_scan(value, F.min, least)


def _build_running_scan(
    value: Column,
    aggregate: Callable[[Column], Column],
    merge: Callable[[Column, Column], Column],
) -> Scan:
    start = Window.unboundedPreceding
    return Scan(
        within=lambda rows: aggregate(value).over(
            rows.rowsBetween(start, Window.currentRow)
        ),
        summary=lambda _: aggregate(value),
        across=lambda summary, window: aggregate(summary).over(
            window.rowsBetween(start, -1)
        ),
        merge=merge,
    )


def scan_in_order(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    scans: Mapping[str, Scan],
    repeats_matter: bool = True,
) -> DataFrame:
    """Add one column per scan, computed over each key's rows in ascending ``order``.

    Keys must be non-null, and hot keys are detected eagerly. Rows that tie on ``order`` stay in
    one slice, so rows with hot keys are deduplicated first if ``repeats_matter`` is false.
    """
    is_hot = find_hot_keys(rows, keys)
    if is_hot is None:
        return _scan_groups(rows, keys, order, scans)
    hot_rows = rows.filter(is_hot) if repeats_matter else rows.filter(is_hot).distinct()
    non_skewed = _scan_groups(rows.filter(~is_hot), keys, order, scans)
    return non_skewed.unionByName(_scan_slices(hot_rows, keys, order, scans))


def number_by_count(
    rows: DataFrame, key: str, count_col: str, output_col: str
) -> DataFrame:
    """Add a 1-based row number by descending ``count_col``, then the unique, non-null ``key``."""
    single_group = rows.withColumns(
        {"_all": col(key).isNull(), "_descending": -col(count_col)}
    )
    scans = {output_col: running_sum(lit(1))}
    numbered = scan_in_order(single_group, ["_all"], ["_descending", key], scans)
    return numbered.drop("_all", "_descending")


def _scan_groups(
    rows: DataFrame,
    partition_cols: Sequence[str],
    order: Sequence[str],
    scans: Mapping[str, Scan],
) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy(*order)
    return rows.withColumns({name: scan.within(window) for name, scan in scans.items()})


def _scan_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    scans: Mapping[str, Scan],
) -> DataFrame:
    # Range boundaries are randomly sampled, so checkpoint to give both reads below the same slices.
    partitioned = rows.repartitionByRange(*keys, *order)
    sliced = checkpoint_dataframe(
        partitioned.withColumn("_slice", spark_partition_id())
    )
    slice_keys = [*keys, "_slice"]
    summary_window = Window.partitionBy(*keys).orderBy("_slice")

    carry_scans = {f"_carried_{name}": scan for name, scan in scans.items()}
    carry_values = (
        sliced.groupBy(*slice_keys)
        .agg(
            *(
                scan.summary(struct(*order)).alias(name)
                for name, scan in carry_scans.items()
            )
        )
        .withColumns(
            {
                name: scan.across(col(name), summary_window)
                for name, scan in carry_scans.items()
            }
        )
    )
    merged_cols = {
        name: scan.merge(col(name), col(f"_carried_{name}"))
        for name, scan in scans.items()
    }
    return (
        _scan_groups(sliced, slice_keys, order, scans)
        .join(carry_values, slice_keys)
        .withColumns(merged_cols)
        .select(*rows.columns, *scans)
    )
