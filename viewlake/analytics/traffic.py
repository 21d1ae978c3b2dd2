"""Traffic metrics over time: bandwidth, concurrent sessions and ingestion anomalies."""

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    create_map,
    desc,
    explode,
    get,
    greatest,
    lit,
    map_from_entries,
    min_by,
    sequence,
    size,
    sort_array,
    struct,
    timestamp_seconds,
    trunc,
    unix_seconds,
    when,
)

from viewlake.analytics.sessions import SESSION_KEYS
from viewlake.functions.events import event_day, has_session
from viewlake.functions.times import (
    MICROSECOND,
    MINUTE,
    day_start,
    periods_since_epoch,
    shift_timestamp,
    utc_day,
    utc_hour,
)
from viewlake.history.cleanup import distinct_events
from viewlake.operators.ranking import first_per_key


def compute_bandwidth(history: DataFrame) -> DataFrame:
    """Roll up events, bytes, viewers and peak hourly bytes by hour, day, month and overall.

    Events are deduplicated, and negative byte counts are treated as 0.
    """
    hour = utc_hour("event_ts").alias("hour")
    hourly = (
        distinct_events(history)
        .groupBy(hour)
        .agg(
            count("*").alias("events"),
            F.sum(greatest("bytes_read", lit(0))).alias("bytes"),
        )
    )
    volumes = _group_by_period(hourly).agg(
        F.sum("events").alias("events"),
        F.sum("bytes").alias("bytes_served"),
        F.max("bytes").alias("peak_hour_bytes"),
    )
    viewer_counts = _group_by_period(history.select(hour, "user_id").distinct()).agg(
        count_distinct("user_id").alias("viewers")
    )
    return volumes.join(viewer_counts, "period").select(
        "period.*", "events", "bytes_served", "viewers", "peak_hour_bytes"
    )


def compute_peak_concurrency(history: DataFrame) -> DataFrame:
    """Compute each day's session count, peak concurrency and the time it was first reached.

    A sweep line over session starts and ends runs in parallel for each minute. The daily running
    total then only needs each minute's net change and local peak.
    """
    intervals = (
        history.filter(has_session())
        .groupBy(event_day(), *SESSION_KEYS)
        .agg(F.min("event_ts").alias("first"), F.max("event_ts").alias("last"))
    )
    # A session is still open at its last event and closes one microsecond later.
    boundaries = create_map(
        lit(1), "first", lit(-1), shift_timestamp("last", MICROSECOND)
    )
    deltas = (
        intervals.select("event_day", explode(boundaries).alias("step", "at"))
        .groupBy("event_day", "at")
        .agg(F.sum("step").alias("step"), count_if(col("step") > 0).alias("opened"))
        .withColumn("minute", periods_since_epoch("at", MINUTE))
    )
    minute_window = Window.partitionBy("event_day", "minute").orderBy("at")
    per_minute = (
        deltas.withColumn("rise", F.sum("step").over(minute_window))
        .groupBy("event_day", "minute")
        .agg(
            F.sum("step").alias("net"),
            F.sum("opened").alias("opened"),
            F.max("rise").alias("rise"),
            min_by("at", struct(-col("rise"), "at")).alias("peak_at"),
        )
    )
    day_window = Window.partitionBy("event_day")
    open_at_minute_start = F.sum("net").over(day_window.orderBy("minute")) - col("net")
    peaks = per_minute.select(
        "event_day",
        F.sum("opened").over(day_window).alias("sessions"),
        (open_at_minute_start + col("rise")).alias("peak_sessions"),
        "peak_at",
    )
    return first_per_key(peaks, ["event_day"], [desc("peak_sessions"), "peak_at"])


def detect_ingestion_anomalies(
    history: DataFrame, factor: int = 3, min_difference: int = 10
) -> DataFrame:
    """Compare hourly ingested row counts with the same hour's median over the prior seven days.

    An hour is flagged as a surge or drop if it is more than ``factor`` times higher or lower than
    that baseline and differs from it by at least ``min_difference`` rows.
    """
    per_day = (
        history.groupBy(utc_hour("ingested_at").alias("hour_start"))
        .count()
        .groupBy(utc_day("hour_start").alias("day"))
        .agg(
            map_from_entries(collect_list(struct("hour_start", "count"))).alias(
                "counts"
            )
        )
    )
    date_spine = per_day.agg(explode(sequence(F.min("day"), F.max("day"))).alias("day"))
    hour_start = timestamp_seconds(unix_seconds(day_start("day")) + col("hour") * 3600)
    hourly = (
        date_spine.join(per_day, "day", "left")
        .withColumn("hour", explode(sequence(lit(0), lit(23))))
        .withColumn("hour_start", hour_start)
        .withColumn("events", coalesce(col("counts")[col("hour_start")], lit(0)))
    )
    trailing_window = Window.partitionBy("hour").orderBy("day").rowsBetween(-7, -1)
    prior_counts = sort_array(collect_list("events").over(trailing_window))
    events = col("events")
    baseline = col("baseline")
    status = (
        when(baseline.isNull(), "unknown")
        .when(
            (events > factor * baseline) & (events - baseline >= min_difference),
            "surge",
        )
        .when(
            (factor * events < baseline) & (baseline - events >= min_difference), "drop"
        )
        .otherwise("normal")
    )
    return hourly.withColumn(
        "baseline", when(size(prior_counts) == 7, get(prior_counts, 3))
    ).select("hour_start", "events", "baseline", status.alias("verdict"))


def _group_by_period(df: DataFrame) -> GroupedData:
    """Group rows at hour, day, month and total grain, based on their ``hour`` column."""
    period_starts = {
        "hour": col("hour"),
        "day": day_start(utc_day("hour")),
        "month": day_start(trunc(utc_day("hour"), "month")),
        "total": lit(None).cast("timestamp"),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return df.withColumn("period", explode(array(*periods))).groupBy("period")
