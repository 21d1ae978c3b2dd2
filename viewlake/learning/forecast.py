"""Forecast hourly watch event counts for the next week."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    floor,
    lit,
    median,
    pmod,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
)

from viewlake.functions.times import timestamp_literal, utc_hour, within
from viewlake.learning.quality import save_metrics
from viewlake.storage.scratch import checkpoint_dataframe

_WEEK = timedelta(weeks=1)
_HOURS_PER_WEEK = 7 * 24


def forecast_traffic(
    history: DataFrame, start: datetime, model_dir: str, lookback_weeks: int = 4
) -> DataFrame:
    """Return hourly forecast and actual event counts for the week from ``start``, a UTC hour boundary.

    Each forecast is the hour's share of daily traffic times the median total for that weekday, both
    over the last ``lookback_weeks``. The median is robust to outages and traffic spikes. The mean
    absolute errors of the forecast and of a constant baseline are saved to ``<model_dir>/quality``.
    """
    offsets = history.sparkSession.range(
        -lookback_weeks * _HOURS_PER_WEEK, _HOURS_PER_WEEK, numPartitions=1
    )
    hour_start = timestamp_seconds(
        unix_seconds(timestamp_literal(start)) + col("id") * 3600
    )
    calendar = offsets.select(
        hour_start.alias("hour_start"),
        floor(col("id") / 24).alias("day"),
        pmod("id", lit(24)).alias("hour"),
    )
    hourly_counts = (
        history.filter(
            within("event_ts", start - lookback_weeks * _WEEK, start + _WEEK)
        )
        .groupBy(utc_hour("event_ts").alias("hour_start"))
        .agg(count("*").alias("actual_events"))
    )

    past_events = when(col("day") < 0, col("actual_events"))
    global_window = Window.partitionBy()
    weekday_window = Window.partitionBy(pmod("day", lit(7)))
    hour_share = try_divide(
        F.sum(past_events).over(Window.partitionBy("hour")),
        F.sum(past_events).over(global_window),
    )
    forecast = median("day_total").over(weekday_window) * coalesce("hour_share", lit(0))
    predictions = checkpoint_dataframe(
        calendar.join(hourly_counts, "hour_start", "left")
        .fillna({"actual_events": 0})
        .repartition(1)
        .withColumn("day_total", F.sum(past_events).over(Window.partitionBy("day")))
        .withColumns(
            {"hour_share": hour_share, "flat": avg(past_events).over(global_window)}
        )
        .withColumn("forecast_events", forecast)
        .filter(col("day") >= 0)
    )

    errors = predictions.agg(
        avg(F.abs(col("forecast_events") - col("actual_events"))).alias("mean_error"),
        avg(F.abs(col("flat") - col("actual_events"))).alias("baseline_mean_error"),
    )
    save_metrics(history.sparkSession, model_dir, errors.first().asDict())
    return predictions.select("hour_start", "actual_events", "forecast_events")
