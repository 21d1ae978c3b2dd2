"""Predict which recently active viewers will churn (watch nothing in the next period)."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    log1p,
    unix_micros,
    when,
)

from viewlake.functions.events import event_day
from viewlake.functions.numbers import floor_div, sum_or_zero
from viewlake.functions.times import (
    DAY,
    MICROSECOND,
    timestamp_literal,
    seconds_between,
    within,
)
from viewlake.learning.classifier import train_and_score
from viewlake.storage.scratch import checkpoint_dataframe

FEATURE_COLUMNS = ["log_active_days", "log_earlier_days", "log_events", "idle_days"]


def predict_churn(
    history: DataFrame,
    cutoff: datetime,
    model_dir: str,
    period: timedelta = timedelta(days=14),
) -> DataFrame:
    """Return the churn label and probability for each viewer active in the period before ``cutoff``.

    The training set is built one period earlier, so its labels are known at the cutoff. The model
    and its metrics are saved in ``model_dir``.
    """
    train_df = checkpoint_dataframe(
        _build_churn_dataset(history, cutoff - period, period)
    )
    predictions = train_and_score(
        train_df,
        _build_churn_dataset(history, cutoff, period),
        FEATURE_COLUMNS,
        "churned",
        model_dir,
    )
    return predictions.select(
        "user_id",
        "active_days",
        "churned",
        col("probability").alias("churn_probability"),
    )


def _build_churn_dataset(
    history: DataFrame, cutoff: datetime, period: timedelta
) -> DataFrame:
    """For last period's viewers, build features from the last two periods and labels from the next."""
    micros_since_cutoff = unix_micros("event_ts") - unix_micros(
        timestamp_literal(cutoff)
    )
    period_index = floor_div(micros_since_cutoff, period // MICROSECOND).alias(
        "period_no"
    )
    is_earlier, is_recent, is_future = (
        col("period_no") == index for index in (-2, -1, 0)
    )
    idle_seconds = seconds_between(
        F.max(when(is_recent, col("last_ts"))), timestamp_literal(cutoff)
    )
    return (
        history.filter(within("event_ts", cutoff - 2 * period, cutoff + period))
        .groupBy("user_id", period_index, event_day())
        .agg(count("*").alias("events"), F.max("event_ts").alias("last_ts"))
        .groupBy("user_id")
        .agg(
            count_if(is_recent).alias("active_days"),
            (~bool_or(is_future)).alias("churned"),
            log1p(count_if(is_recent)).alias("log_active_days"),
            log1p(count_if(is_earlier)).alias("log_earlier_days"),
            log1p(sum_or_zero(when(is_recent, col("events")))).alias("log_events"),
            (idle_seconds / DAY.total_seconds()).alias("idle_days"),
        )
        .filter(col("active_days") > 0)
    )
