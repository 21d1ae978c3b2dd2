"""Save and load evaluation metrics stored alongside a model."""

import logging
from collections.abc import Mapping

from pyspark.sql import SparkSession

from viewlake.sources.literals import create_local_dataframe

logger = logging.getLogger(__name__)


def save_metrics(
    spark: SparkSession, model_dir: str, metrics: Mapping[str, float | None]
) -> None:
    """Log a model's metrics and write them to ``<model_dir>/quality``."""
    logger.info("quality of the model in %s: %s", model_dir, dict(metrics))
    df = create_local_dataframe(
        spark, list(metrics.items()), "metric string, value double"
    )
    df.coalesce(1).write.parquet(f"{model_dir}/quality")


def load_metrics(spark: SparkSession, model_dir: str) -> dict[str, float | None]:
    """Load the metrics saved with a model."""
    return dict(spark.read.parquet(f"{model_dir}/quality").collect())
