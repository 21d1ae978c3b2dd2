"""Train, save and apply logistic regression models for the binary classification jobs."""

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, try_divide

from viewlake.learning.quality import save_metrics
from viewlake.storage.scratch import checkpoint_dataframe

_PROBABILITY_DECIMALS = 4


def train_and_score(
    train_df: DataFrame,
    test_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    model_dir: str,
) -> DataFrame:
    """Fit on ``train_df`` and return ``test_df`` with the ``probability`` that ``label_col`` is true.

    ``train_df`` is read twice. The model is saved to ``<model_dir>/model`` and its metrics on
    ``test_df`` to ``<model_dir>/quality``.
    """
    examples = train_df.select(
        col(label_col).cast("double").alias("label"), *feature_cols
    )
    # Add one all-zero example per class so the fit is defined even if either or both are missing.
    dummy_examples = train_df.sparkSession.range(2, numPartitions=1).selectExpr(
        "id", *["0"] * len(feature_cols)
    )
    stages = [
        VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
        LogisticRegression(probabilityCol="odds", regParam=1e-4, maxIter=30, tol=1e-5),
    ]
    model = Pipeline(stages=stages).fit(examples.union(dummy_examples))
    model.save(f"{model_dir}/model")

    probability = vector_to_array(col("odds"))[1].alias("probability")
    predictions = checkpoint_dataframe(
        model.transform(test_df).select(*test_df.columns, probability)
    )
    save_metrics(
        test_df.sparkSession, model_dir, evaluate_classifier(predictions, label_col)
    )
    return predictions


def evaluate_classifier(
    predictions: DataFrame, label_col: str
) -> dict[str, float | None]:
    """Compute ROC AUC, mean predicted ``probability`` and the observed positive rate.

    Probabilities are binned to bound the number of points on the ROC curve.
    """
    probability_bin = F.round("probability", _PROBABILITY_DECIMALS).alias("level")
    bins = predictions.groupBy(probability_bin).agg(
        count_if(col(label_col)).alias("yes"), count_if(~col(label_col)).alias("no")
    )
    positives = col("yes").cast("double")
    negatives = col("no").cast("double")
    negatives_below = F.sum(negatives).over(Window.orderBy("level")) - negatives / 2
    metrics = bins.withColumn("outranked", negatives_below).agg(
        try_divide(
            F.sum(positives * col("outranked")), F.sum(positives) * F.sum(negatives)
        ).alias("roc_area"),
        (
            F.sum(col("level") * (positives + negatives)) / F.sum(positives + negatives)
        ).alias("mean_probability"),
        (F.sum(positives) / F.sum(positives + negatives)).alias("observed_share"),
    )
    return metrics.first().asDict()
