"""Helpers for training, saving, applying and evaluating binary classifiers."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.scan import with_running_aggregates, total

# Scale factor that converts a probability to an order-preserving integer sort key.
_SCORE_STEPS = 2**62


def with_both_classes(examples: DataFrame) -> DataFrame:
    """Add one zero-filled example per ``label`` as a weak prior, so empty or single-class data can be fitted."""
    overrides = {"label": F.col("id"), "weight": F.lit(1)}
    placeholder_cols = [
        overrides.get(field.name, F.lit(0)).cast(field.dataType)
        for field in examples.schema
    ]
    return examples.union(
        examples.sparkSession.range(2, numPartitions=1).select(*placeholder_cols)
    )


def fit_and_save(pipeline: Pipeline, examples: DataFrame, path: str) -> None:
    """Fit the pipeline and save the model. An existing model at ``path`` is never overwritten."""
    pipeline.fit(examples).save(path)


def score_with_saved_model(path: str, df: DataFrame, score_col: str) -> DataFrame:
    """Add the saved model's positive-class probability as ``score_col``."""
    predictions = PipelineModel.load(path).transform(df)
    return predictions.select(
        *df.columns, vector_to_array(F.col("probability"))[1].alias(score_col)
    )


def quality(scored_df: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """Return a single row with ``positives``, ``negatives`` and ROC AUC, ignoring rows with a null label."""
    score_counts = (
        scored_df.dropna(subset=label_col)
        .groupBy((F.col(score_col) * _SCORE_STEPS).cast("bigint").alias("step"))
        .agg(
            F.count_if(label_col).alias("positives"),
            F.count_if(~F.col(label_col)).alias("negatives"),
        )
    )
    score_counts = with_running_aggregates(
        score_counts, [], ["step"], negatives_so_far=total(F.col("negatives"))
    )
    negatives_below = F.col("negatives_so_far") - F.col("negatives") / 2
    positives, negatives = (
        F.coalesce(F.sum(name), F.lit(0)) for name in ("positives", "negatives")
    )
    return score_counts.withColumn("wins", F.col("positives") * negatives_below).agg(
        positives.alias("positives"),
        negatives.alias("negatives"),
        F.try_divide(F.sum("wins"), positives.cast("double") * negatives).alias(
            "area_under_roc"
        ),
    )
