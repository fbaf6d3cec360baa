"""Scores payments for fraud with a model trained on manual review labels."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.times import WEEK_MS
from tallyline.models import STORED_CUTOFF_MS, classifiers
from tallyline.models.history import amount_magnitude, with_history
from tallyline.operators.risk import fraud_labels
from tallyline.sinks.tables import next_version_path, publish
from tallyline.sources.tables import read_table
from tallyline.workspace import cached, materialize, resolve_output_folder

_GROUPING_KEYS = {
    "everyone": [],
    "user": ["user_id"],
    "address": ["ip"],
    "place": ["country"],
    "user_address": ["user_id", "ip"],
    "user_place": ["user_id", "country"],
}
_EXAMPLES_PER_TASK = 200_000
_MIN_TASKS = 8


def _feature_columns() -> dict[str, Column]:
    """Return the feature expressions. Most are ratios or time gaps, which stay comparable as the history grows."""

    def count_ratio(subgroup: str, group: str) -> Column:
        return (F.col(f"{subgroup}.count") + 1) / (F.col(f"{group}.count") + 1)

    def capped_gap_ms(group: str) -> Column:
        return F.least(F.col(f"{group}.gap_ms"), F.lit(WEEK_MS))

    return {
        "signed_size": F.signum("amount") * amount_magnitude(),
        "size_over_habit": amount_magnitude()
        - (F.col("user.size_sum") + amount_magnitude()) / (F.col("user.count") + 1),
        "user_payments": F.least(F.col("user.count"), F.lit(100)),
        "user_gap": capped_gap_ms("user"),
        "address_gap": capped_gap_ms("address"),
        "address_payments": F.least(F.col("address.count"), F.lit(100)),
        "address_share_of_user": count_ratio("user_address", "user"),
        "user_share_of_address": count_ratio("user_address", "address"),
        "country_share_of_user": count_ratio("user_place", "user"),
        "country_share": count_ratio("place", "everyone"),
    }


def build_payment_features(payments: DataFrame) -> DataFrame:
    features = [
        expr.cast("double").alias(name) for name, expr in _feature_columns().items()
    ]
    return with_history(payments, _GROUPING_KEYS).select("seq", "event_time", *features)


def train(features: DataFrame, labels: DataFrame, model_path: str) -> None:
    """Fit a random forest on the labelled payments and save it.

    Training is deterministic: the forest's split statistics are counts, which sum exactly, and the
    partitioning and row order depend only on the examples themselves.
    """
    labelled_df = features.join(labels, "seq").withColumn(
        "label", F.col("is_fraud").cast("double")
    )
    assembler = VectorAssembler(
        inputCols=list(_feature_columns()), outputCol="features"
    )
    forest = RandomForestClassifier(
        numTrees=48, maxDepth=7, minInstancesPerNode=3, seed=0
    )
    with cached(classifiers.with_both_classes(labelled_df)) as examples:
        num_partitions = _MIN_TASKS + examples.count() // _EXAMPLES_PER_TASK
        train_df = examples.repartition(num_partitions, "seq").sortWithinPartitions(
            "seq", "label"
        )
        classifiers.fit_and_save(
            Pipeline(stages=[assembler, forest]), train_df, model_path
        )


def payment_fraud_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff_ms: int = STORED_CUTOFF_MS,
) -> DataFrame:
    """Train on reviewed payments from before the cutoff, and score all payments at or after it.

    Writes the ``model``, the ``scores`` and a ``quality`` table of metrics for the scored payments to ``output``.
    """
    output_dir = resolve_output_folder(spark, "payment_fraud", output)
    features = materialize(
        build_payment_features(read_table(spark, data_dir, "pay_events"))
    )
    labels = fraud_labels(read_table(spark, data_dir, "pay_reviews"))
    model_path = next_version_path(spark, f"{output_dir}/model")
    train(features.filter(F.col("event_time") < cutoff_ms), labels, model_path)
    predictions = classifiers.score_with_saved_model(
        model_path, features.filter(F.col("event_time") >= cutoff_ms), "fraud_score"
    )
    scores = publish(predictions.select("seq", "fraud_score"), f"{output_dir}/scores")
    publish(
        classifiers.quality(scores.join(labels, "seq"), "fraud_score", "is_fraud"),
        f"{output_dir}/quality",
    )
    return scores
