"""Predicts order failure at creation time from the order's channel, amount and time of day."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.times import HOUR_MS, time_bucket_index
from tallyline.models import STORED_CUTOFF_MS, classifiers
from tallyline.models.history import amount_magnitude
from tallyline.operators.scan import OrderedScan, lowest
from tallyline.schemas import FAILED, PROCESSING, SUCCESS
from tallyline.sinks.tables import next_version_path, publish
from tallyline.sources.tables import read_table
from tallyline.workspace import cached, resolve_output_folder

_CHANNEL_HASH_BUCKETS = 1024
_CATEGORICAL_COLUMNS = [
    "channel_code",
    "second_channel_code",
    "time_of_day",
    "has_amount",
]
_SOLVER_PARTITIONS = 4

# Solver task completion order adds floating-point noise to the scores, well below this precision.
_SCORE_DECIMALS = 6


def label_order_outcomes(cdc_df: DataFrame) -> DataFrame:
    """Return each order as created in ``PROCESSING``, with ``failed`` set from its first outcome (null if none)."""
    status = F.col("new_row.status")
    is_create = (F.col("op") == "c") & (status == PROCESSING)
    is_outcome = (F.col("op") == "u") & status.isin(SUCCESS, FAILED)
    order_struct = F.struct(
        "seq", "arrival_ms", "new_row.channel", "new_row.amount", "new_row.create_time"
    )
    events = cdc_df.filter(is_create | is_outcome).select(
        "id",
        "seq",
        F.when(is_create, order_struct).alias("order"),
        F.when(is_outcome, status == FAILED).alias("failed"),
    )
    scan = OrderedScan.plan(events, ["id"], ["seq"])
    since_creation = scan.last_step(
        scan.distinct(events), order=lowest(F.col("order"))
    ).dropna(subset="order")
    first_outcome = F.min_by(
        "failed", F.when(F.col("failed").isNotNull(), F.col("seq"))
    )
    orders = since_creation.groupBy("id").agg(
        F.min("order").alias("order"), first_outcome.alias("failed")
    )
    return orders.select("id", "order.*", "failed")


def _feature_columns() -> dict[str, Column]:
    """Return feature expressions with bounded cardinality. The channel is hashed twice to resolve collisions."""
    hour = F.coalesce(
        F.hour("create_time"),
        F.pmod(time_bucket_index(F.col("arrival_ms"), HOUR_MS), F.lit(24)),
    )
    return {
        "channel_code": F.pmod(F.xxhash64("channel"), F.lit(_CHANNEL_HASH_BUCKETS)),
        "second_channel_code": F.pmod(
            F.xxhash64("channel", F.lit(2)), F.lit(_CHANNEL_HASH_BUCKETS)
        ),
        "time_of_day": F.floor(hour / 6),
        "has_amount": F.col("amount").isNotNull(),
        "size": F.coalesce(F.rint(amount_magnitude() * 4) / 4, F.lit(0.0)),
    }


def train(orders: DataFrame, model_path: str) -> None:
    """Fit a logistic regression on the orders with a known outcome and save it.

    Orders with identical features and label are first aggregated into one weighted example, so the history is
    read only once and the solver iterates in parallel over a table of bounded size.
    """
    features = _feature_columns()
    labelled_df = orders.dropna(subset="failed").withColumns(
        {**features, "label": F.col("failed").cast("double")}
    )
    weighted_df = classifiers.with_both_classes(
        labelled_df.groupBy(*features, "label").agg(F.count("*").alias("weight"))
    )
    with cached(
        weighted_df.repartition(_SOLVER_PARTITIONS, *features).sortWithinPartitions(
            *weighted_df.columns
        )
    ) as examples:
        order_count = examples.agg(F.sum("weight")).first()[0]
        hasher = FeatureHasher(
            inputCols=list(features),
            categoricalCols=_CATEGORICAL_COLUMNS,
            outputCol="features",
            numFeatures=2**13,
        )
        regression = LogisticRegression(
            weightCol="weight",
            regParam=1 / order_count,
            standardization=False,
            tol=1e-5,
        )
        classifiers.fit_and_save(
            Pipeline(stages=[hasher, regression]), examples, model_path
        )


def order_failure_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff_ms: int = STORED_CUTOFF_MS,
) -> DataFrame:
    """Train on orders that succeeded or failed before the cutoff, and score all orders created at or after it.

    Writes the ``model``, the ``scores`` and a ``quality`` table of metrics for the scored orders to ``output``.
    """
    output_dir = resolve_output_folder(spark, "order_failure", output)
    cdc_df = read_table(spark, data_dir, "hot_order_changes")
    model_path = next_version_path(spark, f"{output_dir}/model")
    train(
        label_order_outcomes(cdc_df.filter(F.col("arrival_ms") < cutoff_ms)), model_path
    )
    holdout_df = (
        label_order_outcomes(cdc_df)
        .filter(F.col("arrival_ms") >= cutoff_ms)
        .withColumns(_feature_columns())
    )
    predictions = classifiers.score_with_saved_model(
        model_path, holdout_df, "failure_score"
    )
    rounded_score = F.round("failure_score", _SCORE_DECIMALS).alias("failure_score")
    scores = publish(
        predictions.select("id", "channel", rounded_score, "failed"),
        f"{output_dir}/scores",
    )
    publish(
        classifiers.quality(scores, "failure_score", "failed"), f"{output_dir}/quality"
    )
    return scores.drop("failed")
