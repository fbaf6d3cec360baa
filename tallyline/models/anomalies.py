"""Unsupervised anomaly detection that ranks payments by their deviation from the user's baseline.

The baseline is computed from the user's other payments and smoothed towards the global average, which handles
cold-start users. Amount, time and location each yield a log-scale *deviation*, where 1 is clearly unusual. The
score is the sum of squared deviations, so one large deviation outweighs several small ones.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.times import DAY_MS, HOUR_MS, MINUTE_MS, time_bucket_index
from tallyline.models.history import amount_magnitude
from tallyline.operators import risk
from tallyline.operators.event_time import RISK_WINDOWS
from tallyline.operators.scan import with_running_aggregates, total
from tallyline.operators.skew import HotKeys, salted_join
from tallyline.sources.tables import read_table
from tallyline.workspace import Scratch, materialize

_GROUPING_KEYS = {
    "user_minute": ["user_id", "minute"],
    "user_hour": ["user_id", "hour"],
    "user_country": ["user_id", "country"],
    "user": ["user_id"],
    "any_hour": ["hour"],
    "any_country": ["country"],
}

# A deviation of 1 means 10x the baseline amount or payment rate, or an hour or country with this share of payments.
_UNUSUAL_FACTOR = 10
_UNUSUAL_HOUR_SHARE = 0.01
_UNUSUAL_COUNTRY_SHARE = 0.05

# Weight of the global prior, as a number of the user's own payments. Hourly shares need more data to estimate.
_PRIOR_PAYMENTS = 2
_PRIOR_PAYMENTS_FOR_HOURS = 24

# Log amounts are summed and scores are ranked in fixed point at this scale, so reruns give identical results.
_FIXED_POINT_SCALE = 10**6


def _with_baseline_stats(payments: DataFrame, scratch: Scratch) -> DataFrame:
    """Add payment counts per group, per-user and global log-amount sums, and the user's active minute count.

    The aggregates are joined one at a time, so each payment stays a single narrow row and needs no regrouping.
    """
    event_time = F.col("event_time")
    features_df = payments.select(
        "seq",
        "user_id",
        "country",
        F.col("country").isNotNull().alias("has_country"),
        F.floor(F.pmod(event_time, F.lit(DAY_MS)) / HOUR_MS).alias("hour"),
        time_bucket_index(event_time, MINUTE_MS).alias("minute"),
        F.rint(amount_magnitude() * _FIXED_POINT_SCALE)
        .cast("decimal(18,0)")
        .alias("size"),
    )
    count = F.count("*")
    magnitude_sum = F.sum("size").cast("double")
    extra_aggs = {
        "user": [
            magnitude_sum.alias("user_size_sum"),
            F.count_distinct("minute").alias("user_minutes"),
        ]
    }
    enriched_df = features_df
    for name, keys in _GROUPING_KEYS.items():
        count_col = f"{name}_payments"
        totals = scratch.keep(
            features_df.groupBy(*keys).agg(
                count.alias(count_col), *extra_aggs.get(name, [])
            )
        )
        # Per-user totals compress so well that Spark would broadcast millions of rows. A sort-merge join can spill.
        left_df = enriched_df.hint("merge") if "user_id" in keys else enriched_df
        enriched_df = HotKeys.among(totals, keys, size=count_col).join(
            left_df, totals, spread_by=["seq"]
        )
    return enriched_df.crossJoin(
        features_df.agg(
            count.alias("all_payments"), magnitude_sum.alias("all_size_sum")
        )
    )


def _squared_deviations() -> dict[str, Column]:
    user_count = F.col("user_payments")
    global_count = F.col("all_payments")
    magnitude = F.col("size").cast("double")

    def smoothed_mean(
        leave_one_out_sum: Column,
        global_sum: Column,
        prior_weight: int = _PRIOR_PAYMENTS,
    ) -> Column:
        return (leave_one_out_sum + prior_weight * global_sum / global_count) / (
            user_count - 1 + prior_weight
        )

    def squared_deviation(log_ratio: Column, unusual_ratio: float) -> Column:
        return (F.greatest(log_ratio, F.lit(0.0)) / math.log(unusual_ratio)) ** 2

    baseline_magnitude = smoothed_mean(
        F.col("user_size_sum") - magnitude, F.col("all_size_sum")
    )
    hour_share = smoothed_mean(
        F.col("user_hour_payments") - 1,
        F.col("any_hour_payments"),
        _PRIOR_PAYMENTS_FOR_HOURS,
    )
    country_share = smoothed_mean(
        F.col("user_country_payments") - 1, F.col("any_country_payments")
    )
    baseline_rate = (user_count + _PRIOR_PAYMENTS) / (
        F.col("user_minutes") + _PRIOR_PAYMENTS
    )
    hour_score = squared_deviation(
        -F.log(24 * hour_share), 1 / (24 * _UNUSUAL_HOUR_SHARE)
    )
    burst_score = squared_deviation(
        F.log(F.col("user_minute_payments") / baseline_rate), _UNUSUAL_FACTOR
    )
    return {
        "amount": squared_deviation(
            (magnitude - baseline_magnitude) / _FIXED_POINT_SCALE, _UNUSUAL_FACTOR
        ),
        "time": hour_score + burst_score,
        "place": F.when(
            F.col("has_country"),
            squared_deviation(-F.log(country_share), 1 / _UNUSUAL_COUNTRY_SHARE),
        ).otherwise(0),
    }


def score_payments(payments: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each payment's ``anomaly_score`` and ``main_reason`` (``amount``, ``time`` or ``place``)."""
    deviations = _squared_deviations()
    deviations_df = _with_baseline_stats(payments, scratch).withColumns(deviations)
    max_deviation = F.greatest(
        *[
            F.struct(F.col(name).alias("size"), F.lit(name).alias("name"))
            for name in deviations
        ]
    )
    score = (
        F.rint(sum(map(F.col, deviations)) * _FIXED_POINT_SCALE) / _FIXED_POINT_SCALE
    )
    return deviations_df.select(
        "seq",
        "user_id",
        score.alias("anomaly_score"),
        max_deviation["name"].alias("main_reason"),
    )


def payment_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every payment, and rank those not yet flagged by a rule or reviewed, most anomalous first."""
    payments = read_table(spark, data_dir, "pay_events")
    payment_panes = payments.select(
        "seq", "user_id", RISK_WINDOWS.pane(F.col("event_time")).alias("pane")
    )
    alerts = salted_join(
        payment_panes,
        risk.alerted_panes(payments),
        ["user_id", "pane"],
        ["seq"],
        "left",
    )
    flags_df = alerts.join(
        risk.fraud_labels(read_table(spark, data_dir, "pay_reviews")), "seq", "left"
    ).select(
        "seq",
        F.col("alerts").isNotNull().alias("rule_flagged"),
        F.col("is_fraud").isNotNull().alias("reviewed"),
    )
    with Scratch(spark) as scratch:
        scored_df = materialize(score_payments(payments, scratch).join(flags_df, "seq"))
    is_review_candidate = ~F.col("rule_flagged") & ~F.col("reviewed")
    sortable_df = scored_df.withColumn(
        "descent", F.rint(-F.col("anomaly_score") * _FIXED_POINT_SCALE).cast("bigint")
    )
    ranked_df = with_running_aggregates(
        sortable_df,
        [],
        ["descent", "seq"],
        review_rank=total(is_review_candidate.cast("int")),
    )
    return ranked_df.select(
        *scored_df.columns,
        F.when(is_review_candidate, F.col("review_rank")).alias("review_rank"),
    )
