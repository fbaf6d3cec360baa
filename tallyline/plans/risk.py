"""Risk alerts over the full payment history, including late payments, and reports on the risk rules."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import product
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.money import to_rounded_amount, to_cents
from tallyline.functions.text import ascii_upper
from tallyline.functions.times import MINUTE_MS, utc_date
from tallyline.operators import event_time, risk
from tallyline.operators.event_time import RISK_WINDOWS
from tallyline.operators.joins import join_on_keys
from tallyline.operators.orders import sales
from tallyline.operators.percentiles import approximate_percentiles
from tallyline.operators.risk import ALERT_TTL_MS, RULES
from tallyline.operators.scan import Frame, nearest, with_running_aggregates
from tallyline.operators.timeline import asof_join, merge_intervals
from tallyline.sinks.key_value import resolve_store
from tallyline.sinks.tables import publish
from tallyline.sources.tables import read_table
from tallyline.workspace import materialize, resolve_output_folder


def _payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pay_events")


def _window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_time.aggregate_windows(_payments(spark, data_dir))


def risk_alert_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every frequency and amount alert in the payment history to an audit table."""
    alerts = risk.generate_alerts(_window_totals(spark, data_dir))
    return publish(
        alerts.drop("rule_no"), resolve_output_folder(spark, "risk_alerts", output)
    )


def frequency_alerts(
    spark: SparkSession, data_dir: str, min_count: int = 3
) -> DataFrame:
    """Return alerts from the frequency rule only, using the given threshold."""
    return risk.generate_alerts(
        _window_totals(spark, data_dir), [risk.frequency_rule(min_count)]
    ).drop("rule_no")


def amount_alerts(spark: SparkSession, data_dir: str, limit: int = 5000) -> DataFrame:
    """Return alerts from the amount rule only, using the given threshold."""
    return risk.generate_alerts(
        _window_totals(spark, data_dir), [risk.amount_rule(limit)]
    ).drop("rule_no")


def resent_payment_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return false-positive alerts that are raised only because of duplicate payment deliveries."""
    delivery_counts = (
        _payments(spark, data_dir)
        .groupBy("user_id", "amount", "ip", "country", "event_time")
        .count()
    )
    cents = to_cents(F.col("amount"))
    totals = (
        event_time.assign_windows(delivery_counts)
        .groupBy("user_id", "window_start")
        .agg(
            F.sum("count").alias("pay_count"),
            to_rounded_amount(F.sum(cents * F.col("count"))).alias("amount_sum"),
            F.count("*").alias("true_pay_count"),
            to_rounded_amount(F.sum(cents)).alias("true_amount_sum"),
        )
    )
    false_positive_codes = [
        F.when(
            rule.is_raised() & ~rule.is_raised_by(F.col(f"true_{rule.measure}")),
            rule.code,
        )
        for rule in RULES
    ]
    return totals.withColumn(
        "rule_code", F.explode(F.array(*false_positive_codes))
    ).dropna(subset="rule_code")


def latest_alert_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest alert per user, which is the one kept in the alert store."""
    totals = event_time.aggregate_windows(
        risk.fill_null_user_ids(_payments(spark, data_dir))
    )
    return risk.latest_alerts(risk.generate_alerts(totals))


def risk_store_rebuild(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the alert store at ``output`` after data loss, writing each key with its remaining TTL.

    The latest arrival time in the history is used as the current time. Expired alerts are returned but not stored.
    """
    now_ms = F.lit(_payments(spark, data_dir).agg(F.max("arrival_ms")).first()[0]).cast(
        "bigint"
    )
    remaining_ms = F.greatest(F.col("window_end") - now_ms + ALERT_TTL_MS, F.lit(0))
    latest_alerts = risk.with_store_entry(latest_alert_per_user(spark, data_dir))
    entries = materialize(
        latest_alerts.select("key", "value", remaining_ms.alias("ttl_ms"))
    )
    resolve_store(resolve_output_folder(spark, "risk_store", output)).set_expiring(
        entries.filter(F.col("ttl_ms") > 0)
    )
    return entries.toDF("store_key", "stored_json", "remaining_ms")


def trailing_payment_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply both rules to each payment's trailing ten seconds, to catch bursts that cross window boundaries."""
    trailing_totals = event_time.with_trailing_totals(_payments(spark, data_dir))
    totals = trailing_totals.select(
        "seq",
        "user_id",
        "pay_count",
        to_rounded_amount(F.col("cents")).alias("amount_sum"),
    )
    return totals.withColumn("flagged", risk.highest_priority_rule_code().isNotNull())


def _pane() -> Column:
    return RISK_WINDOWS.pane(F.col("event_time")).alias("pane")


def risk_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each user's overlapping or adjacent alert windows into episodes, counting each payment once."""
    payments = _payments(spark, data_dir)
    pane_totals = event_time.aggregate_payments(payments, "user_id", _pane())
    panes = join_on_keys(
        risk.alerted_panes(payments), pane_totals, ["user_id", "pane"], "left"
    ).select(
        "user_id",
        F.col("pane").alias("episode_start"),
        (F.col("pane") + RISK_WINDOWS.slide_ms).alias("episode_end"),
        "alerts",
        "pay_count",
        "cents",
    )
    episodes = merge_intervals(
        materialize(panes),
        ["user_id"],
        "episode_start",
        "episode_end",
        0,
        sums=["alerts", "pay_count", "cents"],
    )
    return episodes.withColumn("amount_sum", to_rounded_amount(F.col("cents"))).drop(
        "cents"
    )


def risk_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    min_counts: Sequence[int] = (2, 3, 4, 5, 8),
    amount_limits: Sequence[int] = (1000, 2500, 5000, 10000),
) -> DataFrame:
    """Compute the alert volume for every pair of count and amount thresholds in a single pass."""
    threshold_pairs = list(product(min_counts, amount_limits))

    def is_alerted(min_count: int, amount_limit: int) -> Column:
        return (
            risk.frequency_rule(min_count).is_raised()
            | risk.amount_rule(amount_limit).is_raised()
        )

    candidates = _window_totals(spark, data_dir).filter(
        is_alerted(min(min_counts), min(amount_limits))
    )
    window_counts = F.array(
        *[F.count_if(is_alerted(*pair)) for pair in threshold_pairs]
    )
    user_counts = candidates.groupBy("user_id").agg(window_counts.alias("windows"))
    alert_volumes = [
        F.struct(
            F.lit(min_count).alias("min_count"),
            F.lit(amount_limit).alias("amount_limit"),
            F.coalesce(F.sum(F.col("windows")[index]), F.lit(0)).alias(
                "alerted_windows"
            ),
            F.count_if(F.col("windows")[index] > 0).alias("alerted_users"),
        )
        for index, (min_count, amount_limit) in enumerate(threshold_pairs)
    ]
    return user_counts.agg(F.array(*alert_volumes).alias("sweep")).select(
        F.inline("sweep")
    )


def approx_window_quantiles(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate daily percentiles of per-user window counts and sums, to calibrate the rule thresholds."""
    totals = _window_totals(spark, data_dir).withColumn(
        "window_date", utc_date(F.col("window_start"))
    )
    measures = totals.unpivot(
        "window_date", ["pay_count", "amount_sum"], "measure", "value"
    )
    estimates = approximate_percentiles(
        measures, ["window_date", "measure"], "value", percentiles
    )
    return estimates.withColumnRenamed("value_count", "window_count")


def risk_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of each rule, and of both combined, against manually reviewed fraud labels."""
    payments = _payments(spark, data_dir)
    labelled = payments.join(
        risk.fraud_labels(read_table(spark, data_dir, "pay_reviews")), "seq"
    )
    # All payments in a pane belong to the same windows, so join panes instead of individual payments.
    label_counts = labelled.groupBy("user_id", _pane()).agg(
        F.count_if("is_fraud").alias("fraud"),
        F.count_if(~F.col("is_fraud")).alias("honest"),
    )
    joined = join_on_keys(
        label_counts, risk.alerted_panes(payments), ["user_id", "pane"], "left"
    )
    flags = {rule.code: F.col(rule.code).eqNullSafe(True) for rule in RULES}
    flags["ANY"] = reduce(or_, flags.values())

    def sum_if(column: str, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0))

    confusion_matrices = [
        F.struct(
            F.lit(code).alias("rule_code"),
            sum_if("fraud", is_flagged).alias("true_pos"),
            sum_if("honest", is_flagged).alias("false_pos"),
            sum_if("fraud", ~is_flagged).alias("false_neg"),
            sum_if("honest", ~is_flagged).alias("true_neg"),
        )
        for code, is_flagged in flags.items()
    ]
    true_pos = F.col("true_pos")
    return (
        joined.agg(F.array(*confusion_matrices).alias("outcomes"))
        .select(F.inline("outcomes"))
        .withColumn(
            "rule_precision", F.try_divide(true_pos, true_pos + F.col("false_pos"))
        )
        .withColumn(
            "rule_recall", F.try_divide(true_pos, true_pos + F.col("false_neg"))
        )
    )


def country_hop_alerts(
    spark: SparkSession, data_dir: str, max_gap_ms: int = 10 * MINUTE_MS
) -> DataFrame:
    """Detect impossible travel: payments within ``max_gap_ms`` of the user's previous one, from a different country."""
    payments = (
        _payments(spark, data_dir)
        .dropna(subset="user_id")
        .filter(F.col("country") != "")
    )
    previous = nearest(F.struct("seq", "country", "event_time"), Frame.BEFORE)
    payment_pairs = with_running_aggregates(
        payments, ["user_id"], ["event_time", "seq"], previous=previous
    ).select(
        "seq",
        "user_id",
        F.col("previous.seq").alias("previous_seq"),
        F.col("previous.country").alias("from_country"),
        F.col("country").alias("to_country"),
        F.try_subtract("event_time", "previous.event_time").alias("gap_ms"),
    )
    country_changed = ascii_upper(F.col("from_country")) != ascii_upper(
        F.col("to_country")
    )
    return payment_pairs.filter((F.col("gap_ms") <= max_gap_ms) & country_changed)


def orders_under_risk_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders placed while the user had an unexpired alert."""
    flags = _window_totals(spark, data_dir).select(
        "user_id",
        "window_start",
        "window_end",
        risk.highest_priority_rule_code().alias("rule_code"),
    )
    orders = (
        sales(read_table(spark, data_dir, "order_events"))
        .dropna(subset="user_id")
        .drop("province")
    )
    matched = asof_join(
        orders,
        materialize(flags.dropna()),
        ["user_id"],
        ("ts", "seq"),
        ("window_end", "window_start"),
    )
    return matched.filter(
        F.try_subtract("ts", "match.window_end") < ALERT_TTL_MS
    ).select(
        "seq", "order_id", "user_id", "amount", "match.window_end", "match.rule_code"
    )
