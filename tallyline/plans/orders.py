"""Totals and reports over the order history. Orders are not deduplicated unless a report says otherwise."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.functions.money import (
    from_cents,
    to_rounded_amount,
    sum_cents,
    to_cents,
    round_cents,
)
from tallyline.functions.times import utc_date, utc_week_start
from tallyline.operators.joins import join_on_keys
from tallyline.operators.orders import (
    SALE_COLUMNS_BY_TAG,
    fan_out,
    with_running_totals,
    sales,
    split_by_tag,
    aggregate_orders,
)
from tallyline.operators.scan import Frame, lowest, with_running_aggregates
from tallyline.operators.skew import merge_partial_counts, salted_partial_counts
from tallyline.sinks.tables import publish
from tallyline.sources.tables import read_table
from tallyline.workspace import resolve_output_folder

HOT_USERS = ("1",)

# Timestamps below this (September 2001) come from an unset producer clock or are in epoch seconds.
_MIN_VALID_EPOCH_MS = 1_000_000_000_000


def _read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_events")


def positive_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders with a positive amount; only these count towards totals."""
    return sales(_read_orders(spark, data_dir))


def order_event_routing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split each sale into a user record and a province record, and write each record type to its own table."""
    folder = resolve_output_folder(spark, "routed_orders", output)
    tagged = fan_out(positive_orders(spark, data_dir), SALE_COLUMNS_BY_TAG)
    published_tables = [
        publish(records, f"{folder}/{tag}").withColumn("tag", F.lit(tag))
        for tag, records in split_by_tag(tagged, SALE_COLUMNS_BY_TAG).items()
    ]
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        published_tables,
    )
    return combined.select(
        "seq", "tag", "order_id", "user_id", "province", "amount", "ts"
    )


def user_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order count and total amount per user."""
    totals = aggregate_orders(positive_orders(spark, data_dir), "user_id")
    return totals.select(
        "user_id", "order_num", from_cents(F.col("cents")).alias("amount")
    )


def province_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each province's gross merchandise value."""
    return (
        positive_orders(spark, data_dir)
        .groupBy("province")
        .agg(from_cents(sum_cents()).alias("amount"))
    )


def running_user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's running order count and amount after every order, matching the streaming totals job."""
    totals = with_running_totals(positive_orders(spark, data_dir), ["user_id"])
    return totals.select(
        "seq", "user_id", "order_num", from_cents(F.col("cents")).alias("amount")
    )


def running_province_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each province's running GMV after every order."""
    totals = with_running_totals(positive_orders(spark, data_dir), ["province"])
    return totals.select("seq", "province", from_cents(F.col("cents")).alias("amount"))


def user_partial_counts(
    spark: SparkSession,
    data_dir: str,
    hot_users: Sequence[str] = HOT_USERS,
    salts: int = 16,
) -> DataFrame:
    """Count orders of any amount per user and salt, spreading each hot user across all salts."""
    return salted_partial_counts(
        _read_orders(spark, data_dir),
        "user_id",
        hot_users,
        spread_by=["seq"],
        salts=salts,
    )


def salted_user_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    hot_users: Sequence[str] = HOT_USERS,
    salts: int = 16,
) -> DataFrame:
    """Count orders per user in two stages and report the skew across salts; write partial counts to ``output``."""
    partials = user_partial_counts(spark, data_dir, hot_users, salts)
    published = publish(
        partials, resolve_output_folder(spark, "partial_counts", output)
    )
    return merge_partial_counts(published, "user_id").withColumnRenamed(
        "count", "order_count"
    )


def salted_count_cumulative(
    spark: SparkSession, data_dir: str, hot_users: Sequence[str] = HOT_USERS
) -> DataFrame:
    """Compare true order counts with the inflated counts of a store that sums *running* partial counts.

    Such a store holds 1 + 2 + ... + m for a bucket of m orders. Hot users have one bucket per order id.
    """
    bucket = F.when(F.col("user_id").isin(list(hot_users)), F.col("order_id"))
    bucket_sizes = (
        _read_orders(spark, data_dir)
        .groupBy("user_id", bucket)
        .agg(F.count("*").alias("size"))
    )
    counts = bucket_sizes.groupBy("user_id").agg(
        F.sum("size").alias("true_count"),
        F.sum(F.expr("size * (size + 1) div 2")).alias("cumulative_count"),
    )
    return counts.withColumn("excess", F.col("cumulative_count") - F.col("true_count"))


def hot_user_detection(
    spark: SparkSession, data_dir: str, min_percent: float = 1.0, min_orders: int = 3
) -> DataFrame:
    """Detect each day's hot users from their share of its orders, rather than from a hard-coded list."""
    orders = _read_orders(spark, data_dir).select(
        utc_date(F.col("ts")).alias("order_date"), "user_id"
    )
    user_counts = orders.groupBy("order_date", "user_id").agg(
        F.count("*").alias("order_count")
    )
    daily_counts = orders.groupBy("order_date").agg(F.count("*").alias("day_count"))
    # At most 100 / min_percent users can reach the threshold, so each task drops the rest before the shuffle by day.
    rank_window = Window.partitionBy("order_date").orderBy(F.desc("order_count"))
    top_users = user_counts.withColumn(
        "place", F.row_number().over(rank_window)
    ).filter(F.col("place") <= math.ceil(100 / min_percent))
    is_hot = (F.col("order_count") >= min_orders) & (
        F.col("order_count") * 100 >= F.col("day_count") * min_percent
    )
    hot_users = join_on_keys(
        top_users.drop("place"), daily_counts, ["order_date"]
    ).filter(is_hot)
    return hot_users.withColumn("share", F.col("order_count") / F.col("day_count"))


def gmv_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order count, distinct buyers and GMV by province and day, with all subtotals."""
    order_date = utc_date(F.col("ts")).alias("order_date")
    buyer_totals = aggregate_orders(
        positive_orders(spark, data_dir), "province", order_date, "user_id"
    )
    grain = F.get(
        F.lit(["province_day", "province", "day", "total"]), F.grouping_id().cast("int")
    )
    rolled_up = buyer_totals.cube("province", "order_date").agg(
        grain.alias("grain"),
        F.sum("order_num").alias("order_num"),
        F.count_distinct("user_id").alias("buyers"),
        from_cents(F.sum("cents")).alias("gmv"),
    )
    return rolled_up.select(
        "grain", "province", "order_date", "order_num", "buyers", "gmv"
    )


def top_users_per_province(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """The users who spent most in each province, with their share of its gross merchandise value."""
    orders = positive_orders(spark, data_dir)
    user_spend = aggregate_orders(
        orders.dropna(subset="user_id"), "province", "user_id"
    )
    user_spend = user_spend.withColumn("spend", to_rounded_amount(F.col("cents")))
    # Spark applies the rank filter in each task before the shuffle, so only a few rows per province are shuffled.
    rank_window = Window.partitionBy("province").orderBy(F.desc("spend"), "user_id")
    top_users = user_spend.withColumn(
        "spend_rank", F.row_number().over(rank_window)
    ).filter(F.col("spend_rank") <= top)
    return join_on_keys(top_users, province_gmv(spark, data_dir), ["province"]).select(
        "province",
        "spend_rank",
        "user_id",
        "spend",
        (F.col("spend") / F.col("amount")).alias("share"),
    )


def duplicate_order_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate order ids, whether resent or reused, inflate each province's totals."""
    content = F.struct("user_id", "province", "amount", "ts")
    delivery = F.when(
        F.col("order_id").isNotNull(), F.struct("seq", content.alias("content"))
    )
    with_first_delivery = with_running_aggregates(
        positive_orders(spark, data_dir),
        ["order_id"],
        ["seq"],
        first=lowest(delivery, Frame.BEFORE),
    )
    is_duplicate = F.col("first").isNotNull()
    return with_first_delivery.groupBy("province").agg(
        F.count("*").alias("order_num"),
        from_cents(sum_cents()).alias("gmv"),
        F.count_if(is_duplicate).alias("repeats"),
        from_cents(
            F.sum(F.when(is_duplicate, to_cents(F.col("amount"))).otherwise(0))
        ).alias("repeat_gmv"),
        F.count_if(is_duplicate & ~F.col("first.content").eqNullSafe(content)).alias(
            "changed_repeats"
        ),
    )


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention and GMV for cohorts of buyers, grouped by the week of their first order."""
    valid_orders = (
        positive_orders(spark, data_dir)
        .dropna(subset="user_id")
        .filter(F.col("ts") >= _MIN_VALID_EPOCH_MS)
    )
    # Pre-aggregate so that both windows below have at most one row per week in each partition.
    user_weeks = aggregate_orders(
        valid_orders, "user_id", utc_week_start(F.col("ts")).alias("week")
    )
    with_cohort = user_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
    )
    weeks_since = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    )
    cohorts = with_cohort.groupBy("cohort_week", weeks_since).agg(
        F.count("*").alias("buyers"), from_cents(F.sum("cents")).alias("gmv")
    )
    cohort_size = F.max("buyers").over(Window.partitionBy("cohort_week"))
    return cohorts.withColumn("retention", F.col("buyers") / cohort_size)


def user_order_payment_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each user's order total with their payment total, including refunds."""
    cents = to_cents(F.col("amount"))
    orders = positive_orders(spark, data_dir).select("user_id", cents.alias("ordered"))
    payments = read_table(spark, data_dir, "pay_events").select(
        "user_id", cents.alias("paid")
    )
    ordered_cents, paid_cents = (
        round_cents(F.coalesce(F.sum(name), F.lit(0))) for name in ("ordered", "paid")
    )
    return (
        orders.unionByName(payments, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(
            F.count("ordered").alias("order_num"),
            from_cents(ordered_cents).alias("ordered"),
            F.count("paid").alias("pay_count"),
            from_cents(paid_cents).alias("paid"),
            from_cents(paid_cents - ordered_cents).alias("balance"),
        )
    )


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct buyers per province, for each day and its trailing seven-day window.

    Writes one HyperLogLog sketch per province and day to ``output``, each at most 32 kB with a standard
    error below 0.6%. Use ``hll_union_agg`` to merge the sketches for any other date range.
    """
    orders = positive_orders(spark, data_dir).dropna(subset="user_id")
    # Hash user ids first: sketches ignore empty strings, which are valid user ids here.
    daily_sketches = orders.groupBy(
        "province", utc_date(F.col("ts")).alias("order_date")
    ).agg(
        F.count("*").alias("order_num"),
        F.hll_sketch_agg(F.xxhash64("user_id"), 15).alias("sketch"),
    )
    published = publish(
        daily_sketches, resolve_output_folder(spark, "buyer_sketches", output)
    )
    exploded = published.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
    is_last_day = F.col("age") == 0
    estimates = exploded.groupBy(
        "province", F.date_add("order_date", F.col("age")).alias("order_date")
    ).agg(
        F.max(F.when(is_last_day, F.col("order_num"))).alias("order_num"),
        F.max(F.when(is_last_day, F.hll_sketch_estimate("sketch"))).alias("buyers_day"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers_week"),
    )
    return estimates.dropna(subset="order_num")
