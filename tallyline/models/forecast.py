"""Forecasts next week's hourly orders per province.

The forecast is the product of three factors: the expected weekly total, each hour's share of the week, and
each province's share of orders. Hourly shares are pooled across provinces to give small provinces a stable
seasonal profile, and are left unsmoothed to preserve peaks such as a weekly flash sale. Spikes that do not
recur in other weeks, such as a topic replay, are downweighted to the baseline level.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.times import HOUR_MS, WEEK_MS, time_bucket_index
from tallyline.models import STORED_CUTOFF_MS
from tallyline.operators.orders import sales
from tallyline.operators.skew import array_literal
from tallyline.sources.tables import read_table

HOURS_PER_WEEK = WEEK_MS // HOUR_MS
_WEIGHT_SCALE = 10_000


def forecast_week(orders: DataFrame, start_ms: int, history_weeks: int) -> DataFrame:
    """Forecast hourly orders per province for the week starting at ``start_ms``, using the preceding weeks."""
    history_start_ms = start_ms - history_weeks * WEEK_MS
    history = orders.filter(
        (F.col("ts") >= history_start_ms) & (F.col("ts") < start_ms)
    )
    hour_idx = time_bucket_index(F.col("ts") - history_start_ms, HOUR_MS)
    counts_by_hour = dict(history.groupBy(hour_idx).count().collect())
    counts = np.array(
        [counts_by_hour.get(hour, 0) for hour in range(history_weeks * HOURS_PER_WEEK)]
    ).reshape(-1, HOURS_PER_WEEK)
    weights = _compute_hour_weights(counts)
    factors = array_literal(
        _compute_forecast_factors(counts * weights).tolist(), "array<double>"
    )
    weight = F.get(
        array_literal(weights.ravel().tolist(), "array<bigint>"), hour_idx.cast("int")
    )
    province_totals = history.groupBy("province").agg(
        (F.sum(weight) / _WEIGHT_SCALE).alias("past_orders")
    )
    return province_totals.select(
        "*", F.posexplode(factors).alias("hour_no", "rate")
    ).select(
        "province",
        (F.col("hour_no").cast("bigint") * HOUR_MS + start_ms).alias("hour_start"),
        (F.col("past_orders") * F.col("rate")).alias("forecast"),
    )


def _compute_hour_weights(counts: np.ndarray) -> np.ndarray:
    """Return order weights by week and hour, downweighting spikes. Integers keep distributed sums deterministic."""
    baseline = np.median(counts, axis=0) + 1
    is_spike = counts > 2 * baseline + 5 * np.sqrt(baseline)
    return np.ceil(
        _WEIGHT_SCALE * np.where(is_spike, baseline / np.maximum(counts, 1), 1)
    ).astype(np.int64)


def _compute_forecast_factors(counts: np.ndarray) -> np.ndarray:
    """Return the expected orders per historical order for each forecast hour, given counts by week and hour."""
    num_weeks = len(counts)
    past_orders = max(int(counts.sum()), 1)
    trend = np.polyfit(
        np.arange(num_weeks), counts.sum(axis=1), deg=min(1, num_weeks - 1)
    )
    expected_total = max(float(np.polyval(trend, num_weeks)), 0.0)
    return counts.sum(axis=0) / past_orders * (expected_total / past_orders)


def province_order_forecast(
    spark: SparkSession,
    data_dir: str,
    start_ms: int = STORED_CUTOFF_MS,
    history_weeks: int = 3,
) -> DataFrame:
    """Forecast next week's hourly orders per province, including flash sales, for capacity planning."""
    return forecast_week(
        sales(read_table(spark, data_dir, "order_events")), start_ms, history_weeks
    )
