"""Routing and aggregation of order events."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.money import exceeds, sum_cents, to_cents
from tallyline.functions.text import NULL_TEXT, double_text, join_fields
from tallyline.operators.scan import row_number, with_running_aggregates, total

# Columns of each record type that a sale fans out to, keyed by tag.
SALE_COLUMNS_BY_TAG = {
    "userOrderEvent": ("seq", "order_id", "user_id", "amount", "ts"),
    "provinceGmvEvent": ("seq", "province", "amount", "ts"),
}


def sales(orders: DataFrame) -> DataFrame:
    """Return the orders with a positive amount."""
    return orders.filter(exceeds(F.col("amount"), 0))


def fan_out(df: DataFrame, columns_by_tag: Mapping[str, Sequence[str]]) -> DataFrame:
    """Explode each row into one row per ``tag``, setting columns not listed for that tag to null."""
    columns = []
    for column in df.columns:
        if tags := [
            tag for tag, tag_columns in columns_by_tag.items() if column in tag_columns
        ]:
            columns.append(F.when(F.col("tag").isin(tags), F.col(column)).alias(column))
    return df.withColumn("tag", F.explode(F.lit(list(columns_by_tag)))).select(
        "tag", *columns
    )


def split_by_tag(
    tagged_df: DataFrame, columns_by_tag: Mapping[str, Sequence[str]]
) -> dict[str, DataFrame]:
    """Return one DataFrame per tag, with only that tag's columns. Rows with an unknown tag are dropped."""
    return {
        tag: tagged_df.filter(F.col("tag") == tag).select(*columns)
        for tag, columns in columns_by_tag.items()
    }


def aggregate_orders(orders: DataFrame, *keys: str | Column) -> DataFrame:
    """Compute ``order_num`` and ``cents`` per key. Map-side partial aggregation means hot keys add no cost."""
    return orders.groupBy(*keys).agg(
        F.count("*").alias("order_num"), sum_cents().alias("cents")
    )


def with_running_totals(
    orders: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ("seq",)
) -> DataFrame:
    """Add cumulative ``order_num`` and ``cents`` per key, up to and including the current order."""
    return with_running_aggregates(
        orders,
        keys,
        order_by,
        order_num=row_number(),
        cents=total(to_cents(F.col("amount"))),
    )


def format_export_lines(orders: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Format each order as an unquoted ``province,amount,ts`` string in ``line``, keeping ``passthrough_columns``."""
    return orders.select(
        *passthrough_columns,
        join_fields(F.col("province"), double_text(F.col("amount")), F.col("ts")).alias(
            "line"
        ),
    )


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Parse the output of ``format_export_lines``. Splits from the right, since a province may contain commas."""
    numeric_fields = F.substring_index("line", ",", -2)
    province = F.left("line", F.length("line") - F.length(numeric_fields) - 1)
    return lines.select(
        F.nullif(province, F.lit(NULL_TEXT)).alias("province"),
        F.substring_index(numeric_fields, ",", 1).cast("double").alias("amount"),
        F.substring_index(numeric_fields, ",", -1).cast("bigint").alias("ts"),
    )
