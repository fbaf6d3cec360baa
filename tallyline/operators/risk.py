"""Risk rules over users' payment windows, and the alerts they raise."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.money import exceeds
from tallyline.functions.text import double_text, coalesce_null_text
from tallyline.operators.event_time import (
    RISK_WINDOWS,
    SlidingWindows,
    aggregate_windows,
)

# Alert storage format: key prefix, TTL, and the JSON field name of each column, in order.
STORE_KEY_PREFIX = "risk::"
ALERT_TTL_MS = 86_400_000
ALERT_JSON_NAMES = {
    "user_id": "userId",
    "rule_code": "ruleCode",
    "rule_name": "ruleName",
    "window_start": "windowStart",
    "window_end": "windowEnd",
    "detail": "detail",
}


@dataclass(frozen=True)
class Rule:
    """A predicate on one ``measure`` column of a user's window totals."""

    code: str
    name: str
    measure: str
    is_raised_by: Callable[[Column], Column]
    detail: Callable[[Column], Column]

    def is_raised(self) -> Column:
        return self.is_raised_by(F.col(self.measure))


def frequency_rule(min_count: int = 3, windows: SlidingWindows = RISK_WINDOWS) -> Rule:
    """Build a rule triggered by at least ``min_count`` payments in a window. Its display name is in Chinese."""
    return Rule(
        code="RULE_1",
        name=f"{windows.size_ms / 1000:g}秒内支付次数>={min_count}",
        measure="pay_count",
        is_raised_by=lambda count: count >= min_count,
        detail=lambda count: F.concat(F.lit("count="), count.cast("string")),
    )


def amount_rule(limit: float = 5000, windows: SlidingWindows = RISK_WINDOWS) -> Rule:
    """Build a rule triggered when a window's total amount exceeds ``limit``. Its display name is in Chinese."""
    return Rule(
        code="RULE_2",
        name=f"{windows.size_ms / 1000:g}秒内总金额>{limit}",
        measure="amount_sum",
        is_raised_by=lambda amount: exceeds(amount, limit),
        detail=lambda amount: F.concat(F.lit("amountSum="), double_text(amount)),
    )


# Within one window, a later rule takes precedence over an earlier one.
RULES = (frequency_rule(), amount_rule())


def generate_alerts(totals: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Generate one alert per window and triggered rule, in a single pass. ``rule_no`` is the index in ``rules``."""
    rule_flags = F.array(*[rule.is_raised() for rule in rules])
    alerts = totals.select(
        "*", F.posexplode(rule_flags).alias("rule_no", "is_raised")
    ).filter("is_raised")

    def select_by_rule(get_value: Callable[[Rule], Column]) -> Column:
        return F.coalesce(
            *[
                F.when(F.col("rule_no") == index, get_value(rule))
                for index, rule in enumerate(rules)
            ]
        )

    return alerts.select(
        "user_id",
        "window_start",
        select_by_rule(lambda rule: F.lit(rule.code)).alias("rule_code"),
        "window_end",
        select_by_rule(lambda rule: F.lit(rule.name)).alias("rule_name"),
        select_by_rule(lambda rule: rule.detail(F.col(rule.measure))).alias("detail"),
        "rule_no",
    )


def highest_priority_rule_code(rules: Sequence[Rule] = RULES) -> Column:
    """Return the code of the highest-priority rule triggered in a window, or null if none is triggered."""
    return F.coalesce(
        *[F.when(rule.is_raised(), rule.code) for rule in reversed(rules)]
    )


def alerted_panes(
    payments: DataFrame,
    rules: Sequence[Rule] = RULES,
    windows: SlidingWindows = RISK_WINDOWS,
) -> DataFrame:
    """Return each ``pane`` of a user's alerted windows, with a flag per rule and the count of ``alerts`` starting in it."""
    alerted_windows = (
        aggregate_windows(payments, windows)
        .dropna(subset="window_end")
        .filter(highest_priority_rule_code(rules).isNotNull())
    )
    exploded = alerted_windows.withColumn(
        "offset", F.explode(F.lit(list(windows.offsets)))
    )
    alert_count = sum(rule.is_raised().cast("int") for rule in rules)
    return exploded.groupBy(
        "user_id", (F.col("window_start") + F.col("offset")).alias("pane")
    ).agg(
        F.sum(F.when(F.col("offset") == 0, alert_count).otherwise(0)).alias("alerts"),
        *[F.max(rule.is_raised()).alias(rule.code) for rule in rules],
    )


def latest_alerts(alerts: DataFrame) -> DataFrame:
    """Return each user's latest alert by window start, breaking ties by rule priority."""
    latest = F.max_by(F.struct(*ALERT_JSON_NAMES), F.struct("window_start", "rule_no"))
    return alerts.groupBy("user_id").agg(latest.alias("alert")).select("alert.*")


def fill_null_user_ids(payments: DataFrame) -> DataFrame:
    """Replace null user ids with the string ``null``, since store keys are strings."""
    return payments.withColumn("user_id", coalesce_null_text(F.col("user_id")))


def with_store_entry(alerts: DataFrame) -> DataFrame:
    """Add the ``key`` and JSON ``value`` under which an alert is stored."""
    fields = F.struct(
        *[
            F.col(column).alias(json_name)
            for column, json_name in ALERT_JSON_NAMES.items()
        ]
    )
    return alerts.withColumns(
        {
            "key": F.concat(
                F.lit(STORE_KEY_PREFIX), coalesce_null_text(F.col("user_id"))
            ),
            "value": F.to_json(fields, {"ignoreNullFields": "false"}),
        }
    )


def parse_stored_alert(value: Column) -> list[Column]:
    """Parse a stored JSON value into alert columns."""
    alert = F.from_json(value, "map<string,string>")
    return [
        alert[json_name]
        .cast("bigint" if column.startswith("window_") else "string")
        .alias(column)
        for column, json_name in ALERT_JSON_NAMES.items()
    ]


def fraud_labels(verdicts: DataFrame) -> DataFrame:
    """Return ``is_fraud`` for each payment ``seq`` with a non-null verdict; true if any of its verdicts is fraud."""
    labeled = verdicts.filter(F.col("is_fraud").isNotNull())
    return labeled.groupBy(F.col("pay_seq").alias("seq")).agg(
        F.max("is_fraud").alias("is_fraud")
    )
