"""Test column expressions against pure Python reference implementations."""

import json
import math
import random
import struct
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tallyline.functions import json_text, money, text, times
from tallyline.operators.ledger import average_latency


def evaluate_expression(spark, expression, values, data_type):
    df = spark.createDataFrame(list(enumerate(values)), f"place int, value {data_type}")
    return [
        result
        for _, result in sorted(
            df.select("place", expression(F.col("value"))).collect()
        )
    ]


def shortest_text(value):
    if value == 0 or 1e-3 <= abs(value) < 1e7:
        return format(Decimal(repr(value)), "f")
    normalized = Decimal(repr(abs(value))).normalize()
    digits = "".join(map(str, normalized.as_tuple().digits))
    return f"{'-' if value < 0 else ''}{digits[0]}.{digits[1:] or '0'}E{normalized.adjusted()}"


def test_double_text_uses_shortest_representation(spark):
    rng = random.Random(0)
    values = [
        0.0,
        -0.0,
        200.0,
        19.95,
        0.001,
        0.0005,
        9999999.99,
        1e7,
        12500000.0,
        2e23,
        1e23,
        2.82879384806159e17,
    ]
    values += [rng.randrange(10 ** rng.randrange(1, 15)) / 100 for _ in range(3000)]
    values += [
        float(f"{rng.randrange(-999, 999)}e{rng.randrange(-300, 300)}")
        for _ in range(3000)
    ]
    assert evaluate_expression(spark, text.double_text, values, "double") == list(
        map(shortest_text, values)
    )


def test_double_text_round_trips_finite_values(spark):
    rng = random.Random(1)
    values = [
        value
        for value in struct.unpack("20000d", rng.randbytes(160_000))
        if math.isfinite(value)
    ]
    values += [2.0**exponent for exponent in range(-1074, 1024)]
    assert (
        list(map(float, evaluate_expression(spark, text.double_text, values, "double")))
        == values
    )


def test_double_text_handles_nan_infinity_and_null(spark):
    formatted = evaluate_expression(
        spark, text.double_text, [math.nan, math.inf, -math.inf, None], "double"
    )
    assert formatted == ["NaN", "Infinity", "-Infinity", None]


def test_sums_match_decimal_half_up_rounding(spark):
    rng = random.Random(2)
    amounts = [
        (group, Decimal(rng.randrange(-(10**7), 10**7, 5)) / 1000)
        for group in range(500)
        for _ in range(4)
    ]
    amounts += [
        (500, Decimal("1.005")),
        (501, Decimal("-1.005")),
        (502, Decimal("-0.001")),
    ]
    df = spark.createDataFrame(
        [(group, float(amount)) for group, amount in amounts],
        "group int, amount double",
    )
    sums = dict(
        df.groupBy("group").agg(money.to_rounded_amount(money.sum_cents())).collect()
    )
    for group, rounded_sum in sums.items():
        exact_sum = sum(amount for row_group, amount in amounts if row_group == group)
        assert rounded_sum == float(exact_sum.quantize(Decimal("0.01"), ROUND_HALF_UP))
    assert math.copysign(1, sums[502]) == 1


def test_large_amounts_round_half_up(spark):
    amounts = [
        200_000_000.125,
        -200_000_000.125,
        2e12 + 0.125,
        200_000_000.1249,
        -0.001,
        1e300,
    ]
    rounded = spark.range(1).select(
        *[money.to_rounded_amount(money.to_cents(F.lit(amount))) for amount in amounts]
    )
    assert (
        " ".join(map(repr, rounded.first()))
        == "200000000.13 -200000000.13 2000000000000.13 200000000.12 0.0 1e+300"
    )


def test_exceeds_is_false_for_nan(spark):
    results = evaluate_expression(
        spark, lambda value: money.exceeds(value, 0), [math.nan, 0.0, 0.01], "double"
    )
    assert results == [False, False, True]


def test_pre_epoch_timestamps_round_down(spark):
    floors = evaluate_expression(
        spark,
        lambda value: times.floor_to(value, 5000),
        [-5001, -5000, -1, 0, 4999],
        "bigint",
    )
    assert floors == [-10000, -5000, -5000, 0, 0]
    dates = evaluate_expression(spark, times.utc_date, [-1, 0, 2**63 - 1], "bigint")
    assert dates == [date(1969, 12, 31), date(1970, 1, 1), None]


def test_elapsed_time_ignores_daylight_saving(spark):
    dst_gap_time = datetime(2025, 3, 9, 2, 30)
    pairs = [
        (datetime(2025, 3, 9, 1, 30), dst_gap_time),
        (datetime(2025, 3, 9, 3, 30, 0, 1000), dst_gap_time),
    ]
    data_type = "struct<a: timestamp_ntz, b: timestamp_ntz>"
    assert evaluate_expression(
        spark, lambda pair: times.elapsed_ms(pair["a"], pair["b"]), pairs, data_type
    ) == [3_600_000, -3_600_001]


@pytest.mark.parametrize(
    ("total", "count", "mean"),
    [(1, 8, "0.13"), (-1, 8, "-0.13"), (201, 200, "1.01"), (5, 0, "0")],
)
def test_average_latency_rounds_half_up(spark, total, count, mean):
    totals_df = spark.createDataFrame(
        [(total, count)], "total_latency_ms bigint, latency_count bigint"
    )
    assert totals_df.select(average_latency()).first()[0] == Decimal(mean)


def test_json_strings_use_minimal_escaping(spark):
    values = [
        None,
        "",
        "[x]",
        'a"b\\c/d',
        "\b\f\n\r\t\x01",
        "é岚\U0001f600\x7f\N{LINE SEPARATOR}",
    ]
    tokens = evaluate_expression(spark, json_text.string_token, values, "string")
    assert tokens == [json.dumps(value, ensure_ascii=False) for value in values]
