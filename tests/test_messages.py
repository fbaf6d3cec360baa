"""Test message validation against Python's strict JSON parser. Payloads are synthetic and most are invalid by design."""

import json
import math
import random
import re
from decimal import Decimal

import pytest

from tallyline.operators import messages
from tallyline.operators.messages import ORDER_FORMAT, InvalidMessageError
from tallyline.plans import topics, topics_sql
from tallyline.sinks.tables import read_published
from tests.support.compare import assert_matches_sql, assert_same_rows

JSON_NUMBER_PATTERN = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")

FIELD_VALUES = [
    *[
        "0",
        "-0",
        "7.9",
        "-7.9",
        "1.50",
        "1e3",
        "1.7E+12",
        "5e-1",
        "0e999",
        "1e-999999999",
        "1e308",
        "1e309",
    ],
    *[
        "9223372036854775807",
        "9223372036854775807.9",
        "9223372036854775808",
        "-9223372036854775808",
        "9.3e18",
    ],
    *[
        "0.99999999999999999999e0",
        "-1999999999999999999999999e-24",
        "92233720368547758079999999999999999999999e-22",
    ],
    *[
        "0.99999999999999999999999",
        "true",
        "false",
        "null",
        "NaN",
        "Infinity",
        "[]",
        '{"a":{"a":1,"a":[2]}}',
        "'x'",
    ],
    *[
        '""',
        '"null"',
        '"2.5"',
        '"-3"',
        '"1e2"',
        '" 1"',
        '"+1"',
        '"1d"',
        '"NaN"',
        '"nan"',
        '"Infinity"',
        '"0x10"',
    ],
    *[r'"\u0031"', r'"a\"b\\"', r'"\n\/"', r'"\u0000"', r'"\ud83d\ude00"'],
    *["01", "1.", r'"\x"', r'"\u12"', '"a\tb"', '"岚"', '"\x01"'],
]
FIELD_NAMES = [
    '"orderId"',
    '"userId"',
    '"province"',
    '"amount"',
    '"ts"',
    r'"a\u006Dount"',
    '"TS"',
    '""',
    r'"q\""',
    "ts",
]
EDGE_CASE_PAYLOADS = [
    *[
        None,
        "",
        " \t\r\n",
        "\x0b",
        "{}",
        " { } ",
        "{,}",
        "{}}",
        "{}{}",
        "{},{}",
        "{}] [{}",
        "{},0] {}",
        "[{}]",
        "null",
    ],
    *['{"ts":1,}', '{"ts":1 "amount":2}', '{"ts":1}//', '{"ts"}'],
    *["\N{BYTE ORDER MARK}{}", '"{}"', "a\x01b\x01c\x011\x012"],
    json.dumps({"province": "line\n" * 50_000}),
    json.dumps({"note": ["x", {"y": 1}] * 20_000}),
]


class JsonNumber(str):
    """A JSON number stored as its original text."""


class JsonObject(list):
    """A JSON object stored as key-value pairs to preserve duplicate keys."""


def parse_json_object(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(
            payload,
            object_pairs_hook=JsonObject,
            parse_int=JsonNumber,
            parse_float=JsonNumber,
            parse_constant=reject_constant,
        )
    except (TypeError, ValueError):
        return None
    return parsed if isinstance(parsed, JsonObject) else None


def get_expected_parse_result(payload):
    """Return the typed fields of a valid payload, or the rejection reason for an invalid one."""
    if not (payload or "").strip(" \t\r\n"):
        return "empty"
    if (members := parse_json_object(payload)) is None:
        return "malformed"
    if any(name not in ORDER_FORMAT.wire_names for name, _ in members):
        return "unknown_field"
    if any(isinstance(value, list) for _, value in members):
        return "bad_value"
    fields = {
        name: json.dumps(value) if isinstance(value, bool) else value
        for name, value in members
    }
    amount, ts = (
        "0" if fields.get(name) is None else fields[name] for name in ("amount", "ts")
    )
    if not (JSON_NUMBER_PATTERN.fullmatch(amount) or amount == "NaN") or math.isinf(
        float(amount)
    ):
        return "bad_value"
    if not JSON_NUMBER_PATTERN.fullmatch(ts) or not -(2**63) - 1 < Decimal(ts) < 2**63:
        return "bad_value"
    return (
        fields.get("orderId"),
        fields.get("userId"),
        fields.get("province"),
        float(amount),
        int(Decimal(ts)),
    )


@pytest.fixture(scope="module")
def payloads():
    rng = random.Random(3)
    samples = EDGE_CASE_PAYLOADS + [
        f"{{{name}:{value}}}" for name in FIELD_NAMES for value in FIELD_VALUES
    ]
    for _ in range(4000):
        space = rng.choice(["", "", " ", "\r\n"])
        members = [
            f"{rng.choice(FIELD_NAMES[:7])}{space}:{space}{rng.choice(FIELD_VALUES)}"
            for _ in range(rng.randrange(1, 4))
        ]
        payload = f"{space}{{{f'{space},'.join(members)}}}"
        if rng.random() < 0.3 and "ud83d" not in payload:
            index = rng.randrange(len(payload))
            payload = (
                payload[:index]
                + rng.choice(["", "", *'{}[]",: 0'])
                + payload[index + 1 :]
            )
        samples.append(payload)
    return list(enumerate(samples))


def test_each_message_is_decoded_or_rejected_with_reason(spark, payloads):
    decoded_df = messages.decode(
        spark.createDataFrame(payloads, "seq bigint, payload string"), ORDER_FORMAT
    )
    outcomes = [
        (seq, payload, get_expected_parse_result(payload)) for seq, payload in payloads
    ]
    expected_rejected = [
        ("order_topic", seq, reason, payload)
        for seq, payload, reason in outcomes
        if isinstance(reason, str)
    ]
    assert_same_rows(
        messages.get_rejected_records(decoded_df, ORDER_FORMAT).collect(),
        expected_rejected,
    )
    expected_valid = [
        (seq, *outcome) for seq, _, outcome in outcomes if isinstance(outcome, tuple)
    ]
    assert_same_rows(messages.get_valid_records(decoded_df).collect(), expected_valid)


def test_field_types_are_inferred_from_last_value_per_key(spark, payloads):
    json_types = {
        str: "string",
        JsonNumber: "number",
        bool: "boolean",
        type(None): "null",
        JsonObject: "object",
        list: "array",
    }
    expected = [
        (seq, name, json_types[type(value)])
        for seq, payload in payloads
        for name, value in dict(parse_json_object(payload) or []).items()
    ]
    field_types_df = messages.infer_field_types(
        spark.createDataFrame(payloads, "seq bigint, payload string"), ORDER_FORMAT
    )
    assert_same_rows(field_types_df.drop("payload").collect(), expected)


def test_parsing_writes_valid_and_quarantined_records_to_same_table(
    spark, awkward_dir, tmp_path
):
    topics.order_json_parse(spark, awkward_dir, str(tmp_path))
    output_df = read_published(spark, str(tmp_path))
    quarantined_df = output_df.filter(output_df.outcome == "quarantined").select(
        "seq", "reason", "payload"
    )
    expected_sql = f"SELECT seq, reason, payload FROM ({topics_sql.MESSAGE_QUARANTINE}) WHERE topic = 'order_topic'"
    assert_matches_sql(quarantined_df, awkward_dir, expected_sql)
    input_seqs_df = spark.read.parquet(f"{awkward_dir}/order_messages.parquet").select(
        "seq"
    )
    assert_same_rows(output_df.select("seq").collect(), input_seqs_df.collect())


def test_stop_on_invalid_raises_before_writing(spark, awkward_dir, tmp_path):
    with pytest.raises(InvalidMessageError, match="pay_topic"):
        topics.payment_json_parse(
            spark, awkward_dir, str(tmp_path), stop_on_invalid=True
        )
    assert not list(tmp_path.iterdir())
