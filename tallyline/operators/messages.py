"""Decode topic messages into typed records and encode them back. Supports batch and streaming DataFrames."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions import json_text

REJECTS_SCHEMA = "topic string, seq bigint, reason string, payload string"

_TOKEN_DECODERS = {
    "string": json_text.token_text,
    "double": json_text.token_double,
    "bigint": json_text.token_long,
}
_TOKEN_ENCODERS = {
    "string": json_text.string_token,
    "double": json_text.double_token,
    "bigint": json_text.long_token,
}


class Field(NamedTuple):
    wire_name: str
    column: str
    kind: str


@dataclass(frozen=True)
class MessageFormat:
    """The schema of a topic's flat JSON messages."""

    topic: str
    fields: tuple[Field, ...]

    @property
    def wire_names(self) -> list[str]:
        return [field.wire_name for field in self.fields]

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]


# Message formats of the two topics. Fields are listed in the order that producers write them.
ORDER_FORMAT = MessageFormat(
    "order_topic",
    (
        Field("orderId", "order_id", "string"),
        Field("userId", "user_id", "string"),
        Field("province", "province", "string"),
        Field("amount", "amount", "double"),
        Field("ts", "ts", "bigint"),
    ),
)
PAYMENT_FORMAT = MessageFormat(
    "pay_topic",
    (
        Field("userId", "user_id", "string"),
        Field("amount", "amount", "double"),
        Field("ip", "ip", "string"),
        Field("country", "country", "string"),
        Field("eventTime", "event_time", "bigint"),
    ),
)


class InvalidMessageError(ValueError):
    """Raised when a job configured to fail on invalid messages encounters one."""


def decode(messages: DataFrame, message_format: MessageFormat) -> DataFrame:
    """Add the typed fields and ``is_valid`` to every message. Only invalid messages keep their payload.

    A payload is valid if it is exactly one standard JSON object with only known fields and parseable
    values. Numbers may be quoted. Missing or null numbers default to 0, and missing strings to null.
    """
    fields = message_format.fields
    decoded_cols = {
        field.column: _TOKEN_DECODERS[field.kind](_get_token(index))
        for index, field in enumerate(fields)
    }
    parsed = _with_tokens(messages, message_format).withColumns(decoded_cols)
    range_checks = [
        F.abs(F.col(field.column).cast("double")) != float("inf")
        for field in fields
        if field.kind != "string"
    ]
    is_valid = reduce(and_, range_checks, _is_flat(message_format)).eqNullSafe(True)
    validated = parsed.withColumn("is_valid", _with_pushdown_barrier(is_valid))
    return validated.withColumn(
        "payload", F.when(~F.col("is_valid"), F.col("payload"))
    ).drop("_tokens")


def _with_pushdown_barrier(value: Column) -> Column:
    """Evaluate ``value`` once per row. Spark would otherwise inline the expression into every pushed-down filter."""
    return F.explode(F.array(value))


def _with_tokens(messages: DataFrame, message_format: MessageFormat) -> DataFrame:
    tokens = json_text.extract_flat_object_tokens(
        F.col("payload"), message_format.wire_names
    )
    return messages.withColumn("_tokens", _with_pushdown_barrier(tokens))


def _get_token(index: int) -> Column:
    return F.get("_tokens", index)


def _is_flat(message_format: MessageFormat) -> Column:
    return F.array_size("_tokens") == len(message_format.fields)


def get_valid_records(decoded: DataFrame) -> DataFrame:
    return decoded.filter("is_valid").drop("is_valid", "payload")


def get_rejected_records(
    decoded: DataFrame, message_format: MessageFormat
) -> DataFrame:
    """Return the invalid messages with their original payload and a rejection ``reason``."""
    return decoded.filter(~F.col("is_valid")).select(
        F.lit(message_format.topic).alias("topic"),
        "seq",
        reject_reason(message_format).alias("reason"),
        "payload",
    )


def reject_reason(message_format: MessageFormat) -> Column:
    """Return the reason code for the first validation check that an invalid payload fails."""
    payload = F.col("payload")
    unknown_fields = F.array_except(
        F.json_object_keys(payload), F.lit(message_format.wire_names)
    )
    return (
        F.when(payload.isNull() | (F.btrim(payload, F.lit(" \t\r\n")) == ""), "empty")
        .when(~json_text.is_json_object(payload), "malformed")
        .when(F.size(unknown_fields) > 0, "unknown_field")
        .otherwise("bad_value")
    )


def raise_on_rejects(rejected: DataFrame) -> None:
    """Raise if any message was rejected. The error omits the payload, which may contain personal data."""
    if first_reject := rejected.drop("payload").head():
        raise InvalidMessageError(
            f"message {first_reject.seq} on {first_reject.topic} is invalid: {first_reject.reason}"
        )


def encode(message_format: MessageFormat) -> Column:
    """Serialize a typed record to a JSON payload. This is the inverse of ``decode``."""
    return json_text.build_json_object(
        {
            field.wire_name: _TOKEN_ENCODERS[field.kind](F.col(field.column))
            for field in message_format.fields
        }
    )


def infer_field_types(messages: DataFrame, message_format: MessageFormat) -> DataFrame:
    """Return one row with ``field_name`` and ``json_type`` per top-level field of each JSON object, valid or not.

    Only the few payloads that do not match the format fall back to the slower general-purpose parser.
    """
    known_field_types = [
        F.struct(
            F.lit(name).alias("field_name"),
            json_text.token_type(_get_token(index)).alias("json_type"),
        )
        for index, name in enumerate(message_format.wire_names)
    ]
    payload = F.col("payload")
    field_types = F.when(_is_flat(message_format), F.array(*known_field_types)).when(
        json_text.is_json_object(payload), json_text.infer_member_types(payload)
    )
    fields = _with_tokens(messages, message_format).select(
        *messages.columns, F.inline(field_types)
    )
    return fields.dropna(subset="json_type")
