"""Column expressions for strict JSON parsing and serialization.

``from_json`` is too lenient to validate messages: it accepts trailing content, ignores unknown fields
and reformats numbers that it reads as strings. Flat JSON objects form a regular language, so a single
regex can validate a message and capture its values in about the same time as ``from_json``.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyline.functions.text import double_text, coalesce_null_text

# RFC 8259 tokens. Possessive quantifiers keep matching linear and avoid stack overflows on long input.
_WHITESPACE = r"[ \t\r\n]*+"
_STRING_BODY = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_SCALAR = f'"{_STRING_BODY}"|{_NUMBER}|true|false|null'
_LEADING_CHARACTERS = {
    "string": '"',
    "number": "-0123456789",
    "boolean": "tf",
    "null": "n",
    "object": "{",
    "array": "[",
}

# Unescaped control characters cannot appear inside a token, so this is a safe delimiter.
_SEPARATOR = "\x01"


def extract_flat_object_tokens(text: Column, field_names: Sequence[str]) -> Column:
    """Return an array of each field's raw value token, in the order of ``field_names``.

    A missing field yields an empty token, and duplicate keys use the last value. The array is null
    or shorter than ``field_names`` unless the text is exactly one object with no unknown fields and
    no nested values.
    """
    member_pattern = "|".join(
        f'"{_field_name_pattern(name)}"{_WHITESPACE}:{_WHITESPACE}({_SCALAR})'
        for name in field_names
    )
    body_pattern = (
        rf'(?:(?:{member_pattern}){_WHITESPACE}(?:,{_WHITESPACE}(?=")|(?=\}})))*+'
    )
    object_pattern = rf"\A{_WHITESPACE}\{{{_WHITESPACE}{body_pattern}\}}{_WHITESPACE}\z"
    replacement = _SEPARATOR.join(f"${index + 1}" for index in range(len(field_names)))
    return F.when(
        ~text.contains(_SEPARATOR),
        F.split(F.regexp_replace(text, object_pattern, replacement), _SEPARATOR),
    )


def _field_name_pattern(name: str) -> str:
    """Build a regex that matches a field name, allowing any character to be Unicode-escaped."""
    escaped = "".join(
        rf"(?:{re.escape(char)}|\\u(?i:{ord(char):04x}))" for char in name
    )
    return f"(?:{re.escape(name)}|{escaped})"


def token_text(token: Column) -> Column:
    """Decode a token as a string: unescape strings, keep numbers and booleans as is; null if null or missing."""
    return F.when(token.startswith('"'), _unquote(token)).when(
        ~token.isin("", "null"), token
    )


def token_double(token: Column) -> Column:
    """Parse a quoted or unquoted number, or ``"NaN"``, as a double; 0 if null or missing, null if invalid."""
    return _extract_number_text(token, f"{_NUMBER}|NaN").try_cast("double")


def token_long(token: Column) -> Column:
    """Truncate a quoted or unquoted number to a long; 0 if null or missing, null if invalid or out of range."""
    without_fraction = F.regexp_replace(
        _extract_number_text(token, _NUMBER), r"\.\d+\z", ""
    )
    # Casting a decimal with a huge negative exponent is extremely slow, and the result is always 0.
    normalized = F.regexp_replace(
        without_fraction, r"\A(?:[-.\d]++[eE]-0*+\d{4,}|[-.0]++[eE].*)\z", "0"
    )
    # Casting to decimal rounds, so zero out digits past the 19th, which cannot be part of a 64-bit integer.
    truncated = F.regexp_replace(
        normalized, r"(\A-?[0.]*+(?:\d\.?+){19}|\G(?!\A)\.?)\d", r"$1\0"
    )
    return F.coalesce(
        token.try_cast("bigint"),
        truncated.try_cast("decimal(38,19)").try_cast("bigint"),
    )


def token_type(token: Column) -> Column:
    """Infer a token's JSON type from its first character; null for a missing token."""
    first_char = F.substring(token, 1, 1)
    type_cases = [
        F.when(first_char.isin(list(chars)), name)
        for name, chars in _LEADING_CHARACTERS.items()
    ]
    return F.coalesce(*type_cases)


def _unquote(token: Column) -> Column:
    unescaped = F.get_json_object(F.concat(F.lit("["), token, F.lit("]")), "$[0]")
    return F.when(token.contains("\\"), unescaped).otherwise(
        token.substr(F.lit(2), F.length(token) - 2)
    )


def _extract_number_text(token: Column, quoted_pattern: str) -> Column:
    unquoted = _unquote(token)
    validated = F.when(unquoted.rlike(rf"\A(?:{quoted_pattern})\z"), unquoted)
    return (
        F.when(token.startswith('"'), validated)
        .when(token.isin("", "null"), "0")
        .otherwise(token)
    )


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one valid JSON object, flat or nested.

    The regex accepts only standard tokens, and Spark's parser validates the nesting. That parser stops
    after the first value, so the text is wrapped in an array: an appended sentinel element is counted
    only if the object has no trailing content.
    """
    has_valid_tokens = text.rlike(
        rf"\A{_WHITESPACE}\{{(?:[ \t\r\n{{}}\[\]:,]|{_SCALAR})*+\z"
    )
    array_length = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    length_with_sentinel = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]")))
    return F.coalesce(
        has_valid_tokens & (array_length == 1) & (length_with_sentinel == 2),
        F.lit(False),
    )


def infer_member_types(json_object: Column) -> Column:
    """Return the ``field_name`` and ``json_type`` of each top-level field; duplicate keys use the last value.

    ``from_json`` converts every value to a string, so JSON strings are first tagged with an ``s`` prefix. Any value
    that still starts with a quote is a number outside the double range, which ``from_json`` renders quoted.
    """
    tagged_json = F.regexp_replace(json_object, f'"({_STRING_BODY})"', '"s$1"')
    members = F.map_entries(F.from_json(tagged_json, "map<string,string>"))

    def describe_member(member: Column, index: Column) -> Column:
        first_char = F.translate(
            F.substring(coalesce_null_text(member["value"]), 1, 1), 's"', '"0'
        )
        return F.struct(
            F.substr(member["key"], F.lit(2)).alias("field_name"),
            index.alias("place"),
            token_type(first_char).alias("json_type"),
        )

    def deduplicate_by_name(sorted_members: Column) -> Column:
        def is_last(member: Column, index: Column) -> Column:
            return ~member["field_name"].eqNullSafe(
                F.get(sorted_members, index + 1)["field_name"]
            )

        return F.transform(
            F.filter(sorted_members, is_last), lambda member: member.dropFields("place")
        )

    return F.flatten(
        F.transform(
            F.array(F.sort_array(F.transform(members, describe_member))),
            deduplicate_by_name,
        )
    )


def string_token(text: Column) -> Column:
    """Serialize a string as a JSON token with minimal escaping."""
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))


def double_token(value: Column) -> Column:
    """Serialize a double as a JSON token. NaN and infinities are quoted because they are not valid JSON numbers."""
    return coalesce_null_text(
        F.when(F.abs(value) < float("inf"), double_text(value)).otherwise(
            string_token(value)
        )
    )


def long_token(value: Column) -> Column:
    return coalesce_null_text(value.cast("string"))


def build_json_object(tokens: Mapping[str, Column]) -> Column:
    """Build a JSON object from the given tokens, preserving their order and adding no whitespace."""
    members = [F.concat(F.lit(f'"{name}":'), token) for name, token in tokens.items()]
    return F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}"))
