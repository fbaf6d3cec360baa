"""Format-preserving pseudonymization of personally identifiable information (PII).

Each value that passes validation for its PII kind is mapped through a keyed permutation of the valid values in
that format. For example, a card number maps to another with a valid check digit, and a date to another date. The
mapping is deterministic across documents and runs, collision-free, and reversible with the key. It needs no
lookup table, so there is no shuffle.
"""

from __future__ import annotations

import os
import re
import warnings
from collections.abc import Callable, Iterator
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.corpus import read_corpus
from tallyline.llm.feistel import FeistelPermutation
from tallyline.workers import distribute_library

KEY_ENV_VAR = "PSEUDONYM_KEY"

_DEMO_KEY = "a public key for trial runs"
_DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
# English month names. The first three letters of each form its abbreviation.
_MONTHS = "January February March April May June July August September October November December".split()
_MONTH_NUMBERS = {
    form: number for number, name in enumerate(_MONTHS, 1) for form in (name, name[:3])
}
_MONTH_PATTERN = f"(?:{'|'.join(_MONTH_NUMBERS)})"
_DAY_FIRST_PATTERN = rf"\d\d?[ -]{_MONTH_PATTERN}[ -]\d{{4}}"
_OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_SPANS_SCHEMA = "array<struct<kind:string,start:bigint,length:bigint>>"
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "length": pa.int64()})
_REWRITE_RESULT_TYPE = pa.struct({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)})


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _apply_original_format(
    value: str, replacement_chars: str, char_pattern: str = "[0-9]"
) -> str:
    """Replace each ``char_pattern`` match in ``value`` with the next replacement character, preserving separators."""
    remaining = iter(replacement_chars)
    return re.sub(char_pattern, lambda _: next(remaining), value)


def _luhn_check_digit(payload: str) -> str:
    weighted = (int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(payload)))
    return str(-sum(sum(divmod(product, 10)) for product in weighted) % 10)


def _permute_card(value: str, permute: FeistelPermutation) -> str | None:
    """Permute a card number, preserving the first digit, which identifies the card network."""
    digits = _extract_digits(value)
    if _luhn_check_digit(digits[:-1]) != digits[-1]:
        return None
    payload = digits[0] + permute.of_text(digits[1:-1], f"card/{digits[0]}")
    return _apply_original_format(value, payload + _luhn_check_digit(payload))


def _permute_iban(value: str, permute: FeistelPermutation) -> str | None:
    """Permute an IBAN, preserving the country code."""

    def build_iban(account: str) -> str:
        number = int(
            "".join(str(int(character, 36)) for character in f"{account}{country}00")
        )
        return f"{country}{98 - number % 97:02d}{account}"

    compact = value.replace(" ", "")
    country, account = compact[:2], compact[4:]
    if build_iban(account) != compact:
        return None
    return _apply_original_format(
        value, build_iban(permute.of_text(account, f"iban/{country}")), "[^ ]"
    )


def _permute_ssn(value: str, permute: FeistelPermutation) -> str | None:
    is_valid = re.compile("(?!000|666|9)...(?!00)..(?!0000)....").fullmatch
    digits = _extract_digits(value)
    return (
        _apply_original_format(value, permute.of_text(digits, "ssn", is_valid))
        if is_valid(digits)
        else None
    )


def _permute_phone(value: str, permute: FeistelPermutation) -> str | None:
    """Permute a phone number, preserving the first two digits of numbers outside North America.

    A North American number maps consistently with or without its country code. A ``+1`` number with an invalid
    area code is treated as mistyped PII and maps to another number with an invalid area code.
    """
    digits = _extract_digits(value)
    if re.match(r"\+[2-9]", value):
        if not 8 <= len(digits) <= 15:
            return None
        return _apply_original_format(
            value, digits[:2] + permute.of_text(digits[2:], f"phone/{digits[:2]}")
        )
    country, national = digits[:-10], digits[-10:]
    has_valid_area_code = national[0] not in "01"
    if not has_valid_area_code and not value.startswith("+"):
        return None
    has_same_validity = re.compile("[2-9]" if has_valid_area_code else "[01]").match
    return _apply_original_format(
        value, country + permute.of_text(national, "phone/1", has_same_validity)
    )


def _permute_ip(value: str, permute: FeistelPermutation) -> str | None:
    """Permute an IPv4 address, preserving the number of digits in each octet."""
    parts = value.split(".")
    octets = list(map(int, parts))
    valid_ranges = [_OCTETS_BY_WIDTH[len(part)] for part in parts]
    if any(
        octet not in valid_range
        for octet, valid_range in zip(octets, valid_ranges, strict=True)
    ):
        return None
    return ".".join(map(str, permute.of_choices(octets, valid_ranges, "ip")))


def _permute_numeric_date(value: str, permute: FeistelPermutation) -> str | None:
    """Permute a numeric date in the years 1900 to 2099.

    A date maps consistently across year-month-day, year/month/day, day.month.year and month/day/year.
    Day/month/year is distinguishable from month/day/year only when the day is greater than 12, so such a date
    maps to another whose day is greater than 12.
    """
    separator = re.search("[-./]", value)[0]
    parts = value.split(separator)
    requires_day_over_12 = (
        separator == "/" and len(parts[0]) == 2 and int(parts[0]) > 12
    )
    if len(parts[0]) == 4:
        field_order = ("year", "month", "day")
    else:
        field_order = (
            ("day", "month", "year")
            if separator == "." or requires_day_over_12
            else ("month", "day", "year")
        )
    date_fields = dict(zip(field_order, map(int, parts), strict=True))
    permuted = _permute_day(
        permute,
        lambda candidate: candidate.day > 12 or not requires_day_over_12,
        **date_fields,
    )
    return permuted and separator.join(
        f"{getattr(permuted, field):02d}" for field in field_order
    )


def _permute_textual_date(value: str, permute: FeistelPermutation) -> str | None:
    """Permute a textual date, preserving the length of the month name and whether the day is below 10."""
    month_name = re.search("[A-Za-z]+", value)[0]
    day, year = re.findall("[0-9]+", value)

    def format_month(candidate: date) -> str:
        return _MONTHS[candidate.month - 1][: 3 if len(month_name) == 3 else None]

    def matches_format(candidate: date) -> bool:
        return len(format_month(candidate)) == len(month_name) and (
            candidate.day < 10
        ) == (int(day) < 10)

    permuted = _permute_day(
        permute, matches_format, int(year), _MONTH_NUMBERS[month_name], int(day)
    )
    return permuted and _apply_original_format(
        value, f"{permuted.day:0{len(day)}d}{permuted.year}"
    ).replace(month_name, format_month(permuted))


def _permute_day(
    permute: FeistelPermutation,
    matches_format: Callable[[date], bool],
    year: int,
    month: int,
    day: int,
) -> date | None:
    """Permute a date among those that satisfy ``matches_format``, using cycle walking.

    Return None if the date is invalid or outside the years 1900 to 2099.
    """
    try:
        index = _DATE_ORDINALS.index(date(year, month, day).toordinal())
    except ValueError:
        return None
    while True:
        index = permute.of_number(index, len(_DATE_ORDINALS), "date")
        if matches_format(permuted := date.fromordinal(_DATE_ORDINALS[index])):
            return permuted


def _permute_email(value: str, permute: FeistelPermutation) -> str:
    """Permute the local part case-insensitively, preserving the domain and the positions of uppercase letters."""
    local_part, domain = value.split("@")
    permuted = permute.of_text(local_part.lower(), f"email/{domain.lower()}")
    cased = (
        new.upper() if old.isupper() else new
        for old, new in zip(local_part, permuted, strict=True)
    )
    return f"{''.join(cased)}@{domain}"


# Maps each PII kind to its regex and a function that returns the pseudonym, or None if the value is invalid.
PII_KINDS: dict[str, tuple[str, Callable[[str, FeistelPermutation], str | None]]] = {
    "email": (
        r"[\wÀ-ÿ][\wÀ-ÿ.%+-]{0,63}@(?:[\w-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _permute_email,
    ),
    "iban": (
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2}(?: (?=[A-Z]*\d)[A-Z\d]{1,4}){1,6})",
        _permute_iban,
    ),
    "card": (
        r"(?<!\d\.)[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        _permute_card,
    ),
    "ssn": (r"\d{3}-\d\d-\d{4}", _permute_ssn),
    "phone": (
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1\d{10}"
        rf"|\+[2-9]\d{{0,14}}(?:[ -](?!{_DAY_FIRST_PATTERN})\d{{1,10}}){{0,5}}(?![/-]\d)",
        _permute_phone,
    ),
    "ip": (r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}", _permute_ip),
    "date": (
        r"\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4}",
        _permute_numeric_date,
    ),
    "written_date": (
        rf"{_DAY_FIRST_PATTERN}|{_MONTH_PATTERN} \d\d?, \d{{4}}",
        _permute_textual_date,
    ),
}
_PII_PATTERN = "|".join(
    f"(?P<{kind}>{pattern})" for kind, (pattern, _) in PII_KINDS.items()
)
# A match must not be part of a longer word or decimal number, but may be followed by an ISO 8601 time.
_CANDIDATE_PATTERN = re.compile(
    rf"(?<!\w)(?:{_PII_PATTERN})(?:(?!\w|\.\d)|(?=T\d\d:))", re.ASCII
)
_CANDIDATE_LINE_PATTERN = re.compile(r"^[^\d@\n]*+[\d@].*", re.ASCII | re.MULTILINE)


def rewrite_pii(
    text: str, permute: FeistelPermutation
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the text with all valid PII permuted, and a ``(kind, start, length)`` span for each replacement.

    Character offsets are preserved.
    """
    segments, spans, last_end = [], [], 0
    for match, pseudonym in _find_valid_matches(text, permute):
        segments += [text[last_end : match.start()], pseudonym]
        spans.append((match.lastgroup, match.start(), len(pseudonym)))
        last_end = match.end()
    return "".join([*segments, text[last_end:]]), spans


def _find_valid_matches(
    text: str, permute: FeistelPermutation
) -> Iterator[tuple[re.Match, str]]:
    """Yield each valid PII match with its pseudonym.

    A candidate that fails validation may include adjacent text, so it is retried without its last
    space-separated group.
    """
    for line in _CANDIDATE_LINE_PATTERN.finditer(text):
        start, end = line.span()
        while match := _CANDIDATE_PATTERN.search(text, start, end):
            start = match.start()
            while match and not (
                pseudonym := PII_KINDS[match.lastgroup][1](match[0], permute)
            ):
                match = _CANDIDATE_PATTERN.match(
                    text, start, max(start, text.rfind(" ", start, match.end()))
                )
            if match:
                yield match, pseudonym
            start = match.end() if match else start + 1


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms and add a ``spans`` column, overwriting any existing one.

    Each span holds the ``kind``, zero-based ``start`` and ``length``, measured in code points. Candidates that fail
    validation are left unchanged. Null and empty texts are also unchanged and get an empty list of spans. Duplicate
    rows get the same pseudonyms. As with any random permutation, a value maps to itself with probability 1/N, where
    N is the number of valid values in its format.
    """
    return _rewrite_documents(docs, FeistelPermutation(key))


def depseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Reverse ``pseudonymize`` using the same key."""
    return _rewrite_documents(docs, FeistelPermutation(key, inverse=True))


def _rewrite_documents(docs: DataFrame, permute: FeistelPermutation) -> DataFrame:
    def rewrite_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                rewrite_pii(text.as_py(), permute) if text.is_valid else (None, [])
                for text in texts
            ],
            _REWRITE_RESULT_TYPE,
        )

    if not permute.key:
        raise ValueError("the key must not be empty")
    distribute_library(docs.sparkSession)
    # Every PII kind contains a digit or "@", so texts with neither need not be sent to the Python worker.
    candidate_text = F.when(F.col("text").rlike("[0-9@]"), F.make_valid_utf8("text"))
    rewrite_result = F.arrow_udf(
        rewrite_batch, f"struct<text:string,spans:{_SPANS_SCHEMA}>"
    )(candidate_text)
    rewritten_df = docs.select(
        F.struct("*").alias("row"), rewrite_result.alias("outcome")
    )
    updated_row = F.col("row").withField("text", F.coalesce("outcome.text", "row.text"))
    return rewritten_df.select(
        updated_row.withField("spans", F.col("outcome.spans")).alias("row")
    ).select("row.*")


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the documents using the key in the ``PSEUDONYM_KEY`` environment variable."""
    if not (key := os.environ.get(KEY_ENV_VAR)):
        warnings.warn(
            f"{KEY_ENV_VAR} is not set; anyone can reverse pseudonyms made with the trial key",
            stacklevel=2,
        )
    docs = pseudonymize(
        read_corpus(spark, data_dir, "documents"), (key or _DEMO_KEY).encode()
    )
    return docs.select(
        "doc_id", "text", F.size("spans").cast("bigint").alias("n_replaced"), "spans"
    )
