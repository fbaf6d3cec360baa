"""Tests that pseudonymization is format-preserving, consistent and reversible. All keys and PII are synthetic."""

import re
from datetime import date, datetime
from ipaddress import IPv4Address

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyline.llm import pseudonyms
from tallyline.llm.feistel import FeistelPermutation
from tallyline.llm.pseudonyms import pseudonymize, depseudonymize, rewrite_pii
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    edge_case_rows,
    sample_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows

KEY = b"made-up key"
FORWARD = FeistelPermutation(KEY)
BACKWARD = FeistelPermutation(KEY, inverse=True)
PII_VALUES = {
    "card": ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"],
    "iban": ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"],
    "ssn": ["078-05-1120"],
    "phone": [
        "+1 (859) 555-0133",
        "859.555.0133",
        "+18595550133",
        "+44 20 7946 0958",
        "+1 (136) 555-0133",
    ],
    "ip": ["192.0.2.44", "203.0.113.255"],
    "date": ["1984-02-29", "29.02.1984", "02/29/1984", "1984/02/29", "29/02/1984"],
    "written_date": [
        "29 February 1984",
        "March 3, 1984",
        "03-May-1984",
        "Sep 21, 2001",
    ],
    "email": [
        "Jo.Doe+42@mail.example.com",
        "jo.doe+42@MAIL.example.com",
        "Éloïse.ß@example.org",
    ],
}
ALL_PII_VALUES = [value for values in PII_VALUES.values() for value in values]


def alias(value):
    return rewrite_pii(value, FORWARD)[0]


def shape(text):
    for char_range in "0-9", "a-z", "A-Z", "à-þ", "À-Þ":
        text = re.sub(f"[{char_range}]", char_range[0], text)
    return text


def passes_luhn(card_number):
    digits = list(map(int, card_number))
    return (
        sum(digits[1::2]) + sum(2 * digit - 9 * (digit > 4) for digit in digits[::2])
    ) % 10 == 0


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_feistel_network_is_invertible_permutation(size):
    permuted = [FORWARD.of_number(number, size, "test") for number in range(size)]
    assert (
        sorted(permuted)
        == [BACKWARD.of_number(number, size, "test") for number in permuted]
        == list(range(size))
    )


@pytest.mark.parametrize(
    ("kind", "value"),
    [(kind, value) for kind, values in PII_VALUES.items() for value in values],
)
def test_pseudonym_preserves_format(kind, value):
    text, spans = rewrite_pii(f"😀 ({value}).", FORWARD)
    assert spans == [(kind, 3, len(value))] and text == f"😀 ({alias(value)})."
    assert alias(value) != value and shape(alias(value)) == shape(value)
    assert (
        alias(value)
        != rewrite_pii(value, FeistelPermutation(b"another made-up key"))[0]
    )
    assert rewrite_pii(text, BACKWARD) == (f"😀 ({value}).", spans)


def test_pseudonyms_pass_independent_validation():
    assert passes_luhn(alias(PII_VALUES["card"][0]))
    iban = alias(PII_VALUES["iban"][0])
    assert int(f"{iban[4:]}1314{iban[2:4]}") % 97 == 1
    assert IPv4Address(alias(PII_VALUES["ip"][1])) and date.fromisoformat(
        alias(PII_VALUES["date"][0])
    )


def test_pseudonyms_are_consistent_across_formats():
    assert alias("4111 1111 1111 1111").replace(" ", "") == alias("4111111111111111")
    assert (
        len(
            {re.sub(r"\D", "", alias(phone))[-10:] for phone in PII_VALUES["phone"][:3]}
        )
        == 1
    )
    assert len({alias(email).lower() for email in PII_VALUES["email"][:2]}) == 1
    day = date.fromisoformat(alias("1984-02-29T10:00")[:10])
    assert (alias("29.02.1984"), alias("02/29/1984")) == (
        f"{day:%d.%m.%Y}",
        f"{day:%m/%d/%Y}",
    )
    assert alias("1984/02/29") == f"{day:%Y/%m/%d}"


def test_day_first_and_month_first_slash_dates_do_not_collide():
    days = [
        date.fromordinal(date(1984, 1, 1).toordinal() + offset) for offset in range(366)
    ]
    values = sorted(
        {
            f"{day:{date_format}}"
            for day in days
            for date_format in ("%d/%m/%Y", "%m/%d/%Y")
        }
    )
    pseudonymized, spans = rewrite_pii(" ".join(values), FORWARD)
    assert len(spans) == len(set(pseudonymized.split())) == len(values)
    assert rewrite_pii(pseudonymized, BACKWARD)[0].split() == values


@pytest.mark.parametrize(
    "notation", ["{0.day} {0:%B %Y}", "{0:%b} {0.day}, {0:%Y}", "{0:%d-%b-%Y}"]
)
def test_dates_with_month_names_map_to_distinct_valid_dates(notation):
    values = [
        notation.format(date.fromordinal(date(1984, 1, 1).toordinal() + offset))
        for offset in range(366)
    ]
    pseudonymized = list(map(alias, values))
    assert len(set(pseudonymized)) == len(values) and list(
        map(shape, pseudonymized)
    ) == list(map(shape, values))
    assert [
        rewrite_pii(pseudonym, BACKWARD)[0] for pseudonym in pseudonymized
    ] == values
    for pseudonym in pseudonymized:
        day, year = re.findall(r"\d+", pseudonym)
        assert datetime.strptime(
            f"{day} {re.search('[A-Z]..', pseudonym)[0]} {year}", "%d %b %Y"
        )


def test_text_resembling_pii_is_unchanged():
    text = """4111111111111112, DE00370400440532013000, 000-12-3456, 256.1.1.1, 1.2.3.4.5, 01.2.3.4, 1985-02-29,
              31 April 1984, March 1984, 12 Mayors 1984, July 4, 1776,
              3.4111111111111111, a4111111111111111, 123-456-7890, version 4.0, +25 points, @handle, ٤١١١١١١١١١١١١١١١"""
    assert rewrite_pii(text, FORWARD) == (text, [])


@given(
    st.lists(st.sampled_from(ALL_PII_VALUES), max_size=4),
    st.sampled_from([" ", "\n", ", "]),
)
def test_adjacent_values_are_each_replaced(values, separator):
    assert rewrite_pii(separator.join(values), FORWARD)[0] == separator.join(
        map(alias, values)
    )


def test_edge_case_rows_round_trip(spark):
    rows = [
        *edge_case_rows(),
        *[(1, f"{'filler ' * 30_000}{PII_VALUES['card'][0]}")] * 2,
        (None, PII_VALUES["card"][0]),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    pseudonymized_df = pseudonymize(docs, KEY)
    assert [row.text[-16:] for row in pseudonymized_df.collect() if row.spans] == [
        alias(PII_VALUES["card"][0])
    ] * 3
    restored_df = depseudonymize(pseudonymized_df, KEY).drop("spans")
    assert_same_rows(restored_df.select("doc_id", "text").collect(), rows)
    assert_conflicting_columns_preserved(restored_df, docs)
    assert pseudonymize(documents(spark, []), KEY).isEmpty()


def test_replaces_all_and_only_valid_pii_in_sample(spark, sample_dir, monkeypatch):
    monkeypatch.setenv(pseudonyms.KEY_ENV_VAR, KEY.decode())
    pii_pattern = re.compile(
        r"\S+@\S+\.com|\+1 \(\d+\) \d+-\d+|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+"
    )
    expected = []
    for doc_id, text in sample_rows(sample_dir, "documents", "doc_id", "text"):
        valid_matches = [
            match
            for match in pii_pattern.finditer(text)
            if not match[0].isdigit() or passes_luhn(match[0])
        ]
        for match in valid_matches:
            assert alias(match[0]) != match[0]
            text = text[: match.start()] + alias(match[0]) + text[match.end() :]
        expected.append((doc_id, text, len(valid_matches)))
    assert any(count for *_, count in expected)
    assert_same_rows(
        pseudonyms.pseudonymized_documents(spark, sample_dir).drop("spans").collect(),
        expected,
    )
