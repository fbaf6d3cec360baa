"""Column expressions for word splitting and word n-grams."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace, as literal characters and as the body of a regex character class.
WHITESPACE = " \t\n\x0b\x0c\r"
WHITESPACE_CLASS = r"\x20\x09-\x0D"

_ALPHABET = "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    return F.translate(text, _ALPHABET.upper(), _ALPHABET)


def split_on_whitespace(text: Column) -> Column:
    """Split text on ASCII whitespace, without normalizing the tokens."""
    return F.array_remove(F.split(text, f"[{WHITESPACE_CLASS}]+"), "")


def split_normalized_words(text: Column) -> Column:
    """Split text into lowercased runs of letters and digits, so that punctuation and case are ignored."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), "")


def map_word_ngrams(words: Column, n: int, func: Callable[..., Column]) -> Column:
    """Apply ``func`` to every ``n`` consecutive words. Return an empty array if there are fewer than ``n``."""

    def build_ngrams(tokens: Column) -> Column:
        starts = F.when(
            F.size(tokens) >= n, F.sequence(F.lit(0), F.size(tokens) - n)
        ).otherwise(F.array())
        return F.transform(
            starts, lambda start: func(*[tokens[start + offset] for offset in range(n)])
        )

    return bind(words, build_ngrams)


def joined(*words: Column) -> Column:
    return F.concat_ws(" ", *words)


def total(numbers: Column, data_type: str = "bigint") -> Column:
    return F.aggregate(numbers, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if it is referenced for every array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def with_pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown, which would otherwise inline this expression into every downstream filter."""
    return F.explode(F.array(value))
