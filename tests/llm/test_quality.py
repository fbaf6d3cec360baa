"""Tests for quality metrics against a Python reference, and for policies and ablations derived from failure bits."""

import random
import re
from collections import Counter
from unicodedata import category

from tallyline.llm import quality
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    edge_case_rows,
    get_query_plan,
    generate_text,
    sample_rows,
    split_on_whitespace,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_quality_metrics(doc_id, text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
    )
    return (
        doc_id,
        *counts,
        n_repeat_words,
        len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
    )


def test_metrics_match_reference_for_edge_case_and_repetitive_texts(spark):
    rng = random.Random(3)
    fragments = ["a ", "b ", "a\n", "a\r\n", " \n", "#<é> "]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(70))))
        for doc_id in range(300)
    ]
    rows += [*edge_case_rows(), (300, "a " * 8), (301, "a " * 9), (302, "la " * 50_000)]
    verdicts_df = quality.apply_policy(
        quality.compute_quality_metrics(
            with_conflicting_columns(documents(spark, rows))
        )
    )
    assert_same_rows(
        verdicts_df.select(*BASE_COLUMNS).collect(),
        [reference_quality_metrics(*row) for row in rows],
    )


def test_ngrams_differing_at_any_position_are_not_repeats(spark):
    ngram = generate_text("window", 8).split()
    rows = [
        (
            position,
            " ".join([*ngram, *ngram[:position], "other", *ngram[position + 1 :]]),
        )
        for position in range(9)
    ]
    counts = dict(
        quality.compute_quality_metrics(documents(spark, rows))
        .select("doc_id", "n_repeat_words")
        .collect()
    )
    assert counts == dict.fromkeys(range(8), 0) | {8: 16}


def test_counts_uppercase_letters_and_words_with_letters_in_any_script(spark):
    rng = random.Random(4)
    characters = "aZÉß岚𝐀😀1.# \t\n\x0b\x0c\r\x85\N{NO-BREAK SPACE}"
    rows = [
        *edge_case_rows(),
        *[
            (doc_id, "".join(rng.choices(characters, k=doc_id % 30)))
            for doc_id in range(300)
        ],
    ]
    expected = [
        (
            doc_id,
            sum(category(character) == "Lu" for character in text or ""),
            sum(any(map(str.isalpha, word)) for word in split_on_whitespace(text)),
        )
        for doc_id, text in rows
    ]
    metrics_df = quality.compute_quality_metrics(documents(spark, rows))
    assert_same_rows(
        metrics_df.select("doc_id", "n_capitals", "n_lettered_words").collect(),
        expected,
    )


def test_sample_verdicts_match_reference_and_quality_labels(spark, sample_dir):
    verdicts_df = quality.quality_verdicts(spark, sample_dir)
    expected = [
        reference_quality_metrics(*row)
        for row in sample_rows(sample_dir, "documents", "doc_id", "text")
    ]
    assert_same_rows(verdicts_df.select(*BASE_COLUMNS).collect(), expected)
    quality_labels = dict(sample_rows(sample_dir, "labels", "doc_id", "quality"))
    labelled_rows = [
        row for row in verdicts_df.collect() if row.doc_id in quality_labels
    ]
    assert all(
        row.kept == (quality_labels[row.doc_id] and not row.base_failed)
        for row in labelled_rows
    )


def test_each_rule_sets_its_failure_bit_and_ablations_match_policy_rerun(spark):
    words = generate_text("rules", 60).split()
    # Synthetic texts, each built to fail the rule it is keyed by.
    failing_texts = {
        "too_short": " ".join(words[:19]),
        "repeated_passages": " ".join(words + words[:20]),
        "odd_word_length": " ".join(word * 3 for word in words),
        "symbol_heavy": "% ".join(words),
        "mostly_repeated_lines": " ".join(words) + "\nagain" * 5,
        "stuttering": " ".join(f"{word} {word}" for word in words),
        "shouting": " ".join(f"LOUDLY{word}" for word in words).upper(),
        "few_lettered_words": " ".join(
            f"{word} {1000 + index}" for index, word in enumerate(words)
        ),
        "many_repeated_lines": " ".join(words) + "\nagain" * 2,
        "bullet_list": "\n".join(f"- {word} and more" for word in words),
        "trailing_ellipses": "...\n".join(words),
        "brief": " ".join(words[:49]),
    }
    metrics_df = quality.compute_quality_metrics(
        documents(spark, list(enumerate([*failing_texts.values(), " ".join(words)])))
    )
    records = sorted(metrics_df.collect())
    assert list(failing_texts) == list(quality.RULES) and records[-1].failure_bits == 0
    assert all(record.failure_bits & 1 << record.doc_id for record in records[:-1])

    for row in quality.ablate_rules(metrics_df).collect():
        mask, bit = (
            quality.POLICIES[row.policy_version].mask,
            quality.RULE_BITS[row.rule],
        )
        changed = [
            record
            for record in records
            if bool(record.failure_bits & mask)
            != bool(record.failure_bits & (mask ^ bit))
        ]
        assert (row.docs_changed, row.words_changed) == (
            len(changed),
            sum(record.n_words for record in changed),
        )
        assert row.enforced == bool(mask & bit)
        if row.rule == "too_short":
            assert row.always_with_bits == quality.RULE_BITS["brief"]


def test_filter_computes_metrics_once_without_shuffle_or_python_udfs(spark, capsys):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    filtered_df = quality.drop_low_quality(docs)
    assert_same_rows(
        filtered_df.select("doc_id").collect(), [(907,), (909,), (909,), (None,), (-5,)]
    )
    assert_conflicting_columns_preserved(filtered_df, docs)
    plan = get_query_plan(quality.drop_low_quality(docs), capsys)
    assert plan.count("array_remove(split(") == 1 and not re.search(
        "Exchange|Python|Arrow", plan
    )


def test_empty_corpus_produces_no_ablation_rows(spark):
    assert quality.ablate_rules(
        quality.compute_quality_metrics(documents(spark, []))
    ).isEmpty()
