"""Tests that the toxicity classifier chain learns its categories and generalizes. All toxic words are made up."""

import random

import pytest
from pyspark.sql import functions as F

from tallyline.llm.corpus import read_corpus
from tallyline.llm.toxicity import fit_chain, score_toxicity
from tallyline.llm.training import bounded_sample
from tallyline.workspace import Scratch
from tests.llm.support import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

CATEGORIES = ["insult", "toxic"]
LABELLED_SCHEMA = "doc_id bigint, text string, insult boolean, toxic boolean"


def generate_labelled_rows(doc_ids):
    for doc_id in doc_ids:
        rng = random.Random(doc_id)
        is_insult = rng.random() < 0.15
        is_threat = rng.random() < 0.1
        toxic_words = rng.choices(
            ["Grub,", "snurk", "BLEB!"], k=2 * is_insult
        ) + rng.choices(["zap", "krak"], k=2 * is_threat)
        yield doc_id, " ".join(
            [generate_text(f"text {doc_id}", rng.randint(20, 120), 300), *toxic_words]
        ), is_insult, is_insult or is_threat


@pytest.fixture(scope="module")
def chain(spark):
    rows = list(generate_labelled_rows(range(900)))
    rows += [
        (None, None, False, False),
        (1, "half known", None, False),
        (2, "x", None, None),
    ]
    return fit_chain(
        with_conflicting_columns(spark.createDataFrame(rows, LABELLED_SCHEMA)),
        CATEGORIES,
        max_training_rows=700,
    )


def test_predicts_categories_for_held_out_documents(spark, chain):
    held_out_rows = list(generate_labelled_rows(range(1000, 1400)))
    scores = sorted(
        score_toxicity(
            spark.createDataFrame(held_out_rows, LABELLED_SCHEMA), chain
        ).collect()
    )
    assert (
        sum(
            (row.insult, row.toxic) == expected[2:]
            for row, expected in zip(scores, held_out_rows, strict=True)
        )
        >= 396
    )
    assert all(classifier.held_out_f1 > 0.95 for classifier in chain)


def test_later_classifier_uses_earlier_probability_as_feature(chain):
    assert not chain[0].model.chain_weights and chain[1].model.chain_weights[0] > 0


def test_scores_edge_case_rows_and_detects_toxicity_at_end_of_long_text(spark, chain):
    rows = [*edge_case_rows(), (1, "calm " * 40_000 + "grub snurk " * 50)]
    scores = score_toxicity(
        with_conflicting_columns(documents(spark, rows)), chain
    ).collect()
    assert len(scores) == len(rows) and [row.doc_id for row in scores if row.toxic] == [
        1
    ]
    assert score_toxicity(documents(spark, []), chain).isEmpty()


def test_out_of_fold_f1_is_low_for_random_labels(spark):
    rng = random.Random(5)
    rows = [
        (doc_id, generate_text(doc_id, 300, 20_000), None, rng.random() < 0.1)
        for doc_id in range(400)
    ]
    unlabelled_classifier, noise_classifier = fit_chain(
        spark.createDataFrame(rows, LABELLED_SCHEMA), CATEGORIES
    )
    assert noise_classifier.model.word_weights and noise_classifier.held_out_f1 < 0.35
    assert not unlabelled_classifier.model.word_weights


def test_flags_nothing_without_training_labels(spark):
    untrained_chain = fit_chain(spark.createDataFrame([], LABELLED_SCHEMA), ["toxic"])
    assert (
        not score_toxicity(documents(spark, [(1, "grub")]), untrained_chain)
        .first()
        .toxic
    )


def test_held_out_precision_and_recall_on_sample(spark, large_sample_dir):
    docs, labels = (
        read_corpus(spark, large_sample_dir, name) for name in ("documents", "labels")
    )
    labelled_df = docs.join(labels, "doc_id")
    is_held_out = F.pmod(F.xxhash64("text"), F.lit(4)) == 0
    fitted_chain = fit_chain(labelled_df.filter(~is_held_out), ["toxic"])
    scores = score_toxicity(labelled_df.filter(is_held_out), fitted_chain).join(
        labels.toDF("doc_id", "good", "label"), "doc_id"
    )
    true_positives, predicted_positives, actual_positives = scores.selectExpr(
        "count_if(toxic AND label = 1)", "count_if(toxic)", "sum(label)"
    ).first()
    assert (
        true_positives / predicted_positives > 0.9
        and true_positives / actual_positives > 0.9
    )


def test_training_sample_is_bounded_and_deduplicated(spark):
    df = spark.range(3000).select(
        F.xxhash64(F.greatest(F.col("id"), F.lit(1000))).alias("draw")
    )
    with Scratch(spark) as scratch:
        assert (
            sorted(bounded_sample(df, 50, scratch).collect())
            == sorted(set(df.collect()))[:50]
        )
