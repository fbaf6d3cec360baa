"""Tests that matching URL rules take precedence and the tree model generalizes to unseen hosts. URLs are synthetic."""

import random
import string

import pytest
from pyspark.sql import functions as F

from tallyline.llm.url_filter import (
    UrlModel,
    UrlRule,
    entropy,
    fit_url_model,
    classify_urls,
)
from tests.llm.support import with_conflicting_columns
from tests.support.compare import assert_same_rows

LABELLED_URL_SCHEMA = "url string, blocked boolean"


def generate_labelled_urls(seed, count):
    """Yield ``(url, blocked)`` pairs. Each blocked URL has exactly one anomaly, so no single feature detects them all."""
    rng = random.Random(seed)

    def random_name():
        return "".join(
            rng.choices(["ka", "lo", "mi", "nu", "re", "sa"], k=rng.randint(2, 5))
        )

    for _ in range(count):
        anomaly = rng.choice(
            [None, None, None, None, "host", "suffix", "depth", "query"]
        )
        host = (
            "".join(rng.choices(string.hexdigits[:16], k=14))
            if anomaly == "host"
            else random_name()
        )
        suffix = rng.choice(
            ["zzz", "qqq"] if anomaly == "suffix" else ["com", "org", "net"]
        )
        path = "/".join(
            random_name()
            for _ in range(
                rng.randint(6, 9) if anomaly == "depth" else rng.randint(0, 3)
            )
        )
        query = "&".join(
            f"{random_name()}=1"
            for _ in range(5 if anomaly == "query" else rng.randint(0, 2))
        )
        yield f"https://{host}.example.{suffix}/{path}?{query}", anomaly is not None


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *generate_labelled_urls("training", 1500),
        (None, True),
        ("http://unlabelled.example/", None),
    ]
    return fit_url_model(
        spark.createDataFrame(rows + rows[:1] * 700, LABELLED_URL_SCHEMA),
        max_training_rows=1000,
    )


def test_saved_model_classifies_held_out_urls_accurately(spark, model, tmp_path):
    model.save(f"{tmp_path}/model")
    loaded_model = UrlModel.load(spark, f"{tmp_path}/model")
    predictions = classify_urls(
        spark.createDataFrame(
            generate_labelled_urls("held out", 500), LABELLED_URL_SCHEMA
        ),
        loaded_model,
    ).collect()
    assert sum(row.blocked == (row.verdict == "block") for row in predictions) >= 490


def test_suffix_statistics_include_rows_outside_training_sample(model):
    assert (
        model.suffixes.filter("kind = 'host_suffix'").agg(F.sum("urls")).first()[0]
        == 2200
    )


def test_longest_matching_rule_takes_precedence(spark, model):
    rules = [
        UrlRule("allow", "org"),
        *[UrlRule(verdict, "example.org", "/en/1") for verdict in ("allow", "block")],
    ]
    expected = [
        (
            "https://WWW.Example.ORG/en/12?x=/y#z",
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        (
            "http://example.org/en/1",
            "example.org",
            "/en/1",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/EN/1", "example.org", "/EN/1", "org/", "allow"),
        ("http://badexample.org/en/1", "badexample.org", "/en/1", "org/", "allow"),
        ("x://É.org/a\nb://c", "É.org", "/a\nb://c", "org/", "allow"),
        (
            f"http://org/{'é%20' * 20_000}",
            "org",
            f"/{'é%20' * 20_000}",
            "org/",
            "allow",
        ),
        ("http://example.org?/en/1", "example.org", "", None, None),
        ("http://example.org:80/en/1", "example.org:80", "/en/1", None, None),
        ("http://borg/", "borg", "/", None, None),
        ("example.org/en/1", "", "", None, None),
        ("", "", "", None, None),
        *[(None, "", "", None, None)] * 2,
    ]
    urls = with_conflicting_columns(
        spark.createDataFrame([row[:1] for row in expected], "url string")
    ).withColumn("host", F.lit(1))
    predictions = classify_urls(urls, model, rules).collect()
    assert_same_rows(
        [
            (row.url, row.host, row.path, row.rule, row.rule and row.verdict)
            for row in predictions
        ],
        expected,
    )
    assert all(
        (row.verdict == "block") == (row.block_probability > 0.5)
        for row in predictions
        if not row.rule
    )
    assert classify_urls(urls.limit(0), model, rules).isEmpty()


@pytest.mark.parametrize(
    ("rows", "verdict"), [([], "allow"), ([("http://a.example/", True)], "block")]
)
def test_empty_or_single_class_training_data_gives_constant_verdict(
    spark, rows, verdict
):
    constant_model = fit_url_model(spark.createDataFrame(rows, LABELLED_URL_SCHEMA))
    urls = spark.createDataFrame([("http://b.example/",)], "url string")
    assert classify_urls(urls, constant_model).first().verdict == verdict


def test_entropy_counts_code_points(spark):
    entropies = (
        spark.range(1)
        .select(*[entropy(F.lit(text)) for text in ("", "aaa", "a😀", "aabc")])
        .first()
    )
    assert list(entropies) == pytest.approx([0, 0, 1, 1.5])
