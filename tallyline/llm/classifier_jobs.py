"""Training jobs that fit classifiers on labelled data, and inference jobs that apply saved models to any corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.llm.corpus import read_corpus
from tallyline.llm.toxicity import fit_chain, load_chain, save_chain, score_toxicity
from tallyline.llm.url_filter import UrlModel, UrlRule, fit_url_model, classify_urls


def train_toxicity_chain(
    spark: SparkSession, labelled: str, categories: list[str], model: str
) -> DataFrame:
    """Fit and save a toxicity classifier chain, and return each category's threshold and held-out F1."""
    chain = fit_chain(spark.read.parquet(labelled), categories)
    save_chain(spark, chain, model)
    metrics = [
        (classifier.category, classifier.threshold, classifier.held_out_f1)
        for classifier in chain
    ]
    return spark.createDataFrame(
        metrics, "category string, threshold double, held_out_f1 double"
    )


def toxicity_scores(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    """Score each document with a saved classifier chain, returning a flag and probability per category."""
    return score_toxicity(
        read_corpus(spark, data_dir, "documents"), load_chain(spark, model)
    )


def train_url_model(spark: SparkSession, labelled: str, model: str) -> DataFrame:
    """Fit and save the tree-based URL filter model, and return the suffix statistics it uses."""
    fit_url_model(spark.read.parquet(labelled)).save(model)
    return UrlModel.load(spark, model).suffixes


def url_verdicts(
    spark: SparkSession, data_dir: str, model: str, rules: list[UrlRule] | None = None
) -> DataFrame:
    """Allow or block each page by URL, using the longest matching rule and falling back to a saved model."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, UrlModel.load(spark, model), rules or ())
