"""Multi-label toxicity scoring with a classifier chain (Read et al., ECML 2009).

Each category has a logistic regression model over term frequencies and the probabilities of all earlier categories.
Later models are trained on out-of-fold probabilities, with the held-out fold excluded from both feature selection
and fitting. This avoids leakage, so the chain weights reflect how the earlier models perform on unseen text.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.folders import Folder
from tallyline.llm.expressions import (
    bind,
    with_pushdown_barrier,
    split_normalized_words,
    total,
)
from tallyline.llm.logistic import SparseFeature, fit_logistic
from tallyline.llm.training import bounded_sample
from tallyline.workers import distribute_library
from tallyline.workspace import Scratch

MAX_TRAINING_ROWS = 30_000
WORDS_PER_CATEGORY = 500

# Critical value of the G-test at p = 0.001.
_MIN_G_STATISTIC = 10.83
# Minimum ratio of a word's rate in positives to its rate in negatives. On large samples, common words would
# pass the significance test alone.
_MIN_LIFT = 3

_PENALTY = 0.001
_SATURATION_MARGIN = 30.0
_THRESHOLD_STEPS = 100
_CHAIN_FILE = "chain.json"


@dataclass(frozen=True)
class LinearModel:
    """A logistic regression model with one weight per word and one per earlier category's probability."""

    intercept: float
    word_weights: dict[str, float] = field(default_factory=dict)
    chain_weights: Sequence[float] = ()

    def probability(self) -> Column:
        weights = F.from_json(
            F.lit(json.dumps(self.word_weights)), "map<string,double>"
        )
        term_weights = F.transform(
            "terms",
            lambda term: F.coalesce(F.try_element_at(weights, term), F.lit(0.0)),
        )
        margin = self.intercept + total(term_weights, "double") * F.col("scale")
        margin += sum(
            weight * F.col(f"p{stage_idx}")
            for stage_idx, weight in enumerate(self.chain_weights)
        )
        return 1 / (1 + F.exp(-margin))


@dataclass(frozen=True)
class ChainStage:
    """A category's model, its decision threshold, and its out-of-fold F1 score at that threshold."""

    category: str
    model: LinearModel
    threshold: float
    held_out_f1: float


def fit_chain(
    labelled_df: DataFrame,
    categories: Sequence[str],
    num_folds: int = 3,
    max_training_rows: int = MAX_TRAINING_ROWS,
    words_per_category: int = WORDS_PER_CATEGORY,
) -> list[ChainStage]:
    """Fit one stage per category, in order, from a ``text`` column and one 0/1 or boolean column per category.

    Training uses at most ``max_training_rows`` distinct rows, sampled by hash, and does not truncate texts. Null
    text is treated as empty. A null label excludes the row for that category only. A category with a single class
    always predicts that class, and one with no labels is never flagged.
    """
    if num_folds < 2 or not categories:
        raise ValueError("a chain needs at least one category and two folds")
    labels = F.array(*[F.col(name).cast("int") for name in categories])
    examples = labelled_df.select(
        F.coalesce("text", F.lit("")).alias("text"), labels.alias("labels")
    )
    examples = examples.filter(F.array_max("labels").isNotNull()).withColumn(
        "draw", F.xxhash64("text", "labels")
    )
    examples = examples.withColumn(
        "fold", F.pmod(F.xxhash64("text"), F.lit(num_folds)).cast("int")
    )

    distribute_library(labelled_df.sparkSession)
    with Scratch(labelled_df.sparkSession) as scratch:
        sample = bounded_sample(examples, max_training_rows, scratch)
        vocabularies = _select_discriminative_words(
            sample, len(categories), num_folds, words_per_category
        )
        df = scratch.keep(
            _with_terms(
                sample, {word for words in vocabularies.values() for word in words}
            )
        )
        chain = []
        for stage_idx, category in enumerate(categories):
            *fold_models, final_model = _fit_folds(
                df,
                stage_idx,
                [vocabularies[stage_idx, fold] for fold in range(num_folds + 1)],
            )
            oof_probs = [
                F.when(F.col("fold") == fold, model.probability())
                for fold, model in enumerate(fold_models)
            ]
            df = scratch.keep(df.withColumn(f"p{stage_idx}", F.coalesce(*oof_probs)))
            chain.append(
                ChainStage(category, final_model, *_find_best_threshold(df, stage_idx))
            )
        return chain


def _count_labels(
    df: DataFrame, num_categories: int, num_folds: int, *keys: str
) -> DataFrame:
    """Count ``docs`` and ``positives`` per category, excluding each ``held_out`` fold in turn.

    The extra fold index ``num_folds`` excludes no rows.
    """

    def build_counts(category: int, held_out: int) -> Column:
        label = F.when(F.col("fold") != held_out, F.col("labels")[category])
        id_cols = F.lit(category).alias("category"), F.lit(held_out).alias("held_out")
        return F.struct(
            *id_cols,
            F.count(label).alias("docs"),
            F.count_if(label == 1).alias("positives"),
        )

    count_structs = F.array(
        *[
            build_counts(*pair)
            for pair in product(range(num_categories), range(num_folds + 1))
        ]
    )
    return (
        df.groupBy(*keys)
        .agg(count_structs.alias("cases"))
        .select(*keys, F.inline("cases"))
    )


def _select_discriminative_words(
    sample: DataFrame, num_categories: int, num_folds: int, limit: int
) -> dict[tuple[int, int], list[str]]:
    """Select the words most overrepresented in positives, per category and held-out fold (Dunning's G-test)."""

    def log_likelihood(positives: Column, docs: Column) -> Column:
        return sum(
            F.when(count > 0, count * F.log(count / docs)).otherwise(0)
            for count in (positives, docs - positives)
        )

    occurrences = sample.select(
        "fold",
        "labels",
        F.explode(F.array_distinct(split_normalized_words(F.col("text")))).alias(
            "word"
        ),
    )
    totals = _count_labels(sample, num_categories, num_folds).toDF(
        "category", "held_out", "all_docs", "all_positives"
    )
    counts = _count_labels(occurrences, num_categories, num_folds, "word").join(
        F.broadcast(totals), ["category", "held_out"]
    )
    positives, docs, all_positives, all_docs = map(
        F.col, ("positives", "docs", "all_positives", "all_docs")
    )
    split_ll = log_likelihood(positives, docs) + log_likelihood(
        all_positives - positives, all_docs - docs
    )
    exceeds_min_lift = (
        positives * (all_docs - all_positives)
        > _MIN_LIFT * (docs - positives) * all_positives
    )
    candidates = counts.filter(exceeds_min_lift).withColumn(
        "evidence", 2 * (split_ll - log_likelihood(all_positives, all_docs))
    )
    rank = F.row_number().over(
        Window.partitionBy("category", "held_out").orderBy(F.desc("evidence"), "word")
    )
    top_words = (
        candidates.filter(F.col("evidence") >= _MIN_G_STATISTIC)
        .withColumn("rank", rank)
        .filter(F.col("rank") <= limit)
    )
    vocabularies = defaultdict(list)
    for category, held_out, word in sorted(
        top_words.select("category", "held_out", "word").collect()
    ):
        vocabularies[category, held_out].append(word)
    return vocabularies


def _with_terms(df: DataFrame, vocabulary: set[str]) -> DataFrame:
    """Replace ``text`` with its in-vocabulary words (``terms``) and a length normalization factor (``scale``).

    The factor is 1 / sqrt(word count). This is a compromise between raw counts, which make every long text look
    toxic, and relative frequencies, which dilute a toxic passage in a long text.
    """

    def build_features(words: Column) -> Column:
        terms = F.filter(words, lambda word: word.isin(sorted(vocabulary)))
        return F.struct(
            terms.alias("terms"),
            (1 / F.sqrt(F.greatest(F.size(words), F.lit(1)))).alias("scale"),
        )

    features_df = df.withColumn(
        "features",
        with_pushdown_barrier(
            bind(split_normalized_words(F.col("text")), build_features)
        ),
    )
    return features_df.select("*", "features.*").drop("text", "features")


def _fit_folds(
    df: DataFrame, stage_idx: int, vocabularies: Sequence[list[str]]
) -> list[LinearModel]:
    """Fit a chain stage's models: one per held-out fold, followed by a final model trained on all rows.

    Each model is fitted within a single task, whose input is no larger than the bounded sample.
    """

    def fit_fold(examples: pa.Table) -> pa.Table:
        held_out = examples["held_out"][0].as_py()
        model = _fit_linear_model(
            examples.sort_by("draw"), vocabularies[held_out], stage_idx
        )
        return pa.table({"held_out": [held_out], "model": [json.dumps(asdict(model))]})

    labelled_df = df.withColumn("label", F.col("labels")[stage_idx]).dropna(
        subset="label"
    )
    held_out = F.explode(
        F.array_remove(F.lit(list(range(len(vocabularies)))), F.col("fold"))
    )
    training_sets = labelled_df.withColumn("held_out", held_out).groupBy("held_out")
    models_df = training_sets.applyInArrow(fit_fold, "held_out bigint, model string")
    models = {
        row.held_out: LinearModel(**json.loads(row.model))
        for row in models_df.collect()
    }
    return [
        models.get(fold, LinearModel(-_SATURATION_MARGIN))
        for fold in range(len(vocabularies))
    ]


def _fit_linear_model(
    examples: pa.Table, words: list[str], num_prior_stages: int
) -> LinearModel:
    labels = examples["label"].to_numpy()
    scales = examples["scale"].to_numpy()
    if labels.min() == labels.max():
        return LinearModel(_SATURATION_MARGIN if labels[0] else -_SATURATION_MARGIN)
    features = [
        SparseFeature(np.arange(len(labels)), examples[f"p{i}"].to_numpy())
        for i in range(num_prior_stages)
    ]
    terms = examples["terms"].combine_chunks()
    term_row_ids = pc.list_parent_indices(terms).to_numpy()
    term_word_ids = (
        pc.index_in(terms.flatten(), pa.array(words, terms.type.value_type))
        .fill_null(-1)
        .to_numpy()
    )
    for word_id in range(len(words)):
        row_ids, counts = np.unique(
            term_row_ids[term_word_ids == word_id], return_counts=True
        )
        features.append(SparseFeature(row_ids, counts * scales[row_ids]))
    intercept, weights = fit_logistic(features, labels, _PENALTY)
    word_weights = {
        word: weight
        for word, weight in zip(words, weights[num_prior_stages:], strict=True)
        if weight
    }
    return LinearModel(intercept, word_weights, weights[:num_prior_stages])


def _find_best_threshold(df: DataFrame, stage_idx: int) -> tuple[float, float]:
    """Return the threshold that maximizes out-of-fold F1, and that F1. Ties go to the threshold closest to 0.5."""
    bucket = F.floor(F.col(f"p{stage_idx}") * _THRESHOLD_STEPS)
    histogram = (
        df.groupBy(bucket, F.col("labels")[stage_idx].alias("label"))
        .count()
        .dropna(subset="label")
        .collect()
    )
    positives = sum(label * count for _, label, count in histogram)

    def compute_f1(min_bucket: int) -> float:
        flagged = [
            (label, count)
            for bucket_idx, label, count in histogram
            if bucket_idx >= min_bucket
        ]
        return (
            2
            * sum(label * count for label, count in flagged)
            / max(1, positives + sum(count for _, count in flagged))
        )

    best_bucket = max(
        range(1, _THRESHOLD_STEPS),
        key=lambda b: (compute_f1(b), -abs(2 * b - _THRESHOLD_STEPS)),
    )
    return best_bucket / _THRESHOLD_STEPS, compute_f1(best_bucket)


def save_chain(spark: SparkSession, chain: Sequence[ChainStage], path: str) -> None:
    """Atomically save a chain as human-readable JSON in a new directory."""
    content = json.dumps([asdict(stage) for stage in chain], indent=1)
    if not Folder(spark, path).create_once(
        lambda target: Folder(spark, target).write_text(_CHAIN_FILE, content)
    ):
        raise FileExistsError(path)


def load_chain(spark: SparkSession, path: str) -> list[ChainStage]:
    stages = json.loads(Folder(spark, path).read_text(_CHAIN_FILE))
    return [
        ChainStage(**stage | {"model": LinearModel(**stage["model"])})
        for stage in stages
    ]


def score_toxicity(docs: DataFrame, chain: Sequence[ChainStage]) -> DataFrame:
    """Return each row's ``doc_id``, plus a ``<category>`` flag and ``<category>_probability`` per category.

    Texts are not truncated. Null or empty text is scored as having no vocabulary words. Duplicate rows and rows
    with a null ID are preserved, and other columns are ignored. Scoring does not require a shuffle.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    df = _with_terms(
        texts, {word for stage in chain for word in stage.model.word_weights}
    )
    output_cols = []
    for stage_idx, stage in enumerate(chain):
        df = df.withColumn(f"p{stage_idx}", stage.model.probability())
        probability = F.col(f"p{stage_idx}")
        output_cols += [
            (probability >= stage.threshold).alias(stage.category),
            probability.alias(f"{stage.category}_probability"),
        ]
    return df.select("doc_id", *output_cols)
