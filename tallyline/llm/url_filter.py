"""URL filtering with explicit allow/block rules, falling back to gradient-boosted trees.

The model uses only lexical features of the URL (Ma, Saul, Savage and Voelker, KDD 2009), so it can classify pages
before they are fetched, as well as hosts that are not yet on any list.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.folders import Folder
from tallyline.llm.expressions import bind, with_pushdown_barrier, lower_ascii, total
from tallyline.llm.lookups import join_lookup_table
from tallyline.llm.training import bounded_sample, repartition_for_training
from tallyline.operators.skew import array_literal
from tallyline.workspace import Scratch, materialize

MAX_TRAINING_ROWS = 200_000

# Pseudo-count that smooths each suffix's block rate towards the overall rate, limiting the effect of rare suffixes.
_PRIOR_URL_COUNT = 20
_SUFFIX_COLUMNS = ("host_suffix", "file_suffix")


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, matching all paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a verdict is allow or block, not {self.verdict!r}")

    @classmethod
    def parse(cls, text: str) -> UrlRule:
        """Parse a rule such as ``block:example.org/ads/``. The path defaults to ``/``."""
        verdict, _, location = text.partition(":")
        host, _, path = location.partition("/")
        if not host:
            raise ValueError(f"a rule is written verdict:host/path, not {text!r}")
        return cls(verdict, host, f"/{path}")


@dataclass(frozen=True)
class UrlModel:
    """A fitted GBT model, the suffix statistics it uses, and the overall block rate of the labelled URLs."""

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    block_rate: float

    def save(self, path: str) -> None:
        """Atomically save the model to a new directory."""

        def write(target: str) -> None:
            self.suffixes.write.parquet(f"{target}/suffixes")
            if self.trees:
                self.trees.save(f"{target}/trees")

        if not Folder(self.suffixes.sparkSession, path).create_once(write):
            raise FileExistsError(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> UrlModel:
        suffixes = spark.read.parquet(f"{path}/suffixes")
        has_trees = Folder(spark, f"{path}/trees").exists()
        return cls(
            GBTClassificationModel.load(f"{path}/trees") if has_trees else None,
            suffixes,
            _compute_block_rate(suffixes),
        )


def _compute_block_rate(suffixes: DataFrame) -> float:
    return suffixes.agg(F.sum("blocked") / F.sum("urls")).first()[0] or 0.0


def _parse_urls(urls: DataFrame) -> DataFrame:
    """Parse ``url`` (null as empty) into ``host``, ``path`` and suffixes, keeping the input row in a ``row`` struct."""
    url = F.coalesce("url", F.lit(""))
    pattern = "://([^/?#]*)([^?#]*)"
    parsed_df = urls.select(
        F.struct("*").alias("row"),
        url.alias("url"),
        lower_ascii(F.regexp_extract(url, pattern, 1)).alias("host"),
        F.regexp_extract(url, pattern, 2).alias("path"),
    )
    return parsed_df.withColumns(
        {
            "host_suffix": F.regexp_extract(
                "host", r"\.([a-z][a-z0-9-]{0,62})\.?(:\d+)?\z", 1
            ),
            "file_suffix": F.lower(
                F.regexp_extract("path", r"\.([A-Za-z][A-Za-z0-9]{0,7})\z", 1)
            ),
        }
    )


def entropy(text: Column) -> Column:
    """Return the character-level Shannon entropy of a string in bits, or 0 for an empty string."""

    def entropy_term(character: Column) -> Column:
        frequency = 1 - F.length(F.replace(text, character)) / F.length(text)
        return bind(frequency, lambda p: -p * F.log2(p))

    return total(
        F.transform(
            F.array_remove(F.array_distinct(F.split(text, "")), ""), entropy_term
        ),
        "double",
    )


def lexical_features() -> dict[str, Column]:
    """Return the feature expressions that depend only on the parsed URL."""

    def count_matches(column: str, pattern: str) -> Column:
        return F.regexp_count(column, F.lit(pattern))

    def digit_ratio(column: str) -> Column:
        return count_matches(column, "[0-9]") / F.greatest(F.length(column), F.lit(1))

    return {
        "length": F.length("url"),
        "host_length": F.length("host"),
        "path_depth": count_matches("path", "/[^/]"),
        "host_depth": count_matches("host", r"\."),
        "host_hyphens": count_matches("host", "-"),
        "digit_ratio": digit_ratio("url"),
        "host_digit_ratio": digit_ratio("host"),
        "entropy": bind(F.col("url"), entropy),
        "host_entropy": bind(F.col("host"), entropy),
        "parameters": F.regexp_count(
            F.regexp_extract("url", r"^[^?#]*\?([^#]*)", 1), F.lit("[^&]+")
        ),
        "escapes": count_matches("url", "%[0-9A-Fa-f]{2}"),
    }


def _with_features(
    parsed_df: DataFrame, suffixes: DataFrame, block_rate: float
) -> DataFrame:
    features = list(lexical_features().values())
    for kind in _SUFFIX_COLUMNS:
        lookup_df = (
            suffixes.filter(F.col("kind") == kind)
            .drop("kind")
            .toDF(kind, f"{kind}_urls", f"{kind}_blocked")
        )
        parsed_df = join_lookup_table(
            parsed_df,
            lookup_df,
            [kind],
            "left",
            varying_bytes=F.octet_length(kind),
            spread_by=["url"],
        )
        url_count, blocked_count = (
            F.coalesce(f"{kind}_{stat}", F.lit(0)) for stat in ("urls", "blocked")
        )
        features += [
            F.log1p(url_count),
            (blocked_count + _PRIOR_URL_COUNT * block_rate)
            / (url_count + _PRIOR_URL_COUNT),
        ]
    return parsed_df.withColumn(
        "features",
        array_to_vector(F.array(*[feature.cast("double") for feature in features])),
    )


def fit_url_model(
    labelled_df: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    num_trees: int = 15,
    max_depth: int = 4,
) -> UrlModel:
    """Fit a model on the ``url`` and boolean ``blocked`` columns, dropping rows where either is null.

    Suffix statistics cover all labelled rows. The trees are fitted on at most ``max_training_rows`` distinct rows,
    sampled by hash. Unless both classes are present, no trees are fitted and every URL is scored with the overall
    block rate, which is 0 if there are no examples.
    """
    examples = labelled_df.select("url", F.col("blocked").cast("int")).dropna()
    suffix_structs = [
        F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("suffix"))
        for kind in _SUFFIX_COLUMNS
    ]
    by_suffix = (
        _parse_urls(examples)
        .select("row.blocked", F.inline(F.array(*suffix_structs)))
        .groupBy("kind", "suffix")
    )
    suffixes = materialize(
        by_suffix.agg(F.count("*").alias("urls"), F.sum("blocked").alias("blocked"))
    )
    block_rate = _compute_block_rate(suffixes)
    if block_rate in (0, 1):
        return UrlModel(None, suffixes, block_rate)

    with Scratch(labelled_df.sparkSession) as scratch:
        sample = bounded_sample(
            examples.withColumn("draw", F.xxhash64("url", "blocked")),
            max_training_rows,
            scratch,
        )
        features_df = _with_features(_parse_urls(sample), suffixes, block_rate)
        train_df = repartition_for_training(
            features_df.select("row.draw", "row.blocked", "features"),
            sample.count(),
            scratch,
        )
        gbt = GBTClassifier(
            labelCol="blocked",
            maxIter=num_trees,
            maxDepth=max_depth,
            stepSize=0.3,
            seed=0,
            checkpointInterval=-1,
        )
        return UrlModel(gbt.fit(train_df), suffixes, block_rate)


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    sorted_rules = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            rule.verdict != "block",
            rule.host,
        ),
    )
    entries = [
        {"verdict": rule.verdict, "host": rule.host.lower(), "path": rule.path}
        for rule in sorted_rules
    ]

    def matches(rule: Column) -> Column:
        host_matches = (F.col("host") == rule["host"]) | F.col("host").endswith(
            F.concat(F.lit("."), rule["host"])
        )
        return host_matches & F.col("path").startswith(rule["path"])

    return F.get(
        F.filter(
            array_literal(
                entries, "array<struct<verdict:string,host:string,path:string>>"
            ),
            matches,
        ),
        0,
    )


def classify_urls(
    urls: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add or overwrite the ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` columns.

    The host follows the first ``://`` and is ASCII-lowercased. The path follows the host, up to ``?`` or ``#``. Both
    are empty if the URL is null or has no ``://``, and the model scores such URLs as usual. The longest matching
    rule applies, with block taking precedence on ties. Rules are scanned linearly, so they are meant to be a short
    list of exceptions. If no rule matches, a URL is blocked when its probability exceeds the threshold.
    """
    scored_df = _parse_urls(urls).withColumn(
        "block_probability", F.lit(model.block_rate)
    )
    if model.trees:
        predictions = model.trees.transform(
            _with_features(scored_df, model.suffixes, model.block_rate)
        )
        scored_df = predictions.withColumn(
            "block_probability", vector_to_array(F.col("probability"))[1]
        )
    matched_df = scored_df.select(
        "row",
        "host",
        "path",
        "block_probability",
        with_pushdown_barrier(_match_longest_rule(rules)).alias("rule"),
    )
    model_verdict = F.when(F.col("block_probability") > threshold, "block").otherwise(
        "allow"
    )
    output_row = (
        F.col("row")
        .withField("host", F.col("host"))
        .withField("path", F.col("path"))
        .withField("rule", F.concat("rule.host", "rule.path"))
        .withField("verdict", F.coalesce("rule.verdict", model_verdict))
        .withField("block_probability", F.col("block_probability"))
    )
    return matched_df.select(output_row.alias("row")).select("row.*")
