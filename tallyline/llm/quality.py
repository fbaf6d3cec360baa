"""Document quality filtering based on a bitmask of failed rules.

Texts are scanned once, and every metric is stored along with one failure bit per rule. A policy is a mask over
those bits, so evaluating another policy or measuring a rule's impact never rescans the texts. The rules follow
Rae et al. 2021 (arXiv:2112.11446, appendix A), excluding the English-specific ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.corpus import with_row_key, read_corpus
from tallyline.llm.expressions import (
    WHITESPACE_CLASS,
    bind,
    with_pushdown_barrier,
    joined,
    split_on_whitespace,
    total,
    map_word_ngrams,
)
from tallyline.sinks.tables import publish
from tallyline.workspace import resolve_output_folder

REPEAT_WINDOW_WORDS = 8

# Word offsets within an n-gram that are hashed to rule out repeats early. They affect performance, not results.
_PROBE_OFFSETS = (0, 2, 3, 5, 7)
_LETTERLESS_WORD = r"\s[^\s\p{L}]++(?!\S)"

# Failure condition for each rule. Append only: a rule's position is its bit index, which stored metrics depend on.
RULES = {
    "too_short": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "odd_word_length": "2 * word_chars < 5 * n_words OR word_chars > 12 * n_words",
    "symbol_heavy": "10 * n_symbols > n_words",
    "mostly_repeated_lines": "2 * n_dup_lines > n_lines",
    "stuttering": "100 * n_echo_words > 30 * n_words",
    "shouting": "2 * n_capitals > word_chars",
    "few_lettered_words": "100 * n_lettered_words < 70 * n_words",
    "many_repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "trailing_ellipses": "100 * n_ellipsis_lines > 30 * n_lines",
    "brief": "n_words < 50",
}
RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules. A document is kept only if it passes all of them."""

    version: int
    mask: int

    def extended(self, *rules: str) -> QualityPolicy:
        """Return the next policy version, which also enforces the given rules."""
        return QualityPolicy(
            self.version + 1, self.mask | sum(RULE_BITS[name] for name in set(rules))
        )

    def violations(self) -> Column:
        return F.col("failure_bits").bitwiseAND(self.mask)

    def keeps(self) -> Column:
        return self.violations() == 0


BASE_POLICY = QualityPolicy(1, RULE_BITS["too_short"] | RULE_BITS["repeated_passages"])
STANDARD_POLICY = BASE_POLICY.extended(
    "odd_word_length",
    "symbol_heavy",
    "mostly_repeated_lines",
    "stuttering",
    "shouting",
    "few_lettered_words",
)
STRICT_POLICY = STANDARD_POLICY.extended(
    "many_repeated_lines", "bullet_list", "trailing_ellipses", "brief"
)
POLICIES = {
    policy.version: policy for policy in (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY)
}


def measure(text: Column) -> Column:
    """Return a struct of text metrics. Words are split on ASCII whitespace, and blank lines are not counted."""

    def filter_lines(lines: Column, pattern: str) -> Column:
        return F.filter(lines, lambda line: line.rlike(pattern))

    def build_metrics(words: Column, lines: Column, stripped_text: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(stripped_text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeated_ngrams(words),
            "n_lines": F.size(lines),
            "n_echo_words": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i - 1))
            ),
            "n_capitals": F.regexp_count(stripped_text, F.lit(r"\p{Lu}")),
            "n_lettered_words": F.size(words)
            - F.regexp_count(F.concat(F.lit(" "), text), F.lit(_LETTERLESS_WORD)),
            "n_bullet_lines": F.size(filter_lines(lines, r"^\s*+[-*•]\s")),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_in_ellipsis)),
        }
        return F.struct(
            *[count.cast("bigint").alias(name) for name, count in metrics.items()]
        )

    non_blank_lines = filter_lines(F.split(text, "\n"), f"[^{WHITESPACE_CLASS}]")
    # Strip spaces and lowercase letters first so the symbol and uppercase counts scan a much shorter string.
    stripped_text = F.regexp_replace(text, "[a-z ]+", "")
    parts = F.struct(
        split_on_whitespace(text).alias("words"),
        non_blank_lines.alias("lines"),
        stripped_text.alias("marked"),
    )
    return bind(
        parts,
        lambda bound: build_metrics(bound["words"], bound["lines"], bound["marked"]),
    )


def _ends_in_ellipsis(line: Column) -> Column:
    trimmed = F.rtrim(line, F.lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_words_in_repeated_ngrams(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    A hash prefilter rules out most texts; only the rest need an exact n-gram comparison.
    """

    def hash_ngram(*ngram: Column) -> Column:
        return F.xxhash64(*[ngram[offset] for offset in _PROBE_OFFSETS])

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_ngrams, i - 1)["window"],
                F.get(sorted_ngrams, i + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        ngram_size = F.lit(REPEAT_WINDOW_WORDS)
        return total(
            F.transform(
                starts,
                lambda start, i: F.least(F.get(starts, i + 1) - start, ngram_size),
            )
        )

    hashes = map_word_ngrams(words, REPEAT_WINDOW_WORDS, hash_ngram)
    may_repeat = F.size(F.array_distinct(hashes)) <= F.size(words) - REPEAT_WINDOW_WORDS
    ngrams = map_word_ngrams(words, REPEAT_WINDOW_WORDS, joined)
    sorted_ngrams = F.sort_array(
        F.transform(
            ngrams, lambda ngram, i: F.struct(ngram.alias("window"), i.alias("start"))
        )
    )
    return F.when(
        may_repeat, bind(bind(sorted_ngrams, find_repeated_starts), count_covered_words)
    ).otherwise(0)


def _evaluate_rules(docs: DataFrame) -> DataFrame:
    metrics_df = with_row_key(docs).select(
        "doc_id", "row", with_pushdown_barrier(measure(F.col("text"))).alias("counts")
    )
    failure_bits = [
        F.when(F.expr(RULES[name]), bit).otherwise(0).cast("bigint")
        for name, bit in RULE_BITS.items()
    ]
    return metrics_df.select("doc_id", "row", "counts.*").withColumn(
        "failure_bits", sum(failure_bits)
    )


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, all metrics and ``failure_bits`` for each input row, including duplicates and null IDs.

    A null or empty text scores 0 on every metric and fails only the document length rules. No shuffle is needed.
    """
    return _evaluate_rules(docs).drop("row")


def apply_policy(
    metrics_df: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add ``base_failed``, the ``kept`` flag and the ``policy_version`` that determined it to the metrics."""
    return metrics_df.withColumns(
        {
            "base_failed": ~BASE_POLICY.keeps(),
            "kept": policy.keeps(),
            "policy_version": F.lit(policy.version),
        }
    )


def drop_low_quality(
    docs: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the rows that pass the policy, with all their columns.

    Null and empty texts are too short to pass any of the built-in policies.
    """
    return _evaluate_rules(docs).filter(policy.keeps()).select("row.*")


def ablate_rules(
    metrics_df: DataFrame,
    policies: tuple[QualityPolicy, ...] = (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY),
) -> DataFrame:
    """Report the effect of toggling each rule individually under each policy. Empty input yields no rows.

    ``docs_changed`` and ``words_changed`` count what would be recovered by disabling an ``enforced`` rule, or
    dropped by enabling an unenforced one. ``always_with_bits`` is the bitmask of other rules that all of the
    ``docs_failing`` also fail, any of which makes this rule redundant. The metrics are pre-aggregated to one row
    per distinct ``failure_bits`` value before being exploded by policy and rule.
    """
    bitmask_counts = metrics_df.groupBy("failure_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    ablations = [
        F.struct(
            F.lit(policy.version).alias("policy_version"),
            F.lit(name).alias("rule"),
            F.lit(bool(policy.mask & bit)).alias("enforced"),
            (F.col("failure_bits").bitwiseAND(bit) != 0).alias("fails"),
            (policy.violations().bitwiseAND(~bit) == 0).alias("passes_others"),
            F.col("failure_bits").bitwiseAND(~bit).alias("other_bits"),
        )
        for policy in policies
        for name, bit in RULE_BITS.items()
    ]

    def sum_where(condition: Column, column: str) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    fails_rule = F.col("fails")
    is_sole_failure = fails_rule & F.col("passes_others")
    return (
        bitmask_counts.select("docs", "words", F.inline(F.array(*ablations)))
        .groupBy("policy_version", "rule", "enforced")
        .agg(
            sum_where(fails_rule, "docs").alias("docs_failing"),
            sum_where(is_sole_failure, "docs").alias("docs_changed"),
            sum_where(is_sole_failure, "words").alias("words_changed"),
            F.bit_and(F.when(fails_rule, F.col("other_bits"))).alias(
                "always_with_bits"
            ),
        )
    )


def quality_verdicts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    policy_version: int = STANDARD_POLICY.version,
) -> DataFrame:
    """Write the documents' quality metrics, then apply the given policy version to the stored table."""
    metrics_df = compute_quality_metrics(read_corpus(spark, data_dir, "documents"))
    return apply_policy(
        publish(metrics_df, resolve_output_folder(spark, "quality_ledger", output)),
        POLICIES[policy_version],
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents and words affected by toggling each quality rule, for every policy."""
    return ablate_rules(
        compute_quality_metrics(read_corpus(spark, data_dir, "documents"))
    )
