"""Finding benchmark items inside documents by size-partitioned MinHash containment search.

Resemblance cannot find a short item in a long document, because their union is nearly all document. Containment
can: the share of the item's shingles that the document holds (Broder, SEQUENCES 1997). Items are partitioned by
size, and each partition's sketch length follows from its upper size bound (after Zhu et al., VLDB 2016). An
item's sketch is its smallest shingle hashes. A document's sketch is all of its hashes up to the largest in any
item's, so it grows with the document and is never crowded out by it.

A sketch is longer than the number of shingles that a matching document may lack. The search therefore misses
nothing, and the exact comparison of shingles that follows it only removes false candidates.

Benchmarks repeat stock phrases, such as a question's template, and so do documents. Sketches pass over those
phrases where they can, and only candidates are compared, so a phrase does not pair all who share it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.corpus import ROW_KEY, with_row_key, read_corpus
from tallyline.llm.expressions import (
    with_pushdown_barrier,
    joined,
    split_normalized_words,
    map_word_ngrams,
)
from tallyline.llm.lookups import join_lookup_table
from tallyline.workspace import Scratch, materialize

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8

# A shingle found in more items than this is considered common. This affects the candidates, never the matches.
COMMON_SHINGLE_ITEMS = 4

# Sketch values beyond the number a match may be missing, so a single shared shingle does not produce a candidate.
_EXTRA_SKETCH_VALUES = 4
_ITEM_KEY = ["item_id_hash", "item_text_hash"]


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Return one row per matching document-item pair: ``doc_id``, ``ROW_KEY``, ``item_id`` and ``containment``.

    Words are lowercased runs of letters and digits, and each distinct shingle counts once. A null text, or one
    with fewer words than a shingle, matches nothing. Duplicate rows on either side produce a single match. Null and
    non-unique ids are passed through; each text is evaluated independently.
    """
    if shingle_words < 1 or not 0 < min_containment <= 1:
        raise ValueError(
            "shingle_words must be positive, and min_containment above 0 and at most 1"
        )
    docs = with_row_key(docs).drop("row")
    with Scratch(docs.sparkSession) as scratch:
        index = build_sketch_index(items, scratch, shingle_words, min_containment)
        candidates = scratch.keep(
            _find_candidate_pairs(docs, index, shingle_words, scratch)
        )
        shared_counts = _count_shared_shingles(
            docs, items, candidates, shingle_words, scratch
        )
        matches = shared_counts.filter(
            F.col("shared") >= _min_matching_shingles(F.col("size"), min_containment)
        )
        containment = (F.col("shared") / F.col("size")).alias("containment")
        return materialize(matches.select("doc_id", *ROW_KEY, "item_id", containment))


def _min_matching_shingles(size: Column, min_containment: float) -> Column:
    """Return the number of shingles required for a match. Decimals avoid rounding errors at the exact threshold."""
    return F.ceil(
        size.cast("decimal(19,0)") * F.lit(min_containment).cast("decimal(13,12)")
    ).cast("bigint")


def _hashes(shingle_words: int) -> Column:
    return map_word_ngrams(
        split_normalized_words(F.col("text")), shingle_words, F.xxhash64
    )


def _with_item_key(items: DataFrame) -> DataFrame:
    distinct_items = items.select("item_id", "text").distinct()
    return distinct_items.withColumns(
        {"item_id_hash": F.xxhash64("item_id"), "item_text_hash": F.xxhash64("text")}
    )


def build_sketch_index(
    items: DataFrame,
    scratch: Scratch,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Return one row per item and sketch value (``hash``), with the ``min_hits`` required of a matching document.

    Common shingles are added to a sketch, rarest first, only if they alone could make a document match the item.
    """
    hashes = F.explode(F.array_distinct(_hashes(shingle_words))).alias("hash")
    item_hashes = scratch.keep(_with_item_key(items).select(*_ITEM_KEY, hashes))
    common_hashes = scratch.keep(
        item_hashes.groupBy("hash")
        .count()
        .filter(F.col("count") > COMMON_SHINGLE_ITEMS)
    )
    with_counts = join_lookup_table(
        item_hashes,
        common_hashes.toDF("hash", "holders"),
        ["hash"],
        "left",
        spread_by=_ITEM_KEY,
    ).fillna(0, "holders")
    ranked = with_counts.groupBy(*_ITEM_KEY).agg(
        F.sort_array(F.collect_list(F.struct("holders", "hash")))["hash"].alias(
            "hashes"
        ),
        F.count_if(F.col("holders") == 0).alias("own"),
    )
    size = F.size("hashes")
    max_missing = size - _min_matching_shingles(size, min_containment)
    partition_bound = F.pow(F.lit(2), F.ceil(F.log2(size))).cast("bigint")
    partition_length = (
        partition_bound
        - _min_matching_shingles(partition_bound, min_containment)
        + _EXTRA_SKETCH_VALUES
    )
    sketch_length = F.greatest(F.least(partition_length, "own"), max_missing + 1)
    sketch = F.explode(F.slice("hashes", 1, sketch_length.cast("int"))).alias("hash")
    return scratch.keep(
        ranked.select(
            *_ITEM_KEY, (sketch_length - max_missing).alias("min_hits"), sketch
        )
    )


def _find_candidate_pairs(
    docs: DataFrame, index: DataFrame, shingle_words: int, scratch: Scratch
) -> DataFrame:
    """Return the document-item pairs whose sketches share at least ``min_hits`` values."""
    max_hash = F.lit(index.agg(F.max("hash")).first()[0])
    sketches = docs.select(
        *ROW_KEY, F.explode(_hashes(shingle_words)).alias("hash")
    ).filter(F.col("hash") <= max_hash)
    hits = join_lookup_table(
        sketches, index, ["hash"], spread_by=ROW_KEY, sift_into=scratch
    )
    hit_counts = hits.groupBy(*ROW_KEY, *_ITEM_KEY, "min_hits").agg(
        F.count_distinct("hash").alias("hits")
    )
    return hit_counts.filter(F.col("hits") >= F.col("min_hits")).select(
        *ROW_KEY, *_ITEM_KEY
    )


def _count_shared_shingles(
    docs: DataFrame,
    items: DataFrame,
    candidates: DataFrame,
    shingle_words: int,
    scratch: Scratch,
) -> DataFrame:
    """Count the shared shingles per candidate pair. Each document is read once, however many items it contains."""
    shingles = F.array_distinct(
        map_word_ngrams(split_normalized_words(F.col("text")), shingle_words, joined)
    )
    shingle_bytes = F.octet_length("shingle")
    item_shingles = scratch.keep(
        _with_item_key(items)
        .join(candidates.select(*_ITEM_KEY).distinct(), _ITEM_KEY)
        .select(
            *_ITEM_KEY, "item_id", with_pushdown_barrier(shingles).alias("shingles")
        )
        .withColumn("size", F.size("shingles"))
        .select(*_ITEM_KEY, "item_id", "size", F.explode("shingles").alias("shingle"))
    )
    candidate_shingles = join_lookup_table(
        candidates,
        item_shingles,
        _ITEM_KEY,
        varying_bytes=shingle_bytes,
        spread_by=ROW_KEY,
    )

    candidate_docs = join_lookup_table(
        docs, candidates.select(*ROW_KEY), ROW_KEY, "semi", sift_into=scratch
    )
    doc_shingles = join_lookup_table(
        candidate_docs.select("doc_id", *ROW_KEY, F.explode(shingles).alias("shingle")),
        item_shingles.select("shingle").distinct(),
        ["shingle"],
        varying_bytes=shingle_bytes,
        spread_by=ROW_KEY,
        sift_into=scratch,
    )
    shared = doc_shingles.distinct().join(
        candidate_shingles.hint("merge"), [*ROW_KEY, "shingle"]
    )
    return shared.groupBy("doc_id", *ROW_KEY, "item_id", *_ITEM_KEY, "size").agg(
        F.count("*").alias("shared")
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Return the rows for which ``find_contamination`` finds no match, preserving all columns."""
    matches = find_contamination(docs, items, shingle_words, min_containment)
    return join_lookup_table(
        with_row_key(docs), matches.select(*ROW_KEY), ROW_KEY, "anti"
    ).select("row.*")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document holds benchmark items, how many, and the one that it holds most completely."""
    docs = read_corpus(spark, data_dir, "documents")
    matches = find_contamination(docs, read_corpus(spark, data_dir, "benchmark"))
    summaries = matches.groupBy(*ROW_KEY).agg(
        F.count("*").alias("n_items"),
        F.min(F.struct(-F.col("containment"), "item_id"))["item_id"].alias("item_id"),
        F.max("containment").alias("containment"),
    )
    return join_lookup_table(with_row_key(docs), summaries, ROW_KEY, "left").select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "item_id",
        "containment",
    )
