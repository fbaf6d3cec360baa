"""Partition a corpus into size-bounded shards using extendible hashing (Fagin et al., TODS 1979).

A bucket holds the documents whose hash starts with its prefix. A bucket splits on the next bit only when it
exceeds the byte limit, so corpus growth leaves the other shards intact. A bucket's ``shard_id`` is its prefix
with a leading 1 bit: the root is 1, and the children of ``n`` are ``2n`` and ``2n + 1``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.corpus import with_row_key, read_corpus
from tallyline.llm.lookups import join_lookup_table
from tallyline.sinks.tables import publish
from tallyline.workspace import Scratch, materialize, resolve_output_folder

MAX_SHARD_BYTES = 64 << 20

_HASH_BITS = 62
_BITS_PER_PASS = 10


def build_shard_directory(
    docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Return one row per shard: ``shard_id``, ``prefix``, ``depth`` (prefix length), ``shard_bytes``, ``shard_rows``.

    Every possible hash maps to exactly one shard, so some shards may be empty; an empty corpus yields just the empty
    root. A document's size is the UTF-8 byte length of its text, or 0 if null. Documents are hashed by ID, which
    distributes duplicate texts and large sources evenly, or by text if the ID is null. A single document over the
    limit, or rows with the same ID that together exceed it, cannot be split and get a dedicated shard flagged as
    ``oversized``.
    """
    spark = docs.sparkSession
    should_split = (F.col("shard_bytes") > max_bytes) & (
        F.col("lowest") != F.col("highest")
    )
    with Scratch(spark) as scratch:
        pending_rows = scratch.keep(
            docs.select(_full_prefix().alias("hash"), _text_bytes().alias("n_bytes"))
        )
        stats_by_pass = []
        for start_depth in range(0, _HASH_BITS + 1, _BITS_PER_PASS):
            depths = range(
                start_depth, min(start_depth + _BITS_PER_PASS, _HASH_BITS + 1)
            )
            stats_by_pass.append(
                scratch.keep(_compute_bucket_stats(pending_rows, depths))
            )
            buckets_to_split = (
                stats_by_pass[-1]
                .filter(should_split & (F.col("shard_id") >= 1 << depths[-1]))
                .select("shard_id")
            )
            if buckets_to_split.isEmpty():
                break
            bucketed_rows = pending_rows.withColumn(
                "shard_id", _bucket_id(F.col("hash"), depths[-1])
            )
            pending_rows = scratch.keep(
                join_lookup_table(
                    bucketed_rows, buckets_to_split, ["shard_id"], spread_by=["hash"]
                ).drop("shard_id")
            )

        bucket_stats = reduce(DataFrame.unionByName, stats_by_pass)
        internal_nodes = bucket_stats.filter(should_split).select("shard_id")
        children = internal_nodes.select(
            F.explode(F.array(2 * F.col("shard_id"), 2 * F.col("shard_id") + 1))
        )
        leaves = (
            spark.range(1, 2, numPartitions=1)
            .toDF("shard_id")
            .union(children)
            .join(internal_nodes, "shard_id", "anti")
        )
        prefix = F.substring(F.bin("shard_id"), 2, _HASH_BITS)
        return materialize(
            leaves.join(bucket_stats, "shard_id", "left")
            .fillna(0)
            .select(
                "shard_id",
                prefix.alias("prefix"),
                F.length(prefix).alias("depth"),
                "shard_bytes",
                "shard_rows",
                (F.col("shard_bytes") > max_bytes).alias("oversized"),
            )
        )


def _compute_bucket_stats(hashed_df: DataFrame, depths: range) -> DataFrame:
    """Compute bucket sizes and hash ranges at each depth in a single scan by rolling up from the deepest level."""
    deepest_stats = hashed_df.groupBy(_bucket_id(F.col("hash"), depths[-1])).agg(
        F.sum("n_bytes").alias("shard_bytes"),
        F.count("*").alias("shard_rows"),
        F.min("hash").alias("lowest"),
        F.max("hash").alias("highest"),
    )
    ancestor_ids = F.array(*[_bucket_id(F.col("lowest"), depth) for depth in depths])
    return (
        deepest_stats.withColumn("shard_id", F.explode(ancestor_ids))
        .groupBy("shard_id")
        .agg(
            F.sum("shard_bytes").alias("shard_bytes"),
            F.sum("shard_rows").alias("shard_rows"),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
        )
    )


def assign_shards(docs: DataFrame, directory: DataFrame) -> DataFrame:
    """Add a ``shard_id`` column to the documents, overwriting any existing one.

    The directory is probed once per distinct depth rather than expanded to the maximum depth, where two very large
    documents with similar hashes would require billions of entries. This also works for documents that were not
    used to build the directory.
    """
    depths = [row.depth for row in directory.select("depth").distinct().collect()]
    hashed_df = with_row_key(docs).select("row", _full_prefix().alias("hash"))
    probes_df = hashed_df.withColumn(
        "shard_id",
        F.explode(F.array(*[_bucket_id(F.col("hash"), depth) for depth in depths])),
    )
    matched_df = join_lookup_table(
        probes_df, directory.select("shard_id"), ["shard_id"], spread_by=["hash"]
    )
    return matched_df.select(
        F.col("row").withField("shard_id", F.col("shard_id")).alias("row")
    ).select("row.*")


def write_shards(
    docs: DataFrame, path: str, max_bytes: int = MAX_SHARD_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Write one Parquet file per shard under ``path/shards``, then ``path/directory``; return both stored tables."""
    directory = build_shard_directory(docs, max_bytes)
    shards = publish(
        assign_shards(docs, directory).repartition("shard_id"),
        f"{path}/shards",
        ["shard_id"],
    )
    return shards, publish(directory, f"{path}/directory")


def _full_prefix() -> Column:
    """Return a document's bucket ID at the maximum depth, from which all its ancestor bucket IDs are derived."""
    doc_hash = F.xxhash64(
        F.col("doc_id").cast("bigint"),
        F.when(F.col("doc_id").isNull(), F.nullif("text", F.lit(""))),
    )
    return F.shiftrightunsigned(doc_hash, 64 - _HASH_BITS).bitwiseOR(
        F.lit(1 << _HASH_BITS)
    )


def _bucket_id(full_prefix: Column, depth: int) -> Column:
    return F.shiftright(full_prefix, _HASH_BITS - depth)


def _text_bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")


def shard_documents(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_bytes: int = MAX_SHARD_BYTES,
) -> DataFrame:
    """Write the documents as size-bounded shards and return each document's shard assignment."""
    docs = read_corpus(spark, data_dir, "documents")
    shards, directory = write_shards(
        docs, resolve_output_folder(spark, "sharded_documents", output), max_bytes
    )
    assignments_df = shards.select("doc_id", _text_bytes().alias("n_bytes"), "shard_id")
    enriched_df = join_lookup_table(
        assignments_df,
        directory,
        ["shard_id"],
        varying_bytes=F.col("depth"),
        spread_by=["doc_id"],
    )
    return enriched_df.select("doc_id", "n_bytes", *directory.columns)
