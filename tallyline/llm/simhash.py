"""Near-duplicate document detection using SimHash fingerprints (Charikar, STOC 2002).

Distinct fingerprints are partitioned into tiles of equal popcount. Each pair of tiles is compared by exact Hamming
distance (XOR and bit count), unless their popcounts differ by more than the radius, which rules out any match.
To keep the work proportional to the corpus size, tiles are built within hash groups chosen so that, by the
pigeonhole principle, every matching pair shares a group (Manku, Jain and Das Sarma, WWW 2007). The search has no
false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyline.llm.corpus import ROW_KEY, NULL_ID_KEY, with_row_key, read_corpus
from tallyline.llm.lookups import join_lookup_table
from tallyline.operators.graph import connected_components
from tallyline.operators.skew import HotKeys, salted_join
from tallyline.workers import distribute_library
from tallyline.workspace import Scratch, materialize

SHINGLE_WORDS = 3
RADIUS = 3

# These sizes affect performance only. Comparisons stay within a group, and each tile pair takes one NumPy call.
GROUP_FINGERPRINTS = 8192
TILE_FINGERPRINTS = 1024

_SEED = 42
_VOTES_PER_SUM = 2**16 - 1
_SHELF = ["band", "group", "ones"]
_TILE = [*_SHELF, "part"]


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of the text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on ASCII whitespace,
    with A to Z lowercased. Every occurrence of a repeated shingle counts. A text with fewer than ``shingle_words``
    words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *[words[offset:] for offset in range(min(shingle_words, len(words)))],
        strict=False,
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTES_PER_SUM):
        bits = np.unpackbits(hashes[start : start + _VOTES_PER_SUM].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _compute_fingerprints(text: Column, shingle_words: int) -> Column:
    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                fingerprint(value.as_py(), shingle_words)
                for value in texts.cast(pa.large_binary())
            ],
            pa.int64(),
        )

    return F.arrow_udf(fingerprint_batch, "bigint")(text)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Documents are connected if the Hamming distance between their fingerprints is at most ``radius``, and
    ``component_id`` is the smallest ID in the connected component. Null and empty texts have fingerprint 0 and are
    matched like any other. Duplicate rows are preserved. Rows with a null ID are still grouped, and a group with
    only null IDs has a null ``component_id``.
    """
    members_df = _assign_groups(docs, shingle_words, radius)
    component_id = F.nullif(F.col("leader.doc_key"), F.lit(NULL_ID_KEY))
    return members_df.select(
        "doc_id", "fingerprint", component_id.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``: the full row with the smallest ID."""
    leader_keys = (
        _assign_groups(docs, shingle_words, radius)
        .filter(F.struct(*ROW_KEY) == F.col("leader"))
        .select(*ROW_KEY)
    )
    return (
        with_row_key(docs)
        .select(*ROW_KEY, "row")
        .join(leader_keys, ROW_KEY, "semi")
        .dropDuplicates(ROW_KEY)
        .select("row.*")
    )


def _assign_groups(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Return each row's key and fingerprint, with the smallest row key in its group as ``leader``.

    Fingerprints are deduplicated before the similarity search.
    """
    if shingle_words < 1 or not 0 <= radius < 64:
        raise ValueError("shingle_words must be positive, and radius between 0 and 63")
    distribute_library(docs.sparkSession)
    with Scratch(docs.sparkSession) as scratch:
        fingerprint_col = _compute_fingerprints(F.col("text"), shingle_words).alias(
            "fingerprint"
        )
        fingerprinted_df = scratch.keep(
            with_row_key(docs).select("doc_id", *ROW_KEY, fingerprint_col)
        )
        distinct_df = scratch.keep(
            fingerprinted_df.groupBy("fingerprint").agg(
                F.min(F.struct(*ROW_KEY)).alias("first"), F.count("*").alias("copies")
            )
        )
        edges = scratch.keep(
            find_near_duplicate_edges(
                distinct_df.select("fingerprint"), radius, scratch
            )
        )
        components = connected_components(edges, scratch).withColumnRenamed(
            "node", "fingerprint"
        )
        labelled_df = scratch.keep(
            distinct_df.join(components, "fingerprint", "left").select(
                "fingerprint",
                "first",
                F.coalesce("component", "fingerprint").alias("component"),
            )
        )
        component_leaders = labelled_df.groupBy("component").agg(
            F.min("first").alias("leader")
        )
        fingerprint_leaders = salted_join(
            labelled_df, component_leaders, ["component"], spread_by=["fingerprint"]
        ).select("fingerprint", "leader")
        return materialize(
            HotKeys.among(distinct_df, ["fingerprint"], size="copies").join(
                fingerprinted_df, fingerprint_leaders, ROW_KEY
            )
        )


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, scratch: Scratch
) -> DataFrame:
    """Return edges ``(a, b)`` between distinct fingerprints.

    The edges form the same connected components as the full set of pairs within the Hamming radius.
    """
    tiles = scratch.keep(_build_tiles(fingerprints, radius, scratch))
    tile_keys = tiles.select(*_TILE)
    probe_keys = tile_keys.select(
        "band",
        "group",
        F.struct(*_TILE).alias("left"),
        F.explode(F.sequence("ones", F.col("ones") + radius)).alias("ones"),
    )
    # Pair the tile keys first, then join in their contents, so that a skewed group is spread across tasks.
    pairs = (
        probe_keys.join(tile_keys, _SHELF)
        .select("left", F.struct(*_TILE).alias("right"))
        .filter("left <= right")
    )
    for side in ("left", "right"):
        pairs = pairs.join(
            tiles.select(
                F.struct(*_TILE).alias(side), F.col("content").alias(f"{side}_tile")
            ),
            side,
        )
    compare = partial(_compare_tiles, radius=radius)
    return (
        pairs.select("left_tile", "right_tile")
        .mapInArrow(compare, "a bigint, b bigint")
        .distinct()
    )


def _build_tiles(fingerprints: DataFrame, radius: int, scratch: Scratch) -> DataFrame:
    """Bucket fingerprints by band, group and popcount, in tiles of up to roughly ``TILE_FINGERPRINTS`` each."""
    num_groups = max(1, math.ceil(fingerprints.count() / GROUP_FINGERPRINTS))
    band_keys = [
        F.col("fingerprint").bitwiseAND(F.lit(mask).cast("bigint"))
        for mask in build_band_masks(radius, num_groups)
    ]
    bucketed_df = fingerprints.select(
        "fingerprint",
        F.bit_count("fingerprint").alias("ones"),
        F.posexplode(
            F.array(
                *[
                    F.pmod(F.xxhash64(band_key), F.lit(num_groups))
                    for band_key in band_keys
                ]
            )
        ).alias("band", "group"),
    )
    tile_counts = bucketed_df.groupBy(*_SHELF).agg(
        F.ceil(F.count("*") / TILE_FINGERPRINTS).alias("parts")
    )
    oversized_buckets = scratch.keep(tile_counts.filter(F.col("parts") > 1))
    with_tile_counts = join_lookup_table(
        bucketed_df, oversized_buckets, _SHELF, "left", spread_by=["fingerprint"]
    )
    salted_df = with_tile_counts.withColumn(
        "part", F.pmod(F.xxhash64("band", "fingerprint"), F.coalesce("parts", F.lit(1)))
    )
    return salted_df.groupBy(*_TILE).agg(F.collect_list("fingerprint").alias("content"))


def build_band_masks(radius: int, num_groups: int) -> list[int]:
    """Return signed bitmasks such that any two fingerprints within the radius are equal under at least one.

    Bits are assigned to blocks round-robin, and each mask omits ``radius`` blocks. The number of blocks is the
    smallest that gives each mask enough distinct values for ``num_groups``. A single group needs only the zero mask.
    """
    num_blocks = max(radius, 1)
    while (
        num_blocks < 64 and 2 ** (64 * (num_blocks - radius) // num_blocks) < num_groups
    ):
        num_blocks += 1
    block_combinations = combinations(range(num_blocks), num_blocks - radius)
    masks = [
        sum(1 << bit for bit in range(64) if bit % num_blocks in blocks)
        for blocks in block_combinations
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [np.empty((2, 0), np.uint64)]
        for tile_pair in zip(*batch.columns, strict=True):
            left, right = (tile.values.to_numpy().view(np.uint64) for tile in tile_pair)
            left_idx, right_idx = divmod(
                np.flatnonzero(np.bitwise_count(left[:, None] ^ right) <= radius),
                len(right),
            )
            if len(left_idx):
                edges.append(
                    _reduce_to_spanning_edges(left[left_idx], right[right_idx])
                )
        yield pa.record_batch(list(np.hstack(edges).view(np.int64)), names=["a", "b"])


def _reduce_to_spanning_edges(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Reduce the edges to at most one per node using union-find, preserving the connected components."""
    nodes, endpoints = np.unique(np.stack([a, b]), return_inverse=True)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    edges = np.stack([nodes[root], nodes])
    return edges[:, edges[0] != edges[1]]


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest ID in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
