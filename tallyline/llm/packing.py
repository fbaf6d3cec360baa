"""Pack tokenized documents into training sequences of several lengths (based on Yao et al., arXiv:2503.07680).

Documents are hash-partitioned into pools of bounded size, which mixes sources and balances work across tasks.
Within a pool, each document is routed to the shortest context size, or tier, that fits it. Tiers are packed from
longest to shortest, and the remaining space in a window is filled from the shorter tiers. Each tier's windows are
then grouped into training steps, so that all data-parallel ranks get the same number of tokens and about the same
attention cost.
"""

from __future__ import annotations

import math
import os
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count, groupby
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.corpus import ROW_KEY, with_row_key, read_corpus
from tallyline.llm.tokens import ID_TYPE, encoder_for
from tallyline.session import shuffle_partitions
from tallyline.workers import distribute_library

TOKENIZER_FILE = "word_bpe_49k.json"

_INTEGER_COLUMNS = [
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "window",
    "step_id",
    "rank",
]
_PIECES_SCHEMA = pa.schema(
    [*[(name, pa.int64()) for name in _INTEGER_COLUMNS], ("ids", pa.binary())]
)
# Added to each document's size, so that a pool of empty texts is also bounded.
_DOCUMENT_OVERHEAD_BYTES = 256
_POOL_SHIFT = 32


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings: context sizes, data-parallel ranks per step, EOS token id, and bytes of text per pool."""

    tiers: tuple[int, ...] = (512, 1024, 2048, 4096)
    ranks: int = 8
    end_id: int = 2
    pool_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if not self.tiers or min(*self.tiers, self.ranks, self.pool_bytes) < 1:
            raise ValueError("tiers, ranks and pool_bytes must be positive")
        if list(self.tiers) != sorted(set(self.tiers)) or any(
            self.longest % tier for tier in self.tiers
        ):
            raise ValueError("tiers must ascend, and each must divide the longest")

    @property
    def longest(self) -> int:
        return self.tiers[-1]

    def windows_per_step(self, tier: int) -> int:
        """Return the number of windows per step, such that every rank gets ``longest`` tokens regardless of tier."""
        return self.ranks * self.longest // tier


class Piece(NamedTuple):
    length: int
    document: int
    start: int


class _PendingPieces:
    """Pieces waiting to be packed, bucketed by tier and sorted by length."""

    def __init__(self, tiers: Sequence[int]):
        self._tiers = tiers
        self.waiting: dict[int, list[Piece]] = {tier: [] for tier in tiers}

    def route(self, piece: Piece) -> None:
        insort(self.waiting[self._tiers[bisect_left(self._tiers, piece.length)]], piece)

    def fill(self, capacity: int) -> list[Piece]:
        """Remove and return pieces that fill a window exactly, or all remaining pieces if there are too few."""
        window = []
        while capacity and any(self.waiting.values()):
            window.append(self._longest_within(capacity) or self._cut_to(capacity))
            capacity -= window[-1].length
        return window

    def _longest_within(self, capacity: int) -> Piece | None:
        for bucket in reversed(self.waiting.values()):
            if n_fitting := bisect_left(bucket, (capacity + 1,)):
                return bucket.pop(n_fitting - 1)
        return None

    def _cut_to(self, capacity: int) -> Piece:
        length, doc_index, start = next(filter(None, self.waiting.values())).pop(0)
        self.route(Piece(length - capacity, doc_index, start + capacity))
        return Piece(capacity, doc_index, start)


def pack_tiers(
    lengths: Sequence[int], layout: PackingConfig
) -> dict[int, list[list[Piece]]]:
    """Pack documents of the given lengths into windows per tier. All are full, except at most one in the longest tier.

    A document that exceeds the longest tier is split into full windows and a remainder. Otherwise a piece is split
    only to fill a gap that no pending piece fits. Each tier is packed in whole steps, using pieces from shorter
    tiers to complete its last step.
    """
    pending = _PendingPieces(layout.tiers)
    for doc_index, length in enumerate(lengths):
        for start in range(0, length, layout.longest):
            pending.route(Piece(min(layout.longest, length - start), doc_index, start))
    windows: dict[int, list[list[Piece]]] = {tier: [] for tier in layout.tiers}
    for tier in reversed(layout.tiers):
        while pending.waiting[tier]:
            for window in filter(
                None, [pending.fill(tier) for _ in range(layout.windows_per_step(tier))]
            ):
                windows.get(_tokens(window), windows[layout.longest]).append(window)
    return windows


def balance_steps(
    windows: list[list[Piece]], tier: int, layout: PackingConfig
) -> Iterator[list[tuple[int, list[Piece]]]]:
    """Yield a tier's training steps as lists of ``(rank, window)``.

    Attention cost is quadratic in each piece's length. Windows of similar cost are grouped into the same step and
    assigned to ranks in snake order.
    """
    sorted_windows = sorted(
        windows,
        key=lambda window: (
            -_tokens(window),
            -sum(piece.length**2 for piece in window),
        ),
    )
    rank_order = [*range(layout.ranks), *reversed(range(layout.ranks))]
    step_size = layout.windows_per_step(tier)
    for start in range(0, len(sorted_windows), step_size):
        yield [
            (rank_order[i % len(rank_order)], window)
            for i, window in enumerate(sorted_windows[start : start + step_size])
        ]


def _tokens(window: list[Piece]) -> int:
    return sum(piece.length for piece in window)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, layout: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its token ``ids`` as little-endian uint32.

    A piece covers ``length`` tokens from ``start`` in document ``doc_id``, which has ``doc_tokens`` tokens including
    EOS. It is placed at ``offset`` in sequence ``sequence_id``, which has context size ``window`` and is assigned to
    ``rank`` in step ``step_id``. A null or empty text produces only the EOS token. Duplicate rows and rows with a
    null id are all packed. The result does not depend on row order or partitioning, so task retries are deterministic.
    """
    spark = docs.sparkSession
    distribute_library(spark)
    weighted_docs = with_row_key(docs).withColumn(
        "weight", F.octet_length("text").cast("bigint") + _DOCUMENT_OVERHEAD_BYTES
    )
    n_pools = max(
        1,
        math.ceil(
            (weighted_docs.agg(F.sum("weight")).first()[0] or 0) / layout.pool_bytes
        ),
    )
    pooled = weighted_docs.withColumn(
        "pool", F.pmod(F.xxhash64(*ROW_KEY), F.lit(n_pools)).cast("int")
    )
    partitioned = pooled.repartitionById(
        min(n_pools, shuffle_partitions(spark)), "pool"
    )
    text = F.make_valid_utf8("text").alias("text")
    sorted_docs = partitioned.sortWithinPartitions("pool", *ROW_KEY).select(
        "pool", "weight", "doc_id", text
    )
    tokenizer = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    schema = ", ".join([*[f"{name} bigint" for name in _INTEGER_COLUMNS], "ids binary"])
    return sorted_docs.mapInArrow(
        partial(_pack_partition, tokenizer=tokenizer, layout=layout), schema
    )


def _pack_partition(
    batches: Iterator[pa.RecordBatch], tokenizer: Broadcast, layout: PackingConfig
) -> Iterator[pa.RecordBatch]:
    encoder = encoder_for(tokenizer.value)
    eos_bytes = np.array([layout.end_id], ID_TYPE).tobytes()
    rows = (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.columns, strict=True)
    )
    for pool_id, pool_rows in groupby(rows, itemgetter(0)):
        sequence_ids = count(pool_id << _POOL_SHIFT)
        step_ids = count(pool_id << _POOL_SHIFT)
        for doc_ids, texts in _chunk_pool(pool_rows, 2 * layout.pool_bytes):
            token_ids = [
                encoded + eos_bytes
                for encoded in encoder.encode(pa.array(texts, pa.large_string()))
            ]
            columns = zip(
                *_generate_piece_rows(
                    doc_ids, token_ids, layout, sequence_ids, step_ids
                ),
                strict=True,
            )
            yield pa.record_batch(list(map(list, columns)), schema=_PIECES_SCHEMA)


def _chunk_pool(
    pool_rows: Iterator[list], max_bytes: int
) -> Iterator[tuple[list, list]]:
    """Yield a pool's document ids and texts as one chunk, or several if duplicate rows push it past ``max_bytes``."""
    doc_ids, texts, chunk_bytes = [], [], 0
    for _, weight, doc_id, text in pool_rows:
        if chunk_bytes >= max_bytes:
            yield doc_ids, texts
            doc_ids, texts, chunk_bytes = [], [], 0
        doc_ids.append(doc_id)
        texts.append(text)
        chunk_bytes += weight
    yield doc_ids, texts


def _generate_piece_rows(
    doc_ids: list,
    token_ids: list[bytes],
    layout: PackingConfig,
    sequence_ids: Iterator[int],
    step_ids: Iterator[int],
) -> Iterator[tuple]:
    lengths = [len(encoded) // ID_TYPE.itemsize for encoded in token_ids]
    for tier, windows in pack_tiers(lengths, layout).items():
        for step, step_id in zip(
            balance_steps(windows, tier, layout), step_ids, strict=False
        ):
            for (rank, window), sequence_id in zip(step, sequence_ids, strict=False):
                offset = 0
                for length, doc_index, start in window:
                    piece_bytes = token_ids[doc_index][
                        start * ID_TYPE.itemsize : (start + length) * ID_TYPE.itemsize
                    ]
                    yield doc_ids[doc_index], start, length, lengths[
                        doc_index
                    ], sequence_id, offset, tier, step_id, rank, piece_bytes
                    offset += length


def assemble_sequences(pieces: DataFrame, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to ``window`` and the piece ``lengths`` for attention masking."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("pieces")
    sequences = pieces.groupBy("sequence_id", "step_id", "rank", "window").agg(
        sorted_pieces
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    window_bytes = (F.col("window") * ID_TYPE.itemsize).cast("int")
    padded = F.rpad(
        token_ids, window_bytes, F.lit(np.array([pad_id], ID_TYPE).tobytes())
    )
    return sequences.withColumns(
        {"lengths": F.col("pieces.length"), "ids": padded}
    ).drop("pieces")


def checksummed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents with the default config and add a CRC-32 checksum of each piece's token ids.

    ``TOKENIZER_FILE`` is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    pieces = pack_documents(
        docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return pieces.select(
        *_INTEGER_COLUMNS[:3],
        F.crc32("ids").alias("ids_crc32"),
        *_INTEGER_COLUMNS[3:],
        "ids",
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in sequences of up to 4096 tokens, and its training step."""
    return checksummed_pieces(
        read_corpus(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")
