"""Tests that sequence packing preserves token ids, fills context windows and balances each step across ranks."""

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyline.llm import packing, tokens
from tallyline.llm.packing import PackingConfig
from tests.llm.support import (
    documents,
    edge_case_rows,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)

SMALL_LAYOUT = PackingConfig(tiers=(16, 32, 64), ranks=2, pool_bytes=20_000)


def tokenizer_path(filename=packing.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def reference_token_ids(texts, filename=packing.TOKENIZER_FILE, end=(2,)):
    tokenizer = Tokenizer.from_file(tokenizer_path(filename))
    return [
        np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, *end], "<u4"
        )
        for text in texts
    ]


def group_rows(rows, group_col, sort_col):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[sort_col]):
        groups[row[group_col]].append(row)
    return groups


def assert_contiguous(pieces, offset_col):
    assert [piece[offset_col] for piece in pieces] == [
        0,
        *np.cumsum([piece.length for piece in pieces])[:-1],
    ]


@pytest.mark.parametrize("name", [packing.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_even_when_cache_is_full(monkeypatch, name):
    monkeypatch.setattr(tokens, "_MAX_REMEMBERED_BYTES", 60_000)
    rng = random.Random(4)
    fragments = [
        *"aB3.' \t\n\x0b\x1c\x85\xa0\x00éΣİ岚😀\N{COMBINING ACUTE ACCENT}",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    encoder = tokens.TextEncoder(Path(tokenizer_path(name)).read_text(encoding="utf-8"))
    batches = [
        ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(200)]
        for _ in range(4)
    ]
    for texts in [[""], [" "], *batches]:
        assert encoder.encode(pa.array(texts)) == [
            ids.tobytes() for ids in reference_token_ids(texts, name, end=())
        ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 200), max_size=80))
def test_packs_every_token_once_with_at_most_one_partial_window(lengths):
    windows = [
        (tier, window)
        for tier, tier_windows in packing.pack_tiers(lengths, SMALL_LAYOUT).items()
        for window in tier_windows
    ]
    pieces = [piece for _, window in windows for piece in window]
    token_positions = sorted(
        (piece.document, piece.start + i)
        for piece in pieces
        for i in range(piece.length)
    )
    assert token_positions == [
        (doc_index, i)
        for doc_index, length in enumerate(lengths)
        for i in range(length)
    ]
    padding = [tier - sum(piece.length for piece in window) for tier, window in windows]
    assert min(padding, default=0) >= 0 and sum(map(bool, padding)) <= 1


def test_fills_long_windows_from_shorter_tiers_without_splitting_documents():
    packed = packing.pack_tiers(
        [40, 20, 4, 30, 2, 32], PackingConfig(tiers=(16, 32, 64), ranks=1)
    )
    lengths = {
        tier: [[piece.length for piece in window] for window in windows]
        for tier, windows in packed.items()
    }
    assert lengths == {16: [], 32: [[32], [30, 2]], 64: [[40, 20, 4]]}


def test_sample_packing_covers_all_tokens_with_low_padding_and_balanced_steps(
    spark, sample_dir
):
    doc_ids, texts = zip(
        *sample_rows(sample_dir, "documents", "doc_id", "text"), strict=True
    )
    pieces = packing.packed_documents(spark, sample_dir).collect()
    by_document = group_rows(pieces, "doc_id", "start")
    for doc_id, ids in zip(doc_ids, reference_token_ids(texts), strict=True):
        doc_pieces = by_document[doc_id]
        assert_contiguous(doc_pieces, "start")
        assert (
            {piece.doc_tokens for piece in doc_pieces}
            == {sum(piece.length for piece in doc_pieces)}
            == {len(ids)}
        )
        assert all(
            piece.ids_crc32 == zlib.crc32(ids[piece.start : piece.start + piece.length])
            for piece in doc_pieces
        )

    padding = 0
    for sequence in group_rows(pieces, "sequence_id", "offset").values():
        assert_contiguous(sequence, "offset")
        padding += abs(sequence[0].window - sum(piece.length for piece in sequence))
    assert padding < 4096 and {piece.window for piece in pieces} == set(
        PackingConfig().tiers
    )

    straggler_cost = total_cost = partial_steps = 0
    for step in group_rows(pieces, "step_id", "rank").values():
        assert len({piece.window for piece in step}) == 1
        ranks = group_rows(step, "rank", "rank").values()
        partial_steps += [sum(piece.length for piece in rank) for rank in ranks] != [
            4096
        ] * 8
        costs = [sum(piece.length**2 for piece in rank) for rank in ranks]
        straggler_cost = straggler_cost + max(costs) * len(costs)
        total_cost = total_cost + sum(costs)
    assert partial_steps <= 2 and total_cost / straggler_cost > 0.9


def test_packing_of_edge_cases_and_many_duplicates_is_independent_of_partitioning(
    spark,
):
    rows = [*edge_case_rows(), *[(1, generate_text("repeated", 5))] * 400]
    pieces = packing.pack_documents(
        with_conflicting_columns(documents(spark, rows)), tokenizer_path(), SMALL_LAYOUT
    )
    collected = pieces.collect()
    repacked = packing.pack_documents(
        documents(spark, rows[::-1], 1), tokenizer_path(), SMALL_LAYOUT
    ).collect()
    assert Counter(collected) == Counter(repacked)

    expected = zip(
        (doc_id for doc_id, _ in rows),
        reference_token_ids(text for _, text in rows),
        strict=True,
    )
    packed_tokens = [
        (row.doc_id, *token)
        for row in collected
        for token in enumerate(np.frombuffer(row.ids, "<u4"), row.start)
    ]
    assert Counter(packed_tokens) == Counter(
        (doc_id, *token) for doc_id, ids in expected for token in enumerate(ids)
    )

    by_sequence = group_rows(collected, "sequence_id", "offset")
    for sequence in packing.assemble_sequences(pieces, pad_id=7).collect():
        token_bytes = b"".join(
            piece.ids for piece in by_sequence.pop(sequence.sequence_id)
        )
        assert sequence.ids == token_bytes + b"\7\0\0\0" * (
            sequence.window - sum(sequence.lengths)
        )
    assert not by_sequence


def test_empty_corpus_returns_no_pieces(spark):
    assert packing.checksummed_pieces(documents(spark, [])).isEmpty()


def test_rejects_tiers_that_do_not_divide_longest_tier():
    with pytest.raises(ValueError, match="divide"):
        PackingConfig(tiers=(100, 256))
