"""Tests for SimHash fingerprints and near-duplicate clusters against a brute-force Python reference."""

import random
from itertools import combinations

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from tallyline.llm import simhash
from tallyline.workspace import Scratch
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    lower_ascii,
    edge_case_rows,
    generate_text,
    sample_rows,
    split_on_whitespace,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows


def reference_fingerprint(text):
    words = split_on_whitespace(lower_ascii(text or ""))
    shingles = (
        [words[start : start + 3] for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    bit_columns = zip(*[f"{value:064b}" for value in hashes], strict=True)
    return int(
        "0"
        + "".join("01"[2 * column.count("1") > len(hashes)] for column in bit_columns),
        2,
    )


def connect(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def brute_force_clusters(fingerprints, radius=3):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]
    return connect(fingerprints, edges)


def reference_clusters(rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    clusters = brute_force_clusters(
        {fingerprint for _, fingerprint in doc_fingerprints}
    )
    rows_with_id = sorted(
        (row for row in doc_fingerprints if row[0] is not None), reverse=True
    )
    min_id_by_cluster = {
        clusters[fingerprint]: doc_id for doc_id, fingerprint in rows_with_id
    }
    return [
        (doc_id, fingerprint, min_id_by_cluster.get(clusters[fingerprint]))
        for doc_id, fingerprint in doc_fingerprints
    ]


@given(st.text(st.sampled_from("abAB É\t\n\x0b\x1c\xa0😀"), max_size=40))
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert simhash.fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


def test_bit_counts_do_not_overflow_for_long_text():
    assert simhash.fingerprint(b"same " * 140_000) % 2**64 == reference_fingerprint(
        "same same same"
    )


@given(st.sets(st.integers(0, 63), max_size=4), st.sampled_from([1, 2, 10**4, 10**7]))
def test_at_least_one_band_mask_excludes_all_differing_bits(differing_bits, num_groups):
    assert any(
        not mask & sum(1 << bit for bit in differing_bits)
        for mask in simhash.build_band_masks(len(differing_bits), num_groups)
    )


@pytest.mark.parametrize("radius", [1, 3])
def test_tiling_preserves_connectivity_in_chains_and_dense_clusters(
    spark, monkeypatch, radius
):
    monkeypatch.setattr(simhash, "GROUP_FINGERPRINTS", 100)
    monkeypatch.setattr(simhash, "TILE_FINGERPRINTS", 8)
    rng = random.Random(radius)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    fingerprints = [0, 2**64 - 1, *[rng.getrandbits(64) for _ in range(300)]]
    fingerprints += [
        flip_random_bits(fingerprints[2], rng.randint(1, 4)) for _ in range(400)
    ]
    for _ in range(400):
        fingerprints.append(
            flip_random_bits(fingerprints[-1], rng.randint(radius, radius + 1))
        )
    signed_fingerprints = {value - 2**64 * (value >> 63) for value in fingerprints}
    with Scratch(spark) as scratch:
        fingerprints_df = scratch.keep(
            spark.createDataFrame(
                [(value,) for value in signed_fingerprints], "fingerprint bigint"
            )
        )
        edges = simhash.find_near_duplicate_edges(
            fingerprints_df, radius, scratch
        ).collect()
    assert connect(signed_fingerprints, edges) == brute_force_clusters(
        signed_fingerprints, radius
    )


def test_sample_clusters_match_brute_force(spark, sample_dir):
    expected = reference_clusters(
        sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    actual = simhash.near_duplicate_documents(spark, sample_dir).collect()
    assert_same_rows(
        actual,
        [
            (doc_id, f"{fingerprint:016x}", canonical_id)
            for doc_id, fingerprint, canonical_id in expected
        ],
    )


def test_keeps_one_row_per_cluster_with_edge_cases_and_many_duplicates(spark):
    original = generate_text("original", 600)
    rows = [
        *edge_case_rows(),
        (None, original),
        *[(doc_id, original) for doc_id in range(400)],
        (-9, f"{original} more"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    expected = reference_clusters(rows)
    actual = simhash.find_near_duplicate_groups(docs).collect()
    assert_same_rows(
        [
            (doc_id, fingerprint % 2**64, canonical_id)
            for doc_id, fingerprint, canonical_id in actual
        ],
        expected,
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert_same_rows(
        deduplicated_df.select("doc_id").collect(),
        {(canonical_id,) for _, _, canonical_id in expected},
    )
    assert_conflicting_columns_preserved(deduplicated_df, docs)


def test_empty_corpus_produces_empty_output(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).isEmpty()
