"""Tests that contamination detection matches a brute-force comparison of every document with every benchmark item."""

import random
import re
from fractions import Fraction

import pytest

from tallyline.llm.decontamination import (
    COMMON_SHINGLE_ITEMS,
    contamination_report,
    drop_contaminated,
    find_contamination,
    build_sketch_index,
)
from tallyline.workspace import Scratch
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    edge_case_rows,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows

ITEMS_SCHEMA = "item_id bigint, text string"
TEMPLATE = generate_text("template", 24)


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def brute_force_matches(docs, items):
    docs, items = (
        [(key, shingles(text)) for key, text in set(rows)] for rows in (docs, items)
    )
    scores = [
        (
            doc_id,
            item_id,
            Fraction(len(doc_shingles & item_shingles), len(item_shingles)),
        )
        for doc_id, doc_shingles in docs
        for item_id, item_shingles in items
        if item_shingles
    ]
    return [
        (doc_id, item_id, float(containment))
        for doc_id, item_id, containment in scores
        if containment >= Fraction(4, 5)
    ]


def test_detects_items_of_any_size_at_or_above_containment_threshold(
    spark, without_broadcasts
):
    rng = random.Random(2)
    items = [
        (size, generate_text(f"item {size}", size))
        for size in (3, 5, 6, 9, 14, 19, 36, 37, 104, 600)
    ]
    items += [
        items[4],
        (None, generate_text("no id", 30)),
        (14, generate_text("same id", 30)),
        (0, None),
        (1, ""),
    ]
    rows = edge_case_rows()
    for _, text in items[:-2]:
        words = text.split()
        for containment in (1, 0.9, 0.8, 0.79, 0.5):
            excerpt = words[: 4 + round(containment * (len(words) - 4))]
            filler = generate_text(len(rows), rng.choice([0, 50, 5000]))
            rows.append(
                (len(rows), f"{filler} ({', '.join(excerpt).upper()})\n{filler}")
            )
    rows += [
        rows[-5],
        (None, items[5][1]),
        (999, " ".join(text for _, text in items[:-2])),
    ]
    matches = find_contamination(
        documents(spark, rows), spark.createDataFrame(items, ITEMS_SCHEMA)
    )
    expected = brute_force_matches(rows, items)
    assert_same_rows(
        matches.select("doc_id", "item_id", "containment").collect(), expected
    )
    assert any(containment == 0.8 for *_, containment in expected)


def test_sketch_index_excludes_template_shared_by_all_items(spark):
    items = spark.createDataFrame(
        [
            (item_id, f"{TEMPLATE} {generate_text(item_id, 6 + item_id % 30)}")
            for item_id in range(300)
        ],
        ITEMS_SCHEMA,
    )
    with Scratch(spark) as scratch:
        index = build_sketch_index(items, scratch)
        assert index.select("item_id_hash").distinct().count() == 300
        assert (
            max(row["count"] for row in index.groupBy("hash").count().collect())
            <= COMMON_SHINGLE_ITEMS
        )


def test_detects_items_that_are_mostly_or_entirely_template(spark):
    items = [
        (
            num_extra_words,
            f"{TEMPLATE} {generate_text(num_extra_words, num_extra_words)}",
        )
        for num_extra_words in range(30)
    ]
    rows = [(0, TEMPLATE)]
    for _, text in items:
        words = text.split()
        for num_trimmed in (0, 4, 5, 6, 9):
            for excerpt in words[num_trimmed:], words[: len(words) - num_trimmed]:
                rows.append(
                    (
                        len(rows),
                        f"{generate_text(f'host {len(rows)}', 40)} {' '.join(excerpt)}",
                    )
                )
    matches = find_contamination(
        documents(spark, rows), spark.createDataFrame(items, ITEMS_SCHEMA)
    )
    expected = brute_force_matches(rows, items)
    assert_same_rows(
        matches.select("doc_id", "item_id", "containment").collect(), expected
    )
    assert {item_id for doc_id, item_id, _ in expected if doc_id == 0} == set(range(6))


def test_sample_report_flags_exactly_the_contaminated_documents(spark, sample_dir):
    docs = sample_rows(sample_dir, "documents", "doc_id", "text")
    contaminated_ids = [
        doc_id
        for doc_id, *_ in brute_force_matches(
            docs, sample_rows(sample_dir, "benchmark", "item_id", "text")
        )
    ]
    report = (
        contamination_report(spark, sample_dir)
        .select("doc_id", "contaminated", "n_items")
        .collect()
    )
    assert contaminated_ids
    assert_same_rows(
        report,
        [
            (doc_id, doc_id in contaminated_ids, contaminated_ids.count(doc_id))
            for doc_id, _ in docs
        ],
    )


def test_drops_only_contaminated_rows(spark):
    item_text = generate_text("item", 20)
    docs = with_conflicting_columns(
        documents(
            spark, [*edge_case_rows(), (909, item_text), (None, f"quoted: {item_text}")]
        )
    )
    clean_docs = drop_contaminated(
        docs, spark.createDataFrame([(1, item_text)], ITEMS_SCHEMA)
    )
    assert_same_rows(clean_docs.select("doc_id", "text").collect(), edge_case_rows())
    assert_conflicting_columns_preserved(clean_docs, docs)


@pytest.mark.parametrize(
    ("docs", "items"),
    [([], [(1, generate_text(1, 9))]), ([(1, generate_text(1, 9))], [])],
)
def test_drops_nothing_when_either_table_is_empty(spark, docs, items):
    assert_same_rows(
        drop_contaminated(
            documents(spark, docs), spark.createDataFrame(items, ITEMS_SCHEMA)
        ).collect(),
        docs,
    )
