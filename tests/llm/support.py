"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

DOCS_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row doc_key text_hash hash fingerprint leader lines n_lines n_dropped keep_runs counts n_words failure_bits kept "
    "item_id shingle pool weight start terms scale features probability outcome first.second"
).split()


def generate_text(seed, num_words, vocab_size=5000):
    """Generate deterministic pseudo-random text with exactly ``num_words`` words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}x" for _ in range(num_words))


def edge_case_rows():
    """Return null, empty, blank, long, duplicate and null-id rows, including non-ASCII letters and whitespace."""
    long_text = "\n".join(generate_text(line_no, 12) for line_no in range(5000))
    return [
        (901, None),
        (902, ""),
        (903, " \t\r\n\x0b\x0c"),
        (904, "one"),
        (905, "Two\tWORDS"),
        (
            906,
            "ÉCOLE école İ ß 岚 😀\N{NO-BREAK SPACE}joined\x1cby\x85others\N{LINE SEPARATOR}too\r\n\r\nend\n",
        ),
        (907, long_text),
        (908, "x" * 30_000),
        (909, generate_text("twin", 60)),
        (909, generate_text("twin", 60)),
        (None, generate_text("nameless", 60)),
        (None, None),
        (-5, generate_text("negative", 60)),
    ]


def documents(spark, rows, num_partitions=3):
    return spark.createDataFrame(rows, DOCS_SCHEMA).coalesce(num_partitions)


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(result_df, source_df):
    assert result_df.dtypes == source_df.dtypes
    assert all(
        row[name] == name for row in result_df.collect() for name in CONFLICTING_COLUMNS
    )


def sample_rows(data_dir, table, *columns):
    rows = pq.read_table(
        Path(data_dir, f"{table}.parquet"), columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text)


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out
