"""Helpers to write Python rows as Parquet input tables and read them back."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_LONG, _TEXT = pa.int64(), pa.string()
_ROW_IMAGE_FIELDS = [
    ("channel", _TEXT),
    ("amount", pa.decimal128(18, 2)),
    ("status", _TEXT),
    *[
        (name, pa.timestamp("us"))
        for name in ("create_time", "finish_time", "update_time")
    ],
]
_ARRIVAL_FIELDS = [("seq", _LONG), ("partition_no", pa.int32()), ("arrival_ms", _LONG)]
_MESSAGE_FIELDS = [*_ARRIVAL_FIELDS, ("msg_key", _TEXT), ("payload", _TEXT)]
_CHANGE_FEED_FIELDS = [
    ("seq", _LONG),
    ("arrival_ms", _LONG),
    ("op", _TEXT),
    ("id", _LONG),
    ("old_row", pa.struct(_ROW_IMAGE_FIELDS)),
    ("new_row", pa.struct(_ROW_IMAGE_FIELDS)),
]
_CHUNK_FIELDS = [("first_id", _LONG), ("seq_before", _LONG), ("seq_after", _LONG)]
TABLE_FIELDS = {
    "order_messages": _MESSAGE_FIELDS,
    "pay_messages": _MESSAGE_FIELDS,
    "order_events": [
        ("seq", _LONG),
        ("order_id", _TEXT),
        ("user_id", _TEXT),
        ("province", _TEXT),
        ("amount", pa.float64()),
        ("ts", _LONG),
    ],
    "pay_events": [
        *_ARRIVAL_FIELDS,
        ("user_id", _TEXT),
        ("amount", pa.float64()),
        ("ip", _TEXT),
        ("country", _TEXT),
        ("event_time", _LONG),
    ],
    "pay_reviews": [
        ("pay_seq", _LONG),
        ("reviewed_ms", _LONG),
        ("is_fraud", pa.bool_()),
    ],
    "hot_order": [("id", _LONG), *_ROW_IMAGE_FIELDS],
    "cold_order": [("id", _LONG), *_ROW_IMAGE_FIELDS],
    "hot_order_changes": _CHANGE_FEED_FIELDS,
    "cold_order_changes": _CHANGE_FEED_FIELDS,
    "hot_order_scan": [("id", _LONG), *_ROW_IMAGE_FIELDS],
    "cold_order_scan": [("id", _LONG), *_ROW_IMAGE_FIELDS],
    "hot_order_chunks": _CHUNK_FIELDS,
    "cold_order_chunks": _CHUNK_FIELDS,
}


def write_rows(path, table_name, rows):
    """Write dicts to a single Parquet file using the table's schema; missing columns are null."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), pa.schema(TABLE_FIELDS[table_name])), path
    )


def write_tables(data_dir, **tables):
    """Write all input tables to a directory and return its path; omitted tables are written empty."""
    for name in TABLE_FIELDS:
        write_rows(Path(data_dir) / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def read_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()
