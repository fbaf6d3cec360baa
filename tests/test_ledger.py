"""Test the ledger rules on handwritten change scenarios and against a sequential reference implementation."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tallyline.operators.order_state import STATE_TTL_MS
from tallyline.plans import ledger
from tallyline.schemas import ORDER_FIELDS
from tests.support.awkward import DAY_MS, START_MS, generate_edge_case_tables
from tests.support.compare import assert_same_rows
from tests.support.tables import write_tables


def make_change(
    src,
    op,
    status,
    amount=None,
    channel=None,
    created=None,
    finished=None,
    updated=None,
    day=0,
):
    """Return ``src`` and a change feed row without id or seq. Times are offsets in ms; ``day`` is the arrival day."""
    base_time = datetime(2025, 1, 1)
    times = [
        None if ms is None else base_time + timedelta(milliseconds=ms)
        for ms in (created, finished, updated)
    ]
    image = dict(
        zip(
            ORDER_FIELDS,
            [channel, None if amount is None else Decimal(amount), status, *times],
            strict=True,
        )
    )
    return src, {
        "op": op,
        "arrival_ms": START_MS + day * DAY_MS,
        "old_row" if op == "d" else "new_row": image,
    }


# Scenario name -> (changes, expected live ledger entries). Each entry is (channel, amount, success count, latency).
CHANGE_SCENARIOS = {
    "archiving is neutral": (
        [
            make_change("hot", "c", "PROCESSING", 100, "app", created=0, updated=0),
            make_change(
                "hot",
                "u",
                "SUCCESS",
                100,
                "app",
                created=0,
                finished=2000,
                updated=2000,
            ),
            make_change("cold", "c", "SUCCESS", 100, "app", updated=2000),
            make_change("hot", "d", "FAILED", 100, "app", updated=3000),
        ],
        [("app", 100, 1, 2000)],
    ),
    "corrections book the difference, reversals the old amount, stale changes nothing": (
        [
            make_change(
                "cold", "c", "SUCCESS", 50, "app", created=0, finished=9, updated=9
            ),
            make_change("cold", "u", "SUCCESS", 70, updated=11),
            make_change("hot", "u", "FAILED", 999, updated=10),
            make_change("cold", "u", "FAILED", 75, updated=12),
            make_change("cold", "u", "SUCCESS", 80, updated=12),
        ],
        [
            ("app", 50, 1, None),
            ("app", 20, None, None),
            ("app", -70, -1, None),
            ("app", 80, 1, None),
        ],
    ),
    "nulls keep the stored fields": (
        [
            make_change("hot", "c", "PROCESSING", 10, "app", created=0),
            make_change("hot", "u", "SUCCESS", finished=1001),
        ],
        [("app", 10, 1, 1001)],
    ),
    "a reopened order is booked twice": (
        [
            make_change("hot", "c", "SUCCESS", 30, "web"),
            make_change("hot", "u", "PROCESSING"),
            make_change("hot", "u", "SUCCESS"),
        ],
        [("web", 30, 1, None), ("web", 30, 1, None)],
    ),
    "a reversal debits the new channel": (
        [
            make_change("hot", "c", "SUCCESS", 40, "web"),
            make_change("hot", "u", None, channel="pos"),
            make_change("hot", "u", "FAILED"),
        ],
        [("web", 40, 1, None), ("pos", -40, -1, None)],
    ),
    "a delete from the archive counts as an update": (
        [make_change("cold", "d", "SUCCESS", 5)],
        [(None, 5, 1, None)],
    ),
    "success after an unknown status is not booked": (
        [make_change("hot", "c", "CREATED", 7), make_change("hot", "u", "SUCCESS")],
        [],
    ),
    "an order archived after exactly seven days is booked again": (
        [
            make_change("hot", "c", "SUCCESS", 8, "app"),
            make_change("cold", "c", "SUCCESS", 8, day=7),
        ],
        [("app", 8, 1, None), (None, 8, 1, None)],
    ),
    "an accepted change renews the state": (
        [
            make_change("hot", "c", "SUCCESS", 8),
            make_change("hot", "u", None, day=6),
            make_change("cold", "c", "SUCCESS", 8, day=12),
        ],
        [(None, 8, 1, None)],
    ),
    "skipped changes do not renew it": (
        [
            make_change("hot", "c", "SUCCESS", 8, updated=5),
            make_change("hot", "u", "SUCCESS", 1, updated=1, day=4),
            make_change("hot", "d", "SUCCESS", 8, updated=5, day=6),
            make_change("cold", "c", "SUCCESS", 2, updated=2, day=8),
            make_change("cold", "u", "SUCCESS", 1, updated=1, day=9),
            make_change("cold", "u", "SUCCESS", 3, updated=3, day=9),
        ],
        [(None, 8, 1, None), (None, 2, 1, None), (None, 1, None, None)],
    ),
}


@pytest.fixture(scope="module")
def journal(spark, tmp_path_factory):
    feeds = {"hot_order_changes": [], "cold_order_changes": []}
    for order_id, (changes, _) in enumerate(CHANGE_SCENARIOS.values()):
        for position, (src, row) in enumerate(changes, 1):
            feeds[f"{src}_order_changes"].append(
                {**row, "id": order_id, "seq": position * 100 + order_id}
            )
    return ledger.live_channel_deltas(
        spark, write_tables(tmp_path_factory.mktemp("histories"), **feeds)
    ).collect()


@pytest.mark.parametrize(("order_id", "name"), list(enumerate(CHANGE_SCENARIOS)))
def test_scenario_produces_expected_entries(journal, order_id, name):
    entries = sorted(
        (row for row in journal if row.id == order_id), key=lambda row: row.seq
    )
    assert [row[3:7] for row in entries] == CHANGE_SCENARIOS[name][1]


def compute_expected_ledger(tables, ttl_ms):
    changes = {}
    for src_rank, src in enumerate(("hot", "cold")):
        changes |= {
            (0, src_rank, row["id"]): (src, START_MS, row)
            for row in tables[f"{src}_order"]
        }
        for row in tables[f"{src}_order_changes"]:
            if row["op"] in ("c", "u") or (row["op"], src) == ("d", "cold"):
                image = row["old_row" if row["op"] == "d" else "new_row"]
                changes[row["seq"], src_rank, row["id"]] = (
                    src,
                    row["arrival_ms"],
                    image or {},
                )
    states = {}
    for (seq, _, order_id), (src, arrival_ms, image) in sorted(changes.items()):
        old = states.get(order_id, {})
        if not old or arrival_ms - old["accepted_ms"] >= ttl_ms:
            old = {"amount": Decimal("0.00")}
        non_null_fields = {
            name: value for name, value in image.items() if value is not None
        }
        if non_null_fields.get("update_time", datetime.max) >= old.get(
            "update_time", datetime.min
        ):
            states[order_id] = new = {
                **old,
                **non_null_fields,
                "accepted_ms": arrival_ms,
            }
            if entry := compute_ledger_entry(old, new):
                yield src, seq, order_id, new.get("channel"), *entry


def compute_ledger_entry(old, new):
    match old.get("status"), new.get("status"):
        case "PROCESSING", "SUCCESS" if "create_time" in new and "finish_time" in new:
            return (
                new["amount"],
                1,
                (new["finish_time"] - new["create_time"]) // timedelta(milliseconds=1),
                1,
            )
        case None | "PROCESSING" | "FAILED", "SUCCESS":
            return new["amount"], 1, None, None
        case "SUCCESS", "FAILED":
            return -old["amount"], -1, None, None
        case "SUCCESS", "SUCCESS" if new["amount"] != old["amount"]:
            return new["amount"] - old["amount"], None, None, None
    return None


@pytest.mark.parametrize("seed", [2, 3])
def test_random_changes_match_sequential_reference(spark, tmp_path, seed):
    tables = generate_edge_case_tables(seed)
    data_dir = write_tables(tmp_path, **tables)
    assert_same_rows(
        ledger.channel_deltas(spark, data_dir).collect(),
        compute_expected_ledger(tables, float("inf")),
    )
    assert_same_rows(
        ledger.live_channel_deltas(spark, data_dir).collect(),
        compute_expected_ledger(tables, STATE_TTL_MS),
    )
