"""Generate small edge-case tables that satisfy key and nullability constraints but violate all other assumptions.

All values, including the malformed messages, are synthetic. Each key type is skewed, with one hot key
holding a third of the rows. Timestamps cluster on window boundaries, tie, arrive out of order and precede 1970.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import pairwise

START_MS = 1_740_960_000_000
DAY_MS = 86_400_000

EDGE_CASE_STRINGS = [
    *[None, "", " ", "null", "a", "A", "a_b", "a ", 'q"\\', "x,1.0,5"],
    *["é", "e\N{COMBINING ACUTE ACCENT}", "\N{GRINNING FACE}", "\N{FULLWIDTH TILDE}"],
]
CONTROL_CHAR_STRINGS = [
    "two\nlines",
    "cr\rlf\r\n",
    "y,2.0,7\nz",
    "\N{BYTE ORDER MARK}mark",
    "tab\t\x01",
]
EDGE_CASE_AMOUNTS = [
    0.0,
    -0.01,
    -4000.0,
    5000.0,
    5000.01,
    2500.0,
    2500.005,
    0.005,
    1.005,
    0.0005,
    1e7,
    12500000.0,
    100.0,
]
STATUSES = (
    ["PROCESSING"] * 4
    + ["SUCCESS"] * 5
    + ["FAILED"] * 2
    + ["CREATED", "success", "", None]
)
MALFORMED_PAYLOADS = [
    None,
    "",
    " \t\r\n",
    "{",
    "null",
    "[]",
    "{'amount':1}",
    '{"amount":1} x',
    "{}{}",
    "7",
]
EDGE_CASE_JSON_VALUES = [
    '"2.5"',
    '"NaN"',
    "null",
    '"1,5"',
    '""',
    "true",
    '{"a":[1]}',
    "[]",
    "7.9",
    '"-12"',
]


def generate_edge_case_tables(seed, size=1500):
    return _EdgeCaseGenerator(random.Random(seed), size).tables()


class _EdgeCaseGenerator:
    def __init__(self, rng, size):
        self.rng = rng
        self.size = size

    def tables(self):
        orders = self.with_resends([self.order(seq) for seq in self.seqs()])
        payments = self.with_resends([self.payment(seq, orders) for seq in self.seqs()])
        tables = {
            "order_events": orders,
            "pay_events": payments,
            "order_messages": [
                self.order_message(self.order(seq)) for seq in self.seqs()
            ],
            "pay_messages": [
                self.pay_message(self.payment(seq, orders)) for seq in self.seqs()
            ],
            "pay_reviews": [self.verdict(payments) for _ in range(self.size // 3)],
        }
        for src in ("hot", "cold"):
            order_ids = {7, *self.rng.sample(range(self.size // 5), self.size // 15)}
            tables[f"{src}_order"] = [
                {"id": order_id, **self.image(START_MS)} for order_id in order_ids
            ]
            tables[f"{src}_order_changes"] = self.feed(tables[f"{src}_order"])
        for rows in tables.values():
            self.rng.shuffle(rows)
        return tables

    def seqs(self):
        return sorted(self.rng.sample(range(1, 3 * self.size), self.size))

    def with_resends(self, records):
        """Replace some records with a duplicate of the previous record, keeping their own ``seq``."""
        return records[:1] + [
            self.sometimes(0.05, [{**previous, "seq": record["seq"]}], record)
            for previous, record in pairwise(records)
        ]

    def sometimes(self, probability, alternatives, default):
        return (
            self.rng.choice(alternatives)
            if self.rng.random() < probability
            else default
        )

    def key(self, hot_key, prefix, cardinality):
        regular_key = self.sometimes(
            0.15,
            EDGE_CASE_STRINGS + CONTROL_CHAR_STRINGS,
            f"{prefix}{self.rng.randrange(cardinality)}",
        )
        return self.sometimes(1 / 3, [hot_key], regular_key)

    def amount(self):
        return self.sometimes(0.4, EDGE_CASE_AMOUNTS, self.rng.randrange(300_000) / 100)

    def clock(self, seq):
        """Return a timestamp that advances 100 ms per ``seq``, with a five-day gap every 900 sequence numbers."""
        return START_MS + seq * 100 + seq // 900 * 5 * DAY_MS

    def event_time(self, seq):
        event_ms = self.clock(seq) - self.sometimes(
            0.4, [1, 4_900, 5_000, 10_000, 15_000, 60_000, DAY_MS, -3_000], 0
        )
        return self.sometimes(
            0.3,
            [event_ms // 5000 * 5000] * 8
            + [event_ms // 5000 * 5000 - 1, 0, -7_500, event_ms // 1000],
            event_ms,
        )

    def arrival(self, seq):
        lateness_ms = self.sometimes(0.05, [20_000, -20_000, 3 * DAY_MS], 0)
        partition_no = self.sometimes(0.02, [2, 7], seq // 200 % 2)
        return {
            "seq": seq,
            "partition_no": partition_no,
            "arrival_ms": self.clock(seq) - lateness_ms,
        }

    def order(self, seq):
        return {
            "seq": seq,
            "order_id": self.key("resent", "", 2 * self.size),
            "user_id": self.key("1", "u", 150),
            "province": self.key("north", "p", 6),
            "amount": self.amount(),
            "ts": self.event_time(seq),
        }

    def payment(self, seq, orders):
        payment = {
            **self.arrival(seq),
            "user_id": self.key("1", "u", 400),
            "amount": self.amount(),
            "country": self.rng.choice(["XA", "XA", "xa", "XB", "É", "é", "", None]),
            "event_time": self.event_time(seq),
        }
        if self.rng.random() < 0.2 and (
            earlier_orders := [order for order in orders if order["seq"] < seq - 900]
        ):
            order = self.rng.choice(earlier_orders)
            delay_ms = self.rng.choice([-1, 0, 0, 30_000, 900_000, 900_001])
            payment.update(
                user_id=order["user_id"],
                amount=order["amount"],
                event_time=order["ts"] + delay_ms,
            )
        return {**payment, "ip": self.address(payment["user_id"])}

    def address(self, user_id):
        """Return an IP. Adjacent user IDs share IPs, forming chains in the user-IP graph; the hot user uses a gateway."""
        if user_id and user_id[1:].isdigit():
            home_ip = f"home-{int(user_id[1:]) // 2 + self.rng.randrange(2)}"
            return self.sometimes(0.03, ["gateway", "", None], home_ip)
        return self.sometimes(0.2, EDGE_CASE_STRINGS, "gateway")

    def verdict(self, payments):
        pay_seq = self.sometimes(0.05, [10**9], self.rng.choice(payments)["seq"])
        return {
            "pay_seq": pay_seq,
            "reviewed_ms": START_MS,
            "is_fraud": self.sometimes(0.15, [True, None], False),
        }

    def order_message(self, order):
        field_mapping = {
            "orderId": "order_id",
            "userId": "user_id",
            "province": "province",
            "amount": "amount",
            "ts": "ts",
        }
        return self.message(order, field_mapping)

    def pay_message(self, payment):
        field_mapping = {
            "userId": "user_id",
            "amount": "amount",
            "ip": "ip",
            "country": "country",
            "eventTime": "event_time",
        }
        return self.message(payment, field_mapping)

    def message(self, record, field_mapping):
        fields = [
            (
                name,
                self.sometimes(
                    0.03,
                    EDGE_CASE_JSON_VALUES,
                    json.dumps(record[column], ensure_ascii=self.rng.random() < 0.5),
                ),
            )
            for name, column in field_mapping.items()
            if self.rng.random() > 0.02
        ]
        if self.rng.random() < 0.08:
            fields.append(
                (
                    self.rng.choice([*field_mapping, "Amount", "extra", ""]),
                    self.rng.choice(EDGE_CASE_JSON_VALUES),
                )
            )
            self.rng.shuffle(fields)
        whitespace = self.sometimes(0.1, [" ", "\r\n\t"], "")
        body = f"{whitespace},".join(
            f'"{name}"{whitespace}:{whitespace}{value}' for name, value in fields
        )
        payload = self.sometimes(
            0.04, MALFORMED_PAYLOADS, f"{whitespace}{{{body}}}{whitespace}"
        )
        return {
            **self.arrival(record["seq"]),
            "msg_key": record["user_id"],
            "payload": payload,
        }

    def image(self, now_ms):
        def random_timestamp(offsets_ms):
            timestamp = datetime(1970, 1, 1) + timedelta(
                milliseconds=now_ms + self.rng.choice(offsets_ms)
            )
            return self.sometimes(0.12, [None], timestamp)

        amount = self.sometimes(
            0.3, ["0", "-5", "9999999999999999.99", "-9999999999999999.99"], "19.95"
        )
        return {
            "channel": self.key("app", "c", 3),
            "amount": self.sometimes(0.15, [None], Decimal(amount)),
            "status": self.rng.choice(STATUSES),
            "create_time": random_timestamp(
                [0, -1_001, -self.rng.randrange(10 * DAY_MS)]
            ),
            "finish_time": random_timestamp([0, 7, -2_000]),
            "update_time": random_timestamp(
                [0] * 12
                + [
                    -(now_ms % DAY_MS),
                    -9 * DAY_MS,
                    self.sometimes(0.2, [9 * DAY_MS], 1),
                ]
            ),
        }

    def feed(self, snapshot):
        current_rows = {
            row["id"]: {name: value for name, value in row.items() if name != "id"}
            for row in snapshot
        }
        changes = []
        for seq in self.seqs():
            half_hours = seq * 1344 // (3 * self.size) - self.sometimes(
                0.01, [1, 20, -20], 0
            )
            arrival_ms = START_MS + half_hours * 1_800_000
            recent_ids = [row["id"] for row in changes[-3:]] or [7]
            order_id = self.sometimes(
                1 / 3,
                [7],
                self.sometimes(0.2, recent_ids, self.rng.randrange(self.size // 4)),
            )
            op = self.rng.choice("ccuuuuuuddrU")
            old_row = self.sometimes(
                0.3, [None, self.image(arrival_ms)], current_rows.get(order_id)
            )
            current_rows[order_id] = new_row = (
                None
                if op == "d"
                else self.sometimes(0.03, [None], self.image(arrival_ms))
            )
            row = dict(
                seq=seq,
                arrival_ms=arrival_ms,
                op=op,
                id=order_id,
                old_row=old_row,
                new_row=new_row,
            )
            changes += [row] * self.sometimes(0.05, [2, 3], 1)
        return changes
