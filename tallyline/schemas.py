"""Declared schemas of the input tables. ``ts``, ``event_time`` and ``*_ms`` are epoch milliseconds.

``seq`` is a row's sequence number in arrival order. Spark does not preserve row order, so every operator
whose result depends on arrival order sorts by it.
"""

MESSAGES = (
    "seq bigint, partition_no int, arrival_ms bigint, msg_key string, payload string"
)

ORDER_EVENTS = "seq bigint, order_id string, user_id string, province string, amount double, ts bigint"

PAY_EVENTS = (
    "seq bigint, partition_no int, arrival_ms bigint, "
    "user_id string, amount double, ip string, country string, event_time bigint"
)

PAY_REVIEWS = "pay_seq bigint, reviewed_ms bigint, is_fraud boolean"

# Non-key columns of the live (hot) and archived (cold) order tables.
ORDER_FIELD_TYPES = {
    "channel": "string",
    "amount": "decimal(18,2)",
    "status": "string",
    "create_time": "timestamp_ntz",
    "finish_time": "timestamp_ntz",
    "update_time": "timestamp_ntz",
}
ORDER_FIELDS = tuple(ORDER_FIELD_TYPES)
ORDER_IMAGE = ", ".join(
    f"{name} {data_type}" for name, data_type in ORDER_FIELD_TYPES.items()
)
ORDER_TABLE = f"id bigint, {ORDER_IMAGE}"

CHANGE_FEED = (
    "seq bigint, arrival_ms bigint, op string, id bigint, "
    f"old_row struct<{ORDER_IMAGE}>, new_row struct<{ORDER_IMAGE}>"
)

# Chunks of a snapshot taken during concurrent writes, with the change feed offset before and after each was read.
SCAN_CHUNKS = "first_id bigint, seq_before bigint, seq_after bigint"

# Values of the ``src`` column for the two order tables, and the order statuses that the jobs recognize.
HOT, COLD = "hot", "cold"
PROCESSING = "PROCESSING"
SUCCESS = "SUCCESS"
FAILED = "FAILED"

TABLES = {
    "order_messages": MESSAGES,
    "pay_messages": MESSAGES,
    "order_events": ORDER_EVENTS,
    "pay_events": PAY_EVENTS,
    "pay_reviews": PAY_REVIEWS,
    "hot_order": ORDER_TABLE,
    "cold_order": ORDER_TABLE,
    "hot_order_changes": CHANGE_FEED,
    "cold_order_changes": CHANGE_FEED,
    "hot_order_scan": ORDER_TABLE,
    "cold_order_scan": ORDER_TABLE,
    "hot_order_chunks": SCAN_CHUNKS,
    "cold_order_chunks": SCAN_CHUNKS,
}
