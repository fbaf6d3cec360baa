"""DuckDB reference queries for the expected contents of each streaming job's sink after all input is processed."""

from tallyline.plans.changes_sql import (
    MERGED_CHANGELOG_VIEW,
    ORDER_SNAPSHOT_LOAD,
    ORDER_TABLE_REPLICAS,
)
from tallyline.plans.common_sql import (
    CHANGES,
    EXPIRING_LEDGER,
    LEDGER,
    ORDER_FIELDS,
    SALES,
    VALID_ORDERS,
    VALID_PAYMENTS,
    cent_sum,
    channel_totals,
    double_text,
    floor_to,
    fill_null_user_ids,
    payment_windows,
)

ORDER_EXPORT_JOB = f"""
WITH {VALID_ORDERS}
SELECT coalesce(province, 'null') || ',' || {double_text("amount")} || ',' || ts AS line FROM valid_orders
"""

ORDER_TOTALS_JOB = f"""
WITH {VALID_ORDERS}, sales AS (FROM valid_orders WHERE amount > 0 AND NOT isnan(amount))
SELECT 'user_order' AS sink, seq, user_id AS group_key, count(*) OVER so_far AS order_num,
       sum(amount) OVER so_far AS amount
FROM sales WINDOW so_far AS (PARTITION BY user_id ORDER BY seq)
UNION ALL
SELECT 'province_gmv', seq, province, NULL, sum(amount) OVER (PARTITION BY province ORDER BY seq) FROM sales
"""

USER_ORDER_COUNT_JOB = f"""
WITH {VALID_ORDERS}
SELECT 'order_cnt' AS hash_name, coalesce(user_id, 'null') AS user_field, count(*)::VARCHAR AS stored_count
FROM valid_orders GROUP BY user_field
"""

PAYMENT_RISK_JOB = f"""
WITH {VALID_PAYMENTS}, {payment_windows(fill_null_user_ids("valid_payments"), counted="NOT missed")}
SELECT 'risk::' || user_id AS store_key, user_id, rule_code, rule_name, window_start, window_end, detail,
       86400 AS ttl_seconds
FROM latest_alerts
"""

CHANNEL_LEDGER_JOB = f"""
WITH RECURSIVE {EXPIRING_LEDGER} SELECT channel, {channel_totals()} FROM bookings GROUP BY channel
"""

ORDER_STATE_UPSERT_STREAM = (
    f"WITH {LEDGER} SELECT id, {ORDER_FIELDS}, src AS last_src FROM current_orders"
)

TOPIC_READ_FROM_LATEST = """
SELECT seq, partition_no, payload FROM order_messages
QUALIFY coalesce(seq > max(seq) FILTER (arrival_ms < 1741046400000) OVER (PARTITION BY partition_no), true)
"""

ORDER_DEDUP_STREAM = """
SELECT seq, order_id, user_id, province, amount, ts FROM order_events
QUALIFY order_id IS NULL OR seq = min(seq) OVER (PARTITION BY order_id)
"""

HOURLY_PROVINCE_GMV_STREAM = f"""
WITH {SALES}
SELECT province, {floor_to("ts", 3600000)} AS hour_start, count(*) AS order_num, fsum(amount) AS gmv
FROM sales GROUP BY ALL
"""

SHARED_IP_ALERTS_STREAM = f"""
SELECT ip, {floor_to("event_time", 3600000)} AS hour_start, count(DISTINCT user_id) AS user_count,
       count(*) AS pay_count, {cent_sum()} AS amount_sum
FROM pay_events WHERE user_id IS NOT NULL AND ip <> '' GROUP BY ALL HAVING user_count >= 3
"""

PAYMENT_SESSIONS_STREAM = f"""
WITH marked AS (
    SELECT *,
           coalesce(event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) > 60000, true) AS opens
    FROM pay_events
)
SELECT user_id, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS pay_count,
       {cent_sum()} AS amount_sum
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY event_time) AS session_no FROM marked)
GROUP BY user_id, session_no
"""

ORDER_PAYMENT_MATCH_STREAM = f"""
WITH {SALES}
SELECT sales.seq AS order_seq, sales.user_id, sales.amount, paid.seq AS pay_seq, event_time - ts AS wait_ms
FROM sales LEFT JOIN pay_events AS paid
  ON paid.user_id = sales.user_id AND paid.amount = sales.amount AND event_time BETWEEN ts AND ts + 900000
QUALIFY row_number() OVER (PARTITION BY sales.seq ORDER BY event_time, paid.seq) = 1
"""

ORDER_TIMEOUT_STREAM = """
WITH stated AS (SELECT id, seq, arrival_ms, new_row.* FROM hot_order_changes WHERE op IN ('c', 'u')),
started AS (SELECT DISTINCT ON (id) * FROM stated WHERE status = 'PROCESSING' ORDER BY id, seq)
SELECT id, channel, amount, arrival_ms AS started_ms, arrival_ms + 1800000 AS deadline_ms
FROM started
WHERE deadline_ms < (SELECT max(arrival_ms) FROM hot_order_changes) AND NOT EXISTS (
    FROM stated
    WHERE stated.id = started.id AND stated.seq > started.seq AND stated.status IN ('SUCCESS', 'FAILED')
      AND stated.arrival_ms <= started.arrival_ms + 1800000
)
"""

# Spark's watermark starts at 0, so windows ending at or before 0 are closed from the start.
CLOSED_WINDOW_STREAM = f"""
WITH {payment_windows()} FROM windows WHERE window_end BETWEEN 1 AND (SELECT max(event_time) - 5000 FROM pay_events)
"""

CHANGELOG_SQL_STREAM = f"""
SELECT src, 0::BIGINT AS seq, row_kind, id, {ORDER_FIELDS} FROM ({ORDER_SNAPSHOT_LOAD})
UNION ALL
FROM ({MERGED_CHANGELOG_VIEW})
"""

ORDER_STATUS_BOARD_STREAM = f"""
SELECT src, channel, status, count(*) AS order_count, coalesce(sum(amount), 0)::DECIMAL(38, 2) AS amount_sum,
       min(create_time) AS oldest_create_time
FROM ({ORDER_TABLE_REPLICAS}) GROUP BY ALL
"""

LIVE_SNAPSHOT_HANDOFF = f"""
WITH {CHANGES},
chunks AS (SELECT 'hot' AS src, * FROM hot_order_chunks UNION ALL SELECT 'cold', * FROM cold_order_chunks),
positions AS (SELECT src, max(greatest(seq_before, seq_after)) AS handed_over FROM chunks GROUP BY src),
versions AS (
    SELECT 'hot' AS src, 0::BIGINT AS seq, 'c' AS op, * FROM hot_order_scan
    UNION ALL
    SELECT 'cold', 0, 'c', * FROM cold_order_scan
    UNION ALL
    SELECT feeds.src, seq, op, id, new_row.*
    FROM feeds ASOF LEFT JOIN chunks ON feeds.src = chunks.src AND id >= first_id
    WHERE seq_before IS NULL OR seq > seq_before
)
SELECT src, id, {ORDER_FIELDS}, if(seq <= handed_over, 0, seq) AS seq
FROM (SELECT DISTINCT ON (src, id) * FROM versions ORDER BY src, id, seq DESC) LEFT JOIN positions USING (src)
WHERE op <> 'd'
"""
