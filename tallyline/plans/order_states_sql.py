"""DuckDB reference queries for the jobs in ``order_states``."""

from tallyline.plans.common_sql import EXPIRING_LEDGER, LEDGER, ORDER_FIELDS, floor_to

ACCEPTED_ORDER_CHANGES = f"WITH {LEDGER} SELECT src, seq, id, op_type, {ORDER_FIELDS} FROM judged WHERE reason IS NULL"

IGNORED_ORDER_CHANGES = f"""
WITH {LEDGER} SELECT src, seq, id, reason, update_time, stored_update_time FROM judged WHERE reason IS NOT NULL
"""

ORDER_STATE_HISTORY = f"""
WITH {LEDGER} SELECT id, version_no, src, {ORDER_FIELDS}, arrival_ms AS valid_from_ms, valid_to_ms FROM steps
"""

STATE_EXPIRY_EVENTS = f"""
WITH RECURSIVE {EXPIRING_LEDGER}
SELECT src, seq, id, idle_ms, idle_status AS forgotten_status,
       CASE WHEN status = 'SUCCESS' AND idle_status = 'SUCCESS' THEN amount ELSE 0 END AS rebooked_amount
FROM steps WHERE expired
"""

STATUS_TRANSITION_COUNTS = f"""
WITH {LEDGER}
SELECT old_status, status AS new_status, count(*) AS steps, count(DISTINCT id) AS order_count, sum(amount) AS amount_sum
FROM steps GROUP BY ALL
"""

ORDER_LATENCIES = f"""
WITH {LEDGER}
SELECT id, channel, status, epoch_ms(finish_time) - epoch_ms(create_time) AS latency_ms FROM current_orders
"""

CHANNEL_SERVICE_REPORT = f"""
SELECT channel, order_count, successes, failures, successes / nullif(successes + failures, 0) AS success_rate,
       sorted[(len(sorted) * 50 + 99) // 100] AS p50_ms, sorted[(len(sorted) * 95 + 99) // 100] AS p95_ms,
       sorted[(len(sorted) * 99 + 99) // 100] AS p99_ms
FROM (
    SELECT channel, count(*) AS order_count, count(*) FILTER (status = 'SUCCESS') AS successes,
           count(*) FILTER (status = 'FAILED') AS failures,
           list(latency_ms ORDER BY latency_ms) FILTER (status = 'SUCCESS' AND latency_ms IS NOT NULL) AS sorted
    FROM ({ORDER_LATENCIES}) GROUP BY channel
)
"""

PROCESSING_BACKLOG_HOURLY = f"""
WITH {LEDGER},
moves AS (
    SELECT channel, arrival_ms, 1 AS orders, amount FROM steps WHERE status = 'PROCESSING'
    UNION ALL
    SELECT old_channel, arrival_ms, -1, -old_amount FROM steps WHERE old_status = 'PROCESSING'
)
SELECT DISTINCT channel, hour_start, (sum(orders) OVER so_far)::BIGINT AS open_orders,
       sum(amount) OVER so_far AS open_amount
FROM (SELECT *, {floor_to("arrival_ms", 3600000)} AS hour_start FROM moves)
WINDOW so_far AS (PARTITION BY channel ORDER BY hour_start)
"""
