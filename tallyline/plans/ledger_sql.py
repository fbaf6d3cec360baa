"""DuckDB reference queries for the jobs in ``ledger``."""

from tallyline.plans.common_sql import EXPIRING_LEDGER, LEDGER, channel_totals, date_of

CHANNEL_DELTAS = f"WITH {LEDGER} SELECT * EXCLUDE (arrival_ms) FROM bookings"

LIVE_CHANNEL_DELTAS = (
    f"WITH RECURSIVE {EXPIRING_LEDGER} SELECT * EXCLUDE (arrival_ms) FROM bookings"
)

CHANNEL_TOTALS_BACKFILL = (
    f"WITH {LEDGER} SELECT channel, {channel_totals()} FROM bookings GROUP BY channel"
)

LEDGER_EXPIRY_DRIFT = f"""
SELECT channel, sum(sign * amount_delta)::DECIMAL(38, 2) AS excess_amount,
       coalesce(sum(sign * success_count_delta), 0)::BIGINT AS excess_success_count,
       coalesce(sum(sign * latency_delta), 0)::BIGINT AS excess_latency_ms,
       coalesce(sum(sign * latency_count_delta), 0)::BIGINT AS excess_latency_count
FROM (SELECT *, 1 AS sign FROM ({LIVE_CHANNEL_DELTAS}) UNION ALL SELECT *, -1 FROM ({CHANNEL_DELTAS}))
GROUP BY channel
HAVING excess_amount <> 0 OR excess_success_count <> 0 OR excess_latency_ms <> 0 OR excess_latency_count <> 0
"""

RUNNING_CHANNEL_TOTALS = f"""
WITH {LEDGER}
SELECT src, seq, id, channel, {channel_totals("OVER so_far")}
FROM bookings WINDOW so_far AS (PARTITION BY channel ORDER BY seq, src DESC, id)
"""

DAILY_CHANNEL_LEDGER = f"""
WITH {LEDGER}
SELECT channel, book_date, coalesce(sum(amount_delta) FILTER (amount_delta > 0), 0) AS credits,
       coalesce(-sum(amount_delta) FILTER (amount_delta < 0), 0) AS debits,
       coalesce(sum(success_count_delta), 0)::BIGINT AS net_successes,
       sum(sum(amount_delta)) OVER (PARTITION BY channel ORDER BY book_date) AS closing_amount
FROM (SELECT *, if(seq = 0, DATE '2025-03-02', {date_of("arrival_ms")}) AS book_date FROM bookings)
GROUP BY channel, book_date
"""

LEDGER_RECONCILIATION = f"""
WITH {LEDGER}
SELECT id, channel, coalesce(sum(amount_delta), 0) AS booked_amount,
       coalesce(sum(success_count_delta), 0)::BIGINT AS booked_count,
       coalesce(max(amount), 0) AS expected_amount, count(amount) AS expected_count
FROM (FROM bookings UNION ALL BY NAME SELECT id, channel, amount FROM current_orders WHERE status = 'SUCCESS')
GROUP BY id, channel HAVING booked_amount <> expected_amount OR booked_count <> expected_count
"""
