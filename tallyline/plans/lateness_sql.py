"""DuckDB reference queries for the jobs in ``lateness``."""

from tallyline.plans.common_sql import (
    PAYMENT_WINDOWS,
    cent_sum,
    floor_to,
    payment_windows,
)

SLIDING_WINDOW_TOTALS = f"WITH {PAYMENT_WINDOWS} FROM windows"

WATERMARK_TRACE = f"WITH {PAYMENT_WINDOWS} SELECT seq, user_id, event_time, watermark FROM watermarked"

IDLE_AWARE_WATERMARK = f"""
WITH ticks AS (
    SELECT DISTINCT {floor_to("arrival_ms", 5000)} + 5000 AS tick_ms,
           unnest((SELECT list(DISTINCT partition_no) FROM pay_events)) AS partition_no
    FROM pay_events
),
marks AS (
    SELECT partition_no, arrival_ms, max(event_time) OVER (PARTITION BY partition_no ORDER BY arrival_ms) - 5000 AS mark
    FROM pay_events
)
SELECT tick_ms, (count(*) FILTER (arrival_ms >= tick_ms - 10000))::INT AS active_partitions,
       min(mark) AS strict_watermark,
       max(min(mark) FILTER (arrival_ms >= tick_ms - 10000)) OVER (ORDER BY tick_ms) AS watermark
FROM ticks ASOF JOIN marks ON ticks.partition_no = marks.partition_no AND tick_ms > arrival_ms
GROUP BY tick_ms
"""

ON_TIME_WINDOW_TOTALS = f"""
WITH {payment_windows(counted="NOT missed")}
FROM windows WHERE window_end <= (SELECT max(event_time) - 5000 FROM pay_events)
"""

LATE_PAYMENTS = f"""
WITH {PAYMENT_WINDOWS}
SELECT seq, user_id, amount, event_time, watermark - event_time AS late_ms, count(*)::INT AS windows_missed
FROM assigned WHERE missed GROUP BY ALL
"""

FAST_CLOCK_IMPACT = f"""
WITH {PAYMENT_WINDOWS},
capped AS (
    SELECT seq, max(least(event_time, arrival_ms)) OVER earlier - 5000 AS fair_watermark
    FROM pay_events WINDOW earlier AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
wronged AS (
    SELECT DISTINCT seq, amount, watermark FROM assigned JOIN capped USING (seq)
    WHERE missed AND window_end > fair_watermark
),
ahead AS (
    SELECT * EXCLUDE (amount), seq = min(seq) OVER (PARTITION BY event_time) AS is_first
    FROM pay_events QUALIFY event_time > arrival_ms
)
SELECT ahead.seq, user_id, event_time - arrival_ms AS ahead_ms, count(amount) AS payments_made_late,
       {cent_sum()} AS amount_made_late
FROM ahead LEFT JOIN wronged ON is_first AND event_time = watermark + 5000 GROUP BY ALL
"""

LATE_ALERT_COMPENSATION = f"""
WITH {PAYMENT_WINDOWS},
measures AS (
    SELECT user_id, window_start, 'RULE_1' AS rule_code, 2 AS allowed,
           (count(*) FILTER (NOT missed))::DOUBLE AS live_measure, count(*)::DOUBLE AS full_measure
    FROM assigned GROUP BY user_id, window_start
    UNION ALL
    SELECT user_id, window_start, 'RULE_2', 5000, {cent_sum(condition="NOT missed")}, {cent_sum()}
    FROM assigned GROUP BY user_id, window_start
)
SELECT user_id, window_start, rule_code,
       CASE WHEN live_measure <= allowed THEN 'raise' WHEN full_measure <= allowed THEN 'retract' ELSE 'amend' END
           AS correction,
       live_measure, full_measure
FROM measures WHERE live_measure <> full_measure AND greatest(live_measure, full_measure) > allowed
"""

WATERMARK_DELAY_SWEEP = f"""
WITH {PAYMENT_WINDOWS},
delays AS (SELECT unnest([0, 1000, 5000, 10000, 30000, 60000, 600000, 3600000])::BIGINT AS delay_ms),
misses AS (
    SELECT delay_ms, seq, count(*) AS missed_windows
    FROM delays JOIN assigned ON window_end <= watermark + 5000 - delay_ms GROUP BY ALL
)
SELECT delay_ms, (SELECT count(*) FROM pay_events) - count(seq) AS on_time,
       count(*) FILTER (missed_windows = 1) AS missed_one, count(*) FILTER (missed_windows = 2) AS missed_both
FROM delays LEFT JOIN misses USING (delay_ms) GROUP BY delay_ms
"""
