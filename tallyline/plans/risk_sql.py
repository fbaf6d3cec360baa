"""DuckDB reference queries for the jobs in ``risk``."""

from tallyline.plans.common_sql import (
    PAYMENT_WINDOWS,
    SALES,
    cent_sum,
    fill_null_user_ids,
    payment_windows,
)

RISK_ALERT_HISTORY = f"WITH {PAYMENT_WINDOWS} FROM alerts"

FREQUENCY_ALERTS = f"{RISK_ALERT_HISTORY} WHERE rule_code = 'RULE_1'"

AMOUNT_ALERTS = f"{RISK_ALERT_HISTORY} WHERE rule_code = 'RULE_2'"

_DISTINCT_PAYMENTS = (
    "(SELECT DISTINCT ON (user_id, amount, ip, country, event_time) * FROM pay_events)"
)

RESENT_PAYMENT_ALERTS = f"""
WITH {PAYMENT_WINDOWS}, true_windows AS (WITH {payment_windows(_DISTINCT_PAYMENTS)} FROM windows)
SELECT seen.user_id, seen.window_start, seen.pay_count, seen.amount_sum,
       real.pay_count AS true_pay_count, real.amount_sum AS true_amount_sum,
       unnest(if(seen.pay_count >= 3 AND real.pay_count < 3, ['RULE_1'], [])
              || if(seen.amount_sum > 5000 AND real.amount_sum <= 5000, ['RULE_2'], [])) AS rule_code
FROM windows AS seen JOIN true_windows AS real
  ON seen.user_id IS NOT DISTINCT FROM real.user_id AND seen.window_start = real.window_start
"""

LATEST_ALERT_PER_USER = f"""
WITH {payment_windows(fill_null_user_ids("pay_events"))}
SELECT user_id, rule_code, rule_name, window_start, window_end, detail FROM latest_alerts
"""

RISK_STORE_REBUILD = f"""
WITH {payment_windows(fill_null_user_ids("pay_events"))}
SELECT 'risk::' || user_id AS store_key,
       json_object('userId', user_id, 'ruleCode', rule_code, 'ruleName', rule_name,
                   'windowStart', window_start, 'windowEnd', window_end, 'detail', detail)::VARCHAR AS stored_json,
       greatest(window_end + 86400000 - (SELECT max(arrival_ms) FROM pay_events), 0) AS remaining_ms
FROM latest_alerts
"""

TRAILING_PAYMENT_VELOCITY = """
SELECT seq, user_id, count(*) OVER span AS pay_count,
       round(sum(amount::DECIMAL(38, 6)) OVER span, 2)::DOUBLE AS amount_sum,
       pay_count >= 3 OR amount_sum > 5000 AS flagged
FROM pay_events WINDOW span AS (PARTITION BY user_id ORDER BY event_time RANGE 9999 PRECEDING)
"""

RISK_ALERT_EPISODES = f"""
WITH {PAYMENT_WINDOWS},
marked AS (
    SELECT *, coalesce(window_start > lag(window_end) OVER (PARTITION BY user_id ORDER BY window_start), true) AS opens
    FROM alerts
),
episodes AS (
    SELECT user_id, min(window_start) AS episode_start, max(window_end) AS episode_end, count(*) AS alerts
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY window_start) AS episode_no FROM marked)
    GROUP BY user_id, episode_no
)
SELECT episodes.*, count(*) AS pay_count, {cent_sum()} AS amount_sum
FROM episodes JOIN pay_events
  ON pay_events.user_id IS NOT DISTINCT FROM episodes.user_id AND event_time BETWEEN episode_start AND episode_end - 1
GROUP BY ALL
"""

RISK_THRESHOLD_SWEEP = f"""
WITH {PAYMENT_WINDOWS},
limits AS (
    SELECT min_count, unnest([1000, 2500, 5000, 10000]) AS amount_limit
    FROM unnest([2, 3, 4, 5, 8]) AS counts(min_count)
),
alerted AS (
    SELECT min_count, amount_limit, user_id, count(*) AS user_windows
    FROM limits JOIN windows ON pay_count >= min_count OR amount_sum > amount_limit GROUP BY ALL
)
SELECT min_count, amount_limit, coalesce(sum(user_windows), 0)::BIGINT AS alerted_windows,
       count(user_windows) AS alerted_users
FROM limits LEFT JOIN alerted USING (min_count, amount_limit) GROUP BY ALL
"""

RISK_RULE_BACKTEST = f"""
WITH {PAYMENT_WINDOWS},
labels AS (SELECT pay_seq AS seq, bool_or(is_fraud) AS fraud FROM pay_reviews WHERE is_fraud IS NOT NULL GROUP BY ALL),
flags AS (
    SELECT DISTINCT seq, unnest([rule_code, 'ANY']) AS rule_code, true AS flagged
    FROM assigned JOIN alerts
      ON assigned.user_id IS NOT DISTINCT FROM alerts.user_id AND assigned.window_start = alerts.window_start
),
cases AS (SELECT *, unnest(['RULE_1', 'RULE_2', 'ANY']) AS rule_code FROM labels SEMI JOIN pay_events USING (seq))
SELECT rule_code, count(*) FILTER (flagged AND fraud) AS true_pos, count(*) FILTER (flagged AND NOT fraud) AS false_pos,
       count(*) FILTER (flagged IS NULL AND fraud) AS false_neg,
       count(*) FILTER (flagged IS NULL AND NOT fraud) AS true_neg,
       true_pos / nullif(true_pos + false_pos, 0) AS rule_precision,
       true_pos / nullif(true_pos + false_neg, 0) AS rule_recall
FROM unnest(['RULE_1', 'RULE_2', 'ANY']) AS rules(rule_code)
LEFT JOIN cases USING (rule_code) LEFT JOIN flags USING (seq, rule_code)
GROUP BY rule_code
"""

_ASCII_LETTERS = "'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'"

COUNTRY_HOP_ALERTS = f"""
SELECT seq, user_id, lag(seq) OVER history AS previous_seq, lag(country) OVER history AS from_country,
       country AS to_country, event_time - lag(event_time) OVER history AS gap_ms
FROM pay_events WHERE user_id IS NOT NULL AND country <> ''
WINDOW history AS (PARTITION BY user_id ORDER BY event_time, seq)
QUALIFY gap_ms <= 600000 AND translate(from_country, {_ASCII_LETTERS}) <> translate(to_country, {_ASCII_LETTERS})
"""

ORDERS_UNDER_RISK_FLAG = f"""
WITH {SALES}, {PAYMENT_WINDOWS}
SELECT seq, order_id, sales.user_id, amount, window_end, rule_code
FROM sales JOIN alerts ON sales.user_id = alerts.user_id AND window_end <= ts AND window_end > ts - 86400000
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY window_end DESC, rule_code DESC) = 1
"""
