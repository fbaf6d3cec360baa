"""DuckDB reference queries for the jobs in ``topics``."""

from tallyline.plans.common_sql import VALID_ORDERS, VALID_PAYMENTS, date_of

ORDER_JSON_PARSE = f"WITH {VALID_ORDERS} SELECT seq, order_id, user_id, province, amount, ts FROM valid_orders"

PAYMENT_JSON_PARSE = f"WITH {VALID_PAYMENTS} SELECT seq, user_id, amount, ip, country, event_time FROM valid_payments"

MESSAGE_QUARANTINE = f"""
WITH {VALID_ORDERS}, {VALID_PAYMENTS}
SELECT 'order_topic' AS topic, seq, reason, payload FROM valid_orders_checked WHERE reason IS NOT NULL
UNION ALL
SELECT 'pay_topic', seq, reason, payload FROM valid_payments_checked WHERE reason IS NOT NULL
"""

MESSAGE_FIELD_CENSUS = f"""
WITH {VALID_ORDERS}, {VALID_PAYMENTS}
SELECT topic, field_name, json_type, known, count(*) AS messages,
       min(arrival_ms) AS first_arrival_ms, max(arrival_ms) AS last_arrival_ms
FROM (
    SELECT 'order_topic' AS topic, * FROM valid_orders_fields
    UNION ALL
    SELECT 'pay_topic', * FROM valid_payments_fields
)
GROUP BY ALL
"""

TOPIC_PARTITION_LOAD = f"""
WITH dated AS (
    SELECT *, {date_of("arrival_ms")} AS arrival_date
    FROM (SELECT 'order_topic' AS topic, * FROM order_messages UNION ALL SELECT 'pay_topic', * FROM pay_messages)
),
counted AS (SELECT *, count(msg_key) OVER (PARTITION BY topic, partition_no, arrival_date, msg_key) AS sent FROM dated)
SELECT topic, partition_no, arrival_date, count(*) AS messages,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes, count(*) - count(msg_key) AS keyless,
       first(msg_key ORDER BY sent DESC, msg_key) AS top_key, max(sent) AS top_key_messages
FROM counted GROUP BY ALL
"""
