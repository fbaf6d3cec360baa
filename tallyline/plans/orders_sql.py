"""DuckDB reference queries for the jobs in ``orders``."""

from tallyline.plans.common_sql import SALES, cent_sum, date_of

POSITIVE_ORDERS = (
    f"WITH {SALES} SELECT seq, order_id, user_id, province, amount, ts FROM sales"
)

ORDER_EVENT_ROUTING = f"""
WITH {SALES}
SELECT seq, 'userOrderEvent' AS tag, order_id, user_id, NULL AS province, amount, ts FROM sales
UNION ALL
SELECT seq, 'provinceGmvEvent', NULL, NULL, province, amount, ts FROM sales
"""

USER_ORDER_TOTALS = f"""
WITH {SALES} SELECT user_id, count(*) AS order_num, fsum(amount) AS amount FROM sales GROUP BY ALL
"""

PROVINCE_GMV = (
    f"WITH {SALES} SELECT province, fsum(amount) AS amount FROM sales GROUP BY ALL"
)

RUNNING_USER_TOTALS = f"""
WITH {SALES}
SELECT seq, user_id, count(*) OVER so_far AS order_num, sum(amount) OVER so_far AS amount
FROM sales WINDOW so_far AS (PARTITION BY user_id ORDER BY seq)
"""

RUNNING_PROVINCE_GMV = f"""
WITH {SALES} SELECT seq, province, sum(amount) OVER (PARTITION BY province ORDER BY seq) AS amount FROM sales
"""

SALTED_COUNT_CUMULATIVE = """
WITH counted AS (
    SELECT user_id, row_number() OVER (PARTITION BY user_id, CASE WHEN user_id = '1' THEN order_id END) AS running_count
    FROM order_events
)
SELECT user_id, count(*) AS true_count, sum(running_count)::BIGINT AS cumulative_count,
       cumulative_count - true_count AS excess
FROM counted GROUP BY user_id
"""

HOT_USER_DETECTION = f"""
WITH users AS (SELECT {date_of("ts")} AS order_date, user_id, count(*) AS order_count FROM order_events GROUP BY ALL)
SELECT *, order_count / day_count AS share
FROM (SELECT *, (sum(order_count) OVER (PARTITION BY order_date))::BIGINT AS day_count FROM users)
WHERE order_count >= 3 AND order_count * 100 >= day_count
"""

GMV_ROLLUP = f"""
WITH {SALES}
SELECT ['province_day', 'province', 'day', 'total'][grouping(province, order_date) + 1] AS grain, province, order_date,
       count(*) AS order_num, count(DISTINCT user_id) AS buyers, fsum(amount) AS gmv
FROM (SELECT *, {date_of("ts")} AS order_date FROM sales)
GROUP BY CUBE (province, order_date) HAVING count(*) > 0
"""

TOP_USERS_PER_PROVINCE = f"""
WITH {SALES},
spends AS (
    SELECT province, user_id, {cent_sum()} AS spend, sum(fsum(amount)) OVER (PARTITION BY province) AS gmv
    FROM sales GROUP BY province, user_id
)
SELECT province, (row_number() OVER (PARTITION BY province ORDER BY spend DESC, user_id))::INT AS spend_rank,
       user_id, spend, spend / gmv AS share
FROM spends WHERE user_id IS NOT NULL QUALIFY spend_rank <= 10
"""

DUPLICATE_ORDER_IMPACT = f"""
WITH {SALES},
traced AS (
    SELECT *, order_id IS NOT NULL AND row_number() OVER deliveries > 1 AS is_repeat,
           (user_id, province, amount, ts) IS DISTINCT FROM first((user_id, province, amount, ts)) OVER deliveries
               AS is_changed
    FROM sales WINDOW deliveries AS (PARTITION BY order_id ORDER BY seq)
)
SELECT province, count(*) AS order_num, fsum(amount) AS gmv, count(*) FILTER (is_repeat) AS repeats,
       coalesce(fsum(amount) FILTER (is_repeat), 0) AS repeat_gmv,
       count(*) FILTER (is_repeat AND is_changed) AS changed_repeats
FROM traced GROUP BY province
"""

BUYER_COHORT_RETENTION = f"""
WITH {SALES},
dated AS (
    SELECT *, date_trunc('week', epoch_ms(ts))::DATE AS week, min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM sales WHERE user_id IS NOT NULL AND ts >= 1000000000000
),
cohorts AS (SELECT cohort_week, count(DISTINCT user_id) AS users FROM dated GROUP BY ALL)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, count(DISTINCT user_id) AS buyers,
       fsum(amount) AS gmv, buyers / any_value(users) AS retention
FROM dated JOIN cohorts USING (cohort_week) GROUP BY cohort_week, weeks_since
"""

USER_ORDER_PAYMENT_BALANCE = f"""
WITH {SALES}
SELECT user_id, count(*) FILTER (is_order) AS order_num, {cent_sum(condition="is_order")} AS ordered,
       count(*) FILTER (NOT is_order) AS pay_count, {cent_sum(condition="NOT is_order")} AS paid,
       (paid::DECIMAL(38, 2) - ordered::DECIMAL(38, 2))::DOUBLE AS balance
FROM (SELECT user_id, amount, true AS is_order FROM sales UNION ALL SELECT user_id, amount, false FROM pay_events)
GROUP BY user_id
"""
