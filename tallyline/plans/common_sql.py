"""Shared SQL fragments for the DuckDB reference queries that tests compare job output against.

The queries define each job's expected result and favor readability over scalability.
"""


def date_of(time_ms: str) -> str:
    return f"epoch_ms({time_ms})::DATE"


def floor_to(time_ms: str, step_ms: int) -> str:
    return f"({time_ms} - ({time_ms} % {step_ms} + {step_ms}) % {step_ms})"


def cent_sum(amount: str = "amount", condition: str = "true") -> str:
    """Return SQL for the exact sum of finite amounts, rounded half-up to cents, or 0 if there are none."""
    return f"round(coalesce(sum({amount}::DECIMAL(38, 6)) FILTER ({condition}), 0), 2)::DOUBLE"


def double_text(value: str) -> str:
    """Return SQL for a double's shortest round-trip string, in scientific notation outside [0.001, 10,000,000)."""
    shortest_repr = (
        f"list_filter([printf('%.' || digits || 'e', {value}) FOR digits IN range(1, 17)], "
        f"lambda form: form::DOUBLE = {value})[1]"
    )
    return f"""CASE
        WHEN isnan({value}) THEN 'NaN'
        WHEN {value} = 0 OR (abs({value}) >= 0.001 AND abs({value}) < 1e7) THEN {value}::VARCHAR
        ELSE split_part({shortest_repr}, 'e', 1) || 'E' || split_part({shortest_repr}, 'e', 2)::INT
    END"""


def _message_ctes(
    name: str, table: str, string_fields: dict[str, str], time_field: tuple[str, str]
) -> str:
    """Build a topic's parsing CTEs: ``<name>_fields``, ``<name>_checked`` (``reason`` if invalid) and ``<name>``."""
    known_fields = ", ".join(
        f"'{field}'" for field in (*string_fields, "amount", time_field[0])
    )
    field_to_column = {
        **string_fields,
        "amount": "amount_text",
        time_field[0]: "time_text",
    }
    pivot_exprs = ", ".join(
        f"max(text) FILTER (field_name = '{field}') AS {column}"
        for field, column in field_to_column.items()
    )
    number_pattern = r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?"
    return rf"""
{name}_objects AS MATERIALIZED (
    FROM {table} WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END
),
{name}_fields AS (
    SELECT seq, arrival_ms, member.key AS field_name, member.key IN ({known_fields}) AS known,
           CASE WHEN member.type = 'VARCHAR' THEN 'string'
                WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(member.type) END AS json_type,
           member.value ->> '$' AS text,
           bool_or(member.type IN ('OBJECT', 'ARRAY')) OVER (PARTITION BY seq) AS any_nested
    FROM {name}_objects, json_each(payload) AS member
    QUALIFY row_number() OVER (PARTITION BY seq, member.key ORDER BY member.id DESC) = 1
),
{name}_checked AS (
    SELECT *,
           try_cast(coalesce(amount_text, '0') AS DOUBLE) AS amount,
           try_cast(trunc(try_cast(coalesce(time_text, '0') AS DECIMAL(38, 10))) AS BIGINT) AS {time_field[1]},
           CASE WHEN regexp_full_match(coalesce(payload, ''), '[ \t\r\n]*') THEN 'empty'
                WHEN seq NOT IN (SELECT seq FROM {name}_objects) THEN 'malformed'
                WHEN has_unknown THEN 'unknown_field'
                WHEN has_nested OR NOT regexp_full_match(amount_text, 'NaN|{number_pattern}') OR isinf(amount)
                     OR NOT regexp_full_match(time_text, '{number_pattern}') OR {time_field[1]} IS NULL THEN 'bad_value'
           END AS reason
    FROM {table} LEFT JOIN (
        SELECT seq, bool_or(NOT known) AS has_unknown, bool_or(any_nested) AS has_nested, {pivot_exprs}
        FROM {name}_fields GROUP BY seq
    ) USING (seq)
),
{name} AS (FROM {name}_checked WHERE reason IS NULL)"""


VALID_ORDERS = _message_ctes(
    "valid_orders",
    "order_messages",
    {"orderId": "order_id", "userId": "user_id", "province": "province"},
    ("ts", "ts"),
)
VALID_PAYMENTS = _message_ctes(
    "valid_payments",
    "pay_messages",
    {"userId": "user_id", "ip": "ip", "country": "country"},
    ("eventTime", "event_time"),
)

SALES = "sales AS (FROM order_events WHERE amount > 0)"


def payment_windows(payments: str = "pay_events", counted: str = "true") -> str:
    """Build the CTEs ``assigned`` (payment-window pairs), ``windows`` (totals where ``counted``) and ``alerts``."""
    return f"""
watermarked AS (
    SELECT *, max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS watermark
    FROM {payments}
),
assigned AS (
    SELECT watermarked.*, {floor_to("event_time", 5000)} - shift AS window_start, window_start + 10000 AS window_end,
           coalesce(window_end <= watermark, false) AS missed
    FROM watermarked, unnest([0, 5000]) AS shifts(shift)
),
windows AS (
    SELECT user_id, window_start, window_end, count(*) AS pay_count,
           CASE WHEN NOT bool_or(isnan(amount)) THEN {cent_sum("if(isnan(amount), 0, amount)")} END AS amount_sum
    FROM assigned WHERE {counted} GROUP BY ALL
),
alerts AS (
    SELECT user_id, window_start, 'RULE_1' AS rule_code, window_end, '10秒内支付次数>=3' AS rule_name,
           'count=' || pay_count AS detail
    FROM windows WHERE pay_count >= 3
    UNION ALL
    SELECT user_id, window_start, 'RULE_2', window_end, '10秒内总金额>5000', 'amountSum=' || {double_text("amount_sum")}
    FROM windows WHERE amount_sum > 5000
),
latest_alerts AS (
    FROM alerts QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY window_start DESC, rule_code DESC) = 1
)"""


def fill_null_user_ids(payments: str) -> str:
    return f"(SELECT * REPLACE (coalesce(user_id, 'null') AS user_id) FROM {payments})"


PAYMENT_WINDOWS = payment_windows()

ORDER_FIELDS = "channel, amount, status, create_time, finish_time, update_time"

CHANGES = f"""
snapshots AS (SELECT 'hot' AS src, * FROM hot_order UNION ALL SELECT 'cold', * FROM cold_order),
feeds AS (
    FROM (SELECT 'hot' AS src, * FROM hot_order_changes UNION SELECT 'cold', * FROM cold_order_changes)
    WHERE op IN ('c', 'u', 'd')
),
changes AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq, src DESC) AS change_no,
           src = 'hot' AND op_type = 'DELETE' AS is_hot_delete
    FROM (
        SELECT src, 0::BIGINT AS seq, 1740960000000 AS arrival_ms, 'INSERT' AS op_type, id, {ORDER_FIELDS}
        FROM snapshots
        UNION ALL
        SELECT src, seq, arrival_ms, CASE op WHEN 'c' THEN 'INSERT' WHEN 'u' THEN 'UPDATE' ELSE 'DELETE' END, id,
               unnest(CASE op WHEN 'd' THEN old_row ELSE new_row END)
        FROM feeds
    )
)"""

_BOOKINGS = """
bookings AS (
    SELECT src, seq, id, arrival_ms, channel,
           CASE WHEN succeeds THEN amount
                WHEN old_status = 'SUCCESS' AND status = 'FAILED' THEN -old_amount
                WHEN old_status = 'SUCCESS' AND status = 'SUCCESS' THEN nullif(amount::DECIMAL(19, 2) - old_amount, 0)
           END::DECIMAL(19, 2) AS amount_delta,
           CASE WHEN succeeds THEN 1 WHEN status = 'FAILED' THEN -1 END::BIGINT AS success_count_delta,
           CASE WHEN old_status = 'PROCESSING' THEN epoch_ms(finish_time) - epoch_ms(create_time) END AS latency_delta,
           CASE WHEN latency_delta IS NOT NULL THEN 1 END::BIGINT AS latency_count_delta
    FROM (
        SELECT *, status = 'SUCCESS' AND (old_status IS NULL OR old_status IN ('PROCESSING', 'FAILED')) AS succeeds
        FROM steps
    )
    WHERE amount_delta IS NOT NULL
)"""

# The ``steps`` and ``bookings`` CTEs without a state TTL.
LEDGER = f"""{CHANGES},
judged AS (
    SELECT *,
           max(update_time) FILTER (NOT is_hot_delete) OVER (
               PARTITION BY id ORDER BY change_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS stored_update_time,
           CASE WHEN is_hot_delete THEN 'hot_delete' WHEN update_time < stored_update_time THEN 'stale' END AS reason
    FROM changes
),
states AS (
    SELECT src, seq, arrival_ms, id, row_number() OVER so_far AS version_no,
           last_value(channel IGNORE NULLS) OVER so_far AS channel,
           coalesce(last_value(amount IGNORE NULLS) OVER so_far, 0) AS amount,
           last_value(status IGNORE NULLS) OVER so_far AS status,
           last_value(create_time IGNORE NULLS) OVER so_far AS create_time,
           last_value(finish_time IGNORE NULLS) OVER so_far AS finish_time,
           last_value(update_time IGNORE NULLS) OVER so_far AS update_time
    FROM judged WHERE reason IS NULL
    WINDOW so_far AS (PARTITION BY id ORDER BY change_no)
),
steps AS (
    SELECT *, lag(status) OVER history AS old_status, lag(amount) OVER history AS old_amount,
           lag(channel) OVER history AS old_channel, lead(arrival_ms) OVER history AS valid_to_ms
    FROM states WINDOW history AS (PARTITION BY id ORDER BY version_no)
),
current_orders AS (FROM steps WHERE valid_to_ms IS NULL),
{_BOOKINGS}"""

# The ``steps`` and ``bookings`` CTEs with a seven-day state TTL, applying changes recursively one at a time.
EXPIRING_LEDGER = f"""{CHANGES},
offered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY change_no) AS step_no FROM changes WHERE NOT is_hot_delete
),
walk AS (
    SELECT step_no, src, seq, id, arrival_ms, true AS accepted, false AS expired, NULL::BIGINT AS idle_ms,
           NULL::VARCHAR AS idle_status, NULL::VARCHAR AS old_status, amount AS old_amount,
           channel, coalesce(amount, 0) AS amount, status, create_time, finish_time, update_time
    FROM offered WHERE step_no = 1
    UNION ALL
    SELECT change.step_no, change.src, change.seq, change.id, if(accepts, change.arrival_ms, held.arrival_ms),
           accepts, expires, change.arrival_ms - held.arrival_ms, held.status, kept.status, kept.amount,
           coalesce(taken.channel, kept.channel), coalesce(taken.amount, kept.amount, 0),
           coalesce(taken.status, kept.status), coalesce(taken.create_time, kept.create_time),
           coalesce(taken.finish_time, kept.finish_time), coalesce(taken.update_time, kept.update_time)
    FROM (
        SELECT walk AS held, offered AS change, offered.arrival_ms - walk.arrival_ms >= 604800000 AS expires,
               expires OR coalesce(offered.update_time >= walk.update_time, true) AS accepts,
               CASE WHEN NOT expires THEN walk END AS kept, CASE WHEN accepts THEN offered END AS taken
        FROM walk JOIN offered ON offered.id = walk.id AND offered.step_no = walk.step_no + 1
    )
),
steps AS (FROM walk WHERE accepted),
{_BOOKINGS}"""


def channel_totals(over_clause: str = "") -> str:
    """Return SQL for the five channel aggregates of ``bookings``. The mean is rounded half-up using integer math."""
    return f"""
    (sum(amount_delta) {over_clause})::DECIMAL(38, 2) AS total_amount,
    coalesce(sum(success_count_delta) {over_clause}, 0)::BIGINT AS success_count,
    coalesce(sum(latency_delta) {over_clause}, 0)::BIGINT AS total_latency_ms,
    count(latency_delta) {over_clause} AS latency_count,
    (sign(total_latency_ms) * ((abs(total_latency_ms)::HUGEINT * 200 + latency_count) // greatest(latency_count * 2, 1))
        ::DECIMAL(22, 0) * 0.01)::DECIMAL(20, 2) AS avg_latency_ms"""
