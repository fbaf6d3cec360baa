"""DuckDB reference queries for the jobs in ``changes``."""

from tallyline.plans.common_sql import CHANGES, ORDER_FIELDS, floor_to


def _image_struct(row: str) -> str:
    """Return SQL that packs a row image into a non-null struct, whose fields may still be null."""
    return (
        "struct_pack("
        + ", ".join(f"{field} := {row}.{field}" for field in ORDER_FIELDS.split(", "))
        + ")"
    )


ORDER_SNAPSHOT_LOAD = (
    f"WITH {CHANGES} SELECT src, id, '+I' AS row_kind, {ORDER_FIELDS} FROM snapshots"
)

MERGED_CHANGELOG_VIEW = f"""
WITH {CHANGES}
SELECT src, seq, if(op = 'c', '+I', '+U') AS row_kind, id, new_row.* FROM feeds WHERE op <> 'd'
UNION ALL
SELECT src, seq, if(op = 'd', '-D', '-U'), id, old_row.* FROM feeds WHERE op <> 'c'
"""

QUERY_CHANGELOG = (
    f"SELECT src, seq, row_kind, id, {ORDER_FIELDS} FROM ({MERGED_CHANGELOG_VIEW})"
)

ORDER_CHANGE_EVENTS = f"WITH {CHANGES} SELECT id, change_no, src, seq, op_type, {ORDER_FIELDS} FROM changes"

_LAST_CHANGES = "last_changes AS (FROM changes QUALIFY row_number() OVER (PARTITION BY src, id ORDER BY seq DESC) = 1)"

ORDER_TABLE_REPLICAS = f"""
WITH {CHANGES}, {_LAST_CHANGES} SELECT src, id, {ORDER_FIELDS} FROM last_changes WHERE op_type <> 'DELETE'
"""

HOT_TO_COLD_ARCHIVE = """
WITH due AS (FROM hot_order WHERE status IN ('SUCCESS', 'FAILED') AND update_time < TIMESTAMP '2025-03-02'),
moved AS (FROM due ANTI JOIN cold_order ON cold_order.id = due.id AND cold_order.update_time > due.update_time)
SELECT 'hot' AS src, * FROM hot_order ANTI JOIN due USING (id)
UNION ALL
SELECT 'cold', * FROM cold_order ANTI JOIN moved USING (id)
UNION ALL
SELECT 'cold', * FROM moved
"""

CHANGE_FEED_GAP_AUDIT = f"""
WITH {CHANGES},
operations AS (
    SELECT src, 0::BIGINT AS seq, id, 'c' AS op, NULL AS found, {_image_struct("snapshots")} AS left_behind FROM snapshots
    UNION ALL
    SELECT src, seq, id, op, {_image_struct("old_row")}, CASE WHEN op <> 'd' THEN {_image_struct("new_row")} END FROM feeds
)
SELECT src, seq, id, op,
       CASE WHEN op = 'c' THEN if(held IS NULL, NULL, 'already_present')
            WHEN held IS NULL THEN 'row_missing'
            WHEN held IS DISTINCT FROM found THEN 'image_mismatch' END AS problem
FROM (SELECT *, lag(left_behind) OVER (PARTITION BY src, id ORDER BY seq) AS held FROM operations)
WHERE problem IS NOT NULL
"""

CHANGE_FEED_LAG_HOURLY = f"""
WITH {CHANGES}
SELECT src, {floor_to("arrival_ms", 3600000)} AS hour_start, count(*) AS changes,
       count(*) FILTER (lag_ms > 60000) AS delayed_changes, min(lag_ms) AS lowest_lag_ms, max(lag_ms) AS highest_lag_ms
FROM (SELECT *, arrival_ms - epoch_ms(new_row.update_time) AS lag_ms FROM feeds WHERE op <> 'd')
WHERE lag_ms IS NOT NULL GROUP BY ALL
"""

ARCHIVE_CONSISTENCY_AUDIT = f"""
WITH {CHANGES}, {_LAST_CHANGES},
copies AS (
    SELECT id, arg_min({_image_struct("new_row")}, seq) AS copied FROM feeds WHERE src = 'cold' AND op = 'c' GROUP BY id
)
SELECT id,
       CASE WHEN hot.op_type <> 'DELETE' THEN if(cold.op_type <> 'DELETE', 'in_both', NULL)
            WHEN cold.op_type IS NULL THEN 'lost'
            WHEN copied IS NOT NULL AND copied IS DISTINCT FROM {_image_struct("hot")} THEN 'copy_differs' END AS problem,
       hot.amount AS hot_amount
FROM (FROM last_changes WHERE src = 'hot') AS hot
LEFT JOIN (FROM last_changes WHERE src = 'cold') AS cold USING (id) LEFT JOIN copies USING (id)
WHERE problem IS NOT NULL
"""
