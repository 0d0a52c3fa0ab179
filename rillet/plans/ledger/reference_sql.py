"""Reference SQL (DuckDB dialect) for topic scans and consumer positions."""

TOPIC_SCAN = """
SELECT DISTINCT topic, "partition", "offset", key, value FROM event_log
"""

TOPIC_SCAN_FROM_OFFSETS = """
WITH s AS (
    SELECT "partition", (min("offset") + max("offset")) // 2 AS start
    FROM change_log GROUP BY "partition"
)
SELECT DISTINCT c.topic, c."partition", c."offset", c.key, c.value
FROM change_log c JOIN s ON c."partition" = s."partition" AND c."offset" >= s.start
"""

POSITIONS = """
WITH l AS (SELECT DISTINCT topic, group_id, "partition", until_offset, run_no, batch_id FROM offset_ledger)
SELECT topic, group_id, "partition", until_offset, run_no, batch_id FROM l
QUALIFY row_number() OVER (PARTITION BY topic, group_id, "partition" ORDER BY run_no DESC, batch_id DESC) = 1
"""

OFFSET_LOOKUP = POSITIONS

RESUME_INGEST = f"""
WITH p AS ({POSITIONS}), t AS (SELECT DISTINCT topic, "partition", "offset", key, value FROM change_log),
g AS (SELECT * FROM p WHERE group_id = 'canal_router' AND topic IN (SELECT topic FROM t))
SELECT t.* FROM t LEFT JOIN g ON g.topic = t.topic AND g."partition" = t."partition"
WHERE EXISTS (SELECT 1 FROM g) AND (g.until_offset IS NULL OR t."offset" >= g.until_offset)
"""

OFFSET_RANGES = """
SELECT topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset,
    count(DISTINCT "offset") AS records
FROM event_log GROUP BY topic, "partition"
"""

OFFSET_COMMIT = """
WITH l AS (SELECT DISTINCT topic, group_id, "partition", until_offset, run_no, batch_id FROM offset_ledger),
s AS (
    SELECT topic, 'dau_devices' AS group_id, "partition", max("offset") + 1 AS until_offset,
        CAST(0 AS BIGINT) AS run_no, CAST(0 AS BIGINT) AS batch_id
    FROM event_log GROUP BY topic, "partition"
)
SELECT * FROM l WHERE NOT EXISTS (
    SELECT 1 FROM s WHERE s.topic = l.topic AND s.group_id = l.group_id
        AND s.run_no = l.run_no AND s.batch_id = l.batch_id)
UNION ALL SELECT * FROM s
"""

CONSUMER_LAG = f"""
WITH p AS ({POSITIONS}),
r AS (
    SELECT DISTINCT topic, "partition", "offset" FROM event_log
    UNION SELECT DISTINCT topic, "partition", "offset" FROM change_log
    UNION SELECT DISTINCT topic, "partition", "offset" FROM maxwell_log
),
e AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM r GROUP BY ALL),
grid AS (
    SELECT g.topic, g.group_id, e."partition", e.end_offset, p.until_offset AS position
    FROM (SELECT DISTINCT topic, group_id FROM offset_ledger) g
    JOIN e ON e.topic = g.topic
    LEFT JOIN p ON p.topic = g.topic AND p.group_id = g.group_id AND p."partition" = e."partition"
)
SELECT grid.topic, grid.group_id, grid."partition", grid.position, grid.end_offset,
    count(r."offset") AS unread
FROM grid LEFT JOIN r ON r.topic = grid.topic AND r."partition" = grid."partition"
    AND (grid.position IS NULL OR r."offset" >= grid.position)
GROUP BY ALL
"""

OFFSET_REWINDS = """
WITH l AS (SELECT DISTINCT topic, group_id, "partition", until_offset, run_no, batch_id FROM offset_ledger),
w AS (
    SELECT *, lag(until_offset) OVER (PARTITION BY topic, group_id, "partition" ORDER BY run_no, batch_id)
        AS prev_until_offset
    FROM l
)
SELECT topic, group_id, "partition", run_no, batch_id, prev_until_offset, until_offset
FROM w WHERE until_offset < prev_until_offset
"""

LEDGER_BATCHES = """
WITH l AS (SELECT DISTINCT topic, group_id, "partition", until_offset, run_no, batch_id, saved_at FROM offset_ledger),
w AS (
    SELECT *, coalesce(until_offset - lag(until_offset) OVER (
        PARTITION BY topic, group_id, "partition" ORDER BY run_no, batch_id), 0) AS moved
    FROM l
)
SELECT topic, group_id, run_no, batch_id, count(*) AS partitions, max(saved_at) AS saved_at,
    CAST(sum(moved) AS BIGINT) AS advanced
FROM w GROUP BY ALL
"""
