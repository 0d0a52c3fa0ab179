"""Reference SQL (DuckDB dialect) stating what the change-feed queries return.

Queries that return row payloads as JSON text compare as parsed JSON (key
order and number formatting are free), so the tests normalise those columns.
"""

CANAL_BASE = """
WITH rec AS (
    SELECT DISTINCT topic, "partition", "offset", value, append_time FROM change_log
), obj AS (
    SELECT *, CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_obj
    FROM rec
), m AS (
    SELECT *,
        CASE WHEN is_obj THEN json_extract_string(value, '$.type') END AS type,
        CASE WHEN is_obj THEN json_extract_string(value, '$.table') END AS tbl,
        CASE WHEN is_obj THEN json_type(value, '$.table') END AS tbl_type,
        CASE WHEN is_obj AND json_type(value, '$.data') = 'ARRAY'
             THEN json_extract(value, '$.data[*]') END AS arr,
        CASE WHEN is_obj THEN CAST(json_extract_string(value, '$.isDdl') AS BOOLEAN) END AS is_ddl,
        CASE WHEN is_obj THEN TRY_CAST(json_extract_string(value, '$.es') AS BIGINT) END AS es
    FROM obj
), tagged AS (
    SELECT *,
        CASE WHEN NOT is_obj THEN 'malformed'
             WHEN type = 'INSERT' AND tbl IS NULL THEN 'no_table'
             WHEN type = 'INSERT' AND arr IS NULL THEN 'null_data'
             WHEN type = 'INSERT' AND list_contains(list_transform(arr, lambda x: json_type(x)), 'NULL')
                 THEN 'null_row'
        END AS reason
    FROM m
), elems AS (
    SELECT "partition", "offset", type, tbl, reason, i AS pos, arr[i + 1] AS elem
    FROM (SELECT *, unnest(range(len(arr))) AS i FROM tagged WHERE arr IS NOT NULL)
)
"""

PARSE_CANAL = CANAL_BASE + """
SELECT "partition", "offset", type, tbl AS "table", CAST(len(arr) AS INTEGER) AS data_size, is_ddl
FROM m WHERE is_obj
"""

FILTER_INSERTS = CANAL_BASE + """
SELECT "partition", "offset", tbl AS "table" FROM m WHERE is_obj AND type = 'INSERT'
"""

EXPLODE_ROWS = CANAL_BASE + """
SELECT "partition", "offset", CAST(pos AS INTEGER) AS pos,
    CASE WHEN json_type(elem) = 'NULL' THEN NULL ELSE CAST(elem AS VARCHAR) END AS value
FROM elems WHERE type = 'INSERT'
"""

CANAL_REJECTS = CANAL_BASE + """
SELECT "partition", "offset", reason, value FROM tagged WHERE reason IS NOT NULL
"""

CANAL_ROUTED_ROWS = CANAL_BASE + """
SELECT "partition", "offset", CAST(pos AS INTEGER) AS pos, 'ods_' || tbl AS topic,
    CAST(elem AS VARCHAR) AS value
FROM elems WHERE type = 'INSERT' AND reason IS NULL
"""

ROUTE_NAME = CANAL_BASE + """
SELECT tbl AS "table", 'ods_' || tbl AS topic, count(*) AS messages
FROM m WHERE is_obj AND type = 'INSERT' AND tbl IS NOT NULL
GROUP BY tbl
"""

WRITE_COUNTS = CANAL_BASE + """
SELECT 'ods_' || tbl AS topic, count(*) AS rows
FROM elems WHERE type = 'INSERT' AND reason IS NULL
GROUP BY 1
"""


def canal_table_snapshot(table: str) -> str:
    """Reference SQL for the current rows of one Canal source table."""
    return CANAL_BASE + f"""
, ch AS (
    SELECT json_extract_string(elem, '$.id') AS id, "partition", "offset", pos, type,
        CAST(elem AS VARCHAR) AS value
    FROM elems
    WHERE type IN ('INSERT', 'UPDATE', 'DELETE') AND tbl = '{table}' AND reason IS NULL
      AND json_type(elem) <> 'NULL'
)
SELECT id, "partition", "offset", value FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY "partition" DESC, "offset" DESC, pos DESC) AS rn
    FROM ch WHERE id IS NOT NULL
) WHERE rn = 1 AND type <> 'DELETE'
"""


CANAL_TABLE_SNAPSHOT = canal_table_snapshot("order_info")

PROVINCE_DIMENSION = f"""
SELECT CAST(json_extract_string(value, '$.id') AS BIGINT) AS id,
    json_extract_string(value, '$.name') AS name,
    json_extract_string(value, '$.region_id') AS region_id,
    json_extract_string(value, '$.area_code') AS area_code,
    json_extract_string(value, '$.iso_code') AS iso_code
FROM ({canal_table_snapshot("base_province")})
"""

MAXWELL_BASE = """
WITH rec AS (
    SELECT DISTINCT topic, "partition", "offset", value, append_time FROM maxwell_log
), obj AS (
    SELECT *, CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_obj
    FROM rec
), m AS (
    SELECT *,
        CASE WHEN is_obj THEN json_extract_string(value, '$.type') END AS type,
        CASE WHEN is_obj THEN json_extract_string(value, '$.table') END AS tbl,
        CASE WHEN is_obj THEN json_type(value, '$.table') END AS tbl_type,
        CASE WHEN is_obj AND json_type(value, '$.data') = 'OBJECT'
             THEN json_extract(value, '$.data') END AS row,
        CASE WHEN is_obj THEN TRY_CAST(json_extract_string(value, '$.ts') AS BIGINT) * 1000 END AS commit_ms
    FROM obj
), tagged AS (
    SELECT *,
        CASE WHEN NOT is_obj THEN 'malformed'
             WHEN type IN ('insert', 'bootstrap-insert') AND coalesce(tbl_type, '') <> 'VARCHAR' THEN 'no_table'
             WHEN type IN ('insert', 'bootstrap-insert') AND row IS NULL THEN 'no_data'
        END AS reason
    FROM m
)
"""

MAXWELL_PARSE_ROUTE = MAXWELL_BASE + """
SELECT "partition", "offset", 'ods_' || tbl AS topic, CAST(row AS VARCHAR) AS value
FROM tagged WHERE type IN ('insert', 'bootstrap-insert') AND reason IS NULL
"""

MAXWELL_REJECTS = MAXWELL_BASE + """
SELECT "partition", "offset", reason, value FROM tagged WHERE reason IS NOT NULL
"""


def maxwell_table_snapshot(table: str) -> str:
    """Reference SQL for the current rows of one Maxwell source table."""
    return MAXWELL_BASE + f"""
, ch AS (
    SELECT CAST(json_extract_string(row, '$.id') AS BIGINT) AS id, "partition", "offset", type,
        CAST(row AS VARCHAR) AS value
    FROM tagged
    WHERE is_obj AND type IN ('insert', 'bootstrap-insert', 'update', 'delete') AND tbl = '{table}'
      AND row IS NOT NULL
)
SELECT id, "partition", "offset", value FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY "partition" DESC, "offset" DESC) AS rn
    FROM ch WHERE id IS NOT NULL
) WHERE rn = 1 AND type <> 'delete'
"""


MAXWELL_TABLE_SNAPSHOT = maxwell_table_snapshot("cart_info")

_STATS = """
, stats AS (
    SELECT topic AS feed, tbl AS "table", type, es AS commit_ms,
        coalesce(len(arr), 0) AS rows, append_time
    FROM cm WHERE is_obj AND tbl IS NOT NULL
    UNION ALL
    SELECT topic, tbl, type, commit_ms, CASE WHEN row IS NOT NULL THEN 1 ELSE 0 END, append_time
    FROM mm WHERE is_obj AND tbl IS NOT NULL
)
"""

def _both_feeds(tail: str) -> str:
    canal = CANAL_BASE + " SELECT * FROM m"
    maxwell = MAXWELL_BASE + " SELECT * FROM m"
    return f"WITH cm AS ({canal}), mm AS ({maxwell})" + _STATS + tail


CDC_MESSAGE_COUNTS = _both_feeds("""
SELECT feed, "table", type,
    CASE WHEN commit_ms IS NOT NULL THEN strftime(epoch_ms(commit_ms), '%Y-%m-%d') END AS day,
    count(*) AS messages, CAST(sum(rows) AS BIGINT) AS rows
FROM stats GROUP BY ALL
""")

CDC_DELIVERY_DELAY = _both_feeds("""
SELECT feed, "table", strftime(epoch_ms(commit_ms), '%Y-%m-%d') AS day, count(*) AS messages,
    max(epoch_us(append_time) // 1000 - commit_ms) AS max_delay_ms,
    CAST(sum(epoch_us(append_time) // 1000 - commit_ms) AS BIGINT) AS total_delay_ms
FROM stats WHERE commit_ms IS NOT NULL GROUP BY ALL
""")

CDC_QUALITY_REPORT = f"""
WITH c AS ({CANAL_BASE} SELECT topic AS feed, append_time,
        CASE WHEN reason IS NOT NULL THEN reason WHEN type = 'INSERT' THEN 'routed' ELSE 'skipped' END AS outcome
    FROM tagged),
mx AS ({MAXWELL_BASE} SELECT topic AS feed, append_time,
        CASE WHEN reason IS NOT NULL THEN reason
             WHEN type IN ('insert', 'bootstrap-insert') THEN 'routed' ELSE 'skipped' END AS outcome
    FROM tagged)
SELECT feed, strftime(make_timestamp(epoch_us(append_time)), '%Y-%m-%d') AS arrival_day, outcome,
    count(*) AS messages
FROM (SELECT * FROM c UNION ALL SELECT * FROM mx)
GROUP BY ALL
"""
