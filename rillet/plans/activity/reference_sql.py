"""Reference SQL (DuckDB dialect) stating what the event queries return.

Each constant is a complete query over the landed tables registered as views
under their table names. The tests run them with DuckDB and compare with the
Spark results; they are independent of the Spark code path (the JSON is
parsed by DuckDB's own functions).
"""

# Valid events and rejects of the app event topic. ``tagged`` holds one row
# per record with its reject reason (null when valid); ``ev`` the valid ones.
EVENT_BASE = """
WITH rec AS (
    SELECT DISTINCT "partition", "offset", value, append_time FROM event_log
), obj AS (
    SELECT *, CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_obj
    FROM rec
), fld AS (
    SELECT *,
        CASE WHEN is_obj THEN json_type(value, '$.ts') END AS ts_type,
        CASE WHEN is_obj THEN json_extract_string(value, '$.ts') END AS ts_text,
        CASE WHEN is_obj THEN json_extract_string(value, '$.common.mid') END AS mid,
        CASE WHEN is_obj THEN json_extract_string(value, '$.common.uid') END AS uid,
        CASE WHEN is_obj THEN json_extract_string(value, '$.common.ar') END AS ar,
        CASE WHEN is_obj THEN json_extract_string(value, '$.common.ch') END AS ch,
        CASE WHEN is_obj THEN json_extract_string(value, '$.common.vc') END AS vc
    FROM obj
), chk AS (
    SELECT *,
        coalesce(ts_type IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'VARCHAR')
                 AND regexp_full_match(ts_text, '-?[0-9]+'), false) AS ts_int,
        TRY_CAST(ts_text AS HUGEINT) AS ts_big
    FROM fld
), tagged AS (
    SELECT *,
        CASE WHEN NOT is_obj THEN 'malformed'
             WHEN NOT ts_int THEN 'no_ts'
             WHEN ts_big IS NULL OR ts_big < 0 OR ts_big >= 253402300800000 THEN 'ts_out_of_range'
             WHEN mid IS NULL THEN 'no_mid'
        END AS reason
    FROM chk
), ev AS (
    SELECT "partition", "offset", mid, uid, ar, ch, vc, CAST(ts_big AS BIGINT) AS ts,
        strftime(epoch_ms(CAST(ts_big AS BIGINT)), '%Y-%m-%d') AS dt,
        strftime(epoch_ms(CAST(ts_big AS BIGINT)), '%H') AS hr,
        append_time, value
    FROM tagged WHERE reason IS NULL
), base AS (
    SELECT mid, uid, ar, ch, vc, dt, hr, '00' AS mi, ts FROM ev
    QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY ts, "partition", "offset") = 1
)
"""

PARSE_EVENTS = EVENT_BASE + """
SELECT "partition", "offset", mid, uid, ar, ch, vc, ts FROM ev
"""

EVENT_REJECTS = EVENT_BASE + """
SELECT "partition", "offset", reason, value FROM tagged WHERE reason IS NOT NULL
"""

EXTRACT_FIELDS = EVENT_BASE + """
SELECT "partition", "offset",
    json_extract_string(value, '$.common.mid') AS mid,
    json_extract_string(value, '$.common.uid') AS uid,
    json_extract_string(value, '$.common.ar') AS ar,
    json_extract_string(value, '$.common.ch') AS ch,
    json_extract_string(value, '$.common.vc') AS vc,
    json_extract_string(value, '$.common.is_new') AS is_new,
    json_extract_string(value, '$.page.page_id') AS page_id,
    json_extract_string(value, '$.start.entry') AS entry
FROM obj WHERE is_obj
"""

EVENT_DAY_HOUR = EVENT_BASE + """
SELECT "partition", "offset", ts, dt, hr FROM ev
"""

PROJECT_DAU = EVENT_BASE + """
SELECT "partition", "offset", mid, uid, ar, ch, vc, dt, hr, '00' AS mi, ts FROM ev
"""

FIRST_SEEN_PER_DAY = EVENT_BASE + """
SELECT dt, mid, "partition", "offset", ts FROM ev
QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY ts, "partition", "offset") = 1
"""

DEVICE_DAY_ROWS = EVENT_BASE + """
SELECT mid, uid, ar, ch, vc, dt, hr, mi, ts FROM base
"""

DAILY_INDEX_NAME = EVENT_BASE + """
SELECT dt, 'device_daily_' || replace(dt, '-', '') AS index_name, count(DISTINCT mid) AS devices
FROM ev GROUP BY dt
"""

DAU_COUNT_BY_DAY = EVENT_BASE + """
SELECT dt, count(*) AS devices FROM base GROUP BY dt
"""

DAU_COUNT_BY_DAY_HOUR = EVENT_BASE + """
SELECT dt, hr, count(*) AS devices FROM base GROUP BY dt, hr
"""

DAU_COUNT_BY_AREA_HOUR = EVENT_BASE + """
SELECT dt, ar, hr, count(*) AS devices FROM base GROUP BY dt, ar, hr
"""

DAU_COUNT_BY_CHANNEL = EVENT_BASE + """
SELECT dt, ch, count(*) AS devices FROM base GROUP BY dt, ch
"""

DAU_COUNT_BY_VERSION = EVENT_BASE + """
SELECT dt, vc, count(*) AS devices FROM base GROUP BY dt, vc
"""

DAU_BY_PROVINCE = EVENT_BASE + """
SELECT b.dt, p.id AS province_id, p.name AS province_name, count(*) AS devices
FROM base b LEFT JOIN province_snapshot p ON b.ar = p.area_code
GROUP BY b.dt, p.id, p.name
"""

DAILY_ACTIVE_USERS = EVENT_BASE + """
SELECT dt, count(DISTINCT uid) AS users, count(DISTINCT mid) AS devices FROM ev GROUP BY dt
"""

NEW_DEVICES_PER_DAY = EVENT_BASE + """
, firsts AS (SELECT mid, min(dt) AS first_dt FROM ev GROUP BY mid)
SELECT d.dt, count(f.mid) AS new_devices
FROM (SELECT DISTINCT dt FROM ev) d LEFT JOIN firsts f ON f.first_dt = d.dt
GROUP BY d.dt
"""

NEXT_DAY_DEVICE_RETENTION = EVENT_BASE + """
, act AS (SELECT DISTINCT CAST(dt AS DATE) AS d, mid FROM ev)
SELECT CAST(a.d AS VARCHAR) AS dt, count(*) AS devices, count(b.mid) AS retained,
    count(b.mid) / count(*) AS rate
FROM act a LEFT JOIN act b ON b.mid = a.mid AND b.d = a.d + 1
WHERE a.d + 1 IN (SELECT d FROM act)
GROUP BY a.d
"""

ROLLING_SEVEN_DAY_ACTIVE_DEVICES = EVENT_BASE + """
, act AS (SELECT DISTINCT CAST(dt AS DATE) AS d, mid FROM ev)
SELECT CAST(e.d AS VARCHAR) AS dt, count(DISTINCT a.mid) AS devices_7d
FROM (SELECT DISTINCT d FROM act) e JOIN act a ON a.d BETWEEN e.d - 6 AND e.d
GROUP BY e.d
"""

EVENTS_PER_DEVICE_DAY = EVENT_BASE + """
SELECT dt, mid, count(*) AS events, min(ts) AS first_ts, max(ts) AS last_ts FROM ev GROUP BY dt, mid
"""

TOP_DEVICES_BY_EVENTS = EVENT_BASE + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, mid) AS INTEGER) AS rank, mid, count(*) AS events
FROM ev GROUP BY mid
QUALIFY rank <= 10
"""

EVENT_LATENESS_BY_DAY = EVENT_BASE + """
, d AS (SELECT dt, epoch_us(append_time) // 1000 - ts AS delay_ms FROM ev)
SELECT dt, count(*) AS events, count(*) FILTER (WHERE delay_ms > 3600000) AS late_events,
    max(delay_ms) AS max_delay_ms
FROM d GROUP BY dt
"""

EVENT_QUALITY_REPORT = EVENT_BASE + """
SELECT strftime(make_timestamp(epoch_us(append_time)), '%Y-%m-%d') AS arrival_day,
    count(*) AS records,
    count(*) FILTER (WHERE reason IS NULL) AS valid,
    count(*) FILTER (WHERE reason = 'malformed') AS malformed,
    count(*) FILTER (WHERE reason = 'no_ts') AS no_ts,
    count(*) FILTER (WHERE reason = 'ts_out_of_range') AS ts_out_of_range,
    count(*) FILTER (WHERE reason = 'no_mid') AS no_mid
FROM tagged GROUP BY 1
"""

RESENT_EVENTS = EVENT_BASE + """
, g AS (
    SELECT *, count(*) OVER (PARTITION BY value) AS copies,
        row_number() OVER (PARTITION BY value ORDER BY append_time, "partition", "offset") AS rn
    FROM tagged
)
SELECT "partition" AS first_partition, "offset" AS first_offset, copies,
    CASE WHEN reason IS NULL THEN mid END AS mid
FROM g WHERE rn = 1 AND copies >= 2
"""

DUPLICATE_RECORD_REPORT = """
WITH r AS (
    SELECT topic, "partition", "offset" FROM event_log
    UNION ALL SELECT topic, "partition", "offset" FROM change_log
    UNION ALL SELECT topic, "partition", "offset" FROM maxwell_log
)
SELECT topic, "partition", count(*) AS landed_rows, count(DISTINCT "offset") AS records,
    count(*) - count(DISTINCT "offset") AS repeated_rows
FROM r GROUP BY topic, "partition"
"""

ROW_TO_JSON = EVENT_BASE + """
SELECT dt, mid, CAST(json_object('mid', mid, 'uid', uid, 'ar', ar, 'ch', ch, 'vc', vc,
    'dt', dt, 'hr', hr, 'mi', mi, 'ts', ts) AS VARCHAR) AS body
FROM base
"""

DAU_INDEX_DOCUMENTS = EVENT_BASE + """
SELECT 'device_daily_' || replace(dt, '-', '') AS index_name, dt || ':' || mid AS doc_id,
    CAST(json_object('mid', mid, 'uid', uid, 'ar', ar, 'ch', ch, 'vc', vc,
        'dt', dt, 'hr', hr, 'mi', mi, 'ts', ts) AS VARCHAR) AS body
FROM base
"""
