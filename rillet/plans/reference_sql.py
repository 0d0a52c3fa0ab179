"""Reference SQL (DuckDB dialect) for the jobs and streams whose result is fixed.

Each constant states what the stored result holds after the job (or the
stream, however it is split into micro-batches) has run over the whole
landed tables.
"""

from rillet.plans.activity.reference_sql import DAU_COUNT_BY_DAY, DEVICE_DAY_ROWS, EVENT_BASE

# Raw Maxwell records landed once each, unchanged.
MAXWELL_INGEST_JOB = """
SELECT DISTINCT topic, "partition", "offset", key, value FROM maxwell_log
"""

# The document index after every write: latest seq per doc_id replaces the
# stored document whole; untouched documents keep their fields.
KEYED_UPSERT = """
WITH w AS (
    SELECT DISTINCT doc_id, seq, index_name, id, movie_name, name FROM doc_writes
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY seq DESC) = 1
)
SELECT coalesce(w.doc_id, s.doc_id) AS doc_id,
    CASE WHEN w.doc_id IS NOT NULL THEN w.index_name ELSE s.index_name END AS index_name,
    CASE WHEN w.doc_id IS NOT NULL THEN w.id ELSE s.id END AS id,
    CASE WHEN w.doc_id IS NOT NULL THEN w.movie_name ELSE s.movie_name END AS movie_name,
    CASE WHEN w.doc_id IS NOT NULL THEN w.name ELSE s.name END AS name,
    w.seq AS last_seq
FROM doc_store s FULL OUTER JOIN w ON s.doc_id = w.doc_id
"""

DOC_INDEX_STREAM_UPSERT = KEYED_UPSERT

# Without a day range the backfill recomputes every event day.
DAILY_ACTIVE_DEVICES_BACKFILL = DEVICE_DAY_ROWS

DAU_COUNT_STREAMING = DAU_COUNT_BY_DAY

HOURLY_ACTIVE_DEVICES_WINDOW = EVENT_BASE + """
SELECT time_bucket(INTERVAL 1 HOUR, epoch_ms(ts)) AS window_start,
    time_bucket(INTERVAL 1 HOUR, epoch_ms(ts)) + INTERVAL 1 HOUR AS window_end,
    count(DISTINCT mid) AS devices
FROM ev GROUP BY 1, 2
"""
