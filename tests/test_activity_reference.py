"""Event queries compared with their DuckDB reference SQL."""

import pytest

from rillet.plans import activity as A
from rillet.plans.activity import reference_sql as R

from .compare import assert_same

CASES = [
    (A.parse_events, R.PARSE_EVENTS),
    (A.event_rejects, R.EVENT_REJECTS),
    (A.extract_fields, R.EXTRACT_FIELDS),
    (A.event_day_hour, R.EVENT_DAY_HOUR),
    (A.project_dau, R.PROJECT_DAU),
    (A.first_seen_per_day, R.FIRST_SEEN_PER_DAY),
    (A.device_day_rows, R.DEVICE_DAY_ROWS),
    (A.daily_index_name, R.DAILY_INDEX_NAME),
    (A.dau_count_by_day, R.DAU_COUNT_BY_DAY),
    (A.dau_count_by_day_hour, R.DAU_COUNT_BY_DAY_HOUR),
    (A.dau_count_by_area_hour, R.DAU_COUNT_BY_AREA_HOUR),
    (A.dau_count_by_channel, R.DAU_COUNT_BY_CHANNEL),
    (A.dau_count_by_version, R.DAU_COUNT_BY_VERSION),
    (A.dau_by_province, R.DAU_BY_PROVINCE),
    (A.daily_active_users, R.DAILY_ACTIVE_USERS),
    (A.new_devices_per_day, R.NEW_DEVICES_PER_DAY),
    (A.next_day_device_retention, R.NEXT_DAY_DEVICE_RETENTION),
    (A.rolling_seven_day_active_devices, R.ROLLING_SEVEN_DAY_ACTIVE_DEVICES),
    (A.events_per_device_day, R.EVENTS_PER_DEVICE_DAY),
    (A.top_devices_by_events, R.TOP_DEVICES_BY_EVENTS),
    (A.event_lateness_by_day, R.EVENT_LATENESS_BY_DAY),
    (A.event_quality_report, R.EVENT_QUALITY_REPORT),
    (A.resent_events, R.RESENT_EVENTS),
    (A.duplicate_record_report, R.DUPLICATE_RECORD_REPORT),
    (A.row_to_json, R.ROW_TO_JSON),
    (A.dau_index_documents, R.DAU_INDEX_DOCUMENTS),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, query, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(query(spark, tables_dir), tables_dir, sql)
