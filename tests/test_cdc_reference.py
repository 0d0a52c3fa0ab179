"""Change-feed queries compared with their DuckDB reference SQL."""

import pytest

from rillet.plans import cdc as C
from rillet.plans.cdc import reference_sql as R

from .compare import assert_same

CASES = [
    (C.parse_canal, R.PARSE_CANAL, ()),
    (C.filter_inserts, R.FILTER_INSERTS, ()),
    (C.explode_rows, R.EXPLODE_ROWS, ("value",)),
    (C.canal_rejects, R.CANAL_REJECTS, ()),
    (C.canal_routed_rows, R.CANAL_ROUTED_ROWS, ("value",)),
    (C.route_name, R.ROUTE_NAME, ()),
    (C.canal_table_snapshot, R.CANAL_TABLE_SNAPSHOT, ("value",)),
    (C.province_dimension, R.PROVINCE_DIMENSION, ()),
    (C.maxwell_parse_route, R.MAXWELL_PARSE_ROUTE, ("value",)),
    (C.maxwell_rejects, R.MAXWELL_REJECTS, ()),
    (C.maxwell_table_snapshot, R.MAXWELL_TABLE_SNAPSHOT, ("value",)),
    (C.cdc_message_counts, R.CDC_MESSAGE_COUNTS, ()),
    (C.cdc_delivery_delay, R.CDC_DELIVERY_DELAY, ()),
    (C.cdc_quality_report, R.CDC_QUALITY_REPORT, ()),
]


@pytest.mark.parametrize("query,sql,json_cols", CASES, ids=[q.__name__ for q, _, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, query, sql, json_cols):
    tables_dir = request.getfixturevalue(which)
    assert_same(query(spark, tables_dir), tables_dir, sql, json_cols)


def test_other_snapshot_tables(spark, odd):
    for table in ["payment_info", "base_province", "user_info"]:
        assert_same(C.canal_table_snapshot(spark, odd, table), odd, R.canal_table_snapshot(table), ("value",))
    for table in ["favor_info", "user_address"]:
        assert_same(C.maxwell_table_snapshot(spark, odd, table), odd, R.maxwell_table_snapshot(table), ("value",))
