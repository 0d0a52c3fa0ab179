"""Row history, wide orders and sales against plain Python over the raw messages."""

import json
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest
from pyspark.sql import functions as F

from rillet.operators.cdc import canal_changes as spark_changes
from rillet.operators.history import row_versions
from rillet.operators.joins import join_hot_keys
from rillet.plans import cdc, shop
from rillet.sources.topics import read_records

from .compare import rows_of
from .messages import canal_changes, current_rows


def money(text):
    try:
        return None if text is None else Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
    except InvalidOperation:
        return None


def versions(tables_dir, table):
    changes = defaultdict(list)
    for name, kind, place, es, row in canal_changes(tables_dir):
        if name == table and row.get("id") is not None:
            changes[row["id"]].append((kind, place, es))
    out = []
    for key, rows in changes.items():
        version = 0
        for (kind, place, es), after in zip(rows, [*rows[1:], None]):
            if kind != "DELETE":
                version += 1
                out.append((key, version, *place, es, after and after[2], after is None))
    return sorted(out)


@pytest.mark.parametrize("table, stretch", [("order_info", 1_000_000), ("order_info", 7), ("comment_info", 100)])
def test_history(spark, odd, table, stretch):
    """Short stretches give the same versions as one."""
    got = row_versions(spark_changes(read_records(spark, odd, "change_log"), table), stretch).drop("value")
    assert sorted(tuple(r) for r in got.collect()) == versions(odd, table)


def test_current_versions_are_the_snapshot(spark, odd):
    history = shop.canal_table_history(spark, odd)
    current = history.where("is_current").select("id", "partition", "offset", "value")
    assert rows_of(current, ("value",)) == rows_of(cdc.canal_table_snapshot(spark, odd), ("value",))
    value = json.loads(history.first().value)
    assert "id" in value


def test_wide_orders(spark, odd):
    orders, buyers, provinces = (current_rows(odd, t) for t in ("order_info", "user_info", "base_province"))
    want = {}
    for key, line in current_rows(odd, "order_detail").items():
        order = orders.get(line.get("order_id"), {})
        buyer, province = buyers.get(order.get("user_id"), {}), provinces.get(order.get("province_id"), {})
        want[key] = (
            line.get("order_id"), line.get("sku_id"), line.get("sku_name"), money(line.get("order_price")), int(line["sku_num"]) if line.get("sku_num") else None,
            order.get("order_status"), money(order.get("total_amount")), order.get("user_id"), order.get("province_id"), order.get("create_time"),
            buyer.get("user_level"), province.get("name"),
        )
    got = {r[0]: tuple(r)[1:] for r in shop.order_wide_job(spark, odd).collect()}
    assert got == want and any(r[-2] for r in got.values())


def test_sales(spark, odd):
    provinces = current_rows(odd, "base_province")
    want = defaultdict(lambda: [0, Decimal(0)])
    for order in current_rows(odd, "order_info").values():
        group = want[(order.get("create_time") or "")[:10] or None, order.get("province_id")]
        group[0] += 1
        group[1] += money(order.get("total_amount")) or 0
    got = {(r.day, r.province_id): (r.province_name, r.orders, r.amount) for r in shop.daily_sales_by_province(spark, odd).collect()}
    assert got == {k: (provinces.get(k[1], {}).get("name"), *v) for k, v in want.items()}


def test_join_of_hot_keys(spark):
    fact = spark.range(3000).select("id", F.when(F.col("id") < 1000, "hot").when(F.col("id") < 1500, None).otherwise(F.col("id").cast("string")).alias("k"))
    dim = spark.createDataFrame([("hot", 1), ("1700", 2), ("unused", 3)], "k string, v int")
    got = join_hot_keys(fact, dim, "k", hot_rows=100, parts=8)
    assert sorted(map(str, got.select("id", "k", "v").collect())) == sorted(map(str, fact.join(dim, "k", "left").select("id", "k", "v").collect()))
