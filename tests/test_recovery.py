"""Crashes, late arrivals and wild timestamps lose and repeat nothing.

All records here are made up for the tests.
"""

import json
import os

import pytest
from pyspark.sql import functions as F

from rillet.operators import offsets
from rillet.plans import cdc, jobs, ledger, streams
from rillet.sinks.keyed import KeyedBatches, merge_snapshot
from rillet.sinks.ledger import LedgerStore
from rillet.sources.topics import RECORD_COLUMNS, RECORD_SCHEMA

from .compare import crash_before_save, rows_of

LANDED = ["topic", "partition", "offset", "key", "value"]


def write_topic(spark, path, topic, values, partition=0):
    """Land ``{offset: value}`` as one topic table."""
    rows = [(topic, partition, o, None, v if isinstance(v, str) else json.dumps(v)) for o, v in values.items()]
    frame = spark.createDataFrame(rows, "topic string, partition int, offset long, key string, value string")
    frame = frame.withColumn("append_time", F.timestamp_seconds(F.lit(1_710_000_000) + F.col("offset") * 60))
    frame.select(*RECORD_COLUMNS).coalesce(1).write.mode("append").parquet(path)
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def insert(table, key):
    return {"type": "INSERT", "table": table, "data": [{"id": str(key)}], "es": 1_710_000_000_000, "isDdl": False}


def crash(job, **args):
    with pytest.raises(RuntimeError, match="simulated"):
        crash_before_save(job).run(**args)


@pytest.mark.parametrize("stop", [{0: 2}, {0: 0}, {0: 6}], ids=["smaller", "empty", "in a gap"])
def test_restart_after_crash_with_another_range(spark, scratch, stop):
    values = {0: insert("a", 0), 1: insert("b", 1), 2: insert("a", 2), 3: "{broken", 9: insert("c", 9)}
    records = write_topic(spark, f"{scratch}/change_log.parquet", "shop", values)
    router = lambda: jobs.CanalRouter(spark, records, f"{scratch}/router")
    lander = lambda: jobs.RawLander(spark, records, f"{scratch}/lander", "lander", LANDED, jobs.LANDED_SCHEMA)
    for job in (router, lander):
        crash(job())
        job().run(stop=stop)
        job().run()
    assert sorted(r.offset for r in router().routed().collect()) == [0, 1, 2, 9]
    assert [r.offset for r in router().rejects().collect()] == [3]
    assert sorted(r.offset for r in lander().landed().collect()) == [0, 1, 2, 3, 9]


def test_saves_of_two_topics_in_one_group_coexist(spark, scratch):
    store = LedgerStore(spark, f"{scratch}/ledger")
    schema = "topic string, group_id string, partition int, until_offset long, run_no long, batch_id long"
    for topic, offset in [("t1", 5), ("t2", 7), ("t2", 8)]:
        store.save(spark.createDataFrame([(topic, "g", 0, offset, 0, 0)], schema))
    assert sorted((r.topic, r.until_offset) for r in store.read().collect()) == [("t1", 5), ("t2", 8)]


def test_stream_keeps_records_that_land_late(spark, scratch):
    path = f"{scratch}/event_log.parquet"
    write_topic(spark, path, "events", {5_000: "new"})
    write_topic(spark, path, "events", {1: "old", 5_000: "new"})
    os.mkdir(f"{scratch}/out")
    got = ledger.topic_scan(spark, scratch, streaming=True, out_dir=f"{scratch}/out")
    assert rows_of(got) == rows_of(ledger.topic_scan(spark, scratch)) and got.count() == 2


def event(mid, ts):
    return {"common": {"mid": mid}, "start": {}, "ts": ts}


def test_backfill_empties_days_without_events(spark, scratch):
    day = 86_400_000
    first = write_topic(spark, f"{scratch}/one/event_log.parquet", "events", {0: event("a", 0), 1: event("a", day)})
    write_topic(spark, f"{scratch}/two/event_log.parquet", "events", {0: event("b", 0)})
    job = jobs.DeviceDayJob(spark, f"{scratch}/days")
    job.run(first)
    got = jobs.daily_active_devices_backfill(spark, f"{scratch}/two", "1970-01-01", "1970-01-02", out_dir=f"{scratch}/days")
    assert [(r.mid, r.dt) for r in got.collect()] == [("b", "1970-01-01")]


def test_hourly_windows_reach_the_year_3000(spark, scratch):
    late = 32_503_680_000_000
    write_topic(spark, f"{scratch}/event_log.parquet", "events", {0: event("a", late), 1: event("b", late + 1), 2: event("a", 5)})
    got = streams.hourly_active_devices_window(spark, scratch, out_dir=f"{scratch}/out")
    assert sorted(r.devices for r in got.collect()) == [1, 2]


def test_wild_commit_times_do_not_stop_the_reports(spark, scratch):
    write_topic(spark, f"{scratch}/change_log.parquet", "shop", {0: insert("a", 1), 1: insert("a", 2) | {"es": 9 * 10**18}})
    rows = {i: {"type": "insert", "table": "m", "data": {"id": i}, "ts": ts} for i, ts in enumerate([1_710_000_000, 171 * 10**16])}
    write_topic(spark, f"{scratch}/maxwell_log.parquet", "maxwell", rows)
    assert cdc.cdc_message_counts(spark, scratch).count() > 0
    assert cdc.cdc_delivery_delay(spark, scratch).count() > 0
    assert jobs.maxwell_parse_route(spark, scratch).count() == 2


def test_crash_inside_a_merge_keeps_the_snapshot(spark, scratch):
    schema = "id long, seq long, text string"
    merge = lambda rows: merge_snapshot(spark, rows, f"{scratch}/keyed", schema, "id", ["seq"])
    merge(spark.createDataFrame([(i, 0, "old") for i in range(20)], schema))
    change = spark.createDataFrame([(1, 1, "new"), (20, 1, "new")], schema)
    with pytest.raises(Exception, match="simulated"):
        merge(change.withColumn("text", F.when(F.col("id") == 20, F.raise_error(F.lit("simulated"))).otherwise("new")))
    nothing = change.where("false")
    assert {r.text for r in merge(nothing).collect()} == {"old"}
    merge(change)
    rows = merge(change.withColumn("seq", F.lit(0).cast("long"))).collect()
    assert sorted(r.id for r in rows if r.text == "new") == [1, 20] and len(rows) == 21


def test_repeated_batches_change_nothing(spark, scratch):
    schema = "id long, seq long"
    table = KeyedBatches(spark, f"{scratch}/keyed", schema, "id", ["seq"])
    assert table.rows() is None
    table.store(spark.range(1000).selectExpr("id", "0L as seq"), -1)
    for seq in (1, 2, 2, 3, 1):
        table.store(spark.createDataFrame([(seq, seq), (0, seq), (0, -1)], schema), seq)
    assert {r.id: r.seq for r in table.rows().where("seq > 0").collect()} == {0: 3, 1: 1, 2: 2, 3: 3}
    assert table.rows().count() == 1000


def test_numbers_keep_every_digit(spark, scratch):
    wide = "-" + "1234567890" * 6 + ".12345"
    quoted = '"a \\" ' + "9" * 50 + '"'
    row = '{"big":%s,"exp":12345678901234567890.5e7,"id":"1","list":[%s,1.5],"text":%s}' % (wide, wide, quoted)
    insert_text = '{"type":"INSERT","table":"a","data":[%s],"es":1710000000000}' % row
    write_topic(spark, f"{scratch}/change_log.parquet", "shop", {0: insert_text})
    write_topic(spark, f"{scratch}/maxwell_log.parquet", "m", {0: '{"type":"insert","table":"a","data":%s,"ts":1}' % row})
    routed = [q(spark, scratch).first().value for q in (cdc.explode_rows, cdc.canal_routed_rows, jobs.maxwell_parse_route)]
    assert routed == [row] * 3


def test_hot_source_rows_and_start_positions(spark, scratch):
    update = {"type": "UPDATE", "table": "a", "data": [{"id": "1"}, {"id": 1}, {"id": None}, None]}
    values = {0: insert("a", 1), 1: update, 2: update | {"type": "DELETE", "data": [{"id": "2"}]}, 3: update | {"type": "update"}}
    records = write_topic(spark, f"{scratch}/change_log.parquet", "shop", values)
    write_topic(spark, f"{scratch}/change_log.parquet", "shop", {1: update})
    got = cdc.canal_change_counts_by_key(spark, scratch).collect()
    assert sorted(tuple(r) for r in got) == [("a", "1", 2, 0), ("a", "2", 0, 1)]

    schema = "topic string, group_id string, partition int, until_offset long, run_no long, batch_id long"
    saves = spark.createDataFrame([("shop", "g", 1, 9, 0, 5), ("shop", "g", 1, 4, 1, 0)], schema)
    starts = offsets.start_positions(records, saves).collect()
    assert [(r.group_id, json.loads(r.start_positions)) for r in starts] == [("g", {"shop": {"0": -2, "1": 4}})]
