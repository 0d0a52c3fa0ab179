"""Jobs that write: idempotent reruns, partial backfills, stop and resume."""

import os

from pyspark.sql import functions as F

from rillet.operators import offsets
from rillet.plans import cdc as C
from rillet.plans import jobs as J
from rillet.plans import ledger as L
from rillet.plans.activity import reference_sql as AR
from rillet.plans.cdc import reference_sql as CR
from rillet.plans import reference_sql as PR
from rillet.sources.topics import distinct_records, read_records, read_table

from .compare import assert_same, crash_before_save, rows_of, sql_rows


def test_device_day_job_matches_reference_and_rerun_changes_nothing(spark, odd, scratch):
    out = os.path.join(scratch, "dau")
    first = J.daily_active_devices_job(spark, odd, out_dir=out)
    assert_same(first, odd, AR.DEVICE_DAY_ROWS)
    before = rows_of(first)
    again = J.daily_active_devices_job(spark, odd, out_dir=out)
    assert rows_of(again) == before
    job = J.DeviceDayJob(spark, out)
    assert_same(job.rejects(), odd, AR.EVENT_REJECTS)
    report = {r.dt: (r.index_name, r.rows) for r in job.report().collect()}
    per_day = {r[0]: r[1] for r in sql_rows(odd, AR.DAU_COUNT_BY_DAY)}
    assert {d: n for d, (_, n) in report.items()} == per_day
    assert all(name == "device_daily_" + d.replace("-", "") for d, (name, _) in report.items())


def test_backfill_replaces_only_days_in_range(spark, odd, scratch):
    out = os.path.join(scratch, "backfill")
    records = read_records(spark, odd, "event_log")
    job = J.DeviceDayJob(spark, out)
    # Start from a table built from early arrivals only.
    job.run(records.where(F.col("append_time") < F.lit("2024-03-10").cast("timestamp")))
    before = {r for r in rows_of(job.table())}
    lo, hi = "2024-03-07", "2024-03-08"
    job.run(records, (lo, hi))
    after = set(rows_of(job.table()))
    want_range = {r for r in sql_rows(odd, AR.DEVICE_DAY_ROWS) if lo <= r[5] <= hi}
    assert {r for r in after if lo <= r[5] <= hi} == want_range
    assert {r for r in after if not lo <= r[5] <= hi} == {r for r in before if not lo <= r[5] <= hi}
    job.run(records, (lo, hi))
    assert set(rows_of(job.table())) == after


def test_bulk_sink_writes_each_batch_once(spark, odd, scratch):
    out = os.path.join(scratch, "bulk")
    first = J.daily_bulk_sink(spark, odd, batch_id=3, out_dir=out)
    assert_same(first, odd, AR.DEVICE_DAY_ROWS)
    again = J.daily_bulk_sink(spark, odd, batch_id=3, out_dir=out)
    assert_same(again, odd, AR.DEVICE_DAY_ROWS)
    empty = spark.createDataFrame([], J.DAU_SCHEMA)
    from rillet.sinks.files import append_batch_by_day

    append_batch_by_day(empty, out + "/device_days", 4)
    stored = spark.read.schema(J.DAU_SCHEMA).parquet(out + "/device_days").select(*J.DAU_COLUMNS)
    assert_same(stored, odd, AR.DEVICE_DAY_ROWS)


def test_canal_router_matches_reference(spark, odd, scratch):
    routed = J.canal_routing_job(spark, odd, out_dir=os.path.join(scratch, "router"))
    assert_same(routed, odd, CR.CANAL_ROUTED_ROWS, ("value",))
    counts = {r.topic: r.rows for r in J.write_counts(spark, odd).collect()}
    assert counts == {r[0]: r[1] for r in sql_rows(odd, CR.WRITE_COUNTS)}
    written = J.CanalRouter(spark, read_records(spark, odd, "change_log"), os.path.join(scratch, "router"))
    assert sum(r.rows for r in written.batch_rows().collect()) == sum(counts.values())


def test_resume_after_stop_and_failure_equals_one_run(spark, odd, scratch):
    whole = set(rows_of(C.canal_routed_rows(spark, odd), ("value",)))
    for stop in [None, {0: 10, 3: 1_000_000}, {1: 0}]:
        out = os.path.join(scratch, f"resume-{stop and len(stop)}")
        got = rows_of(J.canal_routing_resume(spark, odd, stop=stop, out_dir=out), ("value",))
        assert len(got) == len(set(got))
        assert set(got) == whole
    records = read_records(spark, odd, "change_log", for_parsing=False)
    out = os.path.join(scratch, "resume-failure")
    J.CanalRouter(spark, records, out).run(stop=J.midpoint_stop(records))
    try:
        crash_before_save(J.CanalRouter(spark, records, out)).run()
    except RuntimeError:
        pass
    J.CanalRouter(spark, records, out).run()
    got = rows_of(J.CanalRouter(spark, records, out).routed(), ("value",))
    assert len(got) == len(set(got))
    assert set(got) == whole


def test_snapshot_merges_changes_in_increments(spark, odd, scratch):
    from rillet.operators import cdc

    records = read_records(spark, odd, "change_log", for_parsing=False)
    out = os.path.join(scratch, "snap")
    first = records.where("offset < 500")
    C.apply_changes(spark, cdc.canal_changes(first, "order_info"), "string", out)
    C.apply_changes(spark, cdc.canal_changes(records.where("offset >= 500"), "order_info"), "string", out)
    got = C.apply_changes(spark, cdc.canal_changes(first, "order_info"), "string", out)
    assert_same(got, odd, CR.CANAL_TABLE_SNAPSHOT, ("value",))


def test_catch_up_routes_each_unread_record_once_whatever_the_batch_size(spark, odd, scratch):
    records = read_records(spark, odd, "change_log")
    pos = offsets.positions(read_table(spark, odd, "offset_ledger").where("group_id = 'canal_router'"))
    starts = {r.partition: r.until_offset for r in pos.collect()}
    routed = rows_of(C.canal_routed_rows(spark, odd), ("value",))
    want = {r for r in routed if r[1] >= starts.get(r[0], -1)}
    for max_records in [7, 1000]:
        out = os.path.join(scratch, f"catch-up-{max_records}")
        got = rows_of(J.canal_catch_up_batches(spark, odd, max_records=max_records, out_dir=out), ("value",))
        assert len(got) == len(set(got))
        assert set(got) == want
    assert records.count() > 0


def test_maxwell_lander_stop_fail_resume(spark, odd, scratch):
    out = os.path.join(scratch, "maxwell")
    records = read_records(spark, odd, "maxwell_log")

    def lander():
        return J.RawLander(spark, records, out, "maxwell_lander",
                           ["topic", "partition", "offset", "key", "value"], J.LANDED_SCHEMA)

    lander().run(max_records=50, stop={0: 120, 1: 40})
    try:
        crash_before_save(lander(), 1).run(max_records=50)
    except RuntimeError:
        pass
    lander().run(max_records=500)
    got = rows_of(lander().landed())
    assert len(got) == len(set(got))
    assert got == rows_of(distinct_records(records))


def test_province_lander_gets_routed_province_rows(spark, odd, scratch):
    got = rows_of(J.province_ingest_job(spark, odd, out_dir=os.path.join(scratch, "prov")), ("value",))
    routed = [r for r in rows_of(C.canal_routed_rows(spark, odd), ("value",)) if r[3] == "ods_base_province"]
    assert got == sorted([(r[0], r[1], r[2], r[4]) for r in routed], key=lambda t: tuple(str(x) for x in t))





def test_keyed_upsert_matches_reference(spark, odd, scratch):
    assert_same(J.keyed_upsert(spark, odd, out_dir=os.path.join(scratch, "docs")), odd, PR.KEYED_UPSERT)


def test_offset_commit_twice_gives_same_ledger(spark, odd):
    a = rows_of(L.offset_commit(spark, odd, run_no=7, batch_id=1))
    b = rows_of(L.offset_commit(spark, odd, run_no=7, batch_id=1))
    assert a == b


def test_maxwell_router_job_matches_reference(spark, odd, scratch):
    routed = J.maxwell_parse_route(spark, odd, out_dir=os.path.join(scratch, "mx"))
    assert_same(routed, odd, CR.MAXWELL_PARSE_ROUTE, ("value",))


def test_index_documents_replay_replaces(spark, odd, scratch):
    out = os.path.join(scratch, "docs")
    J.dau_index_documents(spark, odd, out_dir=out)
    assert_same(J.dau_index_documents(spark, odd, out_dir=out), odd, AR.DAU_INDEX_DOCUMENTS)


def test_topic_scan_streaming_equals_batch(spark, odd, scratch):
    from rillet.plans.ledger import reference_sql as LR

    assert_same(L.topic_scan(spark, odd, streaming=True, out_dir=os.path.join(scratch, "scan")), odd, LR.TOPIC_SCAN)


def test_batches_selected_by_join_when_many_partitions(spark, odd, scratch, monkeypatch):
    from rillet.streaming import consumer

    monkeypatch.setattr(consumer, "MAX_PREDICATE_PARTITIONS", 1)
    records = read_records(spark, odd, "maxwell_log", for_parsing=False)
    lander = J.RawLander(spark, records, os.path.join(scratch, "mxj"), "maxwell_lander",
                         ["topic", "partition", "offset", "key", "value"], J.LANDED_SCHEMA)
    lander.run(max_records=300)
    assert rows_of(lander.landed()) == rows_of(distinct_records(records))


def test_maxwell_lander_matches_reference(spark, odd, scratch):
    assert_same(J.maxwell_ingest_job(spark, odd, out_dir=os.path.join(scratch, "ml")), odd, PR.MAXWELL_INGEST_JOB)


def test_backfill_without_range_matches_reference(spark, odd, scratch):
    got = J.daily_active_devices_backfill(spark, odd, out_dir=os.path.join(scratch, "bf"))
    assert_same(got, odd, PR.DAILY_ACTIVE_DEVICES_BACKFILL)


def test_jobs_on_an_empty_topic(spark, scratch):
    from rillet.sources.topics import RECORD_SCHEMA

    tables = os.path.join(scratch, "empty")
    for name in ["event_log", "change_log"]:
        spark.createDataFrame([], RECORD_SCHEMA).write.parquet(os.path.join(tables, f"{name}.parquet"))
    assert J.daily_active_devices_job(spark, tables, out_dir=os.path.join(scratch, "dau")).count() == 0
    assert J.canal_routing_job(spark, tables, out_dir=os.path.join(scratch, "router")).count() == 0
