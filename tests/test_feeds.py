"""Change feeds followed as streams equal the batch jobs, whatever stops them."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rillet.plans import cdc as C
from rillet.plans import jobs as J
from rillet.plans import streams as S
from rillet.sinks.ledger import LedgerStore
from rillet.sources.topics import RECORD_SCHEMA, read_records, read_table

from .compare import rows_of
from .test_streams import split_table, write_some


def test_canal_stream_survives_a_crash_before_its_positions(spark, odd, scratch, monkeypatch):
    tables, out = os.path.join(scratch, "tables"), os.path.join(scratch, "router")
    # Files hold later offsets first, and repeated landings fall in different batches.
    files = split_table(odd, "change_log", tables, 3, order_by="value")
    write_some(files, 2)
    with monkeypatch.context() as crash:
        crash.setattr(LedgerStore, "save", lambda *_: (_ for _ in ()).throw(RuntimeError("simulated")))
        with pytest.raises(Exception, match="simulated"):
            S.canal_routing_stream(spark, tables, out_dir=out, max_files_per_trigger=1)
    S.canal_routing_stream(spark, tables, out_dir=out, max_files_per_trigger=1)
    write_some(files, 3)
    got = rows_of(S.canal_routing_stream(spark, tables, out_dir=out, max_files_per_trigger=1), ("value",))
    assert got == rows_of(C.canal_routed_rows(spark, odd), ("value",))
    router = J.CanalRouter(spark, read_records(spark, odd, "change_log"), out)
    assert rows_of(router.rejects()) == rows_of(C.canal_rejects(spark, odd))


def test_maxwell_stream_starts_at_saved_positions(spark, odd, scratch):
    tables = os.path.join(scratch, "tables")
    write_some(split_table(odd, "maxwell_log", tables, 2, order_by="offset"), 2)
    pq.write_table(pq.read_table(os.path.join(odd, "offset_ledger.parquet")), os.path.join(tables, "offset_ledger.parquet"))
    saves = read_table(spark, odd, "offset_ledger").where("group_id = 'maxwell_lander'").collect()
    newest = {r.partition: r for r in sorted(saves, key=lambda r: (r.run_no, r.batch_id))}
    starts = {p: r.until_offset for p, r in newest.items()}
    got = S.maxwell_ingest_stream(spark, tables, out_dir=os.path.join(scratch, "a"), max_files_per_trigger=1).collect()
    records = read_records(spark, odd, "maxwell_log").select("topic", "partition", "offset", "key", "value").distinct()
    want = [r for r in records.collect() if r.offset >= starts.get(r.partition, 0)]
    order = lambda r: (r.partition, r.offset)
    assert sorted(got, key=order) == sorted(want, key=order) and got
    assert S.maxwell_ingest_stream(spark, tables, "nobody", os.path.join(scratch, "b")).count() == 0


def test_group_that_starts_at_the_latest_record_lands_what_arrives_later(spark, odd, scratch):
    tables, out = os.path.join(scratch, "tables"), os.path.join(scratch, "lander")
    files = split_table(odd, "maxwell_log", tables, 2, order_by="offset")
    pq.write_table(pq.read_table(os.path.join(odd, "offset_ledger.parquet")), os.path.join(tables, "offset_ledger.parquet"))
    write_some(files, 1)
    assert S.maxwell_ingest_stream(spark, tables, "nobody", out).count() == 0
    ends = {r.partition: r.end for r in read_records(spark, tables, "maxwell_log").groupBy("partition").agg(F.max("offset").alias("end")).collect()}
    write_some(files, 2)
    got = S.maxwell_ingest_stream(spark, tables, "nobody", out).collect()
    records = read_records(spark, tables, "maxwell_log").select("partition", "offset").distinct().collect()
    want = sorted((r.partition, r.offset) for r in records if r.offset > ends.get(r.partition, -1))
    assert sorted((r.partition, r.offset) for r in got) == want and want


def test_router_keeps_no_message_that_it_neither_routes_nor_rejects(spark, scratch):
    messages = [  # made up for the test
        '{"type":"INSERT","table":"t","data":[{"id":1},{"id":2}]}',
        '{"type":"UPDATE","table":"t","data":[{"id":1}]}',
        '{"type":"DELETE","table":"t","data":[{"id":1}]}',
        '{"type":"insert","table":"t","data":[{"id":1}]}',
        '{"table":"t","data":[{"id":1}]}',
        '{"type":"INSERT","table":null,"data":[{"id":1}]}',
        "not json",
        None,
    ]
    rows = [("feed", 0, i, None, value, None) for i, value in enumerate(messages)]
    out = os.path.join(scratch, "router")
    os.makedirs(os.path.join(scratch, "tables"))
    spark.createDataFrame(rows, RECORD_SCHEMA).write.parquet(os.path.join(scratch, "tables", "change_log.parquet"))
    routed = S.canal_routing_stream(spark, os.path.join(scratch, "tables"), out_dir=out)
    assert rows_of(routed.select("offset", "pos")) == [(0, 0), (0, 1)]
    router = J.CanalRouter(spark, read_records(spark, os.path.join(scratch, "tables"), "change_log"), out)
    assert {(r.offset, r.reason) for r in router.rejects().collect()} == {(5, "no_table"), (6, "malformed"), (7, "malformed")}
    assert {r.offset for r in spark.read.parquet(f"{out}/staging").collect()} == {0, 5, 6, 7}


def test_batch_jobs_drop_repeated_landings_before_they_handle_a_batch(spark, odd, scratch, monkeypatch):
    records = read_records(spark, odd, "change_log")
    router = J.CanalRouter(spark, records, os.path.join(scratch, "router"))
    lander = J.RawLander(spark, records, os.path.join(scratch, "lander"), "lander", ["topic", "partition", "offset", "key", "value"], J.LANDED_SCHEMA)
    positions = records.select("partition", "offset").distinct().count()
    assert positions < records.count()
    for job in (router, lander):
        handed = []
        monkeypatch.setattr(job, "handle", lambda batch, key: handed.append(batch.count()))
        job.run()
        assert handed == [positions]


def test_stream_saves_the_furthest_position_of_the_partitions_in_a_batch(spark, scratch):
    """Offsets may arrive out of order; a partition without records in a batch gets no save."""
    folder, out = os.path.join(scratch, "tables", "change_log.parquet"), os.path.join(scratch, "router")
    for positions in ([(0, 7), (1, 2), (None, 9)], [(0, 3), (0, 3), (None, 4)], [(1, 5)]):
        rows = [("feed", partition, offset, None, "{}", None) for partition, offset in positions]
        spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        S.canal_routing_stream(spark, os.path.join(scratch, "tables"), out_dir=out)
    saves = LedgerStore(spark, f"{out}/ledger").read().select("batch_id", "partition", "until_offset").collect()
    assert {tuple(r) for r in saves} == {(0, 0, 8), (0, 1, 3), (0, None, 10), (1, 0, 8), (1, None, 5), (2, 1, 6)}
