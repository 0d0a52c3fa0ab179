"""Streaming jobs: micro-batches and restarts give the batch result."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq

from rillet.plans import streams as S
from rillet.plans import reference_sql as PR
from rillet.plans.activity import reference_sql as AR

from .compare import rows_of, sql_rows


def split_table(src_dir, name, dst_dir, parts, order_by="offset"):
    """Copy a landed table into ``parts`` files of a folder of the same name."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    table = table.take(pc.sort_indices(table, sort_keys=[(order_by, "ascending")]))
    folder = os.path.join(dst_dir, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        paths.append((path, table.slice(i * step, step)))
    return paths


def write_some(paths, upto):
    for path, t in paths[:upto]:
        if not os.path.exists(path):
            pq.write_table(t, path)


def test_device_day_stream_restarts_without_repeats_or_gaps(spark, odd, scratch):
    tables = os.path.join(scratch, "tables")
    files = split_table(odd, "event_log", tables, 5)
    out = os.path.join(scratch, "stream")
    write_some(files, 2)
    S.daily_active_devices_stream(spark, tables, out_dir=out, max_files_per_trigger=1)
    write_some(files, 5)
    got = S.daily_active_devices_stream(spark, tables, out_dir=out, max_files_per_trigger=1)
    pairs = [(r.dt, r.mid, r.mi) for r in got.collect()]
    assert len(pairs) == len(set(pairs))
    want = {(r[5], r[0], r[7]) for r in sql_rows(odd, AR.DEVICE_DAY_ROWS)}
    assert set(pairs) == want
    rejects = spark.read.parquet(os.path.join(out, "rejects"))
    assert {(r.partition, r.offset, r.reason) for r in rejects.distinct().collect()} == {
        (r[0], r[1], r[2]) for r in sql_rows(odd, AR.EVENT_REJECTS)
    }


def test_running_day_counts_equal_batch_counts(spark, odd, scratch):
    tables = os.path.join(scratch, "tables")
    files = split_table(odd, "event_log", tables, 4)
    out = os.path.join(scratch, "counts")
    write_some(files, 1)
    S.dau_count_streaming(spark, tables, out_dir=out, max_files_per_trigger=1)
    write_some(files, 4)
    got = rows_of(S.dau_count_streaming(spark, tables, out_dir=out, max_files_per_trigger=1))
    assert got == sql_rows(odd, AR.DAU_COUNT_BY_DAY)





def test_hourly_windows_equal_batch_distinct_counts(spark, odd, scratch):
    tables = os.path.join(scratch, "tables")
    write_some(split_table(odd, "event_log", tables, 3), 3)
    got = rows_of(S.hourly_active_devices_window(spark, tables, out_dir=os.path.join(scratch, "h"),
                                                 max_files_per_trigger=1))
    assert got == sql_rows(odd, PR.HOURLY_ACTIVE_DEVICES_WINDOW)


def test_document_stream_equals_one_batch_upsert_in_any_order(spark, odd, scratch):
    tables = os.path.join(scratch, "tables")
    os.makedirs(tables, exist_ok=True)
    pq.write_table(pq.read_table(os.path.join(odd, "doc_store.parquet")), os.path.join(tables, "doc_store.parquet"))
    files = split_table(odd, "doc_writes", tables, 4, order_by="doc_id")
    out = os.path.join(scratch, "docs")
    write_some(files, 2)
    S.doc_index_stream_upsert(spark, tables, out_dir=out, max_files_per_trigger=1)
    write_some(files, 4)
    got = rows_of(S.doc_index_stream_upsert(spark, tables, out_dir=out, max_files_per_trigger=1))
    assert got == sql_rows(odd, PR.KEYED_UPSERT)


def test_replayed_document_batch_changes_nothing(spark, odd, scratch):
    from rillet.streaming.documents import DocumentIndex

    index = DocumentIndex(spark, os.path.join(scratch, "index"))
    index.initialize(spark.read.parquet(os.path.join(odd, "doc_store.parquet")))
    writes = spark.read.parquet(os.path.join(odd, "doc_writes.parquet"))
    index.apply(writes, 0)
    once = rows_of(index.documents())
    index.apply(writes.where("seq % 2 = 0"), 1)
    assert rows_of(index.documents()) == once
    assert once == sql_rows(odd, PR.KEYED_UPSERT)


def _event(mid, ts):
    return ('{"common":{"mid":"%s","uid":"u","ar":"1","ch":"web","vc":"v1"},"ts":%d}' % (mid, ts))


def test_expiring_first_seen_drops_late_days_and_keeps_state_bounded(spark, scratch):
    # Made-up events, one per micro-batch, in arrival order.
    import datetime as dt

    def ms(s):
        return int(dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)

    seq = [("a", "2024-01-01T00:10"), ("b", "2024-01-01T12:00"), ("a", "2024-01-01T23:50"),
           ("a", "2024-01-02T00:05"), ("c", "2024-01-06T00:00"), ("d", "2024-01-01T08:00")]
    folder = os.path.join(scratch, "tables", "event_log.parquet")
    os.makedirs(folder)
    from rillet.sources.topics import RECORD_SCHEMA

    out = os.path.join(scratch, "exp")
    emitted = None
    arrival = dt.datetime(2024, 1, 6, 1, tzinfo=dt.timezone.utc)
    for i, (mid, when) in enumerate(seq):
        landed = max(dt.datetime.fromisoformat(when).replace(tzinfo=dt.timezone.utc), arrival) if i == 5 else \
            dt.datetime.fromisoformat(when).replace(tzinfo=dt.timezone.utc) + dt.timedelta(minutes=1)
        df = spark.createDataFrame([("app_event_log", 0, i, None, _event(mid, ms(when)), landed)], RECORD_SCHEMA)
        df.toPandas().to_parquet(os.path.join(folder, f"part-{i:03d}.parquet"), coerce_timestamps="us")
        emitted = S.daily_active_devices_stream_expiring(spark, os.path.join(scratch, "tables"), out_dir=out,
                                                         max_files_per_trigger=1)
    got = sorted((r.dt, r.mid) for r in emitted.collect())
    assert got == [("2024-01-01", "a"), ("2024-01-01", "b"), ("2024-01-02", "a"), ("2024-01-06", "c")]
    progress = spark.read.parquet(os.path.join(out, "progress")).orderBy("batch_id").collect()
    data_batches = [r for r in progress if r.input_rows > 0]
    assert [r.state_rows for r in data_batches][:4] == [1, 2, 2, 3]
    assert progress[-1].state_rows == 1
    assert sum(r.dropped_by_watermark for r in progress) == 1


def test_local_combine_keeps_first_per_key_and_shrinks_hot_keys(spark):
    from rillet.streaming.device_days import local_first_per_key

    # Made-up rows: one hot device with many events, one ordinary device.
    rows = [("2024-01-01", "hot", 1000 - i, 0, i) for i in range(500)] + [("2024-01-01", "cold", 5, 1, 0)]
    df = spark.createDataFrame(rows, "dt string, mid string, ts long, partition int, offset long").repartition(4)
    combined = local_first_per_key(df, ["dt", "mid"], ["ts", "partition", "offset"]).collect()
    hot = [r for r in combined if r.mid == "hot"]
    assert 1 <= len(hot) <= 4
    assert min(r.ts for r in hot) == 501
    assert [r.ts for r in combined if r.mid == "cold"] == [5]


def test_far_future_event_does_not_poison_the_watermark(spark, scratch):
    # Made-up records: a device on day one, a wild timestamp, then a normal record.
    import datetime as dt

    from rillet.sources.topics import RECORD_SCHEMA

    t0 = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)
    ms = int(t0.timestamp() * 1000)
    folder = os.path.join(scratch, "tables", "event_log.parquet")
    os.makedirs(folder)
    rows = [(0, _event("a", ms)), (1, _event("x", ms + 50 * 365 * 86_400_000)), (2, _event("b", ms + 60_000))]
    out = os.path.join(scratch, "exp")
    for i, v in rows:
        df = spark.createDataFrame([("app_event_log", 0, i, None, v, t0 + dt.timedelta(minutes=i))], RECORD_SCHEMA)
        df.toPandas().to_parquet(os.path.join(folder, f"part-{i:03d}.parquet"), coerce_timestamps="us")
        got = S.daily_active_devices_stream_expiring(spark, os.path.join(scratch, "tables"), out_dir=out,
                                                     max_files_per_trigger=1)
    assert sorted(r.mid for r in got.collect()) == ["a", "b"]
    rejects = spark.read.parquet(os.path.join(out, "rejects")).collect()
    assert [(r.offset, r.reason) for r in rejects] == [(1, "ts_ahead_of_arrival")]


def test_running_values_keep_the_newest_batch(spark, scratch):
    from rillet.streaming.counts import RunningValues

    values = RunningValues(spark, os.path.join(scratch, "rv"), "dt string, devices long", "dt")
    values.store(spark.createDataFrame([("d1", 5), ("d2", 1)], "dt string, devices long"), 0)
    values.store(spark.createDataFrame([("d1", 7)], "dt string, devices long"), 1)
    values.store(spark.createDataFrame([("d1", 7)], "dt string, devices long"), 1)
    values.store(spark.createDataFrame([("d1", 5), ("d2", 1)], "dt string, devices long"), 0)
    assert sorted(values.current().collect()) == [("d1", 7), ("d2", 1)]


def test_streams_on_empty_tables(spark, scratch):
    from rillet.sources.topics import RECORD_SCHEMA

    tables = os.path.join(scratch, "empty")
    spark.createDataFrame([], RECORD_SCHEMA).write.parquet(os.path.join(tables, "event_log.parquet"))
    spark.createDataFrame([], PR_DOC_STORE).write.parquet(os.path.join(tables, "doc_store.parquet"))
    spark.createDataFrame([], S.DOC_WRITES_SCHEMA).write.parquet(os.path.join(tables, "doc_writes.parquet"))
    assert S.daily_active_devices_stream(spark, tables, out_dir=os.path.join(scratch, "a")).count() == 0
    assert S.dau_count_streaming(spark, tables, out_dir=os.path.join(scratch, "b")).count() == 0
    assert S.doc_index_stream_upsert(spark, tables, out_dir=os.path.join(scratch, "c")).count() == 0


PR_DOC_STORE = (
    "doc_id string, index_name string, id string, movie_name string, name string, version long, "
    "indexed_at timestamp"
)
