"""Topic scans and consumer-position queries compared with reference SQL."""

import pytest

from rillet.operators import offsets
from rillet.plans import ledger as L
from rillet.plans.ledger import reference_sql as R
from rillet.sources.topics import distinct_records, read_records

from .compare import assert_same, rows_of

CASES = [
    (L.topic_scan, R.TOPIC_SCAN),
    (L.topic_scan_from_offsets, R.TOPIC_SCAN_FROM_OFFSETS),
    (L.resume_ingest, R.RESUME_INGEST),
    (L.offset_ranges, R.OFFSET_RANGES),
    (L.offset_lookup, R.OFFSET_LOOKUP),
    (L.offset_commit, R.OFFSET_COMMIT),
    (L.consumer_lag, R.CONSUMER_LAG),
    (L.offset_rewinds, R.OFFSET_REWINDS),
    (L.ledger_batches, R.LEDGER_BATCHES),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, query, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(query(spark, tables_dir), tables_dir, sql)


def test_scan_from_offsets_with_gaps_and_missing_partitions(spark, odd):
    recs = distinct_records(read_records(spark, odd, "change_log")).collect()
    starts = {0: 101, 2: 0}
    got = rows_of(L.topic_scan_from_offsets(spark, odd, "change_log", starts))
    want = sorted(
        {(r.topic, r.partition, r.offset, r.key, r.value) for r in recs
         if r.partition in starts and r.offset >= starts[r.partition]},
        key=lambda t: (t[1], t[2]),
    )
    assert sorted(got, key=lambda t: (t[1], t[2])) == want


def test_unknown_group_resumes_with_nothing(spark, odd):
    assert L.resume_ingest(spark, odd, "change_log", "no_such_group").count() == 0


def test_positions_take_latest_save_even_when_it_rewinds(spark):
    # Small ledger made up for the test: g1 moves forward, g2 rewinds.
    ledger = spark.createDataFrame(
        [("t", "g1", 0, 5, 0, 0), ("t", "g1", 1, 3, 0, 0), ("t", "g1", 0, 9, 0, 1),
         ("t", "g1", 0, 9, 0, 1), ("t", "g2", 0, 8, 0, 4), ("t", "g2", 0, 2, 1, 0)],
        "topic string, group_id string, partition int, until_offset long, run_no long, batch_id long",
    )
    got = {(r.group_id, r.partition): r.until_offset for r in offsets.positions(ledger).collect()}
    assert got == {("g1", 0): 9, ("g1", 1): 3, ("g2", 0): 2}
    rw = [(r.group_id, r.prev_until_offset, r.until_offset) for r in offsets.rewinds(ledger).collect()]
    assert rw == [("g2", 8, 2)]


def test_ledger_store_replaces_a_saved_batch(spark, scratch):
    import os

    from pyspark.sql import functions as F

    from rillet.sinks.ledger import LedgerStore

    cols = "topic string, group_id string, partition int, until_offset long, run_no long, batch_id long"
    # Made-up ledger rows: a base save of batch (0, 0) and a later save of batch (0, 1).
    base = spark.createDataFrame([("t", "g", 0, 5, 0, 0), ("t", "g", 1, 7, 0, 0)], cols)
    base = base.withColumn("saved_at", F.current_timestamp())
    store = LedgerStore(spark, os.path.join(scratch, "ledger"), base)
    store.save(spark.createDataFrame([("t", "g", 0, 9, 0, 1)], cols))
    store.save(spark.createDataFrame([("t", "g", 0, 6, 0, 0)], cols))
    store.save(spark.createDataFrame([("t", "g", 0, 6, 0, 0)], cols))
    rows = sorted((r.partition, r.until_offset, r.run_no, r.batch_id) for r in store.read().collect())
    assert rows == [(0, 6, 0, 0), (0, 9, 0, 1)]
    assert {r.partition: r.until_offset for r in store.positions("t", "g").collect()} == {0: 9}
    assert [store.start_run("t", "g") for _ in range(2)] == [1, 2]
