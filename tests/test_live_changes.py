"""Streams over the change feed that join, chain and send, across splits, crashes and restarts."""

import os
from collections import defaultdict

import pytest

from rillet.operators import offsets
from rillet.plans import cdc, ledger, streams
from rillet.sinks.ledger import LedgerStore
from rillet.sinks.messages import sender
from rillet.sources.topics import read_records

from .compare import rows_of
from .messages import canal_changes
from .test_streams import split_table, write_some


def matched_payments(tables_dir):
    orders, payments = defaultdict(list), []
    for table, kind, _, es, row in canal_changes(tables_dir):
        if kind == "INSERT" and table == "order_info" and row.get("id") is not None:
            orders[row["id"]].append((row.get("user_id"), es))
        if kind == "INSERT" and table == "payment_info":
            payments.append((row.get("id"), row.get("order_id"), es))
    return sorted(
        (payment, order, user, ordered, paid, None if None in (ordered, paid) else paid - ordered)
        for payment, order, paid in payments
        for user, ordered in orders.get(order, [])
    )


@pytest.mark.parametrize("order_by", ["value", "append_time"])
def test_payments_match_whichever_comes_first(spark, odd, scratch, order_by):
    """Sorted by value, payments and orders come in any order and repeats fall in different batches."""
    tables, out = os.path.join(scratch, "tables"), os.path.join(scratch, "out")
    files = split_table(odd, "change_log", tables, 3, order_by=order_by)
    write_some(files, 1)
    first = streams.order_payment_stream(spark, tables, out, 1).count()
    write_some(files, 3)
    got = streams.order_payment_stream(spark, tables, out, 1)
    want = matched_payments(odd)
    assert sorted(map(tuple, got.collect())) == want and first < len(want)


def test_provinces_follow_the_router(spark, odd, scratch, monkeypatch):
    tables, out = os.path.join(scratch, "tables"), os.path.join(scratch, "out")
    files = split_table(odd, "change_log", tables, 3, order_by="value")
    write_some(files, 2)
    save, saved = LedgerStore.save, []

    def crash_once(store, saves):
        # The router has written a batch's rows, and the lander may have read them.
        if "router" in store.path and saved:
            raise RuntimeError("simulated")
        saved.append(store.path)
        save(store, saves)

    with monkeypatch.context() as crash:
        crash.setattr(LedgerStore, "save", crash_once)
        with pytest.raises(Exception, match="simulated"):
            streams.province_ingest_stream(spark, tables, out, 1)
    write_some(files, 3)
    got = rows_of(streams.province_ingest_stream(spark, tables, out, 1), ("value",))
    routed = cdc.canal_routed_rows(spark, odd).where("topic = 'ods_base_province'").select("partition", "offset", "pos", "value")
    assert got == rows_of(routed, ("value",)) and got


def test_each_routed_row_is_one_message(spark, odd, scratch):
    """A folder stands in for the topics."""
    sent = os.path.join(scratch, "sent")
    routed = streams.canal_routing_stream(spark, odd, os.path.join(scratch, "out"), send=sender("json", path=sent, ignoreNullFields="false"))
    messages = spark.read.schema("topic string, key string, value string").json(sent)
    assert rows_of(messages.select("topic", "value"), ("value",)) == rows_of(routed.select("topic", "value"), ("value",))
    assert messages.where("key is not null").isEmpty() and not messages.isEmpty()


def test_late_records_are_those_the_stream_drops(spark, odd, scratch):
    tables = os.path.join(scratch, "tables")
    write_some(split_table(odd, "event_log", tables, 12, order_by="append_time"), 12)
    late = streams.stream_watermark_drops(spark, tables, expiry="1 hours", out_dir=os.path.join(scratch, "late"), max_files_per_trigger=1)
    events = streams.stream_records(spark, os.path.join(tables, "event_log.parquet"), 1)
    tagged = streams.device_days.guard_future(streams.device_days.tag_events(events)).where("reason is null")
    passed = streams.device_days.first_seen_expiring(tagged, "1 hours", local_combine=False)
    query = passed.writeStream.format("noop").option("checkpointLocation", os.path.join(scratch, "c")).trigger(availableNow=True).start()
    query.awaitTermination()
    dropped = {p["batchId"]: sum(o["numRowsDroppedByWatermark"] for o in p["stateOperators"]) for p in query.recentProgress}
    counted = defaultdict(int)
    for row in late.collect():
        counted[row.batch_id] += row.records
        assert row.late_ms >= 3_600_000
    assert dict(counted) == {batch: n for batch, n in dropped.items() if n} and counted


def test_source_starts_at_saved_positions(spark, odd):
    positions = {r.group_id: r.start_positions for r in ledger.consumer_start_positions(spark, odd).collect()}
    got = ledger.read_from_positions(spark, odd, "change_log", positions["canal_router"])
    assert rows_of(got) == rows_of(ledger.resume_ingest(spark, odd, "change_log", "canal_router")) and got.count()


def test_scan_skips_what_was_read_before(spark, odd):
    records = read_records(spark, odd, "change_log", for_parsing=False)
    starts = offsets.starts_frame(spark, {0: 100, 2: 50})
    for unsaved, others in (("skip", False), ("earliest", True)):
        found = offsets.records_from(records, starts, unsaved)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "GreaterThanOrEqual(offset,100)" in plan.split("PushedFilters")[1] and "Join" not in plan
        want = [r for r in records.select("partition", "offset").collect() if r.offset >= {0: 100, 2: 50}.get(r.partition, 0 if others else 10**18)]
        assert sorted(found.select("partition", "offset").collect()) == sorted(want) and want
