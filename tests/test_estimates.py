"""Estimates within their stated error, and idempotence of first-seen."""

import math

from rillet.functions.events import valid_events
from rillet.operators import dedup
from rillet.plans import activity as A
from rillet.plans.activity import reference_sql as AR
from rillet.sources.topics import read_records

from .compare import sql_rows

DISTINCT_BY_DAY = AR.EVENT_BASE + "SELECT dt, count(DISTINCT mid) FROM ev GROUP BY dt"
DISTINCT_BY_CHANNEL = AR.EVENT_BASE + "SELECT dt, ch, count(DISTINCT mid) FROM ev GROUP BY dt, ch"
DELAYS = AR.EVENT_BASE + "SELECT dt, epoch_us(append_time) // 1000 - ts FROM ev"


def _within(estimate, exact):
    if exact >= 100:
        return abs(estimate - exact) <= 0.05 * exact
    return abs(estimate - exact) <= 5


def test_approx_devices_per_day(spark, sf001):
    exact = {r[0]: r[1] for r in sql_rows(sf001, DISTINCT_BY_DAY)}
    got = {r.dt: r.devices_approx for r in A.approx_daily_active_devices(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    assert all(_within(got[d], exact[d]) for d in exact)


def test_approx_devices_per_channel(spark, odd):
    exact = {(r[0], r[1]): r[2] for r in sql_rows(odd, DISTINCT_BY_CHANNEL)}
    got = {(r.dt, r.ch): r.devices_approx for r in A.approx_active_devices_by_channel(spark, odd).collect()}
    assert got.keys() == exact.keys()
    assert all(_within(got[k], exact[k]) for k in exact)


def test_delay_quantiles_within_one_percent_rank(spark, odd):
    delays = {}
    for dt, d in sql_rows(odd, DELAYS):
        delays.setdefault(dt, []).append(d)
    got = {r.dt: (r.p50_ms, r.p90_ms, r.p99_ms) for r in A.event_lateness_quantiles(spark, odd).collect()}
    assert got.keys() == delays.keys()
    for dt, values in delays.items():
        values.sort()
        n = len(values)
        for q, v in zip((0.5, 0.9, 0.99), got[dt]):
            lo = values[max(0, math.floor((q - 0.01) * n) - 1)]
            hi = values[min(n - 1, math.ceil((q + 0.01) * n))]
            assert lo <= v <= hi and v in values


def test_first_seen_is_idempotent(spark, odd):
    valid = valid_events(read_records(spark, odd, "event_log"))
    winners = dedup.first_seen_per_day(valid)
    again = dedup.first_seen_per_day(winners)
    cols = ["dt", "mid", "partition", "offset", "ts"]
    assert sorted(again.select(*cols).collect()) == sorted(winners.select(*cols).collect())
    arrival = dedup.first_seen_per_day(valid, "arrival")
    assert arrival.count() == winners.count()


def test_time_zone_days_follow_the_zone(spark):
    # Made-up records straddling midnight in Shanghai (UTC+8).
    from rillet.operators.events import event_day_hour

    df = spark.createDataFrame([(0, 1, 1704124799999), (0, 2, 1704124800000), (0, 3, 1704067200000)],
                               "partition int, offset long, ts long")
    utc = {r.offset: (r.dt, r.hr) for r in event_day_hour(df).collect()}
    sh = {r.offset: (r.dt, r.hr) for r in event_day_hour(df, "Asia/Shanghai").collect()}
    assert utc == {1: ("2024-01-01", "15"), 2: ("2024-01-01", "16"), 3: ("2024-01-01", "00")}
    assert sh == {1: ("2024-01-01", "23"), 2: ("2024-01-02", "00"), 3: ("2024-01-01", "08")}
