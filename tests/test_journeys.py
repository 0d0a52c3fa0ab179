"""Purchase funnels and opened promotions against plain Python over the raw events."""

import random
from collections import defaultdict
from datetime import datetime, timezone

import pytest

from rillet.operators import journeys
from rillet.plans import activity, behaviour

from .messages import distinct_values


def day(ts):
    return datetime.fromtimestamp(ts // 1000, timezone.utc).strftime("%Y-%m-%d")


def plain_funnel(visits, steps):
    """``visits`` are ``(dt, mid, page_id, ts)``."""
    devices = defaultdict(list)
    for dt, mid, page_id, ts in visits:
        devices[dt, mid].append((ts, page_id))
    counts = {(v[0], n + 1, page): 0 for v in visits for n, page in enumerate(steps)}
    for (dt, _), rows in devices.items():
        at = float("-inf")
        for n, page in enumerate(steps):
            later = [ts for ts, page_id in rows if page_id == page and ts > at]
            if not later:
                break
            at = min(later)
            counts[dt, n + 1, page] += 1
    return counts


def plain_clicks(shown, opened, window):
    counts = defaultdict(lambda: [0, 0])
    for mid, item, ts in shown:
        group = counts[day(ts), item]
        group[0] += 1
        group[1] += any(ts < t <= ts + window for t in opened[mid, item])
    return {k: tuple(v) for k, v in counts.items()}


@pytest.mark.parametrize("hot_rows", [20, 1_000_000])
def test_funnel_steps(spark, hot_rows):
    """Ties, repeated pages in the list and a device with most of the visits."""
    rng = random.Random(hot_rows)
    visits = [(rng.choice(["d1", "d2"]), rng.choice("aaaaaabcdefg"), rng.choice("xyz"), rng.randrange(12)) for _ in range(150)]
    steps = ["x", "y", "x", "z"]
    got = journeys.funnel(spark.createDataFrame([*visits, ("d3", None, None, None)], "dt string, mid string, page_id string, ts long"), steps, hot_rows)
    want = plain_funnel(visits, steps) | {("d3", n + 1, page): 0 for n, page in enumerate(steps)}
    assert {(r.dt, r.step, r.page_id): r.devices for r in got.collect()} == want


@pytest.mark.parametrize("window", [0, 1, 10, 1000])
def test_displays_opened_in_time(spark, window):
    rng = random.Random(window)
    rows = [(0, i, 0, rng.choice("ab"), rng.randrange(400), rng.choice("xyz"), rng.random() < 0.3) for i in range(300)]
    items = spark.createDataFrame(rows, "partition int, offset long, pos int, mid string, ts long, item string, opening boolean")
    opened = defaultdict(list)
    for r in rows:
        if r[6]:
            opened[r[3], r[5]].append(r[4])
    want = plain_clicks([(r[3], r[5], r[4]) for r in rows if not r[6]], opened, window)
    got = journeys.opened_displays(items, window).collect()
    assert {(r.dt, r.item): (r.displays, r.opened) for r in got} == want


def test_journeys_of_the_log(spark, odd):
    valid = {(r.partition, r.offset): r for r in activity.parse_events(spark, odd).collect()}
    values = distinct_values(odd, "event_log")
    visits, shown, opened = [], [], defaultdict(list)
    for place, r in valid.items():
        page = values[place].get("page")
        page = page if isinstance(page, dict) else {}
        visits.append((day(r.ts), r.mid, page.get("page_id"), r.ts))
        if page.get("page_id") == "good_detail" and page.get("item") is not None:
            opened[r.mid, page["item"]].append(r.ts)
        displays = values[place].get("displays")
        for display in displays if isinstance(displays, list) else []:
            if isinstance(display, dict) and display.get("item") is not None:
                shown.append((r.mid, display["item"], r.ts))
    funnel = {(r.dt, r.step, r.page_id): r.devices for r in behaviour.purchase_funnel_by_day(spark, odd).collect()}
    assert funnel == plain_funnel(visits, journeys.PURCHASE_STEPS) and any(funnel.values())
    clicks = {(r.dt, r.item): (r.displays, r.opened) for r in behaviour.promotion_clicks_job(spark, odd).collect()}
    assert clicks == plain_clicks(shown, opened, journeys.DEFAULT_WINDOW_MS) and any(v[1] for v in clicks.values())
