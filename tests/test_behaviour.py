"""Event records and sessions against plain Python over the raw events."""

import json
import random
from collections import defaultdict

import pytest

from rillet.operators.sessions import device_sessions
from rillet.plans import activity, behaviour

from .compare import rows_of
from .messages import distinct_values

KINDS = {"start": "start", "page": "page", "err": "error", "displays": "display", "actions": "action"}


def plain_sessions(events, gap):
    devices = defaultdict(list)
    for mid, ts, is_page in events:
        devices[mid].append((ts, is_page))
    out = []
    for mid, rows in devices.items():
        rows.sort()
        session = None
        for ts, is_page in rows:
            if session is None or ts - session[2] > gap:
                session = [mid, ts, ts, 0, 0]
                out.append(session)
            session[2] = ts
            session[3] += 1
            session[4] += is_page
    return sorted(map(tuple, out))


@pytest.mark.parametrize("gap", [0, 1, 7, 1000])
def test_sessions_by_gap(spark, gap):
    rng = random.Random(gap)
    events = [(rng.choice("abc"), rng.randrange(3000), rng.random() < 0.5) for _ in range(600)]
    got = device_sessions(spark.createDataFrame(events, "mid string, ts long, is_page boolean"), gap)
    assert sorted(map(tuple, got.collect())) == plain_sessions(events, gap)


def test_sessions_of_the_log(spark, odd):
    valid = {(r.partition, r.offset): r for r in activity.parse_events(spark, odd).collect()}
    values = distinct_values(odd, "event_log")
    events = [(r.mid, r.ts, isinstance(values[place].get("page"), dict)) for place, r in valid.items()]
    assert sorted(map(tuple, behaviour.device_sessions(spark, odd).collect())) == plain_sessions(events, 1_800_000)


def test_event_parts(spark, odd, scratch):
    valid = {(r.partition, r.offset): r for r in activity.parse_events(spark, odd).collect()}
    values = distinct_values(odd, "event_log")
    want = []
    for place, r in valid.items():
        event = values[place]
        page_id = event["page"].get("page_id") if isinstance(event.get("page"), dict) else None
        parts = [(KINDS[name], 0, event.get(name)) for name in ("start", "page", "err")]
        parts += [(KINDS[name], pos, part) for name in ("displays", "actions") if isinstance(event.get(name), list) for pos, part in enumerate(event[name])]
        want += [(kind, *place, pos, r.mid, r.ts, page_id) for kind, pos, part in parts if isinstance(part, dict)]
    got = behaviour.event_split_job(spark, odd, out_dir=scratch)
    rows = got.collect()
    assert sorted(map(str, [tuple(r)[:-1] for r in rows])) == sorted(map(str, want))
    errors = [r for r in rows if r.kind == "error"]
    number = lambda part: json.loads(json.dumps(part), parse_int=str, parse_float=str)
    for r in errors[:200] + rows[:200]:
        event = values[r.partition, r.offset]
        part = event[{v: k for k, v in KINDS.items()}[r.kind]]
        assert json.loads(r.body, parse_int=str, parse_float=str) == number(part[r.pos] if isinstance(part, list) else part)
    rejected = spark.read.parquet(f"{scratch}/parts").where("kind = 'rejected'").selectExpr("partition", "offset", "reason", "body value")
    assert rows_of(rejected) == rows_of(activity.event_rejects(spark, odd))
