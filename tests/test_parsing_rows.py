"""Parsing and routing on small hand-written records, odd ones included."""

from rillet.operators import cdc, events
from rillet.operators.upsert import latest_per_key
from rillet.sources.topics import RECORD_SCHEMA

# Made-up event values, one per offset of partition 0.
EVENTS = [
    '{"common":{"mid":"m1","uid":"u1","ar":"11","ch":"web","vc":"v1"},"ts":1704071700000}',
    '{"common":{"mid":"m1","uid":"u2","ar":"11","ch":"app","vc":"v1"},"ts":1704069000000}',
    '{"common":{"mid":3},"ts":"1704153660000","extra":[1]}',
    '{"common":{"mid":"m4"}}',
    '{"ts":1704153600000}',
    '{"common":{"uid":"u5"},"ts":1704153600000}',
    '{"common":',
    '{"common":{"mid":"m6"},"ts":4611686018427387904}',
    '{"common":"abc","ts":1}',
    '{"common":null,"ts":1}',
    '[1,2]',
    '{"common":{"mid":"m7"},"ts":12.5}',
    '{"common":{"mid":"m8"},"ts":"12a"}',
    '{"common":{"mid":"m9"},"ts":-5}',
    '{"common":{"mid":" M1 ","ch":"Wéb "},"ts":0}',
]


def _records(spark, values):
    rows = [("t", 0, i, None, v, None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def test_valid_events_and_reasons(spark):
    recs = _records(spark, EVENTS)
    valid = {r.offset: (r.mid, r.uid, r.ts) for r in events.parse_events(recs).collect()}
    assert valid == {
        0: ("m1", "u1", 1704071700000),
        1: ("m1", "u2", 1704069000000),
        2: ("3", None, 1704153660000),
        14: (" M1 ", None, 0),
    }
    reasons = {r.offset: r.reason for r in events.event_rejects(recs).collect()}
    assert reasons == {
        3: "no_ts", 4: "no_mid", 5: "no_mid", 6: "malformed", 7: "ts_out_of_range",
        8: "no_mid", 9: "no_mid", 10: "malformed", 11: "no_ts", 12: "no_ts", 13: "ts_out_of_range",
    }
    ch = {r.offset: r.ch for r in events.project_dau(recs).collect()}
    assert ch[14] == "Wéb "


def test_repeated_landings_count_once(spark):
    recs = _records(spark, EVENTS[:3])
    assert events.parse_events(recs.unionByName(recs)).count() == 3


# Made-up Canal messages, one per offset of partition 0.
CANAL = [
    '{"type":"INSERT","table":"order_info","data":[{"id":"1","amount":"10.50"},{"id":"2","amount":null}]}',
    '{"type":"UPDATE","table":"order_info","data":[{"id":"1"}]}',
    '{"type":"DELETE","table":"order_info","data":[{"id":"2"}]}',
    '{"type":"insert","table":"order_info","data":[{"id":"3"}]}',
    '{"type":"ALTER","table":"order_info","data":null}',
    '{"type":"INSERT","table":"order_info","data":[]}',
    '{"type":"INSERT","table":"base_province","data":[{"id":"1","name":"北京"}]}',
    '{"table":"order_info","data":[{"id":"4"}]}',
    '{"type":"INSERT","table":"order_info","data":null}',
    '{"type":"INSERT","data":[{"id":"5"}]}',
    '{"type":"INSERT","table":"order_info","data":[null]}',
    '{"type":"INSERT","table":"payment","data":[{"amt":12345678901234567890.10,"tags":["a"]}]}',
    '{"type":"INSERT","table":"order_info","data":[{"id":"6"},{"id":"6"}]}',
]


def test_canal_routing_rows(spark):
    recs = _records(spark, CANAL)
    routed = sorted((r.offset, r.pos, r.topic, r.value) for r in cdc.route_canal(recs).collect())
    assert routed == [
        (0, 0, "ods_order_info", '{"amount":"10.50","id":"1"}'),
        (0, 1, "ods_order_info", '{"amount":null,"id":"2"}'),
        (6, 0, "ods_base_province", '{"id":"1","name":"北京"}'),
        (11, 0, "ods_payment", '{"amt":12345678901234567890.1,"tags":["a"]}'),
        (12, 0, "ods_order_info", '{"id":"6"}'),
        (12, 1, "ods_order_info", '{"id":"6"}'),
    ]
    reasons = {r.offset: r.reason for r in cdc.canal_rejects(recs).collect()}
    assert reasons == {8: "null_data", 9: "no_table", 10: "null_row"}


def test_snapshot_applies_changes_in_order_and_merges(spark):
    recs = _records(spark, CANAL)
    order = ["partition", "offset", "pos"]
    changes = cdc.canal_changes(recs, "order_info")
    snap = latest_per_key(changes, "id", order)
    rows = {r.id: r.value for r in cdc.current_rows(snap).collect()}
    assert rows == {"1": '{"id":"1"}', "6": '{"id":"6"}'}
    again = latest_per_key(changes.unionByName(snap), "id", order)
    assert sorted(cdc.current_rows(again).collect()) == sorted(cdc.current_rows(snap).collect())


def test_extract_fields_when_sections_are_not_objects(spark):
    # Made-up event values with odd section types.
    values = [
        '{"common":{"mid":"m1","is_new":1},"page":{"page_id":"home"},"start":{"entry":"icon"}}',
        '{"common":"abc","page":"home","start":[1]}',
        '{"common":{"mid":5,"ch":"web"},"page":null,"start":{"entry":7}}',
        '{"common":{"mid":"m2"},"page":{"page_id":{"x":1}}}',
        '[1]',
        '{"common":',
    ]
    got = {r.offset: r for r in events.extract_fields(_records(spark, values)).collect()}
    assert sorted(got) == [0, 1, 2, 3]
    assert (got[0].mid, got[0].is_new, got[0].page_id, got[0].entry) == ("m1", "1", "home", "icon")
    assert (got[1].mid, got[1].page_id, got[1].entry) == (None, None, None)
    assert (got[2].mid, got[2].ch, got[2].page_id, got[2].entry) == ("5", "web", None, "7")
    assert got[3].page_id == '{"x":1}'


def test_only_strict_json_is_parsed(spark):
    # Made-up values: a good one, then a good one with something behind it or loose syntax.
    event = '{"common":{"mid":"m1"},"ts":1}'
    behind = [" trailing", event, "," + event, "}", "]", "],[" + event]
    loose = ["{'common':{'mid':'m1'},'ts':1}", '{"common":{"mid":"m1"},"ts":1,"x":NaN}', "", None]
    recs = _records(spark, [f" {event}\n", *[event + b for b in behind], *loose])
    assert [r.offset for r in events.parse_events(recs).collect()] == [0]
    assert [r.offset for r in events.extract_fields(recs).collect()] == [0]
    assert {r.reason for r in events.event_rejects(recs).collect()} == {"malformed"}
    assert events.event_rejects(recs).count() == len(behind) + len(loose)

    feed = _records(spark, [CANAL[0], CANAL[0] + " trailing", CANAL[0] + CANAL[0]])
    assert [r.offset for r in cdc.parse_canal(feed).collect()] == [0]
    assert {r.offset: r.reason for r in cdc.canal_rejects(feed).collect()} == {1: "malformed", 2: "malformed"}


def test_text_around_an_object_is_rejected(spark):
    event, change = EVENTS[0], CANAL[0]
    odd_ends = ["{},0] text", "{},0]", '{},"w":0}} text', "{} {{}}", "{},{{}}", "[{}]", "{}]", "x{}"]
    for good, rejects in ((event, events.event_rejects), (change, cdc.canal_rejects)):
        values = [form.replace("{}", good, 1).replace("{{", "{").replace("}}", "}") for form in odd_ends] + [f" {good}\n", good]
        found = rejects(_records(spark, values)).collect()
        assert {r.offset for r in found if r.reason == "malformed"} == set(range(len(odd_ends)))
