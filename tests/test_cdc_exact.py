"""Routed change rows checked against a plain-Python reading of the feed.

Python's JSON reader with ``Decimal`` numbers keeps every digit, so this
checks what the DuckDB reference cannot: 20-digit amounts survive routing.
"""

import json
import os
from decimal import Decimal

import pyarrow.parquet as pq

from rillet.plans import cdc as C

from .compare import _canon, canonical_json


def _expected_routed(path):
    out = set()
    seen = set()
    for rec in pq.read_table(path).to_pylist():
        key = (rec["partition"], rec["offset"])
        if key in seen:
            continue
        seen.add(key)
        try:
            msg = json.loads(rec["value"], parse_float=Decimal, parse_int=Decimal)
        except ValueError:
            continue
        if not isinstance(msg, dict) or msg.get("type") != "INSERT":
            continue
        table, rows = msg.get("table"), msg.get("data")
        if table is None or not isinstance(rows, list) or any(r is None for r in rows):
            continue
        for pos, row in enumerate(rows):
            canon = json.dumps(_canon(row, 0), sort_keys=True, ensure_ascii=False)
            out.add((rec["partition"], rec["offset"], pos, f"ods_{table}", canon))
    return out


def test_routed_rows_keep_every_digit(spark, odd):
    got = {
        (r.partition, r.offset, r.pos, r.topic, canonical_json(r.value, 0))
        for r in C.canal_routed_rows(spark, odd).collect()
    }
    want = _expected_routed(os.path.join(odd, "change_log.parquet"))
    assert got == want
    assert any('"12345678901234567890.1"' in v for *_, v in got)
