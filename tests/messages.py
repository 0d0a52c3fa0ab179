"""Change messages read in plain Python, to compare queries with."""

import json
import os

import pyarrow.parquet as pq


def distinct_values(tables_dir, table):
    """``{(partition, offset): parsed value}``; None for what is no JSON object. Numbers stay text."""
    found = {}
    for row in pq.read_table(os.path.join(tables_dir, f"{table}.parquet"), columns=["partition", "offset", "value"]).to_pylist():
        try:
            value = json.loads(row["value"], parse_int=str, parse_float=str)
        except ValueError:
            value = None
        found[row["partition"], row["offset"]] = value if isinstance(value, dict) else None
    return dict(sorted(found.items()))


def whole_number(text):
    return int(text) if text is not None and str(text).lstrip("-").isdigit() else None


def canal_changes(tables_dir):
    """Applied row changes in order: ``(table, type, place, es, row)``."""
    for (partition, offset), message in distinct_values(tables_dir, "change_log").items():
        if message is None or message.get("type") not in ("INSERT", "UPDATE", "DELETE"):
            continue
        rows, table = message.get("data"), message.get("table")
        if not isinstance(rows, list) or message["type"] == "INSERT" and (table is None or None in rows):
            continue
        for pos, row in enumerate(rows):
            if row is not None:
                yield table, message["type"], (partition, offset, pos), whole_number(message.get("es")), row


def current_rows(tables_dir, table):
    rows = {}
    for name, kind, _, _, row in canal_changes(tables_dir):
        if name == table and row.get("id") is not None:
            rows.pop(row["id"], None) if kind == "DELETE" else rows.update({row["id"]: row})
    return rows
