"""Parsing app event records.

An event value is a JSON object with a ``common`` object (device and user
fields) and ``ts`` (event time, epoch milliseconds, possibly quoted). Only
the fields the jobs need are parsed; long ``displays`` arrays and error texts
are skipped by the JSON reader instead of being materialised.

``common`` is read as a variant so that a ``common`` of the wrong JSON type
(a string, a number) is a missing device id rather than a malformed record,
and so that a numeric field keeps its exact decimal text. ``ts`` is read as
text, so a quoted number and a bare number parse alike; it must then look
like an integer before it is cast, because Spark's string-to-long cast would
otherwise accept ``"12.5"``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions.exact_numbers import mark_wide_numbers, number_text
from rillet.functions.once import select_once
from rillet.functions.strict_json import STRICT_SYNTAX, is_one_json_value
from rillet.functions.timefmt import MAX_EVENT_MS, day_of, hour_of

# Top-level fields read from an event. ``_corrupt`` receives the raw text of
# a record the JSON reader could not parse.
EVENT_SCHEMA = "common variant, ts string, page variant, start variant, _corrupt string"
EVENT_SCHEMA_CORE = "common variant, ts string, _corrupt string"
FAST_SCHEMA = (
    "common struct<mid: string, uid: string, ar: string, ch: string, vc: string>, "
    "ts string, _corrupt string"
)
JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt", **STRICT_SYNTAX}

# Device fields of ``common`` carried into the device-day row, in row order.
COMMON_FIELDS = ["mid", "uid", "ar", "ch", "vc"]

# Reject reasons, in the order they are tested.
REASON_MALFORMED = "malformed"
REASON_NO_TS = "no_ts"
REASON_TS_OUT_OF_RANGE = "ts_out_of_range"
REASON_NO_MID = "no_mid"
REJECT_REASONS = [REASON_MALFORMED, REASON_NO_TS, REASON_TS_OUT_OF_RANGE, REASON_NO_MID]


def variant_text(v: Column, path: str) -> Column:
    """Text of a JSON path inside a variant; null when absent or JSON null."""
    return F.try_variant_get(v, path, "string")


def parse_event(value: Column, with_sections: bool = False) -> Column:
    """Parse an event value into a struct of the fields above."""
    schema = EVENT_SCHEMA if with_sections else EVENT_SCHEMA_CORE
    return F.from_json(value, schema, JSON_OPTIONS)


def with_event_fields(records: DataFrame, tz: str = "UTC", keep: list[str] | None = None) -> DataFrame:
    """Add parsed event columns and a reject ``reason`` (null when valid).

    Added columns: ``mid uid ar ch vc`` (text as sent), ``ts`` (long, null
    unless valid), ``dt`` and ``hr`` (event day and hour in ``tz``) and
    ``reason``. ``keep`` lists record columns to carry along.

    Records are parsed with a flat struct schema first, which is the fast
    path for well-formed events. The struct reader also gives up on a
    well-formed event whose ``common`` is not an object; only those rare
    records are parsed again with ``common`` as a variant, which tells a
    malformed record apart from one without a device id.
    """
    keep = keep if keep is not None else ["partition", "offset"]
    parsed = select_once(
        records, keep,
        {
            "_value": F.col("value"),
            "_strict": is_one_json_value(F.col("value")),
            "_fast": F.from_json(F.col("value"), FAST_SCHEMA, JSON_OPTIONS),
        },
    )
    fast = F.col("_fast")
    retry = fast.isNull() | fast["_corrupt"].isNotNull()
    slow = parse_event(F.col("_value"))

    def pick(fast_value, slow_value):
        return F.when(retry, slow_value).otherwise(fast_value)

    is_object = pick(F.lit(True), F.coalesce(slow.isNotNull() & slow["_corrupt"].isNull(), F.lit(False)))
    ts_text = pick(fast["ts"], slow["ts"])
    fields = {
        name: pick(fast["common"][name], variant_text(slow["common"], f"$.{name}"))
        for name in COMMON_FIELDS
    }
    step = select_once(parsed, keep, {"_is_object": F.col("_strict") & is_object, "_ts_text": ts_text, **fields})
    return _judged(step, keep, tz)


def _judged(parsed: DataFrame, keep: list[str], tz: str) -> DataFrame:
    """Events with their ``ts``, day, hour and reject reason, from ``_is_object``, ``_ts_text`` and the device fields."""
    ts_is_int = F.col("_ts_text").rlike(r"^-?[0-9]+$")
    ts_long = F.expr("try_cast(_ts_text AS BIGINT)")
    in_range = ts_long.isNotNull() & (ts_long >= 0) & (ts_long < F.lit(MAX_EVENT_MS))
    reason = (
        F.when(~F.col("_is_object"), F.lit(REASON_MALFORMED))
        .when(F.col("_ts_text").isNull() | ~ts_is_int, F.lit(REASON_NO_TS))
        .when(~in_range, F.lit(REASON_TS_OUT_OF_RANGE))
        .when(F.col("mid").isNull(), F.lit(REASON_NO_MID))
    )
    out = parsed.select(*keep, *COMMON_FIELDS, F.when(in_range, ts_long).alias("ts"), reason.alias("reason"))
    return out.withColumns(
        {
            "dt": F.when(F.col("reason").isNull(), day_of(F.col("ts"), tz)),
            "hr": F.when(F.col("reason").isNull(), hour_of(F.col("ts"), tz)),
        }
    )


# The parts of an event that are records of their own: single objects, and lists of objects.
SECTIONS, LISTS = ["start", "page", "err"], ["displays", "actions"]


def with_event_sections(
    records: DataFrame, tz: str = "UTC", keep: list[str] | None = None, sections: list[str] = SECTIONS + LISTS
) -> DataFrame:
    """:func:`with_event_fields` with some sections and lists as variants, from the same parse.

    Numbers that a double would shorten are carried as marked text
    (:mod:`rillet.functions.exact_numbers`).
    """
    keep = keep if keep is not None else ["partition", "offset"]
    schema = ", ".join(["common variant", "ts string", *[f"{name} variant" for name in sections], "_corrupt string"])
    value = F.when(is_one_json_value(F.col("value")), mark_wide_numbers(F.col("value")))
    parsed = select_once(records, keep, {"_e": F.from_json(value, schema, JSON_OPTIONS)})
    event = F.col("_e")
    fields = {name: number_text(variant_text(event["common"], f"$.{name}")) for name in COMMON_FIELDS}
    is_object = F.coalesce(event.isNotNull() & event["_corrupt"].isNull(), F.lit(False))
    step = select_once(parsed, keep, {"_is_object": is_object, "_ts_text": number_text(event["ts"]), **fields, **{name: event[name] for name in sections}})
    return _judged(step, [*keep, *sections], tz)


def valid_events(records: DataFrame, tz: str = "UTC", keep: list[str] | None = None) -> DataFrame:
    """Events that can become device-day rows, with their parsed fields."""
    return with_event_fields(records, tz, keep).where(F.col("reason").isNull()).drop("reason")
