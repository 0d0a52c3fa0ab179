"""Event parsing operators: valid events, rejects, field extraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.functions.events import (
    COMMON_FIELDS,
    JSON_OPTIONS,
    LISTS,
    SECTIONS,
    parse_event,
    valid_events,
    variant_text,
    with_event_fields,
)
from rillet.functions.exact_numbers import number_text, restore_numbers
from rillet.functions.once import select_once
from rillet.functions.strict_json import is_one_json_value
from rillet.functions.timefmt import day_of, hour_of

DAU_COLUMNS = ["mid", "uid", "ar", "ch", "vc", "dt", "hr", "mi", "ts"]


def parse_events(records: DataFrame) -> DataFrame:
    """Valid event records, one row per ``(partition, offset)``.

    Columns: ``partition offset mid uid ar ch vc ts``. Repeated landings are
    removed after parsing, so the shuffle carries the few parsed columns
    instead of the raw JSON text.
    """
    cols = ["partition", "offset", *COMMON_FIELDS, "ts"]
    return valid_events(records).select(*cols).distinct()


def event_rejects(records: DataFrame) -> DataFrame:
    """Records that cannot become device-day rows, each with one reason.

    Columns: ``partition offset reason value``; ``value`` is unchanged.
    """
    tagged = with_event_fields(records, keep=["partition", "offset", "value"])
    return (
        tagged.where(F.col("reason").isNotNull())
        .select("partition", "offset", "reason", "value")
        .distinct()
    )


def extract_fields(records: DataFrame) -> DataFrame:
    """Text of nested event fields for every record that parses as an object.

    A string gives its text as is, a number its decimal text, and a missing
    path, JSON null or non-object parent gives null. A flat struct schema
    reads well-formed events; records it rejects (a section that is not an
    object) are read again with the sections as variants.
    """
    fast_schema = (
        "common struct<mid: string, uid: string, ar: string, ch: string, vc: string, is_new: string>, "
        "page struct<page_id: string>, start struct<entry: string>, _corrupt string"
    )
    keep = ["partition", "offset"]
    parsed = select_once(
        records, keep,
        {
            "_value": F.col("value"),
            "_strict": is_one_json_value(F.col("value")),
            "_fast": F.from_json(F.col("value"), fast_schema, JSON_OPTIONS),
        },
    ).where("_strict")
    fast = F.col("_fast")
    retry = fast.isNull() | fast["_corrupt"].isNotNull()
    slow = parse_event(F.col("_value"), True)

    def pick(fast_value, slow_value):
        return F.when(retry, slow_value).otherwise(fast_value)

    paths = {c: ("common", c) for c in [*COMMON_FIELDS, "is_new"]}
    paths.update({"page_id": ("page", "page_id"), "entry": ("start", "entry")})
    fields = {
        name: pick(fast[section][leaf], variant_text(slow[section], f"$.{leaf}"))
        for name, (section, leaf) in paths.items()
    }
    is_object = pick(F.lit(True), F.coalesce(slow.isNotNull() & slow["_corrupt"].isNull(), F.lit(False)))
    out = select_once(parsed, keep, {"_is_object": is_object, **fields})
    return out.where("_is_object").select(*keep, *paths).distinct()


def event_day_hour(events: DataFrame, tz: str = "UTC") -> DataFrame:
    """Event day ``dt`` and two-digit hour ``hr`` of ``ts`` in ``tz``."""
    return events.select(
        "partition",
        "offset",
        "ts",
        day_of(F.col("ts"), tz).alias("dt"),
        hour_of(F.col("ts"), tz).alias("hr"),
    )


def project_dau(records: DataFrame, tz: str = "UTC") -> DataFrame:
    """Every valid event flattened to the nine-column device-day row shape.

    No deduplication by device; ``mi`` is always ``"00"`` and ``ar`` is the
    event's own area code.
    """
    return (
        valid_events(records, tz)
        .select("partition", "offset", *COMMON_FIELDS, "dt", "hr", F.lit("00").alias("mi"), "ts")
        .distinct()
    )


# The kind of record that each section of an event, or each element of a list, becomes.
KINDS = {"start": "start", "page": "page", "err": "error", "displays": "display", "actions": "action"}


REJECTED = "rejected"


def event_parts(events: DataFrame) -> DataFrame:
    """The start, page, display, action and error records inside events, and the events that are not valid.

    ``events`` come from :func:`rillet.functions.events.with_event_sections`, with
    their ``value``. One row per section that is an object and per such element of a
    list: ``kind partition offset pos mid ts page_id body reason``. Other elements are
    skipped, but count for ``pos``. ``body`` is the part as JSON text. An event that is
    not valid gives one row of kind ``rejected``, with its reason and value.
    """

    def part(kind: str, pos, body):
        return F.struct(F.lit(kind).alias("kind"), pos.cast("int").alias("pos"), body.alias("body"))

    def parts(name: str):
        elements = F.coalesce(F.try_variant_get(name, "$", "array<variant>"), F.from_json(F.lit("[]"), "array<variant>"))
        return F.transform(elements, lambda element, pos: part(KINDS[name], pos, F.to_json(element)))

    single = F.array(*[part(KINDS[name], F.lit(0), F.to_json(name)) for name in SECTIONS])
    objects = F.filter(F.concat(single, *[parts(name) for name in LISTS]), lambda p: p["body"].startswith("{"))
    rejected = F.array(part(REJECTED, F.lit(0), F.col("value")))
    page_id = number_text(variant_text(F.col("page"), "$.page_id")).alias("page_id")
    rows = events.select("partition", "offset", "mid", "ts", page_id, "reason", F.inline(F.when(F.col("reason").isNull(), objects).otherwise(rejected)))
    body = F.when(F.col("reason").isNull(), restore_numbers(F.col("body"))).otherwise(F.col("body"))
    return rows.select("kind", "partition", "offset", "pos", "mid", "ts", "page_id", body.alias("body"), "reason")
