"""Change-data-capture operators: filter, unnest, route, snapshot.

Routing is narrow (no shuffle): each message is parsed, filtered and
unnested where it is read. Only de-duplication of repeated landings and
snapshots (last change per key) shuffle, and both aggregate partially before
the exchange, so a hot key or a burst of copies stays bounded per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.functions.cdc import (
    CANAL_CHANGE_TYPES,
    CANAL_INSERT,
    MAXWELL_CHANGE_TYPES,
    MAXWELL_INSERT_TYPES,
    canal_reject_reason,
    maxwell_reject_reason,
    route_name,
    variant_json,
    with_canal_fields,
    with_maxwell_fields,
)
from rillet.functions.exact_numbers import number_text, restore_numbers
from rillet.functions.timefmt import day_of

POS = ["partition", "offset"]
ROUTED_COLUMNS = ["partition", "offset", "pos", "topic", "value"]


def parse_canal(records: DataFrame) -> DataFrame:
    """Type, table, row-array size and DDL flag of every parseable message."""
    m = with_canal_fields(records, POS)
    return m.where("is_object").select(
        "partition", "offset", "type", "table", "data_size", "is_ddl"
    ).distinct()


def filter_inserts(records: DataFrame) -> DataFrame:
    """Messages whose type is exactly ``INSERT`` (case-sensitive)."""
    m = with_canal_fields(records, POS)
    return m.where(F.col("is_object") & (F.col("type") == F.lit(CANAL_INSERT))).select(
        "partition", "offset", "table"
    ).distinct()


def explode_rows(records: DataFrame) -> DataFrame:
    """One row per element of an insert's row array, with its 0-based ``pos``.

    A JSON null element gives a row with a null value; an empty array none.
    """
    m = with_canal_fields(records, POS)
    kept = m.where(F.col("is_object") & (F.col("type") == F.lit(CANAL_INSERT)))
    return (
        kept.select(*POS, F.posexplode("rows").alias("pos", "row"))
        .select(*POS, F.col("pos").cast("int").alias("pos"), variant_json(F.col("row")).alias("value"))
        .distinct()
    )


def tag_canal(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parsed Canal fields of each message with its reject ``reason`` (null when routable)."""
    keep = keep if keep is not None else [*POS, "value"]
    return with_canal_fields(records, keep).withColumn("reason", canal_reject_reason())


def canal_rejects_from_tagged(tagged: DataFrame) -> DataFrame:
    """Rejected messages of a tagged frame: ``partition offset reason value``."""
    return tagged.where(F.col("reason").isNotNull()).select(*POS, "reason", "value")


def canal_routes_from_tagged(tagged: DataFrame, prefix: str = "ods_") -> DataFrame:
    """Routed rows of a tagged frame: ``partition offset pos topic value``."""
    ok = tagged.where(
        F.col("is_object") & (F.col("type") == F.lit(CANAL_INSERT)) & F.col("reason").isNull()
    )
    return ok.select(
        *POS, route_name(F.col("table"), prefix).alias("topic"), F.posexplode("rows").alias("pos", "row")
    ).select(*POS, F.col("pos").cast("int").alias("pos"), "topic", restore_numbers(F.to_json("row")).alias("value"))


def canal_rejects(records: DataFrame) -> DataFrame:
    """Messages the router cannot route, with the first reason that applies."""
    return canal_rejects_from_tagged(tag_canal(records)).distinct()


def route_canal(records: DataFrame, prefix: str = "ods_") -> DataFrame:
    """Routed rows of valid inserts: ``partition offset pos topic value``.

    Narrow: no shuffle. Callers that read landed tables with repeated
    records de-duplicate the input first (:func:`rillet.sources.topics.distinct_records`).
    """
    return canal_routes_from_tagged(tag_canal(records, POS), prefix)


def canal_route_names(records: DataFrame, prefix: str = "ods_") -> DataFrame:
    """Destination of every table seen in inserts, with its message count."""
    m = with_canal_fields(records, POS)
    ins = m.where(
        F.col("is_object") & (F.col("type") == F.lit(CANAL_INSERT)) & F.col("table").isNotNull()
    )
    return ins.groupBy("table").agg(F.count_distinct("partition", "offset").alias("messages")).select(
        "table", route_name(F.col("table"), prefix).alias("topic"), "messages"
    )


def rows_per_destination(routed: DataFrame) -> DataFrame:
    """How many routed rows each destination received."""
    return routed.groupBy("topic").agg(F.count(F.lit(1)).alias("rows"))


def field_text(row, name: str):
    """A row's field as the text or number that was sent; null when absent."""
    return number_text(F.try_variant_get(row, f"$.{name}", "string"))


def mentions(table: str):
    """Whether a raw message can be about ``table``, told before it is parsed.

    JSON may spell any letter as an escape, so messages with escapes stay.
    """
    return F.col("value").contains(table) | F.col("value").contains("\\u")


def inserted_rows(records: DataFrame, table: str, fields: dict[str, str]) -> DataFrame:
    """Rows that the router sends to ``table``'s destination: ``partition offset pos es`` and ``fields``.

    ``fields`` maps column names to the row's own field names.
    """
    tagged = tag_canal(records.where(mentions(table)), POS)
    ok = tagged.where(F.col("is_object") & (F.col("type") == F.lit(CANAL_INSERT)) & F.col("reason").isNull() & (F.col("table") == F.lit(table)))
    rows = ok.select(*POS, "es", F.posexplode("rows").alias("pos", "row"))
    return rows.select(*POS, "pos", "es", *[field_text("row", name).alias(column) for column, name in fields.items()])


def canal_changes(records: DataFrame, *tables: str) -> DataFrame:
    """Row changes of some source tables: ``table id partition offset pos es deleted value``.

    Inserts that the router rejects are not applied; updates and deletes
    apply each non-null row element that has an ``id``.
    """
    m = with_canal_fields(records, POS).withColumn("reason", canal_reject_reason())
    ok = m.where(
        F.col("is_object")
        & F.col("type").isin(*CANAL_CHANGE_TYPES)
        & F.col("table").isin(*tables)
        & F.col("reason").isNull()
    )
    rows = ok.select(*POS, "table", "type", "es", F.posexplode("rows").alias("pos", "row"))
    return rows.where(~F.is_variant_null("row")).select(
        "table",
        field_text("row", "id").alias("id"),
        *POS,
        F.col("pos").cast("int").alias("pos"),
        "es",
        (F.col("type") == F.lit("DELETE")).alias("deleted"),
        restore_numbers(F.to_json("row")).alias("value"),
    ).where(F.col("id").isNotNull())


def maxwell_changes(records: DataFrame, table: str) -> DataFrame:
    """Row changes of one Maxwell source table: ``id partition offset pos deleted value``."""
    m = with_maxwell_fields(records, POS)
    ok = m.where(
        F.col("is_object")
        & F.col("type").isin(*MAXWELL_CHANGE_TYPES)
        & (F.col("table") == F.lit(table))
        & F.col("has_row")
    )
    return ok.select(
        F.try_variant_get("row", "$.id", "bigint").alias("id"),
        *POS,
        F.lit(0).alias("pos"),
        (F.col("type") == F.lit("delete")).alias("deleted"),
        F.col("row_json").alias("value"),
    ).where(F.col("id").isNotNull())


def change_counts_by_key(records: DataFrame) -> DataFrame:
    """Updates and deletes per source row (``table id``) that has any."""
    m = with_canal_fields(records, POS)
    changes = m.where(F.col("is_object") & F.col("type").isin("UPDATE", "DELETE") & F.col("table").isNotNull())
    ids = F.transform("rows", lambda row: number_text(F.try_variant_get(row, "$.id", "string")))
    rows = changes.select(*POS, "table", "type", ids.alias("ids")).distinct()
    return rows.select("table", "type", F.explode("ids").alias("id")).where("id is not null").groupBy("table", "id").agg(
        F.count_if(F.col("type") == "UPDATE").alias("updates"), F.count_if(F.col("type") == "DELETE").alias("deletes")
    )


def current_rows(snapshot: DataFrame) -> DataFrame:
    """Surviving rows of a merged snapshot: ``id partition offset value``."""
    return snapshot.where(~F.col("deleted")).select("id", "partition", "offset", "value")


def tag_maxwell(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parsed Maxwell fields of each message with its reject ``reason`` (null when routable)."""
    keep = keep if keep is not None else [*POS, "value"]
    return with_maxwell_fields(records, keep).withColumn("reason", maxwell_reject_reason()).drop("row")


def maxwell_rejects_from_tagged(tagged: DataFrame) -> DataFrame:
    """Rejected messages of a tagged frame: ``partition offset reason value``."""
    return tagged.where(F.col("reason").isNotNull()).select(*POS, "reason", "value")


def maxwell_routes_from_tagged(tagged: DataFrame, prefix: str = "ods_") -> DataFrame:
    """Routed rows of a tagged frame: ``partition offset topic value``."""
    ok = tagged.where(F.col("is_object") & F.col("type").isin(*MAXWELL_INSERT_TYPES) & F.col("reason").isNull())
    return ok.select(*POS, route_name(F.col("table"), prefix).alias("topic"), F.col("row_json").alias("value"))


def route_maxwell(records: DataFrame, prefix: str = "ods_") -> DataFrame:
    """Routed rows of valid Maxwell inserts: ``partition offset topic value``."""
    return maxwell_routes_from_tagged(tag_maxwell(records, POS), prefix)


def maxwell_rejects(records: DataFrame) -> DataFrame:
    """Maxwell messages that cannot be routed, with the first reason that applies."""
    return maxwell_rejects_from_tagged(tag_maxwell(records)).distinct()


def canal_message_stats(records: DataFrame) -> DataFrame:
    """Per-message facts of Canal messages with a table: ``feed table type day rows commit_ms append_time``."""
    m = with_canal_fields(records, ["topic", *POS, "append_time"])
    ok = m.where(F.col("is_object") & F.col("table").isNotNull())
    return ok.select(
        F.col("topic").alias("feed"),
        *POS,
        "table",
        "type",
        "commit_ms",
        F.coalesce(F.col("data_size"), F.lit(0)).cast("long").alias("rows"),
        "append_time",
    )


def maxwell_message_stats(records: DataFrame) -> DataFrame:
    """Per-message facts of Maxwell messages with a table: ``feed table type rows commit_ms append_time``."""
    m = with_maxwell_fields(records, ["topic", *POS, "append_time"])
    ok = m.where(F.col("is_object") & F.col("table").isNotNull())
    return ok.select(
        F.col("topic").alias("feed"),
        *POS,
        "table",
        "type",
        "commit_ms",
        F.col("has_row").cast("long").alias("rows"),
        "append_time",
    )


def message_counts(stats: DataFrame) -> DataFrame:
    """Messages and rows per feed, table, type and commit day.

    ``stats`` must be one row per record.
    """
    day = F.when(F.col("commit_ms").isNotNull(), day_of(F.col("commit_ms"))).alias("day")
    return stats.groupBy("feed", "table", "type", day).agg(
        F.count(F.lit(1)).alias("messages"), F.sum("rows").cast("long").alias("rows")
    )


def delivery_delay(stats: DataFrame) -> DataFrame:
    """Commit-to-landing delay per feed, table and commit day."""
    ok = stats.where(F.col("commit_ms").isNotNull()).withColumn(
        "delay_ms", F.unix_millis("append_time") - F.col("commit_ms")
    )
    return ok.groupBy("feed", "table", day_of(F.col("commit_ms")).alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.max("delay_ms").alias("max_delay_ms"),
        F.sum("delay_ms").cast("long").alias("total_delay_ms"),
    )


def outcome_column(reason, routable):
    """``routed``, ``skipped`` (a type the router does not forward) or the reject reason."""
    return F.when(reason.isNotNull(), reason).when(routable, F.lit("routed")).otherwise(F.lit("skipped"))


def canal_outcomes(records: DataFrame) -> DataFrame:
    """Per record: ``feed partition offset append_time outcome`` of the Canal router."""
    m = with_canal_fields(records, ["topic", *POS, "append_time"]).withColumn("reason", canal_reject_reason())
    routable = F.col("type") == F.lit(CANAL_INSERT)
    return m.select(F.col("topic").alias("feed"), *POS, "append_time",
                    outcome_column(F.col("reason"), routable).alias("outcome"))


def maxwell_outcomes(records: DataFrame) -> DataFrame:
    """Per record: ``feed partition offset append_time outcome`` of the Maxwell router."""
    m = with_maxwell_fields(records, ["topic", *POS, "append_time"]).withColumn("reason", maxwell_reject_reason())
    routable = F.col("type").isin(*MAXWELL_INSERT_TYPES)
    return m.select(F.col("topic").alias("feed"), *POS, "append_time",
                    outcome_column(F.col("reason"), routable).alias("outcome"))


def outcomes_by_arrival_day(outcomes: DataFrame) -> DataFrame:
    """Messages per feed, arrival day (UTC) and outcome. ``outcomes`` is one row per record."""
    day = day_of(F.unix_millis("append_time"), "UTC").alias("arrival_day")
    return outcomes.groupBy("feed", day, "outcome").agg(F.count(F.lit(1)).alias("messages"))
