"""Parsing database change messages of the two change feeds.

Canal messages carry ``type``, ``table``, ``es`` (commit time, epoch
milliseconds), ``isDdl`` and ``data``, an array of row objects. Maxwell
messages carry ``type``, ``table``, ``ts`` (commit time, epoch seconds) and
``data``, one row object.

Row payloads are read as variants: a variant keeps up to 38 digits of a number
(a double would not) and serialises back to JSON with null fields kept. Longer
numbers are carried as text. ``table`` is a variant too, so a non-text table can be told apart from
a missing one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions.exact_numbers import mark_wide_numbers, number_text, restore_numbers
from rillet.functions.once import select_once
from rillet.functions.strict_json import STRICT_SYNTAX, is_one_json_value
from rillet.functions.timefmt import representable

CANAL_SCHEMA = "type string, table variant, data variant, es string, isDdl variant, _corrupt string"
MAXWELL_SCHEMA = "type string, table variant, data variant, ts string, _corrupt string"
JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt", **STRICT_SYNTAX}

# Change types the Canal router forwards, and the ones a table snapshot applies.
CANAL_INSERT = "INSERT"
CANAL_CHANGE_TYPES = ["INSERT", "UPDATE", "DELETE"]
# Maxwell types that carry a new row, and the ones a table snapshot applies.
MAXWELL_INSERT_TYPES = ["insert", "bootstrap-insert"]
MAXWELL_CHANGE_TYPES = ["insert", "bootstrap-insert", "update", "delete"]

# Destination prefix of routed rows: ``ods_`` followed by the source table.
ODS_PREFIX = "ods_"


def is_json_object(j: Column) -> Column:
    """True when the JSON reader parsed the value as an object."""
    return j.isNotNull() & j["_corrupt"].isNull()


def route_name(table: Column, prefix: str = ODS_PREFIX) -> Column:
    """Destination of a routed row: the prefix followed by the table name."""
    return F.concat(F.lit(prefix), table)


def variant_json(v: Column) -> Column:
    """JSON text of a variant value; null for a missing value or JSON null."""
    return F.when(v.isNotNull() & ~F.is_variant_null(v), restore_numbers(F.to_json(v)))


def with_canal_fields(records: DataFrame, keep: list[str]) -> DataFrame:
    """Parse Canal messages; adds ``is_object type table rows data_size
    is_ddl es commit_ms``.

    ``es`` is the commit time as sent, ``commit_ms`` the same where it is a
    time of the years 0001 to 9999.

    ``rows`` is the ``data`` array as variants (null unless ``data`` is an
    array).
    """
    j = F.when(is_one_json_value(F.col("value")), F.from_json(mark_wide_numbers(F.col("value")), CANAL_SCHEMA, JSON_OPTIONS))
    parsed = select_once(records, keep, {"_m": j})
    m = F.col("_m")
    rows = F.try_variant_get(m["data"], "$", "array<variant>")
    es = F.when(m["es"].rlike(r"^-?[0-9]+$"), F.expr("try_cast(_m.es AS BIGINT)"))
    return select_once(parsed, keep, {
        "is_object": F.coalesce(is_json_object(m), F.lit(False)),
        "type": m["type"],
        "table": number_text(F.try_variant_get(m["table"], "$", "string")),
        "rows": rows,
        "data_size": F.when(rows.isNotNull(), F.size(rows)).cast("int"),
        "is_ddl": F.try_variant_get(m["isDdl"], "$", "boolean"),
        "es": es,
        "commit_ms": representable(es),
    })


def canal_reject_reason() -> Column:
    """Why the Canal router cannot route a message; null when it can.

    Only exact ``INSERT`` messages are routed, so only they can be rejects.
    """
    is_insert = F.col("type") == F.lit(CANAL_INSERT)
    has_null_row = F.exists(F.col("rows"), lambda x: F.is_variant_null(x))
    return (
        F.when(~F.col("is_object"), F.lit("malformed"))
        .when(is_insert & F.col("table").isNull(), F.lit("no_table"))
        .when(is_insert & F.col("rows").isNull(), F.lit("null_data"))
        .when(is_insert & has_null_row, F.lit("null_row"))
    )


def with_maxwell_fields(records: DataFrame, keep: list[str]) -> DataFrame:
    """Parse Maxwell messages; adds ``is_object type table table_is_text
    row_json has_row commit_ms``.
    """
    j = F.when(is_one_json_value(F.col("value")), F.from_json(mark_wide_numbers(F.col("value")), MAXWELL_SCHEMA, JSON_OPTIONS))
    parsed = select_once(records, keep, {"_m": j})
    m = F.col("_m")
    with_json = select_once(parsed, [*keep, "_m"], {"row_json": variant_json(m["data"])})
    return with_json.select(
        *keep,
        F.coalesce(is_json_object(m), F.lit(False)).alias("is_object"),
        m["type"].alias("type"),
        F.try_variant_get(m["table"], "$", "string").alias("table"),
        (F.schema_of_variant(m["table"]) == F.lit("STRING")).alias("table_is_text"),
        m["data"].alias("row"),
        "row_json",
        F.coalesce(F.col("row_json").startswith("{"), F.lit(False)).alias("has_row"),
        representable(F.when(m["ts"].rlike(r"^-?[0-9]+$"), F.expr("try_multiply(try_cast(_m.ts AS BIGINT), 1000L)"))).alias("commit_ms"),
    )


def maxwell_reject_reason() -> Column:
    """Why a Maxwell message cannot be routed; null when it can."""
    is_insert = F.col("type").isin(*MAXWELL_INSERT_TYPES)
    return (
        F.when(~F.col("is_object"), F.lit("malformed"))
        .when(is_insert & ~F.coalesce(F.col("table_is_text"), F.lit(False)), F.lit("no_table"))
        .when(is_insert & ~F.col("has_row"), F.lit("no_data"))
    )
