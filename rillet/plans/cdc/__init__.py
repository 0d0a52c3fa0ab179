"""Queries over the Canal and Maxwell change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import cdc
from rillet.session import new_run_dir
from rillet.sinks.keyed import merge_snapshot
from rillet.sources.topics import read_records

CANAL_TABLE = "change_log"
MAXWELL_TABLE = "maxwell_log"


def _canal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_records(spark, tables_dir, CANAL_TABLE)


def _maxwell(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_records(spark, tables_dir, MAXWELL_TABLE)


def parse_canal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, table, row-array size and DDL flag of every Canal message that parses as an object."""
    return cdc.parse_canal(_canal(spark, tables_dir))


def filter_inserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canal messages whose type is exactly INSERT, with their table."""
    return cdc.filter_inserts(_canal(spark, tables_dir))


def explode_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per element of each INSERT message's row array, with its 0-based position."""
    return cdc.explode_rows(_canal(spark, tables_dir))


def canal_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canal messages the router cannot route, with the first reject reason and the value unchanged."""
    return cdc.canal_rejects(_canal(spark, tables_dir))


def canal_routed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed rows of the whole Canal feed, one per ``(partition, offset, pos)``."""
    return cdc.route_canal(_canal(spark, tables_dir)).distinct()


def route_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Destination name (``ods_`` + table) and message count of every table seen in inserts."""
    return cdc.canal_route_names(_canal(spark, tables_dir))


def canal_change_counts_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Updates and deletes per source row over the Canal feed, to find hot rows before building snapshots."""
    return cdc.change_counts_by_key(_canal(spark, tables_dir))


SNAPSHOT_COLUMNS = "partition int, offset long, pos int, deleted boolean, value string"


def apply_changes(spark: SparkSession, changes: DataFrame, key_type: str, out_dir: str) -> DataFrame:
    """Merge row changes into the newest snapshot kept in ``out_dir``, as a new one.

    Deleted keys stay as tombstones in the stored table (a replayed old insert
    cannot resurrect them) and are left out of the returned current rows.
    """
    schema = f"id {key_type}, {SNAPSHOT_COLUMNS}"
    return cdc.current_rows(merge_snapshot(spark, changes, f"{out_dir}/snapshots", schema, "id", ["partition", "offset", "pos"]))


def canal_table_snapshot(
    spark: SparkSession, tables_dir: str, table: str = "order_info", out_dir: str | None = None
) -> DataFrame:
    """Current rows of one source table after applying its Canal changes in order.

    Returns ``id partition offset value`` of the stored snapshot.
    """
    out = out_dir or new_run_dir(spark, f"snapshot-{table}")
    return apply_changes(spark, cdc.canal_changes(_canal(spark, tables_dir), table), "string", out)


def province_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current province dimension, as typed columns."""
    rows = canal_table_snapshot(spark, tables_dir, "base_province")
    v = F.parse_json("value")
    return rows.select(
        F.try_variant_get(v, "$.id", "bigint").alias("id"),
        *[F.try_variant_get(v, f"$.{c}", "string").alias(c) for c in ("name", "region_id", "area_code", "iso_code")],
    )


def maxwell_parse_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed rows of valid Maxwell inserts: destination and the row as JSON text."""
    return cdc.route_maxwell(_maxwell(spark, tables_dir)).distinct()


def maxwell_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maxwell messages the router cannot route, with the first reject reason and the value unchanged."""
    return cdc.maxwell_rejects(_maxwell(spark, tables_dir))


def maxwell_table_snapshot(
    spark: SparkSession, tables_dir: str, table: str = "cart_info", out_dir: str | None = None
) -> DataFrame:
    """Current rows of one Maxwell source table, stored as a keyed snapshot."""
    out = out_dir or new_run_dir(spark, f"maxwell-snapshot-{table}")
    return apply_changes(spark, cdc.maxwell_changes(_maxwell(spark, tables_dir), table), "bigint", out)


def _message_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    canal = cdc.canal_message_stats(_canal(spark, tables_dir))
    maxwell = cdc.maxwell_message_stats(_maxwell(spark, tables_dir))
    return canal.unionByName(maxwell).distinct()


def cdc_message_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and rows per feed, source table, change type and commit day."""
    return cdc.message_counts(_message_stats(spark, tables_dir))


def cdc_delivery_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commit-to-landing delay per feed, source table and commit day."""
    return cdc.delivery_delay(_message_stats(spark, tables_dir))


def cdc_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per change feed, arrival day and router outcome.

    The outcome is ``routed`` for inserts the router forwards, ``skipped``
    for change types it does not forward, or the reject reason. It is the
    change-feed counterpart of the event quality report: a sudden rise of
    rejects or skipped types on one day points at a producer change.
    """
    canal = cdc.canal_outcomes(_canal(spark, tables_dir))
    maxwell = cdc.maxwell_outcomes(_maxwell(spark, tables_dir))
    return cdc.outcomes_by_arrival_day(canal.unionByName(maxwell).distinct())
