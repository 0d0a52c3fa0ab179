"""What users do in the app: the records inside events, sessions, and ways to a purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.events import with_event_sections
from rillet.operators import journeys, sessions
from rillet.operators.events import REJECTED, event_parts
from rillet.session import new_run_dir
from rillet.sources.topics import read_records

PARTS_SCHEMA = "kind string, partition int, offset long, pos int, mid string, ts long, page_id string, body string, reason string"


def event_split_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split app events into start, page, display, action and error records, one folder per kind.

    Events are parsed once and written once. Records that are no valid events land
    beside the others as kind ``rejected``, with their reason and the value unchanged.
    Returns the valid kinds.
    """
    path = (out_dir or new_run_dir(spark, "event-parts")) + "/parts"
    split = event_parts(with_event_sections(read_records(spark, tables_dir, "event_log"), keep=["partition", "offset", "value"]))
    split.distinct().write.mode("overwrite").partitionBy("kind").parquet(path)
    stored = spark.read.schema(PARTS_SCHEMA).parquet(path)
    return stored.where(F.col("kind") != REJECTED).select("kind", "partition", "offset", "pos", "mid", "ts", "page_id", "body")


def device_sessions(spark: SparkSession, tables_dir: str, gap_ms: int = sessions.DEFAULT_GAP_MS) -> DataFrame:
    """Sessions of continuous use per device, with their length, events and page views."""
    events = with_event_sections(read_records(spark, tables_dir, "event_log"), sections=["page"]).where(F.col("reason").isNull())
    is_page = F.coalesce(F.to_json("page").startswith("{"), F.lit(False)).alias("is_page")
    return sessions.device_sessions(events.select("partition", "offset", "mid", "ts", is_page).distinct(), gap_ms)


def purchase_funnel_by_day(
    spark: SparkSession, tables_dir: str, steps: tuple[str, ...] = journeys.PURCHASE_STEPS, tz: str = "UTC", out_dir: str | None = None
) -> DataFrame:
    """Devices that get from an item's page to cart, checkout and payment each day, in that order.

    The log is parsed once: visits to the pages are stored before the steps are counted.
    """
    events = with_event_sections(read_records(spark, tables_dir, "event_log"), tz, sections=["page"]).where(F.col("reason").isNull())
    visits = journeys.step_visits(events, list(steps))
    path = (out_dir or new_run_dir(spark, "purchase-funnel")) + "/visits"
    visits.write.mode("overwrite").parquet(path)
    return journeys.funnel(spark.read.schema(visits.schema).parquet(path), list(steps))


def promotion_clicks_job(spark: SparkSession, tables_dir: str, window_ms: int = journeys.DEFAULT_WINDOW_MS, out_dir: str | None = None) -> DataFrame:
    """How often items shown in the app are opened afterwards on the same device, per day and item."""
    events = with_event_sections(read_records(spark, tables_dir, "event_log"), sections=["page", "displays"]).where(F.col("reason").isNull())
    items = journeys.shown_and_opened(events)
    path = (out_dir or new_run_dir(spark, "promotion-clicks")) + "/items"
    items.write.mode("overwrite").parquet(path)
    return journeys.opened_displays(spark.read.schema(items.schema).parquet(path), window_ms)
