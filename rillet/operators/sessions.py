"""Sessions of continuous use.

Events less than a gap apart always belong together. So the events of each
stretch of one gap's length are first added up, on the map side too, and only
these sums are put in order per device. A device that sends a third of all events
then has a row per half hour of its use, however many events those hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_GAP_MS = 30 * 60 * 1000


def device_sessions(events: DataFrame, gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """Sessions per device: ``mid start_ts end_ts events page_views``.

    ``events`` has one row per event, with ``mid ts is_page``. An event more than
    ``gap_ms`` after the one before it begins a new session. The order of arrival
    plays no part, and sessions may cross midnight.
    """
    stretch = F.expr(f"ts div {max(gap_ms, 1)}")
    sums = events.groupBy("mid", stretch.alias("stretch")).agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count("*").alias("events"), F.count_if("is_page").alias("page_views")
    )
    order = Window.partitionBy("mid").orderBy("stretch")
    begins = F.col("start_ts") - F.lag("end_ts").over(order) > gap_ms
    numbered = sums.withColumn("begins", F.coalesce(begins, F.lit(True)).cast("int")).withColumn("session", F.sum("begins").over(order))
    return numbered.groupBy("mid", "session").agg(
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"),
        F.sum("events").alias("events"), F.sum("page_views").alias("page_views"),
    ).drop("session")
