"""Versions of source rows, with the time span in which each was current.

The changes of one row lie in one topic partition, in offset order. They are
numbered in stretches of offsets first, and the stretches, few per row, then
pass on how many versions came before and when the next change follows. So a row
that takes a third of all changes is spread over as many tasks as it has stretches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Offsets of a topic partition whose changes of one row are numbered together.
STRETCH = 1_000_000

HISTORY_COLUMNS = ["id", "version", "partition", "offset", "pos", "value", "valid_from", "valid_to", "is_current"]


def row_versions(changes: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """One row per insert or update in ``changes`` (see :func:`rillet.operators.cdc.canal_changes`).

    A version is valid from its own commit time to that of the row's next change,
    deletes included. Changes that landed twice count once.
    """
    place = F.struct("offset", "pos")
    part = ["id", "partition", "stretch"]
    order = Window.partitionBy(*part).orderBy("offset", "pos")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = (
        changes.withColumn("stretch", F.expr(f"offset div {stretch}"))
        .withColumn("repeats", F.coalesce(F.lag(place).over(order) == place, F.lit(False)))
        .where("not repeats")
        .withColumn("number", F.count_if(~F.col("deleted")).over(so_far))
        .withColumn("next", F.lead(F.struct("es")).over(order))
    )
    # What a stretch needs to know of the others: versions before it, and the first change after it.
    first = F.min_by(F.struct("es"), place).alias("first")
    stretches = numbered.groupBy(*part).agg(F.max("number").alias("versions"), first)
    along = Window.partitionBy("id").orderBy("partition", "stretch")
    before = F.coalesce(F.sum("versions").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    stretches = stretches.select(*part, before.alias("before"), F.lead("first").over(along).alias("after"))
    following = F.coalesce("next", "after")
    return numbered.join(stretches, part).where("not deleted").select(
        "id", (F.col("before") + F.col("number")).alias("version"), "partition", "offset", "pos", "value",
        F.col("es").alias("valid_from"), following["es"].alias("valid_to"), following.isNull().alias("is_current"),
    )


def latest_rows(changes: DataFrame) -> DataFrame:
    """The current rows of every table in ``changes``: ``table id value``."""
    last = F.max(F.struct("partition", "offset", "pos", "deleted", "value")).alias("last")
    latest = changes.groupBy("table", "id").agg(last)
    return latest.where("not last.deleted").select("table", "id", "last.value")
