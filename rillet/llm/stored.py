"""Intermediate tables, and joins of large texts with sides of a measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.session import new_run_dir

# Largest side, as JSON text, that is sent to every executor (about a third of
# this in memory). Beyond it the join is shuffled.
MOST_BROADCAST_BYTES = 64 << 20


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written once to the shared checkpoint folder and read back."""
    path = new_run_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def join_by_size(texts: DataFrame, side: DataFrame, on: str, how: str = "left") -> DataFrame:
    """Join ``texts`` with ``side``, leaving the texts in place while the side is small.

    The side is stored first, so that measuring it does not compute it twice.
    """
    side = stored(side, "join-side")
    size = side.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return texts.join(F.broadcast(side) if size <= MOST_BROADCAST_BYTES else side, on, how)
