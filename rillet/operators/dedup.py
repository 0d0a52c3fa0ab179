"""First event per device and day.

The batch form is one aggregation keyed by ``(dt, mid)``: the winner is the
smallest ``(ts, partition, offset)`` (or ``(partition, offset)`` in arrival
order), found with ``min`` over a struct whose leading fields are the order.
The aggregation is partial on the map side, so a device that sends a large
share of all events still ships one candidate per map task, and repeated
landings of a record cannot change a minimum, so no separate de-duplication
shuffle is needed.

The streaming forms keep the seen ``(dt, mid)`` pairs in Spark's state store;
see :mod:`rillet.streaming.device_days`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDERS = {
    "event_time": ["ts", "partition", "offset"],
    "arrival": ["partition", "offset", "ts"],
}


def first_seen_per_day(events: DataFrame, order: str = "event_time") -> DataFrame:
    """Name the first record of each ``(dt, mid)`` under ``order``.

    ``events`` are valid events with ``dt mid partition offset ts``.
    Returns ``dt mid partition offset ts``.
    """
    if order not in ORDERS:
        raise ValueError(f"order must be one of {sorted(ORDERS)}, got {order!r}")
    keys = ORDERS[order]
    win = F.min(F.struct(*[F.col(k) for k in keys])).alias("w")
    return events.groupBy("dt", "mid").agg(win).select(
        "dt", "mid", "w.partition", "w.offset", "w.ts"
    )


def device_day_rows(events: DataFrame) -> DataFrame:
    """One device-day row per ``(dt, mid)`` holding that device's first event.

    ``events`` are valid events with ``partition offset mid uid ar ch vc ts
    dt hr``. The winner is the smallest ``(ts, partition, offset)``; ``uid``
    plays no part in identity. Returns the nine-column row
    ``mid uid ar ch vc dt hr mi ts``.
    """
    win = F.min(
        F.struct("ts", "partition", "offset", "uid", "ar", "ch", "vc", "hr")
    ).alias("w")
    return events.groupBy("dt", "mid").agg(win).select(
        "mid",
        "w.uid",
        "w.ar",
        "w.ch",
        "w.vc",
        "dt",
        "w.hr",
        F.lit("00").alias("mi"),
        "w.ts",
    )
