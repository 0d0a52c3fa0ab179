"""Payments matched with their orders while both stream in.

Both sides stay in the join's state for as long as the stream lives, because a
payment may come days after its order, or before it. The state is narrow (a few
ids and times per row) and lies in the RocksDB store. Changes that land twice are
dropped by their position before the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.operators.cdc import inserted_rows

PLACE = ["partition", "offset", "pos"]
MATCH_SCHEMA = "payment_id string, order_id string, user_id string, ordered_at long, paid_at long, wait_ms long"


def match_payments(changes: DataFrame, orders: str = "order_info", payments: str = "payment_info") -> DataFrame:
    """One row per payment and order that belong together, as soon as both have arrived.

    ``changes`` are raw change records, streamed or not. Ids compare as text, and a
    null id matches nothing. ``wait_ms`` is the time from the order's commit to the
    payment's, which may be negative.
    """
    bought = inserted_rows(changes, orders, {"order_id": "id", "user_id": "user_id"}).where("order_id is not null")
    paid = inserted_rows(changes, payments, {"payment_id": "id", "paid_order": "order_id"}).where("paid_order is not null")
    bought = bought.dropDuplicates(PLACE).select("order_id", "user_id", F.col("es").alias("ordered_at"))
    paid = paid.dropDuplicates(PLACE).select("payment_id", "paid_order", F.col("es").alias("paid_at"))
    return paid.join(bought, paid["paid_order"] == bought["order_id"]).select(
        "payment_id", "order_id", "user_id", "ordered_at", "paid_at", F.expr("try_subtract(paid_at, ordered_at)").alias("wait_ms")
    )
