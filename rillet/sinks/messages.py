"""Routed rows as messages to the topics that they name.

A message has a ``topic``, no ``key`` and the row's JSON text as its ``value``,
which is what a topic sink takes. A micro-batch that is repeated after a crash
sends its messages again, so consumers should tell rows apart by their content
or read the router's stored destinations, which hold each row once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_messages(routed: DataFrame) -> DataFrame:
    """``topic key value``: one message without a key per routed row."""
    return routed.select("topic", F.lit(None).cast("string").alias("key"), "value")


def sender(format: str, **options: str) -> Callable[[DataFrame], None]:
    """A function that sends routed rows through a sink, in one write for all topics.

    ``sender("kafka", **{"kafka.bootstrap.servers": "host:9092"})`` sends each row to
    its own topic.
    """

    def send(routed: DataFrame) -> None:
        as_messages(routed).write.format(format).options(**options).mode("append").save()

    return send
