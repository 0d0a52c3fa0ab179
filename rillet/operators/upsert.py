"""Whole-document writes to a keyed index.

The key is ``doc_id`` (never the body's own ``id``). The latest write per
key (greatest ``seq``) replaces every field, nulls included. The latest
write per key is found with a partial aggregation, so a document that gets
a large share of all writes is reduced on the map side; the merge with the
index is then a one-to-one join on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIELDS = ["index_name", "id", "movie_name", "name"]
INDEX_COLUMNS = ["doc_id", *FIELDS, "last_seq"]


def latest_per_key(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Per ``key``, the row with the greatest ``order`` columns."""
    values = [c for c in rows.columns if c != key and c not in order]
    last = F.max(F.struct(*order, *values)).alias("last")
    return rows.groupBy(key).agg(last).select(key, "last.*").select(*rows.columns)


def index_from_store(store: DataFrame) -> DataFrame:
    """Stored documents as an index with no write applied yet."""
    return store.select("doc_id", *FIELDS, F.lit(None).cast("long").alias("last_seq"))


def latest_writes(writes: DataFrame) -> DataFrame:
    """The greatest-``seq`` write per ``doc_id`` (repeated rows count once)."""
    last = F.max(F.struct("seq", *FIELDS)).alias("w")
    return writes.groupBy("doc_id").agg(last).select(
        "doc_id", *[F.col(f"w.{f}").alias(f) for f in FIELDS], F.col("w.seq").alias("seq")
    )


def apply_writes(index: DataFrame | None, writes: DataFrame) -> DataFrame:
    """Merge writes into the index by ``doc_id``.

    A write never replaces a document whose ``last_seq`` is greater or equal,
    so applying the same writes again changes nothing.
    """
    w = latest_writes(writes).alias("w")
    if index is None:
        return w.select("doc_id", *FIELDS, F.col("seq").alias("last_seq"))
    i = index.alias("i")
    joined = i.join(w, F.col("i.doc_id") == F.col("w.doc_id"), "full_outer")
    take = F.col("w.seq").isNotNull() & (F.col("i.last_seq").isNull() | (F.col("w.seq") > F.col("i.last_seq")))
    return joined.select(
        F.coalesce(F.col("i.doc_id"), F.col("w.doc_id")).alias("doc_id"),
        *[F.when(take, F.col(f"w.{f}")).otherwise(F.col(f"i.{f}")).alias(f) for f in FIELDS],
        F.when(take, F.col("w.seq")).otherwise(F.col("i.last_seq")).alias("last_seq"),
    )
