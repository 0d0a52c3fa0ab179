"""Joins against small dimension tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension, as JSON text, that is shipped to every executor.
DEFAULT_BROADCAST_BYTES = 64 << 20


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    on: Column | list[str] | str,
    how: str = "left",
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Join ``fact`` to ``dim``, broadcasting ``dim`` only when it is small.

    The dimension's bytes are summed first (it is expected to be small, so this
    is a cheap job); above ``max_broadcast_bytes`` the join falls back to
    Spark's own choice, a shuffled sort-merge join.
    """
    size = dim.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    side = F.broadcast(dim) if size <= max_broadcast_bytes else dim
    return fact.join(side, on, how)


# A key with more rows than this is dealt out over several tasks.
HOT_ROWS = 1_000_000


def join_hot_keys(fact: DataFrame, dim: DataFrame, key: str, hot_rows: int = HOT_ROWS, parts: int = 64) -> DataFrame:
    """Left join of ``fact`` to ``dim`` on ``key``, whatever share of the rows one key has.

    Keys with more than ``hot_rows`` rows are found first; there are at most as
    many as ``fact`` holds that number of rows. Their rows are spread over
    ``parts`` tasks, and each of these gets the key's row of ``dim``. Null keys
    match nothing and are spread as well.
    """
    rows = F.xxhash64(*[c for c in fact.columns if c != key])
    spread = F.pmod(rows, F.lit(parts)).cast("int")
    hot = fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_rows")).where(F.col("_rows") > hot_rows).select(key, F.lit(True).alias("_hot"))
    is_hot = F.coalesce(F.col("_hot"), F.lit(False))
    left = join_dimension(fact, hot, key).withColumn("_part", F.when(is_hot | F.col(key).isNull(), spread).otherwise(0)).drop("_hot")
    copies = F.when(is_hot, F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0)))
    right = join_dimension(dim, hot, key).withColumn("_part", F.explode(copies)).drop("_hot")
    return left.join(right, [key, "_part"], "left").drop("_part")
