"""Exact copies of texts, found by merging sorted runs of digests in a tree.

Every partition of the documents makes one run: its digests, each with the
smallest row that has it. Runs then merge, ``FAN_IN`` into one, until one is
left. A merge sorts rows by run and digest, spread over all tasks, so no task
ever holds a whole run. Texts count as equal when their SHA-256 and length agree
as well as the digest, at every level.

The surviving rows travel back down the same tree. A text that fills a third of
the corpus is thus only ever looked up within one run, never in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.stored import join_by_size, stored

# Runs that merge into one at each level.
FAN_IN = 16
# The digest orders the runs; the other two tell apart texts whose digests collide.
TEXT = ["digest", "sha256", "n_bytes"]


def normalised(text: Column) -> Column:
    """``text`` with every stretch of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def digest_runs(documents: DataFrame) -> DataFrame:
    """``run row doc_id`` and the digests of every row, stored so that rows keep their numbers."""
    numbered = documents.select(
        F.spark_partition_id().cast("long").alias("run"),
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id"),
        normalised(F.col("text")).alias("text"),
    )
    return stored(
        numbered.select("run", "row", "doc_id", F.xxhash64("text").alias("digest"),
                        F.unhex(F.sha2("text", 256)).alias("sha256"), F.octet_length("text").alias("n_bytes")),
        "digest-runs",
    )


def merge_runs(rows: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Per run and text of ``rows``: the smallest row of the whole corpus, and how many there are.

    A null id comes after all others, and rows with equal ids rank by their number.
    """
    rank = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "row")
    level = rows.groupBy("run", *TEXT).agg(F.min(rank).alias("first"), F.count("*").alias("n"))
    levels = [stored(level, "merged-runs")]
    runs = (rows.agg(F.max("run")).first()[0] or 0) + 1
    while runs > 1:
        wider = levels[-1].withColumn("run", F.expr(f"run div {fan_in}"))
        levels.append(stored(wider.groupBy("run", *TEXT).agg(F.min("first").alias("first"), F.sum("n").alias("n")), "merged-runs"))
        runs = -(-runs // fan_in)
    known = levels.pop()
    while levels:
        below = levels.pop().select(F.col("run").alias("below"), F.expr(f"run div {fan_in}").alias("run"), *TEXT)
        known = below.join(known, ["run", *TEXT]).drop("run").withColumnRenamed("below", "run")
    return known


def exact_copies(documents: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """One row per row of ``documents``: which row stays of all that have its text.

    Texts are equal when they agree after every stretch of white space became one
    space. Of equal texts, the smallest ``doc_id`` stays. Reads ``doc_id`` and
    ``text`` and ignores other columns. Null texts count as empty and equal one
    another. Ids may be null (they come last) or repeated: of rows that share both
    text and id, exactly one is ``kept``. An empty table gives no rows.
    """
    return _decided(digest_runs(documents), fan_in).drop("row")


def _decided(rows: DataFrame, fan_in: int) -> DataFrame:
    return rows.join(merge_runs(rows, fan_in), ["run", *TEXT]).select(
        "row",
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        F.col("n").alias("group_size"),
        (F.col("row") == F.col("first.row")).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
    )


def drop_exact_copies(documents: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """The rows of ``documents`` that :func:`exact_copies` keeps, with all their columns."""
    given = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("given")
    numbered = stored(documents.select(given, F.monotonically_increasing_id().alias("number")), "numbered-documents")
    # The number stands in for the id where ids tie, so it is part of the id here.
    keyed = numbered.select(F.struct(F.isnull("given.doc_id").alias("no_id"), "given.doc_id", "number").alias("doc_id"), "given.text")
    gone = _decided(digest_runs(keyed), fan_in).where("not kept").select("doc_id.number")
    return join_by_size(numbered, gone, "number", "left_anti").select("given.*")


def documents_without_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents are exact copies of which, so that one of each text is trained on."""
    return exact_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"))
