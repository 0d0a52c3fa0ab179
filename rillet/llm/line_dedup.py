"""Removal of repeated runs of lines.

Every three consecutive lines are hashed together. Where such a window occurs
more than once in the corpus, all but its first occurrence (by document id,
then line) are removed; overlapping windows cover longer runs between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 3


def text_lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def document_key(doc_id: Column, text: Column) -> Column:
    """What tells documents apart: the id, then the text's checksum, as ids may be null or repeated."""
    return F.struct(doc_id.alias("id"), F.unhex(F.md5(text)).alias("text"))


def line_windows(docs: DataFrame) -> DataFrame:
    """One row per three consecutive lines: two independent hashes, document and first line.

    Windows of blank lines alone are left out.
    """
    lines = docs.select(document_key(F.col("doc_id"), F.col("text")).alias("doc"), text_lines(F.col("text")).alias("lines"))
    starts = lines.where(F.size("lines") >= WINDOW).select(
        "doc", "lines", F.explode(F.sequence(F.lit(0), F.size("lines") - WINDOW)).alias("line")
    )
    window = [F.get("lines", F.col("line") + i) for i in range(WINDOW)]
    return starts.where(F.trim(F.concat(*window)) != "").select(
        F.xxhash64(*window).alias("h1"), F.xxhash64(F.lit(WINDOW), *window).alias("h2"), "doc", "line"
    )


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with later copies of repeated three-line windows cut from ``text``.

    All columns stay; ``n_lines`` and ``n_removed`` (lines) are added, and
    replace columns of the same names. A null text stays null with no lines.
    Texts of one or two lines are never touched. Rows that share both id and
    text count as one document and lose the same lines.
    """
    windows = line_windows(docs)
    first = (
        windows.groupBy("h1", "h2")
        .agg(F.min(F.struct("doc", "line")).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
    )
    later = windows.join(first, ["h1", "h2"]).where(F.struct("doc", "line") > F.col("first"))
    covered = later.groupBy("doc").agg(F.collect_set("line").alias("starts"))

    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    both = row.join(covered, document_key(F.col("row.doc_id"), F.col("row.text")) == F.col("doc"), "left")
    lines = text_lines(F.col("row.text"))
    # The last line that a removal beginning at or before a line can reach.
    kept = F.filter(
        lines, lambda _, i: ~F.arrays_overlap("starts", F.array(*[i - back for back in range(WINDOW)]))
    )
    result = both.select("row", lines.alias("lines"), F.when(F.col("starts").isNull(), lines).otherwise(kept).alias("kept"))
    columns = [F.col(f"row.`{c}`") for c in docs.columns if c not in ("text", "n_lines", "n_removed")]
    return result.select(
        *columns,
        F.array_join("kept", "\n").alias("text"),
        F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("lines") - F.size("kept"), F.lit(0)).alias("n_removed"),
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with repeated runs of lines removed, and how many lines went."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return remove_repeated_lines(docs).select("doc_id", "text", "n_lines", "n_removed")
