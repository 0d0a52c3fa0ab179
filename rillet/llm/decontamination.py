"""Search for benchmark items copied into documents.

Where a document shares a five-word shingle with an item, the item's place in
it is known, and a window of exactly the item's size is cut out. Windows and
items get 64-bit SimHash fingerprints of their words. Fingerprints are cut into
one block more than the bits that may differ, so any two within that radius
agree in a block and meet in a join on blocks. What meets within the radius is
compared exactly, by shingles weighted with how often they occur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.stored import join_by_size


SHINGLE = 5
SIMILARITY = 0.8
RADIUS = 15
BITS = 64 // (RADIUS + 1)


def word_hashes(text: Column) -> Column:
    """Hashes of the words of a text: runs of letters and digits, lower-cased."""
    return F.transform(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)), lambda w: F.xxhash64(w))


def shingle_at(words: str, place: Column | str) -> Column:
    """Hash of the five words from ``place``."""
    place = F.col(place) if isinstance(place, str) else place
    return F.xxhash64(*[F.get(words, place + i) for i in range(SHINGLE)])


def all_shingles(words: str) -> Column:
    return F.transform(F.sequence(F.lit(0), F.size(words) - SHINGLE), lambda i: shingle_at(words, i))


def exploded_shingles(texts: DataFrame, key: str) -> DataFrame:
    """Every shingle of every text of five words or more, with its place."""
    places = texts.where(F.size("words") >= SHINGLE).select(
        key, "words", F.explode(F.sequence(F.lit(0), F.size("words") - SHINGLE)).alias("place")
    )
    return places.select(key, "place", shingle_at("words", "place").alias("shingle"))


def simhash(words: str) -> Column:
    """Each bit is what most of the word hashes have there."""
    return F.expr(
        f"""aggregate(sequence(0, 63), 0L, (bits, b) -> bits | shiftleft(
            if(2 * aggregate({words}, 0, (n, h) -> n + getbit(h, b)) > size({words}), 1L, 0L), b))"""
    )


def with_blocks(prints: DataFrame) -> DataFrame:
    """One row per fingerprint block."""
    blocks = F.array(*[F.shiftrightunsigned("print", BITS * i).bitwiseAND(F.lit((1 << BITS) - 1)) for i in range(RADIUS + 1)])
    return prints.select("*", F.posexplode(blocks).alias("block", "bits"))


def weighted_similarity(a: str, b: str) -> Column:
    """Shared shingles over all shingles, each as often as it occurs."""
    return F.expr(
        f"""aggregate(array_intersect({a}, {b}), 0, (n, s) -> n + least(
            size(filter({a}, x -> x = s)), size(filter({b}, x -> x = s))))"""
    )


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, first_word, similarity``: each leaked item's best window in each document.

    Reads ``doc_id`` and ``text``, ``item_id`` and ``text``; other columns are
    ignored. Null texts match nothing, and neither do items of fewer than five
    words, which occur in any text by chance. Repeated rows give one result; of
    equally similar windows the first counts. Rows without an id are left out.
    """
    texts = docs.where("doc_id is not null").select("doc_id", word_hashes(F.col("text")).alias("words"))
    items = (
        benchmark.where("item_id is not null")
        .select("item_id", word_hashes(F.col("text")).alias("item_words"))
        .where(F.size("item_words") >= SHINGLE)
        .distinct()
    )
    item_shingles = exploded_shingles(items.withColumnRenamed("item_words", "words"), "item_id").join(
        items.select("item_id", F.size("item_words").alias("size")), "item_id"
    )
    # Where in a text an item would begin, by size of the item.
    places = item_shingles.select("shingle", F.col("place").alias("into"), "size").distinct()
    begins = (
        join_by_size(exploded_shingles(texts, "doc_id"), places, "shingle", "inner")
        .select("doc_id", F.greatest(F.col("place") - F.col("into"), F.lit(0)).alias("first_word"), "size")
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("first_word", "size")).alias("begins"))
    )
    windows = (
        texts.join(begins, "doc_id")
        .select("doc_id", "words", F.inline("begins"))
        .select("doc_id", "first_word", "size", F.slice("words", F.col("first_word") + 1, F.col("size")).alias("window"))
        .where(F.size("window") >= SHINGLE)
        .distinct()
    )
    prints = with_blocks(windows.withColumn("print", simhash("window")))
    item_prints = with_blocks(items.withColumn("print", simhash("item_words"))).withColumnRenamed("print", "item_print")
    near = (
        prints.join(item_prints.withColumn("size", F.size("item_words")), ["size", "block", "bits"])
        .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
        .select("doc_id", "item_id", "first_word", "window", "item_words")
        .distinct()
        .select("doc_id", "item_id", "first_word", all_shingles("window").alias("a"), all_shingles("item_words").alias("b"))
        .withColumn("both", weighted_similarity("a", "b"))
        .withColumn("similarity", F.col("both") / (F.size("a") + F.size("b") - F.col("both")))
    )
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("before")))
    return (
        near.where(F.col("similarity") >= SIMILARITY)
        .groupBy("doc_id", "item_id")
        .agg(best.alias("best"))
        .select("doc_id", "item_id", (-F.col("best.before")).alias("first_word"), "best.similarity")
    )


def leaked_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return find_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
