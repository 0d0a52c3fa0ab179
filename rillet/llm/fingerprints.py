"""Document fingerprints by consistent weighted sampling.

A text is a bag of five-word shingles weighted by how often they occur. For each
of the fingerprint's samples a shingle draws two gamma variables and a uniform
one from its hash; with its weight they give it a level and a rank, and the
shingle of lowest rank is the sample. Two texts agree in a sample with a
probability equal to their generalised Jaccard similarity, so the share of equal
samples estimates it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.stored import join_by_size, stored

SHINGLE = 5
SAMPLES = 32
HEX = 8


def weighted_shingles(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, shingle, weight``: the distinct shingles of every text.

    Words lie between white space, lower-cased. Fewer than five words are one
    shingle; a text without words gives one row without a shingle.
    """
    words = F.transform(F.filter(F.split(F.lower("text"), r"\s+"), lambda w: w != ""), lambda w: F.xxhash64(w))
    hashed = texts.select(*keys, words.alias("words"))
    runs = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("words") - SHINGLE, F.lit(0))),
        lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(SHINGLE)]),
    )
    runs = F.when(F.size("words") > 0, F.sort_array(runs))
    ordered = hashed.select(*keys, runs.alias("runs"))
    begins = F.filter(
        F.sequence(F.lit(0), F.size("runs") - 1), lambda i: (i == 0) | (F.get("runs", i) != F.get("runs", i - 1))
    )
    begins = F.when(F.size("runs") > 0, begins)
    placed = ordered.select(*keys, "runs", begins.alias("begins")).select(
        *keys, "runs", "begins", F.posexplode_outer("begins").alias("nth", "begin")
    )
    end = F.coalesce(F.get("begins", F.col("nth") + 1), F.size("runs"))
    return placed.select(*keys, F.get("runs", F.col("begin")).alias("shingle"), (end - F.col("begin")).alias("weight"))


def _uniform(bits: Column, third: int) -> Column:
    """A number between 0 and 1 from 21 of 64 random bits."""
    return (F.shiftrightunsigned(bits, 21 * third).bitwiseAND(F.lit((1 << 21) - 1)) + F.lit(0.5)) / F.lit(float(1 << 21))


def sample(number: int) -> Column:
    """Rank (high half) and identity (low half) of a weighted shingle for one sample."""
    one, two = F.xxhash64("shingle", F.lit(2 * number)), F.xxhash64("shingle", F.lit(2 * number + 1))
    step = -F.ln(_uniform(one, 0) * _uniform(one, 1))
    height = -F.ln(_uniform(two, 0) * _uniform(two, 1))
    shift = _uniform(one, 2)
    level = F.floor(F.col("log_weight") / step + shift)
    rank = F.ln(height) - step * (level - shift + 1)
    coarse = ((rank + 64) * (1 << 24)).cast("long")
    low = two.bitwiseXOR(level).bitwiseAND(F.lit((1 << 32) - 1))
    return F.shiftleft(coarse, 32).bitwiseOR(low)


def fingerprints(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, fingerprint``: ``SAMPLES`` samples of eight hex digits each.

    Equal texts have equal fingerprints. Texts without words, and null texts,
    have one of zeros. Rows with equal keys are sampled as one text.
    """
    terms = weighted_shingles(texts, keys).withColumn("log_weight", F.ln("weight"))
    least = terms.groupBy(*keys).agg(*[F.min(sample(i)).alias(f"s{i}") for i in range(SAMPLES)])
    digits = [
        F.lpad(F.lower(F.hex(F.coalesce(F.col(f"s{i}"), F.lit(0)).bitwiseAND(F.lit((1 << 32) - 1)))), HEX, "0")
        for i in range(SAMPLES)
    ]
    return least.select(*keys, F.concat(*digits).alias("fingerprint"))


def likeness(a: str, b: str) -> Column:
    """Share of equal samples of two fingerprints."""
    equal = [(F.substring(a, 1 + HEX * i, HEX) == F.substring(b, 1 + HEX * i, HEX)).cast("int") for i in range(SAMPLES)]
    return sum(equal[1:], equal[0]) / F.lit(float(SAMPLES))


def following_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, n_chars, next_id`` in descending order of ids; the first follows the last.

    Ids are dealt into ranges, each range is ordered on its own, and only the
    ends of the ranges are ordered together.
    """
    lengths = docs.groupBy("doc_id").agg(F.max(F.coalesce(F.char_length("text"), F.lit(0))).cast("long").alias("n_chars"))
    ids = stored(lengths.repartitionByRange("doc_id").withColumn("range", F.spark_partition_id()), "ordered-ids")
    ends = ids.groupBy("range").agg(F.max("doc_id").alias("top"))
    below = Window.orderBy(F.desc("range"))
    everything = below.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ends = ends.select("range", F.coalesce(F.lead("top").over(below), F.max("top").over(everything)).alias("below"))
    within = Window.partitionBy("range").orderBy(F.desc("doc_id"))
    return (
        ids.withColumn("next_id", F.lead("doc_id").over(within))
        .join(ends, "range")
        .select("doc_id", "n_chars", F.coalesce("next_id", "below").alias("next_id"))
    )


def edit_sensitivity(docs: DataFrame) -> DataFrame:
    """How like a text its fingerprint finds a half-replaced copy, and the next document.

    The copy's last half is replaced by as much of the beginning of the next
    document. Null texts count as empty, rows without an id are left out, and
    rows that share an id are taken once, with the greatest text.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    order = stored(following_documents(docs), "next-documents")
    # What each document lends to the one before it.
    wanted = order.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("to"), F.expr("n_chars div 2").alias("half"))
    lent = join_by_size(docs, wanted, "doc_id", "inner").select(F.col("to").alias("doc_id"), F.expr("left(text, half)").alias("lent"))
    text = F.coalesce("text", F.lit(""))
    n_chars = F.char_length(text).cast("long")
    both = docs.join(lent, "doc_id").groupBy("doc_id").agg(F.max(F.struct(text.alias("text"), F.coalesce("lent", F.lit("")).alias("lent"))).alias("t"))
    pairs = both.select("doc_id", F.col("t.text").alias("text"), F.col("t.lent").alias("lent")).select(
        "doc_id",
        n_chars.alias("n_chars"),
        "text",
        F.concat(F.left("text", (n_chars - F.floor(n_chars / 2)).cast("int")), "lent").alias("edited"),
    )
    versions = F.array(
        F.struct(F.lit(False).alias("is_edited"), "text", F.lit(None).cast("string").alias("sha256")),
        F.struct(F.lit(True).alias("is_edited"), F.col("edited").alias("text"), F.sha2("edited", 256).alias("sha256")),
    )
    prints = fingerprints(pairs.select("doc_id", "n_chars", F.inline(versions)), ["doc_id", "n_chars", "is_edited", "sha256"])
    prints = stored(prints, "fingerprints")
    own = prints.where("not is_edited").select("doc_id", "n_chars", "fingerprint")
    edited = prints.where("is_edited").select("doc_id", F.col("sha256").alias("edited_sha256"), F.col("fingerprint").alias("edited_fingerprint"))
    following = own.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next_fingerprint"))
    return (
        own.join(edited, "doc_id")
        .join(order.select("doc_id", "next_id"), "doc_id")
        .join(following, "next_id")
        .select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            "fingerprint",
            "edited_fingerprint",
            likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
            likeness("fingerprint", "next_fingerprint").alias("near_next"),
        )
    )


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of its half-replaced copy."""
    return edit_sensitivity(spark.read.parquet(f"{sf_dir}/documents.parquet"))
