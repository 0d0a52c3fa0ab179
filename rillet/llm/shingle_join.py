"""Exact near-duplicate groups by word shingles, with adaptive prefixes.

Two texts link when their sets of five-word shingles have a Jaccard similarity
of at least 0.8. Such sets, sorted by one global order with rare shingles
first, must share ``k`` shingles within prefixes that leave all but ``k - 1``
of the required overlap out. Each document takes the ``k`` whose prefix is
expected to cost least and asks for that many shared shingles before its set is
compared.

Large groups of near copies would meet each other in every list. So equal sets
are joined first; then each document is compared with the first document of
its min-hash buckets, which ties most of such a group together with few
comparisons; the prefix lists then need only pairs that are not yet tied. Of
those, pairs that first meet too late in their prefixes, or whose short parity
sketches differ too much, are left out where they meet: every differing bit
stands for a shingle that only one set has.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.components import connected_components
from rillet.llm.stored import join_by_size, stored
from rillet.llm.text_arrays import BYTE_VALUES, PrefixHash, mix, slices, utf8_column

SHINGLE = 5
# Similarity in hundredths: 100 * shared >= PERCENT * union.
PERCENT = 80
# Counters of the shingle frequency estimate, kept as this many rows.
COUNTERS, COUNTER_ROWS = 1 << 20, 64
BUCKETS = 6
MOST_SHARED = 4
# 64-bit words of a set's parity sketch.
SKETCH_WORDS = 4
# Cost of comparing two sets, where reading one list entry costs 1.
COMPARE_COST = 10

_WORD_WEIGHTS = mix(np.arange(1000, 1000 + SHINGLE, dtype=np.uint64)) | np.uint64(1)
_SKETCH_SEED = mix(np.array([3000], np.uint64))[0]
_BUCKET_SEEDS = mix(np.arange(2000, 2000 + BUCKETS, dtype=np.uint64))

SET_SCHEMA = (
    "doc_id long, n_shingles long, set1 long, set2 long, buckets array<long>, shared int, prefix array<long>, "
    "sketch array<long>"
)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    Words are what lies between ASCII white space, with A-Z lower-cased. A text
    of fewer than five words is one shingle; a text without words has none.
    """
    part = data[offsets[0] : offsets[-1]]
    edges = offsets - offsets[0]
    part = np.where((part >= 65) & (part <= 90), part | 32, part)
    inside = ~((part == 32) | ((part >= 9) & (part <= 13)))
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    borders = edges[1:-1][(edges[1:-1] > 0) & (edges[1:-1] < len(part))]
    begins[borders] = inside[borders]
    ends[borders - 1] = inside[borders - 1]
    begins = np.flatnonzero(begins)
    words = PrefixHash(part, BYTE_VALUES).of(begins, np.flatnonzero(ends) + 1)
    upto = np.searchsorted(begins, edges)
    runs = np.zeros(max(len(words) - SHINGLE + 1, 0), np.uint64)
    for i, weight in enumerate(_WORD_WEIGHTS):
        runs += words[i : i + len(runs)] * weight
    runs = mix(runs)
    sets = []
    for a, b in zip(upto[:-1].tolist(), upto[1:].tolist()):
        if b - a >= SHINGLE:
            sets.append(np.unique(runs[a : b - SHINGLE + 1]))
        elif b > a:
            sets.append(mix((words[a:b] * _WORD_WEIGHTS[: b - a]).sum(keepdims=True) + np.uint64(b - a)))
        else:
            sets.append(runs[:0])
    return sets


def _each_set(batches):
    """Arrow batches of ids with the shingle sets of their texts."""
    for batch in batches:
        data, offsets = utf8_column(batch, "text")
        for first, last in slices(offsets):
            yield batch.column(0).slice(first, last - first), shingle_sets(data, offsets[first : last + 1])


def shingle_frequencies(docs: DataFrame) -> np.ndarray:
    """Estimated number of texts with each shingle, over all texts, in a fixed number of counters."""
    size = COUNTERS // COUNTER_ROWS

    def rows(counters: np.ndarray) -> pa.RecordBatch:
        parts = [pa.array(range(COUNTER_ROWS), pa.int32()), pa.array([x.tobytes() for x in counters.reshape(-1, size)])]
        return pa.RecordBatch.from_arrays(parts, ["part", "counts"])

    def count(batches):
        counters = np.zeros(COUNTERS, np.int64)
        for _, sets in _each_set(batches):
            counters += np.bincount((np.concatenate(sets) % COUNTERS).astype(np.int64), minlength=COUNTERS)
        if counters.any():
            yield rows(counters)

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts.as_buffer(), np.int64)
        names = [pa.array(list(sums), pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())]
        yield pa.RecordBatch.from_arrays(names, ["part", "counts"])

    schema = "part int, counts binary"
    summed = docs.select("doc_id", "text").mapInArrow(count, schema).repartition("part").mapInArrow(add, schema)
    counters = np.zeros((COUNTER_ROWS, size), np.int64)
    for row in summed.collect():  # as many rows as the estimate has, whatever the corpus
        counters[row["part"]] = np.frombuffer(row["counts"], np.int64)
    return counters.reshape(-1)


def adaptive_prefix(shingles: np.ndarray, counters: np.ndarray) -> tuple[int, np.ndarray]:
    """Shared shingles to ask for, and the prefix that must then hold them."""
    frequency = counters[(shingles % COUNTERS).astype(np.int64)]
    order = np.lexsort((shingles, frequency))
    required = -(-PERCENT * len(shingles) // 100)
    shared = np.arange(1, min(MOST_SHARED, required) + 1)
    lengths = len(shingles) - required + shared
    entries = np.cumsum(frequency[order])[lengths - 1]
    best = int(np.argmin(entries * (1 + COMPARE_COST / shared)))
    return int(shared[best]), shingles[order[: lengths[best]]]


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """For each bit, whether an odd number of shingles falls on it.

    Shared shingles cancel out between two sketches, so they differ in at most
    as many bits as there are shingles in only one of the sets.
    """
    bits = 64 * SKETCH_WORDS
    places = (mix(shingles ^ _SKETCH_SEED) % np.uint64(bits)).astype(np.int64)
    return np.packbits(np.bincount(places, minlength=bits) % 2 == 1).view(np.int64)


def prefix_table(docs: DataFrame, counters: np.ndarray) -> DataFrame:
    """Size, identity, min-hash buckets, adaptive prefix and sketch of every document's set."""

    def describe(batches):
        for ids, sets in _each_set(batches):
            columns = [[] for _ in range(7)]
            for shingles in sets:
                full = len(shingles) > 0
                shared, prefix = adaptive_prefix(shingles, counters) if full else (0, shingles)
                values = (
                    len(shingles),
                    mix(shingles).sum(dtype=np.uint64).astype(np.int64),
                    mix(shingles ^ _WORD_WEIGHTS[0]).sum(dtype=np.uint64).astype(np.int64),
                    [int(mix(shingles ^ s).min().astype(np.int64)) for s in _BUCKET_SEEDS] if full else [],
                    shared,
                    prefix.astype(np.int64),
                    parity_sketch(shingles),
                )
                for column, value in zip(columns, values):
                    column.append(value)
            longs = pa.int64()
            types = [longs, longs, longs, pa.list_(longs), pa.int32(), pa.list_(longs), pa.list_(longs)]
            names = ["doc_id", "n_shingles", "set1", "set2", "buckets", "shared", "prefix", "sketch"]
            arrays = [pa.array(c, t) for c, t in zip(columns, types)]
            yield pa.RecordBatch.from_arrays([ids, *arrays], names)

    return docs.select("doc_id", "text").mapInArrow(describe, SET_SCHEMA)


def verified_links(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` of documents whose whole shingle sets reach the similarity."""
    pairs = stored(pairs, "pairs")

    def store(batches):
        for ids, sets in _each_set(batches):
            shingles = pa.array([x.view(np.int64) for x in sets], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, shingles], ["id", "shingles"])

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    involved = join_by_size(docs.select("doc_id", "text"), wanted, "doc_id", "left_semi")
    sets = stored(involved.mapInArrow(store, "id long, shingles array<long>").dropDuplicates(["id"]), "shingle-sets")
    left, right = sets.toDF("a", "set_a"), sets.toDF("b", "set_b")
    shared, sizes = F.size(F.array_intersect("set_a", "set_b")), F.size("set_a") + F.size("set_b")
    links = pairs.join(right, "b").join(left, "a").where(enough(shared, sizes))
    return stored(links.select("a", "b"), "links")


def bucket_pairs(sets: DataFrame) -> DataFrame:
    """Each document with the first document of each of its min-hash buckets."""
    entries = sets.select("doc_id", F.posexplode("buckets").alias("seed", "bucket"))
    first = entries.groupBy("seed", "bucket").agg(F.min("doc_id").alias("a"), F.count("*").alias("n")).where("n > 1")
    return entries.join(first, ["seed", "bucket"]).where("doc_id > a").select("a", F.col("doc_id").alias("b")).distinct()


def enough(shared: Column, sizes: Column) -> Column:
    """Whether so many shared shingles can reach the similarity for two sets of ``sizes`` together."""
    return shared * (100 + PERCENT) >= sizes * PERCENT


def sketches_allow(x: str, y: str) -> Column:
    """Whether the sketches of ``x`` and ``y`` leave the similarity within reach."""
    differing = sum(F.bit_count(F.col(f"{x}.sketch")[i].bitwiseXOR(F.col(f"{y}.sketch")[i])) for i in range(SKETCH_WORDS))
    sizes = F.col(f"{x}.n") + F.col(f"{y}.n")
    return enough(sizes - differing, 2 * sizes)


def prefix_meetings(sets: DataFrame, tied: DataFrame) -> DataFrame:
    """One row for each early prefix shingle that two sets share, if they can link and are not yet tied together.

    All prefixes follow one order, so nothing before a document's first listed
    shingle is shared with any other. Two sets that each have too little left to
    share with one of their own size cannot link at all, so such sets never meet.

    Of two sets that link, only the first ``shared`` matches count. Fewer matches
    than that come before each of them, and all others after it, so a match
    after which too little is left is not one of them.
    """
    entries = sets.join(tied, "doc_id", "left").select(
        F.posexplode("prefix").alias("position", "shingle"),
        "doc_id",
        F.coalesce("tie", "doc_id").alias("tie"),
        F.col("n_shingles").alias("n"),
        "shared",
    )
    same = Window.partitionBy("shingle")
    mixed = (
        entries.withColumn("low", F.min("tie").over(same)).withColumn("high", F.max("tie").over(same)).where("low < high")
    )
    reach = F.col("n") - F.min("position").over(Window.partitionBy("doc_id"))
    sketched = mixed.drop("low", "high").withColumn("reach", reach).join(sets.select("doc_id", "sketch"), "doc_id")
    lists = stored(sketched, "prefix-lists")
    lists = lists.withColumn("open", enough(F.col("reach"), 2 * F.col("n")))
    x, y = lists.where("open").alias("x"), lists.alias("y")
    left = F.least(F.col("x.n") - F.col("x.position"), F.col("y.n") - F.col("y.position"))
    return (
        x.join(y, F.col("x.shingle") == F.col("y.shingle"))
        .where((F.col("x.doc_id") < F.col("y.doc_id")) | ~F.col("y.open"))
        .where((F.col("x.tie") != F.col("y.tie")) & enough(F.least("x.reach", "y.reach"), F.col("x.n") + F.col("y.n")))
        .where(enough(left + F.least("x.shared", "y.shared") - 1, F.col("x.n") + F.col("y.n")))
        .where(sketches_allow("x", "y"))
    )


def prefix_pairs(sets: DataFrame, tied: DataFrame) -> DataFrame:
    """Pairs that share enough prefix shingles and are not yet tied together.

    ``tied`` has the group (``tie``) of each ``doc_id`` that is linked to a smaller one.

    Nothing outside the prefixes comes before the last match, which bounds what
    two sets can share at most.
    """
    after = F.least(F.col("x.n") - F.max("x.position"), F.col("y.n") - F.max("y.position")) - 1
    return (
        prefix_meetings(sets, tied)
        .groupBy(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"), "x.n", "y.n")
        .agg(F.count("*").alias("matches"), F.min(F.least("x.shared", "y.shared")).alias("shared"), after.alias("after"))
        .where(F.col("matches") >= F.col("shared"))
        .where(enough(F.col("matches") + F.col("after"), F.col("x.n") + F.col("y.n")))
        .select("a", "b")
    )


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable by links. Texts
    without words, null texts and rows without an id are linked with nothing
    and keep their own id. Repeated rows give repeated results; other columns
    are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sets = stored(prefix_table(docs, shingle_frequencies(docs)), "prefixes")

    filled = sets.where("n_shingles > 0 and doc_id is not null")
    equal = filled.groupBy("set1", "set2", "n_shingles").agg(F.min("doc_id").alias("first"))
    kept = equal.select(F.col("first").alias("doc_id"))
    firsts = filled.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])

    near = verified_links(docs, bucket_pairs(firsts))
    tied = connected_components(near).toDF("doc_id", "tie")
    links = near.union(verified_links(docs, prefix_pairs(firsts, tied)))
    components = connected_components(links).toDF("first", "component")
    return (
        sets.select("doc_id", "n_shingles", "set1", "set2")
        .join(equal, ["set1", "set2", "n_shingles"], "left")
        .join(components, "first", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.coalesce("component", "first"))
            .otherwise(F.col("doc_id"))
            .alias("component_id"),
        )
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
