"""Phrases whose words belong together, per language.

Every word of a text begins a suffix of at most ``max_words`` words that ends
with its piece. Suffixes are routed by their two leading words, so that all that
could make up one phrase meet in one task. There, a three-way quicksort orders
pointers to them one word at a time: the suffixes equal to a pivot share one more
word, and how many they are is how often that phrase occurs. Partitions with
fewer suffixes than a phrase must have are abandoned at once.

Equal suffixes are combined before they travel, so a phrase that fills the corpus
arrives as one row per block of texts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.stored import stored
from rillet.llm.text_arrays import PrefixHash, mix, slices, utf8_column

UNKNOWN = "und"
SPACES, BREAKS = b" \t", b".,;:!?\n\v\f\r"
# Texts of this many bytes are cut into words together.
TEXT_BYTES = 8 << 20
# A task combines its suffixes whenever so many have gathered.
MOST_SUFFIXES = 1 << 22
# Suffixes take several times the room of their texts, and as many more partitions.
SUFFIX_PARTITIONS = 4

WORDS_SCHEMA = "lang string, word string, n long"
# The suffixes of one language that take one route, as compressed bytes: how often each of ``n``
# occurs, the places of all first words in the block's word list, of all second words and so on
# (-1 beyond a suffix's end), and then that list, a line for each word.
BLOCK_SCHEMA = "route int, lang string, n long, size long, block binary"
PHRASES_SCHEMA = "lang string, words array<string>, f long"

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
IS_BREAK = np.isin(np.arange(256), list(BREAKS))
IN_WORD = ~np.isin(np.arange(256), list(BREAKS + SPACES))


class Words:
    """The words of some texts in order: what they spell, and which piece they lie in."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        inside = IN_WORD[data]
        edges = np.zeros(len(data) + 1, bool)
        edges[offsets] = True  # words end where their text does
        starts = np.flatnonzero(inside & (edges[:-1] | ~np.append(False, inside[:-1])))
        stops = np.flatnonzero(inside & (edges[1:] | ~np.append(inside[1:], False))) + 1
        spelling = np.append(0, np.cumsum(stops - starts))
        letters = pa.py_buffer(LOWER[data[inside]])
        coded = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(spelling), letters).dictionary_encode()
        self.different = coded.dictionary
        self.word = coded.indices.to_numpy().astype(np.int64)
        self.text = np.searchsorted(offsets, starts, side="right") - 1
        edges[:-1] |= IS_BREAK[data]
        self.piece = np.searchsorted(np.flatnonzero(edges), starts, side="right")

    def hashes(self) -> np.ndarray:
        """A hash of each different word's spelling."""
        ends = np.frombuffer(self.different.buffers()[1], np.int64)[: len(self.different) + 1]
        return PrefixHash(np.frombuffer(self.different.buffers()[2], np.uint8)[: ends[-1]]).of(ends[:-1], ends[1:])


def _texts(batches) -> Iterator[tuple[Words, np.ndarray, pa.Array]]:
    """Words of a stretch of texts, each text's language as a place in a list, and that list."""
    for batch in batches:
        data, offsets = utf8_column(batch, "text")
        langs = batch.column(batch.schema.get_field_index("lang")).cast(pa.large_string()).dictionary_encode()
        codes = langs.indices.to_numpy().astype(np.int64)
        for first, last in slices(offsets, TEXT_BYTES):
            part = offsets[first : last + 1]
            if part[0] == part[-1]:
                continue
            words = Words(data[part[0] : part[-1]], part - part[0])
            if len(words.word):
                yield words, codes[first:last][words.text], langs.dictionary


def count_words(docs: DataFrame) -> DataFrame:
    """Occurrences of every word per language: ``lang word n``."""

    def count(batches):
        for words, langs, names in _texts(batches):
            both, n = np.unique(langs * len(words.different) + words.word, return_counts=True)
            lang, word = np.divmod(both, len(words.different))
            columns = [names.take(pa.array(lang)), words.different.take(pa.array(word))]
            yield pa.RecordBatch.from_arrays([*[c.cast(pa.string()) for c in columns], pa.array(n)], ["lang", "word", "n"])

    return docs.mapInArrow(count, WORDS_SCHEMA).groupBy("lang", "word").agg(F.sum("n").alias("n"))


def combined(suffixes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Equal suffixes as one row, with their counts added up, in order."""
    order = np.lexsort(suffixes.T[::-1])
    rows = suffixes[order]
    heads = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]).any(axis=1)))
    return rows[heads], np.add.reduceat(counts[order], heads)


def _blocks(words: Words, langs: np.ndarray, names: pa.Array, max_words: int, routes: int) -> pa.RecordBatch:
    """The suffixes of two words or more, one row for each language and route that they take."""
    n = len(words.word)
    suffixes = np.full((n, max_words), -1, np.int32)
    suffixes[:, 0] = words.word
    for k in range(1, min(max_words, n)):
        goes_on = np.flatnonzero(words.piece[k:] == words.piece[: n - k])
        suffixes[goes_on, k] = words.word[goes_on + k]
    first = np.flatnonzero(suffixes[:, 1] >= 0)
    hashes = words.hashes()
    leading = mix(hashes[suffixes[first, 0]]) + hashes[suffixes[first, 1]]
    route = langs[first] * routes + (mix(leading) % np.uint64(routes)).astype(np.int64)
    order = np.argsort(route, kind="stable")
    first, route = first[order], route[order]
    edges = np.append(np.flatnonzero(np.diff(route, prepend=-1)), len(route))
    lines = pc.binary_join_element_wise(words.different, pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string()))
    rows = []
    for start, stop in zip(edges[:-1], edges[1:]):
        block, counts = combined(suffixes[first[start:stop]], np.ones(stop - start, np.int64))
        named = np.zeros(len(lines) + 1, bool)  # the last is what -1 marks
        named[block] = True
        named[-1] = False
        place = np.cumsum(named, dtype=np.int32) - 1
        place[-1] = -1
        spelt = lines.take(pa.array(np.flatnonzero(named))).buffers()[2].to_pybytes()
        data = counts.tobytes() + place[block.T].tobytes() + spelt
        rows.append((len(counts), len(data), pa.compress(data, "zstd", asbytes=True)))
    lang, route = np.divmod(route[edges[:-1]], routes)
    sizes = [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary()))] if rows else [[]] * 3
    columns = [pa.array(route, pa.int32()), names.take(pa.array(lang)).cast(pa.string()), *sizes]
    return pa.RecordBatch.from_arrays(columns, ["route", "lang", "n", "size", "block"])


class Suffixes:
    """The suffixes of one language that have come to a task."""

    def __init__(self, max_words: int, most: int):
        self.max_words, self.most, self.settled, self.gathered = max_words, most, 0, 0
        self.words: list[pa.Array] = []
        self.rows: list[np.ndarray] = []
        self.counts: list[np.ndarray] = []

    def add(self, n: int, data: bytes) -> None:
        """Add a block; whenever as many suffixes came as were left the last time, combine them."""
        spelt = np.frombuffer(data, np.uint8, offset=n * (8 + 4 * self.max_words))
        ends = np.flatnonzero(spelt == ord("\n"))
        offsets = np.append(0, ends - np.arange(len(ends)))
        letters = spelt[spelt != ord("\n")]
        self.words.append(pa.LargeStringArray.from_buffers(len(ends), pa.py_buffer(offsets), pa.py_buffer(letters)))
        self.counts.append(np.frombuffer(data, np.int64, n))
        self.rows.append(np.frombuffer(data, np.int32, n * self.max_words, offset=8 * n).reshape(self.max_words, n).T)
        self.gathered += n
        if self.gathered > max(self.most, self.settled):
            words, rows, counts = self.together()
            rows, counts = combined(rows, counts)
            self.words, self.rows, self.counts, self.gathered, self.settled = [words], [rows], [counts], 0, len(rows)

    def together(self) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """One list of words, the suffixes as places in it, and their counts."""
        coded = pa.concat_arrays(self.words).dictionary_encode()
        place, at = coded.indices.to_numpy(), np.cumsum([0, *map(len, self.words)])
        rows = [np.append(place[i:j], np.int32(-1))[block] for i, j, block in zip(at[:-1], at[1:], self.rows)]
        return coded.dictionary, np.concatenate(rows), np.concatenate(self.counts)


def sorted_partitions(suffixes: np.ndarray, counts: np.ndarray, least: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Three-way quicksort of pointers to ``suffixes``, one column after the other.

    For every column, yields its number, a pointer into each partition of suffixes
    that agree up to there, and how many suffixes (by ``counts``) that partition
    has. All open partitions are split in one sweep, each by a pivot of its own.
    Those with fewer than ``least`` suffixes are abandoned.
    """
    rng = np.random.default_rng(0)
    pointers = np.arange(len(suffixes))
    sizes = np.array([len(suffixes)])
    for depth in range(suffixes.shape[1]):
        done, done_sizes, done_counts = [], [], []
        while len(pointers):
            keys = suffixes[pointers, depth]
            starts = np.cumsum(sizes) - sizes
            pivots = keys[starts + (rng.random(len(sizes)) * sizes).astype(np.int64)]
            side = np.sign(keys - np.repeat(pivots, sizes)) + 1
            part = np.repeat(np.arange(len(sizes)) * 3, sizes) + side
            split = np.bincount(part, minlength=3 * len(sizes))
            total = np.bincount(part, counts[pointers], minlength=3 * len(sizes)).astype(np.int64)
            kept = total >= least
            equal = np.arange(len(split)) % 3 == 1
            # Suffixes that ended before this word make no phrase with it.
            equal_here = kept & equal & np.repeat(pivots >= 0, 3)
            agree = equal_here[part]
            done.append(pointers[agree])
            done_sizes.append(split[equal_here])
            done_counts.append(total[equal_here])
            open_here = kept & ~equal
            left = np.flatnonzero(open_here[part])
            # Within a partition, the smaller ones come before the larger ones.
            pointers = pointers[left[np.argsort(part[left], kind="stable")]]
            sizes = split[open_here]
        pointers, sizes = np.concatenate([pointers, *done]), np.concatenate([np.zeros(0, np.int64), *done_sizes])
        if not len(sizes):
            return
        yield depth, pointers[np.cumsum(sizes) - sizes], np.concatenate(done_counts)


def frequent_phrases(docs: DataFrame, max_words: int, least: int, most_suffixes: int = MOST_SUFFIXES) -> DataFrame:
    """Phrases of 2 to ``max_words`` words with at least ``least`` occurrences: ``lang words f``."""
    routes = SUFFIX_PARTITIONS * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def route(batches):
        for words, langs, names in _texts(batches):
            yield _blocks(words, langs, names, max_words, routes)

    def count(batches):
        by_lang = defaultdict(lambda: Suffixes(max_words, most_suffixes))
        for batch in batches:
            for _, lang, n, size, block in zip(*batch.columns):
                by_lang[lang.as_py()].add(n.as_py(), pa.decompress(block.as_buffer(), size.as_py(), "zstd", asbytes=True))
        for lang, suffixes in by_lang.items():
            words, rows, counts = suffixes.together()
            for depth, pointers, f in sorted_partitions(rows, counts, least):
                if depth:
                    ends = pa.array(np.arange(len(f) + 1, dtype=np.int32) * (depth + 1))
                    phrases = pa.ListArray.from_arrays(ends, words.take(pa.array(rows[pointers, : depth + 1].reshape(-1))).cast(pa.string()))
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(f), pa.string()), phrases, pa.array(f)], ["lang", "words", "f"])

    return docs.mapInArrow(route, BLOCK_SCHEMA).repartitionById(routes, F.col("route")).mapInArrow(count, PHRASES_SCHEMA)


def mine_collocations(docs: DataFrame, max_words: int = 3, least: int = 10, share: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words occur together most, given how often they occur.

    Texts are lower-cased (A-Z) and cut into pieces at punctuation and line ends,
    and pieces into words at spaces and tabs. A phrase of 2 to ``max_words`` words
    that occurs ``a >= least`` times scores ``1000000 * a * a / (l * r)``, rounded
    down, where ``l`` and ``r`` are the occurrences of its two parts. Of all ways
    to cut it in two the lowest score counts, and of those the shortest first part.
    Phrases inside a longer one that has ``share`` percent of their occurrences or
    more are left out. ``n`` counts all words of the language. Ties in score go to
    the more frequent phrase, then to the smaller text.

    Reads ``text`` and ``lang`` and ignores other columns. A null text is empty, a
    null language is ``und``, and repeated rows count each time. A text's words are
    held in memory together, at about thirty bytes for each of its own.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col("text").cast("string"))
    words = stored(count_words(docs), "word-counts")
    phrases = stored(frequent_phrases(docs, max_words, least), "phrase-counts")

    parts = phrases.union(words.where(F.col("n") >= least).select("lang", F.array("word"), "n"))
    parts = parts.select(F.struct("lang", "words").alias("part"), "f")
    cuts = phrases.withColumnRenamed("f", "a").withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    for name, start, size in (("l", F.lit(1), F.col("k")), ("r", F.col("k") + 1, F.size("words") - F.col("k"))):
        cuts = cuts.withColumn("part", F.struct("lang", F.slice("words", start, size).alias("words")))
        cuts = cuts.join(parts.withColumnRenamed("f", name), "part").drop("part")
    scored = cuts.groupBy("lang", "words", "a").agg(F.min(F.struct(F.expr(SCORE).alias("score"), "k", "l", "r")).alias("cut"))

    longer = phrases.where(F.size("words") > 2).select("lang", "f", F.expr(_INNER).alias("inner"))
    around = longer.select("lang", F.explode("inner").alias("words"), "f").groupBy("lang", "words").agg(F.max("f").alias("longer"))
    free = scored.join(around, ["lang", "words"], "left").where(F.expr(f"longer is null or 100 * longer < {share} * a"))
    phrase = free.select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = phrase.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    total = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


# Products of counts need more than 64 bits.
SCORE = """(1000000BD * cast(a as decimal(16,0)) * cast(a as decimal(16,0)))
    div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))"""
# Every shorter phrase of two words or more inside ``words``.
_INNER = """flatten(transform(sequence(2, size(words) - 1), m ->
    transform(sequence(1, size(words) - m + 1), i -> slice(words, i, m))))"""


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The leading collocations of every language in the documents, to find set phrases and boilerplate."""
    return mine_collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
