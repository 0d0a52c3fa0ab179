"""Removal of every long string that occurs more than once in a corpus.

A byte goes when it lies in a ``LENGTH``-byte string that also starts anywhere
else. Sorting all suffixes of a corpus would move each byte many times over, so
only suffixes that can have a twin are compared, in three steps that halve what
is open:

1. Each string is filed under its smallest ``GRAM``-byte part. Equal strings
   have equal smallest parts at the same offset, so strings whose part is
   unique in the corpus are done. Neighbouring strings share one part and are
   judged together, as a run.
2. Open runs are cut into blocks. If all that a block spans occurs twice, so do
   its strings; if what its strings have in common is unique, none does.
3. What is left is compared string by string. Tasks sort their suffixes, where
   prefix hashes and binary search find how far two agree, check the bytes of
   what seems equal, and send one row for each different string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.stored import join_by_size, stored
from rillet.llm.text_arrays import BYTE_VALUES, PrefixHash, mix, slices, utf8_column

LENGTH = 400
GRAM = 200
BLOCK = 25
# Strings are searched for their smallest part in stretches of this many.
STRETCH = 1 << 22
POSITION_BITS = np.uint64((1 << 24) - 1)

# A document is known by its id and a hash of its text, so only equal texts share spans.
KEY = "struct<id: long, text: long>"
RUN_SCHEMA = f"part long, span long, doc {KEY}, first long, last long, at long"
BLOCK_SCHEMA = f"part long, block int, outer long, core long, doc {KEY}, first long, last long, at long"
STRING_SCHEMA = f"part long, string long, n long, docs array<{KEY}>, starts array<long>"
RESULT_SCHEMA = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string"


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours."""
    rows = -(-len(values) // width)
    padded = np.full(rows * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(rows, width)
    ahead = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def string_runs(data: np.ndarray, edges: np.ndarray, hashes: PrefixHash) -> tuple[np.ndarray, ...]:
    """Runs of string starts with one smallest part: row, first, last, place and hash of the part."""
    found = []
    for begin in range(0, len(data) - LENGTH + 1, STRETCH):
        end = min(begin + STRETCH, len(data) - LENGTH + 1)
        places = np.arange(begin, end + LENGTH - GRAM)
        parts = hashes.of(places, places + GRAM)
        smallest = sliding_minimum((parts & ~POSITION_BITS) | (places - begin).astype(np.uint64), LENGTH - GRAM + 1)
        at = begin + (smallest & POSITION_BITS).astype(np.int64)
        starts = np.arange(begin, end)
        row = np.searchsorted(edges, starts, side="right") - 1
        whole = starts + LENGTH <= edges[row + 1]
        starts, row, at = starts[whole], row[whole], at[whole]
        if len(starts):
            new = np.flatnonzero(np.append(True, (np.diff(at) != 0) | (np.diff(row) != 0)))
            last = np.append(new[1:], len(starts)) - 1
            found.append((row[new], starts[new], starts[last], at[new], parts[at[new] - begin]))
    if not found:
        return tuple(np.zeros(0, np.int64) for _ in range(4)) + (np.zeros(0, np.uint64),)
    return tuple(np.concatenate(x) for x in zip(*found))


def signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Slices of a batch: row range, their bytes, and the edges of the texts."""
    data, offsets = utf8_column(batch, "text")
    for first, last in slices(offsets):
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]


def find_runs(docs: DataFrame) -> DataFrame:
    def runs(batches):
        for batch in batches:
            keys = batch.column(0)
            for first, _, data, edges in _texts(batch):
                hashes = PrefixHash(data, BYTE_VALUES)
                row, start, last, at, part = string_runs(data, edges, hashes)
                shape = ((at - start) * 1000 + at - last).astype(np.uint64)
                span = mix(hashes.of(start, last + LENGTH) + mix(shape))
                places = [pa.array(x - edges[row]) for x in (start, last, at)]
                columns = [signed(part), signed(span), keys.take(pa.array(first + row)), *places]
                yield pa.RecordBatch.from_arrays(columns, ["part", "span", "doc", "first", "last", "at"])

    return docs.mapInArrow(runs, RUN_SCHEMA)


def _open_rows(batch: pa.RecordBatch, first: int, last: int) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """The flattened ``open`` list of some rows, and the row of each item."""
    items = batch.column(2).slice(first, last - first)
    flat = items.flatten()
    row = np.repeat(np.arange(last - first), items.value_lengths().to_numpy(zero_copy_only=False))
    return row, {f.name: flat.field(i).to_numpy(zero_copy_only=False) for i, f in enumerate(flat.type)}


def cut_blocks(docs: DataFrame) -> DataFrame:
    """Blocks of the open runs, at fixed distances from the shared part."""

    def blocks(batches):
        for batch in batches:
            keys = batch.column(0)
            ids = keys.field("id").to_numpy() ^ keys.field("text").to_numpy()
            for first, last, data, edges in _texts(batch):
                hashes = PrefixHash(data, BYTE_VALUES)
                row, run = _open_rows(batch, first, last)
                low, high = (run["at"] - run["last"]) // BLOCK, (run["at"] - run["first"]) // BLOCK
                times = high - low + 1
                row, part, start, stop, at = (np.repeat(x, times) for x in (row, run["part"], run["first"], run["last"], run["at"]))
                block = np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times) + np.repeat(low, times)
                right = at - block * BLOCK
                left = right - BLOCK + 1
                base = edges[row]
                inside = (left >= 0) & (right + LENGTH <= edges[row + 1] - base)
                begin, end = np.maximum(left, 0) + base, np.minimum(right + LENGTH + base, edges[row + 1])
                outer = hashes.of(begin, end)
                # Where the text ends within the block, nothing else spans the same.
                outer[~inside] = mix(outer[~inside] + mix((ids[first + row[~inside]] * 64 + block[~inside]).astype(np.uint64)) + right[~inside].astype(np.uint64))
                core = hashes.of(right + base, np.minimum(left + LENGTH + base, edges[row + 1]))
                columns = [
                    pa.array(part),
                    pa.array(block.astype(np.int32)),
                    signed(outer),
                    signed(core),
                    keys.take(pa.array(first + row)),
                    pa.array(np.maximum(left, start)),
                    pa.array(np.minimum(right, stop)),
                    pa.array(at),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["part", "block", "outer", "core", "doc", "first", "last", "at"])

    return docs.mapInArrow(blocks, BLOCK_SCHEMA)


def common_extension(hashes: PrefixHash, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """How many bytes, ``length`` at most, the suffixes at ``a`` and ``b`` share: a binary search over hashes."""
    low, high = np.zeros(len(a), np.int64), np.full(len(a), length, np.int64)
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = hashes.of(a, a + middle) == hashes.of(b, b + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def sort_suffixes(data: np.ndarray, starts: np.ndarray, hashes: PrefixHash, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes at ``starts`` by their first ``length`` bytes, and a class for equal ones.

    Suffixes that agree so far form a group. Each pass skips what a whole group
    has in common and merge-sorts it by the eight bytes that follow.
    """
    order = np.arange(len(starts))
    group = np.zeros(len(starts), np.int64)
    open_ = np.arange(len(starts))  # places in the order whose group is not settled
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    while len(open_):
        here, mine = starts[order[open_]], group[open_]
        heads = np.flatnonzero(np.append(True, np.diff(mine) != 0))
        size = np.diff(np.append(heads, len(open_)))
        shared = common_extension(hashes, here, np.repeat(here[heads], size), length)
        depth = np.repeat(np.minimum.reduceat(shared, heads), size)
        key = np.zeros(len(here), np.uint64)
        for i in range(8):
            byte = np.where(depth + i < length, padded[np.minimum(here + depth + i, len(data))], 0)
            key = (key << np.uint64(8)) | byte.astype(np.uint64)
        by = np.lexsort((key, mine))
        order[open_], key, depth = order[open_][by], key[by], depth[by]
        new = np.append(True, (np.diff(mine) != 0) | (np.diff(key.view(np.int64)) != 0))
        group[open_] = open_[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        alone = new & np.append(new[1:], True)
        open_ = open_[~alone & (depth < length)]
    return order, group


def really_equal(data: np.ndarray, a: np.ndarray, b: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Compare the bytes themselves."""
    same = np.ones(len(a), bool)
    reach = np.arange(length)
    for at in range(0, len(a), 4096):
        x, y = a[at : at + 4096, None] + reach, b[at : at + 4096, None] + reach
        same[at : at + 4096] = (data[x] == data[y]).all(1)
    return same


def different_strings(docs: DataFrame) -> DataFrame:
    """One row for each different string that a slice of texts has in its open blocks."""

    def strings(batches):
        for batch in batches:
            keys = batch.column(0)
            for first, last, data, edges in _texts(batch):
                hashes = PrefixHash(data, BYTE_VALUES)
                row, block = _open_rows(batch, first, last)
                times = block["last"] - block["first"] + 1
                row, part, start = (np.repeat(x, times) for x in (row, block["part"], block["first"]))
                start = start + np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
                if not len(start):
                    continue
                order, group = sort_suffixes(data, start + edges[row], hashes)
                row, part, start = row[order], part[order], start[order]
                place = start + edges[row]
                new = np.append(True, np.diff(group) != 0)
                new |= ~really_equal(data, place, place[group])
                heads = np.flatnonzero(new)
                ends = pa.array(np.append(heads, len(order)).astype(np.int32))
                columns = [
                    pa.array(part[heads]),
                    signed(hashes.of(place[heads], place[heads] + LENGTH)),
                    pa.array(np.diff(np.append(heads, len(order)))),
                    pa.ListArray.from_arrays(ends, keys.take(pa.array(first + row))),
                    pa.ListArray.from_arrays(ends, pa.array(start)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["part", "string", "n", "docs", "starts"])

    return docs.mapInArrow(strings, STRING_SCHEMA)


def _twins_and_open(rows: DataFrame, shared: list[str], whole: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``whole`` occurs twice, and one row of each ``whole`` that shares its key with another."""
    kinds = rows.groupBy(*shared, whole).agg(F.count("*").alias("n"), F.min(F.struct("doc", "first", "last", "at")).alias("one"))
    twins = rows.join(kinds.where("n > 1").select(*shared, whole), [*shared, whole], "left_semi")
    several = kinds.groupBy(*shared).agg(F.count("*").alias("kinds")).where("kinds > 1").select(*shared)
    return twins.select("doc", "first", "last"), kinds.join(several, shared, "left_semi").select("part", "one.*")


def _with_open(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The texts that have open rows, each with its list of them."""
    lists = rows.groupBy(F.col("doc").alias("id")).agg(F.collect_list(F.struct("part", "first", "last", "at")).alias("open"))
    return join_by_size(docs, lists, "id", "inner").select("id", "text", "open")


def joined_spans(starts: DataFrame) -> DataFrame:
    """Stretches of string starts, with those joined whose strings touch."""
    order = Window.partitionBy("id").orderBy("first", "last")
    reach = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1)) + LENGTH
    begins = starts.withColumn("begins", F.coalesce((F.col("first") > reach).cast("int"), F.lit(1)))
    numbered = begins.withColumn("span", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("id", "span").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("span")


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """What is left of every text: bytes, removed bytes and runs, the checksum of the rest, and the rest as text.

    Removal goes by bytes and may cut a character in two; ``kept_text`` leaves out
    what remains of it.

    Reads ``doc_id`` and ``text`` and ignores other columns. Null texts are
    empty. Ids may be null or repeated: every row is a document of its own.
    Matches never cross texts, and all strings are judged on the input, not on
    what other removals leave.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    # Without an id, a second hash takes its place.
    own = F.coalesce("doc_id", F.xxhash64(F.lit(LENGTH), "text"))
    rows = rows.select(F.struct(own.alias("id"), F.xxhash64("text").alias("text")).alias("id"), "text", "doc_id")
    docs = rows.select("id", "text")
    runs = stored(find_runs(docs), "string-runs")
    twin_runs, open_runs = _twins_and_open(runs, ["part"], "span")
    blocks = stored(cut_blocks(_with_open(docs, open_runs)), "string-blocks")
    twin_blocks, open_blocks = _twins_and_open(blocks, ["part", "block", "core"], "outer")
    strings = stored(different_strings(_with_open(docs, open_blocks)), "strings")
    repeated = strings.groupBy("part", "string").agg(F.sum("n").alias("all")).where("all > 1").select("part", "string")
    twins = strings.join(repeated, ["part", "string"], "left_semi").select(F.inline(F.arrays_zip("docs", "starts")))
    covered = twin_runs.union(twin_blocks).union(twins.select("docs", "starts", F.col("starts")))
    spans = joined_spans(covered.toDF("id", "first", "last"))

    def remove(batches):
        for batch in batches:
            data, offsets = utf8_column(batch, "text")
            rows = []
            for i, spans in enumerate(batch.column(2)):
                text = data[offsets[i] : offsets[i + 1]]
                marks = np.zeros(len(text) + 1, np.int32)
                if spans.is_valid:
                    np.add.at(marks, spans.values.field(0).to_numpy(), 1)
                    np.add.at(marks, spans.values.field(1).to_numpy() + LENGTH, -1)
                gone = np.cumsum(marks[:-1]) > 0
                runs = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                kept = text[~gone].tobytes()
                rows.append((len(text), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore")))
            columns = [batch.column(0)]
            columns += [pa.array(x, t) for x, t in zip(zip(*rows), [pa.int64()] * 3 + [pa.string()] * 2)]
            if rows:
                yield pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in RESULT_SCHEMA.split(", ")])

    lists = spans.groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    return join_by_size(rows, lists, "id").select("doc_id", "text", "spans").mapInArrow(remove, RESULT_SCHEMA)


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without its 400-byte strings that occur more than once."""
    return remove_repeated_strings(spark.read.parquet(f"{sf_dir}/documents.parquet"))
