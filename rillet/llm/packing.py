"""Packing documents into training sequences by exact complements.

Only the number of pieces of each length decides how they fit together, and
there are at most as many lengths as a sequence has places. So the tasks
encode and count, a plan is made from the counts alone, and each piece finds
its place from its length and its rank among the pieces of that length.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.pieces import PieceEncoder
from rillet.llm.stored import stored
from rillet.llm.text_arrays import slices, utf8_column
from rillet.llm.token_counts import read_definition, tokenizer_file

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, rank_in_part long"
PLACED_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
)


def exact_fill(free: np.ndarray, gap: int) -> list[int] | None:
    """One, two or three free lengths that sum to ``gap``, longest first, or None."""
    if gap < 1:
        return None
    if free[gap] > 0:
        return [gap]
    lengths = np.flatnonzero(free[:gap])[::-1]
    rest = gap - lengths
    for a in lengths[(rest <= lengths) & (free[rest] > 0)]:
        if a * 2 != gap or free[a] > 1:
            return [int(a), gap - int(a)]
    for a in lengths:
        rest = gap - a - lengths
        fits = (lengths <= a) & (rest > 0) & (rest <= lengths)
        for b in lengths[fits][free[rest[fits]] > 0]:
            found = [int(a), int(b), gap - int(a) - int(b)]
            if all(free[x] >= n for x, n in Counter(found).items()):
                return found
        if a * 3 < gap:
            break
    return None


def best_fit(free: np.ndarray, gap: int) -> dict[int, int]:
    """Fill ``gap`` as far as it goes, always with the longest length that still fits."""
    taken: dict[int, int] = {}
    while gap > 0 and len(fitting := np.flatnonzero(free[: gap + 1])):
        length = int(fitting[-1])
        taken[length] = min(int(free[length]), gap // length)
        gap -= taken[length] * length
        free = free[:length]
    return taken


def complement_plan(counts: np.ndarray) -> np.ndarray:
    """Places for ``counts[length]`` pieces of every length in sequences of ``len(counts) - 1``.

    The longest piece left opens a sequence; a single length, pair or triple
    that exactly fills the rest is used as often as the counts allow, and where
    there is none the rest is filled by best fit. Rows: length, first rank,
    pieces of it in each sequence, first sequence, offset.
    """
    capacity = len(counts) - 1
    free, used = counts.astype(np.int64).copy(), defaultdict(int)
    rows, sequences = [], 0
    for length in range(capacity, 0, -1):
        while free[length] > 0:
            free[length] -= 1
            found = exact_fill(free, capacity - length)
            need = Counter(found) if found else Counter(best_fit(free, capacity - length))
            free[length] += 1
            need[length] += 1
            times = min(int(free[x]) // n for x, n in need.items())
            offset = 0
            for x, n in need.items():
                rows.append((x, used[x], n, sequences, offset))
                used[x] += n * times
                free[x] -= n * times
                offset += n * x
            sequences += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def cut_pieces(docs: DataFrame, definition: str, end_id: int, capacity: int) -> DataFrame:
    """Encode every text, append ``end_id``, and cut what is longer than ``capacity``.

    ``rank_in_part`` numbers the pieces of one length within a task.
    """

    def cut(batches):
        encoder = PieceEncoder.shared(definition)
        part = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            _, offsets = utf8_column(batch, "text")
            for first, last in slices(offsets):
                ids, counts = encoder.encode(batch.column(1).slice(first, last - first).fill_null("").to_pylist())
                ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
                counts = counts + 1
                pieces = -(-counts // capacity)
                row = np.repeat(np.arange(len(counts)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(counts[row] - start, capacity)
                at = np.cumsum(length) - length
                order = np.argsort(length, kind="stable")
                new = np.bincount(length, minlength=capacity + 1)
                rank = np.empty(len(length), np.int64)
                rank[order] = np.arange(len(length)) - (np.cumsum(new) - new)[length[order]] + seen[length[order]]
                seen += new
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(at.tolist(), (at + length).tolist())]
                columns = [
                    batch.column(0).slice(first, last - first).take(pa.array(row)),
                    pa.array(piece.astype(np.int32)),
                    pa.array(start),
                    pa.array(length),
                    pa.array(crc, pa.int64()),
                    pa.array(np.full(len(row), part, np.int32)),
                    pa.array(rank),
                ]
                yield pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in PIECE_SCHEMA.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECE_SCHEMA)


def pack_documents(docs: DataFrame, definition: str, end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """One row per piece: its document, its ids' checksum, and its place in a sequence.

    Reads ``doc_id`` and ``text`` and ignores other columns. A null or empty
    text is a piece of its end id alone; repeated rows are packed each time; an
    empty table gives no rows. Pieces are stored once before they are counted,
    so a lost executor cannot change their ranks.
    """
    pieces = stored(cut_pieces(docs, definition, end_id, capacity), "pieces")

    sizes = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranks = sizes.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first_rank"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect():  # at most one row a length
        counts[row["length"]] = row["n"]
    plan = complement_plan(counts)
    keys = (plan[:, 0] << 48) | plan[:, 1]

    def place(batches):
        for batch in batches:
            table = {name: batch.column(i) for i, name in enumerate(batch.schema.names)}
            length, rank = table["length"].to_numpy(), table["rank"].to_numpy()
            _, first, each, sequence, offset = plan[np.searchsorted(keys, (length << 48) | rank, side="right") - 1].T
            nth = rank - first
            columns = [table[x] for x in ("doc_id", "piece", "start", "length", "ids_crc32")]
            columns += [pa.array(sequence + nth // each), pa.array(offset + nth % each * length)]
            yield pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in PLACED_SCHEMA.split(", ")])

    ranked = pieces.join(ranks, ["length", "part"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("first_rank") + F.col("rank_in_part")).alias("rank")
    )
    return ranked.mapInArrow(place, PLACED_SCHEMA)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack every document into sequences of at most 2048 tokens."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return pack_documents(docs, read_definition(tokenizer_file("word_bpe_49k.json")))
