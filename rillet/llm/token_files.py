"""Token ids in bit-packed segment files.

A segment holds the ids of consecutive documents, each id in as few bits as
the vocabulary needs::

    magic "TKS1" | width u32 | documents u64 | blocks u64
    document ids i64[documents] | id starts i64[documents + 1]
    block offsets i64[blocks + 1]   (bytes from the start of the packed part)
    packed ids

A block packs ``BLOCK`` ids and begins at a whole byte, so any stretch of ids
is unpacked with numpy from the few blocks that cover it. Segments are rows of
a Parquet table, which any store that Spark writes can hold; the columns
beside them tell which documents a segment has.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.pieces import PieceEncoder
from rillet.llm.text_arrays import slices, utf8_column
from rillet.llm.token_counts import read_definition, tokenizer_file
from rillet.session import new_run_dir

MAGIC = b"TKS1"
HEADER = struct.Struct("<4sIQQ")
BLOCK = 4096
# A segment is closed when it holds this many ids; one long document may hold more.
SEGMENT_IDS = 1 << 17

SEGMENT_SCHEMA = "shard int, segment int, first_doc long, last_doc long, start_in_shard long, n_tokens long, data binary"
DOCUMENT_SCHEMA = "doc_id long, shard int, start_in_shard long, n_tokens long, ids_crc32 long"


def id_width(vocabulary: int) -> int:
    """Bits that the largest of ``vocabulary`` ids needs."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, width: int) -> bytes:
    """Each id in ``width`` bits, lowest bit first."""
    if width in (8, 16, 32):
        return ids.astype(f"<u{width // 8}").tobytes()
    bits = (ids[:, None] >> np.arange(width, dtype=np.uint32)) & 1
    return np.packbits(bits.astype(np.uint8).reshape(-1), bitorder="little").tobytes()


def unpack(data: bytes | memoryview, count: int, width: int) -> np.ndarray:
    if width in (8, 16, 32):
        return np.frombuffer(data, f"<u{width // 8}", count).astype(np.uint32)
    bits = np.unpackbits(np.frombuffer(data, np.uint8), count=count * width, bitorder="little")
    return (bits.reshape(count, width).astype(np.uint32) << np.arange(width, dtype=np.uint32)).sum(1, dtype=np.uint32)


def write_segment(doc_ids: np.ndarray, counts: np.ndarray, ids: np.ndarray, width: int) -> bytes:
    starts = np.concatenate([[0], np.cumsum(counts)]).astype("<i8")
    blocks = [pack(ids[at : at + BLOCK], width) for at in range(0, len(ids), BLOCK)]
    offsets = np.cumsum([0, *map(len, blocks)]).astype("<i8")
    head = HEADER.pack(MAGIC, width, len(doc_ids), len(blocks))
    return b"".join([head, doc_ids.astype("<i8").tobytes(), starts.tobytes(), offsets.tobytes(), *blocks])


class Segment:
    """Reads any document, or any stretch of ids, of one segment."""

    def __init__(self, data: bytes):
        magic, self.width, documents, blocks = HEADER.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a token segment")
        at = HEADER.size
        self.doc_ids = np.frombuffer(data, "<i8", documents, at)
        self.starts = np.frombuffer(data, "<i8", documents + 1, at := at + 8 * documents)
        self.offsets = np.frombuffer(data, "<i8", blocks + 1, at := at + 8 * (documents + 1))
        self.packed = memoryview(data)[at + 8 * (blocks + 1) :]

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the segment, from the blocks that cover them."""
        first, last = start // BLOCK, -(-stop // BLOCK)
        if stop <= start:
            return np.zeros(0, np.uint32)
        end = min(last * BLOCK, int(self.starts[-1]))
        parts = [
            unpack(self.packed[self.offsets[b] : self.offsets[b + 1]], min((b + 1) * BLOCK, end) - b * BLOCK, self.width)
            for b in range(first, last)
        ]
        return np.concatenate(parts)[start - first * BLOCK : stop - first * BLOCK]

    def document(self, row: int) -> np.ndarray:
        return self.ids(int(self.starts[row]), int(self.starts[row + 1]))


def write_token_files(docs: DataFrame, definition: str, end_id: int, path: str) -> None:
    """Encode every text, append ``end_id``, and write segments in ascending ``doc_id`` order.

    A null or empty text is written as its end id alone. Rows without an id
    come first, under the smallest long. Repeated rows are written each time.
    """

    def encode(batches):
        encoder = PieceEncoder.shared(definition)
        width = id_width(max(encoder.library.get_vocab_size(), end_id + 1))
        shard = TaskContext.get().partitionId()
        segment, written = 0, 0
        waiting: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def close():
            nonlocal segment, written
            doc_ids, counts, ids = (np.concatenate(x) for x in zip(*waiting))
            waiting.clear()
            row = [shard, segment, int(doc_ids[0]), int(doc_ids[-1]), written, len(ids), write_segment(doc_ids, counts, ids, width)]
            segment, written = segment + 1, written + len(ids)
            types = [pa.int32(), pa.int32(), *[pa.int64()] * 4, pa.binary()]
            names = [x.split()[0] for x in SEGMENT_SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)

        for batch in batches:
            _, offsets = utf8_column(batch, "text")
            doc_ids = batch.column(0).fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
            for first, last in slices(offsets, SEGMENT_IDS * 2):
                ids, counts = encoder.encode(batch.column(1).slice(first, last - first).fill_null("").to_pylist())
                ids = np.insert(ids, np.cumsum(counts), end_id)
                waiting.append((doc_ids[first:last], counts + 1, ids))
                if sum(len(x[2]) for x in waiting) >= SEGMENT_IDS:
                    yield close()
        if waiting:
            yield close()

    ordered = (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    ordered.mapInArrow(encode, SEGMENT_SCHEMA).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document, from the files alone: its place among all ids, its length and a checksum."""

    def documents(batches):
        for batch in batches:
            for row in batch.to_pylist():
                segment = Segment(row["data"])
                starts = segment.starts
                ids = segment.ids(0, int(starts[-1])).astype("<u4")
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(starts[:-1].tolist(), starts[1:].tolist())]
                columns = [
                    pa.array(segment.doc_ids, mask=segment.doc_ids == np.iinfo(np.int64).min),
                    pa.array(np.full(len(crc), row["shard"], np.int32)),
                    pa.array(starts[:-1] + row["start_in_shard"]),
                    pa.array(np.diff(starts)),
                    pa.array(crc, pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in DOCUMENT_SCHEMA.split(", ")])

    table = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    # One row per written shard: where its ids begin among all.
    sizes = table.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    found = table.select("shard", "start_in_shard", "data").mapInArrow(documents, DOCUMENT_SCHEMA)
    return found.join(bases, "shard").select(
        "doc_id", (F.col("base") + F.col("start_in_shard")).alias("start"), "n_tokens", "ids_crc32"
    )


def document_token_files(spark: SparkSession, sf_dir: str, end_id: int = 2) -> DataFrame:
    """Write every document's ids to segment files and report what the files hold."""
    path = new_run_dir(spark, "token-files")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    write_token_files(docs, read_definition(tokenizer_file("byte_bpe_50k.json")), end_id, path)
    return read_token_files(spark, path)
