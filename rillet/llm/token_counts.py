"""Token counts of whole texts by a compiled finite-state tokenizer.

The tokenizer's split rules run as a deterministic transducer whose state maps
compose by a parallel prefix scan. The transition that begins a piece emits
the number of tokens of that piece, which the tokenizers library gives once
for each different piece; a text's count is the sum of what is emitted.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.pieces import PieceEncoder
from rillet.llm.text_arrays import slices, utf8_column

COUNTS_SCHEMA = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"


def tokenizer_file(name: str) -> str:
    """Path of a public tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_definition(path: str) -> str:
    """The tokenizer's definition; read where the job starts and sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def count_tokens(docs: DataFrame, definition: str, limit: int = 512) -> DataFrame:
    """One row per row of ``docs``: UTF-8 bytes, tokens, and whether they exceed ``limit``.

    Reads ``doc_id`` and ``text`` and ignores other columns. A null or empty
    text has no bytes and no tokens. Repeated rows give repeated results and a
    null id stays null.
    """

    def count(batches):
        encoder = PieceEncoder.shared(definition)
        for batch in batches:
            _, offsets = utf8_column(batch, "text")
            texts = batch.column(1)
            tokens = [np.zeros(0, np.int64)]
            for first, last in slices(offsets):
                tokens.append(encoder.count(texts.slice(first, last - first).fill_null("").to_pylist()))
            n_tokens = np.concatenate(tokens)
            columns = [batch.column(0), pa.array(np.diff(offsets)), pa.array(n_tokens), pa.array(n_tokens > limit)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(count, COUNTS_SCHEMA)


def document_token_counts(spark: SparkSession, sf_dir: str, limit: int = 512) -> DataFrame:
    """Token counts of every document, to size a training run and find over-long texts."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return count_tokens(docs, read_definition(tokenizer_file("byte_bpe_50k.json")), limit)
