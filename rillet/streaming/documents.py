"""Continuous upserts into a keyed document index.

Each micro-batch stores its latest write per document under its own number
(:class:`~rillet.sinks.keyed.KeyedBatches`), so a replayed batch changes nothing.
The write with the greatest ``seq`` is the current document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillet.operators import upsert
from rillet.sinks.keyed import KeyedBatches

INDEX_SCHEMA = "doc_id string, index_name string, id string, movie_name string, name string, last_seq long"
# Number of the batch that holds the documents from before the first write.
STORED = -1


class DocumentIndex:
    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedBatches(spark, path, INDEX_SCHEMA, "doc_id", ["last_seq"])

    def initialize(self, store: DataFrame) -> None:
        """Load the stored documents, unless the index already exists."""
        if self.table.rows() is None:
            self.table.store(upsert.index_from_store(store), STORED)

    def apply(self, writes: DataFrame, batch_id: int) -> None:
        self.table.store(upsert.apply_writes(None, writes), batch_id)

    def documents(self) -> DataFrame:
        rows = self.table.rows()
        if rows is None:
            return self.table.spark.createDataFrame([], INDEX_SCHEMA)
        return rows.select(*upsert.INDEX_COLUMNS)
