"""Reading topic records.

A topic record has the schema ``topic, partition, offset, key, value`` plus
the broker ``append_time``. The same record schema comes out of a landed
Parquet table, a streaming file source, or the Kafka source, so every
operator downstream works unchanged on any of them.

Landed tables may hold a record more than once (a producer retry lands the
same ``(topic, partition, offset)`` twice, byte for byte). Operators that
count records use :func:`distinct_records`; operators whose result is
idempotent under repeats (minimum, distinct counts) skip that step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from rillet.operators.joins import join_dimension

RECORD_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("key", StringType()),
        StructField("value", StringType()),
        StructField("append_time", TimestampType()),
    ]
)

POSITION = ["topic", "partition", "offset"]

RECORD_COLUMNS = ["topic", "partition", "offset", "key", "value"]


# Scans of this many splits are never shuffled before parsing.
SPREAD_BELOW = 8


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named landed table in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table by name from a folder of Parquet tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_records(spark: SparkSession, tables_dir: str, table: str, for_parsing: bool = True) -> DataFrame:
    """Read a landed topic table with the declared record schema.

    ``for_parsing`` spreads a scan that arrives in too few splits (see
    :func:`spread`); queries that only look at positions pass ``False``.
    """
    records = spark.read.schema(RECORD_SCHEMA).parquet(table_path(tables_dir, table))
    return spread(records) if for_parsing else records


def spread(records: DataFrame) -> DataFrame:
    """Give JSON parsing every core when a scan arrives in too few splits.

    A large landed topic is many files and row groups, so its scan is
    already parallel and is left alone (no extra shuffle), however many cores
    the cluster has. A scan of fewer than ``SPREAD_BELOW`` splits (about a
    gigabyte) is hash-partitioned by ``(partition, offset)``: deterministic under task retries, evenly
    spread, and already clustered for the per-record de-duplication that
    follows.
    """
    try:
        target = records.sparkSession.sparkContext.defaultParallelism
        splits = records.rdd.getNumPartitions()
    except Exception:
        # Sessions without a SparkContext (Spark Connect) plan scans remotely;
        # leave the scan as it is there.
        return records
    if splits >= min(target, SPREAD_BELOW):
        return records
    return records.repartition(target, "partition", "offset")


def distinct_records(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per position (``topic, partition, offset``) of landed records.

    ``records`` must come from files. Positions alone are counted first. Only
    those that landed more than once are then looked up, and of their rows the
    one stays whose file and row number have the smallest hash. Keys and values
    are read once and stay in place, unless the repeated positions are too many
    to send to every executor.
    """
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("_place")
    landings = records.select(*POSITION, place).groupBy(*POSITION)
    repeated = landings.agg(F.min("_place").alias("_first"), F.count("*").alias("_times")).where("_times > 1").drop("_times")
    cols = columns or RECORD_COLUMNS
    rows = records.select(*dict.fromkeys([*POSITION, *cols]), place)
    return join_dimension(rows, repeated, POSITION).where("_first is null or _place = _first").select(*cols)


def stream_path(path: str) -> str:
    """A path Spark's file stream source accepts.

    The file stream source lists a folder or a glob; a single landed file is
    given as a glob that matches only that file.
    """
    if path.endswith(".parquet"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def stream_files(
    spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read landed Parquet files as a stream, in arrival (file) order."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(path))


def stream_records(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read landed topic files as a stream of records."""
    return stream_files(spark, path, RECORD_SCHEMA, max_files_per_trigger)


def kafka_stream_options(
    bootstrap_servers: str,
    topic: str,
    group_id_prefix: str | None = None,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
    fail_on_data_loss: bool = True,
) -> dict[str, str]:
    """Options for ``spark.readStream.format("kafka")`` reading one topic.

    The stream stops when offsets that it still needs have expired, unless
    ``fail_on_data_loss`` is off, which skips them.

    The Kafka source yields ``key`` and ``value`` as binary; pass the result
    through :func:`from_kafka` to get the record schema.
    """
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if group_id_prefix:
        opts["groupIdPrefix"] = group_id_prefix
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def from_kafka(df: DataFrame) -> DataFrame:
    """Map Kafka source columns onto the record schema."""
    return df.select(
        F.col("topic"),
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("long").alias("offset"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("append_time"),
    )

