"""Record sources: Kafka column mapping, stream paths, spreading small scans."""

import datetime as dt
import re

from rillet.sources import topics

from .compare import rows_of


def test_kafka_columns_map_to_the_record_schema(spark):
    # Made-up rows in the Kafka source's column layout (binary key and value).
    rows = [(b"mid_1", b'{"ts":1}', "app_event_log", 3, 42, dt.datetime(2024, 3, 4, 1, 2, 3))]
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    df = spark.createDataFrame(rows, schema)
    got = topics.from_kafka(df)
    assert [f.name for f in got.schema.fields] == [f.name for f in topics.RECORD_SCHEMA.fields]
    r = got.first()
    assert (r.topic, r.partition, r.offset, r.key, r.value) == ("app_event_log", 3, 42, "mid_1", '{"ts":1}')


def test_kafka_options():
    opts = topics.kafka_stream_options("b:9092", "app_event_log", "dau", "earliest", 1000)
    assert opts["subscribe"] == "app_event_log"
    assert opts["groupIdPrefix"] == "dau"
    assert opts["startingOffsets"] == "earliest"
    assert opts["maxOffsetsPerTrigger"] == "1000"


def test_stream_path_matches_only_the_landed_file():
    assert topics.stream_path("/d/event_log.parquet") == "/d/event_log.parque[t]"
    assert topics.stream_path("/d/landed/") == "/d/landed/"


def test_small_scans_are_spread_and_large_ones_left_alone(spark, odd):
    raw = spark.read.schema(topics.RECORD_SCHEMA).parquet(topics.table_path(odd, "event_log"))
    spread = topics.spread(raw)
    assert spread.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    many = raw.repartition(spark.sparkContext.defaultParallelism * 2)
    assert topics.spread(many) is many


def test_repeated_landings_go_without_shuffling_values(spark, odd, scratch):
    """A record that landed again, in the same file or another one, counts once."""
    landed = spark.read.schema(topics.RECORD_SCHEMA).parquet(topics.table_path(odd, "change_log"))
    landed.write.parquet(f"{scratch}/log")
    landed.where("offset % 3 = 0").write.mode("append").parquet(f"{scratch}/log")
    log = spark.read.schema(topics.RECORD_SCHEMA).parquet(f"{scratch}/log")
    once = topics.distinct_records(log)
    assert rows_of(once) == rows_of(landed.select(*topics.RECORD_COLUMNS).distinct())
    assert rows_of(topics.distinct_records(log, ["value"])) == rows_of(once.select("value"))
    plan = once._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [topic" in plan and not re.search(r"Aggregate \[[^\]]*value", plan)
    assert topics.distinct_records(log.where("false")).count() == 0
