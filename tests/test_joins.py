"""Dimension joins broadcast only below a checked size."""

from rillet.operators.joins import join_dimension


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_dimension_is_broadcast_and_large_one_is_not(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = spark.range(1000).withColumnRenamed("id", "k")
        dim = spark.range(10).withColumnRenamed("id", "k")
        small = join_dimension(fact, dim, ["k"], "inner")
        large = join_dimension(fact, dim, ["k"], "inner", max_broadcast_bytes=50)
        assert "BroadcastHashJoin" in _plan(small)
        assert "BroadcastHashJoin" not in _plan(large)
        assert small.count() == large.count() == 10
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
