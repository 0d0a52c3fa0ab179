"""Tables of the shop, built from its Canal change feed: row history, wide orders, sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillet.operators import orders
from rillet.operators.cdc import canal_changes
from rillet.operators.history import latest_rows, row_versions
from rillet.session import new_run_dir
from rillet.sources.topics import read_records


def _written(frame: DataFrame, path: str, *partition_by: str) -> DataFrame:
    frame.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path).select(*frame.columns)


def canal_table_history(
    spark: SparkSession, tables_dir: str, table: str = "order_info", out_dir: str | None = None
) -> DataFrame:
    """Every version of a source table's rows, with the time span in which it was current."""
    changes = canal_changes(read_records(spark, tables_dir, "change_log"), table)
    return _written(row_versions(changes), (out_dir or new_run_dir(spark, f"history-{table}")) + "/versions")


def _current(spark: SparkSession, tables_dir: str, out: str, *tables: str) -> DataFrame:
    """Current rows of some source tables, from one pass over the feed, stored by table."""
    changes = canal_changes(read_records(spark, tables_dir, "change_log"), *tables)
    return _written(latest_rows(changes), f"{out}/current", "table")


def order_wide_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The wide order table: every current order line with its order, buyer and province."""
    out = out_dir or new_run_dir(spark, "wide-orders")
    current = _current(spark, tables_dir, out, orders.LINES, orders.ORDERS, orders.BUYERS, orders.PROVINCES)
    return _written(orders.wide_orders(current), f"{out}/orders")


def daily_sales_by_province(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current orders and the exact sum of their amounts per day and province."""
    current = _current(spark, tables_dir, out_dir or new_run_dir(spark, "sales"), orders.ORDERS, orders.PROVINCES)
    return orders.sales_by_province(current)
