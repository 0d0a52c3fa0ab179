"""Orders of the shop: the wide table of order lines, and sales per province."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions.exact_numbers import mark_wide_numbers
from rillet.operators.cdc import field_text
from rillet.operators.joins import HOT_ROWS, join_dimension, join_hot_keys

# Source tables that the wide table and the sales are built from.
LINES, ORDERS, BUYERS, PROVINCES = "order_detail", "order_info", "user_info", "base_province"
MONEY = "decimal(38,2)"


def money(text: Column) -> Column:
    """An amount with every digit up to the second decimal; null when it is not a number."""
    return text.try_cast(MONEY)


def table_fields(current: DataFrame, table: str, fields: dict[str, str]) -> DataFrame:
    """Fields of one table's current rows (``table id value``) as text, under the given names."""
    rows = current.where(F.col("table") == table).select("id", F.parse_json(mark_wide_numbers(F.col("value"))).alias("row"))
    return rows.select(*[(F.col("id") if name == "id" else field_text("row", name)).alias(column) for column, name in fields.items()])


def wide_orders(current: DataFrame, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Every current order line with its order, buyer and province.

    Lines without a match keep nulls. Ids compare as text. Buyers and orders may
    have any share of the rows.
    """
    lines = table_fields(current, LINES, {"detail_id": "id", "order_id": "order_id", "sku_id": "sku_id", "sku_name": "sku_name", "order_price": "order_price", "sku_num": "sku_num"})
    orders = table_fields(current, ORDERS, {"order_id": "id", **{c: c for c in ("order_status", "total_amount", "user_id", "province_id", "create_time")}})
    buyers = table_fields(current, BUYERS, {"user_id": "id", "user_level": "user_level"})
    provinces = table_fields(current, PROVINCES, {"province_id": "id", "province_name": "name"})
    wide = join_hot_keys(join_hot_keys(lines, orders, "order_id", hot_rows), buyers, "user_id", hot_rows)
    sku_num = F.when(F.col("sku_num").rlike(r"^\s*[-+]?[0-9]+(\.0*)?\s*$"), F.col("sku_num").try_cast("decimal(38,0)").try_cast("long"))
    return join_dimension(wide, provinces, "province_id").select(
        "detail_id", "order_id", "sku_id", "sku_name", money(F.col("order_price")).alias("order_price"), sku_num.alias("sku_num"),
        "order_status", money(F.col("total_amount")).alias("total_amount"), "user_id", "province_id", "create_time", "user_level", "province_name",
    )


def sales_by_province(current: DataFrame) -> DataFrame:
    """Current orders and their exact amounts per day and province.

    An order counts once, with its latest amount. Amounts that are missing or not
    numbers add nothing. Orders without a day or province have groups of their own.
    """
    orders = table_fields(current, ORDERS, {"create_time": "create_time", "province_id": "province_id", "amount": "total_amount"})
    provinces = table_fields(current, PROVINCES, {"province_id": "id", "province_name": "name"})
    amount = F.sum(F.coalesce(money(F.col("amount")), F.lit(0).cast(MONEY))).cast(MONEY)
    sales = orders.groupBy(F.left("create_time", F.lit(10)).alias("day"), "province_id").agg(F.count("*").alias("orders"), amount.alias("amount"))
    return join_dimension(sales, provinces, "province_id").select("day", "province_id", "province_name", "orders", "amount")
