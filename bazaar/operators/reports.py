"""Reports over both sales channels, and checks of references between tables."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.operators.catalog import SOLD_STATUSES
from bazaar.operators.stock_fold import opening_balances


def sales_report(web_orders: DataFrame, order_lines: DataFrame, pos_sales: DataFrame, products: DataFrame) -> DataFrame:
    """Units and takings per UTC day, channel and product category.

    Web orders count once paid, by the day they were placed; till sales count as
    recorded, returns included.  Unknown products and blank categories share a
    NULL category.  Sums are taken per product first, so that the catalog joins
    one row per product and day instead of one per sale.
    """
    sold = web_orders.where(F.col("status").isin(*SOLD_STATUSES)).select(F.col("id").alias("order_id"), F.to_date("created_at").alias("day"))
    web = order_lines.join(sold, "order_id").select(
        "day", F.lit("web").alias("channel"), "product_id", "quantity", (F.col("price") * F.col("quantity")).cast("decimal(22,2)").alias("amount")
    )
    pos = pos_sales.select(
        F.to_date("sale_date").alias("day"), F.lit("pos").alias("channel"), "product_id", "quantity", F.col("total_price").cast("decimal(22,2)").alias("amount")
    )
    sums = [F.sum("quantity").cast("bigint").alias("quantity"), F.sum("amount").cast("decimal(22,2)").alias("amount")]
    per_product = web.unionByName(pos).groupBy("day", "channel", "product_id").agg(*sums)
    categories = products.groupBy("product_id").agg(F.min_by("category", "id").alias("category"))
    category = F.when(F.col("category") != "", F.col("category")).alias("category")
    named = per_product.join(categories, "product_id", "left").select("day", "channel", category, "quantity", "amount")
    return named.groupBy("day", "channel", "category").agg(*sums).withColumnRenamed("quantity", "units")


def stock_cover(
    stock: DataFrame, web_orders: DataFrame, order_lines: DataFrame, pos_sales: DataFrame, as_of: datetime, days: int
) -> DataFrame:
    """How many days the stock of every SKU lasts at the pace of the last ``days`` days.

    Web orders of any status count, as checkout deducts stock at once and never
    restocks.  ``days_left`` is NULL where nothing was sold on balance.
    """
    since = F.lit(as_of - timedelta(days=days))
    recent = web_orders.where(F.col("created_at") >= since).select(F.col("id").alias("order_id"))
    web = order_lines.join(recent, "order_id").select("product_id", "quantity")
    pos = pos_sales.where(F.col("sale_date") >= since).select("product_id", "quantity")
    out = web.unionByName(pos).groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("units_out"))
    balances = opening_balances(stock).select("product_id", F.col("balance").cast("bigint").alias("quantity"))
    units = F.coalesce("units_out", F.lit(0).cast("bigint"))
    left = F.when(units > 0, F.col("quantity").cast("double") * days / units)
    return balances.join(out, "product_id", "left").select("product_id", "quantity", units.alias("units_out"), left.alias("days_left"))


def broken_references(
    products: DataFrame,
    stock: DataFrame,
    web_orders: DataFrame,
    order_lines: DataFrame,
    pos_sales: DataFrame,
    shoppers: DataFrame,
    staff: DataFrame,
) -> DataFrame:
    """``table_name, column_name, id, value`` of every row that names a missing order, product, customer or employee.

    Till sales to walk-in customers carry an empty customer code, which is no
    reference.  Stock rows have no id; a missing SKU among them is listed once.
    """
    skus, customers, employees = products.select("product_id"), shoppers.select("customer_id"), staff.select("employee_id")
    stock_rows = stock.select(F.lit(None).cast("bigint").alias("id"), "product_id").distinct()
    named_customers = pos_sales.where("customer_id != ''")
    checks = [
        ("order_lines", "order_id", order_lines, web_orders.select("id")),
        ("order_lines", "product_id", order_lines, skus),
        ("pos_sales", "product_id", pos_sales, skus),
        ("stock", "product_id", stock_rows, skus),
        ("web_orders", "user_id", web_orders, customers.union(employees)),
        ("pos_sales", "employee_id", pos_sales, employees),
        ("pos_sales", "customer_id", named_customers, customers),
    ]
    found = None
    for table, column, rows, known in checks:
        named = rows.where(F.col(column).isNotNull()).select(F.col("id").cast("bigint").alias("id"), F.col(column).alias("value"))
        broken = named.join(known.toDF("value"), "value", "left_anti").select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "id", F.col("value").cast("string").alias("value")
        )
        found = broken if found is None else found.unionByName(broken)
    return found
