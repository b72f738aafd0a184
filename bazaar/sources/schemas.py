"""Declared schemas of the shop tables and of the raw inputs its jobs receive.

Every reader in :mod:`bazaar.sources.tables` applies these schemas, so nothing
is inferred from data.  Money is ``DECIMAL(12,2)``, timestamps are UTC
instants, and business codes stay strings so leading zeros survive.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(12, 2)


def _schema(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(name, dtype, nullable) for name, dtype, nullable in fields])


PRODUCTS = _schema(
    ("id", LongType(), False),
    ("product_id", StringType(), False),
    ("name", StringType(), False),
    ("brand", StringType(), True),
    ("category", StringType(), True),
    ("gender", StringType(), True),
    ("quantity", LongType(), False),
    ("cost_price", MONEY, True),
    ("sell_price", MONEY, False),
    ("original_price", MONEY, True),
    ("image", StringType(), True),
    ("recommended", BooleanType(), False),
    ("popularity_score", LongType(), False),
    ("popular", BooleanType(), False),
    ("created_at", TimestampType(), True),
    ("updated_at", TimestampType(), True),
)

STOCK = _schema(
    ("product_id", StringType(), False),
    ("quantity", LongType(), False),
    ("updated_at", TimestampType(), False),
)

WEB_ORDERS = _schema(
    ("id", LongType(), False),
    ("user_id", StringType(), False),
    ("total", MONEY, False),
    ("status", StringType(), False),
    ("payment_method", StringType(), False),
    ("payment_status", StringType(), False),
    ("payment_ref", StringType(), True),
    ("created_at", TimestampType(), False),
    ("updated_at", TimestampType(), False),
)

ORDER_LINES = _schema(
    ("id", LongType(), False),
    ("order_id", LongType(), False),
    ("product_id", StringType(), False),
    ("name", StringType(), False),
    ("price", MONEY, False),
    ("quantity", LongType(), False),
    ("variant", StringType(), True),
)

POS_SALES = _schema(
    ("id", LongType(), False),
    ("sale_id", StringType(), False),
    ("employee_id", StringType(), False),
    ("customer_id", StringType(), False),
    ("product_id", StringType(), False),
    ("quantity", LongType(), False),
    ("total_price", MONEY, False),
    ("sale_date", TimestampType(), False),
    ("created_at", TimestampType(), False),
)

SHOPPERS = _schema(
    ("id", LongType(), False),
    ("customer_id", StringType(), False),
    ("firstname", StringType(), False),
    ("lastname", StringType(), False),
    ("address", StringType(), True),
    ("phone", StringType(), True),
    ("email", StringType(), False),
    ("created_at", TimestampType(), False),
    ("updated_at", TimestampType(), True),
)

STAFF = _schema(
    ("id", LongType(), False),
    ("employee_id", StringType(), False),
    ("name", StringType(), False),
    ("address", StringType(), False),
    ("phone", StringType(), False),
    ("email", StringType(), False),
    ("position", StringType(), False),
    ("salary", MONEY, False),
    ("hire_date", DateType(), False),
    ("created_at", TimestampType(), False),
    ("updated_at", TimestampType(), True),
)

SALE_REQUESTS = _schema(
    ("seq", LongType(), False),
    ("received_at", TimestampType(), False),
    ("sold_at", TimestampType(), True),
    ("employee_id", StringType(), True),
    ("customer_id", StringType(), True),
    ("product_id", StringType(), False),
    ("quantity", LongType(), False),
    ("total_price", MONEY, True),
)

CART_ITEM = StructType(
    [
        StructField("product_id", StringType(), True),
        StructField("quantity", LongType(), True),
        StructField("variant", StringType(), True),
    ]
)

CARTS = _schema(
    ("seq", LongType(), False),
    ("received_at", TimestampType(), False),
    ("user_id", StringType(), True),
    ("payment_method", StringType(), True),
    ("items", ArrayType(CART_ITEM, True), True),
)

PRODUCT_FEED = _schema(
    ("seq", LongType(), False),
    ("received_at", TimestampType(), False),
    ("product_id", StringType(), False),
    ("name", StringType(), False),
    ("brand", StringType(), False),
    ("category", StringType(), False),
    ("gender", StringType(), False),
    ("quantity", StringType(), False),
    ("cost_price", StringType(), False),
    ("sell_price", StringType(), False),
    ("original_price", StringType(), False),
    ("recommended", StringType(), False),
    ("image", StringType(), True),
)

API_REQUESTS = _schema(
    ("seq", LongType(), False),
    ("received_at", TimestampType(), False),
    ("method", StringType(), False),
    ("route", StringType(), False),
    ("path_key", StringType(), True),
    ("query", StringType(), True),
    ("body", StringType(), True),
)

ORDER_ITEM = StructType(
    [
        StructField("id", LongType(), True),
        StructField("product_id", StringType(), True),
        StructField("name", StringType(), True),
        StructField("price", MONEY, True),
        StructField("quantity", LongType(), True),
        StructField("variant", StringType(), True),
    ]
)

#: Every table the shop keeps (the stateful side).
SHOP_TABLES: dict[str, StructType] = {
    "products": PRODUCTS,
    "stock": STOCK,
    "web_orders": WEB_ORDERS,
    "order_lines": ORDER_LINES,
    "pos_sales": POS_SALES,
    "shoppers": SHOPPERS,
    "staff": STAFF,
}

#: Raw inputs the shop's jobs receive.
RAW_INPUTS: dict[str, StructType] = {
    "sale_requests": SALE_REQUESTS,
    "carts": CARTS,
    "product_feed": PRODUCT_FEED,
    "api_requests": API_REQUESTS,
}

ALL_TABLES: dict[str, StructType] = {**SHOP_TABLES, **RAW_INPUTS}

#: Natural key of each table, used by writers and by the change operators.
KEYS: dict[str, list[str]] = {
    "products": ["product_id"],
    "stock": ["product_id"],
    "web_orders": ["id"],
    "order_lines": ["id"],
    "pos_sales": ["id"],
    "shoppers": ["id"],
    "staff": ["id"],
    "sale_requests": ["seq"],
    "carts": ["seq"],
    "product_feed": ["seq"],
    "api_requests": ["seq"],
}
