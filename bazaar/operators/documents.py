"""JSON documents for bulk export, shaped like the shop's product and order responses.

Each document is assembled from per-field JSON fragments so that some fields
can be left out when empty while others are written as ``null``; values are
encoded by Spark's JSON writer, so strings are escaped correctly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _fragment(name: str, value: Column) -> Column:
    """``"name":<json value>``; a NULL value is written as ``null``."""
    doc = F.to_json(F.struct(value.alias(name)), {"ignoreNullFields": "false"})
    return F.regexp_replace(doc, r"^\{|\}$", "")


def rfc3339(ts: Column) -> Column:
    """UTC timestamp as RFC 3339 text with trailing zero fractions removed."""
    text = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return F.concat(F.regexp_replace(text, r"\.?0+$", ""), F.lit("Z"))


def _object(fragments: list[Column]) -> Column:
    return F.concat(F.lit("{"), F.concat_ws(",", *fragments), F.lit("}"))


def _omit_blank(name: str) -> Column:
    c = F.col(name)
    return F.when(c.isNotNull() & (c.cast("string") != ""), _fragment(name, c))


def _timestamp(name: str) -> Column:
    c = F.col(name)
    return F.when(c.isNull(), F.lit(f'"{name}":null')).otherwise(_fragment(name, rfc3339(c)))


def product_documents(products: DataFrame) -> DataFrame:
    """``id`` and ``doc`` per product.

    brand, category, gender, original_price and image are left out when NULL
    or ''; cost_price and the timestamps are ``null`` when NULL.
    """
    fragments = [
        _fragment("id", F.col("id")),
        _fragment("product_id", F.col("product_id")),
        _fragment("name", F.col("name")),
        _omit_blank("brand"),
        _omit_blank("category"),
        _omit_blank("gender"),
        _fragment("quantity", F.col("quantity")),
        _fragment("cost_price", F.col("cost_price")),
        _fragment("sell_price", F.col("sell_price")),
        _omit_blank("original_price"),
        _omit_blank("image"),
        _fragment("recommended", F.col("recommended")),
        _fragment("popularity_score", F.col("popularity_score")),
        _fragment("popular", F.col("popular")),
        _timestamp("created_at"),
        _timestamp("updated_at"),
    ]
    return products.select("id", _object(fragments).alias("doc"))


def order_documents(web_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """``id`` and ``doc`` per order, with its lines nested ascending by line id.

    payment_ref is left out when NULL (kept when ''); a line's variant is left
    out when NULL; an order without lines has ``"items":[]``.
    """
    item = F.struct("id", "order_id", "product_id", "name", "price", "quantity", "variant")
    items = order_lines.groupBy("order_id").agg(F.array_sort(F.collect_list(item)).alias("items"))
    joined = web_orders.join(items, web_orders["id"] == items["order_id"], "left")
    items_json = F.coalesce(F.to_json(F.col("items")), F.lit("[]"))
    ref = F.col("payment_ref")
    fragments = [
        _fragment("id", web_orders["id"]),
        _fragment("user_id", F.col("user_id")),
        _fragment("total", F.col("total")),
        _fragment("status", F.col("status")),
        _fragment("payment_method", F.col("payment_method")),
        _fragment("payment_status", F.col("payment_status")),
        F.when(ref.isNotNull(), _fragment("payment_ref", ref)),
        _timestamp("created_at"),
        _timestamp("updated_at"),
        F.concat(F.lit('"items":'), items_json),
    ]
    return joined.select(web_orders["id"].alias("id"), _object(fragments).alias("doc"))


def write_documents(docs: DataFrame, path: str) -> None:
    """Write the ``doc`` column as a folder of JSON-lines text files."""
    docs.select("doc").write.mode("errorifexists").text(path)
