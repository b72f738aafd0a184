"""Catalog maintenance and document exports over a folder of shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.operators import documents, maintenance
from bazaar.plans.body_sql import latest_accepted_sql as _latest
from bazaar.sources.requests import requests_for
from bazaar.sources.tables import ShopTables

PRODUCT_EDIT_ROUTE = "/admin/products/:product_id"


def clean_product_feed_query(spark: SparkSession, root: str) -> DataFrame:
    return maintenance.clean_product_feed(ShopTables(spark, root).product_feed).drop("received_at")


def upsert_products_query(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return maintenance.upsert_products(t.products, t.product_feed)


def update_products_query(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return maintenance.update_products(t.products, requests_for(t.api_requests, "PUT", PRODUCT_EDIT_ROUTE))


def set_quantities_query(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    result = maintenance.set_quantities(t.products, requests_for(t.api_requests, "PATCH", PRODUCT_EDIT_ROUTE + "/quantity"))
    return result.select("id", "product_id", "quantity", "updated_at")


def set_recommended_query(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    requests = requests_for(t.api_requests, "PATCH", PRODUCT_EDIT_ROUTE + "/recommended")
    return maintenance.set_flag(t.products, requests, "recommended").select("id", "product_id", "recommended",
                                                                            "updated_at")


def set_popular_query(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    requests = requests_for(t.api_requests, "PATCH", PRODUCT_EDIT_ROUTE + "/popular")
    return maintenance.set_flag(t.products, requests, "popular").select("id", "product_id", "popular", "updated_at")


def delete_products_query(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    result = maintenance.delete_products(t.products, requests_for(t.api_requests, "DELETE", PRODUCT_EDIT_ROUTE))
    return result.select("id", "product_id", "name", "quantity", "sell_price", "updated_at")


def export_product_documents_query(spark: SparkSession, root: str) -> DataFrame:
    return documents.product_documents(ShopTables(spark, root).products)


def export_order_documents_query(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return documents.order_documents(t.web_orders, t.order_lines)


# --------------------------------------------------------------------------- reference SQL

_INT = "'^[+-]?[0-9]+$'"
_NUM = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"

CLEAN_PRODUCT_FEED_SQL = f"""
SELECT seq, product_id, name, brand, category, gender,
       CASE WHEN regexp_matches(quantity, {_INT}) THEN COALESCE(TRY_CAST(quantity AS BIGINT), 0) ELSE 0 END AS quantity,
       CASE WHEN regexp_matches(cost_price, {_NUM}) THEN CAST(CAST(cost_price AS DOUBLE) AS DECIMAL(12,2)) ELSE 0 END::DECIMAL(12,2) AS cost_price,
       CASE WHEN regexp_matches(sell_price, {_NUM}) THEN CAST(CAST(sell_price AS DOUBLE) AS DECIMAL(12,2)) ELSE 0 END::DECIMAL(12,2) AS sell_price,
       CASE WHEN regexp_matches(original_price, {_NUM}) THEN CAST(CAST(original_price AS DOUBLE) AS DECIMAL(12,2)) END AS original_price,
       recommended = 'true' AS recommended, image
FROM product_feed
"""

DELETE_PRODUCTS_SQL = """
SELECT id, product_id, name, quantity, sell_price, updated_at FROM products
WHERE product_id NOT IN (SELECT path_key FROM api_requests
                         WHERE method = 'DELETE' AND route = '/admin/products/:product_id' AND path_key IS NOT NULL)
"""

# Logged product edits, decoded with DuckDB's JSON functions.

_PRODUCT_ROUTE = ["/admin/products/:product_id"]

SET_QUANTITIES_SQL = f"""
WITH l AS ({_latest("PATCH", ["/admin/products/:product_id/quantity"], {"quantity": "integer"})})
SELECT p.id, p.product_id, CASE WHEN l.path_key IS NOT NULL THEN l.quantity ELSE p.quantity END AS quantity,
       CASE WHEN l.path_key IS NOT NULL THEN l.at ELSE p.updated_at END AS updated_at
FROM products p LEFT JOIN l ON l.path_key = p.product_id
"""

SET_RECOMMENDED_SQL = f"""
WITH l AS ({_latest("PATCH", ["/admin/products/:product_id/recommended"], {"recommended": "boolean"})})
SELECT p.id, p.product_id, CASE WHEN l.path_key IS NOT NULL THEN l.recommended ELSE p.recommended END AS recommended,
       CASE WHEN l.path_key IS NOT NULL THEN l.at ELSE p.updated_at END AS updated_at
FROM products p LEFT JOIN l ON l.path_key = p.product_id
"""

SET_POPULAR_SQL = f"""
WITH l AS ({_latest("PATCH", ["/admin/products/:product_id/popular"], {"popular": "boolean"})})
SELECT p.id, p.product_id, CASE WHEN l.path_key IS NOT NULL THEN l.popular ELSE p.popular END AS popular,
       CASE WHEN l.path_key IS NOT NULL THEN l.at ELSE p.updated_at END AS updated_at
FROM products p LEFT JOIN l ON l.path_key = p.product_id
"""

UPDATE_PRODUCTS_SQL = f"""
WITH l AS ({_latest("PUT", _PRODUCT_ROUTE, {"name": "string", "quantity": "integer", "cost_price": "number",
                                             "sell_price": "number", "recommended": "boolean"})})
SELECT p.id, p.product_id,
       CASE WHEN l.path_key IS NOT NULL THEN l.name ELSE p.name END AS name, p.brand, p.category, p.gender,
       CASE WHEN l.path_key IS NOT NULL THEN l.quantity ELSE p.quantity END AS quantity,
       CASE WHEN l.path_key IS NOT NULL THEN l.cost_price ELSE p.cost_price END AS cost_price,
       CASE WHEN l.path_key IS NOT NULL THEN l.sell_price ELSE p.sell_price END AS sell_price,
       p.original_price, p.image,
       CASE WHEN l.path_key IS NOT NULL THEN l.recommended ELSE p.recommended END AS recommended,
       p.popularity_score, p.popular, p.created_at,
       CASE WHEN l.path_key IS NOT NULL THEN l.at ELSE p.updated_at END AS updated_at
FROM products p LEFT JOIN l ON l.path_key = p.product_id
"""

UPSERT_PRODUCTS_SQL = f"""
WITH f AS (SELECT c.*, pf.received_at FROM ({CLEAN_PRODUCT_FEED_SQL}) c JOIN product_feed pf ON pf.seq = c.seq),
s AS (
    SELECT product_id, arg_max({{'v': name}}, seq).v AS name, arg_max({{'v': brand}}, seq).v AS brand, arg_max({{'v': category}}, seq).v AS category,
           arg_max({{'v': gender}}, seq).v AS gender, arg_max({{'v': quantity}}, seq).v AS quantity, arg_max({{'v': cost_price}}, seq).v AS cost_price,
           arg_max({{'v': sell_price}}, seq).v AS sell_price, arg_max({{'v': original_price}}, seq).v AS original_price,
           arg_max({{'v': recommended}}, seq).v AS recommended, arg_max(image, seq) FILTER (WHERE image IS NOT NULL) AS image,
           arg_max({{'v': received_at}}, seq).v AS last_at, arg_min(received_at, seq) AS first_at, MIN(seq) AS first_seq
    FROM f GROUP BY product_id
),
base AS (SELECT MAX(id) AS n FROM products),
fresh AS (
    SELECT s.product_id, base.n + row_number() OVER (ORDER BY s.first_seq, s.product_id) AS id
    FROM s, base WHERE s.product_id NOT IN (SELECT product_id FROM products)
)
SELECT COALESCE(p.id, fresh.id)::BIGINT AS id, COALESCE(p.product_id, s.product_id) AS product_id,
       CASE WHEN s.product_id IS NOT NULL THEN s.name ELSE p.name END AS name,
       CASE WHEN s.product_id IS NOT NULL THEN s.brand ELSE p.brand END AS brand,
       CASE WHEN s.product_id IS NOT NULL THEN s.category ELSE p.category END AS category,
       CASE WHEN s.product_id IS NOT NULL THEN s.gender ELSE p.gender END AS gender,
       CASE WHEN s.product_id IS NOT NULL THEN s.quantity ELSE p.quantity END AS quantity,
       CASE WHEN s.product_id IS NOT NULL THEN s.cost_price ELSE p.cost_price END AS cost_price,
       CASE WHEN s.product_id IS NOT NULL THEN s.sell_price ELSE p.sell_price END AS sell_price,
       CASE WHEN s.product_id IS NOT NULL THEN s.original_price ELSE p.original_price END AS original_price,
       COALESCE(s.image, p.image) AS image,
       CASE WHEN s.product_id IS NOT NULL THEN s.recommended ELSE p.recommended END AS recommended,
       COALESCE(p.popularity_score, 0)::BIGINT AS popularity_score, COALESCE(p.popular, false) AS popular,
       CASE WHEN p.id IS NOT NULL THEN p.created_at ELSE s.first_at END AS created_at,
       CASE WHEN s.product_id IS NOT NULL THEN s.last_at ELSE p.updated_at END AS updated_at
FROM products p FULL OUTER JOIN s ON s.product_id = p.product_id
LEFT JOIN fresh ON fresh.product_id = s.product_id
"""
