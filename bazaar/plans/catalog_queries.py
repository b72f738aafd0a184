"""Catalog queries over a folder of shop tables, with the shop's defaults.

The SQL constants state the same results in DuckDB SQL over views named after
the tables; tests compare them with the Spark queries.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators import catalog
from bazaar.sources.requests import requests_for
from bazaar.sources.tables import ShopTables

#: Reporting instant used by the sales figures (the end of the recorded activity).
AS_OF = datetime(2026, 7, 1, tzinfo=timezone.utc)
DAYS = 30

#: A storefront search as a shopper might send it.
SEARCH = dict(q=" tee ", min_price="100", max_price="2500", sort="price_asc", page=2, limit=10)
#: A catalog listing with multi-value filters.
LISTING = dict(q="", categories=["shoes", "tops", "outerwear"], genders=[], brands=[], price_min=200,
               price_max=None, in_stock=True, sort="price_desc", page=2, limit=16)
#: Facet and price-range filters.
FACETS = dict(q="slim", categories=[], genders=[], brands=[], price_min=100, price_max=None, in_stock=True)
#: An unpaged selection combining several predicates.
SELECTION = dict(q="a_", genders=["men", "women"], min_price=200, max_price=1500, in_stock=True)


def best_sellers_query(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return catalog.best_sellers(t.products, t.web_orders, t.order_lines, AS_OF, DAYS, 12)


def units_sold_query(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return catalog.units_sold(t.web_orders, t.order_lines, AS_OF, DAYS)


def search_products_query(spark: SparkSession, root: str) -> DataFrame:
    return catalog.search_products(ShopTables(spark, root).products, **SEARCH)


def search_total_query(spark: SparkSession, root: str) -> DataFrame:
    params = {k: v for k, v in SEARCH.items() if k not in ("sort", "page")}
    return catalog.search_total(ShopTables(spark, root).products, **params)


def list_products_query(spark: SparkSession, root: str) -> DataFrame:
    return catalog.list_products(ShopTables(spark, root).products, **LISTING)


def filter_products_query(spark: SparkSession, root: str) -> DataFrame:
    return catalog.filter_products(ShopTables(spark, root).products, **SELECTION)


def storefront_view_query(spark: SparkSession, root: str) -> DataFrame:
    return catalog.storefront_view(ShopTables(spark, root).products)


def facet_counts_query(spark: SparkSession, root: str) -> DataFrame:
    return catalog.facet_counts(ShopTables(spark, root).products, **FACETS)


def price_range_query(spark: SparkSession, root: str) -> DataFrame:
    return catalog.price_range(ShopTables(spark, root).products, **FACETS)


def recommended_products_query(spark: SparkSession, root: str) -> DataFrame:
    return catalog.recommended_products(ShopTables(spark, root).products, 0)


def curated_popular_query(spark: SparkSession, root: str) -> DataFrame:
    return catalog.curated_popular(ShopTables(spark, root).products, 12)


def lookup_products_query(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    keys = requests_for(t.api_requests, "GET", "/products/:id").select("seq", F.col("path_key").alias("key"))
    return catalog.lookup_products(t.products, keys)


def inventory_extract_query(spark: SparkSession, root: str) -> DataFrame:
    return catalog.inventory_extract(ShopTables(spark, root).products)


# --------------------------------------------------------------------------- reference SQL

_COUNTED = """
    SELECT l.product_id, CAST(SUM(l.quantity) AS BIGINT) AS units
    FROM order_lines l JOIN web_orders o ON o.id = l.order_id
    WHERE o.status IN ('paid', 'shipped', 'completed')
      AND o.created_at >= TIMESTAMPTZ '2026-06-01 00:00:00+00'
    GROUP BY l.product_id
"""

UNITS_SOLD_SQL = _COUNTED

BEST_SELLERS_SQL = f"""
WITH u AS ({_COUNTED}),
r AS (
    SELECT p.id, p.product_id, p.name, p.sell_price, p.image, p.recommended, p.quantity, p.updated_at,
           COALESCE(u.units, 0)::BIGINT AS sold_in_range
    FROM products p LEFT JOIN u ON u.product_id = p.product_id
)
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY sold_in_range DESC, updated_at DESC NULLS FIRST, id DESC)::BIGINT AS rank, *
    FROM r
) WHERE rank <= 12
"""

_SEARCH_WHERE = r"""
    (COALESCE(name, '') ILIKE '%tee%' ESCAPE '\' OR COALESCE(brand, '') ILIKE '%tee%' ESCAPE '\'
     OR COALESCE(category, '') ILIKE '%tee%' ESCAPE '\')
    AND sell_price >= 100 AND sell_price <= 2500
"""

SEARCH_PRODUCTS_SQL = f"""
WITH m AS (
    SELECT row_number() OVER (ORDER BY sell_price ASC, updated_at DESC NULLS FIRST, id DESC)::BIGINT AS position,
           id, product_id, name, brand, category, gender, quantity, cost_price, sell_price, original_price,
           COALESCE(image, '') AS image, recommended, popular, created_at, updated_at,
           (COUNT(*) OVER ())::BIGINT AS total
    FROM products WHERE {_SEARCH_WHERE}
)
SELECT *, CAST(ceil(total / 10.0) AS BIGINT) AS total_pages FROM m WHERE position BETWEEN 11 AND 20
"""

SEARCH_TOTAL_SQL = f"""
SELECT COUNT(*)::BIGINT AS total, CAST(ceil(COUNT(*) / 10.0) AS BIGINT) AS total_pages
FROM products WHERE {_SEARCH_WHERE}
"""

_DISCOUNT = """
    CASE WHEN original_price > sell_price AND original_price > 0
         THEN ((CAST(round((original_price - sell_price) * 100) AS BIGINT) * 100)
               // CAST(round(original_price * 100) AS BIGINT))
         ELSE 0 END::BIGINT
"""

_STOREFRONT = f"""
    id, product_id, name, brand, category, gender, sell_price AS price, original_price,
    {_DISCOUNT} AS discount_percent, COALESCE(image, '') AS image, popularity_score,
    strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') AS created_at, quantity AS stock
"""

STOREFRONT_VIEW_SQL = f"SELECT {_STOREFRONT} FROM products"

LIST_PRODUCTS_SQL = f"""
WITH m AS (
    SELECT row_number() OVER (ORDER BY sell_price DESC, id DESC)::BIGINT AS position, {_STOREFRONT},
           (COUNT(*) OVER ())::BIGINT AS total
    FROM products
    WHERE category IN ('shoes', 'tops', 'outerwear') AND sell_price >= 200 AND quantity > 0
)
SELECT * FROM m WHERE position BETWEEN 17 AND 32
"""

_FACET_WHERE = r"""
    (COALESCE(name, '') ILIKE '%slim%' ESCAPE '\' OR COALESCE(brand, '') ILIKE '%slim%' ESCAPE '\'
     OR COALESCE(category, '') ILIKE '%slim%' ESCAPE '\')
    AND sell_price >= 100 AND quantity > 0
"""

FACET_COUNTS_SQL = f"""
WITH m AS (SELECT * FROM products WHERE {_FACET_WHERE}),
f AS (
    SELECT 'category' AS facet, category AS name FROM m
    UNION ALL SELECT 'brand', brand FROM m
    UNION ALL SELECT 'gender', gender FROM m
),
c AS (SELECT facet, name, COUNT(*)::BIGINT AS count FROM f WHERE name IS NOT NULL AND name <> '' GROUP BY 1, 2)
SELECT facet, name, count,
       row_number() OVER (PARTITION BY facet ORDER BY count DESC, name COLLATE "C" ASC)::BIGINT AS position
FROM c
"""

PRICE_RANGE_SQL = f"SELECT MIN(sell_price) AS min_price, MAX(sell_price) AS max_price FROM products WHERE {_FACET_WHERE}"

FILTER_PRODUCTS_SQL = r"""
SELECT * FROM products
WHERE (COALESCE(name, '') ILIKE '%a_%' ESCAPE '\' OR COALESCE(brand, '') ILIKE '%a_%' ESCAPE '\'
       OR COALESCE(category, '') ILIKE '%a_%' ESCAPE '\')
  AND gender IN ('men', 'women') AND sell_price >= 200 AND sell_price <= 1500 AND quantity > 0
"""

RECOMMENDED_PRODUCTS_SQL = """
SELECT row_number() OVER (ORDER BY updated_at DESC NULLS FIRST, id DESC)::BIGINT AS position,
       id, product_id, name, quantity, cost_price, sell_price, image, recommended, created_at, updated_at
FROM products WHERE recommended
"""

CURATED_POPULAR_SQL = """
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY updated_at DESC NULLS FIRST, id DESC)::BIGINT AS rank,
           id, product_id, name, sell_price, image, recommended, quantity, updated_at, 0::BIGINT AS sold_in_range
    FROM products WHERE popular
) WHERE rank <= 12
"""

INVENTORY_EXTRACT_SQL = """
SELECT id, product_id, name, brand, category, gender, quantity, cost_price, sell_price, original_price, image,
       recommended, popular, created_at, updated_at
FROM products
"""

LOOKUP_PRODUCTS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (seq) seq, path_key AS key FROM api_requests WHERE method = 'GET' AND route = '/products/:id'),
c AS (
    SELECT r.seq, r.key, p.*, row_number() OVER (
        PARTITION BY r.seq ORDER BY CASE WHEN p.product_id = r.key THEN 0 ELSE 1 END, p.id) AS rn
    FROM r LEFT JOIN products p ON p.product_id = r.key OR CAST(p.id AS VARCHAR) = r.key
)
SELECT seq, key, id IS NOT NULL AS found, id, product_id, name, brand, category, gender, sell_price AS price, original_price,
       CASE WHEN id IS NULL THEN NULL ELSE {_DISCOUNT} END AS discount_percent,
       CASE WHEN id IS NULL THEN NULL ELSE COALESCE(image, '') END AS image, popularity_score,
       strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') AS created_at, quantity AS stock
FROM c WHERE rn = 1
"""
