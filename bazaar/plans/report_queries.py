"""Inventory and ranking reports over a folder of shop tables, with reference SQL."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions.query_string import query_int, query_param
from bazaar.operators import inventory, rankings, reports
from bazaar.plans.catalog_queries import AS_OF, DAYS
from bazaar.plans.order_queries import CART_VERDICT_CTES
from bazaar.sources.requests import requests_for
from bazaar.sources.tables import ShopTables

#: Last day of the daily best-seller history.
DAILY_END = date(2026, 7, 1)


def inventory_drift_query(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return inventory.inventory_drift(t.products, t.stock)


def combined_stock_replay_query(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return inventory.combined_stock_replay(t.carts, t.products, t.sale_requests, t.stock)


def best_sellers_daily_query(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return rankings.best_sellers_daily(t.products, t.web_orders, t.order_lines, DAILY_END, 30, 30, 12)


def approx_best_sellers_query(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    return rankings.approx_best_sellers(t.web_orders, t.order_lines, AS_OF, DAYS, 12, 0.001)


def sales_report_query(spark: SparkSession, root: str) -> DataFrame:
    """Daily units and takings of both channels by product category."""
    t = ShopTables(spark, root)
    return reports.sales_report(t.web_orders, t.order_lines, t.pos_sales, t.products)


def stock_cover_query(spark: SparkSession, root: str) -> DataFrame:
    """Days that the stock of every SKU lasts, for reordering."""
    t = ShopTables(spark, root)
    return reports.stock_cover(t.stock, t.web_orders, t.order_lines, t.pos_sales, AS_OF, DAYS)


def broken_references_query(spark: SparkSession, root: str) -> DataFrame:
    """Rows that name an order, product, customer or employee that doesn't exist."""
    t = ShopTables(spark, root)
    return reports.broken_references(t.products, t.stock, t.web_orders, t.order_lines, t.pos_sales, t.shoppers, t.staff)


# --------------------------------------------------------------------------- reference SQL

SALES_REPORT_SQL = """
WITH s AS (
  SELECT CAST(o.created_at AS DATE) AS day, 'web' AS channel, l.product_id, l.quantity, l.price * l.quantity AS amount
  FROM order_lines l JOIN web_orders o ON o.id = l.order_id WHERE o.status IN ('paid', 'shipped', 'completed')
  UNION ALL SELECT CAST(sale_date AS DATE), 'pos', product_id, quantity, total_price FROM pos_sales)
SELECT s.day, s.channel, NULLIF(p.category, '') AS category, SUM(s.quantity)::BIGINT AS units, SUM(s.amount)::DECIMAL(22, 2) AS amount
FROM s LEFT JOIN products p ON p.product_id = s.product_id GROUP BY 1, 2, 3
"""

STOCK_COVER_SQL = """
WITH b AS (SELECT product_id, arg_max(quantity, (updated_at, quantity)) AS quantity FROM stock GROUP BY product_id),
u AS (SELECT product_id, SUM(quantity) AS n FROM (
        SELECT l.product_id, l.quantity FROM order_lines l JOIN web_orders o ON o.id = l.order_id
        WHERE o.created_at >= TIMESTAMPTZ '2026-06-01 00:00:00+00'
        UNION ALL SELECT product_id, quantity FROM pos_sales WHERE sale_date >= TIMESTAMPTZ '2026-06-01 00:00:00+00')
      GROUP BY product_id)
SELECT b.product_id, b.quantity::BIGINT AS quantity, COALESCE(u.n, 0)::BIGINT AS units_out,
       CASE WHEN u.n > 0 THEN b.quantity::DOUBLE * 30 / u.n END AS days_left
FROM b LEFT JOIN u ON u.product_id = b.product_id
"""

BROKEN_REFERENCES_SQL = """
SELECT 'order_lines' AS table_name, 'order_id' AS column_name, id::BIGINT AS id, order_id::VARCHAR AS value
FROM order_lines WHERE order_id NOT IN (SELECT id FROM web_orders)
UNION ALL SELECT 'order_lines', 'product_id', id, product_id FROM order_lines WHERE product_id NOT IN (SELECT product_id FROM products)
UNION ALL SELECT 'pos_sales', 'product_id', id, product_id FROM pos_sales WHERE product_id NOT IN (SELECT product_id FROM products)
UNION ALL SELECT DISTINCT 'stock', 'product_id', NULL::BIGINT, product_id FROM stock WHERE product_id NOT IN (SELECT product_id FROM products)
UNION ALL SELECT 'web_orders', 'user_id', id, user_id FROM web_orders
WHERE user_id NOT IN (SELECT customer_id FROM shoppers UNION ALL SELECT employee_id FROM staff)
UNION ALL SELECT 'pos_sales', 'employee_id', id, employee_id FROM pos_sales WHERE employee_id NOT IN (SELECT employee_id FROM staff)
UNION ALL SELECT 'pos_sales', 'customer_id', id, customer_id FROM pos_sales
WHERE customer_id <> '' AND customer_id NOT IN (SELECT customer_id FROM shoppers)
"""

INVENTORY_DRIFT_SQL = """
WITH c AS (SELECT product_id, arg_min(quantity, id) AS q FROM products GROUP BY product_id),
s AS (SELECT product_id, arg_max(quantity, (updated_at, quantity)) AS q FROM (SELECT DISTINCT * FROM stock) GROUP BY product_id)
SELECT COALESCE(c.product_id, s.product_id) AS product_id, c.q::BIGINT AS catalog_quantity, s.q::BIGINT AS stock_quantity,
       (c.q - s.q)::BIGINT AS difference
FROM c FULL OUTER JOIN s ON c.product_id = s.product_id
"""

BEST_SELLERS_DAILY_SQL = """
WITH d AS (SELECT CAST(x AS DATE) AS day FROM range(DATE '2026-06-02', DATE '2026-07-02', INTERVAL 1 DAY) t(x)),
l AS (SELECT l.product_id, l.quantity, o.created_at FROM order_lines l JOIN web_orders o ON o.id = l.order_id
      WHERE o.status IN ('paid', 'shipped', 'completed')),
u AS (SELECT d.day, l.product_id, SUM(l.quantity) AS units FROM d JOIN l
        ON l.created_at >= CAST(d.day AS TIMESTAMPTZ) - INTERVAL 30 DAY GROUP BY 1, 2),
r AS (SELECT d.day, p.product_id, COALESCE(u.units, 0)::BIGINT AS sold_in_range,
             row_number() OVER (PARTITION BY d.day ORDER BY COALESCE(u.units, 0) DESC, p.updated_at DESC NULLS FIRST, p.id DESC) AS rank
      FROM d CROSS JOIN products p LEFT JOIN u ON u.day = d.day AND u.product_id = p.product_id)
SELECT day, rank::BIGINT AS rank, product_id, sold_in_range FROM r WHERE rank <= 12
"""


#: A century: longer spans reach back before every order and would overflow.
MAX_DAYS = 36_525


def popular_requests(api_requests: DataFrame) -> DataFrame:
    """Logged best-seller requests with mode, days and limit read from the query string."""
    rows = requests_for(api_requests, "GET", "/popular")
    days = F.coalesce(query_int("query", "days", 30), F.lit(30))
    return rows.select(
        "seq",
        F.col("received_at").alias("as_of"),
        F.coalesce(query_param("query", "mode"), F.lit("auto")).alias("mode"),
        F.greatest(F.least(days, F.lit(MAX_DAYS)), F.lit(-MAX_DAYS)).cast("int").alias("days"),
        F.coalesce(query_int("query", "limit", 12), F.lit(12)).alias("limit"),
    )


def popular_log_replay_query(spark: SparkSession, root: str) -> DataFrame:
    t = ShopTables(spark, root)
    requests = popular_requests(t.api_requests)
    manual = rankings.curated_for_requests(t.products, requests.where(F.col("mode") == "manual"))
    ranked = rankings.best_sellers_as_of_requests(
        t.products, t.web_orders, t.order_lines, requests.where(F.col("mode") != "manual")
    )
    return manual.unionByName(ranked)


POPULAR_LOG_REPLAY_SQL = """
WITH r AS (
    SELECT DISTINCT ON (seq) seq, received_at AS as_of,
           COALESCE(TRY_CAST(regexp_extract(query, '(^|&)mode=([^&]*)', 2) AS VARCHAR), '') AS mode_raw,
           query
    FROM api_requests WHERE method = 'GET' AND route = '/popular'
),
p AS (
    SELECT seq, as_of,
           CASE WHEN regexp_matches(COALESCE(query, ''), '(^|&)mode=') THEN regexp_extract(query, '(^|&)mode=([^&]*)', 2) ELSE 'auto' END AS mode,
           CASE WHEN regexp_matches(COALESCE(query, ''), '(^|&)days=[+-]?[0-9]+(&|$)') THEN CAST(regexp_extract(query, '(^|&)days=([+-]?[0-9]+)', 2) AS BIGINT) ELSE 30 END AS days,
           CASE WHEN regexp_matches(COALESCE(query, ''), '(^|&)limit=[+-]?[0-9]+(&|$)') THEN CAST(regexp_extract(query, '(^|&)limit=([+-]?[0-9]+)', 2) AS BIGINT) ELSE 12 END AS lim
    FROM r
),
l AS (SELECT l.product_id, l.quantity, o.created_at FROM order_lines l JOIN web_orders o ON o.id = l.order_id
      WHERE o.status IN ('paid', 'shipped', 'completed')),
u AS (SELECT p.seq, l.product_id, SUM(l.quantity) AS units FROM p JOIN l ON l.created_at >= p.as_of - to_days(CAST(p.days AS INTEGER))
      WHERE p.mode <> 'manual' GROUP BY 1, 2),
auto AS (
    SELECT p.seq, p.lim, pr.product_id,
           COALESCE(u.units, 0)::BIGINT AS sold_in_range,
           row_number() OVER (PARTITION BY p.seq ORDER BY COALESCE(u.units, 0) DESC, pr.updated_at DESC NULLS FIRST, pr.id DESC) AS rank
    FROM p CROSS JOIN products pr LEFT JOIN u ON u.seq = p.seq AND u.product_id = pr.product_id
    WHERE p.mode <> 'manual'
),
manual AS (
    SELECT p.seq, p.lim, pr.product_id, 0::BIGINT AS sold_in_range,
           row_number() OVER (PARTITION BY p.seq ORDER BY pr.updated_at DESC NULLS FIRST, pr.id DESC) AS rank
    FROM p JOIN products pr ON pr.popular WHERE p.mode = 'manual'
)
SELECT seq, rank::BIGINT AS rank, product_id, sold_in_range FROM auto WHERE lim <= 0 OR rank <= lim
UNION ALL
SELECT seq, rank::BIGINT AS rank, product_id, sold_in_range FROM manual WHERE lim <= 0 OR rank <= lim
"""


def _combined_sql() -> str:
    return f"""
WITH RECURSIVE {CART_VERDICT_CTES},
ev AS (
    SELECT jl.product_id, jl.seq, jl.line AS sub, jl.quantity, true AS forced
    FROM jl JOIN v ON v.seq = jl.seq AND v.outcome = 'accepted'
    UNION ALL
    SELECT product_id, seq, 1099511627776 AS sub, quantity, false FROM (SELECT DISTINCT ON (seq) * FROM sale_requests)
),
ord AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY seq, sub) AS k FROM ev),
bal AS (SELECT product_id, arg_max(quantity, (updated_at, quantity)) AS b
        FROM (SELECT DISTINCT * FROM stock) GROUP BY product_id),
walk(product_id, k, forced, accepted, balance) AS (
    SELECT o.product_id, o.k, o.forced, o.forced OR b.b >= o.quantity,
           CASE WHEN o.forced OR b.b >= o.quantity THEN b.b - o.quantity ELSE b.b END
    FROM ord o JOIN bal b ON b.product_id = o.product_id WHERE o.k = 1
    UNION ALL
    SELECT o.product_id, o.k, o.forced, o.forced OR w.balance >= o.quantity,
           CASE WHEN o.forced OR w.balance >= o.quantity THEN w.balance - o.quantity ELSE w.balance END
    FROM walk w JOIN ord o ON o.product_id = w.product_id AND o.k = w.k + 1
),
last AS (SELECT product_id, arg_max(balance, k) AS closing,
                COUNT(*) FILTER (WHERE NOT forced AND accepted) AS acc,
                COUNT(*) FILTER (WHERE NOT forced AND NOT accepted) AS rej
         FROM walk GROUP BY product_id)
SELECT bal.product_id, COALESCE(last.closing, bal.b)::BIGINT AS closing, COALESCE(last.acc, 0)::BIGINT AS accepted_sales,
       COALESCE(last.rej, 0)::BIGINT AS rejected_sales
FROM bal LEFT JOIN last ON last.product_id = bal.product_id
"""


COMBINED_STOCK_REPLAY_SQL = _combined_sql()
