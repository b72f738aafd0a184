"""Inventory views: catalog against stock, and the combined web and till replay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.operators.orders import accepted_lines
from bazaar.operators.pos import distinct_requests
from bazaar.operators.stock_fold import fold_events, opening_balances

#: Sale requests sort after every cart line that shares their seq.
_SALE_SUB = 1 << 40


def inventory_drift(products: DataFrame, stock: DataFrame) -> DataFrame:
    """Catalog quantity against the stock balance for every SKU in either table."""
    catalog = products.groupBy("product_id").agg(F.min_by("quantity", "id").alias("catalog_quantity"))
    balances = opening_balances(stock).select("product_id", F.col("balance").alias("stock_quantity"))
    joined = catalog.join(balances, "product_id", "full_outer")
    return joined.select(
        "product_id",
        F.col("catalog_quantity").cast("bigint"),
        F.col("stock_quantity").cast("bigint"),
        (F.col("catalog_quantity") - F.col("stock_quantity")).cast("bigint").alias("difference"),
    )


def combined_stock_replay(
    carts: DataFrame, products: DataFrame, sale_requests: DataFrame, stock: DataFrame,
) -> DataFrame:
    """Replay accepted web checkouts and till requests together against one balance per SKU.

    Carts are judged on the catalog quantity (which no event changes) and
    always deduct; sale requests are admitted only when the balance covers
    them.  On equal ``seq`` the cart's lines go first, in line order.  One row
    per SKU with a stock row: closing balance and accepted / rejected sale
    counts.
    """
    _, lines = accepted_lines(carts, products)
    cart_events = lines.select(
        "product_id", "seq", F.col("line").alias("sub"), "quantity", F.lit(True).alias("forced")
    )
    sale_events = distinct_requests(sale_requests).select(
        "product_id", "seq", F.lit(_SALE_SUB).cast("bigint").alias("sub"), "quantity", F.lit(False).alias("forced")
    )
    opening = opening_balances(stock)
    decisions, closing = fold_events(cart_events.unionByName(sale_events), opening)
    counts = decisions.where(~F.col("forced")).groupBy("product_id").agg(
        F.count(F.when(F.col("accepted"), 1)).alias("accepted_sales"),
        F.count(F.when(~F.col("accepted"), 1)).alias("rejected_sales"),
    )
    return closing.join(counts, "product_id", "left").select(
        "product_id",
        F.col("balance").cast("bigint").alias("closing"),
        F.coalesce(F.col("accepted_sales"), F.lit(0)).cast("bigint").alias("accepted_sales"),
        F.coalesce(F.col("rejected_sales"), F.lit(0)).cast("bigint").alias("rejected_sales"),
    )
