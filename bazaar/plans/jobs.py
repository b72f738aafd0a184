"""Jobs that change shop tables and write the new versions to a target folder.

Each job derives every output from one checkpointed decision table, so the
orders, lines and stock it writes agree with each other even if a task is
retried.  Outputs are complete new tables written with overwrite: rerunning
a job after a failure rewrites the same result and never appends twice.  The
jobs promise no atomicity across tables; readers should switch to the new
folder only after the job returns.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators import orders, pos
from bazaar.operators.timeline import there_before
from bazaar.plans.replays import apply_catalog_changes
from bazaar.plans.request_log_replay import apply_request_log, changed_customers, changed_employees, changed_orders, changed_sales
from bazaar.session import checkpoint_dir
from bazaar.sources.sinks import write_table
from bazaar.sources.tables import ShopTables

def _pin(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _source(spark: SparkSession, root: str, target: str) -> ShopTables:
    """Tables below ``root``, unless the job would write its results over them and a rerun then apply them twice."""
    plain = [os.path.normpath(re.sub(r"^file:/+", "/", path)) for path in (root, target)]
    if plain[0] == plain[1]:
        raise ValueError(f"the target folder must differ from the source folder {root}")
    return ShopTables(spark, root)


def place_orders_job(spark: SparkSession, root: str, target: str) -> dict[str, str]:
    """Check out every cart; write web_orders, order_lines, stock and the outcomes."""
    t = _source(spark, root, target)
    result = orders.place_orders(t.carts, t.products, t.web_orders, t.order_lines, t.stock)
    new_orders = _pin(result["new_orders"])
    new_lines = _pin(result["new_lines"])
    return {
        "web_orders": write_table(t.web_orders.unionByName(new_orders), target, "web_orders"),
        "order_lines": write_table(t.order_lines.unionByName(new_lines), target, "order_lines"),
        "stock": write_table(result["stock"], target, "stock"),
        "outcomes": write_table(result["outcomes"], target, "cart_outcomes"),
    }


def record_sales_job(spark: SparkSession, root: str, target: str) -> dict[str, str]:
    """Admit and record sale requests; write pos_sales, stock and the outcomes."""
    t = _source(spark, root, target)
    new_sales, outcomes, closing = pos.record_sales(t.sale_requests, t.stock, t.pos_sales, save=True)
    new_sales = _pin(new_sales)
    return {
        "pos_sales": write_table(t.pos_sales.unionByName(new_sales.drop("seq")), target, "pos_sales"),
        "stock": write_table(closing, target, "stock"),
        "outcomes": write_table(outcomes, target, "sale_outcomes"),
    }


def catalog_changes_job(spark: SparkSession, root: str, target: str) -> dict[str, str]:
    """Apply feed uploads and logged product changes in arrival order; write products."""
    t = _source(spark, root, target)
    products, outcomes = apply_catalog_changes(t.products, t.product_feed, t.api_requests)
    return {
        "products": write_table(_pin(products), target, "products"),
        "outcomes": write_table(outcomes, target, "catalog_outcomes"),
    }


def _written(target: str, tables: dict[str, DataFrame]) -> dict[str, str]:
    return {name: write_table(_pin(df), target, name) for name, df in tables.items()}


def people_changes_job(spark: SparkSession, root: str, target: str) -> dict[str, str]:
    """Register sign-ups and apply profile edits in arrival order; write shoppers, staff and the outcomes."""
    t = _source(spark, root, target)
    shoppers, customer_outcomes = changed_customers(t.shoppers, t.api_requests)
    staff, employee_outcomes = changed_employees(t.staff, t.api_requests)
    return _written(target, {"shoppers": shoppers, "customer_outcomes": customer_outcomes,
                             "staff": staff, "employee_outcomes": employee_outcomes})


def order_changes_job(spark: SparkSession, root: str, target: str) -> dict[str, str]:
    """Apply order patches and deletes in arrival order; write web_orders and the outcomes."""
    t = _source(spark, root, target)
    web_orders, outcomes = changed_orders(there_before(t.web_orders), t.api_requests)
    return _written(target, {"web_orders": web_orders, "order_outcomes": outcomes})


def sale_changes_job(spark: SparkSession, root: str, target: str) -> dict[str, str]:
    """Apply sale corrections and deletes in arrival order; write pos_sales and the outcomes."""
    t = _source(spark, root, target)
    pos_sales, outcomes = changed_sales(there_before(t.pos_sales), t.api_requests)
    return _written(target, {"pos_sales": pos_sales, "sale_change_outcomes": outcomes})


def request_log_job(spark: SparkSession, root: str, target: str) -> dict[str, str]:
    """Replay the whole log, carts, sale requests and feed in arrival order; write every table and the outcomes."""
    _source(spark, root, target)
    return _written(target, apply_request_log(spark, root))


def written_summary(spark: SparkSession, written: dict[str, str]) -> DataFrame:
    """One row per written table: name, path and row count (read back from storage)."""
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), F.lit(path).alias("path"), F.col("rows").cast("bigint")
        )
        for name, path in written.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out

