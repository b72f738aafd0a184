"""Reading and writing the shop tables, and decoding the request log, over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators.request_log import decode_request_log
from bazaar.plans import jobs
from bazaar.session import scratch_folder
from bazaar.sources.schemas import ALL_TABLES
from bazaar.sources.tables import ShopTables


def scan_summary(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Typed scan of every table: rows read and rows breaking a declared NOT NULL column."""
    tables = ShopTables(spark, root, fmt)
    parts = []
    for name, schema in ALL_TABLES.items():
        required = [f.name for f in schema.fields if not f.nullable]
        broken = F.lit(False)
        for column in required:
            broken = broken | F.col(column).isNull()
        parts.append(tables.read(name).agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.count(F.when(broken, 1)).cast("bigint").alias("null_violations"),
        ).select(F.lit(name).alias("table"), F.lit(len(schema.fields)).alias("columns"), "rows", "null_violations"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def read_shop_tables_query(spark: SparkSession, root: str) -> DataFrame:
    return scan_summary(spark, root)


def write_shop_tables_query(spark: SparkSession, root: str) -> DataFrame:
    """Run the table-changing jobs into a new folder and report what was written.

    Checkout and till recording append, order patches overwrite and order
    deletes remove rows; each job writes complete new tables.
    """
    target = scratch_folder(spark, "shop-tables")
    steps = {
        "catalog": jobs.catalog_changes_job, "checkout": jobs.place_orders_job, "till": jobs.record_sales_job,
        "orders": jobs.order_changes_job, "sales": jobs.sale_changes_job, "people": jobs.people_changes_job,
    }
    written = {f"{step}/{name}": path for step, job in steps.items() for name, path in job(spark, root, f"{target}/{step}").items()}
    return jobs.written_summary(spark, written).select("table", "rows")


def decode_request_log_query(spark: SparkSession, root: str) -> DataFrame:
    return decode_request_log(ShopTables(spark, root).api_requests)


def _scan_summary_sql() -> str:
    parts = []
    for name, schema in ALL_TABLES.items():
        required = [f.name for f in schema.fields if not f.nullable]
        broken = " OR ".join(f"{c} IS NULL" for c in required) or "false"
        parts.append(f"SELECT '{name}' AS \"table\", {len(schema.fields)} AS columns, COUNT(*)::BIGINT AS rows, "
                     f"COUNT(*) FILTER (WHERE {broken})::BIGINT AS null_violations FROM {name}")
    return "\nUNION ALL\n".join(parts)


#: Rows and NOT NULL violations of every table, as DuckDB reads them.
READ_SHOP_TABLES_SQL = _scan_summary_sql()
