"""Units sold per SKU, kept current as order lines stream in.

Lines stream in; sold orders (paid, shipped or completed, created since the
cut-off) are a static table joined to the stream.  A line id arriving twice
is dropped by a de-duplication whose state spans batches, and the running
totals live in the state store, so a restart neither loses nor double-counts
a line.  Each batch writes the totals it changed; the current table is the
latest total per SKU.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators.catalog import SOLD_STATUSES, as_datetime
from bazaar.sources.schemas import ORDER_LINES
from bazaar.streaming.batches import read_batches, write_batch
from bazaar.streaming.pos_stream import read_parquet_stream, run_until_caught_up


def units_stream(lines: DataFrame, web_orders: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Streaming running units per SKU (update mode)."""
    cutoff = as_datetime(as_of) - timedelta(days=days)
    sold = web_orders.where(F.col("status").isin(*SOLD_STATUSES) & (F.col("created_at") >= F.lit(cutoff))).select(
        F.col("id").alias("order_id")
    )
    distinct = lines.dropDuplicates(["id"]).select("order_id", "product_id", "quantity")
    counted = distinct.join(sold, "order_id")
    return counted.groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("units"))


def run_units_sold_stream(
    spark: SparkSession, lines_path: str, web_orders: DataFrame, as_of, days: int, output: str, checkpoint: str,
    files_per_batch: int | None = None, glob: str | None = None,
) -> None:
    """Fold every line available under ``lines_path`` into the running totals and stop."""
    totals = units_stream(read_parquet_stream(spark, ORDER_LINES, lines_path, files_per_batch, glob), web_orders,
                          as_of, days)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, output, "units", batch_id)

    run_until_caught_up(totals, sink, checkpoint, mode="update")


def units_table(spark: SparkSession, output: str) -> DataFrame:
    """The current units per SKU: each SKU's total from the latest batch that changed it."""
    table = read_batches(spark, output, "units")
    if table is None:
        return spark.createDataFrame([], "product_id string, units bigint")
    return table.groupBy("product_id").agg(F.max_by("units", "batch_id").cast("bigint").alias("units"))
