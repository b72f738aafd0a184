"""Checkout of a stream of carts, exactly once across restarts.

Carts stream in and are de-duplicated on ``seq`` across batches.  Each
micro-batch is judged and priced with the batch operators of
:mod:`bazaar.operators.orders` against the catalog read at start (checkout
never changes the catalog quantity).  New order ids and line ids continue
from counters carried between batches in the progress table; each batch
writes its orders, lines, outcomes and stock deductions to its own folders,
so a replayed batch replaces its earlier attempt.  The current stock is the
opening stock minus every batch's deductions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators.codes import next_id_base
from bazaar.operators.numbering import number_rows
from bazaar.operators.orders import accepted_lines, initial_payment_status, judge_carts, payment_method_or_cod
from bazaar.operators.stock_fold import opening_balances
from bazaar.sources.schemas import CARTS
from bazaar.streaming.batches import counters_before, read_batch, read_batches, save_counters, write_batch
from bazaar.streaming.pos_stream import read_parquet_stream, run_until_caught_up

PLACED_COLUMNS = ["seq", "order_id", "user_id", "total", "status", "payment_method", "payment_status",
                  "created_at", "updated_at", "line_count"]


def run_place_orders_stream(
    spark: SparkSession, carts_path: str, products: DataFrame, web_orders: DataFrame, order_lines: DataFrame,
    output: str, checkpoint: str, files_per_batch: int | None = None, glob: str | None = None,
) -> None:
    """Check out every cart available under ``carts_path`` and stop."""
    carts = read_parquet_stream(spark, CARTS, carts_path, files_per_batch, glob).dropDuplicates(["seq"])
    initial = {"last_order_id": next_id_base(web_orders), "last_line_id": next_id_base(order_lines)}
    catalog = products.cache()

    def sink(batch: DataFrame, batch_id: int) -> None:
        start = counters_before(spark, output, batch_id, initial)
        # Keep the batch's carts once; every later step reads the written copy
        # instead of re-running the stream's de-duplication.
        write_batch(batch, output, "carts", batch_id)
        batch = read_batch(spark, output, "carts", batch_id)
        verdicts, _ = judge_carts(batch, catalog)
        accepted, lines = accepted_lines(batch, catalog)
        totals = lines.groupBy("seq").agg(F.sum("line_total").cast("decimal(12,2)").alias("total"),
                                          F.count(F.lit(1)).cast("bigint").alias("line_count"))
        numbered = number_rows(accepted.join(totals, "seq"), [F.col("seq").asc()], "n")
        method = payment_method_or_cod(F.col("payment_method"))
        placed = numbered.select(
            "seq", (F.col("n") + F.lit(start["last_order_id"])).alias("order_id"), "user_id", "total",
            F.lit("pending").alias("status"), method.alias("payment_method"),
            initial_payment_status(method).alias("payment_status"),
            F.col("received_at").alias("created_at"), F.col("received_at").alias("updated_at"), "line_count",
        )
        write_batch(placed, output, "placed", batch_id)
        placed = read_batch(spark, output, "placed", batch_id)
        numbered_lines = number_rows(lines, [F.col("seq").asc(), F.col("line").asc()], "n")
        new_lines = numbered_lines.join(placed.select("seq", "order_id", "created_at"), "seq").select(
            (F.col("n") + F.lit(start["last_line_id"])).alias("id"), "order_id", "product_id", "name", "price",
            "quantity", "variant", F.col("created_at").alias("received_at"),
        )
        write_batch(new_lines, output, "lines", batch_id)
        write_batch(verdicts.select("seq", "outcome"), output, "outcomes", batch_id)
        used = new_lines.groupBy("product_id").agg(F.sum("quantity").alias("used"),
                                                   F.max("received_at").alias("touched"))
        write_batch(used, output, "deductions", batch_id)
        orders_count = placed.count()
        lines_count = read_batch(spark, output, "lines", batch_id).count()
        save_counters(spark, output, batch_id, {"last_order_id": start["last_order_id"] + orders_count,
                                                "last_line_id": start["last_line_id"] + lines_count})

    run_until_caught_up(carts, sink, checkpoint)


def placed_orders(spark: SparkSession, output: str) -> DataFrame:
    """Every order placed so far by :func:`run_place_orders_stream`."""
    table = read_batches(spark, output, "placed")
    if table is None:
        schema = ("seq bigint, order_id bigint, user_id string, total decimal(12,2), status string, "
                  "payment_method string, payment_status string, created_at timestamp, updated_at timestamp, "
                  "line_count bigint")
        return spark.createDataFrame([], schema)
    return table.select(*PLACED_COLUMNS)


def current_stock(spark: SparkSession, output: str, stock: DataFrame) -> DataFrame:
    """Opening stock minus every batch's deductions (SKUs without a stock row are ignored)."""
    balances = opening_balances(stock)
    used = read_batches(spark, output, "deductions")
    if used is None:
        return balances.select("product_id", F.col("balance").alias("quantity"), "updated_at")
    total = used.groupBy("product_id").agg(F.sum("used").alias("used"), F.max("touched").alias("touched"))
    return balances.join(total, "product_id", "left").select(
        "product_id",
        (F.col("balance") - F.coalesce(F.col("used"), F.lit(0))).cast("bigint").alias("quantity"),
        F.coalesce(F.col("touched"), F.col("updated_at")).alias("updated_at"),
    )
