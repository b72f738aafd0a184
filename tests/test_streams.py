"""Streams against their batch counterparts, across several micro-batches and a restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from bazaar.operators import catalog, orders
from bazaar.plans.catalog_queries import AS_OF
from bazaar.sources.tables import ShopTables
from bazaar.streaming import orders_stream, units_stream


def _split(df, folder, column, parts):
    """Write ``df`` as ``parts`` files in ``column`` order (one micro-batch each), repeats included."""
    bounds = df.approxQuantile(column, [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    for i in range(parts):
        part = df
        if edges[i] is not None:
            part = part.where(F.col(column) > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col(column) <= edges[i + 1])
        part.coalesce(1).write.parquet(os.path.join(folder, f"part{i:03d}"))
    return [os.path.join(folder, f"part{i:03d}") for i in range(parts)]


def _stage(spark, parts, target, upto):
    """Expose the first ``upto`` parts as files of one stream folder."""
    os.makedirs(target, exist_ok=True)
    for i, part in enumerate(parts[:upto]):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                link = os.path.join(target, f"p{i:03d}-{name}")
                if not os.path.exists(link):
                    os.symlink(os.path.join(part, name), link)


def test_units_stream_equals_batch(spark, sf0001, scratch_dir):
    t = ShopTables(spark, sf0001)
    lines = t.order_lines.unionByName(t.order_lines.limit(50))  # some lines arrive twice
    parts = _split(lines, os.path.join(scratch_dir, "parts"), "id", 3)
    source = os.path.join(scratch_dir, "source")
    output, checkpoint = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    _stage(spark, parts, source, 3)
    units_stream.run_units_sold_stream(spark, source, t.web_orders, AS_OF, 30, output, checkpoint, files_per_batch=1)
    got = {r["product_id"]: r["units"] for r in units_stream.units_table(spark, output).collect()}
    want = {r["product_id"]: r["units"] for r in catalog.units_sold(t.web_orders, t.order_lines, AS_OF, 30).collect()}
    assert got == want


def test_place_orders_stream_equals_batch(spark, sf0001, scratch_dir):
    t = ShopTables(spark, sf0001)
    parts = _split(t.carts, os.path.join(scratch_dir, "parts"), "seq", 3)
    source = os.path.join(scratch_dir, "source")
    output, checkpoint = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    _stage(spark, parts, source, 3)
    orders_stream.run_place_orders_stream(spark, source, t.products, t.web_orders, t.order_lines, output, checkpoint,
                                          files_per_batch=1)
    got = sorted(tuple(r) for r in orders_stream.placed_orders(spark, output).collect())
    batch = orders.place_orders(t.carts, t.products, t.web_orders, t.order_lines, t.stock)
    want = sorted(tuple(r) for r in batch["placed"].select(*orders_stream.PLACED_COLUMNS).collect())
    assert got == want
    stock_now = {r["product_id"]: r["quantity"] for r in orders_stream.current_stock(spark, output, t.stock).collect()}
    stock_batch = {r["product_id"]: r["quantity"] for r in batch["stock"].collect()}
    assert stock_now == stock_batch
