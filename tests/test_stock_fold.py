"""Sale admission: the fold against a one-request-at-a-time replay."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from bazaar.operators import pos
from bazaar.operators.inventory import combined_stock_replay
from bazaar.sources.tables import ShopTables


def replay(quantity, forced, balance):
    accepted, after = [], []
    for q, f in zip(quantity, forced):
        ok = bool(f) or balance >= q
        if ok:
            balance -= q
        accepted.append(ok)
        after.append(balance)
    return accepted, after, balance


def _brute_admit(requests: pd.DataFrame, stock: pd.DataFrame) -> dict[int, tuple[str, object]]:
    stock = stock.drop_duplicates()
    stock = stock.sort_values(["updated_at", "quantity"]).groupby("product_id").tail(1)
    balance = dict(zip(stock["product_id"], stock["quantity"]))
    out = {}
    for row in requests.drop_duplicates("seq").sort_values("seq").itertuples():
        if row.product_id in balance and balance[row.product_id] >= row.quantity:
            balance[row.product_id] -= row.quantity
            out[row.seq] = ("accepted", balance[row.product_id])
        else:
            out[row.seq] = (pos.REJECTED, balance.get(row.product_id))
    return out


def _check_admission(spark, root, **options):
    t = ShopTables(spark, root)
    outcomes, closing = pos.admit_sales(t.sale_requests, t.stock, **options)
    got = {r["seq"]: (r["outcome"], r["balance_after"]) for r in outcomes.collect()}
    want = _brute_admit(t.sale_requests.toPandas(), t.stock.toPandas())
    assert got == want
    return closing


def test_admit_sales_matches_replay(spark, sf001):
    _check_admission(spark, sf001)


def test_admit_sales_carries_balances_across_small_batches(spark, sf0001):
    # Tiny Arrow batches split every product's events over many batches.
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "7")
    try:
        _check_admission(spark, sf0001, partitions=1)
        _check_admission(spark, sf0001, partitions=13)
    finally:
        spark.conf.set(key, before)


def test_blocks_of_a_product_equal_one_pass(spark, sf0001, sf001):
    _check_admission(spark, sf0001, block_rows=20)
    _check_admission(spark, sf001, block_rows=300)


@pytest.mark.parametrize("opening, most", [(30, 5), (4000, 9), (-3, 4), (200, 50)])
def test_a_hot_product_is_spread_over_tasks(spark, opening, most):
    """One SKU on a third of the rows, most of them in one burst; the requests are made up for the test."""
    rng = np.random.default_rng(abs(opening))
    requests = pd.DataFrame({"seq": np.sort(rng.choice(10**15, 3000, replace=False)), "received_at": pd.Timestamp("2025-01-01"),
                             "product_id": [f"P{i}" for i in rng.integers(0, 40, 3000)], "quantity": rng.integers(-3, most, 3000)})
    requests.loc[1000:1999, "product_id"] = "HOT"
    requests = pd.concat([requests, requests[::50]])
    stock = pd.DataFrame({"product_id": ["HOT", "P1", "P2"], "quantity": [opening, 5, 0], "updated_at": pd.Timestamp("2025-01-01")})
    outcomes, closing = pos.admit_sales(spark.createDataFrame(requests), spark.createDataFrame(stock), block_rows=100, save=True)
    rows = outcomes.withColumn("task", F.spark_partition_id()).collect()
    assert {r["seq"]: (r["outcome"], r["balance_after"]) for r in rows} == _brute_admit(requests, stock)
    assert len({r["task"] for r in rows if r["product_id"] == "HOT"}) > 3
    last = max((r for r in rows if r["product_id"] == "HOT"), key=lambda r: r["seq"])
    assert closing.where("product_id = 'HOT'").first()["quantity"] == last["balance_after"]


def test_admit_sales_on_odd_rows(spark):
    import os

    _check_admission(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))


def test_stock_is_conserved(spark, sf001):
    t = ShopTables(spark, sf001)
    outcomes, closing = pos.admit_sales(t.sale_requests, t.stock)
    used = outcomes.where("outcome = 'accepted'").groupBy("product_id").sum("quantity").toPandas()
    used = dict(zip(used["product_id"], used["sum(quantity)"]))
    stock = t.stock.toPandas().drop_duplicates().sort_values(["updated_at", "quantity"])
    opening = dict(zip(stock["product_id"], stock["quantity"]))
    for row in closing.collect():
        assert row["quantity"] == opening[row["product_id"]] - used.get(row["product_id"], 0)


def test_combined_replay_without_carts_equals_admission(spark, sf0001):
    t = ShopTables(spark, sf0001)
    no_carts = t.carts.limit(0)
    combined = {r["product_id"]: r for r in combined_stock_replay(no_carts, t.products, t.sale_requests, t.stock).collect()}
    outcomes, closing = pos.admit_sales(t.sale_requests, t.stock)
    for row in closing.collect():
        assert combined[row["product_id"]]["closing"] == row["quantity"]


def test_split_batches_equal_one_pass(spark, sf0001):
    t = ShopTables(spark, sf0001)
    requests = t.sale_requests
    middle = requests.approxQuantile("seq", [0.4], 0.0)[0]
    whole, closing = pos.admit_sales(requests, t.stock)
    first, mid_stock = pos.admit_sales(requests.where(F.col("seq") <= middle), t.stock)
    second, end_stock = pos.admit_sales(requests.where(F.col("seq") > middle), mid_stock)
    split = {r["seq"]: (r["outcome"], r["balance_after"]) for r in first.unionByName(second).collect()}
    assert split == {r["seq"]: (r["outcome"], r["balance_after"]) for r in whole.collect()}
    assert {r["product_id"]: r["quantity"] for r in end_stock.collect()} == {
        r["product_id"]: r["quantity"] for r in closing.collect()}
