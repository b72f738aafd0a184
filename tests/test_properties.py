"""Property tests on small generated tables, against one-at-a-time replays."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bazaar.operators import orders, pos
from bazaar.sources.schemas import CARTS, SALE_REQUESTS, STOCK

BASE = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
SKUS = ["HOT", "A", "B", "C", "GONE"]  # GONE has no stock row or catalog entry

requests_strategy = st.lists(
    st.tuples(st.sampled_from(SKUS + ["HOT"] * 6), st.integers(-3, 6), st.booleans()),
    min_size=0, max_size=60,
)
stock_strategy = st.lists(st.tuples(st.sampled_from(SKUS[:4]), st.integers(-2, 15), st.integers(0, 3)),
                          min_size=0, max_size=8)


def _replay_admission(requests, stock_rows):
    latest = {}
    for sku, qty, day in sorted(set(stock_rows), key=lambda r: (r[2], r[1])):
        latest[sku] = qty
    out = {}
    for seq, sku, qty in requests:
        if sku in latest and latest[sku] >= qty:
            latest[sku] -= qty
            out[seq] = ("accepted", latest[sku])
        else:
            out[seq] = (pos.REJECTED, latest.get(sku))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(requests_strategy, stock_strategy)
def test_admission_matches_replay(spark, requests, stock_rows):
    rows, numbered = [], []
    for i, (sku, qty, twice) in enumerate(requests):
        row = (i + 1, BASE + dt.timedelta(seconds=i), None, "EMP001", "", sku, qty, None)
        rows.append(row)
        if twice:
            rows.append(row)  # a repeated delivery of the same request
        numbered.append((i + 1, sku, qty))
    sale_requests = spark.createDataFrame(rows, SALE_REQUESTS)
    stock = spark.createDataFrame(
        [(sku, qty, BASE + dt.timedelta(days=day)) for sku, qty, day in stock_rows], STOCK
    )
    outcomes, _ = pos.admit_sales(sale_requests, stock, partitions=3)
    got = {r["seq"]: (r["outcome"], r["balance_after"]) for r in outcomes.collect()}
    assert got == _replay_admission(numbered, [(s, q, d) for s, q, d in stock_rows])


cart_strategy = st.lists(
    st.tuples(
        st.sampled_from(["u1", "", None]),
        st.one_of(st.none(), st.lists(st.tuples(st.sampled_from(SKUS + [""]), st.integers(-1, 7)), max_size=4)),
    ),
    max_size=25,
)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(cart_strategy)
def test_cart_verdicts_match_replay(spark, carts):
    catalog = {"HOT": 5, "A": 0, "B": 3, "C": -1}
    products = spark.createDataFrame(
        [(i + 1, sku, qty, f"name {sku}") for i, (sku, qty) in enumerate(catalog.items())],
        "id long, product_id string, quantity long, name string",
    ).withColumn("sell_price", F.lit(10).cast("decimal(12,2)"))
    rows = [
        (i + 1, BASE, user, "CARD", None if items is None else [(sku, qty, None) for sku, qty in items])
        for i, (user, items) in enumerate(carts)
    ]
    verdicts = orders.validate_carts(spark.createDataFrame(rows, CARTS), products)
    got = {r["seq"]: (r["outcome"], r["stock_left"], r["request_qty"]) for r in verdicts.collect()}
    want = {}
    for i, (user, items) in enumerate(carts):
        verdict = ("accepted", None, None)
        if not user:
            verdict = ("missing_user", None, None)
        elif not items:
            verdict = ("empty_cart", None, None)
        else:
            for sku, qty in items:
                if sku == "" or qty <= 0:
                    verdict = ("invalid_item", None, None)
                elif sku not in catalog:
                    verdict = ("product_not_found", None, None)
                elif catalog[sku] < qty:
                    verdict = ("insufficient_stock", catalog[sku], qty)
                else:
                    continue
                break
        want[i + 1] = verdict
    assert got == want
