"""Best-seller lists of many requests, each as of its own time."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from bazaar.operators import rankings

START = datetime(2026, 3, 1, 12, tzinfo=timezone.utc)
N_PRODUCTS = 300


def _shop(spark):
    """Three sales of every product, at times from microseconds to months apart; one product also has a negative sale."""
    steps = [timedelta(microseconds=7), timedelta(seconds=11), timedelta(minutes=9), timedelta(hours=5), timedelta(days=23)]
    products = [(f"p{i}", i, START + timedelta(hours=i % 17)) for i in range(N_PRODUCTS)]
    orders = [(n, "paid", START + steps[n % 5] * (n * 37 % 101)) for n in range(3 * N_PRODUCTS)]
    lines = [(n, f"p{n % N_PRODUCTS}", 1 + n * 13 % 7) for n in range(3 * N_PRODUCTS)]
    orders.append((len(orders), "paid", START + timedelta(days=400)))
    lines.append((len(lines), "p7", -9))
    return (spark.createDataFrame(products, "product_id string, id bigint, updated_at timestamp"),
            spark.createDataFrame(orders, "id bigint, status string, created_at timestamp"),
            spark.createDataFrame(lines, "order_id bigint, product_id string, quantity bigint"))


def test_short_lists_are_the_start_of_the_whole_ranking(spark):
    products, orders, lines = _shop(spark)
    times = [START - timedelta(days=900), START, START + timedelta(microseconds=300), START + timedelta(minutes=14, seconds=3),
             START + timedelta(days=24), START + timedelta(days=800), START + timedelta(days=2000)]
    asks = [(2 * i + whole, at, 0, 0 if whole else 5) for i, at in enumerate(times) for whole in (0, 1)]
    requests = spark.createDataFrame(asks, "seq bigint, as_of timestamp, days int, limit bigint")
    lists = {}
    for row in rankings.best_sellers_as_of_requests(products, orders, lines, requests).orderBy("seq", "rank").collect():
        lists.setdefault(row["seq"], []).append((row["rank"], row["product_id"], row["sold_in_range"]))
    for i in range(len(times)):
        assert len(lists[2 * i + 1]) == N_PRODUCTS
        assert lists[2 * i] == lists[2 * i + 1][:5]


def test_a_short_list_reads_few_of_the_products_sold(spark, monkeypatch):
    products, orders, lines = _shop(spark)
    at_once = orders.where("id < 900").withColumn("created_at", F.lit(START))
    requests = spark.createDataFrame([(1, START - timedelta(days=1), 0, 2)], "seq bigint, as_of timestamp, days int, limit bigint")
    found = []
    best_sold = rankings._best_sold
    monkeypatch.setattr(rankings, "_best_sold", lambda *a: found.append(best_sold(*a)) or found[-1])
    assert rankings.best_sellers_as_of_requests(products, at_once, lines, requests).count() == 2
    # Two for the only time of sale, and the product with a negative sale.
    assert found[0].count() <= 3


def test_products_far_behind_are_left_out_early(spark, monkeypatch):
    """Three products sell every day; each hour of the first day another one sells a single unit."""
    hours = [START.replace(hour=h, minute=30) for h in range(1, 24)]
    days = [START + timedelta(days=d) for d in range(20)]
    sales = [(f"p{i}", day, 10) for day in days for i in range(3)] + [(f"p{3 + i}", at, 1) for i, at in enumerate(hours)]
    products = spark.createDataFrame([(f"p{i}", i, START) for i in range(30)], "product_id string, id bigint, updated_at timestamp")
    orders = spark.createDataFrame([(n, "paid", at) for n, (_, at, _) in enumerate(sales)], "id bigint, status string, created_at timestamp")
    lines = spark.createDataFrame([(n, p, q) for n, (p, _, q) in enumerate(sales)], "order_id bigint, product_id string, quantity bigint")
    requests = spark.createDataFrame([(1, START.replace(hour=0), 0, 3)], "seq bigint, as_of timestamp, days int, limit bigint")
    found = []
    best_sold = rankings._best_sold
    monkeypatch.setattr(rankings, "_best_sold", lambda *a: found.append(best_sold(*a)) or found[-1])
    listed = rankings.best_sellers_as_of_requests(products, orders, lines, requests).orderBy("rank").collect()
    assert [(r["product_id"], r["sold_in_range"]) for r in listed] == [("p2", 200), ("p1", 200), ("p0", 200)]
    assert found[0].count() == 3


def test_short_lists_with_odd_rows(spark):
    """Products listed twice, sales of unknown products, and missing keys, times and quantities change no list."""
    products, orders, lines = _shop(spark)
    products = products.unionByName(products.where("id < 3"))
    odd_orders = [(5000, "paid", None), (5001, "paid", START + timedelta(days=3)), (5002, None, START)]
    orders = orders.unionByName(spark.createDataFrame(odd_orders, orders.schema))
    odd_lines = [(5000, "p9", 50), (5001, "unknown", 90), (5001, None, 90), (5001, "p11", None), (5001, "p12", 0), (None, "p13", 90), (5002, "p14", 90)]
    lines = lines.unionByName(spark.createDataFrame(odd_lines, lines.schema))
    times = [START - timedelta(days=900), START + timedelta(days=3), START + timedelta(days=24), START + timedelta(days=500)]
    asks = [(2 * i + whole, at, 0, 0 if whole else 8) for i, at in enumerate(times) for whole in (0, 1)]
    requests = spark.createDataFrame(asks, "seq bigint, as_of timestamp, days int, limit bigint")
    lists = {}
    for row in rankings.best_sellers_as_of_requests(products, orders, lines, requests).orderBy("seq", "rank").collect():
        lists.setdefault(row["seq"], []).append((row["rank"], row["product_id"], row["sold_in_range"]))
    for i in range(len(times)):
        assert len(lists[2 * i + 1]) == N_PRODUCTS + 3
        assert lists[2 * i] == lists[2 * i + 1][:8]
        assert "unknown" not in {product for _, product, _ in lists[2 * i]}
    assert rankings.best_sellers_as_of_requests(products, orders.limit(0), lines, requests).where("seq = 0").count() == 8
