"""Request-body decoding, query strings, codes and batch changes against one-at-a-time replay."""

from __future__ import annotations

import json
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from bazaar.functions import json_body as jb
from bazaar.functions.query_string import query_int, query_param
from bazaar.functions.text import like_pattern, parse_form_decimal, parse_form_int, trim_ws
from bazaar.operators import catalog, maintenance, orders, people
from bazaar.sources.requests import requests_for
from bazaar.sources.tables import ShopTables


def test_decode_body_types_and_case(spark):
    # Bodies made up for the test, including malformed and wrongly typed ones.
    bodies = ['{"quantity": 5}', '{"Quantity": 7}', '{"quantity": "5"}', '{"quantity": 1.5}', '{"quantity": null}',
              '{}', '', None, '{"quantity": 3', '[1]', '{"quantity": 5, "other": "x"}']
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    out = df.select(jb.decode_body("body", {"quantity": jb.INTEGER}).alias("b")).collect()
    got = [(r["b"]["ok"], r["b"]["quantity"]) for r in out]
    assert got == [(True, 5), (True, 7), (False, None), (False, None), (True, 0), (True, 0), (False, None),
                   (False, None), (False, None), (False, None), (True, 5)]


def test_decode_body_numbers_strings_booleans(spark):
    bodies = ['{"price": 12.345, "name": "a", "flag": true}', '{"price": 10, "name": 3}',
              '{"price": "1", "flag": "true"}', '{"name": null, "flag": null}']
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    spec = {"price": jb.NUMBER, "name": jb.STRING, "flag": jb.BOOLEAN}
    out = [r["b"].asDict() for r in df.select(jb.decode_body("body", spec).alias("b")).collect()]
    assert out[0] == {"ok": True, "price": Decimal("12.35"), "name": "a", "flag": True}
    assert out[1]["ok"] is False
    assert out[2]["ok"] is False
    assert out[3] == {"ok": True, "price": Decimal("0.00"), "name": "", "flag": False}


def test_query_params(spark):
    rows = [("limit=50&offset=20",), ("user_id=000048&limit=x",), ("q=50%25&q=second",), ("limit=-1",), (None,)]
    df = spark.createDataFrame(rows, "query string")
    out = df.select(query_int("query", "limit", 20).alias("limit"), query_param("query", "q").alias("q")).collect()
    assert [(r["limit"], r["q"]) for r in out] == [(50, None), (None, None), (20, "50%"), (-1, None), (20, None)]


def test_text_helpers(spark):
    df = spark.createDataFrame([(" 12",), ("1.5",), ("-3",), ("",), ("abc",), ("1,234.50",), ("1e2",)], "t string")
    out = df.select(parse_form_int("t").alias("i"), parse_form_decimal("t").alias("d")).collect()
    assert [r["i"] for r in out] == [0, 0, -3, 0, 0, 0, 0]
    assert [r["d"] for r in out] == [None, Decimal("1.50"), Decimal("-3.00"), None, None, None, Decimal("100.00")]
    trimmed = spark.createDataFrame([("\t a  \n",)], "t string").select(trim_ws("t").alias("t")).first()["t"]
    assert trimmed == "a"


def test_wildcards_and_discount(spark):
    products = spark.createDataFrame(
        [(1, "a_c", 100, 71), (2, "ABC", 300, 199), (3, "x", 100, 100)], "id long, name string, o long, s long"
    ).select(
        "id", "name", F.lit(None).cast("string").alias("brand"), F.lit(None).cast("string").alias("category"),
        F.col("o").cast("decimal(12,2)").alias("original_price"), F.col("s").cast("decimal(12,2)").alias("sell_price"),
    )

    def hits(q):
        return sorted(r["id"] for r in products.where(catalog.text_match(F.lit(q))).collect())

    assert hits("a_c") == [1, 2]
    assert hits("a\\_c") == [1]
    pct = products.select("id", catalog.discount_percent(F.col("original_price"), F.col("sell_price")).alias("p"))
    assert [r["p"] for r in pct.orderBy("id").collect()] == [29, 33, 0]


def test_page_limits():
    assert [catalog.page_limit(v, 12) for v in (0, 60, 61, "x")] == [12, 60, 12, 12]
    assert [catalog.page_limit(v, 16) for v in (0, 60, 61)] == [16, 60, 16]


def _replay_quantities(products: pd.DataFrame, requests: pd.DataFrame) -> dict[str, int]:
    state = dict(zip(products["product_id"], products["quantity"]))
    for row in requests.drop_duplicates("seq").sort_values("seq").itertuples():
        try:
            body = json.loads(row.body) if row.body else None
        except ValueError:
            continue
        if not isinstance(body, dict):
            continue
        matches = [k for k in body if k.lower() == "quantity"]
        value = body[matches[0]] if matches else None
        if value is None:
            value = 0
        if isinstance(value, bool) or not isinstance(value, int):
            continue
        if row.path_key in state:
            state[row.path_key] = value
    return state


def test_set_quantities_equals_replay(spark, sf001):
    t = ShopTables(spark, sf001)
    requests = requests_for(t.api_requests, "PATCH", "/admin/products/:product_id/quantity")
    got = {r["product_id"]: r["quantity"] for r in maintenance.set_quantities(t.products, requests).collect()}
    want = _replay_quantities(t.products.toPandas(), requests.toPandas())
    assert got == want


def test_batch_split_does_not_change_result(spark, sf001):
    t = ShopTables(spark, sf001)
    requests = requests_for(t.api_requests, "PATCH", "/admin/products/:product_id/quantity")
    whole = {r["product_id"]: r["quantity"] for r in maintenance.set_quantities(t.products, requests).collect()}
    middle = requests.approxQuantile("seq", [0.5], 0.0)[0]
    first = maintenance.set_quantities(t.products, requests.where(F.col("seq") <= middle))
    second = maintenance.set_quantities(first, requests.where(F.col("seq") > middle))
    assert {r["product_id"]: r["quantity"] for r in second.collect()} == whole


def test_update_customers_overwrites_with_nulls(spark):
    shoppers = spark.createDataFrame(
        [(1, "000001", "A", "B", "addr", "1", "a@x.test")],
        "id long, customer_id string, firstname string, lastname string, address string, phone string, email string",
    ).withColumn("created_at", F.current_timestamp()).withColumn("updated_at", F.lit(None).cast("timestamp"))
    # A made-up edit that omits address and phone.
    requests = spark.createDataFrame(
        [(1, "000001", '{"First_Name": "C", "last_name": "D", "email": "c@x.test"}')],
        "seq long, path_key string, body string",
    ).withColumn("received_at", F.current_timestamp())
    row = people.update_customers(shoppers, requests).first()
    assert (row["firstname"], row["lastname"], row["address"], row["phone"], row["email"]) == (
        "C", "D", None, None, "c@x.test")


def test_first_cart_failure_wins(spark):
    products = spark.createDataFrame([(1, "A", 5, "a", 10)], "id long, product_id string, quantity long, name string, p long")
    products = products.withColumn("sell_price", F.col("p").cast("decimal(12,2)"))
    carts = spark.createDataFrame(
        [
            (1, "u", "CARD", [("X", 1, None), ("A", 0, None)]),
            (2, "u", "", [("A", 4, None), ("A", 4, "")]),
            (3, "", None, [("A", 1, None)]),
            (4, "u", None, []),
            (5, "u", None, [("A", 6, None)]),
        ],
        "seq long, user_id string, payment_method string, items array<struct<product_id:string,quantity:bigint,variant:string>>",
    ).withColumn("received_at", F.current_timestamp())
    got = {r["seq"]: (r["outcome"], r["stock_left"], r["request_qty"])
           for r in orders.validate_carts(carts, products).collect()}
    assert got == {1: ("product_not_found", None, None), 2: ("accepted", None, None), 3: ("missing_user", None, None),
                   4: ("empty_cart", None, None), 5: ("insufficient_stock", 5, 6)}
