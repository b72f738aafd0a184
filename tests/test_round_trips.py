"""Round trips and bounds for queries that have no reference SQL."""

from __future__ import annotations

import json
import os

from bazaar.operators import catalog, documents, orders
from bazaar.operators.rankings import approx_best_sellers
from bazaar.plans.catalog_queries import AS_OF
from bazaar.sources.sinks import write_jdbc, write_table
from bazaar.sources.tables import ShopTables, read_jdbc, read_table


def test_parquet_write_and_typed_read_round_trip(spark, sf0001, scratch_dir):
    t = ShopTables(spark, sf0001)
    for name in ("products", "carts", "staff"):
        write_table(t.read(name), scratch_dir, name)
        back = read_table(spark, scratch_dir, name)
        assert back.schema == t.read(name).schema
        assert sorted(map(tuple, back.collect())) == sorted(map(tuple, t.read(name).collect()))


def test_jdbc_round_trip_with_embedded_database(spark, sf0001, scratch_dir):
    # An embedded Derby database lives inside this process; no server or port is involved.
    url = f"jdbc:derby:{os.path.join(scratch_dir, 'shopdb')};create=true"
    staff = ShopTables(spark, sf0001).staff
    write_jdbc(staff, url, "staff", mode="overwrite")
    back = read_jdbc(spark, url, "staff")
    assert sorted(r["employee_id"] for r in back.collect()) == sorted(r["employee_id"] for r in staff.collect())
    write_jdbc(staff.limit(3), url, "staff", mode="append")
    assert read_jdbc(spark, url, "staff").count() == staff.count() + 3


def test_product_documents_parse_back(spark, sf0001, scratch_dir):
    products = ShopTables(spark, sf0001).products
    path = os.path.join(scratch_dir, "docs")
    documents.write_documents(documents.product_documents(products), path)
    docs = [json.loads(line) for line in spark.read.text(path).toPandas()["value"]]
    by_id = {d["id"]: d for d in docs}
    assert len(by_id) == products.count()
    for row in products.collect():
        doc = by_id[row["id"]]
        assert doc["product_id"] == row["product_id"]
        assert ("brand" in doc) == bool(row["brand"])
        assert ("cost_price" in doc) and (doc["cost_price"] is None) == (row["cost_price"] is None)


def test_order_documents_nest_lines(spark, sf0001):
    t = ShopTables(spark, sf0001)
    docs = {r["id"]: json.loads(r["doc"]) for r in documents.order_documents(t.web_orders, t.order_lines).collect()}
    details = {r["id"]: r for r in orders.order_details(t.web_orders, t.order_lines).collect()}
    assert docs.keys() == details.keys()
    for oid, doc in docs.items():
        assert [i["id"] for i in doc["items"]] == [i["id"] for i in details[oid]["items"]]
        assert ("payment_ref" in doc) == (details[oid]["payment_ref"] is not None)


def test_approx_best_sellers_within_bound(spark, sf001):
    t = ShopTables(spark, sf001)
    truth = {r["product_id"]: r["units"] for r in catalog.units_sold(t.web_orders, t.order_lines, AS_OF, 30).collect()}
    total = sum(truth.values())
    epsilon = 0.05  # coarse, so the summary really truncates
    estimates = {r["product_id"]: r["units_estimate"]
                 for r in approx_best_sellers(t.web_orders, t.order_lines, AS_OF, 30, 12, epsilon).collect()}
    assert len(estimates) <= 12
    for product, estimate in estimates.items():
        assert abs(truth[product] - estimate) <= epsilon * total
    kth = sorted(truth.values(), reverse=True)[11]
    for product, units in truth.items():
        if units > kth + 2 * epsilon * total:
            assert product in estimates


def test_order_patches_equal_replay(spark, sf001):
    t = ShopTables(spark, sf001)
    from bazaar.sources.requests import requests_for

    requests = requests_for(t.api_requests, "PUT", ["/orders/:order_id", "/admin/orders/:order_id"])
    got = {r["id"]: (r["status"], r["payment_status"], r["payment_ref"])
           for r in orders.patch_orders(t.web_orders, requests).collect()}
    state = {r["id"]: [r["status"], r["payment_status"], r["payment_ref"]] for r in t.web_orders.collect()}
    for r in sorted(requests.collect(), key=lambda r: r["seq"]):
        key = r["path_key"]
        if key is None or not key.lstrip("+-").isdigit():
            continue
        try:
            body = json.loads(r["body"]) if r["body"] else None
        except ValueError:
            continue
        if not isinstance(body, dict):
            continue
        values = []
        for name in ("status", "payment_status", "payment_ref"):
            keys = [k for k in body if k == name] or [k for k in body if k.lower() == name]
            values.append(body[keys[0]] if keys else None)
        if any(v is not None and not isinstance(v, str) for v in values) or all(v is None for v in values):
            continue
        oid = int(key)
        if oid in state:
            state[oid] = [v if v is not None else old for v, old in zip(values, state[oid])]
    assert got == {k: tuple(v) for k, v in state.items()}


def test_request_log_reader_sets_malformed_lines_aside(spark, scratch_dir):
    from bazaar.sources.requests import read_request_log

    # Log lines made up for the test; the last two are deliberately broken.
    lines = [
        '{"seq": 1, "received_at": "2026-01-01T00:00:00Z", "method": "GET", "route": "/sales/:sale_id", "path_key": "SALE001"}',
        '{"seq": 2, "received_at": "2026-01-01T00:00:01Z", "method": "PATCH", "route": "/admin/products/:product_id/quantity", "path_key": "SKU1", "body": "{\\"quantity\\": 3}"}',
        '{"seq": "three", "received_at": "2026-01-01T00:00:02Z", "method": "GET", "route": "/orders"}',
        '{"seq": 4, "received_at": "2026-01-01T00:00:03Z", "method": "GET", "route": "/or',
    ]
    path = os.path.join(scratch_dir, "log")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.json"), "w") as handle:
        handle.write("\n".join(lines) + "\n")
    good, bad = read_request_log(spark, path)
    assert sorted(r["seq"] for r in good.collect()) == [1, 2]
    assert bad.count() == 2
