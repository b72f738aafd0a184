"""Checkout of a batch of carts; the carts are made up for the tests."""

from __future__ import annotations

import datetime as dt

from bazaar.operators import orders
from bazaar.sources.schemas import CARTS
from tests.test_plans import _plan

AT = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def _tables(spark):
    carts = [
        (7, AT, "u1", "CARD", [("A", 2, "red"), ("B", 1, "")]),
        (3, AT, "u2", None, [("B", 3, None)]),
        (5, AT, "u3", "CARD", [("A", 1, None), ("B", 99, None), ("unknown", 1, None)]),
        (6, AT, "u3", "CARD", [("A", 1, None), (None, 1, None), ("B", 99, None)]),
        (8, AT, "u3", "CARD", [("A", None, None)]),
        (9, AT, "u4", "CARD", [None]),
        (10, AT, "", "CARD", [("B", 99, None)]),
        (11, AT, None, "CARD", None),
        (12, AT, "u5", "CARD", None),
        (13, AT, "u5", "CARD", []),
        (14, AT, "u6", "bank_transfer", [("A", 1, None), ("A", 1, None)]),
    ]
    return {
        # Every other cart arrives twice.
        "carts": spark.createDataFrame(carts + carts[::2], CARTS).repartition(3),
        "products": spark.createDataFrame([(1, "A", "Apple", 10, "1.50"), (2, "B", "Bean", 5, "0.20"), (3, "B", "Other bean", 999, "7.00")],
                                          "id bigint, product_id string, name string, quantity bigint, price string").selectExpr(
            "id", "product_id", "name", "quantity", "cast(price AS decimal(12,2)) AS sell_price"),
        "web_orders": spark.createDataFrame([(40,)], "id bigint"),
        "order_lines": spark.createDataFrame([], "id bigint"),
        "stock": spark.createDataFrame([("A", 3, AT), ("B", 3, AT), ("C", 3, AT)], "product_id string, quantity bigint, updated_at timestamp"),
    }


def test_carts_with_odd_rows(spark):
    result = orders.place_orders(**_tables(spark))
    assert {r["seq"]: r["outcome"] for r in result["outcomes"].collect()} == {
        3: "accepted", 5: "insufficient_stock", 6: "invalid_item", 7: "accepted", 8: "invalid_item", 9: "invalid_item",
        10: "missing_user", 11: "missing_user", 12: "empty_cart", 13: "empty_cart", 14: "accepted",
    }
    assert result["outcomes"].count() == 11
    placed = result["placed"].orderBy("seq").collect()
    assert [(r["seq"], r["order_id"], str(r["total"]), r["payment_method"], r["payment_status"], r["line_count"]) for r in placed] == [
        (3, 41, "0.60", "COD", "pending", 1), (7, 42, "3.20", "CARD", "pending", 2), (14, 43, "3.00", "bank_transfer", "review", 2)]
    lines = result["new_lines"].orderBy("id").collect()
    assert [(r["id"], r["order_id"], r["name"], r["quantity"], r["variant"]) for r in lines] == [
        (1, 41, "Bean", 3, None), (2, 42, "Apple", 2, "red"), (3, 42, "Bean", 1, None), (4, 43, "Apple", 1, None), (5, 43, "Apple", 1, None)]
    assert dict(result["stock"].select("product_id", "quantity").collect()) == {"A": -1, "B": -1, "C": 3}


def test_carts_are_priced_once(spark, monkeypatch):
    """Orders, new lines and stock read the saved lines; carts are taken apart once to number the lines."""
    numbered, number_rows = [], orders.number_rows
    monkeypatch.setattr(orders, "number_rows", lambda df, *a: numbered.append(df) or number_rows(df, *a))
    result = orders.place_orders(**_tables(spark))
    assert ["Generate" in _plan(df) for df in numbered].count(True) == 1
    assert not any("Generate" in _plan(df) for df in result.values())


def test_judging_moves_no_whole_carts(spark):
    """Only the head of each cart, its lines' keys, and the lines that fail are shuffled."""
    tables = _tables(spark)
    assert "first(items" not in _plan(orders.validate_carts(tables["carts"], tables["products"]))
