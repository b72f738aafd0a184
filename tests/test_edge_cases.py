"""Requests and uploads at the edge of what the shop accepts; all texts here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from bazaar.functions import json_body, text
from bazaar.operators import orders, rankings
from bazaar.operators.request_log import without_secrets
from bazaar.plans import catalog_queries, jobs
from bazaar.sources.tables import ShopTables


def _column(spark, values, expression):
    return [r[0] for r in spark.createDataFrame([(v,) for v in values], "x string").select(expression).collect()]


def test_only_a_lone_object_is_a_body(spark):
    good = ['{"a":1}', ' {"a":1} \n', '{"a":1,"b":{"c":[1]}}']
    bad = ['{"a":1} xyz', '{"a":1}{"a":2}', '{"a":1},{"a":2}', '{"a":1}],[1', '{"a":1}} {', '{"a":1},"b":2', "[1]", "", "null", None]
    ok = _column(spark, good + bad, F.coalesce(json_body.decode_body("x", {"a": "integer"})["ok"], F.lit(False)))
    assert ok == [True] * len(good) + [False] * len(bad)


def test_an_amount_beyond_its_column_is_rejected(spark):
    ok = _column(spark, ['{"a":12.5}', '{"a":99999999999999}'], json_body.decode_body("x", {"a": "number"})["ok"])
    assert ok == [True, False]


def test_search_escapes(spark):
    matches = text.contains_text(F.lit(r"a\x 50% b_c"), text.like_pattern("x"))
    found = _column(spark, [r"\\x", r"\x", r"\%", r"b\_c", r"a\_x", r"\\\\x"], matches)
    assert found == [True, True, True, True, False, False]


def test_a_final_newline_is_no_digit(spark):
    assert _column(spark, ["5", "5\n", "+7"], text.parse_form_int("x")) == [5, 0, 7]
    assert [str(v) for v in _column(spark, ["5.5", "5.5\n"], text.parse_form_decimal("x"))] == ["5.50", "None"]


def test_secrets_leave_rejected_bodies(spark):
    bodies = ['{"firstname":"A","password":["hunter","2"]}', '{"Password": "hunt', '{"pass\\u0077ord":"hunter"}', '{"firstname":1}']
    left = _column(spark, bodies, without_secrets(F.col("x")))
    assert not any("hunt" in b for b in left) and left[3] == bodies[3]


def test_a_newline_makes_no_integer(spark, sf0001):
    asked = spark.createDataFrame([(1, "limit=5%0A"), (2, "limit=5")], "seq bigint, query string")
    assert {r["seq"] for r in orders.order_list_replay(ShopTables(spark, sf0001).web_orders, asked).collect()} == {2}


def test_huge_pages_of_orders_are_empty(spark, sf0001):
    rows = [(1, f"limit={2**63 - 1}&offset=5"), (2, f"limit=3&offset={2**63 - 1}")]
    asked = spark.createDataFrame(rows, "seq bigint, query string")
    web_orders = ShopTables(spark, sf0001).web_orders
    counts = dict(orders.order_list_replay(web_orders, asked).groupBy("seq").count().collect())
    assert counts == {1: web_orders.count() - 5}


def test_daily_ranking_without_limit_has_every_product(spark, sf0001):
    t = ShopTables(spark, sf0001)
    ranked = rankings.best_sellers_daily(t.products, t.web_orders, t.order_lines, catalog_queries.AS_OF, limit=0)
    counts = {r["count"] for r in ranked.groupBy("day").count().collect()}
    assert counts == {t.products.count()}


def test_jobs_refuse_to_write_over_their_source(spark, sf0001):
    with pytest.raises(ValueError, match="must differ"):
        jobs.people_changes_job(spark, sf0001, sf0001 + "/")
