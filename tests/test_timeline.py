"""Changes in arrival order: existence, outcomes and the tables that jobs write."""

from __future__ import annotations

import json
import os
import re

import pytest
from pyspark.sql import functions as F

from bazaar.operators import orders
from bazaar.operators.request_log import ROUTES, decode_request_log
from bazaar.operators.timeline import BEFORE_ALL, apply_changes
from bazaar.plans import jobs
from bazaar.plans.request_log_replay import apply_request_log
from bazaar.sources.tables import ShopTables

CHANGES = "code string, seq bigint, kind string, reason string, name string, note string"


def test_changes_touch_only_rows_that_exist(spark):
    rows = [("old", BEFORE_ALL, "a", "n"), ("new", 5, "b", "n"), ("twin", BEFORE_ALL, "c", "n"), ("twin", 4, "d", "n"), ("still", BEFORE_ALL, "e", "n")]
    rows = spark.createDataFrame(rows, "code string, created bigint, name string, note string")
    asked = [
        ("new", 3, "change", None, "early", "x"), ("new", 6, "change", None, None, None), ("old", 7, "delete", None, None, None),
        ("old", 8, "delete", None, None, None), ("old", 10, "change", None, "late", "x"), ("twin", 2, "change", None, "first", "x"),
        ("twin", 9, "change", None, "both", None), ("still", 4, "change", "invalid_body", "bad", "bad"), (None, 1, "change", None, "z", "z"),
    ]
    changed, outcomes = apply_changes(rows, "code", spark.createDataFrame(asked, CHANGES), ["name", "note"], patch=["note"])
    assert sorted(map(tuple, changed.collect()), key=str) == [("new", None, "n"), ("still", "e", "n"), ("twin", "both", "n"), ("twin", "both", "x")]
    missed = {1: "not_found", 3: "not_found", 4: "invalid_body", 8: "not_found", 10: "not_found"}
    assert dict(outcomes.collect()) == missed | dict.fromkeys([2, 6, 7, 9], "applied")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def replayed(spark, request):
    root = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return ShopTables(spark, root), apply_request_log(spark, root)


def test_jobs_write_tables_and_outcomes(spark, sf0001, scratch_dir):
    sources = ShopTables(spark, sf0001)
    for job in (jobs.sale_changes_job, jobs.people_changes_job, jobs.order_changes_job, jobs.catalog_changes_job):
        first = {name: sorted(map(str, spark.read.parquet(path).collect())) for name, path in job(spark, sf0001, scratch_dir).items()}
        again = {name: sorted(map(str, spark.read.parquet(path).collect())) for name, path in job(spark, sf0001, scratch_dir).items()}
        assert first == again and all(first.values())
        for name in first.keys() & {"pos_sales", "shoppers", "staff", "web_orders", "products"}:
            assert spark.read.parquet(os.path.join(scratch_dir, f"{name}.parquet")).columns == getattr(sources, name).columns


def test_no_route_shows_a_password(spark):
    """The bodies are made up: each is rejected, and each holds a password whether the route expects one or not."""
    rows = [(i, spec.method, route, "1", '{"email":5,"status":5,"name":5,"first_name":5,"quantity":"x","password":"hunter2"}')
            for i, (spec, route) in enumerate((s, r) for s in ROUTES for r in s.routes)]
    log = spark.createDataFrame(rows, "seq bigint, method string, route string, path_key string, body string")
    decoded = decode_request_log(log.withColumn("received_at", F.current_timestamp())).collect()
    assert len(decoded) == len(rows) and not any("hunter2" in str(r) for r in decoded)


def test_request_bodies_are_decoded_once(spark):
    rows = spark.sql("select 1L id, 'new' status, '' payment_status, '' payment_ref, timestamp'2025-01-01' updated_at, 0L created")
    # A made-up request.
    asked = spark.sql("""select 5L seq, timestamp'2025-01-02' received_at, '1' path_key, '{"status": "sent"}' body""")
    changes = orders.order_changes(asked, asked.where("false"))
    assert "variant" in changes._jdf.queryExecution().analyzed().toString().lower()
    changed, outcomes = apply_changes(rows, "id", changes, ["status"], patch=["status"])
    for table in (changed, outcomes):
        assert "variant" not in table._jdf.queryExecution().analyzed().toString().lower()
    assert [r["status"] for r in changed.collect()] == ["sent"]
    assert [r["outcome"] for r in outcomes.collect()] == ["applied"]
