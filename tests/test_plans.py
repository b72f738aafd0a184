"""Physical-plan checks: pushdown, partial limits and no Python where none is needed."""

from __future__ import annotations

import contextlib
import io

from bazaar.plans import catalog_queries as cq


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_best_sellers_pushes_order_filters_to_the_scan(spark, sf001):
    plan = _plan(cq.best_sellers_query(spark, sf001))
    assert "In(status, [completed,paid,shipped])" in plan
    assert "GreaterThanOrEqual(created_at," in plan
    assert "ReadSchema: struct<order_id:bigint,product_id:string,quantity:bigint>" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_search_reads_only_catalog_columns_it_needs(spark, sf001):
    plan = _plan(cq.facet_counts_query(spark, sf001))
    assert "PushedFilters" in plan
    assert "popularity_score" not in plan.split("ReadSchema:")[1].splitlines()[0]
