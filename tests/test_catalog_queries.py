"""Catalog queries against their DuckDB statements on the sf0.01 tables."""

from __future__ import annotations

import pytest

from bazaar.plans import catalog_queries as cq
from tests.compare import assert_same, duck

CASES = [
    ("best_sellers", cq.best_sellers_query, cq.BEST_SELLERS_SQL),
    ("units_sold", cq.units_sold_query, cq.UNITS_SOLD_SQL),
    ("search_products", cq.search_products_query, cq.SEARCH_PRODUCTS_SQL),
    ("search_total", cq.search_total_query, cq.SEARCH_TOTAL_SQL),
    ("list_products", cq.list_products_query, cq.LIST_PRODUCTS_SQL),
    ("filter_products", cq.filter_products_query, cq.FILTER_PRODUCTS_SQL),
    ("storefront_view", cq.storefront_view_query, cq.STOREFRONT_VIEW_SQL),
    ("facet_counts", cq.facet_counts_query, cq.FACET_COUNTS_SQL),
    ("price_range", cq.price_range_query, cq.PRICE_RANGE_SQL),
    ("recommended_products", cq.recommended_products_query, cq.RECOMMENDED_PRODUCTS_SQL),
    ("curated_popular", cq.curated_popular_query, cq.CURATED_POPULAR_SQL),
    ("inventory_extract", cq.inventory_extract_query, cq.INVENTORY_EXTRACT_SQL),
    ("lookup_products", cq.lookup_products_query, cq.LOOKUP_PRODUCTS_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, query, sql):
    assert_same(query(spark, sf001), duck(sf001), sql)
