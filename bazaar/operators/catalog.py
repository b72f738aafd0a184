"""Catalog queries: search, listing, facets, storefront projection and best sellers.

All operators take the ``products`` DataFrame (and, for sales figures, the web
order tables) and return DataFrames.  Filters are plain column predicates, so
equality and price bounds reach the Parquet scan; only the text search needs
a row-by-row pattern match.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.text import contains_text, is_blank, like_pattern, trim_ws
from bazaar.operators.numbering import top_rows

#: Order statuses that count as sold for the best-seller ranking (exact text).
SOLD_STATUSES = ("paid", "shipped", "completed")

#: Page-size rules: storefront search defaults to 12, the catalog listing to 16;
#: both accept 1..60.
SEARCH_DEFAULT_LIMIT = 12
LISTING_DEFAULT_LIMIT = 16
MAX_PAGE_LIMIT = 60

PRODUCT_COLUMNS = [
    "id", "product_id", "name", "brand", "category", "gender", "quantity", "cost_price", "sell_price",
    "original_price", "image", "recommended", "popularity_score", "popular", "created_at", "updated_at",
]

STOREFRONT_COLUMNS = [
    "id", "product_id", "name", "brand", "category", "gender", "price", "original_price", "discount_percent",
    "image", "popularity_score", "created_at", "stock",
]

BEST_SELLER_COLUMNS = [
    "id", "product_id", "name", "sell_price", "image", "recommended", "quantity", "updated_at", "sold_in_range",
]


# --------------------------------------------------------------------------- predicates


def _blank(value: str | None) -> bool:
    return value is None or value.strip() == ""


def _parse_bound(value) -> float | None:
    """A price bound as the caller typed it; unparsable bounds mean no bound."""
    if value is None:
        return None
    if isinstance(value, (int, float)):
        return value
    try:
        number = float(str(value).strip())
    except ValueError:
        return None
    return None if math.isnan(number) else number


def _flag(value) -> bool | None:
    if isinstance(value, bool) or value is None:
        return value
    text = str(value).strip()
    return {"true": True, "false": False}.get(text)


def text_match(q: Column) -> Column:
    """Products whose name, brand or category contains ``q`` ignoring case.

    ``q`` is trimmed of white space; a blank ``q`` matches everything.
    """
    pattern = like_pattern(trim_ws(q))
    hit = contains_text("name", pattern) | contains_text("brand", pattern) | contains_text("category", pattern)
    return is_blank(q) | hit


def catalog_predicate(
    q: str | None = None,
    brand: str | None = None,
    category: str | None = None,
    gender: str | None = None,
    brands: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
    genders: Sequence[str] | None = None,
    min_price=None,
    max_price=None,
    recommended=None,
    popular=None,
    in_stock: bool = False,
) -> Column:
    """AND of every catalog predicate that is switched on.

    ``q`` is a case-insensitive substring pattern on name, brand or category
    (``%`` and ``_`` are wildcards, backslash escapes); ``brand``,
    ``category`` and ``gender`` are exact, case-sensitive matches after
    trimming the argument, blank meaning no filter; the list arguments are
    exact membership, empty meaning no filter; price bounds are inclusive on
    ``sell_price``; ``recommended`` and ``popular`` are three-way flags;
    ``in_stock`` keeps ``quantity > 0``.  A NULL column fails any equality or
    membership test.
    """
    cond: Column = F.lit(True)
    if not _blank(q):
        cond = cond & text_match(F.lit(q))
    for column, value in (("brand", brand), ("category", category), ("gender", gender)):
        if not _blank(value):
            cond = cond & (F.col(column) == F.lit(value.strip()))
    for column, values in (("brand", brands), ("category", categories), ("gender", genders)):
        if values:
            cond = cond & F.col(column).isin(list(values))
    low, high = _parse_bound(min_price), _parse_bound(max_price)
    if low is not None:
        cond = cond & (F.col("sell_price") >= F.lit(low))
    if high is not None:
        cond = cond & (F.col("sell_price") <= F.lit(high))
    for column, value in (("recommended", recommended), ("popular", popular)):
        flag = _flag(value)
        if flag is not None:
            cond = cond & (F.col(column) == F.lit(flag))
    if in_stock:
        cond = cond & (F.col("quantity") > 0)
    return cond


def filter_products(products: DataFrame, **filters) -> DataFrame:
    """Unpaged selection of products by any combination of catalog predicates."""
    return products.where(catalog_predicate(**filters)).select(*PRODUCT_COLUMNS)


# --------------------------------------------------------------------------- projections


def discount_percent(original: Column, sell: Column) -> Column:
    """``floor((original - sell) * 100 / original)`` in exact arithmetic.

    Zero unless the original price is above both the sell price and zero.
    The division is an integer division on cents, so 100 -> 71 gives 29
    (floating point gives 28).
    """
    orig_cents = (original * 100).cast("bigint")
    numerator = ((original - sell) * 100).cast("bigint") * 100
    quotient = (numerator - F.pmod(numerator, orig_cents)) / orig_cents
    return F.when((original > sell) & (original > 0), quotient.cast("bigint")).otherwise(F.lit(0).cast("bigint"))


def iso_utc(ts: Column) -> Column:
    """A timestamp as ``yyyy-MM-ddTHH:mm:ssZ`` text (session time zone must be UTC)."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss'Z'")


def storefront_columns(found: Column | None = None) -> list[Column]:
    """Storefront expressions over products columns.

    With ``found`` given, the computed columns are NULL where it is false
    (for lookups that found nothing).
    """

    def guard(c: Column) -> Column:
        return c if found is None else F.when(found, c)

    return [
        F.col("id"),
        F.col("product_id"),
        F.col("name"),
        F.col("brand"),
        F.col("category"),
        F.col("gender"),
        F.col("sell_price").alias("price"),
        F.col("original_price"),
        guard(discount_percent(F.col("original_price"), F.col("sell_price"))).alias("discount_percent"),
        guard(F.coalesce(F.col("image"), F.lit(""))).alias("image"),
        F.col("popularity_score"),
        iso_utc(F.col("created_at")).alias("created_at"),
        F.col("quantity").alias("stock"),
    ]


def storefront_view(products: DataFrame) -> DataFrame:
    """Storefront projection: price, discount percent, image fallback, ISO time, stock."""
    return products.select(*storefront_columns())


def inventory_extract(products: DataFrame) -> DataFrame:
    """Back-office extract: every products column except the popularity score."""
    return products.select(*[c for c in PRODUCT_COLUMNS if c != "popularity_score"])


# --------------------------------------------------------------------------- paging


def page_limit(limit, default: int) -> int:
    """Page size: a value outside 1..60 (or not a number) falls back to ``default``."""
    try:
        value = int(limit)
    except (TypeError, ValueError):
        return default
    return value if 1 <= value <= MAX_PAGE_LIMIT else default


def page_number(page) -> int:
    try:
        value = int(page)
    except (TypeError, ValueError):
        return 1
    return max(value, 1)


def search_order(sort: str | None) -> list[Column]:
    """Storefront sort: sort name ignores case; every order ends with id descending."""
    key = (sort or "").lower()
    recent = [F.col("updated_at").desc_nulls_first(), F.col("id").desc()]
    if key == "price_asc":
        return [F.col("sell_price").asc(), *recent]
    if key == "price_desc":
        return [F.col("sell_price").desc(), *recent]
    if key == "name":
        return [F.col("name").asc(), *recent]
    return recent


def listing_order(sort: str | None) -> list[Column]:
    """Catalog listing sort: sort name is case-sensitive; ends with id descending."""
    if sort == "newest":
        return [F.col("created_at").desc_nulls_first(), F.col("id").desc()]
    if sort == "price_asc":
        return [F.col("sell_price").asc(), F.col("id").desc()]
    if sort == "price_desc":
        return [F.col("sell_price").desc(), F.col("id").desc()]
    return [F.col("popularity_score").desc(), F.col("id").desc()]


def search_total(products: DataFrame, limit=SEARCH_DEFAULT_LIMIT, **filters) -> DataFrame:
    """One row: how many products match a storefront search and how many pages that makes."""
    size = page_limit(limit, SEARCH_DEFAULT_LIMIT)
    total = products.where(catalog_predicate(**filters)).agg(F.count(F.lit(1)).alias("total"))
    return total.select(
        F.col("total").cast("bigint").alias("total"),
        F.ceil(F.col("total") / F.lit(size)).cast("bigint").alias("total_pages"),
    )


def search_products(
    products: DataFrame,
    q: str | None = None,
    brand: str | None = None,
    category: str | None = None,
    gender: str | None = None,
    min_price=None,
    max_price=None,
    recommended=None,
    popular=None,
    sort: str | None = "new",
    page=1,
    limit=SEARCH_DEFAULT_LIMIT,
) -> DataFrame:
    """Storefront search: one page of matches with its position, total and page count.

    The total is the true number of matches even past the last page, where the
    page itself is empty (:func:`search_total` gives it as a one-row table).
    """
    size = page_limit(limit, SEARCH_DEFAULT_LIMIT)
    number = page_number(page)
    filters = dict(q=q, brand=brand, category=category, gender=gender, min_price=min_price,
                   max_price=max_price, recommended=recommended, popular=popular)
    matches = products.where(catalog_predicate(**filters))
    total = matches.count()
    pages = -(-total // size)
    rows = top_rows(matches, search_order(sort), size, out="position", offset=(number - 1) * size)
    columns = [c for c in PRODUCT_COLUMNS if c != "popularity_score"]
    return rows.select(
        F.col("position").cast("bigint").alias("position"),
        *[F.coalesce(F.col(c), F.lit("")).alias(c) if c == "image" else F.col(c) for c in columns],
        F.lit(total).cast("bigint").alias("total"),
        F.lit(pages).cast("bigint").alias("total_pages"),
    )


def list_products(
    products: DataFrame,
    q: str | None = None,
    categories: Sequence[str] | None = None,
    genders: Sequence[str] | None = None,
    brands: Sequence[str] | None = None,
    price_min=None,
    price_max=None,
    in_stock: bool = False,
    sort: str | None = "popularity",
    page=1,
    limit=LISTING_DEFAULT_LIMIT,
) -> DataFrame:
    """Catalog listing: multi-value filters, storefront view, sort and one page, with the total."""
    size = page_limit(limit, LISTING_DEFAULT_LIMIT)
    number = page_number(page)
    matches = products.where(
        catalog_predicate(q=q, categories=categories, genders=genders, brands=brands,
                          min_price=price_min, max_price=price_max, in_stock=in_stock)
    )
    total = matches.count()
    rows = top_rows(matches, listing_order(sort), size, out="position", offset=(number - 1) * size)
    return rows.select(
        F.col("position").cast("bigint").alias("position"),
        *storefront_columns(),
        F.lit(total).cast("bigint").alias("total"),
    )


def facet_counts(
    products: DataFrame,
    q: str | None = None,
    categories: Sequence[str] | None = None,
    genders: Sequence[str] | None = None,
    brands: Sequence[str] | None = None,
    price_min=None,
    price_max=None,
    in_stock: bool = False,
) -> DataFrame:
    """Counts of matching products per category, brand and gender value.

    Every filter applies to every facet, a facet's own list included.  NULL
    and '' values are left out; values are compared exactly as stored.
    ``position`` ranks values within a facet by count, then name.
    """
    matches = products.where(
        catalog_predicate(q=q, categories=categories, genders=genders, brands=brands,
                          min_price=price_min, max_price=price_max, in_stock=in_stock)
    )
    long = matches.select(
        F.explode(
            F.array(
                F.struct(F.lit("category").alias("facet"), F.col("category").alias("name")),
                F.struct(F.lit("brand").alias("facet"), F.col("brand").alias("name")),
                F.struct(F.lit("gender").alias("facet"), F.col("gender").alias("name")),
            )
        ).alias("f")
    ).select("f.facet", "f.name")
    counts = long.where(F.col("name").isNotNull() & (F.col("name") != "")).groupBy("facet", "name").agg(
        F.count(F.lit(1)).alias("count")
    )
    # Distinct facet values are few (one row per brand, category or gender
    # value); ranking them is a window partitioned by facet.
    rank = F.row_number().over(Window.partitionBy("facet").orderBy(F.col("count").desc(), F.col("name").asc()))
    return counts.select("facet", "name", F.col("count").cast("bigint"), rank.cast("bigint").alias("position"))


def price_range(
    products: DataFrame,
    q: str | None = None,
    categories: Sequence[str] | None = None,
    genders: Sequence[str] | None = None,
    brands: Sequence[str] | None = None,
    price_min=None,
    price_max=None,
    in_stock: bool = False,
) -> DataFrame:
    """One row: lowest and highest sell price among matches (NULLs when none match)."""
    matches = products.where(
        catalog_predicate(q=q, categories=categories, genders=genders, brands=brands,
                          min_price=price_min, max_price=price_max, in_stock=in_stock)
    )
    return matches.agg(F.min("sell_price").alias("min_price"), F.max("sell_price").alias("max_price"))


def recommended_products(products: DataFrame, limit: int = 0) -> DataFrame:
    """Products flagged recommended, latest update first (NULL first); limit <= 0 keeps all."""
    order = [F.col("updated_at").desc_nulls_first(), F.col("id").desc()]
    rows = top_rows(products.where(F.col("recommended")), order, limit, out="position")
    return rows.select(
        F.col("position").cast("bigint"), "id", "product_id", "name", "quantity", "cost_price", "sell_price",
        "image", "recommended", "created_at", "updated_at",
    )


def curated_popular(products: DataFrame, limit: int = 12) -> DataFrame:
    """Hand-picked popular products in best-seller shape, with zero units."""
    order = [F.col("updated_at").desc_nulls_first(), F.col("id").desc()]
    rows = top_rows(products.where(F.col("popular")), order, limit, out="rank")
    return rows.select(
        F.col("rank").cast("bigint"),
        *[F.lit(0).cast("bigint").alias(c) if c == "sold_in_range" else F.col(c) for c in BEST_SELLER_COLUMNS],
    )


# --------------------------------------------------------------------------- sales figures


def as_datetime(value) -> datetime:
    if isinstance(value, datetime):
        return value
    return datetime.fromisoformat(str(value))


def counted_lines(web_orders: DataFrame, order_lines: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Order lines of paid, shipped or completed orders created since ``as_of - days``.

    There is no upper time bound: orders stamped after ``as_of`` count.  The
    order filter reaches the Parquet scan; the (much smaller) set of matching
    order ids is joined to the lines, and Spark's adaptive execution
    broadcasts it when its measured size is under the broadcast threshold.
    """
    cutoff = as_datetime(as_of) - timedelta(days=days)
    orders = web_orders.where(
        F.col("status").isin(*SOLD_STATUSES) & (F.col("created_at") >= F.lit(cutoff))
    ).select(F.col("id").alias("order_id"))
    return order_lines.select("order_id", "product_id", "quantity").join(orders, "order_id", "left_semi")


def units_sold(web_orders: DataFrame, order_lines: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Units per SKU in paid, shipped or completed orders created since ``as_of - days``."""
    lines = counted_lines(web_orders, order_lines, as_of, days)
    return lines.groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("units"))


def best_seller_order() -> list[Column]:
    """Units descending, then latest update (NULL first), then id descending."""
    return [F.col("sold_in_range").desc(), F.col("updated_at").desc_nulls_first(), F.col("id").desc()]


def rank_best_sellers(products: DataFrame, units: DataFrame, limit: int = 12) -> DataFrame:
    """Rank the whole catalog by units (0 when unsold), then latest update, then id."""
    scored = products.select(*[c for c in BEST_SELLER_COLUMNS if c != "sold_in_range"]).join(
        units.select("product_id", F.col("units").alias("sold_in_range")), "product_id", "left"
    ).withColumn("sold_in_range", F.coalesce(F.col("sold_in_range"), F.lit(0)).cast("bigint"))
    rows = top_rows(scored, best_seller_order(), limit, out="rank")
    return rows.select(F.col("rank").cast("bigint"), *BEST_SELLER_COLUMNS)


def best_sellers(
    products: DataFrame, web_orders: DataFrame, order_lines: DataFrame, as_of, days: int = 30, limit: int = 12
) -> DataFrame:
    """Best sellers: every product ranked by units sold since ``as_of - days``.

    Units are summed per SKU before the join to products (one row per SKU
    crosses the shuffle, however skewed the lines are), and the ranking is a
    bounded top-k unless ``limit <= 0`` asks for the whole catalog.
    """
    return rank_best_sellers(products, units_sold(web_orders, order_lines, as_of, days), limit)


def lookup_products(products: DataFrame, keys: DataFrame) -> DataFrame:
    """Resolve lookup keys that are either a SKU or a numeric id written in decimal.

    ``keys`` has ``seq`` and ``key``.  Each product offers two candidate
    keys, its SKU (kind 0, preferred) and its id as text (kind 1); one
    equi-join on the key and a pick of the best candidate per request avoid
    an OR join.  When several products tie, the lowest id answers.
    """
    candidates = products.select(
        F.struct(*[F.col(c) for c in PRODUCT_COLUMNS]).alias("__p"),
        F.posexplode(F.array(F.col("product_id"), F.col("id").cast("string"))).alias("__kind", "__key"),
    )
    joined = keys.select("seq", "key").join(candidates, F.col("key") == F.col("__key"), "left")
    best = joined.groupBy("seq", "key").agg(
        F.min_by(F.col("__p"), F.struct(F.col("__kind"), F.col("__p.id"))).alias("__p")
    )
    flat = best.select("seq", "key", F.col("__p.*"))
    found = F.col("product_id").isNotNull()
    return flat.select("seq", "key", found.alias("found"), *storefront_columns(found))
