"""Catalog maintenance: the product upload feed and logged product edits.

Every change is applied as if requests ran one at a time in ``seq`` order
(see :mod:`bazaar.operators.changes`).  Each operator returns the new
products table; the ``*_outcomes`` functions give one outcome per request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions import json_body as jb
from bazaar.functions.text import parse_form_decimal, parse_form_int
from bazaar.operators import changes
from bazaar.operators.catalog import PRODUCT_COLUMNS
from bazaar.operators.codes import next_id_base
from bazaar.operators.numbering import number_rows

FEED_TEXT_COLUMNS = ["product_id", "name", "brand", "category", "gender"]
FEED_VALUE_COLUMNS = ["name", "brand", "category", "gender", "quantity", "cost_price", "sell_price",
                      "original_price", "recommended"]
EDIT_FIELDS = {"name": jb.STRING, "quantity": jb.INTEGER, "cost_price": jb.NUMBER, "sell_price": jb.NUMBER,
               "recommended": jb.BOOLEAN}


def clean_product_feed(feed: DataFrame) -> DataFrame:
    """Type the all-text upload feed the way the shop's form handler reads it.

    Text fields stay as typed (no trimming).  A bad quantity, cost or sell
    price reads as 0; a bad or empty original price as NULL; only the exact
    text ``true`` sets ``recommended``.
    """
    return feed.select(
        "seq",
        "received_at",
        *FEED_TEXT_COLUMNS,
        parse_form_int("quantity").alias("quantity"),
        F.coalesce(parse_form_decimal("cost_price"), F.lit(0).cast("decimal(12,2)")).alias("cost_price"),
        F.coalesce(parse_form_decimal("sell_price"), F.lit(0).cast("decimal(12,2)")).alias("sell_price"),
        parse_form_decimal("original_price").alias("original_price"),
        (F.col("recommended") == F.lit("true")).alias("recommended"),
        "image",
    )


def _feed_per_sku(cleaned: DataFrame) -> DataFrame:
    """Per SKU: the last row's values, the last non-NULL image, first and last arrival."""
    last = F.max_by(F.struct(*[F.col(c) for c in FEED_VALUE_COLUMNS], F.col("received_at")), F.col("seq"))
    return cleaned.groupBy("product_id").agg(
        last.alias("__last"),
        F.max_by("image", F.when(F.col("image").isNotNull(), F.col("seq"))).alias("__image"),
        F.min_by("received_at", F.col("seq")).alias("__first_at"),
        F.min("seq").alias("__first_seq"),
    )


def upsert_products(products: DataFrame, feed: DataFrame) -> DataFrame:
    """Load the upload feed into the catalog: overwrite existing SKUs, insert new ones.

    For a SKU in the catalog the last feed row overwrites name, brand,
    category, gender, quantity, prices (a NULL original price overwrites)
    and ``recommended``; the image changes only to a non-NULL one;
    ``updated_at`` becomes that row's arrival.  id, created_at, popular and
    popularity_score stay.  A new SKU gets an id above every existing id (in
    order of its first feed row), created_at from its first row, popular
    false and popularity score 0.
    """
    per_sku = _feed_per_sku(clean_product_feed(feed))
    merged = products.join(per_sku, "product_id", "full_outer")
    in_feed = F.col("__first_seq").isNotNull()
    existing = F.col("id").isNotNull()

    new_skus = merged.where(~existing).select("product_id", "__first_seq")
    numbered = number_rows(new_skus, [F.col("__first_seq").asc(), F.col("product_id").asc()], "__n")
    id_base = next_id_base(products)
    merged = merged.join(numbered.select("product_id", "__n"), "product_id", "left")

    def take(c: str):
        return F.when(in_feed, F.col(f"__last.{c}")).otherwise(F.col(c))

    out = {
        "id": F.when(existing, F.col("id")).otherwise(F.col("__n") + F.lit(id_base)),
        "product_id": F.col("product_id"),
        **{c: take(c) for c in FEED_VALUE_COLUMNS},
        "image": F.when(F.col("__image").isNotNull(), F.col("__image")).otherwise(F.col("image")),
        "popularity_score": F.when(existing, F.col("popularity_score")).otherwise(F.lit(0)),
        "popular": F.when(existing, F.col("popular")).otherwise(F.lit(False)),
        "created_at": F.when(existing, F.col("created_at")).otherwise(F.col("__first_at")),
        "updated_at": F.when(in_feed, F.col("__last.received_at")).otherwise(F.col("updated_at")),
    }
    schema = {f.name: f.dataType for f in products.schema.fields}
    return merged.select(*[out[c].cast(schema[c]).alias(c) for c in PRODUCT_COLUMNS])


def upsert_outcomes(products: DataFrame, feed: DataFrame) -> DataFrame:
    """One outcome per feed row: ``inserted`` (first row of a new SKU) or ``updated``."""
    first = feed.groupBy("product_id").agg(F.min("seq").alias("__first_seq"))
    known = products.select("product_id").distinct().withColumn("__known", F.lit(True))
    rows = feed.select("seq", "product_id").join(first, "product_id").join(known, "product_id", "left")
    inserted = F.col("__known").isNull() & (F.col("seq") == F.col("__first_seq"))
    return rows.select("seq", F.when(inserted, "inserted").otherwise("updated").alias("outcome"))


def _decoded(requests: DataFrame, fields: dict[str, str]) -> DataFrame:
    return jb.decoded(requests, fields).select("seq", "received_at", "path_key", "b")


def _apply_edits(products: DataFrame, requests: DataFrame, fields: dict[str, str]) -> DataFrame:
    columns = list(fields) + ["updated_at"]
    edits = _decoded(requests, fields).where(F.col("b.ok")).select(
        F.col("path_key").alias("product_id"), "seq", *[F.col(f"b.{c}").alias(c) for c in fields],
        F.col("received_at").alias("updated_at"),
    )
    last = changes.latest_per_key(edits, "product_id", columns)
    return changes.apply_overwrites(products, last, "product_id", columns)


def _edit_outcomes(products: DataFrame, requests: DataFrame, fields: dict[str, str]) -> DataFrame:
    checked = changes.key_exists(_decoded(requests, fields), "path_key", products, "product_id")
    return changes.outcomes(checked, F.col("b.ok"), F.col("__exists"))


def update_products(products: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply product edits: name, quantity, cost and sell price, recommended; updated_at."""
    return _apply_edits(products, requests, EDIT_FIELDS)


def update_product_outcomes(products: DataFrame, requests: DataFrame) -> DataFrame:
    return _edit_outcomes(products, requests, EDIT_FIELDS)


def set_quantities(products: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply stock counts: the last accepted count sets the catalog quantity (negatives too)."""
    return _apply_edits(products, requests, {"quantity": jb.INTEGER})


def set_quantity_outcomes(products: DataFrame, requests: DataFrame) -> DataFrame:
    return _edit_outcomes(products, requests, {"quantity": jb.INTEGER})


def set_flag(products: DataFrame, requests: DataFrame, flag: str) -> DataFrame:
    """Apply changes of the ``recommended`` or ``popular`` flag; updated_at always moves."""
    if flag not in ("recommended", "popular"):
        raise ValueError(f"unknown flag {flag!r}")
    return _apply_edits(products, requests, {flag: jb.BOOLEAN})


def set_flag_outcomes(products: DataFrame, requests: DataFrame, flag: str) -> DataFrame:
    return _edit_outcomes(products, requests, {flag: jb.BOOLEAN})


def delete_products(products: DataFrame, requests: DataFrame) -> DataFrame:
    """Remove products whose SKU is named by a delete request; no other table changes."""
    keys = requests.select(F.col("path_key").alias("product_id")).where(F.col("product_id").isNotNull())
    return products.join(keys, "product_id", "left_anti").select(*products.columns)


def delete_product_outcomes(products: DataFrame, requests: DataFrame) -> DataFrame:
    checked = changes.key_exists(requests, "path_key", products, "product_id")
    return changes.outcomes(checked, F.lit(True), F.col("__exists"))
