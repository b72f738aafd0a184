"""Decoding the raw request log into typed change rows, quarantining what the shop would reject.

Each route that changes data has a body layout and a key rule.  Decoding a
request yields its kind, its key, a status (``ok``, ``invalid_key`` or
``invalid_body``) and the typed body fields as a JSON object, so every route
fits one table and a rejected request keeps its raw body for inspection.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.functions import json_body as jb
from bazaar.functions.text import trim_ws
from bazaar.operators import maintenance, orders, people, pos
from bazaar.sources.requests import INTEGER_KEY


@dataclass(frozen=True)
class RouteSpec:
    """How one route's requests are read: its change kind, key rule and body fields."""

    kind: str
    method: str
    routes: tuple[str, ...]
    key: str  # "sku", "order_id", "code", "trimmed_code" or "none"
    fields: dict


ROUTES: tuple[RouteSpec, ...] = (
    RouteSpec("product_edit", "PUT", ("/admin/products/:product_id",), "code", maintenance.EDIT_FIELDS),
    RouteSpec("stock_count", "PATCH", ("/admin/products/:product_id/quantity",), "code", {"quantity": jb.INTEGER}),
    RouteSpec("recommended_flag", "PATCH", ("/admin/products/:product_id/recommended",), "code",
              {"recommended": jb.BOOLEAN}),
    RouteSpec("popular_flag", "PATCH", ("/admin/products/:product_id/popular",), "code", {"popular": jb.BOOLEAN}),
    RouteSpec("product_delete", "DELETE", ("/admin/products/:product_id",), "code", {}),
    RouteSpec("order_patch", "PUT", ("/orders/:order_id", "/admin/orders/:order_id"), "order_id", orders.PATCH_FIELDS),
    RouteSpec("order_delete", "DELETE", ("/orders/:order_id", "/admin/orders/:order_id"), "order_id", {}),
    RouteSpec("sale_correction", "PUT", ("/sales/:sale_id",), "code", pos.CORRECTION_FIELDS),
    RouteSpec("sale_delete", "DELETE", ("/sales/:sale_id",), "code", {}),
    RouteSpec("customer_signup", "POST", ("/customers",), "none", people.SIGNUP_FIELDS),
    RouteSpec("customer_edit", "PUT", ("/customers/:customer_id", "/admin/customers/:customer_id"), "code",
              people.CUSTOMER_EDIT_FIELDS),
    RouteSpec("employee_signup", "POST", ("/admin/Next_EmployeeID",), "none", people.NEW_EMPLOYEE_FIELDS),
    RouteSpec("employee_edit", "PUT", ("/admin/Employee/:emp_id",), "code", people.EMPLOYEE_EDIT_FIELDS),
)

#: Body fields that are never carried into decoded rows.
SECRET_FIELDS = {"password"}


def _key(spec: RouteSpec):
    path = F.col("path_key")
    if spec.key == "order_id":
        return F.when(path.rlike(INTEGER_KEY), path), path.rlike(INTEGER_KEY) & path.try_cast("bigint").isNotNull()
    if spec.key == "trimmed_code":
        trimmed = trim_ws(path)
        return trimmed, trimmed != ""
    if spec.key == "none":
        return F.lit(None).cast("string"), F.lit(True)
    return path, path.isNotNull()


def without_secrets(body: Column) -> Column:
    """``body`` up to the first secret field, whatever its value looks like.

    A rejected body may be cut off or wrongly typed, so there is no telling where
    the value ends.  Escapes can spell a field's name in other ways; a body that
    has any is withheld whole.
    """
    names = "|".join(sorted(SECRET_FIELDS))
    cut = F.regexp_replace(body, rf'(?is)"\s*({names})\s*".*', '"$1": (removed)')
    return F.when(body.contains("\\u"), F.lit("(removed)")).otherwise(cut)


def decode_route(requests: DataFrame, spec: RouteSpec) -> DataFrame:
    """Typed rows of one route: seq, received_at, kind, key, status, fields (JSON), rejected_body."""
    rows = requests.where((F.col("method") == spec.method) & F.col("route").isin(list(spec.routes)))
    key, key_ok = _key(spec)
    if spec.fields:
        rows = jb.decoded(rows, spec.fields, out="__b")
        kept = [name for name in spec.fields if name not in SECRET_FIELDS]
        fields = F.to_json(F.struct(*[F.col(f"__b.{name}").alias(name) for name in kept]), {"ignoreNullFields": "false"})
        body_ok = F.col("__b.ok")
    else:
        fields = F.lit(None).cast("string")
        body_ok = F.lit(True)
    status = F.when(~key_ok, F.lit("invalid_key")).when(~body_ok, F.lit("invalid_body")).otherwise(F.lit("ok"))
    return rows.select(
        "seq", "received_at", F.lit(spec.kind).alias("kind"), key.alias("key"), status.alias("status"),
        F.when(status == "ok", fields).alias("fields"),
        # Any route may be sent a secret, whether it expects one or not.
        F.when(status != "ok", without_secrets(F.col("body"))).alias("rejected_body"),
    )


def decode_request_log(api_requests: DataFrame) -> DataFrame:
    """Every distinct change request of the log, decoded per route, rejects quarantined.

    Requests of the same ``seq`` are one delivery; reads (lookups, listings,
    searches) are not changes and are left out.
    """
    changes = F.lit(False)
    for spec in ROUTES:
        changes = changes | ((F.col("method") == spec.method) & F.col("route").isin(list(spec.routes)))
    distinct = api_requests.where(changes).dropDuplicates(["seq"])
    parts = [decode_route(distinct, spec) for spec in ROUTES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
