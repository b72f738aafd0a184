"""Web orders: cart validation and pricing, checkout, history, lookups and changes.

Carts are checkout requests (``seq``, ``received_at``, ``user_id``,
``payment_method``, ``items``).  Each cart is judged whole against the
catalog quantity; accepted carts become pending orders with priced lines and
deduct the separate stock table without any floor.  All carts share one
explode, one catalog join and one aggregate by cart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions import json_body as jb
from bazaar.functions.query_string import query_int, query_param
from bazaar.operators import changes
from bazaar.operators.codes import next_id_base
from bazaar.operators.numbering import number_rows, rows_between
from bazaar.operators.stock_fold import opening_balances
from bazaar.operators.timeline import as_changes
from bazaar.session import checkpoint_dir
from bazaar.sources.requests import integer_key

# Payment links and texts the shop shows for each method.  The PromptPay QR
# path takes the order id; the PromptPay caption and the card gateway link take
# the order id and then the total printed with two decimals.
PROMPTPAY_QR_TEMPLATE = "/api/orders/%d/promptpay-qr.png"
PROMPTPAY_PAYLOAD_TEMPLATE = "PromptPay สำหรับออเดอร์ #%d ยอดชำระ %s บาท"
CARD_URL_TEMPLATE = "https://example-gateway.test/pay?order_id=%d&amount=%s"

ORDER_COLUMNS = ["id", "user_id", "total", "status", "payment_method", "payment_status", "payment_ref",
                 "created_at", "updated_at"]
ITEM_FIELDS = ["id", "product_id", "name", "price", "quantity", "variant"]
PATCH_FIELDS = {"status": jb.OPT_STRING, "payment_status": jb.OPT_STRING, "payment_ref": jb.OPT_STRING}

DEFAULT_ORDER_PAGE = 20


# --------------------------------------------------------------------------- carts


def distinct_carts(carts: DataFrame) -> DataFrame:
    """One row per ``seq`` (a cart delivered twice is two identical rows)."""
    return carts.dropDuplicates(["seq"])


def catalog_lookup(products: DataFrame) -> DataFrame:
    """One catalog row per SKU (the lowest id if a SKU repeats): quantity, name, price."""
    row = F.struct("quantity", "name", "sell_price")
    best = products.groupBy("product_id").agg(F.min_by(row, F.col("id")).alias("c"))
    return best.select(
        F.col("product_id").alias("__sku"),
        F.col("c.quantity").alias("__stock"),
        F.col("c.name").alias("__name"),
        F.col("c.sell_price").alias("__price"),
    )


def cart_lines(carts: DataFrame) -> DataFrame:
    """One row per cart line: ``seq``, ``line`` (0-based), SKU, quantity, variant."""
    exploded = carts.select("seq", F.posexplode("items").alias("line", "item"))
    return exploded.select(
        "seq",
        F.col("line").cast("bigint").alias("line"),
        F.col("item.product_id").alias("product_id"),
        F.col("item.quantity").alias("quantity"),
        F.col("item.variant").alias("variant"),
    )


def judge_carts(
    carts: DataFrame, products: DataFrame | None = None, catalog_lines: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Judge each distinct cart; returns ``(verdicts, lines)``.

    ``verdicts``: ``seq``, ``received_at``, ``user_id``, ``payment_method``,
    ``outcome`` and, for ``insufficient_stock``, ``product_id``,
    ``stock_left``, ``request_qty``.  ``lines``: every line of every distinct
    cart with the catalog's name and price joined on.  Pass
    ``catalog_lines`` (cart lines already carrying ``__sku``, ``__stock``,
    ``__name``, ``__price``) to judge against another catalog state, such as
    the catalog as it stood when each cart arrived.
    """
    if catalog_lines is None:
        catalog = catalog_lookup(products)
        in_catalog = lambda lines: lines.join(catalog, F.col("product_id") == F.col("__sku"), "left")
        lines = in_catalog(cart_lines(distinct_carts(carts)))
        # Copies of a cart fail alike, so carts need not be brought together to find the lines that fail.
        delivered = in_catalog(cart_lines(carts))
    else:
        lines = delivered = catalog_lines
    sku = F.coalesce(F.col("product_id"), F.lit(""))
    qty = F.coalesce(F.col("quantity"), F.lit(0))
    reason = (
        F.when((sku == "") | (qty <= 0), F.lit("invalid_item"))
        .when(F.col("__sku").isNull(), F.lit("product_not_found"))
        .when(F.col("__stock") < qty, F.lit("insufficient_stock"))
    )
    failing = delivered.withColumn("__reason", reason).where(F.col("__reason").isNotNull())
    failure = F.struct(
        F.col("__reason").alias("reason"), F.col("product_id"), F.col("__stock").alias("stock_left"),
        F.col("quantity").alias("request_qty"),
    )
    first = failing.groupBy("seq").agg(F.min_by(failure, F.col("line")).alias("f"))
    user = F.col("user_id")
    empty = F.col("items").isNull() | (F.size("items") == 0)
    heads = distinct_carts(carts.select("seq", "received_at", "user_id", "payment_method", empty.alias("__empty")))
    joined = heads.join(first, "seq", "left")
    outcome = (
        F.when(user.isNull() | (user == ""), F.lit("missing_user"))
        .when(F.col("__empty"), F.lit("empty_cart"))
        .when(F.col("f.reason").isNotNull(), F.col("f.reason"))
        .otherwise(F.lit("accepted"))
    )
    short = outcome == F.lit("insufficient_stock")
    verdicts = joined.select(
        "seq", "received_at", "user_id", "payment_method",
        outcome.alias("outcome"),
        F.when(short, F.col("f.product_id")).alias("product_id"),
        F.when(short, F.col("f.stock_left")).cast("bigint").alias("stock_left"),
        F.when(short, F.col("f.request_qty")).cast("bigint").alias("request_qty"),
    )
    return verdicts, lines.withColumn("__reason", reason)


def validate_carts(carts: DataFrame, products: DataFrame) -> DataFrame:
    """One verdict per distinct cart: accepted or the first failure the shop reports."""
    verdicts, _ = judge_carts(carts, products)
    return verdicts.select("seq", "outcome", "product_id", "stock_left", "request_qty")


def accepted_lines(
    carts: DataFrame, products: DataFrame | None = None, catalog_lines: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """``(accepted_verdicts, priced_lines)`` for the accepted carts."""
    return priced_accepted(*judge_carts(carts, products, catalog_lines))


def priced_accepted(verdicts: DataFrame, judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted verdicts and their lines priced from the catalog values joined by :func:`judge_carts`."""
    accepted = verdicts.where(F.col("outcome") == "accepted")
    lines = judged.join(accepted.select("seq"), "seq", "left_semi").select(
        "seq", "line", "product_id",
        F.col("__name").alias("name"),
        F.col("__price").alias("price"),
        "quantity",
        F.when(F.col("variant") != "", F.col("variant")).alias("variant"),
        (F.col("__price") * F.col("quantity")).cast("decimal(12,2)").alias("line_total"),
    )
    return accepted, lines


def price_carts(carts: DataFrame, products: DataFrame) -> DataFrame:
    """Every line of accepted carts with the catalog's name and price and the totals.

    A cart's lines are few, so the cart total is a window partitioned by cart.
    """
    _, lines = accepted_lines(carts, products)
    total = F.sum("line_total").over(Window.partitionBy("seq")).cast("decimal(12,2)")
    return lines.withColumn("cart_total", total)


# --------------------------------------------------------------------------- payments


def payment_method_or_cod(method: Column) -> Column:
    """An empty (or missing) payment method means cash on delivery."""
    return F.when(method.isNull() | (method == ""), F.lit("COD")).otherwise(method)


def initial_payment_status(method: Column) -> Column:
    """``review`` for bank transfers (ignoring case), else ``pending``."""
    return F.when(F.upper(method) == "BANK_TRANSFER", F.lit("review")).otherwise(F.lit("pending"))


def route_payments(
    web_orders: DataFrame,
    qr_template: str = PROMPTPAY_QR_TEMPLATE,
    payload_template: str = PROMPTPAY_PAYLOAD_TEMPLATE,
    url_template: str = CARD_URL_TEMPLATE,
) -> DataFrame:
    """Each order's initial payment status and next payment action.

    Templates are printf-style: ``%d`` takes the order id and ``%s`` the total
    printed with exactly two decimals.
    """
    method = payment_method_or_cod(F.col("payment_method"))
    kind = F.upper(method)
    total_text = F.col("total").cast("decimal(12,2)").cast("string")
    next_type = (
        F.when(kind == "BANK_TRANSFER", F.lit("UPLOAD_SLIP"))
        .when(kind == "PROMPTPAY", F.lit("SHOW_PROMPTPAY"))
        .when(kind == "CARD", F.lit("REDIRECT_GATEWAY"))
        .otherwise(F.lit("NONE"))
    )
    return web_orders.select(
        "id",
        method.alias("method"),
        initial_payment_status(method).alias("payment_status_initial"),
        next_type.alias("next_type"),
        F.when(kind == "CARD", F.format_string(url_template, F.col("id"), total_text)).alias("url"),
        F.when(kind == "PROMPTPAY", F.format_string(qr_template, F.col("id"))).alias("qr_image_url"),
        F.when(kind == "PROMPTPAY", F.format_string(payload_template, F.col("id"), total_text)).alias("payload_text"),
    )


# --------------------------------------------------------------------------- checkout


def place_orders(
    carts: DataFrame, products: DataFrame, web_orders: DataFrame, order_lines: DataFrame, stock: DataFrame
) -> dict[str, DataFrame]:
    """Checkout: accepted carts become pending orders with priced lines; stock is deducted.

    Returns ``placed`` (one row per accepted cart with its new ``order_id``),
    ``outcomes`` (one per cart), ``new_orders`` and ``new_lines`` (rows to
    append) and ``stock`` (the new stock table).  Order ids continue above
    the current maximum in ``seq`` order; line ids continue above theirs in
    (cart, line) order.  Rejected carts change nothing.
    """
    verdicts, judged = judge_carts(carts, products)
    # One decision per cart, pinned: orders, lines, stock and outcomes all derive
    # from the same verdicts even if a task is retried.
    checkpoint_dir(verdicts.sparkSession)
    verdicts = verdicts.checkpoint(eager=True)
    accepted, lines = priced_accepted(verdicts, judged)
    # Numbering saves the priced lines, so totals and stock read them from there.
    lines = number_rows(lines, [F.col("seq").asc(), F.col("line").asc()], "n")
    totals = lines.groupBy("seq").agg(
        F.sum("line_total").cast("decimal(12,2)").alias("total"), F.count(F.lit(1)).alias("line_count")
    )
    order_base = next_id_base(web_orders)
    numbered = number_rows(accepted.join(totals, "seq"), [F.col("seq").asc()], "n")
    method = payment_method_or_cod(F.col("payment_method"))
    placed = numbered.select(
        "seq",
        (F.col("n") + F.lit(order_base)).alias("order_id"),
        "user_id",
        "total",
        F.lit("pending").alias("status"),
        method.alias("payment_method"),
        initial_payment_status(method).alias("payment_status"),
        F.col("received_at").alias("created_at"),
        F.col("received_at").alias("updated_at"),
        F.col("line_count").cast("bigint").alias("line_count"),
    )
    new_orders = placed.select(
        F.col("order_id").alias("id"), "user_id", "total", "status", "payment_method", "payment_status",
        F.lit(None).cast("string").alias("payment_ref"), "created_at", "updated_at",
    )
    line_base = next_id_base(order_lines)
    new_lines = lines.join(placed.select("seq", "order_id"), "seq").select(
        (F.col("n") + F.lit(line_base)).alias("id"), "order_id", "product_id", "name", "price", "quantity", "variant"
    )
    received = accepted.select("seq", "received_at")
    new_stock = deduct_stock(stock, lines.join(received, "seq"))
    return {
        "placed": placed,
        "outcomes": verdicts.select("seq", "outcome"),
        "new_orders": new_orders,
        "new_lines": new_lines,
        "stock": new_stock,
    }


def deduct_stock(stock: DataFrame, lines: DataFrame) -> DataFrame:
    """Subtract accepted cart lines (``product_id``, ``quantity``, ``received_at``) from stock.

    No floor: balances may go negative.  ``updated_at`` moves to the arrival
    of the last cart naming the SKU.  Lines of SKUs without a stock row are
    ignored; no rows are added.  Lines are summed per SKU before the join, so
    a hot SKU costs one row after the partial aggregation.
    """
    used = lines.groupBy("product_id").agg(
        F.sum("quantity").alias("__used"), F.max("received_at").alias("__touched")
    )
    balances = opening_balances(stock)
    return balances.join(used, "product_id", "left").select(
        "product_id",
        (F.col("balance") - F.coalesce(F.col("__used"), F.lit(0))).cast("bigint").alias("quantity"),
        F.coalesce(F.col("__touched"), F.col("updated_at")).alias("updated_at"),
    )


def deduct_stock_for_carts(stock: DataFrame, carts: DataFrame, products: DataFrame) -> DataFrame:
    accepted, lines = accepted_lines(carts, products)
    return deduct_stock(stock, lines.join(accepted.select("seq", "received_at"), "seq"))


# --------------------------------------------------------------------------- reading orders


def order_history(web_orders: DataFrame, limit: int = DEFAULT_ORDER_PAGE, offset: int = 0) -> DataFrame:
    """Each user's orders, highest id first, skipping ``offset`` and keeping ``limit``.

    The ``row_number() <= offset + limit`` filter lets Spark keep only that
    many rows per user in each task before the shuffle, so a user with a
    huge share of all orders costs no more than any other.
    """
    if limit < 0 or offset < 0:
        raise ValueError("limit and offset must not be negative")
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.col("id").desc()))
    ranked = web_orders.withColumn("__rank", rank).where(F.col("__rank") <= offset + limit)
    kept = ranked.where(F.col("__rank") > offset)
    return kept.select("user_id", (F.col("__rank") - offset).cast("bigint").alias("position"), *ORDER_COLUMNS[:1],
                       *ORDER_COLUMNS[2:])


def nested_items(order_lines: DataFrame) -> DataFrame:
    """``order_id`` and ``items``: the order's lines as structs, ascending by line id."""
    item = F.struct(*[F.col(c) for c in ITEM_FIELDS])
    return order_lines.groupBy("order_id").agg(F.array_sort(F.collect_list(item)).alias("items"))


def order_details(web_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Every order with its lines nested (empty when it has none) and their count."""
    items = nested_items(order_lines)
    joined = web_orders.join(items, web_orders["id"] == items["order_id"], "left")
    empty = F.array().cast("array<struct<id:bigint,product_id:string,name:string,price:decimal(12,2),"
                           "quantity:bigint,variant:string>>")
    nested = F.coalesce(F.col("items"), empty)
    return joined.select(*[web_orders[c] for c in ORDER_COLUMNS], nested.alias("items"),
                         F.size(nested).cast("bigint").alias("line_count"))


def order_lookup(web_orders: DataFrame, order_lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Answer order lookups: ``invalid_key`` for non-integer keys, else found or not_found."""
    keyed = requests.select("seq", integer_key().alias("__id"), F.col("path_key"))
    matched = web_orders.select("id", "status", "total").join(keyed.select("__id").distinct(),
                                                              F.col("id") == F.col("__id"), "left_semi")
    items = nested_items(order_lines.join(matched.select(F.col("id").alias("order_id")), "order_id", "left_semi"))
    details = matched.join(items, matched["id"] == items["order_id"], "left").select(
        "id", "status", "total", F.coalesce(F.col("items"), F.array()).alias("items")
    )
    joined = keyed.join(details, keyed["__id"] == details["id"], "left")
    outcome = (
        F.when(F.col("__id").isNull(), F.lit("invalid_key"))
        .when(F.col("id").isNotNull(), F.lit("found"))
        .otherwise(F.lit("not_found"))
    )
    return joined.select("seq", outcome.alias("outcome"), "id", "status", "total",
                         F.col("items").cast(order_details_items_type()).alias("items"))


def order_details_items_type() -> str:
    return "array<struct<id:bigint,product_id:string,name:string,price:decimal(12,2),quantity:bigint,variant:string>>"


# --------------------------------------------------------------------------- changes


def _decoded_patches(requests: DataFrame) -> DataFrame:
    return jb.decoded(requests, PATCH_FIELDS).select("seq", "received_at", integer_key().alias("__id"), "b")


def _patch_verdict() -> Column:
    some = F.col("b.status").isNotNull() | F.col("b.payment_status").isNotNull() | F.col("b.payment_ref").isNotNull()
    return (
        F.when(~F.col("b.ok"), F.lit("invalid_body"))
        .when(~some, F.lit("no_fields"))
        .when(F.col("__id").isNull(), F.lit("invalid_key"))
    )


def patch_orders(web_orders: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply order patches: each supplied status, payment status or reference is set.

    Per column the last accepted request that supplied a value wins;
    ``updated_at`` is the arrival of the last accepted request.
    """
    decoded = _decoded_patches(requests).withColumn("__verdict", _patch_verdict())
    ok = decoded.where(F.col("__verdict").isNull()).select(
        F.col("__id").alias("id"), "seq", F.col("b.status").alias("status"),
        F.col("b.payment_status").alias("payment_status"), F.col("b.payment_ref").alias("payment_ref"),
        F.col("received_at").alias("updated_at"),
    )
    latest = changes.last_supplied_per_key(ok, "id", ["status", "payment_status", "payment_ref"], ["updated_at"])
    return changes.apply_patches(web_orders, latest, "id", ["status", "payment_status", "payment_ref"],
                                 always=["updated_at"])


def delete_orders(web_orders: DataFrame, requests: DataFrame) -> DataFrame:
    """Remove order headers named by valid delete requests (lines and stock stay)."""
    keys = requests.select(integer_key().alias("id")).where(F.col("id").isNotNull())
    return web_orders.join(keys, "id", "left_anti")


def order_changes(patches: DataFrame, deletes: DataFrame) -> DataFrame:
    """Patch and delete requests as changes to orders by id, for :mod:`bazaar.operators.timeline`."""
    columns = ["status", "payment_status", "payment_ref"]
    values = {c: F.col(f"b.{c}") for c in columns} | {"updated_at": F.col("received_at")}
    patched = as_changes(_decoded_patches(patches), F.col("__id"), "id", "change", _patch_verdict(), values)
    no_key = F.when(integer_key().isNull(), F.lit("invalid_key"))
    deleted = as_changes(deletes, integer_key(), "id", "delete", no_key)
    return patched.unionByName(deleted, allowMissingColumns=True)


# --------------------------------------------------------------------------- order-list replay


#: More orders than any shop has; larger limits and offsets mean the same and would overflow.
MAX_POSITION = 1 << 40


def order_list_requests(requests: DataFrame) -> DataFrame:
    """Typed order-list requests: ``seq``, ``limit``, ``offset``, ``user_id``, ``failed``."""
    limit = query_int("query", "limit", DEFAULT_ORDER_PAGE)
    offset = query_int("query", "offset", 0)
    parsed = requests.select(
        "seq",
        F.least(F.coalesce(limit, F.lit(0)), F.lit(MAX_POSITION)).alias("limit"),
        F.least(F.coalesce(offset, F.lit(0)), F.lit(MAX_POSITION)).alias("offset"),
        F.coalesce(query_param("query", "user_id"), F.lit("")).alias("user_id"),
    )
    return parsed.withColumn("failed", (F.col("limit") < 0) | (F.col("offset") < 0))


def order_list_replay(web_orders: DataFrame, requests: DataFrame) -> DataFrame:
    """Answer each logged order-list request with its page of order ids, highest first.

    Orders are numbered once, globally and per user, with the distributed
    numbering (no single-partition window), and each request is joined to the
    numbers of its page, so the work is proportional to the rows returned.
    """
    parsed = order_list_requests(requests).where(~F.col("failed"))
    page = lambda count: [(F.col("offset") + 1).alias("first"), F.least(F.col("offset") + F.col("limit"), count).alias("last")]
    ids = web_orders.select("id", "user_id")
    everyone = number_rows(ids.select("id"), [F.col("id").desc()], "rank")
    asked = parsed.where("user_id = ''").select("seq", "offset", *page(F.lit(everyone.count())))
    of_all = rows_between(asked, everyone)

    filtered = parsed.where("user_id != ''")
    theirs = ids.join(filtered.select("user_id").distinct(), "user_id", "left_semi")
    numbered = number_rows(theirs, [F.col("user_id").asc(), F.col("id").desc()], "rank")
    starts = numbered.groupBy("user_id").agg(F.min("rank").alias("start"), F.count("*").alias("n"))
    own = numbered.join(starts, "user_id").select("user_id", "id", (F.col("rank") - F.col("start") + 1).alias("rank"))
    asked = filtered.join(starts, "user_id").select("seq", "user_id", "offset", *page(F.col("n")))
    of_user = rows_between(asked, own, ["user_id"])
    return of_all.unionByName(of_user.select(of_all.columns)).select("seq", (F.col("rank") - F.col("offset")).cast("bigint").alias("position"), "id")
