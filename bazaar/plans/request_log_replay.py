"""The whole request log replayed in arrival order onto every shop table.

The log mixes catalog uploads and edits, checkout carts, till requests,
order, sale and profile changes.  Changes to different tables interact only
through a few links, each handled exactly:

* carts are judged and priced against the catalog as it stood when they
  arrived: the catalog's history is turned into per-product state intervals
  (few per product: they change only by uploads and edits), and each cart
  line finds its interval by an equi-join on the product plus a range filter;
* accepted carts deduct stock and till requests are admitted against it in
  one per-product fold (carts first on equal arrival);
* order patches and deletes apply only to orders that exist at their arrival
  (orders placed by earlier carts included, none after a delete);
* sale corrections and deletes apply to the sales carrying the code at their
  arrival; profile edits apply to customers and employees registered before.

New sale codes continue from the latest sale recorded before the log; a
delete of that latest sale in the middle of the log does not free its code
for reuse (the one-request-at-a-time shop would reissue it).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.operators import orders, people, pos
from bazaar.functions.text import format_code
from bazaar.operators.codes import next_id_base, sale_bases
from bazaar.operators.numbering import number_rows
from bazaar.operators.stock_fold import fold_events, opening_balances
from bazaar.operators.timeline import BEFORE_ALL, apply_changes, there_before
from bazaar.plans.order_queries import ORDER_KEY_ROUTES
from bazaar.plans.people_queries import CUSTOMER_EDIT_ROUTES
from bazaar.plans.replays import apply_catalog_changes, catalog_events
from bazaar.session import checkpoint_dir
from bazaar.sources.requests import requests_for
from bazaar.sources.tables import ShopTables

_SALE_SUB = 1 << 40


def catalog_intervals(products: DataFrame, feed: DataFrame, api_requests: DataFrame) -> DataFrame:
    """Per product, the catalog state in force from ``__from`` (inclusive) to ``__to`` (exclusive).

    State: whether the SKU exists, its quantity, name and sell price.  The
    first interval starts before any change and holds the original row.
    """
    events = catalog_events(feed, api_requests)
    known = products.select("product_id").distinct().withColumn("__initial", F.lit(True))
    staged = events.join(known, "product_id", "left").withColumn("__initial", F.coalesce("__initial", F.lit(False)))
    upto = Window.partitionBy("product_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("product_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    lifecycle = F.when(F.col("kind").isin("upload", "delete") & F.col("ok"), F.col("kind"))
    exists_before = F.coalesce(F.last(lifecycle, ignorenulls=True).over(before) == F.lit("upload"), F.col("__initial"))
    staged = staged.withColumn("__exists_before", exists_before)
    effective = (F.col("kind") == "upload") | F.col("kind").isin("delete") | (F.col("ok") & F.col("__exists_before"))
    staged = staged.where(effective)
    exists_after = F.coalesce(F.last(lifecycle, ignorenulls=True).over(upto) == F.lit("upload"), F.col("__initial"))
    # A re-upload after a delete starts from nothing, so values are carried only
    # from the latest upload or from the original row.
    start = F.last(F.when(F.col("kind") == "upload", F.col("seq")), ignorenulls=True).over(upto)
    carried = staged.withColumn("__exists", exists_after).withColumn("__since", start)
    original = products.select("product_id", F.col("quantity").alias("__q0"), F.col("name").alias("__n0"),
                               F.col("sell_price").alias("__p0"))
    carried = carried.join(original, "product_id", "left")

    def last_set(c: str, kinds: list[str]):
        value = F.when(F.col("kind").isin(kinds), F.col(c))
        return F.last(value, ignorenulls=True).over(upto)

    carried = carried.select(
        "product_id", "seq", "__exists",
        F.coalesce(last_set("quantity", ["upload", "edit", "count"]), F.col("__q0")).alias("__stock"),
        F.coalesce(last_set("name", ["upload", "edit"]), F.col("__n0")).alias("__name"),
        F.coalesce(last_set("sell_price", ["upload", "edit"]), F.col("__p0")).alias("__price"),
    )
    following = Window.partitionBy("product_id").orderBy("seq")
    changes = carried.select(
        "product_id", F.col("seq").alias("__from"), F.lead("seq").over(following).alias("__to"),
        "__exists", "__stock", "__name", "__price",
    )
    # The opening state lasts until the first change that took effect, not the first one asked for.
    first_change = changes.groupBy("product_id").agg(F.min("__from").alias("__first"))
    opening = products.select("product_id", F.col("quantity").alias("__stock"), F.col("name").alias("__name"),
                              F.col("sell_price").alias("__price")).join(first_change, "product_id", "left").select(
        "product_id", F.lit(BEFORE_ALL).cast("bigint").alias("__from"), F.col("__first").alias("__to"),
        F.lit(True).alias("__exists"), "__stock", "__name", "__price",
    )
    return opening.unionByName(changes)


def _lines_as_of(carts: DataFrame, intervals: DataFrame) -> DataFrame:
    lines = orders.cart_lines(orders.distinct_carts(carts))
    state = intervals.withColumnRenamed("product_id", "__sku")
    joined = lines.join(state, (F.col("product_id") == F.col("__sku")) & (F.col("seq") >= F.col("__from"))
                        & (F.col("__to").isNull() | (F.col("seq") < F.col("__to"))), "left")
    alive = F.coalesce(F.col("__exists"), F.lit(False))
    return joined.select(
        "seq", "line", "product_id", "quantity", "variant",
        F.when(alive, F.col("__sku")).alias("__sku"), F.when(alive, F.col("__stock")).alias("__stock"),
        F.when(alive, F.col("__name")).alias("__name"), F.when(alive, F.col("__price")).alias("__price"),
    )


def changed_orders(orders_rows: DataFrame, api: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Web orders after all logged patches and deletes, and one outcome per request."""
    changes = orders.order_changes(requests_for(api, "PUT", ORDER_KEY_ROUTES), requests_for(api, "DELETE", ORDER_KEY_ROUTES))
    texts = ["status", "payment_status", "payment_ref"]
    return apply_changes(orders_rows, "id", changes, [*texts, "updated_at"], patch=texts)


def changed_sales(sales: DataFrame, api: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Till sales after all logged corrections and deletes, and one outcome per request."""
    changes = pos.sale_changes(requests_for(api, "PUT", "/sales/:sale_id"), requests_for(api, "DELETE", "/sales/:sale_id"))
    return apply_changes(sales, "sale_id", changes, list(pos.CORRECTION_FIELDS))


def changed_customers(shoppers: DataFrame, api: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Customers after all logged sign-ups and profile edits, and one outcome per request."""
    signups = requests_for(api, "POST", "/customers")
    new = people.add_customers(shoppers, signups).withColumnRenamed("seq", "created")
    rows = there_before(shoppers).unionByName(new, allowMissingColumns=True)
    edits = people.customer_edits(requests_for(api, "PUT", CUSTOMER_EDIT_ROUTES))
    changed, outcomes = apply_changes(rows, "customer_id", edits, people.CUSTOMER_EDIT_COLUMNS)
    return changed, outcomes.unionByName(people.customer_signup_outcomes(signups))


def changed_employees(staff: DataFrame, api: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Employees after all logged registrations and edits, and one outcome per request."""
    hires = requests_for(api, "POST", "/admin/Next_EmployeeID")
    new = people.add_employees(staff, hires).withColumnRenamed("seq", "created")
    rows = there_before(staff).unionByName(new, allowMissingColumns=True)
    edits = people.employee_edits(requests_for(api, "PUT", "/admin/Employee/:emp_id"))
    changed, outcomes = apply_changes(rows, "employee_id", edits, people.EMPLOYEE_EDIT_COLUMNS)
    return changed, outcomes.unionByName(people.employee_signup_outcomes(hires))


def apply_request_log(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Every shop table after replaying the whole log in arrival order, and the ``outcomes`` of all its requests.

    ``outcomes`` has one row per request that asks for a change: ``source`` (the
    table it came from), ``seq`` and ``outcome``.
    """
    t = ShopTables(spark, root)
    api = t.api_requests

    products, catalog_outcomes = apply_catalog_changes(t.products, t.product_feed, api)

    # Checkout against the catalog of the moment, and the shared stock fold.
    intervals = catalog_intervals(t.products, t.product_feed, api)
    catalog_lines = _lines_as_of(t.carts, intervals)
    # Orders, lines, stock and outcomes all derive from the verdicts, so these are saved first.
    checkpoint_dir(spark)
    verdicts, judged_lines = (df.checkpoint() for df in orders.judge_carts(t.carts, catalog_lines=catalog_lines.checkpoint()))
    accepted, lines = orders.priced_accepted(verdicts, judged_lines)
    cart_events = lines.select("product_id", "seq", F.col("line").alias("sub"), "quantity", F.lit(True).alias("forced"))
    requests = pos.distinct_requests(t.sale_requests)
    sale_events = requests.select("product_id", "seq", F.lit(_SALE_SUB).cast("bigint").alias("sub"), "quantity",
                                  F.lit(False).alias("forced"))
    opening = opening_balances(t.stock)
    decisions, closing = fold_events(cart_events.unionByName(sale_events), opening, save=True)
    touched = decisions.where("accepted").join(
        requests.select("seq", "received_at").unionByName(accepted.select("seq", "received_at")).dropDuplicates(["seq"]),
        "seq").groupBy("product_id").agg(F.max("received_at").alias("__touched"))
    stock = closing.join(opening.select("product_id", "updated_at"), "product_id").join(touched, "product_id", "left").select(
        "product_id", F.col("balance").alias("quantity"), F.coalesce("__touched", "updated_at").alias("updated_at"))

    # New orders and lines, then order patches and deletes in time.
    totals = lines.groupBy("seq").agg(F.sum("line_total").cast("decimal(12,2)").alias("total"))
    numbered = number_rows(accepted.join(totals, "seq"), [F.col("seq").asc()], "n")
    method = orders.payment_method_or_cod(F.col("payment_method"))
    new_orders = numbered.select(
        (F.col("n") + F.lit(next_id_base(t.web_orders))).alias("id"), "user_id", "total", F.lit("pending").alias("status"),
        method.alias("payment_method"), orders.initial_payment_status(method).alias("payment_status"),
        F.lit(None).cast("string").alias("payment_ref"), F.col("received_at").alias("created_at"),
        F.col("received_at").alias("updated_at"), F.col("seq").alias("created"),
    )
    numbered_lines = number_rows(lines, [F.col("seq").asc(), F.col("line").asc()], "n")
    new_lines = numbered_lines.join(new_orders.select(F.col("created").alias("seq"), F.col("id").alias("order_id")),
                                    "seq").select(
        (F.col("n") + F.lit(next_id_base(t.order_lines))).alias("id"), "order_id", "product_id", "name", "price",
        "quantity", "variant")
    web_orders, order_outcomes = changed_orders(there_before(t.web_orders).unionByName(new_orders), api)

    # Till sales, then corrections and deletes in time.
    accepted_sales = requests.join(decisions.where("accepted AND NOT forced").select("seq"), "seq", "left_semi")
    sale_numbers = number_rows(accepted_sales, [F.col("seq").asc()], "n")
    code_base, id_base = sale_bases(t.pos_sales)
    new_sales = sale_numbers.select(
        (F.col("n") + F.lit(id_base)).alias("id"), format_code("SALE", F.col("n") + F.lit(code_base), 3).alias("sale_id"),
        F.coalesce("employee_id", F.lit("")).alias("employee_id"), F.coalesce("customer_id", F.lit("")).alias("customer_id"),
        "product_id", "quantity", F.coalesce("total_price", F.lit(0).cast("decimal(12,2)")).alias("total_price"),
        F.col("received_at").alias("sale_date"), F.col("received_at").alias("created_at"), F.col("seq").alias("created"))
    pos_sales, sale_outcomes = changed_sales(there_before(t.pos_sales).unionByName(new_sales), api)

    shoppers, customer_outcomes = changed_customers(t.shoppers, api)
    staff, employee_outcomes = changed_employees(t.staff, api)

    till = F.when(F.col("accepted"), F.lit("accepted")).otherwise(F.lit(pos.REJECTED)).alias("outcome")
    from_log = [catalog_outcomes.where("kind != 'upload'"), order_outcomes, sale_outcomes, customer_outcomes, employee_outcomes]
    by_source = [("carts", verdicts), ("sale_requests", decisions.where("not forced").select("seq", till)),
                 ("product_feed", catalog_outcomes.where("kind = 'upload'")), *[("api_requests", part) for part in from_log]]
    outcomes = reduce(DataFrame.unionByName, [part.select(F.lit(name).alias("source"), "seq", "outcome") for name, part in by_source])

    return {
        "products": products, "stock": stock, "web_orders": web_orders,
        "order_lines": t.order_lines.unionByName(new_lines), "pos_sales": pos_sales,
        "shoppers": shoppers, "staff": staff, "outcomes": outcomes,
    }


def request_outcomes_query(spark: SparkSession, root: str) -> DataFrame:
    """What the shop did with every logged change, cart, sale request and feed upload, and why."""
    return apply_request_log(spark, root)["outcomes"]


def apply_request_log_query(spark: SparkSession, root: str) -> DataFrame:
    """Row counts and a few totals of every table after the replay."""
    tables = apply_request_log(spark, root)
    measures = {
        "products": F.sum("quantity"), "stock": F.sum("quantity"), "web_orders": F.sum("total"),
        "order_lines": F.sum("quantity"), "pos_sales": F.sum("quantity"), "shoppers": F.count("email"),
        "staff": F.sum("salary"),
    }
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("rows"), measures[name].cast("decimal(38,2)").alias("measure"))
        .select(F.lit(name).alias("table"), "rows", "measure")
        for name, df in tables.items()
        if name in measures
    ]
    return reduce(DataFrame.unionByName, parts)
