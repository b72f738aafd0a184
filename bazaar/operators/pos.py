"""Point of sale: admission against stock, recording, ledger, lookups and corrections.

Sale requests arrive with a unique ``seq`` (a repeated delivery repeats the
whole row).  Admission is the order-dependent fold of
:mod:`bazaar.operators.stock_fold`; everything else is joins and
aggregations keyed on the sale code or the product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions import json_body as jb
from bazaar.functions.text import format_code
from bazaar.operators import changes
from bazaar.operators.codes import SALE_PREFIX, number_batch, sale_bases
from bazaar.operators.stock_fold import BLOCK_ROWS, fold_events, opening_balances
from bazaar.operators.timeline import as_changes

REJECTED = "insufficient_stock_or_unknown_product"

LEDGER_COLUMNS = ["id", "sale_id", "employee_id", "customer_id", "product_id", "quantity", "total_price",
                  "sale_date", "created_at"]
CORRECTION_FIELDS = {"employee_id": jb.STRING, "customer_id": jb.STRING, "product_id": jb.STRING,
                     "quantity": jb.INTEGER, "total_price": jb.NUMBER}


def distinct_requests(sale_requests: DataFrame) -> DataFrame:
    """One row per ``seq`` (repeated deliveries are identical rows)."""
    return sale_requests.dropDuplicates(["seq"])


def admit_sales(
    sale_requests: DataFrame, stock: DataFrame, partitions: int | None = None, block_rows: int = BLOCK_ROWS, save: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Judge every sale request in arrival order against a running balance per SKU.

    Returns ``(outcomes, closing_stock)``.  ``outcomes`` has one row per
    distinct request: ``seq``, ``product_id``, ``quantity``, ``outcome``
    (``accepted`` or ``insufficient_stock_or_unknown_product``) and
    ``balance_after`` (NULL for SKUs without a stock row).
    ``closing_stock`` is the new stock table: each SKU's balance after its
    last request, ``updated_at`` moved to its last accepted request.  With
    ``save`` the decisions are checkpointed, for callers that use both.
    """
    requests = distinct_requests(sale_requests)
    # Events come from the raw requests: the fold drops repeated deliveries
    # inside its product partitions, saving a shuffle of the whole table.
    events = sale_requests.select(
        "product_id", "seq", F.lit(0).cast("bigint").alias("sub"), "quantity", F.lit(False).alias("forced")
    )
    opening = opening_balances(stock)
    decisions, closing = fold_events(events, opening, partitions, block_rows, save)
    outcomes = decisions.select(
        "seq", "product_id", "quantity",
        F.when(F.col("accepted"), F.lit("accepted")).otherwise(F.lit(REJECTED)).alias("outcome"),
        "balance_after",
    )
    touched = decisions.where("accepted").join(requests.select("seq", "received_at"), "seq").groupBy(
        "product_id"
    ).agg(F.max("received_at").alias("__touched"))
    closing_stock = (
        closing.join(opening.select("product_id", "updated_at"), "product_id")
        .join(touched, "product_id", "left")
        .select(
            "product_id",
            F.col("balance").alias("quantity"),
            F.coalesce(F.col("__touched"), F.col("updated_at")).alias("updated_at"),
        )
    )
    return outcomes, closing_stock


def record_sales(
    sale_requests: DataFrame, stock: DataFrame, pos_sales: DataFrame, save: bool = False
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Admit requests and turn the accepted ones into coded sales.

    Returns ``(new_sales, outcomes, closing_stock)``.  ``new_sales`` has
    ``seq`` plus every ``pos_sales`` column: a new id above the current
    maximum, ``SALE`` codes continuing from the latest sale's code in seq
    order, employee and customer as sent (NULL as ''), ``total_price`` as sent
    (NULL as 0.00), and ``sale_date = created_at = received_at``.  ``save`` as
    in :func:`admit_sales`.
    """
    outcomes, closing = admit_sales(sale_requests, stock, save=save)
    requests = distinct_requests(sale_requests)
    accepted = requests.join(outcomes.where(F.col("outcome") == "accepted").select("seq"), "seq", "left_semi")
    numbered = number_batch(accepted)
    code_base, id_base = sale_bases(pos_sales)
    new_sales = numbered.select(
        "seq",
        (F.col("n") + F.lit(id_base)).alias("id"),
        format_code(SALE_PREFIX, F.col("n") + F.lit(code_base), 3).alias("sale_id"),
        F.coalesce(F.col("employee_id"), F.lit("")).alias("employee_id"),
        F.coalesce(F.col("customer_id"), F.lit("")).alias("customer_id"),
        "product_id",
        "quantity",
        F.coalesce(F.col("total_price"), F.lit(0).cast("decimal(12,2)")).cast("decimal(12,2)").alias("total_price"),
        F.col("received_at").alias("sale_date"),
        F.col("received_at").alias("created_at"),
    )
    return new_sales, outcomes, closing


def sales_ledger(pos_sales: DataFrame) -> DataFrame:
    """Every sale, ascending id, every column."""
    return pos_sales.select(*LEDGER_COLUMNS).orderBy("id")


def sales_ledger_compact(pos_sales: DataFrame) -> DataFrame:
    """Unordered extract without sale codes or timestamps."""
    return pos_sales.select("id", "employee_id", "customer_id", "product_id", "quantity", "total_price")


def lookup_sales(pos_sales: DataFrame, requests: DataFrame) -> DataFrame:
    """Answer sale lookups by exact code; when two sales share a code the lowest id answers."""
    payload = pos_sales.select(F.col("sale_id").alias("__k"), F.struct(*[F.col(c) for c in LEDGER_COLUMNS]).alias("s"))
    joined = requests.select("seq", F.col("path_key").alias("key")).join(payload, F.col("key") == F.col("__k"), "left")
    best = joined.groupBy("seq", "key").agg(F.min_by("s", F.col("s.id")).alias("s"))
    return best.select("seq", "key", F.col("s.id").isNotNull().alias("found"),
                       *[F.col(f"s.{c}").alias(c) for c in LEDGER_COLUMNS])


def sales_by_employee(staff: DataFrame, pos_sales: DataFrame) -> DataFrame:
    """Every sale of each staff member, plus a ``not_found`` row for staff with none.

    The roster is small and fixed; Spark broadcasts it when its measured size
    allows, so the sales are never shuffled by employee (one employee may make
    a large share of all sales).
    """
    keys = staff.select("employee_id").distinct()
    sales = pos_sales.join(keys, "employee_id", "left_semi").select(
        "employee_id", F.lit("found").alias("outcome"), "id", "customer_id", "product_id", "quantity",
        "total_price", "sale_date",
    )
    # Distinct sellers first (partially aggregated per task), so no employee's
    # sales are shuffled to one place just to learn that the employee sold.
    active = pos_sales.select("employee_id").distinct()
    idle = keys.join(active, "employee_id", "left_anti").select(
        "employee_id", F.lit("not_found").alias("outcome"), F.lit(None).cast("bigint").alias("id"),
        F.lit(None).cast("string").alias("customer_id"), F.lit(None).cast("string").alias("product_id"),
        F.lit(None).cast("bigint").alias("quantity"), F.lit(None).cast("decimal(12,2)").alias("total_price"),
        F.lit(None).cast("timestamp").alias("sale_date"),
    )
    return sales.unionByName(idle)


def _decoded_corrections(requests: DataFrame) -> DataFrame:
    return jb.decoded(requests, CORRECTION_FIELDS).select("seq", "received_at", "path_key", "b")


def correct_sales(pos_sales: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply sale corrections: the last accepted one per code overwrites five columns.

    Every sale carrying the code is changed; dates and stock are not.
    """
    columns = list(CORRECTION_FIELDS)
    edits = _decoded_corrections(requests).where(F.col("b.ok")).select(
        F.col("path_key").alias("sale_id"), "seq", *[F.col(f"b.{c}").alias(c) for c in columns]
    )
    last = changes.latest_per_key(edits, "sale_id", columns)
    return changes.apply_overwrites(pos_sales, last, "sale_id", columns)


def delete_sales(pos_sales: DataFrame, requests: DataFrame) -> DataFrame:
    """Remove every sale whose code is named by a delete request (no restocking)."""
    keys = requests.select(F.col("path_key").alias("sale_id")).where(F.col("sale_id").isNotNull())
    return pos_sales.join(keys, "sale_id", "left_anti").select(*LEDGER_COLUMNS)


def sale_changes(corrections: DataFrame, deletes: DataFrame) -> DataFrame:
    """Correction and delete requests as changes to sales by code, for :mod:`bazaar.operators.timeline`."""
    values = {c: F.col(f"b.{c}") for c in CORRECTION_FIELDS}
    rejected = F.when(~F.col("b.ok"), F.lit("invalid_body"))
    corrected = as_changes(_decoded_corrections(corrections), F.col("path_key"), "sale_id", "change", rejected, values)
    deleted = as_changes(deletes, F.col("path_key"), "sale_id", "delete", F.lit(None).cast("string"))
    return corrected.unionByName(deleted, allowMissingColumns=True)
