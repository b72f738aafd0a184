"""Customers and employees: directories, lookups, sign-ups and profile edits.

Request inputs are rows of the request log already narrowed to one route
(``seq``, ``received_at``, ``path_key``, ``body``), one row per request.
Every change operator returns the new table; the ``*_outcomes`` functions
give one outcome per request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions import json_body as jb
from bazaar.functions.text import format_code, trim_ws
from bazaar.operators import changes
from bazaar.operators.codes import (
    assign_customer_codes,
    assign_employee_codes,
    customer_code_base,
    employee_code_base,
    next_id_base,
    number_batch,
)
from bazaar.operators.timeline import as_changes

DIRECTORY_COLUMNS = ["id", "customer_id", "firstname", "lastname", "address", "phone", "email", "created_at"]
ROSTER_COLUMNS = ["id", "employee_id", "name", "address", "phone", "email", "position", "salary", "hire_date",
                  "created_at", "updated_at"]

SIGNUP_FIELDS = {"first_name": jb.STRING, "last_name": jb.STRING, "email": jb.STRING, "password": jb.STRING,
                 "phone": jb.OPT_STRING}
CUSTOMER_EDIT_FIELDS = {"first_name": jb.STRING, "last_name": jb.STRING, "address": jb.OPT_STRING,
                        "phone": jb.OPT_STRING, "email": jb.STRING}
NEW_EMPLOYEE_FIELDS = {"name": jb.STRING, "address": jb.STRING, "phone": jb.STRING, "email": jb.STRING,
                       "position": jb.STRING, "password": jb.STRING, "salary": jb.NUMBER}
EMPLOYEE_EDIT_FIELDS = {"name": jb.STRING, "address": jb.STRING, "phone": jb.STRING, "email": jb.STRING}
LOGIN_FIELDS = {"employee_id": jb.STRING}
EMAIL_FIELDS = {"email": jb.STRING}


# --------------------------------------------------------------------------- directories


def customer_directory(shoppers: DataFrame) -> DataFrame:
    """Customers in ascending id, without passwords or update times."""
    return shoppers.select(*DIRECTORY_COLUMNS).orderBy("id")


def employee_roster(staff: DataFrame) -> DataFrame:
    """Employees in ascending id, every column (the table keeps no passwords)."""
    return staff.select(*ROSTER_COLUMNS).orderBy("id")


# --------------------------------------------------------------------------- lookups


def _first_match(requests: DataFrame, table: DataFrame, left_key, right_key, columns: list[str]) -> DataFrame:
    """Join requests to table rows on a key; the lowest-id match answers each request."""
    payload = table.select(right_key.alias("__rk"), F.struct(*[F.col(c) for c in columns]).alias("__row"))
    joined = requests.join(payload, left_key == F.col("__rk"), "left")
    keep = [c for c in requests.columns]
    best = joined.groupBy(*keep).agg(F.min_by(F.col("__row"), F.col("__row.id")).alias("__row"))
    return best


def lookup_customers(shoppers: DataFrame, requests: DataFrame) -> DataFrame:
    """Answer customer lookups by trimmed customer code.

    A key empty after trimming Unicode white space is ``invalid_key``.
    """
    keyed = requests.select("seq", trim_ws(F.col("path_key")).alias("__key"))
    matched = _first_match(keyed, shoppers, F.col("__key"), F.col("customer_id"), ["id", *DIRECTORY_COLUMNS[1:]])
    found = F.col("__row.id").isNotNull()
    outcome = (
        F.when(F.col("__key").isNull() | (F.col("__key") == ""), F.lit("invalid_key"))
        .when(found, F.lit("found"))
        .otherwise(F.lit("not_found"))
    )
    return matched.select(
        "seq", outcome.alias("outcome"),
        *[F.col(f"__row.{c}").alias(c) for c in DIRECTORY_COLUMNS[1:]],
    )


def match_customers_by_email(shoppers: DataFrame, requests: DataFrame) -> DataFrame:
    """Match login emails to accounts ignoring case (white space counts); lowest id wins."""
    decoded = jb.decoded(requests, EMAIL_FIELDS).select("seq", "b")
    keyed = decoded.select("seq", F.col("b.ok").alias("__ok"), F.col("b.email").alias("email"),
                           F.lower(F.col("b.email")).alias("__key"))
    table = shoppers.withColumn("__lower", F.lower("email"))
    matched = _first_match(keyed, table, F.col("__key"), F.col("__lower"),
                           ["id", "customer_id", "firstname", "lastname", "email"])
    found = F.col("__row.id").isNotNull()
    outcome = F.when(~F.col("__ok"), F.lit("invalid_body")).when(found, F.lit("found")).otherwise(F.lit("not_found"))
    return matched.select(
        "seq", "email", outcome.alias("outcome"),
        F.col("__row.customer_id").alias("customer_id"), F.col("__row.firstname").alias("firstname"),
        F.col("__row.lastname").alias("lastname"), F.col("__row.email").alias("matched_email"),
    )


def lookup_employees(staff: DataFrame, lookups: DataFrame, logins: DataFrame) -> DataFrame:
    """Answer employee lookups (key in the path) and staff logins (key in the body).

    Keys match ``employee_id`` exactly; passwords are not checked.
    """
    by_path = lookups.select("seq", F.col("path_key").alias("key"), F.lit(True).alias("__ok"))
    decoded = jb.decoded(logins, LOGIN_FIELDS).select("seq", "b")
    by_body = decoded.select("seq", F.col("b.employee_id").alias("key"), F.col("b.ok").alias("__ok"))
    keyed = by_path.unionByName(by_body)
    matched = _first_match(keyed, staff, F.col("key"), F.col("employee_id"),
                           ["id", "employee_id", "name", "position", "email"])
    found = F.col("__row.id").isNotNull()
    outcome = F.when(~F.col("__ok"), F.lit("invalid_body")).when(found, F.lit("found")).otherwise(F.lit("not_found"))
    return matched.select(
        "seq", "key", outcome.alias("outcome"),
        *[F.col(f"__row.{c}").alias(c) for c in ["id", "employee_id", "name", "position", "email"]],
    )


# --------------------------------------------------------------------------- sign-ups


def signup_batch(requests: DataFrame) -> DataFrame:
    """Sign-up requests whose body is a JSON object (the batch that receives codes)."""
    return requests.where(jb.body_object(F.col("body")).isNotNull())


def customer_signups(requests: DataFrame) -> DataFrame:
    """Decoded sign-ups with ``ok``: false for bodies the shop rejects."""
    return jb.decoded(requests, SIGNUP_FIELDS).select("seq", "received_at", "b")


def add_customers(shoppers: DataFrame, requests: DataFrame) -> DataFrame:
    """New shopper rows for accepted sign-ups, with gap-free six-digit codes.

    Codes and ids continue from the current maxima in ``seq`` order.  A
    supplied address is ignored; emails are not checked for duplicates;
    passwords are not kept.
    """
    accepted = customer_signups(requests).where(F.col("b.ok"))
    numbered = number_batch(accepted)
    code_base = customer_code_base(shoppers)
    id_base = next_id_base(shoppers)
    return numbered.select(
        "seq",
        (F.col("n") + F.lit(id_base)).alias("id"),
        format_code("", F.col("n") + F.lit(code_base), 6).alias("customer_id"),
        F.col("b.first_name").alias("firstname"),
        F.col("b.last_name").alias("lastname"),
        F.col("b.email").alias("email"),
        F.col("b.phone").alias("phone"),
        F.lit(None).cast("string").alias("address"),
        F.col("received_at").alias("created_at"),
    )


def customer_signup_outcomes(requests: DataFrame) -> DataFrame:
    decoded = customer_signups(requests)
    return decoded.select("seq", F.when(F.col("b.ok"), "created").otherwise("invalid_body").alias("outcome"))


def append_customers(shoppers: DataFrame, new: DataFrame) -> DataFrame:
    """The shoppers table with the new rows appended."""
    rows = new.select("id", "customer_id", "firstname", "lastname", "address", "phone", "email", "created_at",
                      F.lit(None).cast("timestamp").alias("updated_at"))
    return shoppers.unionByName(rows)


def add_employees(staff: DataFrame, requests: DataFrame) -> DataFrame:
    """New staff rows for accepted requests, with EMP codes, hired on the request's UTC date."""
    decoded = jb.decoded(requests, NEW_EMPLOYEE_FIELDS).select("seq", "received_at", "b")
    numbered = number_batch(decoded.where(F.col("b.ok")))
    code_base = employee_code_base(staff)
    id_base = next_id_base(staff)
    return numbered.select(
        "seq",
        (F.col("n") + F.lit(id_base)).alias("id"),
        format_code("EMP", F.col("n") + F.lit(code_base), 3).alias("employee_id"),
        *[F.col(f"b.{c}").alias(c) for c in ["name", "address", "phone", "email", "position", "salary"]],
        F.to_date(F.col("received_at")).alias("hire_date"),
        F.col("received_at").alias("created_at"),
    )


def employee_signup_outcomes(requests: DataFrame) -> DataFrame:
    decoded = jb.decoded(requests, NEW_EMPLOYEE_FIELDS).select("seq", "b")
    return decoded.select("seq", F.when(F.col("b.ok"), "created").otherwise("invalid_body").alias("outcome"))


def append_employees(staff: DataFrame, new: DataFrame) -> DataFrame:
    rows = new.select(*ROSTER_COLUMNS[:-1], F.lit(None).cast("timestamp").alias("updated_at"))
    return staff.unionByName(rows)


# --------------------------------------------------------------------------- edits


CUSTOMER_EDIT_COLUMNS = ["firstname", "lastname", "address", "phone", "email", "updated_at"]
EMPLOYEE_EDIT_COLUMNS = ["name", "address", "phone", "email", "updated_at"]


def _edits(requests: DataFrame, fields: dict[str, str], key: str, columns: dict[str, str]) -> DataFrame:
    decoded = jb.decoded(requests, fields).select("seq", "received_at", "path_key", "b")
    values = {column: F.col(f"b.{field}") for column, field in columns.items()} | {"updated_at": F.col("received_at")}
    return as_changes(decoded, F.col("path_key"), key, "change", F.when(~F.col("b.ok"), F.lit("invalid_body")), values)


def customer_edits(requests: DataFrame) -> DataFrame:
    """Profile edits as changes to customers by code, for :mod:`bazaar.operators.timeline`."""
    renamed = {"firstname": "first_name", "lastname": "last_name"}
    return _edits(requests, CUSTOMER_EDIT_FIELDS, "customer_id", {c: renamed.get(c, c) for c in CUSTOMER_EDIT_COLUMNS[:-1]})


def employee_edits(requests: DataFrame) -> DataFrame:
    """Edits as changes to employees by code, for :mod:`bazaar.operators.timeline`."""
    return _edits(requests, EMPLOYEE_EDIT_FIELDS, "employee_id", {c: c for c in EMPLOYEE_EDIT_COLUMNS[:-1]})


def update_customers(shoppers: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply profile edits: each accepted edit overwrites names, address, phone and email.

    A missing first name, last name or email becomes '', a missing address
    or phone becomes NULL; ``updated_at`` is the request's arrival time.
    """
    edits = customer_edits(requests).where("reason is null")
    columns = CUSTOMER_EDIT_COLUMNS
    last = changes.latest_per_key(edits, "customer_id", columns)
    return changes.apply_overwrites(shoppers, last, "customer_id", columns)


def update_employees(staff: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply employee edits to name, address, phone and email; position and salary stay."""
    edits = employee_edits(requests).where("reason is null")
    columns = EMPLOYEE_EDIT_COLUMNS
    last = changes.latest_per_key(edits, "employee_id", columns)
    return changes.apply_overwrites(staff, last, "employee_id", columns)


__all__ = [
    "add_customers", "add_employees", "assign_customer_codes", "assign_employee_codes", "customer_directory",
    "employee_roster", "lookup_customers", "lookup_employees", "match_customers_by_email", "update_customers",
    "update_employees",
]
