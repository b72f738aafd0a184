"""Applying a batch of logged changes as if they had been applied one at a time.

A change request names a row by key and either overwrites columns or
patches some of them.  Replaying requests in ``seq`` order is equivalent to:

* overwrite: the last accepted request per key wins for every column it sets;
* patch: per column, the last accepted request that supplied a value wins.

Both are one aggregation per key with ``max_by`` (partially aggregated before
the shuffle, so a hot key does not pile up in one task) and one left join
back to the table.  A marker column, not ``coalesce``, decides whether a row
was touched, so a NULL sent on purpose still overwrites.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(changes: DataFrame, key: str, columns: Sequence[str], order: str = "seq") -> DataFrame:
    """One row per key with the values of its last change in ``order``."""
    last = F.max_by(F.struct(*[F.col(c) for c in columns]), F.col(order)).alias("__last")
    return changes.groupBy(key).agg(last).select(key, *[F.col(f"__last.{c}").alias(c) for c in columns])


def last_supplied_per_key(
    changes: DataFrame, key: str, columns: Sequence[str], always: Sequence[str] = (), order: str = "seq"
) -> DataFrame:
    """Per key, each column's last non-NULL value; ``always`` columns take the last row's value."""
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(c) for c in columns]
    aggs += [F.max_by(F.col(c), F.col(order)).alias(c) for c in always]
    return changes.groupBy(key).agg(*aggs)


def apply_overwrites(
    table: DataFrame, changes: DataFrame, key: str, columns: Sequence[str], table_key: str | None = None
) -> DataFrame:
    """Replace ``columns`` of the rows named in ``changes`` (one row per key).

    ``changes`` carries ``key`` and the new values of ``columns``; a row of
    ``table`` whose ``table_key`` matches takes them all, NULLs included.
    Other rows, and the table's column order, are unchanged.
    """
    table_key = table_key or key
    marked = changes.select(F.col(key).alias("__k"), F.lit(True).alias("__hit"),
                            *[F.col(c).alias(f"__new_{c}") for c in columns])
    joined = table.join(marked, table[table_key] == marked["__k"], "left")
    hit = F.coalesce(F.col("__hit"), F.lit(False))
    out = [
        F.when(hit, F.col(f"__new_{c}")).otherwise(table[c]).cast(table.schema[c].dataType).alias(c)
        if c in columns else table[c]
        for c in table.columns
    ]
    return joined.select(*out)


def apply_patches(
    table: DataFrame, patches: DataFrame, key: str, columns: Sequence[str], always: Sequence[str] = (),
    table_key: str | None = None,
) -> DataFrame:
    """Set each patched column where the patch supplied a value; ``always`` columns always."""
    table_key = table_key or key
    every = list(columns) + list(always)
    marked = patches.select(F.col(key).alias("__k"), F.lit(True).alias("__hit"),
                            *[F.col(c).alias(f"__new_{c}") for c in every])
    joined = table.join(marked, table[table_key] == marked["__k"], "left")
    hit = F.coalesce(F.col("__hit"), F.lit(False))

    def value(c: str) -> Column:
        if c in always:
            return F.when(hit, F.col(f"__new_{c}")).otherwise(table[c])
        return F.when(hit & F.col(f"__new_{c}").isNotNull(), F.col(f"__new_{c}")).otherwise(table[c])

    out = [value(c).cast(table.schema[c].dataType).alias(c) if c in every else table[c] for c in table.columns]
    return joined.select(*out)


def key_exists(requests: DataFrame, request_key: str, table: DataFrame, table_key: str) -> DataFrame:
    """Add ``__exists``: whether the table has a row with the request's key."""
    keys = table.select(F.col(table_key).alias("__ek")).where(F.col("__ek").isNotNull()).distinct()
    keys = keys.withColumn("__exists", F.lit(True))
    joined = requests.join(keys, requests[request_key] == keys["__ek"], "left")
    return joined.withColumn("__exists", F.coalesce(F.col("__exists"), F.lit(False))).drop("__ek")


def outcomes(requests: DataFrame, accepted: Column, exists: Column, rejection: str = "invalid_body") -> DataFrame:
    """``seq`` and ``outcome``: applied, not_found or the rejection reason."""
    outcome = F.when(~accepted, F.lit(rejection)).when(exists, F.lit("applied")).otherwise(F.lit("not_found"))
    return requests.select("seq", outcome.alias("outcome"))
