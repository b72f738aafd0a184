"""Logged changes to keyed rows, judged and applied in the order they arrived.

A change can only touch a row that exists when it arrives: one that was created
earlier and not deleted since.  Every row therefore gets a lifetime, from the
request that created it to the first delete of its key after that, and a change
is matched to the lifetimes of its key that cover its arrival.  That takes joins
and aggregations only, so the changes of a key never have to be sorted in one place.

``changes`` tables carry the key, ``seq``, ``kind`` (``change`` or ``delete``),
``reason`` (why the request is rejected whatever the table holds, else NULL) and
the new values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.session import checkpoint_dir

#: Rows that were there before any request.
BEFORE_ALL = -(1 << 62)


def there_before(rows: DataFrame) -> DataFrame:
    """``rows`` with ``created`` set to before any request."""
    return rows.withColumn("created", F.lit(BEFORE_ALL).cast("bigint"))


def as_changes(requests: DataFrame, key: Column, name: str, kind: str, reason: Column, values: dict[str, Column] | None = None) -> DataFrame:
    """Requests as a ``changes`` table with key column ``name``."""
    own = [value.alias(column) for column, value in (values or {}).items()]
    return requests.select(key.alias(name), "seq", F.lit(kind).alias("kind"), reason.alias("reason"), *own)


def lifetimes(rows: DataFrame, key: str, changes: DataFrame) -> DataFrame:
    """``key, created, deleted``: from when to when rows of each key exist; ``deleted`` is NULL for those that stay."""
    births = rows.select(key, "created").distinct()
    deletes = changes.where("kind = 'delete' and reason is null").select(F.col(key).alias("__key"), "seq")
    ends = births.join(deletes, (F.col(key) == F.col("__key")) & (F.col("seq") > F.col("created")))
    return births.join(ends.groupBy(key, "created").agg(F.min("seq").alias("deleted")), [key, "created"], "left")


def _in_time(changes: DataFrame, lives: DataFrame, key: str, how: str) -> DataFrame:
    lives = lives.withColumnRenamed(key, "__key")
    alive = (F.col("seq") > F.col("created")) & (F.col("deleted").isNull() | (F.col("seq") <= F.col("deleted")))
    return changes.join(lives, (F.col(key) == F.col("__key")) & alive, how)


def judged(changes: DataFrame, lives: DataFrame, key: str) -> DataFrame:
    """``seq, outcome`` of every change: its reason, else ``applied`` or ``not_found``."""
    found = F.when(F.col("__key").isNotNull(), F.lit("applied")).otherwise(F.lit("not_found"))
    matched = _in_time(changes.select(key, "seq", "reason"), lives, key, "left")
    # Several rows can share a key; the change is still one request.
    return matched.select("seq", F.coalesce("reason", found).alias("outcome")).dropDuplicates(["seq"])


def apply_changes(
    rows: DataFrame, key: str, changes: DataFrame, columns: Sequence[str], patch: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """``rows`` after all ``changes``, and the outcome of each change.

    ``rows`` carries ``created``, the ``seq`` of the request that made the row;
    the result doesn't.  A change sets all ``columns`` of every row with its key;
    those listed in ``patch`` keep their value where the change has NULL.
    """
    # Request bodies are costly to decode, and every step below reads the changes.
    checkpoint_dir(changes.sparkSession)
    changes = changes.checkpoint()
    lives = lifetimes(rows, key, changes)
    hits = _in_time(changes.where("kind = 'change' and reason is null"), lives, key, "inner")
    # The last change wins; in patched columns, the last one with a value.
    last = [F.max_by(F.struct(c), F.when(F.col(c).isNotNull() | F.lit(c not in patch), F.col("seq"))).alias(f"__{c}") for c in columns]
    latest = hits.groupBy(key, "created").agg(*last)
    kept = rows.join(lives.where("deleted is null").drop("deleted"), [key, "created"])
    merged = kept.join(latest, [key, "created"], "left")
    new = lambda c: F.when(F.col(f"__{c}").isNotNull(), F.col(f"__{c}.{c}")).otherwise(F.col(c)).cast(rows.schema[c].dataType).alias(c)
    return merged.select(*[new(c) if c in columns else c for c in rows.columns if c != "created"]), judged(changes, lives, key)
