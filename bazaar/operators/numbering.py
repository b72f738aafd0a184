"""Gap-free numbering of rows in a total order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned on the sort keys (Spark samples the keys
to balance the ranges), sorted within each range and checkpointed, so each
partition's rows are fixed and in order.  The per-partition counts (one
number per partition) give each partition its offset; each row's number is
its partition's offset plus its position inside the partition, which
``monotonically_increasing_id`` encodes in its low 33 bits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.session import checkpoint_dir

_LOW_BITS = (1 << 33) - 1
#: Numbers of one block; spans of this length or more are looked up by block.
BLOCK = 1 << 16


def number_rows(df: DataFrame, order: list[Column], out: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add column ``out`` numbering the rows 1, 2, ... in ``order`` with no gaps.

    ``order`` must be a total order (end it with a unique key) so the numbers
    are deterministic.  The result is checkpointed, so the numbers survive
    executor loss and re-evaluation.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = ranged.withColumn("__mid", F.monotonically_increasing_id()).withColumn(
        "__part", F.shiftright(F.col("__mid"), 33)
    )
    # One count per partition: a list bounded by the partition count, so the
    # running offsets are computed on the driver and added as a literal array.
    counts = dict(tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n")).collect())
    offsets, running = [], 0
    for part in range(n):
        offsets.append(running)
        running += counts.get(part, 0)
    table = F.array(*[F.lit(o).cast("bigint") for o in offsets]) if offsets else F.array().cast("array<bigint>")
    numbered = tagged.withColumn(
        out, F.element_at(table, (F.col("__part") + 1).cast("int")) + F.col("__mid").bitwiseAND(F.lit(_LOW_BITS)) + F.lit(1)
    )
    return numbered.drop("__mid", "__part")


def top_rows(df: DataFrame, order: list[Column], limit: int, out: str = "rank", offset: int = 0) -> DataFrame:
    """The first ``limit`` rows after ``offset`` in ``order``, numbered from ``offset + 1``.

    A positive ``limit`` is a bounded top-k: Spark keeps only ``offset + limit``
    rows per partition before merging, and the numbering window then sees at
    most ``limit`` rows.  ``limit <= 0`` means every row, numbered with
    :func:`number_rows`.
    """
    if limit <= 0:
        numbered = number_rows(df, order, out)
        return numbered.where(F.col(out) > offset) if offset else numbered
    page = df.orderBy(*order)
    if offset:
        page = page.offset(offset)
    page = page.limit(limit)
    return page.withColumn(out, F.row_number().over(Window.orderBy(*order)) + F.lit(offset))


def rows_between(asked: DataFrame, numbered: DataFrame, on: list[str] | None = None, number: str = "rank") -> DataFrame:
    """Each row of ``asked`` with every numbered row from its ``first`` to its ``last`` number.

    Short spans find their rows by number.  A long one, up to the whole table, lists
    only the blocks of ``BLOCK`` numbers it touches, so no row holds a list as long as
    its answer.  Columns ``on`` must match as well; numbers start over for each of their values.
    """
    on = on or []
    within = asked.where(F.col("last") >= F.col("first"))
    long = F.col("last") - F.col("first") >= BLOCK
    by_number = within.where(~long).withColumn(number, F.explode(F.sequence("first", "last"))).join(numbered, [*on, number])
    block = lambda c: F.floor(F.col(c) / BLOCK)
    touched = within.where(long).withColumn("__block", F.explode(F.sequence(block("first"), block("last"))))
    by_block = touched.join(numbered.withColumn("__block", block(number)), [*on, "__block"])
    by_block = by_block.where(F.col(number).between(F.col("first"), F.col("last"))).select(by_number.columns)
    return by_number.unionByName(by_block).drop("first", "last")
