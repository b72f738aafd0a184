"""Shards of nearly equal size for a corpus, by sampled splitters.

Rows are ordered by a hash of their text, then by id.  A sample in which a row's
chance grows with its size gives the quantiles of that order by bytes; they cut
it into ranges, and a range that still holds too much is cut again at splitters
drawn from its own rows.  Exact totals of the ranges then place the borders of
the shards.  Equal texts are neighbours and share a shard, unless there are so
many that they would unbalance it.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.llm.tables import saved

#: Sampled rows per range, on average.
SAMPLE_PER_RANGE = 48
#: A group of equal texts moves to one shard when it holds at most this share of a shard.
WHOLE_GROUP_SHARE = 0.01


def _range_of(key: Column, id_: Column, splitters: list[tuple[int, int]]) -> Column:
    """Number of splitters at or before (key, id), by bisection over a constant array."""
    if not splitters:
        return F.lit(0)
    literal = F.expr("array(" + ",".join(f"struct({k}L as k, {i}L as i)" for k, i in splitters) + ")")
    steps = [1 << b for b in reversed(range(len(splitters).bit_length()))]
    row, n = F.struct(key.alias("k"), id_.alias("i")), len(splitters)
    return F.aggregate(
        F.array(*map(F.lit, steps)),
        F.lit(0),
        lambda at, step: F.when((at + step <= n) & (F.get(literal, at + step - 1) <= row), at + step).otherwise(at),
    )


def _draw(rows: DataFrame, total: int, ranges: int, seed: int) -> list[tuple[int, int]]:
    """Splitters that cut ``rows`` of ``total`` bytes into about ``ranges`` ranges of equal bytes."""
    each = max(1.0, total / (ranges * SAMPLE_PER_RANGE))
    chance = F.pmod(F.xxhash64("doc_id", "key", F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    # A row of the size ``each`` or above is always drawn and counts with its own size.
    drawn = rows.where(chance < F.col("size") / each).select("key", "doc_id", F.greatest("size", F.lit(int(each))).alias("w"))
    sample = sorted((r["key"], r["doc_id"], r["w"]) for r in drawn.collect())
    upto = list(accumulate(w for _, _, w in sample))
    at = [bisect_right(upto, upto[-1] * i / ranges) for i in range(1, ranges)] if sample else []
    cuts = [sample[min(i, len(sample) - 1)][:2] for i in at]
    # One cut in a key moves to its first row and keeps equal texts together; more cuts mean that the key is too large.
    keys = [k for k, _ in cuts]
    return sorted({(k, i) if keys.count(k) > 1 else (k, -(1 << 62)) for k, i in cuts})


def assign_shards(
    docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text", range_bytes: int = 1 << 30
) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus one, ``shard`` runs from 0 to
    ``shards - 1`` with nearly equal total sizes, and ``slot`` numbers the rows
    of a shard from 0 without gaps.  A null text counts as empty.  Repeated rows
    each get a slot of their own; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = saved(
        docs.select(
            F.coalesce(F.col(id_col).cast("bigint"), F.lit(-1)).alias("doc_id"),
            (F.octet_length(text) + 1).cast("bigint").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("key"),
        ),
        "sizes",
    )
    total = rows.agg(F.sum("size")).first()[0] or 0
    ranges = max(16 * shards, total // range_bytes)
    splitters = _draw(rows, total, ranges, seed=0)
    for seed in range(1, 5):
        ranged = rows.withColumn("range", _range_of(F.col("key"), F.col("doc_id"), splitters))
        sums = {r["range"]: r for r in ranged.groupBy("range").agg(F.sum("size").alias("size"), F.count("*").alias("n"), F.max("size").alias("largest")).collect()}
        over = [r for r, x in sums.items() if x["size"] > 3 * total / ranges and x["largest"] < x["size"] / 2]
        if not over:
            break
        inside = ranged.where(F.col("range").isin(over))
        bytes_over = sum(sums[r]["size"] for r in over)
        splitters = sorted({*splitters, *_draw(inside, bytes_over, 2 * round(bytes_over * ranges / total) + 1, seed)})

    ranged = rows.withColumn("range", _range_of(F.col("key"), F.col("doc_id"), splitters))
    sums = dict(ranged.groupBy("range").agg(F.sum("size")).collect())
    before = _before(sums)
    order = Window.partitionBy("range").orderBy("key", "doc_id")
    group = Window.partitionBy("range", "key")
    placed = (
        ranged.withColumn("end", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) + _lookup(before, "range"))
        .withColumn("group_size", F.sum("size").over(group))
        .withColumn("group_end", F.max("end").over(group))
    )
    whole = F.col("group_size") <= total / shards * WHOLE_GROUP_SHARE
    middle = F.when(whole, F.col("group_end") - F.col("group_size") / 2).otherwise(F.col("end") - F.col("size") / 2)
    placed = saved(
        placed.withColumn("shard", F.least(F.floor(middle * shards / max(total, 1)), F.lit(shards - 1)).cast("int"))
        .withColumn("at", F.row_number().over(Window.partitionBy("range", "shard").orderBy("key", "doc_id")) - 1)
        .select("doc_id", "size", "text_crc32", "shard", "range", "at"),
        "shards",
    )
    # Rows of each shard in each range: about as many numbers as there are ranges.
    counts = {(r["shard"], r["range"]): r["count"] for r in placed.groupBy("shard", "range").count().collect()}
    slots, first = {}, 0
    for (shard, part), count in sorted(counts.items()):
        first = first if any(s == shard for s, _ in list(slots)[-1:]) else 0
        slots[shard, part] = first
        first += count
    start = _lookup({shard * (len(splitters) + 1) + part: n for (shard, part), n in slots.items()}, F.col("shard") * (len(splitters) + 1) + F.col("range"))
    return placed.select("doc_id", "size", "text_crc32", "shard", (start + F.col("at")).cast("bigint").alias("slot"))


def _before(sums: dict[int, int]) -> dict[int, int]:
    """Total of all smaller keys, by key."""
    keys = sorted(sums)
    return dict(zip(keys, accumulate([0, *(sums[k] for k in keys)])))


def _lookup(values: dict[int, int], key: Column | str) -> Column:
    if not values:
        return F.lit(0).cast("bigint")
    pairs = ",".join(f"{k}L,{v}L" for k, v in values.items())
    return F.element_at(F.expr(f"map({pairs})"), (F.col(key) if isinstance(key, str) else key).cast("bigint"))


def write_shards(docs: DataFrame, assigned: DataFrame, folder: str, id_col: str = "doc_id") -> None:
    """Write the rows of ``docs`` below ``folder``, a new folder, in one subfolder ``shard=N`` per shard, ordered by slot.

    Ids must be unique.
    """
    places = assigned.select(F.col("doc_id").alias(id_col), "shard", "slot")
    parts = docs.join(places, id_col).repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    parts.write.partitionBy("shard").parquet(folder)
