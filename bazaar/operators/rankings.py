"""Best-seller rankings over time and at scale.

* :func:`best_sellers_daily` - the top of the best-seller list as it stood at
  midnight on each of a run of days, from one pass over the counted lines.
* :func:`approx_best_sellers` - a Misra-Gries heavy-hitters summary built per
  partition and merged, for order histories too large to count exactly per
  product in one aggregation; estimates are within ``epsilon * N``.
"""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta, timezone

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from bazaar.operators.catalog import SOLD_STATUSES, counted_lines
from bazaar.operators.numbering import number_rows, rows_between
from bazaar.session import checkpoint_dir


def _midnight(day: date) -> datetime:
    return datetime(day.year, day.month, day.day, tzinfo=timezone.utc)


def best_sellers_daily(
    products: DataFrame,
    web_orders: DataFrame,
    order_lines: DataFrame,
    end: date,
    n_days: int = 30,
    days: int = 30,
    limit: int = 12,
) -> DataFrame:
    """Top ``limit`` best sellers as of midnight of each day ``end - n_days + 1 .. end``.

    For day D the ranking counts lines of sold orders created at or after
    ``D - days`` (no upper bound) and ranks every product by units, then
    latest update (NULL first), then id.  Unsold products only fill a day's list when
    fewer than ``limit`` products sold, and then they come from the
    catalog-wide top ``limit`` by update time.
    """
    first_day = end - timedelta(days=n_days - 1)
    cutoff = _midnight(first_day) - timedelta(days=days)
    orders = web_orders.where(F.col("status").isin(*SOLD_STATUSES) & (F.col("created_at") >= F.lit(cutoff))).select(
        F.col("id").alias("order_id"), F.to_date("created_at").alias("order_day")
    )
    lines = order_lines.select("order_id", "product_id", "quantity").join(orders, "order_id")
    ranked_days = [first_day + timedelta(days=i) for i in range(n_days)]
    # One sum for each ranked day, all in the same pass: a product is shuffled once, not once a day.
    sums = [F.sum(F.when(F.col("order_day") >= F.lit(day - timedelta(days=days)), F.col("quantity"))) for day in ranked_days]
    by_product = lines.groupBy("product_id").agg(F.array(*sums).alias("units"))
    sold = by_product.select("product_id", F.posexplode("units").alias("at", "sold_in_range")).where("sold_in_range is not null")
    sold = sold.select("product_id", F.date_add(F.lit(first_day), F.col("at")).alias("day"), F.col("sold_in_range").cast("bigint").alias("sold_in_range"))
    catalog = products.select("product_id", "id", "updated_at")
    sold = sold.join(catalog, "product_id")
    recent_order = [F.col("updated_at").desc_nulls_first(), F.col("id").desc()]
    # Every day gets the same filler: at most ``limit`` products, or the whole catalog without a limit.
    by_day = Window.partitionBy("day").orderBy(F.col("sold_in_range").desc(), *recent_order)
    if limit > 0:
        # Each task passes on its own best of every day, never the whole catalog.
        sold = sold.withColumn("rank", F.row_number().over(by_day)).where(F.col("rank") <= limit).drop("rank")
    filler = catalog.orderBy(*recent_order).limit(limit) if limit > 0 else catalog
    filler_rows = filler.select(
        "product_id", "id", "updated_at", F.lit(0).cast("bigint").alias("sold_in_range"),
        F.explode(F.sequence(F.lit(first_day), F.lit(end))).alias("day"),
    )
    candidates = sold.unionByName(filler_rows).groupBy("day", "product_id", "id", "updated_at").agg(
        F.max("sold_in_range").alias("sold_in_range")
    )
    ranked = candidates.withColumn("rank", F.row_number().over(by_day))
    if limit > 0:
        ranked = ranked.where(F.col("rank") <= limit)
    return ranked.select("day", F.col("rank").cast("bigint"), "product_id", "sold_in_range")


SUMMARY_SCHEMA = StructType([StructField("product_id", StringType()), StructField("units", LongType())])


def _misra_gries(counts: pd.Series, capacity: int) -> pd.Series:
    """Keep at most ``capacity`` counters: subtract the (capacity+1)-th largest count."""
    if len(counts) <= capacity:
        return counts
    top = counts.nlargest(capacity + 1)
    threshold = top.iloc[-1]
    kept = top.iloc[:-1] - threshold
    return kept[kept > 0]


def approx_best_sellers(
    web_orders: DataFrame, order_lines: DataFrame, as_of, days: int = 30, k: int = 12, epsilon: float = 0.001
) -> DataFrame:
    """Approximate top ``k`` products by units, each estimate within ``epsilon * N`` below the truth.

    Each partition of counted lines is summarised by a Misra-Gries summary
    of ``ceil(1 / epsilon)`` counters; the summaries are merged by summing
    per product and truncating once more.  Merged Misra-Gries summaries keep
    the ``N / (capacity + 1)`` error bound, so shuffle volume is bounded by
    partitions times capacity, whatever the number of distinct products.
    """
    capacity = math.ceil(1 / epsilon)
    lines = counted_lines(web_orders, order_lines, as_of, days).select("product_id", "quantity")

    def summarise(batches):
        totals: pd.Series | None = None
        for batch in batches:
            grouped = batch.groupby("product_id")["quantity"].sum()
            totals = grouped if totals is None else totals.add(grouped, fill_value=0)
            totals = _misra_gries(totals, capacity)
        if totals is not None and len(totals):
            yield pd.DataFrame({"product_id": totals.index.astype(str), "units": totals.to_numpy(dtype="int64")})

    partial = lines.mapInPandas(summarise, SUMMARY_SCHEMA)
    # Saved, as both steps below must see the same summary: row order could change it.
    checkpoint_dir(lines.sparkSession)
    merged = partial.groupBy("product_id").agg(F.sum("units").alias("units")).checkpoint()
    # The merged table has at most partitions x capacity rows; its
    # (capacity+1)-th largest count is the final truncation threshold.
    nth = merged.orderBy(F.col("units").desc(), F.col("product_id")).offset(capacity).limit(1).collect()
    threshold = nth[0]["units"] if nth else 0
    estimates = merged.select("product_id", (F.col("units") - F.lit(threshold)).alias("units_estimate")).where(
        F.col("units_estimate") > 0
    )
    return estimates.orderBy(F.col("units_estimate").desc(), F.col("product_id")).limit(k).select(
        "product_id", F.col("units_estimate").cast("bigint")
    )


def _first_rows(requests: DataFrame, total: int) -> DataFrame:
    """The numbers each request asks for: the first ``limit``, or all ``total`` for a limit of 0 or less."""
    last = F.when(F.col("limit") > 0, F.least("limit", F.lit(total))).otherwise(F.lit(total)).cast("bigint")
    return requests.select("seq", F.lit(1).cast("bigint").alias("first"), last.alias("last"))


DAY = 86_400
#: Widths, in seconds, of the blocks of time in which products are ranked; each divides the next.
BLOCKS = [1, 60, 3_600, DAY, 30 * DAY]
#: Longer lists, up to the whole catalog, are ranked from the sums of all products.
SHORT_LIST = 1_000


def _could_be_listed(sums: DataFrame, most: int) -> DataFrame:
    """The rows of ``sums`` that can be among the ``most`` best of some list.

    Once ``most`` products sell ``n`` units or more from some day on, a product that sells fewer from an
    earlier day on is behind all of them, as their sums only grow towards the past.  Products with a
    negative sale set no such bar and are never left out.
    """
    day = lambda at: F.floor(F.unix_seconds(at) / DAY)
    dated = sums.withColumn("day", day("at"))
    # Products that start a day with the same sum are counted together before sums are ranked.
    starts = dated.where(F.col("before").isNull() | (day("before") < F.col("day"))).groupBy("day", "units").agg(
        F.count(F.when(~F.col("returned"), 1)).alias("n"))
    reached = F.sum("n").over(Window.partitionBy("day").orderBy(F.col("units").desc())) >= most
    by_day = starts.withColumn("reached", reached).groupBy("day").agg(F.max(F.when(F.col("reached"), F.col("units"))).alias("bar"))
    # One row a day, however much was sold, so this is small enough to sort at once and to broadcast.
    later = Window.orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    bars = by_day.select("day", F.max("bar").over(later).alias("bar"))
    return dated.join(F.broadcast(bars), "day", "left").where("returned OR bar IS NULL OR units >= bar").drop("day", "bar")


def _best_sold(sales: DataFrame, ordered: DataFrame, asks: DataFrame) -> DataFrame:
    """``seq, product_id, sold_in_range`` of sold products, with all that can be among a request's first ``limit``.

    At each of its sales a product has a sum: what it sold from then on.  A request
    needs the sum at every product's first sale after its cut-off.  These lie in
    the cut-off's own second, in later seconds of that minute, later minutes of that
    hour, and so on.  Sums only grow towards the past, so a product that ``limit`` others
    surpass within one of these blocks can't be on the list, and a request reads only the best of
    each block.  Products with a negative sale are the exception, and are never left out.
    """
    newest_first = Window.partitionBy("product_id").orderBy(F.col("at").desc())
    most = int(asks.agg(F.max("limit").alias("n")).first()["n"] or 0)
    # Saved, as the bar of each day and the rows that reach it are both found from these sums.
    sums = sales.select(
        "product_id", "at", F.sum("q").over(newest_first).alias("units"), F.lead("at").over(newest_first).alias("before"),
        (F.min("q").over(Window.partitionBy("product_id")) < 0).alias("returned"),
    ).join(ordered.select("product_id", "pos"), "product_id").checkpoint()
    sums = _could_be_listed(sums, most).checkpoint()
    block = lambda at, width: F.floor(F.unix_seconds(at) / width)
    levels = [F.struct(F.lit(i).alias("level"), block("at", width).alias("block"), block("before", width).alias("before"))
              for i, width in enumerate(BLOCKS)]
    firsts = sums.select("product_id", "pos", "at", "units", "returned", F.explode(F.array(*levels)).alias("in")).where(
        "in.before IS NULL OR in.before < in.block"
    ).select("product_id", "pos", "at", "units", "returned", "in.level", "in.block")
    best_first = Window.partitionBy("level", "block").orderBy(F.col("units").desc(), "pos")
    best = firsts.where("NOT returned").withColumn("place", F.row_number().over(best_first)).where(F.col("place") <= most)
    best = best.unionByName(firsts.where("returned").withColumn("place", F.lit(1)))

    span = sums.agg(F.unix_seconds(F.min("at")).alias("first"), F.unix_seconds(F.max("at")).alias("last")).first()
    first, last = (span["first"] or 0) - 1, span["last"] or 0
    asks = asks.withColumn("second", F.greatest(F.unix_seconds("cutoff"), F.lit(first)))
    later = []
    for i, width in enumerate(BLOCKS):
        start, end = F.floor(F.col("second") / width) + 1, F.lit(last // width)
        if i + 1 < len(BLOCKS):
            end = F.least(end, (F.floor(F.col("second") / BLOCKS[i + 1]) + 1) * (BLOCKS[i + 1] // width) - 1)
        later.append(F.struct(F.lit(i).alias("level"), F.when(start <= end, F.sequence(start, end)).alias("blocks")))
    wanted = asks.select("seq", "limit", F.explode(F.array(*later)).alias("in")).select(
        "seq", "limit", "in.level", F.explode("in.blocks").alias("block")
    )
    found = wanted.join(best, ["level", "block"]).where("place <= limit").select("seq", "product_id", "at", "units")
    same_second = asks.join(sums.withColumn("second", F.unix_seconds("at")), "second").where("at >= cutoff")
    found = found.unionByName(same_second.select("seq", "product_id", "at", "units"))
    return found.groupBy("seq", "product_id").agg(F.min_by("units", "at").alias("sold_in_range"))


def _all_sold(sales: DataFrame, asks: DataFrame) -> DataFrame:
    """``seq, product_id, sold_in_range`` of every product sold since each request's cut-off.

    Sales are summed per day once, and turned into per-product suffix sums over days (a product
    has at most one row per day, so each window is small).  A request then
    reads, by equi-join on its cut-off day, the suffix after that day plus the
    exact part of the cut-off day itself.
    """
    exact = sales.withColumn("day", F.to_date("at"))
    daily = exact.groupBy("product_id", "day").agg(F.sum("q").alias("q"))
    asks = asks.withColumn("cut_day", F.to_date("cutoff"))
    first_day = asks.agg(F.min("cut_day").alias("d")).first()["d"]
    first_sale = daily.agg(F.min("day").alias("d")).first()["d"]
    if first_sale is not None:
        # However far back a request looks, there is nothing before the first sale.
        first_day = max(first_day, first_sale - timedelta(days=1))
        asks = asks.withColumn("cut_day", F.greatest("cut_day", F.lit(first_day)))

    # Dense per-product days from the first day any request looks after, to the
    # product's last sale day, each with the units sold on or after that day.
    spans = daily.groupBy("product_id").agg(F.max("day").alias("last_day"))
    dense = spans.select(
        "product_id",
        F.explode(F.sequence(F.lit(first_day), F.greatest(F.col("last_day"), F.lit(first_day)))).alias("day"),
    ).join(daily, ["product_id", "day"], "left")
    suffix = dense.withColumn(
        "after",
        F.sum(F.coalesce("q", F.lit(0))).over(
            Window.partitionBy("product_id").orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, 0)
        ),
    ).select("product_id", F.date_sub("day", 1).alias("cut_day"), "after")
    later = asks.join(suffix, "cut_day").select("seq", "product_id", F.col("after").alias("units"))
    same_day = asks.join(exact.withColumnRenamed("day", "cut_day"), "cut_day").where(
        F.col("at") >= F.col("cutoff")
    ).select("seq", "product_id", F.col("q").alias("units"))
    return later.unionByName(same_day).groupBy("seq", "product_id").agg(F.sum("units").alias("sold_in_range"))


def best_sellers_as_of_requests(
    products: DataFrame, web_orders: DataFrame, order_lines: DataFrame, requests: DataFrame
) -> DataFrame:
    """Best sellers for many requests, each as of its own instant and look-back.

    ``requests`` has ``seq``, ``as_of`` (timestamp), ``days`` and ``limit``
    (0 or less: every product).  Unsold products fill each list
    from one numbered catalog order, joined by position, so the work grows
    with the rows returned.  One row per returned product: ``seq``, ``rank``,
    ``product_id``, ``sold_in_range``.
    """
    sold_orders = web_orders.where(F.col("status").isin(*SOLD_STATUSES)).select(
        F.col("id").alias("order_id"), F.col("created_at").alias("at")
    )
    lines = order_lines.select("order_id", "product_id", "quantity").join(sold_orders, "order_id")
    sales = lines.groupBy("product_id", "at").agg(F.sum("quantity").alias("q"))

    recent = [F.col("updated_at").desc_nulls_first(), F.col("id").desc()]
    catalog = products.select("product_id", "id", "updated_at")
    ordered = number_rows(catalog, recent, "pos")
    total = ordered.count()

    # Saved, as every step below reads the requests or a few of them.
    asks = requests.select("seq", "limit", (F.col("as_of") - F.make_dt_interval(F.col("days"))).alias("cutoff")).checkpoint()
    short = F.col("limit").between(1, SHORT_LIST)
    sold = _best_sold(sales, ordered, asks.where(short))
    if not asks.where(~short).isEmpty():
        sold = sold.unionByName(_all_sold(sales, asks.where(~short)))
    sold = sold.where(F.col("sold_in_range") > 0)

    filler = rows_between(_first_rows(asks, total), ordered, number="pos").select("seq", "product_id", F.lit(0).alias("sold_in_range"))
    candidates = sold.join(catalog.select("product_id"), "product_id", "left_semi").unionByName(filler).groupBy(
        "seq", "product_id"
    ).agg(F.max("sold_in_range").cast("bigint").alias("sold_in_range"))
    ranked = candidates.join(catalog, "product_id").join(asks.select("seq", "limit"), "seq").withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("seq").orderBy(F.col("sold_in_range").desc(), *recent)),
    )
    kept = ranked.where((F.col("limit") <= 0) | (F.col("rank") <= F.col("limit")))
    return kept.select("seq", F.col("rank").cast("bigint"), "product_id", "sold_in_range")


def curated_for_requests(products: DataFrame, requests: DataFrame) -> DataFrame:
    """Curated popular lists for many requests (``seq``, ``limit``), joined by position."""
    popular = products.where(F.col("popular")).select("product_id", "id", "updated_at")
    ordered = number_rows(popular, [F.col("updated_at").desc_nulls_first(), F.col("id").desc()], "rank")
    total = ordered.count()
    return rows_between(_first_rows(requests, total), ordered).select(
        "seq", F.col("rank").cast("bigint"), "product_id", F.lit(0).cast("bigint").alias("sold_in_range")
    )
