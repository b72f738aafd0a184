"""Gap-free numbering against a plain sort, for several partition counts and skewed keys."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from bazaar.operators import numbering
from bazaar.operators.numbering import number_rows, top_rows


@pytest.mark.parametrize("partitions", [1, 3, 8, 29])
def test_numbers_follow_the_order_without_gaps(spark, partitions):
    rng = random.Random(partitions)
    # A third of the rows share one key value, the rest are spread out.
    rows = [(i, 7 if i % 3 == 0 else rng.randint(0, 500)) for i in range(1500)]
    df = spark.createDataFrame(rows, "id long, key long")
    numbered = number_rows(df, [F.col("key").desc(), F.col("id").asc()], "n", partitions=partitions)
    got = [(r["id"], r["n"]) for r in numbered.collect()]
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert sorted(got, key=lambda r: r[1]) == [(row[0], i + 1) for i, row in enumerate(want)]


def test_top_rows_pages(spark):
    df = spark.createDataFrame([(i,) for i in range(50)], "id long")
    page = top_rows(df, [F.col("id").desc()], 10, out="position", offset=20)
    assert [(r["position"], r["id"]) for r in page.orderBy("position").collect()] == [
        (21 + i, 29 - i) for i in range(10)]
    everything = top_rows(df, [F.col("id").asc()], 0, out="position")
    assert sorted((r["position"], r["id"]) for r in everything.collect()) == [(i + 1, i) for i in range(50)]


def test_spans_of_any_length(spark, monkeypatch):
    monkeypatch.setattr(numbering, "BLOCK", 8)
    numbered = spark.range(100).selectExpr("id + 1 as rank", "id * 2 as value", "'u' as user")
    spans = [(1, 1, 100, "u"), (2, 5, 12, "u"), (3, 7, 15, "u"), (4, 9, 8, "u"), (5, 99, 99, "u"), (6, 1, 50, "other")]
    asked = spark.createDataFrame(spans, "seq int, first bigint, last bigint, user string")
    rows = numbering.rows_between(asked, numbered, ["user"]).collect()
    want = [(seq, rank, 2 * rank - 2) for seq, first, last, user in spans if user == "u" for rank in range(first, last + 1)]
    assert sorted((r["seq"], r["rank"], r["value"]) for r in rows) == want
