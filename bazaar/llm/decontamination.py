"""Benchmark passages inside documents.

A document is contaminated where it repeats a window of a benchmark item: ten
consecutive words, or the whole item if it is shorter.  A window can only occur
where its rarest word does, so that word is the one necessary token to join on
(the prefix of a window whose words are ordered by their count in the corpus).
Position and length then say where the window would have to lie, and its words
are compared one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.llm.tables import saved

WINDOW_WORDS = 10
#: Largest table of benchmark words that is sent to every executor; a larger one is joined by shuffling.
BROADCAST_BYTES = 32 << 20
#: ASCII characters that separate words: all but digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Words of a text with A-Z lower-cased and all other letters as they are; none for null."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def _small(table: DataFrame) -> DataFrame:
    """``table`` marked for broadcast if its texts are small enough, else as it is."""
    size = table.agg(F.sum(F.octet_length("word") + 48)).first()[0] or 0
    return F.broadcast(table) if size <= BROADCAST_BYTES else table


def _windows(items: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """``item_id, window``: each distinct window of each item."""

    def cut(own: Column) -> Column:
        last = F.greatest(F.size(own) - width, F.lit(0))
        return F.when(F.size(own) > 0, F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(own, i + 1, width)))

    # Inside transform() the words are split once per item, not once per window.
    windows = F.transform(F.array(words(F.col(text_col))), cut)[0]
    own = items.where(F.col(id_col).isNotNull())
    return own.select(F.col(id_col).cast("string").alias("item_id"), F.explode(windows).alias("window")).distinct()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """``doc_id, n_words, n_hit, item_ids, spans`` for every row of ``docs``; ids must be unique.

    ``n_hit`` counts the words inside any occurrence of a window, ``item_ids``
    are the sorted items with an occurring window, and ``spans`` gives first
    word and number of words of every occurrence.  Texts that are null or have
    no words contain nothing and match nothing, and so do items without an id.
    """
    items = saved(_windows(benchmark, item_id_col, item_text_col, window_words), "benchmark-windows")
    windows = items.select("window").distinct()
    tokens = docs.select(F.explode(words(F.col(text_col))).alias("word"))
    known = _small(windows.select(F.explode("window").alias("word")).distinct())
    counts = tokens.join(known, "word").groupBy("word").count()
    # A window with a word that no document has can't occur, so the inner join may lose words but no match.
    ranked = windows.select("window", F.posexplode("window").alias("at", "word")).join(counts, "word")
    rarest = ranked.groupBy("window").agg(
        F.min(F.struct("count", "word", "at")).alias("r"), F.count("*").alias("found")
    )
    keys = saved(
        rarest.where("found = size(window)").select("r.word", "r.at", "window", F.xxhash64("window").alias("window_id")),
        "rare-words",
    )

    reach = window_words - 1
    places = docs.select(F.col(id_col).alias("doc_id"), words(F.col(text_col)).alias("words"))
    places = places.select("doc_id", "words", F.posexplode("words").alias("pos", "word"))
    first = F.greatest(F.col("pos") - reach, F.lit(0))
    places = places.select("doc_id", "pos", "word", F.slice("words", first + 1, 2 * reach + 1).alias("near"), first.alias("first"))
    start = F.col("pos") - F.col("at")
    same = F.when(start >= 0, F.slice("near", F.greatest(start - F.col("first"), F.lit(0)) + 1, F.size("window")) == F.col("window"))
    hits = places.join(_small(keys), "word").where(same).select("doc_id", start.alias("start"), F.size("window").alias("length"), "window")
    hits = saved(hits, "occurrences")

    spans = hits.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("start", "length"))).alias("spans"))
    found = hits.select("doc_id", "window").distinct().join(items, "window").groupBy("doc_id")
    found = found.agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda acc, s: F.struct(
            F.greatest(acc["end"], s["start"] + s["length"]).alias("end"),
            (acc["n"] + F.greatest(s["start"] + s["length"] - F.greatest(acc["end"], s["start"]), F.lit(0))).alias("n"),
        ),
        lambda acc: acc["n"],
    )
    hit = spans.join(found, "doc_id").select("doc_id", covered.cast("bigint").alias("n_hit"), "item_ids", "spans")
    sizes = docs.select(F.col(id_col).alias("doc_id"), F.size(words(F.col(text_col))).cast("bigint").alias("n_words"))
    return sizes.join(hit, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.coalesce("spans", F.array().cast("array<struct<start:int,length:int>>")).alias("spans"),
    )
