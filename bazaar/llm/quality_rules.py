"""Rules that tell prose from junk, among them how far a text strays from its language.

Each document gets two histograms: characters by class, and common words of its
language.  The median shares over all documents of the language are the
reference, and the Jensen-Shannon distance between the two (0 for equal shares,
1 for nothing in common) measures how odd the document is.  A short text has a
ragged histogram whatever it says, so each distance only counts from a minimum
length on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.llm.tables import saved

#: Very common words by language code.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "a", "in", "is", "that", "it", "for", "was", "on"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "des", "ist", "ein"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "del", "las", "un", "por"],
}
N_COMMON = max(map(len, COMMON_WORDS.values()))
SPACE = r"[\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
#: Words in a row that count as a repetition.
REPEATED_WORDS = 8
MIN_WORDS, MAX_REPEATED_PERCENT = 20, 30
#: Largest distance from the language, and the least words for it to count.
MAX_CHARACTER_DISTANCE, CHARACTER_MIN_WORDS = 0.2, 20
MAX_COMMON_WORD_DISTANCE, COMMON_WORD_MIN_WORDS = 0.24, 100
#: Languages whose references are sent to every executor; beyond that, the join shuffles.
MAX_BROADCAST_LANGUAGES = 10_000
CHARACTER_CLASSES = ["lower", "upper", "digits", "symbols", "punctuation"]


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` needs it for every element of an array."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column, width: int = REPEATED_WORDS) -> Column:
    """How many words lie in a run of ``width`` words that occurs at least twice, first occurrences included."""

    def covered(keys: Column) -> Column:
        pairs = F.array_sort(F.transform(keys, lambda key, at: F.struct(key.alias("key"), at.alias("at"))))
        again = _with(
            pairs,
            lambda p: F.filter(
                p, lambda x, i: (F.get(p, i - 1)["key"] == x["key"]) | F.coalesce(F.get(p, i + 1)["key"] == x["key"], F.lit(False))
            ),
        )
        starts = F.array_sort(F.transform(again, lambda x: x["at"]))
        # Each run adds what the next one doesn't cover.
        added = _with(starts, lambda s: F.transform(s, lambda at, i: F.least(F.coalesce(F.get(s, i + 1) - at, F.lit(width)), F.lit(width))))
        return F.aggregate(added, F.lit(0), lambda total, n: total + n)

    def count(hashes: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(1), F.size(hashes) - width + 1), lambda i: F.xxhash64(F.slice(hashes, i, width)))
        return _with(runs, lambda keys: F.when(F.size(F.array_distinct(keys)) < F.size(keys), covered(keys)).otherwise(0))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) > width, _with(hashes, count)).otherwise(0).cast("bigint")


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Counts that the rules need, one row per document; a null text has no words."""
    text, lang = F.col("text"), F.col("lang")
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.col(lang_col).cast("string"), F.lit("")).alias("lang"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
    )
    words = F.array_remove(F.split(text, SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    common = F.filter(F.col("words"), lambda w: w.isin(sorted({w for ws in COMMON_WORDS.values() for w in ws})))
    own = F.coalesce(
        *[F.when(lang == code, F.array(*map(F.lit, ws))) for code, ws in COMMON_WORDS.items()], F.array().cast("array<string>")
    )
    counted = _with(common, lambda found: F.transform(own, lambda c: F.size(F.filter(found, lambda w: w == c))))
    rows = rows.select(
        "doc_id",
        "lang",
        words.alias("words"),
        F.char_length(text).alias("chars"),
        F.regexp_replace(text, r"[\p{L}\p{M}]+", "").alias("rest"),
        F.char_length(F.regexp_replace(text, r"[^\p{Lu}]+", "")).alias("upper"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint").alias("n_dup_lines"),
    )
    rows = rows.select(
        "doc_id",
        "lang",
        F.size("words").cast("bigint").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("rest", F.lit(SYMBOL)).cast("bigint").alias("n_symbols"),
        "n_dup_lines",
        repeated_words(F.col("words")).alias("n_repeat_words"),
        "upper",
        (F.col("chars") - F.char_length("rest") - F.col("upper")).alias("lower"),
        F.regexp_count("rest", F.lit(r"\p{N}")).alias("digits"),
        F.char_length(F.regexp_replace("rest", r"[\s\p{N}#*$%&|<>]+", "")).alias("punctuation"),
        counted.alias("common"),
    )
    classes = [F.col("n_symbols") if c == "symbols" else F.col(c).cast("bigint") for c in CHARACTER_CLASSES]
    return rows.select(
        "doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.array(*classes).alias("characters"), F.col("common").cast("array<bigint>").alias("common"),
    )


def _total(histogram: Column) -> Column:
    return F.aggregate(histogram, F.lit(0.0), lambda s, n: s + n)


def _median_shares(histogram: str, bins: int) -> Column:
    """The median over all documents of each bin's share, so that junk doesn't shift the reference."""
    total = _total(F.col(histogram))
    shares = [F.percentile_approx(F.get(histogram, F.lit(i)) / F.when(total > 0, total), 0.5) for i in range(bins)]
    return F.filter(F.array(*shares), lambda share: share.isNotNull())


def distance(a: Column, b: Column) -> Column:
    """Jensen-Shannon distance of two histograms of the same bins, from 0 to 1; 0 if either is empty."""

    def part(p: Column, m: Column) -> Column:
        return F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)

    shares = F.zip_with(a, b, lambda x, y: F.struct((x / _total(a)).alias("p"), (y / _total(b)).alias("q")))
    parts = F.transform(shares, lambda s: part(s["p"], (s["p"] + s["q"]) / 2) + part(s["q"], (s["p"] + s["q"]) / 2))
    return F.when((_total(a) > 0) & (_total(b) > 0), F.sqrt(F.greatest(_total(parts) / 2, F.lit(0.0)))).otherwise(0.0)


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``doc_id``, the counts, both distances, ``base_failed`` and ``kept`` for every row of ``docs``.

    ``base_failed`` marks texts that are very short or repeat themselves;
    ``kept`` also asks that the text resembles its language.  Documents of a
    null language form a group of their own, and a language without a list of
    common words is judged by its characters alone.  Repeated rows come back as
    often as they went in; other columns are ignored.
    """
    rows = saved(measure(docs, id_col, text_col, lang_col), "measures")
    rows = rows.withColumn("common", F.concat("common", F.array(F.col("n_words") - _total(F.col("common")))))
    usual = rows.where(F.col("n_words") >= CHARACTER_MIN_WORDS).groupBy("lang").agg(
        _median_shares("characters", len(CHARACTER_CLASSES)).alias("usual_characters"),
        _median_shares("common", N_COMMON + 1).alias("usual_common"),
    )
    usual = saved(usual, "languages")
    usual = F.broadcast(usual) if usual.count() <= MAX_BROADCAST_LANGUAGES else usual
    rows = rows.join(usual, "lang", "left").select(
        *rows.columns,
        distance(F.col("characters"), F.col("usual_characters")).alias("character_distance"),
        distance(F.col("common"), F.col("usual_common")).alias("common_word_distance"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    odd = (F.col("n_words") >= CHARACTER_MIN_WORDS) & (F.col("character_distance") > MAX_CHARACTER_DISTANCE)
    foreign = (F.col("n_words") >= COMMON_WORD_MIN_WORDS) & (F.col("common_word_distance") > MAX_COMMON_WORD_DISTANCE)
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & ~odd & ~foreign).alias("kept"), "character_distance", "common_word_distance",
    )
