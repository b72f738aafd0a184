"""Lines that repeat an earlier line, exactly or nearly, removed from a corpus.

A line is reduced to its words, without case, digits and punctuation.  Equal
lines form one class.  Two classes of longer lines link if their word sequences are
similar by edit distance, and each connected group keeps its first occurrence.

Every edit changes few of a line's words in a row.  So if the words in a row of two similar
lines are listed in one order, the same for all lines, both lines have one of them in common near the
start of their lists.  Every line is filed under just those, rare ones first, and all lines filed together are
compared, however many they are: first by numbers that rule out nearly every chance
meeting (length, and a bit per word), then word by word.  No similar pair is missed.

Every line also gets a SimHash fingerprint (the majority of every bit over the hashes
of its words).  Neighbours by fingerprint, and by word bits, come first.  That joins large groups of
near-copies in few comparisons; then pairs that are still apart are compared.
Fingerprints alone would not do as blocks: lines that differ in a fifth of
their words differ in a fifth of the bits, too many for any intact block to tell
lines apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import floor
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.llm.components import connected_components
from bazaar.llm.tables import discard, saved

MIN_WORDS = 5
MIN_SIMILARITY = 0.8
BITS = 63
#: Documents, about, that are read to learn which words in a row are common, and how many of these are kept.  This only
#: decides what lines are filed under first; which lines are found similar doesn't depend on it.
SAMPLE_DOCUMENTS = 5000
COMMON = 1 << 15
#: Names of the columns with a bit for every word of a line, 64 bits each.
WORD_BITS = [f"w{j}" for j in range(4)]
#: What tells whether two lines can be similar.
TRAITS = ["size", "fp", *WORD_BITS]
#: Everything in ASCII but lower-case letters.
NOT_LETTERS = r"[\x00-\x60\x7B-\x7F]+"


def _words(line: Column) -> Column:
    return F.array_remove(F.split(F.lower(line), NOT_LETTERS), "")


def _fingerprints(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """SimHash of every line; ``hashes`` holds the words of all lines, ``sizes`` the number of words of each."""
    # Eight counters of a byte to a number, so at most 255 words are added at a time.
    pieces = -(-sizes // 255)
    first = np.cumsum(pieces) - pieces
    within = np.arange(pieces.sum()) - np.repeat(first, pieces)
    starts = np.repeat(np.cumsum(sizes) - sizes, pieces) + 255 * within
    majority = np.empty((len(sizes), 8, 8), dtype=bool)
    for k in range(8):
        votes = np.add.reduceat(hashes >> np.uint64(k) & np.uint64(0x0101010101010101), starts)
        votes = np.add.reduceat(votes.view(np.uint8).reshape(-1, 8), first, axis=0, dtype=np.int64)
        majority[:, :, k] = 2 * votes > sizes[:, None]
    return np.packbits(majority, axis=2, bitorder="little").reshape(-1).view(np.uint64) & np.uint64((1 << BITS) - 1)


def _edits(words: int, min_similarity: float) -> int:
    """How many words may differ between lines of which the longer has this many."""
    return floor(words * (1 - min_similarity) + 1e-9)


def _in_a_row(min_similarity: float) -> int:
    """Two words in a row, or single ones if so many may differ that no two in a row need stay the same."""
    edits = [(words, _edits(words, min_similarity)) for words in range(1, 200)]
    return 2 if all(words - 1 > 2 * k for words, k in edits if k) else 1


def _filed(words: int, in_a_row: int, min_similarity: float) -> int:
    """Under how many of its words in a row a line must be filed to meet every similar line.

    An edit breaks at most ``in_a_row`` of them, and an added word one less.  A partner with one word more may allow one
    more edit; with yet more words, the edits that add them make up for it.
    """
    return 1 + max(in_a_row * _edits(words, min_similarity), in_a_row * _edits(words + 1, min_similarity) - 1)


def _rows_of_words(hashes: np.ndarray, sizes: np.ndarray, in_a_row: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in a row, and the line of each."""
    line = np.repeat(np.arange(len(sizes)), sizes)
    if in_a_row == 1:
        return hashes, line
    together = line[1:] == line[:-1]
    return (hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:])[together], line[1:][together]


def _blocks_of_lines(hashes: np.ndarray, sizes: np.ndarray, in_a_row: int, common: np.ndarray, min_similarity: float) -> pa.Array:
    """What each line is filed under: the first of its words in a row, rare ones before ``common`` ones (sorted)."""
    rows, line = _rows_of_words(hashes, sizes, in_a_row)
    late = np.zeros(len(rows), dtype=bool)
    if len(common):
        late = common[np.minimum(np.searchsorted(common, rows), len(common) - 1)] == rows
    rows = rows >> np.uint64(1) | late.astype(np.uint64) << np.uint64(63)
    order = np.lexsort((rows, line))
    rows, line = rows[order], line[order]
    first = np.ones(len(rows), dtype=bool)
    first[1:] = (rows[1:] != rows[:-1]) | (line[1:] != line[:-1])
    rows, line = rows[first], line[first]
    counts = np.bincount(line, minlength=len(sizes))
    lengths, which = np.unique(sizes, return_inverse=True)
    wanted = np.array([_filed(int(n), in_a_row, min_similarity) for n in lengths])[which]
    kept = np.arange(len(rows)) - (np.cumsum(counts) - counts)[line] < wanted[line]
    offsets = np.concatenate([[0], np.cumsum(np.minimum(counts, wanted))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows[kept].view(np.int64)))


def _common(rows: DataFrame, in_a_row: int) -> np.ndarray:
    """The most frequent words in a row of ``rows(hashes)``, sorted."""

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch.column("hashes")
            sizes = pc.fill_null(pc.list_value_length(hashes), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            found, _ = _rows_of_words(hashes.flatten().to_numpy().view(np.uint64), sizes, in_a_row)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["row"])

    counts = rows.select("hashes").mapInArrow(take, "row bigint").groupBy("row").count().where("count > 3")
    top = [r["row"] for r in counts.orderBy(F.desc("count"), "row").limit(COMMON).collect()]
    return np.sort(np.array(top, dtype=np.int64).view(np.uint64))


def _word_bits(hashes: np.ndarray, sizes: np.ndarray) -> list[pa.Array]:
    """256 bits for every line: those that its words' hashes name are set."""
    starts = np.cumsum(sizes) - sizes
    bit, part = np.uint64(1) << (hashes & np.uint64(63)), hashes >> np.uint64(6) & np.uint64(3)
    return [pa.array(np.bitwise_or.reduceat(np.where(part == np.uint64(j), bit, np.uint64(0)), starts).view(np.int64)) for j in range(4)]


def _lines(docs: DataFrame, min_similarity: float) -> DataFrame:
    """``doc_id, pos, line_id, size, fp, w0, ..., blocks`` of every line of ``docs(doc_id, text)`` with words."""
    def split(some: DataFrame) -> DataFrame:
        rows = some.select("doc_id", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
        return rows.select("doc_id", "pos", F.transform(_words(F.col("line")), lambda w: F.xxhash64(w)).alias("hashes"))

    in_a_row = _in_a_row(min_similarity)
    common = _common(split(docs.sample(min(1.0, SAMPLE_DOCUMENTS / max(1, docs.count())), seed=1)), in_a_row)
    rows = split(docs).select("doc_id", "pos", F.xxhash64("hashes").alias("line_id"), F.size("hashes").alias("size"), "hashes")
    names = ["doc_id", "pos", "line_id", *TRAITS, "blocks"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A filter on the table would have Spark take every line apart twice.
            batch = batch.filter(pc.greater(batch.column("size"), 0))
            if batch.num_rows:
                hashes = batch.column("hashes").flatten().to_numpy().view(np.uint64)
                sizes = batch.column("size").to_numpy().astype(np.int64)
                fp = pa.array(_fingerprints(hashes, sizes).view(np.int64))
                columns = [*batch.columns[:4], fp, *_word_bits(hashes, sizes)]
                columns.append(_blocks_of_lines(hashes, sizes, in_a_row, common, min_similarity))
                yield pa.RecordBatch.from_arrays(columns, names)

    numbers = ", ".join(f"{c} bigint" for c in ["fp", *WORD_BITS])
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(measure, f"doc_id {id_type}, pos int, line_id bigint, size int, {numbers}, blocks array<bigint>")


def _codes(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``line_id, code`` of the lines at ``places(line_id, first)``; a code spells a line with one character per word."""
    places = places.groupBy(F.col("first.doc_id").alias("id")).agg(F.collect_list(F.struct("first.pos", "line_id")).alias("places"))
    lines = docs.join(places, F.col("doc_id") == F.col("id")).select(F.split("text", "\n").alias("lines"), F.explode("places").alias("at"))
    lines = lines.select("at.line_id", F.transform(_words(F.get("lines", F.col("at.pos"))), lambda w: F.xxhash64(w)).alias("hashes"))
    lines = lines.where(F.xxhash64("hashes") == F.col("line_id"))
    # 32,768 characters from U+1000 on, two bytes each.
    letters = F.transform("hashes", lambda h: F.hex(F.shiftrightunsigned(h, 49) + 0x1000))
    return lines.select("line_id", F.decode(F.unhex(F.array_join(letters, "")), "UTF-16BE").alias("code"))


def _allowed(longer: Column, min_similarity: float) -> Column:
    return F.floor(longer * (1 - min_similarity) + 1e-9).cast("int")


def _may_match(a: dict[str, Column], b: dict[str, Column], min_similarity: float) -> Column:
    """Whether two lines can be similar, by their ``TRAITS``.

    A word that is added or removed changes at most one word bit, a replaced one two.
    """
    differ = lambda c: F.bit_count(a[c].bitwiseXOR(b[c]))
    longer, apart = F.greatest(a["size"], b["size"]), F.abs(a["size"] - b["size"])
    allowed = _allowed(longer, min_similarity)
    return (apart <= allowed) & (reduce(add, map(differ, WORD_BITS)) <= 2 * allowed - apart)


def _pairs(found: DataFrame) -> DataFrame:
    """Every one of ``found(a, b)`` once, saved."""
    found = found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a != b").distinct()
    return saved(found, "line-pairs")


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("line_id")).distinct()


def _similar(pairs: DataFrame, codes: DataFrame, min_similarity: float) -> DataFrame:
    """The ``pairs(a, b)`` of lines that are similar by edit distance."""
    code = lambda side: codes.select(F.col("line_id").alias(side), F.col("code").alias(f"code_{side}"))
    coded = pairs.join(code("a"), "a").join(code("b"), "b")
    coded = coded.withColumn("allowed", _allowed(F.greatest(F.length("code_a"), F.length("code_b")), min_similarity))
    # Beyond the allowed distance levenshtein() gives up and returns -1.
    return coded.where("levenshtein(code_a, code_b, allowed) >= 0").select("a", "b")


def _blocks(classes: DataFrame) -> DataFrame:
    """``block, line_id`` and ``TRAITS``: lines by what they are filed under, where several share it."""
    values = classes.select(F.explode("blocks").alias("block"), "line_id")
    order = Window.partitionBy("block").orderBy("line_id")
    values = values.select("block", "line_id", F.lag("line_id").over(order).alias("before"), F.lead("line_id").over(order).alias("after"))
    shared = saved(values.where("before is not null or after is not null").select("block", "line_id"), "line-blocks-shared")
    blocks = saved(shared.join(classes.select("line_id", *TRAITS), "line_id"), "line-blocks")
    discard(shared)
    return blocks


def _links(docs: DataFrame, classes: DataFrame, places: DataFrame, min_similarity: float) -> DataFrame:
    """``a, b``: similar lines, enough of them to connect every group.  Discards the saved table ``classes``."""
    shared = _blocks(classes)
    discard(classes)
    following = F.struct("line_id", *TRAITS)
    orders = [Window.partitionBy("block").orderBy(c, "line_id") for c in ("fp", *WORD_BITS[:2])]
    near = shared.select("line_id", *TRAITS, F.array(*[F.lead(following).over(order) for order in orders]).alias("next"))
    near = near.withColumn("next", F.explode("next")).where(_may_match({c: F.col(c) for c in TRAITS}, {c: F.col(f"next.{c}") for c in TRAITS}, min_similarity))
    near = _pairs(near.select(F.col("line_id").alias("a"), F.col("next.line_id").alias("b")))
    codes = saved(_codes(docs, places.join(_ends(near), "line_id")), "line-codes")
    links = saved(_similar(near, codes, min_similarity), "line-neighbours")

    roots = connected_components(links)
    grouped = shared.join(roots, F.col("line_id") == F.col("node"), "left")
    grouped = grouped.select("block", *TRAITS, "line_id", F.coalesce("root", "line_id").alias("root"))
    # Lines of a block's largest group are compared with the others only, not with each other.  Two lines alone were neighbours.
    groups = grouped.groupBy("block", "root").agg(F.count("*").alias("n"))
    groups = groups.groupBy("block").agg(F.max_by("root", "n").alias("main"), F.count("*").alias("groups"), F.sum("n").alias("lines"))
    apart = saved(grouped.join(groups.where("groups > 1 and lines > 2").select("block", "main"), "block"), "line-blocks-apart")
    discard(shared)
    alike = _may_match({c: F.col(f"a.{c}") for c in TRAITS}, {c: F.col(f"b.{c}") for c in TRAITS}, min_similarity)
    match = (F.col("a.block") == F.col("b.block")) & (F.col("a.root") != F.col("b.root")) & alike
    # Very many lines can share a phrase and still differ too much.  So first only the lines that have anything to be compared
    # with are listed, not the pairs; then a pair leaves the join only if its lines are similar.
    others = saved(apart.where("root != main").alias("a").join(apart.alias("b"), match, "left_semi"), "line-others")
    partners = saved(apart.alias("a").join(others.alias("b"), match, "left_semi"), "line-partners")
    discard(apart)
    new = others.select("line_id").unionByName(partners.select("line_id")).distinct().join(codes, "line_id", "left_anti")
    codes = codes.unionByName(saved(_codes(docs, places.join(new, "line_id")), "line-codes"))
    # The more lines a block has, the more tasks share its comparisons.
    parts = others.groupBy("block").agg(F.ceil(F.sqrt(F.count("*")) / 4).cast("int").alias("parts"))
    a = others.join(codes, "line_id").join(parts, "block").withColumn("part", F.pmod(F.xxhash64("line_id"), "parts").cast("int")).alias("a")
    b = partners.join(codes, "line_id").join(parts, "block").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).alias("b")
    once = (F.col("b.root") == F.col("b.main")) | (F.col("a.line_id") < F.col("b.line_id"))
    allowed = _allowed(F.greatest("a.size", "b.size"), min_similarity)
    similar = F.when(match & once, F.call_function("levenshtein", F.col("a.code"), F.col("b.code"), allowed) >= 0)
    found = a.join(b, (F.col("a.block") == F.col("b.block")) & (F.col("a.part") == F.col("b.part")) & similar)
    # One link from a line to each other group is enough.
    found = found.groupBy(F.col("a.line_id").alias("a"), F.col("b.root").alias("root")).agg(F.min("b.line_id").alias("b"))
    return links.unionByName(found.select("a", "b"))


def repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int = MIN_WORDS,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """``doc_id, repeated``: numbers (from 0) of the lines of a document that repeat an earlier one.

    Earlier means a smaller id, or a smaller number in the same document.  Only
    documents with such lines have a row.  Lines of fewer than ``min_words``
    words repeat equal lines only; null texts and lines without words repeat nothing.  Ids must be unique; equal texts under
    different ids are copies like any other.  Rows without an id are left out.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")
    measured = saved(_lines(docs, min_similarity), "lines-measured")
    lines = saved(measured.select("doc_id", "pos", "line_id").distinct(), "lines")
    places = saved(lines.groupBy("line_id").agg(F.min(F.struct("doc_id", "pos")).alias("first"), F.count("*").alias("n")), "line-places")
    classes = saved(measured.where(F.col("size") >= min_words).select("line_id", *TRAITS, "blocks").distinct(), "line-classes")
    discard(measured)
    roots = connected_components(_links(docs, classes, places.select("line_id", "first"), min_similarity))
    grouped = places.join(roots, F.col("line_id") == F.col("node"), "left")
    grouped = saved(grouped.select("line_id", "first", "n", F.coalesce("root", "line_id").alias("root")), "line-groups")
    kept = grouped.groupBy("root").agg(F.min("first").alias("kept"), F.sum("n").alias("total")).where("total > 1")
    kept = grouped.join(kept, "root").select("line_id", "kept")
    gone = lines.select("doc_id", "pos", "line_id").join(kept, "line_id").where(F.struct("doc_id", "pos") != F.col("kept"))
    return gone.groupBy("doc_id").agg(F.sort_array(F.collect_list("pos")).alias("repeated"))


def without_lines(
    docs: DataFrame, repeated: DataFrame, id_col: str = "doc_id", text_col: str = "text", count_col: str | None = None
) -> DataFrame:
    """``docs`` with the listed lines cut from the text, every column in its place; a text may end up empty.

    ``count_col``, if given, names an added column with the number of lines cut.
    """
    gone = repeated.select(F.col("doc_id").alias("__id"), F.col("repeated").alias("__gone"))
    left = F.filter(F.split(docs[text_col], "\n"), lambda line, at: ~F.array_contains("__gone", at))
    text = F.when(F.col("__gone").isNull(), docs[text_col]).otherwise(F.array_join(left, "\n"))
    count = [F.coalesce(F.size("__gone"), F.lit(0)).cast("bigint").alias(count_col)] if count_col else []
    joined = docs.join(gone, docs[id_col] == gone["__id"], "left")
    return joined.select(*[text.alias(c) if c == text_col else docs[c] for c in docs.columns], *count)
