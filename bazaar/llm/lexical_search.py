"""Ranked word search over a corpus through bit-sliced Bloom signatures.

Every document has a signature, a row of bits in which each of its terms sets a
few.  Signatures of many documents lie side by side and are stored by bit (as
slices), so the documents that may hold a term are the AND of a few slices.  That
overestimates: it never misses a document, but adds some.  A term that occurs
often also sets bits for "at least 2", "at least 3" and so on, so slices bound
the count as well.  A search then takes four steps:

1. Count how many documents hold each search term, for the weights.
2. Sum the weights of the terms that each document may hold: an upper bound of its score.
3. Score the documents with the highest bounds exactly; the last place they reach is a lower limit.
4. Score every document whose bound reaches that limit exactly, and rank those.

No document is left out unless its bound proves that it can't reach the ranking.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.llm.repeated_passages import word_ids
from bazaar.llm.repeated_windows import joined
from bazaar.llm.tables import saved

#: Lower-case letters for A to Z, digits, and a space for every other ASCII character.
TERM_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
#: A signature says whether a term occurs at least this often.
COUNTS = np.array([1, 2, 3, 4, 6, 8, 12, 16, 24, 32])
#: Bits that a term sets, and bits of a signature for each term and count in it, at least.
PROBES, BITS_PER_ENTRY = 3, 10
#: Documents side by side in one row of the index, and bits of a row, at most.
WIDTH, ROW_BITS = 512, 1 << 27
#: Searches answered in one pass over the index, and their characters, at most.
SEARCHES, CHARACTERS = 1_000, 1_000_000
TOP = 20


def term_ids(text: bytes) -> np.ndarray:
    """One identifier per term: runs of letters, digits and non-ASCII characters, A to Z in lower case."""
    return word_ids(text.translate(TERM_BYTES))


def _probes(ids: np.ndarray, level: int, bits: int) -> np.ndarray:
    """The bits, a row for each probe, that say "this term occurs at least ``COUNTS[level]`` times"."""
    h = joined(ids, np.uint64(level))
    steps = np.arange(PROBES, dtype=np.uint64)[:, None]
    return ((h + steps * ((h >> np.uint64(32)) | np.uint64(1))) & np.uint64(bits - 1)).astype(np.int64)


class _Slices:
    """Signatures of one length, by bit."""

    def __init__(self, bits: int):
        self.bits = bits
        self.width = min(WIDTH, max(8, ROW_BITS // bits))
        self.slices = np.zeros((bits, self.width // 8), np.uint8)
        self.doc_ids: list[int | None] = []
        self.sizes: list[int] = []

    def add(self, doc_id: int | None, size: int, terms: np.ndarray, counts: np.ndarray) -> None:
        byte, bit = divmod(len(self.doc_ids), 8)
        for level, least in enumerate(COUNTS):
            often = terms[counts >= least]
            if not len(often):
                break
            self.slices[_probes(often, level, self.bits), byte] |= np.uint8(128 >> bit)
        self.doc_ids.append(doc_id)
        self.sizes.append(size)

    def row(self) -> pa.RecordBatch:
        used = np.ascontiguousarray(self.slices[:, : -(-len(self.doc_ids) // 8)])
        columns = [pa.array([self.bits]), pa.array([self.doc_ids], pa.list_(pa.int64())), pa.array([self.sizes], pa.list_(pa.int64()))]
        return pa.RecordBatch.from_arrays([*columns, pa.array([used.tobytes()], pa.binary())], names=["bits", "doc_ids", "sizes", "slices"])


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``bits, doc_ids, sizes, slices``: signatures of all documents with terms, written as a table.

    ``sizes`` are numbers of terms.  Documents with about as many different terms
    share rows, so that each signature is as long as its document needs.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_groups: dict[int, _Slices] = {}
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                ids = term_ids(text.as_py() or b"")
                if not len(ids):
                    continue
                terms, counts = np.unique(ids, return_counts=True)
                entries = int(np.searchsorted(COUNTS, counts, "right").sum())
                bits = 1 << max(6, (entries * BITS_PER_ENTRY - 1).bit_length())
                group = open_groups.pop(bits, None) or _Slices(bits)
                group.add(doc_id, len(ids), terms, counts)
                if len(group.doc_ids) == group.width:
                    yield group.row()
                else:
                    open_groups[bits] = group
        for group in open_groups.values():
            yield group.row()

    rows = _texts(docs, id_col, text_col).mapInArrow(run, "bits bigint, doc_ids array<bigint>, sizes array<bigint>, slices binary")
    return saved(rows, "signatures")


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))


@dataclass
class _Searches:
    """A block of searches: their different terms, and for each search the places of its terms and its repeats."""

    terms: np.ndarray
    of_search: list[tuple[np.ndarray, np.ndarray]]
    weights: np.ndarray | None = None
    n_docs: int = 0
    n_terms: int = 0

    @classmethod
    def of(cls, texts: list[str | None]) -> _Searches:
        ids = [term_ids((t or "").encode()) for t in texts]
        terms = np.unique(np.concatenate(ids))
        return cls(terms, [np.unique(np.searchsorted(terms, own), return_counts=True) for own in ids])

    def places(self, ids: np.ndarray) -> np.ndarray:
        """Places in ``terms`` of those ``ids`` that are search terms."""
        at = np.minimum(np.searchsorted(self.terms, ids), len(self.terms) - 1)
        return at[self.terms[at] == ids]

    def shares(self, counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """What a term adds per weight if it occurs ``counts`` times in documents of ``sizes`` terms; grows with the count."""
        m = 75 + 25 * sizes * self.n_docs // self.n_terms
        return 1_000_000_000 * counts // (1000 * counts + 12 * m)


def _with_weights(texts: DataFrame, index: DataFrame, searches: _Searches) -> _Searches:
    """The searches with the weight of each term, from counts over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(searches.terms), np.int64)
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                held[np.unique(searches.places(term_ids(text.as_py() or b"")))] += 1
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], names=["term", "n"])

    total = index.select(F.size("doc_ids").alias("docs"), F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, b: a + b).alias("terms"))
    n_docs, n_terms = total.agg(F.sum("docs"), F.sum("terms")).first()
    counts = dict(texts.select("text").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n")).collect())
    weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * counts.get(t, 0) + 1))) for t in range(len(searches.terms))]
    return _Searches(searches.terms, searches.of_search, np.array(weights), n_docs, n_terms)


def _bounds(searches: _Searches, bits: int, sizes: np.ndarray, slices: bytes) -> Iterator[np.ndarray]:
    """For each search, an upper bound of the score of every document in a row of the index."""
    table = np.frombuffer(slices, np.uint8).reshape(bits, -1)
    # A term that is seen at least COUNTS[i] times, but not COUNTS[i + 1], occurs at most once less than that.
    most = np.append(COUNTS[1:] - 1, 1 << 30)
    shares = np.vstack([np.zeros(len(sizes), np.int64), *[searches.shares(np.int64(n), sizes) for n in most]])
    added = np.zeros((len(searches.terms), len(sizes)))
    left, may_hold = np.arange(len(searches.terms)), None
    for level in range(len(COUNTS)):
        own = np.bitwise_and.reduce(table[_probes(searches.terms[left], level, bits)])
        may_hold = own if may_hold is None else own & may_hold
        some = may_hold.any(axis=1)
        left, may_hold = left[some], may_hold[some]
        if not len(left):
            break
        added[left] += np.unpackbits(may_hold, axis=1, count=len(sizes)) * (shares[level + 1] - shares[level]).astype(float)
    added *= searches.weights[:, None]
    for terms, repeats in searches.of_search:
        yield repeats @ added[terms]


def _candidates(index: DataFrame, searches: _Searches, limits: np.ndarray, top: int | None) -> DataFrame:
    """``search, doc_id, bound`` of documents whose bound reaches the search's limit; with ``top``, the best so many of each index row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bits, doc_ids, sizes, slices in zip(*(c.to_pylist() for c in batch.columns)):
                found, named = [], np.array([d is not None for d in doc_ids])
                doc_ids = np.array([d or 0 for d in doc_ids])
                for search, bound in enumerate(_bounds(searches, bits, np.array(sizes), slices)):
                    at = np.flatnonzero((bound >= limits[search]) & named)
                    if top is not None and len(at) > top:
                        at = at[np.argpartition(-bound[at], top)[:top]]
                    found.append((np.full(len(at), search), doc_ids[at], bound[at]))
                columns = [pa.array(np.concatenate(c)) for c in zip(*found)]
                yield pa.RecordBatch.from_arrays(columns, names=["search", "doc_id", "bound"])

    return index.mapInArrow(run, "search bigint, doc_id bigint, bound double")


def _best(found: DataFrame, value: str, top: int) -> DataFrame:
    order = Window.partitionBy("search").orderBy(F.desc(value), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _scores(texts: DataFrame, candidates: DataFrame, searches: _Searches) -> DataFrame:
    """``search, doc_id, score`` of the candidates, from their whole texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple[int, int, int]] = []
            for doc_id, text, wanted in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), batch.column(2).to_pylist()):
                ids = term_ids(text.as_py() or b"")
                counts = np.bincount(searches.places(ids), minlength=len(searches.terms))
                added = searches.weights * searches.shares(counts, np.int64(len(ids)))
                for search in wanted:
                    terms, repeats = searches.of_search[search]
                    rows.append((search, doc_id, int(repeats @ added[terms])))
            columns = [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else ((), (), ()))]
            yield pa.RecordBatch.from_arrays(columns, names=["search", "doc_id", "score"])

    # One search block bounds the list of every document.
    wanted = candidates.groupBy("doc_id").agg(F.collect_set("search").alias("wanted"))
    scored = texts.join(wanted, "doc_id").select("doc_id", "text", "wanted").mapInArrow(run, "search bigint, doc_id bigint, score bigint")
    return scored.groupBy("search", "doc_id").agg(F.max("score").alias("score"))


def _answer(texts: DataFrame, index: DataFrame, searches: _Searches, top: int) -> DataFrame:
    """``search, rank, doc_id, score`` for one block of searches."""
    searches = _with_weights(texts, index, searches)
    limits = np.ones(len(searches.of_search))
    likely = saved(_best(_candidates(index, searches, limits, top), "bound", top), "search-likely")
    reached = _best(_scores(texts, likely, searches), "score", top).where(F.col("rank") == top)
    for row in reached.select("search", "score").collect():
        limits[row["search"]] = max(row["score"], 1)
    candidates = saved(_candidates(index, searches, limits, None).select("search", "doc_id"), "search-candidates")
    return _best(_scores(texts, candidates, searches).where("score > 0"), "score", top)


def search(
    docs: DataFrame,
    searches: DataFrame,
    top: int = TOP,
    id_col: str = "doc_id",
    text_col: str = "text",
    search_id_col: str = "item_id",
    search_text_col: str = "text",
) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` documents with the highest scores above 0 for each search text.

    A term that ``df`` of ``N`` documents hold weighs ``floor(1000 * ln((2N + 2) / (2df + 1)))``; its share of
    that grows with its count in a document and shrinks with the document's length.  Equal scores
    rank by id.  Null and empty texts, on either side, have no terms and are in no result.  Every
    row of ``searches`` is a search of its own, also where ids are null or repeat.  Documents without
    an id count in the weights but can't be found; rows that share an id are found once, by the best one.
    Searches are read in blocks, each answered against all documents.
    """
    spark = docs.sparkSession
    texts, index = _texts(docs, id_col, text_col), build_index(docs, id_col, text_col)
    named = searches.select(F.col(search_id_col).alias("item_id"), F.col(search_text_col).cast("string").alias("text"))
    item_id = named.schema["item_id"].dataType.simpleString()
    result = spark.createDataFrame([], f"item_id {item_id}, rank int, doc_id bigint, score bigint")
    block: list = []

    def answered() -> DataFrame:
        own = _Searches.of([row["text"] for row in block])
        names = F.broadcast(spark.createDataFrame([(i, row["item_id"]) for i, row in enumerate(block)], f"search bigint, item_id {item_id}"))
        ranked = saved(_answer(texts, index, own, top), "search-results")
        return ranked.join(names, "search").select("item_id", "rank", "doc_id", "score")

    if index.isEmpty():
        return result
    for row in named.where(F.length("text") > 0).toLocalIterator():
        block.append(row)
        if len(block) == SEARCHES or sum(len(r["text"]) for r in block) >= CHARACTERS:
            result, block = result.unionByName(answered()), []
    return result.unionByName(answered()) if block else result
