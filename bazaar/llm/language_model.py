"""How likely a text is under a language model with Katz backoff, learned from the corpus itself.

The chance of a token after the ``order - 1`` tokens before it comes from counts:
a sequence seen in training has its count lowered as Good and Turing suggest,
and what that frees goes to the tokens never seen there, shared out as the model
of the next lower order says.  The share (backoff weight) is set so that all
chances after the same tokens add up to one.

Texts are read once and kept in chunks of about a million tokens.  A chunk asks
for each different sequence once, however often it occurs, so no sequence, be it a
third of the corpus, makes more than one row per chunk:

1. Each chunk sends its sequences with their counts to tables partitioned by
   sequence, which send back the totals.
2. The first chunk that holds a sequence adds it to the sums of the tokens before
   it; the tables return these sums as backoff weights.  This repeats for each order.
3. Each chunk follows the backoff for each of its tokens and adds up its documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.llm.repeated_passages import word_ids
from bazaar.llm.repeated_windows import joined
from bazaar.llm.tables import saved, shuffle_partitions

ORDER = 2
CHUNK_TOKENS = 1 << 20
#: Sequences that one partition of a table gets from all chunks together, about.
TABLE_ROWS = 1 << 22
#: Counts up to this are lowered.
LOWERED = 5
#: Words hold no spaces, so these marks equal none of them.
START, END = (np.uint64(xxhash.xxh64_intdigest(mark)) for mark in (b" start", b" end"))
CHUNK = "chunk bigint, words binary, tokens binary, rows array<bigint>, doc_ids array<bigint>, learn array<boolean>, sizes array<bigint>"
SENT = "label string, part int, chunk bigint, sequences binary, sums binary"
ANSWER = "label string, part int, chunk bigint, packed binary, times array<bigint>"



def pack(values: np.ndarray) -> bytes:
    return zstandard.compress(values.tobytes(), level=1)


def unpack(packed: bytes) -> bytes:
    return zstandard.decompress(packed)


def _chunks(texts: DataFrame, order: int) -> DataFrame:
    """The corpus as rows of ``CHUNK``: different tokens, the text in places of those, and its documents.

    Each document, or piece of a long one, has the ``order - 1`` tokens before it in front.
    """

    def row(number: int, pieces: list[tuple[int, int | None, bool, np.ndarray]]) -> pa.RecordBatch:
        rows, doc_ids, learn, ids = zip(*pieces)
        words, tokens = np.unique(np.concatenate(ids), return_inverse=True)
        sizes = [len(i) - order + 1 for i in ids]
        columns = [[number], [words.tobytes()], [pack(tokens.astype(np.int32))], [rows], [doc_ids], [learn], [sizes]]
        types = [pa.int64(), pa.binary(), pa.binary(), *[pa.list_(t) for t in (pa.int64(), pa.int64(), pa.bool_(), pa.int64())]]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=[c.split()[0] for c in CHUNK.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = at = TaskContext.get().partitionId() << 40
        pieces, held = [], 0
        for batch in batches:
            for doc_id, text, learn in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), batch.column(2).to_pylist()):
                ids = np.concatenate((np.full(order - 1, START), word_ids((text.as_py() or b"").lower()), [END]))
                at += 1
                for start in range(0, len(ids) - order + 1, CHUNK_TOKENS):
                    pieces.append((at, doc_id, learn, ids[start : start + CHUNK_TOKENS + order - 1]))
                    held += len(pieces[-1][-1])
                    if held >= CHUNK_TOKENS:
                        yield row(number, pieces)
                        number, pieces, held = number + 1, [], 0
        if pieces:
            yield row(number, pieces)

    return saved(texts.mapInArrow(run, CHUNK), "language-chunks")


@dataclass
class _Level:
    """Sequences of one length in training: how many in all, how many different ones, and how often they occur."""

    total: int
    different: int
    #: How many different sequences occur once, twice, and so on up to ``LOWERED + 1`` times.
    times: list[int]

    def __post_init__(self) -> None:
        n, r = np.array([0, *self.times], float), np.arange(1, LOWERED + 1)
        with np.errstate(divide="ignore", invalid="ignore"):
            rest = (LOWERED + 1) * n[-1] / n[1]
            kept = ((r + 1) * n[r + 1] / (r * n[r]) - rest) / (1 - rest)
        # Where there are too few sequences for a useful estimate, half a count goes.
        kept = np.where((kept > 0) & (kept < 1), kept, (r - 0.5) / r)
        self.lowered = np.append(0, kept * r)
        self.freed = float(n[1:-1] @ (r - self.lowered[1:]))

    def counts(self, counts: np.ndarray) -> np.ndarray:
        """The lowered counts."""
        return np.where(counts > LOWERED, counts, self.lowered[np.minimum(counts, LOWERED)])


class _Chunk:
    """One chunk, with what the tables have answered."""

    def __init__(self, row: dict, order: int, levels: list[_Level] = ()):
        self.row, self.levels = row, levels
        self.sizes = np.array(row["sizes"])
        self.ids = np.frombuffer(row["words"], np.uint64)[np.frombuffer(unpack(row["tokens"]), np.int32)]
        #: Places of the tokens to score, past the ones in front of each piece.
        self.at = np.arange(self.sizes.sum()) + np.repeat(np.arange(1, len(self.sizes) + 1) * (order - 1), self.sizes)

    def sequences(self, length: int, before: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``length`` tokens that end ``before`` places ahead of each token: different ones, a place of each, and which one each token has."""
        ids = reduce(joined, [self.ids[i : len(self.ids) - length + 1 + i] for i in range(length)])
        return np.unique(ids[self.at - before - length + 1], return_index=True, return_inverse=True)

    def answer(self, label: str, dtype: type) -> np.ndarray:
        """What the tables sent back, in the order of the different sequences."""
        parts = sorted((a["part"], a["packed"]) for a in self.row["answers"] if a["label"] == label)
        return np.frombuffer(b"".join(unpack(packed) for _, packed in parts), dtype)

    def chances(self, length: int) -> np.ndarray:
        """Probability of each token after the ``length - 1`` before it."""
        level = self.levels[length - 1]
        counts = (self.answer(f"count {length}", np.int64) >> 1)[self.sequences(length)[2]]
        if length == 1:
            # All unknown words together get what was freed, or one count if nothing was.
            return np.where(counts > 0, level.counts(counts), level.freed or 1) / (level.total + (level.freed == 0))
        total, weight = self.answer(f"after {length}", np.float64).reshape(-1, 2)[self.sequences(length - 1, 1)[2]].T
        return np.where(counts > 0, level.counts(counts) / np.maximum(total, 1), weight * self.chances(length - 1))

    def own_counts(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Different sequences, and how often each occurs in the documents to learn from."""
        different, _, which = self.sequences(length)
        learn = np.repeat(np.array(self.row["learn"], bool), self.sizes)
        return different, np.bincount(which, learn, len(different))[:, None]

    def own_sums(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Different beginnings of sequences, each with the count, lowered count and lower-order chance of the endings seen first here."""
        answer = self.answer(f"count {length}", np.int64)
        _, place, _ = self.sequences(length)
        before, _, which = self.sequences(length - 1, 1)
        first = (answer & 1 > 0) & (answer > 1)
        counts, place = answer[first] >> 1, place[first]
        sums = [counts, self.levels[length - 1].counts(counts), self.chances(length - 1)[place]]
        return before, np.stack([np.bincount(which[place], s, len(before)) for s in sums], axis=1)


def _total_counts(sums: np.ndarray, first: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Each total, doubled, plus one for the first chunk that asks; and how the totals are spread."""
    totals = sums[:, 0].astype(np.int64)
    times = np.bincount(np.minimum(totals, LOWERED + 2), minlength=LOWERED + 3)[1:-1]
    return 2 * totals[which] + (first[which] == np.arange(len(which))), [int(totals.sum()), int((totals > 0).sum()), *times.tolist()]


def _backoff(sums: np.ndarray, first: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, None]:
    """What to divide the counts of all endings by, and the weight of the lower order for endings never seen."""
    count, lowered, lower_chance = sums.T
    total = count + ((count > 0) & (count == lowered))  # unseen endings get one count if nothing was freed
    weight = np.where(count > 0, (1 - lowered / np.maximum(total, 1)) / (1 - np.where(count > 0, lower_chance, 0)), 1)
    return np.stack([total, weight], axis=1)[which], None


def _exchange(state: DataFrame, parts: int, send: Callable[[dict], dict[str, tuple[np.ndarray, np.ndarray]]], add_up: Callable, name: str) -> DataFrame:
    """Add up what chunks send per sequence, over tables partitioned by sequence, and write the answers to each chunk."""

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                for label, (sequences, sums) in send(row).items():
                    part = ((sequences >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)
                    edges = np.flatnonzero(np.diff(part, prepend=-1, append=parts))
                    rows = [
                        (label, int(part[a]), row["chunk"], sequences[a:b].tobytes(), pack(sums[a:b].astype(float)))
                        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())
                    ]
                    types = [pa.string(), pa.int32(), pa.int64(), pa.binary(), pa.binary()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=[c.split()[0] for c in SENT.split(", ")])

    def answer(group: pa.Table) -> pa.Table:
        group = group.sort_by("chunk")
        sequences = [np.frombuffer(s, np.uint64) for s in group["sequences"].to_pylist()]
        sums = np.frombuffer(b"".join(map(unpack, group["sums"].to_pylist()))).reshape(sum(map(len, sequences)), -1)
        different, first, which = np.unique(np.concatenate(sequences), return_index=True, return_inverse=True)
        totals = np.stack([np.bincount(which, s, len(different)) for s in sums.T], axis=1)
        answers, times = add_up(totals, first, which)
        packed = [pack(a) for a in np.split(answers, np.cumsum([len(s) for s in sequences])[:-1])]
        spread = pa.array([times] + [None] * (len(packed) - 1), pa.list_(pa.int64()))
        return group.select(["label", "part", "chunk"]).append_column("packed", pa.array(packed, pa.binary())).append_column("times", spread)

    return saved(state.mapInArrow(sent, SENT).groupBy("label", "part").applyInArrow(answer, ANSWER), name)


def _with_answers(chunks: DataFrame, answers: list[DataFrame]) -> DataFrame:
    """The chunks, each with all its answers; these are no longer than the chunk."""
    own = reduce(DataFrame.unionByName, answers).groupBy("chunk").agg(F.collect_list(F.struct("label", "part", "packed")).alias("answers"))
    return chunks.join(own, "chunk")


def score(docs: DataFrame, learn: Column | None = None, id_col: str = "doc_id", text_col: str = "text", order: int = ORDER) -> DataFrame:
    """``doc_id, learned, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    Tokens are words (A to Z in lower case), then an end mark.  The model learns from
    the rows for which ``learn`` is true (by default all; null is false).  ``score`` is the
    base-10 logarithm of the text's probability, ``base_score`` the same under single-word counts
    plus one; all words unknown to training count as one word.  ``n_known`` tokens occur in training,
    which had ``train_tokens``.  Null and empty texts have the end mark alone.  Repeated rows are
    scored, and learned from, as often as they occur; ids may be null; other columns are
    ignored.  Without rows to learn from, every token is unknown and certain.
    """
    learn = F.coalesce(learn if learn is not None else F.lit(True), F.lit(False))
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"), learn.alias("learn"))
    chunks = _chunks(texts, order)
    tokens = chunks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, b: a + b))).first()[0] or 0
    parts = max(shuffle_partitions(docs), tokens // TABLE_ROWS)

    lengths = range(1, order + 1)
    counted = _exchange(
        chunks, parts, lambda row: {f"count {n}": _Chunk(row, order).own_counts(n) for n in lengths}, _total_counts, "language-counts"
    )
    spread = counted.groupBy("label").agg(F.array(*[F.sum(F.col("times")[i]) for i in range(LOWERED + 3)]).alias("times"))
    spread = {row["label"]: row["times"] for row in spread.collect()}
    levels = [_Level(t[0], t[1], t[2:]) for t in (spread.get(f"count {n}", [0] * (LOWERED + 3)) for n in lengths)]

    answers = [counted]
    for length in lengths[1:]:
        send = lambda row, n=length: {f"after {n}": _Chunk(row, order, levels).own_sums(n)}
        answers.append(_exchange(_with_answers(chunks, answers), parts, send, _backoff, "language-weights"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                chunk = _Chunk(row, order, levels)
                counts = (chunk.answer("count 1", np.int64) >> 1)[chunk.sequences(1)[2]]
                base = np.log10((counts + 1) / (levels[0].total + levels[0].different + 1))
                starts = np.cumsum(chunk.sizes) - chunk.sizes
                sums = [np.add.reduceat(x, starts) for x in ((counts > 0).astype(np.int64), base, np.log10(chunk.chances(order)))]
                columns = [row["rows"], row["doc_ids"], row["learn"], chunk.sizes, *sums]
                names = ["row", "doc_id", "learned", "n_tokens", "n_known", "base_score", "score"]
                types = [pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    pieces = _with_answers(chunks, answers).mapInArrow(
        scored, "row bigint, doc_id bigint, learned boolean, n_tokens bigint, n_known bigint, base_score double, score double"
    )
    summed = pieces.groupBy("row", "doc_id", "learned").agg(*[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")])
    return summed.select(
        "doc_id", "learned", "n_tokens", "n_known", F.lit(levels[0].total).cast("bigint").alias("train_tokens"), "base_score", "score"
    )
