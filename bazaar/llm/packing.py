"""Training sequences of a fixed length, packed from tokenised documents by best fit.

Documents are sorted by length, longest first, and each goes into the smallest
gap that still takes it.  Documents of one length are interchangeable, and so
are gaps of one size, so a step matches whole classes: the sweep finds the
next gap size at or above a document length, conflicts are settled by rank (the
k-th document takes the k-th gap), and what is left of those gaps becomes a new
class.  There are at most as many classes as a sequence has tokens, however
many documents there are; the documents themselves only look up their rank.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bazaar.llm.tables import saved
from bazaar.operators.numbering import number_rows

SEQUENCE_TOKENS = 4096
END_ID = 1
#: Words a worker remembers the token ids of, at most.
REMEMBERED = 1_000_000
#: Marks that often follow a word.
MARKS = b".,;:!?*#$%&|)"


class WordIds(dict):
    """Token ids of words as little-endian 32-bit numbers, remembered as words come up.

    For tokenizers that never join tokens across white space and ignore the case of A-Z.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: bytes) -> bytes:
        bare = word.rstrip(MARKS)
        if bare != word and bare[-1:].isalpha():
            ids = self[bare] + self[word[len(bare) :]]  # a letter and a mark never share a token
        else:
            ids = self.encode(word.decode())
        if len(self) < REMEMBERED:
            self[word] = ids
        return ids

    def of(self, text: bytes) -> bytes:
        if b"<|" in text:  # may spell a special token, whose case matters
            return self.encode(text.decode())
        return b"".join([self[word] for word in text.lower().split()])


@lru_cache(maxsize=1)
def _word_ids(tokenizer_json: str) -> WordIds:
    return WordIds(Tokenizer.from_str(tokenizer_json))


def tokenized_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` (and ``ids``, if asked for): each document's tokens and ``end_id``.

    Only documents longer than a sequence are cut, into pieces of a whole
    sequence; the last may be shorter.  A null text is an empty one: just ``end_id``.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids
    end, width = np.array([end_id], "<u4").tobytes(), 4 * sequence_tokens

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(tokenizer_json)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                ids = words.of(text.as_py() or b"") + end
                for piece, at in enumerate(range(0, len(ids), width)):
                    part = ids[at : at + width]
                    own = (np.frombuffer(part, "<i4").tolist(),) if with_ids else ()
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), *own))
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            columns = list(zip(*rows)) or [()] * (5 + with_ids)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names[: len(columns)])

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, schema)


def best_fit_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where documents go, given how many there are of each length.

    Returns runs ``(first rank, first sequence, documents per sequence, offset)``
    sorted by rank, for documents ranked from 0 by falling length.  Document
    ``i`` of a run is number ``i % per`` at its offset in sequence ``first + i // per``.
    """
    runs: list[tuple[int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # size: runs of sequences (first, count)
    sizes: list[int] = []
    rank = sequences = 0

    def leave(gap: int, first: int, count: int) -> None:
        if gap and count:
            if gap not in gaps:
                gaps[gap] = []
                insort(sizes, gap)
            gaps[gap].append((first, count))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                gap = sizes[at]
                first, count = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], sizes[at]
            else:
                gap, first = capacity, sequences
                count = -(-left // (capacity // length))
                sequences += count
            per = gap // length  # what is left of the gap stays the smallest that fits
            full = min(count, left // per)
            rest = left - full * per if full < count else 0
            runs.append((rank, first, per, capacity - gap))
            leave(gap - per * length, first, full)
            if rest:
                leave(gap - rest * length, first + full, 1)
            leave(gap if gap < capacity else 0, first + full + bool(rest), count - full - bool(rest))
            rank += full * per + rest
            left -= full * per + rest
    return np.array(runs, np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces(doc_id, piece, length, ...)``.

    Pieces fill every sequence from offset 0 without gaps.  Repeated rows are
    packed as often as they occur; an empty table gives an empty table.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = best_fit_plan(counts, capacity)
    ranked = number_rows(pieces, [F.desc("length"), F.col("doc_id"), F.col("piece")], out="rank")
    names = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank, length = (batch.column(n).to_numpy(zero_copy_only=False) for n in ("rank", "length"))
            first_rank, first_sequence, per, offset = plan[np.searchsorted(plan[:, 0], rank - 1, "right") - 1].T
            number = rank - 1 - first_rank
            own = [batch.column(n) for n in names]
            places = [pa.array(first_sequence + number // per), pa.array(offset + number % per * length)]
            yield pa.RecordBatch.from_arrays(own + places, names=[*names, "sequence_id", "offset"])

    schema = ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes)
    return ranked.mapInArrow(place, f"{schema}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, **options) -> DataFrame:
    """Tokenise and pack ``docs``; see :func:`tokenized_pieces` for the options.

    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(saved(tokenized_pieces(docs, path, **options), "pieces"), options.get("sequence_tokens", SEQUENCE_TOKENS))
