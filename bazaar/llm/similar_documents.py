"""Near-copies of whole documents by SimHash fingerprints.

A fingerprint takes the majority of every bit over the XXH64 hashes of a text's
word shingles, so texts that share most shingles differ in few bits.  All pairs
within ``max_bits`` bits are found with a hierarchical index:

1. The upper nodes are masked bit patterns.  Split the 64 bits into
   ``max_bits + 1`` blocks: two fingerprints within the limit agree on one of
   them, and by the same argument on one part of the bits that remain.  Every
   fingerprint goes to the node of each such pair of blocks, so that similar
   ones meet in at least one node, and a node stays small however many
   fingerprints there are.
2. Within a node, fingerprints are sorted by their rank in the Gray code, where
   neighbours share long patterns.  Sixteen neighbours each form a group that
   keeps the bits its members agree on, sixteen groups the next, and so on.  A pair of
   groups whose shared bits already differ too often is dropped whole.

Only distinct fingerprints enter the index, so thousands of copies cost one row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.llm.components import connected_components
from bazaar.llm.tables import saved

FANOUT = 16
SEED = 42


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The fingerprint of one text as a signed 64-bit number; 0 for a text without words.

    Words are runs of anything but space, tab and line ends, with A-Z lower-cased.
    A text of fewer words than a shingle is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_digest
    hashes = b"".join(
        [digest(joined[a:b], SEED) for a, b in zip(starts[: len(words) - last].tolist(), (ends[last:] - 1).tolist())]
    )
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(bits)
    return int(np.packbits(majority).view(">i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``doc_id, fp``: one fingerprint per row of ``docs``, whole texts, null as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            fps = pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), fps], names=["doc_id", "fp"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, fp bigint")


def _split(bits: list[int], parts: int) -> list[list[int]]:
    return [x.tolist() for x in np.array_split(np.array(bits, dtype=int), parts)]


def node_masks(max_bits: int) -> list[int]:
    """Masks of the upper nodes: one block of the 64 bits, and one part of what remains."""
    masks = []
    for block in _split(list(range(64)), max_bits + 1):
        rest = [b for b in range(64) if b not in block]
        masks += [sum(1 << b for b in block + part) for part in _split(rest, max_bits + 1)]
    return masks


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def gray_rank(fp: Column) -> Column:
    """Position of a bit pattern in the Gray code, in which neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        fp = fp.bitwiseXOR(F.shiftrightunsigned(fp, shift))
    return fp


def _levels(fps: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """(pattern, shared bits) of the single fingerprints, of groups of 16 neighbours, and so on up."""
    levels = [(fps, np.full(len(fps), ~np.uint64(0)))]
    while len(levels[-1][0]) > FANOUT:
        pattern, shared = levels[-1]
        first = np.arange(0, len(pattern), FANOUT)
        every = np.repeat(pattern[first], FANOUT)[: len(pattern)]
        agreed = np.bitwise_and.reduceat(shared & ~(pattern ^ every), first)
        levels.append((pattern[first], agreed))
    return levels


def close_pairs(fps: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """All positions i < j of ``fps`` (in Gray order) that differ in at most ``max_bits`` bits."""
    levels = _levels(fps)
    top = len(levels[-1][0])
    left, right = np.triu_indices(top)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    stack = [(len(levels) - 1, left, right)]
    while stack:
        level, a, b = stack.pop()
        pattern, shared = levels[level]
        near = np.bitwise_count((pattern[a] ^ pattern[b]) & shared[a] & shared[b]) <= max_bits
        a, b = a[near], b[near]
        if level == 0:
            found.append((a[a < b], b[a < b]))
            continue
        below = len(levels[level - 1][0])
        for at in range(0, len(a), 4096):  # bounds the memory of one step
            i = a[at : at + 4096, None, None] * FANOUT + np.arange(FANOUT)[None, :, None]
            j = b[at : at + 4096, None, None] * FANOUT + np.arange(FANOUT)[None, None, :]
            i, j = (x.ravel() for x in np.broadcast_arrays(i, j))
            inside = (i <= j) & (j < below)
            stack.append((level - 1, i[inside], j[inside]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, int), np.empty(0, int))


def _links_in_nodes(node: np.ndarray, fps: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints of the same node; rows come sorted by node."""
    starts = np.flatnonzero(np.concatenate(([True], node[1:] != node[:-1])))
    sizes = np.diff(np.append(starts, len(node)))
    left, right = [], []
    # Small nodes all at once: compare every row with the next, the one after it, and so on.
    size = np.repeat(sizes, sizes)
    small = np.flatnonzero((size > 1) & (size <= FANOUT))
    for step in range(1, FANOUT):
        i = small[small + step < len(node)]
        i = i[(node[i] == node[i + step])]
        i = i[np.bitwise_count(fps[i] ^ fps[i + step]) <= max_bits]
        left.append(fps[i])
        right.append(fps[i + step])
    for start, n in zip(starts[sizes > FANOUT], sizes[sizes > FANOUT]):
        own = fps[start : start + n]
        i, j = close_pairs(own, max_bits)
        left.append(own[i])
        right.append(own[j])
    return np.concatenate(left), np.concatenate(right)


def similar_fingerprints(fps: DataFrame, max_bits: int = 2) -> DataFrame:
    """``a, b``: every pair of distinct values of ``fps(fp)`` within ``max_bits`` bits.

    A pair that meets in several nodes appears once for each.
    """
    masks = node_masks(max_bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept_node, kept_fp = np.empty(0, np.int64), np.empty(0, np.uint64)

        def links(node: np.ndarray, own: np.ndarray) -> pa.RecordBatch:
            a, b = _links_in_nodes(node, own, max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

        for batch in batches:
            # A node is (mask, pattern); consecutive numbers stand for it within the batch.
            mask, fp = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            fp = np.concatenate((kept_fp, fp.view(np.uint64)))
            mask = np.concatenate((kept_node, mask))
            pattern = fp & np.array(masks, np.uint64)[mask]
            new = np.concatenate(([True], (mask[1:] != mask[:-1]) | (pattern[1:] != pattern[:-1]))) if len(fp) else []
            node = np.cumsum(new)
            if not len(node):
                continue
            # The last node may go on in the next batch.
            done = int(np.searchsorted(node, node[-1]))
            kept_node, kept_fp = mask[done:], fp[done:]
            if done:
                yield links(node[:done], fp[:done])
        if len(kept_fp):
            yield links(np.zeros(len(kept_fp), np.int64), kept_fp)

    fp = F.col("fp")
    nodes = fps.select(
        F.explode(F.array(*[F.struct(F.lit(k).cast("bigint").alias("mask"), fp.bitwiseAND(F.lit(_signed(m))).alias("pattern")) for k, m in enumerate(masks)])).alias("n"),
        fp,
    ).select("n.mask", "fp", "n.pattern", gray_rank(fp).alias("rank"))
    return (
        nodes.repartition("mask", "pattern")
        .sortWithinPartitions("mask", "pattern", "rank")
        .select("mask", "fp")
        .mapInArrow(run, "a bigint, b bigint")
    )


def similar_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Documents link when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest ``doc_id`` that links lead to, the document's
    own included.  Null and empty texts have the fingerprint zero and link like
    any other.  Repeated rows come back as often as they went in, an empty table
    gives an empty table, and columns other than the two named are ignored.
    """
    prints = saved(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = saved(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(similar_fingerprints(distinct.select("fp"), max_bits))
    members = distinct.join(roots, distinct["fp"] == roots["node"], "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root")
    )
    least = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = members.join(least, "root").select("fp", "component_id")
    return prints.join(named, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that come first in their group of near-copies, all columns as they were.

    An id names one document: of rows that repeat it, one stays.  Rows without an
    id can't be told apart in ``found``, so all of them stay.
    """
    first = found.where("doc_id = component_id").groupBy(F.col("doc_id").alias(id_col)).agg(F.count("*").alias("__rows"))
    single = docs.join(first.where("__rows = 1").select(id_col), id_col, "left_semi")
    repeated = docs.join(first.where("__rows > 1").select(id_col), id_col, "left_semi").dropDuplicates([id_col])
    return docs.where(docs[id_col].isNull()).unionByName(single).unionByName(repeated)
