"""Windows of a text that an earlier document also contains.

A text is a row of units (bytes or words), a window is a fixed number of units
in a row, and a window is *repeated* when it also starts in a document with a
smaller id.  Comparing every window of a corpus would move many times its size,
so windows travel in runs:

1. Identifiers of longer and longer strings come from those of shorter ones: a
   string of ``2n`` units is named by the identifiers of its halves.
2. A window belongs to the bucket of the smallest identifier among its short
   strings (grams).  That depends on nothing but the window, so equal windows
   share a bucket; neighbours mostly share one too and form a run.
3. Equal runs are settled at once: the document with the smallest id keeps its
   run, in all others every window of the run is repeated.
4. Only where a bucket holds different runs are its windows compared one by one,
   and of equal runs only the first.

The texts themselves travel compressed, and only to the rows of their document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.llm.tables import saved, shuffle_partitions

Units = Callable[[bytes], np.ndarray]
MIX = np.uint64(0x9E3779B97F4A7C15)


def joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One identifier for each pair of identifiers; the order of a pair matters."""
    x = (a ^ (a >> np.uint64(32))) * MIX + b
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def string_ids(units: np.ndarray, length: int) -> np.ndarray:
    """Identifier of the ``length`` units from each position on, from those of half the length."""
    if length == 1:
        return units
    half = 1 << (length - 1).bit_length() - 1  # the two halves may overlap
    ids = string_ids(units, half)
    last = len(units) - length + 1
    return joined(ids[:last], ids[length - half :][:last])


def smallest_within(ids: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbours."""
    size = 1
    last = len(ids) - width + 1
    while size * 2 <= width:
        ids = np.minimum(ids[:-size], ids[size:])
        size *= 2
    return np.minimum(ids[:last], ids[width - size :][:last])


def runs(units: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bucket, content identifier, first window and number of windows of every run of a text."""
    buckets = smallest_within(string_ids(units, gram), window - gram + 1)
    change = np.flatnonzero(buckets[1:] != buckets[:-1]) + 1
    starts = np.concatenate(([0], change))
    sizes = np.diff(np.append(starts, len(buckets)))
    if sizes.max() > window:  # the first and last window must cover the run between them
        parts = -(-sizes // window)
        within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        ends = np.repeat(starts + sizes, parts)
        starts = np.repeat(starts, parts) + within * window
        sizes = np.minimum(ends - starts, window)
    ids = string_ids(units, window)
    content = joined(joined(ids[starts], ids[starts + sizes - 1]), sizes.astype(np.uint64))
    return buckets[starts], content, starts, sizes


RUN_SCHEMA = "bucket bigint, content bigint, doc_id bigint, start bigint, size bigint"


def _all_runs(texts: DataFrame, units: Units, window: int, gram: int) -> DataFrame:
    names = ["bucket", "content", "doc_id", "start", "size"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, pending = [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                own = units(text.as_py() or b"")
                if len(own) < window:
                    continue
                bucket, content, start, size = runs(own, window, gram)
                found.append((bucket.view(np.int64), content.view(np.int64), np.full(len(start), doc_id, np.int64), start, size))
                pending += len(start)
                if pending > 100_000:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=names)
                    found, pending = [], 0
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=names)

    return texts.mapInArrow(run, RUN_SCHEMA)


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of runs sorted by bucket, content and document: the repeated ones, and those to compare by window.

    Remembers one bucket's first run across batches, so a bucket may be of any size.
    """
    bucket = content = first_doc = None
    several, held = False, []

    def rows(docs: np.ndarray, starts: np.ndarray, sizes: np.ndarray, repeated: bool) -> pa.RecordBatch:
        columns = [pa.array(docs), pa.array(starts), pa.array(sizes), pa.array(np.full(len(docs), repeated))]
        return pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "size", "repeated"])

    for batch in batches:
        if not batch.num_rows:
            continue
        b, c, doc, start, size = (x.to_numpy(zero_copy_only=False) for x in batch.columns)
        new_bucket = np.concatenate(([b[0] != bucket], b[1:] != b[:-1]))
        new_content = new_bucket | np.concatenate(([c[0] != content], c[1:] != c[:-1]))
        at = np.maximum.accumulate(np.where(new_content, np.arange(len(b)), -1))
        first = np.where(at >= 0, doc[at], first_doc if first_doc is not None else 0)
        repeated = doc > first
        yield rows(doc[repeated], start[repeated], size[repeated], True)

        group = np.cumsum(new_bucket)  # 0 goes on with the bucket of the batch before
        contents = np.bincount(group, new_content)
        contents[0] += 1 + several if bucket is not None else 0
        compare = ~repeated & (contents[group] > 1)
        yield rows(doc[compare], start[compare], size[compare], False)
        if contents[0] > 1:
            for one in held:
                yield rows(*one, False)
        if group[-1] or contents[0] > 1:
            held = []
        several = bool(contents[group[-1]] > 1)
        if not several:
            keep = ~repeated & (group == group[-1])
            held.append((doc[keep], start[keep], size[keep]))
        bucket, content, first_doc = b[-1], c[-1], first[-1]


def packed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, packed``: texts as compressed UTF-8, for joins; null counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            packed = [pack(t.as_py() or b"") for t in batch.column(1).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], names=["doc_id", "packed"])

    return _texts(docs, id_col, text_col).mapInArrow(run, "doc_id bigint, packed binary")


def unpacked(batch: pa.RecordBatch) -> Iterator[tuple[int, bytes, np.ndarray, np.ndarray]]:
    """Id, text, and starts and sizes of the spans of each row of a batch made by :func:`with_spans`."""
    unpack = zstandard.ZstdDecompressor().decompress
    spans = batch.column("spans")
    values = spans.flatten()  # without the rows that have none
    start, size = (values.field(n).to_numpy(zero_copy_only=False) for n in ("start", "size"))
    ends = np.cumsum(spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    first = 0
    for doc_id, packed, end in zip(batch.column("doc_id").to_pylist(), batch.column("packed"), ends.tolist()):
        yield doc_id, unpack(packed.as_py()), start[first:end], size[first:end]
        first = end


def with_spans(packed: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """``doc_id, packed, spans``: each text with its own spans ``(start, size)``."""
    own = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("spans"))
    return packed.join(own, "doc_id", how).select("doc_id", "packed", "spans")


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))


def repeated_windows(docs: DataFrame, units: Units, window: int, gram: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, start, size``: runs of repeated windows, by first window and number of windows.

    ``units`` turns a text (UTF-8) into one 64-bit identifier per unit.  Ids must
    be unique and not null.
    """
    settled = saved(
        _all_runs(_texts(docs, id_col, text_col), units, window, gram)
        .repartition(shuffle_partitions(docs), "bucket")
        .sortWithinPartitions("bucket", "content", "doc_id")
        .mapInArrow(_settle, "doc_id bigint, start bigint, size bigint, repeated boolean"),
        "runs",
    )

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, start, size in unpacked(batch):
                ids = string_ids(units(text), window)
                at = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
                columns = [pa.array(ids[at].view(np.int64)), pa.array(np.full(len(at), doc_id, np.int64)), pa.array(at)]
                yield pa.RecordBatch.from_arrays(columns, names=["window", "doc_id", "start"])

    compare = with_spans(packed_texts(docs, id_col, text_col), settled.where("not repeated"), "inner")
    single = compare.mapInArrow(windows, "window bigint, doc_id bigint, start bigint")
    least = F.min("doc_id").over(Window.partitionBy("window"))
    single = single.withColumn("least", least).where("doc_id > least").select("doc_id", "start", F.lit(1).cast("bigint").alias("size"))
    return settled.where("repeated").select("doc_id", "start", "size").unionByName(saved(single, "single-windows"))


def covered(start: np.ndarray, size: np.ndarray, window: int, n_units: int) -> np.ndarray:
    """Which units lie in a window of the given runs."""
    edges = np.bincount(start, minlength=n_units + 1) - np.bincount(start + size + window - 1, minlength=n_units + 1)
    return np.cumsum(edges[:-1]) > 0
