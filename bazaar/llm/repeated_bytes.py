"""Long strings that documents share, removed from all but the first, whatever the text is made of.

Works like sorting the suffixes of the corpus by bucket pointers: strings are
bucketed by a short gram, and a bucket that still holds different texts is
refined by the identifiers of the strings at later offsets, each built from
identifiers found before (see :mod:`bazaar.llm.repeated_windows`).  Suffixes that
no other document can share leave after the first pass, and refinement ends at
the window length instead of running to the end of the corpus.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bazaar.llm.repeated_windows import covered, joined, packed_texts, repeated_windows, unpacked, with_spans

WINDOW_BYTES = 50
#: Long enough that texts seldom share a gram by chance; a longer one makes more runs.
GRAM_BYTES = 20
BYTE_IDS = joined(np.arange(256, dtype=np.uint64), np.uint64(1) + np.arange(256, dtype=np.uint64))


def byte_ids(text: bytes) -> np.ndarray:
    return BYTE_IDS[np.frombuffer(text, np.uint8)]


def remove_repeated_bytes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window_bytes: int = WINDOW_BYTES, gram_bytes: int = GRAM_BYTES
) -> DataFrame:
    """``doc_id, kept, n_bytes, spans`` for every row of ``docs``.

    A byte goes when a string of ``window_bytes`` around it also starts in a
    document with a smaller id.  ``kept`` holds the remaining bytes (a cut may
    split a character), ``spans`` the removed runs as first byte and length.  A
    null text is empty; shorter texts stay whole.  Ids must be unique and not
    null; other columns are ignored.
    """
    found = repeated_windows(docs, byte_ids, window_bytes, gram_bytes, id_col, text_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
        for batch in batches:
            rows = []
            for doc_id, text, start, size in unpacked(batch):
                if not len(start):
                    rows.append((doc_id, text, len(text), []))
                    continue
                gone = covered(start, size, window_bytes, len(text))
                edges = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False])).astype(np.int8))).reshape(-1, 2)
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                rows.append((doc_id, kept, len(text), [{"start": int(a), "length": int(b - a)} for a, b in edges]))
            types = [pa.int64(), pa.binary(), pa.int64(), spans_type]
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "kept", "n_bytes", "spans"])

    texts = with_spans(packed_texts(docs, id_col, text_col), found, "left")
    return texts.mapInArrow(cut, "doc_id bigint, kept binary, n_bytes bigint, spans array<struct<start:bigint,length:bigint>>")
