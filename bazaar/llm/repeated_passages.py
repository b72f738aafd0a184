"""Passages of many words that documents share, removed from all but the first.

Windows of words are dealt into buckets by their smallest gram, a string of a few
words, and neighbours of one bucket travel as one run.  Equal runs are settled at
once, differing ones window by window (see :mod:`bazaar.llm.repeated_windows`).
No de Bruijn graph is built: it would need a row for every window, about twenty
times as many as there are runs.  Document and position of every run say what to cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from bazaar.llm.repeated_windows import covered, packed_texts, repeated_windows, unpacked, with_spans

WINDOW_WORDS, GRAM_WORDS = 50, 8


def word_ids(text: bytes) -> np.ndarray:
    """One identifier per word; words are runs of anything but space, tab and line ends."""
    return np.frombuffer(b"".join(map(xxhash.xxh64_digest, text.split())), np.uint64)


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window_words: int = WINDOW_WORDS, gram_words: int = GRAM_WORDS
) -> DataFrame:
    """``doc_id, kept, n_words, n_removed`` for every row of ``docs``.

    A word goes when ``window_words`` words in a row around it also start in a
    document with a smaller id; ``kept`` joins the others by single spaces.  A
    null text has no words; shorter texts stay whole.  Ids must be unique and
    not null; other columns are ignored.
    """
    found = repeated_windows(docs, word_ids, window_words, gram_words, id_col, text_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, start, size in unpacked(batch):
                words = text.split()
                kept = words
                if len(start):
                    gone = covered(start, size, window_words, len(words)).tolist()
                    kept = [w for w, out in zip(words, gone) if not out]
                rows.append((doc_id, b" ".join(kept), len(words), len(words) - len(kept)))
            columns = list(zip(*rows)) or [()] * 4
            arrays = [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.binary()).cast(pa.string())]
            arrays += [pa.array(c, pa.int64()) for c in columns[2:]]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "kept", "n_words", "n_removed"])

    texts = with_spans(packed_texts(docs, id_col, text_col), found, "left")
    return texts.mapInArrow(cut, "doc_id bigint, kept string, n_words bigint, n_removed bigint")
