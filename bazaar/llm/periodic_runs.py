"""Stretches of a text that repeat the same words over and over, and texts without the repeats.

A run has period ``q`` if words ``q`` apart are equal, repeats at least four
times, and can't be extended.  Trying every period would take time that grows
with the square of a text, so only places chosen by a hash are compared:

1. Periods below ``SMALL`` are found by comparing the text with itself, moved by
   the period.
2. At each scale ``t`` (``SMALL``, then doubled) a place is chosen if, among the
   strings of ``t`` words that start in the next ``t`` places, the one with the
   smallest hash is the first or the last.  That depends on nothing but the next
   ``2 * t`` words, so a run that repeats with period ``t`` to ``2 * t - 1`` has
   chosen places one period apart (a string synchronising set).
3. Strings inside a run of period ``t / 4`` or less are left out of the choice, as
   they would be chosen everywhere; smaller scales have found those runs already.
4. Two neighbouring chosen places with the same ``2 * t`` words ahead propose their
   distance as a period; comparing the words around them gives the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.repeated_passages import word_ids
from bazaar.llm.repeated_windows import joined, smallest_within

#: How often a run repeats at least; the choice of places relies on four.
REPEATS = 4
#: Shortest run, in words.
MIN_WORDS = 6
#: Periods below this are tried one by one.
SMALL = 8
NEVER = np.uint64(2**64 - 1)
RUN = "struct<start:bigint,length:bigint,period:bigint>"


def _equal_ahead(a: np.ndarray, b: np.ndarray) -> int:
    """How many items two rows share from their first on."""
    at, step, size = 0, 64, min(len(a), len(b))
    while at < size:
        end = min(at + step, size)
        differ = a[at:end] != b[at:end]
        first = int(differ.argmax())
        if differ[first]:
            return at + first
        at, step = end, step * 2
    return size


def _small_periods(ids: np.ndarray, runs: dict[tuple[int, int], int]) -> None:
    for period in range(1, min(SMALL - 1, len(ids) // REPEATS) + 1):
        same = ids[period:] == ids[:-period]
        wanted = max(MIN_WORDS, REPEATS * period) - period
        if np.count_nonzero(same) < wanted:
            continue
        edges = np.flatnonzero(np.diff(same.astype(np.int8), prepend=0, append=0))
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if end - start >= wanted:
                # The same stretch under a multiple of its period is no other run.
                runs.setdefault((start, end - start + period), period)


def _proposals(strings: np.ndarray, ahead: np.ndarray, scale: int, runs: dict[tuple[int, int], int]) -> Iterator[tuple[int, int]]:
    """Period and place of chosen places with equal words ahead, in order."""
    strings = strings.copy()
    for (start, length), period in runs.items():
        if period * REPEATS <= scale <= length:
            strings[start : start + length - scale + 1] = NEVER
    least = smallest_within(strings, scale + 1)
    chosen = np.flatnonzero((least != NEVER) & ((least == strings[:-scale]) | (least == strings[scale:])))
    order = np.argsort(ahead[chosen], kind="stable")
    place, context = chosen[order], ahead[chosen][order]
    period = np.diff(place)
    near = (context[1:] == context[:-1]) & (period >= scale) & (period < 2 * scale)
    return iter(sorted(zip(period[near].tolist(), place[:-1][near].tolist())))


def periodic_runs(ids: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run in a row of word identifiers, by start, then period."""
    runs: dict[tuple[int, int], int] = {}
    _small_periods(ids, runs)
    scale, strings = 1, ids
    while scale * REPEATS <= len(ids):
        ahead = joined(strings[:-scale], strings[scale:])
        if scale >= SMALL:
            measured = (0, 0)  # period and last place of the stretch compared last
            for period, place in _proposals(strings, ahead, scale, runs):
                if measured[0] == period and place < measured[1]:
                    continue
                end = place + _equal_ahead(ids[place:], ids[place + period :])
                start = place - _equal_ahead(ids[:place][::-1], ids[: place + period][::-1])
                measured = (period, end)
                if end - start + period >= REPEATS * period:
                    runs.setdefault((start, end - start + period), period)
        scale, strings = scale * 2, ahead
    return sorted((start, length, period) for (start, length), period in runs.items())


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, runs, most_repeated, collapsed`` for every row of ``docs``.

    ``runs`` lists start (word number from 0), length and period, ``most_repeated``
    is the run with the most repeats (the earliest, then the shorter period, of
    equals; null if there is none), and ``collapsed`` is the text with each run cut
    down to its first period, words joined by single spaces.  Null and empty texts
    have no runs and collapse to an empty text.  Rows are judged one by one, so
    repeated and null ids stay as they are; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run_type = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
        for batch in batches:
            found, most, left = [], [], []
            for text in batch.column(1).cast(pa.binary()):
                text = text.as_py() or b""
                words, own = text.split(), periodic_runs(word_ids(text))
                if own:
                    keep = np.ones(len(words), bool)
                    for start, length, period in own:
                        keep[start + period : start + length] = False
                    words = [words[i] for i in np.flatnonzero(keep).tolist()]
                rows = [dict(zip(("start", "length", "period"), r)) for r in own]
                found.append(rows)
                most.append(min(rows, key=lambda r: (-r["length"] / r["period"], r["start"], r["period"]), default=None))
                left.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.list_(run_type)), pa.array(most, run_type), pa.array(left, pa.binary()).cast(pa.string())],
                names=["doc_id", "runs", "most_repeated", "collapsed"],
            )

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    doc_id = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {doc_id}, runs array<{RUN}>, most_repeated {RUN}, collapsed string")
