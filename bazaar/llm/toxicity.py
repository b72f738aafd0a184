"""Toxic documents and the sentences that make them so, learned from document labels alone.

Multiple-instance learning: a label marks a whole document, never a sentence.
Each sentence gets a probability from the telling words it holds, and a document
is toxic when at least one sentence is (noisy-or):
``P(document) = 1 - product of (1 - P(sentence))``.  Fitting that to the document
labels teaches the sentence model which sentences are to blame.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.llm.tables import saved

WORD = re.compile(r"[^\W\d_]+")
SENTENCE = re.compile(r"[^.!?\n]*[^.!?\s][^.!?\n]*")
#: Labelled documents a model is fitted on, at most; they are drawn by a hash of their id.
SAMPLE_ROWS = 20_000
#: Telling words a model keeps, at most.
MAX_WORDS = 4_096
#: Words a worker remembers the telling parts of, at most.
REMEMBERED = 500_000
SPANS = "array<struct<start:int,length:int,score:double>>"


def word_parts(word: str) -> list[str]:
    """The word itself and its beginnings of 3 to 7 letters (``idio*``), which inflected forms share."""
    return [word] + [word[:n] + "*" for n in range(3, min(8, len(word)))]


class Telling(dict):
    """Telling parts by word, remembered as words come up."""

    def __init__(self, parts: set[str]):
        super().__init__()
        self.parts = parts

    def __missing__(self, word: str) -> tuple[str, ...]:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found = tuple(p for p in word_parts(word) if p in self.parts)
        return found

    def words(self, text: str) -> list[str]:
        """Distinct words of a lower-cased text that have telling parts."""
        return [word for word in set(WORD.findall(text)) if self[word]]

    def by_sentence(self, text: str) -> Iterator[tuple[re.Match, set[str]]]:
        """Every sentence with telling words, and their distinct parts."""
        telling = self.words(text.lower())
        for sentence in SENTENCE.finditer(text) if telling else ():
            lowered = sentence[0].lower()
            if any(word in lowered for word in telling) and (own := self.words(lowered)):
                yield sentence, {part for word in own for part in self[word]}


@dataclass
class ToxicityModel:
    """Log-odds of a sentence: ``bias`` plus the weight of each distinct telling part in it."""

    bias: float = -12.0
    weights: dict[str, float] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.telling = Telling(set(self.weights))

    def score(self, text: str | None) -> tuple[float, list[dict]]:
        """Probability that the text is toxic, and its telling sentences, most telling first."""
        text = text or ""
        spans, total, told = [], 0.0, 0
        for sentence, parts in self.telling.by_sentence(text):
            odds = self.bias + sum(self.weights[p] for p in parts)
            total += np.logaddexp(0, odds)
            told += 1
            if odds > -2:
                spans.append({"start": sentence.start(), "length": len(sentence[0]), "score": float(1 / (1 + np.exp(-odds)))})
        total += (len(SENTENCE.findall(text)) - told) * np.logaddexp(0, self.bias)  # -log(1 - P) of the others
        spans.sort(key=lambda s: (-s["score"], s["start"]))
        return float(-np.expm1(-total)), spans


def labelled_sample(labels: DataFrame, id_col: str, label_col: str, rows: int) -> DataFrame:
    """At most ``rows`` labelled ids, drawn evenly by a hash of the id, so that the draw repeats."""
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    drawn = known.select(F.col(id_col).alias("doc_id"), (F.col(label_col) > 0).cast("int").alias("label"))
    return drawn.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)


def _telling_parts(texts: DataFrame, max_words: int) -> list[str]:
    """Words and beginnings found in toxic documents far more often than the share of toxic documents explains."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, toxic = Counter(), Counter()
            for text, label in zip(batch.column("text"), batch.column("label")):
                words = set(WORD.findall((text.as_py() or "").lower()))
                parts = {part for word in words for part in word_parts(word)}
                seen.update(parts)
                if label.as_py():
                    toxic.update(parts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(seen)), pa.array([toxic[w] for w in seen], pa.int64()), pa.array(list(seen.values()), pa.int64())],
                names=["word", "toxic", "seen"],
            )

    share = texts.agg(F.avg("label")).first()[0] or 0.0
    if not 0 < share < 1:
        return []
    counts = texts.mapInArrow(count, "word string, toxic bigint, seen bigint").groupBy("word")
    tested = saved(counts.agg(F.sum("toxic").alias("toxic"), F.sum("seen").alias("seen")).where("seen >= 3"), "word-counts")
    own, toxic, clean = F.col("toxic") / F.col("seen"), F.col("toxic"), F.col("seen") - F.col("toxic")
    surprise = toxic * F.ln(own / share) + F.when(clean > 0, clean * F.ln((1 - own) / (1 - share))).otherwise(0)
    # The more parts are tested, the more of them look telling by chance alone.
    found = (
        tested.where(own > share)
        .withColumn("surprise", surprise)
        .where(F.col("surprise") >= np.log(max(tested.count(), 1)) - 2)
        .orderBy(F.desc("surprise"), "word")
        .limit(max_words)
    )
    return [r["word"] for r in found.collect()]


def _fit(rows: list, words: list[str]) -> ToxicityModel:
    """Gradient ascent on the likelihood of the document labels under noisy-or."""
    doc_of, at, word, sentences, clean = [], [], [], 0, np.zeros(len(rows))
    for d, row in enumerate(rows):
        clean[d] = row["clean"]
        for sentence in row["told"]:
            doc_of.append(d)
            at += [sentences] * len(sentence)
            word += sentence
            sentences += 1
    doc_of, at, word = (np.array(x, dtype=np.int64) for x in (doc_of, at, word))
    label = np.array([r["label"] for r in rows], dtype=float)
    weights, bias = np.full(len(words), 2.0), -7.0
    step, mean, square = 0.1, np.zeros(len(words) + 1), np.zeros(len(words) + 1)
    for t in range(1, 401):
        odds = bias + np.bincount(at, weights[word], sentences)
        p, p0 = 1 / (1 + np.exp(-odds)), 1 / (1 + np.exp(-bias))
        total = clean * np.logaddexp(0, bias) + np.bincount(doc_of, np.logaddexp(0, odds), len(rows))
        # d(log-likelihood)/d(total): label 1 gains as the document's doubt falls, label 0 loses.
        slope = np.where(label > 0, 1 / np.expm1(np.clip(total, 1e-6, 50)), -1.0)
        slope = np.clip(slope, -1, 100)
        of_sentence = slope[doc_of] * p
        grad = np.append(np.bincount(word, of_sentence[at], len(words)) - 0.05 * weights, 0)
        grad[-1] = of_sentence.sum() + (slope * clean).sum() * p0
        grad /= len(rows)
        mean, square = 0.9 * mean + 0.1 * grad, 0.99 * square + 0.01 * grad**2
        move = step * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
        weights, bias = np.clip(weights + move[:-1], 0, 20), float(np.clip(bias + move[-1], -12, 0))
    return ToxicityModel(bias, dict(zip(words, weights.tolist())))


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    sample_rows: int = SAMPLE_ROWS,
    max_words: int = MAX_WORDS,
) -> ToxicityModel:
    """Fit a model on up to ``sample_rows`` labelled documents, whole texts.

    Word counts and the search for telling words run on Spark; what reaches the
    caller is bounded by ``sample_rows`` and ``max_words``.  Labels that are null
    or name no document are passed over.  Without documents of both labels the
    model knows no telling words and finds nothing toxic.
    """
    sample = F.broadcast(labelled_sample(labels, id_col, label_col, sample_rows))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text")).join(sample, "doc_id")
    texts = texts.select("text", "label")
    words = _telling_parts(texts, max_words)
    if not words:
        return ToxicityModel()
    number, telling = {w: i for i, w in enumerate(words)}, Telling(set(words))

    def instances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            told, clean = [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                told.append([sorted(number[p] for p in parts) for _, parts in telling.by_sentence(text)])
                clean.append(len(SENTENCE.findall(text)) - len(told[-1]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array(clean, pa.int32()), pa.array(told, pa.list_(pa.list_(pa.int32())))],
                names=["label", "clean", "told"],
            )

    return _fit(texts.mapInArrow(instances, "label int, clean int, told array<array<int>>").collect(), words)


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score, toxic_sentences`` for every row of ``docs``.

    ``score`` is the probability that the document is toxic; ``toxic_sentences``
    gives start, length (in characters) and probability of the sentences to
    blame, worst first.  Null and empty texts have no sentence and score 0.
    Other columns are ignored; repeated rows come back as often as they went in.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("score", pa.float64())]))
        for batch in batches:
            found = [model.score(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.float64()), pa.array([f[1] for f in found], spans)],
                names=["doc_id", "score", "toxic_sentences"],
            )

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id bigint, score double, toxic_sentences {SPANS}")


def held_out(id_col: str = "doc_id") -> Column:
    """True for the quarter of the ids, by CRC-32, whose labels no model may learn from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def keep_clean(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, every column as it was, in one pass."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([model.score(t.as_py())[0] < threshold for t in batch.column(at)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
