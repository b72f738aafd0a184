"""Quality of documents, judged by their text and by the company they keep.

A classifier gives each document a probability from its text alone.  The
documents of a site tell how good the site is, those of a section how good the
section is; but a few documents tell little, so each rate is shrunk: a section's
towards its site's, a site's towards that of the corpus.  How strongly follows
from how much sites (or sections) really differ (empirical Bayes).  The shrunken
rate then is the prior that the text's evidence is weighed against.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.llm.tables import saved
from bazaar.llm.toxicity import SAMPLE_ROWS, labelled_sample

SYMBOL = re.compile(r"[#*$%&|<>{}\\=~^]")
#: Log-odds from the text are held within these bounds, so that no text overrides every prior.
MAX_LOG_ODDS = 8.0


def features(text: str | None) -> list[float]:
    """Numbers about a text that tell prose from junk; a null text is empty."""
    text = text or ""
    words = text.split()
    n, chars = max(len(words), 1), max(len(text), 1)
    lines = text.split("\n")
    return [
        np.log1p(len(words)),
        len(words) < 20,
        np.log1p(1000 * len(SYMBOL.findall(text)) / chars),
        np.log1p(1000 * sum(map(str.isdigit, text)) / chars) if any(map(text.__contains__, "0123456789")) else 0.0,
        len(set(words)) / n,
        sum(a == b for a, b in zip(words, words[1:])) / n,
        len(set(lines)) / len(lines),
        len(lines) / n,
        (chars - n) / n,
    ]


@dataclass
class QualityModel:
    """A logistic regression over :func:`features`."""

    weights: np.ndarray
    center: np.ndarray
    scale: np.ndarray

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        z = (rows - self.center) / self.scale
        return np.clip(self.weights[0] + z @ self.weights[1:], -MAX_LOG_ODDS, MAX_LOG_ODDS)


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    sample_rows: int = SAMPLE_ROWS,
) -> QualityModel:
    """Fit the text classifier on up to ``sample_rows`` labelled documents.

    Only their features reach the caller.  Without labels every text is as likely good as bad.
    """
    sample = F.broadcast(labelled_sample(labels, id_col, label_col, sample_rows))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text")).join(sample, "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array([features(t.as_py()) for t in batch.column("text")], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([rows, batch.column("label")], names=["x", "label"])

    rows = texts.select("text", "label").mapInArrow(run, "x array<double>, label int").collect()
    width = len(features(""))
    x = np.array([r["x"] for r in rows], dtype=float).reshape(-1, width)
    y = np.array([r["label"] for r in rows], dtype=float)
    if not len(y):
        return QualityModel(np.zeros(width + 1), np.zeros(width), np.ones(width))
    center, scale = x.mean(0), x.std(0) + 1e-9
    z = np.column_stack((np.ones(len(x)), (x - center) / scale))
    weights = np.zeros(width + 1)
    for _ in range(25):  # Newton's method with a small ridge
        p = 1 / (1 + np.exp(-np.clip(z @ weights, -30, 30)))
        slope = z.T @ (y - p) - 0.5 * weights
        bend = (z * (p * (1 - p))[:, None]).T @ z + 0.5 * np.eye(width + 1)
        weights = weights + np.linalg.solve(bend, slope)
    return QualityModel(weights, center, scale)


def _strength(groups: DataFrame, mean: float, least: float = 1.0, most: float = 1e4) -> float:
    """How many documents a prior is worth: large if rates of the groups hardly differ, by moments."""
    rate = F.col("good") / F.col("n")
    row = groups.where("n > 1").agg(F.sum(F.col("n") * (rate - mean) ** 2).alias("spread"), F.count("*").alias("k"), F.sum("n").alias("n")).first()
    if not row["k"] or row["k"] < 2 or not 0 < mean < 1:
        return most
    noise = mean * (1 - mean)
    between = (row["spread"] - row["k"] * noise) / row["n"]
    return float(np.clip(noise / between - 1, least, most)) if between > 0 else most


def _log_odds(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.ln(p / (1 - p))


def score(
    docs: DataFrame,
    model: QualityModel,
    site_col: str,
    section_col: str,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``doc_id, score, text_score, prior`` for every row of ``docs``.

    ``text_score`` is the classifier's probability, ``prior`` the shrunken rate
    of the section without the document itself, and ``score`` combines both.  A
    null site or section counts as one of its own.  Repeated rows come back as
    often as they went in; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                odds = model.log_odds(np.array([features(t.as_py()) for t in batch.column(3)]))
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(odds)], names=["doc_id", "site", "section", "odds"])

    name = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), name(site_col).alias("site"), name(section_col).alias("section"), F.col(text_col).cast("string").alias("text"))
    rows = saved(rows.mapInArrow(run, "doc_id bigint, site string, section string, odds double"), "text-scores")
    rows = rows.withColumn("text_score", 1 / (1 + F.exp(-F.col("odds"))))

    sections = saved(rows.groupBy("site", "section").agg(F.sum("text_score").alias("good"), F.count("*").alias("n")), "sections")
    sites = sections.groupBy("site").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    total = sites.agg(F.sum("good"), F.sum("n")).first()
    mean = total[0] / total[1] if total[1] else 0.5
    of_site, of_section = _strength(sites, mean), _strength(sections, mean)
    sites = sites.select("site", F.col("good").alias("site_good"), F.col("n").alias("site_n"))
    near = sections.join(sites, "site")

    own = F.col("text_score")
    site_rate = (of_site * mean + F.col("site_good") - own) / (of_site + F.col("site_n") - 1)
    prior = (of_section * site_rate + F.col("good") - own) / (of_section + F.col("n") - 1)
    rows = rows.join(near, ["site", "section"]).withColumn("prior", prior)
    odds = F.col("odds") + _log_odds(F.col("prior")) - _log_odds(F.lit(mean))
    return rows.select("doc_id", (1 / (1 + F.exp(-odds))).alias("score"), "text_score", "prior")
