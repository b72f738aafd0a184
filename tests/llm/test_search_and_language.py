"""Word search, periodic runs and the language model against brute-force versions; every text is made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaar.llm import language_model, lexical_search, periodic_runs
from bazaar.llm.repeated_passages import word_ids

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id bigint, text string, score double, terms string, search int"


def _low(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Ids with texts: odd ones, copies, one very long text, and prose of few words so that scores tie."""
    rng = random.Random(5)
    words = ["red", "Shoe", "été", "x1", "size", "42", "blue", "hat", "ÉTÉ", "sale"] + [f"w{i}" for i in range(60)]
    prose = [" ".join(rng.choices(words, weights=[9] * 10 + [1] * 60, k=rng.randrange(1, 60))) for _ in range(120)]
    odd = [None, "", " \n\t", "---", "shoe", "SHOE,shoe;shoe", "red " * 5000, "\x00red\x00", "<|end|> red"]
    return [*enumerate(odd + prose + prose[:30]), (None, "red shoe"), (3, "red red shoe sale")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None, "x", 7) for i, t in texts], SCHEMA).repartition(3)


def _ranked(texts, query: str | None, top: int) -> list[tuple[int, int, int]]:
    counts = [(i, Counter(TERM.findall(_low(t)))) for i, t in texts]
    n, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    scores: dict[int, int] = {}
    for i, own in counts:
        m, score = 75 + 25 * sum(own.values()) * n // total, 0
        for term in TERM.findall(_low(query)):
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(term in c for _, c in counts) + 1)))
            score += weight * (10**9 * own[term] // (1000 * own[term] + 12 * m))
        if score > 0 and i is not None:
            scores[i] = max(score, scores.get(i, 0))
    best = sorted((-s, i) for i, s in scores.items())[:top]
    return [(k + 1, i, -s) for k, (s, i) in enumerate(best)]


@pytest.mark.parametrize("width", [8, 512])
def test_search_equals_scoring_every_document(spark, docs, texts, monkeypatch, width):
    monkeypatch.setattr(lexical_search, "WIDTH", width)
    monkeypatch.setattr(lexical_search, "SEARCHES", 3)  # several blocks
    queries = ["red shoe", "Red red ÉTÉ w3 w4", "nothing", None, "", "!?", "w59 42"]
    searches = spark.createDataFrame([(f"q{i}", q, 0) for i, q in enumerate(queries)], "item_id string, text string, rank int")
    found = lexical_search.search(docs, searches, top=10).collect()
    want = {(f"q{i}", *row) for i, q in enumerate(queries) for row in _ranked(texts, q, 10)}
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_search_of_nothing(spark, docs):
    none = spark.createDataFrame([], "item_id int, text string")
    some = spark.createDataFrame([(1, "red")], "item_id int, text string")
    assert lexical_search.search(docs, none).count() == 0
    assert lexical_search.search(docs.limit(0), some).count() == 0


def _runs(words: list) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at - start + period >= max(6, 4 * period):
                found.setdefault((start, at - start + period), period)
            at += at == start
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_trying_every_period():
    rng = random.Random(1)
    long_periods = 0
    for _ in range(600):
        words: list[int] = []
        for _ in range(rng.randrange(1, 6)):
            root = [rng.randrange(rng.choice([2, 3, 50])) for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 15, 16, 31, 33, 64, 70]))]
            if rng.random() < 0.3:  # short periods inside a long one
                root = (root[: rng.randrange(1, 9)] * rng.randrange(2, 12) + root)[:80]
            words += (root * 8)[: int(len(root) * rng.uniform(0.5, 7))]
        found = periodic_runs.periodic_runs(word_ids(" ".join(map(str, words)).encode()))
        assert found == _runs(words)
        long_periods += any(period >= periodic_runs.SMALL for _, _, period in found)
    assert long_periods > 100


def test_collapse_runs(spark):
    rows = [(1, "a  b a b a b a b c", 0), (1, None, 0), (None, "", 0), (2, "no run here", 0), (3, "go " * 5000, 0)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs int")
    found = {(r["doc_id"], r["collapsed"]): [tuple(x) for x in r["runs"]] for r in periodic_runs.collapse_runs(docs).collect()}
    assert found == {(1, "a b c"): [(0, 8, 2)], (1, ""): [], (None, ""): [], (2, "no run here"): [], (3, "go"): [(0, 5000, 1)]}
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


class _Katz:
    """The model by its definition: one dictionary for each length, sums over all endings."""

    def __init__(self, texts: list[list[str]], order: int):
        self.counts = [Counter() for _ in range(order + 1)]
        for tokens in texts:
            padded = ["<s>"] * (order - 1) + tokens
            for end in range(order, len(padded) + 1):
                for length in range(1, order + 1):
                    self.counts[length][tuple(padded[end - length : end])] += 1
        spread = lambda c: [sum(v == r for v in c.values()) for r in range(1, 7)]
        self.levels = [language_model._Level(sum(c.values()), len(c), spread(c)) for c in self.counts]

    def lowered(self, length: int, count: int) -> float:
        return float(self.levels[length].counts(np.array([count]))[0])

    def chance(self, token: str, before: tuple[str, ...]) -> float:
        length = len(before) + 1
        seen = {g[-1]: c for g, c in self.counts[length].items() if g[:-1] == before}
        if not seen:
            return self.chance(token, before[1:])
        total, kept = sum(seen.values()), sum(self.lowered(length, c) for c in seen.values())
        total += total == kept
        if token in seen:
            return self.lowered(length, seen[token]) / total
        rest = 1 - kept / total
        return rest / (1 - sum(self.chance(t, before[1:]) for t in seen)) * self.chance(token, before[1:]) if before else rest


@pytest.mark.parametrize("order", [1, 2, 3])
def test_language_model_equals_its_definition(spark, monkeypatch, order):
    monkeypatch.setattr(language_model, "CHUNK_TOKENS", 50)  # several chunks, and texts longer than one
    texts = ["A b a b a c", "a b c", "", None, "b a " * 60, "c c c a", "a a a b", "x y z a b"] * 5 + ["q a b r s"]
    rows = [(None if i == 2 else i, t, i % 3 > 0, 0.5) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, learned boolean, score double").repartition(2)
    found = {r["doc_id"]: r for r in language_model.score(docs, F.col("learned"), order=order).collect()}
    tokens = [_low(t).split() + ["</s>"] for t in texts]
    train = [t for t, row in zip(tokens, rows) if row[2]]
    model, known = _Katz(train, order), Counter(w for t in train for w in t)
    for own, (doc_id, _, learned, _) in zip(tokens, rows):
        padded, row = ["<s>"] * (order - 1) + own, found[doc_id]
        want = sum(math.log10(model.chance(padded[i], tuple(padded[i - order + 1 : i]))) for i in range(order - 1, len(padded)))
        base = sum(math.log10((known[w] + 1) / (known.total() + len(known) + 1)) for w in own)
        assert row["score"] == pytest.approx(want) and row["base_score"] == pytest.approx(base)
        assert (row["learned"], row["n_tokens"], row["train_tokens"]) == (learned, len(own), known.total())
        assert row["n_known"] == sum(w in known for w in own)
    for before in {tuple(padded[: order - 1]) for padded in (["<s>", "<s>"], ["a", "b"], ["never", "seen"])}:
        assert sum(model.chance(w, before) for w in [*known, "unknown"]) == pytest.approx(1)


def test_language_model_of_nothing(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b")], "doc_id int, text string")
    assert language_model.score(docs.limit(0)).count() == 0
    rows = language_model.score(docs, F.lit(None).cast("boolean")).collect()
    assert [(r["n_tokens"], r["n_known"], r["score"]) for r in rows] == [(3, 0, 0.0)] * 2
