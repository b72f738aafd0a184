"""Corpus operators against brute-force versions; every text here is made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from bazaar.llm import (
    components,
    decontamination,
    packing,
    quality_model,
    quality_rules,
    repeated_bytes,
    repeated_passages,
    shards,
    similar_documents,
    similar_lines,
    toxicity,
)

SPACE = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, rank string, pos int, fp string"


def _prose(seed: int, words: int, vocabulary: int = 400) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("bdfklmnprst") + rng.choice("aeiou") for _ in range(1 + rng.randrange(vocabulary) % 4)) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    base, passage = _prose(1, 300), _prose(2, 70)
    edited = base.split()
    edited[150] = "changed"
    return [
        None, "", " \n\t ", "one", "Two words", base, base, base.upper(), " ".join(edited), passage + " " + _prose(3, 40),
        _prose(4, 30) + "\n" + passage + "\n" + _prose(5, 30), "ab " * 400, "x" * 300, "x" * 300, "É Ça été là, ПРИВЕТ " * 12,
        "same line here with words\n" * 5 + _prose(6, 90), _prose(7, 3000), "*** ### |||", "a\x00b <|endoftext|> c. D,", _prose(8, 60),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Ids run against the order of the rows; extra columns have names that operators use inside."""
    rows = [(100 - i, t, None if i % 5 == 0 else "en", f"s{i % 3}", "x", i, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def by_id(texts) -> dict[int, str]:
    return {100 - i: t or "" for i, t in sorted(enumerate(texts), reverse=True)}


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _low(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    random.Random(0).shuffle(chain)
    found = dict(components.connected_components(spark.createDataFrame(chain, "a bigint, b bigint")).collect())
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 140)}


def test_close_pairs_equal_all_pairs():
    rng = np.random.default_rng(0)
    centers = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, 1200, dtype=np.uint64)
    fps = np.unique(np.repeat(centers, 30) ^ flips)
    i, j = similar_documents.close_pairs(fps, 2)
    a, b = np.triu_indices(len(fps), 1)
    near = np.bitwise_count(fps[a] ^ fps[b]) <= 2
    assert sorted(zip(i.tolist(), j.tolist())) == list(zip(a[near].tolist(), b[near].tolist()))


def test_similar_documents(docs, by_id, empty):
    def fingerprint(text):
        words = SPACE.findall(_low(text))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in by_id.items()}
    group = {i: i for i in prints}
    for _ in prints:  # as many rounds as the longest chain can need
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    rows = similar_documents.similar_documents(docs).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in rows} == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    assert similar_documents.keep_one_of_each(docs, similar_documents.similar_documents(docs)).count() == len(set(group.values()))
    assert similar_documents.similar_documents(empty).count() == 0


@pytest.mark.parametrize("by_word", [False, True])
def test_repeated_windows(docs, by_id, empty, by_word):
    remove = repeated_passages.remove_repeated_passages if by_word else repeated_bytes.remove_repeated_bytes
    seen, want = {}, {}
    for i, text in sorted(by_id.items()):
        units = [w.encode() for w in SPACE.findall(text)] if by_word else [bytes([b]) for b in text.encode()]
        gone = set()
        for at in range(len(units) - 49):
            if seen.setdefault(tuple(units[at : at + 50]), i) < i:
                gone.update(range(at, at + 50))
        want[i] = (b" " if by_word else b"").join(u for k, u in enumerate(units) if k not in gone)
    got = {r["doc_id"]: r["kept"].encode() if by_word else bytes(r["kept"]) for r in remove(docs).collect()}
    assert got == want and remove(empty).count() == 0


def test_quality_rules(docs, by_id, empty):
    for r in quality_rules.judge(docs).collect():
        text = by_id[r["doc_id"]]
        words, lines = SPACE.findall(text), [x for x in text.split("\n") if SPACE.search(x)]
        runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        again = {i + k for i, run in enumerate(runs) if Counter(runs)[run] > 1 for k in range(8)} if len(words) < 1000 else set()
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want
        assert r["base_failed"] == (len(words) < 20 or 100 * len(again) > 30 * len(words))
    assert quality_rules.judge(empty).count() == 0


def test_decontamination(spark, docs, by_id, empty):
    own = by_id[100 - 10].split()
    items = [("b", " ".join(own[20:45]).upper()), ("a", "Two, WORDS!"), ("c", None), (None, "one"), ("d", " "), ("e", "ca été"), ("b", "one")]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows: dict[tuple, set] = {}
    for item, text in items:
        words = word.findall(_low(text or ""))
        for at in range(max(1, len(words) - 9) if words and item else 0):
            windows.setdefault(tuple(words[at : at + 10]), set()).add(item)
    want = {}
    for i, text in by_id.items():
        words, hit, found = word.findall(_low(text)), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if own_items := windows.get(tuple(words[at : at + size])):
                    hit.update(range(at, at + size))
                    found |= own_items
        want[i] = (len(words), len(hit), sorted(found))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["item_ids"]) for r in decontamination.find_contamination(docs, benchmark).collect()}
    assert got == want and sum(x[1] > 0 for x in want.values()) >= 3
    assert decontamination.find_contamination(empty, benchmark).count() == 0
    assert decontamination.find_contamination(docs, benchmark.limit(0)).agg(F.sum("n_hit")).first()[0] == 0


def test_packing(docs, by_id, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {}
    for r in packing.pack_documents(docs, sequence_tokens=512, with_ids=True).orderBy("doc_id", "piece").collect():
        assert r["start"] == len(ids.setdefault(r["doc_id"], [])) and r["offset"] + r["length"] <= 512
        ids[r["doc_id"]] += r["ids"]
    assert ids == {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 1] for i, t in by_id.items()}
    assert packing.pack_documents(empty).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_best_fit_plan_equals_placing_one_by_one(seed):
    rng = random.Random(seed)
    lengths = sorted((rng.choice([1, 3, 7, 20, 33, 50, 64, 100, rng.randint(1, 100)]) for _ in range(400)), reverse=True)
    gaps: list[int] = []
    for n in lengths:
        fits = [g for g in range(len(gaps)) if gaps[g] >= n]
        best = min(fits, key=lambda g: gaps[g]) if fits else len(gaps)
        gaps[best:] = gaps[best:] or [100]
        gaps[best] -= n
    plan = packing.best_fit_plan(Counter(lengths), 100)
    ends: dict[int, int] = {}
    for rank, n in enumerate(lengths):
        first_rank, first, per, offset = plan[np.searchsorted(plan[:, 0], rank, "right") - 1].tolist()
        sequence, at = first + (rank - first_rank) // per, offset + (rank - first_rank) % per * n
        assert ends.get(sequence, 0) == at
        ends[sequence] = at + n
    assert len(ends) == len(gaps) and max(ends.values()) <= 100


def test_shards(spark, empty):
    rows = [(i, "hot " * 50 if i % 3 else _prose(i, i % 90)) for i in range(3000)]
    placed = shards.assign_shards(spark.createDataFrame(rows, "doc_id bigint, text string"), shards=8).toPandas()
    sizes = placed.groupby("shard")["size"].sum()
    assert len(placed) == 3000 and sizes.max() < 1.05 * sizes.min()
    for _, part in placed.groupby("shard"):
        assert sorted(part.slot) == list(range(len(part)))
    assert shards.assign_shards(empty).count() == 0


def test_written_shards_hold_every_row(docs, by_id, scratch_dir):
    folder = os.path.join(scratch_dir, "shards")
    shards.write_shards(docs, shards.assign_shards(docs, shards=3), folder)
    assert {r["doc_id"]: r["text"] or "" for r in docs.sparkSession.read.parquet(folder).collect()} == by_id


def test_one_of_each_keeps_rows_without_id_and_one_row_of_an_id(spark):
    rows = [(None, _prose(31, 60)), (None, _prose(32, 60)), (1, _prose(33, 60)), (1, _prose(33, 60)), (2, _prose(33, 60)), (3, _prose(34, 60))]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = similar_documents.keep_one_of_each(table, similar_documents.similar_documents(table)).collect()
    assert Counter(map(tuple, kept)) == Counter([rows[0], rows[1], rows[2], rows[5]])


def test_line_fingerprints_take_the_majority_of_every_bit(spark):
    lines = [_prose(20 + n, n) for n in (5, 7, 8, 9, 16, 700)] + ["one two " * 4]
    table = spark.createDataFrame([(1, "\n".join(lines))], "doc_id bigint, text string")
    found = {r["pos"]: r["fp"] for r in similar_lines._lines(table, 0.8).collect()}
    for pos, line in enumerate(lines):
        hashes = [xxhash.xxh64_intdigest(w, 42) for w in line.split()]
        want = sum(1 << bit for bit in range(similar_lines.BITS) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert found[pos] == want


def test_repeated_lines(spark, docs, empty):
    line = _prose(11, 80)
    near = line.replace(line.split()[40], "other", 1)
    rows = [(3, f"{line}\nshort"), (1, f"Head\n{_prose(12, 30)}"), (2, f"{line.upper()}, 12!\nshort\n{_prose(13, 30)}"), (4, None), (5, near)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = dict(similar_lines.repeated_lines(table).collect())
    assert found == {3: [0, 1], 5: [0]}  # short lines go if they are equal
    left = {r["doc_id"]: r["text"] for r in similar_lines.without_lines(table, similar_lines.repeated_lines(table)).collect()}
    assert left[1] == rows[1][1] and left[2] == rows[2][1] and left[3] == "" and left[4] is None
    assert similar_lines.without_lines(docs, similar_lines.repeated_lines(docs)).columns == docs.columns
    assert similar_lines.repeated_lines(empty).count() == 0


def _edits(a: list[str], b: list[str]) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("min_similarity", [0.8, 0.6])
def test_near_copies_of_lines_equal_brute_force(spark, min_similarity):
    rng = random.Random(5)
    lines = []
    for n in [5, 6, 9, 10, 11, 14, 15, 20, 33, 50, 100] * 2:
        base = _prose(n + len(lines), n).split()
        lines.append(base)
        for share in (0.1, 0.2, 0.25, 0.4):
            near = list(base)
            for _ in range(max(1, int(share * n))):
                at = rng.randrange(len(near))
                near[at : at + rng.randrange(2)] = rng.choice([[], ["other"], [_prose(rng.randrange(999), 1)]])
            lines.append(near)
    lines = [x for x in lines if len(x) >= 5]
    root = list(range(len(lines)))
    for j, b in enumerate(lines):
        for i, a in enumerate(lines[:j]):
            longer = max(len(a), len(b))
            if root[i] != root[j] and _edits(a, b) <= int(longer * (1 - min_similarity) + 1e-9):
                least, most = sorted((root[i], root[j]))
                root = [least if r == most else r for r in root]
    table = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(lines)], "doc_id bigint, text string")
    found = {r["doc_id"] for r in similar_lines.repeated_lines(table, min_similarity=min_similarity).collect()}
    assert found == {i for i, r in enumerate(root) if r != i} and len(found) > 30


def test_lines_of_one_fingerprint_are_all_compared(spark):
    ends = ["red shoes for summer days", "green coats against winter rain", "old books about distant towns", "warm soup from fresh beans"]
    ends += ["blue hats with free post", "blue hats with free shipping"]
    firsts = ["sale", "shop", "best", "news", "cheap"]
    # A word that makes up over half of a line decides every bit of its fingerprint.
    table = spark.createDataFrame([(i, "\n".join(f"{first} " * 6 + end for end in ends)) for i, first in enumerate(firsts)], "doc_id bigint, text string")
    assert len({r["fp"] for r in similar_lines._lines(table, 0.8).collect()}) == len(firsts)
    assert dict(similar_lines.repeated_lines(table).collect()) == {i: [5] for i in range(len(firsts))}


def test_lines_that_share_only_a_very_common_phrase_are_compared(spark):
    # Made-up words; of the near-copies' words in a row, their sketches may have only "one two" in common.
    ends = [chr(97 + i // 26) + chr(97 + i % 26) for i in range(400)]
    lines = [f"one two a{end} b{end} c{end}" for end in ends] + ["one two lclajo kljfem omdeij", "one two eecegp kljfem omdeij"]
    table = spark.createDataFrame(list(enumerate(lines)), "doc_id bigint, text string")
    assert dict(similar_lines.repeated_lines(table).collect()) == {401: [0]}


def test_lines_that_differ_in_order_only_make_no_table_of_pairs(spark, monkeypatch):
    # One long phrase, then the same words in ever new order: too far apart, but no count of words tells.
    rng = random.Random(3)
    phrase, rest = _prose(41, 25), [f"end{chr(97 + i)}" for i in range(20)]
    lines = [f"{phrase} {' '.join(rng.sample(rest, len(rest)))}" for _ in range(120)]
    near = lines[7].replace(phrase.split()[3], "other", 1)
    written = []

    def counted(df, label):
        table = saved(df, label)
        written.append(table.count())
        return table

    saved = similar_lines.saved
    monkeypatch.setattr(similar_lines, "saved", counted)
    table = spark.createDataFrame(list(enumerate([*lines, near])), "doc_id bigint, text string")
    assert dict(similar_lines.repeated_lines(table).collect()) == {120: [0]}
    assert max(written) <= similar_lines._filed(len(lines[0].split()), 2, 0.8) * (len(lines) + 1)


def test_no_line_at_the_limit_of_similarity_is_missed(spark):
    # Made-up words, so that only the two lines of a pair are alike; two of their ten words differ.
    lines = []
    for n in range(4000):
        words = ["".join(chr(97 + int(d)) for d in f"{n:04}{k}") for k in range(10)]
        lines += [" ".join(words), " ".join(f"{w}x" if k in (3, 6) else w for k, w in enumerate(words))]
    table = spark.createDataFrame(list(enumerate(lines)), "doc_id bigint, text string")
    assert {r["doc_id"] for r in similar_lines.repeated_lines(table).collect()} == set(range(1, len(lines), 2))


def test_lines_of_a_row_that_comes_twice_are_listed_once(spark):
    rows = [(1, "first line"), (2, "other words\nFirst line"), (2, "other words\nFirst line")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert dict(similar_lines.repeated_lines(table).collect()) == {2: [1]}


def test_toxicity_learns_words_and_finds_sentences(spark, docs, empty):
    def text(i):
        return f"{_prose(i, 30)}. {_prose(i + 9000, 10)} {'grumbo' if i % 4 == 0 else 'fine'} end. {_prose(i + 99, 9)}"

    rows = spark.createDataFrame([(i, text(i)) for i in range(600)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(5, None), (9999, 1)], "doc_id bigint, toxic int")
    model = toxicity.train(rows, labels)
    for r in toxicity.score(rows.where("doc_id >= 400"), model).collect():
        assert (r["score"] >= 0.3) == (r["doc_id"] % 4 == 0)
        assert [text(r["doc_id"])[s["start"] :][: s["length"]].count("grumbo") for s in r["toxic_sentences"]] == [1] * (r["doc_id"] % 4 == 0)
    assert all(0 <= r["score"] <= 1 for r in toxicity.score(docs, model).collect()) and toxicity.score(empty, model).count() == 0
    assert toxicity.train(rows, labels.limit(0)).score(text(0))[0] < 0.3


def test_quality_leans_on_the_site(spark, docs, empty):
    def text(i):
        return _prose(i, 60) if i % 3 else " ".join(w + "***" for w in _prose(i, 60).split())

    rows = [(i, text(i), f"s{i % 3 == 0}", None) for i in range(300)] + [(900, "", "sTrue", None), (901, "", "sFalse", None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, site string, section string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)], "doc_id bigint, quality int")
    model = quality_model.train(table, labels)
    scores = {r["doc_id"]: r["score"] for r in quality_model.score(table, model, "site", "section").collect()}
    assert all((scores[i] > 0.5) == (i % 3 > 0) for i in range(200, 300)) and scores[901] > scores[900]
    assert quality_model.score(docs, model, "source", "lang").count() == docs.count()
    assert quality_model.score(empty, quality_model.train(empty, labels), "source", "lang").count() == 0
