"""Spelling variants, benchmark passages and hard negatives against brute force, on made-up rows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from starforge.llm import decontamination, residue_search, spelling


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[k + 1:] == b[k + 1:] if len(a) == len(b) else a[k:] == b[k + 1:])


@pytest.mark.parametrize("list_words", [10_000, 12])
def test_near_words_equal_brute_force(spark, monkeypatch, list_words):
    monkeypatch.setattr(spelling, "LIST_WORDS", list_words)
    rnd = random.Random(2)
    words = {"".join(rnd.choice("abÉé") for _ in range(rnd.randint(4, 7))) for _ in range(150)} | {"x" * 3000, "x" * 3001}
    frame = spark.createDataFrame([(w, len(w)) for w in words], "word string, n long")
    found = [(r.word, r.near, r.near_n) for r in spelling.near_words(frame, 4).collect()]
    assert len(found) == len(set(found))
    assert set(found) == {(a, b, len(b)) for a in words for b in words if abs(len(a) - len(b)) < 2 and one_edit(a, b)}


def test_forms_lead_to_the_most_frequent_spelling(spark):
    texts = ["Grammar " * 200, "GRAMMER " * 15 + "grammat " * 15, "gramner gramner", None, "", "1234567 short", "once-only", "Élevage élevage élevage"]
    frame = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    found = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(frame).collect()}
    assert found == {
        "grammar": (None, "grammar", 200, 2, None), "grammer": ("grammar", "grammar", 15, 2, 200), "grammat": ("grammar", "grammar", 15, 1, 200),
        "gramner": (None, "gramner", 2, 1, None), "élevage": (None, "élevage", 2, 0, None)}
    assert spelling.spelling_variants(frame.limit(0)).isEmpty()


def test_forms_are_followed_to_the_end(spark):
    frame = spark.createDataFrame([("aaaaaaa " * 300 + "aaaaaab " * 25 + "aaaaabb " * 2,)], "text string")
    assert {r.word: r.root for r in spelling.spelling_variants(frame).collect()} == dict.fromkeys(["aaaaaaa", "aaaaaab", "aaaaabb"], "aaaaaaa")


def test_benchmark_passages_equal_brute_force(spark):
    rnd = random.Random(3)
    text = lambda n: " ".join(rnd.choice(["a", "B", "c-d", "É", "é", "9,"]) for _ in range(n))
    items = [("q1", text(5)), ("q2", text(5)), ("q3", text(4)), ("q3", text(4)), ("q4", text(2)), ("q5", None), ("q6", " . "), (None, text(3))]
    rows = [(i % 50, text(rnd.randint(0, 60)), "x") for i in range(60)] + [(None, text(30), "x"), (70, None, "x"), (71, "", "x"), (72, text(5000), "x")]
    documents = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, item_id string").repartition(3)
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(t or ""))
    windows = [(str(i or ""), w[k:k + 4]) for i, w in ((i, words(t)) for i, t in items) if w for k in range(max(1, len(w) - 3))]
    want = []
    for doc_id, t, _ in [*rows, rows[0]]:
        w, hit, found = words(t), set(), set()
        for item, window in windows:
            for k in range(len(w) - len(window) + 1):
                if w[k:k + len(window)] == window:
                    hit |= set(range(k, k + len(window)))
                    found.add(item)
        want.append((doc_id, len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = decontamination.find_contamination(documents, benchmark, window_words=4)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))
    assert 0 < sum(w[-1] for w in want) < len(want)
    assert decontamination.find_contamination(documents, benchmark.limit(0)).where("contaminated").isEmpty()
    assert decontamination.find_contamination(documents.limit(0), benchmark).isEmpty()


@pytest.mark.parametrize("components, size", [(3, 10), (64, 2 ** 24), (1, 2 ** 27), (9000, 2 ** 20), (0, 1)])
def test_scores_are_exact(components, size):
    rng = np.random.default_rng(0)
    a, b = (rng.integers(-size, size, (n, components)) for n in (7, 11))
    assert (residue_search.exact_scores(a, b) == a @ b.T).all()


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    for name, size in (("ANCHOR_BLOCK", 4), ("ROW_BLOCK", 50), ("TILE", 100)):
        monkeypatch.setattr(residue_search, name, size)
    rng = np.random.default_rng(1)
    vectors = np.round(rng.normal(size=(200, 4)), 1)  # coarse, so that scores tie
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(vectors)]
    odd = [(200, None, 1), (201, [1.0, None, 1.0, 1.0], 1), (202, [float("nan")] * 4, 1), (203, [9.0] * 4, None), (None, [9.0] * 4, 1),
           (204, [9.0] * 3, 1), (205, [1e30] * 4, 1), (206, [], 0), rows[3]]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int").withColumn("x", F.lit(1))
    got = residue_search.hard_negatives(frame, F.col("vec_id") % 20 == 0, positives=3, negatives=2)
    x = np.floor(256 * vectors.astype(np.float32).astype(float)).astype(int)
    want = []
    for a in range(0, 200, 20):
        score = (x @ x[a]).tolist()
        order = sorted(range(200), key=lambda i: (-score[i], i))
        for p in [i for i in order if i % 3 == a % 3 and i != a][:3]:
            inside = [i for i in order if i % 3 != a % 3 and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            want += [(a, p, k, n, score[p], score[n]) for k, n in enumerate(inside[:2], 1)]
    assert sorted(map(tuple, got.collect())) == sorted(want) and want
    assert residue_search.hard_negatives(frame.limit(0), F.lit(True)).isEmpty()
