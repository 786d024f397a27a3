"""Periodic runs and collapsed texts against a search of every period from every place."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest

from sightline.llm.periodic_runs import collapse_runs, run_report
from sightline.llm.repeat_search import WaveletMatrix, find_runs


def plain_runs(words):
    """``(start, length, period)`` of each run, by comparing words one by one."""
    found = set()
    for q in range(1, len(words) // 4 + 1):
        same = [words[i] == words[i + q] for i in range(len(words) - q)] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                length = i - start + q
                part = words[start:start + length]
                if length >= max(6, 4 * q) and not any(part[r:] == part[:-r] for r in range(1, q)):
                    found.add((start, length, q))
                start = i + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_words(rng):
    words = [rng.randrange(rng.choice([1, 2, 3, 10])) for _ in range(rng.choice([0, 1, 5, 6, 7, 30, 120]))]
    if words and rng.random() < 0.5:  # loop from some place on
        first = rng.randrange(len(words))
        period = rng.randint(1, max(1, (len(words) - first) // 3))
        words[first:] = [words[first + i % period] for i in range(len(words) - first)]
    return words


def test_every_run_is_found():
    rng = random.Random(5)
    for _ in range(300):
        rows = [made_up_words(rng) for _ in range(rng.randint(1, 5))]
        bounds = np.cumsum([0, *map(len, rows)])
        found = find_runs(np.array([w for r in rows for w in r], np.uint64), bounds)
        assert list(zip(*(x.tolist() for x in found))) == [
            (int(bounds[i]) + start, length, period)
            for i, row in enumerate(rows) for start, length, period in plain_runs(row)]


def test_order_statistics():
    rng = np.random.default_rng(2)
    values = rng.permutation(200)
    tree = WaveletMatrix(values)
    lo = rng.integers(0, 199, 500)
    hi = rng.integers(lo + 1, 201)
    rank = rng.integers(0, hi - lo)
    bound = rng.integers(0, 200, 500)
    assert tree.ranked(lo, hi, rank).tolist() == [sorted(values[a:b])[r] for a, b, r in zip(lo, hi, rank)]
    assert tree.smaller(lo, hi, bound).tolist() == [(values[a:b] < x).sum() for a, b, x in zip(lo, hi, bound)]


ODD = {1: None, 2: "", 3: " \t\n", 4: "la " * 6, 5: "la " * 5, 6: "say it  again\nand " * 40 + "stop",
       7: "ä ß é " * 9, 8: " ".join(str(i) for i in range(30_000)) + " x y" * 3_000, 9: "la " * 6}


def test_report_and_text(documents):
    rng = random.Random(8)
    texts = ODD | {100 + i: " ".join(f"w{w}" for w in made_up_words(rng)) for i in range(60)}
    docs = documents(texts)
    kept = {r.doc_id: (r.n_words, r.text) for r in collapse_runs(docs).select("_row.doc_id", "n_words", "text").collect()}
    for row in run_report(docs).collect():
        words = [w for w in (texts[row.doc_id] or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
        # The long text has one run, known from how it was made.
        runs = [(30_000, 6_000, 2)] if row.doc_id == 8 else plain_runs(words)
        repeats = {i for start, length, period in runs for i in range(start + period, start + length)}
        text = " ".join(w for i, w in enumerate(words) if i not in repeats)
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None,) * 3)
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        assert kept[row.doc_id] == (len(words), text)
        assert tuple(row) == (row.doc_id, len(runs), *best, 1000 * best[1] // best[2] if runs else None,
                              digest("".join(f"{s},{n},{p}\n" for s, n, p in runs)), digest(text))


@pytest.mark.parametrize("n", [0, 2])
def test_other_columns_pass_through(spark, n):
    rows = [(None, "go " * 8, "a", 1), (None, "go " * 8, None, 2)][:n]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, n_words int")
    found = collapse_runs(docs).select("_row.*", "text").collect()
    assert sorted(map(tuple, found), key=str) == sorted([(i, a, b, "go") for i, _, a, b in rows], key=str)
