"""Periodic runs against a search over all periods."""

from __future__ import annotations

import random

import numpy as np

from shopflow.llm import periodic_runs


def _expected(words: list, min_words: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of each run, found by comparing the words with themselves at every distance."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(min_words, 2 * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda run: (run[0], run[2]))


def _looping(draw: random.Random) -> list[int]:
    words = [draw.randrange(draw.choice([1, 2, 3, 9])) for _ in range(draw.randint(0, 70))]
    for _ in range(draw.randint(0, 3) if words else 0):
        start, period = draw.randrange(len(words)), draw.randint(1, 20)
        for i in range(start, min(len(words), start + draw.randint(5, 60))):
            words[i] = words[start + (i - start) % period]
    return words


def test_runs_equal_brute_force():
    draw = random.Random(2)
    for _ in range(3000):
        words, least = _looping(draw), draw.choice([2, 5, 12])
        assert [tuple(run) for run in periodic_runs.find_runs(np.array(words, np.int64), least).tolist()] == _expected(words, least)


def test_collapsed_documents(spark):
    draw = random.Random(3)
    texts = [None, "", " \n", "na " * 100_000, "over and out " * 4 + "end", "ein Wort " * 12] + ["  ".join(map(str, _looping(draw))) for _ in range(80)]
    texts += [texts[-1]] * 3
    docs = spark.createDataFrame([(i, text, 1) for i, text in enumerate(texts)], "doc_id long, text string, runs int").repartition(3)
    rows = periodic_runs.collapse_runs(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = (texts[row.doc_id] or "").encode().split()
        runs = [tuple(run) for run in row.runs]
        if len(words) < 1000:
            assert runs == _expected(words, 12)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.n_words == len(words) and row.collapsed.encode() == b" ".join(word for i, word in enumerate(words) if i not in dropped)
    assert rows and {r.doc_id: r.collapsed for r in rows}[3] == "na"


def test_longest_run_and_ties(spark):
    loop = lambda word, times: f"{word} " * times
    docs = spark.createDataFrame([(1, loop("a", 12) + "x " + loop("b", 12)), (2, "no run"), (3, loop("a b c", 5))], "doc_id long, text string")
    found = {r.doc_id: r for r in periodic_runs.longest_runs(docs).collect()}
    assert tuple(found[1])[1:6] == (2, 0, 12, 1, 12000) and tuple(found[2])[1:6] == (0, None, None, None, None)
    assert tuple(found[3])[1:6] == (1, 0, 15, 3, 5000)
    assert periodic_runs.longest_runs(docs.limit(0)).count() == 0
