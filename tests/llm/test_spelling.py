"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random

import pytest

from shopflow.llm import spelling


def _one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _expected(counts: dict[str, int]) -> dict[str, tuple]:
    near = {a: [b for b in counts if _one_edit(a, b)] for a in counts}
    best = {a: min(found, key=lambda b: (-counts[b], b)) for a, found in near.items() if found}
    form = {a: b for a, b in best.items() if counts[b] >= 2 * counts[a]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {a: (form.get(a), root(a), counts[a], len(near[a]), counts.get(form.get(a))) for a in counts}


def test_variants_equal_brute_force(spark):
    draw = random.Random(5)
    words = {"".join(draw.choice("abé") for _ in range(draw.randint(4, 8))) for _ in range(500)} | {"aaaaaa", "aaaaaaa", "aaaaa", "a" * 300, "a" * 301}
    counts = {word: draw.choice([1, 2, 3, 4, 6, 9, 20, 41]) for word in words}
    listed = [word for word, n in counts.items() for _ in range(n)]
    draw.shuffle(listed)
    texts = [" ".join(listed[i::40]).replace("a", "A", i) for i in range(40)] + [None, "", "12 34"]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, word string")
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(docs).collect()}
    assert found == _expected({word: n for word, n in counts.items() if len(word) >= 5 and n >= 3})


def test_links_lead_to_the_last_form(spark):
    chain = ["abcdefgh"[: i + 1] + "vwxyzstu"[i + 1 :] for i in range(8)]
    docs = spark.createDataFrame([(i, f"{word} " * 3 * 2**i) for i, word in enumerate(chain)], "doc_id long, text string")
    found = {r.word: r.root for r in spelling.spelling_variants(docs).collect()}
    assert found == dict.fromkeys(chain, chain[-1])


def test_empty_tables_and_short_words(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert spelling.spelling_variants(docs).count() == 0
    with pytest.raises(ValueError):
        spelling.spelling_variants(docs, min_letters=3)


def test_no_table_of_words_is_broadcast(spark, capsys):
    # a word list that is small by itself; its keys are many times as large
    words = spark.createDataFrame([("colour", 9), ("color", 30), ("colours", 4)], "word string, n long")
    docs = spark.createDataFrame([(1, "colour color " * 3 + "color " * 9)], "doc_id long, text string")
    for found in (spelling.near_words(words), spelling.spelling_variants(docs)):
        found.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
