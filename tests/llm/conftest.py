"""Fixtures of the corpus tests: small tables that the tests make up, odd rows included."""

from __future__ import annotations

import os
import random
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))
sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def texts() -> list[tuple[int, str | None]]:
    """Random prose with copies, near copies, shared passages, ties, and null, empty and very long texts."""
    draw = random.Random(7)
    words = ["".join(draw.choice("abcdeéßñ") for _ in range(draw.randint(1, 7))) for _ in range(400)]
    prose = lambda n: " ".join(draw.choice(words) for _ in range(n))
    passage, base = prose(60), prose(150).split()
    out = [None, "", "   \n\t", "one two", "one two", "a " * 500, prose(9000), "Ünï 日本語 🙂 " * 40]
    for i in range(60):
        near = list(base)
        near[draw.randrange(150)] = "changed"
        out += [prose(draw.randint(1, 200)), f"{prose(30)}\n{passage}\n{prose(20)}", " ".join(near)]
    out += [out[-1]] * 5
    return list(enumerate(out))


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts, beside columns whose names the operators use themselves."""
    rows = [(i, text, "part of the row", 1) for i, text in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, part string, node int").repartition(3)
