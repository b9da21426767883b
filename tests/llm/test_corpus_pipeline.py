"""The whole corpus pipeline on a few documents that the test makes up."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from shopflow.llm.repeated_passages import cut_words, remove_passages


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Prose, one code listing, near copies, a shared passage, a repeated line and odd rows. "vile" words are toxic here."""
    draw = random.Random(11)
    words = ["".join(draw.choice("abcdefghijklmnop") for _ in range(draw.randint(2, 8))) for _ in range(3000)]
    prose = lambda n: " ".join(draw.choice(words) for _ in range(n))
    passage, base, line = prose(40), prose(120), prose(12)
    texts = {i: prose(80) for i in range(1, 60)} | {100 + i: f"{prose(40)} vilest vile viler {prose(10)} vile vilest" for i in range(60)}
    texts |= {200: "def listing():\n\tif True:\n\t\treturn  1\n\nprint(listing())", 201: base, 202: "\n".join(re.findall(r"(?:\w+ ?){30}", base)), 203: f"{prose(30)} {passage} {prose(30)}", 204: f"{prose(30)}\n\t{prose(30)} {passage}\n\n{prose(30)}"}
    texts |= {205: f"{prose(20)}\n{line}\n{prose(20)}", 206: f"{prose(20)}\n{line}\n{prose(20)}", 207: None, 208: ""}
    folder = tmp_path_factory.mktemp("corpus")
    docs = spark.createDataFrame([(i, text, 1) for i, text in texts.items()], "doc_id long, text string, _id int").withColumn("n_chars", F.length("text").cast("long"))
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(99 < i < 200)) for i in texts], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder), texts, passage


def test_words_are_cut_with_the_space_after_them():
    marks = lambda pattern: np.array([c == "x" for c in pattern])
    assert cut_words(" a  b\n\tc d ", marks("-x-x")) == b" a  c "
    assert cut_words(" a  b", marks("xx")) == b" " and cut_words("a\n", marks("-")) == b"a\n" and cut_words(None, marks("")) == b""


def test_counts_replace_columns_of_their_name(spark):
    docs = spark.createDataFrame([(1, "a b", 9)], "doc_id long, text string, n_words int")
    assert [r.asDict() for r in remove_passages(docs).collect()] == [{"doc_id": 1, "text": "a b", "n_words": 2, "n_removed": 0}]
