"""Remove passages of words that an earlier document, or the same one, already has.

Windows of words that may repeat are gathered by a phrase they contain, frequent
phrases by the whole window. Each group grows a suffix tree from the root down,
one word per level: a branch with one suffix is a leaf, and the nodes left at
the depth of a window are passages that repeat.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from shopflow.llm.repeats import FREQUENT, PART_BYTES, Finder, without_repeats

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8, parted by white space of ASCII only."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hash of each word."""
    found = words(text)
    return np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))


def cut_words(text: str | None, removed: np.ndarray) -> bytes:
    """The text without its removed words and the white space after each; all other white space stays."""
    data = (text or "").encode("utf-8", "surrogatepass")
    if not removed.any():
        return data
    starts = [match.start() for match in _WORD.finditer(data)] + [len(data)]
    change = np.flatnonzero(np.diff(removed.astype(np.int8), prepend=0, append=0)).tolist()
    edges = [0, *(starts[i] for i in change), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))


def deep_nodes(units: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Number of the node at ``depth`` that each suffix passes through, -1 if no other suffix does."""
    node, alive = np.full(len(starts), -1), np.arange(len(starts))
    branch = np.zeros(len(starts), dtype=np.int64)
    for level in range(depth):
        unit = units[starts[alive] + level]
        by = np.lexsort((unit, branch))
        new = np.ones(len(by), dtype=bool)
        new[1:] = (branch[by[1:]] != branch[by[:-1]]) | (unit[by[1:]] != unit[by[:-1]])
        child = np.cumsum(new) - 1
        shared = np.bincount(child, minlength=1)[child] > 1
        alive, branch = alive[by[shared]], child[shared]
    node[alive] = branch
    return node


def remove_passages(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text", part_bytes: int = PART_BYTES, frequent: int = FREQUENT, keep_space: bool = False) -> DataFrame:
    """Remove every word covered by ``window`` words that also start earlier.

    Earlier is a smaller id, or the same document further up; windows are
    judged on the input. Returns the columns of ``docs`` with the words left,
    joined by single spaces, as text, then n_words and n_removed; columns of
    these names are replaced. With ``keep_space``, lines, indents and all other
    white space around the words left stay as they are. Null and
    empty texts have no words and become empty. Rows with equal ids count as
    separate documents in the order of their texts; rows without id come last.
    ``part_bytes`` and ``frequent`` only steer how the work is dealt out.
    """
    finder = Finder(window, max(1, window * 3 // 10), True, word_hashes, word_hashes, deep_nodes, part_bytes, frequent)

    def finish(text: str | None, removed: np.ndarray) -> tuple[str, int, int]:
        kept = cut_words(text, removed) if keep_space else b" ".join(w for w, gone in zip(words(text), removed) if not gone)
        return kept.decode("utf-8", "surrogatepass"), len(removed), int(removed.sum())

    named = docs.drop("n_words", "n_removed").withColumnsRenamed({id_col: "doc_id", text_col: "text"})
    result = {"text": pa.string(), "n_words": pa.int64(), "n_removed": pa.int64()}
    return without_repeats(named, finder, finish, result, "text string, n_words long, n_removed long").withColumnRenamed("doc_id", id_col)


def document_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repeated passages of 20 words or more in the documents: how much goes, and a digest of what stays."""
    found = remove_passages(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
