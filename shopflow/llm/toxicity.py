"""Toxicity scores from logistic regression over hashed words, word pairs and skip-grams.

The weights are learned with FTRL-proximal: every coordinate has its own
learning rate, and L1 keeps most weights at exactly zero, so the model that
tasks receive is a short list.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.batches import slices, text_rows
from shopflow.llm.language_id import held_out

#: Number of hashed features.
SIZE = 1 << 20
#: ASCII characters that part words; everything else belongs to a word.
_GAPS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def features(text: str | None) -> np.ndarray:
    """Hashed words, pairs of neighbours and pairs with one word between, lower-cased, with repeats."""
    words = (text or "").lower().encode("utf-8", "surrogatepass").translate(_GAPS).split()
    hashed = np.fromiter(map(crc32, words), np.uint64, len(words))
    first, second = hashed * np.uint64(0x9E3779B1), hashed * np.uint64(0x85EBCA77)
    pairs, skips = first[:-1] + second[1:], first[:-2] + second[2:] + np.uint64(0xC2B2AE3D)
    mixed = np.concatenate([hashed, pairs, skips]) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(44)).astype(np.int32)


@dataclass
class ToxicityModel:
    """Non-zero weights of the hashed features, and the intercept."""

    at: np.ndarray
    weights: np.ndarray
    intercept: float

    def dense(self) -> np.ndarray:
        out = np.zeros(SIZE, np.float32)
        out[self.at] = self.weights
        return out


def fit(rows: list[tuple[np.ndarray, int]], epochs: int = 3, alpha: float = 2.0, beta: float = 1.0, l1: float = 8.0, l2: float = 0.1) -> ToxicityModel:
    """FTRL-proximal over (distinct features, label) rows, in the given order."""
    z, n = np.zeros(SIZE + 1), np.zeros(SIZE + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        shrink = np.where(at == SIZE, 0.0, l1)  # the intercept isn't shrunk
        part = z[at]
        return np.where(np.abs(part) <= shrink, 0.0, (np.sign(part) * shrink - part) / ((beta + np.sqrt(n[at])) / alpha + l2))

    for _ in range(epochs):
        for found, label in rows:
            at = np.append(found, SIZE)
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / alpha * w
            n[at] += gradient**2
    everything = weights(np.arange(SIZE + 1))
    kept = np.flatnonzero(everything[:SIZE])
    return ToxicityModel(kept.astype(np.int32), everything[kept].astype(np.float32), float(everything[SIZE]))


def train(docs: DataFrame, labels: DataFrame, per_class: int = 4000) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    About ``per_class`` labelled rows of each class are used, picked by a hash
    of their id; their features are computed in tasks. The intercept is then
    set back to the share of toxic rows among all labels. Rows with a null
    label or text teach nothing; without any rows, every score is 0.5.
    """
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sizes = {row.toxic: row["count"] for row in known.groupBy("toxic").count().collect()}
    if not sizes:
        return ToxicityModel(np.zeros(0, np.int32), np.zeros(0, np.float32), 0.0)
    rates = {label: min(1.0, per_class / sizes.get(label, per_class)) for label in (0, 1)}
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.when(F.col("toxic") == 1, rates[1]).otherwise(rates[0]) * (1 << 20))
    sample = docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(picked), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = [np.unique(features(text)).tobytes() for text in part.column("text").to_pylist()]
            yield pa.record_batch([part.column("doc_id"), part.column("toxic"), pa.array(found, pa.binary())], ["doc_id", "toxic", "features"])

    rows = sample.select("doc_id", "toxic", "text").mapInArrow(run, "doc_id long, toxic int, features binary").collect()
    rows.sort(key=lambda row: (crc32(str(row.doc_id).encode()), row.doc_id, row.toxic))
    model = fit([(np.frombuffer(row.features, np.int32), row.toxic) for row in rows])
    model.intercept -= float(np.log(rates[1] / rates[0]))
    return model


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score) for every row, 0 to 1; null and empty texts get the score of no evidence."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, intercept = shared.value.dense(), shared.value.intercept
        for part in slices(batches):
            sums = []
            for text in part.column("text").to_pylist():
                found = features(text)
                sums.append(weights[np.unique(found[weights[found] != 0])].sum(dtype=np.float64))
            scores = 1 / (1 + np.exp(-np.clip(np.array(sums) + intercept, -30, 30)))
            yield pa.record_batch([part.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return text_rows(docs, id_col, text_col).mapInArrow(run, "doc_id long, score double")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents that aren't held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = score(docs, train(docs, labels.where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
