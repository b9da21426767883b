"""Language identification with n-gram filters that answer for all languages at once.

Every slot of a Bloom filter holds one bit per language, so ANDing the slots
of an n-gram gives the set of languages that contain it. Beyond 64 languages,
each slot has several masks. Per language, the
share of a text's n-grams found, less what the filter finds by chance, is its
score.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.batches import slices, text_rows

#: Characters in an n-gram. Anything but letters counts as one kind of gap.
GRAM = 4
#: Result for texts without letters.
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each n-gram, number of n-grams per text), lower-cased, over all texts in order.

    An n-gram has a letter in its second place, so each text with letters has one.
    """
    gap = "\0" * GRAM
    lowered = [(text or "").lower() for text in texts]
    codes = np.frombuffer(("\0" + gap.join(lowered) + gap).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(_letters()[codes], codes, 0).astype(np.uint64)
    starts = np.flatnonzero(codes[1 : 1 - GRAM + 1]) if len(codes) > GRAM else np.zeros(0, np.int64)
    hashed = np.zeros(len(starts), np.uint64)
    for i in range(GRAM):
        hashed = (hashed ^ codes[starts + i]) * np.uint64(0x9E3779B97F4A7C15)
        hashed ^= hashed >> np.uint64(29)
    ends = np.cumsum([len(text) + GRAM for text in lowered])
    return hashed, np.diff(np.searchsorted(starts, ends, "left"), prepend=0)


class LanguageFilter:
    """Bloom filter whose slots are language bit masks."""

    def __init__(self, languages: list[str], members: list[tuple[int, int]], slot_bits: int = 20):
        """``members``: (index of the language, n-gram hash as a signed integer)."""
        self.languages, self.slot_bits = languages, slot_bits
        masks = max(1, -(-len(languages) // 64))
        self.slots = np.zeros((masks, 1 << slot_bits), np.min_scalar_type((1 << min(64, max(1, len(languages)))) - 1))
        kind = self.slots.dtype.type
        grams_of: dict[int, list[int]] = {}
        for language, gram in members:
            grams_of.setdefault(language, []).append(gram)
        for language, found in grams_of.items():
            for at in self._positions(np.array(found, dtype=np.int64).view(np.uint64)):
                self.slots[language // 64, at] |= kind(1 << language % 64)
        filled = [np.mean(self.slots[i // 64] >> kind(i % 64) & kind(1)) for i in range(len(languages))]
        self.by_chance = np.square(filled)

    def _positions(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mask = np.uint64((1 << self.slot_bits) - 1)
        return (hashes & mask).astype(np.int64), (hashes >> np.uint64(64 - self.slot_bits)).astype(np.int64)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Best language and its score (0 to 1) per text; ties go to the first language."""
        hashes, counts = grams(texts)
        first, second = self._positions(hashes)
        ends = np.cumsum(counts)
        shares = np.zeros((len(texts), max(1, len(self.languages))))
        for i, chance in enumerate(self.by_chance):
            if i % 64 == 0:
                found = self.slots[i // 64, first] & self.slots[i // 64, second]
            hits = np.concatenate([[0], np.cumsum(found >> found.dtype.type(i % 64) & found.dtype.type(1), dtype=np.int64)])
            share = (hits[ends] - hits[ends - counts]) / np.maximum(counts, 1)
            shares[:, i] = (share - chance) / max(1 - chance, 1e-9)
        best = shares.argmax(axis=1)
        known = (counts > 0) & bool(self.languages)
        score = np.where(known, np.clip(shares.max(axis=1), 0, 1), 0.0)
        return [self.languages[i] if ok else UNKNOWN for i, ok in zip(best, known)], score


def train(docs: DataFrame, per_language: int = 1500, least_share: float = 2e-5) -> LanguageFilter:
    """Learn the n-grams of each language from (doc_id, text, lang).

    About ``per_language`` texts of each language are read, picked by a hash of
    their id. An n-gram belongs to a language if it makes up ``least_share`` of
    that language's n-grams, so at most ``1 / least_share`` per language reach
    the driver. Rows with a null text or language teach nothing.
    """
    labelled = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    sizes = {row.lang: row["count"] for row in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageFilter([], [])
    rates = [(language, i, per_language / sizes[language]) for i, language in enumerate(languages)]
    numbered = labelled.join(F.broadcast(docs.sparkSession.createDataFrame(rates, "lang string, language int, rate double")), "lang")
    sample = numbered.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.col("rate") * (1 << 20)).select("language", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            hashes, counts = grams(part.column("text").to_pylist())
            owner = np.repeat(part.column("language").to_numpy(zero_copy_only=False), counts)
            for language in np.unique(owner):
                values, times = np.unique(hashes[owner == language], return_counts=True)
                columns = [np.full(len(values), language, np.int32), values.view(np.int64), times.astype(np.int64)]
                yield pa.record_batch([pa.array(c) for c in columns], ["language", "gram", "times"])

    counted = sample.mapInArrow(count, "language int, gram long, times long").groupBy("language", "gram").agg(F.sum("times").alias("times"))
    totals = counted.groupBy("language").agg(F.sum("times").alias("total"))
    kept = counted.join(F.broadcast(totals), "language").where(F.col("times") >= F.col("total") * least_share)
    return LanguageFilter(languages, [(row.language, row.gram) for row in kept.select("language", "gram").collect()])


def predict(docs: DataFrame, model: LanguageFilter, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score) for every row; ``und`` and 0 where the text is null or has no letter."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=1 << 20):
            languages, score = shared.value.predict(part.column("text").to_pylist())
            yield pa.record_batch([part.column("doc_id"), pa.array(languages, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return text_rows(docs, id_col, text_col).mapInArrow(run, "doc_id long, lang_pred string, score double")


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of the ids, by their CRC-32: rows that no model learns from."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled documents that aren't held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = train(docs.where(~held_out()))
    return predict(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
