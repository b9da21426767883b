"""Documents that share most of their word shingles, found by parity sketches.

Every shingle of a document falls into one block of its sketch, and the block
holds the XOR of the hashes in it. A shingle that only one of two documents
has can change one block at most, so the number of blocks that differ never
exceeds the number of such shingles. Two documents whose Jaccard similarity
reaches the threshold differ in fewer blocks than they have, so they agree in
one: documents meet by equal blocks, and their shingle sets are then compared.

Sketches are made per band of set sizes. Of its blocks, a document needs only
as many as a similar one can change and one more, so it takes those that the
fewest documents have; boilerplate then brings hardly anybody together. Very
common shingles stay out of the sketches, and a document that consists mostly
of those is found by the shingles at the front of a fixed order instead, of
which similar sets always share one.
"""

from __future__ import annotations

import math
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from shopflow.llm.batches import slices, stored, text_rows
from shopflow.llm.components import connected_components, linked_by_meetings
from shopflow.llm.repeats import PART_BYTES, _firsts, _spans, in_parts, mix

#: Ratio of the largest to the smallest set size in a band.
BAND = 1.6
#: Bits of the sketch that rules out most pairs before their sets are read.
SKETCH_BITS = 2048
#: Buckets in which documents are counted by the shingles they have, and how many of them are summed together.
BUCKETS, TOGETHER = 1 << 20, 1 << 14


def shingles(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of ``size`` neighbouring words, A-Z lower-cased.

    With fewer words, the whole text is one shingle; without any, there is none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    hashes, length = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)), min(size, len(words))
    out = np.full(len(words) - length + 1, length, dtype=np.uint64)
    for i in range(length):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + hashes[i : len(hashes) - length + 1 + i])
    return np.unique(out)


def block_keys(found: np.ndarray, common: np.ndarray, threshold: float) -> list[tuple[np.ndarray, int]]:
    """Lists of keys under which a shingle set meets every set that is similar enough, each with how many of them suffice.

    Those may be the first ones in any order of keys that holds for all documents. ``common`` tells which buckets are.
    """
    if not len(found):
        return []
    often = common[(found % np.uint64(BUCKETS)).astype(np.int64)]
    rare = found[~often]
    keys, band = [], math.floor(math.log(len(found), BAND))
    for at in sorted({band, math.floor(math.log(len(found) / threshold + 1e-9, BAND))}):
        largest = math.ceil(BAND ** (at + 1))
        # |A ^ B| = |A| + |B| - 2 |A & B| <= (|A| + |B|) (1 - t) / (1 + t), and |B| <= |A| / t
        differ = math.floor(2 * largest * (1 - threshold) / (1 + threshold) + 1e-9)
        blocks = math.ceil(1.45 * differ) + 1
        differ = min(differ, math.floor(len(found) * (1 - threshold) / threshold + 1e-9))
        block = (mix(rare ^ np.uint64(at + 1)) % np.uint64(blocks)).astype(np.int64)
        by = np.argsort(block, kind="stable")
        starts = np.flatnonzero(_firsts(block[by]))
        parity = np.bitwise_xor.reduceat(mix(rare[by] + np.uint64(at)), starts) if len(starts) else rare[:0]
        keys.append((mix(parity ^ mix((block[by[starts]] * 256 + at).astype(np.uint64))), differ + 1))
    if any(len(k) < enough for k, enough in keys):  # too few blocks to be sure of an equal one
        # common shingles come last in the order, so that they bring few together
        hashed = mix(found)
        front = hashed[np.lexsort((hashed, often))][: len(found) - math.ceil(threshold * len(found) - 1e-9) + 1]
        keys.append((mix(front ^ np.uint64(0xFFFF)), len(front)))
    return keys


def sketch(found: np.ndarray) -> bytes:
    """2,048 parity bits: each shingle flips one, so that sets differ in at least as many shingles as bits."""
    bits = np.bincount((mix(found) % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(bits.astype(np.uint8)).tobytes()


def folded(bits: bytes) -> list[int]:
    """A sketch folded to 256 bits, as four numbers: parts of it XORed, which keeps the bound on differing shingles."""
    return np.bitwise_xor.reduce(np.frombuffer(bits, np.int64).reshape(-1, 4), axis=0).tolist()


def _may_be_similar(threshold: float):
    """Condition on two marks (size, folded sketch): by size and sketch, the sets can reach ``threshold``."""
    hundredths = round(threshold * 100)

    def near(left: str, right: str) -> Column:
        size, other = F.col(left)["size"], F.col(right)["size"]
        differ = sum((F.bit_count(F.col(left)["bits"][i].bitwiseXOR(F.col(right)["bits"][i])) for i in range(4)), F.lit(0))
        return (differ * (100 + hundredths) <= (size + other) * (100 - hundredths)) & (100 * F.least(size, other) >= hundredths * F.greatest(size, other))

    return near


def common_buckets(docs: DataFrame, size: int, share: float) -> np.ndarray:
    """Which buckets of shingles are common: at least ``share`` of all documents have a shingle in them.

    They only steer which documents are compared, never what is found. What
    chance alone puts into a bucket is allowed for, since long texts fill all.
    """

    def count(batches):
        counts = np.zeros(BUCKETS, np.uint32)
        for part in slices(batches):
            for text in part.column("text").to_pylist():
                counts[(shingles(text, size) % np.uint64(BUCKETS)).astype(np.int64)] += np.uint32(1)
        data = [c.tobytes() for c in counts.reshape(-1, TOGETHER)]
        yield pa.record_batch([pa.array(range(len(data)), pa.int32()), pa.array(data, pa.binary())], ["range", "data"])

    least = max(20, share * docs.count())

    def often(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(d.as_py(), np.uint32).astype(np.int64) for d in table.column("data"))
        return pa.table({"bucket": np.flatnonzero(total >= least + 2 * total.mean()) + table.column("range")[0].as_py() * TOGETHER})

    counted = docs.select("text").mapInArrow(count, "range int, data binary").groupBy("range").applyInArrow(often, "bucket long")
    common = np.zeros(BUCKETS, bool)
    common[[row.bucket for row in counted.collect()]] = True
    return common


def similar_documents(docs: DataFrame, threshold: float = 0.8, size: int = 5, id_col: str = "doc_id", text_col: str = "text", part_bytes: int = PART_BYTES) -> DataFrame:
    """Group documents linked by a Jaccard similarity of ``threshold`` or more of their word shingles.

    Returns (doc_id, n_shingles, component_id), the latter the smallest id
    reachable by links. Null and empty texts have no shingles and link with
    nothing. Rows with equal ids are one document with several texts.
    """
    texts = text_rows(docs, id_col, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(common_buckets(texts, size, 0.005))
    placed, groups = in_parts(texts, part_bytes)

    def keys_of(table: pa.Table) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The shingles of each text; all keys of the part by group and key, with their lists; and the row of each list and how many of its keys suffice."""
        found = [shingles(text, size) for text in table.column("text").to_pylist()]
        lists = [(i, keys, enough) for i, f in enumerate(found) for keys, enough in block_keys(f, shared.value, threshold)]
        rows, enough = (np.array([x[i] for x in lists], np.int64) for i in (0, 2))
        of, key = np.repeat(np.arange(len(lists)), [len(x[1]) for x in lists]), np.concatenate([np.zeros(0, np.uint64), *(x[1] for x in lists)])
        by = np.lexsort((key, key % np.uint64(groups)))
        return found, key[by], of[by], rows, enough

    def send(table: pa.Table) -> pa.Table:
        """Each key of a part in four bytes: 28 bits of it, and how many documents have it, up to 15."""
        key = keys_of(table)[1]
        starts = np.flatnonzero(_firsts(key))
        entry = (key[starts] >> np.uint64(32)).astype("<u4") & ~np.uint32(15) | np.minimum(np.diff(starts, append=len(key)), 15).astype("<u4")
        spans = list(zip(*_spans((key[starts] % np.uint64(groups)).astype(np.int64))))
        return pa.table({"part": pa.array([table.column("part")[0].as_py()] * len(spans), pa.int32()), "group": pa.array([g for g, _, _ in spans], pa.int32()),
                         "data": pa.array([entry[a:b].astype("<u4").tobytes() for _, a, b in spans], pa.binary())})

    def judge(table: pa.Table) -> pa.Table:
        """How many documents have each key of a group, as the power of two below? 0: one document."""
        entries = [np.frombuffer(d, "<u4") for d in table.column("data").to_pylist()]
        entry = np.concatenate(entries)
        _, number = np.unique(entry >> 4, return_inverse=True)
        power = np.log2(np.bincount(number, entry & 15)).astype(np.uint8)[number]
        ends = np.cumsum(list(map(len, entries)))
        data = [power[end - len(e) : end].tobytes() for end, e in zip(ends, entries)]
        return pa.table({"part": table.column("part"), "group": table.column("group"), "data": pa.array(data, pa.binary())})

    def meet(table: pa.Table, told: pa.Table) -> pa.Table:
        found, key, of, rows, enough = keys_of(table)
        power = np.frombuffer(b"".join(told.sort_by("group").column("data").to_pylist()), np.uint8)
        power = power[np.cumsum(_firsts(key)) - 1] if len(key) else np.zeros(0, np.uint8)
        # of each list, the keys that the fewest documents have
        by = np.lexsort((key, power, of))
        key, of, power = key[by], of[by], power[by]
        place = np.arange(len(of)) - np.searchsorted(of, of)
        kept = (place < enough[of]) & (power > 0)
        key, row = key[kept], rows[of[kept]]
        by = np.argsort(row, kind="stable")
        mine = {r: key[by[a:b]].view(np.int64).tolist() for r, a, b in zip(*_spans(row[by]))}
        sketches = [sketch(f) if i in mine else None for i, f in enumerate(found)]
        return pa.table({"doc_id": table.column("doc_id"), "n_shingles": pa.array(list(map(len, found)), pa.int64()), "keys": pa.array([mine.get(i, []) for i in range(len(found))], pa.list_(pa.int64())),
                         "sketch": pa.array(sketches, pa.binary()), "bits": pa.array([s and folded(s) for s in sketches], pa.list_(pa.int64())),
                         "digest": pa.array([sha256(f).digest() if i in mine else None for i, f in enumerate(found)], pa.binary())})

    told = placed.groupBy("part").applyInArrow(send, "part int, group int, data binary").groupBy("group").applyInArrow(judge, "part int, group int, data binary")
    sets = stored(placed.groupBy("part").cogroup(told.groupBy("part")).applyInArrow(meet, "doc_id long, n_shingles long, keys array<long>, sketch binary, bits array<long>, digest binary"), "sketches")

    # equal sets are one document from here on
    classes = stored(sets.where("digest IS NOT NULL AND doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("first")), "shingle-classes")
    members = sets.where("digest IS NOT NULL").select("doc_id", "digest").join(classes, "digest")
    copies = members.select(F.col("doc_id").alias("a"), F.col("first").alias("b")).where("a <> b")
    copies = stored(copies, "equal-sets")
    meetings = sets.join(copies.select(F.col("a").alias("doc_id")), "doc_id", "left_anti").select(F.explode("keys").alias("key"), F.col("doc_id").alias("node"), F.struct(F.col("n_shingles").alias("size"), "bits").alias("mark"))
    links = linked_by_meetings(meetings, lambda pairs: _compare(pairs, sets, texts, size, threshold), _may_be_similar(threshold))
    reached = connected_components(copies.union(links))
    return sets.select("doc_id", "n_shingles").join(reached.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def _compare(pairs: DataFrame, sets: DataFrame, texts: DataFrame, size: int, threshold: float) -> DataFrame:
    """The pairs (a, b) whose shingle sets are similar enough: first by their sketches, then by all shingles.

    Only documents of pairs that pass the sketches get their shingles again.
    """
    hundredths = round(threshold * 100)

    def possible(batches):
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(batch.num_rows, -1) for c in ("left", "right"))
            bits, sizes = np.bitwise_count(left ^ right).sum(axis=1), [batch.column(c).to_numpy() for c in ("left_size", "right_size")]
            # |A ^ B| <= (|A| + |B|) (1 - t) / (1 + t)
            kept = (bits.astype(np.int64) * (100 + hundredths) <= (sizes[0] + sizes[1]) * (100 - hundredths)) & (100 * np.minimum(*sizes) >= hundredths * np.maximum(*sizes))
            yield batch.select(["a", "b"]).filter(pa.array(kept))

    def shingled(batches):
        for batch in slices(batches):
            found = [shingles(text, size).tobytes() for text in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array(found, pa.binary())], ["doc_id", "shingles"])

    def similar(batches):
        for batch in batches:
            kept = []
            for a, b in zip(batch.column("left").to_pylist(), batch.column("right").to_pylist()):
                a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
                both = len(np.intersect1d(a, b, assume_unique=True))
                kept.append(100 * both >= hundredths * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    known = sets.where("sketch IS NOT NULL")
    for end, side in (("a", "left"), ("b", "right")):
        pairs = pairs.join(known.select(F.col("doc_id").alias(end), F.col("n_shingles").alias(f"{side}_size"), F.col("sketch").alias(side)), end)
    pairs = stored(pairs.select("a", "b", "left", "left_size", "right", "right_size").mapInArrow(possible, "a long, b long"), "pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    found = stored(texts.join(wanted, "doc_id", "left_semi").mapInArrow(shingled, "doc_id long, shingles binary"), "shingles")
    for end, side in (("a", "left"), ("b", "right")):
        pairs = pairs.join(found.select(F.col("doc_id").alias(end), F.col("shingles").alias(side)), end)
    return pairs.select("a", "b", "left", "right").mapInArrow(similar, "a long, b long")


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their five-word shingles."""
    return similar_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
