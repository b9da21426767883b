"""Pack tokenized documents into training sequences, nearly without padding or cuts.

Whole sequences are cut off long documents first. What remains of each
document is packed whole, by patterns (how many remainders of which length
fill one sequence) from a cutting-stock linear program: a knapsack finds the
next pattern worth adding, until none lowers the number of sequences. Tasks
then apply the rounded patterns to their share of the documents. The few
remainders left by rounding are cut into powers of two, which fit together
without a gap.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.batches import slices, stored, text_rows, tokenizer_file
from shopflow.llm.byte_bpe import SPLIT_PATTERN

#: Tokens in a sequence, and tokens by which the lengths of remainders are told apart.
SEQUENCE, STEP = 2048, 8
#: Lengths in steps; a sequence holds this many.
UNITS = SEQUENCE // STEP
#: Token that ends each document.
END = 1


@lru_cache(maxsize=2)
def _encoding(rank_file: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def powers(length: int) -> list[int]:
    """The powers of two that add up to ``length``, largest first."""
    return [1 << i for i in range(length.bit_length() - 1, -1, -1) if length >> i & 1]


def measure(docs: DataFrame, rank_path: str, id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = False) -> DataFrame:
    """Tokenize every whole text and describe the pieces it may be packed in.

    Returns doc_id, doc_tokens (with the end token), and CRC-32 checksums of
    its whole sequences, of the remainder, and of the remainder cut into powers
    of two. Null texts are empty: they hold the end token alone. With
    ``keep_ids``, the column ids has the tokens as little-endian unsigned
    32-bit integers.
    """
    rank_file = docs.sparkSession.sparkContext.broadcast(Path(rank_path).read_bytes())
    names = ["doc_id", "doc_tokens", "whole", "rest", "cut", *["ids"] * keep_ids]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoding(rank_file.value).encode_ordinary
        for part in slices(batches):
            rows = []
            for text in part.column("text").to_pylist():
                ids = np.array([*encode(text or ""), END], "<u4").tobytes()
                whole = len(ids) // (4 * SEQUENCE) * SEQUENCE
                cuts = np.cumsum([whole, *powers(len(ids) // 4 - whole)]).tolist()
                rows.append((len(ids) // 4, [crc32(ids[4 * i : 4 * (i + SEQUENCE)]) for i in range(0, whole, SEQUENCE)],
                             crc32(ids[4 * whole :]), [crc32(ids[4 * a : 4 * b]) for a, b in zip(cuts, cuts[1:])], *[ids] * keep_ids))
            kinds = [pa.int64(), pa.list_(pa.int64()), pa.int64(), pa.list_(pa.int64()), *[pa.binary()] * keep_ids]
            columns = [pa.array(list(values), kind) for values, kind in zip(zip(*rows), kinds)]
            yield pa.record_batch([part.column("doc_id"), *columns], names)

    return text_rows(docs, id_col, text_col).mapInArrow(run, "doc_id long, doc_tokens long, whole array<long>, rest long, cut array<long>" + ", ids binary" * keep_ids)


def _best_pattern(prices: np.ndarray) -> tuple[float, np.ndarray]:
    """The most valuable set of remainders that fits one sequence, by dynamic programming over its units."""
    value, last = np.zeros(UNITS + 1), np.zeros(UNITS + 1, dtype=np.int64)
    for room in range(1, UNITS + 1):
        gains = value[room - 1 :: -1][:room] + prices[1 : room + 1]
        last[room] = gains.argmax() + 1
        value[room] = gains[last[room] - 1]
    pattern, room = np.zeros(UNITS + 1, dtype=np.int64), UNITS
    while room > 0:
        pattern[last[room]] += prices[last[room]] > 0
        room -= last[room]
    return float(value[UNITS]), pattern


def plan_patterns(counts: np.ndarray, rounds: int = 3000) -> list[tuple[np.ndarray, float]]:
    """Patterns and how often to use each, for ``counts[i]`` remainders of i units (i from 1).

    Column generation for the cutting-stock linear program, by the revised
    simplex method. It may stop early: every state on the way is a valid plan.
    """
    sizes = np.flatnonzero(counts)
    if not len(sizes):
        return []
    basis = np.zeros((len(sizes), UNITS + 1), dtype=np.int64)
    basis[np.arange(len(sizes)), sizes] = UNITS // sizes
    inverse, times = np.diag(1 / (UNITS // sizes)), counts[sizes] / (UNITS // sizes)
    for _ in range(rounds):
        prices = np.zeros(UNITS + 1)
        prices[sizes] = inverse.sum(axis=0)
        value, pattern = _best_pattern(prices)
        if value <= 1 + 1e-6:
            break
        change = inverse @ pattern[sizes]
        steps = np.where(change > 1e-9, times / np.where(change > 1e-9, change, 1), np.inf)
        leaves = int(steps.argmin())
        step = steps[leaves]
        times = np.maximum(times - step * change, 0)
        times[leaves], basis[leaves] = step, pattern
        row = inverse[leaves] / change[leaves]
        inverse -= np.outer(change, row)
        inverse[leaves] = row
    return [(pattern, float(use)) for pattern, use in sorted(zip(basis, times), key=lambda p: -p[1]) if use > 0]


def _assign(pdf: pd.DataFrame, patterns: list[tuple[np.ndarray, float]], documents: int) -> pd.DataFrame:
    """Pack one share of the documents; returns a row per piece."""
    pdf = pdf.sort_values(["doc_id", "doc_tokens", "rest"], ignore_index=True)
    tokens = pdf["doc_tokens"].to_numpy()
    rest = tokens % SEQUENCE
    pieces, used = [], 0

    whole = tokens // SEQUENCE
    owner = np.repeat(np.arange(len(pdf)), whole)
    if len(owner):
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(whole) - whole, whole)
        crcs = np.concatenate([np.asarray(c, dtype=np.int64) for c in pdf["whole"]])
        pieces.append((owner, nth * SEQUENCE, np.full(len(owner), SEQUENCE), crcs, np.arange(len(owner)), np.zeros(len(owner))))
        used = len(owner)

    ranked = [np.flatnonzero((rest > (units - 1) * STEP) & (rest <= units * STEP)) for units in range(UNITS + 1)]
    taken = np.zeros(UNITS + 1, dtype=np.int64)
    rests = pdf["rest"].to_numpy()
    for share in (len(pdf) / max(documents, 1), np.inf):  # the planned number of times, then as often as documents allow
        for pattern, use in patterns:
            kinds = np.flatnonzero(pattern)
            if pattern @ np.arange(UNITS + 1) < UNITS - 1:
                continue  # would leave a gap; these documents are cut instead
            times = min(min((len(ranked[k]) - taken[k]) // pattern[k] for k in kinds), use * share)
            if (times := int(times)) < 1:
                continue
            chosen = np.concatenate([ranked[k][taken[k] : taken[k] + times * pattern[k]].reshape(times, -1) for k in kinds], axis=1)
            taken[kinds] += times * pattern[kinds]
            ends = np.cumsum(rest[chosen], axis=1)
            sequence = np.repeat(np.arange(used, used + times), chosen.shape[1])
            at = chosen.ravel()
            pieces.append((at, tokens[at] - rest[at], rest[at], rests[at], sequence, (ends - rest[chosen]).ravel()))
            used += times

    left = np.concatenate([r[t:] for r, t in zip(ranked, taken)])
    cut = [(i, start, length, crc)
           for i, first, parts, crcs in ((i, tokens[i] - rest[i], powers(int(rest[i])), pdf["cut"][i]) for i in left[rest[left] > 0])
           for start, length, crc in zip(np.cumsum([first, *parts]), parts, crcs)]
    if cut:
        at, start, length, crc = (np.array(column) for column in zip(*sorted(cut, key=lambda piece: -piece[2])))
        place = np.cumsum(length) - length
        total = int(length.sum())
        ends = np.cumsum([SEQUENCE] * (total // SEQUENCE) + powers(total % SEQUENCE))
        sequence = np.searchsorted(ends, place, "right")
        pieces.append((at, start, length, crc, used + sequence, place - np.concatenate([[0], ends])[sequence]))

    at, start, length, crc, sequence, offset = (np.concatenate(column).astype(np.int64) for column in zip(*pieces))
    out = pd.DataFrame({"doc_id": pdf["doc_id"].to_numpy()[at], "start": start, "length": length, "ids_crc32": crc, "doc_tokens": tokens[at],
                        "sequence_id": pdf["share"].iloc[0] * (1 << 32) + sequence, "offset": offset})
    if "ids" in pdf:
        ids = pdf["ids"].tolist()
        out["ids"] = [ids[a][4 * s : 4 * (s + n)] for a, s, n in zip(at.tolist(), start.tolist(), length.tolist())]
    return out


def pack(measured: DataFrame, share_rows: int = 20_000) -> DataFrame:
    """Place every piece of the ``measure``d documents: one row per piece with its sequence and offset.

    Documents are dealt at random into shares of about ``share_rows``, each
    packed by one task with the patterns planned for all. Only the counts of
    at most 256 lengths reach the driver. Repeated rows are packed each. Where
    ``measured`` has the column ids, each piece gets its own part of them.
    """
    measured = stored(measured, "measured")
    rest = F.col("doc_tokens") % SEQUENCE
    rows = measured.groupBy(F.ceil(rest / STEP).cast("int").alias("units")).count().collect()
    counts, documents = np.zeros(UNITS + 1), sum(row["count"] for row in rows)
    for row in rows:
        counts[row.units] = row["count"] if row.units else 0
    patterns = plan_patterns(counts)
    share = F.pmod(F.xxhash64("doc_id", "doc_tokens", "rest"), F.lit(max(1, round(documents / share_rows)))).alias("share")
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long" + ", ids binary" * ("ids" in measured.columns)
    return measured.select("*", share).groupBy("share").applyInPandas(lambda pdf: _assign(pdf, patterns, documents), schema)


def packed_documents(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return pack(measure(docs, tokenizer_file("byte_bpe_50k.tiktoken", tokenizers)))
