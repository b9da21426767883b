"""Byte-level BPE encoding and decoding with a public rank file.

A task splits its texts by the tokenizer's pattern and encodes every distinct
piece once. Pieces of similar length form one padded matrix of token ids. In
each round every piece merges its leftmost pair of lowest rank, found in a
hashed pair table, and the matrix closes the gaps and drops finished pieces.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.batches import slices, text_rows, tokenizer_file

#: Split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Rank of a pair that cannot merge.
NO_MERGE = np.int32(2**31 - 1)
#: Pieces longer than this are merged one by one with a heap, whose cost grows almost linearly.
LONGEST_PIECE = 255
#: Encoded pieces a task remembers between batches.
REMEMBERED = 300_000


class BytePairCodec:
    """Encoder and decoder for one rank file (lines of base64 token and rank)."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.split = regex.compile(pattern).findall
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        pairs = {}
        for token, rank in self.ranks.items():
            for i in range(1, len(token)):
                left, right = self.ranks.get(token[:i]), self.ranks.get(token[i:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self._fill_pair_table(np.fromiter(pairs, np.int64, len(pairs)), np.fromiter(pairs.values(), np.int32, len(pairs)))
        self.byte_pairs = self.pair_ranks(*np.broadcast_arrays(self.byte_ids[:, None], self.byte_ids))
        self.known: dict[str, bytes] = {}

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def _fill_pair_table(self, keys: np.ndarray, ranks: np.ndarray) -> None:
        self.bits = max(8, int(len(keys) * 4).bit_length())
        self.keys = np.full(1 << self.bits, -1, dtype=np.int64)
        self.merged = np.full(1 << self.bits, NO_MERGE, dtype=np.int32)
        slot = self._slot(keys)
        while len(keys):
            free = self.keys[slot] < 0
            self.keys[slot[free]] = keys[free]
            placed = self.keys[slot] == keys
            self.merged[slot[placed]] = ranks[placed]
            keys, ranks, slot = keys[~placed], ranks[~placed], (slot[~placed] + 1) % len(self.keys)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each merged pair, ``NO_MERGE`` where the two ids (negative: padding) don't merge."""
        keys = np.where((left < 0) | (right < 0), -2, left << 32 | right).ravel()
        slot, out = self._slot(keys), np.full(keys.shape, NO_MERGE, dtype=np.int32)
        open_ = np.flatnonzero(keys >= 0)
        while len(open_):
            at = slot[open_]
            found = self.keys[at] == keys[open_]
            out[open_[found]] = self.merged[at[found]]
            open_ = open_[~found & (self.keys[at] >= 0)]
            slot[open_] = (slot[open_] + 1) % len(self.keys)
        return out.reshape(left.shape)

    def _merge_bucket(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of pieces of similar length, as little-endian unsigned 32-bit bytes.

        Each piece is a column of ``ids``. ``order`` holds rank and position of
        each pair in one number, so its minimum is the leftmost pair of lowest rank.
        """
        width = max(map(len, pieces))
        data = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width).T
        inside = np.arange(width)[:, None] < np.fromiter(map(len, pieces), np.int64, len(pieces))
        ids = np.where(inside, self.byte_ids[data], -1)
        order = np.full(ids.shape, NO_MERGE, dtype=np.int64)
        order[:-1] = np.where(inside[1:], self.byte_pairs[data[:-1], data[1:]], NO_MERGE)
        order = order << 8 | np.arange(width)[:, None]
        out, pieces_left = [b""] * len(pieces), np.arange(len(pieces))
        while True:
            best = order.min(axis=0)
            live = best >> 8 < NO_MERGE
            if not live.all():
                done = ids[:, ~live]
                rows, ends = done.T.astype("<u4").tobytes(), (done >= 0).sum(axis=0) * 4
                for i, (piece, end) in enumerate(zip(pieces_left[~live].tolist(), ends.tolist())):
                    start = i * len(ids) * 4
                    out[piece] = rows[start : start + end]
                if not live.any():
                    return out
                ids, order, best, pieces_left = ids[:, live], order[:, live], best[live], pieces_left[live]
            at, columns = best & 255, np.arange(ids.shape[1])
            ids[at, columns] = best >> 8
            for i in range(int(at.min()) + 1, len(ids) - 1):  # close the gap that the merge left
                moves = at < i
                np.copyto(ids[i], ids[i + 1], where=moves)
                np.copyto(order[i], order[i + 1] - 1, where=moves)
            ids, order = ids[:-1], order[:-1]
            after = np.minimum(at + 1, len(ids) - 1)
            right = np.where(after > at, ids[after, columns], -1)
            order[at, columns] = self.pair_ranks(ids[at, columns], right).astype(np.int64) << 8 | at
            some = np.flatnonzero(at > 0)
            at = at[some]
            order[at - 1, some] = self.pair_ranks(ids[at - 1, some], ids[at, some]).astype(np.int64) << 8 | (at - 1)

    def _merge_long(self, piece: bytes) -> bytes:
        """The same merges for one very long piece: a heap of pairs over a linked list of ids."""
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)]
        first = self.pair_ranks(ids[:-1], ids[1:])
        heap = [(int(first[i]), int(i)) for i in np.flatnonzero(first != NO_MERGE)]
        heapq.heapify(heap)
        ids, after, before = ids.tolist(), [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        token = self.tokens.__getitem__

        def rank(i: int) -> int | None:
            return self.ranks.get(token(ids[i]) + token(ids[after[i]])) if i >= 0 and after[i] >= 0 else None

        while heap:
            merged, i = heapq.heappop(heap)
            if ids[i] < 0 or rank(i) != merged:
                continue
            gone = after[i]
            ids[i], ids[gone], after[i] = merged, -1, after[gone]
            if after[i] >= 0:
                before[after[i]] = i
            for j in (before[i], i):
                if (found := rank(j)) is not None:
                    heapq.heappush(heap, (found, j))
        return np.array([x for x in ids if x >= 0], dtype="<u4").tobytes()

    def _learn(self, pieces: list[str]) -> None:
        """Encode pieces not seen before: whole tokens directly, others in length buckets."""
        buckets: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            data = piece.encode("utf-8", "surrogatepass")
            if (rank := self.ranks.get(data)) is not None:
                self.known[piece] = rank.to_bytes(4, "little")
            elif len(data) > LONGEST_PIECE:
                self.known[piece] = self._merge_long(data)
            else:
                buckets.setdefault((len(data) + 3) // 4, []).append((piece, data))
        for size, bucket in buckets.items():
            step = max(1, (1 << 19) // (size * 4))
            for i in range(0, len(bucket), step):
                part = bucket[i : i + step]
                self.known.update(zip((p for p, _ in part), self._merge_bucket([d for _, d in part])))

    def encode_batch(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit bytes; null gives none."""
        pieces = [self.split(text or "") for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self._learn(list(set(chain.from_iterable(pieces)).difference(self.known)))
        known = self.known.__getitem__
        return [b"".join(map(known, found)) for found in pieces]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def _codec(rank_file: bytes) -> BytePairCodec:
    return BytePairCodec(rank_file)


def encode(docs: DataFrame, rank_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text: (doc_id, ids), ids as little-endian unsigned 32-bit integers.

    Special-token strings are ordinary text. Null and empty texts give empty
    ids, repeated rows stay, an empty table gives an empty result. The rank
    file (about 1 MB, fixed) is read where the job starts and sent to the tasks.
    """
    rank_file = docs.sparkSession.sparkContext.broadcast(Path(rank_path).read_bytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(rank_file.value)
        for part in slices(batches):
            ids = codec.encode_batch(part.column("text").to_pylist())
            yield pa.record_batch([part.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return text_rows(docs, id_col, text_col).mapInArrow(run, "doc_id long, ids binary")


def decode(encoded: DataFrame, rank_path: str) -> DataFrame:
    """Turn ``ids`` back into bytes: adds the column ``decoded`` to (doc_id, ids); null ids give no bytes."""
    rank_file = encoded.sparkSession.sparkContext.broadcast(Path(rank_path).read_bytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(rank_file.value)
        for part in slices(batches, "ids", 16 << 20):
            decoded = [codec.decode(ids or b"") for ids in part.column("ids").to_pylist()]
            yield pa.record_batch([*part.columns, pa.array(decoded, pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, decoded binary")


def token_digests(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Round trip of every document through the many-language vocabulary.

    Returns doc_id, n_tokens, and SHA-256 digests of the ids and of the decoded
    bytes, so that an encoding can be compared without storing it.
    """
    rank_path = tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizers)
    round_trip = decode(encode(spark.read.parquet(f"{sf_dir}/documents.parquet"), rank_path), rank_path)
    return round_trip.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
