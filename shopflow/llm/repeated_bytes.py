"""Remove byte strings that a document with a smaller id already has, by sorting suffixes.

Suffixes are compared by hashes of their prefixes: a binary search for the
longest common extension takes a number of steps logarithmic in its length. A
merge sort with that comparison brings equal strings together, and their bytes
are then compared, so that a hash collision cannot remove anything.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.repeats import FREQUENT, PART_BYTES, Finder, PrefixHashes, mix, without_repeats

_BYTE_HASHES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x94D049BB133111EB))


def raw_bytes(text: str | None) -> np.ndarray:
    """The text as UTF-8."""
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def common_extension(hashes: PrefixHashes, a: np.ndarray, b: np.ndarray, depth: int) -> np.ndarray:
    """How many bytes, up to ``depth``, the suffixes at ``a`` and ``b`` have in common."""
    length = np.zeros(len(a), dtype=np.int64)
    step = 1 << depth.bit_length() - 1
    while step:
        fits = length + step <= depth
        reach = np.where(fits, step, 0)
        length += np.where(fits & (hashes.of(a + length, reach) == hashes.of(b + length, reach)), step, 0)
        step >>= 1
    return length


def sort_suffixes(data: np.ndarray, hashes: PrefixHashes, starts: np.ndarray, depth: int, whole: np.ndarray) -> np.ndarray:
    """Order of the suffixes by their first ``depth`` bytes: a merge sort, all pairs of runs at once.

    Suffixes are first put in order of their leading bytes, so that a merge
    only has to look at those that tie with the place where two runs meet.
    ``whole`` has the hash of each suffix's first ``depth`` bytes, which
    settles comparisons of equal strings at once.
    """
    lead = np.zeros(len(starts), dtype=np.uint64)
    for i in range(min(8, depth)):
        lead = lead << np.uint64(8) | data[starts + i]
    order = np.argsort(lead, kind="stable")
    count, width = len(order), 1
    while width < count:
        place = np.arange(count)
        middle = place // (2 * width) * 2 * width + width
        inside = np.minimum(middle, count - 1)
        at = np.flatnonzero((middle < count) & (lead[order[inside - 1]] == lead[order[inside]]) & (lead[order] == lead[order[inside]]))
        left = at < middle[at]
        begin = np.where(left, middle[at], middle[at] - width)
        low, high = begin.copy(), np.where(left, np.minimum(middle[at] + width, count), middle[at])
        mine = starts[order[at]]
        while (todo := np.flatnonzero(low < high)).size:
            half = (low[todo] + high[todo]) // 2
            other = starts[order[half]]
            same = np.full(len(todo), depth)
            unlike = np.flatnonzero(whole[order[at[todo]]] != whole[order[half]])
            same[unlike] = common_extension(hashes, mine[todo[unlike]], other[unlike], depth)
            differ = same < depth
            step = np.where(differ, same, 0)
            before = np.where(differ, data[other + step] < data[mine[todo] + step], ~left[todo])  # on a tie, the left run goes first
            low[todo], high[todo] = np.where(before, half + 1, low[todo]), np.where(before, high[todo], half)
        moved = np.where(left, at + low - begin, at - width + low - begin)
        order[moved] = order[at].copy()
        width *= 2
    return order


def equal_strings(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Equal numbers for suffixes whose first ``depth`` bytes are equal, -1 for those without an equal."""
    number = np.full(len(starts), -1)
    hashes = PrefixHashes(_BYTE_HASHES[data])
    whole = hashes.of(starts, depth)
    by = np.argsort(whole)
    again = whole[by[1:]] == whole[by[:-1]]
    likely = by[np.concatenate([again, [False]]) | np.concatenate([[False], again])]
    if not len(likely):
        return number
    order = likely[sort_suffixes(data, hashes, starts[likely], depth, whole[likely])]
    same = np.ones(len(order) - 1, dtype=bool)
    for i in range(depth):
        same &= data[starts[order[1:]] + i] == data[starts[order[:-1]] + i]
    number[order] = np.cumsum(np.concatenate([[True], ~same])) - 1
    number[order[~(np.concatenate([same, [False]]) | np.concatenate([[False], same]))]] = -1
    return number


def remove_bytes(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text", part_bytes: int = PART_BYTES, frequent: int = FREQUENT) -> DataFrame:
    """Remove every byte covered by ``length`` bytes that also start in a document with a smaller id.

    Strings are judged on the input and never cross documents. Returns the
    other columns of ``docs`` and kept (the bytes left), n_bytes, n_removed and
    n_spans (runs removed). Null texts are empty. Rows with equal ids don't
    count as earlier for each other; rows without id come last.
    ``part_bytes`` and ``frequent`` only steer how the work is dealt out.
    """
    finder = Finder(length, max(1, length // 2), False, lambda text: _BYTE_HASHES[raw_bytes(text)], raw_bytes, equal_strings, part_bytes, frequent)

    def finish(text: str | None, removed: np.ndarray) -> tuple[bytes, int, int, int]:
        spans = int(np.count_nonzero(np.diff(removed.astype(np.int8), prepend=0) == 1))
        return raw_bytes(text)[~removed].tobytes(), len(removed), int(removed.sum()), spans

    named = docs.withColumnsRenamed({id_col: "doc_id", text_col: "text"})
    result = {"kept": pa.binary(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64()}
    return without_repeats(named, finder, finish, result, "kept binary, n_bytes long, n_removed long, n_spans long").withColumnRenamed("doc_id", id_col)


def document_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Strings of 50 bytes or more that repeat over the documents: how much goes, and a digest of what stays."""
    found = remove_bytes(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
