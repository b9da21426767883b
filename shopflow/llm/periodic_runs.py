"""Find stretches of text that repeat themselves, and cut each down to its first period.

Generated and scraped text is often stuck in a loop: the same words over and
over. Such a run is found through a dictionary of basic factors, which names
the word sequences of every power-of-two length. Equal sequences of length L
that start less than 2 L words apart propose a period; each proposal is then
extended as far as the words repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.batches import slices, text_rows

#: Words that a run needs at least, however short its period.
MIN_WORDS = 12
_RUN = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def basic_factors(words: np.ndarray) -> list[np.ndarray]:
    """Names of the sequences of 1, 2, 4, ... words from each position on; 0 where a sequence occurs once.

    Equal names of a level mean equal sequences. Levels end where nothing
    repeats any more, so ordinary text has few.
    """
    levels, size, names = [], 1, words
    at = np.arange(len(words))
    while True:
        _, named, counts = np.unique(names, return_inverse=True, return_counts=True)
        repeats = counts[named] > 1
        at = at[repeats]
        if not len(at):
            return levels
        level = np.zeros(len(words), np.int32)
        level[at] = named[repeats] + 1
        levels.append(level)
        at = at[at + size < len(words)]
        at = at[level[at + size] > 0]
        names = level[at].astype(np.int64) << 32 | level[at + size]
        size *= 2


def _extend(levels: list[np.ndarray], left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
    """Words that agree from each pair of positions on (step 1), or right before it (step -1)."""
    total = len(levels[0])
    agreed = np.zeros(len(left), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        size = 1 << k
        a, b = (left + agreed, right + agreed) if step > 0 else (left - agreed - size, right - agreed - size)
        inside = (a >= 0) & (b < total)
        name = levels[k][np.where(inside, a, 0)]
        agreed += size * (inside & (name > 0) & (name == levels[k][np.where(inside, b, 0)]))
    return agreed


def _proposals(level: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(position, period) pairs with size <= period < 2 * size that equal sequences of ``size`` words propose.

    Sequences that start at most size / 2 apart lie in one arithmetic
    progression. The distances between the members of two progressions form
    a progression too, and one pair of members stands for each distance.
    """
    at = np.flatnonzero(level)
    at = at[np.argsort(level[at], kind="stable")]
    if not len(at):
        return at, at
    same = level[at[1:]] == level[at[:-1]]
    gap = np.diff(at)
    first = np.flatnonzero(np.r_[True, ~same | (2 * gap > size)])
    last = np.r_[first[1:], len(at)] - 1
    step = np.where(last > first, at[np.minimum(first + 1, len(at) - 1)] - at[first], 1)
    places, periods = [], []
    left, right = np.arange(len(first) - 1), np.arange(1, len(first))
    while len(left):
        near = (level[at[first[left]]] == level[at[first[right]]]) & (at[first[right]] - at[last[left]] < 2 * size)
        left, right = left[near], right[near]
        # from the closest pair of members on, go back in the left progression, then on in the right one
        members = last[left] - first[left] + 1 + last[right] - first[right]
        pair = np.repeat(np.arange(len(left)), members)
        moved = np.arange(len(pair)) - np.repeat(np.cumsum(members) - members, members)
        back = np.minimum(moved, (last[left] - first[left])[pair])
        start = at[last[left]][pair] - back * step[left][pair]
        period = at[first[right]][pair] + (moved - back) * step[right][pair] - start
        fits = (period >= size) & (period < 2 * size)
        places.append(start[fits])
        periods.append(period[fits])
        inside = right + 1 < len(first)
        left, right = left[inside], right[inside] + 1
    return (np.concatenate(places), np.concatenate(periods)) if places else (at[:0], at[:0])


def find_runs(words: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """All runs in a sequence of word numbers: rows of (start, length, period), by start, then period.

    A run has its smallest period, at least two periods and ``min_words``
    words, and no neighbouring word continues it.
    """
    levels = basic_factors(words)
    found = []
    for k, level in enumerate(levels):
        start, period = _proposals(level, 1 << k)
        before = _extend(levels, start, start + period, -1)
        length = before + _extend(levels, start, start + period, 1) + period
        long = length >= np.maximum(min_words, 2 * period)
        found.append(np.unique(np.stack([start - before, length, period], axis=1)[long], axis=0))
    if not found:
        return np.zeros((0, 3), np.int64)
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # the same stretch also has the multiples of its period
    smallest = np.r_[True, (np.diff(runs[:, :2], axis=0) != 0).any(axis=1)][: len(runs)]
    runs = runs[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(texts: list[str | None], min_words: int) -> tuple[list[np.ndarray], list[int], list[bytes]]:
    """Runs, number of words and collapsed text of each text."""
    split = [(text or "").encode("utf-8", "surrogatepass").split() for text in texts]
    counts = np.array([len(words) for words in split])
    ids: dict[bytes, int] = {}
    number = np.array([ids.setdefault(word, len(ids)) for words in split for word in words], np.int64)
    starts = np.cumsum(counts) - counts
    # words of different texts never count as equal
    runs = find_runs(number + np.repeat(np.arange(len(texts)), counts) * max(1, len(ids)), min_words)
    change = np.zeros(len(number) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change[:-1]) == 0
    edges = np.searchsorted(runs[:, 0], np.r_[starts, len(number)])
    own, collapsed = [], []
    for i, words in enumerate(split):
        mine = runs[edges[i] : edges[i + 1]] - [starts[i], 0, 0]
        if len(mine):
            words = [word for word, keep in zip(words, kept[starts[i] : starts[i] + counts[i]].tolist()) if keep]
        own.append(mine)
        collapsed.append(b" ".join(words))
    return own, counts.tolist(), collapsed


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Per document: n_words, its ``runs`` (start, length, period; word numbers from 0) and the ``collapsed`` text.

    The collapsed text keeps every word that no run holds after its first
    period, joined by single spaces. Null, empty and blank texts have no words
    and no runs. Repeated rows each give a row, an empty table gives an empty
    result, and other columns are dropped. Each text is handled in one task,
    with 4 bytes a word for each doubling of its longest repeat.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found, counts, collapsed = _collapse(part.column("text").to_pylist(), min_words)
            flat = np.concatenate(found)
            offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
            values = pa.StructArray.from_arrays([pa.array(flat[:, i]) for i in range(3)], fields=list(_RUN.value_type))
            columns = [part.column("doc_id"), pa.array(counts, pa.int64()), pa.ListArray.from_arrays(offsets, values), pa.array(collapsed, pa.binary()).cast(pa.string())]
            yield pa.record_batch(columns, ["doc_id", "n_words", "runs", "collapsed"])

    schema = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return text_rows(docs, id_col, text_col).mapInArrow(run, schema)


def longest_runs(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, its longest one, and digests of all runs and of the collapsed text.

    Ties for the longest run go to the earlier start, then to the smaller
    period. Documents without a run have nulls there.
    """
    best = F.expr("array_max(transform(runs, r -> struct(r.length AS length, -r.start AS start, -r.period AS period)))")
    listed = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return collapse_runs(docs).withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.start")).alias("start"),
        F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
