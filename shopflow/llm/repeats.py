"""Find text that also occurs earlier, over all documents, without a row per position.

A window is a fixed number of units (words or bytes). Its phrase is the short
run of units inside it whose hash is lowest, so equal windows have equal
phrases, and neighbouring windows mostly share one. Such a stretch of windows
is compared as a whole first. Only where a phrase occurs in different
surroundings are its windows, as suffixes of a short context, sent to a group
that finds equal ones.

Documents are dealt into parts by ranges of their id. For each phrase, a part
sends one entry, however many documents it has it from. Phrases with very many
contexts are grouped by whole windows instead. No group depends on how often a
passage occurs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, fields
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.batches import stored

#: Multiplier of the prefix hashes, and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
#: Bytes of text in a part, and contexts from which a phrase counts as frequent.
PART_BYTES, FREQUENT = 8 << 20, 1000
#: Bytes of contexts that are compared at once, about, and the most lots that a group's contexts are dealt into for it.
LOT_BYTES, LOTS = 256 << 10, 256
_ENTRY = np.dtype([("phrase", "<u4"), ("context", "<u8")])
_MANY = np.uint64(1 << 63)
NOTHING, COPY, COMPARE, SPREAD = range(4)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    values = (values ^ values >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ values >> np.uint64(29)


@lru_cache(maxsize=2)
def _powers(base: int, bits: int) -> np.ndarray:
    out = np.full(1 << bits, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class PrefixHashes:
    """Polynomial hashes of all prefixes, from which any stretch's hash follows."""

    def __init__(self, units: np.ndarray):
        bits = max(16, len(units).bit_length())
        self.inverse, self.sums = _powers(_INVERSE, bits), np.zeros(len(units) + 1, dtype=np.uint64)
        np.cumsum(units * _powers(_BASE, bits)[: len(units)], out=self.sums[1:])

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self.sums[start + length] - self.sums[start]) * self.inverse[start]


@dataclass
class Stretches:
    """Runs of neighbouring windows with the same phrase, of all documents of a part."""

    phrase: np.ndarray
    context: np.ndarray  # hash of all units that the windows cover
    order: np.ndarray  # a window counts as a repeat of equal ones of lower order
    doc: np.ndarray
    start: np.ndarray
    count: np.ndarray  # windows
    loops: np.ndarray  # one of its windows is a repeat of another one

    def take(self, at: np.ndarray) -> Stretches:
        return Stretches(*(getattr(self, f.name)[at] for f in fields(self)))


@dataclass(frozen=True)
class Finder:
    """What to look for: ``units`` turns a text into 64-bit unit hashes, and ``group`` gives equal
    windows (units, starts, window) equal numbers, others -1. Contexts travel as ``raw`` units."""

    window: int
    phrase: int
    within: bool  # whether a document's own earlier windows count
    units: Callable[[str | None], np.ndarray]
    raw: Callable[[str | None], np.ndarray]
    group: Callable[[np.ndarray, np.ndarray, int], np.ndarray]
    part_bytes: int = PART_BYTES
    frequent: int = FREQUENT

    def stretches(self, docs: pa.Table) -> Stretches:
        """All stretches of a part, whose rows are in order of their id."""
        ids = docs.column("doc_id").fill_null(np.iinfo(np.int64).max).to_numpy()
        rank = np.cumsum(np.diff(ids, prepend=ids[:1]) != 0)
        parts = []
        for doc, text in enumerate(docs.column("text").to_pylist()):
            units = self.units(text)
            if len(units) < self.window:
                continue
            hashes, width = PrefixHashes(units), self.window - self.phrase + 1
            lowest, span = mix(hashes.of(np.arange(len(units) - self.phrase + 1), self.phrase)), 1
            while span < width:
                step = min(span, width - span)
                lowest, span = np.minimum(lowest[:-step], lowest[step:]), span + step
            start = np.flatnonzero(np.diff(lowest, prepend=~lowest[:1]))
            count = np.diff(start, append=len(lowest))
            loops = np.zeros(len(start), dtype=bool)
            if self.within:
                windows = hashes.of(np.arange(len(lowest)), self.window)
                if len(np.unique(windows)) < len(windows):
                    owner = np.repeat(np.arange(len(start)), count)
                    by = np.lexsort((windows, owner))
                    again = (np.diff(owner[by]) == 0) & (np.diff(windows[by].view(np.int64)) == 0)
                    loops[owner[by[1:][again]]] = True
            order = start + (doc << 32) if self.within else np.full(len(start), rank[doc])
            context = mix(hashes.of(start, self.window - 1 + count)) >> np.uint64(1)
            parts.append((mix(lowest[start] * np.uint64(_BASE)), context, order, np.full(len(start), doc, np.int32), start.astype(np.int32), count.astype(np.int32), loops))
        if not parts:
            return Stretches(*(np.zeros(0, kind) for kind in ("u8", "u8", "i8", "i4", "i4", "i4", "?")))
        return Stretches(*(np.concatenate(column) for column in zip(*parts)))


def _firsts(*sorted_columns: np.ndarray) -> np.ndarray:
    """True where a row differs from the one before it."""
    new = np.zeros(len(sorted_columns[0]), dtype=bool)
    new[:1] = True
    for column in sorted_columns:
        new[1:] |= column[1:] != column[:-1]
    return new


def _phrases(found: Stretches, groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of the distinct phrases by group: (phrase, group, its entry), and each stretch's place among them."""
    group = (found.phrase % np.uint64(groups)).astype(np.int64)
    by = np.lexsort((found.context, found.phrase, group))
    new = _firsts(found.phrase[by])
    starts, place = np.flatnonzero(new), np.empty(len(by), dtype=np.int64)
    place[by] = np.cumsum(new) - 1
    contexts = np.add.reduceat(_firsts(found.phrase[by], found.context[by]) + found.loops[by].astype(np.int64), starts) if len(by) else starts
    entry = np.empty(len(starts), _ENTRY)
    entry["phrase"] = found.phrase[by[starts]] >> np.uint64(32)
    entry["context"] = np.where(contexts > 1, _MANY | contexts.astype(np.uint64), found.context[by[starts]])
    return found.phrase[by[starts]], group[by[starts]], entry, place


def _judge(frequent: int) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        """For a group of phrases from all parts: what each part is to do with each."""
        parts, entries = table.column("part").to_numpy(), [np.frombuffer(e, _ENTRY) for e in table.column("entries").to_pylist()]
        part, entry = np.repeat(parts, [len(e) for e in entries]), np.concatenate(entries)
        by = np.lexsort((part, entry["context"], entry["phrase"]))
        phrase, context = entry["phrase"][by], entry["context"][by]
        new, other = _firsts(phrase), _firsts(phrase, context)
        starts, group = np.flatnonzero(new), np.cumsum(new) - 1
        many = context >= _MANY
        differ = np.logical_or.reduceat(many | ~new & other, starts)[group]
        contexts = np.add.reduceat(np.where(many, context & ~_MANY, other.astype(np.uint64)), starts)[group]
        verdict = np.empty(len(by), dtype=np.uint8)
        first = np.where(differ, np.where(contexts >= frequent, SPREAD, COMPARE), NOTHING)
        verdict[by] = np.where(many | other, first, COPY)  # the same surroundings as in an earlier part
        ends = np.cumsum([len(e) for e in entries])
        data = [verdict[end - len(e) : end].tobytes() for end, e in zip(ends, entries)]
        return pa.table({"part": table.column("part"), "group": table.column("group"), "data": pa.array(data, pa.binary())})

    return run


def _by_id(docs: pa.Table) -> pa.Table:
    return docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _judged(finder: Finder, docs: pa.Table, told: pa.Table, groups: int) -> tuple[Stretches, np.ndarray, np.ndarray]:
    """The part's stretches, what to do with each, and the first stretch that equals it."""
    found = finder.stretches(docs)
    verdict = np.zeros(len(found.phrase), dtype=np.uint8)
    if len(verdict):
        told = told.filter(pa.compute.greater_equal(told.column("group"), 0)).sort_by("group")
        verdict = np.frombuffer(b"".join(told.column("data").to_pylist()), np.uint8)[_phrases(found, groups)[3]]
    if (spread := verdict == SPREAD).any():
        # a row for each window: the largest arrays of a task, so they are narrow and freed early
        wide, found = found.take(np.flatnonzero(spread)), found.take(np.flatnonzero(~spread))
        at = np.repeat(np.arange(len(wide.count), dtype=np.int32), wide.count)
        shift = np.arange(len(at), dtype=np.int32) - np.repeat(np.cumsum(wide.count, dtype=np.int32) - wide.count, wide.count)
        texts, windows = docs.column("text"), np.empty(len(at), dtype=np.uint64)
        start, doc, order = wide.start[at] + shift, wide.doc[at], wide.order[at]
        if finder.within:
            order += shift
        del at, shift
        for one, first, end in zip(*_spans(doc)):
            windows[first:end] = mix(PrefixHashes(finder.units(texts[one].as_py())).of(start[first:end], finder.window))
        verdict = np.concatenate([verdict[~spread], np.full(len(doc), COMPARE, np.uint8)])
        single = Stretches(windows, windows, order, doc, start, np.ones(len(doc), np.int32), np.zeros(len(doc), bool))
        del windows, order, doc, start
        for f in fields(Stretches):
            setattr(found, f.name, np.concatenate([getattr(found, f.name), getattr(single, f.name)]))
            setattr(single, f.name, None)
    # equal contexts have equal phrases
    by = np.lexsort((found.order, found.context))
    new = _firsts(found.context[by])
    first = np.empty(len(by), dtype=np.int64)
    first[by] = by[np.flatnonzero(new)][np.cumsum(new) - 1]
    return found, verdict, first


def _spans(sorted_values: np.ndarray) -> tuple[list[int], list[int], list[int]]:
    """(value, first place, end) of each run of equal values."""
    starts = np.flatnonzero(_firsts(sorted_values))
    return sorted_values[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(sorted_values)]


def _compare(finder: Finder, kind: np.dtype) -> Callable[[pa.Table], pa.Table]:
    def repeats(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Windows that equal one of lower order: their parts, and rows of (stretch, first, end)."""
        part, stretch, order, count = (table.column(c).to_numpy() for c in ("part", "stretch", "order", "count"))
        units = [np.frombuffer(u, kind) for u in table.column("units").to_pylist()]
        offsets = np.cumsum([0, *map(len, units)])[:-1]
        at = np.repeat(np.arange(len(count)), count)
        shift = np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count)
        number = finder.group(np.concatenate(units), offsets[at] + shift, finder.window)
        same = np.flatnonzero(number >= 0)
        rank = order[at] + shift * finder.within
        by = same[np.lexsort((rank[same], part[at[same]], number[same]))]
        starts = np.flatnonzero(_firsts(number[by]))
        first = by[starts][np.cumsum(_firsts(number[by])) - 1]
        later = (part[at[by]] > part[at[first]]) | (rank[by] > rank[first])
        repeat = np.zeros(len(at) + 1, dtype=bool)
        repeat[by[later]] = True
        begins = np.flatnonzero(repeat[:-1] & (~np.concatenate([[False], repeat[:-2]]) | (shift == 0)))
        stops = np.flatnonzero(repeat[:-1] & (~repeat[1:] | (np.append(shift[1:], 0) == 0))) + 1
        owner = at[begins]
        return part[owner], np.stack([stretch[owner], shift[begins], shift[stops - 1] + 1], axis=1).astype("<i4")

    def run(table: pa.Table) -> pa.Table:
        """The repeats among a group's contexts, per part. Equal windows are in one lot, so that only a lot needs its arrays at once."""
        lots = min(LOTS, table.column("units").nbytes // LOT_BYTES + 1)
        lot = table.column("lot").to_numpy() % lots
        by = np.argsort(lot, kind="stable")
        found = [repeats(table.take(by[a:b])) for _, a, b in zip(*_spans(lot[by]))]
        part, rows = (np.concatenate(column) for column in zip(*found))
        by = np.argsort(part, kind="stable")
        spans = list(zip(*_spans(part[by])))
        return pa.table({"part": pa.array([p for p, _, _ in spans], pa.int32()), "group": pa.array([-1] * len(spans), pa.int32()),
                         "data": pa.array([rows[by[a:b]].tobytes() for _, a, b in spans], pa.binary())})

    return run


def in_parts(docs: DataFrame, part_bytes: int) -> tuple[DataFrame, int]:
    """Add the column ``part``, ranges of doc_id with about ``part_bytes`` of text, and tell how many there are."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(2, size // part_bytes + 1)
    edges = sorted(set(docs.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts)))
    if not edges:
        return docs.withColumn("part", F.lit(0)), 1
    cut = Bucketizer(splits=[-np.inf, *edges, np.inf], inputCol="_place", outputCol="_part", handleInvalid="keep")
    placed = cut.transform(docs.withColumn("_place", F.col("doc_id").cast("double")))
    return placed.withColumn("part", F.col("_part").cast("int")).drop("_place", "_part"), len(edges) + 2


def without_repeats(docs: DataFrame, finder: Finder, finish: Callable[[str | None, np.ndarray], tuple], result: dict[str, pa.DataType], schema: str) -> DataFrame:
    """Mark every unit covered by a window that also occurs earlier, and ``finish`` each text with the marks.

    ``docs`` holds doc_id, text and any columns to carry along. ``finish``
    takes a text and a boolean per unit and returns the values of ``result``.
    """
    own = {c: f"carried_{i}" for i, c in enumerate(c for c in docs.columns if c not in ("doc_id", "text"))}
    docs = docs.withColumnsRenamed(own)
    carried = [c for c in docs.columns if c != "text"]
    placed, groups = in_parts(docs, finder.part_bytes)
    texts = placed.select("part", "doc_id", "text", *(c for c in carried if c != "doc_id"))
    kind = finder.raw(None).dtype

    def send(table: pa.Table) -> pa.Table:
        _, group, entry, _ = _phrases(finder.stretches(_by_id(table)), groups)
        spans = list(zip(*_spans(group)))
        return pa.table({"part": pa.array([table.column("part")[0].as_py()] * len(spans), pa.int32()), "group": pa.array([g for g, _, _ in spans], pa.int32()),
                         "entries": pa.array([entry[a:b].tobytes() for _, a, b in spans], pa.binary())})

    def contexts(docs: pa.Table, told: pa.Table) -> pa.Table:
        docs = _by_id(docs)
        found, verdict, first = _judged(finder, docs, told, groups)
        sent = np.flatnonzero((verdict == COMPARE) & (first == np.arange(len(first))))
        sent = sent[np.argsort(found.doc[sent], kind="stable")]
        chosen, units = found.take(sent), []
        for doc, a, b in zip(*_spans(chosen.doc)):
            raw = finder.raw(docs.column("text")[doc].as_py())
            units += [raw[s : s + n + finder.window - 1].tobytes() for s, n in zip(chosen.start[a:b].tolist(), chosen.count[a:b].tolist())]
        part = docs.column("part")[0].as_py() if docs.num_rows else 0
        return pa.table({"part": pa.array(np.full(len(sent), part, np.int32)), "group": pa.array((chosen.phrase % np.uint64(groups)).astype(np.int32)),
                         "lot": pa.array((mix(chosen.phrase) % np.uint64(LOTS)).astype(np.int16)), "stretch": pa.array(sent.astype(np.int32)), "order": pa.array(chosen.order), "count": pa.array(chosen.count.astype(np.int32)), "units": pa.array(units, pa.binary())})

    def clean(docs: pa.Table, told: pa.Table) -> pa.Table:
        docs = _by_id(docs)
        found, verdict, first = _judged(finder, docs, told, groups)
        ranges = [np.frombuffer(d, "<i4").reshape(-1, 3) for g, d in zip(told.column("group").to_pylist(), told.column("data").to_pylist()) if g < 0]
        whole = np.flatnonzero((verdict == COPY) | (found.order > found.order[first]))
        partly = np.concatenate([np.zeros((0, 3), np.int64), *ranges]).astype(np.int64)
        partly = partly[np.argsort(partly[:, 0], kind="stable")]
        # a stretch that equals another one of the same document shares its repeats
        low, high = np.searchsorted(partly[:, 0], first, "left"), np.searchsorted(partly[:, 0], first, "right")
        at = np.repeat(np.arange(len(first)), high - low)
        row = partly[np.arange(len(at)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + np.repeat(low, high - low)]
        doc = np.concatenate([found.doc[whole], found.doc[at]])
        begin = np.concatenate([found.start[whole], found.start[at] + row[:, 1]])
        end = np.concatenate([found.start[whole] + found.count[whole], found.start[at] + row[:, 2]]) + finder.window - 1
        by = np.argsort(doc, kind="stable")
        spans = {d: by[a:b] for d, a, b in zip(*_spans(doc[by]))}
        out = []
        for i, text in enumerate(docs.column("text").to_pylist()):
            marks = np.zeros(len(finder.raw(text)) + 1, dtype=np.int64)
            if i in spans:
                np.add.at(marks, begin[spans[i]], 1)
                np.add.at(marks, end[spans[i]], -1)
            out.append(finish(text, np.cumsum(marks[:-1]) > 0))
        columns = zip(*out) if out else [[] for _ in result]
        return pa.table({c: docs.column(c) for c in carried} | {n: pa.array(list(c), k) for (n, k), c in zip(result.items(), columns)})

    told = texts.select("part", "doc_id", "text").groupBy("part").applyInArrow(send, "part int, group int, entries binary").groupBy("group").applyInArrow(_judge(finder.frequent), "part int, group int, data binary")
    # the entries take as much disk as the texts, and are freed before contexts are sent
    told = stored(told, "verdicts")
    sent = texts.groupBy("part").cogroup(told.groupBy("part")).applyInArrow(contexts, "part int, group int, lot short, stretch int, order long, count int, units binary")
    repeats = sent.groupBy("group").applyInArrow(_compare(finder, kind), "part int, group int, data binary")
    kinds = dict(docs.dtypes)
    carried_schema = "".join(f"`{c}` {kinds[c]}, " for c in carried)
    return texts.groupBy("part").cogroup(told.union(repeats).groupBy("part")).applyInArrow(clean, carried_schema + schema).withColumnsRenamed({new: old for old, new in own.items()})
