"""Document fingerprints that tell how far two versions of a text differ.

A fingerprint is an invertible Bloom lookup table over the digests of a text's
passages. Subtracting two tables cancels what both versions hold; peeling
cells with one digest left then recovers exactly the digests that differ. If
a table is too small for that, both are built again at twice the size.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from shopflow.llm.batches import slices

#: Cells of a stored fingerprint, a third for each of a digest's three cells.
CELLS = 24
#: A passage ends at a line break or at punctuation.
_passages = re.compile(r"[^\n.,;:!?|]+").findall
_CELL = np.dtype([("count", "<i4"), ("digest", "<u8"), ("check", "<u4")])


def _mix(values: np.ndarray, seed: int) -> np.ndarray:
    values = (values ^ np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(32)


def digests(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """(row, digest) of every passage of every text. A repeated passage gets a digest for each time."""
    found = [[xxh3_64_intdigest(p.strip().encode("utf-8", "surrogatepass")) for p in _passages(text or "")] for text in texts]
    row = np.repeat(np.arange(len(texts)), [len(f) for f in found])
    digest = np.array([d for f in found for d in f], dtype=np.uint64)
    order = np.lexsort((digest, row))
    row, digest = row[order], digest[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (digest[1:] != digest[:-1])
    starts = np.flatnonzero(new)
    time = np.arange(len(row)) - np.repeat(starts, np.diff([*starts, len(row)]))
    return row, _mix(digest + time.astype(np.uint64), 1)


def _places(row: np.ndarray, digest: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The three cells of each digest, one in each third of its row's table; ``sizes`` has the cells of each row."""
    start, third = (np.cumsum(sizes) - sizes)[row], (sizes // 3)[row]
    return np.stack([start + i * third + (_mix(digest, i + 2) % third.astype(np.uint64)).astype(np.int64) for i in range(3)])


def _add(table: np.ndarray, at: np.ndarray, digest: np.ndarray, sign: np.ndarray | np.uint64) -> None:
    """Add digests to their cells, or take them out where ``sign`` is -1. Sums wrap around at 64 bits."""
    for cells, value in zip(table, (np.ones_like(digest), digest, _mix(digest, 0))):
        np.add.at(cells, at.ravel(), np.tile(value * sign, 3))


def tables(sizes: np.ndarray, found: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Count, sum of digests and sum of their checks for every cell, one row's table after the other."""
    table = np.zeros((3, sizes.sum()), np.uint64)
    _add(table, _places(*found, sizes), found[1], np.uint64(1))
    return table


def _peel(table: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Take out digests that are alone in a cell until none is left; returns how many, per row."""
    owner, third = np.repeat(np.arange(len(sizes)), sizes), np.repeat(sizes // 3, sizes)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    recovered = np.zeros(len(sizes), dtype=np.int64)
    while True:
        single = np.flatnonzero(table[0] + np.uint64(1) <= 2)
        single = single[table[0][single] != 0]
        sign = table[0][single]
        digest = table[1][single] * sign
        pure = _mix(digest, 0) == table[2][single] * sign
        single, sign, digest = single[pure], sign[pure], digest[pure]
        if not len(single):
            return recovered
        alone = np.zeros(len(owner), dtype=bool)
        alone[single] = True
        at = _places(owner[single], digest, sizes)
        # a digest that is alone in several cells is taken at the first of them
        part = place[single] // third[single]
        first = ~((alone[at[0]] & (part > 0)) | (alone[at[1]] & (part > 1)))
        recovered += np.bincount(owner[single[first]], minlength=len(sizes))
        _add(table, at[:, first], digest[first], np.uint64(0) - sign[first])


def differences(rows: int, left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """How many passages of either side the other lacks, per row, by subtracting and peeling.

    Where the first table is too small, the next has room for all passages of
    both sides; if peeling gets stuck there too, its size doubles.
    """
    total = sum(np.bincount(row, minlength=rows) for row, _ in (left, right))
    differ, todo, sizes = np.zeros(rows, dtype=np.int64), np.arange(rows), np.full(rows, CELLS)
    while len(todo):
        at = np.full(rows, -1)
        at[todo] = np.arange(len(todo))
        sides = [(at[row[at[row] >= 0]], digest[at[row] >= 0]) for row, digest in (left, right)]
        table = tables(sizes, sides[0]) - tables(sizes, sides[1])
        recovered = _peel(table, sizes)
        stuck = np.logical_or.reduceat((table != 0).any(axis=0), np.cumsum(sizes) - sizes)
        differ[todo[~stuck]] = recovered[~stuck]
        todo, sizes = todo[stuck], np.maximum(2 * sizes[stuck], 3 * (total[todo[stuck]] // 2 + 1))
    return differ


def _stored_form(rows: int, found: tuple[np.ndarray, np.ndarray]) -> list[str]:
    """The table of every row as text."""
    cells = np.empty(rows * CELLS, _CELL)
    for name, values in zip(_CELL.names, tables(np.full(rows, CELLS), found)):
        cells[name] = values.astype(_CELL[name])
    raw, width = cells.tobytes(), CELLS * _CELL.itemsize
    return [base64.b64encode(raw[i * width : (i + 1) * width]).decode() for i in range(rows)]


def compare_versions(versions: DataFrame, base: str, others: list[str], id_col: str = "doc_id") -> DataFrame:
    """Fingerprint several versions of each text and compare them with the first.

    ``base`` and ``others`` name text columns. Returns the id, and for each
    version ``fingerprint_<column>``, for each of ``others`` also
    ``near_<column>``: the share of passages that it has in common with the
    base, from 0 to 1. Equal texts have equal fingerprints and likeness 1;
    null and empty texts have no passages and are alike.
    """
    columns = [base, *others]
    names = [id_col, *(f"fingerprint_{c}" for c in columns), *(f"near_{c}" for c in others)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, base):
            rows, found = part.num_rows, [digests(part.column(c).to_pylist()) for c in columns]
            sizes = [np.bincount(row, minlength=rows) for row, _ in found]
            prints = [pa.array(_stored_form(rows, f), pa.string()) for f in found]
            near = []
            for f, size in zip(found[1:], sizes[1:]):
                both = sizes[0] + size
                near.append(pa.array(np.where(both > 0, 1 - differences(rows, found[0], f) / np.maximum(both, 1), 1.0)))
            yield pa.record_batch([part.column(id_col), *prints, *near], names)

    kinds = dict(versions.dtypes)
    schema = ", ".join([f"{id_col} {kinds[id_col]}", *(f"fingerprint_{c} string" for c in columns), *(f"near_{c} double" for c in others)])
    return versions.select(id_col, *columns).mapInArrow(run, schema)
