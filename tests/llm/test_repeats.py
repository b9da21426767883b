"""Repeated passages, bytes, lines and near copies against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from shopflow.llm import shingle_join
from shopflow.llm.components import connected_components, linked_by_meetings
from shopflow.llm.repeated_bytes import equal_strings, raw_bytes, remove_bytes
from shopflow.llm.repeated_passages import remove_passages
from shopflow.llm.repeats import Finder, _compare
from shopflow.llm.shingle_join import BUCKETS, common_buckets, shingles, similar_documents


def test_repeated_passages(docs, texts):
    seen, expected = set(), {}
    for doc_id, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            gone.update(range(i, i + 20) if window in seen else ())
            seen.add(window)
        expected[doc_id] = (" ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone))
    for steer in ({}, {"part_bytes": 20_000, "frequent": 3}):
        found = remove_passages(docs, **steer)
        assert found.columns == ["doc_id", "part", "node", "text", "n_words", "n_removed"]
        assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in found.collect()} == expected


def test_repeated_bytes(docs, texts):
    seen, expected = set(), {}
    for doc_id, text in texts:
        data = (text or "").encode()
        windows = [data[i : i + 50] for i in range(len(data) - 49)]
        gone = {j for i, w in enumerate(windows) if w in seen for j in range(i, i + 50)}
        seen.update(windows)
        expected[doc_id] = (bytes(b for i, b in enumerate(data) if i not in gone), len(gone), sum(i - 1 not in gone for i in gone))
    for steer in ({}, {"part_bytes": 20_000, "frequent": 3}):
        assert {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in remove_bytes(docs, **steer).collect()} == expected


def test_contexts_of_a_group_are_compared_in_lots():
    # 300 made-up contexts, which two parts have
    draw, together = np.random.default_rng(5), []
    units = [draw.bytes(4000) for _ in range(300)] * 2
    column = lambda values, kind: pa.array(np.array(values, kind))
    table = pa.table({"part": column([0] * 300 + [1] * 300, "i4"), "lot": column([i % 256 for i in range(300)] * 2, "i2"), "stretch": column([*range(300)] * 2, "i4"),
                      "order": column([0] * 300 + [1] * 300, "i8"), "count": column([3951] * 600, "i4"), "units": pa.array(units, pa.binary())})
    group = lambda data, starts, depth: together.append(len(data)) or equal_strings(data, starts, depth)
    found = _compare(Finder(50, 25, False, raw_bytes, raw_bytes, group), np.dtype("u1"))(table)
    ranges = np.frombuffer(found.column("data")[0].as_py(), "<i4").reshape(-1, 3)
    assert found.column("part").to_pylist() == [1] and sorted(map(tuple, ranges.tolist())) == [(i, 0, 3951) for i in range(300)]
    assert sum(together) == 2_400_000 and max(together) < 400_000


def test_similar_documents(docs, texts):
    sets = {}
    for doc_id, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, part_bytes=20_000).collect()}
    assert found == {i: (len(s), group[i]) for i, s in sets.items()}


def test_a_shared_passage_alone_brings_no_documents_together(spark, monkeypatch):
    draw = random.Random(5)
    prose = lambda n: " ".join(str(draw.randrange(10**6)) for _ in range(n))
    passage = prose(30)
    rows = [(i, f"{prose(100)} {passage}") for i in range(18)]
    rows.append((18, rows[3][1].replace(rows[3][1].split()[40], "changed")))
    met = []
    whole = shingle_join.linked_by_meetings
    monkeypatch.setattr(shingle_join, "linked_by_meetings", lambda meetings, *rest: met.append(meetings.groupBy("key").agg(F.collect_set("node").alias("nodes")).where("size(nodes) > 1").select("nodes").collect()) or whole(meetings, *rest))
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: 3 if i == 18 else i for i in range(19)}
    assert {tuple(sorted(r.nodes)) for r in met[0]} == {(3, 18)}


def test_common_shingles_are_counted_in_all_documents(spark):
    # of 6,000 documents, 100 phrases are in 32 each, and 80 more in 26 each
    phrases = [f"phrase {i} of five words" for i in range(180)]
    texts = [p for i, p in enumerate(phrases) for _ in range(32 if i < 100 else 26)]
    texts += [f"text {i} is not repeated" for i in range(6000 - len(texts))]
    common = common_buckets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 5, 0.005)
    assert [bool(common[int(shingles(p)[0]) % BUCKETS]) for p in phrases] == [i < 100 for i in range(180)]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert Counter(r.component for r in found) == {0: 21, 100: 30}


def test_empty_table(docs):
    empty = docs.limit(0)
    for operator in (remove_passages, remove_bytes, similar_documents):
        assert operator(empty).count() == 0


def test_connected_nodes_are_not_compared_again(spark):
    meetings = spark.createDataFrame([(key, node) for key in range(6) for node in range(20)], "key long, node long")
    group, again = {node: node for node in range(20)}, []

    def compare(pairs):
        asked = [tuple(r) for r in pairs.collect()]
        again.extend((a, b) for a, b in asked if group[a] == group[b])
        for a, b in asked:
            if a % 2 == b % 2:
                old, new = group[a], group[b]
                group.update({node: new for node, g in group.items() if g == old})
        return pairs.where("a % 2 = b % 2")

    # within one call, pairs are compared together, so only later calls can ask again
    found = connected_components(linked_by_meetings(meetings, compare)).collect()
    assert {r.node: r.component for r in found} == {node: node % 2 for node in range(20)}
    assert again == []
