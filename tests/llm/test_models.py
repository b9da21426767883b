"""Tokens, packing, fingerprints, embeddings and the two classifiers."""

from __future__ import annotations

import base64
import os
from pathlib import Path
from zlib import crc32

import numpy as np
import tiktoken
from pyspark.sql import functions as F

from shopflow.llm import byte_bpe, embedding_dedup, fingerprints, language_id, packing, toxicity
from shopflow.llm.batches import tokenizer_file


def _encoding(name: str) -> tiktoken.Encoding:
    lines = Path(os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_bpe_equals_the_library_and_decodes(docs, texts):
    name, known = "byte_bpe_multi_50k.tiktoken", dict(texts)
    encode = _encoding(name).encode_ordinary
    rows = byte_bpe.decode(byte_bpe.encode(docs, tokenizer_file(name)), tokenizer_file(name)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert np.frombuffer(row.ids, "<u4").tolist() == encode(known[row.doc_id] or "")
        assert bytes(row.decoded) == (known[row.doc_id] or "").encode()


def test_packing_holds_every_token_once(docs, texts):
    name = "byte_bpe_50k.tiktoken"
    encode = _encoding(name).encode_ordinary
    pieces = packing.pack(packing.measure(docs, tokenizer_file(name)), share_rows=60).toPandas()
    for doc_id, text in texts:
        own, ids = pieces[pieces.doc_id == doc_id].sort_values("start"), np.array([*encode(text or ""), 1], "<u4")
        assert (own.start + own.length).tolist() == [*own.start[1:], len(ids)] and own.start.iloc[0] == 0
        assert all(crc32(ids[s : s + n].tobytes()) == c for s, n, c in zip(own.start, own.length, own.ids_crc32))
    placed = pieces.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert (placed.length.cumsum() - pieces.length == pieces.offset).all() and placed.length.sum().max() <= 2048


def test_fingerprints_count_differences(spark):
    text = "\n".join(f"passage number {i}" for i in range(200))
    other = text.replace("number 7\n", "changed\n")
    rows = [(1, text, text, None), (2, text, other, "none of it"), (3, None, "", "x")]
    found = {r.id: r for r in fingerprints.compare_versions(spark.createDataFrame(rows, "id int, a string, b string, c string"), "a", ["b", "c"], "id").collect()}
    assert found[1].near_b == 1 and found[1].fingerprint_a == found[1].fingerprint_b and found[1].near_c == 0
    assert abs(found[2].near_b - 199 / 200) < 1e-9 and found[3].near_b == 1 and found[3].near_c == 0


def test_embedding_links_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(120, 20))
    vectors[40:80] = vectors[:40] + draw.normal(size=(40, 20)) * 0.2
    vectors[100:110] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(200, None), (201, [0.0] * 20), (202, [float("nan")] * 20), (203, [None] * 20), (204, [1.0])]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    found = {r.vec_id: r for r in embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), group_rows=50).collect()}
    assert len(found) == len(rows) and [found[i].n_links for i in range(120)] == links.tolist()
    assert found[105].component_id == 0 and all(found[i].n_links == 0 and found[i].component_id == i for i in range(200, 205))


def test_language_and_toxicity_on_held_out_rows(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    found = language_id.document_languages(spark, f"{data_root}/sf0.01").where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.98 * found.count()
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    scored = toxicity.document_toxicity(spark, f"{data_root}/sf0.1").where("held_out").join(labels, "doc_id")
    right = {r.toxic: r.right for r in scored.where("toxic IS NOT NULL").groupBy("toxic").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int")).alias("right")).collect()}
    assert right[1] > 0.75 and right[0] > 0.99
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "123 !")], "doc_id long, text string")
    model = language_id.LanguageFilter(["en"], [])
    assert {r.lang_pred for r in language_id.predict(odd, model).collect()} == {"und"}


def test_more_languages_than_bits_in_a_mask(spark):
    # made-up languages, each with letters of its own
    rows = [(i, " ".join(chr(0x4E00 + 10 * i + j % 7) * 3 for j in range(30)), f"l{i:03}") for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language_id.predict(docs, language_id.train(docs)).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {i: lang for i, _, lang in rows}
