"""Repeated passages against a dictionary of all 50-byte strings."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quarry.llm import suffix_dedup as sd


def brute_force(texts):
    first = {}
    raws = {i: (t or "").encode() for i, t in texts.items()}
    for i in sorted(raws):
        for p in range(len(raws[i]) - 49):
            first.setdefault(raws[i][p : p + 50], i)
    out = {}
    for i, raw in raws.items():
        gone = bytearray(len(raw))
        for p in range(len(raw) - 49):
            if first[raw[p : p + 50]] < i:
                gone[p : p + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(raw, gone, strict=True) if not g)
        spans = sum(g and not (p and gone[p - 1]) for p, g in enumerate(gone))
        out[i] = (len(raw), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def result(df):
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in df.collect()}


def test_documents(spark, sf_small):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    want = brute_force(texts)
    assert sum(w[1] for w in want.values()) > 0
    assert result(sd.document_repeats(spark, sf_small)) == want


def test_shared_passages_over_many_slices(spark, scratch, monkeypatch):
    pick = random.Random(8)
    letters = "abcdefgh é\n"

    def some(n):
        return "".join(pick.choices(letters, k=n))

    shared = [some(n) for n in (40, 49, 50, 51, 90, 400)] + ["=" * 120, "ab" * 70]
    texts = {i: "".join(pick.choice([some(pick.randint(0, 80)), pick.choice(shared)]) for _ in range(8)) for i in range(150)}
    texts |= {200: None, 201: "", 202: "x" * 49, 203: texts[3], 204: some(200_000) + shared[5]}
    path = f"{scratch}/passages"
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    rows.write.parquet(f"{path}/documents.parquet")
    for name, value in (("SLICE_BYTES", 2000), ("BUCKET_BYTES", 20_000)):
        monkeypatch.setattr(sd, name, value)
    assert result(sd.document_repeats(spark, path)) == brute_force(texts)


def test_repeated_and_missing_ids(spark, scratch):
    text = "a passage that is certainly longer than fifty bytes, all told"
    rows = [(2, text, 1), (2, text, 1), (None, text, 2), (None, text, 3)]
    spark.createDataFrame(rows, "doc_id long, text string, kept int").write.parquet(f"{scratch}/ids")
    docs = spark.read.parquet(f"{scratch}/ids")
    out = sd.remove_repeats(docs).collect()
    assert sorted((r.doc_id or 0, len(r.kept)) for r in out) == [(0, 0), (0, 0), (2, len(text)), (2, len(text))]
    assert sd.remove_repeats(docs.limit(0)).count() == 0


def test_a_frequent_sample_is_spread_over_buckets(spark):
    pick = np.random.default_rng(5)
    letters = np.frombuffer(b"abcdefghijklmnopqrstuvwxyz", np.uint8)
    words = pick.choice(letters, (200_000, 8))
    # The word that every window around it has as its sample.
    usual = words[sd.mixed(words.view(np.uint64).ravel()).argmin()].tobytes().decode()
    texts = [usual.join(pick.choice(letters, 45).tobytes().decode() for _ in range(60)) for _ in range(300)]
    texts += [texts[7][500:700], texts[8][:1000] + texts[9][1000:]]
    docs = spark.createDataFrame(list(enumerate(texts)), "row long, text string")
    total, buckets = sum(map(len, texts)), 64
    frequent = sd.frequent_samples(docs, total, buckets)
    assert np.frombuffer(usual.encode(), np.uint64)[0] in frequent
    table = pa.table({"row": range(len(texts)), "id": range(len(texts)), "text": texts})

    def dealt(samples):
        sizes, found = {}, []
        packed = pa.Table.from_batches(sd._deal(buckets, samples)(iter(table.to_batches())))
        for bucket in set(packed["bucket"].to_pylist()):
            own = packed.filter(pc.equal(packed["bucket"], bucket))
            sizes[bucket] = sum(own["n"].to_pylist())
            found += [(r["row"], at) for r in sd._compare(own).to_pylist() for at in range(r["first"], r["last"])]
        return max(sizes.values()) / sum(sizes.values()), set(found)

    (share, found), (most, want) = dealt(frequent), dealt(np.empty(0, np.uint64))
    assert most > 0.3 and share < 0.1
    assert found == want == {(300, i) for i in range(200)} | {(301, i) for i in range(len(texts[301]))}
