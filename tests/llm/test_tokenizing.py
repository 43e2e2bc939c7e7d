"""Token counts and byte-pair encoding against the libraries that define them."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quarry.llm import byte_bpe, token_counts

FOLDER = os.environ["TOKENIZER_DIR"]
LIBRARY_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

ODD_TEXTS = [
    None,
    "",
    " ",
    "\n\n  tabs\tand\r\nlines \x1c\x1d\x1e\x1f\x85\xa0 end  ",
    "It's they'LL we'd  IT'S",
    "Größe ΑΣ ΑΣΑ İstanbul été 日本語のテキスト 🙂🙂👩‍👩‍👧 १२३ ½",
    "before<|endoftext|>after <|startoftext|> <|endoftext|",
    "a" * 3000 + "b" * 301 + " " * 700 + "x",
    "=-" * 400 + "0123456789" * 60,
    "thestionandering" * 100,
    "word " * 20_000,
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, text, "x") for i, text in enumerate(ODD_TEXTS)] + [(None, "no id", "y"), (3, "again", None), (3, "again", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)


@pytest.fixture(scope="module")
def library():
    with open(os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = byte_bpe.parse_ranks(file.read())
    return tiktoken.Encoding("test", pat_str=LIBRARY_PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def encoder(library):
    return byte_bpe.ByteEncoder(library._mergeable_ranks)


def test_encoding_matches_library_on_odd_texts(odd_docs, library):
    out = byte_bpe.encode_and_decode(odd_docs, os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")).collect()
    assert len(out) == odd_docs.count()
    texts = {i: text or "" for i, text in enumerate(ODD_TEXTS)}
    for row in out:
        if row.doc_id is not None and bytes(row.decoded) != b"again":
            assert row.ids == library.encode_ordinary(texts[row.doc_id])
            assert bytes(row.decoded) == texts[row.doc_id].encode()


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=80))
def test_encoding_matches_library_on_any_text(encoder, library, text):
    ids = encoder.encode_texts([text])[0]
    assert ids.tolist() == library.encode_ordinary(text)
    assert encoder.decode(ids) == text.encode()


def test_long_pieces_merge_like_short_ones(encoder):
    raw = "Donaudampfschifffahrtsgesellschaft".encode() * 6
    assert encoder._merge_long(raw) == tuple(np.frombuffer(encoder._merge_matrix([raw], len(raw))[0], np.int32))


def test_document_encodings_match_library(spark, sf_small, library):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    rows = byte_bpe.document_encodings(spark, sf_small).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode_ordinary(texts[row.doc_id])
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()


def test_counts_match_library_on_odd_texts(odd_docs):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    for row in token_counts.count_tokens(odd_docs, path).filter("doc_id <> 3 OR n_bytes > 5").collect():
        text = ODD_TEXTS[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(tokenizer.encode(text, add_special_tokens=False)))


@pytest.fixture(scope="module")
def counter():
    with open(os.path.join(FOLDER, "word_bpe_49k.json"), encoding="utf-8") as file:
        data = file.read()
    return token_counts.WordLengths(data, token_counts.frequent_lengths(data))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(max_size=60), max_size=4))
def test_counts_match_library_on_any_text(counter, texts):
    assert counter.count(texts) == [len(counter.tokenizer.encode(t, add_special_tokens=False)) for t in texts]


def test_document_token_counts(spark, sf_small):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "word_bpe_49k.json"))
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    rows = token_counts.document_token_counts(spark, sf_small).collect()
    assert len(rows) == len(texts)
    for row in rows:
        n = len(tokenizer.encode(texts[row.doc_id], add_special_tokens=False))
        assert (row.n_tokens, row.over_limit) == (n, n > 2048)


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    path = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
    assert byte_bpe.encode_and_decode(none, path).count() == 0
    assert token_counts.count_tokens(none, os.path.join(FOLDER, "word_bpe_49k.json")).count() == 0
    assert byte_bpe.PairTable({b"a": 0}).ranks(np.array([0]), np.array([0])).tolist() == [byte_bpe.NO_RANK]


def test_pairs_are_found_near_their_slots(encoder):
    table = encoder.table
    places = np.flatnonzero(table.values != byte_bpe.NO_RANK)
    steps = (places - table._slots(table.keys[places]).astype(np.int64)) & int(table.mask)
    assert steps.mean() < 2
    assert steps.max() < 100
