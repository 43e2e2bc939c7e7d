"""Words and tokens from one pass equal separate counts, also next to punctuation."""

from __future__ import annotations

import os
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quarry.llm import token_counts as tc

with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
    JSON = file.read()
TOKENIZER = Tokenizer.from_str(JSON)
COUNTER = tc.WordLengths(JSON, tc.frequent_lengths(JSON))


@settings(max_examples=500, deadline=None)
@given(st.lists(st.text(alphabet="aé9.,'!*̈  \n", max_size=25), min_size=1, max_size=5))
def test_counts(texts):
    words, tokens = COUNTER.measure(texts)
    assert words == [len(re.findall(r"[^ \n\t\r\f\v]+", text)) for text in texts]
    assert tokens == [len(TOKENIZER.encode(text, add_special_tokens=False)) for text in texts]


def test_rows_keep_their_columns(spark):
    rows = [(1, "the dog, the cat", None, 5), (None, None, "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `n_tokens` string, `a.b` int")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    out = tc.with_token_counts(docs, path).collect()
    assert [(tuple(r.doc), r.n_tokens) for r in out] == [(rows[0], 5), (rows[1], 0)]
