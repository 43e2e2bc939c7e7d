"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.llm import spelling


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[at + (len(a) >= len(b)) :] == b[at + (len(b) >= len(a)) :]


def expected(counts, least_length=7):
    words = {w: n for w, n in counts.items() if len(w) >= least_length and n >= 2}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    forms = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= 10 * words[w]:
            forms[w] = best
    out = {}
    for w, n in words.items():
        root = w
        while root in forms:
            root = forms[root]
        form = forms.get(w)
        out[w] = (form, root, n, len(near[w]), words.get(form))
    return out


def found(rows):
    return {r.word: tuple(r[1:]) for r in rows}


def test_made_up_words(spark):
    pick = random.Random(8)
    counts = Counter()
    for _ in range(600):
        word = "".join(pick.choices("aeé", k=pick.randint(6, 8)))
        counts[word] += pick.choice([1, 2, 3, 30, 900])
    counts |= {"ooooooo": 2, "ooooooi": 30, "oooooii": 900, "ooooiii": 20_000, "oooiiii": 200_000}
    df = spark.createDataFrame(list(counts.items()), "word string, n long")
    want = expected(counts)
    assert found(spelling.group_spellings(df).collect()) == want
    assert any(root not in (w, form) for w, (form, root, *_) in want.items())
    assert sum(n_near for *_, n_near, _ in want.values()) > 100


def test_documents(spark, sf_small):
    texts = [r.text or "" for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()]
    counts = Counter(w for t in texts for w in spelling.WORD.findall(t.translate(spelling.LOWER)))
    got = found(spelling.document_spellings(spark.read.parquet(f"{sf_small}/documents.parquet")).collect())
    assert got == expected(counts)


def test_odd_rows(spark):
    texts = [None, "", "1 2 3", "Éternité éternité ETERNITY eternity", "receive " * 30 + "recieve recieve receve receve recive recive", "x" * 100_000]
    texts += ["x" * 100_000, "x" * 99_999 + " " + "x" * 99_999]
    docs = spark.createDataFrame([(1, t, "w", 0) for t in texts], "doc_id long, text string, word string, n int")
    got = found(spelling.document_spellings(docs).collect())
    assert got["eternity"] == (None, "eternity", 2, 0, None)
    assert got["recieve"] == (None, "recieve", 2, 0, None)
    assert got["x" * 100_000][3] == got["x" * 99_999][3] == 1 and "éternité" not in got
    assert spelling.document_spellings(docs.limit(0)).count() == 0


@settings(max_examples=500, deadline=None)
@given(st.text("abc", min_size=1, max_size=9), st.integers(0, 9), st.sampled_from("abc"), st.sampled_from(["put", "cut", "set"]), st.sets(st.text("abc", min_size=1, max_size=2)))
def test_an_edit_leaves_a_shared_entry(word, at, letter, edit, frequent):
    at = min(at, len(word) - 1)
    other = {"put": word[:at] + letter + word[at:], "cut": word[:at] + word[at + 1 :], "set": word[:at] + letter + word[at + 1 :]}[edit]
    backward = frozenset(g[::-1] for g in frequent)
    (changed, grown), (other_changed, other_grown) = (
        spelling.edit_entries(w, frozenset(frequent), backward, 3) for w in (word, other)
    )
    same = {"put": grown & other_changed, "cut": changed & other_grown, "set": changed & other_changed}
    assert same[edit]
