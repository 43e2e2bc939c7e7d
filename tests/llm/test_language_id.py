"""Language labels: accuracy on documents kept out of training, and exact inference."""

from __future__ import annotations

import weakref
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from quarry.llm import language_id as li
from quarry.llm.batches import kept_in_worker


def test_held_out_accuracy(spark, sf_medium):
    docs = spark.read.parquet(f"{sf_medium}/documents.parquet").select("doc_id", "lang")
    rows = li.document_languages(spark, sf_medium).join(docs, "doc_id").filter("held_out").collect()
    assert len(rows) > 100
    assert sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_marginals_match_enumeration():
    random = np.random.default_rng(1)
    scores, moves = random.normal(size=(1, 4, 3)), random.normal(size=(3, 3))
    want = np.zeros((4, 3))
    for path in product(range(3), repeat=4):
        weight = np.exp(sum(scores[0, t, k] for t, k in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:])))
        for t, k in enumerate(path):
            want[t, k] += weight
    got = li.marginals(scores, moves, np.array([4]))[0][0]
    assert np.allclose(got, want / want.sum(axis=1, keepdims=True))
    short = li.marginals(scores, moves, np.array([2]))[0][0, :2]
    assert np.allclose(short, li.marginals(scores[:, :2], moves, np.array([2]))[0][0])


def test_gradient_matches_differences_of_the_likelihood():
    random = np.random.default_rng(4)
    scores, moves, truth = random.normal(size=(4, 3)), random.normal(size=(3, 3)), [0, 2, 2, 1]

    def likelihood(scores, moves):
        def total(path):
            return sum(scores[t, k] for t, k in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:]))

        return total(truth) - np.log(sum(np.exp(total(path)) for path in product(range(3), repeat=4)))

    shares, expected = li.marginals(np.vstack([scores, np.zeros((2, 3))])[None], moves, np.array([4]))
    for at in np.ndindex(3, 3):
        change = np.zeros((3, 3))
        change[at] = 1e-5
        slope = (likelihood(scores, moves + change) - likelihood(scores, moves - change)) / 2e-5
        assert abs(slope - (sum(pair == at for pair in zip(truth, truth[1:])) - expected[at])) < 1e-6
    for at in np.ndindex(4, 3):
        change = np.zeros((4, 3))
        change[at] = 1e-5
        slope = (likelihood(scores + change, moves) - likelihood(scores - change, moves)) / 2e-5
        assert abs(slope - ((truth[at[0]] == at[1]) - shares[0][at])) < 1e-6


def test_long_texts_are_one_chain():
    model = li.train_field([ENGLISH, GERMAN] * 20, ["en", "de"] * 20)
    random = np.random.default_rng(6)
    pool = li.split_words(ENGLISH + " " + GERMAN) + ["in", "x", "an"] * 9
    texts = [" ".join(random.choice(pool, size=n)) for n in (0, 1, 32, 33, 64, 150, 31)]
    shares, counts = model.label_words(texts)
    assert counts.tolist() == [0, 1, 32, 33, 64, 150, 31]
    for text, own in zip(texts, np.split(shares, np.cumsum(counts)[:-1]), strict=True):
        if text:
            scores = model.score_words(li.split_words(text))[None].astype(float)
            assert np.allclose(own, li.marginals(scores, model.transitions, np.array([len(own)]))[0][0])


def test_all_letters_of_a_long_word_count():
    model = li.train_field([ENGLISH, GERMAN] * 20, ["en", "de"] * 20)
    ends, middle = "xqxqxqxqxqxqxq", GERMAN.replace(" ", "")
    assert model.predict([ends + middle + ends])[0] == ["de"]
    assert sum(map(len, li.split_words(middle * 50))) == len(middle) * 50


# Made-up sentences for the test.
ENGLISH = "the people of this town were walking through the green fields with their children and the old dogs"
GERMAN = "die menschen aus dieser stadt gingen durch die grünen felder mit ihren kindern und den alten hunden"


def test_words_of_a_mixed_text_get_their_own_language():
    model = li.train_field([ENGLISH, GERMAN] * 20, ["en", "de"] * 20)
    shares, counts = model.label_words(["the people were walking die menschen gingen durch"])
    assert counts.tolist() == [8]
    assert [model.labels[k] for k in shares.argmax(axis=1)] == ["en"] * 4 + ["de"] * 4


def test_odd_rows(spark):
    model = li.train_field([ENGLISH, GERMAN] * 20, ["en", "de"] * 20)
    texts = [None, "", " 12 ² ½ _ !", ENGLISH.upper(), "und " * 30_000, "the" * 5000, ENGLISH]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, ENGLISH, None), (6, ENGLISH, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3)
    out = {r.doc_id: (r.lang_pred, r.score) for r in li.predict_languages(docs, model).collect()}
    assert [out[i] for i in range(3)] == [("und", 0.0)] * 3
    assert [out[i][0] for i in (3, 4, 6, None)] == ["en", "de", "en", "en"]
    assert li.predict_languages(docs, None).filter(F.col("lang_pred") == "und").count() == len(rows)
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert li.fit_on_documents(empty) is None
    assert li.predict_languages(empty, None).count() == 0


def test_least_scores_come_from_all_texts(spark):
    model = li.train_field([ENGLISH, GERMAN] * 20, ["en", "de"] * 20)
    random = np.random.default_rng(9)
    english, german = ENGLISH.split(), GERMAN.split()
    # Made up for this test: English texts with more or fewer German words.
    texts = [" ".join(random.permutation([*random.choice(english, 16), *random.choice(german, i % 12)])) for i in range(6000)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    own = [r.text for r in docs.filter(li.held_out(F.col("doc_id"))).collect()]
    assert len(own) > 1000
    want = {}
    for n in (1, 4, 16):
        names, scores = model.predict([" ".join(t.split()[:n]) for t in own])
        want[n] = min(s for name, s in zip(names, scores.tolist(), strict=True) if name == "en")
    least = li.least_scores(docs, model)
    assert least.keys() == want.keys()
    assert all(abs(least[n] - want[n]) < 1e-6 for n in want)


def test_labelling_frees_the_tables_of_earlier_stages(spark, monkeypatch):
    class Table:
        pass

    @kept_in_worker
    def table():
        return Table()

    monkeypatch.setattr(li, "map_texts", lambda docs, work, *args, **options: work)
    kept = weakref.ref(table())
    assert kept() is not None
    li.predict_languages(spark.createDataFrame([(1, "a word")], "doc_id long, text string"), None)(["a word"])
    assert kept() is None


def test_workers_get_each_text_once(spark, monkeypatch):
    rows = [(i, ["the river and the tree", "der Fluss und der Baum"][i % 2], ["en", "de"][i % 2]) for i in range(40)]
    docs = spark.createDataFrame([*rows, (40, None, "en"), (41, "12", None)], "doc_id long, text string, lang string")
    sent, send = [], type(docs).mapInArrow

    def watched(self, *args, **options):
        sent.append(self.schema.simpleString())
        return send(self, *args, **options)

    monkeypatch.setattr(type(docs), "mapInArrow", watched)
    kept = li.keep_language_texts(docs).select("doc.*", "lang_pred").collect()
    assert sorted(tuple(row) for row in kept) == [(*row, row[2]) for row in rows]
    assert sent and all(columns.count("text:") == 1 for columns in sent)
