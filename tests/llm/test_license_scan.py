"""License phrases against SQL, and templates with optional and replaceable wording."""

from __future__ import annotations

from quarry.llm import license_scan as ls
from tests.oracle import assert_same_rows, duckdb_rows


def test_phrases_match_sql(spark, sf_medium):
    columns = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"]
    rows = ls.document_licenses(spark, sf_medium).select(columns).collect()
    assert sum(r.n_base for r in rows) > 0
    assert_same_rows(rows, duckdb_rows(sf_medium, ls.DOCUMENT_LICENSE_PHRASES_SQL))


def test_templates():
    automaton = ls.TemplateAutomaton({"x": "free to <<optional>>use and<</optional>> copy <<any 2>> this work"})

    def found(text):
        return automaton.find([ls.split_words(text)])[0]

    assert found("It is FREE to copy this work.") == [(2, 7, "x")]
    assert found("free to use and copy all of this work; free to copy this work") == [(0, 9, "x"), (9, 14, "x")]
    assert found("free to use copy this work") == []
    assert found("free to copy all parts of this work") == []
    assert found("free to copy this") == []


def test_matches_stay_inside_a_text():
    automaton = ls.TemplateAutomaton(ls.PHRASES)
    assert automaton.find([[b"mit"], [b"license"], [], [b"mit", b"license"]]) == [[], [], [], [(0, 2, "mit")]]


def test_odd_rows(spark, scratch):
    texts = [None, "", "MIT", "mit-license MIT\nLICENSE", "General Public License, version 3", "éMIT License", "mit license " * 9000]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, "Apache License", 2), (4, texts[4], 2)]
    spark.createDataFrame(rows, "doc_id long, text string, n_words int").write.parquet(f"{scratch}/lic/documents.parquet")
    out = {r.doc_id: r for r in ls.document_licenses(spark, f"{scratch}/lic").collect()}
    assert [(out[i].n_words, out[i].n_base, out[i].labels) for i in range(7)] == [
        (0, 0, ""), (0, 0, ""), (1, 0, ""), (4, 2, "mit"), (5, 1, "GPL-3.0,gpl"), (2, 0, ""), (18000, 9000, "mit"),
    ]
    assert (out[3].first_word, out[3].last_word, out[3].score) == (0, 2, 1.0)
    assert (out[0].first_word, out[0].score, out[None].base_labels) == (None, 0.0, "apache")
    assert ls.scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


# Made up for the test: a license file as projects ship it, with its own marks and line breaks.
MIT_FILE = """MIT License

Copyright (c) 2019-2024 Ann Example <ann@example.org> and others

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""


def test_whole_licenses_are_told_from_changed_and_cut_ones(spark, scratch):
    texts = [
        MIT_FILE,
        MIT_FILE.replace("and/or sell", "but never sell"),
        MIT_FILE.replace("subject to", "never commercially, subject to"),
        MIT_FILE[: MIT_FILE.index("THE SOFTWARE IS")],
        "// " + MIT_FILE.replace("\n", "\n// ") + "\nint main() { return 0; }",
        "Licensed under CC BY-NC 4.0.",
        "Creative Commons Attribution 4.0 International",
    ]
    rows = list(enumerate(texts))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/lic-texts/documents.parquet")
    out = [r for _, r in sorted((r.doc_id, r) for r in ls.document_licenses(spark, f"{scratch}/lic-texts").collect())]
    assert [r.labels for r in out] == ["MIT-text,mit", "mit", "mit", "mit", "MIT-text,mit", "CC-BY-NC-4.0", "CC-BY-4.0"]
    assert out[0].score == 1.0 and out[4].score > 0.9 and max(r.score for r in out[1:4]) < 0.05


def test_every_template_accepts_its_own_wording():
    automaton = ls.TemplateAutomaton(ls.NOTICES | ls.TEXTS)
    for label, template in (ls.NOTICES | ls.TEXTS).items():
        for wording in template.split("<<or>>"):
            words = ls.split_words(ls.MARKUP.sub(" ", wording))
            full = [(first, last) for first, last, found in automaton.find([words])[0] if found == label]
            assert full == [(0, len(words))], label
            if label in ls.TEXTS:
                # One mandatory word replaced, or left out.
                at = words.index(b"any")
                for changed in (words[:at] + [b"never"] + words[at + 1 :], words[:at] + words[at + 1 :]):
                    assert label not in {found for _, _, found in automaton.find([changed])[0]}
