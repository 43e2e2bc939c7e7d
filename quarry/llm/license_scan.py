"""License texts and notices, found by templates with optional and replaceable wording.

A template is accepted only where all its mandatory wording stands, so a license with a
changed, added or missing clause is not taken for the original.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quarry.llm.batches import map_texts
from quarry.llm.license_texts import NOTICES, TEXTS
from quarry.session import read_table

# Phrases that name a license, and the family each one names.
PHRASES = {
    "mit": "MIT License",
    "apache": "Apache License",
    "gpl": "General Public License",
}

LOWER = bytes(range(256)).lower()
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in LOWER)
MARKUP = re.compile(r"<<optional>>|<</optional>>|<<any \d+>>")


def split_words(text: str) -> list[bytes]:
    """Words of ASCII letters, digits and any other non-ASCII characters, A-Z in lower case."""
    return text.encode().translate(WORD_BYTES).split()


class TemplateAutomaton:
    """All templates in one automaton over words, whose states are sets of places in the templates.

    A template accepts a run of words when all its mandatory wording is there, in order
    and with nothing between. States are worked out when a text first reaches them.
    """

    def __init__(self, templates: dict[str, str]):
        self.ids: dict[bytes, int] = {}
        self.steps: list[dict[int, set[int]]] = []  # place -> word (-1: any) -> next places
        self.skips: list[set[int]] = []  # places reached without a word
        self.accepts: dict[int, str] = {}
        wordings = [(label, wording) for label, text in templates.items() for wording in text.split("<<or>>")]
        starts = frozenset(chain.from_iterable(self._reach({self._compile(*w)}) for w in wordings))
        self.states: dict[frozenset[int], int] = {starts: 0}
        self.places = [starts]
        self.labels: list[tuple[str, ...]] = [()]
        self.moves: dict[tuple[int, int], int] = {}
        size = len(self.ids) + 1
        self.pairs = np.array([[self.after(self.after(0, a), b) >= 0 for b in range(size)] for a in range(size)])

    def _place(self) -> int:
        self.steps.append({})
        self.skips.append(set())
        return len(self.steps) - 1

    def _compile(self, label: str, template: str) -> int:
        start = at = self._place()
        opened: list[int] = []
        cut = 0
        for mark in [*MARKUP.finditer(template), None]:
            for word in split_words(template[cut : mark.start() if mark else None]):
                after = self._place()
                self.steps[at].setdefault(self.ids.setdefault(word, len(self.ids) + 1), set()).add(after)
                at = after
            if mark is None:
                break
            cut = mark.end()
            if mark[0] == "<<optional>>":
                opened.append(at)
            elif mark[0] == "<</optional>>":
                after = self._place()
                self.skips[at].add(after)
                self.skips[opened.pop()].add(after)
                at = after
            else:
                end = self._place()
                for _ in range(int(mark[0][6:-2])):
                    after = self._place()
                    self.skips[at].add(end)
                    self.steps[at].setdefault(-1, set()).add(after)
                    at = after
                self.skips[at].add(end)
                at = end
        self.accepts[at] = label
        return start

    def _reach(self, places: set[int]) -> set[int]:
        seen, waiting = set(places), list(places)
        while waiting:
            for place in self.skips[waiting.pop()] - seen:
                seen.add(place)
                waiting.append(place)
        return seen

    def after(self, state: int, word: int) -> int:
        """The state after one more word, or -1 where no template goes on."""
        if state < 0:
            return -1
        if (state, word) not in self.moves:
            found = self._reach(
                {p for at in self.places[state] for key in (word, -1) for p in self.steps[at].get(key, ())}
            )
            places = frozenset(found)
            if places and places not in self.states:
                self.states[places] = len(self.places)
                self.places.append(places)
                self.labels.append(tuple(sorted({self.accepts[p] for p in places if p in self.accepts})))
            self.moves[state, word] = self.states[places] if places else -1
        return self.moves[state, word]

    def find(self, texts: list[list[bytes]]) -> list[list[tuple[int, int, str]]]:
        """Start, end and label of every accepted run of words in each text.

        A label that accepts several lengths from one start gives the longest, and no run
        that lies within an earlier one of its label.
        """
        counts = np.fromiter(map(len, texts), np.int64, len(texts))
        ends = np.cumsum(counts)
        ids = np.fromiter(map(self.ids.get, chain.from_iterable(texts), repeat(0)), np.int32, int(counts.sum()))
        found: list[list[tuple[int, int, str]]] = [[] for _ in texts]
        covered: dict[tuple[int, str], int] = {}
        starts = np.flatnonzero(self.pairs[ids[:-1], ids[1:]])
        for start, text in zip(starts.tolist(), np.searchsorted(ends, starts, side="right").tolist(), strict=True):
            state, at, longest = 0, start, {}
            while at < ends[text] and (state := self.after(state, int(ids[at]))) >= 0:
                at += 1
                longest.update(dict.fromkeys(self.labels[state], at))
            first = int(ends[text] - counts[text])
            for label, end in longest.items():
                if end > covered.get((text, label), 0):
                    covered[text, label] = end
                    found[text].append((start - first, end - first, label))
        return found


@lru_cache(maxsize=4)
def _automaton(templates: tuple[tuple[str, str], ...]) -> TemplateAutomaton:
    return TemplateAutomaton(dict(templates))


def scan_licenses(
    docs: DataFrame,
    templates: dict[str, str] | None = None,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Every place in a text whose words a template accepts: ``n_words, matches``.

    ``matches`` lists label, first word and the word after the last. A template needs two
    mandatory words at least. A NULL or empty text has no words and no matches.
    """
    chosen = tuple((templates or PHRASES | NOTICES | TEXTS).items())

    def work(texts: list[str]) -> dict[str, object]:
        words = [split_words(text) for text in texts]
        matches = [
            [{"label": label, "first": first, "last": last} for first, last, label in sorted(found)]
            for found in _automaton(chosen).find(words)
        ]
        kind = pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64())]))
        return {"n_words": np.array([len(w) for w in words], np.int64), "matches": pa.array(matches, kind)}

    schema = "n_words long, matches array<struct<label: string, first: long, last: long>>"
    return map_texts(docs, work, schema, id_column=id_column, text_column=text_column)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses that each document names, is put under by a notice, or holds in full.

    ``score`` is the share of the document's words that stand in a license text or notice,
    counted once: near 1 for a license file, near 0 for a text that only mentions one.
    """
    named = ", ".join(f"'{label}'" for label in PHRASES)
    covered = """aggregate(array_sort(matches, (a, b) -> CASE WHEN a.first < b.first THEN -1 WHEN a.first > b.first THEN 1
        ELSE 0 END), struct(0L AS n, 0L AS upto), (s, m) -> struct(
        s.n + greatest(0L, m.last - greatest(m.first, s.upto)) AS n, greatest(s.upto, m.last) AS upto), s -> s.n)"""
    found = scan_licenses(read_table(spark, tables_dir, "documents"))
    return found.selectExpr("*", f"filter(matches, m -> m.label IN ({named})) AS base").selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(base) AS LONG) AS n_base",
        "array_min(base.first) AS first_word",
        "array_max(base.first) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(matches.label)), ',') AS labels",
        f"CASE WHEN n_words = 0 THEN 0D ELSE {covered} / n_words END AS score",
    )


DOCUMENT_LICENSE_PHRASES_SQL = r"""
WITH words AS (
    SELECT doc_id, list_filter(
        regexp_split_to_array(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[\x00-\x2F\x3A-\x60\x7B-\x7F]+'), lambda x: x <> '') AS w
    FROM documents
), places AS (
    SELECT doc_id, len(w) AS n_words, list_filter(range(len(w)), lambda i:
        (w[i + 1] IN ('mit', 'apache') AND w[i + 2] = 'license')
        OR (w[i + 1] = 'general' AND w[i + 2] = 'public' AND w[i + 3] = 'license')) AS p, w
    FROM words
)
SELECT doc_id, n_words, len(p) AS n_base, list_min(p) AS first_word, list_max(p) AS last_word,
       array_to_string(list_sort(list_distinct(list_transform(p, lambda i: CASE w[i + 1] WHEN 'general' THEN 'gpl'
           ELSE w[i + 1] END))), ',') AS base_labels
FROM places
"""
