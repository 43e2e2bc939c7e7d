"""Spelling variants: words one letter apart, and the common form that each rare one stands for."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import text_slices
from quarry.llm.staging import stored

WORD = re.compile("[A-Za-zÀ-ÿ]+")
PRIME = (1 << 61) - 1
LONG = 64
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def count_words(docs: DataFrame, *, text_column: str = "text") -> DataFrame:
    """``word, n``: how often each run of Latin letters occurs in all whole texts, A-Z lower-cased.

    Each task counts the words of a batch of texts before anything is shuffled. A NULL
    text has no words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 0):
                found: Counter[str] = Counter()
                for text in part.column(0).to_pylist():
                    found.update(WORD.findall(text.translate(LOWER)))
                yield pa.RecordBatch.from_pydict({"word": list(found), "n": np.fromiter(found.values(), np.int64, len(found))})

    texts = docs.select(F.col(text_column).alias("text")).where("text IS NOT NULL")
    return texts.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_grams(words: DataFrame, *, share: float = 0.03, longest: int = 3) -> frozenset[str]:
    """The grams too frequent to tell words apart: each makes up over ``share`` of all grams of its length.

    Grams that are not among them, but all of whose beginnings are, form the dictionary
    by which words are cut. At most ``longest / share`` grams reach the caller.
    """
    grams = None
    for size in range(1, longest):
        starts = F.sequence(F.lit(1), F.length("word") - (size - 1))
        cut = words.where(F.length("word") >= size).select(
            F.explode(F.transform(starts, lambda at: F.substring("word", at, F.lit(size)))).alias("gram")
        )
        counted = cut.groupBy("gram").count()
        total = counted.agg(F.sum("count")).first()[0] or 0
        kept = {row.gram for row in counted.where(F.col("count") > share * total).collect()}
        grams = kept if grams is None else grams | kept
    return frozenset(grams or ())


def gram_starts(word: str, frequent: frozenset[str], longest: int) -> list[int]:
    """For each letter, and for the end of the word, where the gram that reads it starts.

    A gram grows while it is frequent, up to ``longest`` letters. One that is still
    growing at the end of the word reads the end too.
    """
    starts, start = [], 0
    for at in range(len(word)):
        starts.append(start)
        if word[start : at + 1] not in frequent or at + 1 - start == longest:
            start = at + 1
    return [*starts, start]


def edit_entries(word: str, forward: frozenset[str], backward: frozenset[str], longest: int) -> tuple[set[int], set[int]]:
    """What an edit of the word leaves unaffected, as hashes: after a letter is replaced or dropped, or one is put in.

    The word is cut into grams from its start and from its end. An edit touches one gram
    of each cut; those before it in either direction stay as they are, in this word and
    in the changed one. Edits that touch the same two grams leave the same rest, so there
    is one hash for each such pair: of the grams left at both ends and the length of the
    longer word.
    """
    size = len(word)
    left, right = gram_starts(word, forward, longest), gram_starts(word[::-1], backward, longest)
    heads, tails = _running_hashes(word), _running_hashes(word[::-1])

    def entry(before: int, after: int, length: int) -> int:
        mixed = (heads[before] * 1_000_003 + tails[after]) * 1_000_003 + length
        return mixed % PRIME

    replaced = {entry(left[i], right[size - 1 - i], size) for i in range(size)}
    return replaced, {entry(left[i], right[size - i], size + 1) for i in range(size + 1)}


def _running_hashes(word: str) -> list[int]:
    out = [0]
    for letter in word:
        out.append((out[-1] * 8191 + ord(letter)) % PRIME)
    return out


def _index(frequent: frozenset[str], longest: int):
    backward = frozenset(gram[::-1] for gram in frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 1, 1 << 16):
                rows, entries, whole = [], [], []
                for row, word in enumerate(part.column(1).to_pylist()):
                    for kind, found in zip((True, False), edit_entries(word, frequent, backward, longest)):
                        rows += [row] * len(found)
                        entries += found
                        whole += [kind] * len(found)
                own = part.column(0).take(pa.array(rows, pa.int64()))
                columns = [own, pa.array(entries, pa.int64()), pa.array(whole, pa.bool_())]
                yield pa.RecordBatch.from_arrays(columns, names=["own", "entry", "whole"])

    return run


def one_edit_apart(a: Column, b: Column) -> Column:
    """True when the texts differ by exactly one inserted, deleted or replaced character."""
    return F.levenshtein(a, b, 1) == 1


def _sharing(words: DataFrame, own: Column, frequent: frozenset[str], longest: int) -> DataFrame:
    # Pairs of words with a common entry, each named by ``own``. Two words of one length are
    # met once, and one letter fewer only fits where a letter was put in.
    named = words.select(own.alias("own"), "word")
    schema = f"own {named.schema['own'].dataType.simpleString()}, entry long, whole boolean"
    index = stored(named.mapInArrow(_index(frequent, longest), schema))
    other = index.select(F.col("own").alias("other"), "entry", F.col("whole").alias("other_whole"))
    met = index.where("whole").join(other, "entry").where("NOT other_whole OR own < other")
    return met.select("own", "other")


def near_words(words: DataFrame, *, share: float = 0.03, longest: int = 3) -> DataFrame:
    """All pairs of words one edit apart, in both directions: ``word, near, near_n``.

    ``words`` has each ``word`` once, with its count ``n``. Two words one edit apart agree
    in all grams that the edit leaves unaffected, so words are joined on these and
    compared only with words that share them. An entry of the index holds at most the
    words that differ within two neighbouring grams. Words of 64 letters and more have
    many entries, so the index names them by a hash and their texts are joined back.
    """
    frequent = frequent_grams(words, share=share, longest=longest)
    text = F.struct("word", "n")
    short = _sharing(words.where(F.length("word") <= LONG), text, frequent, longest)
    long = words.where(F.length("word") >= LONG)
    named = _sharing(long, F.xxhash64("word"), frequent, longest).distinct()
    texts = long.select(F.xxhash64("word").alias("key"), text.alias("text"))
    for name in ("own", "other"):
        named = named.join(texts.withColumnsRenamed({"key": name, "text": f"{name}_text"}), name)
    met = short.unionByName(named.select(F.col("own_text").alias("own"), F.col("other_text").alias("other")))
    pairs = met.where(one_edit_apart(F.col("own.word"), F.col("other.word"))).distinct()
    ways = F.array(F.struct("own", "other"), F.struct(F.col("other").alias("own"), F.col("own").alias("other")))
    both = pairs.select(F.explode(ways).alias("p"))
    return both.select(F.col("p.own.word").alias("word"), F.col("p.other.word").alias("near"), F.col("p.other.n").alias("near_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each word leads to: ``word, root``. Each round doubles the steps taken."""
    led = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = led.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(led.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        if moved.where("next IS NOT NULL").isEmpty():
            return led
        led = moved.select("word", "root")


def group_spellings(words: DataFrame, *, least_length: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """Each word with the common word that it is a variant of: ``word, form, root, n, n_near, form_n``.

    ``words`` has each ``word`` once, with its count ``n``; shorter and rarer words than
    the parameters ask for are left out. ``form`` is the most frequent word one letter
    apart (ties: the first by code point), if it is at least ``ratio`` times as frequent,
    and else NULL. ``root`` is the last form reached from the word, or the word itself.
    ``n_near`` counts all words one letter apart.
    """
    kept = stored(words.where((F.length("word") >= least_length) & (F.col("n") >= least_count)).select("word", "n"))
    best = F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), "near")).alias("best")
    near = near_words(kept).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    common = F.col("best.near_n") >= F.lit(ratio) * F.col("n")
    joined = stored(
        kept.join(near, "word", "left").select(
            "word",
            F.when(common, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(common, F.col("best.near_n")).alias("form_n"),
        )
    )
    roots = _roots(joined.where("form IS NOT NULL"))
    return joined.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def document_spellings(docs: DataFrame) -> DataFrame:
    """Spelling variants among all words of a table of texts."""
    return group_spellings(count_words(docs))
