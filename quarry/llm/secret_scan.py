"""Secrets in texts: fixed patterns, and long tokens that read like random strings.

Everything runs as SQL expressions.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.samples import hashed_sample
from quarry.session import read_table

# Kind, pattern, the group whose length counts, and its least length, in order of report.
PATTERNS = [
    (
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        1,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
# A whole run of 16 or more token characters with a letter among them: a number alone is no key.
CANDIDATE = r"(?<![\p{L}0-9+/_=-])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{16,}+(?!\p{L})"
CODES = 128
WALKED_AT_ONCE = 256
SPAN = "struct<start:int,order:int,end:int,kind:string>"


@dataclass(frozen=True)
class RandomStringModel:
    """Log-likelihood ratio of every pair of characters: random string against ordinary identifier."""

    ratios: tuple[float, ...]

    def score(self, token: Column) -> Column:
        """Log-likelihood ratio of the whole token; above 0 it reads more like a random string."""
        table = F.from_json(F.lit(json.dumps(self.ratios)), "array<double>")
        codes = F.transform(F.split(token, ""), lambda c: F.least(F.ascii(c), F.lit(CODES - 1)))
        pairs = F.zip_with(
            F.slice(codes, F.lit(1), F.size(codes) - 1),
            F.slice(codes, F.lit(2), F.size(codes) - 1),
            lambda a, b: F.get(table, a * CODES + b),
        )
        return F.aggregate(pairs, F.lit(0.0), lambda total, ratio: total + ratio)


def train_random_string_model(samples: DataFrame) -> RandomStringModel:
    """Fit two first-order Markov chains to rows of ``token, is_random``.

    Only the counts of character pairs reach the caller: at most 128 x 128 for each class.
    """
    codes = F.transform(F.split("token", ""), lambda c: F.least(F.ascii(c), F.lit(CODES - 1)))
    pairs = samples.filter("length(token) > 1").select("is_random", codes.alias("codes"))
    pairs = pairs.select("is_random", "codes", F.explode(F.sequence(F.lit(0), F.size("codes") - 2)).alias("at"))
    pairs = pairs.select("is_random", F.get("codes", F.col("at")).alias("a"), F.get("codes", F.col("at") + 1).alias("b"))
    counts = {True: [0.5] * (CODES * CODES), False: [0.5] * (CODES * CODES)}
    for row in pairs.groupBy("is_random", "a", "b").count().collect():
        counts[row.is_random][row.a * CODES + row.b] += row["count"]
    sums = {kind: [sum(n[a * CODES : (a + 1) * CODES]) for a in range(CODES)] for kind, n in counts.items()}
    return RandomStringModel(
        tuple(
            round(math.log(counts[True][i] / sums[True][i // CODES] * sums[False][i // CODES] / counts[False][i]), 4)
            for i in range(CODES * CODES)
        )
    )


def labelled_tokens(docs: DataFrame, *, sample_rows: int = 2000, sample_chars: int = 2000) -> DataFrame:
    """Labelled samples: digests as random strings, words as ordinary identifiers.

    Both come from about ``sample_rows`` documents, the words from up to ``sample_chars`` of
    each. Digests are written in hexadecimal, in base 64, and in its letters alone.
    Neighbouring words joined by ``_``, ``-`` or nothing stand for compound identifiers.
    """
    sample, _ = hashed_sample(docs.select("doc_id", "text"), F.col("doc_id"), F.lit("all"), sample_rows)
    digest = F.sha2(F.col("doc_id").cast("string"), 512)
    base64 = F.base64(F.unhex(digest))
    letters = F.regexp_replace(base64, "[^A-Za-z]", "")
    random = F.explode(F.array(digest, base64, letters, F.lower(letters), F.upper(letters))).alias("token")
    words = F.regexp_extract_all(F.substring("text", 1, sample_chars), F.lit(r"\b[A-Za-z]{2,}\b"), F.lit(0))
    joined = [F.array_join(words, mark) for mark in ("_", "-", "")] + [F.array_join(F.transform(words, F.initcap), "")]
    ordinary = F.explode(F.array(*joined)).alias("token")
    return sample.select(random, F.lit(True).alias("is_random")).unionByName(
        sample.filter("text IS NOT NULL").select(ordinary, F.lit(False).alias("is_random"))
    )


def _at_least(length: int) -> Callable[[Column], Column]:
    return lambda value: F.length(value) >= length


def _walk(items: Column, state: dict[str, Column], step: Callable[[Column, Column], tuple[dict[str, Column], Column]]) -> Column:
    """Go through ``items``, at least one, in order with a running state, and list the spans given out on the way.

    ``step(state, item)`` returns the next state and a span, or NULL for none. An append copies
    its array, so spans are gathered in short lists: the time grows with the number of items.
    """

    def packed(values: dict[str, Column], spans: Column) -> Column:
        return F.struct(*(value.alias(name) for name, value in values.items()), spans.alias("spans"))

    def one(s: Column, item: Column) -> Column:
        after, span = step(s, item)
        return packed(after, F.when(span.isNull(), s["spans"]).otherwise(F.array_append(s["spans"], span)))

    def walked(items: Column) -> Column:
        def several(s: Column, start: Column) -> Column:
            own = packed({name: s[name] for name in state}, F.array().cast(f"array<{SPAN}>"))
            done = F.aggregate(F.slice(items, start, F.lit(WALKED_AT_ONCE)), own, one)
            return packed({name: done[name] for name in state}, F.array_append(s["spans"], done["spans"]))

        starts = F.sequence(F.lit(1), F.size(items), F.lit(WALKED_AT_ONCE))
        return F.aggregate(starts, packed(state, F.array().cast(f"array<array<{SPAN}>>")), several, lambda s: s["spans"])

    # As the variable of an outer lambda, the items are worked out once and not for every slice.
    return F.flatten(F.get(F.transform(F.array(items), walked), F.lit(0)))


def _placed(text: Column, kind: str, order: int, pattern: str, found: Column, good: Column) -> Column:
    """Spans of the matches that are good: each starts after all text between and in earlier matches."""
    matches = F.arrays_zip(
        F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)).alias("between"), found.alias("found"), good.alias("good")
    )

    def step(s: Column, m: Column) -> tuple[dict[str, Column], Column]:
        start = s["at"] + F.length(m["between"])
        end = start + F.length(m["found"])
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(kind).alias("kind"))
        return {"at": end}, F.when(m["good"], span)

    return F.when(F.size(found) > 0, _walk(matches, {"at": F.lit(0)}, step)).otherwise(F.array())


def _apart(tokens: Column, patterns: Column) -> Column:
    """The tokens that no span of ``patterns`` overlaps.

    A token waits in the state until the next one starts, as a pattern may start inside it.
    The last one is given out by an item that stands after all text.
    """
    none = F.lit(None).cast(SPAN)
    last = F.struct(
        F.lit(2**31 - 1).alias("start"), F.lit(len(PATTERNS)).alias("order"), F.lit(0).alias("end"), F.lit("").alias("kind")
    )

    def step(s: Column, span: Column) -> tuple[dict[str, Column], Column]:
        is_token = span["order"] == len(PATTERNS)
        waits = F.when(is_token, F.when(span["start"] >= s["reach"], span)).when(
            span["start"] >= s["waits"]["end"], s["waits"]
        )
        reach = F.when(is_token, s["reach"]).otherwise(F.greatest(s["reach"], span["end"]))
        return {"reach": reach, "waits": waits}, F.when(is_token, s["waits"])

    spans = F.array_append(F.array_sort(F.concat(patterns, tokens)), last)
    apart = _walk(spans, {"reach": F.lit(0), "waits": none}, step)
    return F.when((F.size(tokens) > 0) & (F.size(patterns) > 0), apart).otherwise(tokens)


def scan_secrets(
    docs: DataFrame,
    model: RandomStringModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    rarity: float = 1e-6,
) -> DataFrame:
    """Spans of secrets in every whole text: ``patterns`` and ``random``, arrays in reading order.

    A span has its first character, the one after its last, and its kind. ``patterns`` holds
    the matches of the fixed patterns; ``random`` other tokens of 16 or more characters whose
    letters and digits follow each other as in random strings. ``rarity`` is the share of
    tokens taken to be random before looking at them: the lower, the more evidence a token
    needs. A NULL or empty text has none.
    """
    rows = docs.select(F.col(id_column), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    names = []
    for order, (kind, pattern, group, least) in enumerate(PATTERNS):
        rows = rows.withColumn(f"_{kind}", F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
        counted = F.regexp_extract_all("text", F.lit(pattern), F.lit(group)) if group else F.col(f"_{kind}")
        good = F.transform(counted, _at_least(least))
        rows = rows.withColumn(f"_{kind}", _placed(F.col("text"), kind, order, pattern, F.col(f"_{kind}"), good))
        names.append(f"_{kind}")
    rows = rows.withColumn("_tokens", F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)))
    unlike = F.transform("_tokens", lambda token: model.score(token) > -math.log(rarity))
    rows = rows.withColumn("_tokens", _placed(F.col("text"), "random", len(PATTERNS), CANDIDATE, F.col("_tokens"), unlike))
    rows = rows.withColumn("patterns", F.array_sort(F.concat(*names)))
    return rows.select(id_column, "patterns", _apart(F.col("_tokens"), F.col("patterns")).alias("random"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts per pattern, and where all of them stand."""
    docs = read_table(spark, tables_dir, "documents")
    found = scan_secrets(docs, train_random_string_model(labelled_tokens(docs)))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("patterns", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *(count(kind) for kind, *_ in PATTERNS),
        F.sha2(listed(F.col("patterns")), 256).alias("base_sha256"),
        listed(F.array_sort(F.concat("patterns", "random"))).alias("spans"),
    )
