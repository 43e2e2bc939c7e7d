"""Mix sources to target weights by temperature, and lay the mix out in shuffled blocks."""

from __future__ import annotations

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.staging import stored
from quarry.llm.token_counts import count_tokens
from quarry.session import checkpoint_root, read_table

BLOCKS = 4096
STEPS = 32
ROUNDS = 5
BROADCAST_SOURCES = 100_000
SPREAD = 64
ADDED = ("copy", "block")


def count_words(text: Column) -> Column:
    """Words between white space, the default measure of a text's size; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def find_exponent(shares: DataFrame, *, max_repeats: float | None = None, entropy_share: float | None = None) -> float:
    """The exponent for ``share ** exponent`` weights that meets the target, between 0 and 1.

    With ``max_repeats``, the flattest weights for which no source is read more than that
    many times while none loses text. With ``entropy_share``, the steepest weights whose
    entropy is that part of the largest possible. Both measures fall as the exponent
    grows, so each round evaluates a row of exponents in one aggregation over the sources
    and keeps the interval that holds the answer.
    """
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        grid = [low + (high - low) * i / STEPS for i in range(STEPS + 1)]
        sums = [F.sum(F.pow("share", F.lit(a))) for a in grid] + [F.sum(F.pow("share", F.lit(a)) * F.ln("share")) for a in grid]
        row = shares.filter("share > 0").agg(F.min("share"), F.max("share"), F.count("*"), *sums).first()
        least, most, count, powers = row[0], row[1], row[2], row[3:]
        if not count or least == most:
            return 1.0

        def meets(i: int) -> bool:
            if max_repeats is not None:
                return (most / least) ** (1 - grid[i]) <= max_repeats * (1 + 1e-9)
            entropy = math.log(powers[i]) - grid[i] * powers[STEPS + 1 + i] / powers[i]
            return entropy < entropy_share * math.log(count)

        first = next((i for i in range(STEPS + 1) if meets(i)), STEPS)
        low, high = grid[max(first - 1, 0)], grid[first]
        if first == 0:
            break
    return round(high if max_repeats is not None else low, 6)


def mix_sources(
    docs: DataFrame,
    *,
    max_repeats: float | None = 2.0,
    entropy_share: float | None = None,
    tokens: Column | None = None,
    budget: float | None = None,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """The documents as often as their source's weight asks, with ``copy`` and ``block``.

    A source's weight is its share of all tokens to the power that ``find_exponent``
    returns. Without a ``budget`` of tokens the mix is as small as it can be while every
    document stays. Each source's documents are dealt into 4096 blocks by a hash of their
    id; every pass reads the blocks in another order, and the last pass ends with the
    block that comes nearest to the budget. ``block`` is the place in the mix, from 0 to
    4095: each holds every source at about its weight.

    NULL is a source of its own. Documents of a source without tokens appear once. Input
    columns named like an added one are replaced.
    """
    checkpoint_root(docs.sparkSession)
    size = count_words(F.col("text")) if tokens is None else tokens
    own = [c for c in docs.columns if c.lower() not in ADDED]
    rows = docs.select(
        F.struct(*[F.col("`" + c.replace("`", "``") + "`") for c in own]).alias("_doc"),
        F.coalesce(F.concat(F.lit("="), F.col(source_column).cast("string")), F.lit("")).alias("_source"),
        F.pmod(F.xxhash64(F.col(id_column)), F.lit(BLOCKS)).alias("_slot"),
        size.alias("_size"),
    )
    slots = rows.groupBy("_source", "_slot").agg(F.sum("_size").alias("tokens")).checkpoint()
    sources = slots.groupBy("_source").agg(F.sum("tokens").alias("tokens")).checkpoint()
    total = sources.agg(F.sum("tokens")).first()[0] or 0
    shares = sources.withColumn("share", F.col("tokens") / F.lit(max(total, 1)))
    exponent = find_exponent(shares, max_repeats=None if entropy_share else max_repeats, entropy_share=entropy_share)
    weighted = shares.withColumn("pull", F.when(F.col("share") > 0, F.pow("share", F.lit(exponent - 1.0))))
    if budget is None:
        scale = weighted.agg(F.min("pull")).first()[0] or 1.0
    else:
        scale = (weighted.agg(F.sum(F.col("pull") * F.col("share"))).first()[0] or 1.0) * total / budget
    repeats = weighted.select("_source", "tokens", F.coalesce(F.col("pull") / F.lit(scale), F.lit(1.0)).alias("repeats"))
    repeats = repeats.withColumn("passes", F.floor(F.col("repeats") + 1e-9))

    # Blocks of the last, partial pass, in that pass's order, up to the budget.
    partial = slots.select("_source", "_slot", F.col("tokens").alias("held")).join(repeats, "_source")
    partial = partial.withColumn("place", _place(F.col("_slot"), F.col("passes")))
    partial = partial.withColumn("upto", F.expr("sum(held) over (partition by _source order by place)"))
    wanted = (F.col("repeats") - F.col("passes")) * F.col("tokens")
    nearest = (wanted > 1e-6 * F.col("tokens")) & (F.col("upto") - F.col("held") / 2 <= wanted)
    cuts = partial.groupBy("_source", "repeats", "passes").agg(
        F.coalesce(F.max(F.when(nearest, F.col("place"))), F.lit(-1)).alias("cut")
    )
    cuts = cuts.checkpoint()
    if cuts.count() <= BROADCAST_SOURCES:
        joined = rows.join(F.broadcast(cuts), "_source")
    else:
        salts = cuts.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
        joined = rows.withColumn("_salt", (F.col("_slot") % SPREAD).cast("int")).join(salts, ["_source", "_salt"])
    copies = F.col("passes") + (_place(F.col("_slot"), F.col("passes")) <= F.col("cut")).cast("long")
    emitted = joined.withColumn("_copies", copies).filter("_copies > 0")
    emitted = emitted.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))))
    at = (F.col("_copy") - 1 + _place(F.col("_slot"), F.col("_copy") - 1) / BLOCKS) / F.greatest("repeats", F.lit(1e-9))
    return emitted.select(
        *(F.col("_doc").getField(c).alias(c) for c in own),
        F.col("_copy").cast("int").alias("copy"),
        F.least(F.floor(at * BLOCKS), F.lit(BLOCKS - 1)).cast("int").alias("block"),
    )


def _place(slot: Column, turn: Column) -> Column:
    """Where a block stands in one pass: an affine permutation that differs from pass to pass."""
    step = F.pmod(F.xxhash64(turn), F.lit(BLOCKS // 2)) * 2 + 1
    return F.pmod(slot * step + F.pmod(F.xxhash64(turn + 1), F.lit(BLOCKS)), F.lit(BLOCKS))


def document_mix(spark: SparkSession, tables_dir: str, max_repeats: float = 2.0) -> DataFrame:
    """The training order of all documents: small sources repeat up to twice, none loses a text."""
    docs = read_table(spark, tables_dir, "documents").select(F.struct("doc_id", "source").alias("doc"), "text")
    counts = count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), id_column="doc")
    # Stored, so that texts are encoded once for the weights and the mix.
    counted = stored(counts.select("doc.*", "n_words", "n_tokens"))
    mixed = mix_sources(counted, max_repeats=max_repeats, tokens=F.col("n_tokens"))
    return mixed.select("doc_id", "source", "n_words", "n_tokens", "copy", "block")
