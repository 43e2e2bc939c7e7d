"""Near duplicates: all pairs of documents whose sets of word shingles are similar enough."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import kept_in_worker, map_batches, map_texts, text_slices
from quarry.llm.components import connected_components
from quarry.llm.packing import squeezed, unsqueezed
from quarry.llm.staging import numbered, stored
from quarry.session import read_table

SPLIT_CHARS = 1 << 20
BROADCAST_ROWS = 1_000_000
BUCKET_SHINGLES = 1_000_000
ENTRY_BITS = 40
MERGED_ENTRIES = 1 << 20
UNSAFE_SET_COST = 100_000.0
STAR_ROUNDS = 3
PARITY_WORDS = 8
ODD = np.uint64(0x9E3779B97F4A7C15)
SCHEME_SALTS = np.arange(1, 1000, dtype=np.uint64) * ODD


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values. ``np.unique`` takes several times as long on arrays as short as a text's."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


class Shingles:
    """Sets of hashed word shingles."""

    def __init__(self, words: int):
        self.words = words

    def sets(self, texts: list[str]) -> list[np.ndarray]:
        """Each text's distinct shingles as sorted 64-bit hashes.

        Words stand between ASCII white space, with A-Z in lower case. A text with fewer
        words than a shingle has its whole sequence as one; without words it has none.
        A word takes many times its length while it is an object of its own, so only about
        a million characters are split at a time.
        """
        found, start, held = [], 0, 0
        for end, text in enumerate(texts, 1):
            held += len(text)
            if held >= SPLIT_CHARS or end == len(texts):
                found += self._hashed(texts[start:end])
                start, held = end, 0
        return found

    def _hashed(self, texts: list[str]) -> list[np.ndarray]:
        split = [text.encode().lower().split() for text in texts]
        ends = [*accumulate(map(len, split), initial=0)]
        # Looking up hashes of known words would take longer than computing them.
        own = np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(split)), np.uint64, ends[-1])
        # All texts at once; the shingles that would span two texts are left out below.
        joined = self._joined(own, self.words)
        return [
            distinct(joined[a : b - self.words + 1] if b - a >= self.words else self._joined(own[a:b], b - a))
            for a, b in pairwise(ends)
        ]

    @staticmethod
    def _joined(own: np.ndarray, size: int) -> np.ndarray:
        """Hashes of each ``size`` words in a row."""
        total = np.zeros(max(len(own) - size + 1, 0) if size else 0, np.uint64) + np.uint64(size)
        for n in range(size if len(total) else 0):
            total = mixed(total * ODD + own[n : len(own) - size + 1 + n])
        return total


@lru_cache(maxsize=8)
def size_bands(percent: int) -> list[int]:
    """First set size of each band. Similar sets are in the same band or in neighbouring ones."""
    edges = [1]
    while edges[-1] < 1 << 40:
        edges.append(edges[-1] * 100 // percent + 1)
    return edges


@lru_cache(maxsize=4096)
def segment_plan(percent: int, band: int) -> tuple[int, int, int]:
    """How many segments of the universe to match exactly, how many with one deletion, and the slack.

    Two similar sets, the smaller of them in this band, differ in at most ``most`` shingles.
    An exact segment takes one difference to break and a near one takes two, so with
    ``exact + 2 * near > most`` they agree somewhere. What is left over is slack: so much
    may be lost to empty segments, in which unrelated sets agree too.
    The plan with the least expected cost is taken: entries, and sets that exceed the slack.
    Bands where similar means equal need no segments.
    """
    edges = size_bands(percent)
    size, smaller = edges[band], edges[band + 1] - 1
    most = (smaller + smaller * 100 // percent) * (100 - percent) // (100 + percent)
    if most == 0:
        return 0, 0, 0
    tilt = np.linspace(0, 12, 49)

    def cost(plan: tuple[int, int, int]) -> float:
        exact, near, slack = plan
        share = 1 / (exact + near)
        empty, single = (1 - share) ** size, size * share * (1 - share) ** (size - 1)
        once, twice = exact * empty + near * single, near * empty
        # Chernoff's bound on the chance that empty segments use up the slack.
        exceeds = (once * np.expm1(tilt) + twice * np.expm1(2 * tilt) - tilt * (slack + 1)).min()
        return exact + near * (1 + size * share) + UNSAFE_SET_COST * math.exp(min(0.0, exceeds))

    plans = []
    for slack in range(0, most + 9, max(1, most // 32)):
        near = (most + 2 + slack) // 2
        plans += [(most + 1 + slack, 0, slack), (0, near, 2 * near - most - 1)]
    return min(plans, key=cost)


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Index entries of one set: equal for two similar sets at least once.

    Empty segments are left out, unless the set has so many that the others may not suffice;
    then all its segments are in the index. Of two similar sets, if one is within the slack,
    a segment with shingles agrees, and both have its entry. A near segment with a single
    shingle counts too, as one difference can empty it.
    """
    if not len(shingles):
        return np.empty(0, np.int64)
    band = bisect_right(size_bands(percent), len(shingles)) - 1
    found = []
    for scheme in (band, band - 1):
        exact, near, slack = segment_plan(percent, scheme) if scheme >= 0 else (0, 0, 0)
        if exact + near == 0:
            continue
        own = mixed(shingles + SCHEME_SALTS[scheme])
        segment = (own >> np.uint64(33)).astype(np.int64) % (exact + near)
        held = np.bincount(segment, minlength=exact + near)
        lost = np.count_nonzero(held == 0) + np.count_nonzero(held[exact:] <= 1)
        least = 1 if lost <= slack else 0
        sums = np.zeros(exact + near, np.uint64)
        np.add.at(sums, segment, own)
        tags = mixed(np.arange(exact + near, dtype=np.uint64) + SCHEME_SALTS[scheme])
        found.append(mixed(sums + tags)[held >= least])
        if near:
            one_less = (segment >= exact) & (held[segment] > least)
            found.append(mixed(sums[segment[one_less]] - own[one_less] + tags[segment[one_less]]))
    return distinct(np.concatenate([np.empty(0, np.uint64), *found])).view(np.int64)


@kept_in_worker
def _shingles(words: int) -> Shingles:
    """Marked as kept so that tables of earlier stages make room."""
    return Shingles(words)


def parities(shingles: np.ndarray) -> np.ndarray:
    """Whether each of 512 classes of shingles has an odd number of members, as bits.

    Each shingle that only one of two sets has flips one bit, so sets differ in at least
    as many shingles as their parities differ in bits.
    """
    held = np.bincount((shingles & np.uint64(64 * PARITY_WORDS - 1)).astype(np.int64), minlength=64 * PARITY_WORDS)
    return np.packbits(held & 1).view(np.int64)


def may_link(a: str, b: str, percent: int) -> Column:
    """False for two rows with ``n_shingles`` and ``parity`` that are certain not to be similar."""
    flipped = " + ".join(f"bit_count({a}.parity[{i}] ^ {b}.parity[{i}])" for i in range(PARITY_WORDS))
    least = f"greatest(abs({a}.n_shingles - {b}.n_shingles), {flipped})"
    return F.expr(f"{least} * {100 + percent} <= ({a}.n_shingles + {b}.n_shingles) * {100 - percent}")


def fingerprint_sets(rows: DataFrame, words: int) -> DataFrame:
    """Size, 128-bit fingerprint and parities of each document's set, keyed by ``key``."""

    def work(texts: list[str]) -> dict[str, object]:
        sets = _shingles(words).sets(texts)
        return {
            "n_shingles": np.array([len(s) for s in sets], np.int64),
            "print_a": np.array([mixed(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64),
            "print_b": np.array([mixed(s + ODD).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64),
            "parity": pa.array([parities(s) for s in sets], pa.list_(pa.int64())),
        }

    return map_texts(rows, work, "n_shingles long, print_a long, print_b long, parity array<long>", id_column="key")


def _pack_entries(words: int, percent: int, buckets: int):
    """Index slices of texts, and pack the entries that fall into one bucket into one row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 1):
                found = [signatures(s, percent) for s in _shingles(words).sets(part.column(1).to_pylist())]
                nodes = np.repeat(part.column(0).to_numpy(), [len(f) for f in found])
                entries = np.concatenate([np.empty(0, np.int64), *found]).view(np.uint64)
                del found
                if not len(entries):
                    continue
                # The bucket stands above the entry's own bits, so one sort orders both.
                placed = (mixed(entries) % np.uint64(buckets)) << np.uint64(ENTRY_BITS)
                placed |= entries & np.uint64((1 << ENTRY_BITS) - 1)
                del entries
                order = np.argsort(placed, kind="stable")
                placed, nodes = placed[order].view(np.int64), nodes[order]
                del order
                bucket = placed >> ENTRY_BITS
                starts = np.flatnonzero(np.diff(bucket, prepend=-1))
                ends = np.append(starts[1:], len(bucket))
                short = placed & ((1 << ENTRY_BITS) - 1)
                packed = [squeezed(short[a:b], nodes[a:b]) for a, b in zip(starts, ends, strict=True)]
                yield pa.RecordBatch.from_pydict({"bucket": bucket[starts], "packed": pa.array(packed, pa.binary())})

    return run


class SharedEntries:
    """Finds the entries of one bucket that come more than once, while they stream past.

    Only the first node of each distinct entry is held, so an entry that very many nodes
    share takes no more memory than any other.
    """

    def __init__(self):
        self.entries, self.nodes, self.told = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)
        self.waiting: list[list[np.ndarray]] = []
        self.n_waiting = 0

    def add(self, entries: np.ndarray, nodes: np.ndarray) -> bool:
        """Take more entries; True when enough wait to be worth a merge."""
        self.waiting.append([entries, nodes])
        self.n_waiting += len(entries)
        return self.n_waiting >= max(MERGED_ENTRIES, len(self.entries))

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        """Shared entries and their nodes that were not returned before."""
        entries = np.concatenate([self.entries, *(e for e, _ in self.waiting)])
        order = np.argsort(entries, kind="stable")
        entries = entries[order]
        nodes = np.concatenate([self.nodes, *(n for _, n in self.waiting)])[order]
        told = np.append(self.told, np.zeros(self.n_waiting, bool))[order]
        self.waiting, self.n_waiting = [], 0
        first = np.flatnonzero(np.append(True, np.diff(entries) != 0)[: len(entries)])
        sizes = np.diff(np.append(first, len(entries)))
        new = np.repeat(sizes > 1, sizes) & ~told
        self.entries, self.nodes, self.told = entries[first], nodes[first], told[first] | (sizes > 1)
        return entries[new], nodes[new]


def _find_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shared entries of packed rows that arrive bucket by bucket."""

    def rows(bucket: int, entries: np.ndarray, nodes: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"entry": entries + (bucket << ENTRY_BITS), "node": nodes})

    current, shared = None, SharedEntries()
    for batch in batches:
        for bucket, packed in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            if bucket != current:
                if current is not None:
                    yield rows(current, *shared.merge())
                current, shared = bucket, SharedEntries()
            if shared.add(*unsqueezed(packed.as_py(), 2)):
                yield rows(current, *shared.merge())
    if current is not None:
        yield rows(current, *shared.merge())


def shared_entries(texts: DataFrame, words: int, percent: int, buckets: int) -> DataFrame:
    """Index entries that several of the ``node, text`` rows have: ``entry, node``.

    Entries travel as 40 bits within their bucket. Two different ones that fall together
    only add a pair to verify, and such pairs grow in proportion to the data.
    """
    packed = map_batches(texts, _pack_entries(words, percent, buckets), "bucket long, packed binary")
    packed = packed.repartition("bucket").sortWithinPartitions("bucket")
    return map_batches(packed, _find_shared, "entry long, node long")


def _with_rows(rows: DataFrame, wanted: DataFrame, how: str) -> DataFrame:
    """Join on the one column of ``wanted``; a list of rows that is short enough goes to every task."""
    small = wanted.count() <= BROADCAST_ROWS
    return rows.join(F.broadcast(wanted) if small else wanted, wanted.columns[0], how)


def verify_pairs(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` of rows whose sets are similar enough, counted on the whole texts.

    Only texts that are in a pair are moved.
    """
    members = pairs.select(F.col("a").alias("row")).union(pairs.select("b")).distinct()
    texts = _with_rows(texts, stored(members), "left_semi")
    sides = pairs.join(texts.select(F.col("row").alias("a"), F.col("text").alias("text_a")), "a")
    sides = sides.join(texts.select(F.col("row").alias("b"), F.col("text").alias("text_b")), "b")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                left, right = (_shingles(words).sets(part.column(c).to_pylist()) for c in (2, 3))
                both = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(left, right, strict=True)])
                either = np.array([len(x) + len(y) for x, y in zip(left, right, strict=True)]) - both
                yield part.select([0, 1]).filter(pa.array(100 * both >= percent * either))

    return map_batches(sides.select("a", "b", "text_a", "text_b"), check, "a long, b long")


def link_near_duplicates(docs: DataFrame, **options: object) -> DataFrame:
    """``link_rows`` for a table whose rows are not numbered yet."""
    return link_rows(numbered(docs), **options)


def link_rows(
    docs: DataFrame,
    *,
    words: int = 5,
    percent: int = 80,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Groups of documents joined by links: ``row, doc_id, n_shingles, component_id, kept``.

    Two documents link when ``100 * intersection >= percent * union`` holds for their sets of
    ``words``-word shingles. ``component_id`` is the smallest id reachable by links, the
    document's own included; that document is ``kept``. Texts without words link with
    nothing. ``docs`` has the ``row`` and ``doc`` of ``numbered``.

    Documents with equal sets are one node. Nodes that share an index entry are candidates.
    First each is compared with one node per entry, then with every node of the entry that
    still belongs to another component, unless sizes and parities rule a link out. So large groups of copies cost a few comparisons
    for each member, and no link between two components is missed.
    """
    rows = docs.select("row", F.col("doc").getField(id_column).alias("id"), F.col("doc").getField(text_column).alias("text"))
    sets = fingerprint_sets(rows.select(F.struct("row", "id").alias("key"), "text"), words)
    sets = stored(sets.select("key.row", "key.id", "n_shingles", "print_a", "print_b", "parity"))
    order = F.struct(F.col("id").isNull().alias("last"), "id", "row")
    nodes = sets.filter("n_shingles > 0").groupBy("n_shingles", "print_a", "print_b")
    nodes = stored(nodes.agg(F.min("row").alias("node"), F.min(order).alias("first"), F.any_value("parity").alias("parity")))
    buckets = (nodes.agg(F.sum("n_shingles")).first()[0] or 0) // BUCKET_SHINGLES + 1
    texts = rows.select("row", "text")
    # Whichever list is shorter picks the nodes' texts, so that it can go to every task.
    copies = stored(sets.select("row").join(nodes.select(F.col("node").alias("row")), "row", "left_anti"))
    if copies.count() < nodes.count():
        own = _with_rows(texts, copies, "left_anti")
    else:
        own = _with_rows(texts, nodes.select(F.col("node").alias("row")), "left_semi")
    entries = stored(shared_entries(own.select(F.col("row").alias("node"), "text"), words, percent, buckets))

    links = tested = None
    sizes = nodes.select("node", "n_shingles", "parity")
    current = entries.withColumn("label", F.col("node"))
    for turn in range(STAR_ROUNDS + 1):
        mixed_entries = current.groupBy("entry").agg(
            F.min("label").alias("low"),
            F.max("label").alias("high"),
            F.min(F.struct(F.xxhash64("node", F.lit(turn)).alias("h"), "node", "label")).alias("hub"),
        )
        mixed_entries = mixed_entries.filter("low <> high")
        if turn < STAR_ROUNDS:
            pairs = current.join(mixed_entries, "entry").filter("label <> hub.label")
            pairs = pairs.select(F.least("node", "hub.node").alias("a"), F.greatest("node", "hub.node").alias("b"))
            pairs = pairs.join(sizes.alias("x"), F.col("a") == F.col("x.node")).join(sizes.alias("y"), F.col("b") == F.col("y.node"))
            pairs = pairs.filter(may_link("x", "y", percent)).select("a", "b")
        else:
            several = current.join(mixed_entries.select("entry"), "entry", "left_semi")
            main = several.groupBy("entry", "label").count()
            main = main.groupBy("entry").agg(F.max_by("label", F.struct("count", "label")).alias("main"))
            several = several.join(sizes, "node")
            outside = several.join(main, "entry").filter("label <> main")
            pairs = outside.alias("x").join(several.alias("y"), "entry").filter("x.label <> y.label")
            pairs = pairs.filter(may_link("x", "y", percent))
            pairs = pairs.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))
        pairs = pairs.distinct()
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        pairs = stored(pairs)
        if pairs.isEmpty():
            continue  # the last turn may still have pairs that no hub was part of
        found = stored(verify_pairs(pairs, texts, words, percent))
        tested = pairs if tested is None else tested.union(pairs)
        links = found if links is None else links.union(found)
        labels = connected_components(links)
        if turn < STAR_ROUNDS:
            current = entries.join(labels, "node", "left").select("entry", "node", F.coalesce("label", "node").alias("label"))
            current = stored(current)

    if links is not None:
        labels = nodes.select("node", "print_a", "print_b", "n_shingles", "first").join(labels, "node", "left")
    else:
        labels = nodes.select("node", "print_a", "print_b", "n_shingles", "first", F.lit(None).cast("long").alias("label"))
    labels = stored(labels.withColumn("label", F.coalesce("label", "node")))
    firsts = labels.groupBy("label").agg(F.min("first").alias("keeper"))
    groups = labels.join(firsts, "label").select("n_shingles", "print_a", "print_b", "keeper")
    return sets.join(groups, ["n_shingles", "print_a", "print_b"], "left").select(
        "row",
        F.col("id").alias(id_column),
        "n_shingles",
        F.when(F.col("keeper").isNull(), F.col("id")).otherwise(F.col("keeper.id")).alias("component_id"),
        F.coalesce(F.col("keeper.row") == F.col("row"), F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options: object) -> DataFrame:
    """The documents without those that link to one with a smaller id; one of each group stays."""
    rows = numbered(docs)
    dropped = link_rows(rows, **options).filter("NOT kept").select("row")
    return _with_rows(rows, stored(dropped), "left_anti").select("doc.*")


def document_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's set size and group, for links of 0.9 and more on three-word shingles."""
    linked = link_near_duplicates(read_table(spark, tables_dir, "documents"), words=3, percent=90)
    return linked.select("doc_id", "n_shingles", "component_id")
