"""Remove long passages that an earlier document already has.

A passage of 50 bytes counts when it starts in a document with a smaller id. The suffixes
of all texts are dealt into buckets and compared one bucket at a time, so a task holds a
bucket and never a whole suffix array. Where a suffix goes is decided by a sample of
positions: in every window of 50 bytes, the eight bytes with the smallest hash, the
leftmost on ties. Equal windows have their sample at the same place, so they meet in the
same bucket, and only buckets' suffixes that share a sample are compared further. A
sample as frequent as `` of the `` would fill a bucket that grows with the table. Its
suffixes are dealt by the text next to the sample, too, which equal passages also share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import text_slices
from quarry.llm.packing import squeezed, unsqueezed
from quarry.llm.staging import numbered, stored
from quarry.session import read_table

PASSAGE = 50
SAMPLE = 8
WINDOW = PASSAGE - SAMPLE + 1
# A passage has this many bytes before its sample, or else more than 20 behind it.
BEFORE = 22
COUNTED_BYTES = 8 << 20
LEAST_COUNTED = 8
SLICE_BYTES = 3 << 19
BUCKET_BYTES = 2 << 20
BROADCAST_SPANS = 1_000_000
STEP = np.uint64(0xD1342543DE82EF95)
BYTE_VALUES = np.random.default_rng(17).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
NO_ID = np.iinfo(np.int64).max


def indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of ragged spans, one span after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


class SpanHashes:
    """64-bit hashes of any span of a text, from running sums."""

    def __init__(self, data: np.ndarray):
        powers = np.full(len(data) + 1, STEP, np.uint64)
        powers[0] = 1
        powers = np.multiply.accumulate(powers)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * powers[:-1], out=self.sums[1:])
        inverse = np.full(len(data) + 1, pow(int(STEP), -1, 1 << 64), np.uint64)
        inverse[0] = 1
        self.inverse = np.multiply.accumulate(inverse)

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return (self.sums[starts + lengths] - self.sums[starts]) * self.inverse[starts]


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on, as one integer; zeros follow the end."""
    value = data.astype(np.uint64)
    for n in (1, 2, 4):
        value[:-n] |= value[n:] << np.uint64(8 * n)
    return value


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def passage_hashes(data: np.ndarray) -> np.ndarray:
    """64-bit hashes of the 50 bytes from every position on."""
    value = eight_bytes(data)
    for step in (8, 16, PASSAGE - 32):
        value = value[:-step] * STEP + value[step:]
        value ^= value >> np.uint64(29)
        value *= np.uint64(0xD6E8FEB86659FD93)
        value ^= value >> np.uint64(32)
    return value


def surroundings(data: np.ndarray, samples: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Hashes of each sample with the 22 bytes before it, where ``before`` is set, or the 21 behind it."""
    words = np.ndarray(len(data) - SAMPLE + 1, np.uint64, data, strides=(1,))
    value = words[samples] + before
    for ahead, behind in ((-8, 8), (-16, 16), (-BEFORE, BEFORE - 1)):
        value = mixed(value * STEP + words[samples + np.where(before, ahead, behind)])
    return value


def sampled_runs(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring passages with the same sample: first start, number, sample, sampled bytes.

    ``ends`` are the ends of the texts in ``data``; no passage crosses one.
    """
    none = np.empty(0, np.int64)
    if len(data) < PASSAGE:
        return none, none, none, none.astype(np.uint64)
    packed = eight_bytes(data)
    bits = np.uint64(max(1, int(len(data)).bit_length()))
    place = np.arange(len(data), dtype=np.uint64)
    least = (mixed(packed) >> bits << bits) | place
    for n in (1, 2, 4, 8, 16):
        least = np.minimum(least[:-n], least[n:])
    least = np.minimum(least[: len(data) - PASSAGE + 1], least[WINDOW - 32 :][: len(data) - PASSAGE + 1])
    inside = np.ones(len(least), bool)
    for end in ends[:-1].tolist():
        inside[max(0, end - PASSAGE + 1) : end] = False
    starts = np.flatnonzero(inside)
    sample = (least[starts] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = (sample[1:] != sample[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    return starts[first], np.diff(np.append(first, len(starts))), sample[first], packed[sample[first]]


def later_members(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """True where a smaller id has the same key."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(keys) else np.empty(0, np.int64)
    if not len(first):
        return np.zeros(0, bool)
    smallest = np.minimum.reduceat(ids[order], first)
    later = np.empty(len(keys), bool)
    later[order] = ids[order] > np.repeat(smallest, np.diff(np.append(first, len(keys))))
    return later


# Overlapping and touching spans of one text as one.
MERGED = """aggregate(array_sort(collect_list(struct(first, last))),
    CAST(array() AS array<struct<first: bigint, last: bigint>>),
    (done, s) -> IF(size(done) > 0 AND done[size(done) - 1].last >= s.first,
        concat(slice(done, 1, size(done) - 1),
            array(struct(done[size(done) - 1].first AS first, greatest(done[size(done) - 1].last, s.last) AS last))),
        array_append(done, s)))"""


def _count_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, 0, SLICE_BYTES):
            raws = [text.encode() for text in part.column(0).to_pylist()]
            anchor = sampled_runs(np.frombuffer(b"".join(raws), np.uint8), np.cumsum([len(raw) for raw in raws]))[3]
            values, counts = np.unique(anchor, return_counts=True)
            yield pa.RecordBatch.from_pydict({"anchor": values.view(np.int64), "n": counts})


def frequent_samples(rows: DataFrame, total: int, buckets: int) -> np.ndarray:
    """Samples that would fill a good part of a bucket, in order.

    They are counted in about 8 MB of the texts. They only decide how the work is spread:
    whichever samples are listed, equal passages meet.
    """
    part = rows.filter(F.pmod(F.xxhash64("row"), F.lit(total // COUNTED_BYTES + 1)) == 0).select("text")
    counts = part.mapInArrow(_count_samples, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    least = max(LEAST_COUNTED, min(total, COUNTED_BYTES) // (WINDOW // 2) // (4 * buckets))
    found = [r.anchor for r in counts.filter(F.col("n") >= least).select("anchor").collect()]
    return np.sort(np.array(found, np.int64).view(np.uint64))


def _deal(buckets: int, frequent: np.ndarray):
    """Cut slices of texts into runs, and pack the runs of each bucket into one row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 2, SLICE_BYTES):
                raws = [text.encode() for text in part.column(2).to_pylist()]
                data = np.frombuffer(b"".join(raws), np.uint8)
                ends = np.cumsum([len(raw) for raw in raws])
                starts, counts, sample, anchor = sampled_runs(data, ends)
                if not len(starts):
                    continue
                text = np.searchsorted(ends, starts, side="right")
                rows = part.column(0).to_numpy(zero_copy_only=False)[text]
                ids = part.column(1).fill_null(NO_ID).to_numpy(zero_copy_only=False)[text]
                places = starts - (ends - [len(raw) for raw in raws])[text]
                # Of equal runs in this slice, only those of the smallest id travel on with their text.
                gone = later_members(SpanHashes(data).of(starts, counts + PASSAGE - 1), ids)
                packed = []
                if gone.any():
                    # These need no comparison, so any bucket can take them.
                    anywhere = int(mixed(anchor[:1] + rows[:1].astype(np.uint64))[0] % np.uint64(buckets))
                    columns = squeezed(*(x[gone] for x in (rows, ids, places, counts, sample - starts)))
                    packed.append({"bucket": anywhere, "n": 0, "runs": columns, "content": NO_CONTENT})
                own = np.flatnonzero(~gone)
                key = anchor[own]
                often = np.isin(key, frequent)
                # Passages with enough text before the sample, and the others, go by what they have.
                before = np.clip((sample - starts)[own] - BEFORE + 1, 0, counts[own])
                pieces = [(own[~often], key[~often], 0 * own[~often], counts[own[~often]])]
                for some, first, last in ((before > 0, 0 * before, before), (before < counts[own], before, counts[own])):
                    at = np.flatnonzero(often & some)
                    around = surroundings(data, sample[own[at]], np.full(len(at), last is before))
                    pieces.append((own[at], around, first[at], (last - first)[at]))
                own, key, skipped, counts = (np.concatenate(x) for x in zip(*pieces, strict=True))
                starts, sample = starts[own] + skipped, sample[own]
                rows, ids, places = rows[own], ids[own], places[own] + skipped
                bucket = (mixed(key + STEP) % np.uint64(buckets)).astype(np.int64)
                order = np.lexsort([starts, bucket])
                cuts = np.flatnonzero(np.diff(bucket[order])) + 1
                for chosen in np.split(order, cuts) if len(order) else ():
                    content = data[indices(starts[chosen], counts[chosen] + PASSAGE - 1)].tobytes()
                    packed.append(
                        {
                            "bucket": int(bucket[chosen[0]]),
                            "n": len(chosen),
                            "runs": squeezed(*(x[chosen] for x in (rows, ids, places, counts, sample - starts))),
                            "content": zstandard.ZstdCompressor(3).compress(content),
                        }
                    )
                yield pa.RecordBatch.from_pylist(packed, PACKED)

    return run


NO_CONTENT = zstandard.ZstdCompressor(3).compress(b"")
PACKED = pa.schema([("bucket", pa.int64()), ("n", pa.int64()), ("runs", pa.binary()), ("content", pa.binary())])
FOUND = pa.schema([("row", pa.int64()), ("first", pa.int64()), ("last", pa.int64())])


def _unpacked(content: pa.Scalar, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text of the runs in one packed row, and where each run begins in it."""
    data = np.frombuffer(zstandard.ZstdDecompressor().decompress(content.as_py()), np.uint8)
    lengths = counts + PASSAGE - 1
    return data, np.cumsum(lengths) - lengths


def _compare(table: pa.Table) -> pa.Table:
    """Passages of one bucket that a smaller id has too, as spans of bytes in their texts."""
    runs, sampled, dropped, packs = [], [], [], table.column("content")
    for content, packed, n in zip(packs, table.column("runs"), table.column("n").to_pylist(), strict=True):
        columns = np.stack(unsqueezed(packed.as_py(), 5))
        dropped.append(columns[:4, n:])
        runs.append(columns[:4, :n])
        if n:
            data, begins = _unpacked(content, columns[3, :n])
            at, behind = begins + columns[4, :n], columns[4, :n] - columns[3, :n] + 1 < BEFORE
            # Up to two keys for a run: one for its passages with enough text before the sample, one for the others.
            ahead = columns[4, :n] >= BEFORE
            keys = np.zeros((2, n), np.uint64)
            keys[0, ahead] = surroundings(data, at[ahead], np.ones(ahead.sum(), bool))
            keys[1, behind] = surroundings(data, at[behind], np.zeros(behind.sum(), bool))
            sampled.append(keys)
        else:
            sampled.append(np.empty((2, 0), np.uint64))
    parts = np.cumsum([0, *(keys.shape[1] for keys in sampled)])
    rows, ids, places, counts = np.concatenate(runs, axis=1)
    sampled = np.concatenate(sampled, axis=1)
    found = []
    if len(rows):
        # Surroundings that only one document has can't be part of an equal passage elsewhere.
        several = np.zeros(len(rows), bool)
        for keys in sampled:
            own = np.flatnonzero(keys)
            order = own[np.argsort(keys[own], kind="stable")]
            if len(order):
                first = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0))
                mixed_ids = np.minimum.reduceat(ids[order], first) != np.maximum.reduceat(ids[order], first)
                several[order[np.repeat(mixed_ids, np.diff(np.append(first, len(order))))]] = True
        kept = np.flatnonzero(several)
        texts = []
        edges = np.searchsorted(kept, parts)
        for content, start, end, low, high in zip(packs, parts, parts[1:], edges, edges[1:], strict=False):
            own = kept[low:high]
            if not len(own):
                continue
            data, begins = _unpacked(content, counts[start:end])
            texts.append(data[indices(begins[own - start], counts[own] + PASSAGE - 1)])
        data = np.concatenate([np.empty(0, np.uint8), *texts])
        rows, ids, places, counts = (x[kept] for x in (rows, ids, places, counts))
        lengths = counts + PASSAGE - 1
        starts = indices(np.cumsum(lengths) - lengths, counts)
        owner = np.repeat(np.arange(len(rows)), counts)
        repeated = np.flatnonzero(later_members(passage_hashes(data)[starts], ids[owner])) if len(starts) else starts
        if len(repeated):
            at, owner = places[owner[repeated]] + indices(np.zeros(len(rows), np.int64), counts)[repeated], owner[repeated]
            new = np.append(True, (np.diff(at) != 1) | (np.diff(owner) != 0))
            first, last = np.flatnonzero(new), np.append(np.flatnonzero(new)[1:], len(at)) - 1
            found.append(np.stack([rows[owner[first]], at[first], at[last] + PASSAGE]))
    for own_rows, _, own_places, own_counts in dropped:
        found.append(np.stack([own_rows, own_places, own_places + own_counts + PASSAGE - 1]))
    columns = np.concatenate([np.empty((3, 0), np.int64), *found], axis=1)
    return pa.Table.from_arrays([pa.array(c) for c in columns], schema=FOUND)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, 1):
            kept, removed = [], []
            for text, spans in zip(part.column(1).to_pylist(), part.column(2).to_pylist(), strict=True):
                raw, merged = text.encode(), []
                for first, last in sorted((s["first"], s["last"]) for s in spans or ()):
                    if merged and first <= merged[-1]["last"]:
                        merged[-1]["last"] = max(merged[-1]["last"], last)
                    else:
                        merged.append({"first": first, "last": last})
                edges = [0, *(x for s in merged for x in (s["first"], s["last"])), len(raw)]
                kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                removed.append(merged)
            spans_type = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
            sizes = pa.array([len(t.encode()) for t in part.column(1).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), sizes, pa.array(kept, pa.binary()), pa.array(removed, spans_type)],
                ["id", "n_bytes", "kept", "removed"],
            )


def remove_repeats(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's ``n_bytes``, ``kept`` bytes and the ``removed`` spans of its UTF-8 text.

    A byte goes when a 50-byte passage over it also starts in a document with a smaller id,
    judged on the input texts. Documents without an id come after all others; rows with the
    same id don't count as earlier than each other. A NULL text is empty. Ids are
    integers.
    """
    rows = numbered(docs).select(
        "row",
        F.col("doc").getField(id_column).cast("long").alias("id"),
        F.coalesce(F.col("doc").getField(text_column), F.lit("")).alias("text"),
    )
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, total // BUCKET_BYTES)
    frequent = frequent_samples(rows, total, buckets)
    packed = rows.mapInArrow(_deal(buckets, frequent), "bucket long, n long, runs binary, content binary")
    found = packed.groupBy("bucket").applyInArrow(_compare, "row long, first long, last long")
    spans = stored(found.groupBy("row").agg(F.expr(MERGED).alias("spans")))
    held = spans.agg(F.sum(F.size("spans") + 1)).first()[0] or 0
    spans = F.broadcast(spans) if held <= BROADCAST_SPANS else spans
    cut = rows.join(spans, "row", "left").select("id", "text", "spans")
    cut = cut.mapInArrow(_cut, "id long, n_bytes long, kept binary, removed array<struct<first: long, last: long>>")
    return cut.withColumnRenamed("id", id_column)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a digest of what is left."""
    return remove_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        F.coalesce(F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"]), F.lit(0)).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
