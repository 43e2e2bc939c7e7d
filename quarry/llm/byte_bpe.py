"""Byte-level byte-pair encoding and decoding with numpy matrices."""

from __future__ import annotations

import base64
import heapq
import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import kept_in_worker, map_texts
from quarry.session import read_table

# The published split pattern of the rank files; \s spelled out as the Unicode property.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
NO_RANK = np.iinfo(np.int32).max
MATRIX_CELLS = 1 << 20
WIDEST_ROW = 256
CACHED_PIECES = 250_000
CACHED_WORDS = 400_000
SLICE_BYTES = 2 << 20
SPACES_TOGETHER = re.compile(r" (?=\s)|\s(?= )| $")


class PairTable:
    """Open-addressing hash table in numpy from a pair of token ids to the id of their union."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {
            (ranks[token[:cut]] << 32) | ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        keys = np.fromiter(pairs.keys(), np.uint64, len(pairs))
        values = np.fromiter(pairs.values(), np.int32, len(pairs))
        bits = max(4, (2 * len(pairs)).bit_length())
        self.mask, self.shift = np.uint64((1 << bits) - 1), np.uint64(64 - bits)
        self.keys = np.full(int(self.mask) + 1, np.iinfo(np.uint64).max, np.uint64)
        self.values = np.full(int(self.mask) + 1, NO_RANK, np.int32)
        slots, waiting = self._slots(keys), np.arange(len(keys))
        while len(waiting):
            free = self.keys[slots[waiting]] == np.iinfo(np.uint64).max
            self.keys[slots[waiting[free]]] = keys[waiting[free]]
            placed = self.keys[slots[waiting]] == keys[waiting]
            self.values[slots[waiting[placed]]] = values[waiting[placed]]
            waiting = waiting[~placed]
            slots[waiting] = (slots[waiting] + np.uint64(1)) & self.mask

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        # Only the highest bits of the product depend on both ids whole; lower ones would crowd the slots.
        return (keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id of each pair's union, ``NO_RANK`` where the vocabulary has none; -1 is padding."""
        out = np.full(left.shape, NO_RANK, np.int32)
        rows = np.flatnonzero((left >= 0) & (right >= 0))
        keys = (left.ravel()[rows].astype(np.uint64) << np.uint64(32)) | right.ravel()[rows].astype(np.uint64)
        slots = self._slots(keys)
        while len(rows):
            found = self.keys[slots]
            hit = found == keys
            out.ravel()[rows[hit]] = self.values[slots[hit]]
            more = ~hit & (found != np.iinfo(np.uint64).max)
            rows, keys, slots = rows[more], keys[more], (slots[more] + np.uint64(1)) & self.mask
        return out


class ByteEncoder:
    """Encodes pieces of text by merge ranks, and turns ids back into bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.table = PairTable(ranks)
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.byte_pairs = self.table.ranks(*np.broadcast_arrays(self.byte_ids[:, None], self.byte_ids))
        self.split = regex.compile(SPLIT_PATTERN)
        self.pieces: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def encode_texts(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text.

        A single space between two other characters always starts a piece, so such a text
        is cut there and each word is encoded once, with its space in front.
        """
        cut = [[text] if SPACES_TOGETHER.search(text) else text.split(" ") for text in texts]
        fresh = set(chain.from_iterable(parts[1:] for parts in cut)).difference(self.words)
        if len(self.words) + len(fresh) > CACHED_WORDS:
            self.words = {}
            fresh = set(chain.from_iterable(parts[1:] for parts in cut))
        words = list(fresh)
        self.words.update(zip(words, self._encode_pieces([" " + word for word in words]), strict=True))
        heads = self._encode_pieces([parts[0] for parts in cut])
        word_ids = self.words.__getitem__
        return [
            np.frombuffer(head + b"".join(map(word_ids, parts[1:])), np.int32)
            for head, parts in zip(heads, cut, strict=True)
        ]

    def _encode_pieces(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as packed 32-bit integers, split by the pattern; pieces are cached."""
        split = [self.split.findall(text) for text in texts]
        fresh = set(chain.from_iterable(split)).difference(self.pieces)
        if len(self.pieces) + len(fresh) > CACHED_PIECES:
            self.pieces = {}
            fresh = set(chain.from_iterable(split))
        self._learn(sorted(fresh))
        return [b"".join(map(self.pieces.__getitem__, pieces)) for pieces in split]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))

    def _learn(self, pieces: list[str]) -> None:
        by_width: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            raw = piece.encode()
            if (whole := self.ranks.get(raw)) is not None:
                self.pieces[piece] = np.int32(whole).tobytes()
            elif len(raw) > WIDEST_ROW:
                self.pieces[piece] = np.array(self._merge_long(raw), np.int32).tobytes()
            else:
                by_width.setdefault(-(-len(raw) // 4) * 4, []).append((piece, raw))
        for width, rows in by_width.items():
            step = max(1, MATRIX_CELLS // width)
            for start in range(0, len(rows), step):
                part = rows[start : start + step]
                merged = self._merge_matrix([raw for _, raw in part], width)
                self.pieces.update(zip((piece for piece, _ in part), merged, strict=True))

    def _merge_matrix(self, raws: list[bytes], width: int) -> list[bytes]:
        """Each round merges the leftmost pair of lowest rank in every row that still has one."""
        cells = np.frombuffer(b"".join(raw.ljust(width, b"\0") for raw in raws), np.uint8).reshape(-1, width)
        lengths = np.fromiter(map(len, raws), np.int64, len(raws))
        ids = np.where(np.arange(width) < lengths[:, None], self.byte_ids[cells], -1)
        ids = np.hstack([ids, np.full((len(ids), 1), -1)]).astype(np.int32)
        pair = np.full((len(ids), width), NO_RANK, np.int32)
        inside = np.arange(1, width) < lengths[:, None]
        pair[:, :-1] = np.where(inside, self.byte_pairs[cells[:, :-1], cells[:, 1:]], NO_RANK)
        done = [b""] * len(raws)
        at = np.arange(len(raws))
        while len(at):
            best = pair.argmin(axis=1)
            rank = pair[np.arange(len(at)), best]
            ended = rank == NO_RANK
            for row, merged, used in zip(at[ended].tolist(), ids[ended], (ids[ended] >= 0).sum(axis=1), strict=True):
                done[row] = merged[:used].tobytes()
            at, ids, pair, best, rank = (x[~ended] for x in (at, ids, pair, best, rank))
            if not len(at):
                break
            rows = np.arange(len(at))
            ids[rows, best] = rank
            # Close the gap: cells right of the merged pair move one to the left.
            source = np.arange(ids.shape[1] - 1)
            ids = np.take_along_axis(ids, source + (source > best[:, None]), axis=1)
            ids = np.hstack([ids, np.full((len(ids), 1), -1, np.int32)])
            source = np.arange(pair.shape[1] - 1)
            pair = np.take_along_axis(pair, source + (source > best[:, None]), axis=1)
            pair = np.hstack([pair, np.full((len(pair), 1), NO_RANK, np.int32)])
            pair[rows, best] = self.table.ranks(ids[rows, best], ids[rows, best + 1])
            before = np.flatnonzero(best > 0)
            left = best[before] - 1
            pair[before, left] = self.table.ranks(ids[before, left], ids[before, left + 1])
            used = int((ids >= 0).sum(axis=1).max())
            ids, pair = ids[:, : used + 1], pair[:, :used]
        return done

    def _merge_long(self, raw: bytes) -> tuple[int, ...]:
        """The same merges through a heap, whose time grows almost in proportion to the length."""
        parts = [raw[i : i + 1] for i in range(len(raw))]
        after, before = list(range(1, len(raw) + 1)), list(range(-1, len(raw) - 1))
        heap = [(r, i) for i in range(len(raw) - 1) if (r := self.ranks.get(raw[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if not parts[i] or j >= len(raw) or self.ranks.get(parts[i] + parts[j]) != rank:
                continue
            parts[i], parts[j] = parts[i] + parts[j], b""
            after[i] = after[j]
            if after[i] < len(raw):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(raw) and (r := self.ranks.get(parts[a] + parts[b])) is not None:
                    heapq.heappush(heap, (r, a))
        return tuple(self.ranks[part] for part in parts if part)


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Read a rank file: a base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


@kept_in_worker
def _encoder(data: bytes) -> ByteEncoder:
    return ByteEncoder(parse_ranks(data))


def encode_and_decode(docs: DataFrame, ranks_file: str, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every whole text, and the bytes these ids stand for: ``ids, decoded``.

    ``ranks_file`` is read once where the query is built, and broadcast: it is a vocabulary,
    whose size doesn't depend on the data. A NULL or empty text has no ids.
    """
    with open(ranks_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def work(texts: list[str]) -> dict[str, object]:
        encoder = _encoder(ranks.value)
        ids = encoder.encode_texts(texts)
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
        flat = np.concatenate([*ids, np.empty(0, np.int32)])
        return {
            "ids": pa.ListArray.from_arrays(offsets, flat),
            "decoded": pa.array([encoder.decode(x) for x in ids], pa.binary()),
        }

    # Every word of a slice is an object for a while, so the slices are small.
    columns = {"id_column": id_column, "text_column": text_column}
    return map_texts(docs, work, "ids array<int>, decoded binary", slice_bytes=SLICE_BYTES, **columns)


def encoding_digests(encoded: DataFrame) -> DataFrame:
    """Per document, the number of tokens and digests of its ids and of the decoded bytes."""
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_encodings(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of their decoding, to compare stored encodings."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    ranks_file = os.path.join(folder, "byte_bpe_multi_50k.tiktoken")
    return encoding_digests(encode_and_decode(read_table(spark, tables_dir, "documents"), ranks_file))
