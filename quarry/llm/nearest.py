"""Nearest vectors by counting collisions in sorted projections."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_root, read_table

PROJECTIONS = 64
COLLIDING = 0.6
VERIFIED_SHARE = 0.4
BLOCK_ROWS = 16_384
SEARCHED_TOGETHER = 256


class CollisionIndex:
    """One sorted array per random projection, over the vectors of one block.

    A query looks at the vectors whose projections lie in a window around its own. All
    windows widen together, and a vector that has collided in enough of them is a
    candidate. They stop widening when ``VERIFIED_SHARE`` of the block are candidates:
    among vectors without clusters, fewer would miss near ones.
    """

    def __init__(self, vectors: np.ndarray, *, projections: int = PROJECTIONS, seed: int = 11):
        self.vectors = vectors
        self.single = vectors.astype(np.float32)
        # One more component makes all vectors equally long, so that the largest inner
        # product is also the smallest distance.
        norms = np.einsum("ij,ij->i", vectors, vectors)
        self.longest = float(norms.max(initial=0.0)) ** 0.5
        extra = np.sqrt(np.maximum(self.longest**2 - norms, 0.0))
        self.lines = np.random.default_rng(seed).normal(size=(vectors.shape[1] + 1, projections))
        places = (np.column_stack([vectors, extra]) @ self.lines).T
        order = np.argsort(places, axis=1, kind="stable")
        self.sorted = np.take_along_axis(places, order, axis=1)
        # Where each vector stands in each sorted array.
        self.ranks = np.empty(order.shape, np.min_scalar_type(len(vectors)))
        np.put_along_axis(self.ranks, order, np.arange(len(vectors), dtype=self.ranks.dtype)[None], axis=1)

    def windows(self, at: np.ndarray, width: float) -> tuple[np.ndarray, np.ndarray]:
        """First rank in and first rank after the window of each query (row) in each projection."""
        low = [row.searchsorted(x - width, "left") for row, x in zip(self.sorted, at.T, strict=True)]
        high = [row.searchsorted(x + width, "right") for row, x in zip(self.sorted, at.T, strict=True)]
        return np.array(low, self.ranks.dtype).T, np.array(high, self.ranks.dtype).T

    def colliding(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Rows that lie in at least ``COLLIDING`` of one query's windows."""
        inside = (self.ranks >= low[:, None]) & (self.ranks < high[:, None])
        return np.flatnonzero(inside.sum(axis=0, dtype=np.min_scalar_type(len(low))) >= COLLIDING * len(low))

    def nearest(self, query: np.ndarray, found: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the nearest among the rows found, ties to the smaller id."""
        rough = self.single.take(found, axis=0) @ query.astype(np.float32)
        if len(found) > k:
            margin = 1e-5 * self.longest * float(np.linalg.norm(query))
            found = found[rough >= np.partition(rough, -k)[-k] - margin]
        scores = (self.vectors[found] * query).sum(axis=1)
        best = np.lexsort([ids[found], -scores])[:k]
        return ids[found][best], scores[best]

    def search(self, queries: np.ndarray, own: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """The nearest candidates of each query, without those that have its own id.

        Queries whose windows hold too few candidates wait for the next width.
        """
        size = len(self.vectors)
        # Lengths of queries don't change the order of their neighbours.
        at = (queries * (self.longest / np.linalg.norm(queries, axis=1))[:, None]) @ self.lines[:-1]
        near: list = [None] * len(queries)
        waiting, width = np.arange(len(queries)), self.longest
        while len(waiting):
            short = []
            for n, low, high in zip(waiting, *self.windows(at[waiting], width), strict=True):
                found = self.colliding(low, high)
                same = ids == own[n]
                wanted = max(k + np.count_nonzero(same), int(size * VERIFIED_SHARE))
                if len(found) < min(wanted, size):
                    short.append(n)
                else:
                    near[n] = self.nearest(queries[n], found[~same[found]], ids, k)
            waiting, width = np.array(short, np.int64), width * 1.15
        return near


def search_blocks(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Search each block of vectors for the queries that follow it.

    Rows come by ``length`` and ``block``, the vectors of a block before its queries
    (``asks``). A block is indexed once and left behind when the next one starts.
    """
    current, parts, index, ids = None, [], None, None
    for batch in batches:
        marks = np.column_stack([batch.column(name).to_numpy(zero_copy_only=False) for name in ("length", "block", "asks")])
        borders = np.flatnonzero((marks[1:] != marks[:-1]).any(axis=1)) + 1
        for start, end in zip([0, *borders], [*borders, len(marks)], strict=True):
            if start == end:
                continue
            rows = batch.slice(start, end - start)
            length, block, asks = marks[start].tolist()
            if (length, block) != current:
                current, parts, index = (length, block), [], None
            vectors = rows.column("v").flatten().to_numpy().reshape(-1, length)
            if not asks:
                parts.append((rows.column("id").to_numpy(), vectors))
                continue
            if not parts and index is None:
                continue  # no vector fell into this block
            if index is None:
                ids = np.concatenate([part[0] for part in parts])
                index, parts = CollisionIndex(np.concatenate([part[1] for part in parts])), []
            own, keys = rows.column("id").to_numpy(), rows.column("key").to_numpy()
            groups = [slice(n, n + SEARCHED_TOGETHER) for n in range(0, len(own), SEARCHED_TOGETHER)]
            found = [near for group in groups for near in index.search(vectors[group], own[group], ids, k)]
            sizes = [len(near) for near, _ in found]
            yield pa.RecordBatch.from_pydict(
                {
                    "query_id": np.repeat(own, sizes),
                    "key": np.repeat(keys, sizes),
                    "vec_id": np.concatenate([near for near, _ in found]),
                    "score": np.concatenate([scores for _, scores in found]),
                }
            )


def keyed(rows: DataFrame) -> DataFrame:
    """Add each vector's length and a hash of its row to ``id, v``."""
    return rows.select("id", "v", F.size("v").alias("length"), F.xxhash64("id", "v").alias("key"))


def block_counts(rows: DataFrame) -> DataFrame:
    """How many blocks the distinct rows of ``id, v`` fill: ``length, blocks``, a row for each length.

    Rows are told apart by their hashes, so that the vectors needn't be moved to count them.
    """
    found = keyed(rows).select("length", "id", "key").distinct().groupBy("length")
    return found.agg(F.ceil(F.count("*") / F.lit(BLOCK_ROWS)).cast("int").alias("blocks"))


def search_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    *,
    k: int = 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query: ``query_id, rank, vec_id, score``.

    Vectors are compared with those of their own length. Rows of each length are dealt into
    blocks of bounded size. Each row goes to one block, the queries stream past all blocks of
    their length, and the best of all blocks are merged. Vectors that are NULL, all zero, or
    hold a NULL or non-finite component take no part, nor do rows without an id. Rows with
    the same id and vector count once. Different vectors of one id are all searched, each
    is a query of its own, and none is a neighbour of another.
    """

    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("v"))
        finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.filter(F.col("id").isNotNull() & finite & F.exists("v", lambda x: x != 0))

    checkpoint_root(vectors.sparkSession)
    rows, asked = usable(vectors), usable(queries)
    blocks = F.broadcast(block_counts(rows).checkpoint())
    rows, asked = keyed(rows.distinct()), keyed(asked.distinct())
    own_block = F.pmod("key", "blocks").cast("int").alias("block")
    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    dealt = rows.join(blocks, "length").select("length", own_block, F.lit(False).alias("asks"), "id", "key", "v")
    dealt = dealt.union(asked.join(blocks, "length").select("length", every_block, F.lit(True).alias("asks"), "id", "key", "v"))
    dealt = dealt.repartition("length", "block").sortWithinPartitions("length", "block", "asks")
    best = dealt.mapInArrow(lambda batches: search_blocks(batches, k), "query_id long, key long, vec_id long, score double")
    order = Window.partitionBy("query_id", "key").orderBy(F.desc("score"), "vec_id")
    best = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return best.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, to spot check an embedding model."""
    rows = read_table(spark, tables_dir, "embeddings")
    return search_vectors(rows, rows.filter("vec_id % 20 = 0"))
