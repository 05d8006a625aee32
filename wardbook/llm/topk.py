"""Exact top-k search by inner product with block-at-a-time pruning.

Documents are kept in blocks of neighbouring ids.  Each block knows the largest
and smallest value of every component, which bounds the score of any of its
documents for a query.  A query visits the blocks in order of their bounds and
stops when the next bound is below its k-th best score so far.

Tiles of documents and tiles of queries meet in separate tasks, and only the
best k of each tile go on.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.llm.common import read

#: Ids in a block, documents in a tile and queries in a tile.
BLOCK_IDS = 256
TILE_DOCUMENTS = 8_192
TILE_QUERIES = 8_192


def whole_components(vector: Column, scale: int = 1024) -> Column:
    """``floor(scale * x)`` of every component; null if the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double"))))


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of whole numbers, with zeros after the end of a shorter vector."""
    flat = vectors.combine_chunks()
    lengths = np.diff(flat.offsets.to_numpy())
    values = flat.flatten().to_numpy()
    if len(lengths) and (lengths == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = values
    return out


def search_tile(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best documents for each query, best first, ties to the smaller id.

    A query's own id is no candidate.  Places that stay empty have id -1.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    # Products of doubles are exact while every sum stays under 2**53.
    largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * max(1, vectors.shape[1])
    kind = np.float64 if largest < 2**53 else np.int64
    vectors, queries = vectors.astype(kind), queries.astype(kind)
    starts = np.flatnonzero(np.diff(ids // BLOCK_IDS, prepend=ids[0] // BLOCK_IDS - 1))
    ends = np.append(starts[1:], len(ids))
    highs, lows = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    bounds = np.maximum(queries, 0) @ highs.T + np.minimum(queries, 0) @ lows.T
    visits = np.argsort(-bounds, axis=1, kind="stable")
    worst = np.iinfo(np.int64).min
    best = np.full((len(queries), k), worst, np.int64)
    best_ids = np.full((len(queries), k), -1, np.int64)
    open_queries = np.arange(len(queries))
    for turn in range(len(starts)):
        block = visits[open_queries, turn]
        still = bounds[open_queries, block] >= best[open_queries, -1]
        open_queries, block = open_queries[still], block[still]
        for b in np.unique(block):
            mine = open_queries[block == b]
            found_ids = ids[starts[b] : ends[b]]
            scores = (queries[mine] @ vectors[starts[b] : ends[b]].T).astype(np.int64)
            own = found_ids == query_ids[mine][:, None]
            scores = np.concatenate([best[mine], np.where(own, worst, scores)], axis=1)
            all_ids = np.concatenate([best_ids[mine], np.where(own, -1, found_ids)], axis=1)
            # The negated score would overflow for the empty places; its complement sorts alike.
            top = np.lexsort((all_ids, ~scores), axis=1)[:, :k]
            best[mine], best_ids[mine] = np.take_along_axis(scores, top, 1), np.take_along_axis(all_ids, top, 1)
    return best_ids, best


def top_k(documents: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` documents with the highest inner product for every query: ``query_id``, ``rank``, ``id``, ``score``.

    Both tables have ``id`` (whole numbers) and ``vector`` (array of long); rows with a null in either take no
    part.  A query's own id is no candidate, ties go to the smaller id, and a repeated query counts once.
    """
    documents = documents.select("id", "vector").where(F.col("id").isNotNull() & F.col("vector").isNotNull())
    queries = queries.select("id", "vector").where(F.col("id").isNotNull() & F.col("vector").isNotNull())
    queries = queries.dropDuplicates(["id"])
    tiles = max(1, -(-documents.count() // TILE_DOCUMENTS))
    query_tiles = max(1, -(-queries.count() // TILE_QUERIES))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    tile = F.pmod(F.xxhash64(F.floor(F.col("id") / BLOCK_IDS)), F.lit(tiles)).cast("int")
    left = documents.select("id", "vector", tile.alias("tile"), every(query_tiles).alias("query_tile"))
    query_tile = F.pmod(F.xxhash64("id"), F.lit(query_tiles)).cast("int")
    right = queries.select("id", "vector", every(tiles).alias("tile"), query_tile.alias("query_tile"))

    def search(found: pa.Table, asked: pa.Table) -> pa.Table:
        names, n = ["query_id", "id", "score"], asked.num_rows
        if not n or not found.num_rows:
            return pa.table([pa.array([], pa.int64())] * 3, names)
        width = max(max(map(len, t["vector"]), default=0) for t in (found, asked))
        query_ids = asked["id"].to_numpy()
        ids, scores = search_tile(
            found["id"].to_numpy(), _matrix(found["vector"], width), query_ids, _matrix(asked["vector"], width), k
        )
        full = ids.ravel() >= 0 if (found["id"].to_numpy() >= 0).all() else scores.ravel() > np.iinfo(np.int64).min
        columns = [np.repeat(query_ids, k)[full], ids.ravel()[full], scores.ravel()[full]]
        return pa.table([pa.array(c, pa.int64()) for c in columns], names)

    best = left.groupBy("tile", "query_tile").cogroup(right.groupBy("tile", "query_tile"))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    return (
        best.applyInArrow(search, "query_id long, id long, score long")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "id", "score")
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches among all ``embeddings`` for every vector whose id is divisible by 100."""
    vectors = read(spark, tables_dir, "embeddings").select(
        F.col("vec_id").cast("long").alias("id"), whole_components(F.col("embedding")).alias("vector")
    )
    return top_k(vectors, vectors.where(F.col("id") % 100 == 0), 10).withColumnRenamed("id", "vec_id")
