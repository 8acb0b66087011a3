"""Approximate nearest neighbours by hierarchical navigable small-world graphs.

The distinct vectors are dealt into shards of bounded size. Each shard has a graph of its own,
stored as flat arrays of neighbour numbers, one per layer. A query descends from the sparse top
layer to the full bottom one in every shard, and the shards' answers are merged.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sourcetags.session import saved

SHARD_VECTORS = 4096
QUERY_BLOCK = 256
LINKS = 16  # per vector and layer; the bottom layer has twice as many
BUILD_BEAM = 64
SEARCH_BEAM = 96


def _distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    step = vectors - query
    return np.einsum("ij,ij->i", step, step)


def search_layer(vectors: np.ndarray, links: np.ndarray, query: np.ndarray, start: list[int], beam: int) -> list[tuple[float, int]]:
    """The ``beam`` nearest vectors found from ``start`` along one layer's links, nearest first."""
    seen = np.zeros(len(vectors), bool)
    seen[start] = True
    open_ = list(zip(_distances(vectors[start], query).tolist(), start, strict=True))
    best = [(-d, i) for d, i in open_]
    heapq.heapify(open_)
    heapq.heapify(best)
    while open_:
        distance, node = heapq.heappop(open_)
        if distance > -best[0][0] and len(best) >= beam:
            break
        near = links[node]
        near = near[near >= 0]
        near = near[~seen[near]]
        if not len(near):
            continue
        seen[near] = True
        for d, i in zip(_distances(vectors[near], query).tolist(), near.tolist(), strict=True):
            if len(best) < beam:
                heapq.heappush(best, (-d, i))
            elif d < -best[0][0]:
                heapq.heapreplace(best, (-d, i))
            else:
                continue
            heapq.heappush(open_, (d, i))
    return sorted((-d, i) for d, i in best)


def spread_out(vectors: np.ndarray, found: list[tuple[float, int]], count: int) -> list[int]:
    """Up to ``count`` of ``found`` (nearest first), each nearer to the new vector than to those
    chosen before it, so that links lead in all directions; the nearest others fill up."""
    nodes = [i for _, i in found]
    if len(nodes) <= count:
        return nodes
    own = vectors[nodes]
    squares = np.einsum("ij,ij->i", own, own)
    apart = squares[:, None] + squares - 2 * own @ own.T
    nearest_chosen, chosen, left = np.full(len(nodes), np.inf), [], []
    for k, (distance, node) in enumerate(found):
        if len(chosen) == count:
            break
        if distance < nearest_chosen[k]:
            chosen.append(node)
            np.minimum(nearest_chosen, apart[k], out=nearest_chosen)
        else:
            left.append(node)
    return chosen + left[: count - len(chosen)]


def build_graph(vectors: np.ndarray) -> list[np.ndarray]:
    """Neighbour numbers of every vector (-1: none), for each layer from the bottom up.

    The layers that a vector belongs to are drawn from a fixed seed; vector 0 is in all.
    """
    n = len(vectors)
    levels = np.floor(-np.log(1 - np.random.default_rng(5).random(n)) / math.log(LINKS)).astype(int)
    levels[0] = top = int(levels.max())
    layers = [np.full((n, LINKS * (2 if layer == 0 else 1)), -1, np.int32) for layer in range(top + 1)]
    for new in range(1, n):
        start = [0]
        for layer in range(top, -1, -1):
            links = layers[layer]
            if layer > levels[new]:
                start = [search_layer(vectors, links, vectors[new], start, 1)[0][1]]
                continue
            found = search_layer(vectors, links, vectors[new], start, BUILD_BEAM)
            start = [i for _, i in found]
            chosen = spread_out(vectors, found, LINKS)
            links[new, : len(chosen)] = chosen
            for node in chosen:
                free = np.flatnonzero(links[node] < 0)
                if len(free):
                    links[node, free[0]] = new
                    continue
                near = np.append(links[node], new)
                order = sorted(zip(_distances(vectors[near], vectors[node]).tolist(), near.tolist(), strict=True))
                links[node] = spread_out(vectors, order, links.shape[1])
    return layers


def search_graph(vectors: np.ndarray, layers: list[np.ndarray], query: np.ndarray, count: int) -> list[int]:
    """The ``count`` nearest vectors found, nearest first."""
    start = [0]
    for links in layers[:0:-1]:
        start = [search_layer(vectors, links, query, start, 1)[0][1]]
    return [i for _, i in search_layer(vectors, layers[0], query, start, max(SEARCH_BEAM, count))[:count]]


def _matrix(column: pa.Array) -> np.ndarray:
    """A list of equally long vectors as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest(rows: DataFrame, is_query, count: int) -> DataFrame:
    """The ``count`` nearest other rows of each row of ``rows`` (``vec_id``, ``embedding``) where
    ``is_query`` holds: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the Euclidean
    distance in double precision. Equal distances are ranked by ``vec_id``.

    Ids or vectors that are null, and vectors that are empty, zero or hold a null or non-finite
    component, take no part; vectors of different length are never compared; a repeated row
    counts once. Equal vectors are one node of the graph, with their ``count`` + 1 smallest ids,
    so any number of copies neither hides other vectors nor gathers in one task.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.select("vec_id", vector.alias("v")).filter(F.col("vec_id").isNotNull() & finite & F.exists("v", lambda x: x != 0)).distinct()
    first = F.row_number().over(Window.partitionBy("v").orderBy("vec_id"))
    nodes = saved(rows.withColumn("k", first).filter(F.col("k") <= count + 1).groupBy("v").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    n_shards = max(1, math.ceil(nodes.count() / SHARD_VECTORS))

    def built(batches):
        for batch in batches:
            for shard in batch.column("nodes"):
                vectors = _matrix(shard.values.field("v"))
                layers = build_graph(vectors)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([vectors.shape[1]], pa.int32()), pa.array([vectors.tobytes()]), pa.array([[x.tobytes() for x in layers]]), pa.array([shard.values.field("ids").to_pylist()])],
                    ["size", "vectors", "layers", "ids"],
                )

    shards = saved(
        nodes.groupBy(F.size("v").alias("size"), F.pmod(F.xxhash64("v"), F.lit(n_shards)).alias("shard")).agg(F.collect_list(F.struct("v", "ids")).alias("nodes"))
        .select("nodes").repartition(n_shards).mapInArrow(built, "size int, vectors binary, layers array<binary>, ids array<array<bigint>>")
    )

    queries = saved(rows.filter(is_query).select(F.col("vec_id").alias("query_id"), "v"))
    asked = queries.groupBy("v").agg(F.min("query_id").alias("key"))
    n_blocks = max(1, math.ceil(queries.count() / QUERY_BLOCK))
    blocks = asked.groupBy(F.size("v").alias("size"), F.pmod(F.xxhash64("v", F.lit(1)), F.lit(n_blocks)).cast("int").alias("block")).agg(
        F.collect_list("key").alias("keys"), F.collect_list("v").alias("asked"))

    def searched(batches):
        for batch in batches:
            for r in range(batch.num_rows):
                size, vectors, layers, ids, keys, asked = (batch.column(c)[r] for c in ("size", "vectors", "layers", "ids", "keys", "asked"))
                vectors = np.frombuffer(vectors.as_buffer(), np.float64).reshape(-1, size.as_py())
                layers = [np.frombuffer(x.as_buffer(), np.int32).reshape(len(vectors), -1) for x in layers]
                ids, found = ids.as_py(), []
                for key, query in zip(keys.as_py(), _matrix(asked.values), strict=True):
                    near = search_graph(vectors, layers, query, count + 1)
                    scores = np.sqrt(_distances(vectors[near], query)).tolist()
                    found += [(key, i, score) for node, score in zip(near, scores, strict=True) for i in ids[node]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), (pa.int64(), pa.int64(), pa.float64()), strict=True)], ["key", "vec_id", "score"])

    met = shards.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))).join(blocks, ["size", "block"])
    order = [F.col("score"), F.col("vec_id")]
    merged = (
        met.repartition(max(1, n_shards * n_blocks), "vectors", "block")
        .select("size", "vectors", "layers", "ids", "keys", "asked").mapInArrow(searched, "key bigint, vec_id bigint, score double")
        .withColumn("rank", F.row_number().over(Window.partitionBy("key").orderBy(*order))).filter(F.col("rank") <= count + 1)
    )
    return (
        queries.join(asked, "v").select("query_id", "key").join(merged, "key").filter("vec_id != query_id")
        .withColumn("rank", F.row_number().over(Window.partitionBy("query_id", "key").orderBy(*order))).filter(F.col("rank") <= count)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, searched among all."""
    return nearest(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0, 10)
