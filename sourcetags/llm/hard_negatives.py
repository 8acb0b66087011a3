"""Mines hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Closeness is the inner product of vectors in whole steps. Candidates are stored as Parquet, ordered
along a Hilbert curve and cut into blocks, so that a block's vectors are near each other. A zone map
keeps the smallest and largest component of each block in every dimension. Interval arithmetic on it
bounds an anchor's scores in a block, which tells the blocks that its windows have to read.

Anchors are taken in parts of bounded size, which are sent to the blocks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sourcetags.session import run_dir, saved

STEPS = 256  # per unit of a component
# Scores of up to 2,048 dimensions of this many steps are exact in double precision.
MOST_STEPS = 1 << 21
BLOCK_VECTORS = 1 << 14
PART_ANCHORS = 1 << 15
CURVE_DIMENSIONS, CURVE_BITS = 8, 7
# Scores that are held at a time.
TILE = 1 << 22
# Below and above every score; the lowest integer has no negative.
LEAST, MOST = -np.iinfo(np.int64).max, np.iinfo(np.int64).max


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of ``cells`` (whole numbers of ``bits`` bits) along a Hilbert curve.

    Works from the largest cubes to the smallest: the bits of a cube say how the curve is turned
    and mirrored inside it.
    """
    axes = list(cells.T.astype(np.int64))
    for bit in range(bits - 1, 0, -1):
        lower = (1 << bit) - 1
        for k, axis in enumerate(axes):
            upper = (axis >> bit) & 1 == 1
            swapped = np.where(upper, 0, (axes[0] ^ axis) & lower)
            axes[0] = axes[0] ^ np.where(upper, lower, swapped)
            if k:
                axes[k] = axis ^ swapped
    for k in range(1, len(axes)):
        axes[k] = axes[k] ^ axes[k - 1]
    turn = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((axes[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    keys = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | ((axis ^ turn) >> bit) & 1
    return keys


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1).astype(float)


def score_bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of each anchor with any vector between ``low`` and ``high``."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return up @ low + down @ high, up @ high + down @ low


class Best:
    """The ``count`` best rows found for each window: highest scores first, then smallest ids.

    A window belongs to the anchor ``owner``, takes scores from ``low`` to ``high``, and rows of the
    anchor's own label, if ``same``, or of any other.
    """

    def __init__(self, anchors: dict, owner: np.ndarray, low: np.ndarray, high: np.ndarray, same: bool, count: int):
        self.anchors, self.owner, self.low, self.high, self.same, self.count = anchors, owner, low, high, same, count
        self.scores = np.full((len(owner), count), LEAST)
        self.ids = np.full((len(owner), count), MOST)

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        ids, labels, vectors = ids[order], labels[order], vectors[order]
        least, most = score_bounds(self.anchors["vectors"], vectors.min(0), vectors.max(0))
        # The worst row kept so far may still give way to one with the same score.
        open_ = np.flatnonzero((most[self.owner] >= np.maximum(self.low, self.scores[:, -1])) & (least[self.owner] <= self.high))
        step = max(1, TILE // len(ids))
        for windows in (open_[k : k + step] for k in range(0, len(open_), step)):
            used, place = np.unique(self.owner[windows], return_inverse=True)
            scores = (self.anchors["vectors"][used] @ vectors.T).astype(np.int64)
            allowed = (self.anchors["labels"][used, None] == labels) == self.same
            allowed &= self.anchors["ids"][used, None] != ids
            scores, allowed = scores[place], allowed[place]
            allowed &= (scores >= np.maximum(self.low[windows], self.scores[windows, -1])[:, None]) & (scores <= self.high[windows, None])
            if len(ids) > self.count:
                worst = np.partition(np.where(allowed, scores, LEAST), -self.count, axis=1)[:, -self.count]
                allowed &= scores >= worst[:, None]
            row, column = np.nonzero(allowed)
            best = np.lexsort((column, -scores[row, column], row))
            row, column = row[best], column[best]
            rank = np.arange(len(row)) - np.searchsorted(row, row)
            row, column, rank = row[rank < self.count], column[rank < self.count], rank[rank < self.count]
            new_scores, new_ids = np.full((len(windows), self.count), LEAST), np.full((len(windows), self.count), MOST)
            new_scores[row, rank], new_ids[row, rank] = scores[row, column], ids[column]
            both, both_ids = np.hstack([self.scores[windows], new_scores]), np.hstack([self.ids[windows], new_ids])
            first = np.lexsort((both_ids, -both), axis=1)[:, : self.count]
            self.scores[windows], self.ids[windows] = np.take_along_axis(both, first, 1), np.take_along_axis(both_ids, first, 1)

    def rows(self) -> pa.RecordBatch:
        window, rank = np.nonzero(self.scores > LEAST)
        return pa.RecordBatch.from_arrays([pa.array(window), pa.array(self.ids[window, rank]), pa.array(self.scores[window, rank])], ["window", "vec_id", "score"])


def _ordered_blocks(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` (``vec_id``, ``label``, ``v``) with their ``block`` along the curve, written as one folder
    per block, and the zone maps of all blocks."""
    spark = rows.sparkSession

    def moments(batches):
        for batch in batches:
            v = _matrix(batch.column("v"))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (np.arange(v.shape[1]), np.full(v.shape[1], len(v)), v.sum(0), (v * v).sum(0))], ["k", "n", "s", "q"])

    sums = rows.mapInArrow(moments, "k bigint, n bigint, s double, q double").groupBy("k").agg(F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("q").alias("q"))
    found = sums.orderBy("k").toArrow()
    n, mean = found["n"].to_numpy(), found["s"].to_numpy() / found["n"].to_numpy()
    spread = np.sqrt(np.maximum(found["q"].to_numpy() / n - mean * mean, 1e-9))
    # The curve can only tell so many blocks apart, so it follows the dimensions that vary most.
    varied = np.argsort(-spread, kind="stable")[:CURVE_DIMENSIONS]
    mean, width = mean[varied], 4 * spread[varied] / (1 << CURVE_BITS)

    def keys(vectors: pa.Array) -> pa.Array:
        cells = np.floor((_matrix(vectors)[:, varied] - mean) / width) + (1 << CURVE_BITS - 1)
        return pa.array(hilbert_keys(np.clip(cells, 0, (1 << CURVE_BITS) - 1), CURVE_BITS))

    path = run_dir(spark, "vector_blocks")
    placed = rows.withColumn("key", F.arrow_udf(keys, "bigint")("v")).repartitionByRange(math.ceil(int(n[0]) / BLOCK_VECTORS), "key", "vec_id")
    placed.sortWithinPartitions("key", "vec_id").select("vec_id", "label", "v", F.spark_partition_id().alias("block")).write.partitionBy("block").parquet(path)
    blocks = spark.read.schema("vec_id bigint, label bigint, v array<int>, block int").parquet(path)

    def zones(batches):
        for batch in batches:
            v, block = _matrix(batch.column("v")).astype(np.int32), batch.column("block").to_numpy()
            for b in np.unique(block):
                own = v[block == b]
                yield pa.RecordBatch.from_arrays([pa.array([b], pa.int32()), pa.array([own.min(0)]), pa.array([own.max(0)])], ["block", "low", "high"])

    return blocks, saved(blocks.select("block", "v").mapInArrow(zones, "block int, low array<int>, high array<int>"))


def _search(blocks: DataFrame, best: Best) -> DataFrame:
    """``(window, vec_id, score, rank)`` of the best rows for each window over all ``blocks``."""
    shared = blocks.sparkSession.sparkContext.broadcast(best)

    def searched(batches):
        b = shared.value
        own = Best(b.anchors, b.owner, b.low, b.high, b.same, b.count)
        for batch in batches:
            if batch.num_rows:
                own.add(batch.column("vec_id").to_numpy(), batch.column("label").to_numpy(), _matrix(batch.column("v")))
        yield own.rows()

    order = Window.partitionBy("window").orderBy(F.desc("score"), "vec_id")
    return blocks.select("vec_id", "label", "v").mapInArrow(searched, "window bigint, vec_id bigint, score bigint").withColumn(
        "rank", F.row_number().over(order)).filter(F.col("rank") <= best.count)


def _needed_blocks(zones: DataFrame, best: Best) -> list[int]:
    """Blocks where a window's scores can lie, by their zone maps."""
    shared = zones.sparkSession.sparkContext.broadcast(best)

    def needed(low: pa.Array, high: pa.Array) -> pa.Array:
        b, out = shared.value, []
        for lowest, highest in zip(_matrix(low), _matrix(high), strict=True):
            least, most = score_bounds(b.anchors["vectors"], lowest, highest)
            out.append(bool(np.any((most[b.owner] >= b.low) & (least[b.owner] <= b.high))))
        return pa.array(out, pa.bool_())

    return [r.block for r in zones.filter(F.arrow_udf(needed, "boolean")("low", "high")).select("block").distinct().collect()]


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, count: int = 10, share: tuple[int, int] = (30, 90)) -> DataFrame:
    """The ``count`` best negatives of each anchor and each of its ``positives`` best positives.

    ``rows`` has ``vec_id`` (BIGINT), ``label`` (a whole number) and ``embedding``; anchors are those where
    ``is_anchor`` holds. A score is the inner product of two vectors in steps of 1/256, rounded down.
    Positives are the other rows of the anchor's label with the highest scores; negatives are rows of
    another label that score from ``share[0]`` to ``share[1]`` hundredths of the positive. Equal scores
    are ranked by id. Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows with a null id, label or vector, or a null or non-finite component, take no part; a repeated
    row counts once. A shorter vector is filled up with zeros, and components beyond 8,192 count as that.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform(vector, lambda x: F.floor(F.greatest(F.least(x * float(STEPS), F.lit(float(MOST_STEPS))), F.lit(-float(MOST_STEPS)))).cast("int"))
    whole = rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        "vec_id", F.col("label").cast("bigint").alias("label"), steps.alias("v"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    size, n_anchors = whole.agg(F.max(F.size("v")), F.count_if("anchor")).first()
    if not size or not n_anchors:
        return whole.limit(0).select(F.col("vec_id").alias("anchor_id"), F.col("vec_id").alias("positive_id"), F.lit(0).alias("rank"),
                                     F.col("vec_id").alias("negative_id"), F.col("vec_id").alias("positive_score"), F.col("vec_id").alias("negative_score"))
    filled = F.concat("v", F.array_repeat(F.lit(0), F.lit(size) - F.size("v")))
    whole = saved(whole.withColumn("v", filled).distinct())
    blocks, zones = _ordered_blocks(whole.select("vec_id", "label", "v"))

    anchors = whole.filter("anchor").select("vec_id", "label", "v")
    n_parts = math.ceil(n_anchors / PART_ANCHORS)
    found = [_mined(blocks, zones, anchors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(n_parts)) == k), positives, count, share, size) for k in range(n_parts)]
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return every


def _mined(blocks: DataFrame, zones: DataFrame, anchors: DataFrame, positives: int, count: int, share: tuple[int, int], size: int) -> DataFrame:
    """:func:`hard_negatives` of one part of the anchors."""
    part = anchors.toArrow().combine_chunks()
    n = part.num_rows
    column = {c: part[c].combine_chunks() for c in part.column_names}
    own = {"ids": column["vec_id"].to_numpy(), "labels": column["label"].to_numpy(), "vectors": column["v"].flatten().to_numpy().reshape(n, -1 if n else size).astype(float)}
    everything = Best(own, np.arange(n), np.full(n, LEAST), np.full(n, MOST), True, positives)
    pairs = _search(blocks, everything).orderBy("window", "rank").toArrow()
    owner, scores = pairs["window"].to_numpy(), pairs["score"].to_numpy()
    windows = Best(own, owner, -(-share[0] * scores // 100), share[1] * scores // 100, False, count)
    ids = blocks.sparkSession.createDataFrame(pa.table({
        "window": np.arange(len(owner)), "anchor_id": own["ids"][owner], "positive_id": pairs["vec_id"].to_numpy(), "positive_score": scores}))
    # The blocks are folders, so those left out are never opened.
    near = _search(blocks.filter(F.col("block").isin(_needed_blocks(zones, windows))), windows)
    return near.join(ids, "window").select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
