"""Groups sources by what their events are about, with word vectors learnt from neighbouring tokens."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sourcetags.operators.expand import expand_sources
from sourcetags.operators.text import small_lookup
from sourcetags.schema import SINGULAR_COL
from sourcetags.session import saved

DIMENSIONS = 64  # one for each bit of a token's hash
WINDOW = 5
MIN_COUNT = 5
# Association is kept in whole steps, so sums don't depend on their order.
STEPS = 1024


def neighbour_pairs(tokens: Column, window: int = WINDOW) -> Column:
    """All pairs of tokens at most ``window`` places apart, in the order they stand."""
    def apart(d: Column) -> Column:
        left = F.greatest(F.size(tokens) - d, F.lit(0))
        return F.zip_with(F.slice(tokens, F.lit(1), left), F.slice(tokens, d + 1, left), lambda a, b: F.struct(a.alias("a"), b.alias("b")))

    return F.flatten(F.transform(F.sequence(F.lit(1), F.lit(window)), apart))


def token_vectors(texts: DataFrame, min_count: int = MIN_COUNT, window: int = WINDOW) -> DataFrame:
    """``(token, v)``: a vector of :data:`DIMENSIONS` whole numbers for every token seen often enough.

    ``texts`` has a column ``tokens``, saved. A token is described by how much more often than by chance
    each other token stands near it. These associations are added up along fixed random directions,
    one per neighbour, which keeps the angles between tokens without a matrix of all pairs.
    """
    known = saved(texts.select(F.explode("tokens").alias("token")).groupBy("token").count().filter(F.col("count") >= min_count).select("token"))
    # Rare tokens would make most of the pairs; a vocabulary too long to inline is applied to the pairs instead.
    inline = small_lookup(known, "token")
    kept = F.col("tokens") if inline is None else F.filter("tokens", lambda t: t.isin(inline))
    pairs = texts.select(kept.alias("tokens")).select(F.inline(neighbour_pairs(F.col("tokens"), window))).groupBy("a", "b").agg(F.count("*").alias("n"))
    if inline is None:
        pairs = pairs.join(known.withColumnRenamed("token", "a"), "a", "left_semi").join(known.withColumnRenamed("token", "b"), "b", "left_semi")
    both = saved(pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "n")).groupBy("a", "b").agg(F.sum("n").alias("n")))
    totals = saved(both.groupBy("a").agg(F.sum("n").alias("n_a")))
    everything = totals.agg(F.sum("n_a")).first()[0] or 1
    chance = F.col("n_a") * F.col("n_b") / F.lit(float(everything))
    near = both.join(totals, "a").join(totals.select(F.col("a").alias("b"), F.col("n_a").alias("n_b")), "b").select(
        "a", F.xxhash64("b").alias("direction"), F.round(F.log(F.col("n") / chance) * STEPS).cast("bigint").alias("w")).filter("w > 0")
    along = [F.sum(F.when(F.getbit("direction", F.lit(k)) == 1, F.col("w")).otherwise(-F.col("w"))) for k in range(DIMENSIONS)]
    return near.groupBy(F.col("a").alias("token")).agg(F.array(*along).alias("v"))


def source_vectors(events: DataFrame, vectors: DataFrame) -> DataFrame:
    """The mean vector of the tokens of all rows that cite a source; NULL if none of them has one.

    ``events`` has ``source`` and ``tokens`` (NULL: none). Tokens are counted per source before they
    meet their vectors, and sums are whole numbers, so sources of the same rows have equal vectors.
    """
    cited = expand_sources(events)
    counts = cited.select(SINGULAR_COL, F.explode("tokens").alias("token")).groupBy(SINGULAR_COL, "token").agg(F.count("*").alias("n"))
    sums = counts.join(vectors, "token").groupBy(SINGULAR_COL).agg(
        F.array(*[F.sum(F.col("n") * F.col("v")[k]) for k in range(DIMENSIONS)]).alias("sums"), F.sum("n").alias("n"))
    means = sums.select(SINGULAR_COL, F.transform("sums", lambda s: s / (F.col("n") * float(STEPS))).alias("vector"))
    return cited.select(SINGULAR_COL).distinct().join(means, SINGULAR_COL, "left")


def group_sources(vectors: DataFrame, k: int = 10, seeds: int = 20) -> DataFrame:
    """Adds ``cluster``, 1 to ``k``: the group with the nearest mean; NULL without a vector.

    ``vectors`` has ``source_singular`` and ``vector``, saved. Equal starts give equal groups; a start that
    leaves a group empty is tried again with another seed. With fewer than ``k`` distinct
    vectors there are as many groups as it takes.
    """
    points = vectors.filter("vector is not null").orderBy(SINGULAR_COL).withColumn("features", array_to_vector("vector"))
    points = saved(points)
    k = min(k, points.select("vector").distinct().limit(k).count())
    if k < 2:
        return vectors.withColumn("cluster", F.when(F.col("vector").isNotNull(), 1))
    for seed in range(1, seeds + 1):
        model = KMeans(k=k, seed=seed, maxIter=200, tol=0.0).fit(points)
        if len(model.clusterCenters()) == k and all(model.summary.clusterSizes):
            break
    placed = model.transform(points).select(SINGULAR_COL, "vector", (F.col("prediction") + 1).alias("cluster"))
    return placed.unionByName(vectors.filter("vector is null").withColumn("cluster", F.lit(None).cast("int")))
