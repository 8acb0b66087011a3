"""Reports for choosing tag thresholds, all computed from the long profile.

Every report reduces the profile (one row per source and value) rather than the
expanded rows, and each is a single aggregation plus at most one small join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sourcetags.functions.columns import clean_label
from sourcetags.operators.tagging import PRESETS, TagRule
from sourcetags.schema import SINGULAR_COL

# Share thresholds of the exceedance report, as the notebook chose them.
EXCEEDANCE_THRESHOLDS = (0.5001, 0.6, 0.7, 0.75, 0.8, 0.85, 0.9, 0.95, 1.0)
# Volume floors of the threshold sweep (strict: total > floor).
SWEEP_FLOORS = (0, 2, 4, 6, 8, 10)


def share_stats(profile: DataFrame, dim: str = "sub_event_type", src: str = SINGULAR_COL) -> DataFrame:
    """Per value: mean, sample standard deviation and mean + 1 sd of its share over all sources.

    Sources that never have the value count with share 0, so the sums run over the
    profile rows and divide by N, the number of all sources; sd is NULL when N = 1.
    """
    rows = profile.where(F.col("dimension") == dim)
    # One row per dimension: the number of all sources. Joining on the dimension
    # column keeps this an equi-join with a one-row build side.
    n_sources = rows.groupBy("dimension").agg(F.countDistinct(src).alias("_n"))
    sums = (
        rows.where(F.col("value").isNotNull())
        .groupBy("dimension", F.col("value").alias(dim))
        .agg(F.sum("pct").alias("_s"), F.sum(F.col("pct") * F.col("pct")).alias("_ss"))
    )
    joined = sums.join(F.broadcast(n_sources), "dimension")
    mean = F.col("_s") / F.col("_n")
    var = F.try_divide(
        F.greatest(F.lit(0.0), F.col("_ss") - F.col("_s") * F.col("_s") / F.col("_n")),
        (F.col("_n") - 1).cast("double"),
    )
    var = F.when(F.col("_n") > 1, var)
    return joined.select(
        dim,
        mean.alias("mean"),
        F.sqrt(var).alias("sd"),
        (mean + F.sqrt(var)).alias("sd_plus1"),
    )


def threshold_name(f: float) -> str:
    """Column name of a share threshold: 'over_' plus the number with '.' as '_'."""
    text = repr(float(f))
    if text.endswith(".0"):
        text = text[:-2]
    return "over_" + text.replace(".", "_")


def share_exceedance(
    profile: DataFrame, dim: str = "sub_event_type", thresholds: Sequence[float] = EXCEEDANCE_THRESHOLDS
) -> DataFrame:
    """Per value: how many sources have a share of at least each threshold; no volume bounds."""
    return (
        profile.where((F.col("dimension") == dim) & F.col("value").isNotNull())
        .groupBy(F.col("value").alias(dim))
        .agg(*[F.count_if(F.col("pct") >= F.lit(float(f))).alias(threshold_name(f)) for f in thresholds])
    )


def threshold_sweep(
    spark: SparkSession,
    profile: DataFrame,
    dims: Sequence[str] = ("country", "sub_event_type"),
    floors: Sequence[int] = SWEEP_FLOORS,
    steps: int = 100,
    start: float = 0.5,
    step: float = 0.005,
) -> DataFrame:
    """Distinct values still taggable at each share threshold and strict volume floor.

    Grid: ``pct_min = i * step + start`` in doubles for ``i = 0..steps``. A value counts
    in cell (floor, i) when some source with ``total > floor`` holds it at
    ``pct >= pct_min``. Each value's best share above each floor gives the largest
    ``i`` it passes; a histogram of those and a running sum from the top fill the
    grid, zeros included. No value is compared with every grid cell.
    """
    vals = profile.where(F.col("dimension").isin(list(dims)) & F.col("value").isNotNull())
    best = vals.groupBy("dimension", "value").agg(
        *[F.max(F.when(F.col("total") > f, F.col("pct"))).alias(f"_m{f}") for f in floors]
    )
    per_floor = best.select(
        "dimension",
        F.inline(F.array(*[F.struct(F.lit(f).alias("floor"), F.col(f"_m{f}").alias("m")) for f in floors])),
    ).where(F.col("m").isNotNull())

    def pct_at(i):
        return i.cast("double") * F.lit(float(step)) + F.lit(float(start))

    approx = F.floor((F.col("m") - F.lit(float(start))) / F.lit(float(step))).cast("int")
    # The exact largest i with pct_at(i) <= m is within one of the estimate.
    candidates = F.sequence(F.greatest(approx - 1, F.lit(0)), F.least(approx + 1, F.lit(steps)))
    top_i = F.array_max(F.filter(candidates, lambda i: pct_at(i) <= F.col("m")))
    passing = per_floor.where(F.col("m") >= F.lit(float(start))).select(
        "dimension", "floor", top_i.alias("i")
    ).where(F.col("i").isNotNull())
    hist = passing.groupBy("dimension", "floor", "i").agg(F.count(F.lit(1)).alias("_n"))
    grid = (
        spark.range(steps + 1)
        .select(F.col("id").cast("int").alias("i"), F.explode(F.array(*[F.lit(int(f)) for f in floors])).alias("floor"))
        .select(F.explode(F.array(*[F.lit(d) for d in dims])).alias("dimension"), "floor", "i")
    )
    filled = grid.join(hist, ["dimension", "floor", "i"], "left")
    running = Window.partitionBy("dimension", "floor").orderBy(F.desc("i")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return filled.select(
        "dimension",
        "floor",
        "i",
        pct_at(F.col("i")).alias("pct_min"),
        F.sum(F.coalesce(F.col("_n"), F.lit(0))).over(running).cast("long").alias("values"),
    )


def preset_tag_counts(
    spark: SparkSession, profile: DataFrame, presets: Mapping[str, Sequence[TagRule]] = PRESETS, src: str = SINGULAR_COL
) -> DataFrame:
    """Per preset and dimension: its bounds, sources with a tag and distinct values tagged."""
    rules = spark.createDataFrame(
        [
            (name, r.dim, int(r.total_min), int(r.total_max), float(r.pct_min))
            for name, rs in presets.items()
            for r in rs
        ],
        "preset string, dimension string, total_min int, total_max int, pct_min double",
    )
    # The rule table has one row per preset and dimension: a fixed, tiny build side.
    hits = (
        profile.where(F.col("value").isNotNull())
        .join(F.broadcast(rules), "dimension")
        .where(
            F.col("total").between(F.col("total_min"), F.col("total_max"))
            & (F.col("pct") >= F.col("pct_min"))
        )
        .groupBy("preset", "dimension")
        .agg(
            F.countDistinct(src).alias("tagged_sources"),
            F.countDistinct("value").alias("tagged_values"),
        )
    )
    return rules.join(hits, ["preset", "dimension"], "left").select(
        "preset",
        "dimension",
        "total_min",
        "total_max",
        "pct_min",
        F.coalesce("tagged_sources", F.lit(0)).alias("tagged_sources"),
        F.coalesce("tagged_values", F.lit(0)).alias("tagged_values"),
    )


def tagged_values(profile: DataFrame, tags: DataFrame, dims: Sequence[str] = ("country", "sub_event_type"), tagged: bool = True) -> DataFrame:
    """Distinct non-NULL values that some source is (or, with ``tagged=False``, no source is) tagged with.

    Values compare by their clean label, so two spellings that clean alike share a fate.
    """
    values = (
        profile.where(F.col("dimension").isin(list(dims)) & F.col("value").isNotNull())
        .select("dimension", "value")
        .distinct()
        .withColumn("_label", clean_label("value"))
    )
    labels = tags.select("dimension", clean_label("value").alias("_label")).distinct()
    how = "left_semi" if tagged else "left_anti"
    return values.join(labels, ["dimension", "_label"], how).select("dimension", "value")


def coverage_status(map_countries: DataFrame, profile: DataFrame, tags: DataFrame) -> DataFrame:
    """Each map country as 'tagged', 'untagged' (in the data, no tag) or 'absent'.

    The map's name is replaced by its data spelling when one is given; names then
    compare exactly with the data's countries.
    """
    present = profile.where((F.col("dimension") == "country") & F.col("value").isNotNull()).select(
        F.col("value").alias("_name")
    ).distinct()
    tagged = tags.where(F.col("dimension") == "country").select(F.col("value").alias("_name")).distinct()
    status = present.join(tagged.withColumn("_tagged", F.lit(True)), "_name", "left").select(
        "_name",
        F.when(F.col("_tagged"), F.lit("tagged")).otherwise(F.lit("untagged")).alias("_status"),
    )
    named = map_countries.select("map_name", F.coalesce("data_name", "map_name").alias("_name"))
    return named.join(status, "_name", "left").select(
        "map_name", F.coalesce("_status", F.lit("absent")).alias("status")
    )


def source_volume_histogram(totals: DataFrame, cutoff: int = 100, bins: int = 100) -> DataFrame:
    """Equal-width histograms of source totals: band 'under_<cutoff>' and band 'from_<cutoff>'.

    Within a band of least total ``lo`` and greatest ``hi``, ``w = (hi - lo) / bins`` and
    total ``t`` falls in bin ``min(bins, floor((t - lo) / w) + 1)``, or bin 1 when
    ``lo = hi``. Only non-empty bins appear.
    """
    banded = totals.withColumn(
        "band", F.when(F.col("total") < cutoff, F.lit(f"under_{cutoff}")).otherwise(F.lit(f"from_{cutoff}"))
    )
    # Two bands, so the bounds table has at most two rows.
    bounds = banded.groupBy("band").agg(F.min("total").alias("_lo"), F.max("total").alias("_hi"))
    w = (F.col("_hi") - F.col("_lo")).cast("double") / F.lit(float(bins))
    raw_bin = F.floor((F.col("total") - F.col("_lo")).cast("double") / w).cast("int") + 1
    bin_no = F.when(F.col("_lo") == F.col("_hi"), F.lit(1)).otherwise(F.least(F.lit(bins), raw_bin))
    return (
        banded.join(F.broadcast(bounds), "band")
        .select("band", bin_no.alias("bin"))
        .groupBy("band", "bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
