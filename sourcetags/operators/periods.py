"""Event dates over time: daily counts, the date span, and k-means time periods.

The periods come from a one-dimensional weighted k-means on the distinct event dates,
each weighted by its expanded rows. That equals clustering every expanded row by its
date, on a table bounded by the calendar (one row per day) instead of the data
volume. MLlib fits it; only the k centres reach the driver. Dates become days since
1970-01-01; k-means is unchanged by that shift and scale of the epoch-second axis.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sourcetags.schema import SINGULAR_COL


def daily_counts(expanded: DataFrame, date_col: str = "event_date") -> DataFrame:
    """Expanded rows per observed date; dates without rows are absent."""
    return expanded.groupBy(date_col).agg(F.count(F.lit(1)).alias("count"))


def source_daily_counts(expanded: DataFrame, src: str = SINGULAR_COL, date_col: str = "event_date") -> DataFrame:
    """Expanded rows per source and date: summed over sources it gives the daily counts,
    and with each date's period it gives the periods a source reports in."""
    return expanded.groupBy(src, date_col).agg(F.count(F.lit(1)).alias("count"))


def date_span(expanded: DataFrame, date_col: str = "event_date") -> DataFrame:
    """First and last date, number of distinct dates, and the calendar quarter ends between them."""
    span = expanded.agg(
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
        F.countDistinct(date_col).alias("n_dates"),
    )
    starts = F.sequence(
        F.trunc("first_date", "quarter"), F.trunc("last_date", "quarter"), F.expr("INTERVAL 3 MONTHS")
    )
    ends = F.transform(starts, lambda d: F.last_day(F.add_months(d, 2)))
    inside = F.filter(ends, lambda d: (d >= F.col("first_date")) & (d <= F.col("last_date")))
    return span.select(
        "first_date",
        "last_date",
        "n_dates",
        F.when(F.col("first_date").isNotNull(), inside).otherwise(F.array().cast("array<date>")).alias("quarter_ends"),
    )


@dataclass(frozen=True)
class PeriodModel:
    """Ascending cluster centres on the day axis; period ``i`` (1-based) is the i-th centre."""

    centres: tuple[float, ...]
    cost: float

    def period(self, date_col: str | Column = "event_date") -> Column:
        """The period of a date: 1 plus the number of centre midpoints it lies beyond."""
        day = F.unix_date(F.col(date_col) if isinstance(date_col, str) else date_col).cast("double")
        out = F.lit(1)
        for a, b in zip(self.centres, self.centres[1:]):
            out = out + F.when(day > F.lit((a + b) / 2.0), 1).otherwise(0)
        return out.cast("int")


def fit_periods(
    daily: DataFrame,
    k: int = 4,
    n_init: int = 10,
    max_iter: int = 100,
    seed: int = 0,
    init_mode: str = "k-means||",
    date_col: str = "event_date",
    weight_col: str = "count",
) -> PeriodModel:
    """Weighted 1-D k-means on daily counts; the best of ``n_init`` seeded starts by training cost."""
    points = daily.select(
        F.unix_date(date_col).cast("double").alias("day"), F.col(weight_col).cast("double").alias("w")
    )
    # The days are shuffled into one partition: merging those of `daily` would also count all its rows in one task.
    # They keep their order, on which the starts depend.
    one = points.withColumn("place", F.monotonically_increasing_id()).repartition(1).sortWithinPartitions("place")
    vectors = VectorAssembler(inputCols=["day"], outputCol="features").transform(one).cache()
    # Fill the cache before the starts run side by side, so that they share one copy.
    vectors.count()

    def fit(i: int) -> tuple[float, list[float]]:
        km = KMeans(k=k, maxIter=max_iter, seed=seed + i, initMode=init_mode, weightCol="w", tol=1e-9)
        model = km.fit(vectors)
        return model.summary.trainingCost, sorted(float(c[0]) for c in model.clusterCenters())

    # Each fit is a chain of small jobs; the starts are independent, so they run as
    # concurrent jobs on the same session and the lowest cost wins (ties: lower seed).
    try:
        with ThreadPoolExecutor(max_workers=max(1, min(n_init, 8))) as pool:
            results = list(pool.map(fit, range(n_init)))
    finally:
        vectors.unpersist()
    cost, centres = min(results, key=lambda r: r[0])
    return PeriodModel(tuple(centres), float(cost))


def label_periods(df: DataFrame, model: PeriodModel, date_col: str = "event_date") -> DataFrame:
    """Add ``time_period`` to every row by its date."""
    return df.withColumn("time_period", model.period(date_col))


def source_periods(expanded: DataFrame, model: PeriodModel, src: str = SINGULAR_COL, date_col: str = "event_date") -> DataFrame:
    """Distinct (source, time_period) pairs among the expanded rows."""
    return expanded.select(src, model.period(date_col).alias("time_period")).distinct()
