"""How well tags work: searches through tagged sources, rules compared, tags judged on later events."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sourcetags.operators.expand import expand_sources
from sourcetags.operators.profile import profile_from_counts, value_counts_long
from sourcetags.operators.tagging import DEFAULT_RULES, TagRule, majority_tags
from sourcetags.schema import PROFILE_DIMS, SINGULAR_COL
from sourcetags.session import saved

# Rules that one BIGINT column tells apart.
WORD_BITS = 63


def own_value(dims: Sequence[str] = PROFILE_DIMS) -> Column:
    """The event's value in the column that ``dimension`` names."""
    return F.coalesce(*[F.when(F.col("dimension") == d, F.col(d)) for d in dims])


def _event_values(events: DataFrame, dims: Sequence[str]) -> DataFrame:
    """``dimension, value, events`` of all non-NULL values."""
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dims])
    return events.select(F.inline(pairs)).filter("value is not null").groupBy("dimension", "value").agg(F.count("*").alias("events"))


def search_quality(events: DataFrame, tags: DataFrame, dims: Sequence[str] = PROFILE_DIMS) -> DataFrame:
    """What a search for each tagged value finds: ``events`` with the value, those ``found``, the
    ``noise`` that comes along, ``recall`` and ``precision``.

    ``events`` has one row per ``data_id``; ``tags`` are those of
    :func:`~sourcetags.operators.tagging.majority_tags`. A search returns every event that cites a source
    tagged with the value. Only tagged sources are looked at, and their number of events is
    bounded by the rules, so a source that a third of all events cite adds nothing to the join.
    """
    tags = tags.select("dimension", SINGULAR_COL, "value")
    returned = (
        expand_sources(events).select("data_id", SINGULAR_COL, *dims).join(tags, SINGULAR_COL)
        .select("data_id", "dimension", "value", own_value(dims).alias("own")).distinct()
    )
    same = F.col("own").eqNullSafe(F.col("value"))
    hits = returned.groupBy("dimension", "value").agg(F.count_if(same).alias("found"), F.count_if(~same).alias("noise"))
    found, noise, n = (F.coalesce(c, F.lit(0)) for c in ("found", "noise", "events"))
    return tags.select("dimension", "value").distinct().join(hits, ["dimension", "value"], "left").join(
        _event_values(events, dims), ["dimension", "value"], "left"
    ).select(
        "dimension", "value", n.alias("events"), found.alias("found"), noise.alias("noise"),
        F.try_divide(found, n).alias("recall"), F.try_divide(found, found + noise).alias("precision"),
    )


def compare_rules(events: DataFrame, profile: DataFrame, rules: Sequence[TagRule]) -> DataFrame:
    """:func:`search_quality` summed over all values, for each of many rules at once, ranked by F1.

    A row per rule: its bounds, ``tagged_sources``, ``events`` with a value, ``found``, ``noise``, ``f1`` and
    ``f1_rank`` within its dimension. Each profile row says in one bit per rule whether it earns a tag;
    the bits of an event's sources are joined by OR, and equal patterns are counted together. So
    the events are read once, not once per rule.
    """
    spark, dims = profile.sparkSession, list(dict.fromkeys(r.dim for r in rules))
    words = [f"_w{k}" for k in range(math.ceil(len(rules) / WORD_BITS))]

    def bits(word: int) -> Column:
        own = F.array(*[
            F.struct(F.lit(r.dim).alias("dim"), F.lit(r.total_min).alias("low"), F.lit(r.total_max).alias("high"), F.lit(float(r.pct_min)).alias("share"), F.lit(1 << k).cast("bigint").alias("bit"))
            for k, r in enumerate(rules[word * WORD_BITS : (word + 1) * WORD_BITS])
        ])
        earned = F.filter(own, lambda r: (F.col("dimension") == r.dim) & F.col("total").between(r.low, r.high) & (F.col("pct") >= r.share))
        return F.when(F.col("value").isNotNull(), F.aggregate(earned, F.lit(0).cast("bigint"), lambda found, r: found + r.bit)).otherwise(0)

    any_rule = F.greatest(*words, F.lit(0)) > 0
    tags = saved(profile.select("dimension", SINGULAR_COL, "value", *[bits(k).alias(w) for k, w in enumerate(words)]).filter(any_rule))
    table = spark.createDataFrame(
        [(k, r.dim, r.total_min, r.total_max, float(r.pct_min)) for k, r in enumerate(rules)],
        "rule int, dimension string, total_min int, total_max int, pct_min double")

    def by_rule(patterns: DataFrame, *counts: str) -> DataFrame:
        """Sums of ``counts`` over the patterns that have a rule's bit."""
        word = F.element_at(F.array(*words), (F.floor(F.col("rule") / WORD_BITS) + 1).cast("int"))
        every = patterns.withColumn("rule", F.explode(F.sequence(F.lit(0), F.lit(len(rules) - 1))))
        return every.filter(F.getbit(word, F.col("rule") % WORD_BITS) == 1).groupBy("rule").agg(*[F.sum(c).alias(c) for c in counts])

    joined = [F.bit_or(w).alias(w) for w in words]
    sources = tags.groupBy("dimension", SINGULAR_COL).agg(*joined).groupBy(*words).agg(F.count("*").alias("tagged_sources"))
    returned = (
        expand_sources(events).select("data_id", SINGULAR_COL, *dims).join(tags, SINGULAR_COL)
        .groupBy("data_id", "dimension", "value").agg(*joined, F.first(own_value(dims)).alias("own"))
    )
    same = F.col("own").eqNullSafe(F.col("value"))
    hits = returned.groupBy(*words).agg(F.count_if(same).alias("found"), F.count_if(~same).alias("noise"))
    totals = _event_values(events, dims).groupBy("dimension").agg(F.sum("events").alias("events"))
    counts = table.join(by_rule(sources, "tagged_sources"), "rule", "left").join(by_rule(hits, "found", "noise"), "rule", "left").join(totals, "dimension", "left").fillna(
        0, ["tagged_sources", "found", "noise", "events"])
    f1 = F.try_divide(2 * F.col("found"), F.col("found") + F.col("noise") + F.col("events"))
    rank = F.rank().over(Window.partitionBy("dimension").orderBy(F.desc_nulls_last("f1")))
    return counts.withColumn("f1", f1).select(
        "dimension", "total_min", "total_max", "pct_min", "tagged_sources", "events", "found", "noise", "f1",
        F.when(F.col("f1").isNotNull(), rank.cast("bigint")).alias("f1_rank"))


def backtest_tags(events: DataFrame, start: str, rules: Sequence[TagRule] = DEFAULT_RULES) -> DataFrame:
    """Tags earned before the day ``start``, held against the events from then on.

    A row per tag: its share ``pct`` before, the source's expanded rows since (``later_total``), those with
    the tagged value, their share, and whether that still reaches the rule's. Both are NULL for a
    source that isn't cited any more. One scan counts both periods.
    """
    dims = list(dict.fromkeys(r.dim for r in rules))
    later = (F.col("event_date") >= F.lit(start).cast("date")).alias("_later")
    counts = saved(value_counts_long(expand_sources(events).select("*", later), dims, by=("_later",)))
    tags = majority_tags(profile_from_counts(counts.filter("not _later").drop("_later"), dims[0]), rules)
    since = counts.filter("_later").join(tags.select("dimension", SINGULAR_COL, F.col("value").alias("_tagged")), ["dimension", SINGULAR_COL]).groupBy(
        "dimension", SINGULAR_COL, "_tagged").agg(F.sum("cnt").alias("later_total"), F.sum(F.when(F.col("value") == F.col("_tagged"), F.col("cnt")).otherwise(0)).alias("later_cnt"))
    share = F.try_divide("later_cnt", "later_total")
    holds = F.coalesce(*[F.when(F.col("dimension") == r.dim, share >= F.lit(float(r.pct_min))) for r in rules])
    return tags.withColumn("_tagged", F.col("value")).join(since, ["dimension", SINGULAR_COL, "_tagged"], "left").fillna(0, ["later_total", "later_cnt"]).select(
        "dimension", SINGULAR_COL, "value", "pct", "later_total", "later_cnt", share.alias("later_pct"), holds.alias("holds"))
