"""What each source is like: when it was last used, how reliable it is, what it writes about, how it is spelt."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sourcetags.functions.columns import UNICODE_SPACE, source_pieces
from sourcetags.operators.expand import expand_sources
from sourcetags.schema import SINGULAR_COL, SOURCE_COL


def last_use(events: DataFrame) -> DataFrame:
    """For every event and source it cites: the last earlier day on which the source was used, the days
    since then, and the source's rank by use among events of this type.

    ``events`` has one row per ``data_id``, saved, as it is read twice. Events of the same day don't count as
    earlier. All lookups are made once per source, type and day, so a source that a third of
    all events cite is a few thousand rows, and the join back spreads it over its days.
    """
    cited = expand_sources(events.select("data_id", "event_date", "event_type", SOURCE_COL)).drop(SOURCE_COL)
    uses = cited.groupBy(SINGULAR_COL, "event_type", "event_date").agg(F.count("*").alias("n"))
    days = uses.select(SINGULAR_COL, "event_date").distinct().withColumn(
        "last_used", F.lag("event_date").over(Window.partitionBy(SINGULAR_COL).orderBy("event_date")))
    totals = uses.groupBy(SINGULAR_COL, "event_type").agg(F.sum("n").alias("total"))
    # Sources with equally many events share a rank, so ranks are counted over the distinct totals.
    more = Window.partitionBy("event_type").orderBy(F.desc("total")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = totals.groupBy("event_type", "total").agg(F.count("*").alias("sources")).select(
        "event_type", "total", (1 + F.coalesce(F.sum("sources").over(more), F.lit(0))).alias("event_type_rank"))
    known = uses.drop("n").join(days, [SINGULAR_COL, "event_date"]).join(totals.join(ranks, ["event_type", "total"]), [SINGULAR_COL, "event_type"])
    return cited.join(known, [SINGULAR_COL, "event_type", "event_date"]).select(
        "data_id", SINGULAR_COL, "event_date", "event_type", "last_used", F.datediff("event_date", "last_used").alias("days_since"), "event_type_rank")


def event_history(versions: DataFrame, key: str = "data_id", version: str = "timestamp") -> DataFrame:
    """One row per event: the latest version's ``source`` and ``event_date``, when it was ``first_recorded``, and
    whether it was ``corrected``, that is, any version differs in more than source and time."""
    fields = F.to_json(F.struct(*[c for c in versions.columns if c not in (SOURCE_COL, version)]), {"ignoreNullFields": "false"})
    return versions.withColumn("_digest", F.sha2(fields, 256)).groupBy(key).agg(
        F.max_by(F.struct(SOURCE_COL, "event_date"), version).alias("_last"), F.min(version).alias("first_recorded"),
        (F.min("_digest") != F.max("_digest")).alias("corrected"),
    ).select(key, "_last.*", "first_recorded", "corrected")


def quality(history: DataFrame) -> DataFrame:
    """How often other sources confirm a source's events, how often these are corrected, and the median
    number of days until they are recorded, from :func:`event_history`."""
    others = F.size(F.array_remove(source_pieces(SOURCE_COL), "")) - F.when(F.col(SINGULAR_COL) != "", 1).otherwise(0)
    delay = F.datediff(F.timestamp_seconds("first_recorded").cast("date"), "event_date")
    sums = expand_sources(history).groupBy(SINGULAR_COL).agg(
        F.count("*").alias("events"), F.count_if(others > 0).alias("confirmed"), F.count_if("corrected").alias("corrected"), F.median(delay).alias("median_delay"))
    return sums.select(
        SINGULAR_COL, "events", "confirmed", "corrected", (F.col("confirmed") / F.col("events")).alias("confirmed_share"),
        (F.col("corrected") / F.col("events")).alias("corrected_share"), "median_delay")


def key_terms(events: DataFrame, count: int = 10) -> DataFrame:
    """The ``count`` terms that set a source's events apart from all events.

    ``events`` has one row per event with ``source`` and ``terms``, distinct and saved. A term's ``surplus`` is the
    number of the source's events that have it beyond what an average source would have; whole
    numbers are compared, so equal surpluses tie exactly, and the smaller term comes first.
    """
    n_events = events.count()
    cited = expand_sources(events)
    pairs = cited.select(SINGULAR_COL, F.explode("terms").alias("term")).groupBy(SINGULAR_COL, "term").agg(F.count("*").alias("events"))
    by_source = cited.groupBy(SINGULAR_COL).agg(F.count("*").alias("_source"))
    by_term = events.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("_term"))
    more = F.col("events") * F.lit(n_events) - F.col("_source") * F.col("_term")
    rank = F.row_number().over(Window.partitionBy(SINGULAR_COL).orderBy(F.desc("_more"), "term"))
    return pairs.join(by_source, SINGULAR_COL).join(by_term, "term").withColumn("_more", more).filter("_more > 0").withColumn("rank", rank).filter(
        F.col("rank") <= count).select(SINGULAR_COL, "rank", "term", "events", (F.col("_more") / F.lit(n_events)).alias("surplus"))


def name_key(name: str | Column) -> Column:
    """What spellings of one source have in common: lower case, no white space."""
    return F.regexp_replace(F.lower(name), UNICODE_SPACE, "")


def expand_names(events: DataFrame) -> DataFrame:
    """One row per event row and distinct source, whatever its spellings there, as ``name_key``."""
    keys = F.array_distinct(F.transform(source_pieces(SOURCE_COL), name_key))
    return events.where(F.col(SOURCE_COL).isNotNull()).withColumn("name_key", F.explode(keys))


def source_names(events: DataFrame) -> DataFrame:
    """The name that stands for each spelling of a source: the spelling used most, then the smaller.

    ``uses`` counts the spelling itself, ``name_uses`` the event rows that cite the source in any.
    """
    uses = expand_sources(events.select(SOURCE_COL)).groupBy(SINGULAR_COL).agg(F.count("*").alias("uses")).withColumn("name_key", name_key(SINGULAR_COL))
    names = uses.groupBy("name_key").agg(F.min_by(SINGULAR_COL, F.struct(-F.col("uses"), SINGULAR_COL)).alias("name"))
    rows = expand_names(events.select(SOURCE_COL)).groupBy("name_key").agg(F.count("*").alias("name_uses"))
    return uses.join(names, "name_key").join(rows, "name_key").select(SINGULAR_COL, "name", "uses", "name_uses")


def merge_names(events: DataFrame, names: DataFrame) -> DataFrame:
    """``events`` expanded to one row per source under its merged name, from :func:`source_names`."""
    names = names.select(name_key(SINGULAR_COL).alias("name_key"), F.col("name").alias(SINGULAR_COL)).distinct()
    return expand_names(events).join(names, "name_key").drop("name_key")
