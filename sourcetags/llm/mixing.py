"""Mixes sources of documents to target weights by whole copies and a sample of whole documents.

1. Each source's share of all words follows its weight, up to a number of repeats; what a source
   can't take is shared again among the others.
2. A document is due a number of copies. Its whole part is certain; the rest is the probability
   of one more copy.
3. Pareto order sampling settles the rest. A document's rank is its random odds divided by its
   inclusion odds, and the lowest ranks are taken until the source has its words. So the size of
   the sample is fixed, though each document has its own probability.

The outcome is a small table with one row per source, and whether a document is in the mix depends
on that row and the document alone. The texts are never shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sourcetags.llm.numbering import in_parts, number_within
from sourcetags.llm.words import SPACE, byte_slices
from sourcetags.session import saved

MAX_COPIES = 3
# Documents of a source that are put in order at a time, in sources of up to a million.
ORDERED = 1024
# Per-source tables up to this size are sent to every task, so that a source's rows stay where they are.
SMALL_BYTES = 16 << 20
CUT = "struct<last:double,extra:array<double>>"


def count_words(texts: pa.Array) -> pa.Array:
    """Runs of characters other than ASCII white space; null has none."""
    counts = [np.zeros(0, np.int64)]
    for _, _, data, offsets in byte_slices(texts):
        starts = ~SPACE[data]
        first = offsets[:-1][offsets[:-1] < len(data)]
        at_start = starts[first]
        starts[1:] &= SPACE[data[:-1]]
        starts[first] = at_start
        before = np.concatenate([[0], np.cumsum(starts)])
        counts.append(np.diff(before[offsets]))
    return pa.array(np.concatenate(counts), pa.int64())


def small(table: DataFrame, row_bytes: Column) -> DataFrame:
    """``table``, to be broadcast in joins if its rows come to :data:`SMALL_BYTES` at most. A larger one is
    shuffled, where adaptive execution splits the rows of a large source."""
    return F.broadcast(table) if (table.agg(F.sum(row_bytes)).first()[0] or 0) <= SMALL_BYTES else table


def levels(rows: DataFrame, group: str) -> DataFrame:
    """``(group, level)``: the factor by which the weights of a group, none above its own limit,
    come to the group's total.

    ``rows`` has ``group``, ``weight``, ``limit`` and ``total``, saved. A row at its limit leaves
    the rest to the others, which may lift these to theirs, so this repeats until no more get there.
    """
    found, n_full = rows.groupBy(group).agg(F.coalesce(F.try_divide(F.max("total"), F.sum("weight")), F.lit(0.0)).alias("level")), 0
    while True:
        full = F.col("level") * F.col("weight") > F.col("limit")
        left = F.max("total") - F.sum(F.when(full, F.col("limit")).otherwise(0.0))
        found = saved(
            rows.join(found, group).groupBy(group)
            .agg(F.coalesce(F.try_divide(left, F.sum(F.when(~full, F.col("weight")))), F.max("level")).alias("level"), F.count_if(full).alias("full"))
        )
        before, n_full = n_full, found.agg(F.sum("full")).first()[0] or 0
        if n_full == before:
            return found.select(group, "level")


def source_targets(sizes: DataFrame, weight: Column, max_copies: int = MAX_COPIES) -> DataFrame:
    """Adds ``source_no`` and ``target``, the words that each source gives to the mix.

    ``sizes`` has one row per ``source`` with its ``source_size`` and any others. ``weight`` may use these and
    ``source_no``, the source's place by code point from 0, null last.
    """
    numbered = number_within(in_parts(sizes.orderBy(F.asc_nulls_last("source")).withColumn("all", F.lit(0))), "all", "source_no")
    rows = numbered.select(*sizes.columns, "source_no", "all", weight.cast("double").alias("weight"), (F.col("source_size") * float(max_copies)).alias("limit"))
    rows = saved(rows.join(rows.groupBy("all").agg(F.sum("source_size").cast("double").alias("total")), "all"))
    return rows.join(levels(rows, "all"), "all").select(
        *sizes.columns, "source_no", F.least("limit", F.col("level") * F.col("weight")).alias("target"))


def cut_order(order: list[dict], room: float) -> dict:
    """Where to cut documents in order of their ``rank`` so that their ``size`` comes to ``room``.

    All up to rank ``last`` are in. From the first one that doesn't fit, ``extra`` names those
    that do, and one more if that comes nearer.
    """
    order = sorted(order, key=lambda d: d["rank"])
    last, extra, left, gapless = float(np.nextafter(order[0]["rank"], -1)), [], [], True
    for doc in order:
        if doc["size"] <= room:
            room -= doc["size"]
            if gapless:
                last = doc["rank"]
            else:
                extra.append(doc["rank"])
        else:
            gapless = False
            left.append((doc["size"], doc["rank"]))
    if left and min(left)[0] < 2 * room:
        extra.append(min(left)[1])
    return {"last": last, "extra": extra}


def _cuts(order: pa.Array, room: pa.Array) -> pa.Array:
    return pa.array([cut_order(o, r) for o, r in zip(order.to_pylist(), room.to_pylist(), strict=True)],
                    pa.struct([("last", pa.float64()), ("extra", pa.list_(pa.float64()))]))


def _unit(*columns: str) -> Column:
    """A fixed random number between 0 and 1 for the values of ``columns``."""
    return (F.shiftrightunsigned(F.xxhash64(*columns, F.lit("mix")), 12) + 0.5) / float(1 << 52)


def mix_sources(docs: DataFrame, weight: Column, preference: Column | None = None, max_copies: int = MAX_COPIES) -> DataFrame:
    """How often each row of ``docs`` (``doc_id``, ``source``, ``text``) stands in the mix.

    Returns ``doc_id``, ``size`` in words, ``source``, ``source_size``, ``target`` and ``copies``, at
    most ``max_copies``. ``weight`` is that of a source (see :func:`source_targets`); ``preference``
    makes some documents of a source likelier than others.

    A source's words differ from its target by at most half of its shortest document left out. Null is a source of its own; a null or blank text has no words and is taken as
    often as others. Rows with equal id and text are taken or left together. Running again gives the
    same mix.
    """
    liked = F.lit(1.0) if preference is None else preference.cast("double")
    rows = saved(docs.select("doc_id", "source", F.arrow_udf(count_words, "bigint")("text").alias("size"), _unit("doc_id", "text").alias("random"), liked.alias("liked")))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    sources = saved(source_targets(sizes, weight, max_copies))
    same = rows["source"].eqNullSafe(sources["source"])
    due = rows.join(small(sources, F.coalesce(F.octet_length("source"), F.lit(0)) + 64), same).drop(sources["source"])
    if preference is None:
        expected = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(1.0))
    else:
        weights = saved(due.select("source_no", (F.col("size") * F.col("liked")).alias("weight"), (F.col("size") * float(max_copies)).alias("limit"), F.col("target").alias("total")))
        due, expected = due.join(levels(weights, "source_no"), "source_no"), F.col("level") * F.col("liked")
    due = due.withColumn("due", F.least(F.lit(float(max_copies)), expected))
    due = due.withColumn("whole", F.floor("due")).withColumn("chance", F.col("due") - F.col("whole"))
    # Random odds over inclusion odds, as a share of one: below a half, a document is likely in.
    random, chance = F.col("random") * (1 - F.col("chance")), F.col("chance") * (1 - F.col("random"))
    due = due.withColumn("rank", F.when(F.col("chance") > 0, random / (random + chance)))

    # The place to cut each source's order: first among ranges of ranks, then inside one of them.
    ranked = due.withColumn("ranges", F.ceil(F.least(F.col("docs") / ORDERED, F.sqrt("docs")))).withColumn("range", F.when(F.col("rank").isNotNull(), F.least(F.floor(F.col("rank") * F.col("ranges")), F.col("ranges") - 1)))
    words = ranked.groupBy("source_no", "range").agg(
        F.max("target").alias("target"), F.sum(F.col("whole") * F.col("size")).alias("whole"), F.sum(F.when(F.col("rank").isNotNull(), F.col("size"))).alias("size"))
    by_source = Window.partitionBy("source_no")
    up_to = by_source.orderBy(F.asc_nulls_first("range")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    room = F.col("target") - F.sum("whole").over(by_source) - F.coalesce(F.sum("size").over(up_to), F.lit(0)) + F.coalesce("size", F.lit(0))
    cut_range = saved(
        words.select("source_no", "range", room.alias("room"), F.coalesce("size", F.lit(0)).alias("size"))
        .filter("range is not null").groupBy("source_no")
        # The first range that doesn't fit whole; if all do, the last.
        .agg(F.coalesce(F.min(F.when(F.col("size") > F.col("room"), F.struct("range", "room"))), F.max(F.struct("range", "room"))).alias("c")).select("source_no", "c.*")
    )
    cuts = saved(
        ranked.select("source_no", "range", "rank", "size").join(small(cut_range, F.lit(32)), ["source_no", "range"])
        .groupBy("source_no", "range", "room", "rank").agg(F.sum("size").alias("size"))
        .groupBy("source_no", "range", "room").agg(F.collect_list(F.struct("rank", "size")).alias("order"))
        .select("source_no", F.arrow_udf(_cuts, CUT)("order", "room").alias("cut"))
    )
    drawn = (F.col("rank") <= F.col("cut.last")) | F.array_contains("cut.extra", F.col("rank"))
    return due.join(small(cuts, 8 * F.size("cut.extra") + 32), "source_no", "left").select(
        "doc_id", "size", "source", "source_size", "target", (F.col("whole") + F.coalesce(drawn, F.lit(False)).cast("int")).cast("int").alias("copies"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents mixed so that their sources weigh 1, 2, 3, 1, 2, 3... in order of name.

    One row per document: its words, those of its source, the source's target, and the words
    that the mix takes from it, repeats counted.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    mix = mix_sources(docs.select("doc_id", "source", "text"), 1 + F.col("source_no") % 3)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
