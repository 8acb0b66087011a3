"""Exact substring search between two large sets of strings, as an equi-join.

Finding which needles (names, phrases) occur in which texts is naively a product
of the two sets. Here each needle is keyed by one of its ``k``-character pieces
and every text emits its ``k``-character substring at each position; the join on
that key yields candidates, and each candidate is checked in full at the position
its key implies. A needle shorter than ``k`` is its own key, and texts then also
emit their substrings of exactly those short lengths. Work grows with the total
text length and the number of true candidates, not with texts x needles.

The piece a needle is keyed by is the one the fewest needles share (ties: the
earliest), so a common stretch such as 'the ' does not gather many needles under
one key and blow up the candidates of every text that contains it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keyed_needles(needles: DataFrame, col: str, k: int = 4) -> DataFrame:
    """``needles`` plus ``_len`` (length of ``col``), ``_key`` (the join piece) and ``_off`` (its 0-based offset).

    ``needles`` should hold each needle once; its rows are grouped by all columns.
    """
    cols = [*needles.columns, "_len"]
    with_len = needles.withColumn("_len", F.length(col))
    pieces = with_len.where(F.col("_len") >= k).select(
        *cols,
        F.posexplode(
            F.transform(F.sequence(F.lit(1), F.col("_len") - (k - 1)), lambda p: F.substring(col, p, k))
        ).alias("_off", "_key"),
    )
    shared_by = pieces.groupBy("_key").agg(F.count(F.lit(1)).alias("_shared"))
    rarest = (
        pieces.join(shared_by, "_key")
        .groupBy(*cols)
        .agg(F.min_by(F.struct("_key", "_off"), F.struct("_shared", "_off", "_key")).alias("_pick"))
        .select(*cols, "_pick._key", "_pick._off")
    )
    short = with_len.where(F.col("_len") < k).select(*cols, F.col(col).alias("_key"), F.lit(0).alias("_off"))
    return rarest.unionByName(short)


# Largest needle set (rows, text bytes) that is broadcast to the texts instead of
# shuffling every text position to meet it.
MAX_BROADCAST_NEEDLES = 2_000_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


@dataclass(frozen=True)
class NeedleStats:
    """What one small job learns about the needles before the join is planned."""

    lengths: list[int]
    longest: int
    count: int
    text_bytes: int

    @property
    def broadcastable(self) -> bool:
        return self.count <= MAX_BROADCAST_NEEDLES and self.text_bytes <= MAX_BROADCAST_BYTES


def needle_stats(needles: DataFrame, col: str, k: int = 4) -> NeedleStats:
    """``k`` and the needle lengths below ``k`` that occur, the longest length, the number of needles and their text bytes.

    One aggregation over the needles' lengths (not their keying); the set of short
    lengths has at most ``k - 1`` members.
    """
    n = F.length(col)
    row = needles.agg(
        F.count(F.lit(1)).alias("count"),
        F.coalesce(F.sum(F.octet_length(col)), F.lit(0)).alias("text_bytes"),
        F.collect_set(F.when(n < k, n)).alias("short"),
        F.coalesce(F.max(n), F.lit(0)).alias("longest"),
    ).first()
    return NeedleStats([k, *sorted(row["short"])], int(row["longest"]), int(row["count"]), int(row["text_bytes"]))


def text_pieces(texts: DataFrame, col: str, stats: NeedleStats) -> DataFrame:
    """The substrings of ``stats.lengths`` at every position of each text: ``pos`` and ``_key``.

    Instead of the text, each row carries ``_near``, the part of it that any needle through
    this position can reach with a character on each side, where that starts (``_from``), and
    the text's length (``_size``). So rows stay as short as the needles, however long the text.
    """
    others = [c for c in texts.columns if c != col]
    start = F.greatest(F.lit(1), F.col("pos") - stats.longest)
    return (
        texts.where(F.length(col) > 0)
        .select("*", F.explode(F.sequence(F.lit(1), F.length(col))).alias("pos"))
        .select(
            *others, "pos", F.length(col).alias("_size"), start.alias("_from"),
            F.substring(F.col(col), start, F.col("pos") + stats.longest - start + 1).alias("_near"),
            F.explode(F.transform(
                F.filter(F.array(*[F.lit(n) for n in stats.lengths]), lambda n: F.col("pos") + n - 1 <= F.length(col)),
                lambda n: F.substring(F.col(col), F.col("pos"), n),
            )).alias("_key"),
        )
    )


def near(offset: Column | int, length: Column | int) -> Column:
    """``length`` characters of the text from ``offset`` after the start of a found needle ('' outside)."""
    at = F.col("start") + offset
    return F.when(at >= F.col("_from"), F.substring(F.col("_near"), at - F.col("_from") + 1, F.lit(length) if isinstance(length, int) else length)).otherwise("")


def find_all(texts: DataFrame, text_col: str, keyed: DataFrame, needle_col: str, stats: NeedleStats) -> DataFrame:
    """Every (text row, needle, start) where the needle occurs in the text.

    Columns: those of both sides but the text, its length ``_size``, the 1-based ``start``, and
    what :func:`near` reads. The needles are the build side. When :class:`NeedleStats` shows
    them within the broadcast bounds they are broadcast, so the exploded text positions are
    never shuffled; otherwise both sides are shuffled by key into a hash join built on them.
    """
    build = F.broadcast(keyed) if stats.broadcastable else keyed.hint("shuffle_hash")
    found = text_pieces(texts, text_col, stats).join(build, "_key").withColumn("start", F.col("pos") - F.col("_off"))
    return found.where((F.col("start") >= 1) & (near(0, F.col("_len")) == F.col(needle_col)))
