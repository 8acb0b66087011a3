"""Filters, searches and lookups over the event table, as an analyst uses them."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sourcetags.functions.columns import source_pieces
from sourcetags.schema import SINGULAR_COL, SOURCE_COL


def _date(d: str | _dt.date) -> F.Column:
    return F.lit(str(d)).cast("date")


def filter_events(
    events: DataFrame,
    region_codes: DataFrame | None = None,
    region_code: int | None = None,
    region: str | None = None,
    date_min: str | None = None,
    date_max: str | None = None,
    contains: Mapping[str, str] | None = None,
    equals: Mapping[str, object] | None = None,
    limit: int | None = None,
) -> DataFrame:
    """AND of optional predicates, as the event API applies them.

    ``region_code`` is resolved through ``region_codes`` (``region_code, region_name``)
    and compared with ``region`` ignoring case; ``region`` alone compares a name the
    same way. Dates are inclusive bounds. ``contains`` maps a column to a literal
    substring matched ignoring case ('%' and '_' are plain characters); ``equals``
    maps a column to a value. A NULL in a tested column fails. ``limit`` caps the
    rows returned when given.
    """
    out = events
    if region_code is not None:
        if region_codes is None:
            raise ValueError("region_code needs the region_codes table")
        # region_code is the lookup's key, so this side holds at most one row.
        wanted = region_codes.where(F.col("region_code") == F.lit(region_code)).select(
            F.lower("region_name").alias("_region_name")
        )
        out = out.join(F.broadcast(wanted), F.lower(out["region"]) == F.col("_region_name"), "left_semi")
    if region is not None:
        out = out.where(F.lower("region") == F.lit(region.lower()))
    if date_min:
        out = out.where(F.col("event_date") >= _date(date_min))
    if date_max:
        out = out.where(F.col("event_date") <= _date(date_max))
    for col, text in (contains or {}).items():
        out = out.where(F.lower(F.col(col)).contains(F.lit(text.lower())))
    for col, value in (equals or {}).items():
        out = out.where(F.col(col) == F.lit(value))
    if limit is not None:
        out = out.limit(limit)
    return out


def search_events(
    events: DataFrame,
    column: str,
    pattern: str,
    after: str | None = None,
    before: str | None = None,
    on: str | None = None,
) -> DataFrame:
    """Rows whose ``column`` matches a case-sensitive regular expression anywhere.

    Optionally on one date, or strictly after ``after`` and strictly before ``before``.
    """
    out = events.where(F.col(column).rlike(pattern))
    if on:
        out = out.where(F.col("event_date") == _date(on))
    if after:
        out = out.where(F.col("event_date") > _date(after))
    if before:
        out = out.where(F.col("event_date") < _date(before))
    return out


def lookup_events(events: DataFrame, ids: DataFrame, columns: Sequence[str], id_col: str = "data_id") -> DataFrame:
    """Chosen columns of every row whose id is in ``ids`` (a one-column table of ids)."""
    wanted = ids.select(F.col(ids.columns[0]).alias(id_col)).distinct()
    return events.join(wanted, id_col, "left_semi").select(*columns)


def sample_excluding(
    events: DataFrame, columns: Sequence[str], exclude: Mapping[str, str], n: int = 5, order: Sequence[str] | None = None
) -> DataFrame:
    """The first ``n`` distinct projected rows having none of the excluded values.

    ``<>`` drops NULLs too. Rows are sorted by ``order`` (by default all columns as listed),
    ascending, NULLs first, strings by code point, and numbered ``row_no`` from 1.
    """
    out = events.select(*columns).distinct()
    for col, value in exclude.items():
        out = out.where(F.col(col) != F.lit(value))
    order = [F.asc_nulls_first(c) for c in order or columns]
    top = out.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("row_no"), *columns)


def search_source_names(events: DataFrame, text: str, source_col: str = SOURCE_COL) -> DataFrame:
    """Distinct stripped source names containing ``text`` (case-sensitive, literal)."""
    return (
        events.where(F.col(source_col).contains(text))
        .select(F.explode(source_pieces(source_col)).alias(SINGULAR_COL))
        .where(F.col(SINGULAR_COL).contains(text))
        .distinct()
    )


def keyword_examples(
    events: DataFrame,
    keywords: Sequence[str],
    columns: Sequence[str] = ("data_id", "event_date", "sub_event_type", "notes"),
    text_col: str = "notes",
    order: Sequence[str] = ("data_id", "timestamp"),
) -> DataFrame:
    """For each keyword, the first row (by ``order``) whose text contains it, case-sensitive.

    One pass: each row lists the keywords it contains and the per-keyword minimum is
    a partial aggregation, so even a keyword found in most rows costs one small row
    per partition at the shuffle.
    """
    hits = F.array(*[F.when(F.col(text_col).contains(k), F.lit(k)) for k in keywords])
    rows = events.select(
        F.explode(hits).alias("keyword"),
        F.struct(*[F.col(c) for c in order]).alias("_order"),
        F.struct(*[F.col(c) for c in columns]).alias("_row"),
    ).where(F.col("keyword").isNotNull())
    first = rows.groupBy("keyword").agg(F.min_by("_row", "_order").alias("_row"))
    return first.select("keyword", *[F.col(f"_row.{c}").alias(c) for c in columns])


def keyword_union(events: DataFrame, keywords: Sequence[str], text_col: str = "notes") -> DataFrame:
    """Rows whose text mentions any keyword (literal, ignoring case), one copy of each distinct row.

    One scan with an OR replaces one pull per keyword followed by a union: a row
    mentioning two keywords is read once, and repeats collapse in one aggregation.
    """
    cond = F.lit(False)
    for k in keywords:
        cond = cond | F.lower(F.col(text_col)).contains(k.lower())
    return events.where(cond).dropDuplicates()


def catalog_report(catalog: DataFrame, names: DataFrame, src: str = SINGULAR_COL) -> DataFrame:
    """Report rows for chosen sources: placeholder URL, name, country tag and event-type tag.

    The URL is the name without spaces plus '.com'. Sources with both tags come
    first, then country only, then event type only (NULLs last), ties by name.
    """
    chosen = catalog.join(names.select(F.col(names.columns[0]).alias(src)).distinct(), src, "left_semi")
    return chosen.select(
        F.concat(F.regexp_replace(F.col(src), " ", ""), F.lit(".com")).alias("Source URL"),
        F.col(src).alias("Source Name"),
        F.col("country").alias("Country"),
        F.col("sub_event_type").alias("Event Type"),
    ).orderBy(F.desc_nulls_last("Country"), F.desc_nulls_last("Event Type"), F.asc("Source Name"))
