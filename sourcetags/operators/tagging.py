"""Majority tags and the source catalog.

A source gets the tag of value ``v`` in column ``D`` when its overall volume lies in
``[total_min, total_max]`` and ``v`` holds at least ``pct_min`` of its rows. The upper
bound keeps a tag pointing at a manageable amount of data. It is a threshold, not
an arg-max: at ``pct_min <= 0.5`` one source can hold several tags of a column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sourcetags.functions.columns import majority_label
from sourcetags.operators.expand import expand_sources
from sourcetags.operators.profile import value_profile
from sourcetags.schema import SINGULAR_COL


@dataclass(frozen=True)
class TagRule:
    """Inclusive bounds for tagging column ``dim``."""

    dim: str
    total_min: int
    total_max: int
    pct_min: float

    def condition(self) -> Column:
        """True on long-profile rows whose value earns this rule's tag (NULL never does)."""
        return (
            (F.col("dimension") == F.lit(self.dim))
            & F.col("value").isNotNull()
            & F.col("total").between(self.total_min, self.total_max)
            & (F.col("pct") >= F.lit(float(self.pct_min)))
        )


# Rules of the production job.
DEFAULT_RULES = (TagRule("country", 3, 250, 0.9), TagRule("sub_event_type", 5, 83, 0.7))
# Tighter rules that require more volume before a tag is given.
STRICT_RULES = (TagRule("country", 10, 1000, 0.75), TagRule("sub_event_type", 10, 1000, 0.85))
# Rules used while calibrating thresholds.
ANALYSIS_RULES = (TagRule("country", 10, 200, 0.99), TagRule("sub_event_type", 10, 1000, 0.6))

PRESETS = {"job": DEFAULT_RULES, "strict": STRICT_RULES, "analysis": ANALYSIS_RULES}


def _any_rule(rules: Sequence[TagRule]) -> Column:
    cond = F.lit(False)
    for rule in rules:
        cond = cond | rule.condition()
    return cond


def majority_tags(profile: DataFrame, rules: Sequence[TagRule] = DEFAULT_RULES, src: str = SINGULAR_COL) -> DataFrame:
    """Every (dimension, source, value) passing its rule, with the label and counts behind it."""
    return profile.where(_any_rule(rules)).select(
        "dimension",
        src,
        "value",
        majority_label("value").alias("label"),
        "cnt",
        "total",
        "pct",
    )


def tag_catalog(
    profile: DataFrame,
    rules: Sequence[TagRule] = DEFAULT_RULES,
    how: str = "left",
    src: str = SINGULAR_COL,
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """One row per source and combination of its tags; columns ``<dim>, <dim>_total, <dim>_pct``.

    ``<dim>_total`` is the count of the tagged value, not the source's volume. With
    ``how="left"`` untagged sources stay with NULL tags; with ``how="inner"`` only
    sources holding a tag of every rule remain. The profile arrives partitioned by
    source (from its window), so gathering each source's few passing tags needs no
    further shuffle and no join. ``extra`` names further aggregates over a source's
    profile rows, computed in the same grouping and appended as columns.
    """
    extra = dict(extra or {})
    if how not in ("left", "inner"):
        raise ValueError("how must be 'left' or 'inner'")
    gathered = profile.groupBy(src).agg(
        *[
            F.collect_list(
                F.when(
                    rule.condition(),
                    F.struct(
                        majority_label("value").alias(rule.dim),
                        F.col("cnt").alias(f"{rule.dim}_total"),
                        F.col("pct").alias(f"{rule.dim}_pct"),
                    ),
                )
            ).alias(f"_tags{i}")
            for i, rule in enumerate(rules)
        ],
        *[agg.alias(name) for name, agg in extra.items()],
    )
    explode = F.explode_outer if how == "left" else F.explode
    out = gathered
    for i in range(len(rules)):
        out = out.withColumn(f"_tag{i}", explode(f"_tags{i}"))
    cols = [F.col(src)]
    for i, rule in enumerate(rules):
        cols += [
            F.col(f"_tag{i}.{rule.dim}").alias(rule.dim),
            F.col(f"_tag{i}.{rule.dim}_total").alias(f"{rule.dim}_total"),
            F.col(f"_tag{i}.{rule.dim}_pct").alias(f"{rule.dim}_pct"),
        ]
    return out.select(*cols, *extra)


def source_catalog(
    events: DataFrame,
    rules: Sequence[TagRule] = DEFAULT_RULES,
    how: str = "left",
    source_col: str = "source",
) -> DataFrame:
    """Expand an event table and tag every source: the job's catalog in one lazy plan."""
    expanded = expand_sources(events, source_col)
    profile = value_profile(expanded, list(dict.fromkeys(r.dim for r in rules)))
    return tag_catalog(profile, rules, how)


def tag_country(expanded: DataFrame, total_min: int = 3, total_max: int = 250, pct_min: float = 0.9) -> DataFrame:
    """Country tags of every source: ``source_singular, country, country_total, country_pct``."""
    rule = TagRule("country", total_min, total_max, pct_min)
    return tag_catalog(value_profile(expanded, ("country",)), (rule,), how="inner")


def tag_sub_event_type(expanded: DataFrame, total_min: int = 5, total_max: int = 83, pct_min: float = 0.7) -> DataFrame:
    """Sub-event-type tags of every source, with the tagged value's count and share."""
    rule = TagRule("sub_event_type", total_min, total_max, pct_min)
    return tag_catalog(value_profile(expanded, ("sub_event_type",)), (rule,), how="inner")
