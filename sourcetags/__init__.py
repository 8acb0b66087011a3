"""Profile and tag the news sources cited by civil-unrest event tables, on Spark.

Events carry a ``;``-separated list of the sources that reported them. The library
expands those lists into one row per (event, source), measures how each source's
coverage is spread over countries, event types, regions and time, and tags every
source with the country and event type it mostly reports on. Calibration reports,
geographic reach, time-period clustering, text statistics, ingest of raw API pages
and CSV extracts, and streaming variants sit around that core.

Every function is a lazy ``DataFrame -> DataFrame`` step; nothing is collected to
the driver except bounded lookup lists and k-means centres.
"""

from sourcetags.schema import EVENT_COLUMNS, EVENT_SCHEMA
from sourcetags.operators.tagging import TagRule, DEFAULT_RULES, STRICT_RULES, ANALYSIS_RULES

__all__ = [
    "EVENT_COLUMNS",
    "EVENT_SCHEMA",
    "TagRule",
    "DEFAULT_RULES",
    "STRICT_RULES",
    "ANALYSIS_RULES",
]
