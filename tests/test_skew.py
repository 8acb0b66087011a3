"""Hot keys: one source in a third of all rows, one note repeated in a third, one id with many versions.

Results must be whole and exact however the rows are spread, so each job runs over
many partitions and is compared with a plain-Python count of the same rows.
"""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from sourcetags.operators import text
from sourcetags.operators.expand import expand_sources
from sourcetags.operators.profile import value_profile
from sourcetags.operators.tagging import DEFAULT_RULES, tag_catalog

# Invented names and notes, made up for the test.
HOT_SOURCE = "Calmora Today"
OTHERS = ["Meridian Wire", "Ost News", "Varneth Post", "Nord Daily"]
COUNTRIES = ["Calmora", "Varneth", None]
TYPES = ["Peaceful protest", "Attack"]
HOT_NOTE = "Police met marchers near the square."
TOWNS = ["Aurel", "Brisk", "Corran", "Dunmoor", "Elsby", "Farrow", "Gant"]
SCHEMA = "data_id long, timestamp long, source string, country string, sub_event_type string, notes string"


def _rows(n=900):
    rows = []
    for i in range(n):
        src = HOT_SOURCE if i % 3 == 0 else f"{OTHERS[i % 4]}; {OTHERS[(i + 1) % 4]}"
        note = HOT_NOTE if i % 3 == 1 else f"Farmers rallied in {TOWNS[i % 7]}."
        # Id 1 gets a version on every tenth row; the rest are ids of their own.
        data_id, ts = (1, i) if i % 10 == 0 else (1000 + i, 5)
        rows.append((data_id, ts, src, COUNTRIES[i % 3], TYPES[i % 2], note))
    return rows


def _events(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(12)


def test_profile_of_hot_source_is_exact(spark):
    rows = _rows()
    want = defaultdict(Counter)
    for _, _, src, country, _, _ in rows:
        for piece in {p.strip() for p in src.split(";")}:
            want[piece][country] += 1
    prof = value_profile(expand_sources(_events(spark)), ("country",)).collect()
    got = defaultdict(Counter)
    for r in prof:
        got[r.source_singular][r.value] = r.cnt
        assert r.total == sum(want[r.source_singular].values())
    assert got == want
    assert sum(want[HOT_SOURCE].values()) == 300


def test_catalog_is_whole_under_skew(spark):
    cat = tag_catalog(value_profile(expand_sources(_events(spark))), DEFAULT_RULES)
    assert sorted(r.source_singular for r in cat.collect()) == sorted([HOT_SOURCE, *OTHERS])


def test_dedup_of_hot_note_keeps_first_row(spark):
    tokens = text.clean_tokens(_events(spark), [], keep=("data_id", "timestamp"))
    lists = text.token_lists(tokens)
    hot = lists.where(F.col("text") == HOT_NOTE).collect()
    assert len(hot) == 1 and hot[0].n == 300
    sizes = lists.agg(*text.corpus_sizes()).first()
    assert (sizes.rows_before, sizes.rows_after) == (900, 8)
