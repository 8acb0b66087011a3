"""Declared types of the event table and names shared across the library."""

from pyspark.sql import types as T

# Event columns in the event API's order, with the types the library reads them as.
EVENT_COLUMNS: list[tuple[str, T.DataType]] = [
    ("data_id", T.LongType()),
    ("iso", T.IntegerType()),
    ("event_id_cnty", T.StringType()),
    ("event_id_no_cnty", T.StringType()),
    ("event_date", T.DateType()),
    ("year", T.IntegerType()),
    ("time_precision", T.IntegerType()),
    ("event_type", T.StringType()),
    ("sub_event_type", T.StringType()),
    ("actor1", T.StringType()),
    ("assoc_actor_1", T.StringType()),
    ("inter1", T.IntegerType()),
    ("actor2", T.StringType()),
    ("assoc_actor_2", T.StringType()),
    ("inter2", T.IntegerType()),
    ("interaction", T.IntegerType()),
    ("region", T.StringType()),
    ("country", T.StringType()),
    ("admin1", T.StringType()),
    ("admin2", T.StringType()),
    ("admin3", T.StringType()),
    ("location", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("geo_precision", T.IntegerType()),
    ("source", T.StringType()),
    ("source_scale", T.StringType()),
    ("notes", T.StringType()),
    ("fatalities", T.IntegerType()),
    ("timestamp", T.LongType()),
    ("iso3", T.StringType()),
]

EVENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EVENT_COLUMNS])
EVENT_NAMES = [n for n, _ in EVENT_COLUMNS]

# Columns of a saved keyword extract (after its unnamed index column).
EXTRACT_COLUMNS: list[tuple[str, T.DataType]] = [
    ("data_id", T.LongType()),
    ("event_date", T.DateType()),
    ("region", T.StringType()),
    ("country", T.StringType()),
    ("event_type", T.StringType()),
    ("sub_event_type", T.StringType()),
    ("source", T.StringType()),
    ("notes", T.StringType()),
]

SOURCE_COL = "source"
SINGULAR_COL = "source_singular"
PROFILE_DIMS = ("country", "sub_event_type")

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("source_singular", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("country_total", T.LongType()),
        T.StructField("country_pct", T.DoubleType()),
        T.StructField("sub_event_type", T.StringType()),
        T.StructField("sub_event_type_total", T.LongType()),
        T.StructField("sub_event_type_pct", T.DoubleType()),
    ]
)
