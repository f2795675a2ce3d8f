"""Declared schemas: the incident record, the raw feed and the metric tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 28 incident fields in their declared order, with their declared types.
INCIDENT_FIELDS: list[tuple[str, T.DataType]] = [
    ("incident_id", T.IntegerType()),
    ("date", T.StringType()),
    ("state", T.StringType()),
    ("city_or_county", T.StringType()),
    ("address", T.StringType()),
    ("n_killed", T.IntegerType()),
    ("n_injured", T.IntegerType()),
    ("incident_url", T.StringType()),
    ("incident_url_fields_missing", T.BooleanType()),
    ("congressional_district", T.DoubleType()),
    ("gun_stolen", T.StringType()),
    ("gun_type", T.StringType()),
    ("incident_characteristics", T.StringType()),
    ("latitude", T.DoubleType()),
    ("location_description", T.StringType()),
    ("longitude", T.DoubleType()),
    ("n_guns_involved", T.StringType()),
    ("notes", T.StringType()),
    ("participant_age", T.StringType()),
    ("participant_age_group", T.StringType()),
    ("participant_gender", T.StringType()),
    ("participant_name", T.StringType()),
    ("participant_relationship", T.StringType()),
    ("participant_status", T.StringType()),
    ("participant_type", T.StringType()),
    ("sources", T.StringType()),
    ("state_house_district", T.DoubleType()),
    ("state_senate_district", T.DoubleType()),
]

INCIDENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in INCIDENT_FIELDS])
INCIDENT_COLUMNS: list[str] = [n for n, _ in INCIDENT_FIELDS]

# Columns added to every archived record.
BATCH_COLUMNS = ["batch_time", "batch_date", "batch_hour", "batch_key"]
ARCHIVE_COLUMNS: list[str] = INCIDENT_COLUMNS + BATCH_COLUMNS

# One raw message as the stream job receives it.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_offset", T.LongType(), True),
        T.StructField("channel", T.StringType(), True),
        T.StructField("stream_key", T.StringType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("arrival_ts", T.TimestampType(), True),
        T.StructField("payload", T.StringType(), True),
    ]
)
FEED_COLUMNS: list[str] = [f.name for f in FEED_SCHEMA.fields]

# The metric tables: per-batch logs and running totals.
METRIC_TABLES: dict[str, T.StructType] = {
    "top_state_log": T.StructType(
        [
            T.StructField("batch_time", T.StringType(), True),
            T.StructField("state_name", T.StringType(), True),
            T.StructField("quantity", T.IntegerType(), True),
        ]
    ),
    "top_place_log": T.StructType(
        [
            T.StructField("batch_time", T.StringType(), True),
            T.StructField("place_name", T.StringType(), True),
            T.StructField("quantity", T.IntegerType(), True),
        ]
    ),
    "match_log": T.StructType(
        [
            T.StructField("batch_time", T.StringType(), True),
            T.StructField("quantity", T.IntegerType(), True),
        ]
    ),
    "state_totals": T.StructType(
        [T.StructField("name", T.StringType(), True), T.StructField("quantity", T.IntegerType(), True)]
    ),
    "place_totals": T.StructType(
        [T.StructField("name", T.StringType(), True), T.StructField("quantity", T.IntegerType(), True)]
    ),
}

# Which tables each accumulation mode needs.
TABLES_FOR_MODE: dict[str, list[str]] = {
    "batch": ["top_state_log", "top_place_log", "match_log"],
    "all": ["state_totals", "place_totals", "match_log"],
}

# Metric names, as they appear in the long-format outputs.
STATE = "state"
PLACE = "city_or_county"
GUN_STOLEN = "gun_stolen"
KEYED_METRICS = (STATE, PLACE)

# Default processing interval of the stream, in seconds.
DEFAULT_BATCH_SECONDS = 20
DEFAULT_TOP_N = 10

# Running totals in long form (one store for both keyed metrics) and per table.
LONG_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("metric", T.StringType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("quantity", T.LongType(), True),
    ]
)
NAME_TOTALS_SCHEMA = T.StructType(
    [T.StructField("name", T.StringType(), True), T.StructField("quantity", T.LongType(), True)]
)
