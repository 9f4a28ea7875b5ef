"""Declared schemas of the stored tables. Reads always pass these; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

MOVIE_TEXT_COLUMNS = [
    "name", "descri", "timelong", "issue", "shoot", "language", "genres", "actors", "directors",
]

MOVIES = T.StructType(
    [T.StructField("mid", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in MOVIE_TEXT_COLUMNS]
)

RATINGS = T.StructType([
    T.StructField("uid", T.LongType()),
    T.StructField("mid", T.LongType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
])

TAGS = T.StructType([
    T.StructField("uid", T.LongType()),
    T.StructField("mid", T.LongType()),
    T.StructField("tag", T.StringType()),
    T.StructField("timestamp", T.LongType()),
])

# A topic stored as a table, with the columns Spark's Kafka source produces.
TOPIC = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

FACTORS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("features", T.ArrayType(T.FloatType())),
])

UPLOAD_LINES = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("filename", T.StringType()),
])

DEVICE_LOGS = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("filename", T.StringType()),
    T.StructField("absolute_filename", T.StringType()),
    T.StructField("delivered_at", T.TimestampType()),
])

LOG_FIELDS = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("field", T.StringType()),
    T.StructField("field_type", T.StringType()),
])

# Parsed log-on records, one row per line of an account file.
ACCOUNT_LOGS = T.StructType(
    [T.StructField("record_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in (
        "filename", "data_type", "username", "imsi", "imei", "auth_type", "auth_account", "login_time", "logout_time")]
)

RECS = T.ArrayType(T.StructType([
    T.StructField("mid", T.LongType()),
    T.StructField("r", T.DoubleType()),
]))

TABLES = {
    "movies": MOVIES,
    "ratings": RATINGS,
    "tags": TAGS,
    "rating_events": TOPIC,
    "log_messages": TOPIC,
    "item_factors": FACTORS,
    "user_factors": FACTORS,
    "upload_lines": UPLOAD_LINES,
    "device_logs": DEVICE_LOGS,
    "log_fields": LOG_FIELDS,
    "account_logs": ACCOUNT_LOGS,
}
