"""Catalog delivery and storage jobs: load text deliveries, store, cluster, index and publish.

Each function takes ``(spark, tables_dir)`` and reads the stored tables there.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow import config, schemas
from reelflow.operators import catalog
from reelflow.sources import deliveries, topics
from reelflow.sources.tables import (
    read_collection as scan_collection,
    read_current,
    read_table,
    replace_table,
    table_path,
    write_clustered as write_clustered_table,
    write_collection as replace_collection,
    write_interleaved as write_interleaved_table,
)

log = logging.getLogger(__name__)

READ_COLLECTION_SQL = "SELECT uid, mid, score FROM ratings"
WRITE_COLLECTION_SQL = "SELECT uid, mid, score, \"timestamp\" FROM ratings"
WRITE_CLUSTERED_SQL = WRITE_COLLECTION_SQL
WRITE_SEARCH_DOCUMENTS_SQL = catalog.SEARCH_DOCUMENTS_SQL
LOAD_UPLOADS_SQL = catalog.search_documents_sql(f"({deliveries.LOAD_CATALOG_SQL})", f"({deliveries.LOAD_TAGS_SQL})")


def _load(spark: SparkSession, tables_dir: str, kind: str, on_error: str) -> deliveries.Loaded:
    lines = deliveries.lines_of_kind(read_table(spark, tables_dir, "upload_lines"), kind)
    return deliveries.LOADERS[kind](lines, on_error=on_error)


def load_catalog(spark: SparkSession, tables_dir: str, on_error: str = "reject") -> DataFrame:
    """Typed movie rows from the catalog lines of a delivery."""
    return _load(spark, tables_dir, "movies", on_error).rows


def load_ratings(spark: SparkSession, tables_dir: str, on_error: str = "reject") -> DataFrame:
    """Typed rating rows from the rating lines of a delivery."""
    return _load(spark, tables_dir, "ratings", on_error).rows


def load_tags(spark: SparkSession, tables_dir: str, on_error: str = "reject") -> DataFrame:
    """Typed tag rows from the tag lines of a delivery, tag text kept exactly."""
    return _load(spark, tables_dir, "tags", on_error).rows


def load_uploads(spark: SparkSession, tables_dir: str, on_error: str = "reject") -> DataFrame:
    """Load a whole delivery: replace the movies, ratings and tags tables, then the search documents.

    Rejected line counts per kind are logged from observations gathered during the
    writes themselves (no extra pass). Returns the search documents read back.
    """
    written = {}
    loads = {}
    for kind in ("movies", "ratings", "tags"):
        loads[kind] = _load(spark, tables_dir, kind, on_error)
        path = config.output_path(spark, f"uploads/{kind}")
        replace_table(loads[kind].rows, path)
        written[kind] = read_current(spark, path, schemas.TABLES[kind])
        log.info("loaded %s: %d lines rejected", kind, loads[kind].rejected_count())
    docs = catalog.search_documents(written["movies"], written["tags"])
    docs_path = config.output_path(spark, "uploads/search_documents")
    replace_table(docs, docs_path)
    return read_current(spark, docs_path, docs.schema)


def read_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared-schema scan of the ratings table, keeping uid, mid and score."""
    return scan_collection(spark, table_path(tables_dir, "ratings"), schemas.RATINGS,
                           ["uid", "mid", "score"])


def write_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the stored ratings collection atomically and read it back."""
    ratings = read_table(spark, tables_dir, "ratings")
    return replace_collection(ratings, config.output_path(spark, "collections/ratings"))


def write_clustered(spark: SparkSession, tables_dir: str, rows_per_file: int = 100_000) -> DataFrame:
    """Store ratings clustered by item id and read them back."""
    ratings = read_table(spark, tables_dir, "ratings")
    return write_clustered_table(ratings, config.output_path(spark, "clustered/ratings"), "mid",
                                 rows_per_file=rows_per_file)


def write_interleaved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the ratings so that look-ups by item and look-ups by user both read few files."""
    path = config.output_path(spark, "interleaved/ratings")
    return write_interleaved_table(read_table(spark, tables_dir, "ratings"), path, ["mid", "uid"])


def write_search_documents(spark: SparkSession, tables_dir: str, fmt: str = "json") -> DataFrame:
    """Rebuild the catalog search documents (one JSON document per item id) and read them back.

    A new version replaces the whole index at once, so no earlier document survives.
    """
    docs = catalog.search_documents(read_table(spark, tables_dir, "movies"),
                                    read_table(spark, tables_dir, "tags"))
    path = config.output_path(spark, "search_documents")
    replace_table(docs, path, fmt)
    return read_current(spark, path, docs.schema, fmt)


def publish_table(spark: SparkSession, tables_dir: str, topic: str = "movies") -> DataFrame:
    """Append every catalog row to a topic as a flat JSON message; returns the messages read back."""
    messages = topics.table_messages(read_table(spark, tables_dir, "movies"), topic)
    path = config.run_path(spark, f"topics/{topic}")
    topics.append_to_topic(messages, path, topic)
    back = topics.read_messages(spark, path)
    return back.select("topic", "key", F.col("value").cast("string").alias("value"))


def publish_files(spark: SparkSession, tables_dir: str, topic: str = "ratings_raw") -> DataFrame:
    """Append each rating-file line to a topic as a JSON object of named, untrimmed fields."""
    lines = deliveries.lines_of_kind(read_table(spark, tables_dir, "upload_lines"), "ratings")
    messages = topics.delimited_messages(lines, ["uid", "mid", "score", "timestamp"], ",", topic)
    path = config.run_path(spark, f"topics/{topic}")
    topics.append_to_topic(messages, path, topic)
    return messages


def write_topic(spark: SparkSession, tables_dir: str, topic: str = "logs") -> DataFrame:
    """Append every device-log line to a topic, key null; returns the topic read back."""
    lines = read_table(spark, tables_dir, "device_logs")
    path = config.run_path(spark, f"topics/{topic}")
    topics.append_to_topic(lines, path, topic)
    back = topics.read_messages(spark, path)
    return back.select("topic", "partition", "offset", "key", "value")
