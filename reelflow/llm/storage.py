"""Intermediate tables on the cluster's shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelflow.config import scratch_path


def stored(table: DataFrame, name: str) -> DataFrame:
    """``table`` written once under the session's checkpoint folder and read back.

    Later steps neither recompute it nor lose it with an executor, and Spark knows its
    size when it picks a join.
    """
    path = scratch_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` isn't in the one column of ``ids``.

    Rows without an id stay. Such lists grow with the corpus, so they are never broadcast.
    """
    gone = stored(ids.toDF("gone_id").distinct(), "removed-ids")
    return docs.join(gone.hint("shuffle_hash"), docs["doc_id"] == gone["gone_id"], "left_anti")
