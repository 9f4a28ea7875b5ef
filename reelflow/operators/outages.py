"""Silent times of log collectors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def outages(events: DataFrame, now: Column, max_gap_seconds: int = 3600) -> DataFrame:
    """``device_number, silent_from, silent_until, seconds`` of each silence of over
    ``max_gap_seconds`` in ``events`` (``device_number, epoch_seconds``).

    A silence that lasts until ``now`` (epoch seconds) has a null end and length. Two times in
    the same span of ``max_gap_seconds`` are never that far apart, so only the first and last
    time of each span are compared, however many events a collector sends.
    """
    span = F.floor(F.col("epoch_seconds") / max_gap_seconds).alias("span")
    spans = events.groupBy("device_number", span).agg(
        F.min("epoch_seconds").alias("first"), F.max("epoch_seconds").alias("last")
    )
    following = F.lead("first").over(Window.partitionBy("device_number").orderBy("span"))
    gaps = spans.select("device_number", "last", following.alias("next"))
    silent = F.coalesce("next", now) - F.col("last") > max_gap_seconds
    return gaps.where(silent).select(
        "device_number",
        F.timestamp_seconds("last").alias("silent_from"),
        F.timestamp_seconds("next").alias("silent_until"),
        (F.col("next") - F.col("last")).alias("seconds"),
    )
