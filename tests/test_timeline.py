"""Distributed running counts against a per-key window."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from reelflow.operators.timeline import running_count


def test_matches_window_with_hot_key(spark):
    rnd = random.Random(3)
    rows = [(1 if rnd.random() < 0.6 else rnd.randint(2, 40), rnd.randint(0, 500), rnd.randint(0, 1), i)
            for i in range(3000)]
    df = spark.createDataFrame(rows, "k bigint, t bigint, f long, i bigint")
    order = [F.asc("t"), F.desc("i")]
    got = {r.i: r.seq for r in running_count(df, "k", order, "f", partitions=7).collect()}
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    try:
        small_batches = {r.i: r.seq for r in running_count(df, "k", order, "f", partitions=5).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    w = Window.partitionBy("k").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = {r.i: r.seq for r in df.withColumn("seq", F.sum("f").over(w)).collect()}
    assert got == want
    assert small_batches == want


def test_single_partition_and_empty(spark):
    df = spark.createDataFrame([(1, 1, 1, 0), (1, 2, 0, 1), (2, 1, 1, 2)], "k bigint, t bigint, f long, i bigint")
    got = sorted((r.i, r.seq) for r in running_count(df, "k", [F.asc("t")], "f", partitions=1).collect())
    assert got == [(0, 1), (1, 1), (2, 1)]
    assert running_count(df.limit(0), "k", [F.asc("t")], "f", partitions=3).count() == 0


def test_counts_hold_inside_a_union(spark):
    rows = spark.createDataFrame([(k, t, 1) for k in range(3) for t in range(40)], "k long, t long, f int")
    counted = running_count(rows, "k", [F.col("t")], "f", partitions=5)
    both = counted.union(counted).collect()
    assert len(both) == 240 and all(r.seq == r.t + 1 for r in both)
