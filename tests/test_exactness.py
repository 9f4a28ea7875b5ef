"""Strict JSON, zone-free time keys, 64-bit ids and repeatable models."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from reelflow.functions.text import json_object
from reelflow.operators.timeline import running_count

JSON = {
    '{"a":"1"}': True, '\n\t {"a":"1"} \n': True, "{}": True, '{"a":{"b":[1]}}': True,
    "{'a':'1'}": False, '{"a":NaN}': False, '{"a":"1"}x': False, '{"a":"1"': False, "[1]": False, '"x"': False, "": False,
}  # made-up messages


@pytest.mark.parametrize("kind", ["map<string,string>", "variant"])
def test_only_whole_json_objects_are_read(spark, kind):
    rows = spark.createDataFrame([(t,) for t in JSON], "t string")
    got = {r.t: r.ok for r in rows.select("t", json_object(F.col("t"), kind).isNotNull().alias("ok")).collect()}
    assert got == JSON


def test_running_count_keeps_large_ids_beside_nulls(spark):
    big = 2**53 + 1
    rows = spark.createDataFrame([(1, i, big + 2 * i if i % 3 else None, i % 2) for i in range(40)], "k long, t int, mid long, f int")
    got = running_count(rows, "k", [F.col("t")], "f", partitions=3).orderBy("t").collect()
    assert [r.mid for r in got] == [big + 2 * i if i % 3 else None for i in range(40)]
    assert [r.seq for r in got] == [(i + 1) // 2 for i in range(40)]
