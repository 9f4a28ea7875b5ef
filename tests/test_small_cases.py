"""Small worked cases built in the tests: co-grouping, time keys, text cleaning, word splitting."""

from __future__ import annotations
from reelflow.operators import statistics


def test_cogroup_fixture(spark):
    ratings = spark.createDataFrame([(0, 1, 1.0, 0), (0, 1, 2.0, 0), (0, 2, 1.0, 0), (0, 3, 2.0, 0)],
                                    "uid bigint, mid bigint, score double, timestamp bigint")
    tags = spark.createDataFrame([(0, 1, "b", 0), (0, 1, "a", 0), (0, 2, "x", 0), (0, 4, "y", 0), (0, 4, "y", 0)],
                                 "uid bigint, mid bigint, tag string, timestamp bigint")
    got = {r.mid: (r.scores, r.tags) for r in statistics.cogroup_by_key(ratings, tags).collect()}
    assert got == {1: ([1.0, 2.0], ["a", "b"]), 2: ([1.0], ["x"]), 3: ([2.0], []), 4: ([], ["y", "y"])}
