"""Reports on the stored factor model against their SQL statements."""

from __future__ import annotations

import pytest
from conftest import assert_same, duck

from reelflow.operators.cold_start import cold_start_neighbours


def test_labels_count_once_per_column(spark):
    rows = [(1, "Drama| drama |War", "Ann", "Ann"), (2, "WAR", "Ann", None), (3, "drama|war", None, "ann"), (4, None, "", " ")]
    movies = spark.createDataFrame(rows, "mid long, genres string, actors string, directors string")
    vectors = spark.createDataFrame([(2, [1.0]), (3, [2.0]), (4, [1.0])], "id long, features array<float>")
    found = cold_start_neighbours(movies, vectors, block_rows=1).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 3, 0.75), (1, 2, 2, 0.5)]
