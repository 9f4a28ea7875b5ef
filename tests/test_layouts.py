"""Interleaved table layouts, connectors to other stores, and the early end of top-k searches."""

from __future__ import annotations

import json
import sys
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, WriterCommitMessage

from conftest import rows_of_spark
from reelflow import schemas
from reelflow.sources import tables


def test_look_ups_by_either_key_skip_most_files(spark, sf_dir, tmp_out):
    ratings = tables.read_table(spark, sf_dir, "ratings")
    files = 36
    written = tables.write_interleaved(ratings, tmp_out, ["mid", "uid"], rows_per_file=-(-ratings.count() // files))
    assert rows_of_spark(written) == rows_of_spark(ratings.select(*written.columns))
    spans = {"mid": [], "uid": []}
    for file in Path(tables.current_version(spark, tmp_out).removeprefix("file:")).glob("*.parquet"):
        columns = pq.read_table(file, columns=["mid", "uid"])
        for key, found in spans.items():
            found.append((min(columns[key].to_pylist()), max(columns[key].to_pylist())))
    for key, found in spans.items():
        ids = [r[0] for r in ratings.select(key).distinct().collect()]
        read = np.mean([sum(low <= i <= high for low, high in found) for i in ids])
        assert len(found) > 25 and read < len(found) / 2.5, (key, read, len(found))


def test_interleaved_layout_of_few_nulls_and_equal_rows(spark, tmp_out):
    rows = spark.createDataFrame([(None, 1.0), (5, None), (5, 1.0), (5, 1.0)], "a long, b double")
    assert rows_of_spark(tables.write_interleaved(rows, f"{tmp_out}/a", ["a", "b"], 2)) == rows_of_spark(rows)
    assert tables.write_interleaved(rows.limit(0), f"{tmp_out}/b", ["a", "b"]).count() == 0


class Notebook(DataSource):
    """A store of JSON lines in the one file that an option names."""

    @classmethod
    def name(cls):
        return "notebook"

    def schema(self):
        return "id bigint, name string"

    def reader(self, schema):
        return NotebookReader(self.options["file"])

    def writer(self, schema, overwrite):
        assert overwrite
        return NotebookWriter(self.options["file"])


class NotebookReader(DataSourceReader):
    def __init__(self, file):
        self.file = file

    def read(self, partition):
        for line in open(self.file, encoding="utf-8"):
            yield tuple(json.loads(line))


class NotebookWriter(DataSourceWriter):
    def __init__(self, file):
        self.file = file

    def write(self, iterator):
        with open(self.file, "w", encoding="utf-8") as out:
            out.writelines(json.dumps(list(row)) + "\n" for row in iterator)
        return WriterCommitMessage()


def test_collections_in_a_store_without_folders(spark, tmp_out):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(Notebook)
    options = {"file": f"{tmp_out}/notes"}
    for names in (["a", "b"], ["c"]):
        df = spark.createDataFrame(list(enumerate(names)), "id long, name string").coalesce(1)
        back = tables.write_collection(df, "", "notebook", options)
        assert sorted(tuple(r) for r in back.collect()) == list(enumerate(names))
    with pytest.raises(TypeError):
        tables.read_collection(spark, "", schemas.T.StructType().add("id", "string"), fmt="notebook", options=options)
