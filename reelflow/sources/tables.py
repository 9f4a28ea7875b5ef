"""Stored tables: declared-schema reads and atomic, versioned replacement.

A stored table is a folder of immutable versions. ``replace_table`` writes a new
version next to the old ones; the version becomes current only when Spark's job
commit writes its ``_SUCCESS`` marker, so a failed or interrupted write leaves the
previous contents current. Readers pick the newest committed version. Old versions
are never deleted by the library; retention is an operator's choice.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelflow import schemas

VERSION_PREFIX = "v"
#: Formats whose tables are folders; others are connectors to a store of their own.
FILE_FORMATS = {"parquet", "orc", "json", "csv", "text", "avro", "xml"}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _check_types(declared: T.StructType, stored: T.StructType, path: str) -> None:
    stored_types = {f.name: f.dataType for f in stored.fields}
    for field in declared.fields:
        found = stored_types.get(field.name)
        if found is None:
            raise ValueError(f"{path}: column {field.name!r} is missing")
        if found != field.dataType:
            raise TypeError(
                f"{path}: column {field.name!r} is stored as {found.simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )


def read_declared(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                  options: dict[str, str] | None = None) -> DataFrame:
    """Read ``path`` with a declared schema; a stored column of another type fails the read.

    The stored schema comes from file footers only (no data scan), so the check is cheap.
    """
    if fmt == "parquet":
        _check_types(schema, spark.read.parquet(path).schema, path)
    return spark.read.format(fmt).options(**(options or {})).schema(schema).load(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the stored tables described in :mod:`reelflow.schemas`."""
    return read_declared(spark, table_path(tables_dir, name), schemas.TABLES[name])


def read_collection(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    columns: Sequence[str] | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Typed full scan of a stored table followed by a column subset.

    The projection reaches the scan, so only the chosen columns are read. For a store that
    keeps no files, such as a database, ``fmt`` names its connector, ``options`` say how to
    reach it, and ``path`` may be empty.
    """
    if fmt in FILE_FORMATS:
        df = read_declared(spark, path, schema, fmt, options)
    else:
        reader = spark.read.format(fmt).options(**(options or {}))
        df = reader.load(path) if path else reader.load()
        _check_types(schema, df.schema, path or fmt)
    return df.select(*columns) if columns else df


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def committed_versions(spark: SparkSession, path: str) -> list[str]:
    """Committed version folders of a versioned table, oldest first."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    jvm = spark.sparkContext._jvm
    names = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                names.append(name)
    return [f"{path.rstrip('/')}/{n}" for n in sorted(names)]


def current_version(spark: SparkSession, path: str) -> str | None:
    versions = committed_versions(spark, path)
    return versions[-1] if versions else None


def replace_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] | None = None,
    options: dict | None = None,
) -> str:
    """Replace the contents of the versioned table at ``path`` with ``df``; returns the version path.

    The write goes to a fresh version folder; it is visible to readers only after the
    job commit, so the replacement is atomic from a reader's point of view.
    """
    version = f"{VERSION_PREFIX}{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    target = f"{path.rstrip('/')}/{version}"
    writer = df.write.format(fmt).mode("errorifexists").options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)
    return target


def read_current(
    spark: SparkSession, path: str, schema: T.StructType | None = None, fmt: str = "parquet"
) -> DataFrame:
    """The newest committed version of a versioned table."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no committed version under {path}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(version)


def write_collection(df: DataFrame, path: str, fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Replace a named stored table completely and return it read back.

    A table of files gets a new version. A connector (see :func:`read_collection`) overwrites
    what its ``options`` name.
    """
    if fmt in FILE_FORMATS:
        replace_table(df, path, fmt, options=options)
        return read_current(df.sparkSession, path, df.schema, fmt)
    writer = df.write.format(fmt).options(**(options or {})).mode("overwrite")
    writer.save(path) if path else writer.save()
    return read_collection(df.sparkSession, path, df.schema, fmt=fmt, options=options)


def write_clustered(
    df: DataFrame,
    path: str,
    key: str,
    rows_per_file: int = 1_000_000,
) -> DataFrame:
    """Write ``df`` laid out by ``key`` so that point lookups on ``key`` read few files.

    Range partitioning gives every file a disjoint key range and sorting within
    partitions orders each file, so parquet min/max statistics let a filter on ``key``
    skip all other files and row groups. The file count is the row count divided by
    ``rows_per_file``. A key holding more than ``rows_per_file`` rows (a hot item) gets
    a salt column, so the range partitioner may split it over several adjacent files
    instead of sending it whole to one task; every other key has a single salt value
    and so never straddles two files. The per-key counts are checkpointed (one row per
    key) so they are computed once, and Spark picks the join with the hot keys by their size.
    """
    spark = df.sparkSession
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).checkpoint()
    total = counts.agg(F.sum("_rows")).first()[0] or 0
    n = max(1, -(-int(total) // rows_per_file))
    hot = counts.where(F.col("_rows") > rows_per_file)
    salted = df.join(hot, key, "left").withColumn(
        "_salt",
        F.when(F.col("_rows").isNull(), F.lit(0)).otherwise(
            F.pmod(F.xxhash64(*df.columns), F.ceil(F.col("_rows") / rows_per_file))),
    )
    laid_out = (salted.repartitionByRange(n, key, "_salt").sortWithinPartitions(key)
                .select(*df.columns))
    replace_table(laid_out, path)
    return read_current(spark, path, df.schema)


def _range_number(value: Column, edges: list, first: int = 0) -> Column:
    """How many of the ascending ``edges`` a value reaches, by halving; ``first`` is added."""
    if not edges:
        return F.lit(first).cast("bigint")
    half = len(edges) // 2
    above = _range_number(value, edges[half + 1 :], first + half + 1)
    return F.when(value >= edges[half], above).otherwise(_range_number(value, edges[:half], first))


def curve_position(df: DataFrame, keys: Sequence[str], bits: int = 6) -> Column:
    """Where a row lies on a space-filling curve over several numeric columns.

    Each column is cut into up to ``2 ** bits`` ranges of about equal numbers of rows, and the
    bits of the range numbers take turns, so rows that are close on the curve are close in
    every column. Nulls count as the smallest value.
    """
    shares = [k / (1 << bits) for k in range(1, 1 << bits)]
    cuts = df.agg(*(F.percentile_approx(k, shares, 10_000).alias(k) for k in keys)).first()
    position = F.lit(0).cast("bigint")
    for turn, key in enumerate(keys):
        edges = sorted(set(cuts[key] or []))
        number = _range_number(F.col(key), edges)
        for bit in range(bits):
            position = position.bitwiseOR(F.shiftleft(F.shiftright(number, bit).bitwiseAND(1), bit * len(keys) + turn))
    return position


def write_interleaved(df: DataFrame, path: str, keys: Sequence[str], rows_per_file: int = 1_000_000) -> DataFrame:
    """Write ``df`` so that look-ups by any one of several numeric ``keys`` read few files.

    Rows follow a space-filling curve over the keys. With ``f`` files and two keys, a look-up by
    either reads about the square root of ``f``. A value that very many rows share is spread over
    files by the other keys.
    """
    files = max(1, -(-df.count() // rows_per_file))
    placed = df.withColumn("_position", curve_position(df, keys))
    laid_out = placed.repartitionByRange(files, "_position", *keys).sortWithinPartitions("_position", *keys)
    replace_table(laid_out.drop("_position"), path)
    return read_current(df.sparkSession, path, df.schema)
