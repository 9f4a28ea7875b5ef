"""Running counts per key over a globally ordered table, without sending a key to one task.

A per-key window (``count() OVER (PARTITION BY key ORDER BY ...)``) puts every row of a
key into one task, so a key holding a third of all rows makes one straggler. Here the
rows are range-partitioned on (key, order...) -- the range partitioner splits a hot key
over several partitions -- sorted inside each partition and checkpointed, so both passes
below see the same partitions:

1. each partition reports its first key, its last key, whether it holds one key only,
   and how many flagged rows its last key has (one small row per partition);
2. the driver turns those P rows into the count each partition's first key carries in
   from earlier partitions;
3. each partition adds that carry to a local running count.

Only the first key of a partition can continue from earlier partitions, so the carry
table has at most one entry per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The partition a row was sorted into. It is stored, as a task's own number changes when the
#: result becomes part of a union.
_PARTITION = "_sorted_partition"


def running_count(df: DataFrame, key: str, order: Sequence[Column], flag: str, out: str = "seq",
                  partitions: int | None = None) -> DataFrame:
    """Add ``out``: the number of rows with ``flag`` = 1 of the same ``key`` up to and including
    this row, in ``order``.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range partitioning samples its input in a separate pass; persisting the input lets
    # the sample and the shuffle share one computation of it.
    source = df.persist()
    try:
        ordered = (source.repartitionByRange(n, F.col(key), *order).sortWithinPartitions(F.col(key), *order)
                   .withColumn(_PARTITION, F.spark_partition_id()).checkpoint())
    finally:
        source.unpersist()
    key_type = ordered.schema[key].dataType.simpleString()

    def summarise(batches):
        first = last = None
        last_count = 0
        single = True
        for pdf in batches:
            if len(pdf) == 0:
                continue
            pid = int(pdf[_PARTITION].iat[0])
            keys = pdf[key].to_numpy()
            flags = pdf[flag].to_numpy()
            breaks = np.flatnonzero(keys[1:] != keys[:-1])
            if first is None:
                first = keys[0]
            elif keys[0] != last:
                single, last_count = False, 0
            if len(breaks):
                single, last_count = False, 0
            tail = breaks[-1] + 1 if len(breaks) else 0
            last = keys[-1]
            last_count += int(flags[tail:].sum())
        if first is not None:
            yield pd.DataFrame({"pid": [pid], "first": [first], "last": [last],
                                "single": [single], "last_count": [last_count]})

    schema = f"pid int, first {key_type}, last {key_type}, single boolean, last_count long"
    summaries = sorted(ordered.mapInPandas(summarise, schema).collect(), key=lambda r: r.pid)
    carry: dict[int, int] = {}
    carry_key, carried = None, 0
    for s in summaries:
        start = carried if s["first"] == carry_key else 0
        if start:
            carry[s.pid] = start
        if s.single:
            carry_key, carried = s["first"], start + s.last_count
        else:
            carry_key, carried = s["last"], s.last_count

    out_schema = T.StructType(list(ordered.schema.fields) + [T.StructField(out, T.LongType())])

    def number(batches):
        tail_key, tail_seq = None, 0
        for batch in batches:
            if batch.num_rows == 0:
                continue
            # Only key and flag are converted, so other columns keep exact 64-bit values beside nulls.
            keys = batch.column(key).to_numpy(zero_copy_only=False)
            flags = batch.column(flag).to_numpy(zero_copy_only=False).astype(np.int64)
            if tail_key is None:
                tail_key, tail_seq = keys[0], carry.get(batch.column(_PARTITION)[0].as_py(), 0)
            starts = np.append(0, np.flatnonzero(keys[1:] != keys[:-1]) + 1)
            total = np.cumsum(flags)
            before = np.repeat(total[starts] - flags[starts], np.diff(np.append(starts, len(keys))))
            seq = np.where(keys == tail_key, tail_seq, 0) + total - before
            tail_key, tail_seq = keys[-1], int(seq[-1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(seq)], [*batch.schema.names, out])

    return ordered.mapInArrow(number, out_schema).drop(_PARTITION)

