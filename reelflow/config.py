"""Where jobs keep scratch state and outputs.

Nothing here invents a machine-local folder: scratch state (stream checkpoints,
lineage cuts) lives under the cluster's ``spark.checkpoint.dir`` and job outputs
under ``reelflow.output.dir`` or, when that is unset, the session's
``spark.sql.warehouse.dir``. Both are shared storage on a real cluster.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "reelflow.output.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session, or an error if there is none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(or call SparkContext.setCheckpointDir) before running stateful jobs"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, never-reused folder under the checkpoint root for one run of ``name``."""
    return f"{checkpoint_root(spark)}/reelflow/{name}/{uuid.uuid4().hex}"


def output_root(spark: SparkSession) -> str:
    """Root folder for tables that jobs publish."""
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/reelflow"
    return root.rstrip("/")


def output_path(spark: SparkSession, table: str) -> str:
    return f"{output_root(spark)}/{table}"


def run_path(spark: SparkSession, name: str) -> str:
    """A new, never-reused output folder for one run of job ``name`` (append-only targets)."""
    return f"{output_root(spark)}/runs/{name}/{uuid.uuid4().hex}"


def group_checkpoint(spark: SparkSession, group: str) -> str:
    """The stable checkpoint folder of a consumer group: every run of the group resumes from it."""
    return f"{checkpoint_root(spark)}/reelflow/groups/{group}"


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Session settings for the length of a block. A stream keeps those under which it was started."""
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
