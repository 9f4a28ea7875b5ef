"""Physical-plan properties that the jobs rely on to scale."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelflow.operators import intake
from reelflow.operators.registry import Registry
from reelflow.plans import intake_jobs
from reelflow.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_intake_splits_each_line_once(spark, sf_dir):
    reg = Registry.from_table(read_table(spark, sf_dir, "log_fields"))
    prepared = intake.prepare_lines(read_table(spark, sf_dir, "device_logs"), reg)
    checked = intake.with_errors(prepared, reg)
    for df in (intake.encode_messages(checked, reg, clock=F.col("delivered_at")), intake.reject_rows(checked, reg)):
        assert _plan(df).count("split(regexp_replace") == 1


def test_redelivery_works_on_the_delivery_list(spark, sf_dir):
    plan = _plan(intake_jobs.drop_redelivered_files(spark, sf_dir))
    assert "LeftSemi" in plan
