"""Alarms over streamed records equal those over the whole history, whatever the order.  All records are made up."""

import os

import pytest
from pyspark.sql import functions as F

from tablecensus.model import STAGED_SCHEMA
from tablecensus.operators.staleness import freshness_reach, stale_periods
from tablecensus.sources.files import list_folders
from tablecensus.streaming.stale_alarms import maintain_stale_alarms
from tests.test_past_catalogs import history


@pytest.mark.parametrize("seed", [6])
def test_alarms_follow_late_records_and_survive_restarts(spark, scratch, seed):
    rows = history(seed, n=60, tables=3)
    landing, root, checkpoint = (os.path.join(scratch, name) for name in ("landing", "alarms", "checkpoint"))
    open_alarms = {}
    for start in range(0, len(rows), 40):  # in no order of time, so many records come late
        part = spark.createDataFrame(rows[start:start + 40], STAGED_SCHEMA)
        part.coalesce(1).write.mode("append").parquet(landing)
        for _ in range(2):  # the second run finds nothing new
            got = maintain_stale_alarms(spark, landing, root, checkpoint, files_per_batch=1)
        seen = spark.createDataFrame(rows[:start + 40], STAGED_SCHEMA)
        expected = sorted(map(str, stale_periods(freshness_reach(seen)).collect()))
        assert sorted(map(str, got.collect())) == expected
    # Acting on the notices of every batch, in order, ends with the same alarms; none is raised twice.
    for version in list_folders(spark, os.path.join(root, "alarms")):
        for r in spark.read.parquet(os.path.join(root, "alarms", version)).filter("notice IS NOT NULL").collect():
            if r.notice == "withdrawn":
                del open_alarms[r[:4]]
            else:
                assert (r.notice == "raised") == (r[:4] not in open_alarms)
                open_alarms[r[:4]] = r.fresh_again
    assert open_alarms == {r[:4]: r.fresh_again for r in got.collect()}


def test_alarms_do_not_read_the_column_lists(spark, scratch):
    landing, root, checkpoint = (os.path.join(scratch, name) for name in ("landing", "alarms", "checkpoint"))
    records = spark.createDataFrame(history(6, n=60, tables=3), STAGED_SCHEMA)
    # A number where the column list should be: reading it would fail.
    records.withColumn("columns", F.lit(1)).coalesce(1).write.parquet(landing)
    got = maintain_stale_alarms(spark, landing, root, checkpoint)
    assert sorted(map(str, got.collect())) == sorted(map(str, stale_periods(freshness_reach(records)).collect()))
