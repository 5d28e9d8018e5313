"""Alarms for tables that went silent, kept current while staged records stream in.

What the records say is kept per table and moment in key buckets, of which a batch
rewrites those of its own tables.  Time moves on with the records of all tables, so
a table's alarm is raised by others' records once its own no longer keep it fresh.
Each batch leaves the alarms as they are now, with a notice on those that it changed:

* ``raised``: a stale period that was not known before;
* ``recovered``: a record ended the period, or a late one ended it earlier;
* ``withdrawn``: a late record shows that the period never was.

Alarms and notices of a batch are written together and once, also after a restart, so
a reader that acts on each batch's notices never sends one twice.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablecensus.model import STAGED_SCHEMA
from tablecensus.operators.staleness import TABLE_KEY, freshness_reach, stale_periods
from tablecensus.plans.buckets import read_buckets, update_buckets
from tablecensus.sources.files import BatchVersions

PERIOD = [*TABLE_KEY, "stale_since", "fresh_again"]
_REACHES = "database_name string, table_schema string, table_name string, staged_at timestamp_ntz, reach timestamp_ntz"
_ALARMS = "database_name string, table_schema string, table_name string, stale_since timestamp_ntz, fresh_again timestamp_ntz, notice string"


def _merge_reaches(known: DataFrame, new: DataFrame) -> DataFrame:
    return known.unionByName(new).groupBy(*TABLE_KEY, "staged_at").agg(F.max("reach").alias("reach"))


def with_notices(before: DataFrame, now: DataFrame) -> DataFrame:
    """The periods ``now`` and those only known ``before``, with what changed as ``notice``."""
    key = [*TABLE_KEY, "stale_since"]
    old = before.select(*key, F.col("fresh_again").alias("old_end"), F.lit(True).alias("was"))
    new = now.select(*PERIOD, F.lit(True).alias("is"))
    notice = (F.when(F.col("is").isNull(), "withdrawn").when(F.col("was").isNull(), "raised")
              .when(~F.col("fresh_again").eqNullSafe(F.col("old_end")), "recovered"))
    return old.join(new, key, "full").select(*PERIOD, notice.alias("notice"))


def _raise_alarms(root: str, threshold_days: float):
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        alarms, states = (BatchVersions(spark, posixpath.join(root, name)) for name in ("alarms", "records"))
        if alarms.applied(batch_id):
            return
        if not states.applied(batch_id):
            update_buckets(freshness_reach(batch, threshold_days), TABLE_KEY, _merge_reaches, root=posixpath.join(root, "records"),
                           previous=states.latest(), manifest=states.new_path(batch_id))
        schema = StructType.fromDDL(_REACHES)
        now = stale_periods(read_buckets(spark, states.latest(), schema))
        with_notices(current_alarms(spark, root), now).write.parquet(alarms.new_path(batch_id))

    return apply


def current_alarms(spark: SparkSession, root: str) -> DataFrame:
    """Every stale period known by now: the table, ``stale_since``, and ``fresh_again`` if it is over."""
    latest = BatchVersions(spark, posixpath.join(root, "alarms")).latest()
    known = spark.read.schema(_ALARMS).parquet(latest) if latest else spark.createDataFrame([], _ALARMS)
    return known.filter("notice IS NULL OR notice <> 'withdrawn'").select(*PERIOD)


def maintain_stale_alarms(spark: SparkSession, landing_dir: str, root: str, checkpoint_dir: str, *, threshold_days: float = 30,
                          files_per_batch: int = 100, schema: StructType = STAGED_SCHEMA) -> DataFrame:
    """Process every staged-record file now in ``landing_dir`` and return the current
    alarms, kept under ``root``.  Call again with the same checkpoint to pick up files
    that arrived since."""
    # A batch reads every column of its stream, so the long column lists are left out here.
    records = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
               .select("database_name", "table_name", "staged_at", "last_updated"))
    query = (records.writeStream.foreachBatch(_raise_alarms(root, threshold_days))
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()
    return current_alarms(spark, root)
