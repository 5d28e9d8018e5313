"""Staged history and the current catalog: append runs, upsert latest records."""

from __future__ import annotations

import posixpath
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablecensus.functions.timefmt import iso_literal, ntz_literal
from tablecensus.model import RECORD_SCHEMA, STAGED_SCHEMA, as_catalog
from tablecensus.operators.history import RECORD_FIELDS, TABLE, merge_latest
from tablecensus.plans.buckets import read_buckets, update_buckets
from tablecensus.sources.files import StagingArea


def append_run(spark: SparkSession, history_path: str, catalog: DataFrame, as_of, run_name: str | None = None) -> DataFrame:
    """Append ``catalog`` to the Parquet history at ``history_path`` as a new run.

    The run gets the next run_id and ``as_of`` as staged_at.  Rows already in
    the history are never rewritten.  The id is recorded under ``run_name`` (by
    default the text of ``as_of``) before anything is appended, in a folder of
    the history that readers skip: a job that was stopped and starts again takes
    up its own id and adds only the rows still missing.  Returns the run's rows.
    """
    own = StagingArea(spark, posixpath.join(history_path, "_runs", quote(run_name or iso_literal(as_of), safe="")))
    recorded = own.latest()
    if recorded is None:
        last = spark.read.parquet(history_path).agg(F.max("run_id")).first()[0]
        recorded = own.new_version()
        spark.createDataFrame([((last or 0) + 1,)], "run_id bigint").coalesce(1).write.parquet(recorded)
    run_id = spark.read.parquet(recorded).first()["run_id"]
    rows = as_catalog(catalog.select(
        F.lit(run_id).cast("bigint").alias("run_id"),
        ntz_literal(as_of).alias("staged_at"),
        *[F.col(f.name) for f in RECORD_SCHEMA.fields],
    ), STAGED_SCHEMA)

    def appended() -> DataFrame:
        return as_catalog(spark.read.parquet(history_path).where(F.col("run_id") == run_id), STAGED_SCHEMA)

    there = appended()
    (rows.exceptAll(there) if there.take(1) else rows).write.mode("append").parquet(history_path)
    return appended()


def current_schema() -> StructType:
    """The columns of the current catalog: a table's name, then its latest record."""
    return StructType([STAGED_SCHEMA[c] for c in TABLE + RECORD_FIELDS])


def upsert_current_catalog(spark: SparkSession, updates: DataFrame, catalog_root: str) -> DataFrame:
    """Merge staged records into the current catalog kept under ``catalog_root``.

    Per table the record from the latest run wins, so an older record never
    replaces a newer one and merging the same records again changes nothing.
    Only the buckets that hold a table among ``updates`` are rewritten.
    Returns the current catalog.
    """
    area = StagingArea(spark, catalog_root)
    update_buckets(updates.select(*TABLE, *RECORD_FIELDS), TABLE, merge_latest,
                   root=catalog_root, previous=area.latest(), manifest=area.new_version())
    return read_buckets(spark, area.latest(), current_schema())
