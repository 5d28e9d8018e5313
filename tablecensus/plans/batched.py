"""Catalog a long spec list in bounded batches that survive a stop.

Each batch of specs becomes its own small plan (one union branch per table),
runs, and is appended to the staged output as soon as it finishes.  The run's
``as_of`` is recorded when the run starts, and the staged output itself is
the record of which specs are done: a restarted run reads the recorded time
and the staged spec ids, skips those specs, and continues.  The final staged
output is exactly the one-pass catalog.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tablecensus.functions.timefmt import iso_literal
from tablecensus.model import CATALOG_SCHEMA, TableSpec
from tablecensus.plans.catalog import build_catalog
from tablecensus.plans.staging import read_json_lines
from tablecensus.sources.files import StagingArea, path_exists
from tablecensus.sources.tables import TableResolver

_RUN_SCHEMA = StructType([StructField("as_of", StringType())])


def as_of_of_run(spark: SparkSession, run_path: str) -> str | None:
    """The time recorded when the run started; a record whose write was cut off does not count."""
    recorded = StagingArea(spark, posixpath.join(run_path, "run")).latest()
    return spark.read.schema(_RUN_SCHEMA).json(recorded).first()["as_of"] if recorded else None


def _run_as_of(spark: SparkSession, run_path: str, as_of) -> str:
    recorded = as_of_of_run(spark, run_path)
    if recorded is not None:
        return recorded
    text = iso_literal(as_of)
    area = StagingArea(spark, posixpath.join(run_path, "run"))
    spark.createDataFrame([(text,)], _RUN_SCHEMA).coalesce(1).write.mode("errorifexists").json(area.new_version())
    return text


def staged_spec_ids(spark: SparkSession, run_path: str) -> set[int]:
    records = posixpath.join(run_path, "records")
    if not path_exists(spark, records):
        return set()
    return {r["spec_id"] for r in read_json_lines(spark, records, CATALOG_SCHEMA).select("spec_id").distinct().collect()}


def catalog_in_batches(
    spark: SparkSession,
    specs: list[TableSpec],
    resolve: TableResolver,
    run_path: str,
    as_of,
    batch_size: int = 5,
    max_batches: int | None = None,
    type_style: str = "repr",
) -> DataFrame:
    """Stage the catalog of ``specs`` under ``run_path`` batch by batch and
    return the staged records.  ``max_batches`` bounds the work of one call;
    calling again with the same ``run_path`` resumes."""
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    run_as_of = _run_as_of(spark, run_path, as_of)
    done = staged_spec_ids(spark, run_path)
    # A table's specs stand together, so that it is scanned by one batch, or two where a batch ends.
    first = {s.table_name: s.spec_id for s in sorted(specs, key=lambda s: -s.spec_id)}
    todo = sorted((s for s in specs if s.spec_id not in done), key=lambda s: (first[s.table_name], s.spec_id))
    records = posixpath.join(run_path, "records")
    for i in range(0, len(todo), batch_size):
        if max_batches is not None and i // batch_size >= max_batches:
            break
        batch = build_catalog(spark, todo[i : i + batch_size], resolve, run_as_of, type_style)
        batch.write.mode("append").option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(records)
    if not path_exists(spark, records):
        return spark.createDataFrame([], CATALOG_SCHEMA)
    return read_json_lines(spark, records, CATALOG_SCHEMA)


def specs_left(spark: SparkSession, specs: list[TableSpec], run_path: str) -> int:
    done = staged_spec_ids(spark, run_path)
    return sum(1 for s in specs if s.spec_id not in done)
