"""Jobs that stage the catalog as JSON, export it, and check staged records."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecensus.jobs.catalog import CATALOG_TABLES_SQL, catalog_tables
from tablecensus.jobs.common import DEFAULT_AS_OF, read_specs, run_folder, tables
from tablecensus.model import CATALOG_SCHEMA, RECORD_SCHEMA, STAGED_SCHEMA, as_catalog
from tablecensus.operators.history import validation_reason
from tablecensus.plans import exports, staging
from tablecensus.plans.batched import catalog_in_batches

RECORD_FIELDS = [f.name for f in RECORD_SCHEMA.fields]
STAGED_FIELDS = [f.name for f in STAGED_SCHEMA.fields]


def staged_json_lines(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, stage_root: str | None = None) -> DataFrame:
    """Stage the catalog as a folder of JSON Lines (a new version replaces the
    previous one) and read the latest version back with the fixed schema."""
    area = staging.StagingArea(spark, stage_root or run_folder(spark, "staged_json_lines"))
    staging.write_json_lines(catalog_tables(spark, tables_dir, as_of), area.new_version())
    return staging.read_json_lines(spark, area.latest(), CATALOG_SCHEMA)


def staged_json_array(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, stage_root: str | None = None) -> DataFrame:
    """Stage the catalog as one JSON array file in spec order (a new version
    replaces the previous one) and read its elements back."""
    area = staging.StagingArea(spark, stage_root or run_folder(spark, "staged_json_array"))
    staging.write_json_array(catalog_tables(spark, tables_dir, as_of), area.new_version(), RECORD_FIELDS, ["spec_id"])
    return staging.read_json_array(spark, area.latest(), RECORD_SCHEMA)


def extract_and_stage_catalog(
    spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, stage_root: str | None = None
) -> DataFrame:
    """The whole cataloguing job: profile and describe every spec table, stage
    the records as one JSON array file (a new version replaces the previous
    one), and return the records read back from that file.

    Missing tables and non-temporal freshness columns fail the job before
    anything is written.
    """
    specs = read_specs(spark, tables_dir)
    root = stage_root or run_folder(spark, "extract_and_stage_catalog")
    return staging.extract_and_stage(spark, specs, tables(spark, tables_dir), root, as_of)


def catalog_batched_resume(
    spark: SparkSession,
    tables_dir: str,
    as_of=DEFAULT_AS_OF,
    batch_size: int = 5,
    run_dir: str | None = None,
    max_batches: int | None = None,
) -> DataFrame:
    """Catalog the spec list in bounded batches staged as they finish; rerun
    with the same ``run_dir`` to resume a stopped run."""
    path = run_dir or run_folder(spark, "catalog_batched_resume")
    specs = read_specs(spark, tables_dir)
    return catalog_in_batches(spark, specs, tables(spark, tables_dir), path, as_of, batch_size, max_batches)


def atlas_entities(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each catalog record as a hive_table entity for a metadata governance tool."""
    return exports.atlas_entities(catalog_tables(spark, tables_dir, as_of))


def amundsen_feed(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, stage_dir: str | None = None) -> DataFrame:
    """Catalog records as table-column rows for a data discovery tool, staged as JSON Lines."""
    feed = exports.discovery_feed(catalog_tables(spark, tables_dir, as_of))
    path = stage_dir or posixpath.join(run_folder(spark, "amundsen_feed"), "feed")
    staging.write_json_lines(feed, path)
    return staging.read_json_lines(spark, path, feed.schema)


def staged_catalog_roundtrip(spark: SparkSession, tables_dir: str, stage_dir: str | None = None, history_table: str = "staged_catalog") -> DataFrame:
    """Write staged records as one JSON array file and load them back with the fixed schema."""
    path = stage_dir or posixpath.join(run_folder(spark, "staged_catalog_roundtrip"), "records")
    staged = as_catalog(tables(spark, tables_dir)(history_table), STAGED_SCHEMA)
    order = ["run_id", "staged_at", "database_name", "table_name", "row_count", "last_updated"]
    staging.write_json_array(staged, path, STAGED_FIELDS, order)
    return staging.read_json_array(spark, path, STAGED_SCHEMA).drop("element_position")


def staged_catalog_validation(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, history_table: str = "staged_catalog"
) -> DataFrame:
    """Check staged records against the catalog record schema.

    Passing records go to ``<out>/outcome=passed`` and failing ones, with
    their reason, to ``<out>/outcome=quarantined``, in one write.  Returns one
    row per input record with its reason, null when it passed.
    """
    path = out_dir or posixpath.join(run_folder(spark, "staged_catalog_validation"), "validated")
    staged = as_catalog(tables(spark, tables_dir)(history_table), STAGED_SCHEMA)
    reason = validation_reason(staged)
    checked = staged.select(
        *STAGED_FIELDS,
        reason.alias("reason"),
        F.when(reason.isNull(), "passed").otherwise("quarantined").alias("outcome"),
    )
    checked.write.mode("errorifexists").partitionBy("outcome").parquet(path)
    written = spark.read.schema(checked.schema).parquet(path)  # there are no files to tell it when nothing was staged
    return written.select("run_id", "staged_at", "database_name", "table_name", "reason")


STAGED_JSON_LINES_SQL = CATALOG_TABLES_SQL
EXTRACT_AND_STAGE_CATALOG_SQL = CATALOG_TABLES_SQL
CATALOG_BATCHED_RESUME_SQL = CATALOG_TABLES_SQL
STAGED_JSON_ARRAY_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY spec_id) AS INTEGER) AS element_position, "
    "database_name, table_name, row_count, last_updated, columns FROM (" + CATALOG_TABLES_SQL + ")"
)
ATLAS_ENTITIES_SQL = (
    "SELECT spec_id, 'hive_table' AS typeName, "
    "{'name': table_name, 'qualifiedName': database_name || '.' || table_name} AS attributes, "
    "to_json({'typeName': 'hive_table', 'attributes': "
    "{'name': table_name, 'qualifiedName': database_name || '.' || table_name}})::VARCHAR AS entity_json "
    "FROM (" + CATALOG_TABLES_SQL + ")"
)
STAGED_CATALOG_ROUNDTRIP_SQL = "SELECT * FROM staged_catalog"

STAGED_CATALOG_VALIDATION_SQL = """
SELECT run_id, staged_at, database_name, table_name,
  CASE WHEN row_count IS NULL OR last_updated IS NULL THEN 'null_field'
       WHEN row_count < 0 THEN 'negative_count'
       WHEN NOT coalesce(
              (regexp_full_match(last_updated, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{6})?')
               AND try_strptime(last_updated, ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) IS NOT NULL)
              OR (regexp_full_match(last_updated, '\\d{4}-\\d{2}-\\d{2}')
               AND try_strptime(last_updated, '%Y-%m-%d') IS NOT NULL), false) THEN 'bad_time'
       WHEN len(columns) = 0 THEN 'empty_columns' END AS reason
FROM staged_catalog
"""
