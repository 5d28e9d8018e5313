"""The demo database: two generated tables loaded with their declared types,
and the all-in-one run that sets them up and catalogs them."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecensus.model import RECORD_SCHEMA, TableSpec
from tablecensus.operators import synthetic
from tablecensus.operators.contract import DEMO_PRODUCTS, DEMO_USERS
from tablecensus.plans.catalog import build_catalog
from tablecensus.plans.loading import typed_load
from tablecensus.plans.staging import read_json_array, write_json_array
from tablecensus.plans.union import union_all
from tablecensus.sources.files import LatestVersionTables, StagingArea

DEMO_SPECS = (("users", "created_at"), ("products", "last_modified"))


def setup_demo_database(
    spark: SparkSession, db_root: str, n_users: int, n_products: int, seed: int, as_of
) -> DataFrame:
    """Generate the demo tables and load each as a new version under ``db_root``,
    replacing the previous tables.  Generated rows meet the declared types and
    keys by construction, so each table is one typed write.  Returns per table: row_count,
    distinct_ids, min_id and max_id, read back from the loaded tables."""
    loads = [
        (DEMO_USERS, synthetic.users(spark, n_users, seed, as_of)),
        (DEMO_PRODUCTS, synthetic.products(spark, n_products, seed, as_of)),
    ]
    summaries = []
    for contract, rows in loads:
        loaded = typed_load(spark, rows, contract, db_root)
        summaries.append(
            loaded.agg(
                F.lit(contract.name).alias("table_name"),
                F.count(F.lit(1)).alias("row_count"),
                F.count_distinct("id").alias("distinct_ids"),
                F.min("id").cast("bigint").alias("min_id"),
                F.max("id").cast("bigint").alias("max_id"),
            )
        )
    return union_all(summaries)


def demo_tables(spark: SparkSession, db_root: str) -> LatestVersionTables:
    return LatestVersionTables(spark, db_root)


def setup_and_extract(
    spark: SparkSession,
    db_root: str,
    stage_root: str,
    n_users: int,
    n_products: int,
    seed: int,
    as_of,
    database_name: str = "metadata_source",
) -> DataFrame:
    """Set up the demo tables, catalog them as read back from the database and
    stage the records as one JSON array file; return the staged records."""
    setup_demo_database(spark, db_root, n_users, n_products, seed, as_of)
    specs = [TableSpec(t, c, database_name, i) for i, (t, c) in enumerate(DEMO_SPECS, start=1)]
    catalog = build_catalog(spark, specs, demo_tables(spark, db_root), as_of)
    area = StagingArea(spark, stage_root)
    write_json_array(catalog, area.new_version(), [f.name for f in RECORD_SCHEMA.fields], ["spec_id"])
    return read_json_array(spark, area.latest(), RECORD_SCHEMA).drop("element_position")
