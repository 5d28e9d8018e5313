"""A catalog whose counts and maxima are computed by the source database.

The column listing of every spec table comes from one ``information_schema``
query; then each spec gets exactly one statement, ``SELECT COUNT(*),
MAX(<freshness column>)``, so only one row per table travels.  Column types
are the database's own names.  One schema governs both the listing and the
counting.  Freshness follows the catalog's rules: a missing, wrongly cased
or null-only column falls back to ``as_of``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecensus.functions.timefmt import iso_literal, iso_text
from tablecensus.model import CATALOG_SCHEMA, TableSpec, as_catalog
from tablecensus.plans.staging import stage_catalog
from tablecensus.plans.union import union_all
from tablecensus.sources.jdbc import JdbcSource

SOURCE_TEMPORAL_TYPES = ("timestamp without time zone", "timestamp with time zone", "date")


def plan_statements(specs: list[TableSpec], listing: list[tuple], source: JdbcSource) -> list[tuple[TableSpec, list, str]]:
    """For each spec whose table is listed: its ordered (name, type) columns
    and the one statement that profiles it.  ``listing`` holds
    (table_name, ordinal_position, column_name, data_type) tuples; exact
    repeats count once."""
    columns: dict[str, list] = {}
    for table, pos, name, dtype in sorted(set(listing), key=lambda r: (r[0], r[1], r[2])):
        columns.setdefault(table, []).append((name, dtype))
    planned = []
    for spec in sorted(specs, key=lambda s: s.spec_id):
        if spec.table_name not in columns:
            continue
        cols = columns[spec.table_name]
        types = dict(cols)
        ts = spec.timestamp_column if spec.timestamp_column in types else None
        if ts is not None and types[ts] not in SOURCE_TEMPORAL_TYPES:
            raise TypeError(f"freshness column {ts!r} of table {spec.table_name!r} is {types[ts]}, not a timestamp or date")
        planned.append((spec, cols, source.profile_sql(spec.table_name, ts)))
    return planned


def catalog_in_source(spark: SparkSession, specs: list[TableSpec], source: JdbcSource, as_of) -> DataFrame:
    """One catalog record per spec whose table the source lists in its schema."""
    names = sorted({s.table_name for s in specs})
    listing = [
        (r.table_name, r.ordinal_position, r.column_name, r.data_type)
        for r in source.column_listing(spark, names).select("table_name", "ordinal_position", "column_name", "data_type").collect()
    ]
    branches = []
    for spec, cols, sql in plan_statements(specs, listing, source):
        latest = F.col("latest")
        is_date = dict(cols).get(spec.timestamp_column) == "date"
        text = F.when(latest.isNotNull(), latest.cast("date").cast("string") if is_date else iso_text(latest))
        branches.append(
            source.query(spark, sql).select(
                F.lit(spec.spec_id).cast("bigint").alias("spec_id"),
                F.lit(spec.database_name).alias("database_name"),
                F.lit(spec.table_name).alias("table_name"),
                F.col("row_count").cast("bigint").alias("row_count"),
                F.coalesce(text, F.lit(iso_literal(as_of))).alias("last_updated"),
                F.array(*[F.struct(F.lit(n).alias("column_name"), F.lit(t).alias("data_type")) for n, t in cols]).alias(
                    "columns"
                ),
            )
        )
    if not branches:
        return spark.createDataFrame([], CATALOG_SCHEMA)
    return as_catalog(union_all(branches), CATALOG_SCHEMA)


def stage_catalog_in_source(
    spark: SparkSession, specs: list[TableSpec], source: JdbcSource, stage_root: str, as_of, layout: str = "array"
) -> str:
    """Stage the catalog that the database computes as a new version under ``stage_root``; returns its folder."""
    return stage_catalog(catalog_in_source(spark, specs, source, as_of), stage_root, layout)
