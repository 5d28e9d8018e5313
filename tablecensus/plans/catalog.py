"""The catalog over a spec list, as one lazy DataFrame.

Each distinct table of the list is resolved once (metadata only) and scanned
once by a global aggregate that counts its rows and takes the maximum of
every freshness column its specs name.  The one-row aggregates are unioned
(union branches are independent stages, so the tables are scanned in
parallel) and joined on the table name to a small frame holding each spec
and its table's described columns.  One action runs the
whole catalog and no count or timestamp passes through Python.
"""

from __future__ import annotations

from collections import OrderedDict
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tablecensus.functions.identifiers import sql_identifier, sql_string
from tablecensus.functions.timefmt import iso_literal, iso_text_sql, is_temporal
from tablecensus.model import CATALOG_SCHEMA, COLUMNS_TYPE, TableSpec, as_catalog
from tablecensus.operators.profiling import find_column, freshness_field
from tablecensus.operators.schema import describe_columns
from tablecensus.plans.union import union_all
from tablecensus.sources.tables import MissingTableError, TableResolver

SPEC_PROFILE_SCHEMA = StructType(
    [
        StructField("spec_id", LongType()),
        StructField("database_name", StringType()),
        StructField("table_name", StringType()),
        StructField("timestamp_column", StringType()),
        StructField("column_found", BooleanType()),
        StructField("row_count", LongType()),
        StructField("max_text", StringType()),
        StructField("columns", COLUMNS_TYPE),
    ]
)


def group_by_table(specs: list[TableSpec]) -> "OrderedDict[str, list[TableSpec]]":
    groups: OrderedDict[str, list[TableSpec]] = OrderedDict()
    for spec in specs:
        groups.setdefault(spec.table_name, []).append(spec)
    return groups


def resolve_all(resolve: TableResolver, names, threads: int = 8) -> dict[str, DataFrame]:
    """Resolve every table before anything runs, naming each one that is missing.

    Resolution reads only metadata (file footers or result columns); the
    tables are resolved by a few threads at once, since each waits on I/O.
    """
    names = list(dict.fromkeys(names))

    def one(name):
        try:
            return name, resolve(name)
        except MissingTableError:
            return name, None

    with ThreadPoolExecutor(max_workers=max(1, min(threads, len(names)))) as pool:
        resolved = dict(pool.map(one, names))
    missing = [n for n, df in resolved.items() if df is None]
    if missing:
        raise MissingTableError(", ".join(missing), "no such table in the source")
    return resolved


_SPEC_ROWS_SCHEMA = StructType(
    [
        StructField("spec_id", LongType()),
        StructField("database_name", StringType()),
        StructField("table_name", StringType()),
        StructField("timestamp_column", StringType()),
        StructField("column_found", BooleanType()),
        StructField("columns", COLUMNS_TYPE),
    ]
)


def table_aggregate(df: DataFrame, table_name: str, fields: list[StructField]) -> DataFrame:
    """One row: table_name, row_count and ``maxima``, a map from each freshness
    column to the ISO text of its maximum.  One scan, reading only those columns."""
    entries = ", ".join(
        f"{sql_string(f.name)}, {iso_text_sql(f'max({sql_identifier(f.name)})', f.dataType)}" for f in fields
    )
    maxima = f"map({entries})" if fields else "CAST(map() AS map<string,string>)"
    return df.agg(
        F.expr(f"{sql_string(table_name)} AS table_name"),
        F.expr("count(1) AS row_count"),
        F.expr(f"{maxima} AS maxima"),
    )


def spec_profiles(
    spark: SparkSession,
    specs: list[TableSpec],
    resolve: TableResolver,
    *,
    type_style: str = "repr",
    freshness: bool = True,
    counts: bool = True,
) -> DataFrame:
    """One row per spec: spec_id, database_name, table_name, timestamp_column,
    column_found, row_count, max_text (ISO text of the freshness maximum, null
    when not found or empty) and columns.  One scan per distinct table; without
    ``counts``, only of tables with a freshness column, and row_count is null
    for the others.

    The per-table aggregates are unioned (one row each) and joined on the
    table name to a small frame of the specs and their schemas, so the plan
    carries no per-spec literals.
    """
    groups = group_by_table(specs)
    frames = resolve_all(resolve, groups)
    branches, spec_rows = [], []
    for table, table_specs in groups.items():
        schema = frames[table].schema
        fields: list[StructField] = []
        for spec in table_specs:
            field = freshness_field(schema, spec.timestamp_column, table) if freshness else None
            if field is not None and field.name not in [f.name for f in fields]:
                fields.append(field)
        if counts or fields:
            branches.append(table_aggregate(frames[table], table, fields))
        described = describe_columns(schema, type_style)
        for spec in table_specs:
            found = find_column(schema, spec.timestamp_column) is not None
            spec_rows.append(
                (spec.spec_id, spec.database_name, spec.table_name, spec.timestamp_column, found, described)
            )
    if not spec_rows:
        return spark.createDataFrame([], SPEC_PROFILE_SCHEMA)
    facts = spark.createDataFrame(spec_rows, _SPEC_ROWS_SCHEMA)
    aggregates = union_all(branches) if branches else spark.createDataFrame(
        [], "table_name string, row_count bigint, maxima map<string,string>")
    joined = facts.join(aggregates, on="table_name", how="left")
    return joined.select(
        "spec_id",
        "database_name",
        "table_name",
        "timestamp_column",
        "column_found",
        "row_count",
        F.expr("try_element_at(maxima, timestamp_column)").alias("max_text"),
        "columns",
    )


def build_catalog(
    spark: SparkSession,
    specs: list[TableSpec],
    resolve: TableResolver,
    as_of,
    type_style: str = "repr",
) -> DataFrame:
    """The catalog: one typed record per spec, repeated specs repeated.

    last_updated is the freshness column's maximum as ISO text, or the text of
    ``as_of`` when the spec names no column, the column is not found, or it
    has no non-null value.  Fails before running when a table is missing or a
    freshness column is not temporal.
    """
    prof = spec_profiles(spark, specs, resolve, type_style=type_style)
    return as_catalog(
        prof.select(
            "spec_id",
            "database_name",
            "table_name",
            "row_count",
            F.coalesce("max_text", F.lit(iso_literal(as_of))).alias("last_updated"),
            "columns",
        ),
        CATALOG_SCHEMA,
    )


def flatten(catalog: DataFrame, position_column: str = "column_position") -> DataFrame:
    """One row per record and column: the record's scalar fields beside the
    column's position (from 1), name and type.  Records without columns give no rows."""
    scalars = [c for c in catalog.columns if c != "columns"]
    return catalog.select(*scalars, F.posexplode("columns").alias("_pos", "_col")).select(
        *scalars,
        (F.col("_pos") + 1).cast("int").alias(position_column),
        F.col("_col.column_name").alias("column_name"),
        F.col("_col.data_type").alias("data_type"),
    )


def row_counts(spark: SparkSession, table_names: list[str], resolve: TableResolver) -> DataFrame:
    """Exact row count of each distinct table, one aggregate each, reading no columns."""
    names = list(OrderedDict.fromkeys(table_names))
    frames = resolve_all(resolve, names)
    branches = [frames[n].agg(F.expr(f"{sql_string(n)} AS table_name"), F.expr("count(1) AS row_count")) for n in names]
    if not branches:
        schema = StructType([StructField("table_name", StringType()), StructField("row_count", LongType())])
        return spark.createDataFrame([], schema)
    return union_all(branches)


def freshness_report(spark: SparkSession, specs: list[TableSpec], resolve: TableResolver, as_of) -> DataFrame:
    """Per spec, where its freshness came from: reason is no_column (none
    named), missing_column (no exact match), no_values (only nulls) or data;
    last_updated is the maximum's text for data, else ``as_of``'s text."""
    prof = spec_profiles(spark, specs, resolve, counts=False)
    reason = (
        F.when(F.col("timestamp_column").isNull(), "no_column")
        .when(~F.col("column_found"), "missing_column")
        .when(F.col("max_text").isNull(), "no_values")
        .otherwise("data")
    )
    return prof.select(
        "spec_id",
        "table_name",
        reason.alias("reason"),
        F.coalesce("max_text", F.lit(iso_literal(as_of))).alias("last_updated"),
    )


def column_freshness(spark: SparkSession, specs: list[TableSpec], resolve: TableResolver) -> DataFrame:
    """Specs whose freshness column exists: the maximum's ISO text, null when empty."""
    prof = spec_profiles(spark, specs, resolve, counts=False)
    return prof.where("column_found").select("spec_id", "table_name", "timestamp_column", F.col("max_text").alias("last_updated"))


SPEC_CHECK_SCHEMA = StructType(
    [
        StructField("spec_id", LongType()),
        StructField("table_name", StringType()),
        StructField("status", StringType()),
        StructField("repeated", BooleanType()),
    ]
)


def check_specs(spark: SparkSession, specs: list[TableSpec], resolve: TableResolver) -> DataFrame:
    """Check a spec list against the tables' schemas before a catalog run.

    status: missing_table, no_column, case_mismatch (matches only ignoring
    case), missing_column, not_temporal, or ok.  repeated is true when an
    earlier spec names the same database, table and column (nulls equal).
    Reads schemas only.
    """
    rows, seen = [], set()
    schemas: dict[str, StructType | None] = {}
    for spec in sorted(specs, key=lambda s: s.spec_id):
        if spec.table_name not in schemas:
            try:
                schemas[spec.table_name] = resolve(spec.table_name).schema
            except MissingTableError:
                schemas[spec.table_name] = None
        schema = schemas[spec.table_name]
        if schema is None:
            status = "missing_table"
        elif spec.timestamp_column is None:
            status = "no_column"
        else:
            field = find_column(schema, spec.timestamp_column)
            if field is None:
                folded = spec.timestamp_column.lower()
                status = "case_mismatch" if any(f.name.lower() == folded for f in schema.fields) else "missing_column"
            else:
                status = "ok" if is_temporal(field.dataType) else "not_temporal"
        key = (spec.database_name, spec.table_name, spec.timestamp_column)
        rows.append((spec.spec_id, spec.table_name, status, key in seen))
        seen.add(key)
    return spark.createDataFrame(rows, SPEC_CHECK_SCHEMA)


def staleness(spark: SparkSession, specs: list[TableSpec], resolve: TableResolver, as_of) -> DataFrame:
    """Per spec: last_updated, whether it came from the data, and age_hours,
    the hours from that time to ``as_of`` (null when it fell back)."""
    from tablecensus.functions.timefmt import ntz_literal, parse_iso_time

    prof = spec_profiles(spark, specs, resolve, counts=False)
    when_text = F.col("max_text")
    age = F.timestamp_diff("MICROSECOND", parse_iso_time(when_text), ntz_literal(as_of)) / F.lit(3.6e9)
    return prof.select(
        "spec_id",
        "table_name",
        F.coalesce(when_text, F.lit(iso_literal(as_of))).alias("last_updated"),
        when_text.isNotNull().alias("from_data"),
        age.alias("age_hours"),
    )
