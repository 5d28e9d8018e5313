"""Column profiling jobs: completeness, distinct values, value ranges, quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from tablecensus.jobs.catalog import _FOLDER_TABLES, _ISO
from tablecensus.jobs.common import read_specs, tables
from tablecensus.operators import column_stats as stats
from tablecensus.operators import dominant_values as dominant
from tablecensus.operators import join_keys
from tablecensus.operators import personal_data as personal
from tablecensus.operators import table_keys as keys
from tablecensus.operators.arrivals import rows_per_day, with_silent_days
from tablecensus.plans.catalog import resolve_all
from tablecensus.plans.union import union_all

SOURCE_TABLES = ("users", "products", "source_columns", "staged_catalog")


def named_tables(spark: SparkSession, tables_dir: str, specs_table: str = "table_specs") -> dict[str, DataFrame]:
    """Every table that the spec list names, once."""
    return resolve_all(tables(spark, tables_dir), [s.table_name for s in read_specs(spark, tables_dir, specs_table)])


def join_key_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which columns of the named tables refer to a key column of any of them."""
    return join_keys.join_key_candidates(spark, named_tables(spark, tables_dir))


def dominant_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values that fill at least a twentieth of a column of the named tables."""
    return dominant.dominant_values(spark, named_tables(spark, tables_dir))


def table_keys(spark: SparkSession, tables_dir: str, width: int = 3) -> DataFrame:
    """The smallest column combinations that identify a row of each named table."""
    return keys.table_keys(spark, named_tables(spark, tables_dir), width)


def personal_data_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text columns of the named tables that hold email addresses, network addresses or payment card numbers."""
    return personal.personal_data_columns(spark, named_tables(spark, tables_dir))


def column_null_counts(spark: SparkSession, tables_dir: str, specs_table: str = "table_specs") -> DataFrame:
    """Nulls in every top-level column of every table the spec list names."""
    names = list(dict.fromkeys(s.table_name for s in read_specs(spark, tables_dir, specs_table)))
    if not names:
        return spark.createDataFrame(
            [], "table_name string, column_position int, column_name string, row_count bigint, null_count bigint")
    frames = resolve_all(tables(spark, tables_dir), names)
    return union_all([stats.null_counts(frames[n], n) for n in names])


def column_distinct_estimates(
    spark: SparkSession, tables_dir: str, table_names: tuple[str, ...] = SOURCE_TABLES
) -> DataFrame:
    """Estimated distinct values of every top-level column of the source tables, one pass each."""
    frames = resolve_all(tables(spark, tables_dir), list(table_names))
    return union_all([stats.distinct_estimates(frames[n], n) for n in table_names])


def column_min_max(spark: SparkSession, tables_dir: str, table_names: tuple[str, ...] = ("users", "products")) -> DataFrame:
    """Smallest and largest value of every orderable column of the source tables."""
    frames = resolve_all(tables(spark, tables_dir), list(table_names))
    return union_all([stats.min_max(frames[n], n) for n in table_names])


def timestamp_quantiles(
    spark: SparkSession,
    tables_dir: str,
    columns: tuple[tuple[str, str], ...] = (("users", "created_at"), ("products", "last_modified")),
) -> DataFrame:
    """Approximate quartiles of each source table's freshness column."""
    frames = resolve_all(tables(spark, tables_dir), [t for t, _ in columns])
    return union_all([stats.quantiles(frames[t], t, c) for t, c in columns])


COLUMN_NULL_COUNTS_SQL = (
    "WITH counts AS ("
    + "\n  UNION ALL ".join(
        f"""SELECT '{t}' AS table_name, column_name, count(*) AS row_count, CAST(sum(v) AS BIGINT) AS null_count
  FROM (UNPIVOT (SELECT CASE WHEN COLUMNS(*) IS NULL THEN 1 ELSE 0 END FROM {t})
        ON COLUMNS(*) INTO NAME column_name VALUE v) GROUP BY column_name"""
        for t in _FOLDER_TABLES
    )
    + """)
SELECT n.table_name, CAST(c.ordinal_position AS INTEGER) AS column_position, n.column_name, n.row_count, n.null_count
FROM counts n JOIN information_schema.columns c ON c.table_name = n.table_name AND c.column_name = n.column_name
WHERE n.table_name IN (SELECT table_name FROM table_specs)"""
)


PERSONAL_DATA_COLUMNS_SQL = (
    "WITH texts AS ("
    + "\n  UNION ALL ".join(
        f"""SELECT '{t}' AS table_name, column_name, v, (SELECT count(*) FROM {t}) AS row_count
  FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM {t}) ON COLUMNS(*) INTO NAME column_name VALUE v)"""
        for t in _FOLDER_TABLES
    )
    + r"""),
kinds AS (
  SELECT table_name, column_name, row_count, unnest([
    CASE WHEN regexp_matches(v, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2}') THEN 'email' END,
    CASE WHEN regexp_matches(v, '(^|[^0-9])((25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])\.){3}(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])([^0-9]|$)')
         THEN 'ip_address' END,
    CASE WHEN len(list_filter(regexp_extract_all(v, '[0-9]+'), lambda run: length(run) BETWEEN 13 AND 19 AND
           list_sum(list_transform(range(1, length(run) + 1), lambda i:
             CASE WHEN i % 2 = 1 THEN CAST(run[-i] AS INTEGER)
                  ELSE CAST(run[-i] AS INTEGER) * 2 - CASE WHEN run[-i] > '4' THEN 9 ELSE 0 END END)) % 10 = 0)) > 0
         THEN 'card_number' END]) AS kind
  FROM texts JOIN information_schema.columns c USING (table_name, column_name)
  WHERE c.data_type = 'VARCHAR' AND table_name IN (SELECT table_name FROM table_specs))
SELECT table_name, column_name, kind, count(*) AS matching_rows, row_count
FROM kinds WHERE kind IS NOT NULL GROUP BY ALL"""
)


def _min_max_sql(table: str, numbers, texts, times) -> list[str]:
    parts = [
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, CAST(min({c}) AS DOUBLE) AS min_number, "
        f"CAST(max({c}) AS DOUBLE) AS max_number, CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text "
        f"FROM {table}"
        for c in numbers
    ]
    parts += [f"SELECT '{table}', '{c}', NULL, NULL, min({c}), max({c}) FROM {table}" for c in texts]
    parts += [
        f"SELECT '{table}', '{c}', NULL, NULL, {_ISO.format(v=f'min({c})')}, {_ISO.format(v=f'max({c})')} FROM {table}"
        for c in times
    ]
    return parts


COLUMN_MIN_MAX_SQL = "\nUNION ALL ".join(
    _min_max_sql("users", ["id"], ["name", "email"], ["created_at"])
    + _min_max_sql("products", ["id", "price"], ["item_name", "category"], ["last_modified"])
)


def daily_arrivals(spark: SparkSession, tables_dir: str, specs_table: str = "table_specs") -> DataFrame:
    """Rows per day in every table with a freshness column, and the silent days
    before each; specs whose column the table lacks, or that is no date or
    timestamp, give no rows."""
    specs = read_specs(spark, tables_dir, specs_table)
    pairs = list(dict.fromkeys((s.table_name, s.timestamp_column) for s in specs if s.timestamp_column is not None))
    frames = resolve_all(tables(spark, tables_dir), [t for t, _ in pairs]) if pairs else {}
    dated = {t: {f.name for f in df.schema if isinstance(f.dataType, (DateType, TimestampType, TimestampNTZType))}
             for t, df in frames.items()}
    days = [rows_per_day(frames[t], t, c) for t, c in pairs if c in dated[t]]
    none = spark.createDataFrame([], "table_name string, timestamp_column string, day date, row_count bigint")
    return with_silent_days(union_all(days) if days else none)


_DATED_COLUMNS = {"users": "created_at", "products": "last_modified", "staged_catalog": "staged_at", "orders": "o_orderdate",
                  "lineitem": "l_shipdate", "events": "ts"}

DAILY_ARRIVALS_SQL = (
    "WITH days AS ("
    + "\n  UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS timestamp_column, CAST({c} AS DATE) AS day, count(*) AS row_count "
        f"FROM {t} WHERE {c} IS NOT NULL GROUP BY ALL"
        for t, c in _DATED_COLUMNS.items()
    )
    + """)
SELECT *, CAST(coalesce(date_diff('day', lag(day) OVER w, day) - 1, 0) AS INTEGER) AS silent_days
FROM days WHERE (table_name, timestamp_column) IN (SELECT table_name, timestamp_column FROM table_specs WHERE timestamp_column IS NOT NULL)
WINDOW w AS (PARTITION BY table_name, timestamp_column ORDER BY day)"""
)
