"""Jobs over the history of staged catalog records (table ``staged_catalog``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecensus.jobs.common import DEFAULT_AS_OF, tables
from tablecensus.operators import as_of, staleness
from tablecensus.operators import history as ops
from tablecensus.operators.source_drift import drift_against_listing
from tablecensus.operators.sync_plan import sync_plan
from tablecensus.sources.listing import read_listing

_LATEST_CTE = """
latest AS (
  SELECT database_name, table_name, run_id, staged_at, row_count, last_updated, columns FROM (
    SELECT *, row_number() OVER (PARTITION BY database_name, table_name
                                 ORDER BY run_id DESC, staged_at DESC) AS rn
    FROM (SELECT DISTINCT * FROM staged_catalog)) WHERE rn = 1)
"""

CATALOG_MERGE_LATEST_SQL = "WITH" + _LATEST_CTE + "SELECT * FROM latest"

LARGEST_TABLES_SQL = (
    "WITH"
    + _LATEST_CTE
    + """
SELECT CAST(row_number() OVER (ORDER BY row_count DESC, database_name, table_name) AS INTEGER) AS rank,
       database_name, table_name, row_count
FROM latest WHERE row_count IS NOT NULL
ORDER BY row_count DESC, database_name, table_name LIMIT 20
"""
)

_PAIRS_CTE = """
d AS (SELECT DISTINCT * FROM staged_catalog),
w AS (
  SELECT database_name, table_name, run_id, row_count, columns,
         lag(run_id) OVER win AS previous_run_id,
         lag(row_count) OVER win AS previous_count,
         lag(columns) OVER win AS previous_columns,
         row_number() OVER win AS rn
  FROM d WINDOW win AS (PARTITION BY database_name, table_name ORDER BY run_id, staged_at)),
p AS (SELECT * FROM w WHERE rn > 1)
"""

ROW_COUNT_GROWTH_SQL = (
    "WITH"
    + _PAIRS_CTE
    + """
SELECT database_name, table_name, run_id, previous_run_id, row_count, previous_count,
       row_count - previous_count AS change,
       CASE WHEN previous_count <> 0 THEN CAST(row_count AS DOUBLE) / previous_count END AS ratio
FROM p
"""
)

SCHEMA_DRIFT_SQL = (
    "WITH"
    + _PAIRS_CTE
    + """,
cur AS (SELECT database_name, table_name, run_id, previous_run_id, unnest(columns) AS c FROM p),
prv AS (SELECT database_name, table_name, run_id, previous_run_id, unnest(previous_columns) AS c FROM p),
j AS (
  SELECT coalesce(cur.database_name, prv.database_name) AS database_name,
         coalesce(cur.table_name, prv.table_name) AS table_name,
         coalesce(cur.run_id, prv.run_id) AS run_id,
         coalesce(cur.previous_run_id, prv.previous_run_id) AS previous_run_id,
         cur.c.column_name AS new_name, cur.c.data_type AS new_type,
         prv.c.column_name AS old_name, prv.c.data_type AS old_type
  FROM cur FULL OUTER JOIN prv
    ON cur.database_name = prv.database_name AND cur.table_name = prv.table_name
   AND cur.run_id = prv.run_id AND cur.previous_run_id = prv.previous_run_id
   AND cur.c.column_name = prv.c.column_name)
SELECT database_name, table_name, run_id, previous_run_id,
       CASE WHEN old_name IS NULL THEN 'added' WHEN new_name IS NULL THEN 'dropped' ELSE 'retyped' END AS change,
       coalesce(new_name, old_name) AS column_name,
       CASE WHEN old_name IS NULL THEN NULL ELSE old_type END AS old_type,
       CASE WHEN new_name IS NULL THEN NULL ELSE new_type END AS new_type
FROM j WHERE old_name IS NULL OR new_name IS NULL OR old_type <> new_type
"""
)

STAGED_CATALOG_LISTING_SQL = """
WITH d AS (SELECT DISTINCT * FROM staged_catalog),
e AS (SELECT run_id, database_name, table_name, row_count, last_updated, columns,
             unnest(generate_series(1, len(columns))) AS pos FROM d)
SELECT run_id, database_name, table_name, row_count, last_updated, CAST(pos AS INTEGER) AS column_position,
       columns[pos].column_name AS column_name, columns[pos].data_type AS data_type
FROM e
"""

STALE_TABLES_SQL = (
    "WITH"
    + _LATEST_CTE
    + """,
t AS (SELECT database_name, table_name,
             CAST(try_strptime(replace(last_updated, ' ', 'T'),
                  ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d']) AS TIMESTAMP) AS last_updated_time
      FROM latest)
SELECT database_name, table_name, last_updated_time,
       CAST(epoch_us(TIMESTAMP '2025-01-01 00:00:00' - last_updated_time) AS DOUBLE) / 3600000000.0 AS age_hours
FROM t WHERE last_updated_time < TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 30 DAY
"""
)

NEW_AND_DROPPED_TABLES_SQL = """
WITH t AS (
  SELECT database_name, table_name, min(staged_at) AS first_staged_at, max(staged_at) AS last_staged_at,
         count(DISTINCT run_id) AS runs
  FROM staged_catalog GROUP BY database_name, table_name)
SELECT *, CASE WHEN last_staged_at < TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 14 DAY THEN 'gone'
               WHEN first_staged_at >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 14 DAY THEN 'new'
               ELSE 'current' END AS status
FROM t
"""


def _staged(spark: SparkSession, tables_dir: str, history_table: str) -> DataFrame:
    return tables(spark, tables_dir)(history_table)


def catalog_merge_latest(
    spark: SparkSession, tables_dir: str, catalog_root: str | None = None, history_table: str = "staged_catalog"
) -> DataFrame:
    """Upsert the staged records into the current catalog: for each table, its
    record from the latest run.  Rerun with the same ``catalog_root`` to merge
    later records into the same catalog."""
    from tablecensus.jobs.common import run_folder
    from tablecensus.plans.history import upsert_current_catalog

    root = catalog_root or run_folder(spark, "catalog_merge_latest")
    return upsert_current_catalog(spark, _staged(spark, tables_dir, history_table), root)


def largest_tables(spark: SparkSession, tables_dir: str, k: int = 20, history_table: str = "staged_catalog") -> DataFrame:
    """Top k tables by row count in the current catalog."""
    return ops.largest_tables(_staged(spark, tables_dir, history_table), k)


def row_count_growth(spark: SparkSession, tables_dir: str, history_table: str = "staged_catalog") -> DataFrame:
    """How each table's row count changes between consecutive staged runs."""
    return ops.row_count_growth(_staged(spark, tables_dir, history_table))


def schema_drift(spark: SparkSession, tables_dir: str, history_table: str = "staged_catalog") -> DataFrame:
    """Columns added, dropped or retyped between consecutive staged runs of a table."""
    return ops.schema_drift(_staged(spark, tables_dir, history_table))


def schema_drift_normalised(spark: SparkSession, tables_dir: str, history_table: str = "staged_catalog") -> DataFrame:
    """Drift between consecutive staged runs where a switch of type vocabulary
    alone is not a retype."""
    return ops.schema_drift(_staged(spark, tables_dir, history_table), normalise_vocabulary=True)


def staged_catalog_listing(spark: SparkSession, tables_dir: str, history_table: str = "staged_catalog") -> DataFrame:
    """Staged records flattened to one row per record and column."""
    return ops.staged_listing(_staged(spark, tables_dir, history_table))


def stale_tables(
    spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, threshold_days: float = 30, history_table: str = "staged_catalog"
) -> DataFrame:
    """Tables whose latest staged freshness is older than the threshold."""
    return ops.stale_tables(_staged(spark, tables_dir, history_table), as_of, threshold_days)


def new_and_dropped_tables(
    spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, window_days: float = 14, history_table: str = "staged_catalog"
) -> DataFrame:
    """Tables that appeared recently in the staged runs, or stopped being staged."""
    return ops.table_lifecycle(_staged(spark, tables_dir, history_table), as_of, window_days)


def schema_drift_vs_source(
    spark: SparkSession,
    tables_dir: str,
    history_table: str = "staged_catalog",
    listing_table: str = "source_columns",
) -> DataFrame:
    """Differences between each table's latest staged columns and the source's current listing."""
    folder = tables(spark, tables_dir)
    return drift_against_listing(folder(history_table), read_listing(folder(listing_table)))


def emptied_tables(spark: SparkSession, tables_dir: str, history_table: str = "staged_catalog") -> DataFrame:
    """Tables that were emptied between consecutive staged runs, and whether they still are."""
    return ops.emptied_tables(_staged(spark, tables_dir, history_table))


def type_change_summary(spark: SparkSession, tables_dir: str, history_table: str = "staged_catalog") -> DataFrame:
    """Counts of each column type change between staged runs, for migration planning."""
    return ops.type_change_summary(_staged(spark, tables_dir, history_table))


EMPTIED_TABLES_SQL = (
    "WITH"
    + _PAIRS_CTE
    + ","
    + _LATEST_CTE
    + """SELECT p.database_name, p.table_name, p.run_id, p.previous_run_id, p.previous_count,
       l.row_count AS latest_count
FROM p LEFT JOIN latest l ON l.database_name = p.database_name AND l.table_name = p.table_name
WHERE p.row_count = 0 AND p.previous_count > 0"""
)

TYPE_CHANGE_SUMMARY_SQL = (
    "WITH drift AS ("
    + SCHEMA_DRIFT_SQL
    + """)
SELECT old_type, new_type, count(*) AS changes, count(DISTINCT (database_name, table_name)) AS tables
FROM drift WHERE change = 'retyped' GROUP BY old_type, new_type"""
)


def catalog_sync_plan(
    spark: SparkSession, tables_dir: str, history_table: str = "staged_catalog", listing_table: str = "source_columns"
) -> DataFrame:
    """Which tables to register, refresh or retire in the catalog tool, from the
    source's listing and the staged records."""
    folder = tables(spark, tables_dir)
    return sync_plan(folder(history_table), read_listing(folder(listing_table)))


_BELONGS = """lower(s.database_name) = lower(l.table_catalog) AND (s.table_name = l.table_schema || '.' || l.table_name
    OR (l.table_schema = 'public' AND s.table_name = l.table_name))"""

CATALOG_SYNC_PLAN_SQL = f"""
WITH l AS (SELECT table_catalog, table_schema, table_name, list_sort(list(DISTINCT column_name)) AS listed
           FROM source_columns GROUP BY ALL),
r AS (SELECT l.*, s.database_name, list_sort(list_distinct(list_transform(s.columns, lambda c: c.column_name))) AS staged,
        row_number() OVER (PARTITION BY l.table_catalog, l.table_schema, l.table_name
                           ORDER BY s.run_id DESC NULLS LAST, s.staged_at DESC NULLS LAST) AS rn
      FROM l LEFT JOIN staged_catalog s ON {_BELONGS})
SELECT table_catalog AS database_name, table_schema, table_name,
  CASE WHEN database_name IS NULL THEN 'register' WHEN staged IS DISTINCT FROM listed THEN 'refresh' ELSE 'keep' END AS action
FROM r WHERE rn = 1
UNION ALL
SELECT DISTINCT lower(database_name), CASE WHEN contains(table_name, '.') THEN split_part(table_name, '.', 1) ELSE 'public' END,
  CASE WHEN contains(table_name, '.') THEN substr(table_name, strpos(table_name, '.') + 1) ELSE table_name END, 'retire'
FROM staged_catalog s WHERE NOT EXISTS (SELECT 1 FROM l WHERE {_BELONGS})"""


#: Midnight on the first day of each month of the staged history.
MONTHS = tuple(f"2024-{month:02}-01" for month in range(2, 13)) + ("2025-01-01",)


def catalog_as_of(spark: SparkSession, tables_dir: str, times=MONTHS, history_table: str = "staged_catalog") -> DataFrame:
    """The catalog as it stood at each of ``times``, by default at the start of every month."""
    return as_of.catalog_as_of(_staged(spark, tables_dir, history_table), times)


def tables_stale_together(spark: SparkSession, tables_dir: str, threshold_days: float = 30,
                          history_table: str = "staged_catalog") -> DataFrame:
    """When at least two tables of a schema were stale at once, and how many."""
    staged = _staged(spark, tables_dir, history_table)
    periods = staleness.stale_periods(staleness.freshness_reach(staged, threshold_days))
    return staleness.stale_together(periods, staged.agg(F.max("staged_at")))


CATALOG_AS_OF_SQL = (
    "WITH asked AS (SELECT unnest([" + ", ".join(f"TIMESTAMP '{t}'" for t in MONTHS) + """]) AS as_of),
seen AS (
  SELECT a.as_of, s.*, rank() OVER (PARTITION BY a.as_of, s.database_name, s.table_name ORDER BY s.run_id DESC, s.staged_at DESC) AS place
  FROM asked a JOIN (SELECT DISTINCT * FROM staged_catalog) s ON s.staged_at <= a.as_of)
SELECT as_of, database_name, table_name, run_id, staged_at, row_count, last_updated, columns FROM seen WHERE place = 1"""
)

STALE_PERIODS_CTE = r"""
named AS (
  SELECT translate(database_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS database_name,
         CASE WHEN contains(table_name, '.') THEN split_part(table_name, '.', 1) ELSE 'public' END AS table_schema,
         CASE WHEN contains(table_name, '.') THEN substr(table_name, strpos(table_name, '.') + 1) ELSE table_name END AS table_name,
         staged_at, try_cast(last_updated AS TIMESTAMP) + INTERVAL 30 DAY AS until
  FROM staged_catalog),
moments AS (
  SELECT database_name, table_schema, table_name, staged_at, max(CASE WHEN until > staged_at THEN until END) AS reach
  FROM named WHERE until IS NOT NULL GROUP BY ALL),
covered AS (
  SELECT *, greatest(max(reach) OVER (PARTITION BY database_name, table_schema, table_name ORDER BY staged_at
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                     min(staged_at) OVER (PARTITION BY database_name, table_schema, table_name)) AS stale_since
  FROM moments),
periods AS (
  SELECT database_name, table_schema, table_name, stale_since, staged_at AS fresh_again
  FROM covered WHERE reach IS NOT NULL AND staged_at > stale_since
  UNION ALL
  SELECT database_name, table_schema, table_name, greatest(max(reach), min(staged_at)) AS stale_since, NULL
  FROM moments GROUP BY ALL HAVING greatest(max(reach), min(staged_at)) <= (SELECT max(staged_at) FROM staged_catalog))
"""

TABLES_STALE_TOGETHER_SQL = (
    "WITH"
    + STALE_PERIODS_CTE
    + """,
steps AS (
  SELECT database_name, table_schema, stale_since AS t, 1 AS step FROM periods
  UNION ALL
  SELECT database_name, table_schema, coalesce(fresh_again, (SELECT max(staged_at) FROM staged_catalog)), -1 FROM periods),
changes AS (SELECT database_name, table_schema, t, sum(step) AS step FROM steps GROUP BY ALL HAVING sum(step) <> 0),
counts AS (
  SELECT database_name, table_schema, t AS from_time, lead(t) OVER w AS to_time, CAST(sum(step) OVER w AS BIGINT) AS stale_tables
  FROM changes WINDOW w AS (PARTITION BY database_name, table_schema ORDER BY t))
SELECT * FROM counts WHERE stale_tables >= 2"""
)
