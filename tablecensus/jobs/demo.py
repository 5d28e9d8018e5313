"""Jobs that generate the demo tables, load them, and catalog them."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from tablecensus.jobs.common import DEFAULT_AS_OF, run_folder, tables
from tablecensus.operators import synthetic
from tablecensus.plans.demo import setup_and_extract, setup_demo_database

DEFAULT_SEED = 42


def _rows_of(spark: SparkSession, tables_dir: str, name: str) -> int:
    return tables(spark, tables_dir)(name).count()


def synthetic_users(
    spark: SparkSession, tables_dir: str, n: int | None = None, seed: int = DEFAULT_SEED, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """n reproducible demo users; n defaults to the folder's users row count."""
    return synthetic.users(spark, n if n is not None else _rows_of(spark, tables_dir, "users"), seed, as_of)


def synthetic_products(
    spark: SparkSession, tables_dir: str, n: int | None = None, seed: int = DEFAULT_SEED, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """n reproducible demo products; n defaults to the folder's products row count."""
    return synthetic.products(spark, n if n is not None else _rows_of(spark, tables_dir, "products"), seed, as_of)


def demo_database_setup(
    spark: SparkSession,
    tables_dir: str,
    n: int | None = None,
    seed: int = DEFAULT_SEED,
    as_of=DEFAULT_AS_OF,
    db_root: str | None = None,
) -> DataFrame:
    """Create and load the two demo tables.  With ``n`` each gets n rows (10 is
    the classic demo); without it each gets its source table's row count."""
    n_users = n if n is not None else _rows_of(spark, tables_dir, "users")
    n_products = n if n is not None else _rows_of(spark, tables_dir, "products")
    root = db_root or posixpath.join(run_folder(spark, "demo_database_setup"), "database")
    return setup_demo_database(spark, root, n_users, n_products, seed, as_of)


def setup_and_extract_all(
    spark: SparkSession,
    tables_dir: str,
    n: int | None = None,
    seed: int = DEFAULT_SEED,
    as_of=DEFAULT_AS_OF,
    run_dir: str | None = None,
) -> DataFrame:
    """Set up the demo tables, then catalog them and stage the records."""
    n_users = n if n is not None else _rows_of(spark, tables_dir, "users")
    n_products = n if n is not None else _rows_of(spark, tables_dir, "products")
    run = run_dir or run_folder(spark, "setup_and_extract_all")
    return setup_and_extract(
        spark, posixpath.join(run, "database"), posixpath.join(run, "staged"), n_users, n_products, seed, as_of
    )


def _stream(field: str, draws: int) -> str:
    blocks = [f"md5('42:{field}:' || id || ':{b}')" for b in range(-(-draws // 4))]
    return " || ".join(blocks)


def _draw(field: str, draws: int, index: int) -> str:
    return f"CAST(('0x' || substr({_stream(field, draws)}, {8 * index + 1}, 8)) AS BIGINT)"


def _word(field: str, length: int) -> str:
    return " || ".join(f"chr(CAST(97 + {_draw(field, length, i)} % 26 AS INTEGER))" for i in range(length))


def _cap(expr: str) -> str:
    return f"(upper(substr({expr}, 1, 1)) || substr({expr}, 2))"


def _recent(field: str) -> str:
    return (
        f"TIMESTAMP '2025-01-01 00:00:00' - to_days(CAST({_draw(field, 3, 0)} % 366 AS INTEGER))"
        f" - to_hours(CAST({_draw(field, 3, 1)} % 24 AS INTEGER)) - to_minutes(CAST({_draw(field, 3, 2)} % 60 AS INTEGER))"
    )


SYNTHETIC_USERS_SQL = f"""
WITH ids AS (SELECT unnest(range(1, n + 1)) AS id FROM (SELECT count(*) AS n FROM users))
SELECT id, {_cap(_word('name', 10))} AS name,
       {_word('email_local', 6)} || '@' || {_word('email_domain', 4)} || '.com' AS email,
       {_recent('created_at')} AS created_at
FROM ids"""

SYNTHETIC_PRODUCTS_SQL = f"""
WITH ids AS (SELECT unnest(range(1, n + 1)) AS id FROM (SELECT count(*) AS n FROM products))
SELECT id, {_cap(_word('item_name', 8))} || ' Product' AS item_name,
       CAST((1000 + {_draw('price', 1, 0)} % 99000) / 100.0 AS DECIMAL(10,2)) AS price,
       ['Electronics', 'Clothing', 'Books', 'Home', 'Sports'][{_draw('category', 1, 0)} % 5 + 1] AS category,
       {_recent('last_modified')} AS last_modified
FROM ids"""

DEMO_DATABASE_SETUP_SQL = """
SELECT 'users' AS table_name, count(*) AS row_count, count(*) AS distinct_ids, CAST(1 AS BIGINT) AS min_id,
       count(*) AS max_id FROM users
UNION ALL
SELECT 'products', count(*), count(*), CAST(1 AS BIGINT), count(*) FROM products"""


def _iso_max(column: str) -> str:
    return f"regexp_replace(strftime(max({column}), '%Y-%m-%dT%H:%M:%S.%f'), '\\.000000$', '')"


def _columns_sql(pairs) -> str:
    return "[" + ", ".join(f"{{'column_name': '{n}', 'data_type': '{t}'}}" for n, t in pairs) + "]"


SETUP_AND_EXTRACT_ALL_SQL = f"""
SELECT 'metadata_source' AS database_name, 'users' AS table_name, count(*) AS row_count,
       {_iso_max('created_at')} AS last_updated,
       {_columns_sql([('id', 'IntegerType()'), ('name', 'StringType()'), ('email', 'StringType()'), ('created_at', 'TimestampType()')])} AS columns
FROM ({SYNTHETIC_USERS_SQL})
UNION ALL
SELECT 'metadata_source', 'products', count(*), {_iso_max('last_modified')},
       {_columns_sql([('id', 'IntegerType()'), ('item_name', 'StringType()'), ('price', 'DecimalType(10,2)'), ('category', 'StringType()'), ('last_modified', 'TimestampType()')])}
FROM ({SYNTHETIC_PRODUCTS_SQL})"""
