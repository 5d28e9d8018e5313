"""Jobs that check raw demo rows against their declared contracts and load them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecensus.functions.timefmt import ntz_literal
from tablecensus.jobs.common import DEFAULT_AS_OF, run_folder, tables
from tablecensus.operators.contract import PRODUCTS, USERS, fill_defaults, violation_counts
from tablecensus.plans.loading import validated_load

USERS_CONTRACT_VIOLATIONS_SQL = """
SELECT 'null_name' AS kind, count(*) FILTER (WHERE name IS NULL) AS violations FROM users
UNION ALL SELECT 'null_email', count(*) FILTER (WHERE email IS NULL) FROM users
UNION ALL SELECT 'long_name', count(*) FILTER (WHERE length(name) > 100) FROM users
UNION ALL SELECT 'long_email', count(*) FILTER (WHERE length(email) > 255) FROM users
UNION ALL SELECT 'duplicate_id', (SELECT count(*) FROM (SELECT id FROM users GROUP BY id HAVING count(*) >= 2))
"""

PRODUCTS_CONTRACT_VIOLATIONS_SQL = """
SELECT 'null_item_name' AS kind, count(*) FILTER (WHERE item_name IS NULL) AS violations FROM products
UNION ALL SELECT 'long_item_name', count(*) FILTER (WHERE length(item_name) > 200) FROM products
UNION ALL SELECT 'null_price', count(*) FILTER (WHERE price IS NULL) FROM products
UNION ALL SELECT 'price_overflow', count(*) FILTER (WHERE abs(round(price, 2)) >= 100000000) FROM products
UNION ALL SELECT 'long_category', count(*) FILTER (WHERE length(category) > 100) FROM products
UNION ALL SELECT 'duplicate_id', (SELECT count(*) FROM (SELECT id FROM products GROUP BY id HAVING count(*) >= 2))
"""

VALIDATED_USERS_LOAD_SQL = """
WITH d AS (SELECT DISTINCT * FROM users),
k AS (SELECT id FROM d GROUP BY id HAVING count(*) = 1)
SELECT d.id, d.name, d.email, d.created_at FROM d JOIN k ON d.id = k.id
WHERE name IS NOT NULL AND email IS NOT NULL AND length(name) <= 100 AND length(email) <= 255
"""

VALIDATED_PRODUCTS_LOAD_SQL = """
WITH d AS (SELECT DISTINCT * FROM products),
k AS (SELECT id FROM d GROUP BY id HAVING count(*) = 1)
SELECT d.id, d.item_name, CAST(round(price, 2) AS DECIMAL(10,2)) AS price, d.category, d.last_modified
FROM d JOIN k ON d.id = k.id
WHERE item_name IS NOT NULL AND price IS NOT NULL AND length(item_name) <= 200
  AND (category IS NULL OR length(category) <= 100) AND abs(round(price, 2)) < 100000000
"""

DEFAULT_TIMESTAMP_FILL_SQL = """
SELECT 'omitted' AS load, id, TIMESTAMP '2025-01-01 00:00:00' AS created_at FROM users
UNION ALL SELECT 'given' AS load, id, created_at FROM users
"""


def users_contract_violations(spark: SparkSession, tables_dir: str, table_name: str = "users") -> DataFrame:
    """How raw user rows break the declared users contract, per kind."""
    return violation_counts(tables(spark, tables_dir)(table_name), USERS)


def products_contract_violations(spark: SparkSession, tables_dir: str, table_name: str = "products") -> DataFrame:
    """How raw product rows break the declared products contract, per kind."""
    return violation_counts(tables(spark, tables_dir)(table_name), PRODUCTS)


def validated_users_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None, table_name: str = "users") -> DataFrame:
    """Load the raw user rows that pass the users contract as a typed table."""
    out = out_dir or run_folder(spark, "validated_users_load")
    return validated_load(spark, tables(spark, tables_dir)(table_name), USERS, out)


def validated_products_load(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, table_name: str = "products"
) -> DataFrame:
    """Load the raw product rows that pass the products contract, prices as two-place decimals."""
    out = out_dir or run_folder(spark, "validated_products_load")
    return validated_load(spark, tables(spark, tables_dir)(table_name), PRODUCTS, out)


def default_timestamp_fill(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, table_name: str = "users") -> DataFrame:
    """Load users once without created_at (it takes the load time) and once as given."""
    raw = tables(spark, tables_dir)(table_name)
    load_time = ntz_literal(as_of)
    omitted = fill_defaults(raw.drop("created_at"), USERS, load_time).select(F.lit("omitted").alias("load"), "id", "created_at")
    given = fill_defaults(raw, USERS, load_time).select(F.lit("given").alias("load"), "id", "created_at")
    return omitted.unionByName(given)
