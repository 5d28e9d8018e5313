"""Tables in a JDBC database.

Reads can be split into parallel key ranges; the first and last ranges are
open-ended and rows with a null key go to the first, so every row is read
once whatever the bounds.  Writes create the table with declared column
types.  Profiles can be computed by the database itself so only one row per
table travels.  Credentials stay in the reader options and never reach any
output.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecensus.functions.identifiers import quote_identifier
from tablecensus.functions.timefmt import iso_literal, iso_text
from tablecensus.operators.profiling import freshness_field
from tablecensus.sources.tables import MissingTableError


# How the database says that a table is absent; a refused login or a wrong database reads differently.
_NO_TABLE = re.compile(r'relation ".*" does not exist')


def jdbc_url(host: str, port: int, database: str, subprotocol: str = "postgresql") -> str:
    return f"jdbc:{subprotocol}://{host}:{port}/{database}"


@dataclass(frozen=True)
class Partitioning:
    """Parallel key ranges for a JDBC read."""

    column: str
    lower_bound: int
    upper_bound: int
    num_partitions: int

    def options(self) -> dict[str, str]:
        return {
            "partitionColumn": quote_identifier(self.column),
            "lowerBound": str(self.lower_bound),
            "upperBound": str(self.upper_bound),
            "numPartitions": str(self.num_partitions),
        }


@dataclass(frozen=True)
class JdbcSource:
    """One database schema reached through JDBC."""

    url: str
    options: dict = field(default_factory=dict, repr=False)
    schema: str = "public"
    fetch_size: int = 10000

    def qualified(self, table_name: str) -> str:
        return f"{quote_identifier(self.schema)}.{quote_identifier(table_name)}"

    def _reader(self, spark: SparkSession):
        return spark.read.format("jdbc").option("url", self.url).option("fetchsize", str(self.fetch_size)).options(**self.options)

    def read(self, spark: SparkSession, table_name: str, partitioning: Partitioning | None = None) -> DataFrame:
        reader = self._reader(spark).option("dbtable", self.qualified(table_name))
        if partitioning is not None:
            reader = reader.options(**partitioning.options())
        try:
            return reader.load()
        except Exception as exc:
            if not _NO_TABLE.search(str(exc)):
                raise
            raise MissingTableError(table_name, str(exc).splitlines()[0]) from exc

    def query(self, spark: SparkSession, sql: str) -> DataFrame:
        """Run ``sql`` in the database; its result rows are what travels."""
        return self._reader(spark).option("query", sql).load()

    def resolver(self, spark: SparkSession):
        return lambda table_name: self.read(spark, table_name)

    def profile_sql(self, table_name: str, column: str | None) -> str:
        """One statement counting the table's rows and taking the column's maximum."""
        latest = f"MAX({quote_identifier(column)})" if column is not None else "NULL"
        return f"SELECT COUNT(*) AS row_count, {latest} AS latest FROM {self.qualified(table_name)}"

    def profile_in_source(self, spark: SparkSession, table_name: str, timestamp_column: str | None, as_of) -> DataFrame:
        """table_name, row_count and last_updated, aggregated by the database.

        Resolves the table's columns first; for many tables use
        ``tablecensus.plans.in_source.catalog_in_source``, which lists all
        columns in one query and sends one statement per table."""
        schema = self.read(spark, table_name).schema
        f = freshness_field(schema, timestamp_column, table_name)
        result = self.query(spark, self.profile_sql(table_name, f.name if f is not None else None))
        last = iso_text(F.col("latest"), f.dataType) if f is not None else F.lit(None).cast("string")
        return result.select(
            F.lit(table_name).alias("table_name"),
            F.col("row_count").cast("bigint").alias("row_count"),
            F.coalesce(last, F.lit(iso_literal(as_of))).alias("last_updated"),
        )

    def listing_sql(self, table_names: Iterable[str] | None = None) -> str:
        """The database's own column listing for this schema, in declared order."""
        schema = self.schema.replace("'", "''")
        where = f"table_schema = '{schema}'"
        names = list(table_names or [])
        if names:
            where += " AND table_name IN (" + ", ".join("'" + n.replace("'", "''") + "'" for n in names) + ")"
        return (
            "SELECT table_catalog, table_schema, table_name, column_name, ordinal_position, data_type, is_nullable, "
            "character_maximum_length, numeric_precision, numeric_scale, column_default "
            f"FROM information_schema.columns WHERE {where}"
        )

    def column_listing(self, spark: SparkSession, table_names: Iterable[str] | None = None) -> DataFrame:
        return self.query(spark, self.listing_sql(table_names)).orderBy("table_name", "ordinal_position")

    def write(
        self,
        df: DataFrame,
        table_name: str,
        column_types: dict[str, str] | None = None,
        batch_size: int = 10000,
        mode: str = "overwrite",
    ) -> None:
        """Create ``table_name`` with the declared column types and bulk-insert
        ``df``, replacing the table when ``mode`` is overwrite.  Each partition
        commits on its own, so check the rows before writing."""
        writer = (
            df.write.format("jdbc")
            .option("url", self.url)
            .option("dbtable", self.qualified(table_name))
            .option("batchsize", str(batch_size))
            .options(**self.options)
            .mode(mode)
        )
        if column_types:
            writer = writer.option(
                "createTableColumnTypes", ", ".join(f"{quote_identifier(c)} {t}" for c, t in column_types.items())
            )
        writer.save()
