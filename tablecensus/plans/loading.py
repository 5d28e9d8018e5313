"""Typed loads that check a table contract first.

Rows are checked and written in one job, as a new version of the table: passing
rows in the declared types, failing rows beside them with every rule they
break.  Spark commits the job as a whole, so a check that fails or a load that
is interrupted shows neither part to readers, who take the latest complete
version; nothing earlier is deleted.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecensus.functions.identifiers import spark_column
from tablecensus.operators.contract import TableContract, check_rows, typed, typed_columns
from tablecensus.sources.files import StagingArea


def validated_load(spark: SparkSession, rows: DataFrame, contract: TableContract, out_dir: str) -> DataFrame:
    """Check ``rows`` against ``contract`` and write them as a new version of
    ``out_dir/<table>``; return the loaded table.

    The version's ``outcome=loaded`` folder holds the typed rows that pass.  Its
    ``outcome=quarantined`` folder holds the others, as given in ``rejected``,
    with their ``violations``.
    """
    version = StagingArea(spark, posixpath.join(out_dir, contract.name)).new_version()
    passed = F.size("violations") == 0
    checked = check_rows(rows, contract).select(
        *typed_columns(contract, passed),
        F.when(~passed, F.struct(*[spark_column(c) for c in rows.columns])).alias("rejected"),
        "violations",
        F.when(passed, "loaded").otherwise("quarantined").alias("outcome"),
    )
    checked.write.partitionBy("outcome").parquet(version)
    written = spark.read.schema(checked.schema).parquet(version)
    return written.where("outcome = 'loaded'").select(*[spark_column(c.name) for c in contract.columns])


def typed_load(spark: SparkSession, rows: DataFrame, contract: TableContract, out_dir: str) -> DataFrame:
    """Load rows already known to meet ``contract`` (generated ones) as a new
    version of ``out_dir/<table>`` in one write, so readers see all of it or
    none; return the loaded table."""
    area = StagingArea(spark, posixpath.join(out_dir, contract.name))
    typed(rows, contract).write.mode("errorifexists").parquet(area.new_version())
    return spark.read.parquet(area.latest())
