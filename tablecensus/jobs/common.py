"""Shared pieces of the folder jobs: the run time, the spec list, and a
scratch area for jobs that write."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession

from tablecensus.model import TableSpec, specs_from_frame
from tablecensus.sources.files import shared_folder
from tablecensus.sources.tables import ParquetFolder

# Jobs run "as of" a fixed time unless told otherwise, so that rerunning a job
# over the same folder gives identical records.  Pass as_of=datetime.now() for
# a live run.
DEFAULT_AS_OF = "2025-01-01T00:00:00"


def tables(spark: SparkSession, tables_dir: str) -> ParquetFolder:
    return ParquetFolder(spark, tables_dir)


def read_specs(spark: SparkSession, tables_dir: str, specs_table: str = "table_specs") -> list[TableSpec]:
    return specs_from_frame(tables(spark, tables_dir)(specs_table))


def run_folder(spark: SparkSession, job_name: str) -> str:
    """A new, empty folder for one run of a job, under the shared folder."""
    return posixpath.join(shared_folder(spark), "tablecensus-runs", f"{job_name}-{uuid.uuid4().hex}")
