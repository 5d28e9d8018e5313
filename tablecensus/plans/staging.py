"""Stage catalog records as JSON for catalog tools, and read them back.

Two layouts:

* **JSON Lines**, a folder of part files with one record per line, written
  by every executor in parallel.  This is the layout to use at scale.
* **One JSON array**, the single file most catalog tools ingest.  A single
  file has a single writer: executors sort and format the records, and one task
  streams the finished lines to it, so memory stays flat however many records
  there are; only that task's time grows with the catalog.  It is read back in parallel.

Times are written with six fraction digits and null fields are written as
``null``, so a round trip loses nothing.  Staging never deletes: a new
staging goes to a new version folder, and readers take the latest.
"""

from __future__ import annotations

import posixpath
from dataclasses import replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tablecensus.sources.files import StagingArea, data_files, shared_folder

__all__ = [
    "StagingArea",
    "array_file",
    "extract_and_stage",
    "parse_json_array_text",
    "read_json_array",
    "read_json_lines",
    "record_json",
    "stage_catalog",
    "write_json_array",
    "write_json_lines",
]

JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreNullFields": "false",
}


def record_json(fields: list[str]) -> Column:
    """One record as compact JSON with keys in the order of ``fields``."""
    return F.to_json(F.struct(*fields), JSON_OPTIONS)


def write_json_lines(records: DataFrame, path: str) -> None:
    """Write records as JSON Lines into a new folder ``path``."""
    records.write.mode("errorifexists").options(**JSON_OPTIONS).json(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a JSON Lines folder with a fixed schema (no inference)."""
    return spark.read.schema(schema).options(**JSON_OPTIONS).json(path)


def write_json_array(records: DataFrame, path: str, fields: list[str], order_by: list[str]) -> None:
    """Write records as one JSON array, ordered by ``order_by``, into the single
    part file of a new folder ``path``.  An empty input gives ``[]``.

    Records are sorted, turned into JSON and numbered by all executors and kept in the
    shared folder; the one task that writes the file only puts the lines in order.
    """
    spark = records.sparkSession
    shared_folder(spark)
    numbered = (records.orderBy(*order_by).select(record_json(fields).alias("_j"))
                .withColumn("_n", F.monotonically_increasing_id()).checkpoint())
    first = numbered.agg(F.min("_n").alias("_first"))
    body = numbered.join(F.broadcast(first)).select(
        "_n", F.when(F.col("_n") == F.col("_first"), F.col("_j")).otherwise(F.concat(F.lit(","), "_j")).alias("value"))
    brackets = spark.createDataFrame([(-1, "["), (2**62, "]")], "_n long, value string")
    lines = body.unionByName(brackets).coalesce(1).sortWithinPartitions("_n").select("value")
    lines.write.mode("errorifexists").text(path)


def array_file(spark: SparkSession, path: str) -> str:
    """The one data file of a JSON array folder."""
    files = data_files(spark, path)
    if len(files) != 1:
        raise ValueError(f"{path} holds {len(files)} data files, expected one JSON array file")
    return posixpath.join(path, files[0])


def read_json_array(spark: SparkSession, path: str, schema: StructType, position: str = "element_position") -> DataFrame:
    """Elements of a staged JSON array with their position from 1 in file order.

    An array with one element per line, as :func:`write_json_array` leaves it, is read
    in parallel.  Any other, such as an indented one, is parsed by one task as a stream
    of elements, for Spark never splits a JSON file in multi-line mode.
    """
    file = array_file(spark, path)
    text = F.expr("trim(LEADING ',' FROM value)")
    lines = (spark.read.text(file).select("value", F.col("_metadata.file_block_start").alias("_block"))
             .filter("value NOT IN ('[', ']')").withColumn("_row", F.monotonically_increasing_id()))
    # One row for each block of the file: where its lines begin, how many they are, and whether each is an element.
    whole = text.startswith("{") & F.col("value").endswith("}")
    blocks = lines.groupBy("_block").agg(F.min("_row"), F.count("_row"), F.min(whole)).orderBy("_block").collect()
    if not all(b[3] for b in blocks):
        elements = spark.read.schema(schema).options(**JSON_OPTIONS).option("multiLine", True).json(file)
        row_index = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
        return elements.select((row_index + 1).cast("int").alias(position), *schema.names)
    before = accumulate((b[2] for b in blocks), initial=1)
    shifts = spark.createDataFrame([(b[0], n - b[1]) for b, n in zip(blocks, before)], "_block long, _shift long")
    return (lines.join(F.broadcast(shifts), "_block")
            .select((F.col("_row") + F.col("_shift")).cast("int").alias(position), F.from_json(text, schema, JSON_OPTIONS).alias("_e"))
            .select(position, "_e.*"))


def parse_json_array_text(text: Column, schema: StructType) -> Column:
    """Parse the text of a whole JSON array into an ``array<struct>``."""
    return F.from_json(text, ArrayType(schema), JSON_OPTIONS)


def stage_catalog(catalog: DataFrame, stage_root: str, layout: str = "array") -> str:
    """Write catalog records as a new version under ``stage_root``, as one JSON array
    in spec order or as JSON Lines, and return the version's folder."""
    from tablecensus.model import RECORD_SCHEMA

    if layout not in ("array", "lines"):
        raise ValueError(f"unknown staging layout {layout!r}; expected 'array' or 'lines'")
    path = StagingArea(catalog.sparkSession, stage_root).new_version()
    if layout == "lines":
        write_json_lines(catalog, path)
    else:
        write_json_array(catalog, path, [f.name for f in RECORD_SCHEMA.fields], ["spec_id"])
    return path


def extract_and_stage(
    spark: SparkSession,
    specs,
    resolve,
    stage_root: str,
    as_of,
    layout: str = "array",
    type_style: str = "repr",
) -> DataFrame:
    """Profile and describe every spec table, stage the records as a new
    version under ``stage_root`` (one JSON array file, or JSON Lines), and
    return the records read back, spec_id carried (a spec without one takes
    its position in the list).  Fails before writing when
    a table is missing or a freshness column is not temporal."""
    from tablecensus.model import CATALOG_SCHEMA, RECORD_SCHEMA, as_catalog
    from tablecensus.plans.catalog import build_catalog

    specs = [s if s.spec_id is not None else replace(s, spec_id=i) for i, s in enumerate(specs, start=1)]
    catalog = build_catalog(spark, specs, resolve, as_of, type_style)
    path = stage_catalog(catalog, stage_root, layout)
    if layout == "lines":
        return read_json_lines(spark, path, CATALOG_SCHEMA)
    ids = sorted(s.spec_id for s in specs)
    id_list = F.array(*[F.lit(i).cast("bigint") for i in ids]) if ids else F.array().cast("array<bigint>")
    staged = read_json_array(spark, path, RECORD_SCHEMA)
    return as_catalog(staged.withColumn("spec_id", F.element_at(id_list, F.col("element_position"))), CATALOG_SCHEMA)
