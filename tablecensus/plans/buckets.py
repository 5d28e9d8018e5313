"""A keyed table that is updated in place, bucket by bucket.

Rows lie in buckets by a hash of their key.  A manifest names the folder that holds
each bucket now.  An update writes the buckets that it touches to new folders and then
a new manifest, which also takes over the folders of all other buckets; readers take
the latest complete manifest, so they see the state before the update or after it.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MANIFEST = "bucket int, buckets int, path string"


def read_buckets(spark: SparkSession, manifest: str, schema: StructType, only: list[int] | None = None) -> DataFrame:
    """The table that ``manifest`` describes, or the buckets ``only`` of it."""
    rows = spark.read.schema(MANIFEST).parquet(manifest).collect()
    paths = [r.path for r in rows if only is None or r.bucket in only]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def update_buckets(updates: DataFrame, key: list[str], merge: Callable[[DataFrame, DataFrame], DataFrame], *,
                   root: str, previous: str | None, manifest: str, buckets: int = 64) -> None:
    """Merge ``updates`` into the table of manifest ``previous`` (none for a new table)
    and write its new state as ``manifest``, with the changed buckets under ``root``.

    ``merge(current, updates)`` gives the new rows, with the columns of ``updates``.
    ``buckets`` is set when the table is made; one bucket's rows are rewritten together,
    so take enough to keep each within one file of a few hundred megabytes.
    """
    spark, schema = updates.sparkSession, updates.schema
    current = {r.bucket: r for r in spark.read.schema(MANIFEST).parquet(previous).collect()} if previous else {}
    if current:
        buckets = next(iter(current.values())).buckets
    bucket = F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")
    touched = [r.bucket for r in updates.select(bucket.alias("bucket")).distinct().collect()]  # at most one row a bucket
    if touched:
        old = read_buckets(spark, previous, schema, touched) if previous else spark.createDataFrame([], schema)
        data = posixpath.join(root, f"data-{uuid.uuid4().hex}")
        merge(old, updates).withColumn("bucket", bucket).repartition("bucket").write.partitionBy("bucket").parquet(data)
        current |= {b: (b, buckets, posixpath.join(data, f"bucket={b}")) for b in touched}
    spark.createDataFrame([tuple(row) for row in current.values()], MANIFEST).coalesce(1).write.parquet(manifest)
