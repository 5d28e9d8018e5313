"""Per-column statistics, each computed in one aggregate per table.

Every statistic of every column of a table comes from a single global
aggregate, so a table is scanned once whatever its width, and each executor
reduces its share to one partial row before the final merge.  The wide
result row is then unpivoted to one row per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StringType,
    StructType,
)

from tablecensus.functions.identifiers import spark_column, sql_identifier, sql_string
from tablecensus.functions.timefmt import is_temporal, iso_text_sql

NUMERIC_TYPES = (ByteType, ShortType, IntegerType, LongType, FloatType, DoubleType, DecimalType)
INTEGRAL_TYPES = (ByteType, ShortType, IntegerType, LongType)

# log2 of the sketch size: 2^14 buckets keep the relative standard error
# near 0.8%, and small counts are exact because the sketch lists them.
DISTINCT_LG_K = 14


def _stacked(agg: DataFrame, rows: list[list[str]], names: list[str]) -> DataFrame:
    """Unpivot the wide aggregate row: one output row per entry of ``rows``
    (each a list of SQL expressions over the aggregate's columns)."""
    if not rows:
        return agg.selectExpr(*[f"CAST(NULL AS STRING) AS {n}" for n in names]).where("false")
    args = ", ".join(x for row in rows for x in row)
    return agg.selectExpr(f"stack({len(rows)}, {args}) AS ({', '.join(names)})")


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Per top-level column: column_position, column_name, the table's
    row_count and null_count (only the value itself being null counts)."""
    fields = df.schema.fields
    agg = df.agg(
        F.expr("count(1) AS _rows"),
        *[F.expr(f"count(1) - count({sql_identifier(f.name)}) AS _n{i}") for i, f in enumerate(fields)],
    )
    rows = [[sql_string(table_name), str(i + 1), sql_string(f.name), "_rows", f"_n{i}"] for i, f in enumerate(fields)]
    return _stacked(agg, rows, ["table_name", "column_position", "column_name", "row_count", "null_count"])


def sketch_input(expr: str, data_type: DataType) -> str:
    """SQL for a value the distinct-count sketch accepts, equal exactly when the
    values are: integers as bigint, other plain values as their 64-bit hash, text
    behind a letter (sketches skip empty text) and nested values as JSON, where
    nulls inside them count; maps by their entries in key order."""
    if isinstance(data_type, INTEGRAL_TYPES):
        return f"CAST({expr} AS BIGINT)"
    if isinstance(data_type, StringType):
        return f"concat('v', {expr})"
    if isinstance(data_type, MapType):
        entries = f"transform(array_sort(map_keys({expr})), map_key_ -> named_struct('k', map_key_, 'v', {expr}[map_key_]))"
        return sketch_input(entries, ArrayType(StructType()))
    if isinstance(data_type, (ArrayType, StructType)):
        return f"CASE WHEN {expr} IS NOT NULL THEN to_json(named_struct('v', {expr}), map('ignoreNullFields', 'false')) END"
    return f"CASE WHEN {expr} IS NOT NULL THEN xxhash64({expr}) END"


def distinct_estimates(df: DataFrame, table_name: str, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated distinct non-null values per top-level column, in one pass."""
    fields = df.schema.fields
    agg = df.agg(
        *[
            F.expr(
                f"CAST(hll_sketch_estimate(hll_sketch_agg({sketch_input(sql_identifier(f.name), f.dataType)}, {lg_k}))"
                f" AS DOUBLE) AS _d{i}"
            )
            for i, f in enumerate(fields)
        ]
    )
    rows = [[sql_string(table_name), str(i + 1), sql_string(f.name), f"_d{i}"] for i, f in enumerate(fields)]
    return _stacked(agg, rows, ["table_name", "column_position", "column_name", "distinct_estimate"])


def min_max(df: DataFrame, table_name: str) -> DataFrame:
    """Smallest and largest value of every orderable column: numbers as
    doubles, text by code point, times as ISO text.  Nulls are ignored."""
    aggs, rows = [], []
    none_number, none_text = "CAST(NULL AS DOUBLE)", "CAST(NULL AS STRING)"
    for i, f in enumerate(df.schema.fields):
        col = sql_identifier(f.name)
        if isinstance(f.dataType, NUMERIC_TYPES):
            aggs += [f"CAST(min({col}) AS DOUBLE) AS _lo{i}", f"CAST(max({col}) AS DOUBLE) AS _hi{i}"]
            values = [f"_lo{i}", f"_hi{i}", none_text, none_text]
        elif isinstance(f.dataType, StringType):
            aggs += [f"min({col}) AS _lo{i}", f"max({col}) AS _hi{i}"]
            values = [none_number, none_number, f"_lo{i}", f"_hi{i}"]
        elif is_temporal(f.dataType):
            aggs += [
                f"{iso_text_sql(f'min({col})', f.dataType)} AS _lo{i}",
                f"{iso_text_sql(f'max({col})', f.dataType)} AS _hi{i}",
            ]
            values = [none_number, none_number, f"_lo{i}", f"_hi{i}"]
        else:
            continue
        rows.append([sql_string(table_name), sql_string(f.name), *values])
    agg = df.agg(*[F.expr(a) for a in aggs]) if aggs else df.agg(F.expr("count(1) AS _rows"))
    return _stacked(agg, rows, ["table_name", "column_name", "min_number", "max_number", "min_text", "max_text"])


QUARTILES = (0.0, 0.25, 0.5, 0.75, 1.0)


def quantiles(df: DataFrame, table_name: str, column: str, qs=QUARTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of one column, nulls ignored; the rank error is at
    most 1/accuracy of the count.  Quantiles 0 and 1 are the exact minimum and maximum."""
    col = spark_column(column)
    agg = df.agg(
        F.percentile_approx(col, list(qs), accuracy).alias("_q"), F.min(col).alias("_lo"), F.max(col).alias("_hi")
    )
    items = []
    for i, q in enumerate(qs):
        value = F.col("_lo") if q == 0.0 else F.col("_hi") if q == 1.0 else F.col("_q")[i]
        items.append(
            F.struct(F.lit(table_name).alias("table_name"), F.lit(float(q)).alias("quantile"), value.alias("value"))
        )
    return agg.select(F.explode(F.array(*items)).alias("s")).select("s.*")
