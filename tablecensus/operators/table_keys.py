"""The smallest column combinations that identify a row, for many tables at once.

The search goes by width and never extends a key already found.  Distinct counts,
estimated for all combinations of a table in one scan, rule out nearly all that are
no keys.  Of what is left, large tables are searched in a small share of the values
first, where all but the rarest repeats show; only what passes is checked in full.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations
from math import prod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecensus.functions.identifiers import sql_identifier
from tablecensus.operators.column_values import row_hash_sql, value_kind
from tablecensus.plans.union import union_all

Columns = tuple[str, ...]

#: Combinations with fewer distinct values, relative to the table's distinct rows, are no
#: keys; estimates are off by about 1.6% (one standard deviation).
_LEAST_SHARE = 0.9
#: Combinations estimated in one scan.
_AT_ONCE = 400
#: One in so many values is searched for repeats before all are, in tables with at least
#: ``_LEAST_ROWS`` rows for each.
_FIRST_ONE_IN = (256, 16)
_LEAST_ROWS = 10_000


def _names(columns: Columns) -> str:
    return ", ".join(map(sql_identifier, columns))


def _estimates(frames: Mapping[str, DataFrame], wanted: list[tuple[str, Columns]]) -> dict[tuple[str, Columns], float]:
    """Estimated distinct values of combinations, with one row per table and scan; the
    empty combination stands for whole rows."""
    found = {}
    for start in range(0, len(wanted), _AT_ONCE):
        part = wanted[start:start + _AT_ONCE]
        rows = []
        for table in dict.fromkeys(t for t, _ in part):
            mine = [i for i, (t, _) in enumerate(part) if t == table]
            hashes = [f"xxhash64({_names(part[i][1])})" if part[i][1] else row_hash_sql(frames[table].schema) for i in mine]
            each = ", ".join(f"named_struct('i', {i}, 'n', hll_sketch_estimate(hll_sketch_agg({h}, 12)))" for i, h in zip(mine, hashes, strict=True))
            rows.append(frames[table].selectExpr(f"array({each}) AS found").selectExpr("inline(found)"))
        found |= {part[r.i]: r.n for r in union_all(rows).collect()}
    return found


def _shared(frames: Mapping[str, DataFrame], wanted: list[tuple[str, Columns]], one_in: int = 1) -> set[tuple[str, Columns]]:
    """Combinations in which two different rows agree, as far as one in ``one_in`` values
    shows.  Values are compared by two independent hashes of 96 bits together."""
    rows = []
    for table in dict.fromkeys(t for t, _ in wanted):
        each = ", ".join(f"named_struct('i', {i}, 'a', xxhash64({_names(columns)}), 'b', hash({_names(columns)}))"
                         for i, (t, columns) in enumerate(wanted) if t == table)
        rows.append(frames[table].selectExpr(f"{row_hash_sql(frames[table].schema)} AS whole", f"array({each}) AS parts")
                    .selectExpr("whole", "inline(parts)").filter(f"a % {one_in} = 0"))
    # Most values are unique, so grouping them before the shuffle would only make rows wider.
    together = union_all(rows).repartition("i", "a")
    extremes = together.groupBy("i", "a", "b").agg(F.min("whole").alias("low"), F.max("whole").alias("high"))
    return {wanted[r.i] for r in extremes.filter("low <> high").select("i").distinct().collect()}


def table_keys(spark: SparkSession, frames: Mapping[str, DataFrame], width: int = 3) -> DataFrame:
    """One row per table and minimal key of at most ``width`` columns: ``table_name`` and
    ``key_columns`` in table order.

    A key holds no null, and no two different rows agree in it; rows equal in all
    columns count as one.  Floating-point, nested and binary columns are part of rows
    but not of keys.  A table without rows has no keys.
    """
    usable = {table: [f.name for f in df.schema.fields if value_kind(f.dataType) and f.dataType.typeName() not in ("float", "double")]
              for table, df in frames.items()}
    counts = [df.selectExpr(f"'{i}' AS i", "count(1) AS n", f"array({', '.join(f'count({sql_identifier(c)})' for c in usable[table])}) AS filled")
              for i, (table, df) in enumerate(frames.items()) if usable[table]]
    filled, rows = {}, {}
    for r in union_all(counts).collect() if counts else []:
        table = list(frames)[int(r.i)]
        rows[table] = r.n
        if r.n:
            filled[table] = [c for c, n in zip(usable[table], r.filled, strict=True) if n == r.n]
    distinct = _estimates(frames, [(table, ()) for table in filled])
    keys: list[tuple[str, Columns]] = []
    for size in range(1, width + 1):
        wanted = [(table, columns) for table, names in filled.items() for columns in combinations(names, size)
                  if not any(t == table and set(key) <= set(columns) for t, key in keys)
                  and (size == 1 or prod(distinct[table, (c,)] for c in columns) >= _LEAST_SHARE * distinct[table, ()])]
        estimated = _estimates(frames, wanted)
        distinct |= estimated
        likely = [x for x in wanted if estimated[x] >= _LEAST_SHARE * distinct[x[0], ()]]
        for one_in in (*_FIRST_ONE_IN, 1):
            searched = [x for x in likely if one_in == 1 or rows[x[0]] >= one_in * _LEAST_ROWS]
            failed = _shared(frames, searched, one_in) if searched else set()
            likely = [x for x in likely if x not in failed]
        keys += likely
    return spark.createDataFrame([(table, list(columns)) for table, columns in keys], "table_name string, key_columns array<string>")
