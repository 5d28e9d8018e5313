"""Declared table contracts, checked before a load.

Spark does not enforce ``NOT NULL``, ``VARCHAR(n)``, ``DECIMAL(p,s)`` or keys
on file tables, so a contract is checked explicitly: every rule is a column
expression, row rules are counted in one aggregate, and the key rule is a
grouped count.  Exact repeated rows are one row; a key carried by two or
more different rows breaks the key rule for all of them.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecensus.functions.identifiers import spark_column


@dataclass(frozen=True)
class ColumnContract:
    """One declared column: its SQL type, nullability and default."""

    name: str
    sql_type: str
    not_null: bool = False
    default_now: bool = False

    @property
    def max_length(self) -> int | None:
        m = re.fullmatch(r"varchar\((\d+)\)", self.sql_type.lower())
        return int(m.group(1)) if m else None

    @property
    def decimal(self) -> tuple[int, int] | None:
        m = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", self.sql_type.lower())
        return (int(m.group(1)), int(m.group(2))) if m else None

    @property
    def spark_type(self) -> str:
        """The type the loaded column has: text types load as string."""
        if self.max_length is not None:
            return "string"
        return self.sql_type


@dataclass(frozen=True)
class TableContract:
    """A table's declared columns and key."""

    name: str
    columns: tuple[ColumnContract, ...]
    key: str

    def column(self, name: str) -> ColumnContract:
        return next(c for c in self.columns if c.name == name)


# The two demo tables as their DDL declares them.
USERS = TableContract(
    "users",
    (
        ColumnContract("id", "bigint", not_null=True),
        ColumnContract("name", "varchar(100)", not_null=True),
        ColumnContract("email", "varchar(255)", not_null=True),
        ColumnContract("created_at", "timestamp_ntz", default_now=True),
    ),
    key="id",
)
PRODUCTS = TableContract(
    "products",
    (
        ColumnContract("id", "bigint", not_null=True),
        ColumnContract("item_name", "varchar(200)", not_null=True),
        ColumnContract("price", "decimal(10,2)", not_null=True),
        ColumnContract("category", "varchar(100)"),
        ColumnContract("last_modified", "timestamp_ntz", default_now=True),
    ),
    key="id",
)


def rounded(col: Column, scale: int) -> Column:
    """Round half away from zero to ``scale`` places."""
    return F.round(col, scale)


def fits_decimal(col: Column, precision: int, scale: int) -> Column:
    """True when the value, rounded to ``scale`` places, fits ``decimal(precision, scale)``."""
    return F.abs(rounded(col, scale)) < F.lit(10.0 ** (precision - scale))


def row_rules(contract: TableContract) -> list[tuple[str, Column]]:
    """(kind, broken) for every row rule of the contract; the key rule is separate."""
    rules = []
    for c in contract.columns:
        col = spark_column(c.name)
        if c.not_null and c.name != contract.key:
            rules.append((f"null_{c.name}", col.isNull()))
        if c.max_length is not None:
            rules.append((f"long_{c.name}", F.coalesce(F.char_length(col) > c.max_length, F.lit(False))))
        if c.decimal is not None:
            p, s = c.decimal
            rules.append((f"{c.name}_overflow", F.coalesce(~fits_decimal(col, p, s), F.lit(False))))
    return rules


def violation_counts(df: DataFrame, contract: TableContract) -> DataFrame:
    """One row per kind of violation, zero included: rows breaking each row
    rule (repeats counted each time) and distinct keys carried by two or more rows.

    One shuffle on the key with partial aggregation; a key held by many rows
    is pre-aggregated on every executor.
    """
    rules = row_rules(contract)
    key = spark_column(contract.key)
    per_key = df.groupBy(key.alias("_k")).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(broken).alias(f"_{i}") for i, (_, broken) in enumerate(rules)]
    )
    totals = per_key.agg(
        *[F.coalesce(F.sum(f"_{i}"), F.lit(0)).cast("bigint").alias(kind) for i, (kind, _) in enumerate(rules)],
        F.count_if((F.col("_rows") >= 2) & F.col("_k").isNotNull()).alias(f"duplicate_{contract.key}"),
    )
    kinds = [kind for kind, _ in rules] + [f"duplicate_{contract.key}"]
    pairs = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("violations")) for k in kinds])
    return totals.select(F.explode(pairs).alias("v")).select("v.kind", "v.violations")


def conflicting_keys(df: DataFrame, contract: TableContract) -> DataFrame:
    """``_k``: every key carried by two or more different rows, once.

    Rows of a key are told apart by two hashes of their values, 96 bits
    together, so the aggregate holds a few numbers per key and is reduced on
    every executor before the shuffle, however many rows share a key.
    """
    values = [spark_column(c) for c in df.columns if c != contract.key]
    content = [*values, *[v.isNull() for v in values]]
    hashes = [F.xxhash64(*content), F.hash(*content)]
    ranges = df.groupBy(spark_column(contract.key).alias("_k")).agg(
        *[f(h).alias(f"_{name}{i}") for i, h in enumerate(hashes) for name, f in (("low", F.min), ("high", F.max))]
    )
    return ranges.where("_low0 <> _high0 OR _low1 <> _high1").select("_k")


def check_rows(df: DataFrame, contract: TableContract) -> DataFrame:
    """Distinct rows, each with ``violations``: every rule it breaks, empty when it passes."""
    conflicting = conflicting_keys(df, contract).withColumn("_conflict", F.lit(f"duplicate_{contract.key}"))
    rows = df.distinct().join(conflicting, spark_column(contract.key).eqNullSafe(F.col("_k")), "left")
    marks = [F.when(broken, F.lit(kind)) for kind, broken in row_rules(contract)] + [F.col("_conflict")]
    return rows.select(*[spark_column(c) for c in df.columns], F.filter(F.array(*marks), lambda x: x.isNotNull()).alias("violations"))


def typed_columns(contract: TableContract, only_if: Column | None = None) -> list[Column]:
    """The contract's columns in their loaded types, decimals rounded half away
    from zero; with ``only_if``, null in rows where that does not hold.

    A declared ``varchar(n)`` and the key are kept as field metadata, which
    Spark's file formats store with the table.
    """
    out = []
    for c in contract.columns:
        col = spark_column(c.name)
        if c.decimal is not None:
            p, s = c.decimal
            col = rounded(col, s).cast(f"decimal({p},{s})")
        else:
            col = col.cast(c.spark_type)
        declared = {"__CHAR_VARCHAR_TYPE_STRING": c.sql_type.lower()} if c.max_length is not None else {}
        if c.name == contract.key:
            declared["declared_key"] = True
        out.append((col if only_if is None else F.when(only_if, col)).alias(c.name, metadata=declared))
    return out


def typed(df: DataFrame, contract: TableContract) -> DataFrame:
    """Rows cast to the contract's loaded types."""
    return df.select(*typed_columns(contract))


def fill_defaults(df: DataFrame, contract: TableContract, load_time: Column) -> DataFrame:
    """Add declared columns the rows omit: defaulted timestamps take the load
    time, others are null.  Columns present keep their values, nulls included."""
    present = set(df.columns)
    out = []
    for c in contract.columns:
        if c.name in present:
            out.append(spark_column(c.name))
        elif c.default_now:
            out.append(load_time.cast(c.spark_type).alias(c.name))
        else:
            out.append(F.lit(None).cast(c.spark_type).alias(c.name))
    return df.select(*out)


# The demo tables as created in a fresh database: serial ids are 32-bit and
# timestamps carry the session zone, as a JDBC read of them reports.
DEMO_USERS = TableContract(
    "users",
    (
        ColumnContract("id", "int", not_null=True),
        ColumnContract("name", "varchar(100)", not_null=True),
        ColumnContract("email", "varchar(255)", not_null=True),
        ColumnContract("created_at", "timestamp", default_now=True),
    ),
    key="id",
)
DEMO_PRODUCTS = TableContract(
    "products",
    (
        ColumnContract("id", "int", not_null=True),
        ColumnContract("item_name", "varchar(200)", not_null=True),
        ColumnContract("price", "decimal(10,2)", not_null=True),
        ColumnContract("category", "varchar(100)"),
        ColumnContract("last_modified", "timestamp", default_now=True),
    ),
    key="id",
)
