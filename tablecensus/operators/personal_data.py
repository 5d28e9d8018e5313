"""Text columns that hold personal data: email addresses, network addresses, payment card numbers.

Every table is scanned once, and only its text columns are read.  Executors count
the matching rows, so one row per table reaches the last step.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tablecensus.functions.identifiers import sql_identifier, sql_string
from tablecensus.operators.column_values import list_columns
from tablecensus.plans.union import union_all

SCHEMA = "table_name string, column_name string, kind string, matching_rows bigint, row_count bigint"

# One character before the @ tells as much as many, and keeps the search linear in long texts.
EMAIL = "[A-Za-z0-9._%+-]@[A-Za-z0-9.-]+[.][A-Za-z]{2}"
_BYTE = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
IP_ADDRESS = f"(?<![0-9])(?:{_BYTE}[.]){{3}}{_BYTE}(?![0-9])"
CARD_DIGITS = "(?<![0-9])[0-9]{13,19}(?![0-9])"


def personal_data_sql(text: str) -> dict[str, str]:
    """SQL conditions, one per kind of personal data, that the text expression ``text`` contains it anywhere."""
    return {
        "email": f"contains({text}, '@') AND {text} RLIKE '{EMAIL}'",
        "ip_address": f"{text} RLIKE '{IP_ADDRESS}'",
        "card_number": f"exists(regexp_extract_all({text}, '{CARD_DIGITS}', 0), digits -> luhn_check(digits))",
    }


def personal_data_columns(spark: SparkSession, frames: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table, top-level text column and kind of personal data found in at least one row.

    Repeated rows count each time, nulls never; tables without rows or text columns give nothing.
    """
    columns = list_columns(frames, ("text",))
    found = []
    for table, df in frames.items():
        counts = ", ".join(
            f"named_struct('column_name', {sql_string(c.column_name)}, 'kind', '{kind}', 'matching_rows', count_if({condition}))"
            for c in columns if c.table_name == table
            for kind, condition in personal_data_sql(sql_identifier(c.column_name)).items())
        if counts:
            found.append(df.selectExpr("count(1) AS row_count", f"array({counts}) AS kinds")
                         .selectExpr(f"{sql_string(table)} AS table_name", "row_count", "inline(kinds)")
                         .filter("matching_rows > 0")
                         .select("table_name", "column_name", "kind", "matching_rows", "row_count"))
    return union_all(found) if found else spark.createDataFrame([], SCHEMA)
