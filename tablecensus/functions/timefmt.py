"""ISO-8601 text for times, as catalog records store it.

A timestamp prints as ``yyyy-MM-ddTHH:mm:ss`` with a dot and six fraction
digits only when the fraction is nonzero; a date prints as ``yyyy-MM-dd``.
The text comes from Spark's string cast rather than ``date_format``: the cast
prints a zone-less timestamp's stored wall-clock value unchanged, while
``date_format`` routes it through the session zone and shifts times that fall
in a daylight-saving gap.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

TEMPORAL_TYPES = (TimestampType, TimestampNTZType, DateType)


def is_temporal(data_type: DataType) -> bool:
    return isinstance(data_type, TEMPORAL_TYPES)


def iso_text(col: Column, data_type: DataType | None = None) -> Column:
    """ISO text of a timestamp or date column; null stays null.

    ``data_type`` selects the date rendering; without it the column is
    treated as a timestamp.
    """
    text = col.cast("string")
    if isinstance(data_type, DateType):
        return text
    text = F.translate(text, " ", "T")
    # The cast drops trailing zeros of the fraction; pad it back to six digits.
    return F.when(F.length(text) > 19, F.rpad(text, 26, "0")).otherwise(text)


def iso_literal(value: str | datetime | date) -> str:
    """ISO text of a Python time, the way ``iso_text`` renders it in Spark."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if isinstance(value, datetime):
        return value.replace(tzinfo=None).isoformat()
    return value.isoformat()


def as_of_timestamp(value: str | datetime | date) -> datetime:
    """The run time as a naive ``datetime``."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return datetime(value.year, value.month, value.day)


def parse_iso_time(text: Column, allow_blank_separator: bool = True, strict_fraction: bool = False) -> Column:
    """Read ISO text back as a ``timestamp_ntz``; unreadable text gives null.

    ``yyyy-MM-dd`` reads as midnight.  With ``allow_blank_separator`` a blank
    may stand in for ``T``.  With ``strict_fraction`` a fraction must have
    exactly six digits.  Dates and times that do not exist give null.
    """
    sep = "[T ]" if allow_blank_separator else "T"
    frac = r"\d{6}" if strict_fraction else r"\d{1,6}"
    pattern = rf"^(\d{{4}})-(\d{{2}})-(\d{{2}})(?:{sep}(\d{{2}}):(\d{{2}}):(\d{{2}})(?:\.({frac}))?)?\z"

    def part(i: int) -> Column:
        return F.regexp_extract(text, pattern, i)

    matched = text.rlike(pattern)

    def number(i: int, default: str) -> Column:
        return F.when(matched & (part(i) != ""), part(i)).otherwise(F.lit(default)).cast("int")

    seconds = F.concat(
        F.when(matched & (part(6) != ""), part(6)).otherwise(F.lit("00")), F.lit("."), F.rpad(part(7), 6, "0")
    ).cast("decimal(8,6)")
    made = F.try_make_timestamp_ntz(
        number(1, "1"), number(2, "1"), number(3, "1"), number(4, "0"), number(5, "0"), seconds
    )
    # make_timestamp carries a seconds value of 60 into the next minute; reject it.
    valid = matched & (number(6, "0") < 60)
    return F.when(valid, made)


def ntz_literal(value: str | datetime | date) -> Column:
    """A ``timestamp_ntz`` constant holding the given wall-clock time, whatever
    the session or Python time zone."""
    return F.lit(as_of_timestamp(value).isoformat(sep=" ")).cast("timestamp_ntz")


def iso_text_sql(expr: str, data_type: DataType | None = None) -> str:
    """``iso_text`` as Spark SQL text over the SQL expression ``expr``."""
    if isinstance(data_type, DateType):
        return f"CAST({expr} AS STRING)"
    text = f"translate(CAST({expr} AS STRING), ' ', 'T')"
    return f"CASE WHEN length({text}) > 19 THEN rpad({text}, 26, '0') ELSE {text} END"
