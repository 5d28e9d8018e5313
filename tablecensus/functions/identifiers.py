"""Identifier handling: which names need quotes, and how to quote them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words that cannot stand unquoted as a table or column name.
RESERVED_WORDS = ("select", "from", "where", "order", "group", "table", "user")

PLAIN_IDENTIFIER = r"^[a-z_][a-z0-9_]*\z"


def is_plain_identifier(name: Column) -> Column:
    """True when ``name`` can be used unquoted: lower-case ASCII letters,
    digits and underscores, not starting with a digit, and not reserved."""
    return name.rlike(PLAIN_IDENTIFIER) & ~name.isin(*RESERVED_WORDS)


def name_words(name: Column) -> Column:
    """The words of a table or column name, lower-cased: created and at for
    CreatedAt, created_at and "Created At".

    A word is a run of letters, combining marks and decimal digits of any script; a
    capital directly after a small letter starts a new one.
    """
    spaced = F.regexp_replace(name, r"(\p{Ll})(?=\p{Lu})", "$1 ")
    return F.transform(F.regexp_extract_all(spaced, F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0)), F.lower)


def quote_identifier(name: str, quote: str = '"') -> str:
    """Quote one identifier for SQL, doubling any quote inside it."""
    return quote + name.replace(quote, quote * 2) + quote


def spark_column(name: str) -> Column:
    """A reference to a top-level column by its exact name, dots and blanks included."""
    return F.col(quote_identifier(name, "`"))


def sql_string(value: str) -> str:
    """A Spark SQL string literal holding exactly ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_identifier(name: str) -> str:
    """A Spark SQL reference to a top-level column by its exact name."""
    return quote_identifier(name, "`")
