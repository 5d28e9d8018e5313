"""Column expressions used across the library: time text, type names,
identifier checks and seeded random draws."""

from tablecensus.functions.identifiers import is_plain_identifier, quote_identifier, spark_column
from tablecensus.functions.timefmt import iso_literal, iso_text, parse_iso_time
from tablecensus.functions.typenames import repr_name, sql_name, type_name

__all__ = [
    "is_plain_identifier",
    "iso_literal",
    "iso_text",
    "parse_iso_time",
    "quote_identifier",
    "repr_name",
    "spark_column",
    "sql_name",
    "type_name",
]
