"""The analyses of a small column listing, made up for the tests, against rows worked out by hand."""

import pytest

from tablecensus.operators import listing as ops
from tests.compare import rows_of

WITHOUT, WITH = "timestamp without time zone", "timestamp with time zone"
LISTING = [
    ("db", "public", "users", "id", 1, "integer", "NO", None, 32, 0, "nextval('ids')"),
    ("db", "public", "users", "id", 1, "integer", "NO", None, 32, 0, "nextval('ids')"),
    ("db", "public", "users", "created_at", 2, WITHOUT, "YES", None, None, None, "now()"),
    ("db", "public", "users", "last_seen", 3, WITH, "YES", None, None, None, None),
    ("db", "sales", "Order", "total", 1, "numeric", "NO", None, 10, 2, None),
    ("db", "sales", "Order", "Due day", 2, "date", "YES", None, None, None, None),
    ("db", "sales", "users", "id", 1, "character varying", "YES", 40, None, None, None),
]
EXPECTED = {
    "discover_tables": [("db", "public", "users", 3, 3, 1), ("db", "sales", "Order", 2, 2, 1), ("db", "sales", "users", 1, 1, 0)],
    "summarise_schemas": [("db", "public", 1, 3, 3), ("db", "sales", 2, 3, 2)],
    "type_distribution": [("public", "integer", 1, 1), ("public", WITH, 1, 1), ("public", WITHOUT, 1, 1),
                          ("sales", "character varying", 1, 1), ("sales", "date", 1, 1), ("sales", "numeric", 1, 1)],
    "identifiers_needing_quotes": [("sales", "Order", "Due day", "both"), ("sales", "Order", "total", "table")],
    "same_name_tables": [("db", "users", 2, "public")],
    "catalog_columns": [
        ("db", "public", "users", "public.users", (("id", "integer"), ("created_at", WITHOUT), ("last_seen", WITH))),
        ("db", "sales", "Order", "sales.Order", (("total", "numeric"), ("Due day", "date"))),
        ("db", "sales", "users", "sales.users", (("id", "character varying"),))],
    "native_columns": [("users", 1, "id", "integer", None, 32, 0), ("users", 2, "created_at", WITHOUT, None, None, None),
                       ("users", 3, "last_seen", WITH, None, None, None)],
    "freshness_candidates": [("public", "users", 2, "created_at"), ("sales", "Order", 1, "Due day"), ("sales", "users", 0, None)],
    "specs_from_listing": [(1, "db", "users", "created_at"), (2, "db", "sales.Order", "Due day"), (3, "db", "sales.users", None)],
}


@pytest.fixture(scope="module")
def listing(spark):
    return spark.createDataFrame(LISTING, """table_catalog string, table_schema string, table_name string, column_name string,
        ordinal_position int, data_type string, is_nullable string, character_maximum_length int, numeric_precision int,
        numeric_scale int, column_default string""")


@pytest.mark.parametrize("analysis", EXPECTED)
def test_analysis_gives_the_rows_worked_out_by_hand(listing, analysis):
    assert sorted(rows_of(getattr(ops, analysis)(listing).collect()), key=repr) == sorted(EXPECTED[analysis], key=repr)


def test_columns_found_by_name(listing):
    assert sorted(rows_of(ops.search_columns(listing, "ID").collect())) == [
        ("public", "users", "id", 1, "integer"), ("sales", "users", "id", 1, "character varying")]
    assert rows_of(ops.search_columns(listing, "e D").collect()) == [("sales", "Order", "Due day", 2, "date")]
    assert rows_of(ops.lookup_columns(listing, "sales", ["users", "order"]).collect()) == [("users", 1, "id", "character varying", "YES")]
