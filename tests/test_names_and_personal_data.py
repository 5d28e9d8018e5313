"""Word index and personal data against plain Python; all names, addresses and card numbers are made up for the tests."""

import unicodedata

import pytest

from tablecensus.operators.listing import search_index
from tablecensus.operators.personal_data import personal_data_columns

NAMES = ["CreatedAt", "created_at", "Created At", "id", "HTTPServer2Name", "ÉtatCivil", "étatCivil", "名前Name", "ΟΔΟΣ_Name",
         "\U00010428\U00010400x", "٣٤days", "__", "", "at at AT", "x½y", "İd"]


def words(name):
    found, last = [], "Zs"
    for character in name:
        kind = unicodedata.category(character)
        if kind[0] in "LM" or kind == "Nd":
            if not (last[0] in "LM" or last == "Nd") or (last, kind) == ("Ll", "Lu"):
                found.append("")
            found[-1] += character
        last = kind
    return {word.lower() for word in found}


def test_search_index_equals_plain_python(spark):
    rows = [("db", schema, table, column) for schema in ("a", "b") for table in NAMES[:9] for column in NAMES] * 2
    expected = {}
    for catalog, schema, table, column in set(rows):
        for word in words(table) | words(column):
            entry = expected.setdefault((word, catalog, schema, table), [word in words(table), 0])
            entry[1] += word in words(column)
    listing = spark.createDataFrame(rows, "table_catalog string, table_schema string, table_name string, column_name string")
    assert {tuple(row[:4]): list(row[4:]) for row in search_index(listing).collect()} == expected
    assert search_index(listing.limit(0)).collect() == []


CASES = {
    "email": (["write to a.b+c@mail.example.org now", "X@Y.ZZ", "@a@b.cd", "a@b..cde", "é_@x-.io"],
              ["@example.org", "a@b", "a@b.c", "a@.c1", "a @b.cd", "é@b.cd", "a@é.cd"]),
    "ip_address": (["at 10.0.0.255.", "001.02.3.4", "1.2.3.4.5", "v1.2.3.4x", "300.1.2.3.4"],
                   ["1.2.3.256", "1.2.3", "1.2.3.0004", "1..2.3.4", "1234.1.2.3", "1,2.3.4"]),
    "card_number": (["4111111111111111", "pay 4222222222222 now", "x0000000000000000000x", "1234567890123 4111111111111111"],
                    ["4111111111111112", "4111 1111 1111 1111", "04111111111111111111", "424242424242", "٤111111111111111"]),
}


@pytest.mark.parametrize("kind", CASES)
def test_each_kind_is_found_in_texts_that_hold_it_only(spark, kind):
    held, other = CASES[kind]
    frame = spark.createDataFrame([(text, i) for i, text in enumerate([*held, *held, *other, None, ""])], "`the text` string, n int")
    found = {tuple(row) for row in personal_data_columns(spark, {"t'1": frame}).collect() if row.kind == kind}
    assert found == {("t'1", "the text", kind, 2 * len(held), 2 * len(held) + len(other) + 2)}
    assert [row for row in personal_data_columns(spark, {"t": frame.filter(~frame["the text"].isin(held))}).collect() if row.kind == kind] == []


def test_long_texts_and_tables_without_texts(spark):
    long = spark.range(2).selectExpr("repeat('a', 2000000) || '@b.cd ' || repeat('1', 2000000) || repeat(' 1.1.1', 100000) AS text")
    assert [tuple(row) for row in personal_data_columns(spark, {"long": long, "ids": spark.range(3)}).collect()] == [
        ("long", "text", "email", 2, 2)]
    assert personal_data_columns(spark, {"empty": long.limit(0)}).collect() == personal_data_columns(spark, {}).collect() == []
