"""Column expressions: title case, sheet times, prefixes and module names."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortlens.functions.text import (after_first, remove_line_breaks, sheet_time,
                                       strip_prefix, title_case, trim_unicode)


def one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("name,title", [
    ("st. brigid's college", "St. Brigid'S College"),
    ("Northgate U-of-R", "Northgate U-Of-R"),
    ("École Lavande", "École Lavande"),
    ("HARBOURVIEW UNIVERSITY", "Harbourview University"),
    ("o'connell-reyes academy", "O'Connell-Reyes Academy"),
    ("team 2b", "Team 2B"),
    ("", ""),
    (None, None),
])
def test_title_case(spark, name, title):
    assert one(spark, title_case("s"), name) == title


def test_title_case_is_idempotent(spark):
    names = ["st. brigid's college", "a-b c'd 9e", "ÉCOLE lavande"]
    df = spark.createDataFrame([(n,) for n in names], "s string")
    rows = df.select(title_case("s").alias("t")).select(
        "t", title_case("t").alias("tt")).collect()
    assert all(r["t"] == r["tt"] for r in rows)


@pytest.mark.parametrize("text,expected", [
    ("9/14/2024 18:02:11", dt.datetime(2024, 9, 14, 18, 2, 11)),
    ("04/10/2024 04:56:15", dt.datetime(2024, 4, 10, 4, 56, 15)),
    ("10/01/2023 08:00:00", dt.datetime(2023, 10, 1, 8, 0, 0)),
    ("2/30/2024 1:02:03", None),
    ("13/1/2024 1:02:03", None),
    ("4/1/2024 24:00:00", None),
    ("4/1/2024 23:59:60", None),
    ("junk", None),
    (" 9/14/2024 18:02:11", None),
    ("2024-09-14 18:02:11", None),
    (None, None),
])
def test_sheet_time(spark, text, expected):
    assert one(spark, sheet_time("s"), text) == expected


def test_strip_prefix_removes_whole_prefix_only(spark):
    assert one(spark, strip_prefix("s", "TSPS - "), "TSPS - Sept 14") == "Sept 14"
    assert one(spark, strip_prefix("s", "TSPS - "), "Drop-in Oct 30") == "Drop-in Oct 30"
    assert one(spark, strip_prefix("s", "TSPS - "), "TSPS Sept") == "TSPS Sept"


def test_after_first(spark):
    assert one(spark, after_first("s", " - "), "W2 - Values - Part 1") == "Values - Part 1"
    assert one(spark, after_first("s", " - "), "Scratch notes") is None


def test_line_breaks_and_unicode_trim(spark):
    assert one(spark, remove_line_breaks("s"), "a\r\n b\n") == "a b"
    assert one(spark, trim_unicode("s"), "  a@b.c　\t") == "a@b.c"
    assert one(spark, F.lower(trim_unicode("s")), " A@B.C ") == "a@b.c"


def test_title_case_of_title_case_changes_nothing(spark):
    words = ["ßa", "ﬁ x", "ŉb", "st. brigid's", "ǆ", "İa", "éa"]
    once, twice = title_case("w"), title_case(title_case("w"))
    for row in spark.createDataFrame([(w,) for w in words], "w string").select(once.alias("a"), twice.alias("b")).collect():
        assert row.a == row.b
