"""CSV files read by several tasks give the same rows as in one task.  All values are made up."""

import csv
import random

import pytest
from pyspark.sql import functions as F

from cohortlens.sources.csv_exports import export_tables, header_of
from cohortlens.sources.csv_records import CSV_VALUES, csv_records, leaves_open, look_at, read_csv

VALUES = ["", "plain", " blanks ", "two\nlines", "a\r\nb\r\n", 'said "so"', '"', '""', ",", "\n", '\n"\n,"', "é x", "5\" wide"]


@pytest.fixture
def small_ranges(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_rows_equal_those_of_one_task(spark, tmp_path, small_ranges, line_end, quoting):
    rng = random.Random(f"{line_end}{quoting}")
    path = tmp_path / "Answers.csv"
    with open(path, "w", newline="", encoding="utf-8-sig") as file:
        writer = csv.writer(file, lineterminator=line_end, quoting=quoting)
        writer.writerow(["email", f"What,{line_end}why?", "c"])
        for i in range(400):
            writer.writerow([f"{i}@example.org", rng.choice(VALUES) * rng.choice([1, 1, 1, 60]), rng.choice(VALUES)])
    files = look_at(spark, [str(path)])
    assert files.headers == {"Answers.csv": ["email", f"What,{line_end}why?", "c"]}
    assert files.opened, "some range must begin inside a quoted value"
    found = read_csv(spark, [str(path)], files, ["a", "b", "c"])
    assert found.rdd.getNumPartitions() > 5
    one_task = spark.read.schema("a string, b string, c string").options(**CSV_VALUES, header="true", multiLine="true").csv(str(path))
    assert sorted(map(repr, found.select("a", "b", "c").collect())) == sorted(map(repr, one_task.collect()))
    assert found.count() == 400


def test_files_without_line_breaks_in_values_are_left_to_spark(spark, tmp_path, small_ranges):
    path = tmp_path / "Group_A.csv"
    path.write_text("email,name\r\n" + 'a@example.org,"B, ""C"""\r\n' * 500)
    files = look_at(spark, [str(path)])
    rows = read_csv(spark, [str(path)], files, ["email", "name"])
    assert not files.with_breaks and rows.rdd.getNumPartitions() > 3
    assert "Python" not in rows._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in rows.groupBy("email", "name", "_file_name").count().collect()] == [
        ("a@example.org", 'B, "C"', "Group_A.csv", 500)]


def test_a_quote_inside_a_plain_value_opens_nothing():
    assert not leaves_open('5" wide,x', False)
    assert leaves_open('x,"5"" wide', False)
    assert not leaves_open('still open",x', True)
    assert leaves_open('a "" b', True)
    assert leaves_open('closed","opened again', True)


def test_a_header_that_never_ends_is_no_header(spark, tmp_path, small_ranges):
    path = tmp_path / "Broken.csv"
    path.write_text('email,"never closed\n' + "a@example.org,x\n" * 300)
    assert header_of(spark, str(path)) == []


def test_an_unclosed_value_keeps_the_rest_of_its_file_only(spark, tmp_path, small_ranges):
    for name in "ab":
        (tmp_path / f"{name}.csv").write_text('email,q\n1,x\n2,"open\n' + "more\n" * 1000)
    paths = [str(tmp_path / f"{name}.csv") for name in "ab"]
    records = csv_records(spark, paths, look_at(spark, paths)).groupBy("path").agg(F.count("*").alias("n"), F.max(F.length("record")).alias("longest"))
    assert [(r.n, r.longest) for r in records.collect()] == [(2, 5007)] * 2


def test_skipped_files_are_a_result(spark, tmp_path):
    answers, rosters = tmp_path / "answers", tmp_path / "rosters"
    answers.mkdir()
    rosters.mkdir()
    (answers / "1_W1 - Welcome.csv").write_text("email,Q\na@example.org,yes\n")
    (answers / "2_W2 - Notes.csv").write_text("name,Q\nA,no\n")
    (answers / "3_W3 - Empty.csv").write_text("")
    (answers / "Summary.csv").write_text("email\n")
    (rosters / "Group_Progress Report_North.csv").write_text("Name\nA\n")
    tables = export_tables(spark, "answers", "attendance", str(rosters), None, str(answers))
    assert [(r.tab, r.email) for r in tables["survey_answers"].collect()] == [("W1 - Welcome", "a@example.org")]
    assert sorted(map(tuple, tables["skipped_files"].collect())) == [
        ("2_W2 - Notes.csv", "no email column"), ("3_W3 - Empty.csv", "no header"),
        ("Group_Progress Report_North.csv", "no Email column"), ("Summary.csv", "no tab number before its title")]
