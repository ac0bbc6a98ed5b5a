"""CSV files held as text: records, what each file is, tables and sheets.

All files below are made up for the tests.
"""

import csv
import datetime as dt
import io

from hypothesis import given, strategies as st

from cohortlens.sinks.versioned import VersionedOutput
from cohortlens.sources import csv_texts
from cohortlens.sources.tables import SCHEMAS

OLD, NEW = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)


def files_df(spark, files):
    return spark.createDataFrame([(path, when, text) for path, when, text in files], SCHEMAS["export_files"])


@given(st.lists(st.lists(st.text(alphabet='a,"\n\r é', max_size=6), min_size=2, max_size=4)),
       st.sampled_from(["\n", "\r\n"]))
def test_records_survive_a_round_trip(records, line_end):
    text = io.StringIO(newline="")
    csv.writer(text, lineterminator=line_end, quoting=csv.QUOTE_ALL).writerows(records)
    assert list(csv_texts.csv_records("\ufeff" + text.getvalue())) == records


def test_records_with_odd_shapes():
    assert list(csv_texts.csv_records('a,b\r\n\r\n"x ""y""\r\nz",\n\n1\r2, 3 \n"",')) == [
        ["a", "b"], ['x "y"\r\nz', ""], ["1\r2", " 3 "], ["", ""]]
    assert list(csv_texts.csv_records('""')) == [[""]]
    assert list(csv_texts.csv_records("")) == list(csv_texts.csv_records(None)) == []
    assert list(csv_texts.csv_records('a\n"never closed, b\n')) == [["a"], ["never closed, b\n"]]
    long = 'wor"d ' * 200_000
    assert list(csv_texts.csv_records('h\n"' + long.replace('"', '""') + '"\n')) == [["h"], [long]]


def test_files_are_described_and_loaded(spark, tmp_path):
    files = files_df(spark, [
        ("x/Group_Progress Report_Team_Blue.csv", OLD, "Name,Email\r\nA,a@x.org\r\n"),
        ("x/Group_Progress Report_Old.csv", OLD, "Learner\nA\n"),
        ("x/Survey Answers - M1 - Story.csv", OLD, 'email,"Why?\nSay more","Why?\nSay more"\nb@x.org, 1 ,2\n'),
        ("x/Attendance - Jan 1.csv", OLD, ""), ("x/User Report.csv", OLD, "Email\na\n")])
    got = {r.path[2:-4]: (r.kind, r["name"], list(r.header), r.row_count, r.accepted)
           for r in csv_texts.describe_files(files).collect()}
    assert got == {
        "Group_Progress Report_Team_Blue": ("roster", "Blue", ["Name", "Email"], 1, True),
        "Group_Progress Report_Old": ("roster", "Old", ["Learner"], 1, False),
        "Survey Answers - M1 - Story": ("Survey Answers", "M1 - Story",
                                        ["email", "Why?\nSay more", "Why?\nSay more"], 1, True),
        "Attendance - Jan 1": ("Attendance", "Jan 1", [], 0, False),
        "User Report": ("other", "User Report", ["Email"], 1, False)}
    run = csv_texts.load_files(files, VersionedOutput(spark, str(tmp_path / "tables")))
    loaded = {r.kind: (r["name"], [tuple(c) for c in r.cells]) for r in spark.read.parquet(run.path).collect()}
    assert loaded == {
        "roster": ("Blue", [("Name", "A"), ("Email", "a@x.org")]),
        "Survey Answers": ("M1 - Story", [("email", "b@x.org"), ("Why?\nSay more", " 1 "),
                                          ("Why?\nSay more", "2")])}


def test_sheets(spark):
    files = files_df(spark, [
        ("x/Participant Configuration - Sheet1.csv", OLD, "Group,Gone\nNorth,x\n"),
        ("y/Participant Configuration - Sheet1.csv", NEW, '"A, B",Group,C\n x ,North,\nx,North\n'),
        ("x/Course Configuration - Sheet1.csv", NEW, "Answers URL,Course Name\nu1,C\nu2,C\n"),
        ("x/Credential Status - Sheet1.csv", OLD, "Notes,Email,Credential Status\n,a,Issued\n,a,Issued\n"),
        ("y/Credential Status - Sheet1.csv", NEW, 'Email,Credential Status,Notes\nb, Issued ,"x\ny"\n')])
    assert sorted(tuple(r) for r in csv_texts.group_config_from_sheet(files).collect()) == [
        ("North", "A, B", " x "), ("North", "A, B", "x"), ("North", "C", ""), ("North", "C", "")]
    courses = csv_texts.course_config_from_sheet(files).collect()
    assert [(r.row_ord, r.course_name, r.answers_url, r.master_url) for r in courses] == [
        (1, "C", "u1", None), (2, "C", "u2", None)]
    assert sorted(tuple(r) for r in csv_texts.credential_status_from_sheet(files).collect()) == [
        ("a", "Issued", ""), ("a", "Issued", ""), ("b", " Issued ", "x\ny")]
    assert csv_texts.group_config_from_sheet(files.limit(0)).count() == 0
