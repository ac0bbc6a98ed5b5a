"""CSV export readers: roster files, progress exports and workbook tabs.

The people, answers and file names below are made up for the tests.
"""

import csv
import os
import tempfile

from cohortlens.operators import roster
from cohortlens.sources import csv_exports


def write_csv(path, header, rows):
    with open(path, "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh)
        w.writerow(header)
        w.writerows(rows)


def test_scan_rosters_groups_headers_and_skips_missing_email(spark):
    folder = tempfile.mkdtemp(prefix="rosters-")
    write_csv(os.path.join(folder, "Group_Progress Report_North.csv"),
              ["Email", "First Name", "Last Name", "User ID"], [["a@x.org", "A", "Aa", "1"]])
    write_csv(os.path.join(folder, "Group_Progress Report_Team_Blue.csv"),
              ["User ID", "Email", "Enrolled At"], [["2", "b@x.org", "2024-01-02"], ["3", "", ""]])
    write_csv(os.path.join(folder, "Group_Progress Report_Legacy Import.csv"),
              ["Learner", "Name"], [["c", "C"]])
    write_csv(os.path.join(folder, "Progress Report_Ethics.csv"), ["Email"], [["z@x.org"]])
    rosters, skipped = csv_exports.scan_rosters(spark, folder)
    got = {(r.file_name, r.email, r.user_id) for r in rosters.collect()}
    assert got == {("Group_Progress Report_North.csv", "a@x.org", 1),
                   ("Group_Progress Report_Team_Blue.csv", "b@x.org", 2),
                   ("Group_Progress Report_Team_Blue.csv", None, 3)}
    assert skipped == [("Group_Progress Report_Legacy Import.csv", "no Email column")]
    members = sorted((r.group_name, r.email) for r in roster.roster_membership(rosters).collect())
    assert members == [("Blue", "b@x.org"), ("North", "a@x.org")]


def test_scan_progress_and_choose_export(spark):
    folder = tempfile.mkdtemp(prefix="progress-")
    header = ["Email", "First Name", "Last Name", "Company", "Last Sign In", "% Completed", "User ID"]
    write_csv(os.path.join(folder, "Progress Report_Ethics.csv"), header,
              [["a@x.org", "A", "", "Co", "", "50.5", "1"]])
    write_csv(os.path.join(folder, "Progress Report_Ethics Two.csv"), header,
              [["b@x.org", "B", "Bb", "Co", "2024-01-01", "", "2"]])
    progress = csv_exports.scan_progress(spark, folder)
    chosen = roster.progress_export_select(progress, "Ethics").collect()
    assert [(r.email, r.pct_completed, r.user_id) for r in chosen] == [("a@x.org", 50.5, 1)]


def test_survey_workbook_keeps_sheet_order_and_multiline_answers(spark):
    folder = tempfile.mkdtemp(prefix="answers-")
    write_csv(os.path.join(folder, "2_M1 - Share a Story.csv"),
              ["email", "Submitted At", "Token", "first_name", "last_name", "Describe the situation",
               "How does this connect?"],
              [["a@x.org", "3/7/2024 9:05:01", "t1", "A", "Aa", "line one\nline two, with comma", " lead"]])
    write_csv(os.path.join(folder, "1_W0 - Welcome.csv"),
              ["email", "Submitted At", "Token", "Q"], [["b@x.org", "3/7/2024 9:05:01", "t2", "x"]])
    df = csv_exports.survey_workbook(spark, folder, "wb").orderBy("tab_ord").collect()
    assert [(r.tab_ord, r.tab, r.email) for r in df] == [(1, "W0 - Welcome", "b@x.org"),
                                                        (2, "M1 - Share a Story", "a@x.org")]
    story = df[1]
    assert [(a.question, a.answer) for a in story.answers] == [
        ("Describe the situation", "line one\nline two, with comma"),
        ("How does this connect?", " lead")]
    assert df[0].first_name is None and df[0].answers[0].answer == "x"


def test_attendance_workbook(spark):
    folder = tempfile.mkdtemp(prefix="attendance-")
    write_csv(os.path.join(folder, "1_TSPS - Sept 14.csv"),
              ["First name", "Last name", "Email", "Submitted At"],
              [["A", "Aa", "a@x.org", "9/14/2024 18:02:11"], ["A", "Aa", "a@x.org", "9/14/2024 18:03:11"]])
    rows = csv_exports.attendance_workbook(spark, folder, "att").collect()
    assert {(r.tab_ord, r.tab, r.email) for r in rows} == {(1, "TSPS - Sept 14", "a@x.org")}
    assert len(rows) == 2
