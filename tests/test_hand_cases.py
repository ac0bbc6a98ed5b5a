"""Small hand-worked inputs for the operators, odd rows included.

All names, emails and links below are made up for the tests.
"""

from pyspark.sql import functions as F

from cohortlens.operators import attendance as att
from cohortlens.operators import config as cfg
from cohortlens.operators import credentials as cred
from cohortlens.operators import downloads, mail, partners, report, roster
from cohortlens.operators import surveys as srv
from cohortlens.sources.tables import ANSWER, SCHEMAS


def progress_df(spark, emails):
    rows = [("Progress Report_C.csv", None, i, e, f"F{i}", f"L{i}", None, None, None)
            for i, e in enumerate(emails)]
    return spark.createDataFrame(rows, SCHEMAS["progress"])


def rosters_df(spark, pairs):
    rows = [(f"Group_Progress Report_{g}.csv", e, 1, None, None, None) for g, e in pairs]
    return spark.createDataFrame(rows, SCHEMAS["rosters"])


def test_group_progress_joins_exactly(spark):
    prog = progress_df(spark, ["a", "b", "c"])
    ros = rosters_df(spark, [("North", "a"), ("North", "a"), ("North", "b"), ("North", "z"),
                             ("South", "a"), ("South", None), ("South", "A")])
    gp = roster.group_progress(prog, roster.roster_membership(ros))
    assert sorted((r.email, r.group_name) for r in gp.collect()) == [
        ("a", "North"), ("a", "South"), ("b", "North")]


def test_roster_group_name_from_file_name(spark):
    ros = spark.createDataFrame(
        [("Group_Progress Report_Team_Blue.csv", "x", 1, None, None, None),
         ("Group_Progress Report_North.csv", "y", 2, None, None, None),
         ("Other_North.csv", "z", 3, None, None, None)], SCHEMAS["rosters"])
    got = sorted((r.group_name, r.email, r.copies) for r in roster.roster_membership(ros).collect())
    assert got == [("Blue", "x", 1), ("North", "y", 1)]


def sessions_df(spark, rows):
    full = [("wb", o, t, None, None, e, "1/1/2024 1:00:00") for o, t, e in rows]
    return att.attendance_sessions(spark.createDataFrame(full, SCHEMAS["attendance"]),
                                   "wb", "TSPS - ")


def test_attendance_counts_and_markers(spark):
    gp = roster.group_progress(progress_df(spark, ["a", "b"]),
                               roster.roster_membership(rosters_df(spark, [("G", "a"), ("G", "b")])))
    s = sessions_df(spark, [(1, "TSPS - Sept 14", "a"), (1, "TSPS - Sept 14", "a"),
                            (2, "TSPS - Oct 5", "z"), (3, "TSPS - Oct 9", None)])
    counts = {r.email: r.attendance_count for r in att.add_attendance(gp, att.attendance_count(s)).collect()}
    assert counts == {"a": 1, "b": 0}
    markers = [(r.email, r.column_name, r.value) for r in att.attendance_markers(s, gp).collect()]
    assert markers == [("a", "Attendance - Sept 14", "ATTENDED")]
    labels = att.session_labels(s, gp).collect()
    assert [(r.label, r.position, r.learners) for r in labels] == [("Sept 14", 1, 1)]
    report_rows = {r.email: list(r.sessions) for r in att.attendance_report(gp, s).collect()}
    assert report_rows == {"a": ["Sept 14"], "b": []}


def survey_df(spark, rows):
    full = [("wb", o, t, e, ts, tok, None, None, answers) for o, t, e, ts, tok, answers in rows]
    return spark.createDataFrame(full, SCHEMAS["survey_answers"])


def test_latest_submission_compares_times_and_keeps_ties(spark):
    q = [("Q", "x")]
    df = survey_df(spark, [
        (1, "M - One", "a", "9/30/2023 9:00:00", "t1", q),
        (1, "M - One", "a", "10/01/2023 08:00:00", "t2", q),
        (2, "M - Two", "a", "junk", "t3", q),
        (3, "M - Three", "a", "1/1/2024 1:00:00", "t4", q),
        (3, "M - Three", "a", "1/1/2024 1:00:00", "t5", q),
        (3, "M - Three", "a", None, "t6", q),
        (4, "No module", "a", "1/1/2024 1:00:00", "t7", q),
        (1, "M - One", None, "1/1/2024 1:00:00", "t8", q),
    ])
    got = sorted((r.tab_ord, r.token) for r in srv.latest_submission(df).collect())
    assert got == [(1, "t2"), (2, "t3"), (3, "t4"), (3, "t5")]


def test_concat_answers_rules(spark):
    answers = [("One small action", "x"), ("New opportunity", ""), ("Situation", "y"),
               ("Other", "z")]
    df = survey_df(spark, [(1, "M4 - Career Management", "a", "1/1/2024 1:00:00", "t", answers),
                           (2, "M9 - Unruled", "a", "1/1/2024 1:00:00", "t", answers),
                           (3, "M1 - Share a Story", "a", "1/1/2024 1:00:00", "t",
                            [("Describe the situation", None), ("Describe the situation", "q")])])
    got = {r.tab_ord: r.concat_answers for r in srv.concat_answers(srv.latest_submission(df)).collect()}
    assert got == {1: "x  y", 3: " q"}


def test_eligibility_flag(spark):
    ok = [("q1", "Completing a Bachelor's degree"),
          ("q2", "An international student studying at a Canadian post-secondary institution"),
          ("q3", "I will not have a current experiential or work integrated learning experience this semester")]
    missing = ok[:2] + [("q3", None)]
    gp = roster.group_progress(progress_df(spark, ["a", "b", "c"]), roster.roster_membership(
        rosters_df(spark, [("G", "a"), ("G", "b"), ("G", "c")])))
    df = survey_df(spark, [(1, "W0 - Before You Begin + Welcome Survey", "a", "1/1/2024 1:00:00", "ta", ok),
                           (1, "W0 - Before You Begin + Welcome Survey", "b", "1/1/2024 1:00:00", "tb", missing)])
    latest = srv.latest_submission(df)
    flags = {r.email: (r.token, r.flag) for r in srv.eligibility_flag(gp, latest, "Course 2024").collect()}
    assert flags == {"a": ("ta", "Yes"), "b": ("tb", ""), "c": (None, "")}
    assert srv.eligibility_flag(gp, latest, "Practice Fall 2022").count() == 0


def test_namespace_answers(spark):
    df = survey_df(spark, [(8, "W2 - Values - Part 1", "a", "1/1/2024 1:00:00", "t", [("Q", "x")])])
    got = [(r.position, r.column_name) for r in srv.namespace_answers(df).orderBy("position").collect()]
    assert got == [(1, "Values - Part 1_Submitted At"), (2, "Values - Part 1_Token"),
                   (3, "Values - Part 1_first_name"), (4, "Values - Part 1_last_name"),
                   (5, "Values - Part 1_Q")]


def test_drop_and_reorder_columns(spark):
    cands = spark.createDataFrame([("Last Name",), ("M_last_name",), ("M_Token",), ("M_token",)],
                                  "column_name string")
    kept = {r.column_name: r.kept for r in report.drop_columns_by_pattern(cands).collect()}
    assert kept == {"Last Name": True, "M_last_name": False, "M_Token": False, "M_token": True}
    layout = report.MasterLayout([], [report.ModuleLayout(1, "M", ["Z", "Thanks"], True)], False)
    order = [name for name in layout.final_columns if name not in ("M_Submitted At",)]
    assert order[:11] == list(report.LEAD_COLUMNS)
    assert order[11:] == ["M_concat_answers", "M_Thanks", "M_Z"]


def test_credentials_multiply_rows(spark):
    gp = roster.group_progress(progress_df(spark, ["a", "b"]), roster.roster_membership(
        rosters_df(spark, [("G", "a"), ("G", "b")])))
    creds = spark.createDataFrame([("a", "Issued", None), ("a", "Issued", None), ("a ", "X", "")],
                                  SCHEMAS["credential_status"])
    got = sorted((r.email, r.credential_status) for r in cred.add_credential_status(gp, creds).collect()
                 if r.email == "a" or r.credential_status is None)
    assert got == [("a", "Issued"), ("a", "Issued"), ("b", None)]
    rep = cred.repeated_credential_emails(creds).collect()
    assert [(r.email, r.rows, r.distinct_rows, list(r.statuses)) for r in rep] == [("a", 2, 1, ["Issued"])]


def test_partner_groups_and_routing(spark):
    gc = spark.createDataFrame([
        ("U-OF-T", "C", "https://files.example.org/drive/folders/delta1?usp=sharing"),
        ("x group", "C", "x"), ("X group", "C", "X"), ("odd", "C", "https://files.example.org/drive/file/1"),
        ("other", "D", "x")], SCHEMAS["group_config"])
    p = cfg.partner_groups(gc, "C", "https://files.example.org/drive/")
    assert [(r.group_name, r.folder_id, r.report_name) for r in p.orderBy("group_name").collect()] == [
        ("U-OF-T", "delta1", "U-OF-T Progress Report.csv"), ("odd", None, "odd Progress Report.csv")]
    assert [r.group_name for r in cfg.participant_groups(gc, "C").collect()] == ["x group"]
    anomalies = sorted((r.group_name, r.cell) for r in
                       cfg.group_config_anomalies(gc, "C", "https://files.example.org/drive/").collect())
    assert anomalies == [("X group", "X"), ("odd", "https://files.example.org/drive/file/1")]
    gp = roster.group_progress(progress_df(spark, ["a"]), roster.roster_membership(
        rosters_df(spark, [("U-Of-T", "a"), ("U-OF-T", "a")])))
    routed = partners.route_partner_rows(p, gp).collect()
    assert [(r.partner_group, r.group_name, r.email) for r in routed] == [("U-OF-T", "U-Of-T", "a")]


def test_course_lookup(spark):
    cc = spark.createDataFrame([(2, "C", "a2", "t2", "p", "m", "c"), (1, "C", "a1", "t1", "p", "m", "c"),
                                (3, "c ", "a3", "t3", "p", "m", "c")], SCHEMAS["course_config"])
    assert cfg.resolve_course(cc, "C")["row_ord"] == 1
    assert cfg.resolve_course(cc, "Missing") is None
    only = cc.where(F.col("row_ord") == 3)
    assert cfg.resolve_course(only, "anything")["row_ord"] == 3


# Made-up notification subjects for the tests.
def test_classify_exports(spark):
    msgs = spark.createDataFrame([(1, "Export: Users"), (2, "Export: Progress Report for NORTH"),
                                  (3, "Export: Progress Report for Ethics"),
                                  (4, "Export: Survey Results For\r\n Ethics - Week 1"),
                                  (5, "No colon here"), (6, "Fwd: Export: Progress Report for X")],
                                 "message_id long, subject string")
    got = {r.message_id: (r.report_type, r.report_name, r.file_name)
           for r in mail.classify_exports(msgs, "Ethics").collect()}
    assert got[1] == ("Users", None, "User Report.csv")
    assert got[2] == ("Progress Report", "North", "Group_Progress Report_North.csv")
    assert got[3] == ("Progress Report", "Ethics", "Progress Report_Ethics.csv")
    assert got[4] == ("Survey Results", "Ethics - Week 1", "Survey Results_Ethics - Week 1.csv")
    assert got[5] == (None, None, None)
    assert got[6] == ("Export", None, None)


def test_validate_export_course(spark):
    msgs = spark.createDataFrame([(1, "Export: Survey Results For Ethics Fall 2023 - Week 1"),
                                  (2, "Export: Survey Results For Ethics Spring 2024 - Week 2"),
                                  (3, "Export: Survey Results For nothing")],
                                 "message_id long, subject string")
    got = {r.message_id: (r.found_course, r.matches)
           for r in mail.validate_export_course(msgs, "Ethics Spring 2024").collect()}
    assert got == {1: ("Ethics Fall 2023", False), 2: ("Ethics Spring 2024", True), 3: (None, False)}


def test_new_download_files(spark):
    rows = [(1, "d/a.csv", ["Email"], 1, None), (2, "d/a.csv", ["Email"], 2, None),
            (2, "d/b.csv", ["Email"], 3, None), (2, "d/b.csv", ["Email"], 3, None),
            (2, "d/c.csv.crdownload", [], 0, None)]
    listing = spark.createDataFrame(rows, SCHEMAS["download_listing"])
    assert [r.path for r in downloads.new_download_files(listing).collect()] == ["d/b.csv"]


def test_master_row_counts_with_ties_and_tokens(spark):
    gp = roster.group_progress(progress_df(spark, ["a", "b"]), roster.roster_membership(
        rosters_df(spark, [("G", "a"), ("G", "b")])))
    q = [("Q", "x")]
    df = survey_df(spark, [(1, "M - One", "a", "1/1/2024 1:00:00", "t1", q),
                           (1, "M - One", "a", "1/1/2024 1:00:00", "t2", q),
                           (2, "M - Two", "a", "1/1/2024 1:00:00", "t3", q),
                           (2, "M - Two", "a", "1/1/2024 1:00:00", "t4", q),
                           (2, "M - Two", "a", "1/1/2024 1:00:00", "t4", q)])
    creds = spark.createDataFrame([("a", "S", None)], SCHEMAS["credential_status"])
    latest = srv.latest_submission(df)
    counts = {r.email: r.copies for r in report.master_row_counts(gp, latest, creds).collect()}
    assert counts == {"a": 4, "b": 1}
    sessions = sessions_df(spark, [])
    layout = report.master_layout(gp, sessions, df, "Course")
    assert report.build_master(gp, sessions, latest, creds, layout).where(F.col("Email") == "a").count() == 1
    master = report.build_master(gp, sessions, latest, creds, layout, ties_as_rows=True)
    assert master.where(F.col("Email") == "a").count() == 4
    assert master.where(F.col("Email") == "b").count() == 1
    assert "One_Token" not in master.columns and "One_Q" in master.columns
