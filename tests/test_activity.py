"""Follow-up, mistyped emails and changes between runs, on hand-worked rows.

All people, emails and dates below are made up for the tests.
"""

import datetime as dt
import random

from cohortlens.operators import activity, attendance, partners, roster
from cohortlens.sources.tables import SCHEMAS


def learners(spark, emails):
    return spark.createDataFrame([("North", i, e) for i, e in enumerate(emails)],
                                 "group_name string, user_id long, email string")


def signins(spark, rows):
    table = spark.createDataFrame([("wb", 1, tab, None, None, email, at) for tab, email, at in rows],
                                  SCHEMAS["attendance"])
    return attendance.attendance_sessions(table, "wb", "TSPS - ")


def submissions(spark, rows):
    return spark.createDataFrame([("wb", 1, tab, email, at, "t", None, None, []) for tab, email, at in rows],
                                 SCHEMAS["survey_answers"])


def one_edit_apart(a, b):
    """Whether the texts are equal, or one change, insertion or removal apart, by trying all."""
    longer, shorter = sorted((a, b), key=len, reverse=True)
    if len(longer) == len(shorter):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return any(longer[:i] + longer[i + 1:] == shorter for i in range(len(longer)))


def test_mistyped_emails_equal_all_pairs(spark):
    rng = random.Random(7)
    # Few letters and short texts give many close pairs; some letters take several bytes.
    words = ["".join(rng.choices("abé😀", k=rng.randint(0, 5))) for _ in range(260)]
    known, typed = sorted(set(words[:80])), words[80:]
    got = activity.mistyped_email_activity(
        learners(spark, known), signins(spark, [("TSPS - a", w, None) for w in typed]),
        submissions(spark, []))
    expected = {(t, k, int(t != k)) for t in set(typed) - set(known) for k in known if one_edit_apart(t, k)}
    assert len(expected) > 100
    rows = [(r.typed_email, r.learner_email, r.edits) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected


def test_mistyped_emails_ignore_case_and_blanks_and_count_activity(spark):
    got = activity.mistyped_email_activity(
        learners(spark, ["ana@x.org", "Ana@x.org", "bo@x.org"]),
        signins(spark, [("TSPS - a", " ANA@x.org ", None), ("TSPS - a", " ANA@x.org ", None),
                        ("TSPS - b", " ANA@x.org ", None), ("TSPS - b", "bo@x.org", None),
                        ("TSPS - b", None, None)]),
        submissions(spark, [("M - Story", "bob@x.org", None), ("M - Story", "bob@x.org", None),
                            ("Notes", "boo@x.org", None), ("M - Story", "far@away.org", None)]))
    assert sorted(tuple(r) for r in got.collect()) == [
        (" ANA@x.org ", "Ana@x.org", 0, 2, 0), (" ANA@x.org ", "ana@x.org", 0, 2, 0),
        ("bob@x.org", "bo@x.org", 1, 0, 2)]


def test_follow_up_takes_the_latest_readable_time(spark):
    exported = dt.datetime(2024, 3, 10, 1)
    gp = spark.createDataFrame(
        [("North", 1, "a", "2024-03-01 09:00:00", exported), ("North", 2, "b", "soon", exported),
         ("North", 3, "c", "2024-03-12 00:00:00", exported)],
        "group_name string, user_id long, email string, last_sign_in string, file_modified_at timestamp_ntz")
    got = activity.learner_follow_up(
        gp, signins(spark, [("t", "a", "3/9/2024 23:59:59"), ("t", "a", "13/13/2024 1:00:00")]),
        submissions(spark, [("M - Story", "a", "3/2/2024 1:00:00"), ("Notes", "b", "3/2/2024 1:00:00")]))
    assert {r.email: (r.last_active, r.days_silent) for r in got.collect()} == {
        "a": (dt.datetime(2024, 3, 9, 23, 59, 59), 1), "b": (None, None),
        "c": (dt.datetime(2024, 3, 12), 0)}


def test_report_diff_compares_with_the_latest_run_of_the_course(spark):
    routes = spark.createDataFrame([("north", "a"), ("north", "a"), ("north", "B"), ("east", "a")],
                                   "partner_group string, email string")
    name = "north Progress Report.csv"
    old, new = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    published = spark.createDataFrame(
        [(old, "C", name, "z"), (new, "C", name, "a"), (new, "C", name, "b"), (new, "C", name, "b"),
         (new, "C", "gone Progress Report.csv", "a"), (dt.datetime(2024, 3, 1), "D", name, "y")],
        SCHEMAS["published_reports"])
    assert sorted(tuple(r) for r in partners.partner_report_diff(routes, published, "C").collect()) == [
        ("east Progress Report.csv", "a", "added"), ("gone Progress Report.csv", "a", "removed"),
        (name, "B", "added"), (name, "b", "removed")]
    assert partners.partner_report_diff(routes, published, "E").count() == 3


def test_progress_since_last_export(spark):
    old, new = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    rows = [("Progress Report_c.csv", old, 1, "typo", 40.0), ("Progress Report_c.csv", old, 2, "b", None),
            ("Progress Report_C.csv", new, 1, "a", 30.0), ("Progress Report_C.csv", new, 2, "b", 5.0),
            ("Progress Report_C.csv", new, 3, "c", 1.0), ("Progress Report_D.csv", new, 3, "c", 1.0)]
    progress = spark.createDataFrame([(f, t, u, e, None, None, None, None, p) for f, t, u, e, p in rows],
                                     SCHEMAS["progress"])
    members = spark.createDataFrame([("North", e) for e in "abc"], "group_name string, email string")

    def by_user(course):
        result = roster.progress_since_last_export(progress, members, course)
        return {r.user_id: (r.previous_pct, r.gained, r.joined) for r in result.collect()}

    assert by_user("C") == {1: (40.0, -10.0, False), 2: (None, None, False), 3: (None, None, True)}
    assert by_user("D") == {3: (None, None, True)}
