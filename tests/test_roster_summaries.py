"""Summaries of rosters, progress and sign-ins on hand-worked rows, odd ones included.

All groups, emails and links below are made up for the tests.
"""

from cohortlens.operators import attendance, config, roster
from cohortlens.sources.tables import SCHEMAS


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def gp_df(spark, members):
    """Learner-by-group rows from (group, email, last sign-in, percentage)."""
    return spark.createDataFrame(
        [(g, e, s, p) for g, e, s, p in members],
        "group_name string, email string, last_sign_in string, pct_completed double")


def rosters_df(spark, members):
    return spark.createDataFrame([(f"Group_Progress Report_{g}.csv", e, 1, None, None, None)
                                  for g, e in members], SCHEMAS["rosters"])


def sessions_df(spark, signins):
    return attendance.attendance_sessions(
        spark.createDataFrame([("wb", 1, tab, None, None, e, at) for tab, e, at in signins],
                              SCHEMAS["attendance"]), "wb", "TSPS - ")


def test_catalogue_names_match_exactly(spark):
    courses = spark.createDataFrame([("Ethics",), ("Ethics",), ("ethics",), ("Values",)], "course_name string")
    catalog = spark.createDataFrame([(7, "Ethics"), (3, "Ethics"), (1, "Values ")], SCHEMAS["course_catalog"])
    assert rows(config.course_catalog_check(courses, catalog)) == [
        ("Ethics", True, 3), ("Values", False, None), ("ethics", False, None)]


def test_export_requests_take_the_first_line_of_the_listing(spark):
    listing = spark.createDataFrame([(1, "North\n12 members", "http://l/1"), (2, "north", "http://l/2"),
                                     (3, "East", "http://l/3")], SCHEMAS["group_listing"])
    wanted = spark.createDataFrame([("North",), ("North",), ("South",)], "group_name string")
    assert rows(config.export_request_list(listing, wanted)) == [(1, "North", "http://l/1.csv")]


def test_roster_members_without_progress(spark):
    rosters = rosters_df(spark, [("N", "a"), ("N", "a"), ("N", "b"), ("N", None), ("S", "A"), ("Old", None)])
    progress = spark.createDataFrame([("a",), ("a",), (None,)], "email string")
    assert rows(roster.unmatched_roster_emails(roster.roster_membership(rosters), progress)) == [
        ("N", "b"), ("S", "A")]
    assert rows(roster.roster_group_sizes(rosters, progress)) == [
        ("N", 4, 1, 2, 1), ("Old", 1, 1, 0, 0), ("S", 1, 0, 1, 0)]


def test_learners_in_several_groups_and_completion(spark):
    gp = gp_df(spark, [("S", "a", "", 100.0), ("N", "a", "2024-01-01 00:00:00", 100.0), ("N", "b", None, None),
                       ("N", "c", "2024-01-01 00:00:00", 50.0), ("E", "d", None, None)])
    assert rows(roster.multi_group_learners(gp)) == [("a", ["N", "S"], 2)]
    assert rows(roster.group_completion_summary(gp)) == [
        ("E", 1, 0, None, 0, 1), ("N", 3, 2, 75.0, 1, 1), ("S", 1, 1, 100.0, 1, 1)]


def test_session_attendance_and_people_on_no_roster(spark):
    gp = gp_df(spark, [("N", "a", None, None), ("S", "a", None, None), ("N", "b", None, None)])
    sessions = sessions_df(spark, [("TSPS - Jan 1", "a", None), ("TSPS - Jan 1", "a", None),
                                   ("TSPS - Jan 1", "b", None), ("Drop-in", "b", None),
                                   ("Drop-in", "B", None), ("TSPS - Jan 1", "B", None),
                                   ("TSPS - Jan 1", "B", None), ("Drop-in", None, None)])
    assert rows(attendance.session_attendance_by_group(sessions, gp)) == [
        ("N", "Drop-in", 1), ("N", "Jan 1", 2), ("S", "Jan 1", 1)]
    assert rows(attendance.unrostered_attendees(sessions, gp)) == [("B", 2, 3)]


def test_late_signins_across_the_turn_of_the_year(spark):
    sessions = sessions_df(spark, [("TSPS - Dec 30", "a", "1/2/2025 9:00:00"), ("TSPS - Dec 30", "b", "12/30/2024 9:00:00"),
                                   ("Drop-in June 4", "a", "6/4/2024 23:59:59"), ("Drop-in June 4", "a", "soon"),
                                   ("Open day", "a", "6/4/2024 9:00:00")])
    assert rows(attendance.late_signins(sessions)) == [("Dec 30", 2, 1, 3), ("Drop-in June 4", 1, 0, 0)]
