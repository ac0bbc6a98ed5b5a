"""Summaries of surveys, credentials and inputs on hand-worked rows, odd ones included.

All emails, groups and answers below are made up for the tests.
"""

import pytest

from cohortlens.functions.rules import CREDENTIAL_REQUEST_MODULE, RATING_QUESTION
from cohortlens.operators import credentials, downloads, partners, report, surveys
from cohortlens.sources.tables import SCHEMAS

WELCOME, FEEDBACK = (1, "W1 - Welcome"), (2, "W2 - Feedback")
SUBMISSIONS = [
    (*WELCOME, "a", "1/2/2024 10:00:00", [("q", "x")]),
    (*WELCOME, "a", "1/2/2024 10:00:00", [("q", "x")]),
    (*WELCOME, "a", "1/1/2024 10:00:00", [("q", "older")]),
    (*WELCOME, "b", "13/1/2024 10:00:00", [("q", None)]),  # no such month
    (*WELCOME, "b", None, [("q", "y")]),
    (*WELCOME, None, None, []),
    (*FEEDBACK, "a", "1/3/2024 9:00:00", [(RATING_QUESTION, "5")]),
    (*FEEDBACK, "a", "1/3/2024 9:00:00", [(RATING_QUESTION, "4")]),
    (*FEEDBACK, "b", "1/3/2024 9:00:00", [(RATING_QUESTION, None)]),
    (*FEEDBACK, "c", "1/3/2024 9:00:00", []),
    (*FEEDBACK, "z", "1/3/2024 9:00:00", [(RATING_QUESTION, "5")]),  # in no group
    (3, "Notes", "a", "", []),
]
MEMBERS = [("North", 1, "a"), ("North", 2, "b"), ("South", 1, "a"), ("South", 3, "c"), ("East", 4, "d")]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def submitted(spark, entries):
    return spark.createDataFrame([("wb", tab_ord, tab, email, at, None, None, None, answers)
                                  for tab_ord, tab, email, at, answers in entries], SCHEMAS["survey_answers"])


@pytest.fixture(scope="module")
def answers(spark):
    return submitted(spark, SUBMISSIONS)


@pytest.fixture(scope="module")
def latest(answers):
    return surveys.latest_submission(answers)


@pytest.fixture(scope="module")
def members(spark):
    return spark.createDataFrame(MEMBERS, "group_name string, user_id long, email string")


def test_modules_copies_and_unreadable_times(answers, members):
    assert rows(surveys.survey_modules(answers, members)) == [
        (1, "W1 - Welcome", "Welcome", 6, 2, 2), (2, "W2 - Feedback", "Feedback", 5, 4, 3), (3, "Notes", None, 1, 1, 1)]
    copies = surveys.distinct_submissions(answers).select("email", "submitted_at", "copies")
    assert copies.count() == 11 and rows(copies.where("copies > 1")) == [("a", "1/2/2024 10:00:00", 2)]
    assert rows(surveys.unparsable_submission_times(answers)) == [(1, "13/1/2024 10:00:00", 1), (1, None, 2), (3, "", 1)]


def test_tied_latest_submissions(latest):
    assert rows(surveys.tied_latest_submissions(latest)) == [
        ("a", 1, "Welcome", 2, 1, True), ("a", 2, "Feedback", 2, 2, True), ("b", 1, "Welcome", 2, 2, False)]


def test_latest_answers_of_all_learners(latest, members):
    found = surveys.survey_answers_report(members, latest).select("email", "tab_ord", "position", "question", "answer")
    assert rows(found) == sorted([
        ("a", 1, 1, "q", "x"), ("a", 1, 1, "q", "x"), ("a", 2, 1, RATING_QUESTION, "4"), ("a", 2, 1, RATING_QUESTION, "5"),
        ("b", 1, 1, "q", None), ("b", 1, 1, "q", "y"), ("b", 2, 1, RATING_QUESTION, None),
        ("c", 2, None, None, None), ("d", None, None, None, None)], key=repr)


def test_ratings_and_responses_by_group(latest, members):
    assert rows(surveys.feedback_rating_distribution(members, latest)) == [
        ("North", "4", 1), ("North", "5", 1), ("South", "4", 1), ("South", "5", 1)]
    assert rows(surveys.module_response_by_group(members, latest, ["Welcome", "Feedback"])) == [
        ("East", "Feedback", 1, 0, 0.0), ("East", "Welcome", 1, 0, 0.0),
        ("North", "Feedback", 2, 2, 1.0), ("North", "Welcome", 2, 2, 1.0),
        ("South", "Feedback", 2, 2, 1.0), ("South", "Welcome", 2, 1, 0.5)]
    assert rows(surveys.module_completion_funnel(members, latest, [(1, "Welcome"), (2, "Feedback")])) == [
        (1, "Welcome", 1, 2, 2, 4), (2, "Feedback", 2, 3, 2, 4)]  # one learner skipped the first module


def test_credential_requests_and_records(spark, members):
    tab = (4, f"W4 - {CREDENTIAL_REQUEST_MODULE}")
    latest = surveys.latest_submission(submitted(spark, [
        (*tab, "a", "1/5/2024 9:00:00", []), (*tab, "a", "01/05/2024 9:00:00", []),
        (*tab, "b", "1/6/2024 9:00:00", []), (*tab, "z", "1/6/2024 9:00:00", [])]))
    records = spark.createDataFrame([("a", "Issued", "n1"), ("a", "Issued ", None), ("a", "Issued", "n2"),
                                     ("c", None, None), ("x", "Issued", None)], SCHEMAS["credential_status"])
    status = credentials.add_credential_status(members, records)
    assert rows(credentials.credential_status_by_group(status)) == sorted([
        ("North", "Issued", 2, 1), ("North", "Issued ", 1, 1), ("North", None, 1, 1),
        ("South", "Issued", 2, 1), ("South", "Issued ", 1, 1), ("South", None, 1, 1), ("East", None, 1, 1)], key=repr)
    assert rows(credentials.credential_request_status(members, latest, records)) == [
        ("a", "01/05/2024 9:00:00", ["Issued", "Issued "]), ("b", "1/6/2024 9:00:00", [])]
    assert rows(credentials.credential_pipeline(members, latest, records)) == [
        ("East", 1, 0, 0, 0), ("North", 2, 2, 1, 0), ("South", 2, 1, 1, 1)]


def test_eligible_learners_by_partner_and_group(spark, latest, members):
    flags = spark.createDataFrame([("a", "Yes"), ("a", "Yes"), ("b", ""), ("z", "Yes")], "email string, flag string")
    partner_rows = spark.createDataFrame([("north", "f1"), ("north", None), ("west", "f2")], "group_name string, folder_id string")
    routes = spark.createDataFrame([("north", "f1", "a"), ("north", "f1", "a"), ("north", "f1", "b"), ("north", None, "b")],
                                   "partner_group string, folder_id string, email string")
    assert rows(partners.eligibility_by_partner(partner_rows, routes, flags)) == [
        ("north", "f1", 2, 1), ("north", None, 1, 0), ("west", "f2", 0, 0)]
    assert {r.eligible for r in partners.eligibility_by_partner(partner_rows, routes, None).collect()} == {None}
    sessions = spark.createDataFrame([("a", "Jan 10"), ("a", "Jan 10"), ("a", "Jan 17"), ("c", "Jan 10"), (None, "Jan 10")],
                                     "email string, label string")
    records = spark.createDataFrame([("b",), ("b",), (None,)], "email string")
    assert rows(report.group_engagement_summary(members, sessions, latest, records, flags)) == [
        ("East", 1, 0, 0.0, 0, 0, 0), ("North", 2, 1, 1.0, 2, 1, 1), ("South", 2, 2, 1.5, 2, 1, 0)]


def test_emails_that_differ_in_case_or_blanks(spark):
    sources = {"progress": ["A@x", "a@x ", "b@x"], "rosters": ["a@x", None, "b@x", "É@x "], "attendance": ["é@x"]}
    found = report.email_variant_report({name: spark.createDataFrame([(e,) for e in emails], "email string")
                                         for name, emails in sources.items()})
    assert rows(found) == [("a@x", ["A@x", "a@x", "a@x "], ["progress", "rosters"]),
                           ("é@x", ["É@x ", "é@x"], ["attendance", "rosters"])]


def test_sources_of_a_wrong_shape_are_named(spark, answers):
    answers = answers.union(submitted(spark, [(5, None, "a", None, [])]))
    files = [(1, "/d/Group_old.csv", ["Email"]), (2, "/d/Group_A.csv", ["Name", "Email"]), (2, "/d/Group_B.csv", ["email", None]),
             (2, "/d/Group_C.csv", None), (2, "/d/Group_D.csv.crdownload", ["Email"]), (2, "/d/Survey.csv", ["Email"])]
    listing = spark.createDataFrame([(*f, None, None) for f in files], SCHEMAS["download_listing"])
    assert rows(downloads.source_schema_gate(listing, answers)) == [
        ("roster", "Group_A.csv", True, None), ("roster", "Group_B.csv", False, "no Email column"),
        ("roster", "Group_C.csv", False, "no Email column"), ("survey_tab", "Notes", False, "no module in title"),
        ("survey_tab", "W1 - Welcome", True, None), ("survey_tab", "W2 - Feedback", True, None),
        ("survey_tab", None, False, "no module in title")]
