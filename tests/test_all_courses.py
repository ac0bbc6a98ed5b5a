"""Reports of all configured courses in one run."""

import os
import re
import tempfile

from cohortlens.operators import surveys
from cohortlens.plans import report_jobs
from cohortlens.plans.inputs import CourseData
from cohortlens.sinks.versioned import VersionedOutput


def test_every_course_is_reported_or_explained(spark, data_root, monkeypatch):
    data, out = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="courses-")
    publish = report_jobs._publish_course

    def one_fails(spark, data_dir, course, *others):
        if course == "Ethics Cohort 2025":
            raise ValueError("made up for the test")
        return publish(spark, data_dir, course, *others)

    monkeypatch.setattr(report_jobs, "_publish_course", one_fails)
    got = {r.course_name: r for r in report_jobs.all_course_reports(spark, data, out_dir=out).collect()}
    assert {name: r.status for name, r in got.items()} == {
        "Ethics Cohort 2024": "reported", "Values Studio 2024": "reported", "Ethics Cohort 2025": "failed",
        "Practice Lab Fall 2022": "no progress export",
        "ethics cohort 2024 ": "not in catalogue", "Civic Design 2023": "not in catalogue"}
    for course in ("Ethics Cohort 2024", "Values Studio 2024"):
        d, row = CourseData(spark, data, course), got[course]
        assert row.learners == d.gp.select("email").distinct().count()
        assert row.partner_reports == d.partners.count()
        assert row.master_rows == report_jobs.master_row_counts(spark, data, course).agg({"copies": "sum"}).first()[0]
        master = spark.read.parquet(VersionedOutput(spark, f"{out}/{course}/master").latest().path)
        assert master.count() == report_jobs.master_report(spark, data, course).count()
        assert VersionedOutput(spark, f"{out}/{course}/partners").latest()
    assert tuple(got["Civic Design 2023"])[2:] == (None, None, None)


def test_both_kinds_of_report_gather_answers_once(spark, data_root, monkeypatch):
    gather, calls = report_jobs.rpt.survey_answer_sets, []
    monkeypatch.setattr(report_jobs.rpt, "survey_answer_sets", lambda *args: calls.append(args) or gather(*args))
    out = tempfile.mkdtemp(prefix="course-")
    report_jobs._publish_course(spark, os.path.join(data_root, "sf0.001"), "Values Studio 2024", "", out)
    assert len(calls) == 1


def test_counting_rows_moves_no_answers(spark, data_root):
    counts = report_jobs.master_row_counts(spark, os.path.join(data_root, "sf0.001"))
    plan = counts._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert moved and not any("answers#" in columns for columns in moved)


def test_digests_tell_submissions_apart_by_where_nulls_are(spark):
    # Made-up submissions that tie, and differ only in which value is missing.
    rows = [("W1 - A", 1, "a", "1/2/2024 10:00:00", "t", *names, [("q", answers[0]), ("r", answers[1])])
            for names in (("x", None), (None, "x")) for answers in (("y", None), (None, "y"), (None, "y"))]
    table = spark.createDataFrame(rows, "tab string, tab_ord int, email string, submitted_at string, token string, first_name string,"
                                  "last_name string, answers array<struct<question string, answer string>>")
    assert surveys.latest_digests(table).distinct().count() == surveys.latest_submission(table).distinct().count() == 4
