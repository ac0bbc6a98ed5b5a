"""Jobs that must stop the run do so with a clear error.

Course names, senders and subjects below are made up for the tests.
"""

import pytest

from cohortlens.operators import config as cfg
from cohortlens.operators import mail, roster
from cohortlens.plans import course_jobs, mail_jobs
from cohortlens.sources.tables import SCHEMAS


def test_no_export_message_stops_the_run(spark):
    msgs = spark.createDataFrame([(1, None, "Other <a@b.c>", False, "Export: Users", "raw"),
                                  (2, None, "CourseHub <n@c.h>", True, "Export: Users", "raw")],
                                 SCHEMAS["messages"])
    with pytest.raises(mail.NoExportMessages):
        mail.require_export_messages(mail.filter_export_messages(msgs, "coursehub"))


def test_course_missing_from_catalogue_fails(spark, sf001):
    with pytest.raises(ValueError, match="catalogue"):
        course_jobs.course_configuration(spark, sf001, course="Civic Design 2023")
    with pytest.raises(ValueError, match="not in the course configuration"):
        course_jobs.course_configuration(spark, sf001, course="No Such Course")


def test_no_progress_export_fails(spark):
    progress = spark.createDataFrame(
        [("Progress Report_Other.csv", None, 1, "a", None, None, None, None, None)],
        SCHEMAS["progress"])
    with pytest.raises(ValueError, match="no progress export"):
        roster.progress_export_select(progress, "Ethics")


def test_strict_course_check_stops_on_foreign_exports(spark, sf001):
    checked = mail_jobs.validate_export_course(spark, sf001)
    if checked.where("NOT matches").count():
        with pytest.raises(mail.ExportCourseMismatch):
            mail_jobs.validate_export_course(spark, sf001, strict=True)
    cc = spark.createDataFrame([(1, "C", "a", "t", "p", "m", "c")], SCHEMAS["course_config"])
    assert cfg.require_course(cc, "anything")["course_name"] == "C"
