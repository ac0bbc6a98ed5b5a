"""Jobs on what learners did on the platform, in sessions and in surveys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens import DEFAULT_COURSE
from cohortlens.operators import activity, risk, roster
from cohortlens.plans.inputs import CourseData


def learner_follow_up(spark: SparkSession, data_dir: str, course: str = DEFAULT_COURSE) -> DataFrame:
    """When each rostered learner was last active, and for how long they have been silent."""
    d = CourseData(spark, data_dir, course)
    gp = roster.group_progress(d.progress_rows, d.membership, extra=("file_modified_at",))
    return activity.learner_follow_up(gp, d.sessions, d.surveys)


def mistyped_email_activity(spark: SparkSession, data_dir: str,
                            course: str = DEFAULT_COURSE) -> DataFrame:
    """Sign-ins and submissions lost to mistyped emails, with the learners they may belong to."""
    d = CourseData(spark, data_dir, course)
    return activity.mistyped_email_activity(d.gp, d.sessions, d.surveys)


def completion_risk(spark: SparkSession, data_dir: str, course: str = "Ethics Cohort 2025") -> DataFrame:
    """Which learners of a running course are likely to stay below half of it, learned from the other courses.

    Names that differ only in case share one progress export, so they are one course here.
    """
    def of(name: str) -> DataFrame:
        d = CourseData(spark, data_dir, name, tables=tables)
        return risk.learner_activity(d.progress_rows, d.sessions, d.latest)

    configured = CourseData(spark, data_dir)
    names = {row.course_name.lower(): row.course_name for row in
             configured.table("course_config").where("course_name is not null").orderBy("row_ord", ascending=False).collect()}
    names.pop(course.lower(), None)
    progress, tables = configured.table("progress"), configured.tables
    others = [of(name) for name in names.values() if not roster.progress_export_candidates(progress, name).isEmpty()]
    return risk.completion_risk(of(course), others)
