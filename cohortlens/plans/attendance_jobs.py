"""Attendance jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens import DEFAULT_COURSE, DEFAULT_SESSION_PREFIX
from cohortlens.operators import attendance as att
from cohortlens.plans.inputs import CourseData


def _data(spark, data_dir, course, prefix=DEFAULT_SESSION_PREFIX) -> CourseData:
    return CourseData(spark, data_dir, course, session_prefix=prefix)


def attendance_sessions(spark: SparkSession, data_dir: str, course: str = DEFAULT_COURSE,
                        prefix: str = DEFAULT_SESSION_PREFIX) -> DataFrame:
    """The course's sign-ins with session labels."""
    return _data(spark, data_dir, course, prefix).sessions


def attendance_count(spark: SparkSession, data_dir: str, course: str = DEFAULT_COURSE) -> DataFrame:
    """Distinct sessions per email over the course's attendance workbook."""
    return att.attendance_count(_data(spark, data_dir, course).sessions)


def attendance_markers(spark: SparkSession, data_dir: str,
                       course: str = DEFAULT_COURSE) -> DataFrame:
    """Marker cells of the master report in long form."""
    d = _data(spark, data_dir, course)
    return att.attendance_markers(d.sessions, d.gp)


def add_attendance(spark: SparkSession, data_dir: str, course: str = DEFAULT_COURSE) -> DataFrame:
    """Attendance count of each learner-by-group row."""
    d = _data(spark, data_dir, course)
    return att.add_attendance(d.gp, att.attendance_count(d.sessions))


def attendance_report(spark: SparkSession, data_dir: str,
                      course: str = DEFAULT_COURSE) -> DataFrame:
    """Attendance count and attended labels of each learner-by-group row."""
    d = _data(spark, data_dir, course)
    return att.attendance_report(d.gp, d.sessions)


def session_labels(spark: SparkSession, data_dir: str, course: str = DEFAULT_COURSE) -> DataFrame:
    """Sessions that become marker columns, in column order."""
    d = _data(spark, data_dir, course)
    return att.session_labels(d.sessions, d.gp)


def session_attendance_by_group(spark: SparkSession, data_dir: str,
                                course: str = DEFAULT_COURSE) -> DataFrame:
    """Rostered learners attending each session, per group."""
    d = _data(spark, data_dir, course)
    return att.session_attendance_by_group(d.sessions, d.gp)


def unrostered_attendees(spark: SparkSession, data_dir: str,
                         course: str = DEFAULT_COURSE) -> DataFrame:
    """Sign-ins by people who are not rostered learners."""
    d = _data(spark, data_dir, course)
    return att.unrostered_attendees(d.sessions, d.gp)


def approx_session_reach(spark: SparkSession, data_dir: str,
                         course: str = DEFAULT_COURSE) -> DataFrame:
    """Approximate distinct people per session."""
    return att.approx_session_reach(_data(spark, data_dir, course).sessions)


def late_signins(spark: SparkSession, data_dir: str, course: str = DEFAULT_COURSE) -> DataFrame:
    """Sign-ins on a later day than their session, per session."""
    return att.late_signins(_data(spark, data_dir, course).sessions)
