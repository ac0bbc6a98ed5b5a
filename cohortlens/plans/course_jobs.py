"""Configuration, roster and progress jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import DEFAULT_COURSE, DEFAULT_DRIVE_PREFIX
from cohortlens.operators import config as cfg
from cohortlens.operators import roster
from cohortlens.plans.inputs import CourseData


def course_lookup(spark: SparkSession, data_dir: str, course: str = DEFAULT_COURSE) -> DataFrame:
    """The course's configuration row (first exact match, or the only row)."""
    return cfg.course_lookup(CourseData(spark, data_dir, course).table("course_config"), course)


def course_catalog_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the platform catalogue holds each configured course name exactly."""
    d = CourseData(spark, data_dir)
    return cfg.course_catalog_check(d.table("course_config"), d.table("course_catalog"))


def course_configuration(spark: SparkSession, data_dir: str, course: str = DEFAULT_COURSE,
                         drive_prefix: str = DEFAULT_DRIVE_PREFIX) -> DataFrame:
    """The course row, its catalogue id and its partner and participant group counts.

    Fails when the course is not configured or not in the platform catalogue: the
    rest of the run would report on the wrong course.
    """
    d = CourseData(spark, data_dir, course, drive_prefix)
    row = d.course_row
    course_id = cfg.catalog_course_id(d.table("course_catalog"), row["course_name"])
    if course_id is None:
        raise ValueError(f"course {row['course_name']!r} is not in the platform catalogue")
    partner_count = d.partners.count()
    participant_count = d.participants.count()
    return (cfg.course_lookup(d.table("course_config"), course)
            .withColumn("catalog_course_id", F.lit(course_id).cast("bigint"))
            .withColumn("partner_count", F.lit(partner_count).cast("bigint"))
            .withColumn("participant_count", F.lit(participant_count).cast("bigint")))


def partner_groups(spark: SparkSession, data_dir: str, course: str = DEFAULT_COURSE,
                   drive_prefix: str = DEFAULT_DRIVE_PREFIX) -> DataFrame:
    """Groups that receive a partner report, with folder id and report file name."""
    return CourseData(spark, data_dir, course, drive_prefix).partners


def participant_groups(spark: SparkSession, data_dir: str,
                       course: str = DEFAULT_COURSE) -> DataFrame:
    """Groups marked ``x`` for the course, whose exports are requested."""
    return CourseData(spark, data_dir, course).participants


def group_config_anomalies(spark: SparkSession, data_dir: str, course: str = DEFAULT_COURSE,
                           drive_prefix: str = DEFAULT_DRIVE_PREFIX) -> DataFrame:
    """Configuration cells that give their group nothing."""
    d = CourseData(spark, data_dir, course, drive_prefix)
    return cfg.group_config_anomalies(d.table("group_config"), course, drive_prefix)


def partner_title_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title-cased form of each configured group name."""
    return cfg.partner_title_case(CourseData(spark, data_dir).table("group_config"))


def export_request_list(spark: SparkSession, data_dir: str,
                        course: str = DEFAULT_COURSE) -> DataFrame:
    """Export links to request: listed platform groups that are participant groups."""
    d = CourseData(spark, data_dir, course)
    return cfg.export_request_list(d.table("group_listing"), d.participants)


def roster_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group membership read from the group export files."""
    return CourseData(spark, data_dir).membership


def progress_export_select(spark: SparkSession, data_dir: str,
                           course: str = DEFAULT_COURSE) -> DataFrame:
    """Rows of the newest progress export whose file name matches the course."""
    return CourseData(spark, data_dir, course).progress_rows


def group_progress(spark: SparkSession, data_dir: str, course: str = DEFAULT_COURSE) -> DataFrame:
    """One progress row per rostered learner and group."""
    return CourseData(spark, data_dir, course).gp


def progress_since_last_export(spark: SparkSession, data_dir: str,
                               course: str = DEFAULT_COURSE) -> DataFrame:
    """How far each rostered learner has come since the course's previous export."""
    d = CourseData(spark, data_dir, course)
    return roster.progress_since_last_export(d.table("progress"), d.membership, course)


def unmatched_roster_emails(spark: SparkSession, data_dir: str,
                            course: str = DEFAULT_COURSE) -> DataFrame:
    """Roster members missing from the progress export, who drop out of the report."""
    d = CourseData(spark, data_dir, course)
    return roster.unmatched_roster_emails(d.membership, d.progress_rows)


def unreported_learners(spark: SparkSession, data_dir: str,
                        course: str = DEFAULT_COURSE) -> DataFrame:
    """Learners whom a group's report misses because emails differ, or whom no group lists."""
    d = CourseData(spark, data_dir, course)
    return roster.unreported_learners(d.progress_rows, d.table("rosters"), d.gp)


def roster_group_sizes(spark: SparkSession, data_dir: str,
                       course: str = DEFAULT_COURSE) -> DataFrame:
    """Raw rows, blank emails, members and members with progress per roster group."""
    d = CourseData(spark, data_dir, course)
    return roster.roster_group_sizes(d.table("rosters"), d.progress_rows)


def multi_group_learners(spark: SparkSession, data_dir: str,
                         course: str = DEFAULT_COURSE) -> DataFrame:
    """Learners in two or more groups."""
    return roster.multi_group_learners(CourseData(spark, data_dir, course).gp)


def group_completion_summary(spark: SparkSession, data_dir: str,
                             course: str = DEFAULT_COURSE) -> DataFrame:
    """Learners, completion and sign-in figures per group."""
    return roster.group_completion_summary(CourseData(spark, data_dir, course).gp)
