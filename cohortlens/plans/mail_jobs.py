"""Export-notification and download-folder jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens import DEFAULT_COURSE, DEFAULT_PLATFORM
from cohortlens.operators import downloads, mail
from cohortlens.plans.inputs import CourseData


def _filtered(d: CourseData) -> DataFrame:
    return mail.filter_export_messages(d.table("messages"), d.platform)


def _links(d: CourseData) -> DataFrame:
    """Links of the export notices; other mail is left out before it is parsed."""
    notices = d.table("messages").where(mail.is_export_message(d.platform))
    return mail.extract_export_links(mail.message_text_parts(notices))


def filter_export_messages(spark: SparkSession, data_dir: str,
                           platform: str = DEFAULT_PLATFORM) -> DataFrame:
    """Unread export notifications from the platform; fails when there are none."""
    d = CourseData(spark, data_dir, platform=platform)
    return mail.require_export_messages(_filtered(d))


def message_text_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain-text parts of every raw message, decoded."""
    return mail.message_text_parts(CourseData(spark, data_dir).table("messages"))


def extract_export_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download link of each export notice."""
    parts = mail.message_text_parts(CourseData(spark, data_dir).table("messages"))
    return mail.extract_export_links(parts).select("message_id", "subject", "link")


def validate_export_course(spark: SparkSession, data_dir: str, course: str = DEFAULT_COURSE,
                           platform: str = DEFAULT_PLATFORM, strict: bool = False) -> DataFrame:
    """Course named by each survey-result export and whether it matches.

    With ``strict`` the job stops when any export names another course.
    """
    d = CourseData(spark, data_dir, course, platform=platform)
    checked = mail.validate_export_course(_filtered(d), course)
    if strict:
        mail.assert_export_course(checked)
    return checked


def classify_exports(spark: SparkSession, data_dir: str, course: str = DEFAULT_COURSE,
                     platform: str = DEFAULT_PLATFORM) -> DataFrame:
    """Report type, report name and file name of each export notice."""
    d = CourseData(spark, data_dir, course, platform=platform)
    return mail.classify_exports(_filtered(d), course)


def latest_export_per_file(spark: SparkSession, data_dir: str, course: str = DEFAULT_COURSE,
                           platform: str = DEFAULT_PLATFORM) -> DataFrame:
    """The winning export notice per target file name."""
    d = CourseData(spark, data_dir, course, platform=platform)
    links = _links(d)
    return mail.latest_export_per_file(mail.classify_exports(_filtered(d), course), links)


def missing_group_exports(spark: SparkSession, data_dir: str, course: str = DEFAULT_COURSE,
                          platform: str = DEFAULT_PLATFORM) -> DataFrame:
    """Per participant group, whether its roster export was noticed and loaded."""
    d = CourseData(spark, data_dir, course, platform=platform)
    links = _links(d)
    latest = mail.latest_export_per_file(mail.classify_exports(_filtered(d), course), links)
    return mail.missing_group_exports(d.participants, latest, d.table("rosters"))


def new_download_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished files that appeared in the downloads folder during a run."""
    return downloads.new_download_files(CourseData(spark, data_dir).table("download_listing"))


def source_schema_gate(spark: SparkSession, data_dir: str,
                       course: str = DEFAULT_COURSE) -> DataFrame:
    """Accepted and skipped sources, with the reason for each skip."""
    d = CourseData(spark, data_dir, course)
    return downloads.source_schema_gate(d.table("download_listing"), d.surveys)
