"""Jobs that turn downloaded CSV exports and sheets into tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import archive
from cohortlens.plans.inputs import CourseData
from cohortlens.plans.report_jobs import master_report_from
from cohortlens.session import job_dir
from cohortlens.sinks.versioned import VersionedOutput
from cohortlens.sinks.writers import overwrite_table, write_csv_snapshot
from cohortlens.sources import csv_texts
from cohortlens.sources.tables import read_table

log = logging.getLogger(__name__)


def export_folder_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load all accepted export files into one table per kind, and report what each file held.

    The tables go to a new run of ``out_dir`` (default: below the shared folder).
    """
    files = read_table(spark, data_dir, "export_files")
    csv_texts.load_files(files, VersionedOutput(spark, out_dir or job_dir(spark, "export_tables", data_dir)))
    return csv_texts.describe_files(files).select(
        "path", "kind", "name", "header", "row_count", "accepted")


def group_config_from_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group configuration from its sheet, one row per group and course."""
    return csv_texts.group_config_from_sheet(read_table(spark, data_dir, "export_files"))


def course_config_from_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Course configuration from its sheet."""
    return csv_texts.course_config_from_sheet(read_table(spark, data_dir, "export_files"))


def credential_status_from_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credential status and notes from the credential sheets."""
    return csv_texts.credential_status_from_sheet(read_table(spark, data_dir, "export_files"))


def archived_cohort_report(spark: SparkSession, data_dir: str, course: str = "Ethics Cohort 2023",
                           out_dir: str | None = None) -> DataFrame:
    """Report on an earlier cohort from nothing but its folders of downloaded files.

    Each folder with a progress file of the course gets its full master report as CSV, below
    ``<out_dir>/master/<folder>``.  The table ``<out_dir>/skipped`` names files, and folders, that
    could not be used, and why.  All are new runs; ``out_dir`` is by default below the shared folder.
    """
    base = out_dir or job_dir(spark, "archived_cohort", data_dir, course)
    files = read_table(spark, data_dir, "export_files")
    described = csv_texts.describe_files(files).drop("content").persist()
    run = csv_texts.load_files(files, VersionedOutput(spark, f"{base}/records"))
    records = spark.read.schema("path string, row_ord long, cells array<struct<column string, value string>>, "
                                "name string, kind string").parquet(run.path)
    chosen = archive.progress_files(described, course)
    tabs = (described.where((F.col("kind") == "Survey Answers") & F.col("accepted"))
            .groupBy(archive.folder_of().alias("folder")).agg(F.sort_array(F.collect_set("name")).alias("tabs")))
    skipped = archive.skipped_files(described)
    for row in chosen.join(tabs, "folder", "left").collect():
        mine = records.where(F.col("path").startswith(f"{row.folder}/") & (archive.folder_of() == row.folder))
        d = CourseData(spark, data_dir, course, session_prefix="",
                       tables=archive.cohort_tables(mine, row.path, course, row.tabs or []))
        try:
            write_csv_snapshot(master_report_from(d), VersionedOutput(spark, f"{base}/master/{row.folder.strip('/')}"))
        except ValueError as error:
            log.error("no master report for folder %r: %s", row.folder, error)
            skipped = skipped.union(spark.createDataFrame([(row.folder, str(error))], skipped.schema))
    overwrite_table(skipped, VersionedOutput(spark, f"{base}/skipped"))
    return archive.cohort_summary(records, chosen)
