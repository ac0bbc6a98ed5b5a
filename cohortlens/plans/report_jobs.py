"""Master report, partner reports and the grouped progress snapshot."""

from __future__ import annotations

import logging
from urllib.parse import quote

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens import DEFAULT_COURSE, DEFAULT_DRIVE_PREFIX
from cohortlens.functions.rules import CONCAT_SUFFIX
from cohortlens.operators import config as cfg
from cohortlens.operators import partners as prt
from cohortlens.operators import report as rpt
from cohortlens.operators import surveys as srv
from cohortlens.operators.ordering import with_global_position
from cohortlens.operators.roster import progress_export_candidates
from cohortlens.plans.inputs import CourseData
from cohortlens.session import job_dir
from cohortlens.sinks.versioned import VersionedOutput
from cohortlens.sinks.writers import (
    ROWS_IN_A_FILE, overwrite_table, write_csv_snapshot, write_partner_reports,
)

log = logging.getLogger(__name__)

DROP_CANDIDATES = ["First Name", "Last Name", "Email", "Company", "Last Sign In",
                   "% Completed", "Group", "Attendance Count", "Extended Survey Eligibility"]


def _layout(d: CourseData) -> rpt.MasterLayout:
    return rpt.master_layout(d.gp, d.sessions, d.surveys, d.course)


def _learner_rows(d: CourseData, layout: rpt.MasterLayout, all_ties_together: bool = False) -> DataFrame:
    latest = d.latest if all_ties_together else srv.latest_submission(d.surveys, count_ties=True)
    return rpt.learner_rows(d.gp, d.sessions, latest, d.table("credential_status"), layout)


def _master(d: CourseData) -> DataFrame:
    layout = _layout(d)
    return rpt.report_rows(_learner_rows(d, layout), layout)


def _row_counts(d: CourseData) -> DataFrame:
    return rpt.master_row_counts(d.gp, srv.latest_digests(d.surveys), d.table("credential_status"))


def master_report(spark: SparkSession, data_dir: str, course: str = DEFAULT_COURSE,
                  tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """The wide master report, one row per rostered learner and group (times repeated
    credential rows; tied survey submissions share a row), sorted by Email then Group.
    ``tables`` replaces input tables (for example ones read from CSV exports)."""
    return _master(CourseData(spark, data_dir, course, tables=tables))


def master_report_from(d: CourseData) -> DataFrame:
    """The master report over prepared inputs (tables read from CSV exports, say)."""
    return _master(d)


def reorder_columns(spark: SparkSession, data_dir: str, course: str = DEFAULT_COURSE) -> DataFrame:
    """Final column order of the master report."""
    names = _layout(CourseData(spark, data_dir, course)).final_columns
    schema = T.StructType([T.StructField("column_name", T.StringType()),
                           T.StructField("position", T.IntegerType())])
    return spark.createDataFrame([(n, i) for i, n in enumerate(names, start=1)], schema)


def drop_columns_by_pattern(spark: SparkSession, data_dir: str,
                            course: str = DEFAULT_COURSE) -> DataFrame:
    """Candidate master columns and whether each survives the drop."""
    d = CourseData(spark, data_dir, course)
    fixed = spark.createDataFrame([(n,) for n in DROP_CANDIDATES], "column_name string")
    answer_cols = srv.namespace_answers(d.surveys).select("column_name")
    concat_cols = (d.surveys.where(F.col("tab").contains(srv.MODULE_SEP))
                   .select(srv.after_first("tab", srv.MODULE_SEP).alias("module")).distinct()
                   .where(srv.has_concat_rule("module"))
                   .select(F.concat(F.col("module"), F.lit(CONCAT_SUFFIX)).alias("column_name")))
    return rpt.drop_columns_by_pattern(fixed.unionByName(answer_cols).unionByName(concat_cols))


def master_row_counts(spark: SparkSession, data_dir: str, course: str = DEFAULT_COURSE) -> DataFrame:
    """Master rows produced by each learner-by-group row."""
    return _row_counts(CourseData(spark, data_dir, course))


def email_variant_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emails that differ only in case or surrounding white space across inputs."""
    d = CourseData(spark, data_dir)
    names = ["progress", "rosters", "attendance", "survey_answers", "credential_status"]
    return rpt.email_variant_report({n: d.table(n) for n in names})


def route_partner_rows(spark: SparkSession, data_dir: str, course: str = DEFAULT_COURSE,
                       drive_prefix: str = DEFAULT_DRIVE_PREFIX) -> DataFrame:
    """Learner rows routed to each partner report."""
    d = CourseData(spark, data_dir, course, drive_prefix)
    return prt.route_partner_rows(d.partners, d.gp)


def partner_report_diff(spark: SparkSession, data_dir: str, course: str = DEFAULT_COURSE,
                        drive_prefix: str = DEFAULT_DRIVE_PREFIX) -> DataFrame:
    """Learners added to or removed from each partner's report since its last published run."""
    d = CourseData(spark, data_dir, course, drive_prefix)
    return prt.partner_report_diff(prt.route_partner_rows(d.partners, d.gp),
                                   d.table("published_reports"), course)


def eligibility_by_partner(spark: SparkSession, data_dir: str, course: str = DEFAULT_COURSE,
                           drive_prefix: str = DEFAULT_DRIVE_PREFIX) -> DataFrame:
    """Routed and eligible learners per partner group."""
    d = CourseData(spark, data_dir, course, drive_prefix)
    routes = prt.route_partner_rows(d.partners, d.gp)
    flags = (srv.eligibility_flag(d.gp, d.latest, course)
             if srv.course_has_eligibility(course) else None)
    return prt.eligibility_by_partner(d.partners, routes, flags)


MANIFEST_SCHEMA = T.StructType([
    T.StructField("group_name", T.StringType()), T.StructField("folder_id", T.StringType()),
    T.StructField("report_name", T.StringType()), T.StructField("row_count", T.LongType())])


def partner_manifest(d: CourseData) -> DataFrame:
    """Rows each partner report holds: master row copies summed over routed learners."""
    routes = prt.route_partner_rows(d.partners, d.gp)
    per_partner = (routes.join(_row_counts(d), ["group_name", "user_id", "email"])
                   .groupBy("partner_group", "folder_id")
                   .agg(F.sum("copies").alias("row_count")))
    p = d.partners.select("group_name", "folder_id", "report_name")
    cond = ((p["group_name"] == per_partner["partner_group"])
            & p["folder_id"].eqNullSafe(per_partner["folder_id"]))
    return (p.join(per_partner, cond, "left")
            .select(p["group_name"], p["folder_id"], p["report_name"],
                    F.coalesce(per_partner["row_count"], F.lit(0)).cast("bigint")
                    .alias("row_count")))


def partner_report_fanout(spark: SparkSession, data_dir: str, course: str = DEFAULT_COURSE,
                          drive_prefix: str = DEFAULT_DRIVE_PREFIX,
                          out_dir: str | None = None,
                          tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Write one CSV report per partner group and return the manifest.

    Reports go to a new run of ``out_dir`` (default: below the shared folder), one file
    per partner: ``folder_id=<id>/report_name=<name>/<name>``.  Partners with no
    rows get a header-only report.  The rows of routed learners are persisted once and
    feed both the row counts of the manifest and the write.  The manifest is stored
    with the run.
    """
    d = CourseData(spark, data_dir, course, drive_prefix, tables=tables)
    out = VersionedOutput(spark, out_dir or job_dir(spark, "partner_reports", data_dir, course))
    layout = _layout(d)
    routed = _routed(d, _learner_rows(d, layout, all_ties_together=True)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _publish_partners(d, routed, layout, out)
    finally:
        routed.unpersist()


def _routed(d: CourseData, rows: DataFrame) -> DataFrame:
    """Learner rows with the partner reports they belong in."""
    partners = prt.titled_partners(d.partners).select(F.col("title").alias("_title"), "folder_id", "report_name")
    return rows.join(partners, rows["group_name"] == partners["_title"]).drop("_title")


def _publish_partners(d: CourseData, rows: DataFrame, layout: rpt.MasterLayout, out: VersionedOutput) -> DataFrame:
    """Write the partner reports of routed learner rows, which are read twice, and return the manifest."""
    spark = d.spark
    routed = rpt.report_rows(rows, layout, sort=False, ties_as_rows=True, keep=("folder_id", "report_name"))
    counts = routed.groupBy("folder_id", "report_name").agg(F.count(F.lit(1)).alias("row_count"))
    p = d.partners.select("group_name", "folder_id", "report_name")
    cond = (p["report_name"] == counts["report_name"]) & p["folder_id"].eqNullSafe(counts["folder_id"])
    manifest = (p.join(counts, cond, "left")
                .select(p["group_name"], p["folder_id"], p["report_name"],
                        F.coalesce(counts["row_count"], F.lit(0)).cast("bigint").alias("row_count"))
                .collect())
    large = [r["report_name"] for r in manifest if r["row_count"] > ROWS_IN_A_FILE]
    run = write_partner_reports(routed, layout.final_columns, p, large, out)
    manifest_df = spark.createDataFrame(manifest, MANIFEST_SCHEMA)
    manifest_df.coalesce(1).write.parquet(f"{run.path}/_manifest")
    out.commit(run, rows=sum(r["row_count"] for r in manifest))
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{run.path}/_manifest")


def group_progress_report(spark: SparkSession, data_dir: str, course: str = DEFAULT_COURSE,
                          out_dir: str | None = None,
                          tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Publish the grouped progress snapshot and return its rows with positions.

    Order: group, last name (missing last), email, user id.  The snapshot is written
    as a CSV folder with a header, and the progress table is replaced by a new
    Parquet run with the same rows.
    """
    d = CourseData(spark, data_dir, course, tables=tables)
    base = out_dir or job_dir(spark, "group_progress", data_dir, course)
    order = [F.col("group_name").asc(), F.col("last_name").asc_nulls_last(),
             F.col("email").asc(), F.col("user_id").asc()]
    ranked = with_global_position(d.gp, order)
    rows = ranked.select(*d.gp.columns)
    write_csv_snapshot(rows, VersionedOutput(spark, f"{base}/snapshot"))
    overwrite_table(rows, VersionedOutput(spark, f"{base}/table"))
    return ranked


def group_engagement_summary(spark: SparkSession, data_dir: str,
                             course: str = DEFAULT_COURSE) -> DataFrame:
    """Attendance, survey response, eligibility and credential coverage per group."""
    d = CourseData(spark, data_dir, course)
    flags = (srv.eligibility_flag(d.gp, d.latest, course)
             if srv.course_has_eligibility(course) else None)
    return rpt.group_engagement_summary(d.gp, d.sessions, d.latest,
                                        d.table("credential_status"), flags)


def report_changes_since(spark: SparkSession, data_dir: str, course: str = DEFAULT_COURSE,
                         since: str = "2024-09-01 00:00:00") -> DataFrame:
    """Sessions newly attended and answers given or replaced since a time, per learner and report column."""
    d = CourseData(spark, data_dir, course)
    return rpt.report_changes_since(d.gp, d.sessions, d.surveys, since)


COURSE_REPORT_SCHEMA = T.StructType([
    T.StructField("course_name", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("learners", T.LongType()), T.StructField("master_rows", T.LongType()),
    T.StructField("partner_reports", T.LongType())])


def all_course_reports(spark: SparkSession, data_dir: str, drive_prefix: str = DEFAULT_DRIVE_PREFIX,
                       out_dir: str | None = None) -> DataFrame:
    """Publish the master and partner reports of every configured course, and say how each one fared.

    Each course has its own folders below ``out_dir`` (default: the shared folder), so its
    reports don't depend on other courses.  A course whose reports fail gets the status
    ``failed``, its error is logged, and its last published reports stay.
    """
    tables = CourseData(spark, data_dir)
    checked = cfg.course_catalog_check(tables.table("course_config"), tables.table("course_catalog"))
    results = []
    for name, in_catalog in sorted(checked.select("course_name", "in_catalog").collect(), key=lambda row: row[0] or ""):
        counts = (None, None, None)
        if not in_catalog:
            status = "not in catalogue"
        elif progress_export_candidates(tables.table("progress"), name).isEmpty():
            status = "no progress export"
        else:
            try:
                status, counts = "reported", _publish_course(spark, data_dir, name, drive_prefix, out_dir)
            except Exception:
                log.exception("the reports of course %r failed", name)
                status = "failed"
        results.append((name, status, *counts))
    return spark.createDataFrame(results, COURSE_REPORT_SCHEMA)


def _publish_course(spark: SparkSession, data_dir: str, course: str, drive_prefix: str,
                    out_dir: str | None) -> tuple[int, int, int]:
    """Write one course's reports; returns its learners, master rows (ties as rows) and partner reports.

    The master and the partner reports lay out the same learner rows, which are joined once.
    """
    d = CourseData(spark, data_dir, course, drive_prefix)
    base = f"{out_dir.rstrip('/')}/{quote(course, safe=' ')}" if out_dir else job_dir(spark, "course_reports", data_dir, course)
    layout = _layout(d)
    rows = _learner_rows(d, layout).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        overwrite_table(rpt.report_rows(rows, layout), VersionedOutput(spark, f"{base}/master"))
        if not rows.where(F.col(rpt.SHARE) > 0).isEmpty():
            # Some learner's ties are dealt to several rows, but partner reports combine them all.
            partner_report_fanout(spark, data_dir, course, drive_prefix, f"{base}/partners", tables=d.tables)
        else:
            _publish_partners(d, _routed(d, rows), layout, VersionedOutput(spark, f"{base}/partners"))
        copies = rpt.master_row_counts(d.gp, rpt.tied_submissions(rows), d.table("credential_status"))
        learners, total = copies.agg(F.count_distinct("email"), F.coalesce(F.sum("copies"), F.lit(0))).first()
    finally:
        rows.unpersist()
    return learners, total, d.partners.count()
