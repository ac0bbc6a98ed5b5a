"""Course and group configuration: course lookup, catalogue check, partner and
participant groups, group-name title case and the export request list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cohortlens.functions.text import title_case

COURSE_COLUMNS = ["row_ord", "course_name", "answers_url", "attendance_url",
                  "progress_url", "master_url", "credential_url"]


def course_lookup(course_config: DataFrame, course: str) -> DataFrame:
    """The chosen course's configuration row.

    The first sheet row (least ``row_ord``) whose name equals ``course`` exactly; when
    the sheet holds a single row, that row whatever its name.  One global aggregate,
    so the table is read once and partial aggregation keeps the shuffle to one row per
    task.
    """
    row = F.struct(*[F.col(c) for c in COURSE_COLUMNS])
    picked = course_config.agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by(row, F.col("row_ord")).alias("first_row"),
        F.min_by(row, F.when(F.col("course_name") == F.lit(course), F.col("row_ord")))
        .alias("match"))
    chosen = F.when(F.col("n") == 1, F.col("first_row")).otherwise(F.col("match"))
    return picked.select(chosen.alias("c")).where(F.col("c").isNotNull()).select("c.*")


def resolve_course(course_config: DataFrame, course: str) -> Row | None:
    """The course row on the driver (one row), or None when the course is unknown.

    Its locations become literal filters that Spark pushes into the Parquet scans.
    """
    return course_lookup(course_config, course).first()


def require_course(course_config: DataFrame, course: str) -> Row:
    row = resolve_course(course_config, course)
    if row is None:
        raise ValueError(f"course {course!r} is not in the course configuration")
    return row


def course_catalog_check(course_config: DataFrame, course_catalog: DataFrame) -> DataFrame:
    """Whether the platform catalogue holds each configured course name exactly."""
    names = course_config.select("course_name").distinct()
    ids = (course_catalog.groupBy(F.col("name").alias("course_name"))
           .agg(F.min("course_id").alias("course_id")))
    return (names.join(ids, "course_name", "left")
            .select("course_name", F.col("course_id").isNotNull().alias("in_catalog"),
                    "course_id"))


def catalog_course_id(course_catalog: DataFrame, course_name: str) -> int | None:
    """Least catalogue id whose name equals ``course_name`` exactly, or None."""
    row = (course_catalog.where(F.col("name") == F.lit(course_name))
           .agg(F.min("course_id").alias("id")).first())
    return None if row is None else row["id"]


def report_name(group_name: str) -> Column:
    """File name of a partner group's report."""
    return F.concat(F.col(group_name), F.lit(" Progress Report.csv"))


def partner_groups(group_config: DataFrame, course: str, drive_prefix: str) -> DataFrame:
    """Groups whose cell for the course is a drive folder link: they get a partner
    report.  The folder id is the path segment after the first ``folders/``."""
    kept = group_config.where((F.col("course") == F.lit(course))
                              & F.col("cell").startswith(drive_prefix))
    folder = F.when(F.col("cell").contains("folders/"),
                    F.regexp_extract("cell", r"folders/([^/?#]*)", 1))
    return kept.select(
        "group_name", "cell", folder.alias("folder_id"),
        report_name("group_name").alias("report_name"))


def participant_groups(group_config: DataFrame, course: str) -> DataFrame:
    """Groups marked exactly ``x`` for the course: their exports are requested."""
    return (group_config.where((F.col("course") == F.lit(course)) & (F.col("cell") == "x"))
            .select("group_name").distinct())


def group_config_anomalies(group_config: DataFrame, course: str,
                           drive_prefix: str) -> DataFrame:
    """Cells that are neither ``x``, blank nor a partner folder link, and partner links
    without a folder id: such groups get nothing."""
    cell = F.col("cell")
    odd = group_config.where(
        (F.col("course") == F.lit(course)) & cell.isNotNull() & (cell != "")
        & (cell != "x") & ~cell.startswith(drive_prefix)).select("group_name", "cell")
    no_folder = (partner_groups(group_config, course, drive_prefix)
                 .where(F.col("folder_id").isNull()).select("group_name", "cell"))
    return odd.unionByName(no_folder)


def partner_title_case(group_config: DataFrame) -> DataFrame:
    """The title-cased form of each configured group name."""
    return (group_config.select("group_name").distinct()
            .select("group_name", title_case("group_name").alias("title")))


def export_request_list(group_listing: DataFrame, participants: DataFrame) -> DataFrame:
    """Listed platform groups that are participant groups, with their export link.

    The group name is the listing text up to the first line feed and must equal a
    participant group name exactly.
    """
    listed = group_listing.select(
        "listing_ord", F.substring_index("text", "\n", 1).alias("group_name"), "link")
    return (listed.join(participants.select("group_name").distinct(), "group_name")
            .select("listing_ord", "group_name",
                    F.concat(F.col("link"), F.lit(".csv")).alias("link")))
