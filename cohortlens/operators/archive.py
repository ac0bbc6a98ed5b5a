"""Reports on an earlier cohort from its folder of downloaded files, held as text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.text import after_first, trim_unicode
from cohortlens.sources.csv_exports import SURVEY_COLUMNS
from cohortlens.sources.csv_texts import OTHER_KIND, REQUIRED_COLUMNS, cell

NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"
LISTS = {"sessions": "Attendance", "modules": "Survey Answers", "statuses": "Credential Status"}
WORKBOOK = "archive"


def folder_of(path: str = "path") -> Column:
    """A file's path up to its last slash."""
    return F.regexp_extract(path, r"(?s)^(.*)/", 1)


def number(text: Column) -> Column:
    return F.when(text.rlike(NUMBER), F.trim(text).try_cast("double"))


def skipped_files(described: DataFrame) -> DataFrame:
    """Files that can't be used, each with the reason."""
    column = F.lit("Email")
    for kind, name in REQUIRED_COLUMNS.items():
        column = F.when(F.col("kind") == kind, name).otherwise(column)
    reason = (F.when(F.col("kind") == OTHER_KIND, "unknown kind of file").when(F.size("header") == 0, "no header")
              .otherwise(F.concat(F.lit("no column "), column)))
    return described.where(~F.col("accepted")).select("path", reason.alias("reason"))


def progress_files(described: DataFrame, course: str) -> DataFrame:
    """Each folder's progress file of the course: the one modified last, then the greatest path."""
    mine = (F.col("kind") == "progress") & F.col("accepted") & (F.lower("name") == F.lower(F.lit(course)))
    return (described.where(mine).groupBy(folder_of().alias("folder"))
            .agg(F.max(F.struct("modified_at", "path")).alias("f")).select("folder", "f.*"))


def cohort_summary(records: DataFrame, chosen: DataFrame) -> DataFrame:
    """Each record of the chosen progress files and each group that lists its email, with what
    the other files of the folder say of that email.

    ``records`` are those of accepted files, with their ``kind`` and ``name``.
    """
    rows = records.withColumn("folder", folder_of())

    def of(kind: str, column: str = "Email") -> DataFrame:
        found = rows.where(F.col("kind") == kind).withColumn("email", cell(column))
        return found.where(trim_unicode("email") != "")

    texts = {"sessions": F.col("name"), "modules": after_first("name", " - "), "statuses": cell("Credential Status")}
    found = None
    for column, kind in LISTS.items():
        part = of(kind, REQUIRED_COLUMNS.get(kind, "Email")).select("folder", "email", F.lit(column).alias("list"), texts[column].alias("text"))
        found = part if found is None else found.unionByName(part)
    lists = found.distinct().groupBy("folder", "email").agg(
        *[F.sort_array(F.collect_list(F.when(F.col("list") == column, F.col("text")))).alias(column) for column in LISTS])
    learners = (of("progress").join(chosen.select("path"), "path", "left_semi")
                .select("folder", "email", number(cell("% Completed")).alias("pct_completed")))
    groups = of("roster").select("folder", "email", F.col("name").alias("group_name")).distinct()
    none = F.array().cast("array<string>")
    return (learners.join(groups, ["folder", "email"]).join(lists, ["folder", "email"], "left")
            .select("folder", "group_name", "email", "pct_completed", *[F.coalesce(c, none).alias(c) for c in LISTS]))


def cohort_tables(records: DataFrame, progress_path: str, course: str, tabs: list[str]) -> dict[str, DataFrame]:
    """One folder's records as the tables that the master report reads; ``tabs`` are its survey tabs in order."""
    def of(kind: str) -> DataFrame:
        return records.where(F.col("kind") == kind)

    email, workbook = cell("Email").alias("email"), F.lit(WORKBOOK).alias("workbook")
    names = [cell("First Name").alias("first_name"), cell("Last Name").alias("last_name")]
    user = cell("User ID").try_cast("bigint").alias("user_id")
    questions = F.filter("cells", lambda c: c["column"].isNotNull() & ~c["column"].isin(*SURVEY_COLUMNS))
    spark = records.sparkSession
    return {
        "course_config": spark.createDataFrame(
            [(1, course, WORKBOOK, WORKBOOK)], "row_ord long, course_name string, answers_url string, attendance_url string")
        .withColumns({c: F.lit(None).cast("string") for c in ("progress_url", "master_url", "credential_url")}),
        "progress": of("progress").where(F.col("path") == progress_path).select(
            F.lit(f"Progress Report_{course}.csv").alias("export_file"), F.lit(None).cast("timestamp_ntz").alias("file_modified_at"),
            user, email, *names, cell("Company").alias("company"), cell("Last Sign In").alias("last_sign_in"),
            number(cell("% Completed")).alias("pct_completed")),
        "rosters": of("roster").select(F.concat(F.lit("Group_"), "name", F.lit(".csv")).alias("file_name"), email, user, *names,
                                       cell("Enrolled At").alias("enrolled_at")),
        "attendance": of("Attendance").select(
            workbook, F.lit(0).alias("tab_ord"), F.col("name").alias("tab"), cell("First name").alias("first_name"),
            cell("Last name").alias("last_name"), email, cell("Submitted At").alias("submitted_at")),
        "survey_answers": of("Survey Answers").select(
            workbook, F.array_position(F.array(*map(F.lit, tabs)).cast("array<string>"), F.col("name")).cast("int").alias("tab_ord"),
            F.col("name").alias("tab"), cell("email").alias("email"), cell("Submitted At").alias("submitted_at"),
            cell("Token").alias("token"), cell("first_name").alias("first_name"), cell("last_name").alias("last_name"),
            F.transform(questions, lambda c: F.struct(c["column"].alias("question"), c["value"].alias("answer"))).alias("answers")),
        "credential_status": of("Credential Status").select(
            email, cell("Credential Status").alias("credential_status"), cell("Notes").alias("notes")),
    }
