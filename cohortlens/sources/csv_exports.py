"""Readers for CSV exports: group roster files, progress exports and workbook tabs.

A folder of exports can mix files whose headers differ, and a multi-file CSV read binds
columns by position.  So one Spark job finds the headers of all files, and each group of files
sharing a header is read with a schema built from it; the groups are then unioned by column
name, absent columns becoming NULL.  Values stay text: blanks are kept as they are, and quoted
values may span lines.  A large file is read by several tasks (``csv_records``).
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.sources import csv_texts
from cohortlens.sources.csv_records import CsvFiles, look_at, read_csv
from cohortlens.sources.tables import ANSWER, SCHEMAS

log = logging.getLogger(__name__)

@dataclass(frozen=True)
class ExportFile:
    path: str
    name: str
    modified_ms: int


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def list_exports(spark: SparkSession, folder: str, prefix: str = "",
                 suffix: str = ".csv") -> list[ExportFile]:
    """CSV files directly in ``folder`` whose name starts with ``prefix``; a folder
    named like a file (``x.csv/``, as Spark writes) counts as one export made of its
    part files."""
    fs, hpath = _fs(spark, folder)
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if not name.startswith(prefix) or not name.endswith(suffix):
            continue
        out.append(ExportFile(status.getPath().toString(), name, status.getModificationTime()))
    return sorted(out, key=lambda f: f.name)


def header_of(spark: SparkSession, path: str) -> list[str]:
    """Column names in the first record of an export (empty for an empty file).

    A quoted name may hold line breaks."""
    return next(iter(look_at(spark, [path]).headers.values()), [])


def unique_names(header: list[str]) -> list[str]:
    """Header names made unique by a position suffix on repeats."""
    seen: dict[str, int] = {}
    out = []
    for i, name in enumerate(header):
        if name in seen:
            out.append(f"{name}_{i}")
        else:
            seen[name] = i
            out.append(name)
    return out


def look_at_exports(spark: SparkSession, exports: list[ExportFile]) -> CsvFiles:
    """Headers of all exports, found in one Spark job."""
    return look_at(spark, [f.path for f in exports]) if exports else CsvFiles()


def read_exports(spark: SparkSession, exports: list[ExportFile], files: CsvFiles) -> DataFrame | None:
    """Read export files as text columns named by their headers, one read per
    distinct header, unioned by name.  Adds ``_file_name`` and ``_file_modified_at``."""
    groups: dict[tuple[str, ...], list[str]] = {}
    for f in exports:
        header = tuple(unique_names(files.headers.get(f.name, [])))
        if header:
            groups.setdefault(header, []).append(f.path)
    frames = [read_csv(spark, paths, files, list(header)) for header, paths in groups.items()]
    return reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), frames) if frames else None


def _col_or_null(df: DataFrame, name: str, dtype: str = "string"):
    if name in df.columns:
        return F.col(f"`{name}`").cast(dtype)
    return F.lit(None).cast(dtype)


def scan_rosters(spark: SparkSession, folder: str) -> tuple[DataFrame, list[tuple[str, str]]]:
    """Group roster exports (``Group*.csv``) as a ``rosters`` table, and the files
    skipped because they have no ``Email`` column."""
    exports = list_exports(spark, folder, prefix="Group")
    files = look_at_exports(spark, exports)
    skipped = [(f.name, "no Email column") for f in exports if "Email" not in files.headers.get(f.name, [])]
    df = read_exports(spark, [f for f in exports if "Email" in files.headers.get(f.name, [])], files)
    if df is None:
        return spark.createDataFrame([], SCHEMAS["rosters"]), skipped
    rosters = df.select(
        F.col("_file_name").alias("file_name"), _col_or_null(df, "Email").alias("email"),
        _col_or_null(df, "User ID", "bigint").alias("user_id"),
        _col_or_null(df, "First Name").alias("first_name"),
        _col_or_null(df, "Last Name").alias("last_name"),
        _col_or_null(df, "Enrolled At").alias("enrolled_at"))
    return rosters, skipped


def scan_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Progress exports (``Progress Report*.csv``) as a ``progress`` table; choose the
    course's export with ``operators.roster.progress_export_select``."""
    exports = list_exports(spark, folder, prefix="Progress Report")
    df = read_exports(spark, exports, look_at_exports(spark, exports))
    if df is None:
        return spark.createDataFrame([], SCHEMAS["progress"])
    return df.select(
        F.col("_file_name").alias("export_file"), F.col("_file_modified_at").alias("file_modified_at"),
        _col_or_null(df, "User ID", "bigint").alias("user_id"), _col_or_null(df, "Email").alias("email"),
        _col_or_null(df, "First Name").alias("first_name"),
        _col_or_null(df, "Last Name").alias("last_name"),
        _col_or_null(df, "Company").alias("company"),
        _col_or_null(df, "Last Sign In").alias("last_sign_in"),
        _col_or_null(df, "% Completed", "double").alias("pct_completed"))


def _tabs(spark: SparkSession, folder: str, required: str | None = None) -> tuple[DataFrame, list[tuple[str, str]]]:
    """Rows of a workbook's tabs, and the tabs that are skipped, each with the reason."""
    exports, skipped, frames = list_exports(spark, folder), [], []
    files = look_at_exports(spark, exports)
    for f in exports:
        number, _, title = f.name.removesuffix(".csv").partition("_")
        header = unique_names(files.headers.get(f.name, []))
        if not number.isdigit():
            skipped.append((f.name, "no tab number before its title"))
        elif not header:
            skipped.append((f.name, "no header"))
        elif required and required not in header:
            skipped.append((f.name, f"no {required} column"))
        else:
            cells = F.array(*[F.struct(F.lit(name).alias("question"), F.col(f"`{name.replace('`', '``')}`").alias("answer"))
                              for name in header])
            frames.append(read_csv(spark, [f.path], files, header).select(
                F.lit(int(number)).alias("tab_ord"), F.lit(title).alias("tab"), cells.alias("cells")))
    if not frames:
        return spark.createDataFrame([], T.StructType([
            T.StructField("tab_ord", T.IntegerType()), T.StructField("tab", T.StringType()),
            T.StructField("cells", T.ArrayType(ANSWER))])), skipped
    return reduce(DataFrame.unionByName, frames), skipped


def scan_workbook(spark: SparkSession, folder: str) -> DataFrame:
    """Every tab of a workbook folder (``<tab_ord>_<tab title>.csv``) in long form: tab_ord,
    tab, and ``cells``, the row's (column, value) pairs in sheet column order."""
    return _tabs(spark, folder)[0]


def _cell(name: str):
    return F.get(F.filter("cells", lambda c: c["question"] == name), 0)["answer"]


SURVEY_COLUMNS = ("email", "Submitted At", "Token", "first_name", "last_name")


def survey_tabs(spark: SparkSession, folder: str, workbook: str) -> tuple[DataFrame, list[tuple[str, str]]]:
    """A survey workbook folder as a ``survey_answers`` table, and the tabs that are skipped.

    Every column beside the fixed ones is a question, in sheet order.  A tab without an
    ``email`` column can't be joined to learners, so it's skipped."""
    tabs, skipped = _tabs(spark, folder, required="email")
    questions = F.filter("cells", lambda c: ~c["question"].isin(*SURVEY_COLUMNS))
    return tabs.select(
        F.lit(workbook).alias("workbook"), "tab_ord", "tab", _cell("email").alias("email"),
        _cell("Submitted At").alias("submitted_at"), _cell("Token").alias("token"),
        _cell("first_name").alias("first_name"), _cell("last_name").alias("last_name"),
        questions.alias("answers")), skipped


def survey_workbook(spark: SparkSession, folder: str, workbook: str) -> DataFrame:
    """A survey workbook folder as a ``survey_answers`` table."""
    return survey_tabs(spark, folder, workbook)[0]


def attendance_tabs(spark: SparkSession, folder: str, workbook: str) -> tuple[DataFrame, list[tuple[str, str]]]:
    """An attendance workbook folder as an ``attendance`` table, and the tabs that are skipped."""
    tabs, skipped = _tabs(spark, folder)
    return tabs.select(
        F.lit(workbook).alias("workbook"), "tab_ord", "tab",
        _cell("First name").alias("first_name"), _cell("Last name").alias("last_name"),
        _cell("Email").alias("email"), _cell("Submitted At").alias("submitted_at")), skipped


def attendance_workbook(spark: SparkSession, folder: str, workbook: str) -> DataFrame:
    """An attendance workbook folder as an ``attendance`` table."""
    return attendance_tabs(spark, folder, workbook)[0]


def export_tables(spark: SparkSession, answers_url: str, attendance_url: str,
                  rosters_dir: str | None = None, progress_dir: str | None = None,
                  answers_dir: str | None = None,
                  attendance_dir: str | None = None) -> dict[str, DataFrame]:
    """Input tables read from CSV export folders, for ``CourseData(tables=...)``.

    Only the folders given are read; the workbook URLs tag the survey and attendance
    rows as the course's own workbooks.  The table ``skipped_files`` names the files that
    were left out (``file_name``) and why (``reason``).
    """
    tables: dict[str, DataFrame] = {}
    skipped: list[tuple[str, str]] = []
    if rosters_dir:
        tables["rosters"], left_out = scan_rosters(spark, rosters_dir)
        skipped += left_out
    if progress_dir:
        tables["progress"] = scan_progress(spark, progress_dir)
    if answers_dir:
        tables["survey_answers"], left_out = survey_tabs(spark, answers_dir, answers_url)
        skipped += left_out
    if attendance_dir:
        tables["attendance"], left_out = attendance_tabs(spark, attendance_dir, attendance_url)
        skipped += left_out
    for name, reason in skipped:
        log.warning("skipped %s: %s", name, reason)
    tables["skipped_files"] = spark.createDataFrame(skipped, "file_name string, reason string")
    return tables


def sheet_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The configuration and credential tables read from a folder of downloaded sheets."""
    files = csv_texts.read_csv_texts(spark, folder)
    return {"course_config": csv_texts.course_config_from_sheet(files),
            "group_config": csv_texts.group_config_from_sheet(files),
            "credential_status": csv_texts.credential_status_from_sheet(files)}
