"""CSV exports and sheets held as text, one row per file: ``path``, ``modified_at`` and
``content``.

Files of one folder differ in their columns, and some headers are whole questions with
line breaks.  So records are kept in long form, as (column, value) pairs in file order:
no column is lost, renamed or shifted, whatever the other files hold.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions.text import after_first
from cohortlens.sinks.versioned import Run, VersionedOutput

# A field, quoted or not, and what ends it.
FIELD = re.compile(r'(?:"((?:[^"]++|"")*+)(?:"|\Z))?([^,\n]*+)(,|\n|\Z)')
RECORDS_PER_BATCH = 10_000

# The column that a file of each kind must have to be loaded; other kinds need "Email".
REQUIRED_COLUMNS = {"Survey Answers": "email", "Course Configuration": "Course Name",
                    "Participant Configuration": "Group"}
OTHER_KIND = "other"

GROUP_SHEET = "Participant Configuration - Sheet1.csv"
COURSE_SHEET = "Course Configuration - Sheet1.csv"
CREDENTIAL_SHEET = "Credential Status - Sheet1.csv"
COURSE_SHEET_COLUMNS = {
    "course_name": "Course Name", "answers_url": "Answers URL",
    "attendance_url": "Attendance URL", "progress_url": "Progress URL",
    "master_url": "Master File URL", "credential_url": "Credential Status URL"}
CREDENTIAL_SHEET_COLUMNS = {"email": "Email", "credential_status": "Credential Status",
                            "notes": "Notes"}


def csv_records(text: str | None) -> Iterator[list[str]]:
    """Records of a CSV text, the header first.  Fields stay verbatim; empty lines between
    records and a leading byte-order mark don't count.  A null text has no records."""
    record: list[str] = []
    for field in FIELD.finditer((text or "").removeprefix("\ufeff")):
        quoted, plain, end = field.groups()
        if end == "\n":
            plain = plain.removesuffix("\r")
        if not record and quoted is None and not plain and end != ",":
            continue
        record.append((quoted or "").replace('""', '"') + plain)
        if end != ",":
            yield record
            record = []


def read_csv_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The CSV files directly in a folder, each as one text."""
    path = F.url_decode(F.regexp_replace("_metadata.file_path", r"\+", "%2B"))
    return (spark.read.text(folder, wholetext=True, pathGlobFilter="*.csv")
            .select(path.alias("path"),
                    F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified_at"),
                    F.col("value").alias("content")))


def _base(path: Column) -> Column:
    return F.regexp_replace(F.substring_index(path, "/", -1), r"\.csv\z", "")


def file_kind(path: Column) -> Column:
    """What a file holds, by its name: ``roster``, ``progress``, a workbook, or ``other``."""
    base = _base(path)
    return (F.when(base.startswith("Group"), "roster")
            .when(base.startswith("Progress Report"), "progress")
            .when(base.contains(" - "), F.substring_index(base, " - ", 1)).otherwise(OTHER_KIND))


def file_subject(path: Column) -> Column:
    """The group, course or tab that a file is about, by its name."""
    base = _base(path)
    return (F.when(file_kind(path).isin("roster", "progress"), F.substring_index(base, "_", -1))
            .otherwise(F.coalesce(after_first(base, " - "), base)))


def _shapes(texts: pd.Series) -> pd.DataFrame:
    shapes = []
    for text in texts:
        records = csv_records(text)
        shapes.append((next(records, []), sum(1 for _ in records)))
    return pd.DataFrame(shapes, columns=["header", "row_count"])


def describe_files(files: DataFrame) -> DataFrame:
    """Add what each file is and holds: kind, name, header, row_count, and whether it is
    accepted, that is, has the column that its kind needs."""
    path, kind = F.col("path"), F.col("kind")
    required = F.lit("Email")
    for name, column in REQUIRED_COLUMNS.items():
        required = F.when(kind == name, column).otherwise(required)
    shape = F.pandas_udf(_shapes, T.StructType.fromDDL("header array<string>, row_count bigint"))
    return (files.withColumns({"kind": file_kind(path), "name": file_subject(path),
                               "_shape": shape("content")})
            .withColumns({"header": F.col("_shape.header"), "row_count": F.col("_shape.row_count")})
            .withColumn("accepted", (kind != OTHER_KIND) & F.array_contains("header", required))
            .drop("_shape"))


def _split_records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Data records of each file, a bounded number at a time."""
    for files in batches:
        for path, content in zip(files["path"], files["content"]):
            records = csv_records(content)
            header = next(records, [])
            rows = []
            for row_ord, record in enumerate(records, start=1):
                record += [""] * (len(header) - len(record))
                rows.append((path, row_ord, header, record))
                if len(rows) == RECORDS_PER_BATCH:
                    yield pd.DataFrame(rows, columns=["path", "row_ord", "columns", "values"])
                    rows = []
            yield pd.DataFrame(rows, columns=["path", "row_ord", "columns", "values"])


def data_records(files: DataFrame) -> DataFrame:
    """One row per data record: path, row_ord (from 1) and ``cells``, its (column, value)
    pairs in file order.  A short record is filled up with blanks; values beyond the header
    have a NULL column."""
    rows = files.select("path", "content").mapInPandas(
        _split_records, "path string, row_ord bigint, columns array<string>, values array<string>")
    cells = F.arrays_zip(F.col("columns").alias("column"), F.col("values").alias("value"))
    return rows.select("path", "row_ord", cells.alias("cells"))


def cell(column: str) -> Column:
    """The value of a record's first column of that name; NULL if the file has none."""
    return F.get(F.filter("cells", lambda c: c["column"] == column), 0)["value"]


def load_files(files: DataFrame, out: VersionedOutput) -> Run:
    """Write all records of the accepted files as a new run, one Parquet table per kind
    (``kind=<kind>/``), each record with the path and name of its file."""
    run = out.new_run()
    path = F.col("path")
    (data_records(describe_files(files).where("accepted"))
     .withColumns({"name": file_subject(path), "kind": file_kind(path)})
     .write.partitionBy("kind").parquet(run.path))
    out.commit(run)
    return run


def newest_file(files: DataFrame, file_name: str) -> DataFrame:
    """The file of that name with the latest modified_at, then the greatest path."""
    return (files.where(F.col("path").endswith(f"/{file_name}"))
            .agg(F.max_by(F.struct("path", "content"), F.struct("modified_at", "path")).alias("f"))
            .where(F.col("f").isNotNull()).select("f.*"))


def group_config_from_sheet(files: DataFrame) -> DataFrame:
    """The group configuration sheet, which has one column per course, as one row per
    group and course."""
    cells = (data_records(newest_file(files, GROUP_SHEET))
             .select(cell("Group").alias("group_name"), F.explode("cells").alias("c")))
    return (cells.where(F.col("c.column") != "Group")
            .select("group_name", F.col("c.column").alias("course"), F.col("c.value").alias("cell")))


def course_config_from_sheet(files: DataFrame) -> DataFrame:
    """The course configuration sheet: each course with the locations of its workbooks."""
    return data_records(newest_file(files, COURSE_SHEET)).select(
        "row_ord", *[cell(header).alias(name) for name, header in COURSE_SHEET_COLUMNS.items()])


def credential_status_from_sheet(files: DataFrame) -> DataFrame:
    """Rows of all credential sheets, repeated ones included."""
    sheets = files.where(F.col("path").endswith(f"/{CREDENTIAL_SHEET}"))
    return data_records(sheets).select(
        *[cell(header).alias(name) for name, header in CREDENTIAL_SHEET_COLUMNS.items()])
