"""Declared schemas of the input tables and a Parquet reader.

Batch jobs read ``<data_dir>/<name>.parquet``.  Streaming jobs need the schema up
front, so every input table is declared here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_TS = T.TimestampNTZType()

ANSWER = T.StructType([T.StructField("question", _S), T.StructField("answer", _S)])

SCHEMAS: dict[str, T.StructType] = {
    "course_config": T.StructType([
        T.StructField("row_ord", _L), T.StructField("course_name", _S),
        T.StructField("answers_url", _S), T.StructField("attendance_url", _S),
        T.StructField("progress_url", _S), T.StructField("master_url", _S),
        T.StructField("credential_url", _S)]),
    "course_catalog": T.StructType([T.StructField("course_id", _L), T.StructField("name", _S)]),
    "group_config": T.StructType([
        T.StructField("group_name", _S), T.StructField("course", _S), T.StructField("cell", _S)]),
    "group_listing": T.StructType([
        T.StructField("listing_ord", _L), T.StructField("text", _S), T.StructField("link", _S)]),
    "download_listing": T.StructType([
        T.StructField("snapshot", _L), T.StructField("path", _S),
        T.StructField("header", T.ArrayType(_S)), T.StructField("size_bytes", _L),
        T.StructField("modified_at", _TS)]),
    "progress": T.StructType([
        T.StructField("export_file", _S), T.StructField("file_modified_at", _TS),
        T.StructField("user_id", _L), T.StructField("email", _S),
        T.StructField("first_name", _S), T.StructField("last_name", _S),
        T.StructField("company", _S), T.StructField("last_sign_in", _S),
        T.StructField("pct_completed", T.DoubleType())]),
    "rosters": T.StructType([
        T.StructField("file_name", _S), T.StructField("email", _S), T.StructField("user_id", _L),
        T.StructField("first_name", _S), T.StructField("last_name", _S),
        T.StructField("enrolled_at", _S)]),
    "attendance": T.StructType([
        T.StructField("workbook", _S), T.StructField("tab_ord", _I), T.StructField("tab", _S),
        T.StructField("first_name", _S), T.StructField("last_name", _S),
        T.StructField("email", _S), T.StructField("submitted_at", _S)]),
    "survey_answers": T.StructType([
        T.StructField("workbook", _S), T.StructField("tab_ord", _I), T.StructField("tab", _S),
        T.StructField("email", _S), T.StructField("submitted_at", _S),
        T.StructField("token", _S), T.StructField("first_name", _S),
        T.StructField("last_name", _S), T.StructField("answers", T.ArrayType(ANSWER))]),
    "credential_status": T.StructType([
        T.StructField("email", _S), T.StructField("credential_status", _S),
        T.StructField("notes", _S)]),
    "messages": T.StructType([
        T.StructField("message_id", _L), T.StructField("received_at", _TS),
        T.StructField("sender", _S), T.StructField("seen", T.BooleanType()),
        T.StructField("subject", _S), T.StructField("raw", _S)]),
    "published_reports": T.StructType([
        T.StructField("published_at", _TS), T.StructField("course", _S),
        T.StructField("report_name", _S), T.StructField("email", _S)]),
    "export_files": T.StructType([
        T.StructField("path", _S), T.StructField("modified_at", _TS),
        T.StructField("content", _S)]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table.  Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_stream(spark: SparkSession, data_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one input table as a file stream with its declared schema.

    Files and folders named like the table (``<name>.parquet`` or
    ``<name>-<anything>.parquet``) that land in ``data_dir`` are picked up as they
    arrive; the stream's checkpoint remembers which files were read.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}*.parquet")
