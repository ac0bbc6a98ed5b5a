"""CSV snapshots, Parquet tables and the per-partner report fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.sinks.report_files import FORMAT, HAS_ROW, KEYS, ReportFiles
from cohortlens.sinks.versioned import Run, VersionedOutput

# Spark trims blanks around CSV values by default, which would change answers that
# start or end with blanks.
CSV_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "escape": '"', "quoteAll": "false"}
# Reading the reports back: answers may hold line breaks inside quoted values.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true"}


def write_csv_snapshot(df: DataFrame, out: VersionedOutput) -> Run:
    """Write ``df`` as a CSV folder with a header and no row index, as a new run.

    Part files keep the DataFrame's partition order, so a sorted DataFrame reads
    back in order when its part files are read by name.
    """
    run = out.new_run()
    df.write.options(**CSV_OPTIONS).csv(run.path)
    out.commit(run)
    return run


def overwrite_table(df: DataFrame, out: VersionedOutput) -> Run:
    """Replace a table's rows and schema: write a new Parquet run and publish it."""
    run = out.new_run()
    df.write.parquet(run.path)
    out.commit(run)
    return run


# Most rows of a report in one file: about what spreadsheets open.
ROWS_IN_A_FILE = 1_000_000


def write_partner_reports(routed: DataFrame, report_columns: list[str], partners: DataFrame,
                          large: list[str], out: VersionedOutput) -> Run:
    """Write each partner's rows as one CSV file with the report's name, in one job.

    ``routed`` holds the report columns plus ``folder_id`` and ``report_name``; ``partners``
    has these two for every report.  A partner without rows gets a file that holds only the
    header, so the new run holds no stale report for it.  Rows are in Email order.  Reports
    named in ``large`` are written by many tasks, as numbered files with a header each.
    Nothing is published before the caller commits the run.
    """
    spark, run, keys = routed.sparkSession, out.new_run(), list(KEYS)
    spark.dataSource.register(ReportFiles)
    rows = routed.select(*[F.col(f"`{c}`") for c in report_columns], *keys, F.lit(True).alias(HAS_ROW))
    asked = partners.select(*keys).distinct().withColumn(HAS_ROW, F.lit(False))
    order = [*keys, HAS_ROW, "Email"]
    is_large = F.col("report_name").isin(large)
    files = (rows.where(~is_large).unionByName(asked.where(~is_large), allowMissingColumns=True)
             .repartition(*keys).sortWithinPartitions(*order))
    if large:
        files = files.union(rows.where(is_large).repartitionByRange(*keys, "Email").sortWithinPartitions(*order))
    files.write.format(FORMAT).mode("append").save(_uri(spark, run.path))
    return run


def _uri(spark: SparkSession, path: str) -> str:
    """The path with its store, also where it's only named in Spark's settings."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store.makeQualified(hadoop).toUri().toString()
