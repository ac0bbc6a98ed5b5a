"""Streaming jobs: attendance counts, latest submissions and export intake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens import DEFAULT_COURSE, DEFAULT_PLATFORM, DEFAULT_SESSION_PREFIX
from cohortlens.functions.text import remove_line_breaks
from cohortlens.operators import attendance as att
from cohortlens.operators import config as cfg
from cohortlens.operators import mail
from cohortlens.operators import surveys as srv
from cohortlens.session import job_dir
from cohortlens.sources.mail_files import read_mail_stream
from cohortlens.sources.tables import read_stream, read_table
from cohortlens.streaming.state_table import BUCKETS, StateTable

COUNT_SCHEMA = T.StructType([T.StructField("email", T.StringType()),
                             T.StructField("attendance_count", T.LongType())])


def run_available(writer, checkpoint: str) -> None:
    """Process every file that has arrived, then stop (a restart resumes here)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def merge_latest(previous: DataFrame, batch: DataFrame) -> DataFrame:
    """Latest submissions after a batch: only the (email, tab) pairs in it are ranked again."""
    keys = ["email", "tab_ord"]
    batch = batch.select(*srv.LATEST_COLUMNS)
    touched = batch.select(*keys).distinct()
    kept = previous.join(touched, keys, "left_anti")
    candidates = previous.join(touched, keys, "left_semi").unionByName(batch)
    return kept.unionByName(srv.keep_latest(candidates))


def attendance_count_stream(spark: SparkSession, data_dir: str, course: str = DEFAULT_COURSE,
                            prefix: str = DEFAULT_SESSION_PREFIX,
                            stream_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct-session counts per email, kept current as sign-ins arrive.

    The stream's state store remembers every (email, label) pair seen, so a repeated
    sign-in is dropped however late it arrives; each micro-batch adds its new pairs
    to the counts table.
    """
    course_row = cfg.require_course(read_table(spark, data_dir, "course_config"), course)
    base = stream_dir or job_dir(
        spark, "attendance_count_stream", data_dir, course, prefix, f"{BUCKETS} buckets")
    table = StateTable(spark, f"{base}/table", COUNT_SCHEMA)
    signins = read_stream(spark, data_dir, "attendance", max_files_per_trigger)
    new_pairs = (att.attendance_sessions(signins, course_row["attendance_url"], prefix)
                 .where(F.col("email").isNotNull())
                 .select("email", "label").dropDuplicates(["email", "label"]))

    def merge(previous: DataFrame, batch: DataFrame) -> DataFrame:
        added = batch.groupBy("email").agg(F.count(F.lit(1)).alias("n"))
        return (previous.join(added, "email", "full")
                .select("email", (F.coalesce("attendance_count", F.lit(0))
                                  + F.coalesce("n", F.lit(0))).cast("bigint")
                        .alias("attendance_count")))

    run_available(new_pairs.writeStream.outputMode("append").foreachBatch(table.merger(merge)),
                  f"{base}/checkpoint")
    return table.snapshot()


def latest_submission_stream(spark: SparkSession, data_dir: str, course: str = DEFAULT_COURSE,
                             stream_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Each email's latest submission per tab, kept current as submissions arrive.

    Each micro-batch re-ranks only the (email, tab) pairs it touches, together with
    their current rows; a row older than the current latest never replaces it, and
    ties and duplicates are kept.
    """
    course_row = cfg.require_course(read_table(spark, data_dir, "course_config"), course)
    base = stream_dir or job_dir(
        spark, "latest_submission_stream", data_dir, course, f"{BUCKETS} buckets")
    rows = srv.module_submissions(
        srv.course_surveys(read_stream(spark, data_dir, "survey_answers", max_files_per_trigger),
                           course_row["answers_url"]))
    schema = rows.select(*srv.LATEST_COLUMNS).schema
    table = StateTable(spark, f"{base}/table", schema)
    run_available(rows.writeStream.outputMode("append").foreachBatch(table.merger(merge_latest)),
                  f"{base}/checkpoint")
    return table.snapshot()


def export_notification_intake(spark: SparkSession, data_dir: str, course: str = DEFAULT_COURSE,
                               platform: str = DEFAULT_PLATFORM,
                               stream_dir: str | None = None,
                               max_files_per_trigger: int | None = None,
                               mail_dir: str | None = None) -> DataFrame:
    """Emit each qualifying export notice once, with its link and target file name.

    Messages come from the table ``messages``, or from ``.eml`` files in ``mail_dir``.

    Every step is per message (filter, MIME split, link search, subject rules), so
    the stream keeps no state beyond its checkpoint; the file sink's log makes the
    manifest exactly-once across restarts.  Survey exports naming another course go
    to a side table.
    """
    base = stream_dir or job_dir(spark, "export_notification_intake", mail_dir or data_dir, course, platform)
    messages = (read_mail_stream(spark, mail_dir, max_files_per_trigger) if mail_dir
                else read_stream(spark, data_dir, "messages", max_files_per_trigger))
    wanted = messages.where(mail.is_export_message(platform))
    texts = mail.message_texts(wanted, carry=("subject",))
    manifest = (texts.withColumn("link", F.explode(mail.links_in_texts()))
                .select("message_id", remove_line_breaks("subject").alias("subject"), "link",
                        *mail.classify_columns(course).values()))
    run_available(manifest.writeStream.format("parquet").outputMode("append")
                   .option("path", f"{base}/manifest"), f"{base}/checkpoint_manifest")
    mismatches = (mail.validate_export_course(wanted.select("message_id", "subject"), course)
                  .where(~F.col("matches")))
    run_available(mismatches.writeStream.format("parquet").outputMode("append")
                   .option("path", f"{base}/course_mismatches"), f"{base}/checkpoint_mismatches")
    return spark.read.schema(manifest.schema).parquet(f"{base}/manifest")
