"""Streams give the batch result whatever the arrival order and batching, and a
restart from the checkpoint with no new files changes nothing."""

import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from cohortlens.plans import attendance_jobs, mail_jobs, survey_jobs
from cohortlens.sources.tables import read_table
from cohortlens.streaming import jobs
from cohortlens.streaming.state_table import StateTable
from rowcompare import normalize

STATIC = ["course_config", "course_catalog", "group_config", "progress", "rosters"]


def rows(df):
    return Counter(normalize(tuple(r)) for r in df.collect())


@pytest.fixture(scope="module")
def arriving(spark, data_root):
    """A folder where a table arrives as several files, newest rows first."""
    src = os.path.join(data_root, "sf0.001")
    folder = tempfile.mkdtemp(prefix="arriving-")
    for name in STATIC:
        read_table(spark, src, name).write.parquet(os.path.join(folder, f"{name}.parquet"))

    def land(name, part, n_parts):
        """Write one more file of the table: rows whose hash falls in this part."""
        source = os.path.join(src, f"{name}.parquet")
        target = os.path.join(folder, f"{name}-{part:03d}.parquet")
        duckdb.sql(f"COPY (SELECT * FROM read_parquet('{source}') t "
                   f"WHERE hash(t::VARCHAR) % {n_parts} = {n_parts - 1 - part}) "
                   f"TO '{target}' (FORMAT parquet)")
    return src, folder, land


def test_attendance_count_stream(spark, arriving):
    src, folder, land = arriving
    state = tempfile.mkdtemp(prefix="state-")
    expected = rows(attendance_jobs.attendance_count(spark, src))
    for part in range(3):
        land("attendance", part, 3)
        got = jobs.attendance_count_stream(spark, folder, stream_dir=state)
    assert rows(got) == expected
    again = jobs.attendance_count_stream(spark, folder, stream_dir=state)
    assert rows(again) == expected


def test_latest_submission_stream(spark, arriving):
    src, folder, land = arriving
    state = tempfile.mkdtemp(prefix="state-")
    expected = rows(survey_jobs.latest_submission(spark, src))
    for part in range(3):
        land("survey_answers", part, 3)
        got = jobs.latest_submission_stream(spark, folder, stream_dir=state)
    assert rows(got) == expected
    assert rows(jobs.latest_submission_stream(spark, folder, stream_dir=state)) == expected


def test_export_notification_intake(spark, arriving):
    src, folder, land = arriving
    state = tempfile.mkdtemp(prefix="state-")
    links = mail_jobs.extract_export_links(spark, src)
    expected = rows(mail_jobs.classify_exports(spark, src)
                    .join(links, "message_id")
                    .select("message_id", "subject", "link", "report_type", "report_name",
                            "file_name"))
    for part in range(2):
        land("messages", part, 2)
        got = jobs.export_notification_intake(spark, folder, stream_dir=state)
    assert rows(got) == expected
    assert rows(jobs.export_notification_intake(spark, folder, stream_dir=state)) == expected
    side = spark.read.parquet(os.path.join(state, "course_mismatches"))
    assert side.where(F.col("matches")).count() == 0


def test_intake_of_mail_files_equals_that_of_the_table(spark, data_root):
    src, folder, state = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="mails-"), tempfile.mkdtemp(prefix="state-")
    table = jobs.export_notification_intake(spark, src, stream_dir=tempfile.mkdtemp(prefix="state-"))
    mails = [r for r in read_table(spark, src, "messages").collect() if not r.seen]
    for half in (mails[::2], mails[1::2], []):  # the last run has nothing new
        for mail in half:
            with open(os.path.join(folder, f"{mail.message_id}.eml"), "w", newline="", encoding="utf-8") as file:
                file.write(mail.raw)
        got = jobs.export_notification_intake(spark, src, stream_dir=state, mail_dir=folder)
    assert rows(got) == rows(table) and got.count() > 5


def test_streams_with_one_file_per_micro_batch(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    folder = tempfile.mkdtemp(prefix="batches-")
    for name in STATIC:
        read_table(spark, src, name).write.parquet(os.path.join(folder, f"{name}.parquet"))
    for name in ("attendance", "survey_answers"):
        for part in range(4):
            duckdb.sql(f"COPY (SELECT * FROM read_parquet('{src}/{name}.parquet') t "
                       f"WHERE hash(t::VARCHAR) % 4 = {part}) "
                       f"TO '{folder}/{name}-{part:03d}.parquet' (FORMAT parquet)")
    counts = jobs.attendance_count_stream(spark, folder, stream_dir=tempfile.mkdtemp(),
                                          max_files_per_trigger=1)
    assert rows(counts) == rows(attendance_jobs.attendance_count(spark, src))
    latest = jobs.latest_submission_stream(spark, folder, stream_dir=tempfile.mkdtemp(),
                                           max_files_per_trigger=1)
    assert rows(latest) == rows(survey_jobs.latest_submission(spark, src))


def test_a_batch_rewrites_only_the_buckets_it_touches(spark):
    """Counts by email: one email changes one bucket, and a repeated batch changes nothing."""
    schema = "email string, n long"
    empty = spark.createDataFrame([], schema)
    table = StateTable(spark, tempfile.mkdtemp(prefix="state-"), empty.schema)
    run = table.merger(lambda previous, batch: previous.unionByName(batch).groupBy("email").agg(F.sum("n").alias("n")))
    emails = [None, "", *(f"learner{i}" for i in range(200))]
    run(empty, 0)
    assert table.snapshot().count() == 0
    run(spark.createDataFrame([(e, 1) for e in emails], schema), 1)
    before = table.bucket_paths()
    for _ in range(2):  # the second run is the same batch after a failure
        run(spark.createDataFrame([("learner7", 5)], schema), 2)
        after = table.bucket_paths()
        assert len(before) > 10 and sum(before[k] != after[k] for k in before) == 1
        assert rows(table.snapshot()) == Counter((e, 6 if e == "learner7" else 1) for e in emails)
