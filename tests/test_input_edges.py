"""Inputs at the edges: folders instead of files, odd times, raw mail, blank emails and many ties."""

import pytest
from pyspark.sql import functions as F

from cohortlens.functions.text import sheet_time
from cohortlens.operators import attendance as att
from cohortlens.operators import mail, report
from cohortlens.plans import attendance_jobs, survey_jobs
from cohortlens.sources.csv_exports import header_of
from cohortlens.sources.tables import read_table
from cohortlens.streaming import jobs


def test_streams_read_tables_stored_as_folders(spark, sf001, tmp_path):
    for name in ("course_config", "attendance", "survey_answers"):
        read_table(spark, sf001, name).repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for stream, batch in ((jobs.attendance_count_stream, attendance_jobs.attendance_count),
                          (jobs.latest_submission_stream, survey_jobs.latest_submission)):
        expected = batch(spark, sf001)
        found = stream(spark, str(tmp_path), stream_dir=f"{tmp_path}/{stream.__name__}").select(expected.columns)
        assert expected.count() == found.count() > 0 and expected.exceptAll(found).isEmpty()


def test_a_time_with_a_line_feed_is_not_a_time(spark):
    rows = spark.createDataFrame([("9/14/2024 18:02:11",), ("9/14/2024 18:02:11\n",)], "t string")
    assert [r[0] is None for r in rows.select(sheet_time("t")).collect()] == [False, True]


def test_mail_without_transfer_encoding_is_taken_as_it_is(spark):
    # A made-up mail.
    raw = "Subject: x\r\nContent-Type: text/plain; charset=utf-8\r\nContent-Transfer-Encoding: 8bit\r\n\r\ncaf\u00e9 \u2019"
    parts = mail.message_text_parts(spark.createDataFrame([(1, raw)], "message_id long, raw string")).collect()
    assert [p.text for p in parts] == ["caf\u00e9 \u2019"]


def test_blank_emails_count_in_the_reach(spark):
    rows = spark.createDataFrame([("", "s"), ("a", "s"), ("a", "s")], "email string, label string")
    assert att.approx_session_reach(rows).first().reach == 2


def test_late_signins_around_the_new_year_and_in_full_months(spark):
    rows = spark.createDataFrame([("Dec 30", "1/2/2025 9:00:00"), ("June 4", "6/4/2024 9:00:00"), ("Jan 2", "12/31/2024 9:00:00")],
                                 "label string, submitted_at string")
    assert {(r.label, r.late, r.max_days_late) for r in att.late_signins(rows).collect()} == {
        ("Dec 30", 1, 3), ("June 4", 0, 0), ("Jan 2", 0, 0)}


def test_a_header_keeps_questions_with_line_breaks(spark, tmp_path):
    path = tmp_path / "1_tab.csv"
    path.write_text('email,"What, in\na ""word""?",Next\nx,y,z\n')
    assert header_of(spark, str(path)) == ["email", 'What, in\na "word"?', "Next"]


def latest_rows(spark, ties: int, modules: int):
    return spark.range(ties * modules).select(
        F.lit("a").alias("email"), (F.col("id") % modules).cast("int").alias("tab_ord"),
        F.concat(F.lit("M"), F.col("id") % modules).alias("module"), F.lit("t").alias("submitted_at"),
        F.lit("tab").alias("tab"), F.lit(None).cast("timestamp_ntz").alias("ts"),
        F.concat(F.lit("k"), "id").alias("token"), F.lit("f").alias("first_name"), F.lit("l").alias("last_name"),
        F.array(F.struct(F.lit("Q").alias("question"), F.concat(F.lit("a"), F.col("id") % 2).alias("answer"))).alias("answers"))


def test_many_ties_stay_in_one_row(spark):
    gp = spark.createDataFrame([("a", "G", 1, "f", "l", "c", "s", 1.0)],
                               "email string, group_name string, user_id long, first_name string, last_name string, "
                               "company string, last_sign_in string, pct_completed double")
    sessions = spark.createDataFrame([], "email string, label string, tab_ord int")
    creds = spark.createDataFrame([], "email string, credential_status string, notes string")
    layout = report.MasterLayout([], [report.ModuleLayout(k, f"M{k}", ["Q"], False) for k in range(8)], False)
    latest = latest_rows(spark, 300, 8)
    rows = report.build_master(gp, sessions, latest, creds, layout).collect()
    assert len(rows) == 1 and rows[0]["M0_Q"] == "a0" and rows[0]["M0_Submitted At"] == "t"
    counts = report.master_row_counts(gp, latest_rows(spark, 300, 7), creds).first()
    assert counts.tied_product == 300 ** 7
    with pytest.raises(Exception, match="more combinations .*a"):
        report.master_row_counts(gp, latest, creds).collect()
