"""The live master report equals the batch one in any order of arrival, and renews only whom new rows concern."""

import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from cohortlens.operators import surveys as srv
from cohortlens.plans import report_jobs
from cohortlens.plans.inputs import CourseData
from cohortlens.sources.tables import SCHEMAS, read_table
from cohortlens.streaming import live_report
from rowcompare import normalize

STATIC = ["course_config", "progress", "rosters"]
ARRIVING = ["attendance", "survey_answers", "credential_status"]


def rows(df):
    return Counter(normalize(tuple(r)) for r in df.collect())


def expected_lists(spark, data_dir):
    """Sorted distinct texts of each learner, gathered in plain Python."""
    d = CourseData(spark, data_dir)
    sources = [d.sessions.select("email", "label"), srv.concat_answers(d.latest).select("email", "concat_answers"),
               d.table("credential_status").select("email", "credential_status")]
    found = [{} for _ in sources]
    for texts, source in zip(found, sources):
        for email, text in source.collect():
            if text is not None:
                texts.setdefault(email, set()).add(text)
    return Counter((r.group_name, r.user_id, r.email, *(tuple(sorted(t.get(r.email, ()))) for t in found))
                   for r in d.gp.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rows_in_any_order_give_the_batch_report(spark, data_root, folder):
    src, data, state = os.path.join(data_root, folder), tempfile.mkdtemp(prefix="live-"), tempfile.mkdtemp(prefix="state-")
    for name in STATIC:
        read_table(spark, src, name).write.parquet(f"{data}/{name}.parquet")
    for part in (1, 0):  # the table's later half comes first
        for name in ARRIVING:
            duckdb.sql(f"COPY (SELECT * EXCLUDE (n) FROM (SELECT *, row_number() OVER () AS n FROM '{src}/{name}.parquet') "
                       f"WHERE n % 2 = {part}) TO '{data}/{name}-{part}.parquet' (FORMAT parquet)")
        if part:
            for name in ARRIVING:  # batch readers need a table of that name, streams skip it as empty
                spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{data}/{name}.parquet")
        got = live_report.live_master_report(spark, data, stream_dir=state)
    expected = expected_lists(spark, src)
    assert rows(got) == expected and len(expected) > 20
    spark_src = report_jobs.master_report(spark, src)
    full = live_report.live_master_rows(spark, src, stream_dir=state)
    assert full.dtypes == spark_src.dtypes
    assert rows(full) == rows(spark_src)


def test_only_learners_with_new_input_are_renewed(spark, data_root, monkeypatch):
    src, data, state = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="live-"), tempfile.mkdtemp(prefix="state-")
    for name in STATIC + ARRIVING:
        read_table(spark, src, name).write.parquet(f"{data}/{name}.parquet")
    before = live_report.live_master_report(spark, data, stream_dir=state).collect()
    renewed = []
    build = live_report.learner_lists

    def watched(gp, *others):
        renewed.extend(r.email for r in gp.select("email").distinct().collect())
        return build(gp, *others)

    monkeypatch.setattr(live_report, "learner_lists", watched)
    live_report.live_master_report(spark, data, stream_dir=state)
    assert renewed == []
    learner = before[0].email
    signin = (read_table(spark, data, "attendance").where(F.col("workbook") == CourseData(spark, data).course_row["attendance_url"])
              .limit(1).withColumn("email", F.lit(learner)).withColumn("tab", F.lit("TSPS - A session made up for the test")))
    unknown = signin.withColumn("email", F.lit("nobody@example.org"))
    signin.unionByName(unknown).write.parquet(f"{data}/attendance-new.parquet")
    after = live_report.live_master_report(spark, data, stream_dir=state).collect()
    assert renewed == [learner]
    for old, new in zip(sorted(before), sorted(after)):
        assert set(new.sessions) - set(old.sessions) == ({"A session made up for the test"} if old.email == learner else set())
    # A learner who leaves all rosters leaves the report.
    read_table(spark, src, "rosters").where(F.col("email") != learner).write.mode("overwrite").parquet(f"{data}/rosters.parquet")
    left = live_report.live_master_report(spark, data, stream_dir=state).collect()
    assert renewed == [learner] and {r.email for r in before} - {r.email for r in left} == {learner}


def test_submissions_are_not_shuffled_to_count_their_ties(spark, sf001):
    d = CourseData(spark, sf001)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        cells = live_report.master_cells(d.gp, d.sessions, d.latest.localCheckpoint(), d.table("credential_status"), d.course)
        plan = cells._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin [email#" in plan
    assert not [line for line in plan.splitlines() if "SortMergeJoin" in line and "tab_ord#" in line]
