"""Completion risk ranks learners about as well as their activity does, and never reads the course's own completion."""

import os
import tempfile

from pyspark.sql import functions as F

from cohortlens.operators import risk
from cohortlens.plans import activity_jobs
from cohortlens.sources.tables import read_table

TABLES = ["course_config", "progress", "attendance", "survey_answers"]


def share_in_order(rows):
    """Of all pairs of a learner below half and one not below, those where the first has the higher value."""
    below, above = [v for v, pct in rows if pct < 50], [v for v, pct in rows if pct >= 50]
    return sum((a > b) + (a == b) / 2 for a in below for b in above) / (len(below) * len(above))


def test_risk_ranks_learners_by_what_other_courses_show(spark, data_root):
    src, course = os.path.join(data_root, "sf0.01"), "Ethics Cohort 2024"
    found = activity_jobs.completion_risk(spark, src, course)
    rows = found.collect()
    known = {r.user_id: r.pct_completed for r in read_table(spark, src, "progress")
             .where(F.col("export_file") == f"Progress Report_{course}.csv").collect()}
    assert len(rows) == len(known) and all(0 <= r.risk <= 1 for r in rows)
    rated = [(r, known[r.user_id]) for r in rows if known[r.user_id] is not None]
    by_risk = share_in_order([(r.risk, pct) for r, pct in rated])
    by_activity = share_in_order([(-r.sessions - r.modules, pct) for r, pct in rated])
    assert by_risk >= by_activity - 0.03 and by_risk > 0.6

    changed = tempfile.mkdtemp(prefix="risk-")
    for name in TABLES:
        table = read_table(spark, src, name)
        if name == "progress":
            own = F.lower("export_file") == f"Progress Report_{course}.csv".lower()
            table = table.withColumn("pct_completed", F.when(own, 100 - F.col("pct_completed")).otherwise(F.col("pct_completed")))
        table.coalesce(1).write.parquet(f"{changed}/{name}.parquet")
    again = {r.user_id: r.risk for r in activity_jobs.completion_risk(spark, changed, course).collect()}
    assert all(abs(again[r.user_id] - r.risk) < 1e-6 for r in rows)


def test_risk_without_examples_or_with_one_outcome(spark):
    schema = "user_id long, email string, pct_completed double, sessions long, modules long"
    own = spark.createDataFrame([(1, "a@x", 10.0, 0, 0), (2, None, None, 3, 1)], schema)
    assert [r.risk for r in risk.completion_risk(own, []).collect()] == [0.5, 0.5]
    for pct in (None, 10.0, 90.0):
        other = spark.createDataFrame([(k, "b@x", pct, k, 0) for k in range(5)], schema)
        found = [r.risk for r in risk.completion_risk(own, [other]).collect()]
        assert all(0 <= r <= 1 for r in found) and (pct is None or all((r > 0.5) == (pct < 50) for r in found))
    assert risk.completion_risk(own.where("false"), [own]).collect() == []
