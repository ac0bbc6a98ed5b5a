"""Submissions that tie stay whole in the master report.  All people and answers are made up."""

import re

from pyspark.sql import functions as F

from cohortlens.operators import report, surveys

ANSWERS = "array<struct<question string, answer string>>"


def latest_of(spark, rows):
    """Rows of (email, submitted_at, token, answers) of one module, as the latest submissions."""
    table = spark.createDataFrame([(e, t, k, [("Why", a), ("What", b)]) for e, t, k, a, b in rows],
                                  f"email string, submitted_at string, token string, answers {ANSWERS}")
    return table.select("email", F.lit(1).alias("tab_ord"), F.lit("W1 - Values").alias("tab"), F.lit("Values").alias("module"),
                        "submitted_at", "token", F.lit(None).cast("string").alias("first_name"),
                        F.lit(None).cast("string").alias("last_name"), "answers",
                        surveys.sheet_time("submitted_at").alias("ts"))


def report_rows(spark, latest):
    learners = latest.select("email").distinct()
    layout = report.MasterLayout(["x"], [report.ModuleLayout(1, "Values", ["Why", "What"], False)], False)
    display = {}
    rows = report.add_survey_answers(learners, report.survey_answer_sets(latest, learners, layout), layout, display)
    return rows.select("email", *[column.alias(name.split("_")[1]) for name, column in display.items()])


def test_answers_can_be_traced_to_their_submission(spark):
    time = "9/14/2024 18:02:11"
    rows = [("a@example.org", time, "t1", "z first", "1"), ("a@example.org", time, "t2", "a second", None),
            ("a@example.org", time, "t3", None, "3\nof 3"), ("a@example.org", "9/13/2024 18:02:11", "t0", "old", "old"),
            ("b@example.org", time, "t4", "alone", "x")]
    found = {r.email: r for r in report_rows(spark, surveys.keep_latest(latest_of(spark, rows), count_ties=True)).collect()}
    a = found["a@example.org"]
    assert (a.Why, a.What, a["Submitted At"]) == ("(1) z first\n(2) a second", "(1) 1\n(3) 3\nof 3", time)
    assert found["b@example.org"].Why == "alone"


def test_a_shared_mailbox_with_a_million_unreadable_times(spark):
    n = 1_000_000
    many = spark.range(n, numPartitions=8).select(
        F.lit("desk@example.org").alias("email"), F.lit("unreadable").alias("submitted_at"), F.col("id").cast("string").alias("token"),
        F.array(*[F.struct(F.lit(q).alias("question"), F.concat(F.lit(q), F.col("id").cast("string")).alias("answer")) for q in ("Why", "What")]).alias("answers"))
    latest = many.select("email", F.lit(1).alias("tab_ord"), F.lit("W1 - Values").alias("tab"), F.lit("Values").alias("module"),
                         "submitted_at", "token", F.lit(None).cast("string").alias("first_name"),
                         F.lit(None).cast("string").alias("last_name"), "answers", F.lit(None).cast("timestamp_ntz").alias("ts"))
    rows = report_rows(spark, surveys.keep_latest(latest, count_ties=True)).persist()
    counted = rows.select(F.size(F.split("Why", "\n")).alias("n")).agg(F.sum("n"), F.max("n"), F.count("n")).first()
    assert counted[0] == n and counted[1] < 2 * report.TIES_IN_A_ROW and counted[2] == n // report.TIES_IN_A_ROW
    one = rows.first()
    assert re.sub("Why", "", one.Why) == re.sub("What", "", one.What)
    rows.unpersist()
