"""How likely learners are to stay below half of a course, learned from other courses."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators import attendance as att

HALF = 50
SIGNS = ("sessions", "modules")
UNKNOWN_RISK = 0.5


def learner_activity(progress_rows: DataFrame, sessions: DataFrame, latest: DataFrame) -> DataFrame:
    """Each progress row with the sessions its email attended and the survey modules it answered."""
    attended = att.attendance_count(sessions).withColumnRenamed("attendance_count", "sessions")
    answered = latest.select("email", "module").distinct().groupBy("email").agg(F.count(F.lit(1)).alias("modules"))
    rows = progress_rows.select("user_id", "email", "pct_completed").join(attended, "email", "left").join(answered, "email", "left")
    return rows.select("user_id", "email", "pct_completed", *[F.coalesce(sign, F.lit(0)).cast("bigint").alias(sign) for sign in SIGNS])


def _relative(activity: DataFrame) -> DataFrame:
    """Add each sign as a multiple of its mean in the course, so that courses of any length and progress compare."""
    means = activity.agg(*[F.avg(sign).alias(sign) for sign in SIGNS]).first()
    return activity.withColumns({f"{sign}_x": F.col(sign) / F.lit(means[sign]) if means[sign] else F.lit(0.0) for sign in SIGNS})


def completion_risk(activity: DataFrame, others: Iterable[DataFrame]) -> DataFrame:
    """Add ``risk``, the estimated probability of staying below half of the course.

    A logistic regression on the activity in other courses; the course's own completion is
    never read.  Where no other course has known completions, every risk is a half.
    """
    examples, columns = None, [f"{sign}_x" for sign in SIGNS]
    for other in others:
        part = (_relative(other).where(F.col("pct_completed").isNotNull())
                .select(*columns, (F.col("pct_completed") < HALF).cast("double").alias("label")))
        examples = part if examples is None else examples.unionByName(part)
    rows, risk = _relative(activity), F.lit(UNKNOWN_RISK)
    if examples is not None and not examples.isEmpty():
        model = LogisticRegression(regParam=0.01).fit(VectorAssembler(inputCols=columns, outputCol="features").transform(examples))
        total = F.lit(float(model.intercept))
        for column, weight in zip(columns, model.coefficients):
            total = total + F.col(column) * float(weight)
        risk = 1 / (1 + F.exp(-total))
    return rows.select("user_id", "email", *SIGNS, risk.alias("risk"))
