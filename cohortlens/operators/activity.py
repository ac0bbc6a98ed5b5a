"""Activity of learners across the platform, sessions and surveys: who has gone silent,
and whose activity is lost to a mistyped email."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.text import platform_time, sheet_time, trim_unicode
from cohortlens.operators.attendance import attendance_count
from cohortlens.operators.roster import rostered_emails
from cohortlens.operators.surveys import module_submissions


def learner_follow_up(gp: DataFrame, sessions: DataFrame, surveys: DataFrame) -> DataFrame:
    """When each learner was last active, and the days from then to the progress export.

    ``gp`` also holds the export's ``file_modified_at``.  Sign-ins and submissions shrink
    to one time per email before they are joined.  Unreadable times are ignored.
    """
    signed = sessions.groupBy("email").agg(F.max(sheet_time("submitted_at")).alias("last_session"))
    answered = module_submissions(surveys).groupBy("email").agg(F.max("ts").alias("last_survey"))
    silent = F.datediff(F.col("file_modified_at").cast("date"), F.col("last_active").cast("date"))
    return (gp.withColumn("last_platform", platform_time("last_sign_in"))
            .join(signed, "email", "left").join(answered, "email", "left")
            .withColumn("last_active", F.greatest("last_platform", "last_session", "last_survey"))
            .select("group_name", "user_id", "email", "last_platform", "last_session",
                    "last_survey", "last_active",
                    F.when(silent < 0, 0).otherwise(silent).alias("days_silent")))


def _with_spellings(emails: DataFrame, name: str) -> DataFrame:
    """Each email's compared form, and a hash of that form and of every form that lacks one
    of its characters."""
    form = F.lower(trim_unicode(F.col(name)))
    shorter = F.transform(F.sequence(F.lit(0), F.length("form")), lambda i: F.xxhash64(F.concat(
        F.substr("form", F.lit(1), i), F.substr("form", i + 2))))
    return (emails.withColumn("form", form)
            .select(name, F.col("form").alias(f"{name}_form"),
                    F.explode(F.array_distinct(shorter)).alias("spelling")))


def mistyped_email_activity(gp: DataFrame, sessions: DataFrame, surveys: DataFrame) -> DataFrame:
    """Sign-ins and submissions under emails that no learner has, with the learners whose
    email is the same but for case, outer blanks and at most one character.

    Two texts that differ by one character become equal when it is taken out, so emails
    meet in an equality join on their forms with one character less.  Few emails share such
    a form, however common their domain is, and ``levenshtein`` confirms each pair.
    """
    learners = rostered_emails(gp)
    none = F.lit(0).cast("bigint")
    activity = (attendance_count(sessions)
                .select("email", F.col("attendance_count").alias("sessions"), none.alias("submissions"))
                .unionByName(module_submissions(surveys).groupBy("email").agg(
                    none.alias("sessions"), F.count(F.lit(1)).alias("submissions")))
                .groupBy("email").agg(F.sum("sessions").alias("sessions"),
                                      F.sum("submissions").alias("submissions"))
                .join(learners, "email", "left_anti")
                .withColumnRenamed("email", "typed_email"))
    typed = _with_spellings(activity.select("typed_email"), "typed_email")
    known = _with_spellings(learners.withColumnRenamed("email", "learner_email"), "learner_email")
    edits = F.levenshtein("typed_email_form", "learner_email_form")
    pairs = (typed.join(known, "spelling").withColumn("edits", edits).where(F.col("edits") <= 1)
             .select("typed_email", "learner_email", "edits").distinct())
    return pairs.join(activity, "typed_email").select(
        "typed_email", "learner_email", "edits", "sessions", "submissions")
