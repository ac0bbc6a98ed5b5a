"""Attendance workbooks: session labels, distinct-session counts, marker cells and
per-group summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.rules import ATTENDANCE_MARKER_PREFIX, ATTENDED, SESSION_MONTHS
from cohortlens.functions.text import sheet_time, strip_prefix
from cohortlens.operators.roster import rostered_emails

SESSION_COLUMNS = ["tab_ord", "tab", "label", "first_name", "last_name", "email",
                   "submitted_at"]

# Sketch size for distinct counts: exact up to 2**14 distinct values per group, about
# 0.8% relative standard error beyond.
THETA_LG_NOMINAL_ENTRIES = 14


def attendance_sessions(attendance: DataFrame, attendance_url: str, prefix: str) -> DataFrame:
    """The course's sign-ins, each with the session label taken from its tab title.

    The workbook filter is a literal, so it reaches the Parquet scan.
    """
    return (attendance.where(F.col("workbook") == F.lit(attendance_url))
            .withColumn("label", strip_prefix("tab", prefix))
            .select(*SESSION_COLUMNS))


def attended_pairs(sessions: DataFrame) -> DataFrame:
    """Distinct (email, label) pairs with a non-NULL email.

    Partial aggregation removes repeat sign-ins before the shuffle, so a person who
    signs in very often costs one row per session.
    """
    return sessions.where(F.col("email").isNotNull()).select("email", "label").distinct()


def session_order(sessions: DataFrame) -> DataFrame:
    """Each label with the least tab_ord of its sign-ins (its column position)."""
    return sessions.groupBy("label").agg(F.min("tab_ord").alias("first_tab_ord"))


def attendance_count(sessions: DataFrame) -> DataFrame:
    """Distinct sessions per email, over every sign-in with an email."""
    return (attended_pairs(sessions).groupBy("email")
            .agg(F.count(F.lit(1)).alias("attendance_count")))


def rostered_pairs(sessions: DataFrame, gp: DataFrame) -> DataFrame:
    """Attended (email, label) pairs of rostered learners only."""
    return attended_pairs(sessions).join(rostered_emails(gp), "email", "left_semi")


def attendance_markers(sessions: DataFrame, gp: DataFrame) -> DataFrame:
    """Marker cells of the master report in long form."""
    return rostered_pairs(sessions, gp).select(
        "email",
        F.concat(F.lit(ATTENDANCE_MARKER_PREFIX), F.col("label")).alias("column_name"),
        F.lit(ATTENDED).alias("value"))


def add_attendance(gp: DataFrame, counts: DataFrame) -> DataFrame:
    """Attach the distinct-session count to each learner-by-group row; 0 if none."""
    return (gp.select("group_name", "user_id", "email")
            .join(counts, "email", "left")
            .select("group_name", "user_id", "email",
                    F.coalesce(F.col("attendance_count"), F.lit(0)).cast("bigint")
                    .alias("attendance_count")))


def attendance_report(gp: DataFrame, sessions: DataFrame) -> DataFrame:
    """Count and attended labels for each learner-by-group row.

    Labels are ordered by their column position (least tab_ord), then label.  The
    per-email lists are built from distinct pairs, so their size is bounded by the
    number of sessions.
    """
    ordered = rostered_pairs(sessions, gp).join(session_order(sessions), "label")
    per_email = ordered.groupBy("email").agg(
        F.sort_array(F.collect_list(F.struct("first_tab_ord", "label"))).alias("s"))
    labels = F.coalesce(F.transform("s", lambda x: x["label"]),
                        F.array().cast("array<string>"))
    return (gp.select("group_name", "user_id", "email")
            .join(per_email, "email", "left")
            .select("group_name", "user_id", "email",
                    F.size(labels).cast("bigint").alias("attendance_count"),
                    labels.alias("sessions")))


def session_labels(sessions: DataFrame, gp: DataFrame) -> DataFrame:
    """Labels that become marker columns, in column order, with rostered attendees.

    The window runs over one row per session label, so it stays tiny.
    """
    attended = (rostered_pairs(sessions, gp).groupBy("label")
                .agg(F.count(F.lit(1)).alias("learners")))
    labels = attended.join(session_order(sessions), "label")
    w = Window.orderBy("first_tab_ord", "label")
    return labels.select(
        "label",
        F.concat(F.lit(ATTENDANCE_MARKER_PREFIX), F.col("label")).alias("column_name"),
        F.col("first_tab_ord").cast("int").alias("first_tab_ord"),
        F.row_number().over(w).cast("int").alias("position"),
        F.col("learners").cast("bigint").alias("learners"))


def session_attendance_by_group(sessions: DataFrame, gp: DataFrame) -> DataFrame:
    """Distinct rostered learners of each group attending each session."""
    members = gp.select("group_name", "email").distinct()
    return (members.join(attended_pairs(sessions), "email")
            .groupBy("group_name", "label").agg(F.count(F.lit(1)).alias("learners")))


def unrostered_attendees(sessions: DataFrame, gp: DataFrame) -> DataFrame:
    """Sign-in emails that match no rostered learner, with sessions and sign-ins."""
    signed = sessions.where(F.col("email").isNotNull())
    return (signed.join(rostered_emails(gp), "email", "left_anti")
            .groupBy("email").agg(F.count_distinct("label").alias("sessions"),
                                  F.count(F.lit(1)).alias("rows")))


def approx_session_reach(sessions: DataFrame) -> DataFrame:
    """Approximate distinct people per session from mergeable theta sketches.

    Exact below 16,384 distinct emails per session; the sketch is merged map-side, so
    a very large session never sends its emails through one task.
    """
    return (sessions.where(F.col("email").isNotNull())
            .groupBy("label")
            .agg(F.theta_sketch_agg(F.concat(F.lit("="), "email"), THETA_LG_NOMINAL_ENTRIES).alias("sk"))
            .select("label", F.theta_sketch_estimate("sk").cast("double").alias("reach")))


def late_signins(sessions: DataFrame) -> DataFrame:
    """Per session label ending in a month and day ("Sept 14", "Drop-in Oct 30"): sign-ins
    with a readable time, how many fall on a later day than the session, and the most days
    late.  The session's year is the sign-in's, unless they are within a month of each
    other across the turn of the year."""
    months = F.create_map(*[x for k, v in SESSION_MONTHS.items() for x in (F.lit(k), F.lit(v))])
    signed = sheet_time("submitted_at")
    month = F.element_at(months, F.regexp_extract("label", r"([A-Za-z]+) (\d{1,2})\z", 1))
    day = F.regexp_extract("label", r"([A-Za-z]+) (\d{1,2})\z", 2).try_cast("int")
    session_day = F.try_make_timestamp_ntz(F.year(signed), month, day, F.lit(0), F.lit(0),
                                           F.lit(0)).cast("date")
    ahead = F.datediff(session_day, signed.cast("date"))
    session_day = F.add_months(session_day, F.when(ahead > 335, -12).when(ahead < -335, 12).otherwise(0))
    rows = (sessions.select("label", signed.cast("date").alias("signed_day"),
                            session_day.alias("session_day"))
            .where(F.col("signed_day").isNotNull() & F.col("session_day").isNotNull()))
    late_days = F.datediff("signed_day", "session_day")
    return rows.groupBy("label").agg(
        F.count(F.lit(1)).alias("sign_ins"),
        F.count_if(late_days > 0).alias("late"),
        F.coalesce(F.max(F.when(late_days > 0, late_days)), F.lit(0)).alias("max_days_late"))
