"""Group rosters and the progress export: membership, export choice and the
learner-by-group table every report starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP_PROGRESS_COLUMNS = ["group_name", "user_id", "email", "first_name", "last_name",
                          "company", "last_sign_in", "pct_completed"]


def roster_group_name(file_name_col: str = "file_name"):
    """Group named by a roster export file: drop a final ``.csv``, keep the text after
    the last ``_`` (``Group_Progress Report_Team_Blue.csv`` names ``Blue``)."""
    return F.substring_index(F.regexp_replace(F.col(file_name_col), r"\.csv\z", ""), "_", -1)


def named_roster_rows(rosters: DataFrame) -> DataFrame:
    """Roster rows of group exports (files starting with ``Group``), with group_name."""
    return (rosters.where(F.col("file_name").startswith("Group"))
            .withColumn("group_name", roster_group_name()))


def roster_membership(rosters: DataFrame) -> DataFrame:
    """Distinct (group_name, email) pairs of the group exports, with how many roster
    rows gave each pair.  Rows without an email are dropped; emails stay verbatim."""
    return (named_roster_rows(rosters).where(F.col("email").isNotNull())
            .groupBy("group_name", "email").agg(F.count(F.lit(1)).alias("copies")))


def progress_export_candidates(progress: DataFrame, course: str) -> DataFrame:
    """Progress export files whose name matches the course, ignoring case."""
    target = F.lower(F.lit(f"Progress Report_{course}.csv"))
    return (progress.where(F.lower(F.col("export_file")) == target)
            .groupBy("export_file").agg(F.max("file_modified_at").alias("file_modified_at")))


def ranked_progress_exports(progress: DataFrame, course: str) -> list[str]:
    """Names of the matching export files, newest first (ties: greatest name first).

    Only the list of matching files (one row per export file) reaches the driver.
    """
    files = progress_export_candidates(progress, course).collect()
    if not files:
        raise ValueError(f"no progress export matches course {course!r}")
    files.sort(key=lambda r: (r["file_modified_at"] is not None, r["file_modified_at"],
                              r["export_file"]), reverse=True)
    return [r["export_file"] for r in files]


def progress_export_select(progress: DataFrame, course: str) -> DataFrame:
    """All rows of the course's chosen progress export, verbatim.

    The chosen file name becomes a literal filter, pushed into the Parquet scan.
    """
    return progress.where(F.col("export_file") == F.lit(ranked_progress_exports(progress, course)[0]))


def group_progress(progress_rows: DataFrame, membership: DataFrame,
                   extra: tuple[str, ...] = ()) -> DataFrame:
    """One progress row per rostered learner and group, tagged with the group.

    Exact email match; a learner in k groups gives k rows, repeated roster rows add
    nothing, and NULL emails never match.  Both sides shuffle on email, which is
    close to unique, so no task gets a hot key.  ``extra`` names more columns of the
    export to keep.
    """
    members = membership.select("group_name", "email").where(F.col("email").isNotNull())
    return (progress_rows.where(F.col("email").isNotNull())
            .join(members, "email", "inner")
            .select(*GROUP_PROGRESS_COLUMNS, *extra))


def rostered_emails(gp: DataFrame) -> DataFrame:
    """Distinct emails of the learner-by-group table."""
    return gp.select("email").distinct()


def unmatched_roster_emails(membership: DataFrame, progress_rows: DataFrame) -> DataFrame:
    """Roster pairs whose email has no row in the chosen progress export."""
    return (membership.select("group_name", "email")
            .join(progress_rows.select("email"), "email", "left_anti")
            .select("group_name", "email"))


def unreported_learners(progress_rows: DataFrame, rosters: DataFrame, gp: DataFrame) -> DataFrame:
    """Learners of the course who are missing from a group's report that lists them, or from all.

    Groups list people by user id, but the report matches emails.  So a learner whose email
    differs from the group's, or is missing there, drops out; ``roster_emails`` shows what the
    group has.  A learner in no report whom no group lists has no ``group_name``.
    """
    learners = progress_rows.select("user_id", "email").distinct()
    listed = (named_roster_rows(rosters).groupBy("user_id", "group_name")
              .agg(F.sort_array(F.collect_set("email")).alias("roster_emails")))
    reported = gp.select(F.col("user_id").alias("_user"), F.col("group_name").alias("_group")).distinct()
    same_group = F.col("group_name").isNull() | (F.col("group_name") == F.col("_group"))
    return (learners.join(listed, "user_id", "left")
            .join(reported, (F.col("user_id") == F.col("_user")) & same_group, "left_anti")
            .select("user_id", "email", "group_name", F.coalesce("roster_emails", F.array().cast("array<string>")).alias("roster_emails")))


def roster_group_sizes(rosters: DataFrame, progress_rows: DataFrame) -> DataFrame:
    """Per roster group: raw rows, rows without email, distinct members, and members
    found in the progress export."""
    named = named_roster_rows(rosters)
    sizes = named.groupBy("group_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("email").isNull()).alias("null_emails"),
        F.count_distinct("email").alias("members"))
    matched = (named.where(F.col("email").isNotNull()).select("group_name", "email").distinct()
               .join(progress_rows.select("email").distinct(), "email", "left_semi")
               .groupBy("group_name").agg(F.count(F.lit(1)).alias("with_progress")))
    return (sizes.join(matched, "group_name", "left")
            .select("group_name", "rows", "null_emails", "members",
                    F.coalesce(F.col("with_progress"), F.lit(0)).alias("with_progress")))


def multi_group_learners(gp: DataFrame) -> DataFrame:
    """Learners in two or more groups, with the sorted group names."""
    return (gp.select("email", "group_name").distinct()
            .groupBy("email").agg(F.sort_array(F.collect_list("group_name")).alias("groups"))
            .withColumn("n", F.size("groups").cast("bigint"))
            .where(F.col("n") >= 2))


def group_completion_summary(gp: DataFrame) -> DataFrame:
    """Per group: learners, learners with a completion figure, mean completion,
    completed learners and learners who never signed in."""
    pct = F.col("pct_completed")
    sign_in = F.col("last_sign_in")
    return gp.groupBy("group_name").agg(
        F.count(F.lit(1)).alias("learners"),
        F.count(pct).alias("with_pct"),
        F.avg(pct).alias("mean_pct"),
        F.count_if(pct == 100).alias("completed"),
        F.count_if(sign_in.isNull() | (sign_in == "")).alias("never_signed_in"))


def progress_since_last_export(progress: DataFrame, membership: DataFrame,
                               course: str) -> DataFrame:
    """Each learner-by-group row with the completion figure that the same user had in the
    course's previous export, and the gain since.

    ``joined`` marks users whom the previous export doesn't hold; without a previous
    export that is everyone.
    """
    current, *earlier = ranked_progress_exports(progress, course)
    before = progress.where(F.col("export_file") == F.lit(earlier[0]) if earlier else F.lit(False))
    before = before.groupBy("user_id").agg(F.max("pct_completed").alias("previous_pct"),
                                           F.lit(False).alias("_new"))
    gp = group_progress(progress.where(F.col("export_file") == F.lit(current)), membership)
    return gp.join(before, "user_id", "left").select(
        "group_name", "user_id", "email", "pct_completed", "previous_pct",
        (F.col("pct_completed") - F.col("previous_pct")).alias("gained"),
        F.coalesce("_new", F.lit(True)).alias("joined"))
