"""Partner groups: route rostered learners to partner reports and summarise them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.text import title_case
from cohortlens.operators.config import report_name


def titled_partners(partners: DataFrame) -> DataFrame:
    """Partner rows with the title-cased group name their rows are routed by."""
    return partners.withColumn("title", title_case("group_name"))


def route_partner_rows(partners: DataFrame, gp: DataFrame) -> DataFrame:
    """Pair each partner row with the learner rows of the group named by the title-cased
    partner name.  Only the partner side is title-cased.

    The partner table is configuration-sized, so Spark broadcasts it by its bytes and learner
    rows stay in place; a larger one is joined by a shuffle whose hot groups are split.
    """
    p = titled_partners(partners).select(
        F.col("group_name").alias("partner_group"), "folder_id", F.col("title").alias("group_name"))
    return (gp.select("group_name", "user_id", "email").join(p, "group_name")
            .select("partner_group", "folder_id", "group_name", "user_id", "email"))


def partner_report_diff(routes: DataFrame, published: DataFrame, course: str) -> DataFrame:
    """Learners whom each partner's report gains or loses against the course's latest
    published run.

    Both sides meet in one aggregate over (report, email), combined before its shuffle, so
    a report that holds a third of all learners is no hot key.
    """
    runs = published.where(F.col("course") == F.lit(course))
    latest = runs.agg(F.max("published_at").alias("published_at"))
    before = runs.join(latest, "published_at", "left_semi").select(
        "report_name", "email", F.lit("removed").alias("change"))
    now = routes.select(report_name("partner_group").alias("report_name"), "email",
                        F.lit("added").alias("change"))
    return (now.unionByName(before).groupBy("report_name", "email")
            .agg(F.min("change").alias("change"), F.max("change").alias("_other"))
            .where(F.col("change") == F.col("_other")).drop("_other"))


def eligibility_by_partner(partners: DataFrame, routes: DataFrame,
                           flags: DataFrame | None) -> DataFrame:
    """Distinct routed learners and eligible learners per partner row; eligible is
    NULL when the course takes no eligibility (``flags`` is None)."""
    keys = ["partner_group", "folder_id"]
    routed = routes.select(*keys, "email").distinct()
    if flags is None:
        counts = routed.groupBy(*keys).agg(F.count(F.lit(1)).alias("learners"),
                                           F.lit(None).cast("bigint").alias("eligible"))
    else:
        yes = flags.where(F.col("flag") == "Yes").select("email").distinct() \
            .withColumn("_yes", F.lit(1))
        counts = (routed.join(yes, "email", "left").groupBy(*keys)
                  .agg(F.count(F.lit(1)).alias("learners"), F.count("_yes").alias("eligible")))
    p = partners.select(F.col("group_name").alias("partner_group"), "folder_id")
    cond = (p["partner_group"] == counts["partner_group"]) & p["folder_id"].eqNullSafe(counts["folder_id"])
    eligible_default = F.lit(None).cast("bigint") if flags is None else F.lit(0).cast("bigint")
    return (p.join(counts, cond, "left")
            .select(p["partner_group"], p["folder_id"],
                    F.coalesce(counts["learners"], F.lit(0)).cast("bigint").alias("learners"),
                    F.coalesce(counts["eligible"], eligible_default).alias("eligible")))
