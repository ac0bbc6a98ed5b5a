"""Credential records: attach status and notes, and summarise repeats and requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.rules import CREDENTIAL_REQUEST_MODULE
from cohortlens.operators.roster import rostered_emails


def add_credential_status(gp: DataFrame, credentials: DataFrame) -> DataFrame:
    """Left join of credential rows on the exact email; k rows give k output rows."""
    return (gp.select("group_name", "user_id", "email")
            .join(credentials.select("email", "credential_status", "notes"), "email", "left")
            .select("group_name", "user_id", "email", "credential_status", "notes"))


def credential_status_by_group(with_status: DataFrame) -> DataFrame:
    """Rows and distinct learners per group and status (NULL: no credential row)."""
    return with_status.groupBy("group_name", "credential_status").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("email").alias("learners"))


def repeated_credential_emails(credentials: DataFrame) -> DataFrame:
    """Emails with two or more credential rows, which multiply master rows."""
    pairs = (credentials.groupBy("email", "credential_status", "notes")
             .agg(F.count(F.lit(1)).alias("c")))
    return (pairs.groupBy("email").agg(
        F.sum("c").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sort_array(F.collect_set("credential_status")).alias("statuses"))
        .where(F.col("rows") >= 2))


def credential_request_status(gp: DataFrame, latest: DataFrame,
                              credentials: DataFrame) -> DataFrame:
    """Rostered learners who requested a micro-credential, with their statuses."""
    requests = (latest.where(F.col("module") == CREDENTIAL_REQUEST_MODULE)
                .join(rostered_emails(gp), "email", "left_semi")
                .groupBy("email").agg(F.min("submitted_at").alias("requested_at")))
    statuses = (credentials.where(F.col("credential_status").isNotNull())
                .select("email", "credential_status").distinct()
                .groupBy("email")
                .agg(F.sort_array(F.collect_list("credential_status")).alias("statuses")))
    return (requests.join(statuses, "email", "left")
            .select("email", "requested_at",
                    F.coalesce(F.col("statuses"), F.array().cast("array<string>"))
                    .alias("statuses")))


def credential_pipeline(gp: DataFrame, latest: DataFrame, credentials: DataFrame) -> DataFrame:
    """Per group: distinct learners, learners who requested a micro-credential (a
    latest submission of the request module), requesters with a credential record
    (exact email), and learners with a record but no request.  Each flag is one
    distinct email list joined on email; the group totals combine map-side."""
    members = gp.select("group_name", "email").distinct()
    requested = (latest.where(F.col("module") == CREDENTIAL_REQUEST_MODULE)
                 .select("email").distinct().withColumn("_req", F.lit(True)))
    recorded = credentials.select("email").distinct().withColumn("_rec", F.lit(True))
    flags = (members.join(requested, "email", "left").join(recorded, "email", "left")
             .select("group_name", F.coalesce("_req", F.lit(False)).alias("req"),
                     F.coalesce("_rec", F.lit(False)).alias("rec")))
    return flags.groupBy("group_name").agg(
        F.count(F.lit(1)).alias("learners"),
        F.count_if("req").alias("requested"),
        F.count_if(F.col("req") & F.col("rec")).alias("requested_with_record"),
        F.count_if(~F.col("req") & F.col("rec")).alias("record_without_request"))
