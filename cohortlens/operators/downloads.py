"""The downloads folder: new finished files, and which sources are accepted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.surveys import MODULE_SEP

UNFINISHED_SUFFIX = ".crdownload"


def new_download_files(listing: DataFrame, before: int = 1, after: int = 2) -> DataFrame:
    """Finished files present after a run but not before it (exact paths)."""
    rows = listing.dropDuplicates(["path", "snapshot"])
    now = rows.where(F.col("snapshot") == after)
    earlier = rows.where(F.col("snapshot") == before).select("path")
    return (now.join(earlier, "path", "left_anti")
            .where(~F.col("path").endswith(UNFINISHED_SUFFIX))
            .select("path", "size_bytes", "modified_at"))


def source_schema_gate(listing: DataFrame, surveys: DataFrame) -> DataFrame:
    """Accept or skip each input source by its shape.

    Roster files of the latest listing need an ``Email`` column; survey tabs need a
    module in their title.  A file without a header, or a tab without a title, is skipped.
    """
    latest = listing.agg(F.max("snapshot").alias("snapshot"))
    # A global aggregate is one row, so broadcasting it is safe at any scale.
    files = listing.join(F.broadcast(latest), "snapshot")
    name = F.substring_index(F.col("path"), "/", -1)
    rosters = (files.where(name.startswith("Group") & ~F.col("path").endswith(UNFINISHED_SUFFIX))
               .groupBy(name.alias("name"))
               .agg(F.max(F.coalesce(F.array_contains("header", "Email"), F.lit(False))).alias("accepted"))
               .select(F.lit("roster").alias("kind"), "name", "accepted",
                       F.when(~F.col("accepted"), F.lit("no Email column")).alias("reason")))
    tabs = (surveys.select(F.col("tab").alias("name")).distinct()
            .withColumn("accepted", F.coalesce(F.col("name").contains(MODULE_SEP), F.lit(False)))
            .select(F.lit("survey_tab").alias("kind"), "name", "accepted",
                    F.when(~F.col("accepted"), F.lit("no module in title")).alias("reason")))
    return rosters.unionByName(tabs)
