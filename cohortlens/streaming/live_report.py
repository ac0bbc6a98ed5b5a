"""The master report as a table that sign-ins, submissions and credential decisions keep current.

Four tables lie below the job's folder.  Three hold what has arrived, by email: ``signins``,
``latest`` (each tab's latest submissions) and ``credentials``.  The report itself is
``master``: rows of the master report, as a map from column name to text, since new sessions
and survey tabs bring new columns.  ``learners`` has one short row for each learner and group.

A micro-batch first updates the table of its source.  Then it builds the report rows of the
learners whom it names, from what the first three tables hold of them, and leaves all other
learners' rows as they are.  Building them again gives the same rows, so a batch that is
re-run after a failure does no harm.  Changes of rosters and progress are taken in at the
end of each run, again for the learners concerned only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import DEFAULT_COURSE, DEFAULT_SESSION_PREFIX
from cohortlens.functions.rules import ATTENDANCE_COUNT_COLUMN
from cohortlens.operators import attendance as att
from cohortlens.operators import report as rpt
from cohortlens.operators import surveys as srv
from cohortlens.operators.roster import GROUP_PROGRESS_COLUMNS
from cohortlens.plans.inputs import CourseData
from cohortlens.session import job_dir
from cohortlens.sources.tables import SCHEMAS, read_stream
from cohortlens.streaming.jobs import merge_latest, run_available
from cohortlens.streaming.state_table import BUCKETS, StateTable

LIST_COLUMNS = ["sessions", "reflections", "statuses"]
COLUMN_TYPES = {ATTENDANCE_COUNT_COLUMN: "bigint", "% Completed": "double"}


class LiveReport:
    """The tables of one course's live report."""

    def __init__(self, d: CourseData, base: str):
        self.d = d
        self.base = base

        def table(name: str, schema: str) -> StateTable:
            return StateTable(d.spark, f"{base}/{name}", d.spark.createDataFrame([], schema).schema)

        self.signins = table("signins", "email string, label string, tab_ord int")
        self.latest = StateTable(d.spark, f"{base}/latest", d.latest.select(*srv.LATEST_COLUMNS).schema)
        self.credentials = StateTable(d.spark, f"{base}/credentials", SCHEMAS["credential_status"])
        self.master = table("master", "email string, cells map<string,string>")
        lists = ", ".join(f"{name} array<string>" for name in LIST_COLUMNS)
        self.learners = table("learners", "group_name string, user_id bigint, email string, first_name string, "
                              f"last_name string, company string, last_sign_in string, pct_completed double, {lists}")

    def follow(self, rows: DataFrame, table: StateTable, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Take in all rows of a stream that have arrived, and renew the learners they name."""
        update = table.merger(merge)

        def run(batch: DataFrame, batch_id: int) -> None:
            batch = batch.persist()
            try:
                update(batch, batch_id)
                # Learners without report rows yet get them at the end of the run.
                known = self.learners.snapshot(batch).select("email").distinct()
                self.renew(known.join(batch, "email", "left_semi"))
            finally:
                batch.unpersist()

        run_available(rows.writeStream.outputMode("append").foreachBatch(run), f"{table.base}/checkpoint")

    def renew(self, emails: DataFrame) -> None:
        """Build the report rows of these distinct emails anew; those on no roster lose theirs."""
        emails = emails.persist()
        try:
            if emails.isEmpty():
                return
            gp, signins, latest, credentials = (
                rows.join(emails, "email", "left_semi").persist()
                for rows in (self.d.gp, *(t.snapshot(emails) for t in (self.signins, self.latest, self.credentials))))
            # The short rows come last: they tell which learners are up to date.
            for table, rows in ((self.master, master_cells(gp, signins, latest, credentials, self.d.course)),
                                (self.learners, learner_lists(gp, signins, latest, credentials))):
                replace = table.merger(lambda old, named, new=rows: old.join(named, "email", "left_anti").unionByName(new))
                replace(emails, table.next_batch())
            for rows in (gp, signins, latest, credentials):
                rows.unpersist()
        finally:
            emails.unpersist()

    def renew_changed_learners(self) -> None:
        """Renew the learners whose roster or progress rows differ from those in the report."""
        now = self.d.gp.select(*GROUP_PROGRESS_COLUMNS)
        before = self.learners.snapshot().select(*GROUP_PROGRESS_COLUMNS)
        rows = now.withColumn("n", F.lit(1)).unionByName(before.withColumn("n", F.lit(-1)))
        changed = rows.groupBy(*GROUP_PROGRESS_COLUMNS).agg(F.sum("n").alias("n")).where("n != 0")
        self.renew(changed.select("email").distinct())


def master_cells(gp: DataFrame, signins: DataFrame, latest: DataFrame, credentials: DataFrame, course: str) -> DataFrame:
    """Master report rows of some learners, each as its email and a map of the cells that aren't NULL."""
    layout = rpt.master_layout(gp, signins, latest, course)
    # All rows are latest ones already.  Groups with many ties are few, so no submission is shuffled to count them.
    keys = ["email", "tab_ord"]
    many = latest.groupBy(*keys).agg(F.count(F.lit(1)).alias("ties")).where(F.col("ties") > rpt.TIES_IN_A_ROW)
    counted = latest.join(F.broadcast(many), keys, "left").withColumn("ties", F.coalesce("ties", F.lit(1)))
    wide = rpt.build_master(gp, signins, counted, credentials, layout, sort=False)
    cells = wide.toDF(*[f"c{i}" for i in range(len(wide.columns))])
    names = F.array(*[F.lit(name) for name in wide.columns])
    values = F.array(*[F.col(name).cast("string") for name in cells.columns])
    return cells.select(F.col(f"c{wide.columns.index('Email')}").alias("email"),
                        F.map_filter(F.map_from_arrays(names, values), lambda _, value: value.isNotNull()).alias("cells"))


def learner_lists(gp: DataFrame, signins: DataFrame, latest: DataFrame, credentials: DataFrame) -> DataFrame:
    """Each learner-by-group row with the learner's sessions, answer summaries and credential statuses."""
    texts = (signins.select("email", F.lit("sessions").alias("list"), F.col("label").alias("text"))
             .unionByName(srv.concat_answers(latest).select("email", F.lit("reflections").alias("list"),
                                                            F.col("concat_answers").alias("text")))
             .unionByName(credentials.select("email", F.lit("statuses").alias("list"),
                                             F.col("credential_status").alias("text"))))
    lists = (texts.distinct().groupBy("email")
             .agg(*[F.sort_array(F.collect_list(F.when(F.col("list") == name, F.col("text")))).alias(name)
                    for name in LIST_COLUMNS]))
    empty = F.array().cast("array<string>")
    return (gp.select(*GROUP_PROGRESS_COLUMNS).join(lists, "email", "left")
            .select(*GROUP_PROGRESS_COLUMNS, *[F.coalesce(name, empty).alias(name) for name in LIST_COLUMNS]))


def _open(spark: SparkSession, data_dir: str, course: str, prefix: str, stream_dir: str | None) -> LiveReport:
    base = stream_dir or job_dir(spark, "live_master_report", data_dir, course, prefix, f"{BUCKETS} buckets")
    return LiveReport(CourseData(spark, data_dir, course, session_prefix=prefix), base)


def live_master_report(spark: SparkSession, data_dir: str, course: str = DEFAULT_COURSE,
                       prefix: str = DEFAULT_SESSION_PREFIX, stream_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the live report up to date and return its short form.

    One row per learner and group, with the sessions attended, the answer summaries of the
    latest submissions and the credential statuses.  ``live_master_rows`` gives the full report.
    """
    report = _open(spark, data_dir, course, prefix, stream_dir)
    d = report.d

    def arriving(name: str) -> DataFrame:
        return read_stream(spark, data_dir, name, max_files_per_trigger)

    signins = att.attendance_sessions(arriving("attendance"), d.course_row["attendance_url"], prefix)
    report.follow(signins.where(F.col("email").isNotNull()).select("email", "label", "tab_ord"), report.signins,
                  lambda previous, batch: previous.unionByName(batch).distinct())
    submissions = srv.module_submissions(srv.course_surveys(arriving("survey_answers"), d.course_row["answers_url"]))
    report.follow(submissions.select(*srv.LATEST_COLUMNS), report.latest, merge_latest)
    # Repeated credential rows repeat rows of the master report, so they all stay.
    report.follow(arriving("credential_status").where(F.col("email").isNotNull()), report.credentials,
                  lambda previous, batch: previous.unionByName(batch))
    report.renew_changed_learners()
    return report.learners.snapshot().select("group_name", "user_id", "email", *LIST_COLUMNS)


def live_master_rows(spark: SparkSession, data_dir: str, course: str = DEFAULT_COURSE,
                     prefix: str = DEFAULT_SESSION_PREFIX, stream_dir: str | None = None) -> DataFrame:
    """The full master report as ``live_master_report`` last left it, in the columns of ``master_report``."""
    report = _open(spark, data_dir, course, prefix, stream_dir)
    layout = rpt.master_layout(report.d.gp, report.d.sessions, report.d.surveys, course)
    cells = [F.col("cells")[F.lit(name)].cast(COLUMN_TYPES.get(name, "string")).alias(name)
             for name in layout.final_columns]
    return report.master.snapshot().select(*cells)
