"""Shared inputs of the course jobs, built once per job from the table folder."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession

from cohortlens import (DEFAULT_COURSE, DEFAULT_DRIVE_PREFIX, DEFAULT_PLATFORM,
                        DEFAULT_SESSION_PREFIX)
from cohortlens.operators import attendance as att
from cohortlens.operators import config as cfg
from cohortlens.operators import roster
from cohortlens.operators import surveys as srv
from cohortlens.sources.tables import read_table


class CourseData:
    """Input tables and the course-scoped DataFrames most jobs start from.

    ``tables`` replaces input tables by DataFrames read some other way.  Only the
    course's configuration row and the name of its progress export reach
    the driver; their values become literal filters pushed into the Parquet scans.
    """

    def __init__(self, spark: SparkSession, data_dir: str, course: str = DEFAULT_COURSE,
                 drive_prefix: str = DEFAULT_DRIVE_PREFIX,
                 session_prefix: str = DEFAULT_SESSION_PREFIX,
                 platform: str = DEFAULT_PLATFORM,
                 tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.tables = dict(tables or {})
        self.data_dir = data_dir
        self.course = course
        self.drive_prefix = drive_prefix
        self.session_prefix = session_prefix
        self.platform = platform

    def table(self, name: str) -> DataFrame:
        """An input table: one given to the constructor (for example read from CSV
        exports), else ``<data_dir>/<name>.parquet``."""
        if name not in self.tables:
            # Read once per job: every use shares one relation (one file listing and
            # footer read), and identical subplans can reuse each other's exchanges.
            self.tables[name] = read_table(self.spark, self.data_dir, name)
        return self.tables[name]

    @cached_property
    def course_row(self) -> Row:
        return cfg.require_course(self.table("course_config"), self.course)

    @cached_property
    def progress_rows(self) -> DataFrame:
        return roster.progress_export_select(self.table("progress"), self.course)

    @cached_property
    def membership(self) -> DataFrame:
        return roster.roster_membership(self.table("rosters"))

    @cached_property
    def gp(self) -> DataFrame:
        """Learner-by-group rows.  The course row and the progress-export choice are
        two small independent queries, so they run concurrently here; a failed course
        lookup surfaces only when a step needs the course row."""
        if "course_row" not in self.__dict__ and "progress_rows" not in self.__dict__:
            with ThreadPoolExecutor(max_workers=2) as pool:
                pool.submit(lambda: self.course_row)
                rows = pool.submit(lambda: self.progress_rows)
            rows.result()
        return roster.group_progress(self.progress_rows, self.membership)

    @cached_property
    def sessions(self) -> DataFrame:
        return att.attendance_sessions(self.table("attendance"),
                                       self.course_row["attendance_url"], self.session_prefix)

    @cached_property
    def surveys(self) -> DataFrame:
        return srv.course_surveys(self.table("survey_answers"), self.course_row["answers_url"])

    @cached_property
    def latest(self) -> DataFrame:
        return srv.latest_submission(self.surveys)

    @cached_property
    def partners(self) -> DataFrame:
        return cfg.partner_groups(self.table("group_config"), self.course, self.drive_prefix)

    @cached_property
    def participants(self) -> DataFrame:
        return cfg.participant_groups(self.table("group_config"), self.course)
