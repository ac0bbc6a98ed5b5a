"""Survey and credential jobs."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from cohortlens import DEFAULT_COURSE
from cohortlens.operators import credentials as cred
from cohortlens.operators import research
from cohortlens.operators import surveys as srv
from cohortlens.plans.inputs import CourseData


def latest_submission(spark: SparkSession, data_dir: str,
                      course: str = DEFAULT_COURSE) -> DataFrame:
    """Each email's latest submission per survey tab, ties kept."""
    return CourseData(spark, data_dir, course).latest


def namespace_answers(spark: SparkSession, data_dir: str,
                      course: str = DEFAULT_COURSE) -> DataFrame:
    """Master-report column names of the survey answers."""
    return srv.namespace_answers(CourseData(spark, data_dir, course).surveys)


def concat_answers(spark: SparkSession, data_dir: str, course: str = DEFAULT_COURSE) -> DataFrame:
    """Answer summaries of the latest submissions, by module rules."""
    return srv.concat_answers(CourseData(spark, data_dir, course).latest)


def eligibility_flag(spark: SparkSession, data_dir: str, course: str = DEFAULT_COURSE) -> DataFrame:
    """Extended-survey eligibility of each rostered learner."""
    d = CourseData(spark, data_dir, course)
    return srv.eligibility_flag(d.gp, d.latest, course)


def distinct_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-row distinct survey submissions with copy counts."""
    return srv.distinct_submissions(CourseData(spark, data_dir).table("survey_answers"))


def survey_modules(spark: SparkSession, data_dir: str, course: str = DEFAULT_COURSE) -> DataFrame:
    """The course's survey tabs with module names and submission counts."""
    d = CourseData(spark, data_dir, course)
    return srv.survey_modules(d.surveys, d.gp)


def tied_latest_submissions(spark: SparkSession, data_dir: str,
                            course: str = DEFAULT_COURSE) -> DataFrame:
    """Email and tab pairs with a tied latest submission."""
    return srv.tied_latest_submissions(CourseData(spark, data_dir, course).latest)


def unparsable_submission_times(spark: SparkSession, data_dir: str,
                                course: str = DEFAULT_COURSE) -> DataFrame:
    """Submission times that are not readable, per tab and text."""
    return srv.unparsable_submission_times(CourseData(spark, data_dir, course).surveys)


def survey_answers_report(spark: SparkSession, data_dir: str,
                          course: str = DEFAULT_COURSE) -> DataFrame:
    """Latest answers of every rostered learner in long form."""
    d = CourseData(spark, data_dir, course)
    return srv.survey_answers_report(d.gp, d.latest)


def feedback_rating_distribution(spark: SparkSession, data_dir: str,
                                 course: str = DEFAULT_COURSE) -> DataFrame:
    """Programme ratings among each group's learners."""
    d = CourseData(spark, data_dir, course)
    return srv.feedback_rating_distribution(d.gp, d.latest)


def module_response_by_group(spark: SparkSession, data_dir: str,
                             course: str = DEFAULT_COURSE) -> DataFrame:
    """Share of each group's learners responding in each module."""
    d = CourseData(spark, data_dir, course)
    return srv.module_response_by_group(d.gp, d.latest, srv.module_names(d.surveys))


def approx_module_reach(spark: SparkSession, data_dir: str,
                        course: str = DEFAULT_COURSE) -> DataFrame:
    """Approximate distinct emails per survey module."""
    return srv.approx_module_reach(CourseData(spark, data_dir, course).surveys)


def approx_answer_length_quantiles(spark: SparkSession, data_dir: str,
                                   course: str = DEFAULT_COURSE) -> DataFrame:
    """Approximate answer-length quantiles per question."""
    return srv.approx_answer_length_quantiles(CourseData(spark, data_dir, course).surveys)


def add_credential_status(spark: SparkSession, data_dir: str,
                          course: str = DEFAULT_COURSE) -> DataFrame:
    """Credential status and notes of each learner-by-group row."""
    d = CourseData(spark, data_dir, course)
    return cred.add_credential_status(d.gp, d.table("credential_status"))


def credential_status_by_group(spark: SparkSession, data_dir: str,
                               course: str = DEFAULT_COURSE) -> DataFrame:
    """Credential status counts per group."""
    d = CourseData(spark, data_dir, course)
    return cred.credential_status_by_group(
        cred.add_credential_status(d.gp, d.table("credential_status")))


def repeated_credential_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emails with more than one credential row."""
    return cred.repeated_credential_emails(CourseData(spark, data_dir).table("credential_status"))


def credential_request_status(spark: SparkSession, data_dir: str,
                              course: str = DEFAULT_COURSE) -> DataFrame:
    """Rostered learners who requested a micro-credential, with their statuses."""
    d = CourseData(spark, data_dir, course)
    return cred.credential_request_status(d.gp, d.latest, d.table("credential_status"))


def module_completion_funnel(spark: SparkSession, data_dir: str,
                             course: str = DEFAULT_COURSE) -> DataFrame:
    """Rostered learners answering each module, and those who answered every module
    up to it, in tab order."""
    d = CourseData(spark, data_dir, course)
    return srv.module_completion_funnel(d.gp, d.latest, srv.module_tabs(d.surveys))


def credential_pipeline(spark: SparkSession, data_dir: str,
                        course: str = DEFAULT_COURSE) -> DataFrame:
    """Micro-credential requests and credential records per group."""
    d = CourseData(spark, data_dir, course)
    return cred.credential_pipeline(d.gp, d.latest, d.table("credential_status"))


def research_extract(spark: SparkSession, data_dir: str, course: str = DEFAULT_COURSE,
                     secret: str | None = None) -> DataFrame:
    """Latest survey answers under pseudonyms, without emails and the learner's names.

    Give the same ``secret`` to get the same pseudonyms again.  Without one they are drawn
    anew, so that two extracts can't be linked.
    """
    d = CourseData(spark, data_dir, course)
    return research.research_extract(srv.survey_answers_report(d.gp, d.latest), d.progress_rows,
                                     secret or secrets.token_hex(32))


def copied_reflections(spark: SparkSession, data_dir: str, course: str = DEFAULT_COURSE,
                       least_share: float = 0.5) -> DataFrame:
    """Answer summaries that learners seem to have copied from one another."""
    return research.copied_reflections(srv.concat_answers(CourseData(spark, data_dir, course).latest), least_share)
