"""Physical plans: filters reach the scans, no cartesian products, Python only in
the mail parser, and the latest submission pre-aggregates before its shuffle."""

import re

from cohortlens.plans import mail_jobs, report_jobs, survey_jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_submission_aggregates_before_shuffle(spark, sf001):
    p = plan(survey_jobs.latest_submission(spark, sf001))
    assert "partial_max" in p and "Window" not in p
    assert "EqualTo(workbook,https://" in p


def test_master_report_plan(spark, sf001):
    p = plan(report_jobs.master_report(spark, sf001))
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p
    assert "PythonUDF" not in p and "MapInPandas" not in p and "BatchEvalPython" not in p
    # The wide answers column is read once; the greatest-time aggregate reads only
    # the narrow columns of the same table.
    assert len(re.findall(r"FileScan parquet [^\n]*\banswers#", p)) == 1


def test_python_only_in_mail_parser(spark, sf001):
    assert "MapInPandas" in plan(mail_jobs.message_text_parts(spark, sf001))
    assert "MapInPandas" not in plan(mail_jobs.classify_exports(spark, sf001))


def _batch_jobs():
    import inspect

    from cohortlens.plans import attendance_jobs, course_jobs, mail_jobs, survey_jobs
    writers = {"partner_report_fanout", "group_progress_report"}
    jobs = {}
    for mod in (course_jobs, attendance_jobs, survey_jobs, mail_jobs, report_jobs):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == mod.__name__ and not name.startswith("_")
                    and params[:2] == ["spark", "data_dir"] and name not in writers):
                jobs[name] = fn
    return jobs


MAIL_PARSING = {"message_text_parts", "extract_export_links", "latest_export_per_file",
                "missing_group_exports"}


def test_every_batch_job_plan(spark, sf001):
    for name, fn in sorted(_batch_jobs().items()):
        p = plan(fn(spark, sf001))
        assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p, name
        assert "PythonUDF" not in p and "BatchEvalPython" not in p, name
        assert ("MapInPandas" in p) == (name in MAIL_PARSING), name
