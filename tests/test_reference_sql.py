"""Each job with reference SQL returns the same rows as the SQL, on the sf0.01
tables and on the small copy with nulls, repeated rows and repeated keys."""

import inspect
import os

import pytest

from cohortlens.plans import (activity_jobs, attendance_jobs, course_jobs, mail_jobs, report_jobs,
                              survey_jobs)
from cohortlens.plans.reference_sql import reference_sql, reference_sql_names
from rowcompare import compare

JOBS = {name: fn
        for mod in (course_jobs, attendance_jobs, activity_jobs, survey_jobs, mail_jobs, report_jobs)
        for name, fn in inspect.getmembers(mod, inspect.isfunction)
        if fn.__module__ == mod.__name__}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    ok, message = compare(JOBS[name](spark, data_dir), data_dir, reference_sql(name))
    assert ok, message
