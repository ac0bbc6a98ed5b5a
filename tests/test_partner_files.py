"""Partner report files: their names, their order and what a failed run leaves."""

import csv
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cohortlens.plans import report_jobs
from cohortlens.sinks.report_files import report_path
from cohortlens.sinks.versioned import VersionedOutput
from cohortlens.sinks.writers import write_partner_reports


def read_report(path):
    with open(path, newline="", encoding="utf-8") as file:
        header, *rows = csv.reader(file)
    return header, rows


def test_every_partner_gets_one_file_with_the_reports_name(spark, sf001, tmp_path):
    manifest = report_jobs.partner_report_fanout(spark, sf001, out_dir=str(tmp_path)).collect()
    run = VersionedOutput(spark, str(tmp_path)).latest()
    columns = report_jobs.master_report(spark, sf001).columns
    for partner in manifest:
        path = report_path(run.path, partner.folder_id, partner.report_name)
        assert os.listdir(os.path.dirname(path)) == [partner.report_name]
        header, rows = read_report(path)
        emails = [row[header.index("Email")] for row in rows]
        assert header == columns and len(rows) == partner.row_count and emails == sorted(emails)
    assert any(partner.row_count for partner in manifest)


@pytest.fixture
def routed(spark):
    rows = [(f"{i:04}@example.org", 'a "b",\nc' if i % 2 else None, "f1", "Big Report.csv") for i in range(900)]
    rows += [("x@example.org", "", "f2", "Small Report.csv")]
    return spark.createDataFrame(rows, "Email string, `An.Answer` string, folder_id string, report_name string").repartition(5)


def test_a_large_report_is_written_by_many_tasks(spark, routed, tmp_path):
    partners = routed.select("folder_id", "report_name").unionByName(
        spark.createDataFrame([(None, "Empty/Report.csv")], "folder_id string, report_name string"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # or few rows would be one task's work
    try:
        run = write_partner_reports(routed, ["Email", "An.Answer"], partners, ["Big Report.csv"], VersionedOutput(spark, str(tmp_path)))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    parts = [report_path(run.path, "f1", "Big Report.csv", part) for part in range(1, 99)]
    found = [read_report(path) for path in parts if os.path.exists(path)]
    assert len(found) > 1 and all(header == ["Email", "An.Answer"] for header, _ in found)
    assert [row[0] for _, rows in found for row in rows] == [f"{i:04}@example.org" for i in range(900)]
    assert found[0][1][1][1] == 'a "b",\nc'
    assert read_report(report_path(run.path, "f2", "Small Report.csv")) == (["Email", "An.Answer"], [["x@example.org", ""]])
    assert read_report(report_path(run.path, None, "Empty/Report.csv")) == (["Email", "An.Answer"], [])


def test_a_failed_run_publishes_nothing(spark, routed, tmp_path):
    broken = routed.withColumn("Email", F.when(F.col("folder_id") == "f2", F.raise_error(F.lit("made to fail"))).otherwise(F.col("Email")))
    out = VersionedOutput(spark, str(tmp_path))
    with pytest.raises(PySparkException, match="made to fail"):
        write_partner_reports(broken, ["Email"], routed, [], out)
    assert out.latest() is None
    assert not [name for _, _, names in os.walk(tmp_path) for name in names if "Report" in name]


def test_master_report_is_in_email_order(spark, sf001):
    rows = [(r.Email, r.Group) for r in report_jobs.master_report(spark, sf001).select("Email", "Group").collect()]
    assert rows == sorted(rows) and len(rows) > 10
