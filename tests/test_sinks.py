"""Published outputs: partner reports, the grouped progress snapshot, run logs."""

import os
import tempfile

from pyspark.sql import functions as F

from cohortlens.plans import course_jobs, report_jobs
from cohortlens.sinks.versioned import VersionedOutput
from cohortlens.sinks.report_files import partition_dir_name
from cohortlens.sinks.writers import CSV_READ_OPTIONS


def test_partition_dir_name_matches_spark(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="part-"), "out")
    values = ["St. Brigid'S College Progress Report.csv", "a/b:c=d?e#f%g*h[i]^{j}\"k\\l", "plain"]
    spark.createDataFrame([(v, v) for v in values], "x string, p string").write.partitionBy("p").csv(out)
    assert sorted(d for d in os.listdir(out) if d.startswith("p=")) == sorted(
        partition_dir_name("p", v) for v in values)


def test_partner_report_fanout(spark, sf001):
    out = tempfile.mkdtemp(prefix="partners-")
    manifest = report_jobs.partner_report_fanout(spark, sf001, out_dir=out).collect()
    run = VersionedOutput(spark, out).latest()
    reports = spark.read.options(**CSV_READ_OPTIONS).csv(run.path)
    master = report_jobs.master_report(spark, sf001)
    assert set(reports.columns) == set(master.columns) | {"folder_id", "report_name"}
    for row in manifest:
        part = reports.where((F.col("report_name") == row.report_name)
                             & F.col("folder_id").eqNullSafe(row.folder_id))
        assert part.count() == row.row_count
        if row.row_count:
            groups = {r.Group for r in part.select("Group").distinct().collect()}
            assert len(groups) == 1
        else:
            folder = os.path.join(run.path, partition_dir_name("folder_id", row.folder_id),
                                  partition_dir_name("report_name", row.report_name))
            files = [f for f in os.listdir(folder) if f.endswith(".csv")]
            assert files and all(open(os.path.join(folder, f)).read().count("\n") == 1
                                 for f in files)
    from cohortlens.plans.inputs import CourseData
    by_copies = {(r.group_name, r.folder_id): r.row_count
                 for r in report_jobs.partner_manifest(CourseData(spark, sf001)).collect()}
    assert {(r.group_name, r.folder_id): r.row_count for r in manifest} == by_copies
    again = report_jobs.partner_report_fanout(spark, sf001, out_dir=out).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, manifest))
    assert VersionedOutput(spark, out).latest().run_id > run.run_id


def test_group_progress_report_publishes_snapshot(spark, sf001):
    out = tempfile.mkdtemp(prefix="progress-")
    ranked = report_jobs.group_progress_report(spark, sf001, out_dir=out)
    rows = ranked.collect()
    assert sorted(r.position for r in rows) == list(range(1, len(rows) + 1))
    snapshot = VersionedOutput(spark, os.path.join(out, "snapshot")).latest()
    back = spark.read.options(**CSV_READ_OPTIONS).csv(snapshot.path)
    assert back.count() == len(rows)
    assert "position" not in back.columns
    table = VersionedOutput(spark, os.path.join(out, "table")).latest()
    assert spark.read.parquet(table.path).count() == len(rows)


def test_partner_losing_all_rows_gets_header_only_report(spark, data_root):
    import duckdb
    src = os.path.join(data_root, "sf0.001")
    before, after = tempfile.mkdtemp(prefix="before-"), tempfile.mkdtemp(prefix="after-")
    names = ["course_config", "course_catalog", "group_config", "progress", "rosters",
             "attendance", "survey_answers", "credential_status"]
    first = report_jobs.partner_report_fanout(spark, src, out_dir=os.path.join(before, "out"))
    partner = next(r for r in first.collect() if r.row_count > 0)
    titles = {r.group_name: r.title for r in course_jobs.partner_title_case(spark, src).collect()}
    roster_file = f"Group_Progress Report_{titles[partner.group_name]}.csv".replace("'", "''")
    for name in names:
        where = ""
        if name == "rosters":
            where = f"WHERE file_name <> '{roster_file}'"
        duckdb.sql(f"COPY (SELECT * FROM read_parquet('{src}/{name}.parquet') {where}) "
                   f"TO '{after}/{name}.parquet' (FORMAT parquet)")
    out = os.path.join(before, "out")
    second = {(r.group_name, r.folder_id): r.row_count
              for r in report_jobs.partner_report_fanout(spark, after, out_dir=out).collect()}
    assert second[(partner.group_name, partner.folder_id)] == 0
    run = VersionedOutput(spark, out).latest()
    folder = os.path.join(run.path, partition_dir_name("folder_id", partner.folder_id),
                          partition_dir_name("report_name", partner.report_name))
    files = [f for f in os.listdir(folder) if f.endswith(".csv")]
    assert files and all(open(os.path.join(folder, f)).read().count("\n") == 1 for f in files)
