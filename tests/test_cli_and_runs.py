"""The command line and the versioned run log."""

import os
import tempfile

from cohortlens import DEFAULT_DRIVE_PREFIX
from cohortlens.__main__ import main
from cohortlens.sinks.versioned import VersionedOutput


def test_cli_lists_jobs(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "master_report" in out and "partner_report_fanout" in out and "_data" not in out


def test_cli_runs_one_job(spark, data_root):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "att")
    assert main(["run", "attendance_count", "--data", os.path.join(data_root, "sf0.001"),
                 "--out", out]) == 0
    run = VersionedOutput(spark, out).latest()
    assert run is not None and spark.read.parquet(run.path).count() > 0


def test_run_log_picks_newest_committed_run(spark):
    out = VersionedOutput(spark, os.path.join(tempfile.mkdtemp(prefix="runs-"), "t"))
    assert out.latest() is None
    first = out.new_run()
    spark.range(3).write.parquet(first.path)
    out.commit(first, rows=3)
    second = out.new_run()
    spark.range(5).write.parquet(second.path)
    assert out.latest().run_id == first.run_id
    out.commit(second, rows=5)
    assert out.latest().run_id == second.run_id
    assert spark.read.parquet(out.latest().path).count() == 5


def test_report_from_csv_folders_alone(spark, tmp_path):
    """One made-up learner of one made-up course."""
    files = {
        "sheets/Course Configuration - Sheet1.csv":
            "Course Name,Answers URL,Attendance URL\nEthics,ans,att\n",
        "sheets/Participant Configuration - Sheet1.csv":
            f"Group,Ethics\nnorth,{DEFAULT_DRIVE_PREFIX}folders/abc\n",
        "sheets/Credential Status - Sheet1.csv": "Email,Credential Status,Notes\na@x.org,Issued,\n",
        "rosters/Group_Progress Report_North.csv": "Email,User ID\na@x.org,1\n",
        "progress/Progress Report_Ethics.csv":
            "Email,First Name,Last Name,Company,Last Sign In,% Completed,User ID\na@x.org,A,Aa,,,50,1\n",
        "answers/1_M1 - Share a Story.csv": "email,Submitted At,Token,Why?\na@x.org,3/7/2024 9:05:01,t,so\n",
        "attendance/1_TSPS - Sept 14.csv": "First name,Last name,Email,Submitted At\nA,Aa,a@x.org,\n"}
    for name, text in files.items():
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        path.write_text(text)
    folders = [arg for name in ("sheets", "rosters", "progress", "answers", "attendance")
               for arg in (f"--csv-{name}", str(tmp_path / name))]
    out = str(tmp_path / "out")
    assert main(["report", "--course", "Ethics", "--out", out, *folders]) == 0
    master = spark.read.parquet(VersionedOutput(spark, f"{out}/master").latest().path).collect()
    assert [(r["Email"], r["Group"], r["Credential Status"], r["Attendance Count"]) for r in master] == [
        ("a@x.org", "North", "Issued", 1)]
    partners = VersionedOutput(spark, f"{out}/partners").latest().path
    assert [tuple(r) for r in spark.read.parquet(f"{partners}/_manifest").collect()] == [
        ("north", "abc", "north Progress Report.csv", 1)]
