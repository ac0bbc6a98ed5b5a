"""Command line: run the cohort report, or any single job, over a table folder.

    python -m cohortlens report --data /data/cohort --course "Ethics Cohort 2024"
    python -m cohortlens run attendance_report --data /data/cohort --out /data/out/att
    python -m cohortlens list

``report`` builds the grouped progress snapshot, the master report (a new Parquet run
below ``--out``) and the partner reports, and prints the partner manifest.  With
``--csv-rosters``, ``--csv-progress``, ``--csv-answers``, ``--csv-attendance`` or
``--csv-sheets`` it reads those inputs from folders of downloaded CSV files instead of the
tables; with all five it needs no ``--data``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cohortlens import DEFAULT_COURSE


def _jobs() -> dict:
    from cohortlens.plans import (activity_jobs, attendance_jobs, course_jobs, mail_jobs,
                                  report_jobs, sheet_jobs, survey_jobs)
    from cohortlens.streaming import jobs as streaming_jobs
    from cohortlens.streaming import live_report
    out = {}
    for mod in (course_jobs, attendance_jobs, activity_jobs, survey_jobs, mail_jobs, report_jobs,
                sheet_jobs, streaming_jobs, live_report):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == mod.__name__ and not name.startswith("_")
                    and params[:2] == ["spark", "data_dir"]):
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cohortlens", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its rows")
    run.add_argument("job")
    report = sub.add_parser("report", help="publish snapshot, master and partner reports")
    for p in (run, report):
        p.add_argument("--data", required=p is run, help="folder of input tables")
        p.add_argument("--course", default=DEFAULT_COURSE)
        p.add_argument("--master", default="local[*]", help="Spark master URL")
    run.add_argument("--out", help="folder to write the rows to (default: print 20)")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    report.add_argument("--out", required=True, help="folder for the published outputs")
    for name, what in (("rosters", "group roster CSV files"), ("progress", "progress export CSVs"),
                       ("answers", "survey workbook tabs as CSV"),
                       ("attendance", "attendance workbook tabs as CSV"),
                       ("sheets", "configuration and credential sheets as CSV")):
        report.add_argument(f"--csv-{name}", help=f"folder of {what}, read instead of the table")
    args = parser.parse_args(argv)
    if args.command == "report" and not args.data and not all(
            (args.csv_rosters, args.csv_progress, args.csv_answers, args.csv_attendance, args.csv_sheets)):
        parser.error("report needs --data unless all --csv folders are given")

    jobs = _jobs()
    if args.command == "list":
        for name, fn in sorted(jobs.items()):
            summary = ((fn.__doc__ or "").strip().splitlines() or [""])[0]
            print(f"{name:34s} {summary}")
        return 0

    from cohortlens.session import CLUSTER_CONF, build_session
    spark = build_session(args.master,
                          extra_conf=None if args.master.startswith("local") else CLUSTER_CONF)
    if args.command == "run":
        fn = jobs[args.job]
        kwargs = {"course": args.course} if "course" in inspect.signature(fn).parameters else {}
        df = fn(spark, args.data, **kwargs)
        if args.out:
            from cohortlens.sinks.versioned import VersionedOutput
            out = VersionedOutput(spark, args.out)
            run_ = out.new_run()
            writer = df.write
            if args.format == "csv":
                from cohortlens.sinks.writers import CSV_OPTIONS
                writer.options(**CSV_OPTIONS).csv(run_.path)
            else:
                writer.parquet(run_.path)
            out.commit(run_)
            print(run_.path)
        else:
            df.show(20, truncate=False)
        return 0

    from cohortlens.plans import report_jobs
    from cohortlens.sinks.versioned import VersionedOutput
    from cohortlens.sinks.writers import overwrite_table
    base = args.out.rstrip("/")
    from cohortlens.plans.inputs import CourseData
    from cohortlens.sources.csv_exports import export_tables, sheet_tables
    tables = sheet_tables(spark, args.csv_sheets) if args.csv_sheets else {}
    row = CourseData(spark, args.data, args.course, tables=tables).course_row
    tables |= export_tables(spark, row["answers_url"], row["attendance_url"],
                            args.csv_rosters, args.csv_progress, args.csv_answers,
                            args.csv_attendance)
    for file in tables["skipped_files"].collect():
        print(f"skipped {file.file_name}: {file.reason}")
    report_jobs.group_progress_report(spark, args.data, args.course,
                                      out_dir=f"{base}/progress", tables=tables)
    master = report_jobs.master_report(spark, args.data, args.course, tables=tables)
    run_ = overwrite_table(master, VersionedOutput(spark, f"{base}/master"))
    print(f"master report: {run_.path}")
    manifest = report_jobs.partner_report_fanout(spark, args.data, args.course,
                                                 out_dir=f"{base}/partners", tables=tables)
    manifest.show(manifest.count(), truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
