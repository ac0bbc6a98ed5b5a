"""Approximate summaries against exact counts, and the mail parser against the
standard library run directly."""

import email
import re
from email import policy

from pyspark.sql import functions as F

from cohortlens.operators.mail import extract_export_links
from cohortlens.plans import attendance_jobs, mail_jobs, survey_jobs
from cohortlens.plans.inputs import CourseData
from cohortlens.sources.tables import read_table


def check_reach(approx, exact):
    for key, n in exact.items():
        est = approx[key]
        if n <= 1000:
            assert est == n
        else:
            assert abs(est - n) <= 0.05 * n


def test_approx_session_reach(spark, sf001):
    d = CourseData(spark, sf001)
    exact = {r.label: r.n for r in d.sessions.where(F.col("email").isNotNull())
             .groupBy("label").agg(F.count_distinct("email").alias("n")).collect()}
    approx = {r.label: r.reach for r in attendance_jobs.approx_session_reach(spark, sf001).collect()}
    assert set(approx) == set(exact)
    check_reach(approx, exact)


def test_approx_module_reach(spark, sf001):
    latest = survey_jobs.approx_module_reach(spark, sf001).collect()
    d = CourseData(spark, sf001)
    exact = {r.module: r.n for r in d.surveys.where(F.col("email").isNotNull()
                                                    & F.col("tab").contains(" - "))
             .groupBy(F.get(F.split("tab", " - ", 2), 1).alias("module"))
             .agg(F.count_distinct("email").alias("n")).collect()}
    check_reach({r.module: r.reach for r in latest}, exact)


def test_approx_answer_length_quantiles(spark, sf001):
    d = CourseData(spark, sf001)
    lengths = {}
    for r in d.surveys.select("tab_ord", F.explode("answers").alias("a")).collect():
        if r.a.answer is not None:
            lengths.setdefault((r.tab_ord, r.a.question), []).append(len(r.a.answer))
    got = survey_jobs.approx_answer_length_quantiles(spark, sf001).collect()
    assert len(got) == len(lengths)
    for r in got:
        values = sorted(lengths[(r.tab_ord, r.question)])
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in values
            lo, hi = values.index(v), n - 1 - values[::-1].index(v)
            assert lo - 0.01 * n <= q * n <= hi + 1 + 0.01 * n


def test_message_text_parts_against_stdlib(spark, sf001):
    raw = {r.message_id: r.raw for r in read_table(spark, sf001, "messages").collect()}
    expected = set()
    for mid, text in raw.items():
        msg = email.message_from_string(text, policy=policy.compat32)
        parts = [p for p in msg.walk() if p.get_content_type() == "text/plain"]
        for i, p in enumerate(parts, start=1):
            body = p.get_payload(decode=True).decode(p.get_content_charset() or "us-ascii")
            expected.add((mid, i, msg.get("Subject"), body))
    got = {tuple(r) for r in mail_jobs.message_text_parts(spark, sf001).collect()}
    assert got == expected


def test_extract_export_links_brute_force(spark, sf001):
    expected = []
    for r in mail_jobs.message_text_parts(spark, sf001).collect():
        lines = r.text.split("\n")
        for i, line in enumerate(lines[:-1]):
            if "Click here" in line and lines[i + 1].startswith("( "):
                rest = "\n".join(lines[i + 1:])[2:]
                m = re.search(r" \)\r?\n to download", rest)
                if m:
                    link = rest[: m.start()].replace("\r", "").replace("\n", "")
                    expected.append((r.message_id, r.subject.replace("\r", "").replace("\n", ""), link))
    got = [tuple(r) for r in mail_jobs.extract_export_links(spark, sf001).collect()]
    assert sorted(got) == sorted(expected)


def test_a_link_repeated_in_two_parts_gives_two_rows(spark):
    notice = "Click here\r\n( https://example.org/a=\r\nb )\r\n to download"  # made up
    parts = spark.createDataFrame([(1, 1, "Export: Users", notice), (1, 2, "Export: Users", notice), (1, 3, "Export: Users", "none")],
                                  "message_id long, part_index int, subject string, text string")
    found = extract_export_links(parts).select("message_id", "link").collect()
    assert [tuple(r) for r in found] == [(1, "https://example.org/a=b")] * 2


def test_latest_export_per_file_brute_force(spark, sf001):
    classified = {r.message_id: r for r in mail_jobs.classify_exports(spark, sf001).collect()}
    first_link = {}
    for r in sorted(mail_jobs.message_text_parts(spark, sf001).collect(),
                    key=lambda r: (r.message_id, r.part_index)):
        m = re.search(r"Click here[^\n]*\n\( (.*?) \)\r?\n to download", r.text, re.S)
        if m and r.message_id not in first_link:
            first_link[r.message_id] = m.group(1).replace("\r", "").replace("\n", "")
    by_file = {}
    for mid, c in classified.items():
        if c.file_name is not None and mid in first_link:
            by_file.setdefault(c.file_name, []).append(mid)
    expected = {(f, max(ids), first_link[max(ids)], classified[max(ids)].report_type,
                 classified[max(ids)].report_name, len(ids) - 1) for f, ids in by_file.items()}
    got = {tuple(r) for r in mail_jobs.latest_export_per_file(spark, sf001).collect()}
    assert got == expected
    missing = {r.group_name: (r.expected_file, r.noticed)
               for r in mail_jobs.missing_group_exports(spark, sf001).collect()}
    for expected_file, noticed in missing.values():
        assert noticed == (expected_file in by_file)
