"""Property tests: laws that hold for any input.

Emails, labels and names here are generated for the tests.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortlens.functions.text import title_case
from cohortlens.operators import attendance as att
from cohortlens.operators import roster
from cohortlens.operators import surveys as srv
from cohortlens.sources.tables import SCHEMAS

SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

emails = st.sampled_from(["a@x.org", "A@x.org", "b@x.org", " b@x.org", "c@x.org", None])
labels = st.sampled_from(["TSPS - Jan 10", "TSPS - Feb 7", "Drop-in Oct 30", "TSPS - Feb 7"])


@SETTINGS
@given(st.lists(st.text(alphabet=st.sampled_from("aBé'-. 1ǅx"), max_size=12), min_size=1,
                max_size=20))
def test_title_case_is_idempotent(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "s string")
    rows = df.select(title_case("s").alias("t")).select("t", title_case("t").alias("tt")).collect()
    assert all(r.t == r.tt for r in rows)


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 4), labels, emails), max_size=40),
       st.lists(emails, min_size=1, max_size=6))
def test_attendance_laws(spark, signins, rostered):
    rows = [("wb", o, t, None, None, e, "1/1/2024 1:00:00") for o, t, e in signins]
    sessions = att.attendance_sessions(spark.createDataFrame(rows, SCHEMAS["attendance"]),
                                       "wb", "TSPS - ")
    progress = spark.createDataFrame(
        [("P.csv", None, i, e, None, None, None, None, None) for i, e in enumerate(rostered) if e],
        SCHEMAS["progress"])
    ros = spark.createDataFrame([("Group_G.csv", e, 1, None, None, None) for e in rostered],
                                SCHEMAS["rosters"])
    gp = roster.group_progress(progress, roster.roster_membership(ros))
    report = att.attendance_report(gp, sessions).collect()
    markers = att.attendance_markers(sessions, gp).groupBy("email").count().collect()
    by_email = {r.email: r["count"] for r in markers}
    for r in report:
        assert r.attendance_count == len(r.sessions) == by_email.get(r.email, 0)
    expected = {e: len({t.replace("TSPS - ", "", 1) if t.startswith("TSPS - ") else t
                        for _, t, x in signins if x == e}) for _, _, e in signins if e}
    got = {r.email: r.attendance_count for r in att.attendance_count(sessions).collect()}
    assert got == expected


times = st.sampled_from(["1/1/2024 1:00:00", "01/01/2024 01:00:00", "1/2/2024 0:00:00",
                         "junk", None, "2/30/2024 1:00:00"])


@SETTINGS
@given(st.lists(st.tuples(emails, st.integers(1, 3), times, st.sampled_from(["t1", "t2"])),
                min_size=1, max_size=30), st.integers(1, 7))
def test_latest_submission_ignores_order_and_partitioning(spark, subs, parts):
    rows = [("wb", o, f"M - {o}", e, t, tok, None, None, [("Q", "a")]) for e, o, t, tok in subs]
    df = spark.createDataFrame(rows, SCHEMAS["survey_answers"])
    a = srv.latest_submission(df).collect()
    b = srv.latest_submission(df.repartition(parts).orderBy(F.rand(parts))).collect()
    def key(r):
        return tuple(str(x) for x in r)
    assert sorted(map(key, a)) == sorted(map(key, b))
    # Brute force: per (email, tab) keep rows whose parsed time is the greatest.
    def parse(t):
        try:
            m, d, rest = t.split("/", 2)
            y, clock = rest.split(" ")
            h, mi, s = clock.split(":")
            return dt.datetime(int(y), int(m), int(d), int(h), int(mi), int(s))
        except (AttributeError, ValueError):
            return None
    groups = {}
    for e, o, t, tok in subs:
        if e is not None:
            groups.setdefault((e, o), []).append((parse(t), t, tok))
    expected = []
    for (e, o), items in groups.items():
        best = max((p for p, _, _ in items if p is not None), default=None)
        expected += [(e, o, t, tok) for p, t, tok in items if p == best]
    got = [(r.email, r.tab_ord, r.submitted_at, r.token) for r in a]
    assert sorted(map(key, got)) == sorted(map(key, expected))


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["G1", "G2", "Big"]),
                          st.one_of(st.none(), st.sampled_from(["Aa", "b", "Éc", "a"])),
                          st.integers(0, 10_000)), min_size=1, max_size=60, unique_by=lambda t: t[2]),
       st.integers(1, 9))
def test_global_position_is_the_sorted_rank(spark, rows, parts):
    from cohortlens.operators.ordering import with_global_position
    df = spark.createDataFrame(rows, "g string, name string, id long").repartition(parts)
    order = [F.col("g").asc(), F.col("name").asc_nulls_last(), F.col("id").asc()]
    got = {(r.g, r.name, r.id): r.position for r in with_global_position(df, order).collect()}

    def key(t):
        return (t[0].encode(), t[1] is None, (t[1] or "").encode(), t[2])
    expected = {t: i for i, t in enumerate(sorted(rows, key=key), start=1)}
    assert got == expected


# Made-up subjects with the report type, report name and file name they stand for.
SUBJECTS = [
    (None, None, None, None),
    ("Weekly news", None, None, None),
    ("Export: Users", "Users", None, "User Report.csv"),
    ("Export: Progress Report", "Progress Report", None, None),
    ("Export: Progress Report for Ethics Cohort 2024", "Progress Report", "Ethics Cohort 2024",
     "Progress Report_Ethics Cohort 2024.csv"),
    ("Export: PROGRESS report for st. brigid's college", "Progress Report", "St. Brigid'S College",
     "Group_Progress Report_St. Brigid'S College.csv"),
    ("Export: Survey Results For Other Course - Week 3", "Survey Results", "Other Course - Week 3",
     "Survey Results_Other Course - Week 3.csv"),
    ("Export: Progress Report for Friends for Life", "Progress Report", "Friends",
     "Group_Progress Report_Friends.csv"),
    ("Export: Progress Report for U-\r\nOf-T", "Progress Report", "U-Of-T", "Group_Progress Report_U-Of-T.csv"),
]


def test_subjects_give_file_names(spark):
    from cohortlens.operators import mail
    df = spark.createDataFrame([(i, s[0]) for i, s in enumerate(SUBJECTS)], "message_id long, subject string")
    got = {r.message_id: (r.report_type, r.report_name, r.file_name)
           for r in mail.classify_exports(df, "Ethics Cohort 2024").collect()}
    assert got == {i: s[1:] for i, s in enumerate(SUBJECTS)}
