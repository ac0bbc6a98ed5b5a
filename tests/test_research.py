"""Pseudonymous extracts and copied answers, against plain Python. All answers here are made up for the test."""

import hashlib
import hmac
import os
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from cohortlens.operators import research
from cohortlens.operators import surveys as srv
from cohortlens.plans import survey_jobs
from cohortlens.plans.inputs import CourseData

ANSWERS = "email string, module string, tab_ord int, position int, question string, answer string"


def test_emails_and_own_names_leave_the_answers(spark):
    texts = {
        "I am ANN-Marie, mail ann@x.org!  or\n(Annie)": "I am [name]-[name], mail [email]  or\n(Annie)",
        "email O'Neil a.b,c@d;e f": "email O'[name] [email] f",
        "12ann@x ann's @ Zoë ZOË zoe": "[email] [name]'s [email] [name] [name] zoe",
        "": "", None: None, "Bob": "Bob",
    }
    rows = [("a@x", "M", 1, i, "q", text) for i, text in enumerate(texts)] + [("b@x", "M", 1, 9, None, "Ann Bob"), ("c@x", *[None] * 5)]
    progress = spark.createDataFrame([("a@x", "Ann Zoë", "Marie"), ("a@x", None, "Neil"), ("b@x", "bob", None), (None, "Ann", "X")],
                                     "email string, first_name string, last_name string")
    got = research.research_extract(spark.createDataFrame(rows, ANSWERS), progress, "key" * 40).collect()
    assert {r.position: r.answer for r in got} == {**dict(enumerate(texts.values())), 9: "Ann [name]"}
    digest = {e: hmac.new(b"key" * 40, e.encode(), hashlib.sha256).hexdigest() for e in ("a@x", "b@x")}
    assert Counter(r.learner for r in got) == {digest["a@x"]: len(texts), digest["b@x"]: 1}


def test_extract_keeps_every_answer_of_the_report(spark, data_root):
    data = os.path.join(data_root, "odd")
    kept = ["module", "tab_ord", "position", "question"]
    report = survey_jobs.survey_answers_report(spark, data).where("module is not null").select(*kept)
    got = survey_jobs.research_extract(spark, data, secret="s")
    assert Counter(got.select(*kept).collect()) == Counter(report.collect())
    assert got.where("answer like '%@%'").isEmpty()


def copied(texts, least_share):
    """All texts against all others."""
    def passages(text):
        form = "".join(re.findall(r"[^\W_]", text.lower()))
        return [form[i:i + 40] for i in range(len(form) - 39)]

    parts = {t: passages(t[2]) for t in texts}
    found = set()
    for text, own in parts.items():
        others = [(t, set(p)) for t, p in parts.items()
                  if t[1] == text[1] and t[0].strip().lower() != text[0].strip().lower()]
        shared = [p for p in dict.fromkeys(own) if any(p in other for _, other in others)]
        if shared and len(shared) / len(set(own)) >= least_share:
            found.add((*text, len(shared) / len(set(own)), min(t[0] for t, other in others if shared[0] in other)))
    return found


def test_copied_texts_equal_a_comparison_of_all_pairs(spark, data_root):
    story = "We met at the river, and I learned that listening takes longer than talking does. 𝔸𝔹 twice"
    rows = [("b@x", "M", story), ("a@x", "M", story.upper().replace(" ", " - ")), ("A@x ", "M", story + "!"), ("c@x", "N", story),
            ("d@x", "M", "Something else before it, of about the same length as the story itself has. " + story[:60]),
            ("e@x", "M", "short"), ("e@x", "M", ""), ("e@x", "M", None), ("f@x", "P", "ab" * 60), ("f@x ", "P", "ba" * 60), ("g@x", "P", "ab" * 21)]
    for share in (0.0, 0.5, 1.0):
        got = research.copied_reflections(spark.createDataFrame(rows * 2, "email string, module string, concat_answers string"), share)
        expected = copied({r for r in rows if r[2] is not None}, share)
        assert Counter(map(tuple, got.collect())) == Counter(expected) and len(expected) > 4
    data = os.path.join(data_root, "sf0.001")
    texts = {(r.email, r.module, r.concat_answers) for r in srv.concat_answers(CourseData(spark, data).latest).collect()}
    assert {tuple(r) for r in survey_jobs.copied_reflections(spark, data).collect()} == copied(texts, 0.5)


def test_only_passages_that_two_people_may_share_become_rows(spark):
    rng = random.Random(3)
    own = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=400)) for _ in range(50)]
    rows = [(f"{i}@x", "M", form) for i, form in enumerate(own)] + [("copy@x", "M", own[7][:100]), ("copy@x", "N", own[8]), ("50@x", "M", "ab" * 50)]
    texts = spark.createDataFrame(rows, "person string, module string, form string")
    compared = research.places_to_compare(F.col("form"), F.col("module"), research.shared_anchors(texts))
    found = {(r.person, r.module): r.found for r in texts.select("person", "module", compared.alias("found")).collect()}
    assert sorted(found["copy@x", "M"].places) == list(range(61)) and found["50@x", "M"].passages == 2
    assert sorted(found["7@x", "M"].places)[:61] == list(range(61)) and found["7@x", "M"].passages == 361
    assert sum(len(f.places) for f in found.values()) < 61 + 61 + 40
