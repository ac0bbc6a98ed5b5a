"""Survey workbooks: latest submission per learner and tab, answer column names,
answer summaries, eligibility and survey-level summaries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.rules import (
    CONCAT_RULES, ELIGIBLE_PLACEMENTS, ELIGIBLE_STUDENT_STATUSES, ELIGIBLE_STUDY_LEVELS,
    NO_ELIGIBILITY_COURSE_TEXT, RATING_MODULE, RATING_QUESTION, SURVEY_FIXED_HEADERS,
    WELCOME_MODULE,
)
from cohortlens.functions.text import after_first, sheet_time
from cohortlens.operators.attendance import THETA_LG_NOMINAL_ENTRIES
from cohortlens.operators.roster import rostered_emails

MODULE_SEP = " - "
LATEST_COLUMNS = ["email", "tab_ord", "tab", "module", "submitted_at", "ts", "token",
                  "first_name", "last_name", "answers"]
SUBMISSION_COLUMNS = ["workbook", "tab_ord", "tab", "email", "submitted_at", "token",
                      "first_name", "last_name", "answers"]


def course_surveys(survey_answers: DataFrame, answers_url: str) -> DataFrame:
    """Submissions of the course's answers workbook (a literal, pushed to the scan)."""
    return survey_answers.where(F.col("workbook") == F.lit(answers_url))


def module_submissions(surveys: DataFrame) -> DataFrame:
    """Submissions of module tabs (title holds `` - ``) with an email, plus the module
    name and the parsed submission time."""
    return (surveys.where(F.col("tab").contains(MODULE_SEP) & F.col("email").isNotNull())
            .withColumn("module", after_first("tab", MODULE_SEP))
            .withColumn("ts", sheet_time("submitted_at")))


def keep_latest(rows: DataFrame, count_ties: bool = False, columns: list[str] = LATEST_COLUMNS) -> DataFrame:
    """Rows whose ``ts`` is the greatest of their (email, tab_ord) group; all ties are
    kept, and NULL times rank below all others (a group with no readable time keeps
    all its rows).

    The greatest time per group is an aggregate, combined map-side before its
    shuffle; the rows then join it back.  A group holding a large share of all rows
    (copies of one submission all tie) is therefore split across tasks by the skew
    handling of the join instead of landing in one task, and when the per-group
    maxima are small they are broadcast and the rows do not move at all.

    With ``count_ties`` the column ``ties`` says how many rows of the group are kept.
    """
    keys = ["email", "tab_ord"]
    if not count_ties:
        best = rows.groupBy(*keys).agg(F.max("ts").alias("_best"))
        return rows.join(best, keys).where(F.col("ts").eqNullSafe(F.col("_best"))).select(*columns)
    best = (rows.groupBy(*keys, "ts").agg(F.count(F.lit(1)).alias("ties"))
            .groupBy(*keys).agg(F.max(F.struct("ts", "ties")).alias("_best")))
    return (rows.join(best, keys).where(F.col("ts").eqNullSafe(F.col("_best.ts")))
            .select(*columns, "_best.ties"))


def latest_submission(surveys: DataFrame, count_ties: bool = False) -> DataFrame:
    """Each email's latest submission per tab of the workbook, ties kept."""
    return keep_latest(module_submissions(surveys), count_ties)


def submission_digest() -> Column:
    """Tells the submissions of an email and tab apart."""
    values = F.struct(*[name for name in LATEST_COLUMNS if name not in ("email", "tab_ord", "ts")])
    return F.sha2(F.to_json(values), 256)


def latest_digests(surveys: DataFrame) -> DataFrame:
    """The latest submissions as (email, tab_ord, digest), to count distinct ones without moving their answers."""
    rows = module_submissions(surveys).select("email", "tab_ord", "ts", submission_digest().alias("digest"))
    return keep_latest(rows, columns=["email", "tab_ord", "digest"])


def question_list(answers: str = "answers") -> Column:
    """The questions of a sheet; as a plain field it lets the scan leave out the answers."""
    return F.col(f"{answers}.question")


def namespace_answers(surveys: DataFrame) -> DataFrame:
    """Master-report column names of each module tab: module, ``_``, sheet header.

    Headers are the fixed submission columns, then the questions in sheet order.
    """
    tabs = (surveys.where(F.col("tab").contains(MODULE_SEP))
            .groupBy("tab_ord", "tab").agg(F.min(question_list()).alias("questions")))
    headers = F.concat(F.array(*[F.lit(h) for h in SURVEY_FIXED_HEADERS]), F.col("questions"))
    return (tabs.select("tab_ord", after_first("tab", MODULE_SEP).alias("module"),
                        F.posexplode(headers).alias("pos", "header"))
            .select("tab_ord", "module", (F.col("pos") + 1).cast("int").alias("position"),
                    "header",
                    F.concat(F.col("module"), F.lit("_"), F.col("header")).alias("column_name")))


def _any_contains(text: Column, needles: tuple[str, ...]) -> Column:
    return reduce(lambda a, b: a | b, [text.contains(n) for n in needles])


def concat_expr(module: Column | str, answers: Column | str = "answers",
                rules=CONCAT_RULES) -> Column:
    """Answer summary of one submission; NULL when no rule applies to the module.

    The first rule whose module text occurs in the lower-cased module name wins.  It
    joins, in sheet order and once each, the answers of questions whose lower-cased
    text contains any term, with one space; NULL answers count as ''.
    """
    module = F.col(module) if isinstance(module, str) else module
    answers = F.col(answers) if isinstance(answers, str) else answers
    lower_module = F.lower(module)
    out = None
    for module_texts, terms in rules:
        term_array = F.array(*[F.lit(t) for t in terms])
        picked = F.filter(answers, lambda a: F.exists(
            term_array, lambda t: F.lower(a["question"]).contains(t)))
        joined = F.array_join(F.transform(picked, lambda a: F.coalesce(a["answer"], F.lit(""))),
                              " ")
        cond = _any_contains(lower_module, module_texts)
        out = F.when(cond, joined) if out is None else out.when(cond, joined)
    return out


def has_concat_rule(module: Column | str, rules=CONCAT_RULES) -> Column:
    module = F.col(module) if isinstance(module, str) else module
    lower_module = F.lower(module)
    return reduce(lambda a, b: a | b,
                  [_any_contains(lower_module, texts) for texts, _ in rules])


def concat_answers(latest: DataFrame) -> DataFrame:
    """Answer summary of each latest submission of a module that has a rule."""
    return (latest.where(has_concat_rule("module"))
            .select("email", "tab_ord", "module", "token", "submitted_at",
                    concat_expr("module").alias("concat_answers")))


def eligibility_expr(answers: Column | str = "answers") -> Column:
    """``'Yes'`` when welcome answers 1, 2 and 3 are each allowed, else ``''``."""
    answers = F.col(answers) if isinstance(answers, str) else answers

    def answer(i: int) -> Column:
        return F.get(answers, i)["answer"]

    ok = (answer(0).isin(*ELIGIBLE_STUDY_LEVELS)
          & answer(1).isin(*ELIGIBLE_STUDENT_STATUSES)
          & answer(2).isin(*ELIGIBLE_PLACEMENTS))
    return F.when(ok, F.lit("Yes")).otherwise(F.lit(""))


def course_has_eligibility(course: str) -> bool:
    return NO_ELIGIBILITY_COURSE_TEXT not in course


def eligibility_flag(gp: DataFrame, latest: DataFrame, course: str) -> DataFrame:
    """Eligibility of each rostered learner, once per latest welcome-survey row (one
    row with an empty flag when the learner has none).  Empty for courses that take
    no eligibility."""
    welcome = (latest.where(F.col("module") == WELCOME_MODULE)
               .select("email", "token", "answers"))
    flags = (rostered_emails(gp).join(welcome, "email", "left")
             .select("email", "token",
                     F.when(F.col("answers").isNull(), F.lit(""))
                     .otherwise(eligibility_expr()).alias("flag")))
    if not course_has_eligibility(course):
        return flags.where(F.lit(False))
    return flags


def survey_modules(surveys: DataFrame, gp: DataFrame) -> DataFrame:
    """Each tab of the workbook with its module, submissions, distinct emails and
    distinct rostered emails."""
    counts = surveys.groupBy("tab_ord", "tab").agg(F.count(F.lit(1)).alias("submissions"))
    learners = rostered_emails(gp).withColumn("_rostered", F.lit(1))
    emails = (surveys.where(F.col("email").isNotNull())
              .select("tab_ord", "tab", "email").distinct()
              .join(learners, "email", "left")
              .groupBy("tab_ord", "tab")
              .agg(F.count(F.lit(1)).alias("emails"), F.count("_rostered").alias("learners")))
    return (counts.join(emails, ["tab_ord", "tab"], "left")
            .select("tab_ord", "tab", after_first("tab", MODULE_SEP).alias("module"),
                    "submissions",
                    F.coalesce(F.col("emails"), F.lit(0)).cast("bigint").alias("emails"),
                    F.coalesce(F.col("learners"), F.lit(0)).cast("bigint").alias("learners")))


def module_names(surveys: DataFrame) -> list[str]:
    """Distinct module names of the workbook, in tab order (schema-sized)."""
    rows = (surveys.where(F.col("tab").contains(MODULE_SEP))
            .groupBy(after_first("tab", MODULE_SEP).alias("module"))
            .agg(F.min("tab_ord").alias("o")).collect())
    return [r["module"] for r in sorted(rows, key=lambda r: (r["o"], r["module"]))]


def distinct_submissions(survey_answers: DataFrame) -> DataFrame:
    """Whole-row distinct submissions with their number of copies (NULLs equal)."""
    return (survey_answers.groupBy(*SUBMISSION_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies")))


def tied_latest_submissions(latest: DataFrame) -> DataFrame:
    """(email, tab) pairs whose latest submission is tied."""
    distinct_rows = latest.groupBy(*LATEST_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
    return (distinct_rows.groupBy("email", "tab_ord").agg(
        F.any_value("module").alias("module"),
        F.sum("c").alias("tied_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.max(F.col("ts").isNotNull()).alias("parsed"))
        .where(F.col("tied_rows") >= 2)
        .select("email", "tab_ord", "module", "tied_rows", "distinct_rows", "parsed"))


def unparsable_submission_times(surveys: DataFrame) -> DataFrame:
    """Submission times that are not readable sheet times, counted per tab and text."""
    return (surveys.where(sheet_time("submitted_at").isNull())
            .groupBy("tab_ord", "submitted_at").agg(F.count(F.lit(1)).alias("rows")))


def survey_answers_report(gp: DataFrame, latest: DataFrame) -> DataFrame:
    """Latest answers of every rostered learner in long form, one row per question;
    a learner with no latest submission gets one row of NULLs."""
    rows = rostered_emails(gp).join(
        latest.select("email", "module", "tab_ord", "submitted_at", "token", "answers"),
        "email", "left")
    return (rows.select("email", "module", "tab_ord", "submitted_at", "token",
                        F.posexplode_outer("answers").alias("pos", "a"))
            .select("email", "module", "tab_ord", "submitted_at", "token",
                    (F.col("pos") + 1).cast("int").alias("position"),
                    F.col("a.question").alias("question"), F.col("a.answer").alias("answer")))


def feedback_rating_distribution(gp: DataFrame, latest: DataFrame) -> DataFrame:
    """Rostered learners per group and programme rating from their latest feedback."""
    rating = F.get(F.filter("answers", lambda a: a["question"] == RATING_QUESTION), 0)["answer"]
    ratings = (latest.where(F.col("module") == RATING_MODULE)
               .select("email", rating.alias("rating"))
               .where(F.col("rating").isNotNull()).distinct())
    return (gp.select("group_name", "email").distinct().join(ratings, "email")
            .groupBy("group_name", "rating").agg(F.count(F.lit(1)).alias("learners")))


def module_response_by_group(gp: DataFrame, latest: DataFrame, modules: list[str]) -> DataFrame:
    """Share of each group's learners with a latest submission in each module.

    The group-by-module grid comes from exploding the (schema-sized) module list on
    the per-group counts, so every group appears for every module.
    """
    members = gp.select("group_name", "email").distinct()
    learners = members.groupBy("group_name").agg(F.count(F.lit(1)).alias("learners"))
    module_array = F.array(*[F.lit(m) for m in modules]).cast("array<string>")
    grid = learners.select("group_name", F.explode(module_array).alias("module"), "learners")
    responders = (latest.select("email", "module").distinct().join(members, "email")
                  .groupBy("group_name", "module")
                  .agg(F.count(F.lit(1)).alias("responders")))
    return (grid.join(responders, ["group_name", "module"], "left")
            .select("group_name", "module", "learners",
                    F.coalesce(F.col("responders"), F.lit(0)).cast("bigint").alias("responders"))
            .withColumn("share", F.col("responders") / F.col("learners")))


def approx_module_reach(surveys: DataFrame) -> DataFrame:
    """Approximate distinct emails per module from mergeable theta sketches."""
    return (surveys.where(F.col("email").isNotNull() & F.col("tab").contains(MODULE_SEP))
            .groupBy(after_first("tab", MODULE_SEP).alias("module"))
            .agg(F.theta_sketch_agg(F.concat(F.lit("="), "email"), THETA_LG_NOMINAL_ENTRIES).alias("sk"))
            .select("module", F.theta_sketch_estimate("sk").cast("double").alias("reach")))


# Rank error of the quantile summaries: 1 / accuracy of the group's row count.
QUANTILE_ACCURACY = 10_000


def approx_answer_length_quantiles(surveys: DataFrame) -> DataFrame:
    """Exact count and approximate median and 90th percentile of answer length (code
    points) per question, over every submission."""
    answers = (surveys.select("tab_ord", F.explode("answers").alias("a"))
               .where(F.col("a.answer").isNotNull())
               .select("tab_ord", F.col("a.question").alias("question"),
                       F.length("a.answer").alias("len")))
    q = F.percentile_approx("len", [0.5, 0.9], QUANTILE_ACCURACY)
    return (answers.groupBy("tab_ord", "question")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("tab_ord", "question", "n",
                    F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90")))


def module_completion_funnel(gp: DataFrame, latest: DataFrame,
                             modules: list[tuple[int, str]]) -> DataFrame:
    """Drop-off across the course's modules, in tab order.

    Per module: ``responded``, rostered learners with a latest submission in it, and
    ``reached``, those who also answered every earlier module; ``learners`` is the
    number of rostered learners.  Each learner's answered tabs are gathered once
    (at most one entry per module), then one aggregation counts every module.
    """
    tabs = [t for t, _ in modules]
    answered = (latest.join(rostered_emails(gp), "email", "left_semi")
                .groupBy("email").agg(F.collect_set("tab_ord").alias("tabs")))
    per_learner = rostered_emails(gp).join(answered, "email", "left").select(
        F.coalesce(F.col("tabs"), F.array().cast("array<int>")).alias("tabs"))
    counts = [F.count(F.lit(1)).alias("learners")]
    for k, t in enumerate(tabs):
        earlier = F.array(*[F.lit(x) for x in tabs[: k + 1]])
        counts.append(F.count_if(F.array_contains("tabs", F.lit(t))).alias(f"r{k}"))
        counts.append(F.count_if(F.size(F.array_except(earlier, F.col("tabs"))) == 0)
                      .alias(f"c{k}"))
    totals = per_learner.agg(*counts)
    rows = F.array(*[F.struct(F.lit(t).cast("int").alias("tab_ord"), F.lit(m).alias("module"),
                              F.lit(k + 1).cast("int").alias("position"),
                              F.col(f"r{k}").alias("responded"), F.col(f"c{k}").alias("reached"))
                     for k, (t, m) in enumerate(modules)]) if modules else \
        F.array().cast("array<struct<tab_ord:int,module:string,position:int,responded:bigint,"
                       "reached:bigint>>")
    return (totals.select("learners", F.explode(rows).alias("r"))
            .select("r.tab_ord", "r.module", "r.position", "r.responded", "r.reached",
                    "learners"))


def module_tabs(surveys: DataFrame) -> list[tuple[int, str]]:
    """(tab_ord, module) of the workbook's module tabs in tab order (schema-sized)."""
    rows = (surveys.where(F.col("tab").contains(MODULE_SEP))
            .select("tab_ord", after_first("tab", MODULE_SEP).alias("module"))
            .distinct().collect())
    return sorted((r["tab_ord"], r["module"]) for r in rows)
