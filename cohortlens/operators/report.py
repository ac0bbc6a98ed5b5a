"""The wide master report: one row per rostered learner and group with progress,
attendance markers, latest survey answers, eligibility and credential status.

The report's columns depend on the data (sessions attended, survey modules and
their questions).  They are found first, with small aggregate queries whose
schema-sized results reach the driver.  The rows are then built from per-email
aggregates (attendance, per-module answer sets) left-joined on the email key, and
credential rows joined last.  Everything wide
happens last.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.rules import (
    ATTENDANCE_COUNT_COLUMN, ATTENDANCE_MARKER_PREFIX, ATTENDED, CONCAT_SUFFIX,
    CREDENTIAL_STATUS_COLUMN, DROP_COLUMN_TERMS, ELIGIBILITY_COLUMN, GROUP_COLUMN,
    LEAD_COLUMNS, NOTES_COLUMN, PROGRESS_DISPLAY, RATING_COLUMN, SURVEY_FIXED_HEADERS,
    THANK_YOU_TEXT, WELCOME_MODULE,
)
from cohortlens.functions.text import sheet_time
from cohortlens.operators import attendance as att
from cohortlens.operators import surveys as srv
from cohortlens.operators.roster import rostered_emails


def is_dropped(column_name: str) -> bool:
    """Token and typed-name columns leave the report (case-sensitive match)."""
    return any(term in column_name for term in DROP_COLUMN_TERMS)


def drop_columns_by_pattern(candidates: DataFrame) -> DataFrame:
    """Each candidate column name with whether it survives the drop."""
    name = F.col("column_name")
    dropped = F.lit(False)
    for term in DROP_COLUMN_TERMS:
        dropped = dropped | name.contains(term)
    return candidates.select("column_name").distinct().select("column_name", (~dropped).alias("kept"))


@dataclass
class ModuleLayout:
    tab_ord: int
    module: str
    questions: list[str]
    has_rule: bool

    @property
    def headers(self) -> list[str]:
        return list(SURVEY_FIXED_HEADERS) + self.questions

    @property
    def column_names(self) -> list[str]:
        """Master column name of each header, made unique within the module."""
        seen: dict[str, int] = {}
        names = []
        for header in self.headers:
            name = f"{self.module}_{header}"
            if name in seen:
                seen[name] += 1
                name = f"{name}_{seen[name]}"
            else:
                seen[name] = 0
            names.append(name)
        return names


@dataclass
class MasterLayout:
    """The data-dependent columns of the master report."""

    labels: list[str]
    modules: list[ModuleLayout]
    eligibility: bool
    master_columns: list[str] = field(default_factory=list)
    summaries: dict[str, str] = field(default_factory=dict)  # answer summary column: its module

    def __post_init__(self):
        cols = [display for _, display in PROGRESS_DISPLAY]
        cols += [GROUP_COLUMN, ATTENDANCE_COUNT_COLUMN]
        cols += [ATTENDANCE_MARKER_PREFIX + label for label in self.labels]
        for m in self.modules:
            cols += [c for c in m.column_names if not is_dropped(c)]
            if m.has_rule:
                cols.append(m.module + CONCAT_SUFFIX)
                self.summaries[cols[-1]] = m.module
        if self.eligibility:
            cols.append(ELIGIBILITY_COLUMN)
        cols += [CREDENTIAL_STATUS_COLUMN, NOTES_COLUMN]
        self.master_columns = cols

    @property
    def final_columns(self) -> list[str]:
        """Master columns by rank: the lead (present or not), each answer summary beside
        the first thank-you column of its module, the rating, then the rest as they were."""
        rank = {name: (0, i) for i, name in enumerate(LEAD_COLUMNS)}
        for i, (summary, module) in enumerate(self.summaries.items()):
            rank.setdefault(summary, (1, i, 0))
            thanks = [name for name in self.master_columns if module + THANK_YOU_TEXT in name]
            for name in thanks[:1]:
                rank.setdefault(name, (1, i, 1))
        rank.setdefault(RATING_COLUMN, (2,))
        names = dict.fromkeys([*LEAD_COLUMNS, *self.master_columns])
        return sorted(names, key=lambda name: rank.get(name, (3,)))


def master_layout(gp: DataFrame, sessions: DataFrame, surveys: DataFrame,
                  course: str) -> MasterLayout:
    """Find the sessions and modules that become columns.

    Two small aggregate queries, run concurrently; one row per session label and one
    per module tab reach the driver.
    """
    rostered = rostered_emails(gp).withColumn("_rostered", F.lit(True))
    labels_query = (sessions.join(rostered, "email", "left")
                    .groupBy("label").agg(F.min("tab_ord").alias("first_tab_ord"),
                                          F.max("_rostered").alias("attended")))
    module = srv.after_first("tab", srv.MODULE_SEP)
    tabs_query = (surveys.where(F.col("tab").contains(srv.MODULE_SEP))
                  .groupBy("tab_ord", "tab").agg(F.min(srv.question_list()).alias("questions"))
                  .select("tab_ord", module.alias("module"), "questions",
                          srv.has_concat_rule(module).alias("has_rule")))
    with ThreadPoolExecutor(max_workers=2) as pool:
        label_rows, tab_rows = pool.map(lambda q: q.collect(), [labels_query, tabs_query])
    all_first = {r["label"]: r["first_tab_ord"] for r in label_rows}
    labels = sorted((r["label"] for r in label_rows if r["attended"]),
                    key=lambda label: (all_first[label], label.encode("utf-8")))
    modules = [ModuleLayout(r["tab_ord"], r["module"], list(r["questions"] or []),
                            bool(r["has_rule"]))
               for r in sorted(tab_rows, key=lambda r: r["tab_ord"])]
    names = [m.module for m in modules]
    repeated = sorted({n for n in names if names.count(n) > 1})
    if repeated:
        raise ValueError(f"two survey tabs share a module name: {repeated}")
    return MasterLayout(labels, modules, srv.course_has_eligibility(course))


def _module_struct(m: ModuleLayout, eligibility: bool) -> Column:
    """One latest submission of module ``m`` as a struct of its report cells.

    The cells are one SQL expression: a module can have dozens of questions, and one
    expression is one call into the JVM instead of several per question.
    """
    values = ["submitted_at", "token", "first_name", "last_name"]
    values += [f"get(answers, {j}).answer" for j in range(len(m.questions))]
    expr = F.expr("named_struct(" + ", ".join(f"'f{i}', {v}" for i, v in enumerate(values)) + ")")
    if m.has_rule:
        expr = expr.withField("concat", srv.concat_expr("module"))
    if eligibility and m.module == WELCOME_MODULE:
        expr = expr.withField("elig", srv.eligibility_expr())
    return expr


def attendance_pivot(pairs: DataFrame, labels: list[str]) -> DataFrame:
    """Per email: distinct sessions attended and one ``ATTENDED``-or-NULL cell per
    label, in the given order.  One aggregation with a conditional cell per label,
    combined map-side before the shuffle."""
    cells = [F.max(F.when(F.col("label") == F.lit(label), F.lit(ATTENDED))).alias(f"_att{i}")
             for i, label in enumerate(labels)]
    return pairs.groupBy("email").agg(F.count(F.lit(1)).alias("_att_n"), *cells)


# Tied submissions of a module that share one report row.
TIES_IN_A_ROW = 1000
SHARE = "_share"  # number of a row among those that an email's ties are dealt to
TIED = "_tied"  # tab_ord and digest of the tied submissions in a row


def survey_answer_sets(latest: DataFrame, gp: DataFrame, layout: MasterLayout) -> DataFrame:
    """Per rostered email, for each module the set of its distinct latest submissions
    as report-cell structs (column ``_m<k>``); an empty set when it has none.

    If ``latest`` counts ``ties``, an email with more than ``TIES_IN_A_ROW`` of them in a
    module has several rows, and each submission is in one of these.  So a shared mailbox
    whose submissions all tie is never gathered in one row or task.
    """
    rostered_latest = latest.join(rostered_emails(gp), "email", "left_semi")
    keys, sets = ["email"], []
    if "ties" in latest.columns:
        share = F.pmod(F.xxhash64(*srv.LATEST_COLUMNS), F.ceil(F.col("ties") / TIES_IN_A_ROW))
        rostered_latest = rostered_latest.withColumn(SHARE, F.when(F.col("ties") > TIES_IN_A_ROW, share).otherwise(0))
        keys.append(SHARE)
        submission = F.struct("tab_ord", srv.submission_digest().alias("digest"))
        sets.append(F.collect_set(F.when(F.col("ties") > 1, submission)).alias(TIED))
    sets += [F.collect_set(F.when(F.col("tab_ord") == F.lit(m.tab_ord),
                                  _module_struct(m, layout.eligibility))).alias(f"_m{k}")
             for k, m in enumerate(layout.modules)]
    if not sets:
        return rostered_latest.select("email").distinct()
    return rostered_latest.groupBy(*keys).agg(*sets)


def _tied_cells(submissions: str, cell: str) -> Column:
    """One cell for all tied submissions: their common value, or each value with its submission's number.

    The submissions of a row are in one order for all cells, so equal numbers belong together.
    """
    values = f"{submissions}.{cell}"
    return F.expr(f"""CASE WHEN size({submissions}) <= 1 OR size(array_distinct({values})) = 1 THEN get({submissions}, 0).{cell}
        ELSE array_join(filter(transform({values}, (value, i) -> '(' || (i + 1) || ') ' || value), value -> value IS NOT NULL), '\n') END""")


def add_survey_answers(rows: DataFrame, answer_sets: DataFrame, layout: MasterLayout,
                       display: dict[str, Column], ties_as_rows: bool = False) -> DataFrame:
    """Attach every module's latest answers side by side.

    Tied submissions share the learner's row.  With ``ties_as_rows`` their sets are
    exploded one module after another, which gives one row per combination.  A module
    without submissions leaves its cells NULL.  Registers the display name of every kept
    cell in ``display``.
    """
    return add_answer_cells(rows.join(answer_sets, "email", "left"), layout, display, ties_as_rows)


def add_answer_cells(rows: DataFrame, layout: MasterLayout, display: dict[str, Column], ties_as_rows: bool) -> DataFrame:
    """``add_survey_answers`` for rows that have their answer sets already."""
    out, eligibility_col = rows, None
    for k, m in enumerate(layout.modules):
        out = out.withColumn(f"_m{k}", F.explode_outer(f"_m{k}") if ties_as_rows else F.array_sort(f"_m{k}"))

        def cell(name: str, submissions: str = f"_m{k}") -> Column:
            return F.col(f"{submissions}.{name}") if ties_as_rows else _tied_cells(submissions, name)

        for j, name in enumerate(m.column_names):
            if not is_dropped(name):
                display[name] = cell(f"f{j}")
        if m.has_rule:
            display[m.module + CONCAT_SUFFIX] = cell("concat")
        if layout.eligibility and m.module == WELCOME_MODULE:
            flag = F.col(f"_m{k}.elig") if ties_as_rows else F.array_max(f"_m{k}.elig")
            eligibility_col = F.coalesce(flag, F.lit(""))
    if layout.eligibility:
        display[ELIGIBILITY_COLUMN] = eligibility_col if eligibility_col is not None else F.lit("")
    return out


def add_credential_columns(rows: DataFrame, credentials: DataFrame) -> DataFrame:
    """Left join of credential status and notes on the exact email; repeated
    credential rows multiply rows.  The rows keep their email partitioning, so only
    the credential side is shuffled, and an email with many credential rows streams
    through the join."""
    creds = credentials.select("email", F.col("credential_status").alias("_cred_status"),
                               F.col("notes").alias("_cred_notes"))
    return rows.join(creds, "email", "left")


def sort_by_email(rows: DataFrame) -> DataFrame:
    """Final report order: Email, then Group (a range-partitioned sort)."""
    return rows.orderBy("email", "group_name")


def build_master(gp: DataFrame, sessions: DataFrame, latest: DataFrame,
                 credentials: DataFrame, layout: MasterLayout,
                 sort: bool = True, ties_as_rows: bool = False) -> DataFrame:
    """Rows of the master report in final column order."""
    return report_rows(learner_rows(gp, sessions, latest, credentials, layout), layout, sort, ties_as_rows)


def learner_rows(gp: DataFrame, sessions: DataFrame, latest: DataFrame, credentials: DataFrame,
                 layout: MasterLayout) -> DataFrame:
    """All that the reports say of each learner-by-group row, before it's laid out in columns.

    Attendance and survey answers are first reduced to one row per email: the count
    and markers, and per module the set of distinct latest submissions (ties kept).
    These aggregates are hash-partitioned by email, so joining them to the
    learner-by-group rows needs no further shuffle of their side.  Credential rows join
    last, so repeated credential rows multiply the report.
    """
    base = gp.select("email", "group_name", *[c for c, _ in PROGRESS_DISPLAY if c != "email"])
    rows = base.join(attendance_pivot(att.rostered_pairs(sessions, gp), layout.labels), "email", "left")
    rows = rows.join(survey_answer_sets(latest, gp, layout), "email", "left")
    return add_credential_columns(rows, credentials)


def report_rows(rows: DataFrame, layout: MasterLayout, sort: bool = True, ties_as_rows: bool = False,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """``learner_rows`` in the report's columns, after those named in ``keep``.

    Tied submissions stay in the learner's row; with ``ties_as_rows`` they multiply the
    report, and a distinct set per module leaves exactly the rows a whole-row dedup would.
    Rows are sorted before their cells are made, as sorting reads its input twice.
    Display names (blanks, dots, whole sentences) are applied by the last ``select``.
    """
    display: dict[str, Column] = {}
    for src, name in PROGRESS_DISPLAY:
        display[name] = F.col(src)
    display[GROUP_COLUMN] = F.col("group_name")
    display[ATTENDANCE_COUNT_COLUMN] = F.coalesce(F.col("_att_n"), F.lit(0)).cast("bigint")
    for i, label in enumerate(layout.labels):
        display[ATTENDANCE_MARKER_PREFIX + label] = F.col(f"_att{i}")
    if sort:
        rows = sort_by_email(rows)
    rows = add_answer_cells(rows, layout, display, ties_as_rows)
    display[CREDENTIAL_STATUS_COLUMN] = F.col("_cred_status")
    display[NOTES_COLUMN] = F.col("_cred_notes")
    null = F.lit(None).cast("string")
    return rows.select(*keep, *[display.get(name, null).alias(name) for name in layout.final_columns])


def tied_submissions(rows: DataFrame) -> DataFrame:
    """Tied submissions of ``learner_rows`` as (email, tab_ord, digest).

    These are all that ``master_row_counts`` needs: a single submission doesn't multiply rows.
    """
    return rows.select("email", F.explode(TIED).alias("_one")).select("email", "_one.tab_ord", "_one.digest")


def master_row_counts(gp: DataFrame, latest: DataFrame, credentials: DataFrame) -> DataFrame:
    """Master rows each learner-by-group row produces: the product over modules of
    distinct tied latest rows, times the learner's credential rows (1 if none).

    ``latest`` has ``email``, ``tab_ord`` and whatever else tells submissions apart."""
    distinct_latest = (latest.join(rostered_emails(gp), "email", "left_semi")
                       .groupBy(*latest.columns).agg(F.lit(1).alias("_one")))
    per_module = distinct_latest.groupBy("email", "tab_ord").agg(F.count(F.lit(1)).alias("d"))
    exact = F.aggregate("counts", F.lit(1).cast("bigint"), lambda product, d: product * d)
    too_many = F.raise_error(F.concat(F.lit("more combinations of tied submissions than can be counted: "), "email"))
    tied = (per_module.groupBy("email").agg(F.collect_list("d").alias("counts"), F.product("d").alias("about"))
            .select("email", F.when(F.col("about") < 9e18, exact).otherwise(too_many.cast("bigint")).alias("tied_product")))
    cred = credentials.groupBy("email").agg(F.count(F.lit(1)).alias("credential_rows"))
    tp = F.coalesce(F.col("tied_product"), F.lit(1)).cast("bigint")
    cr = F.coalesce(F.col("credential_rows"), F.lit(1)).cast("bigint")
    return (gp.select("group_name", "user_id", "email")
            .join(tied, "email", "left").join(cred, "email", "left")
            .select("group_name", "user_id", "email", tp.alias("tied_product"),
                    cr.alias("credential_rows"), (tp * cr).alias("copies")))


def email_variant_report(sources: dict[str, DataFrame]) -> DataFrame:
    """Emails that differ only in case or surrounding white space across inputs.

    Distinct (email, table) pairs are formed first, so a busy account costs one row
    per table before the shuffle on the normalised form.
    """
    from cohortlens.functions.text import trim_unicode

    pairs = None
    for table, df in sources.items():
        part = df.where(F.col("email").isNotNull()).select("email", F.lit(table).alias("source"))
        pairs = part if pairs is None else pairs.unionByName(part)
    # One distinct over the union: each input is combined map-side, one shuffle.
    pairs = pairs.distinct()
    return (pairs.withColumn("form", F.lower(trim_unicode("email")))
            .groupBy("form").agg(F.sort_array(F.collect_set("email")).alias("variants"),
                                 F.sort_array(F.collect_set("source")).alias("sources"))
            .where(F.size("variants") >= 2))


def group_engagement_summary(gp: DataFrame, sessions: DataFrame, latest: DataFrame,
                             credentials: DataFrame, flags: DataFrame | None) -> DataFrame:
    """Per group: distinct learners, how many attended a session, their mean distinct
    sessions, how many answered any survey module, how many are eligible for the
    extended survey (NULL when the course takes none) and how many have a credential
    record.

    Each feature is an aggregate per email; the features join on email and the group
    totals are combined map-side, so a very large group costs no single task more
    than its share.
    """
    members = gp.select("group_name", "email").distinct()
    counts = att.attendance_count(sessions)
    answered = latest.select("email").distinct().withColumn("_answered", F.lit(1))
    credited = credentials.select("email").distinct().withColumn("_credited", F.lit(1))
    features = (members.join(counts, "email", "left").join(answered, "email", "left")
                .join(credited, "email", "left"))
    aggs = [F.count(F.lit(1)).alias("learners"),
            F.count_if(F.col("attendance_count") > 0).alias("attended"),
            F.avg(F.coalesce(F.col("attendance_count"), F.lit(0))).alias("mean_sessions"),
            F.count("_answered").alias("responded")]
    if flags is not None:
        eligible = (flags.where(F.col("flag") == "Yes").select("email").distinct()
                    .withColumn("_eligible", F.lit(1)))
        features = features.join(eligible, "email", "left")
        aggs.append(F.count("_eligible").alias("eligible"))
    else:
        aggs.append(F.lit(None).cast("bigint").alias("eligible"))
    aggs.append(F.count("_credited").alias("with_credential"))
    return features.groupBy("group_name").agg(*aggs)


def report_changes_since(gp: DataFrame, sessions: DataFrame, surveys: DataFrame, since: str) -> DataFrame:
    """Report columns of each learner whose values changed since a time.

    The values before come from the same rows without those submitted at or after ``since``;
    rows without a readable time count as old.  Only learners with a new submission have their
    latest answers compared.
    """
    learners, start = rostered_emails(gp), F.lit(since).cast("timestamp_ntz")
    is_old = F.coalesce(F.col("ts") < start, F.lit(True))
    none = F.array().cast("array<string>")
    attended = (sessions.join(learners, "email", "left_semi").withColumn("ts", sheet_time("submitted_at"))
                .groupBy("email", "label").agg(F.max(is_old).alias("known")).where(~F.col("known"))
                .select("email", F.concat(F.lit(ATTENDANCE_MARKER_PREFIX), "label").alias("column_name"),
                        none.alias("old_values"), F.array(F.lit(ATTENDED)).alias("new_values")))
    submissions = srv.module_submissions(surveys).join(learners, "email", "left_semi")
    changed = submissions.join(submissions.where(~is_old).select("email").distinct(), "email", "left_semi")

    def answers(rows: DataFrame, side: str) -> DataFrame:
        return (srv.keep_latest(rows).select("email", "module", F.explode("answers").alias("a"))
                .where(F.col("a.question").isNotNull() & F.col("a.answer").isNotNull())
                .select("email", F.concat("module", F.lit("_"), "a.question").alias("column_name"),
                        F.col("a.answer").alias("answer"), F.lit(side).alias("side")))

    def values(side: str) -> Column:
        return F.sort_array(F.collect_set(F.when(F.col("side") == side, F.col("answer")))).alias(f"{side}_values")

    replaced = (answers(changed.where(is_old), "old").unionByName(answers(changed, "new"))
                .groupBy("email", "column_name").agg(values("old"), values("new"))
                .where("old_values <> new_values"))
    return attended.unionByName(replaced)
