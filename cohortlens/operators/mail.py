"""Export notifications from the mailbox: which notices count, their plain-text
parts, download links, course check, target file names and the winning notice per
file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions.text import remove_line_breaks, title_case


class NoExportMessages(RuntimeError):
    """No unread export notification from the platform: nothing to download."""


class ExportCourseMismatch(RuntimeError):
    """A survey-result export names another course than the one being reported."""


def is_export_message(platform: str) -> Column:
    """Unread, subject contains ``export`` and sender contains the platform name, both
    ignoring case.  A NULL subject never matches."""
    return (~F.col("seen") & F.lower(F.col("subject")).contains("export")
            & F.lower(F.col("sender")).contains(platform.lower()))


def filter_export_messages(messages: DataFrame, platform: str) -> DataFrame:
    """Unread export notifications from the platform."""
    return (messages.where(is_export_message(platform))
            .select("message_id", "received_at", "sender", "subject"))


def require_export_messages(filtered: DataFrame) -> DataFrame:
    """Stop the run when no message qualifies."""
    if filtered.isEmpty():
        raise NoExportMessages("no unread export notification from the platform")
    return filtered


TEXT_PART_SCHEMA = T.StructType([
    T.StructField("message_id", T.LongType()), T.StructField("part_index", T.IntegerType()),
    T.StructField("subject", T.StringType()), T.StructField("text", T.StringType())])


def text_part_splitter(per_message: bool = False, carry: tuple[str, ...] = ()):
    """A function from Arrow batches of (message_id, raw, *carry) to text/plain parts.

    By default it yields one row per part; with ``per_message`` one row per message
    holding the list of its part texts, so later steps stay per row (and stateless on
    a stream).  Built as a closure with its imports inside, so it is shipped to the
    Python workers by value and needs nothing installed there beyond the standard
    library and pandas.
    """

    def split(batches):
        import email
        from email import policy

        import pandas as pd

        def text_parts(raw):
            msg = email.message_from_string(raw, policy=policy.compat32)
            subject = msg.get("Subject")
            texts = []
            for part in msg.walk():
                if part.get_content_type() != "text/plain":
                    continue
                encoding = str(part.get("Content-Transfer-Encoding", "")).strip().lower()
                if encoding not in ("base64", "quoted-printable"):
                    texts.append(part.get_payload())  # the raw mail is text already
                    continue
                payload = part.get_payload(decode=True)
                if payload is None:
                    continue
                charset = part.get_content_charset() or "us-ascii"
                try:
                    texts.append(payload.decode(charset, errors="replace"))
                except LookupError:
                    texts.append(payload.decode("utf-8", errors="replace"))
            return (None if subject is None else str(subject)), texts

        for pdf in batches:
            if per_message:
                out = {"message_id": [], "texts": []}
                out.update({c: [] for c in carry})
                for row in pdf.itertuples(index=False):
                    raw = getattr(row, "raw")
                    _, parts = text_parts(raw) if raw is not None else (None, [])
                    out["message_id"].append(getattr(row, "message_id"))
                    out["texts"].append(parts)
                    for c in carry:
                        out[c].append(getattr(row, c))
                yield pd.DataFrame(out)
                continue
            ids, idx, subjects, texts = [], [], [], []
            for message_id, raw in zip(pdf["message_id"], pdf["raw"]):
                if raw is None:
                    continue
                subject, parts = text_parts(raw)
                for i, text in enumerate(parts, start=1):
                    ids.append(message_id)
                    idx.append(i)
                    subjects.append(subject)
                    texts.append(text)
            yield pd.DataFrame({"message_id": pd.Series(ids, dtype="int64"),
                                "part_index": pd.Series(idx, dtype="int32"),
                                "subject": pd.Series(subjects, dtype="object"),
                                "text": pd.Series(texts, dtype="object")})

    return split


def message_text_parts(messages: DataFrame) -> DataFrame:
    """One row per text/plain part of each raw message, transfer encoding undone.

    MIME parsing is the one step with no built-in Spark function; it runs as an
    Arrow-batched Python function on the executors, each task parsing its own
    messages.
    """
    return messages.select("message_id", "raw").mapInPandas(text_part_splitter(), TEXT_PART_SCHEMA)


# 'Click here' ends a line; the next line starts with '( ', and the link runs to the
# ' )' that is followed by a line break and ' to download'.
LINK_PATTERN = r"(?s)Click here[^\n]*\n\( (.*?) \)\r?\n to download"


def message_texts(messages: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per message: message_id, the carried columns and ``texts``, the list of
    its decoded text/plain parts in document order."""
    fields = [T.StructField("message_id", T.LongType())]
    fields += [messages.schema[c] for c in carry]
    fields.append(T.StructField("texts", T.ArrayType(T.StringType())))
    return (messages.select("message_id", "raw", *carry)
            .mapInPandas(text_part_splitter(per_message=True, carry=carry), T.StructType(fields)))


def links_in_texts(texts: Column | str = "texts") -> Column:
    """Distinct links of a message's part texts, first occurrence first."""
    found = F.transform(texts, lambda t: F.regexp_extract_all(t, F.lit(LINK_PATTERN), 1))
    return F.array_distinct(F.transform(F.flatten(found), lambda link: remove_line_breaks(link)))


def extract_export_links(parts: DataFrame) -> DataFrame:
    """Download links found in the plain-text parts, one row per part and link.

    A message that repeats a link in two parts gives two rows.  Parts without a link give none."""
    return (parts.select("message_id", remove_line_breaks("subject").alias("subject"), "part_index",
                         F.posexplode(F.regexp_extract_all("text", F.lit(LINK_PATTERN), 1)).alias("link_index", "link"))
            .withColumn("link", remove_line_breaks("link"))
            .select("message_id", "subject", "link", "part_index", "link_index"))


SURVEY_COURSE_PATTERN = r"Survey Results For (.* .*\d{4}) - "


def validate_export_course(filtered: DataFrame, course: str) -> DataFrame:
    """Course named by each survey-result export, and whether it is this course."""
    subject = remove_line_breaks("subject")
    found = F.nullif(F.regexp_extract(subject, SURVEY_COURSE_PATTERN, 1), F.lit(""))
    return (filtered.where(subject.contains("Survey Results"))
            .select("message_id", found.alias("found_course"))
            .withColumn("matches", F.coalesce(F.col("found_course") == F.lit(course),
                                              F.lit(False))))


def assert_export_course(checked: DataFrame) -> None:
    """Stop the run when any survey-result export names another course."""
    bad = checked.where(~F.col("matches")).select("found_course").distinct().limit(20).collect()
    if bad:
        names = sorted(str(r["found_course"]) for r in bad)
        raise ExportCourseMismatch(f"survey exports of other courses in the mailbox: {names}")


def classify_columns(course: str, subject: Column | str = "subject") -> dict[str, Column]:
    """Report type, report name and saved file name from an export notice's subject.

    The lower-cased subject's text between the first and second ``': '`` is split on
    ``' for '``: type, then name (a name holding ``' for '`` is cut there).
    """
    subject = F.col(subject) if isinstance(subject, str) else subject
    s = F.lower(remove_line_breaks(subject))
    middle = F.get(F.split(s, ": "), 1)
    pieces = F.split(middle, " for ")
    report_type = title_case(F.get(pieces, 0))
    name = title_case(F.get(pieces, 1))
    is_users = report_type == "Users"
    report_name = F.when(is_users, F.lit(None).cast("string")).otherwise(name)
    own_file = (F.lower(name) == F.lower(F.lit(course))) | s.contains("survey results")
    file_name = (F.when(middle.isNull(), F.lit(None).cast("string"))
                 .when(is_users, F.lit("User Report.csv"))
                 .when(name.isNull(), F.lit(None).cast("string"))
                 .when(own_file, F.concat(report_type, F.lit("_"), name, F.lit(".csv")))
                 .otherwise(F.concat(F.lit("Group_"), report_type, F.lit("_"), name,
                                     F.lit(".csv"))))
    return {"report_type": report_type.alias("report_type"),
            "report_name": report_name.alias("report_name"),
            "file_name": file_name.alias("file_name")}


def classify_exports(filtered: DataFrame, course: str) -> DataFrame:
    """Report type, report name and saved file name of each export notice."""
    return filtered.select("message_id", *classify_columns(course).values())


def latest_export_per_file(classified: DataFrame, links: DataFrame) -> DataFrame:
    """Per target file name, the notice with the greatest message id (a later export
    replaces an earlier one), its first link and how many notices it supersedes.

    Partial aggregation keeps one candidate per file name and task before the
    shuffle, however many times a report was re-sent.
    """
    first_link = (links.groupBy("message_id")
                  .agg(F.min(F.struct("part_index", "link_index", "link")).alias("l"))
                  .select("message_id", F.col("l.link").alias("link")))
    candidates = (classified.where(F.col("file_name").isNotNull())
                  .join(first_link, "message_id"))
    best = F.max_by(F.struct("message_id", "link", "report_type", "report_name"),
                    F.col("message_id"))
    return (candidates.groupBy("file_name")
            .agg(best.alias("b"), F.count(F.lit(1)).alias("n"))
            .select("file_name", "b.message_id", "b.link", "b.report_type", "b.report_name",
                    (F.col("n") - 1).alias("superseded")))


def missing_group_exports(participants: DataFrame, latest_exports: DataFrame,
                          rosters: DataFrame) -> DataFrame:
    """Per participant group: the roster export file it should have, whether a notice
    for it is in the mailbox, and how many roster rows carry that file name."""
    expected = participants.select(
        "group_name",
        F.concat(F.lit("Group_Progress Report_"), title_case("group_name"), F.lit(".csv"))
        .alias("expected_file"))
    noticed = (latest_exports.select(F.col("file_name").alias("expected_file")).distinct()
               .withColumn("noticed", F.lit(True)))
    rows = (rosters.groupBy(F.col("file_name").alias("expected_file"))
            .agg(F.count(F.lit(1)).alias("roster_rows")))
    return (expected.join(noticed, "expected_file", "left")
            .join(rows, "expected_file", "left")
            .select("group_name", "expected_file",
                    F.coalesce(F.col("noticed"), F.lit(False)).alias("noticed"),
                    F.coalesce(F.col("roster_rows"), F.lit(0)).cast("bigint")
                    .alias("roster_rows")))
