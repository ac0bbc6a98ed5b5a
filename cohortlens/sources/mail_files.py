"""Read a folder of saved mails as a stream of ``messages`` rows."""

from __future__ import annotations

from collections.abc import Iterator
from email import message_from_string, policy

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.sources.tables import SCHEMAS

FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def mail_text(content: bytes) -> str:
    """A mail as text; a body that isn't UTF-8 is read byte by byte."""
    try:
        return content.decode("utf-8")
    except UnicodeDecodeError:
        return content.decode("latin-1")


def _with_headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        raw = batch["content"].map(mail_text)
        headers = [message_from_string(text.replace("\r\n\r\n", "\n\n", 1).split("\n\n", 1)[0] + "\n\n", policy=policy.compat32)
                   for text in raw]
        yield pd.DataFrame({
            "name": batch["name"], "received_at": batch["received_at"],
            "sender": [None if h["From"] is None else str(h["From"]) for h in headers],
            "subject": [None if h["Subject"] is None else str(h["Subject"]) for h in headers], "raw": raw})


def read_mail_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Mails saved as ``.eml`` files in ``folder``, each read once as it arrives, all of them unread.

    The file's name is the message id if it's a number (``1234.eml``); otherwise a hash of the name is.
    """
    reader = spark.readStream.format("binaryFile").schema(FILE_SCHEMA).option("pathGlobFilter", "*.eml")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    name = F.regexp_replace(F.element_at(F.split("path", "/"), -1), r"\.eml$", "")
    files = reader.load(folder).select(name.alias("name"), F.col("modificationTime").alias("received_at"), "content")
    mails = files.mapInPandas(_with_headers, "name string, received_at timestamp, sender string, subject string, raw string")
    return mails.select(
        F.coalesce(F.col("name").try_cast("bigint"), F.xxhash64("name")).alias("message_id"),
        F.col("received_at").cast("timestamp_ntz").alias("received_at"), "sender", F.lit(False).alias("seen"),
        "subject", "raw").select(*SCHEMAS["messages"].names)
