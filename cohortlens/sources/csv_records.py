"""Read CSV files in many tasks, also where quoted values hold line breaks.

Spark splits a text file into ranges of bytes and gives each to a task.  A task can't tell by
itself whether its range begins inside a quoted value, where a line end doesn't end the record.
So one job first notes for every range how it would end if it began outside a quoted value, and
how if it began inside one.  Following these notes from the start of each file tells where every
range really begins.  A second pass then puts the lines of each range together to records; only
records that cross a border between ranges are shuffled.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CSV_VALUES = {"escape": '"', "mode": "PERMISSIVE",
              "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
              # A quoted empty value ("") stays '', an unquoted empty one is NULL.
              "nullValue": "\u0000"}

# A quote opens a value only at its start, and closes it unless another quote follows.
OPENING = re.compile(r'(?:^|,)"')
CLOSING = re.compile(r'[^"]*+(?:""[^"]*+)*+"')

COMPLETE, GOES_ON, BEGINS = 0, 1, 2  # what a range holds of a record


def leaves_open(line: str, opened: bool) -> bool:
    """Whether a line ends inside a quoted value, if it begins inside one or not."""
    if '"' not in line:
        return opened
    at = 0
    while True:
        if opened:
            closing = CLOSING.match(line, at)
            if not closing:
                return True
            at = closing.end()
        opening = OPENING.search(line, at)
        if not opening:
            return False
        at, opened = opening.end(), True


def export_name(path: str) -> str:
    """The name of a file, or of the folder that holds it if Spark wrote it as a part."""
    folder, name = unquote(path).split("/")[-2:]
    return folder if name.startswith("part-") else name


@dataclass
class CsvFiles:
    """Column names by file name, files whose values hold line breaks, and the ranges that begin inside a value.

    A file without a complete first record in its first range has no column names.
    """

    headers: dict[str, list[str]] = field(default_factory=dict)
    with_breaks: set[str] = field(default_factory=set)
    opened: set[tuple[str, int]] = field(default_factory=set)


def _lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.text(paths, lineSep="\n").select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"),
        F.unix_micros("_metadata.file_modification_time").alias("modified"), "value")


def _by_range(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[tuple[str, int, int], list[str]]]:
    """Lines of one range after another; a long range comes in several portions."""
    for batch in batches:
        ranges = batch[["path", "start"]].ne(batch[["path", "start"]].shift()).any(axis=1).cumsum()
        for _, part in batch.groupby(ranges):
            yield (part.path.iloc[0], part.start.iloc[0], part.modified.iloc[0]), part.value.tolist()


def look_at(spark: SparkSession, paths: list[str]) -> CsvFiles:
    """Find the column names of all files, and how their ranges begin, in one job.

    One row per range reaches Spark's driver.
    """
    def notes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, ends, first, header, breaks = None, [], None, None, False

        def note() -> pd.DataFrame:
            return pd.DataFrame([[at[0], at[1], *ends, header, breaks]],
                                columns=["path", "start", "closed", "opened", "header", "breaks"])

        for found, lines in _by_range(batches):
            if found != at:
                if at:
                    yield note()
                at, ends, header, breaks = found, [False, True], None, False
                first = [] if at[1] == 0 else None
            for line in lines:
                ends = [leaves_open(line, end) for end in ends] if ends[0] != ends[1] else [leaves_open(line, ends[0])] * 2
                breaks = breaks or ends[0]
                if first is not None:
                    first.append(line)
                    if not ends[0]:
                        record = "\n".join(first).removeprefix("﻿").removesuffix("\r")
                        header, first = next(csv.reader(io.StringIO(record, newline="")), None), None
        if at:
            yield note()

    rows = _lines(spark, paths).mapInPandas(
        notes, "path string, start long, closed boolean, opened boolean, header array<string>, breaks boolean").collect()
    files, path, inside = CsvFiles(), None, False
    for row in sorted(rows, key=lambda row: (row.path, row.start)):
        inside = inside and row.path == path
        path = row.path
        if inside:
            files.opened.add((path, row.start))
        if inside or row.breaks:
            files.with_breaks.add(export_name(path))
        if row.start == 0 and row.header:
            files.headers.setdefault(export_name(path), row.header)
        inside = row.opened if inside else row.closed
    return files


def csv_records(spark: SparkSession, paths: list[str], files: CsvFiles) -> DataFrame:
    """The text of each record (``record``) after the first of its file, with ``path`` and ``modified``."""
    opened_ranges = files.opened

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, opened, kind, held, header = None, False, COMPLETE, [], False
        for found, lines in _by_range(batches):
            rows = []
            if found != at:
                if held:
                    rows.append((*at, BEGINS if kind == COMPLETE else GOES_ON, "\n".join(held)))
                at, held, header = found, [], found[1] == 0
                opened = found[:2] in opened_ranges
                kind = GOES_ON if opened else COMPLETE
            for line in lines:
                held.append(line)
                opened = leaves_open(line, opened)
                if not opened:
                    if not header:
                        rows.append((*at, kind, "\n".join(held)))
                    kind, held, header = COMPLETE, [], False
            yield pd.DataFrame(rows, columns=["path", "start", "modified", "kind", "record"])
        if held:
            yield pd.DataFrame([(*at, BEGINS if kind == COMPLETE else GOES_ON, "\n".join(held))],
                               columns=["path", "start", "modified", "kind", "record"])

    found = _lines(spark, paths).mapInPandas(records, "path string, start long, modified long, kind int, record string")
    if files.opened:
        earlier = Window.partitionBy("path").orderBy("start", "kind")
        parts = found.where(F.col("kind") != COMPLETE).withColumn("nth", F.count_if(F.col("kind") == BEGINS).over(earlier))
        joined = parts.groupBy("path", "nth").agg(F.max("modified").alias("modified"), F.array_sort(
            F.collect_list(F.struct("start", "kind", "record"))).alias("parts"))
        found = found.where(F.col("kind") == COMPLETE).select("path", "modified", "record").unionByName(
            joined.select("path", "modified", F.array_join("parts.record", "\n").alias("record")))
    # In a file whose lines end in CR and LF, line breaks inside values become LF.
    record = F.when(F.endswith("record", F.lit("\r")), F.replace(F.regexp_replace("record", "\r\\z", ""), F.lit("\r\n"), F.lit("\n")))
    return found.select("path", "modified", F.coalesce(record, "record").alias("record")).where("record <> ''")


def read_csv(spark: SparkSession, paths: list[str], files: CsvFiles, names: list[str]) -> DataFrame:
    """Rows of files that share the columns ``names``, as text, with ``_file_name`` and ``_file_modified_at``."""
    frames = []
    columns = ", ".join(f"_{i} string" for i in range(len(names)))
    plain = [path for path in paths if path.split("/")[-1] not in files.with_breaks]
    if plain:
        frames.append(spark.read.schema(columns).options(**CSV_VALUES, header="true", multiLine="false").csv(plain).select(
            F.struct(*[f"_{i}" for i in range(len(names))]).alias("row"), F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_modification_time").alias("modified")))
    broken = [path for path in paths if path.split("/")[-1] in files.with_breaks]
    if broken:
        frames.append(csv_records(spark, broken, files).select(
            F.from_csv("record", columns, {**CSV_VALUES, "multiLine": "true"}).alias("row"), "path",
            F.timestamp_micros("modified").alias("modified")))
    folder, name = (F.element_at(F.split("path", "/"), at) for at in (-2, -1))
    decoded = F.url_decode(F.regexp_replace(F.when(name.startswith("part-"), folder).otherwise(name), r"\+", "%2B"))
    return reduce(DataFrame.unionByName, frames).select(
        *[F.col(f"row._{i}").alias(name) for i, name in enumerate(names)], decoded.alias("_file_name"),
        F.col("modified").cast("timestamp_ntz").alias("_file_modified_at"))
