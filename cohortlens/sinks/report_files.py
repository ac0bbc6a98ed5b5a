"""A Spark data source that writes one CSV file per report, under the report's own name.

Tasks write files under temporary names, and the job gives them their names once all tasks have
ended; a failed job deletes what its tasks wrote.  Files lie in
``folder_id=<id>/report_name=<name>/<name>``, so the reports can be read as one table too.  Paths
can be in any store that pyarrow opens.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import csv, fs
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.types import StructType

FORMAT = "report_files"
KEYS = ("folder_id", "report_name")
HAS_ROW = "has_row"  # false in the row that only asks for a report

# Characters Spark escapes as %XX in partition folder names (Hive's rule), plus control characters.
_PARTITION_ESCAPED = set('"#%\'*/:=?\\\x7f{[]^')
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_dir_name(column: str, value: str | None) -> str:
    """The folder name Spark gives ``column=value`` when writing with ``partitionBy``."""
    if value is None or value == "":
        return f"{column}={NULL_PARTITION}"
    escaped = "".join(f"%{ord(ch):02X}" if ch in _PARTITION_ESCAPED or ord(ch) < 0x20 else ch
                      for ch in value)
    return f"{column}={escaped}"


def report_path(base: str, folder_id: str | None, report_name: str, part: int = 1) -> str:
    """Where a report lies; further parts of a large one have their number before the suffix."""
    stem, dot, suffix = report_name.replace("/", "%2F").rpartition(".")
    name = f"{stem}{dot}{suffix}" if part == 1 else f"{stem or suffix} ({part}){dot}{suffix if stem else ''}"
    return "/".join([base, partition_dir_name("folder_id", folder_id), partition_dir_name("report_name", report_name), name])


@dataclass
class Written(WriterCommitMessage):
    """Files of one task: folder id, report name and temporary path, in the order of their rows."""

    task: int
    files: list[tuple[str | None, str, str]]


class ReportFileWriter(DataSourceArrowWriter):
    def __init__(self, path: str):
        self.path = path

    def write(self, batches: Iterator[pa.RecordBatch]) -> Written:
        """Write rows that come sorted by report, one file after another."""
        from pyspark import TaskContext

        store, base = fs.FileSystem.from_uri(self.path)
        store.create_dir(f"{base}/_parts", recursive=True)
        files, file, writer = [], None, None
        try:
            for batch in batches:
                start = 0
                keys = [batch.column(key) for key in KEYS]
                while start < len(batch):
                    report = tuple(key[start].as_py() for key in keys)
                    end = start + 1
                    while end < len(batch) and tuple(key[end].as_py() for key in keys) == report:
                        end += 1
                    rows = batch.slice(start, end - start)
                    rows = rows.filter(rows.column(HAS_ROW)).drop_columns([*KEYS, HAS_ROW])
                    if not files or files[-1][:2] != report:
                        if writer:
                            writer.close()
                            file.close()
                        files.append((*report, f"{base}/_parts/{uuid.uuid4().hex}.csv"))
                        file = store.open_output_stream(files[-1][2])
                        writer = csv.CSVWriter(file, rows.schema)
                    if len(rows):
                        writer.write_batch(rows)
                    start = end
        finally:
            if writer:
                writer.close()
                file.close()
        return Written(TaskContext.get().partitionId(), files)

    def commit(self, messages: list[Written | None]) -> None:
        store, base = fs.FileSystem.from_uri(self.path)
        parts: dict[tuple[str | None, str], int] = {}
        for message in sorted(filter(None, messages), key=lambda m: m.task):
            for folder_id, name, written in message.files:
                part = parts[folder_id, name] = parts.get((folder_id, name), 0) + 1
                target = report_path(base, folder_id, name, part)
                store.create_dir(target.rpartition("/")[0], recursive=True)
                store.move(written, target)

    def abort(self, messages: list[Written | None]) -> None:
        store, _ = fs.FileSystem.from_uri(self.path)
        for message in filter(None, messages):
            for _, _, written in message.files:
                store.delete_file(written)


class ReportFiles(DataSource):
    """``write.format("report_files")``: rows sorted by ``folder_id`` and ``report_name`` within tasks."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def writer(self, schema: StructType, overwrite: bool) -> ReportFileWriter:
        return ReportFileWriter(self.options["path"])
