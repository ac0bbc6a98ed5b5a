"""Small helpers that the operators of this package share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.session import ensure_checkpoint_dir

ROWS_AT_ONCE = 500  # results that a Python worker holds before it hands them on
BLANKS = " \t-\r"  # white space between words: the space and the control characters 9 to 13


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def cut_lineage(frame: DataFrame) -> DataFrame:
    """Write a table that several later steps read to the shared checkpoint folder."""
    ensure_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def free_name(frame: DataFrame, wanted: str) -> str:
    """A column name that the table doesn't have yet, whatever the case."""
    taken = {name.lower() for name in frame.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def results_in_parts(texts: pd.Series, of: Callable[[str], tuple], names: list[str]) -> Iterator[pd.DataFrame]:
    """A function's results for texts, ``ROWS_AT_ONCE`` at a time, so that few are held in memory."""
    for start in range(0, len(texts), ROWS_AT_ONCE):
        yield pd.DataFrame([of(text or "") for text in texts.iloc[start:start + ROWS_AT_ONCE]], columns=names)


def map_text(text: Column, returns: str, prepare: Callable[[], Callable[[str], tuple]]) -> Column:
    """Apply a function of one text in Arrow batches; ``returns`` lists the fields of the struct.

    ``prepare`` runs once per task and gives the function.  Null texts count as empty.
    """
    names = T.StructType.fromDDL(returns).names

    @F.pandas_udf(T.StructType.fromDDL(returns))
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        of = prepare()
        for texts in batches:
            yield from results_in_parts(texts, of, names)

    return run(text)
