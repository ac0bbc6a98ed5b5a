"""Labelled documents to learn from, chosen alike by all classifiers of this package."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_column: str, folds: int) -> Column:
    """The remainder of the CRC-32 of the id, written as text."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def bounded_sample(ids: DataFrame, id_column: str, bound: int) -> DataFrame:
    """All rows, or about ``bound`` of them chosen by a hash of the id."""
    count = ids.count()
    if count <= bound:
        return ids
    return ids.where(F.pmod(F.xxhash64(F.lit("sample"), id_column), F.lit(1_000_000)) < int(1_000_000 * bound / count))
