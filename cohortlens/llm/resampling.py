"""Draw documents that resemble a target set, by importance resampling.

Words and runs of words are features, counted in hashed buckets.  A bucket's gain says how
much likelier its features are in the target than in the documents, in thousandths of a
natural logarithm.  A document's weight is the mean gain of its features.  Each weight gets a
seeded Gumbel draw on top, so the highest scores are a sample without replacement in which
documents like the target are likelier.

The cutoff between drawn and undrawn documents is found without sorting all of them: every
partition gives the median of its remaining scores, and the median of these, weighted by what
remains in each, rules out at least a quarter of all remaining scores at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.frames import cut_lineage, free_name, map_text, read_table
from cohortlens.operators.ordering import with_global_position

BUCKETS = 10_000
LONGEST_RUN = 2  # words
LEAST_WORDS = 20
PERCENT = 25
SEED = 7
LAST_ID = 2**63 - 1  # stands for a missing id, so these come last among ties

# Lower-cases A-Z and keeps digits, letters and all bytes beyond ASCII; the rest separates words.
WORD_BYTES = bytes(byte + 32 if 65 <= byte <= 90 else byte if 48 <= byte <= 57 or 97 <= byte <= 122 or byte > 127 else 32
                   for byte in range(256))


def feature_buckets(text: str, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of every run of up to ``LONGEST_RUN`` words."""
    words = text.encode().translate(WORD_BYTES).split()
    further = [b" " + word for word in words]
    runs = [list(map(crc32, words))]
    for length in range(2, LONGEST_RUN + 1):  # a run's checksum goes on from that of the run without its last word
        runs.append(list(map(crc32, further[length - 1:], runs[-1])))
    return len(words), np.fromiter(chain.from_iterable(runs), dtype=np.int64) % buckets


def bucket_counts(docs: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall in each bucket."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for value in batch["text"]:
                total += np.bincount(feature_buckets(value or "", buckets)[1], minlength=buckets)
        yield pd.DataFrame({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    counts = np.zeros(buckets)
    for row in (docs.select(F.col(text).alias("text")).mapInPandas(count, "bucket int, n long")
                .groupBy("bucket").agg(F.sum("n").alias("n")).collect()):  # one row per bucket
        counts[row.bucket] = row.n
    return counts


def bucket_gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Gain of each bucket from the counts of both sides, each count one higher so that none is zero."""
    buckets = len(docs)
    ratio = (target + 1) * (docs.sum() + buckets) / ((docs + 1) * (target.sum() + buckets))
    return np.array([math.floor(1000 * math.log(r)) for r in ratio], dtype=np.int64)


def with_importance(docs: DataFrame, target: DataFrame, name: str = "importance", text: str = "text") -> DataFrame:
    """All rows and columns, and a struct of ``n_words``, ``n_features`` and ``weight``.

    Null, empty and wordless texts have no features and the weight 0.  An empty target or
    table counts as one feature in each bucket.  A column called ``name`` is replaced.
    """
    gains = bucket_gains(bucket_counts(docs, text), bucket_counts(target))

    def of(value: str) -> tuple[int, int, int]:
        words, found = feature_buckets(value)
        return words, len(found), int(gains[found].sum()) // max(len(found), 1)

    return docs.withColumn(name, map_text(F.col(text), "n_words long, n_features long, weight long", lambda: of))


def gumbel(doc_id: Column, seed: int = SEED) -> Column:
    """A draw from the Gumbel distribution in thousandths, the same for an id in every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    even = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-1000 * F.log(-F.log(even)))


def nth_smallest(values: DataFrame, nth: int) -> int | None:
    """The ``nth`` smallest (from 1) of a column of integers called ``value``; None beyond the last.

    One row per partition reaches Spark's driver in each round.
    """
    def medians(pivot: int | None):
        def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            left = np.concatenate([np.empty(0, np.int64), *(batch["value"].to_numpy() for batch in batches)])
            sides = [left] if pivot is None else [left[left < pivot], left[left > pivot]]
            if len(left):
                yield pd.DataFrame([[len(left), *chain.from_iterable(
                    (len(side), np.partition(side, len(side) // 2)[len(side) // 2] if len(side) else 0)
                    for side in (sides * 2)[:2])]])
        return split

    def weighted_median(sizes: pd.Series, middles: pd.Series) -> int:
        order = np.argsort(middles.to_numpy(), kind="stable")
        reached = np.cumsum(sizes.to_numpy()[order])
        return int(middles.to_numpy()[order][np.searchsorted(reached, reached[-1] / 2)])

    pivot, remaining = None, values
    while True:
        rows = remaining.mapInPandas(medians(pivot), "n long, n_below long, below long, n_above long, above long").toPandas()
        below, above, n = int(rows.n_below.sum()), int(rows.n_above.sum()), int(rows.n.sum())
        if pivot is None:
            if not 1 <= nth <= n:
                return None
            pivot = weighted_median(rows.n_below, rows.below)
        elif nth <= below:
            remaining, pivot = remaining.where(F.col("value") < pivot), weighted_median(rows.n_below, rows.below)
        elif nth > n - above:
            nth -= n - above
            remaining, pivot = remaining.where(F.col("value") > pivot), weighted_median(rows.n_above, rows.above)
        else:
            return pivot


def draw(weighed: DataFrame, percent: int = PERCENT, name: str = "importance", id_column: str = "doc_id",
         seed: int = SEED) -> DataFrame:
    """Add ``score`` and ``rank`` to the struct of ``with_importance``, for all rows.

    Of the rows with at least ``LEAST_WORDS`` words, ``percent`` in a hundred have a rank,
    from 1 for the highest score, ties to the smaller id; the others have none.  Ids are
    integers; rows without one come last among ties.  Rows that share id and score are drawn
    in any order.
    """
    scored = cut_lineage(weighed.withColumn(name, F.col(name).withField(
        "score", F.col(f"{name}.weight") + gumbel(F.col(id_column), seed))))
    long_enough = F.col(f"{name}.n_words") >= LEAST_WORDS
    score, tie = F.col(f"{name}.score"), F.coalesce(F.col(id_column).cast("long"), F.lit(LAST_ID))
    drawn = percent * scored.where(long_enough).count() // 100
    taken = F.lit(False)
    lowest = nth_smallest(scored.where(long_enough).select((-score).alias("value")), drawn)
    if lowest is not None:
        above = scored.where(long_enough & (score > -lowest)).count()
        last = nth_smallest(scored.where(long_enough & (score == -lowest)).select(tie.alias("value")), drawn - above)
        taken = long_enough & ((score > -lowest) | ((score == -lowest) & (tie <= last)))
    place = free_name(scored, "place")
    winners = with_global_position(scored.where(taken), [score.desc(), tie], place)
    ranked = winners.withColumn(place, F.when(F.col(place) <= drawn, F.col(place)))  # the last key may occur twice
    return ranked.unionByName(scored.where(~taken).withColumn(place, F.lit(None).cast("long"))).withColumn(
        name, F.col(name).withField("rank", F.col(place))).drop(place)


def document_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of all documents by likeness to the benchmark texts, and the rank of those drawn."""
    docs = with_importance(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                           read_table(spark, data_dir, "benchmark"))
    return draw(docs.drop("text")).select(
        "doc_id", "importance.n_features", "importance.weight", "importance.score", "importance.rank")
