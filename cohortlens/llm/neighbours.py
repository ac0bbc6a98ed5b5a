"""Nearest neighbours of vectors: inverted lists, scanned by growing numbers of dimensions.

Vectors are dealt to the list of their nearest centre, and a query searches the lists
nearest to it.  Within a list all vectors are rotated at random, so the distance over a
few columns estimates the whole one.  Columns are read block by block, and a test drops a
candidate as soon as its partial distance shows that it can hardly be among the nearest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.frames import cut_lineage, read_table
from cohortlens.llm.labels import bounded_sample

SAMPLE = 50_000  # vectors that the centres are fitted on
ROWS_OF_A_LIST = 512
MOST_LISTS = 2048
RECALL = 0.97  # share of the nearest that the searched lists should hold
TRIALS = 256  # queries that it is measured with
ROWS_AT_ONCE = 20_000  # longer lists are split among tasks
COLUMNS_AT_ONCE = 16
CONFIDENCE = 2.1  # of the test that drops candidates
SEED = 11


@dataclass
class Lists:
    centres: np.ndarray

    def order(self, vectors: np.ndarray) -> np.ndarray:
        """Squared distances to the centres, less the vector's own norm."""
        return (self.centres ** 2).sum(axis=1) - 2 * vectors @ self.centres.T


def fit_lists(sample: np.ndarray, count: int, rounds: int = 10) -> Lists:
    """Centres by k-means from a seeded start; empty ones keep their place."""
    random = np.random.default_rng(SEED)
    lists = Lists(sample[random.permutation(len(sample))[:count]])
    for _ in range(rounds):
        nearest = np.concatenate([lists.order(part).argmin(axis=1) for part in np.array_split(sample, len(sample) // 8192 + 1)])
        size = np.bincount(nearest, minlength=len(lists.centres))
        order = np.argsort(nearest, kind="stable")
        filled = size > 0
        sums = np.add.reduceat(sample[order], (np.cumsum(size) - size)[filled], axis=0)
        centres = lists.centres.copy()
        centres[filled] = sums / size[filled, None]
        lists = Lists(centres)
    return lists


def lists_to_search(lists: Lists, sample: np.ndarray, k: int) -> int:
    """How many lists hold ``RECALL`` of the true neighbours, by full distances within the sample.

    Vectors in clear clusters need few lists, and vectors without structure need most.
    """
    own = np.concatenate([lists.order(part).argmin(axis=1) for part in np.array_split(sample, len(sample) // 8192 + 1)])
    norms, needed, k = (sample ** 2).sum(axis=1), [], min(k, len(sample) - 1)
    for queries in np.array_split(sample[:TRIALS], TRIALS // 16):
        near = np.argpartition(norms - 2 * queries @ sample.T, k, axis=1)[:, :k + 1]  # with the query itself
        places = lists.order(queries).argsort(axis=1).argsort(axis=1)
        needed.append(np.take_along_axis(places, own[near], axis=1).ravel())
    return int(np.quantile(np.concatenate(needed), RECALL)) + 1


def usable(vector: Column) -> Column:
    """Whether a vector takes part: no null, infinite or missing component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def scan(query: np.ndarray, rotated: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
    """Positions of the candidates that may be among the ``k`` nearest of a rotated query.

    ``candidates`` are rotated too.  The first ones are measured in full to set the limit.
    """
    count, size = candidates.shape
    if count <= 4 * k:
        return np.arange(count)
    start = ((candidates[:4 * k] - rotated) ** 2).sum(axis=1)
    limit = np.partition(start, k - 1)[k - 1]
    left, partial = np.arange(count), np.zeros(count)
    for column in range(0, size, COLUMNS_AT_ONCE):
        end = min(column + COLUMNS_AT_ONCE, size)
        partial = partial + ((candidates[left, column:end] - rotated[column:end]) ** 2).sum(axis=1)
        slack = (1 + CONFIDENCE / np.sqrt(end)) ** 2 * end / size if end < size else 1 + 1e-9
        near = partial <= limit * slack
        left, partial = left[near], partial[near]
    return left


def _search(k: int, rotation: np.ndarray):
    def run(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        columns = ["query_id", "vec_id", "score"]
        if queries.empty or candidates.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids, vectors = candidates["id"].to_numpy(), np.stack(candidates["vector"]).astype(np.float64)
        turned, found = vectors @ rotation, []
        for query_id, query in zip(queries["query_id"], queries["query"]):
            query = np.asarray(query, dtype=np.float64)
            near = scan(query, query @ rotation, turned, k + 1)
            near = near[ids[near] != query_id]
            exact = np.sqrt(((vectors[near] - query) ** 2).sum(axis=1))
            best = np.lexsort((ids[near], exact))[:k]
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near][best], "score": exact[best]}))
        return pd.concat(found)[columns]

    return run


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, id_column: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors of every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``score`` is the Euclidean distance in double precision; ties go to the smaller id.
    Unusable vectors (see ``usable``), and those of another length than most, take no part.
    Queries search as many lists as ``lists_to_search`` finds, and more if these hold fewer
    than ``k`` others, so a small table is searched whole.  Of equal vectors only the ``k + 1``
    smallest ids can be in a result; the others needn't be searched.
    """
    rows = vectors.where(usable(F.col(vector))).select(F.col(id_column).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    size = rows.agg(F.mode(F.size("vector"), True)).first()[0]
    rows = rows.where(F.size("vector") == F.lit(size or 0))
    sample = bounded_sample(rows, "id", SAMPLE).select("vector").toPandas()["vector"]
    schema = "query_id long, vec_id long, score double"
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    total = rows.count()
    sample = np.stack(sample)
    lists = fit_lists(sample, int(min(max(1, total // ROWS_OF_A_LIST), MOST_LISTS, len(sample))))

    searched = lists_to_search(lists, sample, k)

    @F.pandas_udf("int")
    def nearest_list(batch: pd.Series) -> pd.Series:
        return pd.Series(lists.order(np.stack(batch)).argmin(axis=1))

    copy = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    candidates = cut_lineage(rows.withColumn("copy", copy).where(F.col("copy") <= k + 1).drop("copy")
                             .withColumn("list", nearest_list("vector")))
    sizes = {row["list"]: row["count"] for row in candidates.groupBy("list").count().collect()}
    sizes = np.array([sizes.get(i, 0) for i in range(len(lists.centres))])
    parts = -(-sizes // ROWS_AT_ONCE)

    @F.pandas_udf("array<struct<list:int,part:int>>")
    def probed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            orders = lists.order(np.stack(batch)).argsort(axis=1, kind="stable")
            enough = np.maximum((np.cumsum(sizes[orders], axis=1) <= k).sum(axis=1) + 1, searched)
            yield pd.Series([[{"list": int(i), "part": p} for i in order[:n] for p in range(parts[i])]
                             for order, n in zip(orders, enough)])

    queries = rows.where(is_query).select(F.col("id").alias("query_id"), F.col("vector").alias("query")).withColumn(
        "place", F.explode(probed("query"))).select("query_id", "query", "place.*")
    parts_of = F.array(*(F.lit(int(max(p, 1))) for p in parts))
    candidates = candidates.withColumn("part", F.pmod(F.xxhash64("id"), parts_of[F.col("list")]).cast("int"))
    rotation = np.linalg.qr(np.random.default_rng(SEED).normal(size=(size, size)))[0]
    found = queries.groupBy("list", "part").cogroup(candidates.groupBy("list", "part")).applyInPandas(_search(k, rotation), schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all embeddings."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("id") % 100 == 0)
