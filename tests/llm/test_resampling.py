import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from cohortlens.llm.resampling import draw, nth_smallest, with_importance

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain(docs, target):
    """Features, weight, score and rank of each id, without Spark."""
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        return len(words), [crc32(f.encode()) % 10_000 for f in [*words, *map(" ".join, zip(words, words[1:]))]]

    found = {i: features(text) for i, text in docs}
    s, t = Counter(), Counter()
    for _, buckets in found.values():
        s.update(buckets)
    for text in target:
        t.update(features(text)[1])
    rows = {}
    for i, (words, buckets) in found.items():
        gains = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in buckets]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, words]
    order = sorted((i for i in rows if rows[i][4] >= 20), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(order[:25 * len(order) // 100], 1):
        rows[i][3] = rank
    return {i: tuple(row[:4]) for i, row in rows.items()}


def words_like(rng, first, n):
    return " ".join(f"{first}{rng.randrange(40)}" for _ in range(n))


def test_equals_a_plain_version(spark):
    rng = random.Random(3)
    docs = [(i, words_like(rng, rng.choice("ab"), rng.randrange(60))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "!?"), (303, "Éa-B É " * 30), (304, docs[0][1]), (305, "word " * 50_000)]
    target = [words_like(rng, "a", 50) for _ in range(20)] + [None]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("rank", F.lit("kept"))
    found = draw(with_importance(table, spark.createDataFrame([(t,) for t in target], "text string")))
    assert found.columns == ["doc_id", "text", "rank", "importance"]
    rows = {r.doc_id: (r.importance.n_features, r.importance.weight, r.importance.score, r.importance["rank"]) for r in found.collect()}
    assert rows == plain(docs, target)
    drawn = Counter(text[0] for i, text in docs if rows[i][3])
    assert drawn["a"] > 2 * drawn["b"]  # as many of both would be drawn by chance


def test_repeated_rows_and_missing_ids_fill_the_draw_exactly(spark):
    table = spark.createDataFrame([(None, "same words " * 10)] * 5 + [(1, "same words " * 10)] * 7, "doc_id long, text string")
    found = draw(with_importance(table, table)).select("importance.*").collect()
    assert len(found) == 12
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert draw(with_importance(none, one)).count() == 0
    assert draw(with_importance(one, none)).select("importance.rank").first()[0] is None


@pytest.mark.parametrize("values", [[5], [3, 3, 3, 3], list(range(1000)), [i * i % 17 for i in range(500)] + [2**62, -2**62]])
def test_selection_equals_sorting(spark, values):
    table = spark.createDataFrame([(v,) for v in values], "value long").repartition(7)
    for nth in {1, 2, len(values) // 3, len(values) - 1, len(values)} - {0}:
        assert nth_smallest(table, nth) == (sorted(values)[nth - 1] if nth <= len(values) else None)
    assert nth_smallest(table, len(values) + 1) is None
