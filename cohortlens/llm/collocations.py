"""Mine phrases whose words occur together far more often than by chance.

Texts are cut into pieces at punctuation, and pieces into words.  Runs of words form a weighted
de Bruijn graph: a node is a run of four words, and an edge joins two nodes that overlap in
three, so it is a run of five words, weighted by how often it occurs.  Only edges and single words are
counted in the texts, and at the ends of pieces the shorter runs that are left.  A phrase then occurs as
often as all edges that leave it, plus the ends of pieces that begin with it.

A phrase that goes on in one way nearly every time it occurs lies on a path without branches.
Such paths are compacted into their longest phrase, so parts of phrases aren't reported.

A phrase is as rare as the rarest pair of words in it, so an edge ends early where a rare pair
begins.  That keeps most of the graph from being shuffled and changes no count that is reported.

A phrase that begins or ends with a usual word, one that occurs more than u times, scores less than
1000 * n / u among n words.  In a large corpus the best phrases all score more, so such phrases are
left out at first.  Only languages whose best phrases don't all reach that score are counted in full.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.frames import cut_lineage, read_table

LONGEST = 5  # words
LEAST = 100  # occurrences
PASSES_ON = 100  # per cent of a phrase's occurrences that lie in one longer phrase
BEST = 2000  # phrases of each language
USUAL = 5000  # occurrences, above which a word is usual
MOST_USUAL = 100_000  # words that are treated as usual, the most frequent ones
NO_LANGUAGE = "und"
BLOCK = 2_000_000  # bytes of text
FILTER_BITS = 27  # the filter of common pairs has 2 ** 27 bits
KEY_BITS = 40  # of a hash, to count pairs by

BREAK = b"\xff"  # occurs in no text
# Lower-cases A-Z, and turns punctuation and line ends into breaks.
PIECE_BYTES = bytes(byte + 32 if 65 <= byte <= 90 else BREAK[0] if byte in b".,;:!?\n\v\f\r" else byte
                    for byte in range(256))
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


def word_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    """Words of one language, some ``BLOCK`` of text at a time, and how many each has up to the end of its piece."""
    def words(texts: list[bytes]) -> tuple[list[bytes], np.ndarray]:
        pieces = [piece.split() for piece in BREAK.join(texts).split(BREAK)]
        lengths = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        ends = np.repeat(np.cumsum(lengths), lengths)
        return list(chain.from_iterable(pieces)), ends - np.arange(len(ends))

    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            held, size = [], 0
            for text in texts:
                data, start = text.encode().translate(PIECE_BYTES), 0
                while start < len(data):
                    end = data.find(BREAK, start + BLOCK)
                    end = len(data) if end < 0 else end
                    held.append(data[start:end])
                    size, start = size + end - start, end + 1
                    if size >= BLOCK:
                        yield lang, *words(held)
                        held, size = [], 0
            yield lang, *words(held)


def word_counts(docs: DataFrame, least: int) -> DataFrame:
    """Every ``word`` that occurs ``least`` times, by ``lang``; the empty word counts all words."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, words, _ in word_blocks(batches):
            found = Counter(words)
            found[b""] = len(words)
            yield pd.DataFrame({"lang": lang, "word": [word.decode() for word in found], "n": list(found.values())})

    return (docs.mapInPandas(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= least) | (F.col("word") == "")))


def pair_keys(lang: str, words: list[bytes]) -> np.ndarray:
    """Hashes of each word with the next one."""
    own = np.array([crc32(lang.encode())], dtype=np.uint64) * FACTORS[2]
    single = np.fromiter(map(crc32, words), dtype=np.uint64, count=len(words)) * FACTORS[0] + own
    return single[:-1] * FACTORS[1] + single[1:]


def common_pairs(docs: DataFrame, least: int) -> np.ndarray:
    """A filter with a bit for every pair of words that occurs ``least`` times, and for few others.

    Its size is fixed.  The more pairs are common, the less it keeps out, but it never keeps out a common one.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, words, left in word_blocks(batches):
            keys = pair_keys(lang, words)[left[:-1] > 1] >> np.uint64(64 - KEY_BITS)
            keys, n = np.unique(keys, return_counts=True)
            yield pd.DataFrame({"key": keys.view(np.int64), "n": n})

    bit = F.shiftright("key", KEY_BITS - FILTER_BITS) + 1
    parts = (docs.mapInPandas(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
             .groupBy(F.bitmap_bucket_number(bit).alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect())
    found = np.zeros((2 ** FILTER_BITS // 2**15, 2**12), dtype=np.uint8)
    for row in parts:
        found[row.part - 1] = np.frombuffer(row.bits, dtype=np.uint8)
    return found.ravel()


def longest_runs(docs: DataFrame, common: np.ndarray, usual: dict[str, set[bytes]]) -> DataFrame:
    """Edges and ends of pieces (``run``) of two words or more, with their weight ``n``.

    A run that begins with a usual word is cut after its last word that isn't usual.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, words, left in word_blocks(batches):
            bit = pair_keys(lang, words) >> np.uint64(64 - FILTER_BITS)
            is_common = common[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 == 1
            goes_on = np.zeros(len(words) + LONGEST, dtype=bool)
            goes_on[:len(bit)] = is_common & (left[:-1] > 1)
            length = np.ones(len(words), dtype=np.int64)
            further = np.ones(len(words), dtype=bool)
            for step in range(LONGEST - 1):
                further = further & goes_on[step:step + len(words)]
                length += further
            if lang in usual:
                at = np.arange(len(words))
                is_usual = np.fromiter(map(usual[lang].__contains__, words), dtype=bool, count=len(words))
                last = np.maximum.accumulate(np.where(is_usual, -1, at))[at + length - 1]
                length = np.where(is_usual, last - at + 1, length)
            starts = np.flatnonzero(length > 1)
            runs = Counter(b" ".join(words[at:at + n]) for at, n in zip(starts.tolist(), length[starts].tolist()))
            if runs:
                yield pd.DataFrame({"lang": lang, "run": [run.decode() for run in runs], "n": list(runs.values())})

    return docs.mapInPandas(count, "lang string, run string, n long").groupBy("lang", "run").agg(F.sum("n").alias("n"))


def with_language(docs: DataFrame) -> DataFrame:
    """``lang`` and ``text``; a missing language is ``und`` and a missing text empty."""
    return docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))


def phrase_counts(docs: DataFrame, least: int = LEAST, words: DataFrame | None = None, usual: DataFrame | None = None) -> DataFrame:
    """Every run of up to ``LONGEST`` words that occurs at least ``least`` times, by ``lang``, with its ``length``.

    ``docs`` has ``lang`` and ``text``; a missing language is ``und`` and a missing text empty.
    The empty phrase has the length 0 and counts all words of the language.  ``words`` are the
    ``word_counts``, if known.  Longer phrases that begin and end with ``usual`` words are not all counted.
    """
    docs = with_language(docs)
    words = word_counts(docs, least) if words is None else words
    held = defaultdict(set)
    for row in usual.collect() if usual is not None else []:
        held[row.lang].add(row.word.encode())
    runs = longest_runs(docs, common_pairs(docs, least), dict(held))
    starts = F.explode(F.sequence(F.lit(2), F.size(F.split("run", " ")))).alias("length")
    longer = (runs.select("lang", "run", "n", starts)
              .groupBy("lang", F.expr("substring_index(run, ' ', length)").alias("phrase"), "length")
              .agg(F.sum("n").alias("n")).where(F.col("n") >= least))
    return words.select("lang", F.col("word").alias("phrase"), F.when(F.col("word") == "", 0).otherwise(1).alias("length"),
                        "n").unionByName(longer)


def collocations(docs: DataFrame, least: int = LEAST, best: int = BEST, usual: int | None = None) -> DataFrame:
    """The ``best`` phrases of each language by how much likelier they are than their parts by chance.

    A phrase is cut in two where that explains it best.  ``a`` is how often it occurs, ``l`` and
    ``r`` how often its parts do, ``n`` the number of words, and the score a * n / (l * r) in
    thousandths.  Ties go to the more frequent phrase, then to the first by its bytes.

    With ``usual``, phrases that begin or end with a word that occurs more often are only counted in
    languages where one of them may be among the best.  The result is the same, and large tables take less work.
    """
    if usual is None:
        return best_phrases(cut_lineage(phrase_counts(docs, least)), best)
    docs = with_language(docs)
    words = cut_lineage(word_counts(docs, min(least, usual)))
    ends = cut_lineage(words.where((F.col("n") > usual) & (F.col("word") != "")).orderBy(F.desc("n")).limit(MOST_USUAL)
                       .select("lang", "word"))
    found = cut_lineage(best_phrases(cut_lineage(phrase_counts(docs, least, words, ends)), best, ends))
    settled = found.groupBy("lang").agg(F.count("*").alias("rows"), F.min("score").alias("score"), F.max("n").alias("n")).where(
        (F.col("rows") == best) & (F.col("score") > F.call_function("div", 1000 * F.col("n"), F.lit(usual))))
    unsettled = cut_lineage(ends.select("lang").distinct().join(settled, "lang", "left_anti"))
    if unsettled.isEmpty():
        return found
    return found.join(unsettled, "lang", "left_anti").unionByName(
        collocations(docs.join(F.broadcast(unsettled), "lang", "left_semi"), least, best))


def best_phrases(counts: DataFrame, best: int, usual: DataFrame | None = None) -> DataFrame:
    """Score the phrases of ``phrase_counts`` that neither begin nor end with a ``usual`` word, and rank the ``best``."""
    phrases = counts.where("length > 1").withColumnRenamed("n", "a")
    longer = phrases.where("length > 2").select("lang", F.explode(F.array(
        F.expr("substring_index(phrase, ' ', length - 1)"), F.expr("substring_index(phrase, ' ', 1 - length)"))).alias("phrase"),
        "a").groupBy("lang", "phrase").agg(F.max("a").alias("onward"))
    ends = phrases.join(longer, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("onward") < PASSES_ON * F.col("a"), F.lit(True)))
    for side in (1, -1) if usual is not None else ():
        end = usual.select("lang", F.col("word").alias("end"))
        ends = ends.withColumn("end", F.substring_index("phrase", " ", side)).join(end, ["lang", "end"], "left_anti").drop("end")
    cuts = ends.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("length") - 1))).withColumns({
        "first": F.expr("substring_index(phrase, ' ', cut)"), "rest": F.expr("substring_index(phrase, ' ', cut - length)")})
    first, rest = (counts.where("length > 0").select("lang", F.col("phrase").alias(part), F.col("n").alias(name))
                   for part, name in (("first", "l"), ("rest", "r")))
    total = counts.where("length = 0").select("lang", "n")
    a, n, left, right = (F.col(name).cast("decimal(19,0)") for name in "anlr")
    scored = (cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"]).join(total, "lang")
              .withColumn("score", F.call_function("div", 1000 * (a * n), left * right))
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("cut")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= best).select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best phrases of each language in all documents."""
    return collocations(read_table(spark, data_dir, "documents"), usual=USUAL)
