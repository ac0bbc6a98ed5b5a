"""Tell the language of texts with character language models.

Every language gets an interpolated Kneser-Ney model over runs of letters, counted in all
labelled documents.  A model is a few sorted arrays: hashes of runs of characters, and the share
of probability that each run takes of its context or leaves to shorter ones.  A text has the
language whose model needs the fewest bits for each of its characters.

The same documents calibrate the result: how sure a lead in bits is, and how many bits texts of
each language need.  For that, each half of them is measured with models of the other half.
Texts that need far more bits are rejected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.llm.frames import cut_lineage, read_table
from cohortlens.llm.labels import fold

FOLDS, HELD_OUT = 3, 1
ORDER = 4  # characters
MOST_RUNS = 2_000_000  # runs of characters that the models of all languages keep together
SURENESS = np.exp2(np.arange(-8.0, 1.0))  # what calibration chooses from
LEAST_CALIBRATED = 20  # documents of a language, or none of its texts is rejected
REJECTED = 0.001  # share of a language's own texts that may be rejected
BLOCK = 1_000_000  # characters
UNKNOWN = "und"

MARK, LETTER = 1, 2
BLANK = ord(" ")
PAD = " " * (ORDER - 1)  # two blanks in a row occur only before a text
# One odd factor for each place in a run of characters; a run's hash is the sum of its products.
FACTORS = np.random.default_rng(11).integers(2**62, 2**63, ORDER, dtype=np.uint64) * 2 + 1


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """``LETTER``, ``MARK`` (a sign on a letter) or 0 for each code point."""
    kinds, characters = np.zeros(0x110000, dtype=np.uint8), "".join(map(chr, range(0x110000)))
    for kind, pattern in ((MARK, r"\p{M}+"), (LETTER, r"\p{L}+")):
        for run in regex.finditer(pattern, characters):
            kinds[run.start():run.end()] = kind
    return kinds


def letter_blocks(texts: Iterable[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Lower-cased letters of texts, about ``BLOCK`` at a time, with one blank for all between.

    Gives their code points, the places that count, and the number of the text for each of
    these; the other places are only context.  Texts without a letter don't occur.
    """
    parts, numbers, size = [], [], 0
    kinds, pad = character_kinds(), np.full(len(PAD), BLANK, dtype=np.uint32)

    def block():
        codes = np.concatenate(parts)
        lengths = np.array([len(part) for part in parts])
        place = np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        counts = place >= len(PAD)
        return codes, np.flatnonzero(counts), np.repeat(numbers, lengths)[counts]

    for number, text in enumerate(texts):
        codes = np.frombuffer(f"{text.lower()} ".encode("utf-32-le"), dtype=np.uint32)
        kind = kinds[codes]
        if not (kind == LETTER).any():
            continue
        in_word = kind > 0
        stays = in_word.copy()
        stays[1:] |= in_word[:-1]  # what follows a word becomes its blank
        letters = np.concatenate([pad, np.where(in_word, codes, BLANK)[stays]]).astype(np.uint32)
        for start in range(len(PAD), len(letters), BLOCK):
            parts.append(letters[start - len(PAD):start + BLOCK])
            numbers.append(number)
            size += len(parts[-1])
            if size >= BLOCK:
                yield block()
                parts, numbers, size = [], [], 0
    if parts:
        yield block()


def run_hashes(codes: np.ndarray) -> list[np.ndarray]:
    """For each place, the hashes of the runs of 0, 1, 2 ... ``ORDER`` characters that end there."""
    codes = codes.astype(np.uint64)
    hashes = [np.zeros(len(codes), dtype=np.uint64)]
    for back, factor in enumerate(FACTORS):
        longer = hashes[-1].copy()
        longer[back:] += codes[:len(codes) - back] * factor
        hashes.append(longer)
    return hashes


def distinct_runs(codes: np.ndarray, places: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """``run_hashes``, an end of each distinct run of ``ORDER`` characters, and the number of the run at each place."""
    hashes = run_hashes(codes)
    same, found = pd.factorize(hashes[ORDER][places])  # doesn't sort, unlike np.unique
    ends = np.empty(len(found), dtype=np.int64)
    ends[same] = places
    return hashes, ends, same


@dataclass
class HashArray:
    """Numbers by hash, found by binary search."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> HashArray:
        order = np.argsort(keys)
        return cls(keys[order], values[order].astype(np.float32))

    def get(self, wanted: np.ndarray, default: float) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(wanted), default)
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.values[at], default)


@dataclass
class LanguageModels:
    """Per language and length of run: the share of its context that a run takes, and that a context leaves.

    ``sureness`` turns a lead in bits into a probability; ``usual`` and ``limit`` say how many
    bits a character of a language's texts needs, and how far above a text may be.
    """

    names: list[str] = field(default_factory=list)
    shares: list[list[tuple[HashArray, HashArray]]] = field(default_factory=list)
    characters: list[int] = field(default_factory=list)
    sureness: float = 1.0
    usual: np.ndarray | None = None
    limit: np.ndarray | None = None

    def bits(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of characters of each text, and bits that each language needs for all of them."""
        size, bits = np.zeros(len(texts)), np.zeros((len(texts), len(self.names)))
        for codes, places, numbers in letter_blocks(texts):
            hashes, ends, same = distinct_runs(codes, places)
            size += np.bincount(numbers, minlength=len(texts))
            for language, lengths in enumerate(self.shares):
                chance = np.full(len(ends), 1 / (self.characters[language] + 1))
                for length, (taken, left) in enumerate(lengths, 1):
                    chance = taken.get(hashes[length][ends], 0) + left.get(hashes[length - 1][ends - 1], 1) * chance
                bits[:, language] += np.bincount(numbers, weights=-np.log2(chance)[same], minlength=len(texts))
        return size, bits

    def predict(self, texts: list[str]) -> pd.DataFrame:
        size, bits = self.bits(texts)
        if not self.names:
            return pd.DataFrame({"lang": [UNKNOWN] * len(texts), "score": 0.0, "bits": 0.0, "rejected": size > 0})
        best, rows = bits.argmin(axis=1), np.arange(len(texts))
        least = bits[rows, best]
        per_character = least / np.maximum(size, 1)
        far = np.zeros(len(texts), dtype=bool) if self.limit is None else (
            (per_character - self.usual[best]) * np.sqrt(size) > self.limit[best])
        return pd.DataFrame({
            "lang": np.where(size > 0, np.array(self.names, dtype=object)[best], UNKNOWN),
            "score": np.where(size > 0, 1 / np.exp2(-self.sureness * (bits - least[:, None])).sum(axis=1), 0.0),
            "bits": per_character, "rejected": far & (size > 0)})


def count_runs(labelled: DataFrame, half: Column | None = None) -> DataFrame:
    """How often each language (``lang``) has each run of ``ORDER`` characters in its texts, by ``half`` of these."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (lang, part), texts in batch.groupby(["lang", "half"])["text"]:
                for codes, places, _ in letter_blocks(texts):
                    _, ends, same = distinct_runs(codes, places)
                    runs = codes[ends[:, None] + np.arange(1 - ORDER, 1)]
                    yield pd.DataFrame({"lang": lang, "half": part, "run": runs.view(f"<U{ORDER}").ravel(), "n": np.bincount(same)})

    return (labelled.where("lang IS NOT NULL AND text IS NOT NULL")
            .select("lang", (F.lit(0) if half is None else half).cast("int").alias("half"), "text")
            .mapInPandas(count, "lang string, half int, run string, n long")
            .groupBy("lang", "half", "run").agg(F.sum("n").alias("n")))


def fit(labelled: DataFrame, most: int = MOST_RUNS) -> LanguageModels:
    """Models of all languages in rows with ``lang`` and ``text``; rows without either don't count."""
    return fit_on_runs(cut_lineage(count_runs(labelled)), most)


def fit_on_runs(counted: DataFrame, most: int = MOST_RUNS) -> LanguageModels:
    """Models of all languages in counted runs of ``ORDER`` characters.

    Shorter runs count once for each character seen before them.  All texts are counted.  Only
    the runs that the models keep reach Spark's driver, at most ``most``: where a language has
    more, its rare ones are left to shorter runs.
    """
    lengths = [counted.groupBy("lang", "run").agg(F.sum("n").alias("n")).withColumn("length", F.lit(ORDER))]
    for length in range(ORDER - 1, 0, -1):
        lengths.append(lengths[-1].groupBy("lang", F.substring("run", 2, length).alias("run"))
                       .agg(F.count("*").alias("n")).withColumn("length", F.lit(length)))
    context = Window.partitionBy("lang", "length", F.expr("left(run, length - 1)"))
    runs = cut_lineage(reduce(DataFrame.unionByName, lengths).withColumn("total", F.sum("n").over(context)))
    size = F.floor(F.log2("n"))
    bins = runs.groupBy("lang", "length", size.alias("size")).agg(
        F.count("*").alias("runs"), F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice")).toPandas()
    names = sorted(bins.lang.unique())
    if not names:
        return LanguageModels()
    room, least, discount = most // (len(names) * ORDER), [], {}
    for (lang, length), sizes in bins.groupby(["lang", "length"]):
        once, twice = sizes.once.sum(), sizes.twice.sum()
        discount[lang, length] = min(max(once / (once + 2 * twice), 0.05), 0.95) if once else 0.5
        common = sizes.sort_values("size", ascending=False)
        fits = common["size"][common.runs.cumsum() <= room]
        least.append((lang, int(length), int(2 ** fits.min()) if len(fits) else 2**62))
    kept = runs.join(F.broadcast(runs.sparkSession.createDataFrame(least, "lang string, length int, least long")),
                     ["lang", "length"]).where("n >= least").select("lang", "length", "run", "n", "total").toPandas()
    shares, characters = [], []
    for lang in names:
        own = []
        for length in range(1, ORDER + 1):
            rows = kept[(kept.lang == lang) & (kept.length == length)]
            codes = np.array(rows.run.tolist(), dtype=f"<U{length}").view(np.uint32).reshape(-1, length).astype(np.uint64)
            hashes = (codes[:, ::-1] * FACTORS[:length]).sum(axis=1, dtype=np.uint64)
            before = (codes[:, -2::-1] * FACTORS[:length - 1]).sum(axis=1, dtype=np.uint64)
            share = (rows.n.to_numpy() - discount[lang, length]) / rows.total.to_numpy()
            contexts, at = np.unique(before, return_inverse=True)
            own.append((HashArray.of(hashes, share),
                        HashArray.of(contexts, np.maximum(1 - np.bincount(at, weights=share, minlength=len(contexts)), 1e-6))))
            if length == 1:
                characters.append(len(rows))
        shares.append(own)
    return LanguageModels(names, shares, characters)


def measure(texts: DataFrame, models: LanguageModels) -> DataFrame:
    """For each text (``text``, ``lang``) in a language of the models, how well they tell it.

    ``surprise`` has a number for each of ``SURENESS``; ``bits`` is what the text's own language
    needs for each of its ``size`` characters.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            size, bits = models.bits(batch.text.tolist())
            known = batch.lang.isin(models.names).to_numpy(dtype=bool) & (size > 0)
            if not known.any():
                continue
            langs, size, bits = batch.lang[known], size[known], bits[known]
            own = bits[np.arange(len(bits)), [models.names.index(lang) for lang in langs]]
            lead = bits - own[:, None]
            surprise = [np.log(np.exp2(np.clip(-sureness * lead, -1000, 1000)).sum(axis=1)) for sureness in SURENESS]
            yield pd.DataFrame({"lang": langs.to_numpy(), "size": size, "bits": own / size, "surprise": list(np.array(surprise).T)})

    return texts.select("text", "lang").mapInPandas(run, "lang string, size double, bits double, surprise array<double>")


def calibrate(models: LanguageModels, measured: DataFrame) -> None:
    """Fit sureness and limits to texts that were measured with models that hadn't counted them."""
    surprise = measured.agg(*[F.avg(F.col("surprise")[i]) for i in range(len(SURENESS))]).first()
    if surprise[0] is None:
        return
    models.sureness = float(SURENESS[np.argmin(surprise)])
    models.usual, models.limit = np.zeros(len(models.names)), np.full(len(models.names), np.inf)
    usual = measured.groupBy("lang").agg(F.avg("bits").alias("usual"), F.count("*").alias("texts")).where(
        F.col("texts") >= LEAST_CALIBRATED)
    excess = (F.col("bits") - F.col("usual")) * F.sqrt("size")
    for row in measured.join(F.broadcast(usual), "lang").groupBy("lang", "usual").agg(
            F.percentile_approx(excess, 1 - REJECTED, 100_000).alias("most")).collect():
        language = models.names.index(row.lang)
        models.usual[language], models.limit[language] = row.usual, 1.5 * row.most


def fit_on_labels(docs: DataFrame) -> LanguageModels:
    """Models of all documents outside the held-out fold, calibrated on all of them.

    Each half of the ids is measured with models of the other half.
    """
    known = docs.where(fold("doc_id", FOLDS) != HELD_OUT).where("lang IS NOT NULL AND text IS NOT NULL")
    half = F.pmod(F.xxhash64(F.lit("calibration"), "doc_id"), F.lit(2))
    counted = cut_lineage(count_runs(known, half))
    models = fit_on_runs(counted)
    if models.names:
        calibrate(models, cut_lineage(reduce(DataFrame.unionByName, [
            measure(known.where(half == part), fit_on_runs(counted.where(F.col("half") != part))) for part in (0, 1)])))
    return models


def language_of(text: Column, models: LanguageModels) -> Column:
    """A struct with the language, how sure it is (0 to 1), bits a character, and whether it's rejected.

    Null texts and those without a letter have the language ``und`` and the score 0.  A rejected
    text looks like none of the languages; its nearest one is given all the same.  Ties go to
    the first name.
    """
    @F.pandas_udf(T.StructType.fromDDL("lang string, score double, bits double, rejected boolean"))
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield models.predict([value or "" for value in texts])

    return run(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of all documents, learned outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", (fold("doc_id", FOLDS) == HELD_OUT).alias("held_out"),
                       language_of(F.col("text"), fit_on_labels(docs)).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.bits", "found.rejected")
