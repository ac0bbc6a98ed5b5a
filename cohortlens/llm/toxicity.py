"""Score texts for toxicity by their worst passages.

Each word has a log-odds score: how much more often it occurs in toxic documents than in
others.  A Dirichlet prior in proportion to the whole vocabulary keeps rare words near
zero, and words never seen take the score of their beginning.  One linear scan finds all
maximal segments of the score sequence.  The extreme-value distribution of such segments
in clean text then says how likely a clean text of that length has passages as strong.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.frames import free_name, map_text, read_table
from cohortlens.llm.labels import bounded_sample, fold

WORD = r"[\p{L}\p{M}]+"
STEM = 4  # letters
PRIOR = 0.03  # weight of the prior, as a share of all counts
LEAST_SURPRISE = 4.5  # in standard deviations
DRIFT = 0.1  # what each word of a passage costs
LABELLED = 20_000
REJECTED_FROM = 0.3
MOST_EXPECTED = 0.2  # labelled texts are often chosen for being toxic, so their share says little beyond this
FOLDS, HELD_OUT = 4, 2


@dataclass
class ToxicityModel:
    """Scores of telling words and beginnings; ``rate`` is the decay of passage scores in clean text."""

    words: dict[str, float] = field(default_factory=dict)
    stems: dict[str, float] = field(default_factory=dict)
    share: float = 0.0
    rate: float = 1.0


def fit(labelled: DataFrame) -> ToxicityModel:
    """Learn from rows with a ``text`` and a label ``toxic`` of 0 or 1.

    Only words and beginnings whose log-odds stand out from chance reach Spark's driver.
    Without documents of both labels the model knows no word, and its scores are the share
    of toxic documents.
    """
    docs = labelled.where("toxic IS NOT NULL").dropDuplicates(["text"]).select(
        F.col("toxic").cast("long").alias("toxic"),
        F.array_distinct(F.transform(
            F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(WORD), F.lit(0)), F.lower)).alias("words"))
    stems = F.array_distinct(F.transform("words", lambda w: F.substring(w, 1, STEM)))
    units = docs.select("toxic", F.explode(F.map_from_arrays(
        F.array(F.lit("word"), F.lit("stem"), F.lit("all")),
        F.array("words", stems, F.array(F.lit(""))))).alias("kind", "units")).select(
        "toxic", "kind", F.explode("units").alias("unit"))
    counts = units.groupBy("kind", "unit").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")).persist()
    try:
        total = {row.kind: row for row in counts.groupBy("kind").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).collect()}
        if "all" not in total:
            return ToxicityModel()
        everyone = total["all"]
        share = everyone.bad / (everyone.bad + everyone.good)
        if not everyone.bad or not everyone.good or "word" not in total:
            return ToxicityModel(share=share)
        model, clean = ToxicityModel(share=share), []
        for kind, table in (("word", model.words), ("stem", model.stems)):
            bad, good = total[kind].bad, total[kind].good
            prior = PRIOR * (F.col("bad") + F.col("good"))
            more = PRIOR * (bad + good)
            odds = F.log((F.col("bad") + prior) / (bad + more)) - F.log((F.col("good") + prior) / (good + more))
            surprise = F.sqrt(2 * F.abs(sum(
                F.col(label) * F.log(F.greatest(F.col(label), F.lit(1)) * (bad + good) / (F.col("bad") + F.col("good")) / whole)
                for label, whole in (("bad", bad), ("good", good)))))
            for row in counts.where(F.col("kind") == kind).select(
                    "unit", odds.alias("odds"), ((F.col("good") + prior) / (good + more)).alias("often")).where(
                    surprise >= LEAST_SURPRISE).collect():
                table[row.unit] = row.odds
                if kind == "word":
                    clean.append((row.odds - DRIFT, row.often))
    finally:
        counts.unpersist()
    model.rate = _decay(clean)
    return model


def _decay(clean: list[tuple[float, float]]) -> float:
    """The positive rate at which the expected value of exp(rate * score) in clean text is one."""
    if not any(score > 0 for score, _ in clean):
        return 1.0
    rest = max(0.0, 1 - sum(often for _, often in clean))
    low, high = 0.0, 50.0
    for _ in range(60):
        rate = (low + high) / 2
        mean = rest * math.exp(-rate * DRIFT) + sum(often * math.exp(min(rate * score, 700)) for score, often in clean)
        low, high = (rate, high) if mean < 1 else (low, rate)
    return max(low, 0.1)


def maximal_segments(scores: list[tuple[int, float]], drift: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments, in one pass: first and last position, and score.

    ``scores`` lists the positions whose score isn't zero; each position costs ``drift``.
    """
    found: list[tuple[int, int, float, float, int]] = []  # with the total before and behind
    total, last = 0.0, -1
    for at, score in scores:
        before = total - drift * (at - last - 1)
        total, last = before + score - drift, at
        if total <= before:
            continue
        start, left, right = at, before, total
        # Each segment knows the nearest earlier one that starts lower, so none between is looked at again.
        lower, kept = len(found) - 1, len(found)
        while True:
            while lower >= 0 and found[lower][2] >= left:
                lower = found[lower][4]
            if lower < 0 or found[lower][3] >= right:
                break
            start, left, kept, lower = found[lower][0], found[lower][2], lower, found[lower][4]
        del found[kept:]
        found.append((start, at, left, right, lower))
    return [(start, end, right - left) for start, end, left, right, _ in found]


def scorer(model: ToxicityModel):
    """The function that gives a text's score and its passages (start, end, strength)."""
    word = regex.compile(WORD)
    words, stems, share = model.words, model.stems, min(model.share, MOST_EXPECTED)

    def of(text: str) -> tuple[float, list[int], list[int], list[float]]:
        tokens = [token.lower() for token in word.findall(text)]
        scores = [words[t] if t in words else stems.get(t[:STEM], 0.0) for t in tokens]
        segments = maximal_segments([(k, s) for k, s in enumerate(scores) if s], DRIFT) if any(scores) else []
        # Of so many clean words, exp(-rate * score) each is a bound on the passages expected to reach a score.
        chance, passages = 0.0, []
        for first, last, strength in segments:
            by_chance = -math.expm1(-len(tokens) * math.exp(-model.rate * strength))
            if by_chance < 0.05:
                chance += math.log(max(by_chance, 1e-300))
                passages.append((first, last, strength))
        clean = (1 - share) * math.exp(max(chance, -700))
        score = share / (share + clean) if share else 0.0
        if not passages:
            return score, [], [], []
        spans = [m.span() for m in word.finditer(text)]
        return score, [spans[p[0]][0] for p in passages], [spans[p[1]][1] for p in passages], [p[2] for p in passages]

    return of


def with_toxicity(docs: DataFrame, model: ToxicityModel, name: str = "toxicity", text: str = "text") -> DataFrame:
    """All rows and columns, and a struct with ``score`` (0 to 1) and the toxic ``passages``.

    ``start`` and ``end`` of a passage are code points.  Null, empty and wordless texts have
    no passage, and their score is the share of toxic documents among the labelled ones, but
    at most ``MOST_EXPECTED``.
    """
    found = map_text(F.col(text), "score double, start array<long>, end array<long>, strength array<double>",
                     lambda: scorer(model))
    docs = docs.withColumn(name, found)
    return docs.withColumn(name, F.struct(F.col(f"{name}.score"), F.arrays_zip(
        f"{name}.start", f"{name}.end", f"{name}.strength").alias("passages")))


def fit_on_labels(docs: DataFrame, labels: DataFrame, bound: int = LABELLED) -> ToxicityModel:
    """Fit on at most about ``bound`` labelled documents outside the held-out fold."""
    chosen = bounded_sample(labels.where(fold("doc_id", FOLDS) != HELD_OUT).where("toxic IS NOT NULL")
                            .select("doc_id", "toxic"), "doc_id", bound)
    return fit(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score below the rejection threshold."""
    name = free_name(docs, "toxicity")
    scored = with_toxicity(docs, fit_on_labels(docs, labels), name)
    return scored.where(F.col(f"{name}.score") < REJECTED_FROM).drop(name)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the labelled ones outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    scored = with_toxicity(docs, fit_on_labels(docs, read_table(spark, data_dir, "labels")))
    return scored.select(
        "doc_id", (fold("doc_id", FOLDS) == HELD_OUT).alias("held_out"), "toxicity.score",
        (F.col("toxicity.score") >= REJECTED_FROM).cast("int").alias("predicted"), "toxicity.passages")
