import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from cohortlens.llm import language
from cohortlens.llm.labels import fold
from cohortlens.llm.language import (
    FOLDS, HELD_OUT, ORDER, PAD, LanguageModels, distinct_runs, document_languages, fit, fit_on_labels, language_of, letter_blocks,
)

SYLLABLES = {"aa": ["ka", "to", "ri", "mu"], "bb": ["sch", "ung", "ein", "tz"], "जज": ["कि", "ता", "में", "है"]}


def made_up_text(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(5)
    rows = [(i, made_up_text(rng, lang, rng.randrange(1, 60)), lang) for i, lang in enumerate(["aa", "bb", "जज"] * 500)]
    return spark.createDataFrame(rows + [(2000, None, "aa"), (2001, "kato", None), (2002, "12 !", "aa"), (2003, "", "bb")],
                                 "doc_id long, text string, lang string").repartition(3)


def plain_bits(texts, text):
    """Bits of a text by interpolated Kneser-Ney smoothing, straight from its definition."""
    def padded(value):
        return f"{PAD}{value} "

    tables = {ORDER: Counter(t[i - ORDER + 1:i + 1] for t in map(padded, texts) for i in range(len(PAD), len(t)))}
    for length in range(ORDER - 1, 0, -1):
        tables[length] = Counter(run[1:] for run in tables[length + 1])
    discounts, totals, kinds = {}, {}, {}
    for length, runs in tables.items():
        once, twice = (sum(n == k for n in runs.values()) for k in (1, 2))
        discounts[length] = min(max(once / (once + 2 * twice), 0.05), 0.95) if once else 0.5
        totals[length], kinds[length] = defaultdict(int), defaultdict(int)
        for run, n in runs.items():
            totals[length][run[:-1]] += n
            kinds[length][run[:-1]] += 1

    def chance(run):
        if not run:
            return 1 / (len(tables[1]) + 1)
        length, context = len(run), run[:-1]
        shorter = chance(run[1:])
        if context not in totals[length]:
            return shorter
        taken = max(tables[length][run] - discounts[length], 0)
        return (taken + discounts[length] * kinds[length][context] * shorter) / totals[length][context]

    text = padded(text)
    return -sum(math.log2(chance(text[i - ORDER + 1:i + 1])) for i in range(len(PAD), len(text)))


def test_bits_equal_the_definition(spark):
    rng = random.Random(8)
    texts = [made_up_text(rng, "aa", 12) for _ in range(30)]
    models = fit(spark.createDataFrame([("aa", t) for t in texts], "lang string, text string"))
    wanted = [texts[0], "kato", "zebra kamu", made_up_text(rng, "aa", 300)]
    size, bits = models.bits(wanted)
    assert size.tolist() == [len(text) + 1 for text in wanted]
    assert np.allclose(bits[:, 0], [plain_bits(texts, text) for text in wanted], rtol=1e-4)


def test_texts_that_were_not_learned_from(spark, labelled):
    rng = random.Random(6)
    models = fit_on_labels(labelled)
    wanted = [(lang, made_up_text(rng, lang, 3).upper()) for lang in ["aa", "bb", "जज"] * 50]
    found = spark.createDataFrame(wanted, "lang string, text string").withColumn("score", F.lit("kept")).select(
        "*", language_of(F.col("text"), models).alias("found")).collect()
    assert sum(r.found.lang == r.lang for r in found) >= 148
    assert all(0 <= r.found.score <= 1 for r in found)
    assert sum(r.found.rejected for r in found) <= 2


def test_every_labelled_document_is_counted_and_calibrates(spark, labelled, monkeypatch):
    seen = []
    monkeypatch.setattr(language, "calibrate", lambda models, measured: seen.append((models, measured.count())))
    fit_on_labels(labelled)
    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL").where(fold("doc_id", FOLDS) != HELD_OUT)
    everything = fit(known)
    (models, measured), = seen
    assert measured == known.where("text RLIKE '\\\\p{L}'").count()
    texts = [row.text for row in known.limit(20).collect()]
    assert np.allclose(models.bits(texts)[1], everything.bits(texts)[1])


def test_odd_texts(spark, labelled):
    models = fit_on_labels(labelled)
    foreign = "xwqj vvwx qqjx " * 20
    rows = [(None,), ("",), ("12 - 3!",), ("kato " * 300_000,), (foreign,), ("İ",)]
    found = [r.found for r in spark.createDataFrame(rows, "text string").coalesce(1).select(language_of(F.col("text"), models).alias("found")).collect()]
    assert [f.lang for f in found[:4]] == ["und", "und", "und", "aa"]
    assert [f.score for f in found[:3]] == [0, 0, 0]
    assert [f.rejected for f in found[:5]] == [False, False, False, False, True]
    assert found[5].lang in SYLLABLES


def test_rare_runs_are_left_to_shorter_ones(spark, labelled):
    small = fit(labelled, most=300)
    assert sum(len(taken.keys) for lengths in small.shares for taken, _ in lengths) <= 300
    assert small.predict(["katori mutoka", "scheintz ungsch", "किता मेंहै"]).lang.tolist() == ["aa", "bb", "जज"]


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    models = fit_on_labels(none)
    assert models == LanguageModels()
    assert models.predict(["a text"])[["lang", "score"]].values.tolist() == [["und", 0.0]]


def test_held_out_documents(spark, sf001):
    found = document_languages(spark, sf001).where("held_out").join(
        spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id").where("lang IS NOT NULL AND text IS NOT NULL")
    assert found.select(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.99


def test_letters_and_distinct_runs_equal_the_definition():
    for text in ("", "12 .", "́", "  Abc, déf!?", "Áb  3c", "İx \U0001f600 中文", "abc abc abc"):
        letters = regex.sub(r"[^\p{L}\p{M}]+", " ", text.lower()).strip(" ")
        wanted = [f"{PAD}{letters} "] if regex.search(r"\p{L}", letters) else []
        blocks = list(letter_blocks([text]))
        assert [codes.tobytes().decode("utf-32-le") for codes, _, _ in blocks] == wanted
        for codes, places, _ in blocks:
            _, ends, same = distinct_runs(codes, places)
            runs = ["".join(map(chr, codes[end - ORDER + 1:end + 1])) for end in ends]
            assert Counter({run: int((same == i).sum()) for i, run in enumerate(runs)}) == Counter(
                wanted[0][i - ORDER + 1:i + 1] for i in range(len(PAD), len(wanted[0])))
