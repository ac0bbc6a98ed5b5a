"""Survey answers for people outside the organisation, and answers copied between learners."""

from __future__ import annotations

import hashlib
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.text import trim_unicode
from cohortlens.session import ensure_checkpoint_dir

WORD = r"[\p{L}\p{M}]+"
# A run without white space that holds an "@", else a word, else what lies between.
PIECES = rf"(?U)((?<!\S)[^\s@]*+@\S*|{WORD}|\s+|[^\s\p{{L}}\p{{M}}]+)"
PASSAGE = 40
ANCHOR = 24  # letters of a passage that stand for it at first
FILTER_BITS = 27  # the filter of shared anchors has 2 ** 27 bits
BYTES_OF_A_CODE_POINT = 4  # in UTF-32
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], dtype=np.uint64)


def keyed_digest(text: Column, secret: str) -> Column:
    """HMAC-SHA256 of a text as lower-case hex, from built-in functions.

    The plan holds two blocks derived from the secret, so treat stored plans as secret too.
    """
    key = secret.encode("utf-8")
    if len(key) > 64:
        key = hashlib.sha256(key).digest()
    inner, outer = (F.lit(bytes(byte ^ pad for byte in key.ljust(64, b"\0"))) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(text, "UTF-8")), 256))), 256)


def _folded(text: Column | str) -> Column:
    return F.lower(F.upper(text))


def without_names(text: str, names: str) -> Column:
    """The text with email addresses and the words listed in ``names`` (folded) replaced."""
    def cleaned(piece: Column) -> Column:
        return (F.when(piece.contains("@"), "[email]")
                .when(F.array_contains(names, _folded(piece)), "[name]").otherwise(piece))

    return F.array_join(F.transform(F.regexp_extract_all(text, F.lit(PIECES), 1), cleaned), "")


def research_extract(answers: DataFrame, progress_rows: DataFrame, secret: str) -> DataFrame:
    """Answers of a survey report under pseudonyms, with emails and the learner's own names removed.

    Equal emails get equal pseudonyms, in every run with the same secret.
    """
    words = F.regexp_extract_all(F.concat_ws(" ", "first_name", "last_name"), F.lit(f"({WORD})"), 1)
    names = (progress_rows.select("email", F.explode(words).alias("word"))
             .groupBy("email").agg(F.collect_set(_folded("word")).alias("names")))
    none = F.array().cast("array<string>")
    return (answers.where(F.col("module").isNotNull()).join(names, "email", "left")
            .withColumn("names", F.coalesce("names", none))
            .select(keyed_digest(F.col("email"), secret).alias("learner"), "module", "tab_ord", "position", "question",
                    without_names("answer", "names").alias("answer")))


def passage_hashes(form: str, module: str) -> tuple[np.ndarray, np.ndarray]:
    """For each passage of a text the hash of its anchor, and its own.

    The anchor is the run of ``ANCHOR`` letters with the smallest hash, so equal passages of a
    module have equal anchors, and passages side by side mostly have the same one.
    """
    if len(form) < PASSAGE:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.uint64)

    def joined(left: np.ndarray, length: int, right: np.ndarray) -> np.ndarray:
        both = left[:len(right) - length] * FACTORS[0] + right[length:]
        return (both ^ (both >> np.uint64(32))) * FACTORS[1]

    runs = np.frombuffer(form.encode("utf-32-le"), dtype=np.uint32) + np.uint64(crc32(module.encode()) << 21)
    for length in (1, 2, 4):
        runs = joined(runs, length, runs)
    double = joined(runs, 8, runs)
    triple = joined(double, 16, runs)
    anchors = np.lib.stride_tricks.sliding_window_view(triple, PASSAGE - ANCHOR + 1).min(axis=1)
    return anchors, joined(double, 16, triple)


def shared_anchors(texts: DataFrame) -> np.ndarray:
    """A filter with a bit for every anchor that two people have, and for few others.

    Its size is fixed.  The more anchors are shared, the less it keeps out, but never a shared one.
    """
    @F.pandas_udf("array<long>")
    def anchors(forms: pd.Series, modules: pd.Series) -> pd.Series:
        return pd.Series([np.unique(passage_hashes(*text)[0]).view(np.int64) for text in zip(forms, modules)], dtype=object)

    bit = F.col("anchor").bitwiseAND(F.lit(2**FILTER_BITS - 1)) + 1
    parts = (texts.select(F.xxhash64("person").alias("person"), F.explode(anchors("form", "module")).alias("anchor"))
             .groupBy("anchor").agg(F.min("person").alias("a"), F.max("person").alias("b")).where("a <> b")
             .groupBy(F.bitmap_bucket_number(bit).alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect())
    found = np.zeros((2**FILTER_BITS // 2**15, 2**12), dtype=np.uint8)
    for row in parts:
        found[row.part - 1] = np.frombuffer(row.bits, dtype=np.uint8)
    return found.ravel()


def places_to_compare(form: Column, module: Column, shared: np.ndarray) -> Column:
    """How many distinct passages a text has, and where those whose anchor is shared begin first."""
    @F.pandas_udf("passages long, places array<int>")
    def run(forms: pd.Series, modules: pd.Series) -> pd.DataFrame:
        found = []
        for text in zip(forms, modules):
            anchors, passages = passage_hashes(*text)
            first = np.unique(passages, return_index=True)[1]
            bit = anchors[first] & np.uint64(2**FILTER_BITS - 1)
            kept = shared[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 == 1
            found.append((len(first), first[kept].astype(np.int32)))
        return pd.DataFrame(found, columns=["passages", "places"])

    return run(form, module)


def copied_reflections(summaries: DataFrame, least_share: float) -> DataFrame:
    """Answer summaries that share at least ``least_share`` of their passages with another person's.

    A passage is any 40 letters, marks or digits in a row, in lower case, and counts once in a
    text.  Passages are matched by 128 bits of hash within their module.  Only those whose anchor
    two people have can be shared, so only they become rows.  For each passage two
    emails of different people are enough to name another person to everyone who has it, so
    a passage that thousands share is never paired up.
    """
    text = ["email", "module", "concat_answers"]
    ensure_checkpoint_dir(summaries.sparkSession)
    texts = summaries.select(*text).where("module IS NOT NULL AND concat_answers IS NOT NULL").distinct().checkpoint()
    texts = texts.withColumns({
        "person": F.lower(trim_unicode("email")), "digest": F.xxhash64("module", "concat_answers"),
        "form": F.regexp_replace(F.lower("concat_answers"), r"[^\p{L}\p{M}\p{Nd}]+", "")})
    compared = places_to_compare(F.col("form"), F.col("module"), shared_anchors(texts))

    def passage(i: Column) -> Column:
        # Bytes of fixed width let each passage be cut out without reading the text from its start.
        cut = F.substring(F.col("wide"), i * BYTES_OF_A_CODE_POINT + 1, F.lit(PASSAGE * BYTES_OF_A_CODE_POINT))
        return F.struct(i.alias("at"), F.xxhash64("module", cut).alias("h1"), F.xxhash64(F.lit(1), "module", cut).alias("h2"))

    key, owner = ["h1", "h2"], ["email", "person", "digest"]
    passages = (texts.select("module", *owner, F.encode("form", "UTF-32").alias("wide"), compared.alias("found"))
                .select(*owner, "found.passages", F.explode(F.transform("found.places", passage)).alias("p"))
                .select(*owner, "passages", "p.*"))
    shared = (passages.groupBy(*key)
              .agg(F.min(F.struct("email", "person")).alias("first"), F.min("person").alias("a"), F.max("person").alias("b"))
              .where("a <> b").drop("a", "b"))
    second = (passages.join(shared, key).where("person <> first.person")
              .groupBy(*key, "first").agg(F.min("email").alias("second")))
    other = F.when(F.col("person") == F.col("first.person"), F.col("second")).otherwise(F.col("first.email"))
    found = (passages.join(second, key).groupBy("email", "digest", "passages")
             .agg((F.count(F.lit(1)) / F.col("passages")).alias("shared"), F.min(F.struct("at", other.alias("email"))).alias("where"))
             .where(F.col("shared") >= least_share))
    return texts.join(found, ["email", "digest"]).select(*text, "shared", F.col("where.email").alias("other_email"))
