"""Fingerprints of documents that tell where two texts differ.

A text is cut into sections (at blank lines), paragraphs (lines) and phrases.  Every
phrase has a digest, and the digest of each larger part is that of its parts' digests, up
to one root.  Equal roots mean equal texts; where roots differ, only branches with other
digests hold edits.

A fingerprint is the root and, behind a colon, the shortened digests of all phrases.  ``/``
ends a section, ``.`` a paragraph and a space a phrase.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.frames import read_table

SECTION_END = r"(?<=\n[ \t]{0,9}\r?\n)"
PARAGRAPH_END = r"(?<=\n)"
# Up to a punctuation mark, but no longer than 32 characters.
PHRASE = r"(?s)[^.,;:!?|]{0,32}[.,;:!?|]*\s?"
SHOWN = 6  # hexadecimal digits of a phrase's digest


def _node(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, ""), 256)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text; a null text counts as empty."""
    phrases = F.transform(F.split(F.coalesce(text, F.lit("")), SECTION_END), lambda section: F.transform(
        F.split(section, PARAGRAPH_END), lambda paragraph: F.transform(
            F.filter(F.regexp_extract_all(paragraph, F.lit(PHRASE), F.lit(0)), lambda p: p != ""),
            lambda phrase: F.sha2(phrase, 256))))

    def of(tree: Column) -> Column:
        root = _node(F.transform(tree, lambda section: _node(F.transform(section, _node))))
        shown = F.transform(tree, lambda section: F.array_join(F.transform(section, lambda paragraph: F.array_join(
            F.transform(paragraph, lambda digest: F.substring(digest, 1, SHOWN)), " ")), "."))
        return F.concat(root, F.lit(":"), F.array_join(shown, "/"))

    return F.transform(F.array(phrases), of)[0]  # the tree is built once and used twice


def likeness(left: Column, right: Column) -> Column:
    """Share of distinct phrases that two fingerprints have in common, from 0 to 1."""
    def sets(pair: Column) -> Column:
        a, b = pair["a"], pair["b"]
        return F.size(F.array_intersect(a, b)) / F.greatest(F.size(a), F.size(b))

    def phrases(print_: Column) -> Column:
        return F.array_distinct(F.split(F.substring_index(print_, ":", -1), "[ ./]"))

    pair = F.array(F.struct(phrases(left).alias("a"), phrases(right).alias("b")))
    return F.when(left == right, 1.0).otherwise(F.transform(pair, sets)[0])


def changed_paragraphs(old: Column, new: Column) -> Column:
    """Numbers (from 0, over all sections) of the new text's paragraphs that the old one doesn't have."""
    def paragraphs(print_: Column) -> Column:
        return F.split(F.substring_index(print_, ":", -1), "[./]")

    known = paragraphs(old)
    marked = F.transform(paragraphs(new), lambda p, i: F.when(~F.array_contains(known, p), i))
    return F.when(old == new, F.array().cast("array<int>")).otherwise(F.array_compact(marked))


def _range_of(value: Column, bounds: list[int]) -> Column:
    """How many of the sorted bounds are below a value, found in two steps."""
    width = max(1, math.isqrt(len(bounds)))
    groups = [bounds[k:k + width] for k in range(0, len(bounds), width)]

    def below(numbers: Column) -> Column:
        return F.size(F.filter(numbers, lambda bound: bound < value))

    group = below(F.lit([numbers[-1] for numbers in groups]))
    return F.when(value.isNull(), 0).otherwise(
        F.least(group * width, F.lit(len(bounds))) + F.when(group < len(groups), below(F.get(F.lit(groups), group))).otherwise(0))


def with_next(docs: DataFrame, columns: dict[str, str], id_column: str = "doc_id") -> DataFrame:
    """Add columns of the next row in descending order of the id; the first follows the last.

    Ids are cut into ranges of about equal numbers of rows, and each range is ordered by
    itself.  The row at the upper end of a range is also put below the range above it.
    Null ids come last, and rows with one id are neighbours.
    """
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = docs.agg(F.percentile_approx(id_column, [k / ranges for k in range(1, ranges)]), F.max(id_column)).first()
    bounds = sorted(set(found[0] or []))
    value, own = F.col(id_column), F.lit(0)
    if bounds:
        own = _range_of(value, bounds)
    places = F.transform(F.array(own), lambda k: F.array_compact(F.array(
        F.struct(k.alias("range"), F.lit(0).alias("guest")),
        F.when(F.get(F.lit(bounds or [0]), k) == value, F.struct((k + 1).alias("range"), F.lit(1).alias("guest"))),
        F.when(value.eqNullSafe(F.lit(found[1])), F.struct(F.lit(0).alias("range"), F.lit(2).alias("guest"))))))[0]
    placed = docs.withColumn("_place", F.explode(places))
    order = Window.partitionBy("_place.range").orderBy(F.col("_place.guest"), value.desc_nulls_last())
    return placed.select("*", *(F.lead(c).over(order).alias(name) for c, name in columns.items())).where(
        "_place.guest = 0").drop("_place")


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts, of an edit of each, and how alike they are.

    The edit replaces the last third of a text's characters by the first of the next
    document in descending order of ``doc_id``.  Null texts count as empty.  Rows that
    repeat a ``doc_id`` stay and are next to each other.
    """
    prints = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "fingerprint", fingerprint(F.col("text")))
    both = with_next(prints, {"text": "next_text", "fingerprint": "next_fingerprint"}).withColumn(
        "n_chars", F.char_length("text").cast("long"))
    edited = F.expr("concat(left(text, cast(n_chars - n_chars div 3 as int)), left(next_text, cast(n_chars div 3 as int)))")
    return both.withColumn("edited", edited).withColumn("edited_fingerprint", fingerprint(F.col("edited"))).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edit of each and with its neighbour."""
    return compare_with_next(read_table(spark, data_dir, "documents"))
