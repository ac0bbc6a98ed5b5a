"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

Two fingerprints that differ in at most two of 64 bits agree on at least two of four
blocks of 16 bits.  So every distinct fingerprint is dealt out once for each pair of
blocks, by the bits of that pair, and only fingerprints that meet there are compared.

Where they meet, they lie in the order of their Gray rank, which keeps fingerprints with
common bits side by side.  A tree over that order holds in each node the bits that all
fingerprints below it share and no node above has.  A search adds up the differences on
its way down and leaves out whole branches once they exceed the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.components import connected_components
from cohortlens.llm.frames import cut_lineage, free_name, map_text, read_table

SEED = 42
FAN_OUT = 16
SEARCHED_AT_ONCE = 4096
CROWDED = 4096  # a meeting place with more fingerprints is dealt out once more
HASHED_AT_ONCE = 1 << 16


def fingerprint(text: str, shingle_words: int) -> int:
    """The SimHash of the word shingles of a text, as a signed 64-bit integer.

    A bit is set if it is set in over half the shingle hashes.  A text with fewer words
    than a shingle counts as one shingle, and one without words gives zero.
    """
    words = text.encode().lower().split()  # on bytes, both touch ASCII only
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, count, HASHED_AT_ONCE):
        part = words[start:start + HASHED_AT_ONCE + shingle_words - 1]
        shingles = zip(*(part[k:] for k in range(shingle_words))) if len(part) >= shingle_words else [part]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, name: str, text: str = "text", shingle_words: int = 3) -> DataFrame:
    """Add the fingerprint of every whole text as a long column."""
    value = map_text(F.col(text), "value long", lambda: lambda t: (fingerprint(t, shingle_words),))
    return docs.withColumn(name, value["value"])


def _gray_rank(bits: Column) -> Column:
    """Position of a bit pattern in the Gray sequence, as a long that sorts in that order."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, shift))
    return bits.bitwiseXOR(F.lit(-(1 << 63)))


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _masks(positions: list[int], max_bits: int) -> list[int]:
    """Masks of which two patterns over these positions, few bits apart, share at least one."""
    blocks = [sum(1 << int(p) for p in part) for part in np.array_split(positions, max_bits + 2)]
    return [_signed(sum(pair)) for pair in combinations(blocks, 2)]


def _dealt(prints: DataFrame, max_bits: int) -> DataFrame:
    """One row for each fingerprint and place where it can meet its neighbours.

    After the second deal at most 65,536 distinct fingerprints can meet in one place if
    ``max_bits`` is two, whatever the data.
    """
    masks = _masks(list(range(64)), max_bits)
    dealt = prints.select("bits", F.explode(F.array(*map(F.lit, masks))).alias("mask")).withColumn(
        "shared", F.col("bits").bitwiseAND(F.col("mask")))
    size = dealt.groupBy("mask", "shared").count().where("count > 1")
    dealt = dealt.join(size, ["mask", "shared"])  # who is alone meets nobody
    again = F.create_map(*(x for mask in masks for x in (F.lit(mask), F.array(*(
        F.lit(_signed((mask | finer) & (1 << 64) - 1)) for finer in
        _masks([p for p in range(64) if not mask >> p & 1], max_bits))))))
    mask = F.explode(F.when(F.col("count") <= CROWDED, F.array("mask")).otherwise(again[F.col("mask")]))
    return dealt.select("bits", mask.alias("mask")).withColumn("shared", F.col("bits").bitwiseAND(F.col("mask")))


def _levels(bits: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """From the root down to the fingerprints: the bits that each node adds, and their values."""
    ands, ors, levels = bits, bits, []
    while True:
        levels.append((~(ands ^ ors), ands))
        if len(ands) == 1:
            break
        starts = np.arange(0, len(ands), FAN_OUT)
        ands, ors = np.bitwise_and.reduceat(ands, starts), np.bitwise_or.reduceat(ors, starts)
    levels.reverse()
    own = [levels[0]]
    for (above, _), (same, values) in zip(levels, levels[1:]):
        own.append((same & ~np.repeat(above, FAN_OUT)[:len(same)], values))
    return own


def neighbours(bits: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs at most ``max_bits`` apart, the first one smaller.

    ``bits`` holds distinct unsigned 64-bit fingerprints in Gray order.
    """
    levels = _levels(bits)
    for start in range(0, len(bits), SEARCHED_AT_ONCE):
        query = np.arange(start, min(start + SEARCHED_AT_ONCE, len(bits)))
        node, apart = np.zeros_like(query), np.zeros(len(query), dtype=np.uint8)
        for depth, (own, values) in enumerate(levels):
            if depth:
                node = (node[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                query, apart = np.repeat(query, FAN_OUT), np.repeat(apart, FAN_OUT)
                there = node < len(own)
                query, node, apart = query[there], node[there], apart[there]
            apart = apart + np.bitwise_count((bits[query] ^ values[node]) & own[node])
            near = apart <= max_bits
            query, node, apart = query[near], node[near], apart[near]
        later = query < node
        yield query[later], node[later]


def _joined(bits: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint the position of one in the same linked set, the same for the whole set."""
    root = np.arange(len(bits))
    for left, right in neighbours(bits, max_bits):
        while True:
            a, b = root[left], root[right]
            apart = a != b
            if not apart.any():
                break
            left, right = left[apart], right[apart]
            np.minimum.at(root, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
            while (up := root[root]).tobytes() != root.tobytes():
                root = up
    return root


def _links_in_task(max_bits: int):
    """Links within each place, from rows ordered by place; one link at most per fingerprint."""

    def links(place: np.ndarray) -> pd.DataFrame:
        root = _joined(place.view(np.uint64), max_bits)
        moved = root != np.arange(len(root))
        return pd.DataFrame({"a": place[root[moved]], "b": place[moved]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, kept = None, []
        for batch in batches:
            if batch.empty:
                continue
            keys, bits = batch[["mask", "shared"]].to_numpy(), batch["bits"].to_numpy()
            starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(bits)]
            found = []
            for start, end in zip(starts, starts[1:]):
                if key != (now := tuple(keys[start])):
                    if sum(map(len, kept)) > 1:
                        found.append(links(np.concatenate(kept)))
                    key, kept = now, []
                kept.append(bits[start:end])
            if found:
                yield pd.concat(found)
        if sum(map(len, kept)) > 1:
            yield links(np.concatenate(kept))

    return run


def linked_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct fingerprints (column ``bits``) a few bits apart.

    Not every close pair is returned, but whatever close pairs join is joined.
    """
    dealt = _dealt(prints, max_bits)
    ordered = dealt.repartition("mask", "shared").sortWithinPartitions("mask", "shared", _gray_rank(F.col("bits")))
    return ordered.mapInPandas(_links_in_task(max_bits), "a long, b long")


def near_duplicate_groups(docs: DataFrame, text: str = "text", id_column: str = "doc_id",
                          shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The id, ``bits`` (fingerprint) and ``component_id`` of every row.

    Texts belong together if a chain of fingerprints, each at most ``max_bits`` from the
    next, joins them; ``component_id`` is the smallest id in such a group.  Null and blank
    texts have fingerprint zero and group like any other.  Repeated rows stay.
    """
    rows = cut_lineage(with_fingerprints(docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")),
                                         "bits", shingle_words=shingle_words).select("id", "bits"))
    prints = rows.groupBy("bits").agg(F.min("id").alias("least"))
    found = connected_components(linked_fingerprints(prints.select("bits"), max_bits))
    rooted = cut_lineage(prints.join(found, F.col("bits") == F.col("node"), "left").select(
        "bits", "least", F.coalesce("root", "bits").alias("root")))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = rooted.join(least, "root").select("bits", "component_id")
    return rows.join(groups, "bits").select(F.col("id").alias(id_column), "bits", "component_id")


def keep_one_of_each_group(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group the one with the smallest id.

    Different texts may share an id; each is kept or dropped by its own group.  Rows without an
    id can't be told apart by it, and all stay.
    """
    key = free_name(docs, "key")
    keyed = docs.withColumn(key, F.when(F.col(id_column).isNotNull(), F.struct(id_column, F.xxhash64(text))))
    kept = near_duplicate_groups(keyed, text, key).where(F.col(key) == F.col("component_id")).select(key)
    chosen = keyed.join(kept, key, "left_semi").dropDuplicates([key])  # one shuffle serves both
    return chosen.unionByName(keyed.where(F.col(key).isNull())).drop(key)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, two bits."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
