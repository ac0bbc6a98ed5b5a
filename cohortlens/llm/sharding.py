"""Split a table into shards that fit a byte limit, by extendible hashing.

All rows start in one bucket.  A bucket over the limit splits in two by the next bit of
its rows' hashes, and only such buckets split.  The directory lists the buckets: how many
leading bits a bucket has, and which.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.frames import cut_lineage, read_table

LIMIT = 64 * 1024 * 1024
LEVEL_BITS = 16  # the bits that one pass over the rows settles


def _prefix(bits: int, name: str = "hash") -> Column:
    return F.shiftrightunsigned(name, 64 - bits)


def _directory(sizes: DataFrame, done: int, limit: int) -> DataFrame:
    """The shallowest fitting bucket above each prefix of ``done + LEVEL_BITS`` bits.

    ``sizes`` has ``prefix``, ``bytes`` and ``rows``.  ``depth`` is null where even the
    whole prefix is over the limit.  A single row always fits, whatever its size.
    """
    full = done + LEVEL_BITS
    nodes = sizes.select("prefix", "bytes", "rows", F.explode(F.sequence(F.lit(done), F.lit(full))).alias("depth"))
    above = F.expr(f"shiftrightunsigned(prefix, {full} - depth)")
    fitting = nodes.groupBy("depth", above.alias("bucket")).agg(
        F.sum("bytes").alias("shard_bytes"), F.sum("rows").alias("shard_rows")).where(
        (F.col("shard_bytes") <= limit) | (F.col("shard_rows") == 1))
    found = nodes.select("prefix", "depth", above.alias("bucket")).join(fitting, ["depth", "bucket"])
    least = found.groupBy("prefix").agg(F.min_by(F.struct("depth", "bucket", "shard_bytes", "shard_rows"), "depth").alias("shard"))
    return sizes.select("prefix").join(least, "prefix", "left").select("prefix", "shard.*")


def _pages(rows: DataFrame, limit: int) -> DataFrame:
    """Overflow pages for rows that no bit of their hashes can part: they are all copies.

    Copies are counted first and dealt out again page by page.
    """
    kept = [c for c in rows.columns if c != "bytes"]
    counted = rows.groupBy(*kept).agg(F.max("bytes").alias("bytes"), F.count("*").alias("copies"))
    per_page = F.greatest(F.lit(1), F.floor(F.lit(limit) / F.greatest(F.col("bytes"), F.lit(1)))).cast("long")
    paged = counted.withColumn("per_page", per_page).withColumn(
        "page", F.explode(F.expr("sequence(0L, (copies - 1) div per_page)")))
    on_page = F.least(F.col("per_page"), F.col("copies") - F.col("page") * F.col("per_page"))
    paged = paged.withColumn("shard_rows", on_page).repartition("hash", "page")
    return paged.withColumn("_copy", F.explode(F.expr("sequence(1L, shard_rows)"))).select(
        *kept, "bytes", F.lit(64).alias("depth"), F.col("hash").alias("bucket"), "page",
        (F.col("bytes") * F.col("shard_rows")).alias("shard_bytes"), "shard_rows")


def shard(rows: DataFrame, key: str, content: str, limit: int = LIMIT) -> DataFrame:
    """``key``, ``bytes`` (UTF-8 size of ``content``) and the shard of every row.

    A shard is named by its leading hash bits; ``depth`` is their number, and ``shard_bytes``
    and ``shard_rows`` what it holds.  Key and content are hashed together, so one frequent
    key spreads over shards.  No shard is over ``limit`` unless a single row is.  A null
    content has no bytes; exact copies that exceed the limit go to numbered pages.
    """
    size = F.coalesce(F.octet_length(content), F.lit(0)).cast("long")
    left = cut_lineage(rows.select(F.col(key).alias("key"), F.xxhash64(F.col(key), F.col(content)).alias("hash"),
                                   size.alias("bytes")))
    placed = []
    for done in range(0, 64, LEVEL_BITS):
        sizes = left.groupBy(_prefix(done + LEVEL_BITS).alias("prefix")).agg(
            F.sum("bytes").alias("bytes"), F.count("*").alias("rows"))
        directory = cut_lineage(_directory(sizes, done, limit))
        # After the first pass the directory has 65,536 rows at most; later ones cover only what is over the limit.
        found = left.join(F.broadcast(directory) if not done else directory, _prefix(done + LEVEL_BITS) == F.col("prefix"))
        placed.append(found.where("depth IS NOT NULL").withColumn("page", F.lit(0).cast("long")).drop("prefix"))
        if directory.where("depth IS NULL").isEmpty():
            break
        left = cut_lineage(found.where("depth IS NULL").select("key", "hash", "bytes"))
    else:
        placed.append(_pages(left, limit))
    columns = ["key", "bytes", "depth", "bucket", "page", "shard_bytes", "shard_rows"]
    placed = reduce(DataFrame.union, [part.select(columns) for part in placed])
    name = F.concat(F.when(F.col("depth") == 0, "").otherwise(F.expr("right(lpad(bin(bucket), 64, '0'), depth)")),
                    F.when(F.col("page") > 0, F.concat(F.lit("."), "page")).otherwise(""))
    return placed.select(F.col("key").alias(key), "bytes", name.alias("shard"), "depth", "shard_bytes", "shard_rows")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shards of at most 64 MiB of text for all documents."""
    return shard(read_table(spark, data_dir, "documents"), "doc_id", "text")
