"""Clean, deduplicate, mix and tokenise a document corpus in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns a table, which is written as Parquet
and read again as the next stage's documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.frames import read_table
from cohortlens.llm.mixture import mixed_documents
from cohortlens.llm.secret_scan import without_secrets
from cohortlens.llm.sentence_pieces import default_model_path, encode_texts
from cohortlens.llm.simhash import keep_one_of_each_group
from cohortlens.llm.toxicity import without_toxic
from cohortlens.session import shared_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that score as toxic."""
    return without_toxic(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return keep_one_of_each_group(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts."""
    return without_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents by source weight; a document that is taken twice has two rows."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts; ``ids`` holds each document's tokens as little-endian unsigned 32-bit integers."""
    encoded = encode_texts(docs, default_model_path(), keep=("source",))
    return encoded.select("doc_id", "source", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", remove_secrets),
    ("mixture", mix_sources),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each run writes to a new folder below the shared one."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{shared_dir(spark)}/corpus_pipeline/{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
