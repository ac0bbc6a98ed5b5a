"""Encode a column of texts with a merge-type SentencePiece vocabulary, and decode it again."""

from __future__ import annotations

import os
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.frames import map_text, read_table
from cohortlens.llm.piece_encoder import PieceEncoder


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> PieceEncoder:
    """One encoder per Python worker; its table of known words serves later tasks too."""
    return PieceEncoder(model)


def encode_texts(docs: DataFrame, model_path: str, text: str = "text", id_column: str = "doc_id",
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Encode and decode every whole text.

    Returns the id column, the columns named in ``keep``, ``ids`` (begin and end marks included, as little-endian unsigned
    32-bit integers) and ``decoded``.  A null text counts as empty and gives the two marks.
    Repeated rows and null ids stay as they are; other columns are left out.
    ``model_path`` is read once here, and its half a megabyte travels with the tasks.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def prepare():
        encoder = _encoder(model)

        def of(value: str) -> tuple:
            ids = encoder.encode(value)
            return ids, encoder.decode(ids)

        return of

    encoded = docs.select(id_column, *keep, map_text(F.col(text), "ids binary, decoded string", prepare).alias("_encoded"))
    return encoded.select(id_column, *keep, "_encoded.ids", "_encoded.decoded")


def with_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """Token count, and digests of the ids and of the decoded text, for each document."""
    return encode_texts(docs, model_path).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))


def default_model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents with the 32,000-piece vocabulary in ``TOKENIZER_DIR``."""
    return with_digests(read_table(spark, data_dir, "documents"), default_model_path())
