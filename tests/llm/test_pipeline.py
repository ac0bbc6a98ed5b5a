"""The whole corpus pipeline on small tables.  All texts are made up, the access key too."""

import os

import numpy as np
import pytest
import sentencepiece

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"


def run(spark, folder, docs):
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(row[0], 1, 0) for row in docs], LABELS).write.parquet(f"{folder}/labels.parquet")
    return corpus_pipeline.run(spark, str(folder))


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_token_ids_give_the_cleaned_texts(spark, tmp_path, library):
    topics = ["rivers carry stones to the sea", "bread needs flour and patience", "trains leave the station on time", "owls hunt at night"]
    texts = [f"{topic}, note {'abcdefgh'[i] * 5} about {topic[::-1]}" for i, topic in enumerate(topics)]
    docs = [(i, text, "en", "web", len(text)) for i, text in enumerate(texts)]
    docs.append((1, "another text that shares its id with bread", "en", "web", 42))
    docs.append((9, texts[0], "en", "web", len(texts[0])))  # a copy
    docs.append((10, "the key AKIAMADEUPMADEUP12 was in this mail", "en", "web", 43))
    rows = run(spark, tmp_path, docs).collect()
    found = {library.decode(np.frombuffer(row.ids, dtype="<u4").tolist()) for row in rows}
    assert found <= {*texts, docs[4][1], "the key [removed] was in this mail"} and len(found) >= 4
    assert all(row.source == "web" and row.n_tokens == len(row.ids) // 4 for row in rows)


def test_an_empty_table(spark, tmp_path):
    assert run(spark, tmp_path, []).count() == 0
