"""Each stage of the corpus pipeline, and all of them in a row, over a few documents made up for the test."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.test_duplicates import invented


def words(seed: int, n: int = 40) -> str:
    return " ".join(invented(seed, n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Documents 0 to 59 are clean, 100 to 159 are the same with an invented insult; all end with a footer."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    own = {i: words(i) for i in range(60)} | {100 + i: f"{words(i)}\nYou blorp!" for i in range(60)}
    item = words(900, 20)
    own |= {200: own[3] + " end", 201: f"{words(901)} {item} {words(902)}", 202: own[4], 203: words(903)}
    rows = [(i, f"{text}\nAll pages end so", "en", "site", len(text), "kept", "kept") for i, text in own.items()]
    rows += [(300, None, None, None, None, "kept", "kept"), (301, "", "en", "site", 0, "kept", "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, toxicity string, Text_Key string")
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(100 <= i < 200)) for i in own if i < 200]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, own


def test_stages_keep_columns_and_clean_documents(spark, corpus):
    folder, own = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    clean = {*range(60), 200, 201, 202, 203, 300, 301}
    want = {"toxicity": clean, "line dedup": clean, "near duplicates": clean - {200, 202}, "benchmark decontamination": clean - {200, 201, 202}}
    for name, step in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stage(step(spark, docs, folder), "test-stage")
        rows = {r.doc_id: r for r in docs.collect()}
        assert rows.keys() == want[name] and docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "toxicity", "Text_Key"], name
        assert all((r.toxicity, r.Text_Key) == ("kept", "kept") for r in rows.values()), name
        assert rows[5].text == own[5] + "\nAll pages end so" * (name == "toxicity")


def test_all_stages_end_in_token_ids(spark, corpus):
    folder, own = corpus
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert rows.keys() == {*range(60), 203, 300, 301}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i in (0, 59, 203):
        ids = tokenizer.encode(own[i], add_special_tokens=False).ids
        assert np.frombuffer(rows[i].token_ids, "<u4").tolist() == ids and rows[i].n_tokens == len(ids)
    assert rows[300].n_tokens == rows[301].n_tokens == 0


def test_no_documents(spark, corpus):
    none = spark.read.parquet(f"{corpus[0]}/documents.parquet").where(F.lit(False))
    for _, step in corpus_pipeline.STAGES:
        assert step(spark, none, corpus[0]).count() == 0
