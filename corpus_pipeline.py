"""Turns raw documents into training data, stage by stage.

Each stage takes (spark, docs, data_dir) and works on all that the stage before it kept. ``run`` writes every stage
as Parquet in the shared checkpoint folder and reads it back, so a lost executor never costs a finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curvewise.llm.bpe import encode_documents, read_tokenizer
from curvewise.llm.decontamination import without_leaks
from curvewise.llm.line_dedup import drop_boilerplate_lines
from curvewise.llm.near_duplicates import near_duplicate_texts
from curvewise.llm.staging import stage, text_key, unused_name
from curvewise.llm.toxicity import fit_toxicity, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents whose toxicity is 0.5 or more."""
    model = fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    score = unused_name(docs, "toxicity")
    return score_toxicity(docs, model, score).where(F.col(score) < 0.5).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes out lines that a source repeats on more than a tenth of its pages, and on three at least; every document stays."""
    return drop_boilerplate_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents that share 80 of 100 five-word shingles, the one with the smallest doc_id stays.

    Rows without a doc_id can't be told apart and all stay, as do documents without words. Different texts under one
    doc_id are different documents.
    """
    groups = near_duplicate_texts(docs, 5, 80)
    key = unused_name(docs, "text_key")
    later = groups.where("doc_id <> component_id or text_key <> first_key").select("doc_id", F.col("text_key").alias(key)).distinct()
    kept = docs.withColumn(key, text_key("text")).join(later, ["doc_id", key], "left_anti")
    return kept.where("doc_id is null").union(kept.where("doc_id is not null").dropDuplicates(["doc_id", key])).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents that hold a benchmark passage."""
    return without_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")).select(docs.columns)


def to_token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The ids of every text, as little-endian unsigned 32-bit integers."""
    encoded = encode_documents(docs, read_tokenizer("byte_bpe_50k.json"))
    return encoded.select("doc_id", "lang", "source", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token ids", to_token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
