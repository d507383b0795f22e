"""Corpus jobs over a folder of tables: each takes (spark, data_dir) and returns a digest of its operator's result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curvewise.llm import quality, toxicity
from curvewise.llm.bpe import decode_documents, encode_documents, read_tokenizer
from curvewise.llm.collocations import top_collocations
from curvewise.llm.decontamination import benchmark_leaks
from curvewise.llm.labelled import held_out
from curvewise.llm.lexical_search import top_documents
from curvewise.llm.line_dedup import drop_boilerplate_lines
from curvewise.llm.main_text import extract_main_text
from curvewise.llm.min_hash import min_hash_groups
from curvewise.llm.near_duplicates import near_duplicate_groups
from curvewise.llm.token_files import read_token_files, write_token_files
from curvewise.llm.top_vectors import top_by_inner_product
from curvewise.session import new_run_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document encoded and decoded: number of ids, and digests of the ids and of the decoded text."""
    definition = read_tokenizer(BYTE_TOKENIZER)
    encoded = encode_documents(_table(spark, data_dir, "documents").select("doc_id", "text"), definition)
    decoded = decode_documents(encoded.drop("text"), definition)
    return decoded.select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality; 0.3 and more is good."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    scored = quality.score_quality(docs, quality.fit_quality(docs, _table(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("quality").alias("score"), (F.col("quality") >= 0.3).cast("int").alias("predicted"))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page and its length."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, by inner product of components in steps of 1/256."""
    usable = "embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    vectors = _table(spark, data_dir, "embeddings").where(usable).select("vec_id", F.expr("transform(embedding, x -> floor(256 * double(x)))").alias("vector"))
    return top_by_inner_product(vectors, F.col("vec_id") % 50 == 0, 5)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity; 0.5 and more is toxic."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, _table(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark passage that stands in a document."""
    return benchmark_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def corpus_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the corpus as token files and reads each document's place, length and checksum back from them."""
    path = f"{new_run_folder(spark, 'token-files')}/shards"
    write_token_files(_table(spark, data_dir, "documents"), read_tokenizer(WORD_TOKENIZER), path)
    return read_token_files(spark, path)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups: 90 of 100 three-word shingles in common."""
    return near_duplicate_groups(_table(spark, data_dir, "documents"), 3, 90)


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats on more than a tenth of its pages, and on three at least."""
    return drop_boilerplate_lines(_table(spark, data_dir, "documents"))


def min_hash_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups from signatures: 80 of 100 four-word shingles in common, and the document kept of each."""
    return min_hash_groups(_table(spark, data_dir, "documents"), 4, 80)


def documents_for_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that share most with each benchmark item."""
    return top_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def corpus_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two thousand strongest phrases of each language."""
    return top_collocations(_table(spark, data_dir, "documents"))
