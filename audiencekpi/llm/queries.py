"""Corpus jobs over a folder of tables, with the parameters used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekpi.llm import byte_bpe, decontamination, filter_audit, quality, search, sharding, simhash, source_mix, substrings, token_counts, token_files, wrappers
from audiencekpi.session import work_folder


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    return decontamination.passage_report(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"), window_words=10)


def simhash_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    found = simhash.near_duplicates(table(spark, sf_dir, "documents"), shingle_words=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def substring_deduplication(spark: SparkSession, sf_dir: str) -> DataFrame:
    found = substrings.remove_repeats(table(spark, sf_dir, "documents").select("doc_id", "text"), window=35)
    return found.select("row.doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def token_count_limits(spark: SparkSession, sf_dir: str) -> DataFrame:
    return token_counts.context_limits(token_counts.length_histogram(table(spark, sf_dir, "documents"), tokenizer("byte_bpe_50k.tiktoken")))


def token_id_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    path = work_folder(spark, "token-files")
    token_files.write_token_files(table(spark, sf_dir, "documents"), path, tokenizer("word_bpe_49k.json"), end_id=2)
    return token_files.token_positions(spark, path)


def byte_balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    found = sharding.shard_by_bytes(table(spark, sf_dir, "documents"), 24)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def quality_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.judge(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")).drop("row_key")


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return wrappers.main_texts(table(spark, sf_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def bm25_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every twentieth document is a query against all documents."""
    docs = table(spark, sf_dir, "documents")
    return search.top_k(docs, docs.where("doc_id % 20 = 0"), 10)


def byte_bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    bpe = byte_bpe.ByteBpe(spark, tokenizer("byte_bpe_multi_50k.tiktoken"))
    both = bpe.decode(bpe.encode(table(spark, sf_dir, "documents")))
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2("packed", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents, mixed so that sources weigh 5, 2 and 1 in turn and no text is taken over three times."""
    found = source_mix.mix(table(spark, sf_dir, "documents"), weights=(5, 2, 1), repeats=3)
    return found.select("doc_id", "size", F.col("sources")[0]["source_size"].alias("source_size"), F.col("sources")[0]["target"].alias("target"), "taken")


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return filter_audit.audit_text_filters(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
