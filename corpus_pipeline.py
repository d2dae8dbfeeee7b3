"""Prepares a text corpus for training: filter, deduplicate, decontaminate, tokenise.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps, with the columns they came with;
the last returns token ids next to the text decoded from them. An empty table passes every stage as an empty one, and
columns that a stage does not name may hold anything, nulls included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekpi.llm import decontamination, quality, simhash, substrings
from audiencekpi.llm.byte_bpe import ByteBpe
from audiencekpi.llm.queries import table, tokenizer
from audiencekpi.llm.texts import staged


def filter_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop junk and toxic documents; texts that are null, empty or only white space are junk."""
    return quality.drop_rejected(docs, table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints differ in four bits at most, the one with the least id;
    documents without words are one group."""
    return simhash.keep_one_per_group(docs, shingle_words=4, max_bits=4)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 35 words and more that occur again; n_chars follows the text. A text may end up empty."""
    cut = substrings.drop_repeats(docs, window=35)
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item, or all words of a shorter one."""
    return decontamination.drop_contaminated(docs, table(spark, tables_dir, "benchmark"), window_words=10)


def tokenise(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts and decode the ids again; a null text has no tokens and becomes empty."""
    bpe = ByteBpe(spark, tokenizer("byte_bpe_multi_50k.tiktoken"))
    return bpe.decode(bpe.encode(docs)).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", F.col("bytes").cast("string").alias("text"))


STAGES = [
    ("quality filter", filter_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated-passage removal", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_passages),
    ("tokenisation", tokenise),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written before the next stage reads it."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
