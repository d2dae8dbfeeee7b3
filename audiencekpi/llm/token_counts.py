"""Exact token-length statistics of a corpus for every context limit at once.

Documents are aggregated into a histogram by encoded length; suffix sums over it answer, for any limit, how
many documents and tokens fit, which quantile the limit is and how many tokens truncation would lose.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache, partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audiencekpi.llm.texts import shared, slices, staged

#: Splits a text into the words that a byte-level BPE encodes separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Neighbouring lengths summed together first, so that no task holds the whole histogram.
LENGTH_BLOCK = 1024


@lru_cache(maxsize=2)
def _encoding(ranks: Broadcast):
    import tiktoken

    pairs = (line.split() for line in ranks.value.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})


def _lengths(batches: Iterator[pa.RecordBatch], ranks: Broadcast) -> Iterator[pa.RecordBatch]:
    encode = _encoding(ranks).encode_ordinary
    for _, texts in slices(batches):
        yield pa.RecordBatch.from_arrays([pa.array([len(encode(text.decode())) if text else 0 for text in texts], pa.int64())], names=["length"])


def length_histogram(docs: DataFrame, rank_file: str, text_col: str = "text") -> DataFrame:
    """(length, documents): how many whole texts encode to each number of tokens; null and empty texts to 0."""
    with open(rank_file, "rb") as file:
        ranks = shared(docs.sparkSession, file.read())
    lengths = docs.select(F.col(text_col).alias("text")).mapInArrow(partial(_lengths, ranks=ranks), "length long")
    return staged(lengths.groupBy("length").agg(F.count("*").alias("documents")), "length-histogram")


def context_limits(histogram: DataFrame) -> DataFrame:
    """One row per occurring length, read as a context limit.

    longer_documents and longer_tokens are the suffix sums above the limit; share_fitting is the quantile of
    the limit; kept_tokens is the corpus total if longer documents are cut at the limit, lost_tokens the rest.
    Between two occurring lengths kept_tokens grows by longer_documents per token, so the rows answer every limit.
    """
    blocks = histogram.groupBy(F.floor(F.col("length") / LENGTH_BLOCK).alias("block")).agg(
        F.sum("documents").alias("block_documents"), F.sum(F.col("documents") * F.col("length")).alias("block_tokens"))
    later = Window.orderBy(F.col("block").desc()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    over = lambda c, w: F.coalesce(F.sum(c).over(w), F.lit(0))
    blocks = blocks.select("block", over("block_documents", later).alias("documents_after"), over("block_tokens", later).alias("tokens_after"),
                           over("block_documents", everything).alias("all_documents"), over("block_tokens", everything).alias("all_tokens"))
    within = Window.partitionBy("block").orderBy(F.col("length").desc()).rowsBetween(Window.unboundedPreceding, -1)
    longer = histogram.withColumn("block", F.floor(F.col("length") / LENGTH_BLOCK)).join(blocks, "block").select(
        F.col("length").alias("context_limit"), "documents", "all_documents", "all_tokens",
        (F.col("documents_after") + over("documents", within)).alias("longer_documents"),
        (F.col("tokens_after") + over(F.col("documents") * F.col("length"), within)).alias("longer_tokens"))
    kept = F.col("all_tokens") - F.col("longer_tokens") + F.col("longer_documents") * F.col("context_limit")
    return longer.select("context_limit", "documents", "longer_documents", "longer_tokens", (1 - F.col("longer_documents") / F.col("all_documents")).alias("share_fitting"),
                         kept.alias("kept_tokens"), (F.col("all_tokens") - kept).alias("lost_tokens"))
