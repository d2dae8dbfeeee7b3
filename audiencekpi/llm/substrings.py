"""Substring deduplication: remove every window of words that also starts somewhere else in the corpus.

Windows are counted in buckets. Consecutive windows whose smallest word n-gram (the minimiser) is the same
travel to that n-gram's bucket as one string of window hashes, and a bucket's equal windows are counted there.
Equal windows have equal minimisers, so a minimiser seen once in the corpus cannot hide a repeat, and strings
that all agree repeat as a whole: minimisers and digests of the strings are counted first, and windows are sent
only where different strings share a minimiser. Where very many do, as at the edges of a passage that much of the
corpus quotes, the bucket is split further and its windows are counted one by one across tasks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial
from hashlib import md5
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from audiencekpi.llm.texts import row_key, shared, slices, staged, with_columns

#: Words of the n-gram by which windows are dealt to buckets.
MINIMISER_WORDS = 8
#: Bits of a table of minimisers that each task holds (16 MB). A fuller table sends more windows to
#: the buckets; results do not depend on it.
TABLE_BITS = 27
BLOCK_BITS = 16
#: A bucket with more different strings is not counted in one task.
CROWDED = 1000

_LOW = np.uint64(0xFFFFFFFF)


def word_codes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def window_hashes(codes: np.ndarray, window: int) -> np.ndarray:
    """A hash of each window's words in their order. Windows are compared only under one minimiser, whose own 64
    bits add to these."""

    def joined(apart: int) -> np.ndarray:
        both = hashes[: len(hashes) - apart] * np.uint64(0x9E3779B97F4A7C15) + hashes[apart:]
        both ^= both >> np.uint64(32)
        both *= np.uint64(0xD6E8FEB86659FD93)
        return both ^ (both >> np.uint64(29))

    hashes, size = codes, 1
    while size * 2 <= window:
        hashes = joined(size)
        size *= 2
    return (joined(window - size) if window > size else hashes).view(np.int64)


def super_kmers(codes: np.ndarray, window: int, gram: int = MINIMISER_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of consecutive windows with one minimiser: first window, number of windows, minimiser."""
    gram = min(gram, window)
    if len(codes) < window:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    grams = np.zeros(len(codes) - gram + 1, np.uint64)
    for at in range(gram):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + codes[at : at + len(grams)]
    grams ^= grams >> np.uint64(32)
    grams *= np.uint64(0xD6E8FEB86659FD93)
    grams ^= grams >> np.uint64(29)
    least = (grams & ~_LOW) | np.arange(len(grams), dtype=np.uint64)  # of equal n-grams the first counts
    span, size = window - gram + 1, 1
    while size * 2 <= span:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if span > size:
        least = np.minimum(least[: size - span], least[span - size :])
    at = (least & _LOW).astype(np.int64)
    starts = np.concatenate(([0], np.flatnonzero(at[1:] != at[:-1]) + 1))
    return starts, np.diff(np.append(starts, len(at))), grams[at[starts]].view(np.int64)


def _minimisers(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for _, texts in slices(batches):
        keys = [super_kmers(word_codes(text.split()), window)[2] for text in texts if text]
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys) if keys else np.empty(0, np.int64))], names=["key"])


def _bit_block(group: pd.DataFrame) -> pd.DataFrame:
    bits = np.zeros(1 << BLOCK_BITS, np.uint8)
    bits[group["slot"].to_numpy() & ((1 << BLOCK_BITS) - 1)] = 1
    return pd.DataFrame({"block": [int(group["slot"].iloc[0]) >> BLOCK_BITS], "bits": [np.packbits(bits).tobytes()]})


def _bit_table(keys: DataFrame) -> Broadcast:
    """The keys as set bits of a table of fixed size; other keys may share their bits."""
    slots = keys.select(F.shiftrightunsigned("key", 64 - TABLE_BITS).alias("slot")).distinct()
    blocks = slots.groupBy(F.shiftright("slot", BLOCK_BITS)).applyInPandas(_bit_block, "block long, bits binary")
    table = np.zeros((1 << TABLE_BITS) // 8, np.uint8).reshape(-1, (1 << BLOCK_BITS) // 8)
    for row in blocks.toLocalIterator():
        table[row.block] = np.frombuffer(row.bits, np.uint8)
    return shared(keys.sparkSession, table.reshape(-1))


def _has(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = (keys.view(np.uint64) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
    return (table[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8) & 1).astype(bool)


def _strings(batches: Iterator[pa.RecordBatch], window: int, table: Broadcast, crowded: Broadcast | None = None) -> Iterator[pa.RecordBatch]:
    """The strings whose minimisers are in the table: their digests and places or, given the table of crowded
    buckets, their digests and window hashes."""
    for batch, texts in slices(batches):
        rows, firsts, lengths, keys, digests, hashes = [], [], [], [], [], [np.empty(0, np.int64)]
        for at, text in enumerate(texts):
            words = text.split() if text else []
            codes = word_codes(words)
            starts, counts, minimisers = super_kmers(codes, window)
            runs = np.flatnonzero(_has(table.value, minimisers)).tolist()
            windows = window_hashes(codes, window) if runs and crowded is not None else None
            for run in runs:
                start, length = int(starts[run]), int(counts[run])
                rows.append(at)
                firsts.append(start)
                lengths.append(length)
                keys.append(int(minimisers[run]))
                digests.append(md5(b" ".join(words[start : start + length + window - 1])).digest())
                if windows is not None:
                    hashes.append(windows[start : start + length])
        columns = {"key": pa.array(keys, pa.int64()), "digest": pa.array(digests, pa.binary())}
        if crowded is not None:
            ends = np.cumsum([0, *lengths]).astype(np.int32)
            columns |= {"crowded": pa.array(_has(crowded.value, np.array(keys, np.int64))), "hashes": pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(hashes)))}
        else:
            columns |= {"row_key": batch.column("row_key").take(pa.array(rows, pa.int64())), "first": pa.array(firsts, pa.int32()), "windows": pa.array(lengths, pa.int32())}
        yield pa.RecordBatch.from_pydict(columns)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (key, digest, copies, hashes) come sorted by key; gives the repeated windows of strings that occur once."""
    schema = pa.schema([("key", pa.int64()), ("digest", pa.binary()), ("skip", pa.int32()), ("windows", pa.int32())])
    held: list[tuple] = []
    for key, bucket in groupby(_rows(batches), key=lambda row: row[0]):
        strings = list(bucket)
        if len(strings) == 1:  # a window cannot repeat within one run
            continue
        seen = Counter(code for *_, hashes in strings for code in hashes)
        for _, digest, copies, hashes in strings:
            if copies == 1:
                at = 0
                for repeats, run in groupby(hashes, key=lambda code: seen[code] > 1):
                    length = sum(1 for _ in run)
                    if repeats:
                        held.append((key, digest, at, length))
                    at += length
        if len(held) >= 4096:
            yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*held), schema)], schema=schema)


def _remove(batches: Iterator[pa.RecordBatch], window: int, keep_layout: bool) -> Iterator[pa.RecordBatch]:
    for batch, texts in slices(batches):
        n_words, n_removed, kept_texts = [], [], []
        for text, starts, lengths in zip(texts, batch.column("starts").to_pylist(), batch.column("lengths").to_pylist()):
            words = text.split() if text else []
            n_words.append(len(words))
            if starts:
                edge = np.zeros(len(words) + 1, np.int64)
                np.add.at(edge, np.asarray(starts), 1)
                np.add.at(edge, np.asarray(starts) + np.asarray(lengths) + window - 1, -1)
                words = [words[at] for at in np.flatnonzero(np.cumsum(edge[:-1]) == 0).tolist()]
            n_removed.append(n_words[-1] - len(words))
            kept_texts.append(text if keep_layout and not starts else b" ".join(words))
        yield with_columns(batch, ("text", "starts", "lengths"), {
            "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()), "kept_text": pa.array(kept_texts, pa.binary()).cast(pa.string())})


def contested_strings(texts: DataFrame, copies: DataFrame, window: int) -> DataFrame:
    """Each different string that shares its minimiser with others: key, digest, copies, window hashes, and whether
    its bucket is too crowded for one task."""
    buckets = staged(copies.groupBy("key").count().where("count > 1"), "buckets")
    tables = {"table": _bit_table(buckets), "crowded": _bit_table(buckets.where(F.col("count") > CROWDED))}
    strings = texts.select("text").mapInArrow(partial(_strings, window=window, **tables), "key long, digest binary, crowded boolean, hashes array<long>")
    return strings.groupBy("key", "digest").agg(F.count("*").alias("copies"), F.first("crowded").alias("crowded"), F.first("hashes").alias("hashes"))


def repeated_windows(texts: DataFrame, window: int) -> DataFrame:
    """From (row_key, text) to (row_key, starts, lengths): runs of windows that also start elsewhere."""
    minimisers = texts.select("text").mapInArrow(partial(_minimisers, window=window), "key long")
    repeated = _bit_table(minimisers.groupBy("key").count().where("count > 1"))
    places = texts.mapInArrow(partial(_strings, window=window, table=repeated), "key long, digest binary, row_key long, first int, windows int")
    places = staged(places, "super-kmers")
    copies = places.groupBy("key", "digest").agg(F.count("*").alias("copies"))
    strings = contested_strings(texts, copies, window)
    few = strings.where("not crowded").select("key", "digest", "copies", "hashes")
    parts = few.repartition("key").sortWithinPartitions("key").mapInArrow(_count_windows, "key long, digest binary, skip int, windows int")
    windows = strings.where("crowded").select("key", "digest", "copies", F.posexplode("hashes").alias("skip", "hash"))
    seen = windows.groupBy("key", "hash").count().where("count > 1").select("key", "hash")
    many = windows.where("copies = 1").join(seen, ["key", "hash"]).select("key", "digest", "skip", F.lit(1).alias("windows"))
    whole = copies.where("copies > 1").select("key", "digest", F.lit(0).alias("skip"), F.lit(None).cast("int").alias("windows"))
    found = places.join(whole.unionByName(parts).unionByName(many).withColumnRenamed("windows", "part"), ["key", "digest"])
    runs = found.select("row_key", F.struct((F.col("first") + F.col("skip")).alias("start"), F.coalesce("part", "windows").alias("length")).alias("run"))
    return runs.groupBy("row_key").agg(F.collect_list("run").alias("runs")).select("row_key", F.col("runs.start").alias("starts"), F.col("runs.length").alias("lengths"))


def remove_repeats(docs: DataFrame, *, id_col: str = "doc_id", window: int = 35, keep_layout: bool = False) -> DataFrame:
    """Per document: row (its other columns), n_words, n_removed and kept_text.

    A word goes if a window of so many words covers it whose word sequence also starts anywhere else, in the
    same document too; all occurrences go. Words are separated by ASCII white space and compared unchanged.
    kept_text is the other words joined by one space; with keep_layout, a text that loses nothing stays as it
    is. Null and empty texts have no words; rows that repeat a text repeat its windows.
    """
    others = F.struct(*(c for c in docs.columns if c != "text"))
    texts = docs.select(others.alias("row"), row_key(id_col, "text").alias("row_key"), "text")
    repeats = repeated_windows(texts.select("row_key", "text"), window)
    found = texts.join(repeats, "row_key", "left").select("row", "text", "starts", "lengths")
    schema = StructType([found.schema["row"], *StructType.fromDDL("n_words long, n_removed long, kept_text string")])
    return found.mapInArrow(partial(_remove, window=window, keep_layout=keep_layout), schema)


def drop_repeats(docs: DataFrame, *, id_col: str = "doc_id", window: int = 35) -> DataFrame:
    """The documents with their own columns and repeated passages cut from their texts; all rows stay."""
    kept = remove_repeats(docs, id_col=id_col, window=window, keep_layout=True)
    return kept.select(*(F.col("kept_text").alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
