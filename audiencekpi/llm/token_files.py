"""Token ids of a corpus as Parquet list columns, written in id order and readable in part.

Ids are dictionary-encoded (a vocabulary fits one dictionary page), document ids and counts are
delta-encoded, row groups have a set size, and Parquet's page indexes let a reader fetch the tokens of a few
documents, or the metadata columns alone, without reading the rest.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audiencekpi.llm.texts import id_type, shared, slices, with_columns

ROW_GROUP_BYTES = 64 << 20
PAGE_BYTES = 256 << 10
#: Words whose ids a task remembers; beyond it the memory is emptied and filled anew.
REMEMBERED_WORDS = 400_000
#: Words of letters encoded as one text.
GROUPED_WORDS = 500


#: A comma or full stop between an ASCII or Latin-1 letter and white space.
_CLOSING_SIGN = re.compile(rb"[,.](?=\s)(?:(?<=[a-z].)|(?<=\xc3[\x80-\x96\x98-\xb6\xb8-\xbf].))")


def folded(text: bytes) -> bytes:
    """The text with fewer distinct words and the same ids: small letters, which the tokenizer makes anyway,
    and a space before a closing comma or full stop, where it separates words anyway. Texts that may hold
    combining marks or special tokens keep their capitals, which matter there."""
    if b"<|" not in text and b"\xcc" not in text and b"\xcd" not in text:
        text = text.lower()
    return _CLOSING_SIGN.sub(rb" \g<0>", text)


class WordEncoder:
    """Encodes texts with a tokenizer that lower-cases and whose words never cross white space, each distinct
    word once."""

    def __init__(self, definition: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(definition)
        self.known: dict[bytes, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[number for token, number in vocabulary.items() if token.endswith("</w>")]] = True

    def _learn(self, new: set[str]) -> None:
        """Encode new words. Words of letters alone have one end mark each, so many go as one text, which is
        cheaper, and are told apart by the marks; a group whose marks do not add up goes word by word."""
        plain = [word for word in new if word.isalpha()]
        single = [word for word in new if not word.isalpha()]
        groups = [plain[at : at + GROUPED_WORDS] for at in range(0, len(plain), GROUPED_WORDS)]
        for group, encoded in zip(groups, self.tokenizer.encode_batch_fast([" ".join(group) for group in groups], add_special_tokens=False)):
            ids = np.array(encoded.ids, "<i4")
            ends = (np.flatnonzero(self.ends_word[ids]) + 1) * 4
            if len(ends) != len(group):
                single += group
                continue
            raw, start = ids.tobytes(), 0
            for word, end in zip(group, ends.tolist()):
                self.known[word.encode()] = raw[start:end]
                start = end
        for word, encoded in zip(single, self.tokenizer.encode_batch_fast(single, add_special_tokens=False)):
            self.known[word.encode()] = array("i", encoded.ids).tobytes()

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers; null and empty texts have none."""
        words = [folded(text).split() if text else [] for text in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        self._learn({word.decode() for word in set().union(*words).difference(self.known)})
        return [b"".join(map(self.known.__getitem__, text)) for text in words]


@lru_cache(maxsize=2)
def _encoder(definition: Broadcast) -> WordEncoder:
    return WordEncoder(definition.value)


def _encode(batches: Iterator[pa.RecordBatch], definition: Broadcast, end_id: int) -> Iterator[pa.RecordBatch]:
    end = np.array([end_id], "<i4").tobytes()
    for batch, texts in slices(batches):
        ids = [encoded + end for encoded in _encoder(definition).encode(texts)]
        sizes = np.array([len(x) // 4 for x in ids], np.int64)
        offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
        tokens = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), "<i4")))
        yield with_columns(batch, ("text",), {"n_tokens": pa.array(sizes), "ids": tokens})


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, *, end_id: int, id_col: str = "doc_id") -> None:
    """Encode whole texts, end each document with end_id and write files in ascending id order to path.

    The tokenizer must lower-case, drop white space and take letters and signs for separate words. Null and empty texts are their end
    id alone; null document ids come first; rows that repeat an id stand next to each other.
    """
    with open(tokenizer_file, "rb") as file:
        definition = shared(docs.sparkSession, file.read())
    ordered = docs.select(id_col, "text").repartitionByRange(F.col(id_col), F.xxhash64("text")).sortWithinPartitions(id_col)
    tokens = ordered.mapInArrow(partial(_encode, definition=definition, end_id=end_id), f"`{id_col}` {id_type(docs, id_col)}, n_tokens long, ids array<int>")
    options = {
        "compression": "zstd", "parquet.writer.version": "PARQUET_2_0", "parquet.block.size": ROW_GROUP_BYTES, "parquet.page.size": PAGE_BYTES,
        f"parquet.enable.dictionary#{id_col}": "false", "parquet.enable.dictionary#n_tokens": "false",
    }
    tokens.write.options(**options).parquet(path)


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("ids")
        values, offsets = np.ascontiguousarray(ids.values.to_numpy(zero_copy_only=False), "<i4"), ids.offsets.to_numpy()
        sums = [zlib.crc32(values[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        yield with_columns(batch, ("ids",), {"n_tokens": pa.array(np.diff(offsets).astype(np.int64)), "ids_crc32": pa.array(sums, pa.int64())})


def token_positions(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """From written files, per document: start (ids of all documents before it), n_tokens and ids_crc32.

    Running sums are taken within each file; only one total per file is summed across files.
    """
    stored = spark.read.parquet(path).select(F.col("_metadata.file_path").alias("file"), id_col, "ids")
    docs = stored.mapInArrow(_checksums, f"file string, `{id_col}` {id_type(stored, id_col)}, n_tokens long, ids_crc32 long")
    sizes = spark.read.parquet(path).select(F.col("_metadata.file_path").alias("file"), id_col, "n_tokens")
    files = sizes.groupBy("file").agg(F.min(id_col).alias("first"), F.max(id_col).alias("last"), F.sum("n_tokens").alias("total"))
    before = F.sum("total").over(Window.orderBy("first", "last", "file").rowsBetween(Window.unboundedPreceding, -1))
    inside = F.sum("n_tokens").over(Window.partitionBy("file").orderBy(id_col).rowsBetween(Window.unboundedPreceding, -1))
    starts = files.select("file", F.coalesce(before, F.lit(0)).alias("before"))
    return docs.join(F.broadcast(starts), "file").select(id_col, (F.col("before") + F.coalesce(inside, F.lit(0))).alias("start"), "n_tokens", "ids_crc32")
