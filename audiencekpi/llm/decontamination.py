"""Benchmark decontamination: find test passages inside documents with Wu-Manber search over words.

The patterns are windows of consecutive item words. For each window length a shift table tells how far
the scan may jump after seeing a block of two words, so most positions of a document are never looked
at; a block that can end a window selects the windows with that suffix and prefix, and comparing the
words themselves confirms an occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencekpi.llm.texts import shared, slices, with_columns

#: A-Z becomes a-z; every other ASCII character that is not a digit or letter separates words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
#: Item text broadcast at once; larger item sets are searched in several blocks.
ITEM_BLOCK_BYTES = 32 << 20

Window = tuple[bytes, ...]


def words_of(text: bytes | None) -> list[bytes]:
    return text.translate(WORD_BYTES).split() if text else []


class WindowSearch:
    """Wu-Manber tables of all windows of one length."""

    def __init__(self, length: int, windows: dict[Window, set]):
        self.length, self.block = length, min(2, length)
        self.far = length - self.block + 1
        self.shift: dict[Window, int] = {}
        self.ending: dict[Window, dict[Window, list[Window]]] = {}
        self.items = windows
        for window in windows:
            for end in range(self.block, length + 1):
                block = window[end - self.block : end]
                self.shift[block] = min(length - end, self.shift.get(block, self.far))
            suffix, prefix = window[-self.block :], window[: self.block]
            self.ending.setdefault(suffix, {}).setdefault(prefix, []).append(window)

    def find(self, words: list[bytes]) -> Iterator[tuple[int, Window]]:
        """Start and window of every occurrence, in order."""
        length, block, far, shift = self.length, self.block, self.far, self.shift
        at, end = length, len(words)
        while at <= end:
            suffix = tuple(words[at - block : at])
            jump = shift.get(suffix, far)
            if jump:
                at += jump
                continue
            start = at - length
            for window in self.ending[suffix].get(tuple(words[start : start + block]), ()):
                if tuple(words[start:at]) == window:
                    yield start, window
            at += 1


def build_searches(items: list[tuple[object, bytes]], window_words: int) -> list[WindowSearch]:
    by_length: dict[int, dict[Window, set]] = {}
    for item_id, text in items:
        words = words_of(text)
        length = min(window_words, len(words))
        for start in range(len(words) - length + 1 if length else 0):
            by_length.setdefault(length, {}).setdefault(tuple(words[start : start + length]), set()).add(item_id)
    return [WindowSearch(length, windows) for length, windows in sorted(by_length.items())]


@lru_cache(maxsize=2)
def _searches(items: Broadcast, window_words: int) -> list[WindowSearch]:
    return build_searches(items.value, window_words)


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _search(batches: Iterator[pa.RecordBatch], items: Broadcast, window_words: int, text_col: str) -> Iterator[pa.RecordBatch]:
    searches = _searches(items, window_words)
    span_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    for batch, texts in slices(batches, text_col):
        counts, all_spans, all_items = [], [], []
        for at, text in enumerate(texts):
            words = words_of(text)
            spans = [(s["start"], s["end"]) for s in batch.column("hit_spans")[at].as_py()]
            found = set(batch.column("item_ids")[at].as_py())
            for search in searches:
                for start, window in search.find(words):
                    spans.append((start, start + search.length))
                    found |= search.items[window]
            counts.append(len(words))
            all_spans.append([{"start": s, "end": e} for s, e in merged(spans)])
            all_items.append(sorted(x for x in found if x is not None))
        yield with_columns(batch, ("n_words", "hit_spans", "item_ids"), {
            "n_words": pa.array(counts, pa.int64()), "hit_spans": pa.array(all_spans, span_type), "item_ids": pa.array(all_items, pa.list_(pa.string()))})


def find_test_passages(docs: DataFrame, items: DataFrame, *, text_col: str = "text", item_id_col: str = "item_id",
                       item_text_col: str = "text", window_words: int = 10) -> DataFrame:
    """Add n_words, hit_spans (merged word ranges covered by test windows) and item_ids (sorted, as text).

    Works on whole texts, row by row, so documents are never shuffled and repeated or null ids do not
    matter. Null and empty texts have no words. An item shorter than a window is one window; an item
    without words has none. An item with a null id still marks words but is not listed. Columns of docs
    named like an added column are replaced.
    """
    spark = docs.sparkSession
    texts = items.select(F.col(item_id_col).cast("string").alias("id"), F.col(item_text_col).cast("binary").alias("text")).where("text is not null")
    blocks = 1 + (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // ITEM_BLOCK_BYTES
    out = docs.drop("n_words", "hit_spans", "item_ids").withColumns({
        "n_words": F.lit(0).cast("long"), "hit_spans": F.expr("cast(array() as array<struct<start:int,end:int>>)"), "item_ids": F.expr("cast(array() as array<string>)")})
    schema = out.schema
    for block in range(blocks):
        rows = texts.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        held = shared(spark, [(row.id, bytes(row.text)) for row in rows])
        out = out.mapInArrow(partial(_search, items=held, window_words=window_words, text_col=text_col), schema)
    return out


def passage_report(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """Per document: words, words inside a test passage, the items found and whether any was."""
    found = find_test_passages(docs.select(id_col, "text"), items, **options)
    hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(id_col, "n_words", hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame, *, text_col: str = "text", **options) -> DataFrame:
    """Keep the documents that hold no test passage, with their own columns."""
    others = [c for c in docs.columns if c != text_col]
    plain = docs.select(F.struct(*others).alias("row"), text_col)
    clean = find_test_passages(plain, items, text_col=text_col, **options).where(F.size("hit_spans") == 0)
    return clean.select(*(F.col(text_col) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns))
