"""Filter interaction audit: what each filter removes, in every order and beside every set of other filters.

Each document becomes one 32-bit word with a bit for every subset of up to five filters, set where the document
survives that subset. Adding the words up bit by bit, with carry-save adders over whole arrays, counts the
survivors of all subsets at once; every figure of every filter order is a difference of two such counts.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator, Sequence
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencekpi.llm.texts import id_type, slices, staged, with_columns

#: Filters that one 32-bit word of surviving subsets has room for.
MAX_FILTERS = 5
#: WORDS[f] has bit s set where subset s holds none of the filters in f: a document failing f survives it.
WORDS = np.array([sum(1 << s for s in range(32) if not s & failed) for failed in range(32)], np.uint32)
#: Words of a part and label gathered in a task before they are added up.
BUFFER_WORDS = 1 << 20


def positional_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set.

    A carry-save adder turns three words of one weight into a word of that weight and one of twice the weight.
    """
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = []
        while (third := len(words) // 3) > 0:
            a, b, c = (words[i * third : (i + 1) * third] for i in range(3))
            either = a ^ b
            carries.append((a & b) | (either & c))
            words = np.concatenate([either ^ c, words[3 * third :]])
        for word in words:
            counts += weight * (word >> np.arange(32, dtype=np.uint32) & 1).astype(np.int64)
        words, weight = np.concatenate(carries) if carries else words[:0], 2 * weight
    return counts


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[tuple, list[np.ndarray]] = {}

    def counted(keys) -> pa.RecordBatch:
        rows = [(part, labels, positional_counts(np.concatenate(held.pop((part, labels)))).tolist()) for part, labels in list(keys)]
        parts, labels, counts = zip(*rows) if rows else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(parts, pa.string()), pa.array(labels, pa.int32()), pa.array(counts, pa.list_(pa.int64()))], names=["part", "labels", "survivors"])

    size = 0
    for batch in batches:
        frame = batch.to_pandas()
        words = WORDS[frame["failed"].to_numpy()]
        for key, at in frame.groupby(["part", "labels"]).indices.items():
            held.setdefault((key[0], int(key[1])), []).append(words[at])
        size += len(words)
        if size >= BUFFER_WORDS:
            yield counted(held)
            size = 0
    yield counted(held)


def subset_survivors(rows: DataFrame, labels: Sequence[str] = ()) -> DataFrame:
    """Per part: the survivors of each of the 32 filter subsets, as arrays indexed by the subset's bits.

    rows holds part, failed (a bit for each filter that the document fails) and a boolean column per label;
    survivors counts all documents, <label>_survivors those with the label. Words are added up inside each
    task, so a part that holds most documents is no hot key. No rows give no parts.
    """
    marks = sum((F.when(F.col(c), 1 << i).otherwise(0) for i, c in enumerate(labels)), F.lit(0)).cast("int")
    sums = rows.select("part", marks.alias("labels"), "failed").mapInArrow(_add_up, "part string, labels int, survivors array<long>")
    each = sums.select("part", "labels", F.posexplode("survivors").alias("subset", "n"))
    own = [F.sum(F.when(F.col("labels").bitwiseAND(F.lit(1 << i)) > 0, F.col("n")).otherwise(0)).alias(f"{c}_survivors") for i, c in enumerate(labels)]
    counts = each.groupBy("part", "subset").agg(F.sum("n").alias("survivors"), *own)
    names = ["survivors", *(f"{c}_survivors" for c in labels)]
    lists = counts.groupBy("part").agg(F.array_sort(F.collect_list(F.struct("subset", *names))).alias("x"))
    return lists.select("part", *(F.col("x")[n].alias(n) for n in names))


def order_effects(survivors: DataFrame, filters: str, labels: Sequence[str] = ()) -> DataFrame:
    """Per part, filter order and step, for filters named by one letter each (bit 0 first): kept, removed,
    redundant (failing the step's filter but removed earlier), unique_fails (failing this filter alone),
    <label>_lost (removed here with the label) and shapley (removed by the filter, summed over all orders).
    """
    n, everything = len(filters), (1 << len(filters)) - 1
    steps = []
    for order in permutations(range(n)):
        before = 0
        for step, bit in enumerate(order, 1):
            steps.append({"filter_order": "".join(filters[i] for i in order), "step": step, "before": before, "bit": 1 << bit})
            before |= 1 << bit
    left = lambda subset, c="survivors": F.get(c, subset)
    before, bit = F.col("before"), F.col("bit")
    after, others = before.bitwiseOR(bit), F.lit(everything).bitwiseXOR(bit)
    removed = left(before) - left(after)

    def summed(f: int) -> Column:
        """Orders in which exactly the filters of s precede f, times what f then removes, over all s."""
        return sum((factorial(s.bit_count()) * factorial(n - 1 - s.bit_count()) * (left(F.lit(s)) - left(F.lit(s | f))) for s in range(everything + 1) if not s & f), F.lit(0))

    shapley = survivors.withColumn("shapley", F.array(*(summed(1 << i) for i in range(n))))
    table = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order:string,step:int,before:int,bit:int>>")
    return shapley.select("*", F.inline(table)).select(
        "part", "filter_order", "step", left(after).alias("kept"), removed.alias("removed"),
        (left(F.lit(0)) - left(bit) - removed).alias("redundant"), (left(others) - left(F.lit(everything))).alias("unique_fails"),
        *((left(before, f"{c}_survivors") - left(after, f"{c}_survivors")).alias(f"{c}_lost") for c in labels),
        F.get("shapley", F.log2(bit).cast("int")).cast("long").alias("shapley"))


def _judge(batches: Iterator[pa.RecordBatch], min_words: int, min_distinct: int, max_capitals: int, symbols: bytes) -> Iterator[pa.RecordBatch]:
    capitals = bytes(range(65, 91))
    for batch, texts in slices(batches):
        failed, digests = [], []
        for text in texts:
            text = text or b""
            words = text.split()
            points = len(text.decode())
            failed.append((len(words) < min_words)
                          | (100 * len(set(words)) < min_distinct * len(words)) << 1
                          | (100 * (len(text) - len(text.translate(None, capitals))) > max_capitals * points) << 2
                          | (len(text.translate(None, symbols)) < len(text)) << 3)
            digests.append(hashlib.sha256(text).digest())
        yield with_columns(batch, ("text",), {"failed": pa.array(failed, pa.int32()), "digest": pa.array(digests, pa.binary())})


def text_failures(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang", min_words: int = 100,
                  min_distinct_percent: int = 80, max_capital_percent: int = 10, symbols: str = "#$%&*|") -> DataFrame:
    """Per document: id, part and failed, the bits of the filters that its whole text fails.

    Bit 0: fewer than min_words words between white space. Bit 1: less than min_distinct_percent of the words are
    distinct. Bit 2: more than max_capital_percent of the characters are A to Z. Bit 3: any of the ASCII symbols.
    Bit 4: the text equals that of a document with a smaller id. Null texts are empty, null parts the empty
    string; a null id counts as larger than any other, and rows that repeat an id are not copies of each other.
    """
    judge = lambda batches: _judge(batches, min_words, min_distinct_percent, max_capital_percent, symbols.encode())
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(part_col, F.lit("")).alias("part"), F.col(text_col).alias("text"))
    judged = staged(rows.mapInArrow(judge, f"id {id_type(docs, id_col)}, part string, failed int, digest binary"), "judged-texts")
    # The least id of each text, joined on text and id together: no key is hot, however many copies a text has.
    first = judged.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    same = judged["digest"].eqNullSafe(first["digest"]) & judged["id"].eqNullSafe(first["id"])
    copy = F.when(F.col("first").isNull(), 16).otherwise(0)
    return judged.join(first, same, "left").select(judged["id"].alias(id_col), "part", F.col("failed").bitwiseOR(copy).alias("failed"))


def audit_text_filters(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", **options) -> DataFrame:
    """The effects of the five text filters, A to E, in all orders, with the good and toxic documents they lose.

    labels holds the id, quality (1: good) and toxic (1: toxic); a document is labelled if any of its label rows
    says so. Documents without labels count as neither. No documents give no rows.
    """
    marked = labels.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = text_failures(docs, id_col=id_col, **options).join(marked, id_col, "left")
    return order_effects(subset_survivors(rows, ("good", "toxic")), "ABCDE", ("good", "toxic"))
