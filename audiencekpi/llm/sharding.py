"""Sharding by size: contiguous cuts through ordered groups of documents whose largest shard is as small as possible.

All copies of a text stay together. Groups are lined up by text hash, a binary search over shard capacities
finds the smallest one for which greedy filling needs no more shards than asked, and the cuts are placed as
evenly as that capacity allows. Everything runs as DataFrame and SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audiencekpi.llm.texts import staged

#: Texts are dealt to 2**GROUP_BITS atomic groups, so the searched line has a fixed greatest length and a
#: group is a few millionths of the corpus, unless one text alone is more.
GROUP_BITS = 16
#: Rows numbered in one window partition, about.
CHUNK_ROWS = 250_000


def _let(value: Column, body) -> Column:
    """Evaluate value once and use it in body."""
    return F.transform(F.array(value), body)[0]


def _fill(sizes: Column, capacity: Column) -> Column:
    """Ends of the shards that greedy filling closes, as sums of the sizes before them."""
    start = F.struct(F.expr("cast(array() as array<bigint>)").alias("ends"), F.lit(0).cast("long").alias("held"), F.lit(0).cast("long").alias("passed"))

    def add(s: Column, size: Column) -> Column:
        full = s["held"] + size > capacity
        return F.struct(F.when(full, F.array_append(s["ends"], s["passed"])).otherwise(s["ends"]).alias("ends"),
                        F.when(full, size).otherwise(s["held"] + size).alias("held"), (s["passed"] + size).alias("passed"))

    return F.aggregate(sizes, start, add, lambda s: s["ends"])


def _closed(sizes: Column, capacity: Column) -> Column:
    """How many shards greedy filling closes before the last."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).cast("long").alias("held"))

    def add(s: Column, size: Column) -> Column:
        held = s["held"] + size
        return F.when(held > capacity, F.struct((s["n"] + 1).alias("n"), size.alias("held"))).otherwise(F.struct(s["n"].alias("n"), held.alias("held")))

    return F.aggregate(sizes, start, add, lambda s: s["n"])


def smallest_capacity(sizes: Column, shards: int) -> Column:
    """Binary search between the least conceivable capacity and one at which greedy filling always fits."""
    total = F.aggregate(sizes, F.lit(0).cast("long"), lambda a, x: a + x)
    least = F.greatest(F.array_max(sizes), F.ceil(total / shards))
    bounds = F.struct(least.alias("low"), (least + F.array_max(sizes)).alias("high"))

    def halve(s: Column, _: Column) -> Column:
        middle = F.floor((s["low"] + s["high"]) / 2)
        step = _let(middle, lambda m: F.when(_closed(sizes, m) < shards, F.struct(s["low"].alias("low"), m.alias("high"))).otherwise(F.struct((m + 1).alias("low"), s["high"].alias("high"))))
        return F.when(s["low"] >= s["high"], s).otherwise(step)

    return F.aggregate(F.sequence(F.lit(1), F.lit(64)), bounds, halve, lambda s: s["high"])


def _even_cuts(line: Column, capacity: Column, shards: int) -> Column:
    """Shard ends nearest to equal shares, none leaving a shard, or what follows it, over capacity."""
    sizes, sums = F.transform(line, lambda g: g["size"]), F.transform(line, lambda g: g["upto"])

    def place(total: Column, earliest: Column) -> Column:
        def cut(ends: Column, number: Column) -> Column:
            last = F.coalesce(F.try_element_at(ends, F.lit(-1)), F.lit(0).cast("long"))
            lowest = F.greatest(last, F.coalesce(F.get(earliest, number - 1 - (F.lit(shards - 1) - F.size(earliest))), F.lit(0).cast("long")))
            wanted = F.floor(total * number / shards)
            usable = F.filter(sums, lambda p: (p >= lowest) & (p <= last + capacity))
            best = F.array_min(F.transform(usable, lambda p: F.struct(F.abs(p - wanted).alias("off"), p.alias("at"))))["at"]
            return F.array_append(ends, F.coalesce(best, last))

        return F.aggregate(F.sequence(F.lit(1), F.lit(shards - 1)), F.expr("cast(array() as array<bigint>)"), cut)

    total = F.element_at(sums, -1)
    # Filling from the far end gives the earliest places at which the rest still fits.
    earliest = _let(total, lambda t: F.reverse(F.transform(_fill(F.reverse(sizes), capacity), lambda e: t - e)))
    return _let(total, lambda t: _let(earliest, lambda e: place(t, e)))


def shard_by_bytes(docs: DataFrame, shards: int, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, size (UTF-8 bytes plus 8), text_crc32, shard from 0 and slot, gapless from 0 in each shard.

    A null text counts no bytes and has checksum 0. With fewer groups than shards some shards stay empty. Rows
    that repeat an id get slots of their own. Only the table of group sizes, of bounded length, meets in one
    task; slots are numbered in many chunks, so a text that makes up much of the corpus is no obstacle.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = staged(docs.select(
        id_col, (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 64 - GROUP_BITS).alias("group")), "sized-documents")
    groups = rows.groupBy("group").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
    line = groups.select("group", "size", "n", F.sum("size").over(Window.orderBy("group")).alias("upto"))
    one = line.agg(F.array_sort(F.collect_list(F.struct("group", "size", "upto"))).alias("line"), F.sum("n").alias("n")).where("n > 0")
    capacity = one.select("line", "n", smallest_capacity(F.transform("line", lambda g: g["size"]), shards).alias("capacity"))
    cuts = capacity.select("n", _even_cuts(F.col("line"), F.col("capacity"), shards).alias("cuts"), "line")
    found = cuts.select("n", F.transform("cuts", lambda c: F.coalesce(F.array_max(F.transform(F.filter("line", lambda g: g["upto"] <= c), lambda g: g["group"])), F.lit(-1).cast("long"))).alias("last_groups")).first()
    last_groups, n = (found.last_groups, found.n) if found else ([], 0)
    shard = sum((F.when(F.col("group") > last, 1).otherwise(0) for last in last_groups), F.lit(0))
    chunks = 1 + n // CHUNK_ROWS
    placed = rows.select(id_col, "size", "text_crc32", shard.cast("int").alias("shard"), F.pmod(F.xxhash64(id_col, "size", "text_crc32"), F.lit(chunks)).alias("chunk"))
    counts = placed.groupBy("shard", "chunk").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("shard", "chunk", F.coalesce(before, F.lit(0)).alias("before"))
    number = F.row_number().over(Window.partitionBy("shard", "chunk").orderBy(id_col)) - 1
    numbered = placed.withColumn("number", number)
    return numbered.join(offsets, ["shard", "chunk"]).select(id_col, "size", "text_crc32", "shard", (F.col("before") + F.col("number")).alias("slot"))
