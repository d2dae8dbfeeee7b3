"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in few bits.

Fingerprints are joined with themselves in a binary trie: pairs of trie nodes descend together, their
differing bits add up, and a pair is dropped as soon as its budget is spent. Of two texts within d bits,
one half of the fingerprint differs in at most d // 2 bits, so the trie is walked twice, once from each
half, with that smaller budget for the leading half; this keeps the walk narrow where it is widest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencekpi.llm.components import component_roots
from audiencekpi.llm.texts import id_type, map_batches, row_key, slices, staged, with_columns

#: Fingerprints that share the leading bits handled by one task, on average.
TRIE_LEAF = 8192


def fingerprint(text: bytes | None, shingle_words: int = 4, seed: int = 42) -> int:
    """Majority vote of the shingles' XXH64 bits; zero without words, the whole text if it is shorter."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - size + 1].tolist()
    hashed = xxhash.xxh64_intdigest
    codes = np.array([hashed(joined[s:e], seed) for s, e in zip(starts, ends[size - 1 :].tolist())], np.uint64)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(codes), 1 << 16):
        bits = np.unpackbits(codes[at : at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        votes += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(codes)).tobytes(), "big")


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch, texts in slices(batches):
        codes = np.array([fingerprint(text, shingle_words) for text in texts], np.uint64).view(np.int64)
        yield with_columns(batch, ("text",), {"fingerprint": pa.array(codes)})


def fingerprints(docs: DataFrame, id_col: str = "doc_id", shingle_words: int = 4) -> DataFrame:
    """Per document its id, a row key and the 64-bit fingerprint of its whole text (A-Z lower-cased)."""
    rows = docs.select(id_col, row_key(id_col, "text").alias("row_key"), "text")
    return map_batches(rows, partial(_fingerprints, shingle_words=shingle_words), f"`{id_col}` {id_type(docs, id_col)}, row_key long, fingerprint long")


def _levels(codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per depth the trie nodes over sorted codes: first code, number of codes, and the nodes' two children."""
    starts, out = np.zeros(1, np.int64), []
    for depth in range(65):
        ends = np.append(starts[1:], len(codes))
        if depth == 64:
            out.append((starts, ends - starts, np.empty((0, 2), np.int64)))
            break
        below = codes >> np.uint64(63 - depth)
        next_starts = np.concatenate(([0], np.flatnonzero(below[1:] != below[:-1]) + 1))
        parents = np.searchsorted(starts, next_starts, side="right") - 1
        children = np.full((len(starts), 2), -1, np.int64)
        children[parents, (below[next_starts] & np.uint64(1)).astype(np.int64)] = np.arange(len(next_starts))
        out.append((starts, ends - starts, children))
        starts = next_starts
    return out


def close_pairs(own: np.ndarray, other: np.ndarray | None, max_bits: int, leading: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of codes within max_bits, at most max_bits // 2 of them in the leading bits.

    Both arrays are sorted and distinct; without the other one, own is joined with itself.
    """
    same, other = other is None, own if other is None else other
    empty = np.empty(0, np.int64)
    if not len(own) or not len(other):
        return empty, empty
    trie = _levels(own)
    facing = trie if same else _levels(other)
    a = b = np.zeros(1, np.int64)
    errors = np.zeros(1, np.int8)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for depth in range(65):
        (start_a, count_a, children_a), (start_b, count_b, children_b) = trie[depth], facing[depth]
        single = (count_a[a] == 1) & (count_b[b] == 1)
        x, y = start_a[a[single]], start_b[b[single]]
        differing = own[x] ^ other[y]
        near = np.bitwise_count(differing) <= max_bits
        near &= np.bitwise_count(differing >> np.uint64(64 - leading)) <= max_bits // 2
        found.append((x[near], y[near]))
        a, b, errors = a[~single], b[~single], errors[~single]
        if depth == 64 or not len(a):
            break
        budget = max_bits // 2 if depth < leading else max_bits
        steps = []
        for bit_a, bit_b in ((0, 0), (1, 1), (0, 1), (1, 0)):
            to_a, to_b, spent = children_a[a, bit_a], children_b[b, bit_b], errors + (bit_a != bit_b)
            keep = (to_a >= 0) & (to_b >= 0) & (spent <= budget)
            if same and bit_a > bit_b:
                keep &= a != b
            steps.append((to_a[keep], to_b[keep], spent[keep]))
        a, b, errors = (np.concatenate(part) for part in zip(*steps))
    x, y = (np.concatenate(part) for part in zip(*found))
    return (x[x != y], y[x != y]) if same else (x, y)


def _forest(x: np.ndarray, y: np.ndarray, size: int) -> np.ndarray:
    """The least position reachable from each position over the links x-y."""
    label = np.arange(size)
    while True:
        least = np.minimum(label[x], label[y])
        new = label.copy()
        np.minimum.at(new, x, least)
        np.minimum.at(new, y, least)
        np.minimum.at(new, label[x], least)
        np.minimum.at(new, label[y], least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _join_prefix(group: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    """Links among the codes of one prefix and between them and visitors, thinned to one per code."""
    codes = group["code"].to_numpy().view(np.uint64)
    own = np.sort(codes[group["own"].to_numpy()])
    visiting = np.sort(codes[~group["own"].to_numpy()])
    x, y = close_pairs(own, None, max_bits, 32)
    u, v = close_pairs(own, visiting, max_bits, 32)
    everyone = np.concatenate((own, visiting))
    label = _forest(np.concatenate((x, u)), np.concatenate((y, v + len(own))), len(everyone))
    linked = np.flatnonzero(label != np.arange(len(everyone)))
    return pd.DataFrame({"a": everyone[linked].view(np.int64), "b": everyone[label[linked]].view(np.int64), "half": group["half"].iloc[0] if len(group) else 0})


def fingerprint_links(codes: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect exactly the distinct fingerprints connected by pairs within max_bits.

    The trie's top levels are Spark's partitioning: a fingerprint goes to the task of its leading bits and
    visits the smaller ones of the prefixes within budget. The number of leading bits follows the row count.
    """
    count = codes.count()
    bits = min(24, max(4, (count // TRIE_LEAF).bit_length()))
    masks = [sum(1 << at for at in places) for n in range(max_bits // 2 + 1) for places in combinations(range(bits), n)]
    turned = F.shiftleft("fingerprint", 32).bitwiseOR(F.shiftrightunsigned("fingerprint", 32))
    halves = codes.select(F.explode(F.array(F.struct(F.lit(0).alias("half"), F.col("fingerprint").alias("code")), F.struct(F.lit(1).alias("half"), turned.alias("code")))).alias("x")).select("x.*")
    home = F.shiftrightunsigned("code", 64 - bits)
    visits = halves.select("half", "code", home.alias("home"), F.explode(F.array(*map(F.lit, masks))).alias("mask"))
    visits = visits.select("half", "code", F.col("home").bitwiseXOR(F.col("mask")).alias("prefix"), (F.col("mask") == 0).alias("own"), "home").where("prefix <= home").drop("home")

    def join(group: pd.DataFrame) -> pd.DataFrame:
        return _join_prefix(group, max_bits)

    links = visits.groupBy("half", "prefix").applyInPandas(join, "a long, b long, half int")
    back = lambda c: F.when(F.col("half") == 1, F.shiftleft(c, 32).bitwiseOR(F.shiftrightunsigned(c, 32))).otherwise(F.col(c))
    return links.select(back("a").alias("a"), back("b").alias("b"))


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Per document: id, row_key, fingerprint, root (one fingerprint of its group) and component_id, the
    least id reachable over links of at most max_bits differing bits.

    Equal fingerprints are folded before the join, so groups of copies cost one entry. Null and empty texts
    share the zero fingerprint and are linked like any other. Null ids never become a component's id unless
    all its ids are null.
    """
    codes = staged(fingerprints(docs, id_col, shingle_words), "fingerprints")
    distinct = staged(codes.groupBy("fingerprint").agg(F.min(id_col).alias("least_id")), "distinct-fingerprints")
    roots = component_roots(fingerprint_links(distinct, max_bits))
    labelled = distinct.join(roots, distinct["fingerprint"] == roots["a"], "left").select("fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root"))
    least = labelled.groupBy("root").agg(F.min("least_id").alias("component_id"))
    components = labelled.join(least, "root").select("fingerprint", "root", "component_id")
    return codes.join(components, "fingerprint").select(id_col, "row_key", "fingerprint", "root", "component_id")


def keep_one_per_group(docs: DataFrame, *, id_col: str = "doc_id", **options) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the least id, with its own columns."""
    found = near_duplicates(docs, id_col=id_col, **options)
    first = F.min(F.struct(F.col(id_col).isNull(), F.col(id_col), F.col("row_key")))
    kept = staged(found.groupBy("root").agg(first.alias("x")).select(F.col("x.row_key").alias("row_key")), "kept-documents")
    rows = docs.select(row_key(id_col, "text").alias("row_key"), F.struct("*").alias("row"))
    return rows.join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).select("row.*")
