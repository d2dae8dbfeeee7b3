"""Prefix tree of conversations: which openings are shared, by how many, and how much text sharing them saves.

A conversation becomes a path of fixed-width turn codes. The tree is found by peeling: from the greatest depth up,
conversations that end at a depth join the nodes that survived from below, equal paths become one node, and every
node loses its last turn to meet its siblings. Spark sorts the different paths into ranges and each range is peeled
by itself; only nodes at a range's two edges can reach into its neighbours, and these few are peeled again together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencekpi.llm.texts import staged
from audiencekpi.operators.membership import sized_broadcast

#: Bytes of a turn in a path: a digest of role and text, then the length of the text in characters.
TURN = 20
#: Bytes of paths peeled at once inside a task.
RANGE_BYTES = 64 << 20

NODE = "conv_id long, depth long, parent_conv_id long, parent binary, n_convs long, n_children long, n_leaves long, saved_tokens long, ends string, path binary"


@dataclass(frozen=True)
class Tree:
    """nodes: one row per node; ended: the conversations (conv_id) that end at each node (ends)."""

    nodes: DataFrame
    ended: DataFrame


def _common_turns(a: bytes, b: bytes) -> int:
    at, end = 0, min(len(a), len(b))
    while at < end and a[at : at + TURN] == b[at : at + TURN]:
        at += TURN
    return at // TURN


def peel(entries: pa.Table, whole: bool) -> pa.RecordBatch:
    """All nodes above the entries, which are sorted by path.

    An entry is a node's path with what is known of it: members (n_convs, the least being conv_id), and children,
    leaves and savings in finished subtrees. Unless the entries are the whole tree, nodes on the first and last path
    may go on in the neighbouring ranges: they come back as entries, with their path, for a later round.
    """
    paths = entries["path"].to_pylist()
    lengths = np.array([len(p) // TURN for p in paths])
    common = np.array([-1, *(_common_turns(a, b) for a, b in zip(paths, paths[1:]))])
    n, least, kids, leaves, saved = (entries[c].to_numpy().copy() for c in ("n_convs", "conv_id", "n_children", "n_leaves", "saved_tokens"))
    end = np.where(entries["ends"].is_valid().to_numpy(), np.arange(len(paths)), -1)
    ending = {d: np.flatnonzero(lengths == d) for d in np.unique(lengths).tolist()}
    columns: list[list] = [[] for _ in range(10)]
    ends = entries["ends"].combine_chunks()

    def own_keys(rows: np.ndarray, depth: int) -> list:
        """In the last round, what nodes of earlier rounds call their parents by."""
        return [hashlib.md5(paths[r][: depth * TURN]).digest() if whole else None for r in rows]

    def emit(depth: int, rows: np.ndarray, parents: np.ndarray, parent_keys: list, state: tuple, open_paths: list) -> None:
        own_least, own_n, own_kids, own_leaves, own_saved, own_end = state
        values = (own_least, np.full(len(rows), depth), parents, parent_keys, own_n, own_kids, own_leaves, own_saved,
                  ends.take(pa.array(np.where(own_end < 0, 0, own_end), mask=own_end < 0)).to_pylist(), open_paths)
        for column, value in zip(columns, values):
            column.extend(value)

    alive, below = np.array([], int), None
    for depth in range(lengths.max(initial=0), -1, -1):
        rows = np.sort(np.concatenate([alive, ending.get(depth, alive[:0])]))
        new = common[rows] < depth
        starts = np.flatnonzero(new)
        nodes = rows[starts]
        total = lambda values: np.add.reduceat(values[rows], starts)
        n_, kids_, leaves_, saved_ = total(n), total(kids), total(leaves), total(saved)
        least_, end_ = np.minimum.reduceat(least[rows], starts), np.maximum.reduceat(end[rows], starts)
        open_ = np.zeros(len(nodes), bool)
        if not whole:
            open_[0], open_[-1] = open_[0] or rows[0] == 0, open_[-1] or lengths[-1] >= depth
        if below is not None:  # now the parents of the level below are known
            number = np.cumsum(new)[np.searchsorted(rows, alive)] - 1
            kept = ~below[0]
            over = open_[number[kept]]
            keys = [hashlib.md5(paths[r][: depth * TURN]).digest() if o else None for r, o in zip(alive[kept], over)]
            parents = [None if o else p for o, p in zip(over, least_[number[kept]].tolist())]
            emit(depth + 1, alive[kept], parents, keys, tuple(x[kept] for x in below[1]), own_keys(alive[kept], depth + 1))
        closed = ~open_
        leaves_ = np.where(closed & (kids_ == 0), 1, leaves_)
        if depth:
            chars = np.array([int.from_bytes(paths[r][depth * TURN - 4 : depth * TURN]) for r in nodes])
            saved_ = saved_ + np.where(closed, (n_ - 1) * chars, 0)
        left = open_ & (n_ > 0)
        if left.any():
            state = tuple(x[left] for x in (least_, n_, kids_, leaves_, saved_, end_))
            emit(depth, nodes[left], [None] * int(left.sum()), [None] * int(left.sum()), state, [paths[r][: depth * TURN] for r in nodes[left]])
        below = (open_, (least_, n_, kids_, leaves_, saved_, end_))
        alive = nodes
        n[nodes], kids[nodes], leaves[nodes], saved[nodes] = (np.where(closed, x, 0) for x in (n_, 1, leaves_, saved_))
        least[nodes], end[nodes] = np.where(closed, least_, np.iinfo(np.int64).max), -1
    if whole:
        emit(0, alive, [None], [None], below[1], own_keys(alive, 0))
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 4, pa.string(), pa.binary()]
    names = [c.split()[0] for c in NODE.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def _peel_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.column("path").nbytes
        if size >= RANGE_BYTES:
            yield peel(pa.Table.from_batches(held), whole=False)
            held, size = [], 0
    if any(b.num_rows for b in held):
        yield peel(pa.Table.from_batches(held), whole=False)


def _peel_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = list(batches)
    if any(b.num_rows for b in held):
        yield peel(pa.Table.from_batches(held), whole=True)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> Tree:
    """The tree of all distinct openings of the conversations, from the root, the opening without turns.

    turns: conv_id (a whole number), turn (their order, null first; rows that share a turn are ordered by content), role
    and text. conversations: ids that belong to the tree even if they have no turns. Null roles and texts are empty;
    turns without a conv_id belong to no conversation. No conversations give no nodes. Other columns are ignored.

    A node is named by its least conversation (conv_id) and depth. parent_conv_id names its parent (null for the root);
    n_convs counts the conversations starting with it, n_children its children, n_leaves the childless nodes in its
    subtree. saved_tokens sums over its subtree the characters of a node's last text times the conversations beyond the first.
    Different turns are told apart by 128-bit digests.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    code = F.concat(F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text)), F.lpad(F.hex(F.char_length(text)), 8, "0"))
    coded = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.struct(F.col("turn").isNotNull().alias("placed"), "turn", code.alias("code")).alias("x"))
    if conversations is not None:
        coded = coded.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    codes = F.array_join(F.transform(F.array_sort(F.collect_list("x")), lambda x: x["code"]), "")
    paths = staged(coded.groupBy("conv_id").agg(F.unhex(codes).alias("path")).withColumn("ends", F.md5("path")), "conversation-paths")
    zero = lambda name: F.lit(0).cast("long").alias(name)
    distinct = paths.groupBy("path", "ends").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).select("*", zero("n_children"), zero("n_leaves"), zero("saved_tokens"))
    found = staged(distinct.repartitionByRange("path").sortWithinPartitions("path").mapInArrow(_peel_ranges, NODE), "conversation-ranges")
    edges = found.where("path is not null").select("path", "ends", "n_convs", "conv_id", "n_children", "n_leaves", "saved_tokens")
    top = staged(edges.coalesce(1).sortWithinPartitions("path").mapInArrow(_peel_rest, NODE), "conversation-tree-top")
    inner = found.where("path is null").drop("path")
    return Tree(_with_parents(inner, top), paths.select("ends", "conv_id"))


def _with_parents(inner: DataFrame, top: DataFrame) -> DataFrame:
    """Nodes of all rounds; a node below an edge of its range finds its parent among the few nodes of the last round."""
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends"]
    names = top.select(F.col("path").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    below = inner.where("parent is not null").drop("parent_conv_id").join(sized_broadcast(names, top.count()), "parent")
    return inner.where("parent is null").select(columns).unionByName(below.select(columns)).unionByName(top.select(columns))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    key, sha = None, None
    for batch in batches:
        keys, ids = batch.column("ends").to_numpy(zero_copy_only=False), batch.column("conv_id").to_numpy()
        edges = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        done = []
        for own, part in zip(keys[np.r_[0, edges]] if len(keys) else (), np.split(ids, edges)):
            if own != key:
                if sha:
                    done.append((key, sha.hexdigest()))
                key, sha = own, hashlib.sha256()
            else:
                sha.update(b",")
            sha.update(",".join(map(str, part.tolist())).encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], pa.string()) for i in (0, 1)], names=["ends", "ends_sha256"])
    if sha:
        yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([sha.hexdigest()])], names=["ends", "ends_sha256"])


def node_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the prefix tree with ends_sha256, the digest of the ids ending there, ascending and joined by commas.

    The ids of a node are read in order as a stream, so a conversation with very many copies needs no memory.
    """
    tree = prefix_tree(turns, conversations)
    digests = tree.ended.repartition("ends").sortWithinPartitions("ends", "conv_id").mapInArrow(_digests, "ends string, ends_sha256 string")
    with_ends = tree.nodes.where("ends is not null").join(digests, "ends")
    without = tree.nodes.where("ends is null").withColumn("ends_sha256", F.sha2(F.lit("").cast("binary"), 256))
    return with_ends.unionByName(without).drop("ends")
