"""Mixing sources to target weights: how often each document is taken so that every source gives its share.

Documents may belong to several sources. They are summed up by the set of sources they belong to; a min-cost flow
routes the words of each set to the sources' quotas, where every further repetition of a text costs more than the
one before; then documents are picked by a seeded hash until each share is filled.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from audiencekpi.llm.texts import staged
from audiencekpi.operators.membership import sized_broadcast

#: Documents added up one by one to place a cut, about.
BUCKET_ROWS = 50_000
#: Bits of a document's place in the seeded order.
PLACE_BITS = 62


def source_targets(total: int, sizes: Sequence[int], weights: Sequence[float], repeats: int) -> list[float]:
    """Share the total by weight; no source gets over repeats times its size, the excess is shared again."""
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(total)
    while open_:
        rate = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if rate * weights[s] > repeats * sizes[s]}
        for s in full or open_:
            targets[s] = float(repeats * sizes[s]) if full else rate * weights[s]
        if not full:
            break
        left -= sum(targets[s] for s in full)
        open_ -= full
    return targets


def route(capacities: Sequence[int], members: Sequence[Sequence[int]], quotas: Sequence[int], repeats: int) -> list[dict[int, int]]:
    """Min-cost flow from document sets to sources: words of each set given to each of its sources.

    The n-th repetition of a set costs more than the one before, alike for all sets. Cheapest paths therefore
    come in the order of repetitions: the capacity for each is opened in turn and filled along augmenting paths,
    which may hand words of one set to another of its sources to make room.
    """
    flow = [dict.fromkeys(own, 0) for own in members]
    holders: list[list[int]] = [[] for _ in quotas]
    for p, own in enumerate(members):
        for s in own:
            holders[s].append(p)
    free, need = [0] * len(capacities), list(quotas)
    for _ in range(repeats):
        free = [f + c for f, c in zip(free, capacities)]
        for p, own in enumerate(members):  # direct paths
            for s in own:
                words = min(free[p], need[s])
                flow[p][s], free[p], need[s] = flow[p][s] + words, free[p] - words, need[s] - words
        while path := _augmenting_path(free, need, members, holders, flow):
            start = path[0][0]
            words = min([free[start], need[path[-1][1]], *(flow[p][s] for (_, s), (p, _) in zip(path, path[1:]))])
            for p, s in path:
                flow[p][s] += words
            for (_, s), (p, _) in zip(path, path[1:]):
                flow[p][s] -= words
            free[start] -= words
            need[path[-1][1]] -= words
    return flow


def _augmenting_path(free, need, members, holders, flow) -> list[tuple[int, int]] | None:
    """A shortest path of (set, source) steps from spare words to an open quota; each later set gives up words to the source before."""
    came: dict[int, tuple[int, int] | None] = {p: None for p, words in enumerate(free) if words}
    queue, seen = deque(came), set()
    while queue:
        p = queue.popleft()
        for s in members[p]:
            if s in seen:
                continue
            seen.add(s)
            if need[s]:
                path = [(p, s)]
                while (back := came[path[0][0]]) is not None:
                    path.insert(0, back)
                return path
            for other in holders[s]:
                if other not in came and flow[other][s]:
                    came[other] = (p, s)
                    queue.append(other)
    return None


def mix(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: Sequence[float] = (1,), repeats: int = 3, seed: int = 0) -> DataFrame:
    """Per document: id, size (words between white space), taken (words the mix takes) and sources.

    source_col names one source or an array of them; null is a source of its own. Sources in order of code points,
    null last, have the weights in turn and share the size of the whole table. sources holds, for each source of
    the document, its name, source_size, target and copies, how often the mix takes the document for it; copies
    add up to repeats at most. Documents are taken whole, so a share may miss its words by a part of one. Where overlapping
    sources cannot all be served, the mix is as large as possible.

    Null texts have no words. An empty array belongs to no source and is never taken. Rows equal in id and text
    are taken alike. The driver holds one row per set of sources that occurs, not per document.
    """
    source = F.col(source_col)
    if isinstance(docs.schema[source_col].dataType, T.ArrayType):
        own = F.array_sort(F.array_distinct(F.coalesce(source, F.array(F.lit(None).cast("string")))))
    else:
        own = F.array(source.cast("string"))
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col, text_col), 64 - PLACE_BITS)
    rows = staged(docs.select(F.col(id_col).alias("id"), F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"), F.to_json(own).alias("set"), own.alias("names"), place.alias("place"))
                  .select("id", F.coalesce("words", F.lit(0)).cast("long").alias("size"), "set", "names", "place"), "sized-documents")
    sets = rows.groupBy("set", "names").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    sets.sort(key=lambda r: r.set)
    names = sorted({s for r in sets for s in r.names}, key=lambda s: (s is None, s or ""))
    number = {s: i for i, s in enumerate(names)}
    sizes = [0] * len(names)
    for r in sets:
        for s in r.names:
            sizes[number[s]] += r.size
    targets = source_targets(sum(r.size for r in sets), sizes, [weights[i % len(weights)] for i in range(len(names))], repeats)
    flow = route([r.size for r in sets], [[number[s] for s in r.names] for r in sets], [round(t) for t in targets], repeats)
    # A set's documents, in seeded order and repeated, form a line that its sources cut into their shares.
    cuts = []
    for r, shares in zip(sets, flow):
        upto = 0
        for s, words in shares.items():
            upto += words
            cuts.append((r.set, s, *(divmod(upto, r.size) if r.size else (0, 0))))
    buckets = max((r.n for r in sets), default=0) // BUCKET_ROWS
    places = _cut_places(rows, [(key, s, rest) for key, s, _, rest in cuts if rest], buckets.bit_length())
    shares = {r.set: [] for r in sets}
    for key, s, level, _ in cuts:
        place, extra = places.get((key, s), (0, None))
        if shares[key]:  # only the last cut of a set may reach past its place
            shares[key][-1][-1] = None
        shares[key].append([names[s], sizes[s], targets[s], level, place, extra])
    table = docs.sparkSession.createDataFrame(list(shares.items()), "set string, shares array<struct<name:string,source_size:long,target:double,level:long,place:long,extra:long>>")
    upto = lambda share: share["level"] + F.when((F.col("place") < share["place"]) | F.col("place").eqNullSafe(share["extra"]), 1).otherwise(0)
    before = lambda i: F.when(i > 0, upto(F.get("shares", i - 1))).otherwise(0)
    sources = F.transform("shares", lambda x, i: F.struct(x["name"].alias("name"), x["source_size"].alias("source_size"), x["target"].alias("target"), (upto(x) - before(i)).alias("copies")))
    return rows.join(sized_broadcast(table, len(shares)), "set").select(F.col("id").alias(id_col), "size", sources.alias("sources")).withColumn(
        "taken", F.col("size") * F.aggregate("sources", F.lit(0).cast("long"), lambda n, x: n + x["copies"]))


def _cut_places(rows: DataFrame, cuts: list[tuple[str, int, int]], bits: int) -> dict[tuple[str, int], tuple[int, int | None]]:
    """For cuts (set, source, words): the place in the seeded order before which the set's documents hold no more than
    that many words, and that of a later document which best fills what is missing.

    Sizes are added up by bucket first, then one by one in the bucket where a cut falls.
    """
    if not cuts:
        return {}
    wanted = sized_broadcast(rows.sparkSession.createDataFrame(cuts, "set string, source int, words long"), len(cuts))
    rows = rows.select("set", "size", "place", F.shiftright("place", PLACE_BITS - bits).alias("bucket"))
    sums = rows.groupBy("set", "bucket").agg(F.sum("size").alias("size"))
    sums = sums.withColumn("upto", F.sum("size").over(Window.partitionBy("set").orderBy("bucket")))
    hit = sums.join(wanted, "set").where("upto - size < words and words <= upto").select("set", "bucket", "source", (F.col("words") - F.col("upto") + F.col("size")).alias("words"))
    near = rows.join(sized_broadcast(hit, len(cuts)), ["set", "bucket"]).groupBy("set", "source", "words", "place").agg(F.sum("size").alias("size"))
    near = near.withColumn("upto", F.sum("size").over(Window.partitionBy("set", "source").orderBy("place")))
    inside = F.col("upto") <= F.col("words")
    missing = F.col("words") - F.coalesce(F.max(F.when(inside, F.col("upto"))).over(Window.partitionBy("set", "source")), F.lit(0))
    off = F.abs(F.col("size") - F.col("missing"))
    found = near.withColumn("missing", missing).groupBy("set", "source").agg(
        F.coalesce(F.max(F.when(inside, F.col("place") + 1)), F.min("place")).alias("place"),
        F.min(F.when(~inside & (off < F.col("missing")), F.struct(off, "place")))["place"].alias("extra"))
    return {(r.set, r.source): (r.place, r.extra) for r in found.collect()}
