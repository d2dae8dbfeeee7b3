"""Exact BM25 top-k search over an inverted index with block-max pruning.

Documents are indexed in shards of a few thousand. A task goes through its shards and keeps the k best documents of
each query. A shard takes many queries at a time. It scores their rare terms from the postings and bounds what their
frequent terms can add in each block of documents by the block's largest impacts: a block is scored only for queries
whose bound still reaches their k-th best score. These scores are rough, in single precision; documents that reach the
k-th best within its error are scored again in double precision. Shards use corpus-wide statistics, so merging the lists
of all tasks gives the exact answer.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audiencekpi.llm.decontamination import words_of
from audiencekpi.llm.texts import id_type, shared, slices, staged

K1, B = 1.2, 0.75
SHARD_DOCUMENTS = 4096
#: Documents that share one largest impact per frequent term.
BLOCK = 256
#: Terms in more than this share of a shard are kept as dense rows of impacts with block maxima.
FREQUENT = 0.04
#: Queries that a shard scores together.
QUERIES_AT_ONCE = 256
#: Queries whose rare terms are summed together.
SUMS_AT_ONCE = 16
#: Impacts looked up at once when chosen documents are scored exactly.
TERMS_AT_ONCE = 1 << 19
#: Queries whose hits are returned in one batch.
HITS_AT_ONCE = 4096
#: Scores are given to six decimals; closer ones count as equal.
NEAR = 1e-6
#: Query terms broadcast at once, 16 bytes each, and hits held by a task; more queries are searched in several passes,
#: one after another.
QUERY_BLOCK_TERMS = 2_000_000
#: Tasks that search, for each core of the cluster.
TASKS_PER_CORE = 2


def _index(batches: Iterator[pa.RecordBatch], ids: pa.DataType) -> Iterator[pa.RecordBatch]:
    """One row per shard: its documents' ids and lengths, and postings ordered by term; counts are stored as the
    narrowest integers that hold them."""
    held: list = []

    def pack() -> pa.RecordBatch:
        names, lengths, terms, counts = zip(*held)
        term, tf = np.concatenate(terms), np.concatenate(counts)
        doc = np.repeat(np.arange(len(held), dtype=np.uint16), [len(t) for t in terms])
        order = np.argsort(term, kind="stable")
        vocabulary, df = np.unique(term, return_counts=True)
        columns = [pa.array([list(names)], pa.list_(ids)), *(pa.array([x.tobytes()], pa.binary()) for x in (np.array(lengths, np.int32), vocabulary, df.astype(np.int32), doc[order], tf[order].astype(np.min_scalar_type(tf.max(initial=0)))))]
        held.clear()
        return pa.RecordBatch.from_arrays(columns, names=["ids", "lengths", "vocabulary", "df", "docs", "tf"])

    for batch, texts in slices(batches):
        for name, text in zip(batch.column("id").to_pylist(), texts):
            words = words_of(text)
            count = Counter(words)
            terms = np.fromiter(map(xxhash.xxh64_intdigest, count), np.uint64, len(count)).view(np.int64)
            held.append((name, len(words), terms, np.fromiter(count.values(), np.uint32, len(count))))
            if len(held) == SHARD_DOCUMENTS:
                yield pack()
    if held:
        yield pack()


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for vocabulary, df in zip(batch.column("vocabulary"), batch.column("df")):
            yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(vocabulary.as_py(), np.int64)), pa.array(np.frombuffer(df.as_py(), np.int32))], names=["term", "df"])


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = [np.frombuffer(x.as_py(), np.int32) for x in batch.column("lengths")]
        yield pa.RecordBatch.from_pydict({"n": [len(x) for x in lengths], "words": [int(x.sum(dtype=np.int64)) for x in lengths]})


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in slices(batches):
        terms = [np.fromiter(map(xxhash.xxh64_intdigest, set(words_of(text))), np.uint64).view(np.int64) for text in texts]
        rows = np.repeat(np.arange(len(texts)), [len(t) for t in terms])
        yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(rows)), pa.array(np.concatenate(terms))], names=["query", "term"])


def _runs(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, so many as its count says, one run after the other."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


class Shard:
    """Postings of a few thousand documents, searched for many queries at a time."""

    def __init__(self, ids: list, lengths: bytes, vocabulary: bytes, df: bytes, docs: bytes, tf: bytes, mean_length: float):
        self.ids, n = ids, len(ids)
        self.order = np.argsort(np.argsort(np.array(ids), kind="stable"))  # where ties put each document
        self.vocabulary, counts = np.frombuffer(vocabulary, np.int64), np.frombuffer(df, np.int32)
        self.docs = np.frombuffer(docs, np.uint16)
        tf = np.frombuffer(tf, f"u{len(tf) // max(1, len(self.docs)) or 1}").astype(np.float64)
        norm = K1 * (1 - B + B * np.frombuffer(lengths, np.int32) / mean_length)
        self.impacts = np.append(tf * (K1 + 1) / (tf + norm[self.docs]), 0.0)  # the last one is that of an absent term
        self.starts = np.concatenate(([0], np.cumsum(counts)))
        frequent = np.flatnonzero(counts > max(1, FREQUENT * n))
        self.row = np.full(len(counts), -1)
        self.row[frequent] = np.arange(len(frequent))
        self.blocks = -(-n // BLOCK)
        self.posting = np.full((len(frequent), self.blocks * BLOCK), len(tf), np.int32)
        for row, term in enumerate(frequent.tolist()):
            part = np.arange(self.starts[term], self.starts[term + 1])
            self.posting[row, self.docs[part]] = part
        self.dense = self.impacts.astype(np.float32)[self.posting]
        self.maxima = self.dense.reshape(len(frequent), self.blocks, BLOCK).max(axis=2)

    def search(self, terms: np.ndarray, weights: np.ndarray, sizes: np.ndarray, best: list[list[tuple[float, object]]], k: int) -> None:
        """Merge this shard's documents into best: for each query (its terms follow those of the one before) the k
        best pairs of negative score and id so far, in order."""
        width, many = self.blocks * BLOCK, len(sizes)
        at = np.minimum(np.searchsorted(self.vocabulary, terms), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == terms if len(self.vocabulary) else np.zeros(len(terms), bool)
        at, weights, query = at[known], weights[known], np.repeat(np.arange(many), sizes)[known]
        row = self.row[at]
        often, rare = row >= 0, row < 0
        asked = np.zeros((many, len(self.dense)), np.float32)
        asked[query[often], row[often]] = weights[often]
        # Rare terms are scored from all their postings, for so few queries at a time that their sums stay in the cache.
        exact, first, asks, weight = np.zeros((many, width)), self.starts[at[rare]], query[rare], weights[rare]
        count = self.starts[at[rare] + 1] - first
        for start in range(0, many, SUMS_AT_ONCE):
            part, some = slice(*np.searchsorted(asks, (start, start + SUMS_AT_ONCE))), exact[start : start + SUMS_AT_ONCE]
            places = _runs(first[part], count[part])
            some += np.bincount(np.repeat((asks[part] - start) * width, count[part]) + self.docs[places], self.impacts[places] * np.repeat(weight[part], count[part]), some.size).reshape(some.shape)
        rough = exact.astype(np.float32)
        # Sums of so many positive single-precision numbers are off by less than this share.
        often_asked = np.bincount(query[often], minlength=many)
        error = (often_asked + 8) * 2.0**-23
        least = np.array([-own[-1][0] if len(own) == k else 0.0 for own in best])
        enough = ((least - NEAR) * (1 - error)).astype(np.float32)
        bounds = asked @ self.maxima + rough.reshape(many, self.blocks, BLOCK).max(axis=2)
        for block in range(self.blocks):
            alive = np.flatnonzero(bounds[:, block] * (1 + error) >= enough)
            part = slice(block * BLOCK, (block + 1) * BLOCK)
            if len(alive) == many:
                rough[:, part] += asked @ self.dense[:, part]
            elif len(alive):
                rough[alive, part] += asked[alive] @ self.dense[:, part]
        near = (rough >= enough[:, None]) & (rough > 0)
        crowded = np.flatnonzero(np.count_nonzero(near, axis=1) > k)
        if len(crowded):
            kth = np.partition(rough[crowded], width - k, axis=1)[:, width - k]
            near[crowded] &= rough[crowded] >= ((kth * (1 - error[crowded]) - NEAR) * (1 - error[crowded]))[:, None]
        self._merge(*np.nonzero(near), exact, often_asked, row[often], weights[often], best, k)

    def _merge(self, query: np.ndarray, doc: np.ndarray, exact: np.ndarray, sizes: np.ndarray, rows: np.ndarray, weights: np.ndarray, best: list, k: int) -> None:
        """Score the chosen documents in double precision and keep the k best of each query."""
        scores, starts = exact[query, doc], np.cumsum(sizes) - sizes
        step = max(1, TERMS_AT_ONCE // max(1, sizes.max()))
        for start in range(0, len(query), step):
            asks, count = query[start : start + step], sizes[query[start : start + step]]
            places = _runs(starts[asks], count)
            impacts = self.impacts[self.posting[rows[places], np.repeat(doc[start : start + step], count)]]
            scores[start : start + step] += np.bincount(np.repeat(np.arange(len(asks)), count), impacts * weights[places], len(asks))
        scores = np.where(scores >= NEAR / 2, np.round(scores, 6), 0)
        order = np.lexsort((self.order[doc], -scores, query))
        query, doc, scores = query[order], doc[order], scores[order]
        chosen = (np.arange(len(query)) - np.searchsorted(query, query) < k) & (scores > 0)
        for asks, score, at in zip(query[chosen].tolist(), scores[chosen].tolist(), doc[chosen].tolist()):
            best[asks].append((-score, self.ids[at]))
        for asks in np.unique(query[chosen]).tolist():
            best[asks] = sorted(best[asks])[:k]


def _search(batches: Iterator[pa.RecordBatch], queries: Broadcast, mean_length: float, k: int, ids: pa.DataType) -> Iterator[pa.RecordBatch]:
    """The k best documents of each query among all shards of the task."""
    names, offsets, terms, weights = queries.value
    best: list = [[] for _ in names]
    for batch in batches:
        for at in range(batch.num_rows):
            shard = Shard(**{name: batch.column(name)[at].as_py() for name in batch.schema.names}, mean_length=mean_length)
            for start in range(0, len(names), QUERIES_AT_ONCE):
                some = offsets[start : start + QUERIES_AT_ONCE + 1]
                own = best[start : start + QUERIES_AT_ONCE]
                shard.search(terms[some[0] : some[-1]], weights[some[0] : some[-1]], np.diff(some), own, k)
                best[start : start + QUERIES_AT_ONCE] = own
            del shard  # else it would stay while the next one is built
        del batch
        pa.default_memory_pool().release_unused()
    for start in range(0, len(names), HITS_AT_ONCE):
        found = [(name, -score, doc) for name, own in zip(names[start : start + HITS_AT_ONCE], best[start : start + HITS_AT_ONCE]) for score, doc in own]
        if found:
            query, score, doc = zip(*found)
            yield pa.RecordBatch.from_arrays([pa.array(query, ids), pa.array(score, pa.float64()), pa.array(doc, ids)], names=["query_id", "score", "doc_id"])


def top_k(docs: DataFrame, queries: DataFrame, k: int = 10, *, id_col: str = "doc_id") -> DataFrame:
    """(query_id, rank, doc_id, score): for each query text its k best documents by BM25, ties by id.

    A query is the set of its distinct words (A-Z lower-cased, ASCII signs separate words). Null and empty texts
    find and are found by nothing; rows with a null id are neither searched for nor returned.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    kind, ids = id_type(docs, id_col), to_arrow_type(docs.schema[id_col].dataType)
    index = staged(docs.select(F.col(id_col).alias("id"), "text").where("id is not null").mapInArrow(
        partial(_index, ids=ids), f"ids array<{kind}>, lengths binary, vocabulary binary, df binary, docs binary, tf binary"), "search-index")
    totals = index.select("lengths").mapInArrow(_totals, "n long, words long").agg(F.sum("n").alias("n"), F.sum("words").alias("words")).first()
    n, mean_length = totals.n or 0, max(1.0, (totals.words or 0) / max(1, totals.n or 0))
    frequencies = index.select("vocabulary", "df").mapInArrow(_document_frequencies, "term long, df int").groupBy("term").agg(F.sum("df").alias("df"))
    asked = queries.select(F.col(id_col).alias("id"), "text").where("id is not null").mapInArrow(_query_terms, f"query {kind}, term long").distinct()
    weight = F.log(1 + (F.lit(n) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    weighted = staged(asked.join(frequencies, "term").groupBy("query").agg(F.sort_array(F.collect_list(F.struct("term", weight.alias("weight")))).alias("terms")), "queries")
    size = weighted.agg(F.sum(F.size("terms") + k)).first()[0] or 0
    # Each task returns k hits for each query, so their number follows the cluster and not the number of shards.
    shards = index.coalesce(TASKS_PER_CORE * docs.sparkSession.sparkContext.defaultParallelism)
    blocks, found = 1 + size // QUERY_BLOCK_TERMS, None
    for block in range(blocks):
        part = weighted.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).select("query", F.col("terms.term").alias("term"), F.col("terms.weight").alias("weight")).toArrow()
        flat = lambda c: part.column(c).combine_chunks().flatten().to_numpy() if part.num_rows else np.empty(0)
        offsets = np.concatenate(([0], np.cumsum([len(x) for x in part.column("term")]))).astype(int)
        held = shared(docs.sparkSession, (part.column("query").to_pylist(), offsets, flat("term"), flat("weight")))
        hits = staged(shards.mapInArrow(partial(_search, queries=held, mean_length=mean_length, k=k, ids=ids), f"query_id {kind}, score double, doc_id {kind}"), "search-hits")
        held.unpersist()
        found = hits if found is None else found.unionByName(hits)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "doc_id"))
    return found.select("query_id", rank.alias("rank"), "doc_id", "score").where(F.col("rank") <= k)
