"""Byte-level BPE: texts to token ids and back.

Arrow tasks split texts into words and look up those of the vocabulary and other frequent ones, which are folded once,
ahead of the texts. Every other word is folded from its single bytes in Spark SQL functions: all its parts that are
pieces of the vocabulary are taken by rank, and each joins the two pieces that make it up, if these stand there by then.
The state of a word is one number with a bit for each place where a piece begins or ends. Words too long for that are
folded as an array: each step joins the neighbours whose union has the lowest rank, until no union has one.
"""

from __future__ import annotations

import base64
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from audiencekpi.llm.texts import row_key, shared, slices, staged, with_columns

#: White space as Unicode defines it; \s would also match the separators from \x1C on.
_SPACE = r"\x09-\x0D\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
#: Splits a text into the words that are encoded separately; every character belongs to one of them.
WORD_PATTERN = rf"'(?:s|t|re|ve|m|ll|d)| ?(?:\p{{L}}+|\p{{N}}+|[^{_SPACE}\p{{L}}\p{{N}}]+)|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
BUCKETS = 131_071
#: So many words at most are folded ahead of the texts; which ones only decides the speed.
AHEAD_WORDS = 400_000
#: About so many texts show which words are frequent.
AHEAD_TEXTS = 20_000
#: Text bytes looked up at once; a longer text is handled alone.
TEXT_BYTES = 1 << 20
#: Words of so many bytes at most have their places in the bits of one number.
PLACES = 62
#: In the array of a longer word a piece is PIECE plus its id, EDGE stands at both ends, and between two pieces the rank of their union.
PIECE, EDGE, NO_RANK = 1 << 30, (1 << 31) - 1, 1 << 31
_PART = "struct<ids: array<int>, places: bigint, joins: array<struct<ends: bigint, inner: bigint>>, pieces: array<struct<ends: bigint, cover: bigint, id: int>>, bytes: array<bigint>>"


def _let(value: Column, body) -> Column:
    """Evaluate value once and use it in body."""
    return F.transform(F.array(value), body)[0]


def _bucket(key: Column) -> Column:
    return (key % BUCKETS).cast("int")


def _literal_map(entries: DataFrame, name: str) -> DataFrame:
    """One row, one value: the map of (key, value) rows as BUCKETS small maps."""
    maps = entries.groupBy(_bucket(F.col("key")).alias("bucket")).agg(F.collect_list(F.struct("key", "value")).alias("found"))
    every = entries.sparkSession.range(BUCKETS).join(maps, F.col("id") == F.col("bucket"), "left")
    return staged(every.agg(F.transform(F.array_sort(F.collect_list(F.struct("id", "found"))), lambda x: F.map_from_entries(x["found"])).alias("value")), name)


def fold_word(part: Column) -> Column:
    """Token ids of one word by its possible joins, which are in the order of their ranks."""

    def step(places: Column, join: Column) -> Column:
        fits = (places.bitwiseAND(join["ends"]) == join["ends"]) & (F.bit_count(places.bitwiseAND(join["inner"])) == 1)
        return F.when(fits, places.bitwiseAND(F.bitwise_not(join["inner"]))).otherwise(places)

    left = lambda places: F.filter(part["pieces"], lambda piece: places.bitwiseAND(piece["cover"]) == piece["ends"])["id"]
    return _let(F.aggregate(part["joins"], part["places"], step), left)


def fold_long_word(word: Column, pairs: Column) -> Column:
    """Token ids of one word, given as the array of its single bytes, by ranked merges."""

    def rank(left: Column, right: Column) -> Column:
        return _let(left * (1 << 31) + right, lambda key: F.coalesce(F.try_element_at(F.get(pairs, _bucket(key)), key), F.lit(NO_RANK)))

    def merge(s: Column, piece: Column, at: Column) -> Column:
        union = F.array(rank(F.get(s, at - 4), piece), piece, rank(piece, F.get(s, at + 2)))
        return F.concat(F.slice(s, F.lit(1), at - 3), union, F.slice(s, at + 3, F.size(s)))

    def step(s: Column, _: Column) -> Column:
        return _let(F.array_min(s), lambda best: F.when(best >= PIECE, s).otherwise(_let(F.array_position(s, best).cast("int"), lambda at: merge(s, best + PIECE, at))))

    merges = F.greatest(F.lit(1), F.shiftright(F.size(word) - 5, 1))
    folded = F.aggregate(F.sequence(F.lit(1), merges), word, step)
    return F.transform(F.filter(folded, lambda x: (x >= PIECE) & (x < EDGE)), lambda x: (x - PIECE).cast("int"))


class Pieces:
    """The pieces of a vocabulary, in the order of their ranks, as tasks look them up."""

    def __init__(self, vocabulary: list[bytes]):
        #: Ranks of all pieces; what only begins one has -1.
        self.ranks = {piece[:i]: -1 for piece in vocabulary for i in range(1, len(piece))}
        self.ranks.update(zip(vocabulary, range(len(vocabulary))))
        # Taking each rank once is exact if every piece comes out of its own bytes that way.
        # Beginnings are numbered; the key of a longer one is the number of the one before it and its last byte.
        number = {piece: at for at, piece in enumerate(self.ranks)}
        longer = sorted((number[piece[:-1]] << 8 | piece[-1], at) for piece, at in number.items() if len(piece) > 1)
        self.keys, self.next = np.array([*longer, (1 << 62, 0)], np.int64).T.copy()
        self.first = np.array([number[bytes([i])] for i in range(256)])
        self.rank_of = np.array(list(self.ranks.values()))
        self.ordered = max(map(len, vocabulary)) <= PLACES and self._are_joined(vocabulary)

    def spans(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Word, rank, start and end of all parts of the words that are pieces, from left to right."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        text, word = np.frombuffer(b"".join(words), np.uint8), np.repeat(np.arange(len(words)), sizes)
        start = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        left, at, node, size, found = sizes[word] - start, np.arange(len(text)), self.first[text], 1, []
        while len(at):
            rank = self.rank_of[node]
            piece = rank >= 0
            found.append((at[piece], rank[piece], np.full(np.count_nonzero(piece), size)))
            more = left[at] > size
            at, key = at[more], node[more] << 8 | text[at[more] + size]
            place = np.searchsorted(self.keys, key)
            known = self.keys[place] == key
            at, node, size = at[known], self.next[place[known]], size + 1
        if not found:
            return (np.empty(0, np.int64),) * 4
        at, rank, size = map(np.concatenate, zip(*found))
        order = np.argsort(at, kind="stable")
        at, rank, size = at[order], rank[order], size[order]
        return word[at], rank, start[at], start[at] + size

    def _are_joined(self, pieces: list[bytes]) -> bool:
        places = [(2 << len(piece)) - 1 for piece in pieces]
        word, rank, start, end = self.spans(pieces)
        order = np.lexsort((start, rank, word))
        for at, first, last in zip(word[order].tolist(), start[order].tolist(), end[order].tolist()):
            inner = (1 << last) - (2 << first)
            if places[at] >> first & places[at] >> last & 1 and (places[at] & inner).bit_count() == 1:
                places[at] &= ~inner
        return all(own == 1 | 1 << len(piece) for own, piece in zip(places, pieces))

    def single_bytes(self, word: bytes) -> list[int]:
        numbers = [EDGE, NO_RANK]
        for at in range(len(word)):
            rank = self.ranks.get(word[at : at + 2], -1) if at + 1 < len(word) else -1
            numbers += [self.ranks[word[at : at + 1]] + PIECE, rank if rank >= 0 else NO_RANK]
        return [*numbers, EDGE]


class Numbers(dict):
    """The number of each known word, -1 for others."""

    def __missing__(self, word: str) -> int:
        return -1


@lru_cache(maxsize=1)
def _known(known: Broadcast) -> tuple[dict[str, int], np.ndarray, np.ndarray]:
    """Number of each known word, where its ids begin (with those of an unknown word last) and all ids."""
    words, ends, ids = known.value
    return Numbers(zip(words.to_pylist(), range(len(words)))), np.append(ends, ends[-1]), ids


def _lists(sizes: np.ndarray | list[int], values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes, dtype=np.int64)), pa.int32()), values)


def _to_fold(words: list[bytes], pieces: Pieces) -> dict[str, pa.Array]:
    """The columns from which each word is folded; an empty one has nothing to fold."""
    short = [pieces.ordered and len(word) <= PLACES for word in words]
    word, rank, start, end = pieces.spans([word if own else b"" for word, own in zip(words, short)])
    ends = (1 << start) | (1 << end)
    inner = (1 << end) - (2 << start)
    joins = np.flatnonzero(end - start > 1)
    joins = joins[np.argsort(word[joins] << 32 | rank[joins], kind="stable")]
    longs = [[] if own else pieces.single_bytes(word) for word, own in zip(words, short)]
    struct = lambda **columns: pa.StructArray.from_arrays([pa.array(x) for x in columns.values()], names=list(columns))
    return {"places": pa.array([(2 << len(word)) - 1 if own else 0 for word, own in zip(words, short)], pa.int64()),
            "joins": _lists(np.bincount(word[joins], minlength=len(words)), struct(ends=ends[joins], inner=inner[joins])),
            "pieces": _lists(np.bincount(word, minlength=len(words)), struct(ends=ends, cover=ends | inner, id=rank.astype(np.int32))), "bytes": pa.array(longs, pa.list_(pa.int64()))}


def _look_up(batches: Iterator[pa.RecordBatch], known: Broadcast, pieces: Broadcast) -> Iterator[pa.RecordBatch]:
    """Per text its parts: the ids of known words, and what is needed to fold the unknown word after them (none after the last)."""
    (number, starts, ids), split = _known(known), regex.compile(WORD_PATTERN).findall
    for batch, texts in slices(batches, size=TEXT_BYTES):
        at, rare, sizes, cuts, words = [], [], [], [0], 0
        for text in texts:
            found = split(text.decode()) if text else []
            own = np.fromiter(map(number.__getitem__, found), np.int32, len(found))
            unknown = np.flatnonzero(own < 0)
            at.append(own)
            rare += [found[i].encode() for i in unknown.tolist()]
            rare.append(b"")
            sizes.append(len(unknown) + 1)
            cuts += (unknown + words + 1).tolist()
            words += len(found)
            cuts.append(words)
        at = np.concatenate(at)
        first, count = starts[at], np.where(at < 0, 0, starts[at + 1] - starts[at])
        ends = np.append(0, np.cumsum(count))
        found = ids[np.arange(ends[-1]) + np.repeat(first - ends[:-1], count)]
        columns = {"ids": _lists(np.diff(ends[cuts]), pa.array(found)), **_to_fold(rare, pieces.value)}
        parts = pa.StructArray.from_arrays(list(columns.values()), names=list(columns))
        yield with_columns(batch, ("text",), {"parts": _lists(sizes, parts)})


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    split = regex.compile(WORD_PATTERN).findall
    for _, texts in slices(batches):
        counts = Counter(chain.from_iterable(split(text.decode()) for text in texts if text))
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "count"])


def _packed(ids: pa.ListScalar) -> bytes | None:
    return ids.values.to_numpy().astype("<u4").tobytes() if ids.is_valid else None


def _decode(batches: Iterator[pa.RecordBatch], vocabulary: Broadcast) -> Iterator[pa.RecordBatch]:
    pieces = pa.array(vocabulary.value, pa.large_binary())
    for batch in batches:
        texts, packed = [], []
        for ids in batch.column("ids"):
            joined = pieces.take(ids.values) if ids.is_valid and len(ids) else None
            texts.append(joined.buffers()[2].to_pybytes()[: np.frombuffer(joined.buffers()[1], np.int64)[len(joined)]] if joined else b"" if ids.is_valid else None)
            packed.append(_packed(ids))
        yield with_columns(batch, (), {"bytes": pa.array(texts, pa.binary()), "packed": pa.array(packed, pa.binary())})


class ByteBpe:
    """The vocabulary of a rank file: one base64 piece and its rank a line."""

    def __init__(self, spark: SparkSession, rank_file: str):
        with open(rank_file, "rb") as file:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in (line.split() for line in file if line.strip())}
        vocabulary = sorted(ranks, key=ranks.get)
        if [ranks[piece] for piece in vocabulary] != list(range(len(ranks))):
            raise ValueError(f"the ranks in {rank_file} have gaps")
        self.vocabulary, self.pieces = shared(spark, vocabulary), shared(spark, Pieces(vocabulary))
        pairs = np.array([(ranks[piece[:i]], ranks[piece[i:]], rank) for piece, rank in ranks.items() for i in range(1, len(piece)) if piece[:i] in ranks and piece[i:] in ranks], np.int64).reshape(-1, 3)
        keys = (pairs[:, 0] + PIECE) * (1 << 31) + pairs[:, 1] + PIECE
        self.pairs = _literal_map(spark.createDataFrame(pa.table({"key": keys, "value": pairs[:, 2]})), "pairs")
        whole = {}
        for rank, piece in enumerate(vocabulary):
            try:
                whole[piece.decode()] = rank
            except UnicodeDecodeError:
                pass  # a part of a character is no word
        self.whole = (pa.array(list(whole), pa.string()), np.arange(len(whole) + 1), np.array(list(whole.values()), np.int32))

    def _encoded(self, rows: DataFrame, known: Broadcast) -> DataFrame:
        """The rows with ids instead of text."""
        kept = [field for field in rows.schema.fields if field.name != "text"]
        schema = StructType(kept).simpleString()[len("struct<") : -1]
        parts = rows.mapInArrow(partial(_look_up, known=known, pieces=self.pieces), f"{schema}, parts: array<{_PART}>").withColumn("pairs", self.pairs.scalar())

        def encoded(pairs: Column) -> Column:
            def ids(part: Column) -> Column:
                folded = F.when(F.size(part["bytes"]) > 0, fold_long_word(part["bytes"], pairs)).otherwise(fold_word(part))
                return F.when((part["places"] == 1) & (F.size(part["bytes"]) == 0), F.array(part["ids"])).otherwise(F.array(part["ids"], folded))

            return F.flatten(F.flatten(F.transform("parts", ids)))

        return parts.select(*(field.name for field in kept), _let(F.col("pairs"), encoded).alias("ids"))

    def known(self, texts: DataFrame) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """The words of the vocabulary and other frequent ones, where the ids of each begin, and all ids."""
        some = texts.select("text").sample(min(1.0, AHEAD_TEXTS / max(1, texts.count())), 1)
        counts = some.mapInArrow(_count_words, "word string, count long").groupBy("word").agg(F.sum("count").alias("count"))
        ahead = staged(counts.orderBy(F.col("count").desc()).limit(AHEAD_WORDS).select("word").repartition(64), "frequent-words")
        # A word alone is split into itself.
        folded = self._encoded(ahead.select("word", F.col("word").alias("text")), shared(texts.sparkSession, self.whole)).toArrow()
        words, ends, ids = self.whole
        sizes = np.array([len(x) for x in folded.column("ids")], np.int64)
        new = [x.flatten().to_numpy() for x in folded.column("ids").chunks]
        return pa.concat_arrays([words, *folded.column("word").cast(pa.string()).chunks]), np.concatenate((ends, ends[-1] + np.cumsum(sizes))), np.concatenate((ids, *new))

    def encode(self, docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
        """Per document: id, row_key and ids, the tokens of its whole text; null and empty texts have none."""
        rows = docs.select(F.col(id_col).alias("id"), row_key(id_col, "text").alias("row_key"), "text")
        return self._encoded(rows, shared(docs.sparkSession, self.known(docs))).withColumnRenamed("id", id_col)

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Adds bytes, the joined pieces of the column ids, and packed, the ids themselves as little_endian gives them."""
        return encoded.mapInArrow(partial(_decode, vocabulary=self.vocabulary), StructType([*encoded.schema.fields, StructField("bytes", BinaryType()), StructField("packed", BinaryType())]))


@F.arrow_udf(BinaryType())
def little_endian(ids: pa.Array) -> pa.Array:
    """Token ids as the bytes of unsigned 32-bit integers, lowest byte first."""
    return pa.array([_packed(x) for x in ids], pa.binary())
