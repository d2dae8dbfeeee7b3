"""Quality classifier without hand-made training labels for every document.

Overlapping heuristics, and given labels where there are some, vote on each document. Expectation-maximisation
over the counts of vote patterns estimates how reliable each voter is and gives every pattern a probability.
These probabilities then train a linear scorer over hashed word features, which also judges documents on
which no voter had a say. One such model finds junk, another toxic text; a document passes if neither does.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, partial
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencekpi.llm.texts import id_type, row_key, shared, slices, staged, with_columns

TARGETS = ("junk", "toxic")
#: The scorers learn from at most so many documents that have a vote, chosen by hash.
TRAINING_DOCUMENTS = 6_000
#: How often a given label is right: people rarely err, and heuristics that stay silent must not outvote them.
GIVEN_RIGHT = 0.9999
#: Words without weight that a scorer keeps in its newer set; a full set replaces the older one.
REMEMBERED_WORDS = 250_000
#: Common English insults.
INSULTS = frozenset(b"bastard clown crap disgusting dumb fool idiot jerk loser moron pathetic scum stupid trash ugly worthless".split())

_UPPER, _LETTERS = bytes(range(65, 91)), bytes([*range(65, 91), *range(97, 123), *range(128, 256)])
_NOT_UPPER = bytes(b for b in range(256) if b not in _UPPER)
_NOT_LETTER = bytes(b for b in range(256) if b not in _LETTERS)
_DOUBLED_SIGN = re.compile(rb"([!-/:-@\[-`{-~])\1(?=\s|$)")


def measures(text: bytes, words: list[bytes], distinct: int) -> dict[str, float]:
    """Shares from 0 to 1 that tell running prose from junk."""
    n = max(1, len(words))
    return {
        "capitals": len(text.translate(None, _NOT_UPPER)) / max(1, len(text.translate(None, _NOT_LETTER))),
        "doubled_signs": sum(1 for _ in _DOUBLED_SIGN.finditer(text)) / n,
        "cells": min(1.0, text.count(b"|") / n),
        "stutter": sum(map(eq, words, words[1:])) / n,
        "repetition": 1 - distinct / n if n >= 50 else 0.0,
    }


def votes(text: bytes | None) -> str:
    """One character per heuristic: 1 it objects, 0 it does not, - it has no say; junk first, then toxic."""
    words = text.split() if text else []
    if not words:
        return "1-----" + "--"
    m = measures(text, words, len(set(words)))
    junk = [m["capitals"] > 0.3, m["doubled_signs"] > 0.2, m["cells"] > 0.1, m["stutter"] > 0.2, m["repetition"] > 0.6]
    plain = re.findall(rb"[a-z]+", text.lower())
    insults = sum(map(INSULTS.__contains__, plain))
    return "".join("1" if x else "0" for x in junk) + ("0" if len(words) >= 20 and not any(junk) else "-") + ("1" if insults >= 2 else "-") + ("1" if insults / len(words) > 0.01 else "-")


JUNK_VOTERS, TOXIC_VOTERS = 6, 2


def word_stems(word: bytes) -> tuple[bytes, ...]:
    """The word without capitals and outer signs, then its beginnings."""
    word = word.lower().strip(b".,;:!?\"'()[]")
    return (word, *(b"%s-" % word[:size] for size in range(4, 9) if len(word) > size)) if word else ()


def feature(stem: bytes, times: int) -> int:
    return crc32(stem) << 4 | times


def steps(text: bytes, words: list[bytes], distinct: int) -> list[int]:
    """Features of the measures, in steps of an eighth."""
    return [feature(name.encode() + b"=", at) for name, value in measures(text, words, distinct).items() for at in range(1, int(value * 8 + 0.5) + 1)]


def features(text: bytes | None) -> list[int]:
    """Hashed features: the words, beginnings that one, two, three or more distinct words share, the measures."""
    words = text.split() if text else []
    distinct = set(words)
    stems = Counter(stem for word in distinct for stem in word_stems(word))
    return sorted({feature(stem, n) for stem, count in stems.items() for n in range(1, min(count, 4) + 1)} | set(steps(text or b"", words, len(distinct))))


def sketch(text: bytes | None) -> list[int]:
    """Four least hashes of three-word shingles; texts that share one are taken for copies in training."""
    words = text.split() if text else []
    if not words:
        return []
    joined = zip(words, words[1:], words[2:]) if len(words) > 2 else [words]
    hashes = np.unique(np.fromiter((crc32(b" ".join(x)) for x in joined), np.int64))
    return [int((hashes ^ mask).min()) ^ mask for mask in (0, 0x5A5A5A5A, 0xC3C3C3C3, 0x96699669)]


def estimate_reliability(patterns: dict[str, int], passes: int = 100, given: bool = False) -> dict[str, float]:
    """Probability of an objection being right for each vote pattern, from the patterns' counts alone.

    Every voter has its own chance of each answer, silence included, in either class. The start trusts any
    objection; each pass re-estimates the chances and then the patterns. With given, the last voter is a label
    of known reliability (GIVEN_RIGHT), which anchors the others.
    """
    names = list(patterns)
    if not names:
        return {}
    counts = np.array([patterns[x] for x in names], float)
    answers = np.array([["01-".index(c) for c in x] for x in names])
    bad = np.array([0.9 if "1" in x else 0.05 for x in names])
    for _ in range(passes):
        logs = []
        for weight, right in ((bad * counts, GIVEN_RIGHT), ((1 - bad) * counts, 1 - GIVEN_RIGHT)):
            chance = np.array([np.bincount(answers[:, v], weight, 3) + 0.1 for v in range(answers.shape[1])])
            chance /= chance.sum(axis=1, keepdims=True)
            if given:
                chance[-1] = 1 - right, right, 1
            logs.append(np.log(weight.sum() + 1) + np.log(chance[np.arange(answers.shape[1]), answers]).sum(axis=1))
        bad = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
    return dict(zip(names, bad.tolist()))


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in slices(batches):
        yield with_columns(batch, ("text",), {"votes": pa.array([votes(text) for text in texts])})


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in slices(batches):
        yield with_columns(batch, ("text",), {
            "features": pa.array([features(text) for text in texts], pa.list_(pa.int64())), "sketch": pa.array([sketch(text) for text in texts], pa.list_(pa.int64()))})


def train_scorer(rows: list[tuple[np.ndarray, float]], passes: int = 300) -> tuple[dict[int, float], float]:
    """Weights by feature and the intercept of a logistic model, from (features, probability) pairs.

    Only features that speak for the target beyond chance take part, so that a long text does not gather a
    score from many indifferent words.
    """
    p = np.array([p for _, p in rows])
    if p.sum() < 1 or (1 - p).sum() < 1:
        return {}, -1.0
    flat = np.concatenate([f for f, _ in rows])
    doc = np.repeat(np.arange(len(rows), dtype=np.int32), [len(f) for f, _ in rows])
    names, place = np.unique(flat, return_inverse=True)
    hit, seen = np.bincount(place, p[doc]), np.bincount(place)
    share = p.mean()
    chosen = (seen >= 3) & (hit - seen * share > 3.5 * np.sqrt(seen * share * (1 - share)))
    names, keep = names[chosen], chosen[place]
    place, doc = (np.cumsum(chosen) - 1)[place[keep]], doc[keep]
    weights, intercept = np.zeros(len(names) + 1), np.log(share / (1 - share))
    weights[-1] = intercept
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, passes + 1):
        score = np.bincount(doc, weights[place], len(rows)) + weights[-1]
        error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - p
        slope = np.append(np.bincount(place, error[doc], len(names)), error.sum()) + 0.05 * np.append(weights[:-1], 0)
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        weights -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return {int(n): float(w) for n, w in zip(names, weights) if abs(w) > 1e-3}, float(weights[-1])


class Scorer:
    """Both linear scorers; remembers words that carry no weight, the ones met lately if there are many."""

    def __init__(self, model: dict[str, tuple[dict[int, float], float]]):
        self.intercepts = [model[t][1] for t in TARGETS]
        self.weights = {n: tuple(model[t][0].get(n, 0.0) for t in TARGETS) for t in TARGETS for n in model[t][0]}
        self.telling = {n >> 4 for n in self.weights}
        self.plain: set[bytes] = set()
        self.older: set[bytes] = set()

    def score(self, text: bytes | None) -> list[float]:
        """Log-odds of each target."""
        words = text.split() if text else []
        distinct = set(words)
        if len(self.plain) > REMEMBERED_WORDS:
            self.older, self.plain = self.plain, set()
        self.plain |= distinct & self.older
        stems: Counter = Counter()
        for word in distinct - self.plain:
            known = [stem for stem in word_stems(word) if crc32(stem) in self.telling]
            if known:
                stems.update(known)
            else:
                self.plain.add(word)
        found = {feature(stem, n) for stem, count in stems.items() for n in range(1, min(count, 4) + 1)} | set(steps(text or b"", words, len(distinct)))
        weights = [self.weights[n] for n in sorted(found) if n in self.weights]
        return [start + sum(w[i] for w in weights) for i, start in enumerate(self.intercepts)]

    def passes(self, text: bytes | None) -> bool:
        return bool(text and text.split()) and all(x <= 0 for x in self.score(text))


@lru_cache(maxsize=1)
def _scorer(model: Broadcast) -> Scorer:
    return Scorer(model.value)


def _judge(batches: Iterator[pa.RecordBatch], model: Broadcast) -> Iterator[pa.RecordBatch]:
    scorer = _scorer(model)
    for batch, texts in slices(batches):
        scores = [scorer.score(text) for text in texts]
        new = {f"{t}_score": pa.array([s[i] for s in scores], pa.float64()) for i, t in enumerate(TARGETS)}
        new["keep"] = pa.array([bool(text and text.split()) and all(x <= 0 for x in s) for s, text in zip(scores, texts)], pa.bool_())
        yield with_columns(batch, ("text",), new)


def train(docs: DataFrame, labels: DataFrame | None = None, *, id_col: str = "doc_id") -> dict[str, tuple[dict[int, float], float]]:
    """Weights and intercept per target, learned from the votes on all documents.

    labels (id, quality 0/1, toxic 0/1) is one more voter, silent where a row or value is missing; with it the
    scorers learn from labelled documents, without it from any, TRAINING_DOCUMENTS at most.
    """
    rows = docs.select(id_col, row_key(id_col, "text").alias("row_key"), "text").mapInArrow(_votes, f"`{id_col}` {id_type(docs, id_col)}, row_key long, votes string")
    if labels is None:
        given = rows.withColumns({"bad": F.lit("-"), "harm": F.lit("-"), "labelled": F.lit(True)})
    else:
        mark = lambda c, one: F.when(F.col(c).isNull(), "-").when(F.col(c) == one, "1").otherwise("0")
        known = labels.groupBy(id_col).agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic")).withColumn("labelled", F.lit(True))
        given = rows.join(known, id_col, "left").withColumns({"bad": mark("quality", 0), "harm": mark("toxic", 1)})
    patterns = {"junk": F.concat(F.substring("votes", 1, JUNK_VOTERS), "bad"), "toxic": F.concat(F.substring("votes", JUNK_VOTERS + 1, TOXIC_VOTERS), "harm")}
    voted = staged(given.select("row_key", "labelled", *(c.alias(t) for t, c in patterns.items())), "votes")
    counts = voted.groupBy(*TARGETS).count().collect()  # at most 3 answers to the power of 10 voters
    reliability = {}
    for t in TARGETS:
        totals: Counter = Counter()
        for row in counts:
            totals[row[t]] += row["count"]
        reliability[t] = estimate_reliability(totals, given=labels is not None)
    chosen = voted.where("labelled").dropDuplicates(["row_key"]).orderBy(F.xxhash64("row_key")).limit(TRAINING_DOCUMENTS).select("row_key", *TARGETS)
    texts = docs.select(row_key(id_col, "text").alias("row_key"), "text").join(F.broadcast(chosen), "row_key")
    sample = texts.mapInArrow(_features, "row_key long, junk string, toxic string, features array<long>, sketch array<long>").toArrow().sort_by("row_key")
    seen: set[int] = set()
    first = []  # one of each group of copies, whose words would else look telling together
    for at, marks in enumerate(sample.column("sketch").to_pylist()):
        if seen.isdisjoint(marks):
            first.append(at)
        seen.update(marks)
    sample = sample.take(pa.array(first, pa.int64()))
    learned = [x.values.to_numpy() for x in sample.column("features")]
    return {t: train_scorer([(f, reliability[t][p]) for f, p in zip(learned, sample.column(t).to_pylist())]) for t in TARGETS}


def judge(docs: DataFrame, labels: DataFrame | None = None, *, id_col: str = "doc_id") -> DataFrame:
    """Per document: id, row_key, junk_score, toxic_score and keep. Null, empty and blank texts are not kept."""
    model = shared(docs.sparkSession, train(docs, labels, id_col=id_col))
    rows = docs.select(id_col, row_key(id_col, "text").alias("row_key"), "text")
    return rows.mapInArrow(partial(_judge, model=model), f"`{id_col}` {id_type(docs, id_col)}, row_key long, junk_score double, toxic_score double, keep boolean")


def drop_rejected(docs: DataFrame, labels: DataFrame | None = None, *, id_col: str = "doc_id") -> DataFrame:
    """Keep the documents that pass, with their own columns."""
    model = shared(docs.sparkSession, train(docs, labels, id_col=id_col))
    others = [c for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*others).alias("row"), "text")
    judged = rows.mapInArrow(partial(_passing, model=model), rows.schema)
    return judged.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def _passing(batches: Iterator[pa.RecordBatch], model: Broadcast) -> Iterator[pa.RecordBatch]:
    scorer = _scorer(model)
    for batch, texts in slices(batches):
        yield batch.filter(pa.array([scorer.passes(text) for text in texts], pa.bool_()))
