"""Source mixes, filter audits and conversation trees against brute force, on small made-up rows."""

import hashlib
from collections import defaultdict
from itertools import permutations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from audiencekpi.llm import conversation_trie, filter_audit, source_mix


def test_targets_stop_at_three_times_a_source_and_share_the_rest():
    assert source_mix.source_targets(120, [10, 50, 60], [5, 2, 1], 3) == pytest.approx([30, 60, 30])
    assert source_mix.source_targets(12, [1, 1, 10], [5, 2, 1], 3) == [3, 3, 6]
    assert source_mix.source_targets(0, [0, 0], [1, 1], 3) == [0, 0]


@pytest.mark.parametrize("quotas", list(product((0, 2, 5, 9), repeat=3)))
def test_flow_is_as_large_and_as_cheap_as_any(quotas):
    sizes, members = [2, 1, 2], [[0], [0, 1], [1, 2]]
    flow = source_mix.route(sizes, members, quotas, 3)
    best = None
    for a, b, c, d, e in product(range(7), range(4), range(4), range(7), range(7)):
        if b + c <= 3 and d + e <= 6 and a + b <= quotas[0] and c + d <= quotas[1] and e <= quotas[2]:
            taken = (a, b + c, d + e)
            cost = sum(max(0, t - s * n) for t, s in zip(taken, sizes) for n in (1, 2))
            best = min(best or (0, 0), (-sum(taken), cost))
    taken = [sum(f.values()) for f in flow]
    assert all(0 <= t <= 3 * s for t, s in zip(taken, sizes))
    assert all(sum(f.get(s, 0) for f in flow) <= q for s, q in enumerate(quotas))
    assert (-sum(taken), sum(max(0, t - s * n) for t, s in zip(taken, sizes) for n in (1, 2))) == best


def test_mix_serves_overlapping_sources_and_odd_rows(spark):
    rows = [(i, "w " * (1 + i % 7), [["a"], ["a", "b"], ["b", "b"], None, []][i % 5], "x") for i in range(400)]
    rows += [(None, None, ["a"], "x"), (None, "", ["c"], "x"), (7, "odd one", ["a"], "x"), (7, "odd one", ["a"], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source array<string>, size string")
    mixed = source_mix.mix(docs, weights=(5, 2, 1), repeats=3).collect()
    assert len(mixed) == len(rows)
    assert sorted(mixed, key=repr) == sorted(source_mix.mix(docs.repartition(3), weights=(5, 2, 1), repeats=3).collect(), key=repr)
    given, targets = defaultdict(int), {}
    for r in mixed:
        assert r.taken == r["size"] * sum(s["copies"] for s in r.sources) <= 3 * r["size"] and all(s["copies"] >= 0 for s in r.sources)
        for s in r.sources:
            given[s.name] += s["copies"] * r["size"]
            targets[s.name] = (s["source_size"], s["target"])
    words = lambda r: len((r[1] or "").split())
    assert {n: t[0] for n, t in targets.items()} == {n: sum(words(r) for r in rows if n in (r[2] if r[2] is not None else [None])) for n in ("a", "b", "c", None)}
    assert targets["c"] == (0, 0) and all(given[n] == pytest.approx(t, abs=4) for n, (_, t) in targets.items())
    assert source_mix.mix(docs.limit(0)).count() == 0


def test_one_long_document_does_not_spoil_a_share(spark):
    docs = spark.createDataFrame([(i, "w " * (3000 if i % 50 == 0 else 10), "ab"[i % 2]) for i in range(1000)], "doc_id long, text string, source string")
    mixed = source_mix.mix(docs, weights=(5, 1), repeats=3)
    for r in mixed.groupBy(F.col("sources")[0]["target"].alias("target")).agg(F.sum("taken").alias("taken")).collect():
        assert r.taken == pytest.approx(r.target, rel=0.01)


def test_positional_counts_equal_plain_counts():
    for size in (0, 1, 2, 3, 100, 1001):
        words = np.random.default_rng(size).integers(0, 1 << 32, size, dtype=np.uint32)
        assert filter_audit.positional_counts(words).tolist() == [int((words >> i & 1).sum()) for i in range(32)]


def test_audit_equals_running_every_order(spark):
    long = " ".join(f"word{i}" for i in range(120))
    texts = [long, long, long + " $", "SHOUT " * 130, "short", None, "", "a b " * 70, long.upper(), "short & sweet", "\x1c".join(["ä"] * 200), long + " x"]
    rows = [(i * 7 % 60, texts[i % len(texts)], ["en", "de", None][i % 3], "x") for i in range(60)] + [(None, long, "en", "x"), (3, long, "en", "x"), (3, long, "en", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, failed string")
    labels = spark.createDataFrame([(i, i % 2, int(i % 3 == 0)) for i in range(0, 60, 2)] + [(4, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    marked = {r.doc_id: (r.quality == 1, r.toxic == 1) for r in labels.where("quality is not null and doc_id is not null").collect()}

    def fails(doc_id, text, _, __):
        text = text or ""
        words = text.encode().split()
        copy = any((r[1] or "") == text and r[0] is not None and (doc_id is None or r[0] < doc_id) for r in rows)
        return dict(A=len(words) < 100, B=100 * len(set(words)) < 80 * len(words), C=10 * sum("A" <= c <= "Z" for c in text) > len(text), D=any(c in text for c in "#$%&*|"), E=copy)

    judged = [(r[2] or "", fails(*r), marked.get(r[0], (False, False))) for r in rows]
    expected, total = {}, defaultdict(int)
    for part in ("en", "de", ""):
        for order in map("".join, permutations("ABCDE")):
            left = [d for d in judged if d[0] == part]
            for step, f in enumerate(order, 1):
                gone = [d for d in left if d[1][f]]
                failing = [d for d in judged if d[0] == part and d[1][f]]
                left = [d for d in left if not d[1][f]]
                total[part, f] += len(gone)
                expected[part, order, step] = (len(left), len(gone), len(failing) - len(gone), sum(sum(d[1].values()) == 1 for d in failing), sum(d[2][0] for d in gone), sum(d[2][1] for d in gone))
    got = filter_audit.audit_text_filters(docs, labels).collect()
    assert len(got) == len(expected)
    for r in got:
        assert tuple(r)[3:9] == expected[r.part, r.filter_order, r.step] and r.shapley == total[r.part, r.filter_order[r.step - 1]]
    assert filter_audit.audit_text_filters(docs.limit(0), labels).count() == 0


def tree_of(turns, ids):
    """Every opening of every conversation, by plain counting."""
    paths = {c: tuple(x[2:] for x in sorted((t is not None, t or 0, r or "", x or "") for i, t, r, x in turns if i == c)) for c in ids}
    nodes = defaultdict(list)
    for c, path in paths.items():
        for depth in range(len(path) + 1):
            nodes[path[:depth]].append(c)
    expected = []
    for path, members in nodes.items():
        under = [p for p in nodes if p[: len(path)] == path]
        leaves = sum(not any(q[:-1] == p for q in nodes if q) for p in under)
        ends = ",".join(str(c) for c in sorted(members) if paths[c] == path)
        expected.append((min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members), sum(len(p) == len(path) + 1 for p in under), leaves,
                         sum((len(nodes[p]) - 1) * len(p[-1][1]) for p in under if p), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(expected, key=repr)


@pytest.mark.parametrize("ranges", [1, 7])
def test_tree_of_conversations_equals_brute_force(spark, ranges):
    # Made-up turns: shared openings, copies, one deep conversation and its prefix, repeated and missing turn numbers.
    rows = [(c, t, "user" if t % 2 else None, f"né {c % (t + 1)}" if t else "") for c in range(40) for t in range(c % 6)]
    rows += [(c, t, "user", f"deep {t}") for c in (50, 51) for t in range(60 - c % 2 * 20)]
    rows += [(60, None, "a", "b"), (60, None, None, None), (60, 1, "a", "b"), (60, 1, "a", "b"), (61, 5, "ab", ""), (62, 5, "a", "b")]
    turns = spark.createDataFrame([(*r, "x") for r in [*rows, (None, 1, "a", "b")]], "conv_id long, turn long, role string, text string, path string")
    ids = sorted({r[0] for r in rows} | set(range(40)))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    try:
        got = conversation_trie.node_report(turns, spark.createDataFrame([(c,) for c in ids], "conv_id long")).collect()
        assert conversation_trie.node_report(turns.limit(0)).count() == 0
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", 8)
    assert sorted(map(tuple, got), key=repr) == tree_of(rows, ids)
