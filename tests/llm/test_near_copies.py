"""Decontamination, SimHash and substring deduplication against brute force on small made-up texts."""

import hashlib
import random
import re
from collections import Counter

import pytest
import xxhash

from audiencekpi.llm import components, decontamination, simhash, substrings


def made_up_texts(seed: int, n: int) -> list[tuple]:
    """Texts over a tiny vocabulary with copies, edits, shared passages and odd rows, made up for the test."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)] + ["Äö", "X-Y", "a.b", "É"]
    passages = [rng.choices(words, k=60) for _ in range(4)]
    out: list[tuple] = [(None, "no id"), (1000, None), (1001, ""), (1002, " \t\n"), (1003, "one"), (1004, "a " * 120), (1005, "a b c " * 30)]
    for i in range(n):
        text = rng.choices(words, k=rng.choice([3, 9, 30, 36, 80, 200]))
        if rng.random() < 0.3:
            text[5:5] = rng.choice(passages)[rng.choice([0, 10]) :]
        out.append((i, rng.choice([" ", "  ", "\n"]).join(text)))
        if rng.random() < 0.3:
            copy = list(text)
            copy[len(copy) // 2] = "edit"
            out.append((i + 500, " ".join(copy)))
    return out + [out[8], (2000, out[9][1])]


@pytest.mark.parametrize("window", [10, 3])
def test_passages_are_found_as_by_comparing_every_window(spark, documents, window):
    rows = made_up_texts(1, 60)
    long_words = (rows[20][1] or "").split()
    items = [("b", " ".join(long_words[:14]).upper()), ("a", rows[30][1]), ("c", "w1 w2"), ("d", None), ("e", "..."), (None, "one"), ("b", "w7")]
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    split = lambda t: pattern.findall(lower(t))
    expected = {}
    for doc_id, text in rows:
        words, hit, found = split(text), set(), set()
        for item, item_text in items:
            own = split(item_text)
            size = min(window, len(own))
            windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if size else set()
            for i in range(len(words) - size + 1 if size else 0):
                if tuple(words[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found |= {item} - {None}
        expected[doc_id] = (len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))
    got = decontamination.passage_report(documents(rows), spark.createDataFrame(items, "item_id string, text string"), window_words=window).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: tuple(r)[1:] for r in got} == expected
    kept = decontamination.drop_contaminated(documents(rows), spark.createDataFrame(items, "item_id string, text string"), window_words=window)
    assert kept.columns == ["doc_id", "text", "row_key"]
    assert {r.doc_id for r in kept.collect()} == {i for i, e in expected.items() if not e[4]}


def test_no_items_and_no_documents(spark, documents):
    none = spark.createDataFrame([], "item_id string, text string")
    assert [r.n_hit for r in decontamination.passage_report(documents([(1, "a b")]), none).collect()] == [0]
    assert decontamination.passage_report(documents([]), none).count() == 0
    assert simhash.near_duplicates(documents([])).count() == 0
    assert substrings.remove_repeats(documents([])).count() == 0


def slow_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    codes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(c >> b & 1 for c in codes) * 2 > len(codes))


def test_near_duplicates_are_the_components_of_all_close_pairs(documents):
    rows = [(i, t) for i, t in made_up_texts(2, 150) if i is not None]
    prints = {i: slow_fingerprint(t) for i, t in rows}
    least = {i: i for i in prints}
    for _ in prints:
        before = dict(least)
        for a in prints:
            least[a] = min(least[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
        if before == least:
            break
    got = simhash.near_duplicates(documents(rows)).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in got} == {i: (prints[i], least[i]) for i in prints}
    kept = simhash.keep_one_per_group(documents(rows))
    assert kept.columns == ["doc_id", "text", "row_key"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(least.values()))


def test_trie_join_finds_every_close_pair_and_no_other():
    import numpy as np

    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 40, dtype=np.uint64)
    codes = np.unique(np.concatenate([centres, *(centres ^ (np.uint64(1) << rng.integers(0, 64, 40, dtype=np.uint64)) for _ in range(6))]))
    swapped = np.sort((codes << np.uint64(32)) | (codes >> np.uint64(32)))
    found = set()
    for some, turn in ((codes, False), (swapped, True)):
        for a, b in zip(*simhash.close_pairs(some, None, 4, 32)):
            pair = [int(some[a]), int(some[b])]
            found.add(frozenset((x << 32 | x >> 32) % 2**64 if turn else x for x in pair))
    assert found == {frozenset((int(a), int(b))) for a in codes for b in codes if a < b and int(a ^ b).bit_count() <= 4}


def test_long_chains_of_links_share_one_root(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7), (0, 50)], "a long, b long")
    roots = {r.a: r.root for r in components.component_roots(links).collect()}
    assert roots == {**dict.fromkeys(range(1, 61), 0), 101: 100}


@pytest.mark.parametrize(("window", "crowded"), [(35, 1000), (5, 1000), (35, 1), (5, 2)])
def test_repeats_are_removed_as_by_counting_every_window(documents, monkeypatch, window, crowded):
    monkeypatch.setattr(substrings, "CROWDED", crowded)
    rows = made_up_texts(4, 80)
    texts = [(i, (t or "").split()) for i, t in rows]
    seen: dict[tuple, int] = {}
    for _, words in texts:
        for at in range(len(words) - window + 1):
            seen[tuple(words[at : at + window])] = seen.get(tuple(words[at : at + window]), 0) + 1
    expected = []
    for doc_id, words in texts:
        gone = {at + k for at in range(len(words) - window + 1) if seen[tuple(words[at : at + window])] > 1 for k in range(window)}
        expected.append((doc_id, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    got = [(r.row.doc_id, r.n_words, r.n_removed, r.kept_text) for r in substrings.remove_repeats(documents(rows), window=window).collect()]
    order = lambda r: (str(r[0]), r[3])
    assert sorted(got, key=order) == sorted(expected, key=order)
    assert any(e[2] for e in expected) and any(not e[2] and e[1] > window for e in expected)


def test_no_task_counts_all_strings_at_the_edge_of_a_common_passage(documents, monkeypatch):
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [(i, " ".join(f"a{i}.{k}" for k in range(40)) + f" {passage} " + " ".join(f"b{i}.{k}" for k in range(40))) for i in range(300)]
    monkeypatch.setattr(substrings, "CROWDED", 50)
    count = substrings._count_windows

    def counted(batches):
        for batch in batches:
            sizes = Counter(batch.column("key").to_pylist())
            if max(sizes.values(), default=0) > 50:
                raise AssertionError("a crowded bucket came to one task")
            yield from count(iter([batch]))

    monkeypatch.setattr(substrings, "_count_windows", counted)
    got = substrings.remove_repeats(documents(rows)).collect()
    assert {(r.n_words, r.n_removed) for r in got} == {(140, 60)}
