"""Token operators against the tokenizers' own libraries, and sharding, on small made-up texts."""

import base64
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from audiencekpi.llm import byte_bpe, sharding, token_counts, token_files

TEXTS = [(5, "Hello world, it's  fine\n\n now"), (3, None), (4, ""), (1, "ÄÖ ß naïve 北京大学生 🙂🙂 x y z \x1c"), (2, "aaaaaaaaaaaaaaaa 12345 '''s"), (2, "abc"), (9, " " * 70 + "end "), (8, "thaonnd queiciónment <|endoftext|> don't")]


@pytest.fixture(scope="module")
def vocabularies() -> str:
    return os.environ["TOKENIZER_DIR"]


def reference_encoding(path: str):
    import tiktoken

    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    return tiktoken.Encoding("own", pat_str=token_counts.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_byte_bpe_equals_the_library_and_decodes_to_the_text(spark, documents, vocabularies):
    path = os.path.join(vocabularies, "byte_bpe_multi_50k.tiktoken")
    own, bpe = reference_encoding(path), byte_bpe.ByteBpe(spark, path)
    rows = bpe.decode(bpe.encode(documents(TEXTS))).withColumn("raw", byte_bpe.little_endian(F.col("ids"))).collect()
    assert len(rows) == len(TEXTS)
    got = Counter((r.doc_id, tuple(r.ids), bytes(r.bytes), bytes(r.raw)) for r in rows)
    encode = lambda t: own.encode_ordinary(t or "")
    assert got == Counter((i, tuple(encode(t)), (t or "").encode(), np.array(encode(t), "<u4").tobytes()) for i, t in TEXTS)
    assert bpe.encode(documents([])).count() == 0


def test_words_that_are_not_known_are_folded_as_the_library_does(spark, documents, vocabularies, monkeypatch):
    """Made-up words, short and long ones, none of them folded ahead."""
    monkeypatch.setattr(byte_bpe, "AHEAD_WORDS", 1)
    path, rng = os.path.join(vocabularies, "byte_bpe_multi_50k.tiktoken"), np.random.default_rng(4)
    made_up = lambda size: "".join(rng.choice(list("aaaeiounnstrßéж大\u0301"), size))
    texts = [(i, " ".join(made_up(rng.integers(1, 90 if i % 5 == 0 else 20)) for _ in range(12))) for i in range(60)]
    own, bpe = reference_encoding(path), byte_bpe.ByteBpe(spark, path)
    assert bpe.pieces.value.ordered
    rows = bpe.decode(bpe.encode(documents(texts))).collect()
    assert {r.doc_id: (r.ids, bytes(r.bytes), bytes(r.packed)) for r in rows} == {i: (ids := own.encode_ordinary(t), t.encode(), np.array(ids, "<u4").tobytes()) for i, t in texts}


def test_context_limits_answer_totals_for_every_limit(documents, vocabularies):
    path = os.path.join(vocabularies, "byte_bpe_50k.tiktoken")
    lengths = [len(reference_encoding(path).encode_ordinary(t or "")) for _, t in TEXTS] + [5000]
    texts = [*TEXTS, (10, " the" * 5000)]
    rows = token_counts.context_limits(token_counts.length_histogram(documents(texts), path)).collect()
    assert {r.context_limit for r in rows} == set(lengths)
    for r in rows:
        longer = [n for n in lengths if n > r.context_limit]
        assert (r.longer_documents, r.longer_tokens, r.documents) == (len(longer), sum(longer), lengths.count(r.context_limit))
        assert r.kept_tokens == sum(min(n, r.context_limit) for n in lengths) and r.kept_tokens + r.lost_tokens == sum(lengths)
        assert r.share_fitting == pytest.approx(1 - len(longer) / len(lengths))
    assert token_counts.context_limits(token_counts.length_histogram(documents([]), path)).count() == 0


def test_token_files_hold_the_library_s_ids_in_order(spark, documents, vocabularies, scratch_dir):
    from tokenizers import Tokenizer

    path = os.path.join(vocabularies, "word_bpe_49k.json")
    own = Tokenizer.from_file(path)
    token_files.write_token_files(documents(TEXTS), f"{scratch_dir}/tokens", path, end_id=2)
    rows = sorted(token_files.token_positions(spark, f"{scratch_dir}/tokens").collect(), key=lambda r: r.start)
    ids = {t: [*own.encode(t or "", add_special_tokens=False).ids, 2] for _, t in TEXTS}
    assert [r.doc_id for r in rows] == sorted(i for i, _ in TEXTS)
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in rows) == Counter((i, len(ids[t]), zlib.crc32(np.array(ids[t], "<u4").tobytes())) for i, t in TEXTS)
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:k]) for k in range(len(rows))]


def fewest_over(sizes: list[int], capacity: int) -> int:
    used, held = 1, 0
    for size in sizes:
        used, held = (used + 1, size) if held + size > capacity else (used, held + size)
    return used


def test_smallest_capacity_is_the_least_feasible_one(spark):
    for sizes in ([5, 1, 9, 3, 3, 8, 2], [1], [7, 7, 7], [1, 1, 1, 50]):
        got = spark.range(1).select(sharding.smallest_capacity(F.lit(sizes).cast("array<bigint>"), 3)).first()[0]
        assert got == min(c for c in range(max(sizes), sum(sizes) + 1) if fewest_over(sizes, c) <= 3)


def test_shards_keep_copies_together_and_number_their_rows(documents):
    rows = [(i, f"text {i % 90} " * (i % 90)) for i in range(300)] + [(None, None), (7, ""), (7, ""), (8, "ß")]
    got = sharding.shard_by_bytes(documents(rows), 6).collect()
    text = {i: t for i, t in rows}
    assert len(got) == len(rows)
    assert all(r.size == len((text[r.doc_id] or "").encode()) + 8 and r.text_crc32 == zlib.crc32((text[r.doc_id] or "").encode()) for r in got if r.doc_id not in (7, 8))
    assert len({(r.text_crc32, r.shard) for r in got}) == len({r.text_crc32 for r in got})
    totals = [sum(r.size for r in got if r.shard == s) for s in range(6)]
    assert max(totals) - min(totals) < 3 * max(r.size for r in got) * 4
    for shard in range(6):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.shard_by_bytes(documents([]), 6).count() == 0
