"""Each stage of the corpus pipeline, and all of them, on a small made-up corpus with odd rows."""

import random
from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row_key string, size string, failed array<string>"


def prose(seed: int, words: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randint(3, 9))) for _ in range(words))


PASSAGE, EXAM = prose(1000, 60), prose(2000, 14)
ROWS = [(i, prose(i)) for i in range(40)]
ROWS += [(100, prose(7)), (101, prose(7)), (7, prose(7))]  # copies, one of them with the same id
ROWS += [(110, f"{prose(50)} {PASSAGE} {prose(51)}"), (111, f"{prose(52)} {PASSAGE}")]  # a passage that occurs again
ROWS += [(120, f"{prose(60)} {EXAM} {prose(61)}"), (130, None), (131, ""), (132, " \n "), (None, prose(70)), (133, "x" * 3000 + " " + prose(71)), (134, " ".join(prose(80 + i) for i in range(60)))]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, None if i == 3 else "en", None, None if t is None else len(t), "x", None, ["y"]) for i, t in ROWS]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(0, 1, 0), (1, 1, 0), (130, 0, None), (None, 1, 1), (2, None, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("a", EXAM), (None, None), ("b", "")], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, spark.read.schema(SCHEMA).parquet(f"{folder}/documents.parquet")


def texts(df):
    return Counter((r.doc_id, r.text) for r in df.collect())


def test_every_stage_takes_an_empty_table_and_keeps_the_columns(spark, corpus):
    folder, docs = corpus
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), folder).count() == 0, name
        assert stage(spark, docs, folder).columns == docs.columns, name
    assert corpus_pipeline.STAGES[-1][1](spark, docs.limit(0), folder).count() == 0


def test_quality_filter_drops_textless_rows_and_keeps_prose(spark, corpus):
    folder, docs = corpus
    kept = texts(corpus_pipeline.filter_quality(spark, docs, folder))
    assert not kept - texts(docs)
    assert {(130, None), (131, ""), (132, " \n ")}.isdisjoint(kept)
    assert sum(kept[i, t] for i, t in ROWS[:40]) >= 38


def test_one_document_of_each_group_of_copies_stays(spark, corpus):
    folder, docs = corpus
    kept = texts(corpus_pipeline.drop_near_duplicates(spark, docs, folder))
    assert [i for i, t in kept.elements() if t == prose(7)] == [7]
    assert [i for i, t in kept.elements() if not (t or "").strip()] == [130]  # texts without words are one group
    assert all(kept[row] == 1 for row in ROWS[:40])


def test_repeated_passages_go_and_the_rest_stays(spark, corpus):
    folder, docs = corpus
    some = docs.where("doc_id is null or doc_id not in (100, 101) and text is not null").dropDuplicates(["doc_id"])
    rows = {r.doc_id: r for r in corpus_pipeline.cut_repeated_passages(spark, some, folder).collect()}
    assert len(rows) == some.count()
    assert (rows[110].text, rows[111].text) == (f"{prose(50)} {prose(51)}", prose(52))
    assert all(r.n_chars == len(r.text) for r in rows.values() if r.text)
    assert rows[5].text == prose(5) and rows[None].text == prose(70)


def test_documents_with_benchmark_passages_go(spark, corpus):
    folder, docs = corpus
    assert texts(docs) - texts(corpus_pipeline.drop_benchmark_passages(spark, docs, folder)) == Counter([ROWS[45]])


def test_tokens_decode_to_the_texts(spark, corpus):
    folder, docs = corpus
    some = docs.where("doc_id is null or doc_id not in (133, 134)")
    rows = corpus_pipeline.tokenise(spark, some, folder).collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((i, t or "") for (i, t), n in texts(some).items() for _ in range(n))
    assert all(r.n_tokens == len(r.ids) and (r.n_tokens > 0) == bool(r.text) for r in rows)


def test_the_whole_pipeline_applies_every_decision(spark, corpus):
    folder, _ = corpus
    found = {r.doc_id: r.text for r in corpus_pipeline.run(spark, folder).collect()}
    assert {100, 101, 120, 130, 131, 132}.isdisjoint(found) and found[7] == prose(7)
    assert PASSAGE not in found.get(110, "") + found.get(111, "")
    assert len(set(range(40)) & set(found)) >= 38
