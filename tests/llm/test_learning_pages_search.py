"""Quality classifier, page extraction and search on small made-up input."""

import math
import random
import weakref
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from audiencekpi.llm import quality, search, wrappers
from audiencekpi.llm.decontamination import words_of


def test_reliable_voters_outweigh_an_unreliable_one():
    rng, patterns, truth = random.Random(1), Counter(), Counter()
    for _ in range(5000):
        bad = rng.random() < 0.3
        votes = "".join(str(int(bad if rng.random() < right else not bad)) for right in (0.95, 0.95, 0.9, 0.55))
        patterns[votes] += 1
        truth[votes, bad] += 1
    found = quality.estimate_reliability(patterns)
    wrong = sum(min(truth[v, True], truth[v, False]) if (truth[v, True] > truth[v, False]) == (p > 0.5) else max(truth[v, True], truth[v, False]) for v, p in found.items())
    assert wrong / 5000 < 0.03
    assert quality.estimate_reliability({}) == {}


def test_classifier_keeps_clean_and_rejects_bad_documents_it_has_no_label_for(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    judged = quality.judge(docs, labels.where("doc_id % 3 > 0")).join(labels.where("doc_id % 3 = 0"), "doc_id").collect()
    clean = [r.keep for r in judged if r.quality == 1 and r.toxic == 0]
    junk = [r.keep for r in judged if r.quality == 0]
    assert sum(clean) / len(clean) > 0.97 and sum(junk) / len(junk) < 0.15


def test_classifier_on_odd_tables(spark, documents):
    labels = spark.createDataFrame([(1, None, None), (1, 1, 0), (None, 0, 1)], "doc_id long, quality int, toxic int")
    rows = quality.judge(documents([(1, "a plain text"), (2, None), (3, ""), (None, "x"), (1, "a plain text")]), labels).collect()
    assert Counter((r.doc_id, r.keep) for r in rows) == {(1, True): 2, (2, False): 1, (3, False): 1, (None, True): 1}
    assert quality.judge(documents([])).count() == 0
    assert quality.drop_rejected(documents([(1, "fine words here"), (2, "")])).columns == ["doc_id", "text", "row_key"]


def made_up_page(i: int, article: str) -> str:
    return f"""<html><head><title>T{i}</title><style>p{{}}</style></head><body><header><h2>Site</h2></header><nav><ul><li><a href=/>Home {i}</a><li>About</ul></nav>
    <div class="cookie-notice">We use cookies {i}</div>{article}<aside>More {i}</aside><form><label>Mail</label></form><div id='comments'><p>First! {i}</p></div><footer>&copy; {i}</footer>"""


def test_main_text_is_the_article_alone(spark):
    pages = [(i, f"http://host.example/{i}", made_up_page(i, f"<article><h1>Title &amp; {i}</h1><p>One <b>bold\n</b> word {i}.<p>Two<br>lines<script>no()</script><ul><li>x<li>y</ul></article>")) for i in range(8)]
    pages += [(20, None, None), (21, "no url", ""), (22, "http://b.example", "<p>open <b"), (22, "http://b.example", "<p>a < b &lt;i&gt; &am")]
    got = wrappers.main_texts(spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, text string")).collect()
    assert len(got) == len(pages)
    texts = {(r.page_id, r.text) for r in got}
    assert {(i, f"Title & {i}\n\nOne bold word {i}.\n\nTwo lines\n\nx\n\ny") for i in range(8)} <= texts
    assert {(20, ""), (21, ""), (22, "a < b <i> &am")} <= texts


@pytest.mark.parametrize("page", [
    '<div class="content-sidebar-wrap">{}</div>',
    '<body class="page"><div class="has-sidebar">{}</div><div class="sidebar"><article>Teaser</article></div>',
    '<form id="search"><div class="sidebar">{}</div></form>',
    "<html><head><meta charset=utf-8><title>T</title><body>{}",
    "<html><head><link rel=icon href=x><div>{}</div>",
])
def test_an_article_is_found_whatever_stands_around_it(page):
    article = """<article><div class="entry-header"><h1>Headline</h1></div><div class=header>By A</div><a class="share" href=x><span>Share</span> this</a><p>Story
    <span class="ad">Buy</span> goes on.</p><div class="site-footer">End</div><div id="comments"><article>First!</article></div></article>"""
    assert wrappers.extract(wrappers.parse(page.format(article)), None) == "Headline\n\nBy A\n\nStory goes on."


@pytest.mark.parametrize("broadcast_bytes", [wrappers.BROADCAST_BYTES, 0])
def test_without_an_article_what_all_pages_of_a_host_say_is_template(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(wrappers, "BROADCAST_BYTES", broadcast_bytes)
    pages = [(i, f"http://plain.example/{i}", f"<body><div class=top>Welcome to our site</div><div class=text><p>Story {i}</p><p>Told {i * 7}</p></div><div class=end>All rights reserved</div></body>") for i in range(9)]
    got = wrappers.main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"Story {i}\n\nTold {i * 7}" for i in range(9)}
    assert wrappers.main_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def induced_texts(pages: list[str]) -> list[str]:
    """The pages' texts by a wrapper merged from all of them in two parts, as tasks do."""
    parts = []
    for some in (pages[::2], pages[1::2]):
        merged = wrappers.outline(wrappers.parse(some[0]))
        for page in some[1:]:
            merged = wrappers.merge(merged, wrappers.outline(wrappers.parse(page)))
        parts.append(wrappers._load(wrappers._dumped(merged)))
    wrapper = wrappers.merge(*parts)
    return [wrappers.extract(wrappers.parse(page), wrapper) for page in pages]


def test_copies_of_one_page_are_no_template():
    copy = "<body><h1>Headline</h1><div><p>First</p><p>Second</p></div><pre>Code</pre></body>"
    assert induced_texts([copy] * 7) == ["Headline\n\nFirst\n\nSecond\n\nCode"] * 7
    others = [f"<body><h1>Other {i}</h1><div><p>Text {i}</p></div></body>" for i in range(7)]
    assert induced_texts([copy] * 7 + others) == ["Headline\n\nFirst\n\nSecond\n\nCode"] * 7 + [f"Other {i}\n\nText {i}" for i in range(7)]


def test_each_of_several_neighbours_is_judged_by_itself():
    told = [[f"Part {k} of story {i}" for k in range(1 + i % 4)] for i in range(12)]
    pages = [f"<body><ul><li>Home<li>News<li>About</ul><div>{''.join(f'<p>{x}</p>' for x in story)}<p>Write to us</p></div><p>Imprint</p><p>Terms</p></body>" for story in told]
    assert induced_texts(pages) == ["\n\n".join(story) for story in told]


def test_what_every_article_of_a_host_says_apart_is_template():
    pages = [f"<body><article><h1>Title {i}</h1><div class=x1>Join 5,000 readers</div><p>Dear reader<div class=body>{'<p>More' * (i % 3)}<p>Story {i}<p>All rights reserved</div></article>" for i in range(9)]
    assert induced_texts(pages) == ["\n\n".join([f"Title {i}", "Dear reader", *["More"] * (i % 3), f"Story {i}", "All rights reserved"]) for i in range(9)]


def test_recurring_headings_and_steps_belong_to_the_article():
    pages = [f"<body><article class=recipe><h1 class=title>Dish {i}</h1><section class=parts><h2 class=sub>Ingredients</h2><ul><li>Salt<li>Herb {i}</ul></section><h2>Method</h2><p>Stir {i}.<p class=promo-x>Get our app</p></article>" for i in range(9)]
    assert induced_texts(pages) == [f"Dish {i}\n\nIngredients\n\nSalt\n\nHerb {i}\n\nMethod\n\nStir {i}." for i in range(9)]


def test_headline_before_the_article_belongs_to_it():
    pages = [f"<body><main><div>Our daily news</div><header><h1>Headline {i}</h1></header><p>Standfirst {i}</p><div class=text><article><p>Story {i}</article></div><p>Other {i}</p></main><p>End {i}</body>" for i in range(9)]
    assert induced_texts(pages) == [f"Headline {i}\n\nStandfirst {i}\n\nStory {i}" for i in range(9)]
    assert wrappers.extract(wrappers.parse("<main><h1>List</h1><article>A</article><article>B</article></main>"), None) == "A\n\nB"


@pytest.mark.parametrize("page,text", [
    ("""<article><img alt="6" tall"><p title='a > b' class="x">One</p> "two" </article>""", 'One\n\n"two"'),
    ("""<article><p>It's <a href=it's>fine</a> here</p><p data-x="</article>">Two</p></article>""", "It's fine here\n\nTwo"),
    ("""<article><p>One<img src="open>Two</p></article>""", "OneTwo"),
])
def test_quotes_count_only_as_values(page, text):
    assert wrappers.extract(wrappers.parse(page), None) == text


@pytest.mark.parametrize("shard", [8192, 64])
def test_search_equals_scoring_every_document(spark, documents, monkeypatch, shard):
    rng = random.Random(5)
    words = [f"w{int(rng.paretovariate(0.6)) % 3000}" for _ in range(5000)]
    rows = [(i, " ".join(rng.choices(words, k=rng.choice([5, 40, 90])))) for i in range(400)] + [(900, None), (901, ""), (902, "w1"), (None, "w1 w2")]
    monkeypatch.setattr(search, "SHARD_DOCUMENTS", shard)
    counts = {i: Counter(words_of((t or "").encode())) for i, t in rows if i is not None}
    n, mean = len(counts), sum(map(Counter.total, counts.values())) / len(counts)
    df = Counter(w for c in counts.values() for w in c)
    score = lambda q, d: sum(math.log(1 + (n - df[w] + 0.5) / (df[w] + 0.5)) * c * 2.2 / (c + 1.2 * (0.25 + 0.75 * d.total() / mean)) for w in q if (c := d[w]))
    got: dict = {}
    for r in search.top_k(documents(rows), documents([r for r in rows if r[0] is not None and r[0] % 20 == 0]), 10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.doc_id, pytest.approx(r.score, abs=1e-4)))
    for q in (i for i in counts if i % 20 == 0 and counts[i]):
        best = sorted(((-round(s, 6), d) for d, c in counts.items() if (s := score(counts[q], c)) > 0))[:10]
        assert [s for _, s in got[q]] == [-s for s, _ in best]
        assert got[q][0][0] == best[0][1]
    assert search.top_k(documents([]), documents([]), 3).count() == 0


def test_a_search_task_returns_k_hits_a_query_over_all_its_shards(monkeypatch):
    """Made-up texts in 16 shards: the number of rows does not follow the number of shards."""
    monkeypatch.setattr(search, "SHARD_DOCUMENTS", 8)
    texts = [f"common own{i} pair{i // 2}" for i in range(128)]
    shards = list(search._index(iter([pa.RecordBatch.from_pydict({"id": list(range(128)), "text": texts})]), pa.int64()))
    terms = np.array([xxhash.xxh64_intdigest(w) for q in (0, 77) for w in texts[q].split()], np.uint64).view(np.int64)
    queries = SimpleNamespace(value=([0, 77], np.array([0, 3, 6]), terms, np.array([0.1, 5.0, 4.0] * 2)))
    rows = [r for batch in search._search(iter(shards), queries, 3.0, 4, pa.int64()) for r in batch.to_pylist()]
    assert len(shards) == 16
    assert [(r["query_id"], r["doc_id"], r["score"]) for r in rows] == [(0, 0, 9.1), (0, 1, 4.1), (0, 2, 0.1), (0, 3, 0.1), (77, 77, 9.1), (77, 76, 4.1), (77, 0, 0.1), (77, 1, 0.1)]


def test_scores_are_exact_in_long_documents_and_copies_keep_their_order(documents, monkeypatch):
    monkeypatch.setattr(search, "SHARD_DOCUMENTS", 64)
    rng = random.Random(3)
    copied = [" ".join(rng.choices([f"c{i}" for i in range(40)], k=25)) for _ in range(12)]
    rows = [(i, copied[i % 12] if i % 300 < 60 or i % 29 == 0 else f"other{i} words{i % 7}") for i in range(1200)] + [(5000, "long " * 300_000), (5001, "long")]
    counts = {i: Counter(t.split()) for i, t in rows}
    n, mean = len(counts), sum(map(Counter.total, counts.values())) / len(counts)
    df = Counter(w for c in counts.values() for w in c)
    score = lambda q, d: sum(math.log(1 + (n - df[w] + 0.5) / (df[w] + 0.5)) * d[w] * 2.2 / (d[w] + 1.2 * (0.25 + 0.75 * d.total() / mean)) for w in q if w in d)
    got: dict = {}
    for r in search.top_k(documents(rows), documents([*rows[:12], rows[-1]]), 20).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.doc_id, r.score))
    for q in [*range(12), 5001]:
        best = sorted((-round(s, 6), d) for d, c in counts.items() if (s := score(counts[q], c)) > 0)[:20]
        assert got[q] == [(d, -s) for s, d in best]


def test_a_scorer_remembers_a_bounded_number_of_words(monkeypatch):
    monkeypatch.setattr(quality, "REMEMBERED_WORDS", 50)
    model = {t: ({quality.feature(b"telling", 1): 2.0}, -1.0) for t in quality.TARGETS}
    scorer = quality.Scorer(model)
    for n in range(100):
        text = b"telling common " + b" ".join(b"w%d" % (10 * n + i) for i in range(10))
        assert scorer.score(text) == quality.Scorer(model).score(text)
        assert len(scorer.plain) + len(scorer.older) <= 2 * (50 + 11)
    assert b"common" in scorer.plain


def test_a_search_task_holds_one_shard_at_a_time(monkeypatch):
    alive, most = weakref.WeakSet(), []

    class Watched(search.Shard):
        def __init__(self, *args, **options):
            alive.add(self)
            most.append(len(alive))
            super().__init__(*args, **options)

    monkeypatch.setattr(search, "Shard", Watched)
    monkeypatch.setattr(search, "SHARD_DOCUMENTS", 2)
    docs = pa.RecordBatch.from_pydict({"id": list(range(6)), "text": ["red fox", "red " * 300, "blue fox", "blue", "green fox red", "fox"]})
    shards = pa.Table.from_batches(search._index(iter([docs]), pa.int64())).combine_chunks().to_batches()
    terms = np.array([xxhash.xxh64_intdigest(b"fox")], np.uint64).view(np.int64)
    queries = SimpleNamespace(value=([7], np.array([0, 1]), terms, np.ones(1)))
    found = pa.Table.from_batches(search._search(iter(shards), queries, 50.0, 10, pa.int64())).to_pydict()
    assert sorted(found["doc_id"]) == [0, 2, 4, 5] and most == [1, 1, 1]
