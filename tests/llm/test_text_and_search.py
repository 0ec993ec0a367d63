"""Archives, page text, packing, sharding, quality, pieces and search on small, made-up inputs."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from mealframe.llm import queries
from mealframe.llm.main_text import main_text, with_main_text
from mealframe.llm.packing import pack_documents
from mealframe.llm.quality import fit_quality, with_quality
from mealframe.llm.sentence_pieces import decode, encode, read_pieces
from mealframe.llm.sharding import extendible_shards
from mealframe.llm.top_k import top_k
from mealframe.llm.warc import read_archives, write_archives


def test_archive_round_trip_with_revisits(spark, scratch_dir):
    # Payloads made up for the test; one holds what looks like another record.
    big, trap = "é" * 600, "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 40
    pages = [(1, "http://a", big), (2, "http://b\r\nX: y", big), (3, None, big), (4, "u", "small"), (5, "u", "small"),
             (6, "u", None), (7, "u", trap), (8, "u", trap)]
    path = f"{scratch_dir}/archives"
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path, records_per_archive=2)
    got = {r.page_id: r for r in read_archives(spark, path).collect()}
    assert len(got) == len(pages)
    for page, _, html in pages:
        payload = (html or "").encode()
        assert (got[page].payload_digest, got[page].payload_bytes) == (hashlib.sha1(payload).hexdigest(), len(payload))
        assert got[page].refers_to == {1: 3, 2: 3, 7: 8}.get(page)
        assert got[page].record_type == ("revisit" if page in (1, 2, 7) else "response")
        assert page in (1, 2, 7) or bytes(got[page].payload) == payload
    assert got[3].url is None


PAGE = """<html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header>Site</header>
<nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies, many, many cookies, for you.</div>
<div id="content"><div class="post"><h1>Head &amp; line</h1><p>First, a<b>b</b>&nbsp;c<br>d, e.<p>Second   one
<script>var x = "</p>";</script></p><ul><li>Item</ul><aside>Side</aside></div></div>
<section id="comments"><p>I like this, really, a lot, so much, more than all.</p></section>
<form><p>Name</p></form><footer>&copy; us</footer></body></html>"""


@pytest.mark.parametrize("html, text", [
    (PAGE, "Head & line First, ab c d, e. Second one Item"),
    (None, ""), ("", ""), ("plain  text", "plain text"), ("<p>unclosed <b>bold", "unclosed bold"),
    ("<body><article><p>Short.</p></article><div><p>" + "A long, long advert text. " * 9 + "</p></div>", "Short."),
    ("<nav>Menu</nav><footer>Foot</footer>", ""), ("<div>" * 3000 + "deep", "deep"),
])
def test_main_text(html, text):
    assert main_text(html) == text


LONG = "A paragraph of the text itself, long enough to be read."


@pytest.mark.parametrize("html", [
    f'<form id="aspnetForm"><nav>Menu</nav><article><p>{LONG}</p></article><input></form>',
    f'<form id="form1"><div><p>{LONG}</p></div><button>Send</button></form><footer>Foot</footer>',
    f'<div class="content with-sidebar"><p>{LONG}</p></div><div class="sidebar"><p>Other texts of this site</p></div>',
    f'<form><div class="has-header"><p>{LONG}</p></div><div class="comments"><p>{LONG * 5}</p></div></form>',
])
def test_frames_around_the_main_text_are_not_dropped(html):
    assert main_text(html) == LONG


@pytest.mark.parametrize("part, text", [
    ('<h2 class="section-header">Costs</h2>', "Costs "), ('<div class="entry-header"><h1>Title</h1></div>', "Title "),
    ('<p>A <span class="social">social</span> matter</p>', "A social matter "),
    ('<p id="share-prices">Shares fell.</p>', "Shares fell. "),
    ('<section id="related-work"><h2>Related work</h2><p>Others did so.</p></section>', "Related work Others did so. "),
    ('<p class="share"><a href="x">Share this</a></p>', ""), ('<p class="notice">We use cookies.</p>', ""),
    ('<p class="ad">Buy this, now.</p>', ""), ('<div id="comments"><p>I like this.</p></div>', ""),
    ('<div class="related"><p>Another text of ours</p></div>', ""),
])
def test_marked_elements_inside_an_article(part, text):
    assert main_text(f"<article>{part}<p>{LONG}</p></article>") == text + LONG


def test_a_form_of_labels_has_no_main_text():
    assert main_text("<form><p>Name</p><p>Password</p></form>") == ""


def test_main_text_keeps_other_columns(spark):
    pages = spark.createDataFrame([(1, "old", "<p>new</p>")], "id int, text string, html string")
    assert [tuple(r) for r in with_main_text(pages).collect()] == [(1, "<p>new</p>", "new")]


def test_packing_holds_every_text_and_no_conflict(spark):
    texts = ["é" * n for n in (0, 1, 5, 17, 40, 40, 99)] + ["ab" * n for n in range(30)] + [None]
    rows = [(i, t, f"s{i % 3}" if i % 4 else None, 0) for i, t in enumerate(texts)]
    got = pack_documents(spark.createDataFrame(rows, "doc_id int, text string, source string, start int"),
                         capacity=32).collect()
    whole, bins = defaultdict(str), defaultdict(list)
    for r in sorted(got, key=lambda r: (r.doc_id, r.start)):
        whole[r.doc_id] += r.text
        bins[r.sequence].append(r)
    assert whole == {i: t or "" for i, t, *_ in rows}
    for held in bins.values():
        held.sort(key=lambda r: (r.offset, r.n_bytes))
        assert [r.offset for r in held] == [sum(x.n_bytes for x in held[:i]) for i in range(len(held))]
        assert sum(r.n_bytes for r in held) <= 32
        sources = Counter(rows[r.doc_id][2] for r in held if rows[r.doc_id][2])
        assert not sources or max(sources.values()) == 1


def test_near_copies_of_different_sources_are_packed_apart(spark, scratch_dir):
    words = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join([*words, f"end{i}"]), f"s{i}") for i in range(6)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(
        f"{scratch_dir}/documents.parquet")
    got = queries.packed_sequences(spark, scratch_dir).collect()
    assert len(got) == len({r.sequence for r in got}) == 6


def test_shards_fit_their_limit(spark):
    rows = [(i, 10 + i % 90) for i in range(2000)] + [(5000, 4000)] + [(6000, 400)] * 7 + [(7000, None)]
    got = extendible_shards(spark.createDataFrame(rows, "id int, size int"), "id", F.col("size"), 1000).collect()
    assert Counter((r.id, r.n_bytes) for r in got) == Counter((i, n or 0) for i, n in rows)
    held = defaultdict(list)
    for r in got:
        held[r.shard, r.page].append(r)
    for shard in held.values():
        total = sum(r.n_bytes for r in shard)
        assert {r.shard_bytes for r in shard} == {total} and (total <= 1000 or len(shard) == 1)
    assert len(held) < 4 * sum(n or 0 for _, n in rows) / 1000


def test_quality_on_held_out_documents(spark, sf_dir):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf_dir}/labels.parquet").collect()}
    rows = queries.document_quality(spark, sf_dir).collect()
    assert len(rows) == spark.read.parquet(f"{sf_dir}/documents.parquet").count()
    held = [(r.score, labels[r.doc_id]) for r in rows if r.held_out and r.doc_id in labels]
    good, poor = [s for s, q in held if q], [s for s, q in held if not q]
    assert np.mean([a > b for a in good for b in poor]) > 0.95
    assert np.mean([s >= 0.3 for s in good]) > 0.97
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)


def test_quality_without_labels(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "some text", "y")], "id int, text string, score string")
    model = fit_quality(docs.select("id", F.lit(None).alias("label")), docs, "id", "text", "label")
    assert {(r.id, r.score) for r in with_quality(docs, "text", model).collect()} == {(1, 0.5), (2, 0.5)}


def test_pieces_round_trip(spark):
    pieces = read_pieces(spark, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = [None, "", " ", "Hello world", "a  b\n\n☃𝄞 x ", "pneumonoultramicroscopic " * 3]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    coded = encode(docs, pieces)
    names = {r.id: r.piece for r in pieces.collect()}
    assert [names[i] for i in coded.where("doc_id = 3").first().ids] == ["▁Hello", "▁world"]
    assert {r.doc_id: r.text for r in decode(coded, pieces).collect()} == {i: t or "" for i, t in enumerate(texts)}


def test_pieces_are_those_of_the_library(spark, sf_dir):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").limit(300)
    odd = [(-1, "Ntaton  b   c"), (-2, "   lead"), (-3, "\u2603\U0001d11e\n\tx "), (-4, "ab" * 3000), (-5, " ")]
    docs = docs.union(spark.createDataFrame(odd, "doc_id long, text string"))
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    want = {r.doc_id: library.encode(r.text or "") for r in docs.collect()}
    assert {r.doc_id: r.ids for r in encode(docs, read_pieces(spark, file)).collect()} == want


def test_weighed_pieces_take_the_best_path(spark):
    rows = [("▁", -2.5, None), ("a", -2.5, None), ("b", -2.5, None), ("▁a", -1.5, None), ("ab", -0.5, None)]
    pieces = spark.createDataFrame([(p, i, s, b) for i, (p, s, b) in enumerate(rows)],
                                   "piece string, id int, score double, byte string")
    docs = spark.createDataFrame([(1, "ab a")], "doc_id int, text string")
    assert encode(docs, pieces).first().ids == [0, 4, 3]


def test_top_k_matches_all_products(spark):
    draw = np.random.default_rng(1)
    rows = [(i, [float(x) for x in draw.normal(0, 0.2, 8)]) for i in range(700)]
    rows += [(1000 + i, rows[i][1]) for i in range(40)] + [(2000, None), (2100, [1.0, None]), (2200, [float("nan")] * 8)]
    exact = {i: np.floor(1024 * np.array(v)).astype(int) for i, v in rows if i < 2000}
    want = set()
    for i in (i for i in exact if i % 100 == 0):
        best = sorted((-int(exact[i] @ v), j) for j, v in exact.items() if j != i)[:10]
        want |= {(i, n, j, -s) for n, (s, j) in enumerate(best, 1)}
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert {tuple(r) for r in top_k(vectors, F.col("vec_id") % 100 == 0, shard_rows=150).collect()} == want


def test_a_repeated_query_is_asked_once(spark):
    rows = [(i, [float(i % 7), 1.0]) for i in range(30)]
    once, twice = (spark.createDataFrame(rows + more, "vec_id long, embedding array<double>") for more in ([], rows[:1]))
    find = lambda vectors: sorted(top_k(vectors, F.col("vec_id") == 0, shard_rows=7).collect())
    assert len(find(once)) == 10 and find(twice) == find(once)


def test_top_k_of_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert top_k(empty, F.col("vec_id") == 0).collect() == []


def test_archived_pages_that_share_an_id_keep_their_payloads(spark, tmp_path):
    copied, own = "c" * 1500, "o" * 1500
    pages = spark.createDataFrame([(1, "u", copied), (1, "u", own), (2, "v", copied)], "page_id long, url string, html string")
    write_archives(pages, str(tmp_path / "archives"))
    got = {(r.page_id, r.record_type, r.refers_to, bytes(r.payload or b"").decode())
           for r in read_archives(spark, str(tmp_path / "archives")).collect()}
    assert got == {(1, "revisit", 2, ""), (1, "response", None, own), (2, "response", None, copied)}
