"""URL rules, archive records, main texts, shards and embeddings."""

import gzip
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.llm.jobs import URL_RULES
from orderlens.llm.main_text import extract_main_text, page_tokens, token_places
from orderlens.llm.near_vectors import QUERY_ROWS, SHARD_ROWS, _query_blocks, _shards, _true_links, link_vectors
from orderlens.llm.shard_tree import balanced_tree, grown, number_within, place
from orderlens.llm.url_rules import judge_urls
from orderlens.llm.warc import derive_records, derived_records, write_records


def test_longest_rule_decides(spark):
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    expected = {
        None: ("", "", None, "allow"), "no address": ("", "", None, "allow"), "http://EXAMPLE.com": ("example.com", "", None, "allow"),
        "http://a.Example.com/en/x?q#f": ("a.example.com", "/en/x", "example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "https://x.net/es/1#top": ("x.net", "/es/1", "net/es/", "block"), "https://x.net/en/": ("x.net", "/en/", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "clash") for u in [*expected, "https://x.net/en/"]], "url string, rule string")
    got = judge_urls(pages, rules).collect()
    assert len(got) == len(expected) + 1
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in got} == expected
    assert {r.verdict for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_derived_records_refer_to_their_source(spark, tmp_path):
    body = "<html><p>Caf&eacute;  au\nlait<script>x()</script></html>".encode()
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nX-Odd: 1\r\n\r\n" + body
    head = f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:a>\r\nWARC-Target-URI: http://a/\r\nContent-Length: {len(http)}\r\n\r\n"
    records = [head.encode() + http + b"\r\n\r\n", b"WARC/1.0\r\nWARC-Type: request\r\n\r\n", b"", None]
    got = derive_records(spark.createDataFrame([(i, r) for i, r in enumerate(records)], "page_id long, record binary"))
    rows = {r.record_type: r for r in got.collect()}
    assert set(rows) == {"metadata", "conversion"} and got.count() == 2
    assert rows["conversion"].block == "Café au lait" and "source-header: X-Odd: 1" in rows["metadata"].block
    for r in rows.values():
        assert r.refers_to == "<urn:a>" and r.source_digest == f"sha256:{sha256(body).hexdigest()}"
        assert f"Content-Length: {len(r.block.encode())}" in r.header and "WARC-Refers-To: <urn:a>" in r.header
    write_records(got.coalesce(1), f"{tmp_path}/warc")
    text = spark.read.text(f"{tmp_path}/warc", wholetext=True).first()[0]
    assert text == "".join(f"{r.header}\r\n\r\n{r.block}\r\n\r\n" for r in got.coalesce(1).collect())


def _chunks(body, size=7):
    parts = [body[i:i + size] for i in range(0, len(body), size)]
    return b"".join(b"%x;note=1\r\n%s\r\n" % (len(part), part) for part in [*parts, b""])


@pytest.mark.parametrize("headers, pack", [
    ("Content-Encoding: gzip", gzip.compress), ("Content-Encoding: x-gzip", lambda b: gzip.compress(b[:9]) + gzip.compress(b[9:])),
    ("Content-Encoding: deflate", zlib.compress), ("Content-Encoding: deflate", lambda b: zlib.compress(b)[2:-4]),
    ("Transfer-Encoding: chunked", _chunks), ("Transfer-Encoding: chunked\r\nContent-Encoding: gzip", lambda b: _chunks(gzip.compress(b))),
    ("Transfer-Encoding: chunked\r\nContent-Encoding: gzip, br", bytes),  # stored decoded under the old headers
])
def test_encoded_bodies_become_plain_text(headers, pack):
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n{headers}\r\n\r\n".encode() + pack("<p>Café<p>au lait".encode())
    record = b"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(http), http)
    assert [r["block"] for r in derived_records(record)][1] == "Café\nau lait"


def test_main_text_without_the_template(spark):
    page = ("<html><body><nav><ul><li>Home</ul></nav><div class='ad'>Buy!</div><div class=main><h1>Title {0}</h1>"
            "<p>First &amp; <b>only</b>\n {0}.<br>More<p>Second text of page {0}.</p><p>Read our terms.</p></div><footer>(c)</footer>")
    pages = [(i, f"http://a.com/{i}", page.format(i), "clash") for i in range(12)]
    pages += [(20, "http://b.org/", "<p>alone", "x"), (21, None, None, "x"), (22, "http://b.org/", "", "x")]
    got = {r.page_id: r.text for r in extract_main_text(
        spark.createDataFrame(pages, "page_id long, url string, html string, text string")).collect()}
    assert got[3] == "Title 3\n\nFirst & only 3. More\n\nSecond text of page 3."
    assert (got[20], got[21], got[22]) == ("alone", "", "")


def _texts(spark, pages):
    rows = [(i, f"http://a.com/{i}", page) for i, page in enumerate(pages)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(got, key=lambda r: r.page_id)]


def test_names_of_the_whole_page_hide_no_text(spark):
    page = "<body class='no-sidebar header'><article class='post related'><p class=ad-hoc>Text<div class='x ad'>Buy!</div></article>"
    assert _texts(spark, [page]) == ["Text"]


def test_heading_and_lead_beside_a_long_body_stay(spark):
    page = "<article><h1>Title {0}</h1><div class=lead>Lead {0}</div><div class=body><p>" + "Long text. " * 50 + "{0}</div></article>"
    assert all(t.startswith(f"Title {i}\n\nLead {i}\n\nLong") for i, t in enumerate(_texts(spark, map(page.format, range(12)))))


def test_template_survives_pages_that_lack_it(spark):
    pages = [f"<div class=top>Our shop</div><p>Text {i}</p><div>Call us</div>" for i in range(20)]
    pages += ["", "", "", "<p>Text 23</p><div>Call us</div>"]
    assert _texts(spark, pages) == [*[f"Text {i}" for i in range(20)], "", "", "", "Text 23"]


@pytest.mark.parametrize("page, text", [
    ("<html><head><title>T</title><body><p>One", "One"), ("<head><title>T</title><p>One", "One"), ("<head><title>T</title>One <b>two", "One two"),
    ("<body><form id=f><nav>Menu</nav><article><h1>One</h1></article></form>", "One"), ("<p>One</p><form><p>Name</form>", "One"),
    ("<header>Shop</header><article><header><h1>One</h1></header>Two<footer>By A</footer></article>", "One\n\nTwo"),
    ("<article><p class=\"x>One</p><p>Two</p></article>", "One\n\nTwo"), ("<p>One</p><a href='x", "One"),
    ("<div>" * 20_000 + "One", "One"), ("<p>One</p><div class=comments><article>Nice!</article></div>", "One"),
])
def test_odd_markup_keeps_the_article(page, text):
    assert "\n\n".join(t for _, t in page_tokens(page) if t is not None) == text


def test_menus_without_telling_names_are_template(spark):
    page = ("<div class=a1><div>Home</div><div>Shop</div><div>Help</div></div>{1}<div class=b2><h1>Title {0}</h1>{2}<p>Share</p></div>"
            "<div class=c3><div>Share</div><div>Terms</div></div>")
    sale = "<div class=d4>Sale today</div>"
    pages = [page.format(i, sale if i else "", f"<p>Text {i}</p>" * (i % 4)) for i in range(16)]
    assert _texts(spark, pages) == ["\n\n".join([f"Title {i}", *[f"Text {i}"] * (i % 4)]) for i in range(16)]


def test_tokens_without_a_fixed_place_are_no_template(spark):
    """A saying that every page quotes somewhere else belongs to the articles."""
    parts = [f"<h{n}>Part {n} of {{0}}</h{n}>" for n in range(1, 7)]
    pages = ["<div>Shop</div>" + "".join([*parts[:i % 6], "<div class=q>Know thyself</div>", *parts[i % 6:]]).format(i) for i in range(12)]
    assert all("Know thyself" in t and "Shop" not in t for t in _texts(spark, pages))


def test_template_tokens_follow_their_own_or_an_outer_class():
    classes = [[1, 2, 3], [10, 11], [20]]
    assert token_places([1, 10, 20, 11, 2, 99, 20, 3], classes) == {(1, 0), (10, 1), (20, 10), (11, 10), (2, 1), (20, 2), (3, 2)}


def test_one_more_shard_takes_rows_only_into_itself(spark):
    tree = balanced_tree(24)
    rows = spark.range(20_000).select("id", place("id", tree).alias("shard"), place("id", grown(tree)).alias("later"))
    counts = Counter(r.shard for r in rows.collect())
    assert set(counts) == set(range(24)) and max(counts.values()) < 1.25 * min(counts.values())
    moved = rows.where("shard != later").select("later").collect()
    assert {r.later for r in moved} == {24} and 600 < len(moved) < 1000
    repeated = rows.select("shard", F.when(F.col("id") % 3 > 0, F.col("id")).alias("id"))
    for shard in number_within(repeated, "shard", ["id"], rows_per_part=500).groupBy("shard").agg(F.sort_array(F.collect_list("slot"))).collect():
        assert shard[1] == list(range(len(shard[1])))


@pytest.mark.parametrize("copies", [1, 2])
def test_vector_links_equal_all_pairs(spark, copies):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 16))
    vectors = np.repeat(centres, 10, 0) + rng.normal(scale=0.08, size=(300, 16))
    vectors = np.concatenate([vectors] * copies)
    labels = np.arange(len(vectors)) // 10 % 3
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0]]
    rows = [(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(vectors, labels))]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, vectors[0].tolist(), None)]
    got = {r.vec_id: r for r in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert len(got) == len(rows) and all(got[i].n_links == 0 and got[i].kept for i in [*range(1000, 1005), 2000])
    assert [got[i].n_links for i in range(len(vectors))] == (linked.sum(1) - 1).tolist()
    lowest = np.arange(len(vectors))
    for _ in vectors:  # the smallest number spreads along the links
        lowest = np.where(linked, lowest, len(vectors)).min(1)
    assert [got[i].component_id for i in range(len(vectors))] == lowest.tolist()


def test_one_pair_of_links_among_thousands_is_audited(spark):
    vectors = np.random.default_rng(4).normal(size=(4000, 32))
    vectors[1234] = vectors[77] + 0.01
    rows = [(i, 0, v, 1) for i, v in enumerate(vectors.tolist())] + [(5000, 0, [1.0, 2.0], 1)]
    found = _true_links(spark.createDataFrame(rows, "key long, label int, v array<double>, copies long"), 0.98)
    assert {r.key: r.true_links for r in found.where("true_links > 0").collect()} == {77: 1, 1234: 1}


def test_links_are_found_across_the_shards_of_a_large_label(spark):
    rng = np.random.default_rng(2)
    first, turn = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in rng.normal(size=(2, 10_000, 64)))
    turn -= (turn * first).sum(1, keepdims=True) * first
    second = 0.985 * first + (1 - 0.985 ** 2) ** 0.5 * turn / np.linalg.norm(turn, axis=1, keepdims=True)
    rows = [(i, v, 0) for i, v in enumerate(np.concatenate([first, second]).tolist())]
    got = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).agg(F.sum("n_links"), F.min("audited_recall")).first()
    assert 0.98 * 20_000 < got[0] <= 20_000 and got[1] >= 0.95


def test_alike_vectors_meet_in_bounded_blocks(spark):
    rng = np.random.default_rng(3)
    alike = np.eye(16)[0] + rng.normal(scale=0.05, size=(9000, 16))
    rows = [(i, 0, v, 1) for i, v in enumerate([*alike.tolist(), *np.outer(range(1, 3001), alike[0]).tolist()])]
    shards = _shards(spark.createDataFrame(rows, "key long, label int, v array<double>, copies long"), 2.0, 0.98)
    blocks = _query_blocks(shards).groupBy("shard", "block").agg(
        F.count_if("member").alias("members"), F.count_if("asks").alias("asking")).agg(F.max("members"), F.max("asking")).first()
    assert blocks[0] <= SHARD_ROWS and blocks[1] < 1.2 * QUERY_ROWS
    assert shards.where("home").count() == shards.where("home").select("key").distinct().count() == len(rows)
