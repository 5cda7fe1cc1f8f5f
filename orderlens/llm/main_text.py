"""Extracting the main text of web pages by deducing the template of each host.

The tokens of a page are its block elements and its blocks of text, each at its place in the
page. Tokens that occur equally often on every page of a host share an occurrence vector and
form an equivalence class. Classes on nearly all pages nest into the host's template, as
far as their tokens keep their order. The text between the template's tokens, in its slots, is
what the pages say themselves; slots in menus, headers, adverts and the like are left out.
Spark counts the tokens by host, so the pages of a host never meet in one task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.html_blocks import blocks
from orderlens.llm.stored import stored
from orderlens.llm.url_rules import host_and_path

# Elements that never hold main text, by tag or by a class, id or role name.
ASIDE_TAGS = frozenset("head title nav header footer aside form menu dialog button".split())
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies disqus footer header "
    "menu masthead modal nav navbar navigation newsletter notice popup promo related share sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split())
# Elements that hold the article itself, whatever they are named.
WHOLES = frozenset("html body main article".split())
# A header or form around one of these is no aside, but holds the article or the whole page.
HELD = {"header": frozenset(["article", "main"]), "form": frozenset("article main nav header footer h1".split())}
# The share of a host's different pages that a template class stands on; a few pages may lack it.
SUPPORT = 0.9


@lru_cache(100_000)
def _is_aside(element: str) -> bool:
    tag, *names = element.split(".")
    return tag in ASIDE_TAGS or tag not in WHOLES and not ASIDE_NAMES.isdisjoint(names)


def _tag(element: str) -> str:
    return element.partition(".")[0]


def _key(around: int, token: str) -> int:
    named = around.to_bytes(8, "big", signed=True) + token.encode("utf-8", "replace")
    return int.from_bytes(blake2b(named, digest_size=8).digest(), "big", signed=True)


_element_key = lru_cache(100_000)(_key)


def _holders(tokens: list[tuple[int, str | None, str | None]]) -> set[int]:
    """The numbers of the headers and forms that hold the article or the whole page."""
    found, opened = set(), []
    for at, (depth, element, _) in enumerate(tokens):
        if element:
            while opened and opened[-1][0] >= depth:
                opened.pop()
            tag = _tag(element)
            found.update(n for _, n, held in opened if tag in held)
            opened = [x for x in opened if x[1] not in found]
            if tag in HELD:
                opened.append((depth, at, HELD[tag]))
    return found


def page_tokens(page: str) -> Iterator[tuple[int, str | None]]:
    """(key, text) of every token in page order; the text is null for elements and inside asides.

    The key names the token and the elements around it.
    """
    tokens = list(blocks(page))
    holders = _holders(tokens)
    around = [(0, False, False)]  # of each open element: its key, whether it is an aside, or in an article
    for at, (depth, element, text) in enumerate(tokens):
        del around[depth + 1:]
        key, aside, inside = around[-1]
        if element:
            tag = _tag(element)
            own = at not in holders and not (inside and tag == "header") and _is_aside(element)
            around.append((_element_key(key, element), aside or own, inside or tag in ("article", "main")))
            yield around[-1][0], None
        else:
            yield _key(key, "\0" + text), None if aside else text


def token_places(keys: list[int], classes: list[list[int]]) -> set[tuple[int, int]]:
    """(key, place) of a page's template tokens: the place is the template token that each follows.

    ``classes`` come outermost first. A class stays open while tokens of inner classes follow, so
    a token follows the last one of its own class or of the class around it, whatever optional
    parts stand between.
    """
    ranks = {key: rank for rank, members in enumerate(classes) for key in members}
    opened, places = [(-1, 0)], set()
    for key in keys:
        if (rank := ranks.get(key)) is not None:
            while opened[-1][0] > rank:
                opened.pop()
            places.add((key, opened[-1][1]))
            if opened[-1][0] == rank:
                opened.pop()
            opened.append((rank, key))
    return places


def steady_tokens(tokens: list[dict]) -> list[int]:
    """The keys of the tokens that keep their place, as do those of their class that they follow.

    So all tokens of a part that stands elsewhere on every page drop out, not only its first.
    """
    known, steady = {t["key"]: t for t in tokens}, {}
    for key in known:
        chain = []
        while key not in steady:
            token = known[key]
            steady[key] = token["placed"]
            chain.append(key)
            before = known.get(token["place"])
            if token["placed"] and before and before["vector"] == token["vector"]:
                key = before["key"]
        steady.update(dict.fromkeys(chain, steady[key]))
    return [key for key, kept in steady.items() if kept]


def _tokens():
    @F.arrow_udf("array<struct<key: bigint, nth: int>>")
    def tokens(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("key", pa.int64()), ("nth", pa.int32())]))
        for batch in pages:
            out = []
            for page in batch:
                seen = Counter()
                out.append([])
                for key, _ in page_tokens(page.as_py() or ""):
                    seen[key] += 1
                    out[-1].append({"key": key, "nth": seen[key]})
            yield pa.array(out, kind)
    return tokens


def _places():
    @F.arrow_udf("array<struct<key: bigint, place: bigint>>")
    def places(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("key", pa.int64()), ("place", pa.int64())]))
        for batch in batches:
            yield pa.array([[{"key": k, "place": p} for k, p in token_places(keys.as_py(), classes.as_py())]
                            for keys, classes in zip(*batch)], kind)
    return places


def _steady():
    @F.arrow_udf("array<bigint>")
    def steady(hosts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in hosts:
            yield pa.array([steady_tokens(tokens.as_py()) for tokens in batch], pa.list_(pa.int64()))
    return steady


def host_templates(pages: DataFrame, host: str, html: str, least_pages: int = 10) -> DataFrame:
    """(host, fixed): the keys of the tokens in each host's template.

    A class belongs to the template if it stands on SUPPORT of the host's different pages, and a
    token of it if it has the same place on most of those. Hosts with fewer than ``least_pages``
    different pages have no template, as a passage that a few articles share would look like
    one. Equal pages count once, and empty ones do not count.
    """
    parsed = pages.where(F.col(html).rlike(r"\S")).select(
        F.col(host).alias("host"), F.xxhash64(html).alias("page"), _tokens()(html).alias("tokens"))
    parsed = stored(parsed.dropDuplicates(["host", "page"]), "page-tokens")
    sizes = parsed.groupBy("host").agg(F.count(F.lit(1)).alias("all_pages")).where(F.col("all_pages") >= least_pages)
    # The hashes of page and number, of all times that a token occurs, stand for its occurrence vector.
    vectors = parsed.select("host", "page", F.explode("tokens").alias("t")).groupBy("host", "t.key").agg(
        F.count_if(F.col("t.nth") == 1).alias("pages"), F.bit_xor(F.xxhash64("page", "t.nth")).alias("vector"))
    # Few tokens stand on that many pages, so the join is spared the rest.
    frequent = stored(vectors.where(F.col("pages") >= least_pages * SUPPORT).join(sizes, "host")
                      .where(F.col("pages") >= F.col("all_pages") * SUPPORT), "template-tokens")
    classes = frequent.groupBy("host", "pages", "vector").agg(F.collect_list("key").alias("members"))
    nested = classes.groupBy("host").agg(F.sort_array(F.collect_list(
        F.struct("pages", F.size("members").alias("size"), "vector", "members")), asc=False).alias("classes"))
    places = (parsed.join(nested, "host")
              .select("host", F.explode(_places()("tokens.key", "classes.members")).alias("t"))
              .groupBy("host", "t.key", "t.place").agg(F.count(F.lit(1)).alias("times"))
              .groupBy("host", "key").agg(F.max("times").alias("times"), F.max_by("place", F.struct("times", "place")).alias("place")))
    token = F.struct("key", "vector", "place", (F.col("times") * 2 > F.col("pages")).alias("placed"))
    return (frequent.join(places, ["host", "key"]).groupBy("host").agg(F.collect_list(token).alias("tokens"))
            .select("host", _steady()("tokens").alias("fixed")))


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the main text of each whole page in column ``into``; empty if there is none.

    Blocks of text follow each other in page order, two line feeds apart, without the host's
    template texts, menus, headers, footers, sidebars, notices, adverts, forms, scripts and
    comments. A null page is empty. Pages without a host share one template. A column named ``into`` is replaced.
    """
    hosted = pages.withColumn("host_", host_and_path(url)[0])
    templates = stored(host_templates(hosted, "host_", html), "templates").withColumnRenamed("host", "host_")

    @F.arrow_udf("string")
    def extracted(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([_main_text(p.as_py() or "", set(f.as_py() or ())) for p, f in zip(*batch)], pa.string())

    return hosted.join(templates, "host_", "left").withColumn(into, extracted(html, "fixed")).drop("host_", "fixed")


def _main_text(page: str, fixed: set[int]) -> str:
    return "\n\n".join(text for key, text in page_tokens(page) if text is not None and key not in fixed)
