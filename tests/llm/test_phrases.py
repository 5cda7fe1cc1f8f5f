"""Phrases against counts of every word sequence in plain Python, and the packed counters."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from orderlens.llm import counting_filter as cf
from orderlens.llm.phrases import mine_phrases

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def expected_phrases(rows, min_count, top):
    """Every phrase of (lang, text) rows by definition."""
    counts, words_of, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            words_of[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    for lang, f in counts.items():
        candidates = {p for p, a in f.items() if len(p) > 1 and a >= min_count}
        absorbed = {p[i:i + size] for p in candidates for size in range(2, len(p)) for i in range(len(p) - size + 1)
                    if 100 * f[p] >= 80 * f[p[i:i + size]]}
        ranked = []
        for p in candidates - absorbed:
            score, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, words_of[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize(("min_count", "top"), [(2, 2000), (3, 4), (30, 2000)])
def test_phrases_equal_a_plain_count(spark, min_count, top):
    # Invented texts: nested phrases, ties, odd white space, other scripts and a very long text.
    texts = [("en", "New York City is big. New York City, New York!"), ("en", "in New\tYork  City is a\x0bpark"), ("en", None),
             ("en", ""), ("en", " .,; \n "), (None, "a a a a a a"), (None, "a a a"), ("und", "a a"), ("fr", "É é É é. É é"),
             ("fr", "b\x00c d\xa0e b\x00c d\xa0e"), ("en", "is big is big " * 3000), ("en", "one two. one two"), ("en", "one two. one two")]
    docs = spark.createDataFrame(texts, "lang string, text string").withColumns({"word": F.lit("x"), "count": F.lit(7), "id": F.lit(1)})
    got = mine_phrases(docs, min_count=min_count, top=top)
    assert got.columns == COLUMNS and sorted(map(tuple, got.collect())) == expected_phrases(texts, min_count, top)


def test_phrases_of_whole_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("lang", "text")
    assert sorted(map(tuple, mine_phrases(docs).collect())) == expected_phrases(map(tuple, docs.collect()), 30, 2000)
    assert mine_phrases(docs.limit(0)).collect() == []


@pytest.mark.parametrize("words", [1, 2, 3, 4])
@pytest.mark.parametrize("n", [0, 1, 300, 80_000])
def test_filters_lose_nothing(words, n):
    random = np.random.default_rng(n)
    ids = random.integers(0, 1 << 63, (max(n // 2, 1), words), dtype=np.uint64)[random.integers(0, max(n // 2, 1), n)]
    keys, counts = cf.tally(cf.permute(ids), np.full(n, 100))
    merged, sums = cf.merge([tuple(cf.pack(keys, counts).values())] * 2, words)
    found = dict(zip(map(tuple, cf.restore(merged).tolist()), sums.tolist()))
    assert found == {k: 200 * c for k, c in Counter(map(tuple, ids.tolist())).items()}


def test_equal_mixes_of_different_sequences_stay_apart():
    keys = np.array([[5, 2], [5, 1], [5, 2], [4, 9]], np.uint64)
    got, counts = cf.tally(keys, np.ones(4, np.int64))
    assert got.tolist() == [[4, 9], [5, 1], [5, 2]] and counts.tolist() == [1, 1, 2]


def test_word_ids_agree_between_tasks_and_queries(spark):
    words = ["", "a", "é", "word" * 20]
    got = spark.createDataFrame([(w,) for w in words], "w string").select(F.xxhash64("w")).collect()
    assert [r[0] % (1 << 64) for r in got] == [xxhash.xxh64_intdigest(w.encode(), 42) for w in words]
