"""Manifests against trees built in plain Python."""

import random
from hashlib import sha256

import pytest

from orderlens.llm.manifest import read_manifest, verify, write_manifest
from orderlens.session import new_work_dir

COLUMNS = ["doc_id", "lang", "text"]
SCHEMA = "doc_id long, lang string, text string, digest string, pos long"


def _digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]])


def _levels(digests):
    levels = [digests]
    while len(levels[-1]) > 1:
        levels.append([_digest(*levels[-1][i:i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def _proof(levels, i):
    for digests in levels[:-1]:
        first = i // 8 * 8
        yield "".join(digests[first:i]), "".join(digests[i + 1:first + 8])
        i //= 8


def _expected(rows):
    """(doc_id, lang, leaf, subroot, root, proof) of every row."""
    langs = sorted({r[1] for r in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    ordered = {lang: sorted((r for r in rows if r[1] == lang), key=lambda r: (r[0] is not None, r[0], _leaf(r))) for lang in langs}
    trees = {lang: _levels([_leaf(r) for r in ordered[lang]]) for lang in langs}
    top = _levels([trees[lang][-1][0] for lang in langs])
    return [(r[0], lang, _leaf(r), trees[lang][-1][0], top[-1][0], [*_proof(trees[lang], i), *_proof(top, at)])
            for at, lang in enumerate(langs) for i, r in enumerate(ordered[lang])]


def _seen(rows):
    return sorted([(r.doc_id, r.lang, r.leaf, r.subroot, r.root, [tuple(p) for p in r.proof]) for r in rows], key=repr)


@pytest.fixture(scope="module")
def rows():
    # Languages of one row, of a few subtrees, and just below and above a full one; one id repeats, also with equal rows.
    sizes = {None: 3, "": 1, "en": 9000, "é": 4096, "fr": 4097, "de": 64, "es": 65}
    found = [(i, lang, f"Text {i}" if i % 7 else None, "clash", 0) for lang, n in sizes.items() for i in range(n)]
    found += [(5, "en", "Text 5", "clash", 1), (5, "en", "other", "clash", 1), (None, "de", "", "clash", 1)]
    random.Random(1).shuffle(found)
    return found


def test_manifest_equals_plain_trees_and_finds_changes(spark, rows):
    path = new_work_dir(spark, "manifest")
    write_manifest(spark.createDataFrame(rows, SCHEMA), path, COLUMNS)
    changed = [(i, lang, "changed" if i == 11 else text, x, y) for i, lang, text, x, y in rows if i != 12] + [(10**6, "en", "new", "", 0)]
    got = verify(read_manifest(spark, path, COLUMNS), spark.createDataFrame(changed, SCHEMA)).collect()
    assert _seen(got) == sorted(_expected(rows), key=repr)
    assert {r.doc_id for r in got if not r.verified} == {11, 12}
    assert all((r.folded_root == r.root) == r.verified and (r.folded_root is None) == (r.doc_id == 12) for r in got)


@pytest.mark.parametrize("n", [0, 1])
def test_smallest_tables(spark, rows, n):
    few = spark.createDataFrame(rows[:n], SCHEMA)
    got = verify(write_manifest(few, new_work_dir(spark, "manifest"), COLUMNS), few).collect()
    assert _seen(got) == _expected(rows[:n]) and all(r.verified and r.root == r.leaf for r in got)
