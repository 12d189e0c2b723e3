"""Exact and near copies, against brute force on small made-up texts."""

import hashlib
import random
import re

import numpy as np
import pytest

from quorum.llm.components import connected_components
from quorum.llm.exact_duplicates import BinaryFuseFilter, drop_copies, exact_duplicates
from quorum.llm.near_duplicates import keep_one_of_each_group, near_duplicate_components

SCHEMA = "doc_id long, text string, node long, digest string"


def _texts():
    """Made-up texts: copies, near copies, nulls, blanks, one-word texts and one very long text."""
    draw = random.Random(4)
    words = [f"w{k}" for k in range(400)]
    base = [" ".join(draw.choices(words, k=draw.choice((8, 30, 120, 300)))) for _ in range(25)]
    texts = [None, "", " \n", "one", "One", "a b c", "a  b\tc", "x " * 30_000, *base]
    for text in base * 6:
        parts = text.split()
        for _ in range(draw.randrange(4)):
            parts[draw.randrange(len(parts))] = draw.choice(words)
        texts.append(draw.choice((" ", "\n", "  ")).join(parts))
    return list(enumerate(texts))


def _frame(spark, rows):
    return spark.createDataFrame([(i, text, 1, "clash") for i, text in rows], SCHEMA)


def _components(ids, links):
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_exact_duplicates_equal_brute_force(spark):
    rows, groups = _texts(), {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    want = {(i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids}
    assert {tuple(r) for r in exact_duplicates(_frame(spark, rows)).collect()} == want
    assert exact_duplicates(_frame(spark, [])).count() == 0


@pytest.mark.parametrize("width, similarity", [(4, 85), (5, 80), (2, 50)])
def test_near_duplicates_equal_brute_force(spark, width, similarity):
    rows, sets = _texts(), {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k:k + width]) for k in range(max(len(words) - width + 1, min(len(words), 1)))}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b])]
    root = _components(sets, links)
    want = {(i, len(sets[i]), root[i]) for i in sets}
    assert {tuple(r) for r in near_duplicate_components(_frame(spark, rows), width=width, similarity=similarity).collect()} == want


@pytest.mark.parametrize("similarity, sizes", [(50, (100, 200)), (30, (60, 200)), (10, (20, 200))])
def test_sets_of_very_different_sizes_link(spark, similarity, sizes):
    rows = [(i, " ".join(f"w{k}" for k in range(size))) for i, size in enumerate(sizes)]
    found = near_duplicate_components(_frame(spark, rows), width=1, similarity=similarity)
    assert {tuple(r) for r in found.collect()} == {(i, size, 0) for i, size in enumerate(sizes)}


@pytest.mark.parametrize("drop", [drop_copies, keep_one_of_each_group])
def test_dropping_copies_shuffles_no_text(spark, drop):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        left = drop(spark, _frame(spark, [(1, "a b c"), (2, "a b c"), (3, None), (4, None), (None, "d")]), "")
        assert "Exchange hashpartitioning" not in left._jdf.queryExecution().executedPlan().toString()
        kept = {r.doc_id for r in left.collect()}
    finally:
        spark.conf.set(name, before)
    assert kept == ({1, 3, None} if drop is drop_copies else {1, 3, 4, None})


def test_components_of_long_paths_and_odd_links(spark):
    links = [(k, k + 1) for k in range(60)] + [(5, 5), (100, 90), (90, 100), (None, 3)]
    got = {tuple(r) for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {(k, 0) for k in range(61)} | {(90, 90), (100, 90)}


@pytest.mark.parametrize("size", [0, 1, 2, 50, 5000])
def test_filter_holds_all_its_keys(size):
    draw = np.random.default_rng(size)
    keys, others = draw.integers(0, 2**63, size).astype(np.uint64), draw.integers(0, 2**63, 50_000).astype(np.uint64)
    held = BinaryFuseFilter.build(keys)
    assert held.may_hold(keys).all()
    assert held.may_hold(others).mean() < 0.01
