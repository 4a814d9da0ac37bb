"""Near copies of texts and vectors, against comparing every pair."""

from __future__ import annotations

import math
import random
import re

import numpy as np
from rows import docs, words

from shoplens.llm import shingle_join
from shoplens.llm.near_vectors import build, linked_vectors, links_between
from shoplens.llm.shingle_join import least_apart, linked_documents, outline, signature
from shoplens.llm.work import BATCH_ROWS, saved


def smallest_reachable(ids, linked):
    found = {i: i for i in ids}
    for _ in ids:
        for a, b in linked:
            found[a] = found[b] = min(found[a], found[b])
    return found


def shingle_set(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    parts = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(parts[k : k + 5]) for k in range(max(1, len(parts) - 4))} if parts else set()


def test_joins_by_signatures_generate_little_code(spark, capsys):
    sets = [np.arange(first, first + 100, dtype=np.uint64) for first in (0, 5, 60)]
    rows = [(k, 1, len(x), signature(x).tolist()) for k, x in enumerate(sets)]
    one, two = (spark.createDataFrame(rows, f"{x} long, shingle int, n_{x} long, bits_{x} array<long>") for x in "ab")
    pairs = one.hint("merge").join(two, "shingle").where("a < b").where(shingle_join._possible()).select("a", "b")
    assert [tuple(row) for row in pairs.collect()] == [(0, 1)]
    pairs.explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert max(sizes) < 1000


def test_linked_documents_are_those_of_all_pairs(spark):
    draw, texts = random.Random(5), [None, "", " \t", "one", "One", "two words", "é à", "é à"]
    for seed in range(12):
        base = words(seed, 60)
        for edits in (0, 0, 1, 2, 3, 4, 6):
            copy = list(base)
            for _ in range(edits):
                copy[draw.randrange(60)] = "new"
            texts.append(" ".join(copy))
    texts.append(" ".join(words(99, 30_000, 100_000)))
    sets = {k: shingle_set(text) for k, text in enumerate(texts, 1)}
    linked = [
        (a, b)
        for a in sets
        for b in sets
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    expected = smallest_reachable(sets, linked)
    result = linked_documents(docs(spark, texts, component_id="clash", n="clash")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in result} == {k: (len(s), expected[k]) for k, s in sets.items()}


def test_linked_documents_of_repeated_rows_and_an_empty_table(spark):
    twice = docs(spark, ["a b c d e f", None]).unionAll(docs(spark, ["a b c d e f", None]))
    assert sorted(tuple(r) for r in linked_documents(twice).collect()) == [(1, 2, 1), (1, 2, 1), (2, 0, 2), (2, 0, 2)]
    assert linked_documents(docs(spark, [])).count() == 0


def test_signatures_never_differ_more_than_the_sets():
    draw = np.random.default_rng(3)
    for size in (1, 50, 5000):
        a, b = (np.unique(draw.integers(0, 2 * size, size).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) for _ in "ab")
        differing = sum(int(x).bit_count() for x in (signature(a) ^ signature(b)).view(np.uint64))
        assert differing <= len(np.setxor1d(a, b))


def test_outlines_tell_long_sets_apart():
    draw = np.random.default_rng(4)
    for size in (1, 50, 5000):
        values = np.unique(draw.integers(0, 2**63, 3 * size).astype(np.uint64))
        a, b, near = values[: 2 * size], values[size:], values[: 2 * size + size // 10]
        for other in (b, near):
            assert least_apart(outline(a), outline(other)) <= len(np.setxor1d(a, other))
        if size > 1:
            # A third of both sets is shared; similar ones differ in at most a ninth of their sizes' sum.
            assert 9 * least_apart(outline(a), outline(b)) > len(a) + len(b)


def test_python_gets_saved_rows_in_small_batches(spark):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    rows = spark.range(0, 5 * BATCH_ROWS, 1, 1)
    sizes = rows.mapInArrow(lambda batches: (b.slice(0, 1).set_column(0, "n", [b.num_rows]) for b in batches), "n long")
    assert [n for (n,) in saved(sizes, "sizes").collect()] == [BATCH_ROWS] * 5
    assert spark.conf.get(setting) == before


def test_graph_search_finds_all_links_of_dense_and_sparse_groups():
    draw = np.random.default_rng(1)
    centres = np.repeat(draw.normal(size=(60, 32)), [700] + [10] * 59, axis=0)
    vectors = centres + 0.08 * draw.normal(size=centres.shape)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors = vectors[draw.permutation(len(vectors))]
    graph = build(vectors.astype(np.float32))._replace(vectors=vectors)
    found = {(a, b) for query, node in links_between(vectors, graph) for a, b in zip(query.tolist(), node.tolist(), strict=True)}
    exact = {(a, b) for a, b in zip(*map(np.ndarray.tolist, np.nonzero(vectors @ vectors.T >= 0.98)), strict=True)}
    assert found <= exact and len(found) >= 0.98 * len(exact)


def test_search_widens_where_audited_vectors_have_no_links():
    draw = np.random.default_rng(3)
    vectors, queries = (draw.normal(size=(n, 32)) for n in (3000, 500))
    queries[[1, 2, 5, 6]] = vectors[[2001, 2002, 2005, 2006]]
    vectors, queries = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (vectors, queries))
    graph = build(vectors.astype(np.float32))._replace(vectors=vectors)
    # Made up for the test: a graph that has lost all its links.
    broken = graph._replace(layers=[np.full_like(links, -1) for links in graph.layers])
    found = [(a, b) for query, node in links_between(queries, broken) for a, b in zip(query.tolist(), node.tolist(), strict=True)]
    assert sorted(found) == [(1, 2001), (2, 2002), (5, 2005), (6, 2006)]


def test_linked_vectors(spark):
    rows = [
        (1, [1.0, 0.0], 1, "x"), (2, [2.0, 0.1], 1, "x"), (3, [2.0, 0.5], 1, "x"), (4, [1.0, 0.0], 2, "x"),
        (5, [1.0, 0.0], None, "x"), (6, None, 1, "x"), (7, [0.0, 0.0], 1, "x"), (8, [math.nan, 1.0], 1, "x"),
        (9, [1.0, None], 1, "x"), (10, [math.inf, 1.0], 1, "x"), (11, [3.0, 0.0], 1, "x"), (12, [], 1, "x"),
        (13, [1.0, 0.0, 0.0], 1, "x"), (None, [1.0, 0.0], 1, "x"), (1, [1.0, 0.0], 1, "x"),
    ]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, kept string")
    result = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in linked_vectors(table).collect()}
    # 1, 2 and 11 are linked; 3 is linked with 2 only.
    assert [result[k] for k in (1, 2, 3, 11)] == [(2, 1, True), (3, 1, False), (1, 1, False), (2, 1, False)]
    assert all(result[k] == (0, k, True) for k in (4, 5, 6, 7, 8, 9, 10, 12, 13))
    assert result[None] == (0, None, False)
    assert linked_vectors(table).count() == len(rows) and linked_vectors(table.limit(0)).count() == 0
