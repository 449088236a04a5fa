"""Near copies of texts, lines and vectors against brute force."""

import math
import random
import time
from collections import Counter

import numpy as np
import pytest

from sparkload.llm import embedding_links, line_runs, shingle_join
from sparkload.llm.components import components


def groups(n, links):
    """The smallest member of each of n nodes' groups."""
    root = list(range(n))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return [find(x) for x in range(n)]


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(n, n + 1) for n in range(1, 200)] + [(500, n) for n in range(501, 600)] + [(7, 7), (900, 900)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{n: 1 for n in range(1, 201)}, **{n: 500 for n in range(500, 600)}}


@pytest.fixture(scope="module")
def copies():
    """Texts with near copies at all distances, of few and of many words."""
    rng = random.Random(4)
    vocabulary = [f"w{n}" for n in range(3000)]
    texts = [None, "", " \n", "one", "One", "one two", "two one"]
    passage = rng.choices(vocabulary, k=60)
    for size in [*range(3, 24), 60, 150, 400] * 3:
        words = rng.choices(vocabulary, k=size)
        texts.append(" ".join(words))
        for edits in (0, 1, 1 + size // 60, 1 + size // 40, 2 + size // 25):
            other = list(words)
            for _ in range(edits):
                other[rng.randrange(len(other))] = rng.choice(vocabulary)
            texts.append("  ".join(other[: rng.choice([size, size - size // 20])]).upper())
        texts.append(" ".join(rng.choices(vocabulary, k=20) + passage))
    return texts


def test_shingle_join_finds_every_link(spark, copies):
    sets = [shingle_join.shingles((t or "").encode(), 4) for t in copies]
    links = [
        (a, b) for b in range(len(sets)) for a in range(b)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    ]
    assert len(links) > 100
    docs = spark.createDataFrame([*enumerate(copies)], "doc_id long, text string").repartition(5)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.join_documents(docs).collect()}
    assert found == {n: (len(sets[n]), g) for n, g in enumerate(groups(len(sets), links))}


def test_similar_sets_always_share_a_key():
    similarity, rng = shingle_join.Similarity(85), np.random.default_rng(1)
    for size in [*range(1, 60), 100, 333, 900] * 4:
        first = rng.integers(0, 2**64, size, dtype=np.uint64)
        lost = rng.integers(0, size * 15 // 100 + 1)
        most = (100 * (size - lost) - 85 * size) // 85  # new elements that keep them similar
        second = np.append(first[lost:], rng.integers(0, 2**64, max(0, most), dtype=np.uint64))
        lists = []
        for elements in map(np.unique, (first, second)):
            keys, reaches = similarity.keys(elements, elements % np.uint64(3) == 0)
            lists.append(dict(zip(keys.tolist(), reaches.tolist())))
        assert any(lists[0][k] >= len(second) and lists[1][k] >= len(first) for k in lists[0].keys() & lists[1].keys())


def test_hashed_shingles_are_the_sets_of_the_texts(copies):
    rng = random.Random(8)
    # Made-up words that differ in length, case, one letter or trailing zeros only.
    words = ["a", "a\0", "a\0\0", "\0", "B", "b", "\u00c9", *("x" * n + end for n in (6, 7, 8, 15, 63, 64, 90) for end in "yz")]
    texts = [*copies, *(rng.choice([" ", "\t\v ", "\n"]).join(rng.choices(words, k=n)) for n in range(60)), None, ""]
    texts = [None if t is None else t.encode() for t in texts]
    for size in (1, 4):
        elements, counts = shingle_join.hashed_shingles(texts, size)
        hashes = shingle_join.split_sets(elements, counts)
        sets = [shingle_join.shingles(t, size) for t in texts]
        assert counts.tolist() == [len(s) for s in sets]
        own = {}
        for _ in range(2):  # texts share as many hashes as shingles
            for i, j in zip(range(len(texts)), rng.sample(range(len(texts)), len(texts))):
                own[i, j] = len(np.intersect1d(hashes[i], hashes[j]))
        assert own == {(i, j): len(sets[i] & sets[j]) for i, j in own}


def test_words_are_hashed_in_a_fraction_of_the_time_of_their_sets():
    rng = random.Random(2)
    texts = [" ".join(f"w{rng.randrange(100_000)}" for _ in range(400)).encode() for _ in range(1500)]

    def seconds(run):
        times = []
        for _ in range(3):
            start = time.process_time()
            run()
            times.append(time.process_time() - start)
        return min(times)

    plain = seconds(lambda: [shingle_join.shingles(t, 4) for t in texts])
    assert seconds(lambda: shingle_join.hashed_shingles(texts, 4)) < plain / 2


def test_one_copy_stays_and_rows_without_id(spark):
    text = " ".join(f"w{n}" for n in range(100))
    rows = [(5, text, "x"), (2, text + " end", "y"), (None, text, "z"), (9, "another text", None), (9, "another text", None)]
    kept = shingle_join.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string, set_id string"))
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 2, 9]
    assert shingle_join.join_documents(kept.where("false")).count() == 0


def test_one_row_stays_when_ids_repeat(spark):
    texts = [" ".join(f"{name}{n}" for n in range(100)) for name in "abcd"]
    rows = [
        (1, texts[0]), (1, texts[0]), (1, texts[0] + " end"),  # one group with one id
        (2, texts[0]), (2, texts[1]),  # a copy and a text of its own
        (3, texts[2]), (3, texts[3]), (4, texts[3]),  # two groups with the same smallest id
        (5, None), (5, None),
    ]
    kept = shingle_join.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    found = sorted((r.doc_id, (r.text or "")[:1]) for r in kept.collect())
    assert found == [(1, "a"), (2, "b"), (3, "c"), (3, "d"), (5, ""), (5, "")]


@pytest.mark.parametrize("sent", [-1, 1000])
def test_common_lines_go_from_every_document(spark, sent):
    rng = random.Random(9)
    lines = ["Menu", " menu\t", "É", "é", "", "  ", *(f"line {n}" for n in range(40))]
    texts = [None, "", *("\n".join(rng.choices(lines, k=rng.randrange(1, 12))) for _ in range(120))]
    docs = spark.createDataFrame([(n // 2 if n % 9 else None, t, 1) for n, t in enumerate(texts)],
                                 "doc_id long, text string, n_lines int").repartition(7)
    keys = [line_runs.line_keys((t or "").encode()) for t in texts]
    documents = Counter(k for own in keys for k in {*own})
    expected = Counter()
    for text, own in zip(texts, keys):
        left = [l for l, k in zip((text or "").split("\n"), own) if not k or documents[k] < 20]
        expected[None if text is None else "\n".join(left), len(own), len(own) - len(left)] += 1
    found = line_runs.drop_common_lines(docs, 20, sent).select("text", "n_lines", "n_dropped").collect()
    assert Counter(map(tuple, found)) == expected
    assert line_runs.drop_common_lines(docs.where("false"), 20, sent).count() == 0


def test_vectors_at_the_threshold_and_odd_ones(spark):
    rng = np.random.default_rng(3)
    rows = []
    for _ in range(150):
        one, other = rng.normal(size=(2, 32))
        one /= np.linalg.norm(one)
        other -= other @ one * one
        cosine = rng.uniform(0.87, 0.94)
        rows += [one, cosine * one + math.sqrt(1 - cosine**2) * other / np.linalg.norm(other)]
    rows += [3.0 * rows[0]] * 40 + [rows[2] + rng.normal(size=32) * 0.01 for _ in range(40)]
    matrix = np.array([r / np.linalg.norm(r) for r in rows])
    linked = matrix @ matrix.T >= 0.9
    odd = [None, [], [0.0] * 32, [None] * 32, [math.nan] * 32, [math.inf] * 32, [1.0] * 5]
    table = spark.createDataFrame(
        [(n, v, "old") for n, v in enumerate([*(r.tolist() for r in rows), *odd])],
        "vec_id long, embedding array<double>, row string",
    )
    found = {r.vec_id: r for r in embedding_links.link_vectors(table).collect()}
    assert len(found) == len(rows) + len(odd)
    assert all(found[n].n_links == 0 and found[n].kept for n in range(len(rows), len(found)))
    counts = np.array([found[n].n_links for n in range(len(rows))])
    true = linked.sum(axis=1) - 1
    assert (counts <= true).all() and counts.sum() >= 0.95 * true.sum()
    assert embedding_links.link_vectors(table.where("false")).count() == 0


def test_links_are_found_among_vectors_with_a_common_direction(spark):
    rng = np.random.default_rng(5)
    common = np.eye(64)[0] * 8
    one = rng.normal(size=(2000, 64)) + common
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    # Each partner is a little nearer than the threshold, in a direction like that of other vectors.
    away = rng.normal(size=one.shape)
    away -= (away * one).sum(axis=1, keepdims=True) * one
    away /= np.linalg.norm(away, axis=1, keepdims=True)
    matrix = np.concatenate([one, 0.905 * one + math.sqrt(1 - 0.905**2) * away])
    true = (matrix @ matrix.T >= 0.9).sum(axis=1) - 1
    assert 0.4 < np.median(one @ one.T) < 0.6 and true.sum() >= 4000
    table = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(matrix)], "vec_id long, embedding array<double>")
    found = dict(embedding_links.link_vectors(table).select("vec_id", "n_links").collect())
    counts = np.array([found[n] for n in range(len(matrix))])
    assert (counts <= true).all() and counts.sum() >= 0.95 * true.sum()
