"""Resampling, phrase mining and mixing against plain Python on small made-up rows."""

import hashlib
import math
import random
import re
import sys
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from sparkload.llm import collocations, mixing, resampling

LOWER = {c: c + 32 for c in range(65, 91)}


def made_up_texts(seed, count, longest):
    """Invented texts with few different words, odd signs and copies."""
    pick = random.Random(seed)
    words = ["oak", "Elm", "pine7", "Ärger", "x", "日本", "w" * 70, "fir"]
    seps = [" ", " ", " ", ", ", "\t", ".\n", "  ", "-", "\x1f", "\r\n"]
    texts = ["".join(pick.choice(words) + pick.choice(seps) for _ in range(pick.randrange(longest))) for _ in range(count)]
    return [*texts, texts[0], texts[0], None, "", " \n.", "q" * 5000]


def test_feature_crcs():
    texts = made_up_texts(1, 30, 60)
    counts, runs = resampling.feature_crcs([t if t is None else t.encode() for t in texts])
    found = [Counter() for _ in texts]
    for text, crcs in runs:
        for i, crc in zip(text.tolist(), crcs.tolist()):
            found[i][crc] += 1
    for text, count, own in zip(texts, counts, found):
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(LOWER))
        runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
        assert count == len(words)
        assert own == Counter(crc32(r.encode()) for r in runs)


def test_resample(spark):
    docs = [(i, t, "mine") for i, t in enumerate(made_up_texts(2, 120, 90))] + [(None, "oak " * 30, "mine")]
    target = made_up_texts(3, 10, 40)
    rows = resampling.resample(
        spark.createDataFrame(docs, "doc_id long, text string, weight string").repartition(5),
        spark.createDataFrame([(t,) for t in target], "text string"), percent=20,
    ).collect()

    def features(text):
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(LOWER))
        runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
        return len(words), Counter(crc32(r.encode()) % 10000 for r in runs)

    own, theirs = Counter(), Counter()
    for _, text, _ in docs:
        own += features(text)[1]
    for text in target:
        theirs += features(text)[1]
    s, t = own.total(), theirs.total()
    expected = {}
    for doc, text, _ in docs:
        count, buckets = features(text)
        weight = sum(
            n * math.floor(1000 * math.log((theirs[b] + 1) * (s + 10000) / ((own[b] + 1) * (t + 10000))))
            for b, n in buckets.items()
        )
        h = int(hashlib.sha256(f"42:{doc}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected[doc] = [count, buckets.total(), weight, None if doc is None else weight + noise, None]
    able = sorted((-e[3], doc) for doc, e in expected.items() if doc is not None and e[0] >= 20)
    for rank, (_, doc) in enumerate(able[: len(able) * 20 // 100], 1):
        expected[doc][4] = rank
    assert len(rows) == len(docs)
    assert {r[0]: list(r[1:]) for r in rows} == expected
    assert max(r.rank or 0 for r in rows) > 5


def test_resample_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(none, none).collect() == []


def mined_by_hand(docs, support, kept):
    found, totals = Counter(), Counter()
    for _, text, lang in docs:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for n in (1, 2, 3, 4):
                found.update((lang or "und", *words[i : i + n]) for i in range(len(words) - n + 1))
    best = {}
    for (lang, *words), a in found.items():
        if len(words) < 2 or a < support:
            continue
        longer = [
            n for (other, *more), n in found.items()
            if other == lang and n >= support and len(more) > len(words)
            and any(more[i : i + len(words)] == words for i in range(len(more)))
        ]
        if any(100 * n >= 80 * a for n in longer):
            continue
        cuts = [(found[lang, *words[:k]], found[lang, *words[k:]]) for k in range(1, len(words))]
        score, _, l, r = min((2000000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
        best.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return {
        (lang, rank, phrase.decode(), -a, l, r, totals[lang], -score)
        for lang, rows in best.items()
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:kept], 1)
    }


@pytest.mark.parametrize("support, kept", [(30, 2000), (7, 12)])
def test_collocations(spark, support, kept):
    texts = made_up_texts(4, 500, 80)
    texts += ["a b c d e. b c", "A b c d! e"] * 40
    docs = [(i, text, ("en", "de", None)[i % 3]) for i, text in enumerate(texts)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string").repartition(7)
    expected = mined_by_hand(docs, support, kept)
    assert len(expected) > 20
    assert {tuple(r) for r in collocations.collocations(frame, support, kept).collect()} == expected


def test_repeated_phrases_take_no_more_python_calls():
    def calls(text):
        reader, seen = collocations.PhraseReader(), []
        sys.setprofile(lambda frame, event, arg: seen.append(event))
        try:
            reader.read([text], ["en"], [0])
        finally:
            sys.setprofile(None)
        return len(seen)

    calls(b"warm up")
    assert calls(b"one two. " * 1000) == calls(b"one two. ")


def test_collocations_of_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert collocations.collocations(none).collect() == []


def test_count_words(spark):
    texts = [*made_up_texts(5, 20, 30), "\x0b a\x1cb \xa0 c ", " "]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", mixing.count_words(F.col("text")))
    for text, count in rows.collect():
        assert count == len(re.findall("[^\x20\x09-\x0d]+", text or ""))


def shares_by_hand(sizes, weights, share):
    """Targets by handing out what is left until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, left, free = {}, share * sum(sizes.values()), set(order)
    while free:
        level = left / sum(weight[s] for s in free)
        above = {s for s in free if weight[s] * level > 2 * sizes[s]}
        if not above:
            return full | {s: weight[s] * level for s in free}
        full |= {s: 2 * sizes[s] for s in above}
        left, free = left - sum(2 * sizes[s] for s in above), free - above
    return full


def test_mix(spark):
    pick = random.Random(6)
    docs = [(i, pick.choice(["b", "b", "b", "a", "é", None, "tiny"][: 6 + (i < 40)]), pick.randrange(60)) for i in range(3000)]
    docs += [(i, "hot", 20) for i in range(3000, 5000)] + [(5000, "empty", 0)]
    frame = spark.createDataFrame(docs, "doc_id long, source string, size long")
    rows = mixing.deal_documents(frame, shards=5, blocks=1024).orderBy("doc_id").collect()
    assert rows == mixing.deal_documents(frame.repartition(3), shards=5, blocks=1024).orderBy("doc_id").collect()
    sizes, taken, shards = Counter(), Counter(), Counter()
    for _, source, size in docs:
        sizes[source] += size
    targets = shares_by_hand(sizes, mixing.WEIGHTS, 1.5)
    assert sorted(r.doc_id for r in rows) == [d[0] for d in docs]
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
        assert len(r.shards) <= 2 and set(r.shards) <= set(range(5))
        taken[r.source] += r.size * len(r.shards)
        for shard in r.shards:
            shards[r.source, shard] += r.size
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 60
        for shard in range(5):  # every shard gets about its part of each large source
            assert target < 20000 or abs(shards[source, shard] / target - 0.2) < 0.08
    mixed = mixing.shuffled_shards(spark.createDataFrame(rows))
    assert mixed.agg(F.sum("size")).head()[0] == sum(taken.values())


def test_hypergeometric(spark):
    """The share of draws with each result is the probability of that result."""
    cases = spark.range(40000).select(
        mixing.hypergeometric(F.lit(30), F.lit(12), F.lit(9), mixing.uniform(F.lit(1), "id")).alias("x"),
    )
    found = dict(cases.groupBy("x").count().collect())
    for x in range(10):
        expected = math.comb(12, x) * math.comb(18, 9 - x) / math.comb(30, 9)
        assert found.get(x, 0) / 40000 == pytest.approx(expected, abs=0.01)
    edges = [(0, 0, 0, 0), (5, 5, 3, 3), (5, 0, 3, 0), (8, 4, 8, 4), (1, 1, 1, 1)]
    for total, good, drawn, x in edges:
        chance = F.lit(0.999999)
        assert spark.range(1).select(mixing.hypergeometric(*map(F.lit, (total, good, drawn)), chance)).head()[0] == x


def test_mix_of_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, source string, size long")
    assert mixing.deal_documents(none).collect() == []
