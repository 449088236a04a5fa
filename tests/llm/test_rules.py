"""Quality rules, license notices, URL rules and dialogues on small rows made up for the tests."""

import random

import pytest

from sparkload.llm import license_scan, perspectives, quality_rules, url_rules


def test_binomial_chance_is_exact():
    from math import comb

    for k, n, p in ((0, 10, 0.1), (3, 20, 0.2), (20, 20, 0.5), (7, 400, 0.01)):
        exact = sum(comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
        assert quality_rules.chance_of_at_most(k, n, p) == pytest.approx(exact, rel=1e-9)


def test_measures_of_a_text():
    text = "Aé b# b#\n\na b c\x0ba b c a\nAé b# b#\n \n"
    # words, characters in words, symbols, capitals, lines with words, repeated lines, repeated words
    assert quality_rules.measure_text(text.encode()) == (13, 19, 4, 2, 3, 1, 13)
    assert quality_rules.measure_text(b"") == (0,) * 7


def test_rules_reject_bad_documents_only_with_enough_labels(spark):
    rng = random.Random(1)
    rows, labels = [], []
    for n in range(4000):
        good, few = n % 4 > 0, n % 100 == 0
        words = [f"w{rng.randrange(5000)}" + ("" if good else "###") for _ in range(60)]
        rows.append((n, None if few else "en", " ".join(words), 0))
        labels.append((n, int(good)))
    rows += [(None, "en", None, 0), (5000, "xx", "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, kept int")
    known = spark.createDataFrame([*labels, (1, None), (None, 1), (2, 0)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality_rules.keep_good_documents(docs, known).collect()}
    # The null language has too few labels for a guarantee, so nothing is rejected there.
    assert kept == {n for n in range(4000) if n % 4 > 0 or n % 100 == 0}
    assert quality_rules.keep_good_documents(docs, known.where("false")).count() == 4000
    # Own columns may be named like measures and verdicts.
    own = docs.selectExpr("'a' as n_words", "*", "doc_id * 2 as Failed_Rules")
    found = quality_rules.keep_good_documents(own, known)
    assert found.dtypes == own.dtypes and {tuple(r)[:1] + tuple(r)[4:] for r in found.collect()} == {("a", 0, 2 * n) for n in kept}
    assert quality_rules.keep_good_documents(docs.where("false"), known).count() == 0


def test_strata_with_few_labels_are_proved_together(spark):
    rows = []
    for n in range(5000):
        # Two small languages of 700 good documents each; neither has enough to prove a cutoff.
        lang = "en" if n >= 1600 else "de" if n % 2 else "fr"
        good = n % 16 > 1
        rows.append((n, lang, " ".join(f"w{n * 7 + i}" + ("" if good else "###") for i in range(60)), int(good)))
    rows += [(6000, "xx", rows[0][2], None)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, quality int")
    measured = quality_rules.measure(docs).drop("text", "quality")
    found = quality_rules.fit_cutoffs(measured, docs.select("doc_id", "quality")).collect()
    cutoffs = {r.stratum: r.cutoff for r in found if r.rule == "symbols"}
    assert {*cutoffs} == {"de", "en", "fr"} and cutoffs["de"] == cutoffs["fr"]
    kept = {r.doc_id for r in quality_rules.keep_good_documents(docs.drop("quality"), docs.select("doc_id", "quality")).collect()}
    assert kept == {r[0] for r in rows if r[3] != 0}


def test_license_blocks(spark):
    notice = license_scan.NOTICES["mit"][1]
    changed = notice.replace("hereby ", "").replace("free of charge", "free, of any charge")
    texts = [
        "x ALL rights, Reserved. all rights reserved", "all rights are reserved", "cc cc by-nc", None, "",
        "a b c " + changed.upper() + " d e", " ".join(notice.split()[:9]), "Released under the MIT License." * 2,
    ]
    docs = spark.createDataFrame([(n, t, 1) for n, t in enumerate(texts)], "doc_id long, text string, blocks int")
    found = {r.doc_id: [(b.label, b.first_word, b.phrase) for b in r.blocks] for r in license_scan.find_licenses(docs).collect()}
    assert found[0] == [("reserved", 1, True), ("reserved", 4, True)]
    assert found[2] == [("cc-by", 1, True)]
    assert [label for label, _, _ in found[5]] == ["mit"] and [label for label, _, _ in found[7]] == ["mit", "mit"]
    assert not any(found[n] for n in (1, 3, 4, 6))
    assert license_scan.find_licenses(docs.where("false")).count() == 0


def test_url_rules(spark):
    urls = {
        "http://A.Example.NET/en/1": ("example.net/en/", "allow"),
        "http://example.net/EN/": ("net/", "block"),
        "http://example.net": (None, "allow"),
        "x://www.example.com/de/?q#f": ("example.com/de/", "block"),
        "http://notexample.com/de/": (None, "allow"),
        "http://fr.org?/fr/": (None, "allow"),
        "no scheme/fr/": (None, "allow"),
        "": (None, "allow"),
        None: (None, "allow"),
    }
    pages = spark.createDataFrame([(1, u, "old") for u in urls] * 2, "page_id long, url string, verdict string")
    judged = url_rules.judge_urls(pages, url_rules.rule_table(spark, url_rules.RULES)).collect()
    assert len(judged) == 2 * len(urls)
    assert {r.url: (r.rule, r.verdict) for r in judged} == urls
    first = next(r for r in judged if r.url == "http://A.Example.NET/en/1")
    assert (first.host, first.path) == ("a.example.net", "/en/1")


def test_each_speaker_is_the_assistant_once(spark):
    turns = [
        (1, 0, "system", "Be kind"), (1, 1, "ann", "hi <|end|>"), (1, 2, "bob", None), (1, 2, "bob", None),
        (1, 3, "ann", "bye"), (1, 65, "cat", "late"), (1, None, "bob", "lost"), (2, 0, "system", "alone"), (3, 0, None, "who"),
    ]
    rows = perspectives.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert {(r.conv_id, r.speaker) for r in rows} == {(1, "ann"), (1, "bob"), (1, "cat")}
    ann = next(r for r in rows if r.speaker == "ann" and r.part == 0)
    assert ann.text == (
        "<|system|>\nBe kind<|end|>\n<|assistant|>\nhi < |end|><|end|>\n<|user|> bob\n<|end|>\n<|assistant|>\nbye<|end|>\n"
    )
    assert [ann.text[s : s + n] for s, n in ann.trained] == ["hi < |end|><|end|>\n", "bye<|end|>\n"]
    assert sorted(r.part > 0 for r in rows if r.speaker == "cat") == [False, False, True]


def test_license_labels_equal_a_scan_of_every_window(spark):
    pick, notices = random.Random(8), license_scan.NOTICES
    sentences = [t for texts in notices.values() for t in texts]
    words = sorted({w for s in sentences for w in s.split()} | {"bsd", "gnu", "other"})
    texts = [
        "released under the BSD license", "released under the Apache license", "licensed under the GPL license version 2.0",
        "Released under the MIT license.", "",
    ]
    for _ in range(300):
        notice = pick.choice(sentences).split()
        for _ in range(pick.randrange(1 + len(notice) // 3)):
            notice[pick.randrange(len(notice))] = pick.choice(words)
        texts.append(" ".join([*pick.choices(words, k=pick.randrange(9)), *notice, *pick.choices(words, k=pick.randrange(9))]))

    def labels(text):
        own = [w.decode() for w in license_scan.words_of(text.encode())]
        for label, templates in notices.items():
            for template in map(str.split, templates):
                named = {label} & set(template)
                for start in range(max(1, len(own) - len(template) + 1)):
                    common = set(own[start : start + len(template)]) & set(template)
                    if 5 * len(common) >= 4 * len(set(template)) and named <= common:
                        yield label

    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: {b.label for b in r.blocks} for r in license_scan.find_licenses(docs, phrases={}).collect()}
    assert found == {n: set(labels(text)) for n, text in enumerate(texts)}
    assert [found[n] for n in range(4)] == [set(), set(), set(), {"mit"}]
