"""Find license notices in texts by an exact containment join with templates.

A text block matches a template if it holds at least a given share of the
template's distinct words. Template words are ordered by the number of
documents that have them, rarest first. A matching block must hold one of the
first few words of that order (prefix filter), and a document must have enough of
the template's words at all (length filter). For containment the first filter
implies one by position. Blocks are only looked at around the places of those
rare words, and none that matches is missed.

A template that holds the name of its license only matches blocks with that name,
since short notices of different licenses differ in nothing else.
"""

from __future__ import annotations

import math
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkload.llm.columns import add_columns, as_bytes
from sparkload.session import read_table

# Short phrases, whose words must follow each other.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
# Sentences of public license notices.
NOTICES = {
    "apache": [
        "licensed under the apache license version 2 0",
        "you may not use this file except in compliance with the license you may obtain a copy of the license at",
    ],
    "bsd": [
        "redistribution and use in source and binary forms with or without modification are permitted provided "
        "that the following conditions are met",
    ],
    "cc-by": ["this work is licensed under a creative commons attribution 4 0 international license"],
    "gpl": [
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
        "public license as published by the free software foundation",
    ],
    "isc": [
        "permission to use copy modify and or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ],
    "mit": [
        "released under the mit license",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files",
    ],
    "public-domain": ["this is free and unencumbered software released into the public domain"],
}
CONTAINMENT = 0.8

# Lower-cases A-Z and turns every other ASCII character that is no digit or letter into a space.
_WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORDS).split()


class Template:
    """A notice, or a phrase if its words must be consecutive."""

    def __init__(self, label: str, text: str, share: float, phrase: bool):
        self.label, self.phrase = label, phrase
        self.sequence = words_of(text.encode())
        self.words = frozenset(self.sequence)
        self.name = {label.encode()} & self.words
        self.needed = len(self.words) if phrase else math.ceil(share * len(self.words) - 1e-9)

    def order(self, documents: dict[bytes, int]) -> None:
        """Choose the words to look for, by the number of documents with each."""
        rarest = sorted(self.words, key=lambda w: (documents.get(w, 0), w))
        self.prefix = rarest[: len(rarest) - self.needed + 1]

    def blocks(self, words: list[bytes], there: set[bytes], places) -> list[tuple]:
        """The blocks of a text that match: (label, first word, words, containment,
        phrase). Of notice blocks that overlap the best one is given."""
        if len(self.words & there) < self.needed or not self.name <= there:
            return []
        size = len(self.sequence)
        if self.phrase:
            shift = self.sequence.index(self.prefix[0])
            starts = [p - shift for p in places(self.prefix[0]) if p >= shift]
            return [(self.label, s, size, 1.0, True) for s in starts if words[s : s + size] == self.sequence]

        # Windows that hold a place of a prefix word; those of near places run together.
        spans: list[list[int]] = []
        for p in sorted({p for word in self.prefix for p in places(word)}):
            low, high = max(0, p - size + 1), min(len(words), p + size)
            if spans and low <= spans[-1][1]:
                spans[-1][1] = high
            else:
                spans.append([low, high])
        found: list[tuple[int, int]] = []  # (first word, template words in the window)
        for low, high in spans:
            inside: Counter = Counter()
            for end in range(low, high):
                if words[end] in self.words:
                    inside[words[end]] += 1
                if end - size >= low and words[end - size] in self.words:
                    inside[words[end - size]] -= 1
                    inside += Counter()  # drops words that have left
                if len(inside) >= self.needed and self.name <= inside.keys():
                    start = max(low, end - size + 1)
                    if found and start < found[-1][0] + size:
                        found[-1] = max(found[-1], (start, len(inside)), key=lambda f: (f[1], -f[0]))
                    else:
                        found.append((start, len(inside)))
        return [(self.label, s, min(size, len(words) - s), n / len(self.words), False) for s, n in found]


def templates(phrases: dict[str, str], notices: dict[str, list[str]], share: float) -> list[Template]:
    return [
        *(Template(label, text, share, True) for text, label in phrases.items()),
        *(Template(label, text, share, False) for label, texts in notices.items() for text in texts),
    ]


def word_documents(docs: DataFrame, words: frozenset[bytes], text: str = "text") -> dict[bytes, int]:
    """In how many of all documents each of the given words occurs."""

    def run(batches):
        for batch in batches:
            found = Counter(w for t in as_bytes(batch, text) if t for w in words.intersection(words_of(t)))
            yield pa.RecordBatch.from_pydict(
                {"word": pa.array(list(found), pa.binary()), "n": pa.array(list(found.values()), pa.int64())}
            )

    counts = docs.select(text).mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n"))
    return {bytes(word): n for word, n in counts.collect()}  # at most the words of the templates


def find_licenses(
    docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, list[str]] = NOTICES,
    share: float = CONTAINMENT, text: str = "text",
) -> DataFrame:
    """``docs`` with ``n_words long`` and ``blocks``, an array of (label,
    first_word, n_words, containment, phrase).

    Words are runs of ASCII letters and digits and all non-ASCII characters,
    without regard to A-Z or a-z, numbered from 0. Null and empty texts have no
    words and blocks. Columns of ``docs`` with the new names are replaced."""
    all_templates = templates(phrases, notices, share)
    documents = word_documents(docs, frozenset().union(*(t.words for t in all_templates)), text)
    for template in all_templates:
        template.order(documents)
    rare = frozenset(w for t in all_templates for w in t.prefix)
    vocabulary = frozenset().union(*(t.words for t in all_templates))
    kind = pa.struct({
        "label": pa.string(), "first_word": pa.int64(), "n_words": pa.int64(),
        "containment": pa.float64(), "phrase": pa.bool_(),
    })

    def scan(words: list[bytes]) -> list[dict]:
        if rare.isdisjoint(words):
            return []
        there = vocabulary.intersection(words)
        where: dict[bytes, list[int]] = {w: [] for w in there & rare}
        for place, word in enumerate(words):
            if word in where:
                where[word].append(place)
        blocks = [b for t in all_templates for b in t.blocks(words, there, lambda w: where.get(w, []))]
        return [dict(zip(("label", "first_word", "n_words", "containment", "phrase"), b)) for b in blocks]

    def start():
        def compute(texts):
            sizes, blocks = [], []
            for t in texts:
                words = words_of(t or b"")
                sizes.append(len(words))
                blocks.append(scan(words))
            return [pa.array(sizes, pa.int64()), pa.array(blocks, pa.list_(kind))]

        return compute

    fields = (
        "n_words long, blocks array<struct<label:string,first_word:bigint,n_words:bigint,containment:double,phrase:boolean>>"
    )
    return add_columns(docs, fields, start, text)


def scanned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The license notices of every document: places of the short phrases, and
    all labels with the best containment."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    phrases = F.filter("blocks", lambda b: b["phrase"])

    def joined(blocks):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(blocks, lambda b: b["label"]))), ",")

    places = F.transform(phrases, lambda b: b["first_word"])
    return find_licenses(docs).select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        joined(phrases).alias("base_labels"),
        joined(F.col("blocks")).alias("labels"),
        F.coalesce(F.array_max(F.transform("blocks", lambda b: b["containment"])), F.lit(0.0)).alias("score"),
    )
