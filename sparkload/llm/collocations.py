"""Find phrases whose words stand together far more often than apart.

A phrase must occur a minimum number of times in its language. Documents are
dealt into a few shards, and each shard is mined for all phrases that reach its
share of that minimum, words and pairs first, then longer phrases of frequent
pairs. A phrase that is frequent overall is so in at least one shard, so the
phrases found in any shard include all that count. One more pass over the texts
then counts them exactly.

The shards are mined by 64-bit hashes and the findings are sent to the tasks as a
Bloom filter of limited size. Both can only let too many phrases through, which
the exact count, made on the words themselves, drops again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkload.llm.columns import Codes, as_bytes, byte_slices, stored
from sparkload.llm.key_filter import KeyFilter
from sparkload.llm.shingle_join import mix
from sparkload.session import read_table

SHARD_BITS = 1
SUPPORT = 30
LONGEST = 4
# A phrase is left out if a longer one around it has this percentage of its occurrences.
COVERED_PERCENT = 80
KEPT = 2000
# Phrases are counted over about this much text before they leave a task.
READ_BYTES = 3 << 20

# Lower case, with tabs as spaces and every sign that ends a piece of text as a line feed.
_PIECES = bytes(
    10 if b in b".,;:!?\n\v\f\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256)
)
# What stands between the words of several texts: nothing (after a second space), the end
# of a piece and the end of a text. No word is one of these.
_MARKS = (b"", b"\n", b"\r")


class PhraseReader:
    """Reads texts as runs of numbered words that punctuation or line ends cut."""

    def __init__(self):
        from xxhash import xxh64_intdigest

        self.digest = xxh64_intdigest
        self.langs, self.lang_hashes = Codes(), np.zeros(0, np.uint64)

    def read(self, texts: list[bytes | None], langs: list[str], shards: list[int]) -> None:
        # Arrow splits the texts and numbers the distinct words, so that only these are hashed.
        joined = b" \r ".join((t or b"").translate(_PIECES) for t in texts).replace(b"\n", b" \n ")
        found = pc.split_pattern(pa.array([joined], pa.large_binary()), " ").flatten().dictionary_encode()
        self.words = found.dictionary
        self.hashes = np.fromiter(map(self.digest, self.words.to_numpy(zero_copy_only=False)), np.uint64, len(self.words))
        code = found.indices.to_numpy().astype(np.int64)
        nothing, piece_end, text_end = (code == pc.index(self.words, mark).as_py() for mark in _MARKS)
        word = ~(nothing | piece_end | text_end)
        self.code = code[word]
        langs = np.array([self.langs[lang] for lang in langs], np.int64)
        new = self.langs.since(len(self.lang_hashes))
        self.lang_hashes = np.append(self.lang_hashes, np.array([self.digest(lang) for lang in new], np.uint64))
        row = np.cumsum(text_end)[word]
        self.piece = np.cumsum(piece_end | text_end)[word]
        self.lang, self.shard = langs[row], np.array(shards, np.uint64)[row]

    def phrases(self, longest: int):
        """``(length, first, key)`` for each length: where phrases begin and a hash
        of their words and language."""
        first = np.arange(len(self.code))
        key = mix(self.hashes[self.code] + mix(self.lang_hashes[self.lang]))
        yield 1, first, key
        for length in range(2, longest + 1):
            inside = first + length - 1 < len(self.code)
            inside[inside] = self.piece[first[inside]] == self.piece[first[inside] + length - 1]
            first = first[inside]
            key = mix(key[inside] * np.uint64(0x9E3779B97F4A7C15) + self.hashes[self.code[first + length - 1]])
            yield length, first, key


def in_shard(keys: np.ndarray, shards: np.ndarray) -> np.ndarray:
    """Keys with the number of their shard in the lowest bits."""
    return keys >> np.uint64(SHARD_BITS) << np.uint64(SHARD_BITS) | shards


def frequent_in_shards(docs: DataFrame, lengths: range, known: KeyFilter | None, support: int) -> DataFrame:
    """``(key)``: the phrases of these lengths that reach their shard's support.

    A phrase is only counted where all shorter ones inside it, of the longest
    length mined before, are in ``known``."""

    mined = lengths[0] - 1

    def emit(batches):
        reader = PhraseReader()
        for batch in batches:
            for part in byte_slices(batch, "text", READ_BYTES):
                reader.read(as_bytes(part, "text"), part.column(1).to_pylist(), part.column(2).to_pylist())
                able = np.ones(len(reader.code), bool)  # by the first word of a phrase
                for length, first, key in reader.phrases(lengths[-1]):
                    key = in_shard(key, reader.shard[first])
                    if length < lengths[0]:
                        if length == mined:
                            frequent = np.zeros(len(able), bool)
                            frequent[first] = known.has(key)
                            able = frequent.copy()
                        continue
                    if mined:
                        able[first] &= frequent[first + length - mined]
                    counted, n = np.unique(key[able[first]], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(counted.view(np.int64)), pa.array(n)], ["key", "n"])

    found = docs.select("text", "lang", "shard").mapInArrow(emit, "key long, n long")
    return found.groupBy("key").agg(F.sum("n").alias("n")).where(f"n << {SHARD_BITS} >= {support}").select("key")


def count_phrases(docs: DataFrame, candidates: KeyFilter, support: int) -> DataFrame:
    """``(lang, length, phrase, f)``: how often each phrase among the candidates
    occurs, if often enough, and the number of all words, with length 0."""

    def emit(batches):
        reader = PhraseReader()
        for batch in batches:
            for part in byte_slices(batch, "text", READ_BYTES):
                reader.read(as_bytes(part, "text"), part.column(1).to_pylist(), part.column(2).to_pylist())
                names = pa.array(reader.langs.since(0), pa.string())

                def rows(langs, length, phrases, n):
                    columns = [names.take(pa.array(langs)), pa.array(np.full(len(n), length, np.int32)), phrases, pa.array(n)]
                    return pa.RecordBatch.from_arrays(columns, ["lang", "length", "phrase", "f"])

                langs, totals = np.unique(reader.lang, return_counts=True)
                yield rows(langs, 0, pa.array([""] * len(langs), pa.string()), totals)
                # Equal phrases get equal numbers: the number of all but the last word, then that word's.
                number = np.full(len(reader.code), -1)
                known = reader.lang
                for length, first, key in reader.phrases(LONGEST):
                    wanted = known[first] >= 0
                    wanted[wanted] = candidates.has(key[wanted] >> np.uint64(SHARD_BITS))
                    first = first[wanted]
                    pairs = known[first] << 32 | reader.code[first + length - 1]
                    _, where, which, n = np.unique(pairs, return_index=True, return_inverse=True, return_counts=True)
                    known = number.copy()
                    known[first] = which
                    at = first[where]
                    parts = [reader.words.take(pa.array(reader.code[at + i])) for i in range(length)]
                    phrases = pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.large_binary())).cast(pa.string())
                    yield rows(reader.lang[at], length, phrases, n)

    found = docs.select("text", "lang", "shard").mapInArrow(emit, "lang string, length int, phrase string, f long")
    return found.groupBy("lang", "length", "phrase").agg(F.sum("f").alias("f")).where(f"length = 0 or f >= {support}")


def frequent_phrases(docs: DataFrame, support: int = SUPPORT) -> DataFrame:
    """``count_phrases`` over all phrases that any shard finds frequent."""
    docs = docs.select(
        "text",
        F.coalesce("lang", F.lit("und")).alias("lang"),
        F.pmod(F.xxhash64("doc_id"), F.lit(1 << SHARD_BITS)).alias("shard"),
    )
    found, known = [], None
    for lengths in (range(1, 3), range(3, LONGEST + 1)):
        found.append(stored(frequent_in_shards(docs, lengths, known, support), "frequent_in_shards"))
        known = KeyFilter(found[-1])
    anywhere = found[0].unionByName(found[1]).select(F.shiftrightunsigned("key", SHARD_BITS).alias("key")).distinct()
    return stored(count_phrases(docs, KeyFilter(anywhere), support), "frequent_phrases")


def _part(start, length) -> F.Column:
    return F.array_join(F.slice("words", start, length), " ")


def score_phrases(counts: DataFrame) -> DataFrame:
    """``(lang, phrase, a, l, r, score)`` for phrases of two words or more.

    Each is cut in two where that explains it best: ``l`` and ``r`` count the
    parts, and the score is two million times a / (l + r). Phrases that mostly
    stand inside one longer phrase are left out."""
    phrases = counts.where("length > 1").select("lang", "phrase", "length", F.col("f").alias("a"))
    split = phrases.withColumn("words", F.split("phrase", " "))
    cuts = split.select(
        "lang", "phrase", "a", "words", "length", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k")
    ).select(
        "lang", "phrase", "a", "k", _part(F.lit(1), F.col("k")).alias("first"),
        _part(F.col("k") + 1, F.col("length") - F.col("k")).alias("rest"),
    )
    known = counts.where("length > 0")
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"])
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"])
    cuts = cuts.withColumn("score", F.expr("2000000 * cast(a as decimal(20, 0)) div (cast(l as decimal(20, 0)) + r)"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    # The contiguous parts of two words or more of each longer phrase.
    parts = split.where("length > 2").withColumn("size", F.explode(F.expr("sequence(2, length - 1)"))).select(
        "lang", "words", "size", "a", F.explode(F.expr("sequence(1, length - size + 1)")).alias("start")
    )
    around = parts.select("lang", _part(F.col("start"), F.col("size")).alias("phrase"), F.col("a").alias("longer"))
    around = around.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    covered = F.expr(f"longer is not null and 100 * longer >= {COVERED_PERCENT} * a")
    return scored.join(around, ["lang", "phrase"], "left").where(~covered).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score"
    )


def collocations(docs: DataFrame, support: int = SUPPORT, kept: int = KEPT) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``kept`` best phrases of two
    to four words of each language that occur at least ``support`` times.

    ``a``, ``l``, ``r`` count the phrase and the two parts of its best cut, ``n``
    all words of the language. Phrases never reach over punctuation or line ends.
    Null texts hold no words, and documents without a language form ``und``.
    Equal scores rank by ``a``, then by the phrase. Repeated rows count each time."""
    counts = frequent_phrases(docs, support)
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), F.asc("phrase"))
    ranked = score_phrases(counts).withColumn("rank", F.row_number().over(best).cast("long")).where(f"rank <= {kept}")
    totals = counts.where("length = 0").select("lang", F.col("f").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of each language in the documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
