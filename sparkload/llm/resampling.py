"""Draw documents so that their word statistics come near those of a target collection.

Every run of one to three words is a feature, and features are counted in hashed
buckets. A bucket that is commoner in the target than in the documents gains,
one that is rarer loses, and a document's weight is the sum over its features.
Weights with Gumbel noise are ranked, so the best ones are a draw without
replacement in proportion to how typical of the target a document is.

The bucket of a feature is the CRC32 of its text. A document, brought to single
spaces, is scanned once and the CRC after each word is kept. The CRC of any run
of words follows from the two values at its ends: the earlier one is moved on by
the length of the run, which is a linear step over GF(2), and cancelled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkload.llm.columns import add_columns, as_bytes, byte_slices, stored
from sparkload.session import read_table

BUCKETS = 10_000
FEATURE_WORDS = 3
LEAST_WORDS = 20
DRAWN_PERCENT = 5
SEED = 42
CRC_POLYNOMIAL = 0xEDB88320

# Words are runs of ASCII letters and digits and of all other characters beyond ASCII.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256)
)


def _moved(crc: np.ndarray, table: np.ndarray, row: np.ndarray | int = 0) -> np.ndarray:
    """Look up the four bytes of each CRC in ``table[row]`` and add them up."""
    out = np.zeros_like(crc)
    for k in range(4):
        out ^= table[row, k, (crc >> np.uint32(8 * k)) & np.uint32(255)]
    return out


@cache
def _short_moves() -> np.ndarray:
    """``[n, k, b]``: byte k of a CRC, with value b, after n more zero bytes; n up to 64."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = (step >> np.uint32(1)) ^ np.where(step & 1, np.uint32(CRC_POLYNOMIAL), np.uint32(0))
    moves = [np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]]
    for _ in range(64):
        moves.append(step[moves[-1] & np.uint32(255)] ^ (moves[-1] >> np.uint32(8)))
    return np.stack(moves)


def after_zeros(crc: np.ndarray, count: np.ndarray) -> np.ndarray:
    """CRCs moved on by ``count`` zero bytes each."""
    crc = _moved(crc, _short_moves(), count & 63)
    power, rest = _short_moves()[64:], count >> 6
    while rest.any():
        odd = (rest & 1).astype(bool)
        crc[odd] = _moved(crc[odd], power)
        power, rest = _moved(power[0], power)[None], rest >> 1
    return crc


def feature_crcs(texts: list[bytes | None]) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
    """The number of words of each text and, for each feature length, the text
    number and CRC32 of every feature."""
    rows = [(t or b"").translate(_WORD_BYTES).split() for t in texts]
    counts = np.array([len(r) for r in rows], np.int64)
    words = [word for row in rows for word in row]
    # All texts form one long scan, in which a space stands before each word.
    ends = np.fromiter(accumulate(words, lambda crc, word: crc32(b" " + word, crc), initial=0), np.uint32)
    begins = after_zeros(ends[:-1], np.ones(len(words), np.int64)) ^ np.uint32(crc32(b" "))
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    stops = np.cumsum(sizes + 1)
    starts, text = stops - sizes, np.repeat(np.arange(len(rows)), counts)

    def runs():
        for more in range(min(FEATURE_WORDS, len(words))):
            first = np.arange(len(words) - more)
            first = first[text[first] == text[first + more]]
            last = first + more
            yield text[first], ends[last + 1] ^ after_zeros(begins[first], stops[last] - starts[first])

    return counts, runs()


def bucket_counts(texts: DataFrame) -> DataFrame:
    """``(bucket, n)``: how many features of the column ``text`` fall into each bucket."""

    def count(batches):
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in byte_slices(batch, "text"):
                for _, crcs in feature_crcs(as_bytes(part, "text"))[1]:
                    total += np.bincount(crcs % BUCKETS, minlength=BUCKETS)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    return texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame) -> np.ndarray:
    """The gain of each bucket: 1000 times the logarithm of how much commoner it
    is in ``target`` than in ``docs``, each count raised by one, rounded down."""
    ours, theirs = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for counts, texts in ((ours, docs), (theirs, target)):
        for bucket, n in bucket_counts(texts).collect():  # at most BUCKETS rows
            counts[bucket] = n
    s, t = float(ours.sum()) + BUCKETS, float(theirs.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in zip(ours, theirs)], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``docs`` with ``n_words``, ``n_features`` and ``weight``, the sum of the gains of all features."""

    def start():
        def compute(texts):
            counts, runs = feature_crcs(texts)
            features, weights = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
            for text, crcs in runs:
                features += np.bincount(text, minlength=len(texts))
                weights += np.bincount(text, gains[crcs % BUCKETS], len(texts)).astype(np.int64)
            return [pa.array(counts), pa.array(features), pa.array(weights)]

        return compute

    return add_columns(docs, "n_words long, n_features long, weight long", start)


def with_noise(weighed: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``score``: the weight plus Gumbel noise that depends on seed and doc_id only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))


def with_ranks(scored: DataFrame, percent: int = DRAWN_PERCENT, least_words: int = LEAST_WORDS) -> DataFrame:
    """Add ``rank``, counted from 1, to the best ``percent`` of the documents that
    have at least ``least_words`` words; it is null for all others.

    Rows are sorted over many tasks; a row's rank is its place in its task after
    the rows of all tasks before."""
    able = scored.withColumn("_able", F.expr(f"score is not null and n_words >= {least_words}"))
    order = [F.desc("_able"), F.desc("score"), F.asc("doc_id"), F.asc("weight"), F.asc("n_features")]
    placed = stored(
        able.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id()),
        "ranked",
    )
    # The upper bits of _place number the tasks, so these windows see one row for each.
    tasks = placed.groupBy(F.shiftright("_place", 33).alias("_task")).agg(F.count_if("_able").alias("_n"))
    tasks = tasks.select(
        "_task",
        (F.sum("_n").over(Window.orderBy("_task")) - F.col("_n")).alias("_before"),
        F.expr(f"{percent} * sum(_n) over () div 100").alias("_drawn"),
    )
    rank = F.col("_before") + F.col("_place").bitwiseAND((1 << 33) - 1) + 1
    ranked = placed.withColumn("_task", F.shiftright("_place", 33)).join(F.broadcast(tasks), "_task")
    return ranked.withColumn("rank", F.when(F.col("_able") & (rank <= F.col("_drawn")), rank)).select(*scored.columns, "rank")


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT) -> DataFrame:
    """``(doc_id, n_words, n_features, weight, score, rank)`` for every row of ``docs``.

    Rows with a ``rank`` are the draw. Null and empty texts have no features and
    a weight of 0. Rows without doc_id have no score and are never drawn; ties go
    to the smaller doc_id, and repeated rows are drawn each on its own. An empty
    target is one in which all buckets are equally common."""
    weighed = weigh(docs.select("doc_id", "text"), bucket_gains(docs, target)).drop("text")
    return with_ranks(stored(with_noise(weighed), "weighed"), percent)


def drawn_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents drawn towards the benchmark texts, with the weights of all."""
    docs, target = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return resample(docs, target).select("doc_id", "n_features", "weight", "score", "rank")
