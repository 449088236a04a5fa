"""Pack tokenized documents into training sequences of a fixed length.

Packing depends on nothing but the lengths, and there are no more lengths than
tokens in a sequence. So the plan is made on the histogram of lengths, whatever
the size of the corpus: patterns of two or three lengths that fill a sequence
exactly get repeat counts by non-negative least squares, the counts are rounded
down to what the histogram holds, and the lengths left over are packed best fit
first. The documents are then numbered within their length and take the places
that the plan has for it.
"""

from __future__ import annotations

import math
import os
from collections import defaultdict
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkload.llm.columns import add_columns, gather_runs, stored
from sparkload.llm.pieces import WORD_PATTERN, encode_texts
from sparkload.session import read_table

SEQUENCE_TOKENS = 2048
TOKENIZER = "byte_bpe_50k"
END_OF_DOCUMENT = 0
# Tokens and their places take many times the memory of the text while they are put together.
SLICE_BYTES = 4 << 20
# A length with more pieces than this is numbered in several shares.
SHARE_ROWS = 100_000
FIT_STEPS = 300
# Patterns of three have one of this many short lengths in them, which bounds the plan.
FILLERS = 16


# ---------------------------------------------------------------- tokens

def simple_pieces(pieces: pa.Array) -> np.ndarray:
    """Which pieces are one space and a word of characters up to U+04FF without ``<|``."""
    ends = np.frombuffer(pieces.buffers()[1], np.int64)[pieces.offset : pieces.offset + len(pieces) + 1]
    # Two more bytes stand for those that an empty last piece lacks.
    data = np.append(np.frombuffer(pieces.buffers()[2] or b"", np.uint8)[: ends[-1]], np.zeros(2, np.uint8))
    odd = (data >= 0xD4) | (data == ord(" "))
    odd[:-1] |= (data[:-1] == ord("<")) & (data[1:] == ord("|"))
    before = np.concatenate([[0], np.cumsum(odd, dtype=np.int32)])
    first, second = data[ends[:-1]], data[ends[:-1] + 1]
    # Controls, and the white space that begins with the byte C2, may belong to the space.
    word = (np.diff(ends) > 1) & (second > ord(" ")) & (second != 0xC2)
    return (first == ord(" ")) & word & (before[ends[1:]] - before[ends[:-1]] == 1)


class LibraryEncoder:
    """Ids as the ``tokenizers`` library gives them for a byte-level BPE file.

    Two libraries with the same merges differ in speed and in the Unicode
    version of their word pattern. Pieces of letters up to U+04FF without
    special tokens take the fast one, all others the file's own."""

    def __init__(self, json_text: str, ranks: dict[bytes, int]):
        import tiktoken
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the cores belong to Spark's tasks
        self.exact = Tokenizer.from_str(json_text)
        self.fast = tiktoken.Encoding("pieces", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.opens = np.zeros(max(ranks.values()) + 1, bool)
        self.opens[[rank for token, rank in ranks.items() if token[:1] == b" "]] = True

    def __call__(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        simple = simple_pieces(pieces)
        # Each simple piece begins with its only space, which shows where its ids begin.
        text = b"".join(pieces.filter(pa.array(simple)).to_numpy(zero_copy_only=False)).decode()
        flat = self.fast.encode_to_numpy(text, disallowed_special=()).astype(np.int32)
        begins = np.flatnonzero(self.opens[flat])
        others = [piece.decode() for piece in pieces.filter(pa.array(~simple)).to_pylist()]
        found = [e.ids for e in self.exact.encode_batch_fast(others, add_special_tokens=False)]

        counts = np.zeros(len(pieces), np.int64)
        counts[simple] = np.diff(begins, append=len(flat))
        counts[~simple] = [len(ids) for ids in found]
        starts = np.zeros(len(pieces), np.int64)
        starts[simple] = begins
        starts[~simple] = len(flat) + np.cumsum(counts[~simple]) - counts[~simple]
        return gather_runs(np.concatenate([flat, np.array([*chain(*found)], np.int32)]), starts, counts), counts


def token_pieces(df: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, text: str = "text") -> DataFrame:
    """One row per piece of at most ``capacity`` tokens, with the other columns of ``df``.

    A document is the ids of its whole text and an end-of-document id; a null
    or empty text is that id alone. Longer documents are cut so that only
    their first piece may be short. New columns, which replace those of the
    same name: ``piece int``, ``start long`` (ids before it in the document),
    ``length long`` and ``tokens binary`` (unsigned 32-bit, little-endian).
    ``tokenizer`` is the path of a byte-level BPE without its ending: the
    ``.json`` file and the ``.tiktoken`` ranks of the same vocabulary."""
    from sparkload.llm.merge_replay import read_ranks

    with open(f"{tokenizer}.json", encoding="utf-8") as file:
        files = df.sparkSession.sparkContext.broadcast((file.read(), read_ranks(f"{tokenizer}.tiktoken")))

    def start():
        encoder = LibraryEncoder(*files.value)

        def cut(texts):
            ids, counts = encode_texts(encoder, texts)
            sizes = counts + 1
            ends = np.cumsum(sizes)
            flat = np.full(ends[-1], END_OF_DOCUMENT, "<u4")
            flat[np.delete(np.arange(ends[-1]), ends - 1)] = ids
            pieces = -(-sizes // capacity)
            short = sizes - (pieces - 1) * capacity  # tokens of each first piece
            number = gather_runs(np.arange(pieces.max()), np.zeros(len(pieces), np.int64), pieces)
            first = np.repeat(short, pieces)
            starts = np.where(number > 0, first + (number - 1) * capacity, 0)
            lengths = np.where(number > 0, capacity, first)
            bounds = np.concatenate([[0], np.cumsum(lengths)]) * 4
            tokens = pa.Array.from_buffers(
                pa.binary(), len(lengths), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(flat)]
            )
            rows = pa.StructArray.from_arrays(
                [pa.array(number.astype(np.int32)), pa.array(starts), pa.array(lengths), tokens],
                ["piece", "start", "length", "tokens"],
            )
            return [pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(pieces)]).astype(np.int32)), rows)]

        return cut

    kept = df.drop("piece", "start", "length", "tokens")
    fields = "_pieces array<struct<piece:int,start:bigint,length:bigint,tokens:binary>>"
    cut = add_columns(kept, fields, start, text, SLICE_BYTES)
    return cut.select(*[c for c in kept.columns if c != text], F.inline("_pieces"))


# ---------------------------------------------------------------- plan

def exact_patterns(histogram: np.ndarray, fillers: int = FILLERS) -> np.ndarray:
    """Sets of two or three lengths of the histogram that fill a sequence, as
    rows (a, b, c) with b <= c; a is 0 in those of two, and in those of three
    one of the ``fillers`` most frequent lengths up to a third of a sequence."""
    capacity = len(histogram) - 1
    short = np.arange(1, capacity // 3 + 1)
    short = short[np.argsort(-histogram[short], kind="stable")][:fillers]
    lengths = np.arange(1, capacity)
    a, b = (x.ravel() for x in np.meshgrid(np.append(0, short[histogram[short] > 0]), lengths, indexing="ij"))
    c = capacity - a - b
    good = (b <= c) & (histogram[b] > 0) & (histogram[np.maximum(c, 0)] > 0)
    return np.stack([a[good], b[good], c[good]], axis=1)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, steps: int = FIT_STEPS) -> np.ndarray:
    """How often to use each pattern: the non-negative least-squares fit of the
    patterns' lengths to the histogram, by accelerated projected gradients."""
    size = len(histogram)

    def uses(x):
        total = sum(np.bincount(column, weights=x, minlength=size) for column in patterns.T)
        total[0] = 0
        return total

    # A bound on the curvature: the largest column sum of the normal matrix.
    curve = max(uses(np.ones(len(patterns))).max() * patterns.shape[1], 1.0)
    x = y = np.zeros(len(patterns))
    momentum = 1.0
    for _ in range(steps):
        missing = histogram - uses(y)
        missing[0] = 0
        new = np.maximum(y + missing[patterns].sum(axis=1) / curve, 0)
        faster = (1 + math.sqrt(1 + 4 * momentum**2)) / 2
        y = new + (momentum - 1) / faster * (new - x)
        x, momentum = new, faster
    return x


def best_fit(histogram: np.ndarray, capacity: int) -> dict[tuple, int]:
    """Pack all lengths of a histogram, longest first, each into the sequence
    with the least room that takes it. Equal sequences are handled together.
    Returns patterns, as tuples of (length, times), with their repeats."""
    room: dict[int, dict[tuple, int]] = defaultdict(lambda: defaultdict(int))
    for length in np.flatnonzero(histogram)[::-1].tolist():
        left = int(histogram[length])
        for space in sorted(r for r in room if r >= length):
            for pattern in list(room[space]):
                if not left:
                    break
                # Whole sequences take as many of this length as they hold, one the rest.
                most = space // length
                for times in (most, left % most):
                    number = min(room[space].get(pattern, 0), left // times) if times else 0
                    if number and (times == most or left < most):
                        room[space][pattern] -= number
                        room[space - times * length][(*pattern, (length, times))] += number
                        left -= number * times
                if not room[space][pattern]:
                    del room[space][pattern]
        most = capacity // length
        if left >= most:
            room[capacity - most * length][((length, most),)] += left // most
        if left % most:
            room[capacity - left % most * length][((length, left % most),)] += 1
    packed: dict[tuple, int] = defaultdict(int)
    for patterns in room.values():
        for pattern, number in patterns.items():
            packed[pattern] += number
    return {pattern: number for pattern, number in packed.items() if number}


def plan_sequences(histogram: np.ndarray, capacity: int) -> dict[tuple, int]:
    """Patterns, as tuples of (length, times), and how many sequences use each.
    ``histogram[n]`` is the number of pieces of n tokens; all are packed."""
    left = histogram.astype(np.int64).copy()
    plan: dict[tuple, int] = {((capacity, 1),): int(left[capacity])} if left[capacity] else {}
    left[capacity] = 0
    patterns = exact_patterns(left)
    if len(patterns):
        repeats = fit_repeats(patterns, left.astype(float))
        order = np.argsort(-repeats, kind="stable")
        for (a, b, c), wanted in zip(patterns[order].tolist(), np.round(repeats[order]).astype(int).tolist()):
            if not wanted:
                continue
            times = defaultdict(int)
            for length in (a, b, c):
                if length:
                    times[length] += 1
            number = min(wanted, *(int(left[length]) // n for length, n in times.items()))
            if number > 0:
                plan[tuple(times.items())] = number
                for length, n in times.items():
                    left[length] -= number * n
    for pattern, number in best_fit(left, capacity).items():
        plan[pattern] = plan.get(pattern, 0) + number
    return plan


def slots(plan: dict[tuple, int]) -> list[tuple[int, int, int, int, int, int]]:
    """The plan by length: rows (length, low, high, times, sequence, offset).
    Piece number r of a length, low <= r < high, goes to sequence
    ``sequence + (r - low) // times`` at ``offset + (r - low) % times * length``."""
    used: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for pattern, number in plan.items():
        offset = 0
        for length, times in pattern:
            rows.append((length, used[length], used[length] + number * times, times, sequence, offset))
            used[length] += number * times
            offset += length * times
        sequence += number
    return rows


def pack(df: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``df`` with ``sequence_id long`` and ``offset long`` for each row.

    Each row is a piece of ``length`` tokens, 1 to ``capacity``; other lengths,
    and null, fail the job. Rows of a sequence do not overlap and leave no gap
    between them. Columns of ``df`` with the names of the new ones are
    replaced. An empty table stays empty."""
    spark = df.sparkSession
    length = F.col("length").cast("long")
    fits = F.when(length.between(1, capacity), length).otherwise(
        F.raise_error(F.lit(f"length must be between 1 and {capacity}")).cast("long")
    )
    # The number of a row is written with it, so that it stays the same when tasks run again.
    rows = stored(
        df.drop("sequence_id", "offset").withColumn("length", fits).withColumn("_row", F.monotonically_increasing_id()),
        "packing",
    )
    histogram = np.zeros(capacity + 1, np.int64)
    for n, count in rows.groupBy("length").count().collect():  # at most ``capacity`` rows
        histogram[n] = count
    places = slots(plan_sequences(histogram, capacity))
    if not places:
        return rows.drop("_row").withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})

    # Number the rows of each length; frequent lengths in shares that are numbered on their own.
    shares = F.element_at(
        F.lit((1 + histogram // SHARE_ROWS).tolist()), (F.col("length") + 1).cast("int")
    )
    rows = rows.withColumn("_share", F.pmod(F.xxhash64("_row"), shares))
    by_length = Window.partitionBy("length").orderBy("_share")
    begins = rows.groupBy("length", "_share").agg(F.count("*").alias("_n")).select(
        "length", "_share", (F.sum("_n").over(by_length) - F.col("_n")).alias("_begin")
    )
    order = Window.partitionBy("length", "_share").orderBy("_row")
    numbered = rows.withColumn("_rank", F.row_number().over(order) - 1).join(begins, ["length", "_share"])
    numbered = numbered.withColumn("_rank", F.col("_rank") + F.col("_begin")).drop("_share", "_begin", "_row")

    # The plan has a few rows for each length, so it is small at any corpus size.
    # As an Arrow table it reaches the executors without Python workers of its own.
    names = ["_length", "_low", "_high", "_times", "_sequence", "_offset"]
    plan = spark.createDataFrame(pa.table([*np.array(places, np.int64).T], names))
    number = F.col("_rank") - F.col("_low")
    return (
        numbered.join(
            F.broadcast(plan),
            (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_low")) & (F.col("_rank") < F.col("_high")),
        )
        .withColumn("sequence_id", F.col("_sequence") + F.floor(number / F.col("_times")))
        .withColumn("offset", F.col("_offset") + number % F.col("_times") * F.col("length"))
        .drop("_rank", *plan.columns)
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences,
    with a checksum of its ids."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    pieces = token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return pack(pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens"))


def pack_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Tokenize and pack documents: every piece with its ids and its place."""
    return pack(token_pieces(docs, tokenizer))
