"""Byte-level BPE encoding by replaying the merges over a whole vocabulary.

Instead of encoding word after word, a task numbers the distinct words of its
share of the corpus, lays their bytes out in one row of symbols, and keeps an
inverted index from each possible merge to the places where it applies. The
merges are then applied in the order of their ranks, each at all of its places,
and only the pairs beside a merged place are looked at again. The documents are
put together from the encoded words, so a word costs its merges once per task.
"""

from __future__ import annotations

import base64
import heapq
import os

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from sparkload.llm.columns import Codes, add_columns, gather_runs, lists, stored
from sparkload.llm.pieces import WORD_PATTERN, encode_texts
from sparkload.session import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# The new words of this much text are encoded together. Each replay has a cost of its own.
REPLAY_BYTES = 8 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file of base64 tokens and their ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


class Merges:
    """All pairs of tokens that make another token. A token's rank is its id."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.none = max(ranks.values()) + 1  # stands for no token and for no merge
        self.single = np.array([ranks[bytes([b])] for b in range(256)])
        made = np.array([
            (ranks[token[:cut]], ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]).reshape(-1, 3)
        self.by_left = self._index(made, 0)
        self.by_right = self._index(made, 1)

    def _index(self, made: np.ndarray, side: int):
        made = made[np.argsort(made[:, side], kind="stable")]
        return np.searchsorted(made[:, side], np.arange(self.none + 2)), made[:, 1 - side], made[:, 2]

    def beside(self, index, token: int) -> tuple[np.ndarray, np.ndarray]:
        """The partners of ``token`` on the other side, and what each pair makes."""
        cuts, partners, made = index
        return partners[cuts[token] : cuts[token + 1]], made[cuts[token] : cuts[token + 1]]


def _leftmost(places: np.ndarray, nexts: np.ndarray) -> np.ndarray:
    """Of pairs that overlap, as in ``aaa``, every other one from the left."""
    number = np.arange(len(places))
    begins = np.concatenate([[True], nexts[:-1] != places[1:]])
    return (number - np.maximum.accumulate(np.where(begins, number, 0))) % 2 == 0


def replay_merges(words: list[bytes], merges: Merges) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words one after another, and the number of ids of each.

    The result is that of encoding each word alone: always the pair of lowest
    rank first, and the leftmost of equal ones."""
    none = merges.none
    text = np.frombuffer(b"".join(words), np.uint8)
    size, ends = len(text), np.cumsum([len(w) for w in words], dtype=np.int64)
    if not size:
        return np.zeros(0, np.int32), np.zeros(len(words), np.int64)

    # One more place, at the end, is the neighbour of all outer symbols.
    symbols = np.append(merges.single[text], none)
    after, before = np.arange(1, size + 2), np.arange(-1, size)
    after[ends - 1] = after[size] = size
    before[ends[:-1]] = before[0] = size
    known = np.full((none + 1, 1), none)[:, 0]

    def makes(index, token: int, others: np.ndarray) -> np.ndarray:
        partners, made = merges.beside(index, token)
        known[partners] = made
        found = known[others]
        known[partners] = none
        return found

    # The inverted index: for each merge, the places where its pair begins.
    places: dict[int, list[np.ndarray]] = {}
    queue: list[int] = []

    def note(ranks: np.ndarray, at: np.ndarray) -> None:
        real = ranks != none
        ranks, at = ranks[real], at[real]
        order = np.argsort(ranks, kind="stable")
        ranks, at = ranks[order], at[order]
        cuts = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
        for rank, a, b in zip(ranks[cuts].tolist(), cuts, [*cuts[1:], len(at)]):
            if rank not in places:
                places[rank] = []
                heapq.heappush(queue, rank)
            places[rank].append(at[a:b])

    rank_at = np.full(size + 1, none)
    for left in np.unique(symbols[:size]).tolist():
        at = np.flatnonzero(symbols[:size] == left)
        rank_at[at] = makes(merges.by_left, left, symbols[after[at]])
    note(rank_at[:size], np.arange(size))

    while queue:
        rank = heapq.heappop(queue)
        at = np.concatenate(places.pop(rank))
        at = np.unique(at[rank_at[at] == rank])
        if not len(at):
            continue
        lowest = min(merges.beside(index, rank)[1].min(initial=none) for index in (merges.by_left, merges.by_right))
        if lowest < rank:  # a word may have to go on with a lower merge after its first place
            words_at = np.searchsorted(ends, at, side="right")
            first = np.diff(words_at, prepend=-1) > 0
            if not first.all():
                note(np.full((~first).sum(), rank), at[~first])
                at = at[first]
        at = at[_leftmost(at, after[at])]
        gone = after[at]
        symbols[at], symbols[gone], rank_at[gone] = rank, none, none
        right = after[gone]
        after[at], before[right] = right, at
        before[size] = size
        left = before[at]
        rank_at[at] = makes(merges.by_left, rank, symbols[right])
        rank_at[left] = makes(merges.by_right, rank, symbols[left])
        rank_at[size] = none
        changed = np.concatenate([at, left])
        note(rank_at[changed], changed)

    alive = symbols[:size] != none
    totals = np.concatenate([[0], np.cumsum(alive)])
    return symbols[:size][alive].astype(np.int32), np.diff(totals[np.concatenate([[0], ends])])


class ReplayEncoder:
    """Encodes arrays of pieces, replaying the merges over their distinct words."""

    def __init__(self, merges: Merges, pattern: str = WORD_PATTERN):
        self.merges = merges
        self.split = regex.compile(pattern).findall

    def __call__(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, found, sizes = Codes(), [], []
        for piece in pieces.to_numpy(zero_copy_only=False):
            parts = self.split(piece.decode())
            found += map(words.__getitem__, parts)
            sizes.append(len(parts))
        # A word that is a token is taken whole; the others go through the merges.
        keys = [w.encode() for w in words]
        tokens = np.array([self.merges.ranks.get(k, -1) for k in keys], np.int32)
        ids, merged = replay_merges([k for k, t in zip(keys, tokens.tolist()) if t < 0], self.merges)
        counts = np.ones(len(keys), np.int64)
        counts[tokens < 0] = merged
        starts = np.cumsum(tokens >= 0) - 1
        starts[tokens < 0] = (tokens >= 0).sum() + np.cumsum(merged) - merged
        flat = np.concatenate([tokens[tokens >= 0], ids])

        found, sizes = np.array(found, np.int64), np.array(sizes, np.int64)
        totals = np.concatenate([[0], np.cumsum(counts[found])])
        return gather_runs(flat, starts[found], counts[found]), np.diff(totals[np.concatenate([[0], np.cumsum(sizes)])])


def encode(df: DataFrame, rank_file: str, text: str = "text") -> DataFrame:
    """``df`` with ``ids array<int>``, the byte-level BPE ids of the whole text.

    Null and empty texts have no ids. Strings that look like special tokens are
    ordinary text. An ``ids`` column of ``df`` is replaced; every other column
    and every row, repeated ones included, stays."""
    merges = df.sparkSession.sparkContext.broadcast(Merges(read_ranks(rank_file)))

    def start():
        encoder = ReplayEncoder(merges.value)
        return lambda texts: [lists(*encode_texts(encoder, texts))]

    return add_columns(df, "ids array<int>", start, text, REPLAY_BYTES)


def decode(df: DataFrame, rank_file: str, ids: str = "ids") -> DataFrame:
    """``df`` with ``decoded binary``, the bytes that ``ids`` stand for.

    Null and empty id lists decode to no bytes. An id outside the vocabulary
    fails the job. A ``decoded`` column of ``df`` is replaced."""
    ranks = df.sparkSession.sparkContext.broadcast(read_ranks(rank_file))
    kept = df.drop("decoded")

    def run(batches):
        token = {rank: token for token, rank in ranks.value.items()}.__getitem__
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(ids))
            for a in range(0, batch.num_rows, 256):
                part = column.slice(a, 256)
                texts = [b"".join(map(token, row.values.to_numpy(zero_copy_only=False).tolist())) if row.is_valid else b""
                         for row in part]
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(a, 256).columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"]
                )

    return kept.mapInArrow(run, StructType([*kept.schema.fields, StructField("decoded", BinaryType())]))


def document_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document: the number of ids, and digests of the
    ids and of the decoded text to compare two tokenizer versions by."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    ids = encode(docs, path).select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
    )
    digests = decode(ids, path).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
    # Storing limits the batches of texts and ids that the workers hold.
    return stored(digests, "token_digests")
