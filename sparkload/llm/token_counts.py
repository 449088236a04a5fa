"""Count a document's tokens without making its ids.

A sentence-piece model never joins a letter with the space after it, so the
number of pieces of a text is a sum over its pre-tokens (a run of spaces and
the word after it). Each task keeps the distinct pre-tokens of its share of the
corpus with their piece counts, each counted once, joins them to the
pre-tokens of its documents by number, and sums.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkload.llm.columns import Codes, add_columns
from sparkload.session import read_table

MODEL_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
MOST_PRETOKENS = 1_000_000

_PRETOKEN = re.compile(rb" ( *[^ ]*)")
_SPACE_SIGN = "\u2581".encode()  # the model's own sign for a space


class PretokenCounts:
    """Piece counts by distinct pre-token, for one task.

    The model puts a space before every text, so each pre-token begins with a
    space, which its key leaves out."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        self.clear()

    def clear(self) -> None:
        self.codes = Codes()
        self.counts = np.zeros(0, np.int64)

    def _count(self, keys: list[bytes]) -> np.ndarray:
        texts = [k.decode() for k in keys]
        # A single space alone is one piece; the model gives an empty text none.
        return np.array([len(ids) if t else 1 for t, ids in zip(texts, self.model.encode(texts, num_threads=1))])

    def totals(self, texts: list[bytes | None]) -> np.ndarray:
        """The number of tokens of each text; null and empty ones have none."""
        if len(self.codes) > MOST_PRETOKENS:
            self.clear()
        known, rows = len(self.codes), []
        for text in texts:
            text = (text or b"").replace(_SPACE_SIGN, b" ")
            if b"  " in text or text[:1] == b" ":
                keys = _PRETOKEN.findall(b" " + text)
            else:
                keys = text.split(b" ") if text else []
            rows.append(np.array([*map(self.codes.__getitem__, keys)], np.int64))
        if new := self.codes.since(known):
            self.counts = np.concatenate([self.counts, self._count(new)])
        return np.array([self.counts[row].sum() for row in rows], np.int64)


def count_tokens(df: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """``df`` with ``n_tokens long``, the length of the whole text in tokens of
    the sentence-piece model, without begin and end tokens.

    Null and empty texts have 0. Strings such as ``<s>`` are ordinary text. An
    ``n_tokens`` column of ``df`` is replaced; all other columns and rows stay."""
    with open(model_file, "rb") as file:
        model = df.sparkSession.sparkContext.broadcast(file.read())

    def start():
        counts = PretokenCounts(model.value)
        return lambda texts: [pa.array(counts.totals(texts))]

    return add_columns(df, "n_tokens long", start, text)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it is longer
    than a training context."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, path).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )
