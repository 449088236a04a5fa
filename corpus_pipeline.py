"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, as a table with the
columns of ``documents``, and writes what it keeps; the last one gives the
tokens of every piece of text and their place in a training sequence.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkload.llm import line_runs, packing, quality_rules, shingle_join
from sparkload.llm.columns import stored
from sparkload.session import read_table

# Documents are near copies if they share this percentage of their shingles of so many words.
COPY_PERCENT = 80
COPY_WORDS = 5


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, with cutoffs certified on the labels."""
    return quality_rules.keep_good_documents(docs, read_table(spark, sf_dir, "labels"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that many of them share."""
    kept = line_runs.drop_common_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return shingle_join.keep_one_of_each(docs, percent=COPY_PERCENT, size=COPY_WORDS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The tokens of every piece of every document, with their place in the training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    return packing.pack_texts(docs.select("doc_id", "text"), tokenizer)


STAGES = [
    ("quality rules", reject_low_quality),
    ("line dedup", drop_shared_lines),
    ("near copies", keep_one_copy),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents, each written before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
