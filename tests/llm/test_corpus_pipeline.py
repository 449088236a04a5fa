"""Stages of the corpus pipeline on small rows made up for the tests."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from sparkload.llm import packing, shingle_join
from sparkload.llm.columns import BATCH_CONF, releasing, stored


def similarity(a, b, size):
    a, b = (shingle_join.shingles(t.encode(), size) for t in (a, b))
    return len(a & b) / len(a | b)


def test_near_copies_go_from_four_fifths_of_five_word_shingles(spark):
    words = [f"w{n}" for n in range(50)]
    text, copy = " ".join(words), " ".join([*words[:25], "new", *words[26:]])
    apart = " ".join([*words[:12], "one", *words[13:37], "two", *words[38:]])
    assert similarity(text, copy, 5) >= 0.8 and similarity(text, copy, 4) < 0.85
    assert max(similarity(t, apart, 5) for t in (text, copy)) < 0.8
    docs = spark.createDataFrame([(1, text), (2, copy), (3, apart)], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_copy(spark, docs, "").collect()
    assert sorted(r.doc_id for r in kept) == [1, 3]


def test_packed_sequences_hold_the_tokens_of_every_text(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], f"{packing.TOKENIZER}.json"))
    texts = {1: "a short text", 2: "in the end " * 1500, 3: "", 4: "another short text"}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    found = {n: [] for n in texts}
    for row in sorted(corpus_pipeline.pack_sequences(spark, docs, "").collect(), key=lambda r: r.start):
        tokens = np.frombuffer(row.tokens, "<u4").tolist()
        assert len(tokens) == row.length and row.offset + row.length <= packing.SEQUENCE_TOKENS
        found[row.doc_id] += tokens
    assert found == {n: [*library.encode(t, add_special_tokens=False).ids, packing.END_OF_DOCUMENT] for n, t in texts.items()}


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    texts = spark.range(0, 2000, 1, 1).select(F.repeat(F.lit("x"), 20_000).alias("text"))
    found = stored(texts.mapInArrow(sizes, "size long"), "sizes").collect()
    assert sum(r.size for r in found) >= 40_000_000 and max(r.size for r in found) < 12_000_000
    assert spark.conf.get(BATCH_CONF, None) is None


def stored_bytes(spark):
    folder = Path(spark.conf.get("spark.checkpoint.dir"))
    return {path: path.stat().st_size for path in folder.rglob("*.parquet")}


def test_one_copy_of_each_leaves_no_texts_on_disk(spark):
    # Made-up texts of random words, of which each has a near copy.
    words = F.expr("transform(sequence(1, 300), n -> hex(xxhash64(id div 2, n)))")
    end = F.when(F.col("id") % 2 == 1, " end").otherwise("")
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.concat(F.array_join(words, " "), end).alias("text"))
    docs = stored(docs, "texts_with_copies")
    before = stored_bytes(spark)
    kept = corpus_pipeline.keep_one_copy(spark, docs, "")
    after = stored_bytes(spark)
    assert before.keys() <= after.keys()
    assert sum(after.values()) - sum(before.values()) < 100_000
    assert sorted(r.doc_id for r in kept.collect()) == [*range(0, 400, 2)]


def test_stored_tokens_take_less_space_than_in_memory(spark):
    numbers = F.expr("transform(sequence(1, 1000), n -> lpad(hex(pmod(xxhash64(id, n), 4096)), 8, '0'))")
    before = stored_bytes(spark)
    stored(spark.range(0, 500, 1, 1).select(F.unhex(F.array_join(numbers, "")).alias("tokens")), "tokens")
    assert sum(stored_bytes(spark).values()) - sum(before.values()) < 0.75 * 4 * 500 * 1000


def test_a_worker_returns_the_memory_of_its_task():
    def resident():
        with open("/proc/self/statm") as file:
            return int(file.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")

    last = []

    def run(batches):
        blocks = [b"x" * 100_000 for _ in range(2000)]
        last.append(b"x" * 100_000)  # stays behind the others, so that the heap cannot shrink from its end
        yield len(blocks)

    before = resident()
    assert [*releasing(run)([])] == [2000]
    assert resident() - before < 50_000_000


def test_packing_plans_without_python_workers(spark):
    lengths = spark.range(0, 3000, 1, 3).select((F.col("id") % 700 + 1).alias("length"))
    packing.pack(lengths).collect()  # compiles what it needs
    made = []
    parallelize = type(spark.sparkContext).parallelize

    def watched(context, rows, *more):
        made.append(rows)
        return parallelize(context, rows, *more)

    type(spark.sparkContext).parallelize = watched
    try:
        assert packing.pack(lengths).count() == 3000
    finally:
        type(spark.sparkContext).parallelize = parallelize
    assert not made
