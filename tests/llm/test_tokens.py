"""Encoding, counting and packing against the public tokenizer libraries."""

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sparkload.llm import merge_replay, packing, token_counts
from sparkload.llm.pieces import WORD_PATTERN, encode_texts

FOLDER = os.environ["TOKENIZER_DIR"]
# Made up for the tests: white space of all kinds, marks of special tokens, several scripts.
SIGNS = " \n\t\r  ab'stdreaé\xa0\u3000日本１2!?.ß\x85\x1c🎉ו<|>\x00▁"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    odd = ["".join(rng.choice(SIGNS) for _ in range(rng.randrange(40))) for _ in range(2000)]
    return [*odd, None, "", " ", "a" * 5000, "in the end " * 3000, "x<|endoftext|> y", "<s> </s>", "the the", "the the"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(None if n == 3 else n, t, "old") for n, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)


def test_merge_replay_equals_library_and_decodes_back(docs):
    import tiktoken

    path = os.path.join(FOLDER, merge_replay.RANK_FILE)
    ranks = merge_replay.read_ranks(path)
    library = tiktoken.Encoding("t", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = merge_replay.decode(merge_replay.encode(docs, path), path).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert row.ids == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_digests_are_stored_once_for_every_document(spark, tmp_path):
    import tiktoken

    ranks = merge_replay.read_ranks(os.path.join(FOLDER, merge_replay.RANK_FILE))
    library = tiktoken.Encoding("t", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = {1: "in the end " * 3000, 2: None, 3: "", 4: "a  b\n é"}
    spark.createDataFrame([*texts.items()], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    digests = merge_replay.document_token_digests(spark, str(tmp_path))
    # Only a stored result is computed with small batches for the workers.
    assert digests.inputFiles() and all("token_digests" in file for file in digests.inputFiles())
    found = {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in digests.collect()}
    for n, text in texts.items():
        ids = library.encode_ordinary(text or "")
        written = ",".join(map(str, ids)).encode()
        assert found.pop(n) == (len(ids), hashlib.sha256(written).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())
    assert not found


def test_replay_takes_the_lower_merge_that_appears_first():
    # ab (4) makes abc (3) possible, which must come before the second ab of the word.
    ranks = {b"a": 0, b"b": 1, b"c": 2, b"abc": 3, b"ab": 4, b"abcab": 5}
    ranks |= {bytes([b]): 10 + b for b in range(256) if bytes([b]) not in ranks}
    ids, counts = merge_replay.replay_merges([b"abcab", b"c", b"abab"], merge_replay.Merges(ranks))
    assert (ids.tolist(), counts.tolist()) == ([5, 2, 4, 4], [1, 1, 2])


def test_token_counts_equal_library(docs):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(FOLDER, token_counts.MODEL_FILE)
    library = SentencePieceProcessor(model_file=path)
    for row in token_counts.count_tokens(docs, path).collect():
        assert row.n_tokens == len(library.encode(row.text or "")), repr(row.text)


def test_repeated_pieces_are_encoded_once():
    seen = []

    def encode(pieces):
        seen.extend(pieces.to_pylist())
        return np.arange(len(pieces), dtype=np.int32), np.ones(len(pieces), np.int64)

    def read_back(texts):
        seen.clear()
        ids, counts = encode_texts(encode, texts)
        return [b"".join(seen[i] for i in row) for row in np.split(ids, np.cumsum(counts)[:-1])]

    texts = [b"in the end the end", None, b"", b" the end", b"the end"]
    assert read_back(texts) == [t or b"" for t in texts]
    assert seen.count(b" end") == seen.count(b" the") == 1
    runs = [b"a  b \n c a  b \n c", b"a b", b" \n c "]
    assert read_back(runs) == runs
    assert seen.count(b" \n c") == 1


def test_only_plain_words_take_the_fast_encoder():
    plain = [" the", " café,\n", " a<b|c"]
    others = ["the", "", " ", " a b", " \n", " \xa0x", " \x1cx", " 日本", " a<|b", "  a"]
    pieces = pa.array([p.encode() for p in [*others, *plain, ""]], pa.large_binary())
    for part in (pieces, pieces.slice(3)):
        simple = packing.simple_pieces(part)
        assert [p.decode() for p in part.filter(pa.array(simple)).to_pylist()] == plain


def test_packing_keeps_every_token_in_few_sequences(spark, docs):
    from tokenizers import Tokenizer

    path = os.path.join(FOLDER, packing.TOKENIZER)
    library = Tokenizer.from_file(f"{path}.json")
    numbered = docs.withColumn("doc_id", F.monotonically_increasing_id())
    rows = packing.pack(packing.token_pieces(numbered, path)).collect()
    by_doc = {}
    for row in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        ids = np.frombuffer(row.tokens, "<u4").tolist()
        assert row.start == len(by_doc.setdefault(row.doc_id, [])) and len(ids) == row.length
        assert row.piece == 0 or row.length == packing.SEQUENCE_TOKENS
        by_doc[row.doc_id] += ids
    for row in numbered.collect():
        assert by_doc[row.doc_id] == [*library.encode(row.text or "", add_special_tokens=False).ids, 0]
    end = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == end.get(row.sequence_id, 0)
        end[row.sequence_id] = row.offset + row.length
    assert max(end.values()) <= packing.SEQUENCE_TOKENS
    assert len(end) <= -(-sum(end.values()) // packing.SEQUENCE_TOKENS) + 1


def test_plan_packs_any_histogram():
    rng = np.random.default_rng(2)
    for top in (1, 50, 3000):
        histogram = rng.integers(0, top + 1, 65) * (rng.random(65) < 0.6)
        histogram[0] = 0
        packed = np.zeros(65, int)
        for pattern, number in packing.plan_sequences(histogram, 64).items():
            assert number > 0 and sum(length * times for length, times in pattern) <= 64
            for length, times in pattern:
                packed[length] += times * number
        assert packed.tolist() == histogram.tolist()


def test_empty_table(spark, docs):
    none = docs.where("false")
    packed = packing.pack_texts(none, os.path.join(FOLDER, packing.TOKENIZER))
    assert packed.count() == 0 and {"sequence_id", "offset"} <= {*packed.columns}
    assert token_counts.count_tokens(none, os.path.join(FOLDER, token_counts.MODEL_FILE)).count() == 0
    assert zlib.crc32(b"\0\0\0\0") == 558161692  # a text without ids is the end mark alone
