"""Split texts into pieces that byte-pair encoders treat independently.

Pre-tokenizers never join a character that is not white space with white space
after it, so a text can be cut before every space that follows such a
character. The pieces repeat a great deal: each distinct one is encoded once
and the texts are put together from the results.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from sparkload.llm.columns import Codes, gather_runs

# The usual split of byte-level encoders into words, numbers, signs and spaces.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space after a space (UTF-8): there a run of white space must stay together.
_RUN = re.compile(
    rb" (?:[\x09-\x0D\x1C-\x20]|\xC2[\x85\xA0]|\xE1\x9A\x80|\xE2\x80[\x80-\x8A\xA8\xA9\xAF]|\xE2\x81\x9F|\xE3\x80\x80|$)"
)
_PIECE = regex.compile(r"\s*\S+|\s+")


def distinct_pieces(texts: list[bytes | None]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct pieces of some texts, the numbers of the pieces of all texts
    one after another, and how many of them each text has."""
    plain = [t if t and not _RUN.search(t) else b"" for t in texts]
    words = pc.split_pattern(pa.array(plain, pa.large_binary()), " ")
    coded = words.flatten().dictionary_encode()
    numbers = coded.indices.to_numpy().astype(np.int64)
    bounds = words.offsets.to_numpy()
    known = len(coded.dictionary)

    # No space stands before the first word of a text, so it is a piece of its own.
    numbers[bounds[:-1]] = known + np.arange(len(texts))
    others = [t.split(b" ", 1)[0] for t in plain]
    runs = [n for n, t in enumerate(texts) if t and not plain[n]]
    sizes = np.diff(bounds)
    if runs:
        codes, rows = Codes(), np.split(numbers, bounds[1:-1])
        for n in runs:
            found = _PIECE.findall(texts[n].decode())
            rows[n] = np.array([*map(codes.__getitem__, found)], np.int64) + known + len(texts)
        others += [piece.encode() for piece in codes]
        numbers, sizes = np.concatenate(rows), np.array([len(r) for r in rows], np.int64)
    spaced = pc.binary_join_element_wise(pa.scalar(b"", pa.large_binary()), coded.dictionary, pa.scalar(b" ", pa.large_binary()))
    return pa.concat_arrays([spaced, pa.array(others, pa.large_binary())]), numbers, sizes


def encode_texts(encode, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts one after another, and the number of ids of each.

    ``encode`` takes the distinct pieces as an Arrow array of UTF-8, of which
    some may be empty, and returns (ids of all, number of ids of each). Nothing is kept between calls,
    so the memory depends on the size of ``texts`` alone."""
    pieces, numbers, sizes = distinct_pieces(texts)
    ids, counts = encode(pieces)
    starts = np.cumsum(counts) - counts
    totals = np.concatenate([[0], np.cumsum(counts[numbers])])
    return gather_runs(ids, starts[numbers], counts[numbers]), np.diff(totals[np.concatenate([[0], np.cumsum(sizes)])])
