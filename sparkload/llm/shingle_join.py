"""Exact Jaccard join of documents on their word shingles.

The join treats small and large shingle sets differently. Two small sets that
are similar enough have a subset of a fixed size in common, so each lists its
subsets of the sizes that its possible partners call for. That number explodes
with the size of the set, so large sets are found by inverted lists of shingles.
Similar sets differ in few shingles, so it is enough to list the first ones of
each set in an order that all share, as many as may differ and one more. Shingles
that are common among a sample of the documents come last in that order, which
keeps the lists short: a set that lacks a partner mostly lists what only it has.
The boundary is the size from which listing subsets would cost more than the lists.

Documents that meet are compared on their texts. Within a group of copies each
is compared with one pivot first, and only what this leaves apart is compared
in full, so that a group costs about as many comparisons as it has members.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkload.llm.columns import add_columns, as_bytes, byte_slices, gather_runs, lists, releasing, stored, stored_result
from sparkload.llm.components import components
from sparkload.llm.key_filter import KeyFilter
from sparkload.session import read_table

SHINGLE_WORDS = 4
SIMILAR_PERCENT = 85
# An entry of an inverted list costs this many subsets, as the list must be read too.
LIST_COST = 8
# Shingles count as common if one text in so many has at least two different texts with them.
COMMON_SAMPLE = 8
SKETCH_LONGS = 8
# Words of more bytes are hashed one by one.
LONG_WORD = 64
# A task remembers up to this many sets whose keys it has given out.
MOST_SEEN = 1_000_000
# Up to this many text keys are sent to all tasks to find their texts; more are joined.
SENT_KEYS = 2_000_000

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
# The same, with a space for all white space of ASCII.
_PLAIN = _LOWER.translate(bytes(32 if 9 <= c <= 13 else c for c in range(256)))
# Masks of the first 0 to 8 bytes of a little-endian number.
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def words_of(text: bytes | None) -> list[bytes]:
    """Runs of characters other than ASCII white space, with A-Z in lower case."""
    return (text or b"").translate(_LOWER).split()


def shingles(text: bytes | None, size: int) -> set[tuple]:
    """The distinct shingles of a text; one of all words if there are fewer."""
    words = words_of(text)
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {*zip(*(words[i:] for i in range(size)))}


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit mixing function (the finalizer of MurmurHash3)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class Similarity:
    """What a threshold of ``percent`` / 100 implies for sets of given sizes."""

    def __init__(self, percent: int):
        if not 50 < percent <= 100:
            raise ValueError("percent must be above 50 and at most 100")
        self.percent = percent
        self.small = 0
        while self.subsets(self.small + 1) <= LIST_COST * len(self.reaches(self.small + 1)):
            self.small += 1

    def shared(self, a: int, b: int) -> int:
        """The fewest elements that similar sets of sizes a and b share."""
        return -(-self.percent * (a + b) // (100 + self.percent))

    def partners(self, n: int) -> range:
        """The sizes of the sets that can be similar to one of size n."""
        return range(-(-self.percent * n // 100), 100 * n // self.percent + 1)

    def subset_sizes(self, n: int, largest: int) -> list[int]:
        return sorted({self.shared(n, m) for m in self.partners(n) if m <= largest})

    def subsets(self, n: int) -> int:
        return sum(math.comb(n, size) for size in self.subset_sizes(n, 2 * n))

    def reaches(self, n: int) -> np.ndarray:
        """For each place in the order of a set's elements, the largest partner that
        may have no common element before it; ends where no partner is left."""
        first = np.arange(n - self.partners(n)[0] + 1)
        return (n - first) * (100 + self.percent) // self.percent - n

    def subset_keys(self, elements: np.ndarray) -> np.ndarray:
        """A key for each subset that a small set may share with another small one."""
        values, keys = mix(elements + np.uint64(0x9E3779B97F4A7C15)), []
        for size in self.subset_sizes(len(elements), self.small):
            sums = [values[list(chosen)].sum() for chosen in combinations(range(len(elements)), size)]
            keys.append(mix(np.array(sums, np.uint64) + np.uint64(size)))
        return np.concatenate(keys)

    def listed(self, counts: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(chosen, reaches)``: the places of the elements that sets list as keys.

        ``counts`` has the sizes of the sets and ``common`` tells for the elements of
        all, one set after another, whether they are common; those are listed last."""
        ends = np.cumsum(counts)
        starts = np.repeat(ends - counts, counts)
        rare = np.concatenate([[0], np.cumsum(~common)])
        before = rare[:-1] - rare[starts]  # rare elements of the same set before each
        order = np.where(common, np.repeat(rare[ends] - rare[ends - counts], counts) + np.arange(len(common)) - starts - before, before)
        lengths = np.where(100 * counts // self.percent > self.small, counts + self.percent * -counts // 100 + 1, 0)
        chosen = np.flatnonzero(order < np.repeat(lengths, counts))
        n = np.repeat(counts, counts)[chosen]
        return chosen, (n - order[chosen]) * (100 + self.percent) // self.percent - n

    def keys(self, elements: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(keys, reaches)`` of a set, given as distinct 64-bit hashes in order and
        whether each is common. Similar sets share a key that reaches both sizes."""
        chosen, reaches = self.listed(np.array([len(elements)]), common)
        if not 0 < len(elements) <= self.small:
            return elements[chosen], reaches
        keys = self.subset_keys(elements)
        return np.concatenate([keys, elements[chosen]]), np.concatenate([np.full(len(keys), self.small), reaches])


def hashed_words(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of some texts, one text after another, and
    how many words each has."""
    text = b" ".join([*(t or b"" for t in texts), b" " * 8]).translate(_PLAIN)
    inside = np.frombuffer(text, np.uint8) != ord(" ")
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    # Eight bytes from every place on; what follows the word is masked out.
    blocks = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    hashes = mix(sizes.astype(np.uint64))
    longer, at = np.arange(len(sizes)), 0
    while len(longer) and at < LONG_WORD:
        block = blocks[starts[longer] + at] & _FIRST_BYTES[np.minimum(sizes[longer] - at, 8)]
        hashes[longer] = mix(hashes[longer] ^ block)
        at += 8
        longer = longer[sizes[longer] > at]
    if len(longer):
        from xxhash import xxh64_intdigest

        ends = (starts + sizes)[longer].tolist()
        hashes[longer] = [xxh64_intdigest(text[a:b]) for a, b in zip(starts[longer].tolist(), ends)]
    bounds = np.cumsum([0, *(len(t or b"") + 1 for t in texts)])
    return hashes, np.diff(np.searchsorted(starts, bounds))


def hashed_shingles(texts: list[bytes | None], size: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingle sets of some texts as sorted 64-bit hashes, one set after
    another, and the size of each set."""
    words, lengths = hashed_words(texts)
    factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    totals = np.zeros(len(words), np.uint64)
    for i in range(min(size, len(words))):
        totals[: len(words) - i] += words[i:] * factors[i]
    # Shingles do not reach into the next text; a text with fewer words has one of them all.
    firsts = np.cumsum(lengths) - lengths
    counts = np.where(lengths < size, np.minimum(lengths, 1), lengths - size + 1)
    short = np.flatnonzero((lengths > 0) & (lengths < size))
    totals[firsts[short]] = size - lengths[short]
    for i in range(size - 1):
        longer = short[lengths[short] > i]
        totals[firsts[longer]] += words[firsts[longer] + i] * factors[i]

    elements = mix(gather_runs(totals, firsts, counts))
    ends = np.cumsum(counts)
    for a, b in zip((ends - counts).tolist(), ends.tolist()):
        elements[a:b].sort()
    new = np.append(True, elements[1:] != elements[:-1])[: len(elements)]
    new[(ends - counts)[counts > 0]] = True
    before = np.concatenate([[0], np.cumsum(new)])
    return elements[new], before[ends] - before[ends - counts]


def split_sets(elements: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    return np.split(elements, np.cumsum(counts)[:-1])


def set_ids(elements: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One signed 64-bit number for each of some sets, which stand one after another."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(elements), dtype=np.uint64)])
    ends = np.cumsum(counts)
    return mix(sums[ends] - sums[ends - counts] + counts.astype(np.uint64)).view(np.int64)


def sketch(elements: np.ndarray) -> np.ndarray:
    """For each of 512 shares of all hashes, whether the set has an odd number in it."""
    counts = np.bincount((elements >> np.uint64(55)).astype(np.int64), minlength=64 * SKETCH_LONGS)
    return np.packbits(counts.astype(np.uint8) & 1).view(np.int64)


def describe_sets(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with ``n_shingles long``, ``set_id long``, which is null for texts
    without words and equal for texts with the same shingles, and ``sketch``."""

    def start():
        def compute(texts):
            elements, counts = hashed_shingles(texts, size)
            ids = pa.array(set_ids(elements, counts), mask=counts == 0)
            sketches = [sketch(own) for own in split_sets(elements, counts)]
            return [pa.array(counts), ids, lists(np.concatenate(sketches), np.full(len(counts), SKETCH_LONGS))]

        return compute

    return add_columns(docs, "n_shingles long, set_id long, sketch array<long>", start)


def common_shingles(docs: DataFrame, size: int) -> DataFrame:
    """``(key)``: shingles that several different texts of a sample have."""

    def emit(batches):
        for batch in batches:
            for part in byte_slices(batch, "text"):
                elements, counts = hashed_shingles(as_bytes(part, "text"), size)
                owners = np.repeat(set_ids(elements, counts), counts)
                yield pa.RecordBatch.from_arrays([pa.array(elements.view(np.int64)), pa.array(owners)], ["key", "set_id"])

    sample = docs.select("text").where(F.pmod(F.xxhash64("text"), F.lit(COMMON_SAMPLE)) == 0)
    owners = sample.mapInArrow(releasing(emit), "key long, set_id long").groupBy("key")
    return owners.agg(F.min("set_id").alias("a"), F.max("set_id").alias("b")).where("a <> b").select("key")


def shared_keys(docs: DataFrame, percent: int = SIMILAR_PERCENT, size: int = SHINGLE_WORDS) -> DataFrame:
    """``(key, set_id, n, reach)`` for all keys that different shingle sets have in
    common. Sets of ``n`` shingles are only found by keys that reach each other's size."""
    common = KeyFilter(stored(common_shingles(docs, size), "common_shingles"))
    names = ["key", "set_id", "n", "reach"]

    def emit(batches):
        similarity, seen = Similarity(percent), set()
        for batch in batches:
            for part in byte_slices(batch, "text", 2 << 20):
                if len(seen) > MOST_SEEN:
                    seen.clear()
                elements, counts = hashed_shingles(as_bytes(part, "text"), size)
                ids = set_ids(elements, counts)
                new = np.zeros(len(ids), bool)  # a copy has the same keys
                new[np.unique(ids, return_index=True)[1]] = True
                new &= [own not in seen for own in ids.tolist()]
                seen.update(ids.tolist())
                elements, counts, ids = elements[np.repeat(new, counts)], counts[new], ids[new]

                chosen, reaches = similarity.listed(counts, common.has(elements))
                owners = np.repeat(np.arange(len(ids)), counts)[chosen]
                rows = [np.stack([elements[chosen].view(np.int64), ids[owners], counts[owners], reaches])]
                ends = np.cumsum(counts)
                for i in np.flatnonzero((counts > 0) & (counts <= similarity.small)).tolist():
                    keys = similarity.subset_keys(elements[ends[i] - counts[i] : ends[i]]).view(np.int64)
                    rows.append(np.stack([keys, *(np.full(len(keys), v) for v in (ids[i], counts[i], similarity.small))]))
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in np.concatenate(rows, axis=1)], names)

    def meet(batches):
        """Of rows sorted by key and set, the distinct ones whose key has several sets."""
        rows = np.zeros((4, 0), np.int64)  # the last row so far
        told = False  # whether it has been given out
        for batch in batches:
            rows = np.concatenate([rows, [column.to_numpy() for column in batch.columns]], axis=1)
            if not rows.shape[1]:
                continue
            keys, sets = rows[:2]
            rows = rows[:, np.append(True, (keys[1:] != keys[:-1]) | (sets[1:] != sets[:-1]))]
            alike = rows[0, 1:] == rows[0, :-1]
            out = np.append(alike, False) | np.append(False, alike)
            last = bool(out[-1]) or (len(out) == 1 and told)
            out[0] &= not told
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in rows[:, out]], names)
            rows, told = rows[:, -1:], last

    schema = "key long, set_id long, n long, reach long"
    keys = docs.select("text").mapInArrow(releasing(emit), schema)
    return keys.repartition("key").sortWithinPartitions("key", "set_id").mapInArrow(releasing(meet), schema)


def compare(pairs: DataFrame, texts: DataFrame, percent: int = SIMILAR_PERCENT, size: int = SHINGLE_WORDS) -> DataFrame:
    """The pairs (a, b) whose texts are similar, by the shingles themselves."""

    def may_pass(part):
        """Which pairs are similar by the hashes of their shingles, which takes less time."""
        firsts = split_sets(*hashed_shingles(as_bytes(part, "text_a"), size))
        found, last, own = [], None, None
        for j, first, text in zip(part.column(1).to_pylist(), firsts, as_bytes(part, "text_b")):
            if j != last:
                last, own = j, hashed_shingles([text], size)[0]
            both = np.sort(np.concatenate([first, own]))
            shared = np.count_nonzero(both[1:] == both[:-1])
            found.append(100 * shared >= percent * (len(both) - shared))
        return np.array(found, bool)

    def run(batches):
        last, own = None, set()
        for batch in batches:
            found = []
            for part in byte_slices(batch, "text_a"):
                part = part.filter(pa.array(may_pass(part)))
                a, b = part.column(0).to_pylist(), part.column(1).to_pylist()
                for i, j, text_a, text_b in zip(a, b, as_bytes(part, "text_a"), as_bytes(part, "text_b")):
                    if j != last:
                        last, own = j, shingles(text_b, size)
                    other = shingles(text_a, size)
                    both = len(own & other)
                    if 100 * both >= percent * (len(own) + len(other) - both):
                        found.append((i, j))
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.int64())], ["a", "b"]
            )

    first = texts.select(F.col("set_id").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("set_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b").mapInArrow(releasing(run), "a long, b long")


def _may_be_similar(percent: int):
    """Whether sets with the columns (n_shingles, sketch) of ``a`` and ``b`` may be
    similar. Each shingle that only one set has changes one bit of a sketch, so
    sketches differ in no more bits than the sets do in shingles."""
    sizes = F.col("a.n_shingles") + F.col("b.n_shingles")
    bits = sum(F.bit_count(F.col("a.sketch")[i].bitwiseXOR(F.col("b.sketch")[i])) for i in range(SKETCH_LONGS))
    return (100 + percent) * bits <= (100 - percent) * sizes


def similar_sets(docs: DataFrame, sets: DataFrame, percent: int, size: int) -> DataFrame:
    """``(node, component)`` for the shingle sets that are linked to others.

    ``sets`` has the set_id, n_shingles, sketch and text_key of every document."""
    members = stored(shared_keys(docs, percent, size), "shared_keys")
    # One row for each set that meets another.
    meeting = stored(
        sets.join(members.select("set_id").distinct(), "set_id", "left_semi")
        .groupBy("set_id")
        .agg(*[F.min(c).alias(c) for c in ("text_key", "n_shingles", "sketch")]),
        "meeting_sets",
    )

    def similar(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) that are similar by their texts."""
        pairs = stored(pairs, "set_pairs")
        ends = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
        wanted = stored(meeting.join(ends, "set_id", "left_semi").select("set_id", "text_key"), "wanted_texts")
        few = F.broadcast(wanted) if wanted.count() <= SENT_KEYS else wanted
        texts = docs.select("text", F.xxhash64("text").alias("text_key")).join(few, "text_key")
        texts = stored(texts.groupBy("set_id").agg(F.first("text").alias("text")), "texts")
        return stored(compare(pairs, texts, percent, size), "set_links")

    def sketched(pairs: DataFrame) -> DataFrame:
        first = meeting.select(F.col("set_id").alias("_a"), F.struct("n_shingles", "sketch").alias("a"))
        second = meeting.select(F.col("set_id").alias("_b"), F.struct("n_shingles", "sketch").alias("b"))
        both = pairs.join(first, "_a").join(second, "_b").where(_may_be_similar(percent))
        return both.select(F.col("_a").alias("a"), F.col("_b").alias("b"))

    # Each set meets one pivot, the one it shares most keys with. The original of a group
    # of copies has more keys in common with the others than they have with each other.
    scores = members.groupBy("set_id").agg(F.count("*").alias("score"))
    pivots = members.join(scores, "set_id").groupBy("key").agg(
        F.max(F.struct("score", F.col("set_id").alias("b"), F.col("n").alias("b_n"), F.col("reach").alias("b_reach"))).alias("_p")
    ).select("key", "_p.*")
    pivoted = (
        members.join(pivots, "key").where("set_id <> b and n <= b_reach and b_n <= reach")
        .groupBy(F.col("set_id").alias("_a"), F.col("b").alias("_b")).count()
        .groupBy("_a").agg(F.max_by("_b", F.struct("count", "_b")).alias("_b"))
    )
    links = similar(sketched(pivoted))
    groups = components(links)

    # Sets that share a key and are still apart are compared in full.
    named = members.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "key", "set_id", "n", "reach", F.coalesce("component", "set_id").alias("group")
    )
    apart = named.groupBy("key").agg(F.min("group").alias("_low"), F.max("group").alias("_high")).where("_low < _high")
    rest = stored(named.join(apart.select("key"), "key", "left_semi"), "sets_apart")
    pairs = rest.alias("a").join(
        rest.alias("b"), F.expr("a.key = b.key and a.group < b.group and a.n <= b.reach and b.n <= a.reach")
    )
    pairs = pairs.select(F.col("a.set_id").alias("_a"), F.col("b.set_id").alias("_b")).distinct()
    more = similar(sketched(pairs))
    return components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))


def group_documents(docs: DataFrame, percent: int, size: int) -> DataFrame:
    """``join_documents`` with the ``text_key`` of each row and its ``group``, which
    is null for texts without words. Groups may have the same component_id if
    different texts have the same doc_id."""
    sets = stored(
        describe_sets(docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text"), size).drop("text"), "sets"
    )
    groups = similar_sets(docs, sets, percent, size)
    grouped = sets.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "group", F.coalesce("component", "set_id")
    )
    least = grouped.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(least, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "text_key", "group"
    )


def join_documents(docs: DataFrame, percent: int = SIMILAR_PERCENT, size: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for each row of ``docs``.

    Documents are linked if their sets of ``size``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100; shorter texts have one shingle of
    all their words. ``component_id`` is the smallest doc_id that links lead
    to. Null texts and texts without words have no shingles and no links. A row
    without doc_id takes part and gets the component of its group, if that has
    any id. Sets are told apart by 64-bit hashes; similarity is exact."""
    return group_documents(docs, percent, size).select("doc_id", "n_shingles", "component_id")


def joined_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return join_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def keep_one_of_each(docs: DataFrame, percent: int = SIMILAR_PERCENT, size: int = SHINGLE_WORDS) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group one row stays, of
    those with the smallest doc_id. Rows without doc_id and texts without words
    stay. A doc_id may stand for several texts; each is judged on its own."""
    rows = stored_result(
        lambda: group_documents(docs.select("doc_id", "text"), percent, size)
        .where("doc_id is not null and group is not null")
        .select("doc_id", "text_key", "group", "component_id"),
        "grouped",
    )
    # Groups with several rows of the smallest doc_id: one of their texts stays, once.
    several = stored(
        rows.where("doc_id = component_id").groupBy("group", "doc_id")
        .agg(F.min("text_key").alias("text_key"), F.count("*").alias("n")).where("n > 1").drop("n"),
        "repeated",
    )
    copies = rows.where("doc_id <> component_id").select("doc_id", "text_key").unionByName(
        rows.where("doc_id = component_id").join(several.select("group"), "group", "left_semi").select("doc_id", "text_key")
    )
    keyed = docs.withColumn("_text_key", F.xxhash64("text"))

    def among(keys: DataFrame, how: str) -> DataFrame:
        keys = keys.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
        return keyed.join(keys, (F.col("doc_id") == F.col("_id")) & (F.col("_text_key") == F.col("_key")), how)

    once = among(several, "left_semi").dropDuplicates(["doc_id", "_text_key"])
    return among(copies.distinct(), "left_anti").unionByName(once).select(*docs.columns)
