"""Link vectors of high cosine similarity with learned binary codes.

Iterative quantisation turns vectors into balanced bits: the principal axes of
a sample are rotated until their signs lose least. Several such rotations give
each vector several codes, which are cut into tables. Vectors that agree on one
table entry and are near in Hamming distance are compared by the original
vectors, so a link is never wrong; how many are found follows from the number
of tables, which is set by the number of vectors.

Copies of a vector would meet in all pairs. Instead, each vector first joins
the ball of a near leader. By the triangle inequality, any two vectors of a
ball are linked, so these links are counted without being listed.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkload.llm.columns import lists, stored
from sparkload.llm.components import components
from sparkload.session import read_table

COSINE = 0.9
# The rotations are learned on at most this many vectors; all vectors are indexed.
SAMPLE_ROWS = 5000
QUANTISATION_STEPS = 20
# Share of the pairs just at the threshold that should meet in a table.
RECALL = 0.99
CODE_BITS = 64
# Vectors with a stronger common direction than this (their mean squared distance
# from the mean) are indexed as if they had no stronger one: links stay right, but
# fewer are found.
LEAST_SPREAD = 0.4


def learn_rotations(sample: np.ndarray, count: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The sample's mean, and ``count`` projections (dimension x bits) whose signs
    are balanced bits that keep most of the angles."""
    rng = np.random.default_rng(seed)
    mean = sample.mean(axis=0)
    _, axes = np.linalg.eigh((sample - mean).T @ (sample - mean))
    axes = axes[:, ::-1][:, :CODE_BITS]
    projected, bits = (sample - mean) @ axes, axes.shape[1]
    found = []
    for _ in range(count):
        rotation = np.linalg.qr(rng.normal(size=(bits, bits)))[0]
        for _ in range(QUANTISATION_STEPS):
            left, _, right = np.linalg.svd(np.sign(projected @ rotation).T @ projected)
            rotation = (left @ right).T
        found.append(axes @ rotation)
    return mean, np.stack(found)


def centred(cosine: float, spread: float) -> float:
    """The cosine that two unit vectors have once the mean is subtracted.

    Their distance stays, while their squared length falls from 1 to ``spread``."""
    return 1 - (1 - cosine) / spread


def table_plan(rows: int, bits: int, cosine: float) -> tuple[int, int]:
    """(bits of a table's entries, number of tables). Entries are as many as
    there are vectors, and the tables enough for the wanted recall."""
    width = max(4, min(bits, math.ceil(math.log2(max(rows, 2)))))
    agree = (1 - math.acos(cosine) / math.pi) ** width
    return width, math.ceil(math.log(1 - RECALL) / math.log(1 - agree))


def _unit_rows(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors, and which rows have one: ``size`` finite numbers, not all 0."""
    rows = np.zeros((len(column), size))
    for i, row in enumerate(column):
        if row.is_valid and len(row.values) == size and not row.values.null_count:
            rows[i] = row.values.to_numpy(zero_copy_only=False)
    rows[~np.isfinite(rows).all(axis=1)] = 0
    largest = np.abs(rows).max(axis=1, initial=0, keepdims=True)
    rows = np.divide(rows, largest, out=rows, where=largest > 0)
    norms = np.linalg.norm(rows, axis=1, keepdims=True)
    return np.divide(rows, norms, out=rows, where=norms > 0), norms[:, 0] > 0


def encode_vectors(vectors: DataFrame, cosine: float) -> tuple[DataFrame, float]:
    """``(row, unit, code, keys)`` for every usable vector of (row, embedding), and
    the spread of the vectors around their mean."""
    usual = vectors.where("size(embedding) > 0").groupBy(F.size("embedding")).count()
    top = usual.orderBy(F.desc("count"), F.desc("size(embedding)")).first()
    size, rows = (top[0], top[1]) if top else (1, 0)
    sample = vectors.where(F.size("embedding") == size).orderBy(F.xxhash64("row"), "row").limit(SAMPLE_ROWS).select("embedding").toArrow()
    known, real = _unit_rows(sample.column(0).combine_chunks(), size)
    known = known[real] if real.any() else np.eye(size)
    spread = max(LEAST_SPREAD, 1 - float(np.square(known.mean(axis=0)).sum()))
    width, tables = table_plan(rows, min(size, CODE_BITS), centred(cosine, spread))
    per_code = max(1, min(size, CODE_BITS) // width)
    rotations = max(2, -(-tables // per_code))
    learned = vectors.sparkSession.sparkContext.broadcast(learn_rotations(known, rotations))

    def run(batches):
        mean, projections = learned.value
        bits = projections.shape[2]
        for batch in batches:
            units, real = _unit_rows(batch.column(1), size)
            units = units[real]
            codes, keys = [], []
            for number, projection in enumerate(projections):
                signs = (units - mean) @ projection > 0
                padded = np.zeros((len(units), CODE_BITS), bool)
                padded[:, :bits] = signs
                codes.append(np.packbits(padded, axis=1, bitorder="little").view(np.int64)[:, 0])
                for part in range(per_code):
                    entry = signs[:, part * width : (part + 1) * width] @ (1 << np.arange(width, dtype=np.int64))
                    keys.append(entry * (rotations * per_code) + number * per_code + part)
            count = np.full(len(units), 1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).filter(pa.array(real)),
                    lists(units.ravel(), count * size),
                    lists(np.stack(codes[:2], axis=1).ravel(), count * 2),
                    lists(np.stack(keys[:tables], axis=1).ravel(), count * min(tables, len(keys))),
                ],
                ["row", "unit", "code", "keys"],
            )

    return vectors.select("row", "embedding").mapInArrow(
        run, "row long, unit array<double>, code array<long>, keys array<long>"
    ), spread


def _near(a: Column, b: Column, cosine: float) -> Column:
    """Whether two codes differ in no more bits than the angle makes likely (by
    four standard deviations)."""
    flip = math.acos(cosine) / math.pi
    most = math.ceil(2 * CODE_BITS * flip + 4 * math.sqrt(2 * CODE_BITS * flip * (1 - flip)))
    return F.bit_count(a[0].bitwiseXOR(b[0])) + F.bit_count(a[1].bitwiseXOR(b[1])) <= most


def _cosines(pairs: DataFrame, coded: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with ``cosine`` of the original vectors."""
    first = coded.select(F.col("row").alias("a"), F.col("unit").alias("_a"))
    second = coded.select(F.col("row").alias("b"), F.col("unit").alias("_b"))
    product = F.aggregate(F.zip_with("_a", "_b", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    return pairs.join(first, "a").join(second, "b").select("a", "b", product.alias("cosine"))


def link_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for each row of ``vectors``.

    Two vectors are linked if their cosine is at least ``cosine``. No link is
    wrong, and about RECALL of those just at the threshold are found, more of
    closer ones. ``component_id`` is the smallest vec_id that links lead to. Vectors
    that are null, zero, of an unusual length, or hold null or non-finite
    numbers have no links. A row without vec_id takes part and is kept only
    if its group has no id."""
    # Rows are numbered in a written table, so that the numbers stay when tasks run again.
    rows = stored(
        vectors.select("vec_id", "embedding").withColumn("row", F.monotonically_increasing_id()), "vectors"
    )
    coded, spread = encode_vectors(rows.select("row", "embedding"), cosine)
    coded = stored(coded, "vector_codes")
    entries = coded.select("row", "code", F.explode("keys").alias("key"))

    # A ball's radius is half the threshold's angle, less a little for rounding.
    ball = math.cos(math.acos(cosine) / 2) + 1e-9
    leaders = entries.groupBy("key").agg(F.min(F.struct("row", "code")).alias("leader"))
    met = (
        entries.join(leaders, "key")
        .where((F.col("row") != F.col("leader.row")) & _near(F.col("code"), F.col("leader.code"), centred(ball, spread)))
        .select(F.col("row").alias("a"), F.col("leader.row").alias("b")).distinct()
    )
    joined = stored(
        _cosines(met, coded).where(F.col("cosine") >= ball).groupBy("a").agg(F.min("b").alias("b")), "balls"
    )
    # Who has joined another ball leads none.
    members = joined.join(joined.select(F.col("a").alias("b")), "b", "left_anti").select(
        F.col("a").alias("row"), F.col("b").alias("ball")
    )
    balls = stored(
        coded.select("row").join(members, "row", "left").select("row", F.coalesce("ball", "row").alias("ball")), "balls"
    )

    # Vectors of different balls are compared if they share an entry.
    placed = stored(entries.join(balls, "row"), "table_entries")
    there = placed.select("key", "ball").distinct()
    meeting = there.join(there.select("key", F.col("ball").alias("_other")), "key").where("ball < _other")
    others = placed.select("key", F.col("ball").alias("_other"), F.col("row").alias("b"), F.col("code").alias("_code"))
    pairs = (
        meeting.join(placed, ["key", "ball"]).join(others, ["key", "_other"])
        .where(_near(F.col("code"), F.col("_code"), centred(cosine, spread)))
        .select(F.col("row").alias("a"), "b").distinct()
    )
    links = stored(_cosines(pairs, coded).where(F.col("cosine") >= cosine).select("a", "b"), "vector_links")

    across = links.select("a").unionByName(links.select(F.col("b").alias("a"))).groupBy(F.col("a").alias("row")).agg(
        F.count("*").alias("_across")
    )
    sizes = balls.groupBy("ball").agg((F.count("*") - 1).alias("_within"))
    groups = components(links.unionByName(balls.select(F.col("row").alias("a"), F.col("ball").alias("b"))))
    named = (
        rows.select("row", "vec_id")
        .join(groups.withColumnRenamed("node", "row"), "row", "left")
        .withColumn("component", F.coalesce("component", "row"))
    )
    least = named.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return (
        named.join(least, "component")
        .join(balls.join(sizes, "ball"), "row", "left")
        .join(across, "row", "left")
        .select(
            "vec_id",
            (F.coalesce("_within", F.lit(0)) + F.coalesce("_across", F.lit(0))).alias("n_links"),
            "component_id",
            F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"),
        )
    )


def linked_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies among all stored embeddings, and the one to keep of each group."""
    return link_vectors(read_table(spark, tables_dir, "embeddings"))
