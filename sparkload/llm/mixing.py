"""Mix documents of many sources to given weights and deal them to output shards.

Each source gets a target number of words, and its documents lie in blocks by a
hash of their id. Blocks are drawn in a random order, which starts again once the
source is used up, until the target is reached; the last block is cut there.

How many blocks of each source an output shard gets is drawn from the top down:
the drawn blocks are split between the two halves of the shards as if dealt from
one well shuffled pile (a multivariate hypergeometric draw), then each half
again, down to single shards. The counts always add up, no shard needs to know
of another, and no global shuffle of documents is needed. Each shard then takes
its own run of every source's blocks and orders its documents at random.

All of it is DataFrame expressions, and every random choice hashes a seed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkload.llm.columns import stored
from sparkload.session import read_table

WEIGHTS = (3, 1, 2)
SHARE_PERCENT = 150
MOST_PASSES = 2
# Blocks of each source; many more than shards, so that every shard can have some of each source.
BLOCKS = 4096
SHARDS = 64
SEED = 42

_SPACES = " \t\n\x0b\x0c\r"


def count_words(text: Column) -> Column:
    """The number of runs of characters other than ASCII white space; 0 for null."""
    marks = F.regexp_replace(F.ltrim(text, F.lit(_SPACES)), r"[^ \t-\r]++[ \t-\r]*+", "x")
    return F.coalesce(F.length(marks), F.lit(0)).cast("long")


def uniform(*parts) -> Column:
    """A number between 0 and 1 that depends on the parts only."""
    return (F.shiftrightunsigned(F.xxhash64(*parts), 11).cast("double") + 0.5) / float(1 << 53)


def source_targets(sized: DataFrame, weights: Sequence[int], share_percent: int, most_passes: int) -> DataFrame:
    """``(source, source_number, source_size, target)`` for each source.

    Sources in order, null last, take the weights in turn. Targets are in
    proportion to them, but none is above ``most_passes`` times its source: what
    a source can't give is shared by the others."""
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    sources = sources.withColumn("source_number", number).withColumn(
        "_weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("source_number") % len(weights) + 1).cast("int"))
    )
    most = most_passes * F.col("source_size")
    # Sources reach their limit in this order as the level, the words for one unit of weight, rises.
    before = Window.orderBy(most / F.col("_weight"), "source_number").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = share_percent / 100 * F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(before), F.lit(0))
    weight = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0))
    levels = sources.withColumn("_level", left / weight)
    target = F.least(most.cast("double"), F.col("_weight") * F.max("_level").over(everything))
    return levels.withColumn("target", target).select("source", "source_number", "source_size", "target")


def hypergeometric(total: Column, good: Column, drawn: Column, chance: Column) -> Column:
    """How many good ones are among ``drawn`` out of ``total``, as a draw that
    ``chance``, between 0 and 1, decides. Leaves out numbers ten standard
    deviations away."""
    mean = drawn * good / F.greatest(total, F.lit(1))
    spread = 10 * F.sqrt(mean * (total - good) / F.greatest(total, F.lit(1))) + 10
    low = F.greatest(F.lit(0), drawn + good - total, F.floor(mean - spread)).cast("long")
    high = F.least(good, drawn, F.ceil(mean + spread)).cast("long")

    def next_weight(weight: Column, x: Column) -> Column:
        """How likely x + 1 is, if x has this weight."""
        return weight * (good - x) * (drawn - x) / ((x + 1.0) * (total - good - drawn + x + 1))

    def pick(numbers: Column) -> Column:
        def add(state, x):
            return F.struct((state["sum"] + state["p"]).alias("sum"), next_weight(state["p"], x).alias("p"))

        def walk(state, x):
            found = F.when(state["left"] > 0, x).otherwise(state["x"])
            return F.struct(
                found.alias("x"), (state["left"] - state["p"]).alias("left"), next_weight(state["p"], x).alias("p")
            )

        one = F.lit(1.0).alias("p")
        weights = F.aggregate(numbers, F.struct(F.lit(0.0).alias("sum"), one), add, lambda state: state["sum"])
        begin = F.struct(F.lit(0).cast("long").alias("x"), (chance * weights).alias("left"), one)
        return F.aggregate(numbers, begin, walk, lambda state: state["x"])

    return F.transform(F.array(F.sequence(low, high)), pick)[0]


def split_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """``(shard, source_number, blocks)`` from the drawn blocks of each source.

    ``quotas`` has the columns source_number and quota. All shards get the same
    number of blocks in total, or one more."""
    row = F.sort_array(F.collect_list(F.struct("source_number", "quota")))
    nodes = quotas.groupBy().agg(row.alias("sources"), F.sum("quota").alias("all")).select(
        F.lit(0).cast("long").alias("low"), F.lit(shards).cast("long").alias("high"), "all", "sources"
    )

    def until(shard: Column) -> Column:
        return F.floor(shard * F.col("all") / shards)

    for _ in range((shards - 1).bit_length()):
        middle = F.floor((F.col("low") + F.col("high")) / 2)
        size = F.aggregate("sources", F.lit(0).cast("long"), lambda total, s: total + s["quota"])
        begin = F.struct(
            size.alias("total"), (until(middle) - until(F.col("low"))).alias("wanted"),
            F.expr("cast(array() as array<struct<source_number: int, quota: bigint>>)").alias("taken"),
        )

        def deal(state, source):
            chance = uniform(F.lit(seed), F.col("low"), F.col("high"), source["source_number"])
            taken = hypergeometric(state["total"], source["quota"], state["wanted"], chance)
            part = F.array(F.struct(source["source_number"].alias("source_number"), taken.alias("quota")))
            taken_list = F.concat(state["taken"], part)
            return F.struct(
                (state["total"] - source["quota"]).alias("total"),
                (state["wanted"] - F.element_at(taken_list, -1)["quota"]).alias("wanted"), taken_list.alias("taken"),
            )

        split = nodes.withColumn("middle", middle).withColumn("left", F.aggregate("sources", begin, deal, lambda s: s["taken"]))
        rest = F.zip_with("sources", "left", lambda a, b: F.struct(
            a["source_number"].alias("source_number"), (a["quota"] - b["quota"]).alias("quota")))
        halves = F.array(
            F.struct("low", F.col("middle").alias("high"), F.col("left").alias("sources")),
            F.struct(F.col("middle").alias("low"), "high", rest.alias("sources")),
        )
        whole = F.array(F.struct("low", "high", "sources"))
        nodes = split.select("all", F.inline(F.when(F.col("high") - F.col("low") > 1, halves).otherwise(whole)))
        nodes = nodes.select("low", "high", "all", "sources")
    return nodes.select(F.col("low").alias("shard"), F.inline("sources")).withColumnRenamed("quota", "blocks")


def deal_documents(
    sized: DataFrame, weights: Sequence[int] = WEIGHTS, share_percent: int = SHARE_PERCENT,
    most_passes: int = MOST_PASSES, shards: int = SHARDS, blocks: int = BLOCKS, seed: int = SEED,
) -> DataFrame:
    """``(doc_id, source, size, source_size, target, shards)`` for each row of
    ``sized``, which has the columns doc_id, source and size and should be stored.

    ``shards array<long>`` names the output shard of each copy that the mix takes
    of a document, and is empty without any. Documents without source form a
    source of their own, those without words are taken like others of their
    block but count nothing. Rows with the same doc_id lie in the same block."""
    sources = stored(source_targets(sized, weights, share_percent, most_passes), "sources")
    sized = sized.withColumn("block", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(blocks)))
    named = sources.withColumnRenamed("source", "_source")
    sums = sized.groupBy("source", "block").agg(F.sum("size").alias("words"))
    sums = stored(sums.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source"), "blocks")
    # The drawing order of each source: all blocks in random order, and again for each further pass.
    draws = sums.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(most_passes - 1))))
    order = Window.partitionBy("source_number").orderBy("turn", F.xxhash64(F.lit(seed), "turn", "block"), "block")
    before = F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("words")
    draws = draws.withColumn("room", F.col("target") - before).withColumn("draw", F.row_number().over(order).cast("long"))
    draws = stored(draws.where("room > 0").select("source_number", "block", "turn", "room", "draw"), "drawn_blocks")

    quotas = draws.groupBy("source_number").agg(F.count("*").alias("quota"))
    parts = split_quotas(quotas, shards, seed).where("blocks > 0")
    last = F.sum("blocks").over(Window.partitionBy("source_number").orderBy("shard"))
    own = parts.withColumn("last", last).select(
        "source_number", "shard", F.explode(F.sequence(F.col("last") - F.col("blocks") + 1, F.col("last"))).alias("draw")
    )
    dealt = draws.join(own, ["source_number", "draw"]).groupBy("source_number", "block").agg(
        F.sort_array(F.collect_list(F.struct("turn", "shard", "room"))).alias("turns")
    )
    dealt = sums.join(dealt, ["source_number", "block"], "left").select(
        F.col("source").alias("_source"), F.col("block").alias("_block"), "source_size", "target", "turns"
    )

    # A block's documents are taken in order as long as at least half of each fits into the room left.
    inside = Window.partitionBy("source", "block").orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id", "size")
    middle = F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    placed = sized.withColumn("_middle", middle).join(
        dealt, F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block"))
    )
    fitting = F.filter("turns", lambda turn: F.col("_middle") <= turn["room"])
    shard = F.coalesce(F.transform(fitting, lambda turn: turn["shard"]), F.array().cast("array<long>"))
    return placed.select("doc_id", "source", "size", "source_size", "target", shard.alias("shards"))


def shuffled_shards(dealt: DataFrame, seed: int = SEED) -> DataFrame:
    """The mix itself: one row for each copy of a document, gathered by ``shard``
    and in random order within it."""
    copies = dealt.select(*[c for c in dealt.columns if c != "shards"], F.posexplode("shards").alias("copy", "shard"))
    return copies.repartition("shard").sortWithinPartitions("shard", F.xxhash64(F.lit(seed), "copy", "doc_id"), "doc_id")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document a mix of all sources by their weights takes."""
    docs = read_table(spark, tables_dir, "documents")
    sized = stored(docs.select("doc_id", "source", count_words(F.col("text")).alias("size")), "document_sizes")
    return deal_documents(sized).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken")
    )
