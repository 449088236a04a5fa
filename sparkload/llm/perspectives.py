"""Turn conversations of several parties into training dialogues for each party.

For every speaker the dialogue is rendered once with that speaker as the
assistant and all others as named users. Only the assistant's words are
trained on. Everything is built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkload.session import read_table

# Roles that instruct rather than take part.
NARRATORS = ("system",)
# Turns in one row of the result, which bounds its size; longer dialogues take several rows.
PART_TURNS = 64
END = "<|end|>\n"


def _segment(message: Column, speaker: Column, narrators: Column) -> Column:
    """One rendered turn: its text, and the trained part of it as (start, length)."""
    own = message["role"].eqNullSafe(speaker)
    head = (
        F.when(own, "<|assistant|>\n")
        .when(F.array_contains(narrators, message["role"]), F.concat(F.lit("<|"), message["role"], F.lit("|>\n")))
        .otherwise(F.concat(F.lit("<|user|> "), F.coalesce(message["role"], F.lit("unknown")), F.lit("\n")))
    )
    body = F.concat(message["text"], F.lit(END))
    return F.struct(
        F.concat(head, body).alias("text"),
        F.when(own, F.length(head)).alias("start"),
        F.length(body).alias("length"),
    )


def rotate_perspectives(
    turns: DataFrame, narrators: tuple[str, ...] = NARRATORS, part_turns: int = PART_TURNS
) -> DataFrame:
    """One row per conversation, speaker and part: ``conv_id, speaker, part,
    n_turns, text, trained``.

    ``turns`` has conv_id, turn, role and text; other columns are not used. The
    speakers of a conversation are its roles that are not null or narrators; a
    conversation without any has no rows. ``trained`` lists the characters to
    learn from as (start, length) in ``text``: the speaker's own words and the
    end marks after them. Part n holds the turns numbered from n *
    ``part_turns`` on, and the parts of a dialogue put together are the whole.

    Turns with one number follow each other by role and text; a repeated row
    counts once. Turns without a number have no place in the order: they come
    in parts below 0. A null text is empty, a null role a user called unknown,
    and rows without a conversation id make one conversation. ``<|`` in a
    text is written ``< |``, so that no text can pass for another turn."""
    rows = turns.select(
        "conv_id", "turn", "role", F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |")).alias("text")
    ).distinct()
    unplaced = -1 - F.pmod(F.xxhash64("role", "text"), F.lit(part_turns))
    parts = (
        rows.withColumn("part", F.coalesce(F.floor(F.col("turn") / part_turns), unplaced))
        .groupBy("conv_id", "part")
        .agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("_turns"))
    )
    names = F.lit(list(narrators)).cast("array<string>")
    speakers = (
        turns.where(F.col("role").isNotNull() & ~F.array_contains(names, F.col("role")))
        .select(F.col("conv_id").alias("_conv"), F.col("role").alias("speaker"))
        .distinct()
    )
    # Built once per row, as the text and the spans are both made from it.
    segments = F.transform("_turns", lambda m: _segment(m, F.col("speaker"), names))
    rendered = parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("_conv"))).select(
        "conv_id", "speaker", "part", F.inline(F.array(F.struct(segments.alias("_segments"))))
    )
    begin = F.struct(
        F.lit(0).alias("size"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")
    )
    trained = F.aggregate(
        "_segments",
        begin,
        lambda done, s: F.struct(
            (done["size"] + F.length(s["text"])).alias("size"),
            F.when(
                s["start"].isNotNull(),
                F.concat(
                    done["spans"],
                    F.array(F.struct((done["size"] + s["start"]).alias("start"), s["length"].alias("length"))),
                ),
            ).otherwise(done["spans"]).alias("spans"),
        ),
        lambda done: done["spans"],
    )
    return rendered.select(
        "conv_id", "speaker", "part",
        F.size("_segments").alias("n_turns"),
        F.array_join(F.col("_segments.text"), "").alias("text"),
        trained.alias("trained"),
    )


def rendered_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored conversation as a training dialogue for each of its speakers."""
    return rotate_perspectives(read_table(spark, tables_dir, "conversations"))
