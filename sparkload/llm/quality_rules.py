"""Filter documents by rules whose cutoffs are certified on labelled documents.

Each rule rejects documents whose share of something (symbols, repeated lines,
repeated words, capitals) is above a cutoff. One half of the labelled documents
of a stratum proposes the cutoff that parts good from bad best. The other half
must then show, by an exact binomial bound, that the rule rejects no more than
a stated share of good documents. The error probability is divided by the
number of rules and strata, so that all guarantees hold together. A rule
without a guarantee rejects nothing in that stratum.

Below some number of labels no cutoff can be proved, however good it is. The
strata with fewer are therefore taken as one: they share their cutoffs, and the
guarantee is about the good documents of all of them together.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkload.llm.columns import add_columns, stored
from sparkload.session import read_table

MIN_WORDS = 50
MOST_REPEATED_PERCENT = 50
# At most this share of a stratum's good documents may be rejected by one rule,
# except with this probability over all rules and strata.
FALSE_REJECTIONS = 0.01
ERROR = 0.05
# A wrongly rejected good document counts as much as this many bad ones kept.
GOOD_WEIGHT = 20
STEPS = 1000  # cutoffs are multiples of 1 / STEPS
MOST_SENT_CUTOFFS = 100_000

RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_text_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}

_SPACES = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(65, 91))
MEASURES = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_text_lines", "n_dup_lines", "n_repeat_words")


def measure_text(text: bytes) -> tuple[int, ...]:
    """The MEASURES of one UTF-8 text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip(_SPACES)]
    triples = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len({*triples}) < len(triples):
        times = Counter(triples)
        found = np.zeros(len(words), bool)
        at = np.flatnonzero([times[t] > 1 for t in triples])
        found[at] = found[at + 1] = found[at + 2] = True
        repeated = int(found.sum())
    letters = b"".join(words)
    return (
        len(words),
        len(letters.decode()),
        len(letters) - len(letters.translate(None, _SYMBOLS)),
        len(letters) - len(letters.translate(None, _CAPITALS)),
        len(lines),
        len(lines) - len({*lines}),
        repeated,
    )


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts that the rules use, for the whole text.

    Words are runs of characters other than ASCII white space. Null and empty
    texts have counts of 0. Columns with the new names are replaced."""

    def start():
        def compute(texts):
            rows = np.array([measure_text(t or b"") for t in texts], np.int64)
            return [pa.array(column) for column in rows.T]

        return compute

    return add_columns(docs, ", ".join(f"{name} long" for name in MEASURES), start, text)


def chance_of_at_most(k: int, n: int, p: float) -> float:
    """P(X <= k) for a binomial X of n trials with probability p, exactly."""
    i = np.arange(k + 1)
    factorials = np.concatenate([[0.0], np.cumsum(np.log(np.arange(1, n + 1)))])
    logs = factorials[n] - factorials[i] - factorials[n - i] + i * math.log(p) + (n - i) * math.log1p(-p)
    return float(min(1.0, np.exp(logs - logs.max()).sum() * math.exp(logs.max())))


def fewest_trials(limit: float, error: float) -> int:
    """How many good documents it takes to prove a cutoff that rejects none of them."""
    return math.ceil(math.log(error) / math.log1p(-limit))


def certified_cutoff(counts: pd.DataFrame, limit: float, error: float) -> int | None:
    """The cutoff of one rule in one stratum, or None without a guarantee.

    ``counts`` has columns step, good, holdout, n: how many labelled documents
    have this share, in steps. Documents above the cutoff are rejected."""

    def above(good: bool, holdout: bool) -> np.ndarray:
        own = counts[(counts["good"] == good) & (counts["holdout"] == holdout)]
        at = np.bincount(own["step"], weights=own["n"], minlength=STEPS + 1)
        return np.concatenate([np.cumsum(at[::-1])[::-1][1:], [0]])

    gain = above(False, False) - GOOD_WEIGHT * above(True, False)
    cutoff = STEPS - int(np.argmax(gain[::-1]))  # the most lenient of equal ones
    if gain[cutoff] <= 0:
        return None
    trials = int(counts.loc[counts["good"] & counts["holdout"], "n"].sum())
    wrong = int(above(True, True)[cutoff])
    return cutoff if trials and chance_of_at_most(wrong, trials, limit) <= error else None


def _shares() -> dict:
    return {
        f"_{rule}": F.coalesce(F.least(F.lit(STEPS), F.floor(F.try_divide(F.col(part) * STEPS, F.col(whole)))), F.lit(0)).cast("int")
        for rule, (part, whole) in RULES.items()
    }


def fit_cutoffs(
    measured: DataFrame, labels: DataFrame, stratum: str = "lang",
    limit: float = FALSE_REJECTIONS, error: float = ERROR,
) -> DataFrame:
    """Certified cutoffs ``(stratum, rule, cutoff)`` from all labelled documents.

    ``labels`` has doc_id and quality (1 good, 0 bad); null and contradictory
    labels are not used. A null stratum is one of its own. Strata with too few
    labels for any guarantee are fitted together and get the same cutoffs;
    those without labels get none."""
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(
        F.min("quality").alias("_low"), F.max("quality").alias("_high")
    ).where("_low = _high")
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), F.col(f"_{rule}").alias("step")) for rule in RULES])
    counts = (
        measured.withColumns(_shares())
        .select("doc_id", F.col(stratum).alias("stratum"), F.inline(rules))
        .join(known, "doc_id")
        .groupBy(
            "stratum", "rule", "step",
            (F.col("_high") == 1).alias("good"), (F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 1).alias("holdout"),
        )
        .agg(F.count("*").alias("n"))
    )
    counts = stored(counts, "rule_counts")
    proving = F.col("good") & F.col("holdout")
    strata = stored(
        counts.groupBy("stratum").agg((F.sum(F.when(proving, F.col("n")).otherwise(0)) / len(RULES)).alias("trials")),
        "strata",
    )
    number = max(1, strata.count())
    few = F.col("trials") < fewest_trials(limit, error / (number * len(RULES)))
    strata = strata.select("stratum", few.alias("few"), F.when(~few, F.col("stratum")).alias("own"))
    tests = len(RULES) * min(number, strata.where("not few").count() + 1)

    def certify(key, group):
        cutoff = certified_cutoff(group, limit, error / tests)
        found = pd.DataFrame({"few": [key[0]], "own": [key[1]], "rule": [key[2]], "cutoff": [cutoff]})
        return found.dropna(subset=["cutoff"])

    # A group has at most 4 * (STEPS + 1) rows.
    kind = counts.schema["stratum"].dataType.simpleString()
    cutoffs = (
        counts.withColumnRenamed("stratum", "_stratum")
        .join(strata, F.col("_stratum").eqNullSafe(F.col("stratum")))
        .groupBy("few", "own", "rule", "step", "good", "holdout").agg(F.sum("n").alias("n"))
        .groupBy("few", "own", "rule")
        .applyInPandas(certify, f"few boolean, own {kind}, rule string, cutoff int")
    )
    shared = cutoffs.where("few").select("rule", "cutoff")  # a row for each rule at most
    return cutoffs.where("not few").select(F.col("own").alias("stratum"), "rule", "cutoff").unionByName(
        strata.where("few").select("stratum").crossJoin(F.broadcast(shared))
    )


def judge(measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """``measured`` with ``base_failed boolean``, ``failed_rules array<string>``
    and ``kept boolean``.

    Documents of fewer than 50 words, or with more than half of their words in
    repeated groups of three, fail whatever the cutoffs say."""
    by_stratum = stored(
        cutoffs.groupBy(F.col("stratum").alias("_stratum")).agg(
            F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("_cutoffs")
        ),
        "cutoffs",
    )
    if by_stratum.count() <= MOST_SENT_CUTOFFS:
        by_stratum = F.broadcast(by_stratum)
    short = F.col("n_words") < MIN_WORDS
    repeats = 100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    failed = F.array_compact(
        F.array(*[F.when(F.col(f"_{rule}") > F.col("_cutoffs")[rule], F.lit(rule)) for rule in RULES])
    )
    return (
        measured.drop("base_failed", "failed_rules", "kept")
        .withColumns(_shares())
        .join(by_stratum, F.col(stratum).eqNullSafe(F.col("_stratum")), "left")
        .withColumn("base_failed", short | repeats)
        .withColumn("failed_rules", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .drop("_stratum", "_cutoffs", *(f"_{rule}" for rule in RULES))
    )


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document, with cutoffs certified by language."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    measured = stored(measure(docs).drop("text"), "measured")
    return judge(measured, fit_cutoffs(measured, read_table(spark, tables_dir, "labels"))).drop("lang")


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass all rules, with the columns of ``docs`` as they were."""
    # Other columns may be named like a measure, so they wait under names of their own.
    names = [c if c in ("doc_id", "lang", "text") else f"_own{i}" for i, c in enumerate(docs.columns)]
    measured = stored(measure(docs.toDF(*names)), "measured")
    kept = judge(measured, fit_cutoffs(measured, labels)).where("kept")
    return kept.select(*[F.col(name).alias(c) for name, c in zip(names, docs.columns)])
