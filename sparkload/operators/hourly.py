"""Hourly air-quality replies: validation and reshaping into rows.

A reply body is a JSON object whose ``hourly`` member holds parallel arrays:
``time`` (UTC text ``yyyy-MM-ddTHH:mm``) and one number array per measure.
The body is parsed by built-in ``from_json`` three times: as one JSON object,
for the keys of ``hourly``, and for its typed arrays. The keys tell an absent
measure (NULL column) from a present but malformed one (an error), which the
typed parse alone cannot. Both read the body itself, so that an object or array
written as quoted text is not taken for one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkload.functions import jsontext
from sparkload.functions.rows import evaluate_once

# The measures requested from the API, in the order the API is asked for them.
MEASURES = (
    "pm10",
    "pm2_5",
    "carbon_monoxide",
    "nitrogen_dioxide",
    "sulphur_dioxide",
    "ozone",
    "european_aqi",
    "us_aqi",
)

HOURLY_KEYS = "struct<hourly:map<string,string>>"
HOURLY_ARRAYS = f"struct<hourly:struct<time:array<string>, {', '.join(f'{m}:array<double>' for m in MEASURES)}>>"

TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}$"

# Reasons a reply cannot be reshaped, in the order they are tested.
REASONS = (
    "bad_status",
    "no_body",
    "bad_json",
    "no_hourly",
    "no_time",
    "bad_time",
    "bad_measure",
    "length_mismatch",
)


def hour_text_to_ts(text: Column) -> Column:
    """``yyyy-MM-ddTHH:mm`` as a zone-less timestamp; NULL for any other text
    or an impossible date or hour."""
    return F.when(
        text.rlike(TIME_PATTERN), F.concat(text, F.lit(":00")).try_cast("timestamp_ntz")
    )


def is_success(status: Column) -> Column:
    return (status >= 200) & (status <= 299)


def with_reply_checks(replies: DataFrame, status: str = "status", body: str = "body") -> DataFrame:
    """Add ``reason`` (NULL for a usable reply), ``_time`` (array of text) and one
    ``_m_<measure>`` array per measure, NULL-padded when the measure is absent."""
    b = F.col(body)
    df = replies.withColumn("_obj", jsontext.strict_parse(b, "map<string,string>"))
    df = df.withColumn("_h", F.from_json(b, HOURLY_KEYS, jsontext.STRICT)["hourly"])
    df = df.withColumn("_arrays", F.from_json(b, HOURLY_ARRAYS, jsontext.STRICT)["hourly"])
    df = df.withColumn("_time", F.col("_arrays.time"))
    n = F.size("_time")
    for m in MEASURES:
        df = df.withColumn(f"_a_{m}", F.col("_arrays")[m])
    present = {m: F.map_contains_key("_h", F.lit(m)) for m in MEASURES}
    bad_measure = F.lit(False)
    bad_length = F.lit(False)
    for m in MEASURES:
        bad_measure = bad_measure | (present[m] & F.col(f"_a_{m}").isNull())
        bad_length = bad_length | (present[m] & (F.size(f"_a_{m}") != n))
    good_times = F.forall("_time", lambda t: hour_text_to_ts(t).isNotNull())
    reason = (
        F.when(~is_success(F.col(status)), F.lit("bad_status"))
        .when(b.isNull(), F.lit("no_body"))
        .when(F.col("_obj").isNull(), F.lit("bad_json"))
        .when(F.col("_h").isNull(), F.lit("no_hourly"))
        .when(F.col("_time").isNull(), F.lit("no_time"))
        .when(~good_times, F.lit("bad_time"))
        .when(bad_measure, F.lit("bad_measure"))
        .when(bad_length, F.lit("length_mismatch"))
    )
    padded = {
        f"_m_{m}": F.coalesce(F.col(f"_a_{m}"), F.array_repeat(F.lit(None).cast("double"), n))
        for m in MEASURES
    }
    return evaluate_once(df, list(replies.columns), reason=reason, _time=F.col("_time"), **padded)


def _drop_checks(df: DataFrame) -> DataFrame:
    return df.drop("_time", *[f"_m_{m}" for m in MEASURES])


def payload_errors(replies: DataFrame) -> DataFrame:
    """Replies that cannot be reshaped, with the first failing rule."""
    checked = with_reply_checks(replies)
    return _drop_checks(checked.where(F.col("reason").isNotNull()))


def arrays_to_rows(checked: DataFrame, keep: list[str]) -> DataFrame:
    """One row per array position of each usable reply: ``pos`` (0-based),
    ``time`` as a zone-less timestamp and the eight measures as doubles.

    ``arrays_zip`` pads unequal arrays with NULL, so lengths are checked
    before this step (``length_mismatch``)."""
    zipped = F.arrays_zip(
        F.col("_time").alias("time"), *[F.col(f"_m_{m}").alias(m) for m in MEASURES]
    )
    rows = checked.where(F.col("reason").isNull()).select(
        *keep, F.posexplode(zipped).alias("pos", "_r")
    )
    return rows.select(
        *keep,
        F.col("pos").cast("int").alias("pos"),
        hour_text_to_ts(F.col("_r.time")).alias("time"),
        *[F.col(f"_r.{m}").alias(m) for m in MEASURES],
    )


def hourly_rows(replies: DataFrame, keep: tuple[str, ...] = ("request_id", "location_id", "ds")) -> DataFrame:
    """Typed hourly rows of every usable reply, without choosing between
    overlapping replies."""
    return arrays_to_rows(with_reply_checks(replies), list(keep))


def latest_per_hour(replies: DataFrame) -> DataFrame:
    """One reading per (location_id, time) from the usable reply with the
    latest ``fetched_at``, ties going to the larger ``request_id``, and within
    that reply to the last position listing the hour.

    This is one aggregation with ``max_by``: partial maxima are taken before the
    shuffle, so a station that is re-fetched often costs one row
    per hour and task, not one per reply."""
    rows = hourly_rows(replies, keep=("request_id", "location_id", "fetched_at"))
    order = F.struct("fetched_at", "request_id", "pos")
    value = F.struct("request_id", *MEASURES)
    latest = rows.groupBy("location_id", "time").agg(F.max_by(value, order).alias("_v"))
    return latest.select("location_id", "time", "_v.request_id", *[f"_v.{m}" for m in MEASURES])


def latest_per_day(checked: DataFrame) -> DataFrame:
    """The rows of the winning usable reply per (location_id, ds): latest
    ``fetched_at``, then larger ``request_id``. This is what a daily snapshot
    holds after reruns replaced it. ``checked`` comes from ``with_reply_checks``."""
    checked = checked.where(F.col("reason").isNull())
    arrays = ["_time", *[f"_m_{m}" for m in MEASURES]]
    # One aggregation carries the winner's arrays along; partial maxima are
    # taken before the shuffle, so only per-task winners move.
    winners = checked.groupBy("location_id", "ds").agg(
        F.max_by(F.struct("request_id", *arrays), F.struct("fetched_at", "request_id")).alias("_w")
    )
    chosen = winners.select(
        "location_id", "ds", "_w.request_id", *[F.col(f"_w.{a}").alias(a) for a in arrays],
        F.lit(None).cast("string").alias("reason"),
    )
    return arrays_to_rows(chosen, ["location_id", "ds", "request_id"]).select(
        "location_id", "ds", "pos", "request_id", "time", *MEASURES
    )
