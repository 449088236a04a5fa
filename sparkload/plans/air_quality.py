"""Air-quality jobs over ``aq_responses`` and ``aq_locations``.

Most reports start from *readings*: one row per station and hour, taken from
the latest usable reply covering that hour (``hourly.latest_per_hour``). That
de-duplication also bounds every per-station window below: however often a
station is re-fetched, its series holds at most one row per hour, so a window
partition is as large as the station's time span, not its share of replies.

Each report function takes ``(spark, base)``, where ``base`` is the folder
holding the tables, and returns a DataFrame.
"""

from __future__ import annotations

import contextlib
import sys
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkload.functions import dates, pyudfs
from sparkload.operators import batches, hourly, periods, spatial
from sparkload.operators.graph import connected_components
from sparkload.session import cut_lineage, fresh_dir, read_table
from sparkload.sources import files as io

MEASURES = hourly.MEASURES
HOUR = 3600
# Snapshots that are written at the same time.
WRITERS = 8


def _responses(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "aq_responses")


def _locations(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "aq_locations")


def readings(spark: SparkSession, base: str) -> DataFrame:
    """Latest reading per (location_id, time)."""
    return hourly.latest_per_hour(_responses(spark, base))


def _by_station_time(seconds_back: int | None = None) -> Window:
    w = Window.partitionBy("location_id").orderBy(F.col("_t"))
    if seconds_back is not None:
        w = w.rangeBetween(-seconds_back, 0)
    return w


def _with_epoch(df: DataFrame) -> DataFrame:
    return df.withColumn("_t", dates.epoch_seconds(F.col("time")))


def air_quality_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Typed hourly rows of every usable reply, one per array position."""
    return hourly.hourly_rows(_responses(spark, base)).select(
        "request_id", "pos", "location_id", "ds", "time", *MEASURES
    )


def aq_payload_errors(spark: SparkSession, base: str) -> DataFrame:
    """Replies that cannot be reshaped, with the first failing rule."""
    return hourly.payload_errors(_responses(spark, base)).select("request_id", "location_id", "ds", "reason")


def aq_station_uptime(spark: SparkSession, base: str) -> DataFrame:
    """Per station and UTC day, the share of scheduled fetches whose reply can be
    used. A fetch without a stored reply counts as failed."""
    checked = hourly.with_reply_checks(_responses(spark, base).select("request_id", "status", "body"))
    usable = checked.where(F.col("reason").isNull()).select("request_id", F.lit(1).alias("_usable"))
    fetches = read_table(spark, base, "aq_fetches")
    counts = fetches.join(usable, "request_id", "left").groupBy(
        "location_id", dates.utc_date(F.col("scheduled_at")).alias("day")
    ).agg(F.count("*").alias("n_scheduled"), F.count("_usable").alias("n_usable"))
    return counts.withColumn("uptime", F.col("n_usable") / F.col("n_scheduled"))


def aq_latest_per_hour(spark: SparkSession, base: str) -> DataFrame:
    """One reading per station and hour from the latest usable reply."""
    return readings(spark, base)


def _long_measures(r: DataFrame) -> DataFrame:
    """Readings in long form: one row per (location_id, time, measure)."""
    return r.unpivot(["location_id", "time"], list(MEASURES), "measure", "value")


def aq_daily_means(spark: SparkSession, base: str) -> DataFrame:
    """Daily mean, minimum and maximum of each measure per station."""
    long = _long_measures(readings(spark, base)).where(F.col("value").isNotNull())
    return (
        long.withColumn("day", F.to_date("time"))
        .groupBy("location_id", "day", "measure")
        .agg(
            F.count("value").cast("int").alias("n_hours"),
            F.avg("value").alias("mean_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def aq_exceedance_hours(
    spark: SparkSession, base: str, pm25_limit: float = 35.0, pm10_limit: float = 150.0
) -> DataFrame:
    """Hours per station and day above the PM2.5 or PM10 limit."""
    r = readings(spark, base)
    over25 = F.coalesce(F.col("pm2_5") > pm25_limit, F.lit(False))
    over10 = F.coalesce(F.col("pm10") > pm10_limit, F.lit(False))
    return (
        r.withColumn("day", F.to_date("time"))
        .groupBy("location_id", "day")
        .agg(
            F.count(F.lit(1)).cast("int").alias("n_hours"),
            F.count(F.when(over25, 1)).cast("int").alias("pm25_hours"),
            F.count(F.when(over10, 1)).cast("int").alias("pm10_hours"),
            F.count(F.when(over25 | over10, 1)).cast("int").alias("any_hours"),
        )
    )


def aqi_category(v):
    """US AQI category of a value."""
    return (
        F.when(v <= 50, "good")
        .when(v <= 100, "moderate")
        .when(v <= 150, "unhealthy_sensitive")
        .when(v <= 200, "unhealthy")
        .when(v <= 300, "very_unhealthy")
        .otherwise("hazardous")
    )


def aq_aqi_category_hours(spark: SparkSession, base: str) -> DataFrame:
    """Hours per station in each US AQI category, with their share."""
    r = readings(spark, base).where(F.col("us_aqi").isNotNull())
    counts = r.groupBy("location_id", aqi_category(F.col("us_aqi")).alias("category")).agg(
        F.count(F.lit(1)).alias("n_hours")
    )
    # At most six categories per station: this window partition is tiny.
    total = F.sum("n_hours").over(Window.partitionBy("location_id"))
    return counts.withColumn("share", F.col("n_hours") / total)


def aq_worst_locations_daily(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The k stations with the highest mean US AQI each day, ties sharing a rank."""
    r = readings(spark, base).where(F.col("us_aqi").isNotNull())
    daily = r.groupBy(F.to_date("time").alias("day"), "location_id").agg(F.avg("us_aqi").alias("mean_aqi"))
    # rank() <= k is planned with a per-partition group limit before the
    # shuffle, so each day's partition receives at most k rows per task.
    w = Window.partitionBy("day").orderBy(F.col("mean_aqi").desc())
    return (
        daily.withColumn("rank", F.rank().over(w))
        .where(F.col("rank") <= k)
        .select("day", "location_id", "mean_aqi", F.col("rank").cast("int").alias("rank"))
    )


def aq_pollutant_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Pearson correlation of PM10 and PM2.5 per station."""
    pairs = readings(spark, base).where(F.col("pm10").isNotNull() & F.col("pm2_5").isNotNull())
    agg = pairs.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.corr("pm10", "pm2_5").alias("_r"),
        F.var_pop("pm10").alias("_v10"),
        F.var_pop("pm2_5").alias("_v25"),
    )
    ok = (F.col("n_pairs") >= 2) & (F.col("_v10") > 0) & (F.col("_v25") > 0)
    return agg.select("location_id", "n_pairs", F.when(ok, F.col("_r")).alias("r"))


def aq_anomaly_readings(spark: SparkSession, base: str, z_limit: float = 4.0) -> DataFrame:
    """PM2.5 readings more than ``z_limit`` population standard deviations
    from their station's mean."""
    r = readings(spark, base).where(F.col("pm2_5").isNotNull()).select("location_id", "time", "pm2_5")
    # One row per station: the planner broadcasts it when small, and AQE
    # re-plans from its measured size at run time.
    stats = r.groupBy("location_id").agg(F.avg("pm2_5").alias("_mu"), F.stddev_pop("pm2_5").alias("_sd"))
    z = (F.col("pm2_5") - F.col("_mu")) / F.col("_sd")
    return (
        r.join(stats, "location_id")
        .where((F.col("_sd") > 0) & (F.abs(F.col("pm2_5") - F.col("_mu")) > z_limit * F.col("_sd")))
        .select("location_id", "time", "pm2_5", z.alias("z"))
    )


def aq_alert_episodes(spark: SparkSession, base: str, threshold: float = 150.0, min_hours: int = 3) -> DataFrame:
    """Runs of at least ``min_hours`` consecutive hours with US AQI above
    ``threshold``. Consecutive bad hours share ``t - 3600 * row_number``."""
    bad = _with_epoch(readings(spark, base).where(F.col("us_aqi") > threshold))
    island = F.col("_t") - F.lit(HOUR) * F.row_number().over(_by_station_time())
    return (
        bad.withColumn("_island", island)
        .groupBy("location_id", "_island")
        .agg(
            F.min("time").alias("start_time"),
            F.max("time").alias("end_time"),
            F.count(F.lit(1)).cast("int").alias("n_hours"),
            F.max("us_aqi").alias("peak_aqi"),
        )
        .where(F.col("n_hours") >= min_hours)
        .drop("_island")
    )


ALARM = "location_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, n_readings int, peak double"


def alarms(values: DataFrame, on: float, off: float) -> DataFrame:
    """Alarms over ``(location_id, time, value)`` that start at ``on`` and hold until a
    value falls below ``off``, so that values around one limit don't raise many. An alarm
    that still holds has no ``ended_at``; NULL values change nothing."""
    if off > on:
        raise ValueError("an alarm can't end above the value that starts it")
    scan = batches.scan_function(*pyudfs.alarm_steps(on, off), ALARM)
    return scan(values.asTable().partitionBy("location_id").orderBy("time"))


def aq_pm25_alarms(spark: SparkSession, base: str, on: float = 35.0, off: float = 25.0) -> DataFrame:
    """PM2.5 alarms per station with separate limits for their start and end."""
    r = readings(spark, base)
    return alarms(r.select("location_id", "time", F.col("pm2_5").cast("double").alias("value")), on, off)


def _station_hours(r: DataFrame) -> DataFrame:
    """Every whole hour from each station's first to last reading time."""
    span = r.groupBy("location_id").agg(F.min("time").alias("_lo"), F.max("time").alias("_hi"))
    first = dates.whole_hour(F.col("_lo"))
    first = F.when(first < F.col("_lo"), first + F.expr("INTERVAL 1 HOUR")).otherwise(first)
    return span.select(
        "location_id",
        F.explode(F.sequence(first, F.col("_hi"), F.expr("INTERVAL 1 HOUR"))).alias("time"),
    )


def aq_forward_fill(spark: SparkSession, base: str, max_hours: int = 3) -> DataFrame:
    """Hourly PM2.5 with gaps of up to ``max_hours`` filled from the last reading."""
    r = readings(spark, base).select("location_id", "time", "pm2_5")
    grid = _station_hours(r).join(r, ["location_id", "time"], "left")
    grid = _with_epoch(grid)
    carried = F.last("pm2_5", ignorenulls=True).over(_by_station_time(max_hours * HOUR))
    return grid.select(
        "location_id",
        "time",
        F.coalesce(F.col("pm2_5"), carried).alias("pm2_5_filled"),
        (F.col("pm2_5").isNull() & carried.isNotNull()).alias("filled"),
    )


def aq_hourly_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Runs of missing hours between each station's first and last reading."""
    hours = readings(spark, base).select("location_id", dates.whole_hour(F.col("time")).alias("time"))
    r = _with_epoch(hours.distinct())
    nxt = F.lead("_t").over(_by_station_time())
    gaps = r.withColumn("_next", nxt).where(F.col("_next") - F.col("_t") > HOUR)
    return gaps.select(
        "location_id",
        (F.col("time") + F.expr("INTERVAL 1 HOUR")).alias("gap_start"),
        (F.col("time") + F.make_dt_interval(secs=F.col("_next") - F.col("_t") - HOUR)).alias("gap_end"),
        ((F.col("_next") - F.col("_t")) / HOUR - 1).cast("bigint").alias("missing_hours"),
    )


def aq_measure_completeness(spark: SparkSession, base: str) -> DataFrame:
    """Share of expected hours with a non-NULL reading, per station and measure."""
    r = _with_epoch(readings(spark, base)).withColumn("_hour", F.floor(F.col("_t") / HOUR))
    per_station = r.groupBy("location_id").agg(
        F.min("_t").alias("_lo"),
        F.max("_hour").alias("_hi"),
        F.size(F.collect_set("_hour")).cast("bigint").alias("present_hours"),
        *[F.count(m).alias(m) for m in MEASURES],
    )
    expected = F.col("_hi") - F.ceil(F.col("_lo") / HOUR) + 1
    per_station = per_station.withColumn("expected_hours", expected)
    long = per_station.unpivot(
        ["location_id", "expected_hours", "present_hours"], list(MEASURES), "measure", "non_null_hours"
    )
    return long.select(
        "location_id",
        "measure",
        "expected_hours",
        "present_hours",
        "non_null_hours",
        (F.col("non_null_hours") / F.col("expected_hours")).alias("completeness"),
    )


def aq_ozone_8h_max(spark: SparkSession, base: str, min_readings: int = 6) -> DataFrame:
    """Daily maximum of the trailing 8-hour mean ozone per station."""
    r = _with_epoch(readings(spark, base).select("location_id", "time", "ozone"))
    w = _by_station_time(8 * HOUR - 1)
    r = r.withColumn("_n", F.count("ozone").over(w)).withColumn("_mean", F.avg("ozone").over(w))
    means = r.where(F.col("_n") >= min_readings).withColumn("day", F.to_date("time"))
    best = F.max("_mean").over(Window.partitionBy("location_id", "day"))
    near = F.abs(F.col("_mean") - F.col("_best")) <= F.lit(1e-9) * F.abs(F.col("_best"))
    return (
        means.withColumn("_best", best)
        .groupBy("location_id", "day")
        .agg(
            F.max("_mean").alias("max_8h_ozone"),
            F.min(F.when(near, F.col("time"))).alias("hour_of_max"),
        )
    )


def aq_rolling_24h_pm25(spark: SparkSession, base: str) -> DataFrame:
    """Trailing 24-hour PM2.5 count and mean at every station hour."""
    r = _with_epoch(readings(spark, base).select("location_id", "time", "pm2_5"))
    w = _by_station_time(24 * HOUR - 1)
    return r.select(
        "location_id",
        "time",
        F.count("pm2_5").over(w).cast("int").alias("n_24h"),
        F.avg("pm2_5").over(w).alias("mean_24h"),
    )


def aq_country_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Hourly mean PM2.5 and US AQI across the stations of each country."""
    r = readings(spark, base)
    loc = _locations(spark, base).select("location_id", "country_code")
    # Readings are unique per (location_id, time), so a row count per
    # (country, time) is the number of distinct stations.
    return (
        r.join(loc, "location_id")
        .groupBy("country_code", "time")
        .agg(
            F.count(F.lit(1)).alias("n_stations"),
            F.avg("pm2_5").alias("mean_pm2_5"),
            F.avg("us_aqi").alias("mean_us_aqi"),
        )
    )


def aq_weekly_means(spark: SparkSession, base: str) -> DataFrame:
    """Mean pollutants per station over Sunday-starting weeks."""
    r = readings(spark, base)
    week = dates.sunday_week_start(F.to_date("time"))
    return (
        r.groupBy("location_id", week.alias("week_start"))
        .agg(
            F.count(F.lit(1)).alias("n_hours"),
            F.avg("pm2_5").alias("mean_pm2_5"),
            F.avg("pm10").alias("mean_pm10"),
            F.avg("us_aqi").alias("mean_us_aqi"),
        )
        .select(
            "location_id",
            "week_start",
            F.date_add("week_start", 7).alias("week_end"),
            "n_hours",
            "mean_pm2_5",
            "mean_pm10",
            "mean_us_aqi",
        )
    )


def aq_pm25_quantiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Median and 95th percentile of PM2.5 per station, rank error n/accuracy."""
    r = readings(spark, base).where(F.col("pm2_5").isNotNull())
    q = F.percentile_approx("pm2_5", [0.5, 0.95], accuracy)
    return r.groupBy("location_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "location_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")
    )


def nearby_locations(spark: SparkSession, base: str, max_km: float = 5.0) -> DataFrame:
    """Pairs of stations within ``max_km`` of each other."""
    return spatial.proximity_pairs(_locations(spark, base), max_km)


def duplicate_location_groups(spark: SparkSession, base: str, max_km: float = 1.0) -> DataFrame:
    """Stations linked by chains of pairs within ``max_km``: connected
    components of the proximity graph, named by their smallest id.

    Stations with equal coordinates are linked to one of them, and only that one
    is compared with other places."""
    spot = ["latitude", "longitude"]
    stations = spatial.valid_coordinates(_locations(spark, base)).select("location_id", *spot)
    places = stations.groupBy(*spot).agg(F.min("location_id").alias("place"))
    near = spatial.proximity_pairs(places, max_km, key="place").select("location_a", "location_b")
    same = stations.join(places, spot).where("location_id <> place").select("place", "location_id")
    comp = connected_components(near.union(same), "location_a", "location_b")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("location_id"), F.col("component").alias("group_id"), "group_size"
    )


# ---------------------------------------------------------------------------
# Requests, routing and snapshots
# ---------------------------------------------------------------------------

BASE_URL = "https://aq.example.invalid/v1/air-quality"


def active_stations(locations: DataFrame) -> DataFrame:
    """Active stations with usable coordinates."""
    return spatial.valid_coordinates(locations.where(F.col("active")))


def plain_decimal(x):
    """Shortest text that reads back as the same double, in plain notation with
    at least one digit after the point (``12.0``, ``-0.5``, ``0.0001``)."""
    s = x.cast("string")
    plain = F.regexp_replace(F.regexp_replace(x.cast("decimal(38,18)").cast("string"), "0+$", ""), r"\.$", ".0")
    # Small numbers are written as -d.dddE-n; their digits move behind n - 1 zeros.
    small = r"^(-?)([0-9])\.([0-9]+?)0*E-([0-9]+)$"
    sign, first, rest, places = (F.regexp_extract(s, small, i) for i in range(1, 5))
    zeros = F.repeat(F.lit("0"), places.try_cast("int") - 1)
    digits = F.regexp_replace(F.concat(first, rest), "(?<=[1-9])0+$", "")
    return F.when(s.rlike(small), F.concat(sign, F.lit("0."), zeros, digits)).when(s.contains("E"), plain).otherwise(s)


def build_requests(locations: DataFrame, base_url: str = BASE_URL, measures=MEASURES) -> DataFrame:
    """One API request URL per active station with usable coordinates."""
    url = F.concat(
        F.lit(base_url + "?latitude="),
        plain_decimal(F.col("latitude")),
        F.lit("&longitude="),
        plain_decimal(F.col("longitude")),
        F.lit("&hourly=" + ",".join(measures) + "&timezone=UTC"),
    )
    return active_stations(locations).select("location_id", url.alias("url"))


def location_requests(spark: SparkSession, base: str) -> DataFrame:
    """The request URL of every active station, as the fetch step sends it."""
    return build_requests(_locations(spark, base))


def status_reason(status):
    """Why a reply is rejected by its HTTP status; NULL when accepted."""
    return (
        F.when(hourly.is_success(status), F.lit(None).cast("string"))
        .when(status == 429, "rate_limited")
        .when((status >= 400) & (status <= 499), "client_error")
        .when((status >= 500) & (status <= 599), "server_error")
        .otherwise("other")
    )


def check_status(replies: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Every reply with ``accepted`` and ``reason``. With ``out_dir``, accepted
    and rejected replies are also written as two tables."""
    split = replies.withColumn("accepted", hourly.is_success(F.col("status"))).withColumn(
        "reason", status_reason(F.col("status"))
    )
    if out_dir is not None:
        split.write.mode("overwrite").partitionBy("accepted").parquet(f"{out_dir}/replies_by_status")
    return split


def response_status_split(spark: SparkSession, base: str) -> DataFrame:
    """Replies split into accepted and rejected by status, with a reason."""
    out = fresh_dir(spark, "response_status_split")
    check_status(_responses(spark, base).select("request_id", "location_id", "status"), out)
    df = spark.read.parquet(f"{out}/replies_by_status")
    return df.select("request_id", "location_id", "status", F.col("accepted").cast("boolean"), "reason")


def default_routes():
    """Ordered handling rules for replies: retry, reject, late, else load."""
    late = dates.utc_wall_clock(F.col("fetched_at")) >= (F.col("ds").cast("timestamp_ntz") + F.expr("INTERVAL 2 DAYS"))
    return [
        ("retry", (F.col("status") == 429) | (F.col("status") >= 500)),
        ("reject", (F.col("status") >= 400) & (F.col("status") <= 499)),
        ("late", late),
    ]


def route_responses(spark: SparkSession, base: str) -> DataFrame:
    """Each reply assigned to one branch by ordered rules; each branch's rows
    are written to their own folder."""
    out = fresh_dir(spark, "route_responses")
    routed = periods.route_rows(_responses(spark, base), default_routes(), "load")
    routed.select("request_id", "location_id", "ds", "status", "fetched_at", "branch").write.mode(
        "overwrite"
    ).partitionBy("branch").parquet(f"{out}/routed")
    return spark.read.parquet(f"{out}/routed").select("request_id", "branch")


def backfill_requests(spark: SparkSession, base: str, as_of: str = "2025-11-30", n: int = 7) -> DataFrame:
    """One request per active station and day for the last n logical dates."""
    stations = active_stations(_locations(spark, base)).select("location_id")
    fan = periods.fan_out(stations, n)
    ds = F.date_sub(F.lit(as_of).cast("date"), F.col("idx"))
    return fan.select(
        "location_id",
        F.col("idx").cast("int").alias("idx"),
        ds.alias("ds"),
        F.date_add(ds, 7).alias("ds_plus_7"),
        dates.stamp(ds).alias("stamp"),
        "label",
        F.concat(F.lit("air_quality_"), dates.stamp(ds), F.lit(".parquet")).alias("file_name"),
    )


def missing_snapshot_days(
    spark: SparkSession, base: str, as_of: str = "2025-11-30", catchup: bool = True
) -> DataFrame:
    """Logical dates since each active station's first day with no usable reply."""
    stations = _locations(spark, base).where(F.col("active")).select("location_id", F.col("first_ds"))
    checked = hourly.with_reply_checks(_responses(spark, base))
    done = checked.where(F.col("reason").isNull()).select("location_id", "ds")
    return periods.pending_periods(stations, done, as_of, ["location_id"], "first_ds", "ds", catchup)


SNAPSHOT_COLUMNS = ["location_id", "ds", "pos", "request_id", "time", *MEASURES]


def snapshot_rows(replies: DataFrame) -> DataFrame:
    """Rows a daily snapshot holds: the winning usable reply per station and date."""
    return hourly.latest_per_day(hourly.with_reply_checks(replies)).select(*SNAPSHOT_COLUMNS)


def preview(df: DataFrame, order_by: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in a total order (planned as a top-k, not a sort)."""
    return df.orderBy(*order_by).limit(n)


def show_preview(df: DataFrame, order_by: list[str]) -> None:
    """Print the first rows to the error stream, which keeps standard output for results."""
    with contextlib.redirect_stdout(sys.stderr):
        preview(df, order_by).show()


def air_quality_snapshot_pipeline(
    spark: SparkSession, replies: DataFrame, snapshot_dir: str, table: str = "air_quality_snapshot"
) -> DataFrame:
    """Reshape replies, write one snapshot per ``ds`` (replacing only those
    dates), register the snapshots as ``table`` and show its first rows.

    Replies are parsed once, into ``{snapshot_dir}_checked``; the rejected ones
    are written with their reason to ``{snapshot_dir}_rejected``."""
    kept = replies.select("request_id", "location_id", "ds", "fetched_at", "status", "body")
    hourly.with_reply_checks(kept).drop("status", "body").write.parquet(f"{snapshot_dir}_checked")
    checked = spark.read.parquet(f"{snapshot_dir}_checked")
    rejected = checked.where(F.col("reason").isNotNull()).select("request_id", "location_id", "ds", "reason")
    rejected.write.parquet(f"{snapshot_dir}_rejected")
    io.write_dated_snapshot(hourly.latest_per_day(checked).select(*SNAPSHOT_COLUMNS), snapshot_dir)
    snap = io.read_snapshots(spark, snapshot_dir).select(*SNAPSHOT_COLUMNS)
    snap.createOrReplaceTempView(table)
    show_preview(spark.table(table), ["location_id", "ds", "pos"])
    return snap


def air_quality_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Daily snapshots of the winning replies, registered as a table."""
    return air_quality_snapshot_pipeline(spark, _responses(spark, base), fresh_dir(spark, "air_quality_snapshot"))


def snapshot_preview(spark: SparkSession, base: str) -> DataFrame:
    """The first five snapshot rows ordered by location_id, ds, pos."""
    return preview(snapshot_rows(_responses(spark, base)), ["location_id", "ds", "pos"])


def rerun_snapshots(
    spark: SparkSession, replies: DataFrame, snapshot_dir: str, from_ds: str | None = None, to_ds: str | None = None
) -> DataFrame:
    """Rebuild the snapshots of dates in ``[from_ds, to_ds]``: dates with a
    usable reply are replaced, all others keep their files. Returns the rows of
    the replaced dates."""
    if from_ds is not None:
        replies = replies.where(F.col("ds") >= F.lit(from_ds).cast("date"))
    if to_ds is not None:
        replies = replies.where(F.col("ds") <= F.lit(to_ds).cast("date"))
    new = fresh_dir(spark, "snapshot_rows")
    snapshot_rows(replies).write.parquet(new)
    rebuilt = spark.read.parquet(new)
    io.write_dated_snapshot(rebuilt, snapshot_dir)
    return rebuilt


def snapshot_rerun(spark: SparkSession, base: str, from_ds: str | None = None, to_ds: str | None = None) -> DataFrame:
    """Snapshots rebuilt for a range of logical dates."""
    return rerun_snapshots(spark, _responses(spark, base), fresh_dir(spark, "snapshot_rerun"), from_ds, to_ds)


def refresh_snapshots(spark: SparkSession, replies: DataFrame, folder: str) -> DataFrame:
    """Bring ``{folder}/air_quality_<yyyyMMdd>.parquet`` up to date with all replies.

    Only dates whose rows differ from their snapshot are written. Returns, per
    date, the snapshot's location in the folder and what was done."""
    staged = fresh_dir(spark, "snapshot_rows")
    io.write_dated_snapshot(snapshot_rows(replies).drop("request_id"), staged)
    rows = io.read_snapshots(spark, staged)
    stations = rows.groupBy("ds").agg(F.countDistinct("location_id").alias("n_stations"))
    report = io.snapshot_prints(rows, "ds").join(stations, "ds")
    location = F.concat(F.lit("air_quality_"), F.date_format("ds", "yyyyMMdd"), F.lit(".parquet"))
    known = F.lit(None).cast("struct<n:bigint,print:decimal(30,0)>")
    if io.path_exists(spark, folder):
        stored = spark.read.schema(rows.drop("ds").schema).option("recursiveFileLookup", True).parquet(folder)
        day = F.to_date(F.regexp_extract("_metadata.file_path", r"air_quality_(\d{8})[.]parquet/[^/]*$", 1), "yyyyMMdd")
        prints = io.snapshot_prints(stored.withColumn("ds", day), "ds").select("ds", F.struct("n", "print").alias("known"))
        report, known = report.join(prints, "ds", "left"), F.col("known")
    same = known.eqNullSafe(F.struct("n", "print"))
    action = F.when(known.isNull(), "new").when(same, "kept").otherwise("rewritten")
    # Taken before anything is written, as it reads what is there.
    report = cut_lineage(report.select("ds", location.alias("location"), F.col("n").alias("n_rows"), "n_stations", action.alias("action")))

    def write(day) -> None:
        rows.where(F.col("ds") == F.lit(day.ds)).drop("ds").write.mode("overwrite").parquet(f"{folder}/{day.location}")

    with ThreadPool(WRITERS) as pool:
        pool.map(write, report.where("action <> 'kept'").select("ds", "location").collect())
    return report


def snapshot_refresh(spark: SparkSession, base: str, as_of: str = "2025-10-15 00:00:00") -> DataFrame:
    """Snapshots from the replies before ``as_of`` (UTC), refreshed with all later ones."""
    folder, replies = fresh_dir(spark, "snapshot_refresh"), _responses(spark, base)
    early = dates.utc_wall_clock(F.col("fetched_at")) < F.lit(as_of).cast("timestamp_ntz")
    refresh_snapshots(spark, replies.where(early), folder)
    return refresh_snapshots(spark, replies, folder)


class RejectedReplies(RuntimeError):
    """Replies with a status other than 2xx, where the job was told to stop on them."""


def dated_requests(locations: DataFrame, from_ds: str, to_ds: str, base_url: str = BASE_URL) -> DataFrame:
    """One request (location_id, ds, url) per active station and logical date in
    ``[from_ds, to_ds]``, from the station's first day on."""
    first = F.greatest(F.col("first_ds"), F.lit(from_ds).cast("date"))
    last = F.lit(to_ds).cast("date")
    days = locations.where(first <= last).select("location_id", F.explode(F.sequence(first, last)).alias("ds"))
    return days.join(build_requests(locations, base_url), "location_id").select("location_id", "ds", "url")


def answer_from_archive(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Answer each request with the latest stored reply of its station and date,
    or with status 404 when there is none. Stands in for the HTTP API."""
    latest = responses.groupBy("location_id", "ds").agg(
        F.max_by(F.struct("status", "body"), F.struct("fetched_at", "request_id")).alias("_r")
    )
    return requests.join(latest, ["location_id", "ds"], "left").select(
        "location_id", "ds", "url", F.coalesce("_r.status", F.lit(404)).alias("status"), F.col("_r.body").alias("body")
    )


def ingest_replies(
    spark: SparkSession, replies: DataFrame, out_dir: str, table: str = "air_quality", strict: bool = False
) -> DataFrame:
    """Take replies (location_id, ds, url, status, body), one per request, to an
    analysis table.

    Under ``out_dir``: ``replies`` holds them as they came, ``failed`` those that
    give no rows with the reason, ``snapshots`` one folder per date and ``table``
    the data of catalog table ``table``, which is replaced. With ``strict``, a
    status other than 2xx raises ``RejectedReplies`` before anything but the raw
    replies is written."""
    replies.write.parquet(f"{out_dir}/replies")
    stored = spark.read.parquet(f"{out_dir}/replies")
    if strict:
        bad = stored.where(~F.coalesce(hourly.is_success(F.col("status")), F.lit(False)))
        first = bad.select("url", "ds", "status").head()
        if first is not None:
            raise RejectedReplies(f"status {first.status} for {first.url} on {first.ds}")
    hourly.with_reply_checks(stored).drop("body").write.parquet(f"{out_dir}/checked")
    checked = spark.read.parquet(f"{out_dir}/checked")
    failed = checked.where(F.col("reason").isNotNull()).select("location_id", "ds", "url", "status", "reason")
    failed.write.parquet(f"{out_dir}/failed")
    rows = hourly.arrays_to_rows(checked, ["location_id", "ds"])
    io.write_dated_snapshot(rows, f"{out_dir}/snapshots")
    snapshots = io.read_snapshots(spark, f"{out_dir}/snapshots") if rows.head() else rows
    result = io.replace_table(snapshots.select(*rows.columns), table, f"{out_dir}/table")
    show_preview(result, ["location_id", "ds", "pos"])
    return spark.read.parquet(f"{out_dir}/table")


def air_quality_ingest(
    spark: SparkSession, base: str, from_ds: str = "2025-09-01", to_ds: str = "2025-11-30", strict: bool = False
) -> DataFrame:
    """Request every active station and date, and turn the answers into dated
    snapshots and the analysis table ``air_quality``."""
    requests = dated_requests(_locations(spark, base), from_ds, to_ds)
    replies = answer_from_archive(requests, _responses(spark, base))
    return ingest_replies(spark, replies, fresh_dir(spark, "air_quality_ingest"), strict=strict)


def aq_reading_revisions(spark: SparkSession, base: str) -> DataFrame:
    """How far the last reply for a station and hour differs from the first, per
    station and measure. Large changes mean that fresh data should wait."""
    rows = hourly.hourly_rows(_responses(spark, base), keep=("request_id", "location_id", "fetched_at"))
    value = F.struct("request_id", *MEASURES)
    # Within a reply the last position of an hour counts, for both ends.
    ends = rows.groupBy("location_id", "time").agg(
        F.min_by(value, F.struct("fetched_at", "request_id", -F.col("pos"))).alias("_a"),
        F.max_by(value, F.struct("fetched_at", "request_id", "pos")).alias("_b"),
    ).where(F.col("_a.request_id") != F.col("_b.request_id"))
    changes = [
        F.struct(F.lit(m).alias("measure"), F.abs(F.col("_b")[m] - F.col("_a")[m]).alias("change")) for m in MEASURES
    ]
    pairs = ends.select("location_id", F.inline(F.array(*changes))).where(F.col("change").isNotNull())
    return pairs.groupBy("location_id", "measure").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count(F.when(F.col("change") != 0, 1)).alias("n_revised"),
        F.avg("change").alias("mean_change"),
        F.max("change").alias("max_change"),
    )


def aq_site_readings(spark: SparkSession, base: str, max_km: float = 1.0) -> DataFrame:
    """One reading per site and hour, where stations registered more than once,
    within ``max_km`` of each other, are one site. Duplicate stations would
    otherwise count twice in every mean. The latest reply of any of a site's
    stations decides an hour as a whole."""
    sites = duplicate_location_groups(spark, base, max_km).select("location_id", F.col("group_id").alias("site_id"))
    # Most replies are superseded ones of the same station, so each station is reduced first.
    rows = hourly.hourly_rows(_responses(spark, base), keep=("request_id", "location_id", "fetched_at"))
    order, value = F.struct("fetched_at", "request_id", "pos"), F.struct("location_id", "request_id", *MEASURES)
    latest = rows.groupBy("location_id", "time").agg(F.max(order).alias("_order"), F.max_by(value, order).alias("_v"))
    merged = latest.join(sites, "location_id", "left").groupBy(
        F.coalesce("site_id", "location_id").alias("site_id"), "time"
    ).agg(F.max_by("_v", "_order").alias("_v"))
    return merged.select("site_id", "time", "_v.*")


# DuckDB SQL stating the expected result of response_status_split.
RESPONSE_STATUS_SPLIT_SQL = """
SELECT request_id, location_id, status, status BETWEEN 200 AND 299 AS accepted,
  CASE WHEN status BETWEEN 200 AND 299 THEN NULL WHEN status = 429 THEN 'rate_limited'
       WHEN status BETWEEN 400 AND 499 THEN 'client_error' WHEN status BETWEEN 500 AND 599 THEN 'server_error'
       ELSE 'other' END AS reason
FROM aq_responses
"""

# DuckDB SQL stating the expected result of route_responses with the default rules.
ROUTE_RESPONSES_SQL = """
SELECT request_id,
  CASE WHEN status = 429 OR status >= 500 THEN 'retry'
       WHEN status BETWEEN 400 AND 499 THEN 'reject'
       WHEN fetched_at >= CAST(ds AS TIMESTAMP) AT TIME ZONE 'UTC' + INTERVAL 2 DAY THEN 'late'
       ELSE 'load' END AS branch
FROM aq_responses
"""

# DuckDB SQL stating the expected result of backfill_requests with as_of 2025-11-30 and n = 7.
BACKFILL_REQUESTS_SQL = """
SELECT location_id, CAST(i AS INTEGER) AS idx, CAST(DATE '2025-11-30' - CAST(i AS INTEGER) AS DATE) AS ds,
  CAST(DATE '2025-11-30' - CAST(i AS INTEGER) + 7 AS DATE) AS ds_plus_7,
  strftime(DATE '2025-11-30' - CAST(i AS INTEGER), '%Y%m%d') AS stamp, 'Task ' || i AS label,
  'air_quality_' || strftime(DATE '2025-11-30' - CAST(i AS INTEGER), '%Y%m%d') || '.parquet' AS file_name
FROM aq_locations, range(7) t(i)
WHERE active AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
"""


def fetch_dates(planned: DataFrame, send, out_dir: str, retries: int = 3, wait: float = 30.0) -> DataFrame:
    """Fetch the replies of all planned (location_id, ds), sending those again that
    fail or can't be reshaped into rows.

    ``send`` answers requests with ``status`` and ``body`` (see
    ``http.fetch_in_rounds``). Requests that failed for good have ``ok`` false."""
    from sparkload.sources import http

    def checked(requests: DataFrame, attempt: int) -> DataFrame:
        replies = hourly.with_reply_checks(send(requests, attempt))
        return replies.select("location_id", "ds", "status", "body", "reason")

    answers = http.fetch_in_rounds(
        planned, checked, F.col("reason").isNull(), ["location_id", "ds"], out_dir, retries, wait
    )
    return answers.select("location_id", "ds", "n_attempts", "ok", "status", "body")


def air_quality_fetch(spark: SparkSession, base: str, base_url: str = BASE_URL, timeout: float = 5.0) -> DataFrame:
    """Fetch the reply of every active station's request URL on the executors
    and store status and raw body; failed requests keep their error."""
    from sparkload.sources import http

    reqs = build_requests(_locations(spark, base), base_url).withColumnRenamed("location_id", "request_id")
    out = fresh_dir(spark, "air_quality_fetch")
    stored = http.store_fetched(http.fetch_payloads(reqs, timeout=timeout), f"{out}/replies")
    return stored.withColumnRenamed("request_id", "location_id")
