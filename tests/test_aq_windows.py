"""Window-based air-quality reports against brute force over the readings."""

import datetime

from sparkload.plans import air_quality as aq

HOUR = datetime.timedelta(hours=1)


def _series(spark, base):
    by_station = {}
    for r in aq.readings(spark, base).select("location_id", "time", "us_aqi", "pm2_5").collect():
        by_station.setdefault(r.location_id, []).append(r)
    return {k: sorted(v, key=lambda r: r.time) for k, v in by_station.items()}


def test_gaps_and_episodes(spark, sf001):
    series = _series(spark, sf001)
    gaps, episodes = set(), set()
    for loc, rows in series.items():
        for a, b in zip(rows, rows[1:]):
            if b.time - a.time > HOUR:
                gaps.add((loc, a.time + HOUR, b.time - HOUR, int((b.time - a.time) / HOUR) - 1))
        run = []
        for r in rows + [None]:
            bad = r is not None and r.us_aqi is not None and r.us_aqi > 150
            if bad and run and r.time - run[-1].time == HOUR:
                run.append(r)
                continue
            if len(run) >= 3:
                episodes.add((loc, run[0].time, run[-1].time, len(run), max(x.us_aqi for x in run)))
            run = [r] if bad else []
    got_gaps = {tuple(r) for r in aq.aq_hourly_gaps(spark, sf001).collect()}
    got_eps = {tuple(r) for r in aq.aq_alert_episodes(spark, sf001).collect()}
    assert got_gaps == gaps
    assert got_eps == episodes


def test_rolling_mean(spark, sf001):
    series = _series(spark, sf001)
    exp = {}
    for loc, rows in series.items():
        for r in rows:
            window = [x.pm2_5 for x in rows if r.time - 24 * HOUR < x.time <= r.time and x.pm2_5 is not None]
            exp[(loc, r.time)] = (len(window), round(sum(window) / len(window), 9) if window else None)
    got = {(r.location_id, r.time): (r.n_24h, None if r.mean_24h is None else round(r.mean_24h, 9))
           for r in aq.aq_rolling_24h_pm25(spark, sf001).collect()}
    assert got == exp
