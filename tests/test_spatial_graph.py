"""Proximity pairs and connected components against brute force."""

import math
import random

from sparkload.functions.geo import EARTH_RADIUS_KM
from sparkload.operators.graph import connected_components, reachability
from sparkload.operators.spatial import proximity_pairs


def hav(a, b):
    la1, lo1, la2, lo2 = map(math.radians, (a[0], a[1], b[0], b[1]))
    h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(h)))


def _points():
    rnd = random.Random(3)
    pts = []
    centres = [(28.61, 77.2), (89.99, 0.0), (0.0, 179.99), (0.0, -179.99), (-45.0, 10.0)]
    i = 0
    for c in centres:
        for _ in range(25):
            pts.append((i, c[0] + rnd.uniform(-0.05, 0.05), c[1] + rnd.uniform(-0.05, 0.05)))
            i += 1
    pts.append((i, 28.61, 77.2))
    pts.append((i + 1, 28.61, 77.2))
    pts.append((i + 2, None, 1.0))
    pts.append((i + 3, 95.0, 1.0))
    return [(k, la if la is None or la <= 90 else la, lo if lo <= 180 else lo - 360) for k, la, lo in pts]


def test_proximity_pairs(spark):
    pts = _points()
    df = spark.createDataFrame(pts, "location_id bigint, latitude double, longitude double")
    got = {(r.location_a, r.location_b) for r in proximity_pairs(df, 5.0).collect()}
    ok = [p for p in pts if p[1] is not None and -90 <= p[1] <= 90 and -180 <= p[2] <= 180]
    exp = {(a[0], b[0]) for a in ok for b in ok if a[0] < b[0] and hav(a[1:], b[1:]) <= 5.0}
    assert got == exp


def test_connected_components(spark):
    edges = [(1, 2), (2, 3), (10, 11), (4, 3), (20, 21), (21, 22), (22, 20)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 10: 10, 11: 10, 20: 20, 21: 20, 22: 20}


def test_reachability_depth(spark):
    edges = [("g", "a", "b"), ("g", "b", "c"), ("g", "a", "c"), ("g", "c", "d")]
    df = spark.createDataFrame(edges, "graph string, u string, v string")
    got = {(r.src, r.dst): r.depth for r in reachability(df).collect()}
    assert got == {("a", "b"): 1, ("a", "c"): 1, ("a", "d"): 2, ("b", "c"): 1, ("b", "d"): 2, ("c", "d"): 1}
