"""Approximations within their bounds, spatial join and components against brute
force, the forecast against a least-squares fit, and the risk model on held-out orders."""

import math
import random
from datetime import date

import numpy as np
import pytest

from marketlake.functions.geo import EARTH_RADIUS_KM
from marketlake.operators.components import connected_components, contract, smallest_neighbours
from marketlake.operators.spatial import near_pairs
from marketlake.plans.catalog import Warehouse
from marketlake.plans.forecast import forecast_monthly
from marketlake.plans.model import fit_risk_model, order_features


def haversine(a, b):
    (la1, lo1), (la2, lo2) = a, b
    p1, p2 = math.radians(la1), math.radians(la2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lo2 - lo1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(1.0, h)))


@pytest.fixture(scope="module")
def points():
    rnd = random.Random(3)
    pts = []
    for i in range(300):
        # Clusters near a few made-up centres, plus a few near the poles and the date line.
        cx, cy = rnd.choice([(-23.5, -46.6), (-22.9, -43.2), (-3.1, -60.0), (60.0, 179.9), (85.0, 10.0)])
        lng = cy + rnd.uniform(-0.6, 0.6)
        pts.append((i, cx + rnd.uniform(-0.6, 0.6), lng - 360.0 if lng > 180.0 else lng))
    return pts


def test_near_pairs_equal_brute_force(spark, points):
    df = spark.createDataFrame(points, "id long, lat double, lng double")
    got = {(r.a, r.b) for r in near_pairs(df, "id", "lat", "lng", 25.0).collect()}
    want = {
        (a[0], b[0])
        for a in points
        for b in points
        if a[0] != b[0] and haversine(a[1:], b[1:]) < 25.0
    }
    assert any(abs(points[a][2] - points[b][2]) > 180 for a, b in want)  # pairs across the antimeridian
    assert want <= got
    assert all(haversine(points[a][1:], points[b][1:]) < 25.0 for a, b in got)


def test_connected_components_equal_union_find(spark, points):
    df = spark.createDataFrame(points, "id long, lat double, lng double")
    pairs = near_pairs(df, "id", "lat", "lng", 25.0)
    edges = [(r.a, r.b) for r in pairs.collect()]
    parent = {p[0]: p[0] for p in points}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for p in parent:
        groups.setdefault(find(p), []).append(p)
    want = {p: min(g) for g in groups.values() for p in g}
    got = {r.id: r.component for r in connected_components(df.select("id"), pairs).collect()}
    assert got == want


def test_edges_of_a_densely_linked_group_are_followed_once(spark):
    dense = [(a, b) for a in range(40) for b in range(a)]
    chain = [(100 + a, 101 + a) for a in range(9)]
    edges = spark.createDataFrame(dense + chain, "a long, b long")
    left = [tuple(r) for r in contract(edges, smallest_neighbours(edges)).collect()]
    assert sorted(left) == [(100 + a, 101 + a) for a in range(8)]
    nodes = spark.createDataFrame([(i,) for i in [*range(40), *range(100, 110), 200]], "id long")
    got = {r.id: r.component for r in connected_components(nodes, edges).collect()}
    assert got == {**{i: 0 for i in range(40)}, **{i: 100 for i in range(100, 110)}, 200: 200}


def _sql(name):
    from marketlake.plans import reference_sql

    return reference_sql(name)


def test_forecast_matches_least_squares(spark):
    months = [(2023 + (i // 12), i % 12 + 1, 1000.0 + 50.0 * i + (30.0 if i % 12 == 6 else 0.0)) for i in range(20)]
    monthly = spark.createDataFrame(months, "sales_year int, sales_month int, total_sales double")
    out = forecast_monthly(monthly, horizon=3).orderBy("month").collect()
    idx = np.array([y * 12 + m - 1 for y, m, _ in months], dtype=float)
    slope, intercept = np.polyfit(idx, np.array([v for _, _, v in months]), 1)
    future = [r for r in out if r.is_forecast]
    assert [r.month for r in future] == [date(2024, 9, 1), date(2024, 10, 1), date(2024, 11, 1)]
    hist = {r.month: r for r in out if not r.is_forecast}
    assert len(hist) == 20
    # Season factors average actual/trend per calendar month; a month seen once reproduces its actual.
    for y, m, v in months:
        r = hist[date(y, m, 1)]
        trend = intercept + slope * (y * 12 + m - 1)
        same_month = [vv / (intercept + slope * (yy * 12 + mm - 1)) for yy, mm, vv in months if mm == m]
        assert r.forecast_sales == pytest.approx(trend * sum(same_month) / len(same_month), rel=1e-6)


def test_risk_model_beats_chance_on_later_orders(spark, sf_dir):
    wh = Warehouse(spark, sf_dir)
    features = wh.materialize("risk_features", order_features(wh))
    fitted = fit_risk_model(features)
    assert fitted.holdout_auc is not None and fitted.holdout_auc > 0.7
