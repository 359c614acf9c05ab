"""Properties of the geometry, keys and merges on generated inputs."""

import datetime as dt
import math
import random
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings, strategies as st

from urbanmetrics.operators.keys import assign_measure_ids
from urbanmetrics.operators.merge import merge_facts
from urbanmetrics.operators.spatial import cell_around, cells_of_group, nearest_sites, polygon_area, voronoi_cells

SLOW = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
coords = st.lists(st.tuples(st.integers(0, 400), st.integers(0, 400)), min_size=1, max_size=25)


def _brute_cells(points, pad=0.2):
    xs = [p[0] for p in points]
    ys = [p[1] for p in points]
    corners = [(min(xs) - pad, min(ys) - pad), (max(xs) + pad, min(ys) - pad), (max(xs) + pad, max(ys) + pad),
               (min(xs) - pad, max(ys) + pad)]
    sites = sorted(set(points)) + corners
    return {p: cell_around(p[0], p[1], sites, 1e3)[0] for p in set(points)}


def test_single_site_diamond(spark):
    df = spark.createDataFrame([(1, 0.0, 0.0)], "station_id bigint, x double, y double")
    row = voronoi_cells(df).first()
    verts = [(round(v.lat, 9), round(v.lon, 9)) for v in row.vertices]
    assert verts == [(-0.2, 0.0), (0.0, 0.2), (0.2, 0.0), (0.0, -0.2)]
    assert abs(row.area - 0.08) < 1e-12


def test_shared_site_shares_cell(spark):
    df = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.0, 0.0), (3, 1.0, 0.5)], "station_id bigint, x double, y double")
    rows = {r.station_id: r for r in voronoi_cells(df).collect()}
    assert rows[1].vertices == rows[2].vertices and rows[1].area == rows[2].area


@pytest.fixture(params=[64, 2])
def leaf_sites(request, monkeypatch):
    """The usual squares, and tiny ones that make even few sites a deep tree."""
    import urbanmetrics.operators.spatial as spatial
    monkeypatch.setattr(spatial, "LEAF_SITES", request.param)


@SLOW
@given(coords)
def test_cells_match_brute_force_and_are_voronoi(spark, leaf_sites, pts):
    points = [(x / 100.0, y / 100.0) for x, y in pts]
    df = spark.createDataFrame([(i, p[0], p[1]) for i, p in enumerate(points)], "station_id bigint, x double, y double")
    got = {r.station_id: r for r in voronoi_cells(df).collect()}
    expected = _brute_cells(points)
    sites = sorted(set(points))
    for i, p in enumerate(points):
        poly = [(v.lon, v.lat) for v in got[i].vertices]
        assert abs(got[i].area - polygon_area(expected[p])) < 1e-9
        # Every vertex is at least as close to its own site as to any other site.
        for vx, vy in poly:
            own = math.hypot(vx - p[0], vy - p[1])
            assert all(own <= math.hypot(vx - q[0], vy - q[1]) + 1e-9 for q in sites)
        # Convex, counter-clockwise, and the site lies inside.
        n = len(poly)
        for k in range(n):
            ax, ay = poly[k]
            bx, by = poly[(k + 1) % n]
            cx, cy = poly[(k + 2) % n]
            assert (bx - ax) * (cy - by) - (by - ay) * (cx - bx) >= -1e-12
            assert (bx - ax) * (p[1] - ay) - (by - ay) * (p[0] - ax) >= -1e-12


def test_dense_clusters_are_exact_and_meet_few_sites(spark, monkeypatch):
    import urbanmetrics.operators.spatial as spatial
    rnd = random.Random(5)
    centres = [(rnd.uniform(0, 12), rnd.uniform(0, 7)) for _ in range(6)]
    points = [(x + rnd.gauss(0, 0.02), y + rnd.gauss(0, 0.02)) for x, y in centres for _ in range(400)]
    met, narrow = [], spatial._narrow

    def counted(cells, cands, site):
        met.append(cands.groupBy(*site).count().agg({"count": "max"}).first()[0])
        return narrow(cells, cands, site)
    monkeypatch.setattr(spatial, "_narrow", counted)
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "station_id bigint, x double, y double")
    got = {r.station_id: r.area for r in voronoi_cells(df).collect()}
    assert max(met) < len(points) / 4
    corners = [(f(p[0] for p in points) + dx, g(p[1] for p in points) + dy)
               for f, dx in ((min, -0.2), (max, 0.2)) for g, dy in ((min, -0.2), (max, 0.2))]
    for i in rnd.sample(range(len(points)), 50):
        assert abs(got[i] - polygon_area(cell_around(*points[i], points + corners, 1e3)[0])) < 1e-9


@pytest.mark.parametrize("spread_out", [True, False])
def test_cells_of_a_whole_group_match_brute_force(spread_out):
    rnd = random.Random(7)
    centres = [(rnd.uniform(0, 3), rnd.uniform(0, 2)) for _ in range(900 if spread_out else 5)]
    points = sorted({(cx + rnd.gauss(0, 0.01), cy + rnd.gauss(0, 0.01)) for cx, cy in centres for _ in range(900 // len(centres))})
    cells = cells_of_group(np.array([p[0] for p in points]), np.array([p[1] for p in points]), 0.2)
    corners = [(f(p[0] for p in points) + dx, g(p[1] for p in points) + dy)
               for f, dx in ((min, -0.2), (max, 0.2)) for g, dy in ((min, -0.2), (max, 0.2))]
    for i in range(0, len(points), 3):
        expected = cell_around(*points[i], points + corners, 1e3)[0]
        assert len(cells[i]) == len(expected)
        assert abs(polygon_area(cells[i]) - polygon_area(expected)) < 1e-9


def test_maps_of_bounded_groups_shuffle_each_site_once(spark, monkeypatch):
    import urbanmetrics.operators.spatial as spatial
    rows = [(day, i, float(i % 10), float(i // 10), f"s{i}") for day in (1, 2) for i in range(100 - day)]
    df = spark.createDataFrame(rows, "day int, station_id bigint, x double, y double, name string")
    parted = {(r.day, r.station_id): r for r in voronoi_cells(df, ["day"], keep=["name"]).collect()}
    monkeypatch.setattr(spatial, "site_tree", None)  # the tree holds every site many times over
    whole = voronoi_cells(df, ["day"], keep=["name"], most=100).collect()
    assert len(whole) == len(parted) == len(rows)
    for r in whole:
        other = parted[(r.day, r.station_id)]
        assert r.name == other.name and abs(r.area - other.area) < 1e-9


def test_nearest_in_bounded_groups_match_brute_force(spark, monkeypatch):
    import urbanmetrics.operators.spatial as spatial
    monkeypatch.setattr(spatial, "site_tree", None)
    rnd = random.Random(3)
    # On a coarse grid many sites are equally near; group 3 has no site, and one point has no place.
    sites = [(g, i, float(rnd.randrange(30)), float(rnd.randrange(30)), f"v{i}") for g in (1, 2) for i in range(150)]
    points = [(g, f"p{i}", float(rnd.randrange(40)), float(rnd.randrange(40))) for g in (1, 2, 3) for i in range(200)]
    got = {(r.g, r.point_id): (r.station_id, r.distance, r.value) for r in nearest_sites(
        spark.createDataFrame([*points, (1, "nowhere", None, None)], "g int, point_id string, x double, y double"),
        spark.createDataFrame(sites, "g int, station_id bigint, x double, y double, value string"),
        group_cols=["g"], keep=["value"], most=351).collect()}
    assert len(got) == 601 and got[(1, "nowhere")] == (None, None, None)
    for g, pid, px, py in points:
        best = min((((x - px) ** 2 + (y - py) ** 2, i) for h, i, x, y, _ in sites if h == g), default=None)
        assert got[(g, pid)] == ((best[1], pytest.approx(math.sqrt(best[0])), f"v{best[1]}") if best else (None, None, None))


@SLOW
@given(coords, st.lists(st.tuples(st.integers(-200, 600), st.integers(-200, 600)), min_size=1, max_size=15))
def test_nearest_matches_brute_force(spark, leaf_sites, sites, pts):
    s = [(i, x / 100.0, y / 100.0) for i, (x, y) in enumerate(sites)]
    p = [(f"p{i}", x / 100.0, y / 100.0) for i, (x, y) in enumerate(pts)]
    got = {r.point_id: (r.station_id, r.distance) for r in nearest_sites(
        spark.createDataFrame(p, "point_id string, x double, y double"),
        spark.createDataFrame(s, "station_id bigint, x double, y double")).collect()}
    for pid, px, py in p:
        best = min((math.hypot(x - px, y - py), i) for i, x, y in s)
        assert got[pid][0] == best[1]
        assert abs(got[pid][1] - best[0]) < 1e-12


@SLOW
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 5)), min_size=1, max_size=60), st.integers(0, 10 ** 6))
def test_measure_ids_continue_in_date_order(spark, rows, start):
    data = [(m, 1, Decimal("1.00"), dt.date(2024, 1, 1) + dt.timedelta(days=d)) for d, m in rows]
    df = spark.createDataFrame(data, "metric_id int, station_id bigint, measure decimal(10,2), date date")
    keyed = assign_measure_ids(df, start, num_partitions=3).collect()
    ids = sorted(r.measure_id for r in keyed)
    assert ids == list(range(start + 1, start + len(data) + 1))
    by_id = sorted(keyed, key=lambda r: r.measure_id)
    assert all(a.date <= b.date for a, b in zip(by_id, by_id[1:]))


def test_merge_replaces_triples_and_is_stable(spark):
    schema = "measure_id bigint, metric_id int, station_id bigint, measure decimal(10,2), date date"
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    existing = spark.createDataFrame([(1, 4, 1, Decimal("1.00"), d1), (2, 4, 1, Decimal("2.00"), d1),
                                      (3, 4, 2, Decimal("3.00"), d1)], schema)
    batch = spark.createDataFrame([(4, 1, Decimal("5.00"), d1, d2), (4, 1, Decimal("6.00"), d1, d1),
                                   (4, 1, Decimal("7.00"), d1, d2), (5, 1, Decimal("8.00"), d2, d2)],
                                  "metric_id int, station_id bigint, measure decimal(10,2), date date, landed_on date")
    merged = merge_facts(existing, batch).collect()
    values = sorted((r.metric_id, r.station_id, r.date, r.measure) for r in merged)
    assert values == [(4, 1, d1, Decimal("7.00")), (4, 2, d1, Decimal("3.00")), (5, 1, d2, Decimal("8.00"))]
    kept = [r for r in merged if r.station_id == 2]
    assert kept[0].measure_id == 3
    assert all(r.measure_id > 3 for r in merged if r.station_id == 1)
    again = merge_facts(spark.createDataFrame(merged, schema), batch).collect()
    assert sorted((r.metric_id, r.station_id, r.date, r.measure) for r in again) == values
