"""Map jobs against per-group brute force, and landing reruns."""

import collections
import datetime as dt
import os

import duckdb
import pytest

from urbanmetrics.operators.spatial import cell_around, ordered_vertices
from urbanmetrics.plans import landing, maps


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"{request.param} tables not present")
    return folder


def ramp(value, lo, hi):
    if value is None:
        return "#808080"
    t = min(max((float(value) - lo) / (hi - lo), 0.0), 1.0)
    if t <= 0.5:
        r, g = 255 * (2 * t), 128 + 127 * (2 * t)
    else:
        r, g = 255, 255 * (1 - (2 * t - 1))
    return "#%02x%02x00" % (int(r + 0.5), int(g + 0.5))


def brute_cells(sites):
    """Cells of (x, y) sites plus the padded corners, clipped against every site."""
    xs = [p[0] for p in sites]
    ys = [p[1] for p in sites]
    corners = [(min(xs) - 0.2, min(ys) - 0.2), (max(xs) + 0.2, min(ys) - 0.2), (max(xs) + 0.2, max(ys) + 0.2),
               (min(xs) - 0.2, max(ys) + 0.2)]
    everything = sorted(set(sites)) + corners
    return {p: [(v["lat"], v["lon"]) for v in ordered_vertices(cell_around(p[0], p[1], everything, 1e4)[0])]
            for p in set(sites)}


def same_polygon(a, b, tol=1e-7):
    return len(a) == len(b) and all(abs(p[0] - q[0]) <= tol and abs(p[1] - q[1]) <= tol for p, q in zip(a, b))


def assert_maps_equal(got, expected):
    assert got.keys() == expected.keys()
    for k, exp in expected.items():
        g = got[k]
        assert g[:-1] == exp[:-1], k
        assert same_polygon(g[-1], exp[-1]), k


def test_metric_map_matches_brute_force(spark, tables):
    con = duckdb.connect()
    rows = con.execute(f"""
        SELECT f.metric_id, f.date, f.station_id, s.station_name, -s.longitude::DOUBLE, s.latitude::DOUBLE,
               arg_min(f.measure, f.measure_id), coalesce(m.scale_min, 0.0), coalesce(m.scale_max, 100.0)
        FROM '{tables}/fact_measure.parquet' f
        JOIN '{tables}/dim_station.parquet' s USING (station_id)
        LEFT JOIN '{tables}/dim_metric.parquet' m USING (metric_id)
        GROUP BY ALL""").fetchall()
    groups = collections.defaultdict(list)
    for r in rows:
        groups[(r[0], r[1])].append(r)
    expected = {}
    for key, members in groups.items():
        cells = brute_cells([(m[4], m[5]) for m in members])
        for m in members:
            expected[(m[0], m[1], m[2])] = (m[3], m[6], ramp(m[6], m[7], m[8]), cells[(m[4], m[5])])
    got = {(r.metric_id, r.date, r.station_id): (r.station_name, r.measure, r.color,
                                                 [(v.lat, v.lon) for v in r.vertices])
           for r in maps.metric_map(spark, tables).collect()}
    assert_maps_equal(got, expected)


def test_noise_period_map_matches_brute_force(spark, tables):
    con = duckdb.connect()
    rows = con.execute(f"""
        WITH n AS (
          SELECT CAST(NMT AS VARCHAR) AS code, make_date(anio, mes, dia) AS date, LAEQ, published_on
          FROM '{tables}/noise_daily.parquet'
          WHERE tipo = 'N' AND mes BETWEEN 1 AND 12 AND dia >= 1 AND dia <= day(last_day(make_date(anio, mes, 1)))
        ), c AS (SELECT DISTINCT code, station_id FROM '{tables}/code_map.parquet'
                 WHERE feed = 'noise' AND kind = 'station')
        SELECT n.date, c.station_id, -s.longitude::DOUBLE, s.latitude::DOUBLE,
               arg_min(struct_pack(v := n.LAEQ), (n.published_on, n.LAEQ IS NULL, -n.LAEQ)).v
        FROM n JOIN c USING (code) JOIN '{tables}/dim_station.parquet' s USING (station_id)
        GROUP BY ALL""").fetchall()
    lo, hi = con.execute(f"""SELECT coalesce(scale_min, 0.0), coalesce(scale_max, 100.0)
        FROM '{tables}/dim_metric.parquet' m JOIN '{tables}/code_map.parquet' c USING (metric_id)
        WHERE c.feed = 'noise' AND c.kind = 'metric' AND c.code = 'LAEQ'""").fetchall()[0]
    groups = collections.defaultdict(list)
    for r in rows:
        groups[r[0]].append(r)
    expected = {}
    for day, members in groups.items():
        cells = brute_cells([(m[2], m[3]) for m in members])
        for m in members:
            expected[(day, m[1])] = (m[4], ramp(m[4], lo, hi), cells[(m[2], m[3])])
    got = {(r.date, r.station_id): (r.laeq, r.color, [(v.lat, v.lon) for v in r.vertices])
           for r in maps.noise_period_map(spark, tables).collect()}
    assert_maps_equal(got, expected)


def test_landing_rerun_replaces_only_its_day(spark, tables, tmp_path):
    out = str(tmp_path / "landing")
    days = [r[0] for r in duckdb.sql(f"SELECT DISTINCT landed_on FROM '{tables}/air_hourly.parquet' "
                                     "ORDER BY 1 LIMIT 2").fetchall()]
    counts = dict(duckdb.sql(f"SELECT landed_on, count(*) FROM '{tables}/air_hourly.parquet' "
                             "GROUP BY 1").fetchall())
    for day in days + [days[0]]:
        landed = landing.land_air_snapshot(spark, tables, run_day=day, out=out)
    got = dict((r[0], r[1]) for r in landed.groupBy("ingest_date").count().collect())
    assert got == {d: counts[d] for d in days}
    assert isinstance(days[0], dt.date)


def test_station_cells_match_brute_force(spark, tables):
    rows = duckdb.sql(f"SELECT station_id, -longitude::DOUBLE, latitude::DOUBLE "
                      f"FROM '{tables}/dim_station.parquet'").fetchall()
    cells = brute_cells([(x, y) for _, x, y in rows])
    got = {r.station_id: r for r in maps.station_cells(spark, tables).collect()}
    assert got.keys() == {sid for sid, _, _ in rows}
    for sid, x, y in rows:
        assert same_polygon([(v.lat, v.lon) for v in got[sid].vertices], cells[(x, y)])
        poly = [(v.lon, v.lat) for v in got[sid].vertices]
        area = abs(sum(poly[i][0] * poly[(i + 1) % len(poly)][1] - poly[(i + 1) % len(poly)][0] * poly[i][1]
                       for i in range(len(poly)))) / 2
        assert abs(got[sid].area - area) < 1e-9
