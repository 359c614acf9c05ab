"""Forecasts, names in headlines and grouped nearest-site searches on small rows built here."""

import datetime as dt
import math
import random

from urbanmetrics.operators.forecast import forecast_series
from urbanmetrics.operators.mentions import find_mentions
from urbanmetrics.operators.spatial import nearest_sites

AS_OF = dt.date(2024, 3, 31)
SERIES = "metric_id int, station_id bigint, date date, measure double"


def _forecasts(spark, rows):
    return {(r.metric_id, r.station_id, r.date): r.predicted
            for r in forecast_series(spark.createDataFrame(rows, SERIES), AS_OF).collect()}


def test_forecasts_learn_how_a_metric_behaves_and_ignore_later_facts(spark):
    rng = random.Random(4)
    rows = []
    for station in range(1, 7):
        level = 50.0
        for day in range(200):
            date = AS_OF - dt.timedelta(days=day)
            level += rng.gauss(0, 3)  # metric 1 wanders, metric 2 scatters around 20
            rows += [(1, station, date, abs(level)), (2, station, date, 20 + rng.gauss(0, 5))]
    rows.append((3, 1, AS_OF, 7.0))  # a series of one fact
    later = [(1, 1, AS_OF + dt.timedelta(days=1), 9999.0), (4, 1, AS_OF + dt.timedelta(days=2), 1.0)]
    found = _forecasts(spark, rows)
    assert len(found) == 13 * 7 and all(math.isfinite(v) for v in found.values())
    assert _forecasts(spark, rows + later) == found
    tomorrow, latest = AS_OF + dt.timedelta(days=1), {r[:2]: r[3] for r in rows if r[2] == AS_OF}
    assert all(abs(found[1, s, tomorrow] - latest[1, s]) < 5 for s in range(1, 7))
    assert all(abs(found[2, s, tomorrow] - 20) < 3 for s in range(1, 7))
    assert found[3, 1, AS_OF + dt.timedelta(days=7)] == 7.0
    assert _forecasts(spark, []) == {}


def test_mentions_are_whole_names_without_regard_to_case_and_accents(spark):
    titles = ["Fiesta en VEGA  baja (Lomina)", "Vega Baja Norte", "Vega Bajada de Lomina", "Peñascal: obras", "penascal2",
              "¡PEÑASCAL!", "C+ gana; Vega Baja, Lomina y Vega Baja", "", None]
    names = [("both", ["Vega Baja ", "Lomina"]), ("one", ["Vega\tBaja"]), ("n", ["Penascal"]), ("sign", ["C+"]),
             ("nothing", ["--"]), ("half", ["Lomina", ""])]
    found = find_mentions(spark.createDataFrame([(t,) for t in titles], "title string"),
                          spark.createDataFrame(names, "place string, names array<string>"), "title", "place")
    assert sorted((r.place, titles.index(r.title)) for r in found.collect()) == [
        ("both", 0), ("both", 6), ("n", 3), ("n", 5), ("one", 0), ("one", 1), ("one", 6), ("sign", 6)]


def test_nearest_sites_of_groups_equal_brute_force(spark):
    rng = random.Random(7)
    # One group needs several levels of squares, one is a single square, one has no sites.
    sites = [(g, i, rng.random(), rng.random()) for g, n in (("big", 300), ("small", 5)) for i in range(n)]
    points = [(g, i, rng.random() * 1.2, rng.random()) for g in ("big", "small", "none") for i in range(20)]
    found = nearest_sites(spark.createDataFrame(points, "g string, id int, x double, y double"),
                          spark.createDataFrame(sites, "g string, station_id int, x double, y double"), "id", ["g"])
    found = {(r.g, r.id): r.station_id for r in found.collect()}
    expected = {(g, i): min(((sx - x) ** 2 + (sy - y) ** 2, s) for h, s, sx, sy in sites if h == g)[1] if g != "none" else None
                for g, i, x, y in points}
    assert found == expected
