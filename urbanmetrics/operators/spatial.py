"""Nearest-station geometry: Voronoi cells and nearest-station assignment.

Coordinates are planar degrees (x = signed longitude, y = latitude) and
distance is Euclidean, as on the map.

Both operators are distributed and exact without comparing every pair of
sites.  A group's sites are hung into a tree of squares: a square with more than
``LEAF_SITES`` sites is parted into four, so squares are small where sites are
dense.  Searches walk down the tree and leave out every square that is too far
away to matter:

* A cell starts from the sites of its own square.  If that square is the whole
  group, the cell is final.  Otherwise another site can only cut the cell if it is
  closer to one of the cell's vertices than the cell's own site.  The circles
  around the vertices find the squares that may hold such sites, and one site of
  each square narrows the cell, and so the circles, before the next level.
* For a nearest station, squares farther away than the closest site known so far
  are left out.

Maps of many days have many groups of bounded size.  When the caller knows such a
bound (``most``), every group is searched whole in one task: its rows are shuffled once,
groups are spread over all cores, and no tree is built.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from urbanmetrics.operators.joins import bounded_broadcast, spread
from urbanmetrics.session import ensure_spark_checkpoint, ship_package

VERTEX_TYPE = T.ArrayType(T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())]))
PAD = 0.2
# Smallest side in degrees (about 100 m) of a group's outer square.
MIN_SIZE = 1e-3
# A square with more distinct sites than this is parted.
LEAF_SITES = 64
# Squares of this level, about a millionth of the extent wide, are not parted further.
MAX_DEPTH = 20
# A group with no more rows than this may be searched whole in one task.
WHOLE_GROUP = 50_000
# Distances below this many degrees are rounding.
TINY = 1e-13


def _clip(poly, ax, ay, b):
    """Keep the part of convex ``poly`` where ``ax*x + ay*y <= b`` (``poly`` itself when nothing is cut)."""
    f = [ax * x + ay * y - b for x, y in poly]
    if max(f) <= TINY * (abs(ax) + abs(ay)):
        return poly
    out = []
    n = len(poly)
    for k in range(n):
        cx, cy = poly[k]
        fc = f[k]
        j = k + 1 if k + 1 < n else 0
        fn = f[j]
        if fc <= 0:
            out.append((cx, cy))
        if (fc < 0 < fn) or (fn < 0 < fc):
            nx, ny = poly[j]
            t = fc / (fc - fn)
            out.append((cx + t * (nx - cx), cy + t * (ny - cy)))
    return out


def narrow_cell(sx: float, sy: float, poly, cands):
    """Cut ``poly``, the cell of site (sx, sy) relative to it, by the candidate sites.

    Candidates are applied nearest first and the loop stops once the next one is
    farther than twice the current cell radius, since it can no longer cut the
    cell.  Returns ``(vertices, radius)`` with vertices counter-clockwise.
    """
    rel = []
    for cx, cy in cands:
        px, py = cx - sx, cy - sy
        d2 = px * px + py * py
        if d2 > 0.0:
            rel.append((d2, px, py))
    rel.sort()
    r2 = max(x * x + y * y for x, y in poly)
    eps = 1e-12 * max(math.sqrt(r2 / 2), 1.0)
    for d2, px, py in rel:
        if d2 > 4.0 * r2:
            break
        clipped = _clip(poly, px, py, d2 / 2.0)
        if clipped is poly:
            continue
        poly = clipped
        if not poly:
            break
        r2 = max(x * x + y * y for x, y in poly)
    # Drop repeated vertices produced where several bisectors meet.
    clean = []
    for v in poly:
        if not clean or abs(v[0] - clean[-1][0]) > eps or abs(v[1] - clean[-1][1]) > eps:
            clean.append(v)
    if len(clean) > 1 and abs(clean[0][0] - clean[-1][0]) <= eps and abs(clean[0][1] - clean[-1][1]) <= eps:
        clean.pop()
    return [(x + sx, y + sy) for x, y in clean], math.sqrt(r2)


def cell_around(sx: float, sy: float, cands, half: float):
    """Cell of site (sx, sy) against candidate sites, inside a square of half-size ``half``."""
    return narrow_cell(sx, sy, [(-half, -half), (half, -half), (half, half), (-half, half)], cands)


def ordered_coordinates(poly):
    """Counter-clockwise vertices as (lats, lons), starting at the smallest (lat, lon)."""
    if not poly:
        return [], []
    start = min(range(len(poly)), key=lambda i: (poly[i][1], poly[i][0]))
    rot = poly[start:] + poly[:start]
    return [y for _, y in rot], [x for x, _ in rot]


def ordered_vertices(poly):
    """Counter-clockwise vertices as (lat, lon), starting at the smallest (lat, lon)."""
    return [{"lat": y, "lon": x} for y, x in zip(*ordered_coordinates(poly))]


def polygon_area(poly) -> float:
    n = len(poly)
    s = 0.0
    for i in range(n):
        x1, y1 = poly[i]
        x2, y2 = poly[(i + 1) % n]
        s += x1 * y2 - x2 * y1
    return abs(s) / 2.0


class _Packed:
    """Sites in small packs of neighbours, each with its extent."""

    def __init__(self, x: np.ndarray, y: np.ndarray, size: int):
        strips = math.ceil(math.sqrt(len(x) / size))
        rank = np.empty(len(x), dtype=np.int64)
        rank[np.argsort(x, kind="stable")] = np.arange(len(x))
        order = np.lexsort((y, rank * strips // len(x)))
        starts = np.arange(0, len(x), size)
        self.members = np.split(order, starts[1:])
        self.left, self.right = np.minimum.reduceat(x[order], starts), np.maximum.reduceat(x[order], starts)
        self.bottom, self.top = np.minimum.reduceat(y[order], starts), np.maximum.reduceat(y[order], starts)

    def gaps2(self, left, right, bottom, top) -> np.ndarray:
        """Squared distance of every pack's extent from the given one."""
        dx = np.maximum(np.maximum(self.left - right, left - self.right), 0.0)
        dy = np.maximum(np.maximum(self.bottom - top, bottom - self.top), 0.0)
        return dx * dx + dy * dy


def cells_of_group(x: np.ndarray, y: np.ndarray, pad: float) -> list:
    """The cells of distinct sites against each other and the four corner sites.

    A cell is cut by its nearest sites first.  Unless all others are too far away to
    cut it, those closer to one of its vertices than its own site follow.
    """
    x0, x1, y0, y1 = x.min() - pad, x.max() + pad, y.min() - pad, y.max() + pad
    corners = [(float(cx), float(cy)) for cx, cy in ((x0, y0), (x1, y0), (x1, y1), (x0, y1))]
    side = 2.0 * float(max(x1 - x0, y1 - y0))
    packs, cells = _Packed(x, y, 8), [None] * len(x)

    for k, own in enumerate(packs.members):
        gaps = packs.gaps2(packs.left[k], packs.right[k], packs.bottom[k], packs.top[k])
        near, beyond = np.arange(len(gaps)), np.inf
        if len(gaps) > 12:
            near = np.argpartition(gaps, 12)
            near, beyond = near[:12], gaps[near[12]]
        around = np.concatenate([packs.members[i] for i in near])
        d2 = (x[around] - x[own][:, None]) ** 2 + (y[around] - y[own][:, None]) ** 2
        nearest = np.argsort(d2, axis=1)
        for i, site in enumerate(own.tolist()):
            chosen, known2 = around[nearest[i, :32]], beyond
            if len(around) > 32:
                known2 = min(known2, d2[i, nearest[i, 32]])
            sx, sy, size = float(x[site]), float(y[site]), side
            cands = [*zip(x[chosen].tolist(), y[chosen].tolist()), *corners]
            poly, radius = cell_around(sx, sy, cands, size)
            # The corner sites bound every cell, but a flat one may reach beyond the starting square.
            while radius >= size:
                size *= 8.0
                poly, radius = cell_around(sx, sy, cands, size)
            if 4.0 * radius * radius * (1 + 1e-9) >= known2:
                vx, vy = np.array(poly).T[:, :, None]
                reach2 = ((vx - sx) ** 2 + (vy - sy) ** 2) * (1 + 1e-12)
                cutting = (((x - vx) ** 2 + (y - vy) ** 2) < reach2).any(axis=0)
                cutting[chosen] = False
                if cutting.any():
                    poly, _ = narrow_cell(sx, sy, [(vx - sx, vy - sy) for vx, vy in poly],
                                          zip(x[cutting].tolist(), y[cutting].tolist()))
            cells[site] = poly
    return cells


def _whole_group_cells(pad: float):
    """Add its cell to every row of a group."""
    def run(rows: pa.Table) -> pa.Table:
        places, which = np.unique(rows["x"].to_numpy() + 1j * rows["y"].to_numpy(), return_inverse=True)
        cells = cells_of_group(places.real.copy(), places.imag.copy(), pad)
        lats, lons = zip(*map(ordered_coordinates, cells))
        areas = np.array([polygon_area(poly) for poly in cells])
        offsets = np.concatenate([[0], np.cumsum([len(lats[i]) for i in which])]).astype(np.int32)
        corners = pa.StructArray.from_arrays([pa.array([v for i in which for v in lats[i]], pa.float64()),
                                              pa.array([v for i in which for v in lons[i]], pa.float64())], ["lat", "lon"])
        return (rows.drop_columns(["x", "y"]).append_column("vertices", pa.ListArray.from_arrays(offsets, corners))
                .append_column("area", pa.array(areas[which])))
    return run


def nearest_of_group(px, py, x, y) -> tuple[np.ndarray, np.ndarray]:
    """The place in ``x``, ``y`` of every point's nearest site (ties: the first), and the squared distance."""
    found, best2 = np.zeros(len(px), dtype=np.int64), np.zeros(len(px))
    points, sites = _Packed(px, py, 64), _Packed(x, y, 16)
    for k, some in enumerate(points.members):
        gaps = sites.gaps2(points.left[k], points.right[k], points.bottom[k], points.top[k])
        first = sites.members[int(np.argmin(gaps))]
        sx, sy = px[some][:, None], py[some][:, None]
        known2 = ((x[first] - sx) ** 2 + (y[first] - sy) ** 2).min(axis=1).max()
        # In order, so that the first of equally near sites is found.
        near = np.sort(np.concatenate([sites.members[i] for i in np.flatnonzero(gaps <= known2 * (1 + 1e-12))]))
        d2 = (x[near] - sx) ** 2 + (y[near] - sy) ** 2
        at = d2.argmin(axis=1)
        found[some], best2[some] = near[at], d2[np.arange(len(some)), at]
    return found, best2


def _whole_group_nearest(columns: list[str], taken: list[str]):
    """The points of a group with the ``taken`` columns of their nearest site and its distance."""
    def run(rows: pa.Table) -> pa.Table:
        is_site = rows["_is_site"].to_numpy()
        points, sites = rows.filter(pa.array(~is_site)), rows.filter(pa.array(is_site)).sort_by("station_id")
        at, distance = pa.nulls(len(points), pa.int64()), pa.nulls(len(points), pa.float64())
        placed = points["x"].is_valid().to_numpy() & points["y"].is_valid().to_numpy()
        if len(sites) and placed.any():
            some = points.filter(pa.array(placed))
            found, best2 = nearest_of_group(*(t[c].to_numpy() for t in (some, sites) for c in ("x", "y")))
            all_found, all_best2 = np.zeros(len(points), dtype=np.int64), np.zeros(len(points))
            all_found[placed], all_best2[placed] = found, best2
            at, distance = pa.array(all_found, mask=~placed), pa.array(np.sqrt(all_best2), mask=~placed)
        for name in taken:
            points = points.set_column(points.column_names.index(name), name, sites[name].take(at))
        return points.append_column("distance", distance).select(columns)
    return run


def _leaf_cells(keys: list[str]):
    """The cells of all sites of a square against each other and the four corner sites."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = {c: [] for c in [*keys, "x", "y", "_lat", "_lon", "area"]}
            columns = [pdf[c].tolist() for c in keys]
            for i, (xs, ys, x0, x1, y0, y1) in enumerate(zip(pdf["_xs"], pdf["_ys"], pdf["_x0"], pdf["_x1"],
                                                              pdf["_y0"], pdf["_y1"])):
                pts = list(zip(xs.tolist(), ys.tolist()))
                everything = pts + [(x0, y0), (x1, y0), (x1, y1), (x0, y1)]
                half = 2.0 * max(x1 - x0, y1 - y0)
                for sx, sy in pts:
                    size = half
                    poly, radius = cell_around(sx, sy, everything, size)
                    # A vertex on the starting square means the square, not a site, bounded the
                    # cell; the corner sites bound every cell, so a larger square settles it.
                    while radius >= size:
                        size *= 8.0
                        poly, radius = cell_around(sx, sy, everything, size)
                    lat, lon = ordered_coordinates(poly)
                    for c, k in zip(keys, columns):
                        out[c].append(k[i])
                    out["x"].append(sx)
                    out["y"].append(sy)
                    out["_lat"].append(lat)
                    out["_lon"].append(lon)
                    out["area"].append(polygon_area(poly))
            yield pd.DataFrame(out)
    return run


def _narrowed_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        lats, lons, areas = [], [], []
        for sx, sy, lat, lon, cxs, cys in zip(pdf["x"], pdf["y"], pdf["_lat"], pdf["_lon"], pdf["_cxs"], pdf["_cys"]):
            start = [(x - sx, y - sy) for x, y in zip(lon.tolist(), lat.tolist())]
            poly, _ = narrow_cell(sx, sy, start, zip(cxs.tolist(), cys.tolist()))
            lat, lon = ordered_coordinates(poly)
            lats.append(lat)
            lons.append(lon)
            areas.append(polygon_area(poly))
        yield pdf.drop(columns=["_cxs", "_cys"]).assign(_lat=lats, _lon=lons, area=areas)


def _narrow(cells: DataFrame, cands: DataFrame, site: list[str]) -> DataFrame:
    """Cut every cell by its candidates ``cx``, ``cy``; cells without any stay as they are."""
    lists = cands.groupBy(*site).agg(F.collect_list("cx").alias("_cxs"), F.collect_list("cy").alias("_cys"))
    none = F.array().cast("array<double>")
    both = cells.join(lists, site, "left").select(*cells.columns, F.coalesce("_cxs", none).alias("_cxs"),
                                                  F.coalesce("_cys", none).alias("_cys"))
    return spread(both, *site).mapInPandas(_narrowed_cells, cells.schema).checkpoint()


def site_tree(sites: DataFrame, g: list[str]) -> tuple[DataFrame, DataFrame]:
    """The squares of every group's tree, and the sites with the squares they lie in.

    Squares have their ``level`` (0 is the whole group), place ``ix``, ``iy``
    and parent's place ``px``, ``py``, the extent of their sites, one of the sites
    (``left``, ``left_y``), and ``leaf``.  Sites appear once for each level.
    """
    extent = sites.groupBy(*g).agg(F.min("x").alias("_x0"), F.max("x").alias("_x1"), F.min("y").alias("_y0"),
                                   F.max("y").alias("_y1"), F.count(F.lit(1)).alias("_n"))
    depth = F.when(F.col("_n") > LEAF_SITES, F.lit(MAX_DEPTH)).otherwise(F.lit(0))
    side = F.greatest(F.col("_x1") - F.col("_x0"), F.col("_y1") - F.col("_y0"), F.lit(MIN_SIZE))
    squares = F.pow(F.lit(2.0), F.col("level"))

    def place(value: str, low: str) -> Column:
        return F.least(F.floor((F.col(value) - F.col(low)) / side * squares), squares - 1).cast("long")
    placed = (sites.join(extent, g).withColumn("level", F.explode(F.sequence(F.lit(0), depth)))
              .withColumn("ix", place("x", "_x0")).withColumn("iy", place("y", "_y0")))
    counted = placed.groupBy(*g, "level", "ix", "iy").agg(
        F.count(F.lit(1)).alias("n"), F.min("x").alias("left"), F.max("x").alias("right"), F.min("y").alias("bottom"),
        F.max("y").alias("top"), F.min_by("y", "x").alias("left_y"))
    counted = (counted.withColumn("leaf", (F.col("n") <= LEAF_SITES) | (F.col("level") == MAX_DEPTH))
               .withColumn("px", F.shiftright("ix", 1)).withColumn("py", F.shiftright("iy", 1)).checkpoint())
    parted = counted.where(~F.col("leaf")).select(*g, (F.col("level") + 1).alias("level"), F.col("ix").alias("px"),
                                                  F.col("iy").alias("py"))
    nodes = counted.where("level = 0").unionByName(counted.join(parted, [*g, "level", "px", "py"], "left_semi"))
    return nodes, placed


def _children(nodes: DataFrame, g: list[str]) -> DataFrame:
    """Every square below the root under its parent's level and place."""
    below = nodes.where("level > 0").select(
        *g, (F.col("level") - 1).alias("level"), F.col("px").alias("ix"), F.col("py").alias("iy"),
        F.struct("level", "ix", "iy", "leaf", "left", "right", "bottom", "top", "left_y").alias("node"))
    return bounded_broadcast(below.checkpoint())


def _gap2(x: Column, y: Column) -> Column:
    """Squared distance from a point to the extent of ``node``."""
    dx = F.greatest(F.col("node.left") - x, x - F.col("node.right"), F.lit(0.0))
    dy = F.greatest(F.col("node.bottom") - y, y - F.col("node.top"), F.lit(0.0))
    return dx * dx + dy * dy


def _circles() -> Column:
    """The circles around a cell's vertices in which a site can still cut the cell."""
    return F.transform(F.arrays_zip(F.col("_lon").alias("x"), F.col("_lat").alias("y")), lambda v: F.struct(
        v["x"].alias("x"), v["y"].alias("y"),
        (((v["x"] - F.col("x")) ** 2 + (v["y"] - F.col("y")) ** 2) * (1 + 1e-12)).alias("reach2")))


def _settle(cells: DataFrame, nodes: DataFrame, leaf_sites: DataFrame, g: list[str]) -> DataFrame:
    """Cut every cell by all sites that can, walking down the tree from the root.

    On each level one site of every square in reach narrows the cell, so few
    squares of the next level, and in the end few sites, are still in reach.
    """
    site, square = [*g, "x", "y"], [*g, "level", "ix", "iy"]
    children = _children(nodes, g)
    zero = F.lit(0).cast("long")
    inner = cells.select(*site, F.lit(0).alias("level"), zero.alias("ix"), zero.alias("iy"))
    leaves = None
    while not inner.isEmpty():
        reached = (inner.join(children, square).select(*site, "node")
                   .join(cells.select(*site, _circles().alias("circles")), site)
                   .where(F.exists("circles", lambda c: _gap2(c["x"], c["y"]) < c["reach2"]))
                   .select(*site, "node.*").checkpoint())
        cells = _narrow(cells, reached.select(*site, F.col("left").alias("cx"), F.col("left_y").alias("cy")), site)
        inner = reached.where("not leaf").select(*site, "level", "ix", "iy")
        found = reached.where("leaf").select(*site, "level", "ix", "iy", F.struct(
            "left", "right", "bottom", "top").alias("node"))
        leaves = found if leaves is None else leaves.unionByName(found)
    near = (leaves.join(cells.select(*site, _circles().alias("circles")), site)
            .where(F.exists("circles", lambda c: _gap2(c["x"], c["y"]) < c["reach2"])).drop("node")
            .join(leaf_sites, square)
            .where(F.exists("circles", lambda c: (c["x"] - F.col("cx")) ** 2 + (c["y"] - F.col("cy")) ** 2
                            < c["reach2"])))
    return _narrow(cells, near.select(*site, "cx", "cy"), site)


def voronoi_cells(sites: DataFrame, group_cols=(), pad: float = PAD, keep=(), most: int | None = None) -> DataFrame:
    """Nearest-site cells of every site, per group.

    ``sites`` has the ``group_cols``, ``station_id``, ``x`` and ``y``.  Per
    group the sites' extent widened by ``pad`` on every side gives four corner
    sites that bound the outer cells; corner cells are not returned.  Stations
    sharing a location share its cell.  Returns the group columns,
    ``station_id``, the columns to ``keep``, ``vertices array<struct<lat, lon>>``
    (counter-clockwise from the smallest (lat, lon)) and ``area``.  No group has more
    than ``most`` rows, if given.
    """
    spark = sites.sparkSession
    ship_package(spark)
    if group_cols and most is not None and most <= WHOLE_GROUP:
        rows = sites.select(*group_cols, "station_id", *keep, F.col("x").cast("double"), F.col("y").cast("double"))
        rows = rows.dropna(subset=[*group_cols, "x", "y"])
        schema = T.StructType([*rows.drop("x", "y").schema, T.StructField("vertices", VERTEX_TYPE),
                               T.StructField("area", T.DoubleType())])
        return spread(rows, *group_cols).groupBy(*group_cols).applyInArrow(_whole_group_cells(pad), schema)
    ensure_spark_checkpoint(spark)
    g = list(group_cols) or ["_all"]
    if not group_cols:
        sites = sites.withColumn("_all", F.lit(0))
    keyed = sites.select(*g, "station_id", *keep, F.col("x").cast("double"), F.col("y").cast("double"))
    nodes, placed = site_tree(keyed.select(*g, "x", "y").distinct(), g)
    square, site = [*g, "level", "ix", "iy"], [*g, "x", "y"]
    in_leaf = placed.join(nodes.where("leaf").select(*square), square)
    corners = [(F.col("_x0") - pad).alias("_x0"), (F.col("_x1") + pad).alias("_x1"), (F.col("_y0") - pad).alias("_y0"),
               (F.col("_y1") + pad).alias("_y1")]
    leaves = in_leaf.select(*square, *corners, "x", "y").groupBy(*square, "_x0", "_x1", "_y0", "_y1").agg(
        F.collect_list("x").alias("_xs"), F.collect_list("y").alias("_ys"))
    coords = T.ArrayType(T.DoubleType())
    schema = T.StructType([leaves.schema[c] for c in square] + [
        T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType()), T.StructField("_lat", coords),
        T.StructField("_lon", coords), T.StructField("area", T.DoubleType())])
    cells = spread(leaves, *square).mapInPandas(_leaf_cells(square), schema)
    if not nodes.where("level > 0").isEmpty():
        cells = cells.checkpoint()
        leaf_sites = in_leaf.select(*square, F.col("x").alias("cx"), F.col("y").alias("cy"))
        part = _settle(cells.where("level > 0"), nodes, leaf_sites, g)
        cells = cells.where("level = 0").unionByName(part)
    vertices = F.arrays_zip(F.col("_lat").alias("lat"), F.col("_lon").alias("lon")).cast(VERTEX_TYPE)
    out = keyed.join(cells.select(*site, vertices.alias("vertices"), "area"), site)
    return out.select(*group_cols, "station_id", *keep, "vertices", "area")


def nearest_sites(points: DataFrame, sites: DataFrame, point_key: str = "point_id", group_cols=(), keep=(),
                  most: int | None = None) -> DataFrame:
    """For each point, the site of its group at the smallest Euclidean distance (ties: lowest ``station_id``).

    ``points`` has the ``group_cols``, ``point_key``, ``x``, ``y``; ``sites`` has the
    ``group_cols``, ``station_id``, ``x``, ``y``.  Returns one row per group and key:
    the group columns, ``point_key``, ``station_id``, ``distance`` and the site's columns
    to ``keep``; they are NULL for a point without coordinates and where there are no
    sites.  If ``most`` is given, no group has more points and sites together, and no key
    or ``station_id`` twice.
    """
    if group_cols and most is not None and most <= WHOLE_GROUP:
        return _nearest_in_whole_groups(points, sites, point_key, list(group_cols), list(keep))
    ensure_spark_checkpoint(sites.sparkSession)
    g = list(group_cols) or ["_all"]
    if not group_cols:
        points, sites = points.withColumn("_all", F.lit(0)), sites.withColumn("_all", F.lit(0))
    key, square = [*g, point_key], [*g, "level", "ix", "iy"]
    locs = sites.select(*g, "station_id", F.col("x").cast("double"), F.col("y").cast("double"))
    locs = locs.where("x is not null and y is not null").groupBy(*g, "x", "y").agg(F.min("station_id").alias("station_id"))
    nodes, placed = site_tree(locs, g)
    children = _children(nodes, g)
    point = [point_key, "_px", "_py"]
    points = points.select(*key, F.col("x").cast("double").alias("_px"), F.col("y").cast("double").alias("_py"))
    root = nodes.where("level = 0").select(*square, "leaf")
    reached = (points.where("_px is not null and _py is not null").join(bounded_broadcast(root), g)
               .withColumn("gap2", F.lit(0.0)).withColumn("known2", F.lit(float("inf"))).checkpoint())
    while not reached.where("not leaf").isEmpty():
        x, y = F.col("_px"), F.col("_py")
        below = reached.where("not leaf").join(children, square).select(
            *point, *g, "node.level", "node.ix", "node.iy", "node.leaf", _gap2(x, y).alias("gap2"),
            ((F.col("node.left") - x) ** 2 + (F.col("node.left_y") - y) ** 2).alias("known2"))
        # A point has few squares left at any time, so its window stays small.
        best = F.min("known2").over(Window.partitionBy(*key))
        reached = (reached.where("leaf").select(*below.columns).unionByName(below).withColumn("_best", best)
                   .where(F.col("gap2") <= F.col("_best") * (1 + 1e-12)).drop("_best").checkpoint())
    leaf_sites = placed.select(*square, "station_id", "x", "y")
    d2 = (F.col("x") - F.col("_px")) ** 2 + (F.col("y") - F.col("_py")) ** 2
    best = reached.select(*point, *square).join(leaf_sites, square).groupBy(*key).agg(
        F.min(F.struct(d2.alias("d2"), F.col("station_id"))).alias("_b"))
    found = points.select(*key).distinct().join(best, key, "left").select(
        *g, point_key, F.col("_b.station_id").alias("station_id"), F.sqrt("_b.d2").alias("distance"))
    if keep:
        found = found.join(sites.select(*g, "station_id", *keep), [*g, "station_id"], "left")
    return found.select(*group_cols, point_key, "station_id", "distance", *keep)


def _nearest_in_whole_groups(points: DataFrame, sites: DataFrame, point_key: str, g: list[str], keep: list[str]) -> DataFrame:
    ship_package(sites.sparkSession)
    x, y = F.col("x").cast("double").alias("x"), F.col("y").cast("double").alias("y")
    of_sites = sites.select(*g, "station_id", *keep, x, y, F.lit(True).alias("_is_site")).dropna(subset=[*g, "x", "y"])
    rows = points.select(*g, point_key, x, y, F.lit(False).alias("_is_site")).unionByName(of_sites, allowMissingColumns=True)
    columns = [*g, point_key, "station_id", "distance", *keep]
    schema = T.StructType([T.StructField(c, T.DoubleType() if c == "distance" else rows.schema[c].dataType) for c in columns])
    return spread(rows, *g).groupBy(*g).applyInArrow(_whole_group_nearest(columns, ["station_id", *keep]), schema)


def padded_bounds(sites: DataFrame, group_cols=(), pad: float = PAD) -> DataFrame:
    """Per group, the sites' extent widened by ``pad`` on every side."""
    g = list(group_cols)
    return sites.groupBy(*g).agg((F.min("x") - pad).alias("x_min"), (F.max("x") + pad).alias("x_max"),
                                 (F.min("y") - pad).alias("y_min"), (F.max("y") + pad).alias("y_max"))


def stations_with_data(stations: DataFrame, facts: DataFrame) -> DataFrame:
    """Stations that appear in a set of facts (a semi join)."""
    return stations.join(facts.select("station_id"), "station_id", "left_semi")
