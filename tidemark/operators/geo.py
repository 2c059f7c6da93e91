"""Planar zone geometry as Spark jobs: edges, boxes, grids, tiles, areas, containment.

Zones arrive as WKT ``POLYGON`` / ``MULTIPOLYGON`` text in longitude and
latitude; geometry is planar in degrees.  There is no geometry type: a zone
becomes a table of ring edges, and every spatial question becomes joins and
aggregates over edges, grid cells and points.

Containment uses the even-odd crossing rule: a point (px, py) lies in a zone
when a ray towards +x crosses an odd number of the zone's edges over all
rings and parts, an edge being crossed when ``(y1 > py) != (y2 > py)`` and
``px < x1 + (py - y1) (x2 - x1) / (y2 - y1)``.  Holes and multi-part zones
need no special case.

Each zone's bounding box is split into an ``n`` x ``n`` grid (default 25).
Cells that no edge reaches are wholly inside or wholly outside, so a point in
such a cell needs no test; a point in a border cell is tested only against
the edges of its grid row that reach its column or beyond.  Points find
their candidate zones through an equi-join on a coarse global cell, never a
nested-loop join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRID = 25

_NUM = r"[-+]?[0-9]*\.?[0-9]+(?:[eE][-+]?[0-9]+)?"


def _norm_wkt(c: Column) -> Column:
    """WKT without blanks around parentheses and commas, upper-case keyword."""
    t = F.regexp_replace(F.trim(c), r"\s*([(),])\s*", "$1")
    return F.regexp_replace(t, r"\s+", " ")


def zone_rings(zones: DataFrame, wkt: str = "polygon_wkt", key: str = "location_id") -> DataFrame:
    """One row per ring: key, part (1..), ring (0 outer, 1.. holes), xs, ys arrays.

    Zones whose text is not a well-formed POLYGON or MULTIPOLYGON give no rows.
    """
    norm = _norm_wkt(F.col(wkt))
    body = (F.when(norm.startswith("POLYGON("),
                   F.regexp_extract(norm, r"^POLYGON\(\((.*)\)\)$", 1))
            .when(norm.startswith("MULTIPOLYGON("),
                  F.regexp_extract(norm, r"^MULTIPOLYGON\(\(\((.*)\)\)\)$", 1)))
    parts = zones.select(F.col(key), F.posexplode(F.split(body, r"\)\),\(\(")).alias("p", "part_text"))
    rings = parts.select(key, (F.col("p") + 1).alias("part"),
                         F.posexplode(F.split("part_text", r"\),\(")).alias("ring", "ring_text"))
    pair = f"({_NUM}) ({_NUM})"
    xs = F.regexp_extract_all("ring_text", F.lit(pair), 1).cast("array<double>")
    ys = F.regexp_extract_all("ring_text", F.lit(pair), 2).cast("array<double>")
    # Well formed when removing every "x y" pair leaves only the commas
    # between them (a whole-ring pattern would overflow the regex stack on
    # rings with thousands of vertices).
    leftover = F.regexp_replace("ring_text", pair, "")
    pairs_ok = (F.size(F.split("ring_text", ",")) == F.size(xs)) & \
        F.regexp_like(leftover, F.lit("^,*$"))
    out = rings.select(key, "part", "ring", xs.alias("xs"), ys.alias("ys"),
                       pairs_ok.alias("ok"), (F.col("ring_text") != "").alias("nonempty"))
    return out


def valid_zone_keys(rings: DataFrame, key: str = "location_id") -> DataFrame:
    """Keys whose every ring parsed into numeric vertex pairs."""
    return rings.groupBy(key).agg(F.bool_and(F.col("ok") & F.col("nonempty")).alias("valid")) \
        .filter("valid").select(key)


def clean_rings(zones: DataFrame, wkt: str = "polygon_wkt", key: str = "location_id") -> DataFrame:
    rings = zone_rings(zones, wkt, key)
    return rings.join(valid_zone_keys(rings, key), key, "left_semi").drop("ok", "nonempty")


def zone_shape_stats(zones: DataFrame, key: str = "location_id") -> DataFrame:
    """Per valid zone: number of parts, holes and written vertices."""
    rings = clean_rings(zones, key=key)
    return rings.groupBy(key).agg(
        F.max("part").cast("int").alias("n_parts"),
        F.count_if(F.col("ring") > 0).cast("int").alias("n_holes"),
        F.sum(F.size("xs")).cast("bigint").alias("n_vertices"))


def edges_from_rings(rings: DataFrame, key: str = "location_id") -> DataFrame:
    """One row per pair of consecutive written vertices: key, part, ring, seq, x1, y1, x2, y2."""
    n = F.size("xs") - 1
    zipped = F.arrays_zip(F.slice("xs", 1, n).alias("x1"), F.slice("ys", 1, n).alias("y1"),
                          F.slice("xs", 2, n).alias("x2"), F.slice("ys", 2, n).alias("y2"))
    e = rings.filter(F.size("xs") >= 2).select(
        key, "part", "ring", F.posexplode(zipped).alias("s", "e"))
    return e.select(F.col(key), F.col("part").cast("int"), F.col("ring").cast("int"),
                    (F.col("s") + 1).cast("int").alias("seq"),
                    "e.x1", "e.y1", "e.x2", "e.y2")


def zone_edges(zones: DataFrame, key: str = "location_id") -> DataFrame:
    return edges_from_rings(clean_rings(zones, key=key), key)


def envelopes(rings: DataFrame, key: str = "location_id") -> DataFrame:
    """Bounding box per zone over every written vertex of all parts and rings."""
    v = rings.select(key, F.explode(F.arrays_zip(F.col("xs").alias("x"), F.col("ys").alias("y")))
                     .alias("v"))
    return v.groupBy(key).agg(F.min("v.x").alias("min_x"), F.min("v.y").alias("min_y"),
                              F.max("v.x").alias("max_x"), F.max("v.y").alias("max_y"))


def grid_cells(boxes: DataFrame, key: str = "location_id", n: int = GRID) -> DataFrame:
    """``n`` x ``n`` cells per box; segment_id = n*row + col + 1 (x varies fastest)."""
    w = (F.col("max_x") - F.col("min_x")) / n
    h = (F.col("max_y") - F.col("min_y")) / n
    cells = boxes.select(key, "min_x", "min_y", w.alias("w"), h.alias("h"),
                         F.explode(F.sequence(F.lit(0), F.lit(n * n - 1))).alias("i"))
    col = F.col("i") % n
    row = (F.col("i") / n).cast("int")
    return cells.select(
        key, (F.col("i") + 1).cast("int").alias("segment_id"),
        row.cast("int").alias("row"), col.cast("int").alias("col"),
        (F.col("min_x") + col * F.col("w")).alias("cell_min_x"),
        (F.col("min_y") + row * F.col("h")).alias("cell_min_y"),
        (F.col("min_x") + (col + 1) * F.col("w")).alias("cell_max_x"),
        (F.col("min_y") + (row + 1) * F.col("h")).alias("cell_max_y"))


def _index(v: Column, lo: Column, step: Column, n: int) -> Column:
    """Grid index of coordinate ``v``: floor((v - lo) / step) clamped to 0..n-1.

    Monotone in ``v``, so a point and an edge through it always agree on
    the row; a zero-width box puts everything in index 0.
    """
    raw = F.floor(F.try_divide(v - lo, step))
    return F.least(F.greatest(F.coalesce(raw, F.lit(0)), F.lit(0)), F.lit(n - 1)).cast("int")


def banded_edges(edges: DataFrame, boxes: DataFrame, key: str = "location_id",
                 n: int = GRID) -> DataFrame:
    """Each edge once per grid row its y-range touches, with its column range.

    Columns: key, row, c_lo, c_hi, x1, y1, x2, y2 (and the box of the zone).
    """
    e = edges.join(F.broadcast(boxes), key)
    w = (F.col("max_x") - F.col("min_x")) / n
    h = (F.col("max_y") - F.col("min_y")) / n
    r_lo = _index(F.least("y1", "y2"), F.col("min_y"), h, n)
    r_hi = _index(F.greatest("y1", "y2"), F.col("min_y"), h, n)
    c_lo = _index(F.least("x1", "x2"), F.col("min_x"), w, n)
    c_hi = _index(F.greatest("x1", "x2"), F.col("min_x"), w, n)
    return e.select(key, "part", "ring", "x1", "y1", "x2", "y2", "min_x", "min_y", "max_x", "max_y",
                    c_lo.alias("c_lo"), c_hi.alias("c_hi"),
                    F.explode(F.sequence(r_lo, r_hi)).alias("row"))


def crosses(px: Column, py: Column, x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Even-odd rule: the ray from (px, py) towards +x crosses edge (x1,y1)-(x2,y2)."""
    straddle = (y1 > py) != (y2 > py)
    x_at = x1 + (py - y1) * (x2 - x1) / (y2 - y1)
    return straddle & (px < x_at)


def _positive_part_mean(u0: Column, u1: Column) -> Column:
    """Mean over t in [0, 1] of max(u(t), 0) for u linear from u0 to u1."""
    return (F.when((u0 >= 0) & (u1 >= 0), (u0 + u1) / 2)
            .when((u0 <= 0) & (u1 <= 0), F.lit(0.0))
            .otherwise(F.pow(F.greatest(u0, u1), 2) / (2 * F.abs(u1 - u0))))


def ring_orientation(edges: DataFrame, key: str = "location_id") -> DataFrame:
    """Signed area (counter-clockwise positive) of each ring."""
    return edges.groupBy(key, "part", "ring").agg(
        F.sum((F.col("x1") + F.col("x2")) / 2 * (F.col("y2") - F.col("y1"))).alias("ring_area"))


def zone_areas(edges: DataFrame, key: str = "location_id") -> DataFrame:
    """Planar area per zone: outer rings minus holes, whatever the ring orientation."""
    o = ring_orientation(edges, key)
    signed = F.when(F.col("ring") == 0, F.abs("ring_area")).otherwise(-F.abs("ring_area"))
    return o.groupBy(key).agg(F.sum(signed).alias("area"))


def clipped_cell_areas(edges: DataFrame, boxes: DataFrame, key: str = "location_id",
                       n: int = GRID) -> DataFrame:
    """Area of each zone inside each of its grid cells (cells with area > 0).

    By Green's theorem the area of a ring inside the cell [a, b] x [c, d] is
    the sum over its edges of the integral, over the part of the edge within
    the band c <= y <= d, of (clamp(x, a, b) - a) dy.  Each edge therefore
    contributes to the cells of the rows it spans independently, so the
    whole computation is an explode, a join to the cells of the row and a
    sum.  Ring orientation is normalised so outer rings add and holes subtract.
    """
    banded = banded_edges(edges, boxes, key, n)
    cells = grid_cells(boxes, key, n).select(key, "row", "col", "segment_id", "cell_min_x",
                                             "cell_min_y", "cell_max_x", "cell_max_y")
    j = banded.join(cells, [key, "row"]).filter(F.col("c_hi") >= F.col("col"))
    a, b = F.col("cell_min_x"), F.col("cell_max_x")
    y1, y2, x1, x2 = F.col("y1"), F.col("y2"), F.col("x1"), F.col("x2")
    ylo = F.greatest(F.least(y1, y2), F.col("cell_min_y"))
    yhi = F.least(F.greatest(y1, y2), F.col("cell_max_y"))

    def x_at(y: Column) -> Column:
        return x1 + F.try_divide((y - y1) * (x2 - x1), y2 - y1)
    xa, xb = x_at(ylo), x_at(yhi)
    level = (y1 == y2) & (y1 > F.col("cell_min_y")) & (y1 < F.col("cell_max_y")) \
        & (F.least(x1, x2) < b) & (F.greatest(x1, x2) > a)
    entered = level | ((yhi > ylo) & (F.least(xa, xb) < b) & (F.greatest(xa, xb) > a))
    mean_clamped = (xa + xb) / 2 + _positive_part_mean(a - xa, a - xb) \
        - _positive_part_mean(xa - b, xb - b)
    direction = F.when(y2 > y1, 1.0).otherwise(-1.0)
    contrib = F.when(yhi > ylo, direction * (yhi - ylo) * (mean_clamped - a)).otherwise(0.0)
    per_ring = j.groupBy(key, "part", "ring", "segment_id").agg(
        F.sum(contrib).alias("a"), F.max(entered).alias("entered"))
    orient = ring_orientation(edges, key)
    sign = F.when(F.col("ring_area") >= 0, 1.0).otherwise(-1.0) * \
        F.when(F.col("ring") == 0, 1.0).otherwise(-1.0)
    cell_area = per_ring.join(orient, [key, "part", "ring"]) \
        .groupBy(key, "segment_id").agg(
            F.sum(F.col("a") * sign).alias("area"), F.max("entered").alias("entered"))
    boxes_area = boxes.select(key, ((F.col("max_x") - F.col("min_x")) *
                                    (F.col("max_y") - F.col("min_y")) / (n * n)).alias("cell_area"))
    # A cell that no edge enters is wholly inside or outside, whatever rounding
    # leaves of its area.
    return cell_area.join(F.broadcast(boxes_area), key) \
        .filter((F.col("entered") & (F.col("area") > 0)) | (F.col("area") > F.col("cell_area") / 2)) \
        .select(key, "segment_id", "area")


def _segment_meets_rect(x1, y1, x2, y2, rx0, ry0, rx1, ry1) -> Column:
    """Closed segment meets closed rectangle: boxes overlap and the corners straddle the line."""
    box = (F.greatest(x1, x2) >= rx0) & (F.least(x1, x2) <= rx1) & \
          (F.greatest(y1, y2) >= ry0) & (F.least(y1, y2) <= ry1)
    dx, dy = x2 - x1, y2 - y1

    def side(cx, cy):
        return dx * (cy - y1) - dy * (cx - x1)
    s = [side(rx0, ry0), side(rx1, ry0), side(rx0, ry1), side(rx1, ry1)]
    straddle = (F.least(*s) <= 0) & (F.greatest(*s) >= 0)
    return box & straddle


def _touched_cells(edges: DataFrame, boxes: DataFrame, key: str, n: int) -> DataFrame:
    """Cells that some edge meets (closed), by exact segment-rectangle test."""
    w = (F.col("max_x") - F.col("min_x")) / n
    h = (F.col("max_y") - F.col("min_y")) / n

    def lo(v, m, s):
        raw = F.ceil(F.try_divide(v - m, s)) - 1
        return F.least(F.greatest(F.coalesce(raw, F.lit(0)), F.lit(0)), F.lit(n - 1)).cast("int")
    e = edges.join(F.broadcast(boxes), key).select(
        key, "x1", "y1", "x2", "y2",
        F.explode(F.sequence(lo(F.least("y1", "y2"), F.col("min_y"), h),
                             _index(F.greatest("y1", "y2"), F.col("min_y"), h, n))).alias("row"),
        lo(F.least("x1", "x2"), F.col("min_x"), w).alias("c_lo"),
        _index(F.greatest("x1", "x2"), F.col("min_x"), w, n).alias("c_hi"))
    e = e.select("*", F.explode(F.sequence("c_lo", "c_hi")).alias("col"))
    cells = grid_cells(boxes, key, n)
    j = e.join(cells, [key, "row", "col"])
    meets = _segment_meets_rect(F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2"),
                                F.col("cell_min_x"), F.col("cell_min_y"),
                                F.col("cell_max_x"), F.col("cell_max_y"))
    return j.filter(meets).select(key, "segment_id").distinct()


def covering_tiles(edges: DataFrame, boxes: DataFrame, key: str = "location_id",
                   n: int = GRID) -> DataFrame:
    """Cells whose closed rectangle shares a point with the zone's closed area."""
    touched = _touched_cells(edges, boxes, key, n)
    with_area = clipped_cell_areas(edges, boxes, key, n).select(key, "segment_id")
    return touched.unionByName(with_area).distinct()


# ---- containment ---------------------------------------------------------------

def containment_tiles(edges: DataFrame, boxes: DataFrame, key: str = "location_id",
                      n: int = GRID) -> DataFrame:
    """Tiles for point tests: key, row, col, inside flag and the edges to test.

    A cell no edge reaches (by box overlap) is wholly inside or outside; it
    is kept, with no edges, only when its centre is inside.  A cell some edge
    reaches keeps the edges of its row whose column range reaches the
    cell's column (or the one before it, for rounding) or beyond.
    """
    banded = banded_edges(edges, boxes, key, n)
    cells = grid_cells(boxes, key, n)
    reached = banded.select(key, "row", F.explode(F.sequence("c_lo", "c_hi")).alias("col")) \
        .distinct().withColumn("border", F.lit(True))
    cx = (F.col("cell_min_x") + F.col("cell_max_x")) / 2
    cy = (F.col("cell_min_y") + F.col("cell_max_y")) / 2
    centre = cells.select(key, "row", "col", cx.alias("cx"), cy.alias("cy"))
    row_edges = banded.select(key, "row", "c_hi", "x1", "y1", "x2", "y2")
    parity = centre.join(row_edges, [key, "row"], "left").groupBy(key, "row", "col").agg(
        F.sum(F.when(crosses(F.col("cx"), F.col("cy"), F.col("x1"), F.col("y1"),
                             F.col("x2"), F.col("y2")), 1).otherwise(0)).alias("k"))
    status = parity.join(reached, [key, "row", "col"], "left").select(
        key, "row", "col", F.coalesce("border", F.lit(False)).alias("border"),
        ((F.col("k") % 2) == 1).alias("centre_inside"))
    kept = status.filter(F.col("border") | F.col("centre_inside"))
    border_edges = kept.filter("border").join(row_edges, [key, "row"]) \
        .filter(F.col("c_hi") >= F.col("col") - 1) \
        .groupBy(key, "row", "col").agg(F.collect_list(
            F.struct("x1", "y1", "x2", "y2")).alias("edges"))
    return kept.join(border_edges, [key, "row", "col"], "left").select(
        key, "row", "col", (~F.col("border")).alias("inside"), "edges")


def coarse_cell_size(boxes: DataFrame) -> float:
    """Side of the global lookup cell: the mean larger side of the zone boxes."""
    v = boxes.agg(F.avg(F.greatest(F.col("max_x") - F.col("min_x"),
                                   F.col("max_y") - F.col("min_y")))).first()[0]
    return float(v) if v and v > 0 else 1.0


def coarse_index(boxes: DataFrame, size: float, key: str = "location_id") -> DataFrame:
    """Each zone box once per coarse global cell it overlaps: gx, gy, key and box."""
    gx0, gx1 = F.floor(F.col("min_x") / size), F.floor(F.col("max_x") / size)
    gy0, gy1 = F.floor(F.col("min_y") / size), F.floor(F.col("max_y") / size)
    return boxes.select("*", F.explode(F.sequence(gx0, gx1)).alias("gx")) \
        .select("*", F.explode(F.sequence(gy0, gy1)).alias("gy"))


def points_in_zones(points: DataFrame, px: str, py: str, coarse: DataFrame, size: float,
                    tiles: DataFrame, key: str = "location_id", n: int = GRID) -> DataFrame:
    """Every (point, zone) pair where the zone contains the point.

    ``points`` keeps its own columns; rows with a NULL coordinate give no
    pair.  ``coarse`` comes from :func:`coarse_index` and ``tiles`` from
    :func:`containment_tiles`; both are bounded by the zone table, not by
    the points.
    """
    p = points.filter(F.col(px).isNotNull() & F.col(py).isNotNull()).withColumns({
        "gx": F.floor(F.col(px) / size), "gy": F.floor(F.col(py) / size)})
    cand = p.join(coarse, ["gx", "gy"]).filter(
        (F.col(px) >= F.col("min_x")) & (F.col(px) <= F.col("max_x")) &
        (F.col(py) >= F.col("min_y")) & (F.col(py) <= F.col("max_y")))
    w = (F.col("max_x") - F.col("min_x")) / n
    h = (F.col("max_y") - F.col("min_y")) / n
    cand = cand.withColumns({"row": _index(F.col(py), F.col("min_y"), h, n),
                             "col": _index(F.col(px), F.col("min_x"), w, n)})
    hit = cand.join(tiles, [key, "row", "col"])
    x, y = F.col(px), F.col(py)
    n_cross = F.aggregate(F.coalesce(F.col("edges"), F.array()), F.lit(0),
                          lambda acc, e: acc + F.when(crosses(x, y, e["x1"], e["y1"],
                                                              e["x2"], e["y2"]), 1).otherwise(0))
    inside = F.col("inside") | ((n_cross % 2) == 1)
    return hit.filter(inside).drop("gx", "gy", "min_x", "min_y", "max_x", "max_y",
                                   "row", "col", "inside", "edges")
