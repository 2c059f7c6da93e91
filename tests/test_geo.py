import random

from pyspark.sql import functions as F

from tidemark.operators import geo

# Made-up zones with integer vertices: a square with a square hole, an L shape,
# a two-part zone, and a square overlapping zone 1.
ZONES = [
    (1, "POLYGON ((0 0, 10 0, 10 10, 0 10, 0 0), (3 3, 3 6, 6 6, 6 3, 3 3))"),
    (2, "POLYGON((20 0,30 0,30 4,24 4,24 10,20 10,20 0))"),
    (3, "MULTIPOLYGON (((40 0, 44 0, 44 4, 40 4, 40 0)), ((46 6, 50 6, 50 10, 46 10, 46 6)))"),
    (4, "POLYGON ((8 8, 14 8, 14 14, 8 14, 8 8))"),
    (5, None),
    (6, "POLYGON ((1 2, 3 4"),
]
AREAS = {1: 100 - 9, 2: 10 * 4 + 4 * 6, 3: 16 + 16, 4: 36}


def zones(spark):
    return spark.createDataFrame(ZONES, "location_id int, polygon_wkt string")


def test_shapes_parse(spark):
    stats = {r.location_id: (r.n_parts, r.n_holes, r.n_vertices)
             for r in geo.zone_shape_stats(zones(spark)).collect()}
    assert stats == {1: (1, 1, 10), 2: (1, 0, 7), 3: (2, 0, 10), 4: (1, 0, 5)}


def test_clipped_areas_sum_to_zone_area(spark):
    rings = geo.clean_rings(zones(spark))
    edges, boxes = geo.edges_from_rings(rings), geo.envelopes(rings)
    sums = {r.location_id: r.s for r in geo.clipped_cell_areas(edges, boxes)
            .groupBy("location_id").agg(F.sum("area").alias("s")).collect()}
    for k, want in AREAS.items():
        assert abs(sums[k] - want) < 1e-9 * want
    za = {r.location_id: r.area for r in geo.zone_areas(edges).collect()}
    assert all(abs(za[k] - v) < 1e-9 for k, v in AREAS.items())


def test_tiled_containment_equals_brute_force(spark):
    rng = random.Random(5)
    pts = [(i, rng.uniform(-2, 52), rng.uniform(-2, 16)) for i in range(3000)]
    # Points on grid lines, vertices and hole edges, plus a NULL coordinate.
    pts += [(5000 + i, float(x), float(y)) for i, (x, y) in enumerate(
        [(0.4, 0.4), (3, 4.5), (4.5, 3), (6, 6), (10, 5), (24, 7), (44, 2), (9, 9), (8, 8)])]
    pts.append((9999, None, 1.0))
    p = spark.createDataFrame(pts, "pid int, x double, y double")
    rings = geo.clean_rings(zones(spark))
    edges, boxes = geo.edges_from_rings(rings), geo.envelopes(rings)
    size = geo.coarse_cell_size(boxes)
    tiled = geo.points_in_zones(p, "x", "y", geo.coarse_index(boxes, size), size,
                                geo.containment_tiles(edges, boxes))
    got = {(r.pid, r.location_id) for r in tiled.collect()}
    brute = p.filter(F.col("x").isNotNull()).crossJoin(edges).filter(
        geo.crosses(F.col("x"), F.col("y"), F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2"))) \
        .groupBy("pid", "location_id").count().filter("count % 2 = 1")
    want = {(r.pid, r.location_id) for r in brute.collect()}
    assert got == want
    assert (5000 + 7, 1) in got and (5000 + 7, 4) in got      # overlap gives both zones


def test_grid_numbering(spark):
    rings = geo.clean_rings(zones(spark))
    cells = geo.grid_cells(geo.envelopes(rings)).filter("location_id = 1")
    c = {r.segment_id: r for r in cells.collect()}
    assert len(c) == 625
    assert (c[1].cell_min_x, c[1].cell_min_y) == (0.0, 0.0)
    assert c[2].cell_min_x == 0.4 and c[26].cell_min_y == 0.4


def test_covering_tiles_leave_out_cells_inside_a_hole(spark):
    """Zone 1 has cells of 0.4 by 0.4; those of columns and rows 8 to 13 lie inside its hole and touch no edge."""
    rings = geo.clean_rings(zones(spark).filter("location_id = 1"))
    tiles = geo.covering_tiles(geo.edges_from_rings(rings), geo.envelopes(rings))
    inside_hole = {25 * row + col + 1 for row in range(8, 14) for col in range(8, 14)}
    assert {r.segment_id for r in tiles.collect()} == set(range(1, 626)) - inside_hole
