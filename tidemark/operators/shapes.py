"""Zone shapes cut along their grid into small valid polygons.

A shape is a list of rings, inside by the even-odd rule, so holes and parts need
no marks while it is cut.  Each cut keeps the open half-plane on one side of a
line: rings fall into chains at the line, and the crossings, sorted along it,
bound the stretches that close the chains again.  Vertices on the line count as
outside, which never leaves a strip of no width.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.geo import GRID, grid_cells

Point = tuple[float, float]
Ring = list[Point]
LEAST_AREA = 1e-12


def cut(rings: list[Ring], axis: int, limit: float, side: int) -> list[Ring]:
    """The part of a shape with ``coordinate > limit`` (``side`` 1) or ``< limit`` (-1) on ``axis``."""
    kept, chains, ends = [], [], []
    for ring in rings:
        inside = [side * (point[axis] - limit) > 0 for point in ring]
        if all(inside):
            kept.append(ring)
        if all(inside) or not any(inside):
            continue
        first = inside.index(False)
        turned = [*ring[first:], *ring[:first + 1]]
        flags = [*inside[first:], *inside[:first + 1]]
        for (a, b), (was, now) in zip(pairwise(turned), pairwise(flags), strict=True):
            if was != now:
                crossing, order = _crossing(*((b, a) if now else (a, b)), axis, limit)
                if now:
                    chains.append([crossing])
                else:
                    chains[-1].append(crossing)
                ends.append((*order, len(chains) - 1, not now))
            if now:
                chains[-1].append(b)
    ends.sort()
    partner = {}
    for (_, _, *one), (_, _, *other) in zip(ends[::2], ends[1::2], strict=True):
        partner[tuple(one)], partner[tuple(other)] = tuple(other), tuple(one)
    while partner:
        start = at = next(iter(partner))
        ring = []
        while True:
            chain, from_end = at
            ring += reversed(chains[chain]) if from_end else chains[chain]
            leave = (chain, not from_end)
            at = partner.pop(leave)
            partner.pop(at)
            if at == start:
                break
        kept += simple_rings(ring)
    return kept


def _crossing(within: Point, beyond: Point, axis: int, limit: float) -> tuple[Point, tuple[float, float]]:
    """Where the edge meets the line, and its place along the line just inside it."""
    run = within[axis] - beyond[axis]
    slope = (within[1 - axis] - beyond[1 - axis]) / abs(run)
    at = beyond[1 - axis] + (limit - beyond[axis]) / run * (within[1 - axis] - beyond[1 - axis])
    return ((limit, at) if axis == 0 else (at, limit)), (at, slope)


def simple_rings(ring: Ring) -> Iterator[Ring]:
    """Split a ring where it meets itself in a point; loops of fewer than three points vanish."""
    path: Ring = []
    place: dict[Point, int] = {}
    for point in ring:
        if point in place:
            loop = path[place[point]:]
            for gone in loop:
                del place[gone]
            del path[len(path) - len(loop):]
            if len(loop) > 2:
                yield loop
        place[point] = len(path)
        path.append(point)
    if len(path) > 2:
        yield path


def ring_area(ring: Ring) -> float:
    x0, y0 = ring[0]
    return abs(sum((a[0] - x0) * (b[1] - y0) - (b[0] - x0) * (a[1] - y0)
                   for a, b in pairwise([*ring, ring[0]]))) / 2


def contains(ring: Ring, point: Point) -> bool:
    """A ray from ``point`` towards +x crosses the ring an odd number of times."""
    x, y = point
    return sum((a[1] > y) != (b[1] > y) and x < a[0] + (y - a[1]) * (b[0] - a[0]) / (b[1] - a[1])
               for a, b in pairwise([*ring, ring[0]])) % 2 == 1


def polygons(rings: list[Ring]) -> list[list[Ring]]:
    """Group rings into polygons: an outer ring, then its holes."""
    if len(rings) == 1:
        return [rings]
    middles = [((a[0] + b[0]) / 2, (a[1] + b[1]) / 2) for a, b, *_ in rings]
    around = [{j for j, other in enumerate(rings) if i != j and contains(other, middle)}
              for i, middle in enumerate(middles)]
    outer = {i: [rings[i]] for i, others in enumerate(around) if len(others) % 2 == 0}
    for i, others in enumerate(around):
        if len(others) % 2:
            outer[max(others & outer.keys(), key=lambda j: len(around[j]))].append(rings[i])
    return list(outer.values())


def to_wkt(shape: list[list[Ring]]) -> str:
    def text(ring: Ring) -> str:
        return "(" + ", ".join(f"{x!r} {y!r}" for x, y in [*ring, ring[0]]) + ")"

    parts = ["(" + ", ".join(map(text, polygon)) + ")" for polygon in shape]
    return f"POLYGON {parts[0]}" if len(parts) == 1 else f"MULTIPOLYGON ({', '.join(parts)})"


def _pieces(key: str):
    def run(rings: pd.DataFrame, cells: pd.DataFrame) -> pd.DataFrame:
        shape = [ring for xs, ys in zip(rings["xs"], rings["ys"], strict=True)
                 for ring in simple_rings(list(zip(map(float, xs), map(float, ys), strict=True))[:-1])]
        found = []
        for (left, right), column in cells.groupby(["cell_min_x", "cell_max_x"]):
            strip = cut(cut(shape, 0, float(left), 1), 0, float(right), -1)
            for cell in column.itertuples():
                piece = cut(cut(strip, 1, cell.cell_min_y, 1), 1, cell.cell_max_y, -1) if strip else []
                whole = polygons(piece) if piece else []
                area = sum(ring_area(outer) - sum(map(ring_area, holes)) for outer, *holes in whole)
                if area > LEAST_AREA:
                    found.append((getattr(cell, key), cell.segment_id, to_wkt(whole), area))
        return pd.DataFrame(found, columns=[key, "segment_id", "piece_wkt", "area"])

    return run


def shape_pieces(rings: DataFrame, boxes: DataFrame, key: str = "location_id", n: int = GRID) -> DataFrame:
    """The part of each zone in each cell of its grid: ``key``, segment_id, piece_wkt and area.

    Cells that share no more than ``LEAST_AREA`` with the zone are left out.  One
    task cuts one zone.
    """
    cells = grid_cells(boxes, key, n).select(
        F.col(key).alias(key), "segment_id", "cell_min_x", "cell_min_y", "cell_max_x", "cell_max_y")
    return rings.filter(F.size("xs") > 3).select(key, "xs", "ys").groupBy(key).cogroup(cells.groupBy(key)).applyInPandas(
        _pieces(key), f"{key} int, segment_id int, piece_wkt string, area double")
