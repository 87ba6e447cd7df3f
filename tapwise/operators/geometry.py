"""Polygon arithmetic on ``array<array<array<double>>>`` columns with Spark higher-order functions.

A polygon is a list of rings of [x, y] points; the first ring is the outline, later rings are
holes, and each ring closes on its first point. Everything stays inside whole-stage codegen:
``aggregate`` and ``transform`` walk the nested arrays row by row on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6378137.0

# Approximate conversion from the Dutch national grid (RD New) to WGS84 degrees: the published
# polynomial of Schreutelkamp and Strang van Hees. Entries are (p, q, coefficient) for the
# term coefficient * dX^p * dY^q with dX, dY in units of 100 km from the Amersfoort origin.
RD_ORIGIN_X = 155000.0
RD_ORIGIN_Y = 463000.0
WGS84_ORIGIN_LAT = 52.15517440
WGS84_ORIGIN_LON = 5.38720621
RD_LAT_TERMS = [
    (0, 1, 3235.65389), (2, 0, -32.58297), (0, 2, -0.24750), (2, 1, -0.84978), (0, 3, -0.06550), (2, 2, -0.01709),
    (1, 0, -0.00738), (4, 0, 0.00530), (2, 3, -0.00039), (4, 1, 0.00033), (1, 1, -0.00012),
]
RD_LON_TERMS = [
    (1, 0, 5260.52916), (1, 1, 105.94684), (1, 2, 2.45656), (3, 0, -0.81885), (1, 3, 0.05594), (3, 1, -0.05607),
    (0, 1, 0.01199), (3, 2, -0.00256), (1, 4, 0.00128), (0, 2, 0.00022), (2, 0, -0.00022), (5, 0, 0.00026),
]


def _ring_sums(ring: str) -> str:
    """SQL for (twice the signed area, sum x-moment, sum y-moment) of one closed ring."""
    cross = f"({ring}[i][0] * {ring}[i + 1][1] - {ring}[i + 1][0] * {ring}[i][1])"
    body = (
        f"aggregate(sequence(0, greatest(size({ring}) - 2, 0)), named_struct('a2', 0D, 'mx', 0D, 'my', 0D), "
        f"(acc, i) -> CASE WHEN size({ring}) < 2 THEN acc ELSE named_struct("
        f"'a2', acc.a2 + {cross}, "
        f"'mx', acc.mx + ({ring}[i][0] + {ring}[i + 1][0]) * {cross}, "
        f"'my', acc.my + ({ring}[i][1] + {ring}[i + 1][1]) * {cross}) END)"
    )
    return body


def polygon_area_centroid(geometry: str) -> Column:
    """Struct (area, cx, cy): outline area minus hole areas, and the area-weighted centre with
    holes weighted negatively; cx and cy are null when the area is 0."""
    rings = f"transform({geometry}, (r, k) -> struct(k AS k, {_ring_sums('r')} AS s))"
    # Per ring: |A| = |a2| / 2 and |A| * centroid = sign(a2) * moment / 6.
    total = (
        f"aggregate({rings}, named_struct('area', 0D, 'wx', 0D, 'wy', 0D), (acc, e) -> named_struct("
        f"'area', acc.area + CASE WHEN e.k = 0 THEN 1 ELSE -1 END * abs(e.s.a2) / 2, "
        f"'wx', acc.wx + CASE WHEN e.k = 0 THEN 1 ELSE -1 END * sign(e.s.a2) * e.s.mx / 6, "
        f"'wy', acc.wy + CASE WHEN e.k = 0 THEN 1 ELSE -1 END * sign(e.s.a2) * e.s.my / 6))"
    )
    t = F.expr(total)
    area = t["area"]
    return F.struct(
        area.alias("area"),
        F.when(area != 0, t["wx"] / area).alias("cx"),
        F.when(area != 0, t["wy"] / area).alias("cy"),
    )


def _poly(terms, dx: str, dy: str) -> str:
    return " + ".join(f"({c}) * pow({dx}, {p}) * pow({dy}, {q})" for p, q, c in terms)


def rd_to_web_mercator(geometry: str) -> Column:
    """Reproject every [x, y] point from the Dutch national grid to web Mercator metres."""
    dx = f"((pt[0] - {RD_ORIGIN_X}) * 1e-5)"
    dy = f"((pt[1] - {RD_ORIGIN_Y}) * 1e-5)"
    lat = f"({WGS84_ORIGIN_LAT} + ({_poly(RD_LAT_TERMS, dx, dy)}) / 3600)"
    lon = f"({WGS84_ORIGIN_LON} + ({_poly(RD_LON_TERMS, dx, dy)}) / 3600)"
    mx = f"{EARTH_RADIUS_M} * radians({lon})"
    my = f"{EARTH_RADIUS_M} * ln(tan(pi() / 4 + radians({lat}) / 2))"
    return F.expr(f"transform({geometry}, ring -> transform(ring, pt -> array({mx}, {my})))")
