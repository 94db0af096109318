"""Brute-force reference implementations for testing the distributed spatial operators."""

import math
from collections.abc import Iterable

from geoenrich.functions.geohash import ALPHABET


def geohash_by_bisection(lat: float, lng: float, length: int) -> str:
    intervals, bits = [[-180.0, 180.0], [-90.0, 90.0]], ""
    for bit_index in range(5 * length):
        interval = intervals[bit_index % 2]
        degrees = (lng, lat)[bit_index % 2]
        in_upper_half = degrees >= sum(interval) / 2
        interval[not in_upper_half] = sum(interval) / 2
        bits += str(int(in_upper_half))
    return "".join(ALPHABET[int(bits[i : i + 5], 2)] for i in range(0, len(bits), 5))


def haversine_km(point1: tuple, point2: tuple) -> float:
    lat1, lng1, lat2, lng2 = map(math.radians, (*point1, *point2))
    lng_term = math.cos(lat1) * math.cos(lat2) * math.sin((lng1 - lng2) / 2) ** 2
    return (
        2
        * 6371
        * math.asin(min(1, math.sqrt(math.sin((lat1 - lat2) / 2) ** 2 + lng_term)))
    )


def find_components(edges: Iterable[tuple]) -> list[tuple]:
    """Return (node, lowest node in its component, component size) for each non-isolated node."""
    components: dict[int, set[int]] = {}
    for src, dst in edges:
        if src != dst and src not in components.get(dst, ()):
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component)) for node, component in components.items()
    ]
