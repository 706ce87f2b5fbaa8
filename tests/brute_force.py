"""Brute-force reference implementations of what the jobs compute at scale."""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence

Point = tuple[float, float]


def great_circle_km(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    lat1, lon1, lat2, lon2 = map(math.radians, (lat1, lon1, lat2, lon2))
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6371.01 * math.asin(math.sqrt(haversine))


def component_labels(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    neighbours, labels = defaultdict(set), {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = root
                stack += neighbours[node]
    return labels


def _distance_from_segment(point: Point, start: Point, end: Point) -> float:
    offset = complex(*point) - complex(*start)
    segment = complex(*end) - complex(*start)
    fraction = min(max((offset / segment).real, 0), 1) if segment else 0
    return round(abs(offset - fraction * segment), 11)


def douglas_peucker(line: Sequence[Point], tolerance: float) -> list[int]:
    """Return the indices of the points retained by Douglas-Peucker simplification."""

    def simplify_range(first: int, last: int) -> list[int]:
        distances = [
            _distance_from_segment(point, line[first], line[last])
            for point in line[first + 1 : last]
        ]
        if max(distances, default=0) <= tolerance:
            return []
        farthest = first + 1 + distances.index(max(distances))
        return [
            *simplify_range(first, farthest),
            farthest,
            *simplify_range(farthest, last),
        ]

    return sorted({0, *simplify_range(0, len(line) - 1), len(line) - 1})
