"""Brute-force reference implementations for verifying the Spark geometry and algorithms."""

import math

GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def encode_geohash_by_bisection(
    latitude: float, longitude: float, precision: int = 6
) -> str:
    bounds, code = [[-180.0, 180.0], [-90.0, 90.0]], 0
    for bit_index in range(5 * precision):
        interval = bounds[bit_index % 2]
        in_upper_half = (longitude, latitude)[bit_index % 2] >= sum(interval) / 2
        interval[not in_upper_half] = sum(interval) / 2
        code = 2 * code + in_upper_half
    return "".join(
        GEOHASH_ALPHABET[code >> 5 * i & 31] for i in reversed(range(precision))
    )


def haversine_metres(start: tuple[float, float], end: tuple[float, float]) -> int:
    start_lat, start_lon, end_lat, end_lon = map(math.radians, (*start, *end))
    haversine = (
        math.sin((end_lat - start_lat) / 2) ** 2
        + math.cos(start_lat)
        * math.cos(end_lat)
        * math.sin((end_lon - start_lon) / 2) ** 2
    )
    return math.floor(2 * 6_371_000 * math.asin(math.sqrt(haversine)) + 0.5)


def geohash_centre(geohash: str) -> tuple[float, float]:
    bounds = [[-180.0, 180.0], [-90.0, 90.0]]
    for i, bit in enumerate(
        "".join(f"{GEOHASH_ALPHABET.index(char):05b}" for char in geohash)
    ):
        bounds[i % 2][bit == "0"] = sum(bounds[i % 2]) / 2
    return sum(bounds[1]) / 2, sum(bounds[0]) / 2


def closest_first(sources: dict, targets: dict) -> dict:
    """Greedily match pairs by ascending distance and return each source's (target, metres)."""
    pairs = sorted(
        (haversine_metres(source_point, target_point), source, target)
        for source, source_point in sources.items()
        for target, target_point in targets.items()
    )
    matches, matched_targets = {}, set()
    for metres, source, target in pairs:
        if source not in matches and target not in matched_targets:
            matches[source] = (target, metres)
            matched_targets.add(target)
    return {source: matches.get(source, (None, None)) for source in sources}


def max_matching_size(adjacency: dict) -> int:
    """Return the size of a maximum bipartite matching, found using augmenting paths."""
    right_to_left, left_to_right = {}, {}
    for root in adjacency:
        predecessors, stack, free_right = {}, [root], None
        while stack and free_right is None:
            left = stack.pop()
            for right in adjacency[left] - predecessors.keys():
                predecessors[right] = left
                if right in right_to_left:
                    stack.append(right_to_left[right])
                else:
                    free_right = right
        while free_right is not None:
            left = right_to_left[free_right] = predecessors[free_right]
            left_to_right[left], free_right = free_right, left_to_right.get(left)
    return len(right_to_left)
