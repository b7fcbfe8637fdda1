"""Geohash cells, their neighbours and great-circle distances. Arguments are column names.

A geohash identifies one cell of a grid that alternately bisects longitude and latitude. Cells
have two representations here: the geohash string and a *cell id* (row * grid width + column).
Cell ids allow neighbours to be computed arithmetically, even when their geohashes share no prefix.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# The standard geohash base32 digits, in value order.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
CELL_PRECISION = 6
EARTH_RADIUS_M = 6_371_000
METRES_PER_MILE = 1609.344
# A patch is 8 by 8 cells, so any subset of its cells fits in a 64-bit mask.
CELLS_PER_PATCH = 64


def coordinate_columns(qualifier: str) -> tuple[str, str]:
    """Return the qualified coordinate column names for a struct or table alias."""
    return f"{qualifier}.latitude", f"{qualifier}.longitude"


def coordinates_in_range(latitude: str, longitude: str) -> Column:
    return F.expr(f"abs({latitude}) <= 90 AND abs({longitude}) <= 180")


def has_gps_fix(latitude: str, longitude: str) -> Column:
    """Check that at least one coordinate is non-zero; receivers without a fix report (0, 0)."""
    return F.expr(f"{latitude} != 0 OR {longitude} != 0")


def is_valid_position(
    latitude: str = "latitude", longitude: str = "longitude"
) -> Column:
    """Check that both coordinates are non-null and in range, and the point is not (0, 0)."""
    return coordinates_in_range(latitude, longitude) & has_gps_fix(latitude, longitude)


def geohash(latitude: str, longitude: str, precision: int = CELL_PRECISION) -> Column:
    """Return the point's geohash, or null if a coordinate is null or out of range.

    A point on a boundary belongs to the cell to the north or east. Each pair of characters encodes
    five bits per axis, so the string is built from a few lookups in a table of digit pairs.
    """
    column_bits, row_bits = _grid_bits(precision)
    column = _coordinate_bin_sql(longitude, 180, column_bits)
    row = _coordinate_bin_sql(latitude, 90, row_bits)
    parts = []
    for length in [2] * (precision // 2) + [1] * (precision % 2):
        x_bits, y_bits = _grid_bits(length)
        column_bits = column_bits - x_bits
        row_bits = row_bits - y_bits
        x = f"(shiftright({column}, {column_bits}) & {2**x_bits - 1})"
        y = f"(shiftright({row}, {row_bits}) & {2**y_bits - 1})"
        parts.append(
            f"get(split('{_all_geohashes(length)}', ' '), shiftleft({y}, {x_bits}) | {x})"
        )
    return F.when(
        coordinates_in_range(latitude, longitude), F.expr(f"concat({', '.join(parts)})")
    )


def grid_cell_id(
    latitude: str, longitude: str, column_bits: int, row_bits: int
) -> Column:
    """Return the point's cell id on a grid of 2**column_bits by 2**row_bits cells."""
    column = _coordinate_bin_sql(longitude, 180, column_bits)
    row = _coordinate_bin_sql(latitude, 90, row_bits)
    cell_id = F.expr(f"shiftleft({row}, {column_bits}) | {column}")
    return F.when(coordinates_in_range(latitude, longitude), cell_id)


def point_to_cell_id(
    latitude: str, longitude: str, precision: int = CELL_PRECISION
) -> Column:
    return grid_cell_id(latitude, longitude, *_grid_bits(precision))


def is_geohash(text: str, precision: int = CELL_PRECISION) -> Column:
    return F.col(text).rlike(rf"\A[{GEOHASH_ALPHABET}]{{{precision}}}\z")


def geohash_to_cell_id(text: str, precision: int = CELL_PRECISION) -> Column:
    """Convert a well-formed geohash to a cell id by summing each digit's contribution."""
    terms = []
    for position in range(precision):
        shift = 5 * (precision - 1 - position)
        digit_values = ", ".join(
            f"{_geohash_bits_to_cell_id(digit << shift, precision)}L"
            for digit in range(32)
        )
        digit = f"instr('{GEOHASH_ALPHABET}', substr({text}, {position + 1}, 1)) - 1"
        terms.append(f"get(array({digit_values}), {digit})")
    return F.expr(" + ".join(terms))


def cell_centre(cell: str, precision: int = CELL_PRECISION) -> tuple[Column, Column]:
    """Return the centre `latitude` and `longitude` for a cell id."""
    column_bits, row_bits = _grid_bits(precision)
    row = F.shiftright(cell, column_bits)
    column = F.col(cell) % 2**column_bits
    return (
        ((row + 0.5) * (180 / 2**row_bits) - 90).alias("latitude"),
        ((column + 0.5) * (360 / 2**column_bits) - 180).alias("longitude"),
    )


def offset_cell(
    cell: str, east: str, north: str, precision: int = CELL_PRECISION
) -> Column:
    """Return the cell id at the given offset, or null beyond a pole. Longitude wraps around."""
    column_bits, row_bits = _grid_bits(precision)
    row = f"(shiftright({cell}, {column_bits}) + {north})"
    column = f"(({cell} + {east}) & {2**column_bits - 1})"
    in_bounds = F.expr(f"{row} >= 0 AND {row} < {2**row_bits}")
    return F.when(in_bounds, F.expr(f"shiftleft({row}, {column_bits}) | {column}"))


def is_same_or_adjacent_cell(
    cell: str, other: str, precision: int = CELL_PRECISION
) -> Column:
    """Check whether two cell ids are equal or share an edge or corner. Longitude wraps around."""
    column_bits, _ = _grid_bits(precision)
    row_delta = (
        f"shiftright({cell}, {column_bits}) - shiftright({other}, {column_bits})"
    )
    column_delta = f"({cell} - {other}) & {2**column_bits - 1}"
    return F.expr(
        f"abs({row_delta}) <= 1 AND ({column_delta}) IN (0, 1, {2**column_bits - 1})"
    )


def cell_to_patch(cell: str, precision: int = CELL_PRECISION) -> tuple[Column, Column]:
    """Split a cell id into `patch` (the patch's south-west cell) and `place` (index within it)."""
    column_bits, _ = _grid_bits(precision)
    return (
        F.expr(f"{cell} & ~{7 << column_bits | 7} AS patch"),
        F.expr(
            f"int((shiftright({cell}, {column_bits}) & 7) * 8 + ({cell} & 7)) AS place"
        ),
    )


def patch_to_cell(
    patch: str, cell_index: str, precision: int = CELL_PRECISION
) -> Column:
    """Rebuild a cell id from its patch and index; the inverse of `cell_to_patch`."""
    column_bits, _ = _grid_bits(precision)
    return F.expr(
        f"{patch} | shiftleft({cell_index} DIV 8, {column_bits}) | ({cell_index} % 8)"
    )


def distance_m(
    from_latitude: str, from_longitude: str, latitude: str, longitude: str
) -> Column:
    """Return the great-circle distance in metres."""
    return F.expr(haversine_sql(from_latitude, from_longitude, latitude, longitude))


def haversine_sql(
    from_latitude: str, from_longitude: str, latitude: str, longitude: str
) -> str:
    """Build the SQL for `distance_m` using the haversine formula."""
    haversine = (
        f"pow(sin(radians({latitude} - {from_latitude}) / 2), 2)"
        f" + cos(radians({from_latitude})) * cos(radians({latitude}))"
        f" * pow(sin(radians({longitude} - {from_longitude}) / 2), 2)"
    )
    # Rounding can push antipodal points just past 1, where the arcsine is undefined.
    return f"{2 * EARTH_RADIUS_M} * nanvl(asin(sqrt({haversine})), pi() / 2)"


def round_to_metres(distance: Column) -> Column:
    return F.floor(distance + 0.5)


def _grid_bits(precision: int) -> tuple[int, int]:
    """Return the number of column (longitude) and row (latitude) bits in a geohash."""
    if not 1 <= precision <= 12:
        raise ValueError(f"geohash precision must be 1 to 12, not {precision}")
    return (5 * precision + 1) // 2, 5 * precision // 2


def _coordinate_bin_sql(degrees: str, limit: int, bits: int) -> str:
    """Build SQL for the coordinate's index among 2**bits equal-width bins over [-limit, limit].

    Scaling by a power of two is exact in floating point and the rest is integer arithmetic, so
    a point just below a bin boundary is never rounded across it.
    """
    num_bins = 2**bits
    scaled = f"floor({degrees} * {num_bins}D) + {limit * num_bins}L"
    return f"least(({scaled}) div {2 * limit}, {num_bins - 1})"


def _geohash_bits_to_cell_id(code: int, precision: int) -> int:
    """Convert interleaved geohash bits (longitude first) to a cell id."""
    bits = format(code, f"0{5 * precision}b")
    return int(bits[1::2] + bits[0::2], 2)


@cache
def _all_geohashes(length: int) -> str:
    """Return all geohashes of this length, space-separated and ordered by cell id."""
    codes = sorted(
        range(32**length), key=lambda code: _geohash_bits_to_cell_id(code, length)
    )
    shifts = range(5 * (length - 1), -1, -5)
    return " ".join(
        "".join(GEOHASH_ALPHABET[code >> s & 31] for s in shifts) for code in codes
    )
