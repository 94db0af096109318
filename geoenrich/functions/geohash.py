"""Geohash operations as native column expressions.

Jobs represent a cell by its *code*: the geohash bits packed into an integer. Codes are cheap
grouping and join keys, sort like geohash strings and can be truncated with a bit shift.
`cell_name` converts a code to a string, which most jobs do only after aggregating.
"""

import math
from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from geoenrich.functions.columns import as_column, built_once
from geoenrich.functions.coordinates import MAX_LAT, MAX_LNG, is_finite

# The standard geohash base32 alphabet.
ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
# Hotels and weather are joined on four-character cells, about 39 by 20 km at the equator.
PRECISION = 4
MAX_PRECISION = 12

_AXIS_BITS = 5 * MAX_PRECISION // 2


@built_once
def geohash(lat: Column | str, lng: Column | str, precision: int = PRECISION) -> Column:
    """Encode a point as a geohash string. See `cell_code` for edge cases."""
    return cell_name(cell_code(lat, lng, precision), precision)


@built_once
def cell_code(
    lat: Column | str, lng: Column | str, precision: int = PRECISION
) -> Column:
    """Return the code of the cell containing a point, or null unless both coordinates are finite.

    A point on a boundary belongs to the cell north or east of it. Out-of-range values are clamped.
    """
    if not 1 <= precision <= MAX_PRECISION:
        raise ValueError(
            f"precision must be from 1 to {MAX_PRECISION}, not {precision}"
        )
    # Each character pair encodes five bits per axis; a lookup table interleaves them.
    num_pairs = (precision + 1) // 2
    terms = []
    for axis_offset, grid_index in enumerate(
        (_quantize_degrees(lat, MAX_LAT), _quantize_degrees(lng, MAX_LNG))
    ):
        for pair_index in range(num_pairs):
            five_bits = F.shiftright(
                grid_index, _AXIS_BITS - 5 * (pair_index + 1)
            ).bitwiseAND(31)
            shift = 10 * (num_pairs - 1 - pair_index) + axis_offset
            terms.append(
                F.get(
                    _long_array(int(f"{n:b}", 4) << shift for n in range(32)), five_bits
                )
            )
    return coarsen(reduce(add, terms), 2 * num_pairs, precision)


@built_once
def cell_name(code: Column | str, precision: int = PRECISION) -> Column:
    """Convert a cell code to its geohash string."""
    alphabet = F.split(F.lit(ALPHABET), "")
    prefixes = (coarsen(code, precision, length) for length in range(1, precision + 1))
    return F.concat(
        *(F.get(alphabet, prefix.bitwiseAND(31).cast("int")) for prefix in prefixes)
    )


def coarsen(code: Column | str, precision: int, length: Column | int) -> Column:
    """Truncate a cell code from `precision` characters to its ancestor of `length` characters."""
    return F.call_function("shiftright", code, F.lit(5 * (precision - length)))


@built_once
def ancestors(code: Column | str, precision: int = PRECISION) -> Column:
    """Return an array of (length, cell) structs for a cell and all of its ancestors."""
    return F.array(
        *(
            F.struct(
                F.lit(length).alias("length"),
                coarsen(code, precision, length).alias("cell"),
            )
            for length in range(1, precision + 1)
        )
    )


@built_once
def ancestor_name(
    code: Column | str, length: Column | str, longest: int = PRECISION
) -> Column:
    """Convert codes with a per-row `length` of at most `longest` to geohash strings."""
    padded_code = F.call_function("shiftleft", code, 5 * (longest - as_column(length)))
    return F.left(cell_name(padded_code, longest), length)


@built_once
def neighbourhood(code: Column | str, precision: int = PRECISION) -> Column:
    """Return the cell's own code followed by the codes of its `neighbours`."""
    lat_mask, lng_mask = (
        sum(1 << bit for bit in bits) for bits in _axis_bit_positions(precision)
    )
    lat_code, lng_code = (
        as_column(code).bitwiseAND(mask) for mask in (lat_mask, lng_mask)
    )
    # Set the other axis's bits so that the carry from an increment propagates through them.
    north, south = (
        (lat_code + delta).bitwiseAND(lat_mask) for delta in (lng_mask + 1, -1)
    )
    east, west = (
        (lng_code + delta).bitwiseAND(lng_mask) for delta in (lat_mask + 1, -1)
    )

    def build_row_cells(row_code: Column) -> Column:
        return F.array(row_code + lng_code, row_code + west, row_code + east)

    return F.concat(
        build_row_cells(lat_code),
        F.when(lat_code == lat_mask, F.array()).otherwise(build_row_cells(north)),
        F.when(lat_code == 0, F.array()).otherwise(build_row_cells(south)),
    )


def neighbours(code: Column | str, precision: int = PRECISION) -> Column:
    """Return the codes of cells sharing an edge or corner.

    Wraps across the antimeridian, but not across the poles.
    """
    return F.slice(neighbourhood(code, precision), 2, 8)


def bounds(code: Column | str, precision: int = PRECISION) -> dict[str, Column]:
    """Return the south, north, west and east bounds of a cell, in degrees."""
    lat_bits, lng_bits = _axis_bit_positions(precision)
    south, north = _decode_axis_bounds(code, lat_bits, MAX_LAT)
    west, east = _decode_axis_bounds(code, lng_bits, MAX_LNG)
    return {"south": south, "north": north, "west": west, "east": east}


def centre(code: Column | str, precision: int = PRECISION) -> tuple[Column, Column]:
    """Return the latitude and longitude of a cell's centre."""
    bbox = bounds(code, precision)
    return (bbox["south"] + bbox["north"]) / 2, (bbox["west"] + bbox["east"]) / 2


def _quantize_degrees(degrees: Column | str, limit: float) -> Column:
    half_range = 1 << (_AXIS_BITS - 1)
    clamped = F.least(
        F.greatest(degrees, F.lit(-limit)), F.lit(math.nextafter(limit, 0))
    )
    # Add the offset after flooring: adding it in degrees first would round tiny negatives to zero.
    return F.when(
        is_finite(degrees),
        (F.floor(clamped / (limit / half_range)) + half_range).cast("int"),
    )


def _axis_bit_positions(precision: int) -> tuple[range, range]:
    """Return the latitude and longitude bit positions in a code, most significant first."""
    return range(5 * precision - 2, -1, -2), range(5 * precision - 1, -1, -2)


@built_once
def _decode_axis_bounds(
    code: Column | str, bits: range, limit: float
) -> tuple[Column, Column]:
    cell_size = 2 * limit / 2 ** len(bits)
    grid_index = F.aggregate(
        _long_array(bits), F.lit(0), lambda acc, bit: acc * 2 + F.bit_get(code, bit)
    )
    lower_bound = grid_index * cell_size - limit
    return lower_bound, lower_bound + cell_size


def _long_array(values: Iterable[int]) -> Column:
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})")
