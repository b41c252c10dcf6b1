"""Geospatial column expressions using a spherical Earth model."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asin,
    coalesce,
    cos,
    degrees,
    floor,
    getbit,
    least,
    lit,
    radians,
    sequence,
    sin,
    sqrt,
    struct,
    when,
)

EARTH_RADIUS_METRES = 6_371_000
METRES_PER_DEGREE = EARTH_RADIUS_METRES * math.pi / 180

# Lookup tables for the Hilbert curve state machine, indexed by 4 * orientation + 2 * x bit + y bit.
# They give the quadrant's index along the curve and the curve's orientation within that quadrant.
_HILBERT_QUADRANT_INDEX = (0, 1, 3, 2, 0, 3, 1, 2, 2, 3, 1, 0, 2, 1, 3, 0)
_HILBERT_NEXT_STATE = (1, 0, 3, 0, 0, 2, 1, 1, 2, 1, 2, 3, 3, 3, 0, 2)


def is_valid_position(position: Column) -> Column:
    """Return whether the coordinates are in range and not the (0, 0) placeholder. Never null."""
    lat, lng = position["lat"], position["lng"]
    is_valid = (F.abs(lat) <= 90) & (F.abs(lng) <= 180) & ((lat != 0) | (lng != 0))
    return coalesce(is_valid, lit(False))


def great_circle_metres(
    lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column
) -> Column:
    """Return the haversine distance in metres between two positions given in degrees."""
    lat_term = F.pow(sin(radians(lat_b - lat_a) / 2), 2)
    lng_term = F.pow(sin(radians(lng_b - lng_a) / 2), 2)
    haversine = lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lng_term
    return 2 * EARTH_RADIUS_METRES * asin(sqrt(least(haversine, lit(1.0))))


def max_longitude_offset(lat: Column, radius_degrees: Column) -> Column:
    """Return a circle's maximum longitude offset in degrees, or 180 if it contains a pole."""
    ratio = sin(radians(radius_degrees)) / cos(radians(lat))
    return when(
        F.abs(lat) + radius_degrees < 89.999999, degrees(asin(ratio))
    ).otherwise(180.0)


def to_millimetres(metres: Column) -> Column:
    """Round a distance to millimetres so that floating-point error does not break ranking ties."""
    return floor(metres * 1000 + 0.5)


def to_cartesian(lat: Column, lng: Column) -> dict[str, Column]:
    """Return Earth-centred ``x``, ``y`` and ``z`` in metres, avoiding antimeridian wraparound."""
    parallel_radius = EARTH_RADIUS_METRES * cos(radians(lat))
    return {
        "x": parallel_radius * cos(radians(lng)),
        "y": parallel_radius * sin(radians(lng)),
        "z": EARTH_RADIUS_METRES * sin(radians(lat)),
    }


def grid_cell_key(lat: Column, lng: Column, max_metres: float) -> Column:
    """Return a 3D grid cell key. Positions in one cell are within ``max_metres`` of each other."""
    return array(
        *(floor(coord / (max_metres / 2)) for coord in to_cartesian(lat, lng).values())
    )


def hilbert_index(lat: Column, lng: Column, bits: int = 24) -> Column:
    """Return a position's Hilbert curve index. Close indices correspond to nearby positions."""
    max_cell_index = 2**bits - 1
    x = floor((lng + 180) / 360 * max_cell_index + 0.5)
    y = floor((lat + 180) / 360 * max_cell_index + 0.5)

    def advance_state(state: Column, bit: Column) -> Column:
        lookup_index = state["turn"] * 4 + getbit(x, bit) * 2 + getbit(y, bit)
        return struct(
            (
                state["place"] * 4 + lit(list(_HILBERT_QUADRANT_INDEX))[lookup_index]
            ).alias("place"),
            lit(list(_HILBERT_NEXT_STATE))[lookup_index].alias("turn"),
        )

    initial_state = struct(lit(0).cast("bigint").alias("place"), lit(0).alias("turn"))
    return aggregate(sequence(lit(bits - 1), lit(0)), initial_state, advance_state)[
        "place"
    ]
