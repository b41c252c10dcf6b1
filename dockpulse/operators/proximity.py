"""Grid-based spatial joins that avoid a cross join.

The globe is divided into latitude bands, and each band into roughly square cells that wrap at
the date line. A radius search becomes an equi-join on the four or so cells it overlaps. Skewed
cells are salted into blocks to spread their pairs across multiple tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    cos,
    count,
    explode,
    expr,
    floor,
    greatest,
    lit,
    pmod,
    radians,
    sequence,
    xxhash64,
)

from dockpulse.functions.geo import (
    METRES_PER_DEGREE,
    great_circle_metres,
    max_longitude_offset,
)
from dockpulse.sources.scratch import materialize

# Co-located stations have the same neighbours, so each location is searched only once.
LOCATION_KEY = ("contract", "lat", "lng")

# Added to every search radius to cover floating-point error and ties at millimetre precision.
TOLERANCE_METRES = 0.01

# Approximate maximum number of right-side rows per salted join key.
_BLOCK_ROWS = 512


def join_within_distance(
    left: DataFrame, right: DataFrame, radius_metres: float, on: Sequence[str]
) -> DataFrame:
    """Join rows that match on the ``on`` columns and are at most ``radius_metres`` apart.

    Both sides, batch or streaming, need ``lat`` and ``lng``. The result keeps the left coordinates
    and adds the distance as ``metres``. A batch ``right`` is read twice, first to detect skew.
    """
    lat, lng, band, cell_count = map(col, ("lat", "lng", "band", "band_cells"))
    radius_degrees = lit((radius_metres + TOLERANCE_METRES) / METRES_PER_DEGREE)
    band_height = 2 * radius_degrees
    band_length = 360 * cos(radians((band + 0.5) * band_height))
    band_cells = greatest(floor(band_length / band_height), lit(1))

    bands = sequence(
        floor((lat - radius_degrees) / band_height),
        floor((lat + radius_degrees) / band_height),
    )
    lng_offset = max_longitude_offset(lat, radius_degrees)
    left_cells = (
        left.withColumn("band", explode(bands))
        .withColumn("band_cells", band_cells)
        .withColumn("west", floor((lng - lng_offset) / 360 * cell_count))
        .withColumn("east", floor((lng + lng_offset) / 360 * cell_count))
        .withColumn(
            "cell", expr("explode(sequence(west, least(east, west + band_cells - 1)))")
        )
        .withColumn("cell", pmod("cell", cell_count))
        .drop("west", "east", "band_cells")
    )
    right_cells = (
        right.withColumn("band", floor(lat / band_height))
        .withColumn("band_cells", band_cells)
        .withColumn("cell", pmod(floor(lng / 360 * cell_count), cell_count))
        .withColumnsRenamed({"lat": "other_lat", "lng": "other_lng"})
    )

    # Salting needs row counts per cell, which cannot be precomputed for a stream.
    join_fn = DataFrame.join if right.isStreaming else _join_by_block
    candidates = join_fn(left_cells, right_cells, [*on, "band", "cell"])
    metres = great_circle_metres(lat, lng, col("other_lat"), col("other_lng"))
    matches = candidates.withColumn("metres", metres).filter(
        col("metres") <= radius_metres
    )
    return matches.drop("other_lat", "other_lng", "band", "cell", "band_cells")


def _join_by_block(
    searching: DataFrame, placed: DataFrame, cell: list[str]
) -> DataFrame:
    """Join on ``cell``, salting ``placed`` and replicating ``searching`` for each salt value."""
    block_counts = placed.groupBy(cell).agg(
        ceil(count("*") / _BLOCK_ROWS).alias("blocks")
    )
    skewed_cells = materialize(block_counts.filter("blocks > 1"))
    num_blocks = coalesce("blocks", lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(skewed_cells, cell, "left")
            .withColumn("cell_block", salt)
            .drop("blocks")
        )

    replicated = with_salt(searching, explode(sequence(lit(0), num_blocks - 1)))
    salted = with_salt(placed, pmod(xxhash64("other_lat", "other_lng"), num_blocks))
    return replicated.join(salted, [*cell, "cell_block"]).drop("cell_block")
