"""Streaming jobs that detect baseline deviations and nearby pairs of full and empty stations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, expr, sequence, spark_partition_id

from dockpulse.functions.geo import is_valid_position
from dockpulse.functions.times import MINUTE, period_index, utc_hour
from dockpulse.operators.proximity import join_within_distance
from dockpulse.operators.readings import is_open, get_observations
from dockpulse.operators.windows import LATENESS, load_windows
from dockpulse.schemas import STATION_KEY
from dockpulse.sources.scratch import materialize
from dockpulse.sources.store import Store
from dockpulse.streaming.run import StartedJob, StreamRun

BASELINE_DEVIATIONS = "baseline_deviations"
FULL_EMPTY_PAIRS = "full_empty_pairs"

# Streaming deduplication happens only after the shuffle, so duplicates are salted to avoid skew.
_SALT_BUCKETS = 32


def start_baseline_deviations(
    records: DataFrame,
    documents_df: DataFrame,
    store: Store,
    run: StreamRun,
    *,
    collection: str = BASELINE_DEVIATIONS,
    threshold: float = 10,
) -> StartedJob:
    """Flag snapshots that deviate from the station's baseline by at least ``threshold`` bikes.

    The baseline is the mean of the stored windows in ``documents_df`` for that UTC hour of day.
    It is materialized once at startup, so Spark can use its actual size to either broadcast it,
    or shuffle each batch and split skewed partitions.
    """
    join_keys = ["stationcode", "name", "hour"]
    baseline_df = (
        load_windows(documents_df)
        .groupBy(*join_keys)
        .agg(avg("avg_available_bikes").alias("baseline"))
    )
    observations_df = get_observations(records).filter(col("available_bikes") >= 0)
    joined_df = observations_df.withColumn("hour", utc_hour("ts")).join(
        materialize(baseline_df.dropna()), join_keys
    )
    deviation = col("available_bikes") - col("baseline")
    # Rounding is slow, so short-circuit on the unrounded comparison first.
    meets_threshold = (F.abs(deviation) > threshold - 1e-6) & (
        F.round(F.abs(deviation), 6) >= threshold
    )
    flagged_df = joined_df.filter(meets_threshold).select(
        *STATION_KEY,
        "name",
        "ts",
        "available_bikes",
        "baseline",
        deviation.alias("deviation"),
    )
    return run.append(flagged_df, store, collection)


def start_full_empty_pairs(
    records: DataFrame,
    store: Store,
    run: StreamRun,
    *,
    collection: str = FULL_EMPTY_PAIRS,
    metres: float = 1000,
    seconds: int = 10 * MINUTE,
    lateness: str = LATENESS,
) -> StartedJob:
    """Append each distinct pair of empty and full stations within ``metres`` and ``seconds``.

    The stream-stream join is keyed on grid cell and time slot, never on the contract alone.
    The watermark evicts join state as soon as a row can no longer be matched.
    """
    bikes = col("available_bikes")
    stands = col("available_bike_stands")
    is_eligible = is_open() & is_valid_position(col("position"))

    def build_join_side(condition: Column, prefix: str) -> DataFrame:
        observations_df = get_observations(
            records.filter(is_eligible & condition)
        ).select(
            "contract",
            col("stationcode").alias(f"{prefix}_station"),
            col("ts").alias(f"{prefix}_ts"),
            "position.*",
        )
        salted_df = observations_df.withColumn(
            "salt", spark_partition_id() % _SALT_BUCKETS
        )
        partially_deduped_df = run.watermarked(
            salted_df, f"{prefix}_ts", lateness
        ).dropDuplicates()
        return partially_deduped_df.drop("salt").dropDuplicates()

    # One side is exploded over the time slots it can match, the other over nearby grid cells.
    slot_seconds = 2 * seconds
    slots = sequence(
        period_index("empty_ts", slot_seconds, -seconds),
        period_index("empty_ts", slot_seconds, seconds),
    )
    empty_stations_df = build_join_side(
        (bikes == 0) & (stands > 0), "empty"
    ).withColumn("slot", explode(slots))
    full_stations_df = build_join_side((stands == 0) & (bikes > 0), "full").withColumn(
        "slot", period_index("full_ts", slot_seconds)
    )

    tolerance = expr(f"INTERVAL {seconds} SECONDS")
    in_time_range = col("full_ts").between(
        col("empty_ts") - tolerance, col("empty_ts") + tolerance
    )
    is_different_station = col("empty_station") != col("full_station")
    nearby_df = join_within_distance(
        full_stations_df, empty_stations_df, metres, ["contract", "slot"]
    )
    key_columns = ["contract", "empty_station", "empty_ts", "full_station", "full_ts"]
    matches_df = nearby_df.filter(in_time_range & is_different_station).select(
        *key_columns
    )
    # A station reported at two positions matches twice. Deduplication needs one event-time column.
    deduped_df = matches_df.withColumn(
        "full_ts", run.plain_time("full_ts")
    ).dropDuplicates()
    pairs_df = deduped_df.withColumn("empty_ts", run.plain_time("empty_ts"))
    return run.append(pairs_df, store, collection, key_columns, flush=False)
