"""Imputation of hourly values that are missing due to outages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode,
    greatest,
    inline,
    lead,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_seconds,
    when,
)

from dockpulse.functions.times import HOUR, period_index
from dockpulse.models.fitting import (
    bikes_per_unit,
    fit_linear,
    leave_one_out_mean,
    with_features,
)
from dockpulse.schemas import STATION_KEY
from dockpulse.sources.scratch import materialize

# Lag/lead offsets, counted in known hours, used to simulate gaps around each training example.
_TRAINING_DISTANCES = (1, 3)


def impute_hours(
    hourly_df: DataFrame, *, hide_every: int | None = None, max_gap_hours: int = 24
) -> DataFrame:
    """Estimate mean bikes for each hour between two known hours at most ``max_gap_hours`` apart.

    The baseline is a linear interpolation across the gap. A linear model predicts the residual
    from the station's hour-of-day profile and the readings closest to the gap.

    ``hide_every`` holds out every n-th hour for evaluation. Held-out hours are excluded from
    training and imputed like missing ones, and their true value is returned as ``actual``.
    """
    grid_df = materialize(_hour_grid(hourly_df, hide_every, max_gap_hours))
    simulated_gaps_df = _build_gap_features(
        grid_df.dropna(subset="known"), _TRAINING_DISTANCES, max_gap_hours
    )
    gaps_df = _build_gap_features(grid_df, (1,), max_gap_hours).filter(
        col("known").isNull()
    )

    residual = ((col("known") - col("line")) / col("unit")).alias("off_line")
    training_df = materialize(simulated_gaps_df.select("features", residual))
    correction = col("unit") * fit_linear(training_df, col("off_line"))
    return gaps_df.select(
        *STATION_KEY,
        timestamp_seconds(col("hour") * HOUR).alias("hour_start"),
        "actual",
        greatest(col("line") + correction, lit(0.0)).alias("estimate"),
    )


def _hour_grid(
    hourly_df: DataFrame, hide_every: int | None, max_gap_hours: int
) -> DataFrame:
    """Build a row per observed or short-gap hour; ``usual`` is that hour's mean on other days."""
    observed_hour, hour = col("own"), col("hour")
    next_observed_hour = lead(observed_hour).over(
        Window.partitionBy(*STATION_KEY).orderBy(observed_hour)
    )
    spans_df = hourly_df.withColumn("own", period_index("hour_start", HOUR)).withColumn(
        "until",
        when(
            next_observed_hour - observed_hour <= max_gap_hours, next_observed_hour - 1
        ).otherwise(observed_hour),
    )
    is_holdout = lit(False)
    if hide_every:
        is_holdout = pmod(pmod("stationcode", hide_every) + hour, hide_every) == 0
    grid_df = spans_df.withColumn(
        "hour", explode(sequence(observed_hour, "until"))
    ).select(
        *STATION_KEY,
        "hour",
        "first_bikes",
        "last_bikes",
        bikes_per_unit(col("last_bikes").cast("double") + col("last_stands")).alias(
            "unit"
        ),
        when((hour == observed_hour) & ~is_holdout, col("bikes")).alias("known"),
        when((hour == observed_hour) & is_holdout, col("bikes")).alias("actual"),
    )
    hour_of_day_window = Window.partitionBy(*STATION_KEY, pmod(hour, 24))
    return grid_df.withColumn(
        "usual", leave_one_out_mean(col("known"), hour_of_day_window)
    )


def _build_gap_features(
    grid_df: DataFrame, offsets: tuple[int, ...], max_gap_hours: int
) -> DataFrame:
    """Compute the interpolated ``line`` and features from the known hours at each row offset."""
    station_window = Window.partitionBy(*STATION_KEY).orderBy("hour")
    hour_struct = struct("hour", "known", "usual", "first_bikes", "last_bikes", "unit")
    known_struct = when(col("known").isNotNull(), hour_struct)

    def get_nth_known(function_name: str, offset: int) -> Column:
        ignore_nulls = lit(True)
        shifted = call_function(
            function_name, known_struct, lit(offset), lit(None), ignore_nulls
        )
        return shifted.over(station_window)

    bounds = [
        struct(
            get_nth_known("lag", n).alias("before"),
            get_nth_known("lead", n).alias("after"),
        )
        for n in offsets
    ]
    bounded_df = grid_df.withColumn("bounds", array(*bounds)).select(
        "*", inline("bounds")
    )
    spans_df = bounded_df.withColumn("span", col("after.hour") - col("before.hour"))
    interpolated_df = spans_df.filter(col("span") <= max_gap_hours).withColumns(
        {
            "line": _interpolate("known", "known"),
            "unit": _interpolate("unit", "unit"),
            "usual_line": _interpolate("usual", "usual"),
            "edge_line": _interpolate("last_bikes", "first_bikes"),
        }
    )

    baseline = col("line")
    seasonal_mean = col("usual")
    short_gap_weight = 2 / col("span")
    seasonal_delta = seasonal_mean - col("usual_line")
    edge_delta = col("edge_line") - baseline
    features = [
        seasonal_delta,
        seasonal_delta * short_gap_weight,
        edge_delta,
        edge_delta * short_gap_weight,
        (seasonal_mean - baseline) * (1 - short_gap_weight),
    ]
    return with_features(
        interpolated_df, [feature / col("unit") for feature in features]
    )


def _interpolate(before_field: str, after_field: str) -> Column:
    """Interpolate linearly between fields of the known hours before and after the gap."""
    fraction = (col("hour") - col("before.hour")) / col("span")
    return (1 - fraction) * col(f"before.{before_field}") + fraction * col(
        f"after.{after_field}"
    )
