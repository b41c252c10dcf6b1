"""One-hour-ahead forecasts and the baselines they are evaluated against.

All functions take hourly station data. Those with a ``test_from`` cutoff train only on earlier
hours and score the remaining hours for comparison with the actual values.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    exp,
    explode,
    expr,
    greatest,
    lag,
    least,
    lit,
    log1p,
    sqrt,
    when,
)

from dockpulse.functions.times import DAY, HOUR, is_weekend, seconds_between, utc_hour
from dockpulse.models.fitting import (
    bikes_per_unit,
    fit_linear,
    fit_logistic,
    leave_one_out_mean,
    with_features,
)
from dockpulse.schemas import STATION_KEY
from dockpulse.sources.scratch import materialize


def backtest_baselines(hourly: DataFrame, test_from: datetime) -> DataFrame:
    """Compute per-contract MAE and RMSE for three baselines on the test hours all can predict.

    'previous_hour' and 'previous_day' use a lagged value; 'hour_mean' uses the station's
    training mean for that hour of day.
    """
    hour_window = Window.partitionBy(*STATION_KEY, utc_hour("hour_start"))
    is_test = col("hour_start") >= lit(test_from)
    baselines = {
        "previous_hour": _exact_lag("bikes", Window.partitionBy(*STATION_KEY), HOUR),
        "previous_day": _exact_lag("bikes", hour_window, DAY),
        "hour_mean": avg(when(~is_test, col("bikes"))).over(hour_window),
    }
    predictions = hourly.repartition(*STATION_KEY).withColumns(baselines)
    scored = predictions.filter(is_test).dropna(subset=list(baselines))
    error = col("predicted") - col("bikes")
    return (
        scored.unpivot(["contract", "bikes"], list(baselines), "method", "predicted")
        .groupBy("contract", "method")
        .agg(
            count("*").alias("n_hours"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
        )
    )


def forecast_bikes(hourly: DataFrame, test_from: datetime) -> DataFrame:
    """Forecast each station's hourly mean bike count from data available at the hour's start."""
    predictions = _with_prediction(
        _build_forecast_features(hourly, col("hour_start") >= lit(test_from))
    )
    return predictions.filter("is_test").select(
        *STATION_KEY,
        "hour_start",
        "previous",
        col("bikes").alias("actual"),
        "predicted",
    )


def predict_empty(hourly: DataFrame, test_from: datetime) -> DataFrame:
    """Predict the probability of an empty reading in an hour from data available at its start."""
    predictions = _with_probability(
        _build_forecast_features(hourly, col("hour_start") >= lit(test_from))
    )
    was_empty = (col("empty_share") > 0).alias("was_empty")
    return predictions.filter("is_test").select(
        *STATION_KEY, "hour_start", was_empty, "probability"
    )


def forecast_next_hour(hourly: DataFrame) -> DataFrame:
    """Train on all history and forecast bike count and empty risk for each station's next hour."""
    hour = col("hour_start")
    is_last = hour == F.max(hour).over(Window.partitionBy(*STATION_KEY))
    forecast_flags = when(is_last, lit([False, True])).otherwise(lit([False]))
    # Copy the last row to create the forecast row. Safe because a test row's own values are unused.
    extended = (
        hourly.withColumn("is_coming", forecast_flags)
        .withColumn("is_coming", explode("is_coming"))
        .withColumn("hour_start", expr("hour_start + INTERVAL 1 HOUR * int(is_coming)"))
    )
    predictions = _with_probability(
        _with_prediction(_build_forecast_features(extended, col("is_coming")))
    )
    return predictions.filter("is_test").select(
        *STATION_KEY,
        "hour_start",
        col("last").alias("bikes_now"),
        col("predicted").alias("expected_bikes"),
        col("probability").alias("empty_risk"),
    )


def _with_prediction(df: DataFrame) -> DataFrame:
    """Add ``predicted`` using a global linear model of the change since the last reading."""
    last = _in_units("last")
    features = [
        last - _in_units("previous"),
        _in_units("previous") - _in_units("before_previous"),
        _in_units("usual_change"),
        _in_units("day_type_change"),
        _in_units("usual_bikes") - last,
        exp(-last / 2),
        exp(-_in_units("room") / 2),
    ]
    df = with_features(df, features)
    change = col("unit") * fit_linear(
        df.filter(~col("is_test")), _in_units("bikes") - last
    )
    predicted = greatest(col("last") + least(change, "room"), lit(0.0))
    return df.withColumn("predicted", predicted)


def _with_probability(df: DataFrame) -> DataFrame:
    """Add the ``probability`` of a zero-bike reading in each hour using a global logistic model."""
    last = _in_units("last")
    expected = greatest(last + _in_units("usual_change"), lit(0.0))
    features = [
        last == 0,
        log1p(last),
        log1p(expected),
        log1p(_in_units("previous")),
        col("previous_empty_share"),
        _in_units("usual_change"),
        _in_units("day_type_change"),
        col("usually_empty"),
    ]
    df = with_features(df, features)
    probability = fit_logistic(df.filter(~col("is_test")), col("empty_share") > 0)
    return df.withColumn("probability", probability)


def _in_units(column: str) -> Column:
    return col(column) / col("unit")


def _build_forecast_features(hourly: DataFrame, is_test: Column) -> DataFrame:
    """Build the features available at each hour's start, dropping hours with no preceding hour.

    Features are lagged values and the station's hour-of-day means over the training data.
    """
    station_window = Window.partitionBy(*STATION_KEY)
    lag_features = {
        "previous": _exact_lag("bikes", station_window, HOUR),
        "before_previous": _exact_lag("bikes", station_window, 2 * HOUR, rows=2),
        "previous_empty_share": _exact_lag("empty_share", station_window, HOUR),
        "last": _exact_lag("last_bikes", station_window, HOUR).cast("double"),
        "room": _exact_lag("last_stands", station_window, HOUR).cast("double"),
        "is_test": is_test,
    }
    lagged = hourly.withColumns(lag_features).dropna(subset="previous")

    def seasonal_mean(
        value: Column, *extra_keys: Column, prior_rows: float = 0
    ) -> Column:
        window = Window.partitionBy(*STATION_KEY, utc_hour("hour_start"), *extra_keys)
        return leave_one_out_mean(when(~col("is_test"), value), window, prior_rows)

    change = col("bikes") - col("last")
    seasonal_features = {
        "unit": bikes_per_unit(col("last") + col("room")),
        "usual_bikes": seasonal_mean(col("bikes")),
        "usual_change": coalesce(seasonal_mean(change, prior_rows=1), lit(0.0)),
        "day_type_change": seasonal_mean(
            change, is_weekend("hour_start"), prior_rows=1
        ),
        "usually_empty": seasonal_mean(ceil("empty_share"), prior_rows=1),
    }
    return materialize(
        lagged.withColumns(seasonal_features).drop(
            "first_bikes", "last_bikes", "last_stands"
        )
    )


def _exact_lag(column: str, window: WindowSpec, seconds: int, rows: int = 1) -> Column:
    """Lag a column by ``rows``, returning null unless that row is exactly ``seconds`` earlier."""
    ordered_window = window.orderBy("hour_start")
    is_exact = (
        seconds_between(lag("hour_start", rows).over(ordered_window), "hour_start")
        == seconds
    )
    return when(is_exact, lag(column, rows).over(ordered_window))
