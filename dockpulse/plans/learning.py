"""Forecasts and other models built from all archived snapshots."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from dockpulse.models import forecast
from dockpulse.models.clusters import cluster_stations_by_usage
from dockpulse.models.demand import estimate_unmet_demand
from dockpulse.models.imputation import impute_hours
from dockpulse.models.outlook import forecast_state_probabilities
from dockpulse.operators.readings import aggregate_hourly, get_readings
from dockpulse.plans import sql_terms as sql
from dockpulse.sources.tables import read_snapshots

TEST_FROM = datetime(2025, 3, 31, tzinfo=UTC)


def seasonal_baseline_backtest(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Return per-contract errors of three baseline forecasts, to benchmark the trained models."""
    return forecast.backtest_baselines(
        aggregate_hourly(_load_readings(spark, data_dir)), test_from
    )


BASELINE_ERRORS_SQL = f"""
WITH {sql.READINGS_CTE},
habits AS (
  SELECT contract, stationcode, hour(hour_start) AS hour_of_day, avg(bikes) AS bikes
  FROM hourly WHERE hour_start < TIMESTAMP '2025-03-31' GROUP BY ALL),
errors AS (
  SELECT contract, unnest(['previous_hour', 'previous_day', 'hour_mean']) AS method,
         unnest([h.bikes, d.bikes, m.bikes]) - t.bikes AS miss
  FROM (SELECT *, hour(hour_start) AS hour_of_day FROM hourly) t
  JOIN (SELECT * REPLACE (hour_start + INTERVAL 1 HOUR AS hour_start) FROM hourly) h
    USING (contract, stationcode, hour_start)
  JOIN (SELECT * REPLACE (hour_start + INTERVAL 24 HOUR AS hour_start) FROM hourly) d
    USING (contract, stationcode, hour_start)
  JOIN habits m USING (contract, stationcode, hour_of_day)
  WHERE hour_start >= TIMESTAMP '2025-03-31')
SELECT contract, method, count(*) AS n_hours, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM errors GROUP BY ALL"""


def forecast_bikes_next_hour(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Return forecast and actual bike counts per station and hour, starting at ``test_from``."""
    return forecast.forecast_bikes(
        aggregate_hourly(_load_readings(spark, data_dir)), test_from
    )


def predict_empty_next_hour(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Predict each station's hourly probability of running empty, starting at ``test_from``."""
    return forecast.predict_empty(
        aggregate_hourly(_load_readings(spark, data_dir)), test_from
    )


def coming_hour_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each station's bike count and stockout risk for the hour after its last poll."""
    return forecast.forecast_next_hour(
        aggregate_hourly(_load_readings(spark, data_dir))
    )


def impute_missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each station's missing hours, holding out every tenth hour to measure the error."""
    return impute_hours(
        aggregate_hourly(_load_readings(spark, data_dir)), hide_every=10
    )


def station_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by daily usage profile."""
    return cluster_stations_by_usage(_load_readings(spark, data_dir))


def occupancy_state_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each station's state probabilities two hours ahead, given its current state.

    A station is empty, full or neither.
    """
    return forecast_state_probabilities(_load_readings(spark, data_dir))


def unmet_demand_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily rentals and returns each station lost while empty or full."""
    return estimate_unmet_demand(_load_readings(spark, data_dir))


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_readings(read_snapshots(spark, data_dir))
