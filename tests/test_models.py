"""Tests for model accuracy on held-out hours and for data leakage."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr

from dockpulse.models.clusters import build_daily_profiles, cluster_stations_by_usage
from dockpulse.models.demand import estimate_unmet_demand
from dockpulse.models.fitting import fit_linear, with_features
from dockpulse.models.forecast import forecast_next_hour, forecast_bikes, predict_empty
from dockpulse.models.imputation import impute_hours
from dockpulse.models.outlook import STATES, forecast_state_probabilities
from dockpulse.operators.readings import aggregate_hourly, get_readings
from dockpulse.operators.series import service_level_daily
from dockpulse.plans.learning import TEST_FROM
from dockpulse.sources.scratch import materialize
from dockpulse.sources.tables import read_snapshots
from tests.compare import assert_same_table
from tests.rows import READING_SCHEMA, at, make_df, collect_sorted_tuples

STATION_KEY = ["contract", "stationcode"]
STATION_HOUR_KEY = [*STATION_KEY, "hour_start"]
HOLDOUT_CONDITION = "pmod(stationcode + floor(unix_seconds(hour_start) / 3600), 10) = 0"


@pytest.fixture(scope="module")
def usual_readings(spark, medium_tables):
    return materialize(get_readings(read_snapshots(spark, medium_tables)))


@pytest.fixture(scope="module")
def awkward_readings(spark, awkward_tables):
    return materialize(get_readings(read_snapshots(spark, awkward_tables)))


@pytest.fixture(scope="module")
def hourly(usual_readings):
    return materialize(aggregate_hourly(usual_readings))


@pytest.fixture(
    scope="module", params=["as they are", "times 1000", "with an absurd station"]
)
def any_hourly(request, spark, usual_readings, hourly):
    if request.param == "times 1000":
        scaled_counts = {name: col(name) * 1000 for name in ("bikes", "stands")}
        return materialize(aggregate_hourly(usual_readings.withColumns(scaled_counts)))
    if request.param == "with an absurd station":
        # The outlier station has no readings in the test period or the imputation holdout.
        hours = [
            hour for hour in range(24, 144) if (at(60 * hour).timestamp() // 3600) % 10
        ]
        rows = [("Aven", 0, at(60 * hour), hour % 3 * 2**61, 1) for hour in hours]
        return materialize(
            hourly.union(aggregate_hourly(make_df(spark, rows, READING_SCHEMA)))
        )
    return hourly


def table(df):
    return df.toArrow().to_pandas()


def keys(pdf):
    return sorted(pdf[STATION_HOUR_KEY].itertuples(index=False, name=None))


def get_scoring_hours(hourly):
    """Inner-join each test hour to the previous hour's values, exposed as ``*_before``."""
    hourly_pdf = table(hourly)
    lagged_pdf = hourly_pdf.assign(
        hour_start=hourly_pdf.hour_start + timedelta(hours=1)
    )
    joined_pdf = hourly_pdf.merge(
        lagged_pdf, on=STATION_HOUR_KEY, suffixes=("", "_before")
    )
    return joined_pdf[joined_pdf.hour_start >= TEST_FROM]


def perturb_measurements(hourly, condition):
    """Add 1 to every non-key column in the rows matching ``condition``."""
    value_cols = [name for name in hourly.columns if name not in STATION_HOUR_KEY]
    return hourly.withColumns(
        {name: col(name) + condition.cast("int") for name in value_cols}
    )


def test_fit_linear_handles_small_samples_and_large_values(spark):
    for scale in (1, 10**6):
        features_df = with_features(spark.range(1, 11), [col("id") * scale])
        label = (2 * col("id") + 1) * scale
        ratios = table(
            features_df.select((fit_linear(features_df, label) / label).alias("ratio"))
        ).ratio
        assert ratios.tolist() == pytest.approx([1] * 10, abs=0.01)


def test_forecast_beats_persistence_baseline(any_hourly):
    scored = table(forecast_bikes(any_hourly, TEST_FROM))
    expected = get_scoring_hours(any_hourly)
    assert keys(scored) == keys(expected)
    scored = scored.merge(expected)
    assert scored.actual.equals(scored.bikes) and scored.previous.equals(
        scored.bikes_before
    )
    mae = scored[["predicted", "previous"]].sub(scored.actual, axis=0).abs().mean()
    assert mae.predicted < 0.8 * mae.previous


def test_predict_empty_has_high_auc_and_beats_persistence_baseline(any_hourly):
    scored = table(predict_empty(any_hourly, TEST_FROM))
    expected = get_scoring_hours(any_hourly)
    assert keys(scored) == keys(expected)
    scored = scored.merge(expected)
    risk = scored.probability.to_numpy()
    is_empty = scored.was_empty.to_numpy()
    area_under_curve = (np.sign(risk[is_empty, None] - risk[~is_empty]).mean() + 1) / 2
    assert area_under_curve > 0.9
    assert ((risk - is_empty) ** 2).mean() < 0.8 * (
        (scored.empty_share_before > 0) != is_empty
    ).mean()


@pytest.mark.parametrize(
    ("model", "output"), [(forecast_bikes, "predicted"), (predict_empty, "probability")]
)
def test_forecast_has_no_leakage_from_target_or_future_hours(hourly, model, output):
    hour = col("hour_start")
    cutoff = TEST_FROM + timedelta(hours=8)
    baseline_df, perturbed_df = (
        model(input_df, TEST_FROM)
        .where(hour <= cutoff)
        .select(*STATION_HOUR_KEY, output)
        for input_df in (hourly, perturb_measurements(hourly, hour >= cutoff))
    )
    assert_same_table(baseline_df, perturbed_df)


def test_next_hour_forecast_matches_backtest(hourly):
    forecast_df = forecast_next_hour(hourly.where(col("hour_start") < TEST_FROM))
    backtest_df = forecast_bikes(hourly, TEST_FROM).join(
        predict_empty(hourly, TEST_FROM), STATION_HOUR_KEY
    )
    joined_pdf = table(forecast_df.join(backtest_df, STATION_HOUR_KEY))
    assert len(joined_pdf) > 50
    assert joined_pdf.expected_bikes.tolist() == pytest.approx(
        joined_pdf.predicted.tolist()
    )
    assert joined_pdf.empty_risk.tolist() == pytest.approx(
        joined_pdf.probability.tolist()
    )


def test_next_hour_forecast_returns_one_row_per_station(awkward_readings):
    hourly_df = aggregate_hourly(awkward_readings)
    next_hours = table(hourly_df).groupby(STATION_KEY).hour_start.max() + timedelta(
        hours=1
    )
    forecast_pdf = table(forecast_next_hour(hourly_df))
    assert keys(forecast_pdf) == keys(next_hours.reset_index())
    assert forecast_pdf.notna().all(axis=None)


@pytest.mark.parametrize("model", [forecast_bikes, predict_empty])
def test_sparse_series_are_scored_where_previous_hour_exists(awkward_readings, model):
    hourly_df = aggregate_hourly(awkward_readings)
    scored = table(model(hourly_df, TEST_FROM))
    assert keys(scored) == keys(get_scoring_hours(hourly_df))
    assert scored.notna().all(axis=None)


@pytest.mark.parametrize(
    "test_from", [at(0), at(60 * 100)], ids=["untrained", "trained"]
)
def test_forecasts_stay_in_range_without_history_and_with_outliers(spark, test_from):
    normal_rows = [("Aven", 1, at(60 * hour), hour % 5, 9) for hour in range(120)]
    outlier_rows = [
        ("Aven", 2, at(60 * hour), hour % 2 * 2**62, 2**62) for hour in range(120)
    ]
    hourly_df = aggregate_hourly(
        make_df(spark, normal_rows + outlier_rows, READING_SCHEMA)
    )
    assert table(forecast_bikes(hourly_df, test_from)).predicted.between(0, 2**64).all()
    assert table(predict_empty(hourly_df, test_from)).probability.between(0, 1).all()


def test_imputation_beats_forward_fill(any_hourly):
    holdout_pdf = (
        table(impute_hours(any_hourly, hide_every=10))
        .dropna()
        .sort_values("hour_start")
    )
    observed_pdf = table(any_hourly.where(f"NOT {HOLDOUT_CONDITION}")).sort_values(
        "hour_start"
    )
    scored = pd.merge_asof(holdout_pdf, observed_pdf, on="hour_start", by=STATION_KEY)
    mae = scored[["estimate", "bikes"]].sub(scored.actual, axis=0).abs().mean()
    assert len(scored) > 100 and mae.estimate < 0.6 * mae.bikes


def test_imputation_has_no_leakage_from_holdout_hours(hourly):
    baseline_df, perturbed_df = (
        impute_hours(input_df, hide_every=10).drop("actual")
        for input_df in (hourly, perturb_measurements(hourly, expr(HOLDOUT_CONDITION)))
    )
    assert_same_table(baseline_df, perturbed_df)


def test_imputation_fills_exactly_the_gaps_of_up_to_one_day(awkward_readings):
    hourly_df = aggregate_hourly(awkward_readings)
    one_hour = timedelta(hours=1)
    observed_pdf = table(hourly_df.where(f"NOT {HOLDOUT_CONDITION}")).sort_values(
        "hour_start"
    )
    observed_pdf["span"] = (
        observed_pdf.groupby(STATION_KEY).hour_start.diff() / one_hour
    )
    imputed_pdf = table(impute_hours(hourly_df, hide_every=10))
    assert keys(imputed_pdf) == sorted(
        (row.contract, row.stationcode, row.hour_start - offset * one_hour)
        for row in observed_pdf[observed_pdf.span <= 24].itertuples()
        for offset in range(1, int(row.span))
    )
    assert imputed_pdf.estimate.between(0, 1000).all()


def compute_kmeans_inertia(profiles, seed):
    centroids = np.random.default_rng(seed).choice(profiles, 4, replace=False)
    for _ in range(20):
        squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
        labels = squared_distances.argmin(axis=1)
        centroids = np.stack(
            [profiles[labels == label].mean(axis=0) for label in set(labels)]
        )
    return squared_distances.min(axis=1).sum()


def test_stations_are_assigned_to_nearest_centroid(usual_readings):
    stations = table(cluster_stations_by_usage(usual_readings)).merge(
        table(build_daily_profiles(usual_readings))
    )
    profiles = np.stack(stations.profile)
    labels = stations.cluster.to_numpy()
    centroids = np.stack([profiles[labels == label].mean(axis=0) for label in range(4)])
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert (distances.argmin(axis=1) == labels).all()
    assert stations.distance.to_numpy() == pytest.approx(distances.min(axis=1))
    assert stations.mean_fill.to_numpy() == pytest.approx(profiles.mean(axis=1))
    reference_inertias = [compute_kmeans_inertia(profiles, seed) for seed in range(200)]
    assert (stations.distance**2).sum() <= 1.5 * min(reference_inertias)


@pytest.mark.parametrize("rhythms", [1, 3, 4])
def test_clustering_recovers_synthetic_usage_patterns(spark, rhythms):
    rows = [
        ("Aven", number, at(60 * hour), 9 if hour // 6 == number % rhythms else 1, 5)
        for number in range(21)
        for hour in range(24 if number else 23)
    ]
    clusters_pdf = table(
        cluster_stations_by_usage(make_df(spark, rows, READING_SCHEMA))
    )
    assert sorted(clusters_pdf.stationcode) == list(range(1, 21))
    assert (
        clusters_pdf.cluster.nunique() == rhythms and clusters_pdf.distance.max() < 1e-9
    )


def test_state_probabilities_match_eight_step_transition_matrix(awkward_readings):
    readings_pdf, expected = table(awkward_readings).sort_values("ts"), {}
    readings_pdf["state"] = np.select(
        [readings_pdf.bikes == 0, readings_pdf.stands == 0], [0, 2], default=1
    )
    for station, history in readings_pdf.groupby(STATION_KEY):
        states, transitions = dict(
            zip(history.ts.dt.floor("15min"), history.state)
        ), np.zeros((3, 3))
        for slot_start, state in states.items():
            if (
                next_state := states.get(slot_start + timedelta(minutes=15))
            ) is not None:
                transitions[state, next_state] += 1
        transitions += np.diag(transitions.sum(axis=1) == 0)
        probabilities = np.linalg.matrix_power(
            transitions / transitions.sum(axis=1, keepdims=True), 8
        )
        expected |= {
            (*station, STATES[state]): probabilities[state] for state in states.values()
        }
    actual = {
        row[:3]: pytest.approx(row[3:])
        for row in collect_sorted_tuples(forecast_state_probabilities(awkward_readings))
    }
    assert actual == {
        key: tuple(probabilities) for key, probabilities in expected.items()
    }


def test_lost_rentals_match_simulated_unmet_demand(spark):
    rng = np.random.default_rng(1)
    rows = []
    unmet_demand = 0
    for number in range(10):
        for slot in range(14 * 96):
            if slot % 96 == 0:
                bikes = int(rng.choice([15, 25, 80]))
            rows.append(("Aven", number, at(15 * slot), bikes, 100 - bikes))
            demand = int(rng.poisson(0.8 if 32 <= slot % 96 < 80 else 0.05))
            unmet_demand += max(demand - bikes, 0)
            bikes = max(bikes - demand, 0)
    daily_pdf = table(estimate_unmet_demand(make_df(spark, rows, READING_SCHEMA)))
    assert daily_pdf.lost_rentals.sum() == pytest.approx(unmet_demand, rel=0.15)
    assert (daily_pdf.lost_rentals[daily_pdf.empty_seconds == 0] == 0).all()
    assert (daily_pdf.lost_returns == 0).all()


def test_demand_is_lost_only_when_station_is_empty_or_full(awkward_readings):
    daily_df = estimate_unmet_demand(awkward_readings)
    service_cols = [*STATION_KEY, "service_date", "empty_seconds", "full_seconds"]
    assert_same_table(
        daily_df.select(service_cols),
        service_level_daily(awkward_readings).select(service_cols),
    )
    assert daily_df.where(
        "lost_rentals < 0 OR (lost_rentals > 0 AND empty_seconds = 0)"
    ).isEmpty()
    assert daily_df.where(
        "lost_returns < 0 OR (lost_returns > 0 AND full_seconds = 0)"
    ).isEmpty()


def test_lost_rentals_are_null_for_always_empty_station(spark):
    rows = [("Aven", 1, at(minutes), 0, 9) for minutes in (0, 15)]
    daily_df = estimate_unmet_demand(make_df(spark, rows, READING_SCHEMA))
    assert collect_sorted_tuples(
        daily_df, "empty_seconds", "lost_rentals", "lost_returns"
    ) == [(2700, None, 0)]
