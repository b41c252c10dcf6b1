"""Tests for spatial search, connected components and rebalancing against brute-force references."""

import math
import random
from collections import Counter, defaultdict
from itertools import pairwise, product
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from dockpulse.functions.geo import EARTH_RADIUS_METRES
from dockpulse.operators import transfers
from dockpulse.operators.components import with_component
from dockpulse.operators.nearest import find_neighbour_candidates, find_nearest_stations
from dockpulse.operators.neighbourhoods import walkable_zones
from dockpulse.operators.proximity import join_within_distance
from dockpulse.operators.tours import (
    CENTRAL_DEPOT,
    TOUR_STOPS,
    TRUCK_CAPACITY,
    plan_truck_tours,
)
from dockpulse.operators.transfers import plan_transfers
from dockpulse.plans import geography
from dockpulse.schemas import TRUCK_DEPOT_SCHEMA
from tests import awkward
from tests.compare import run_sql
from tests.rows import STATION_LOCATION_SCHEMA, make_df, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("many_tasks")

IMBALANCE_SCHEMA = f"{STATION_LOCATION_SCHEMA}, surplus bigint"


def metres(a, b):
    lat_a, lng_a, lat_b, lng_b = map(math.radians, (*a[2:4], *b[2:4]))
    sin_half_dlat = math.sin((lat_b - lat_a) / 2)
    sin_half_dlng = math.sin((lng_b - lng_a) / 2)
    haversine = sin_half_dlat**2 + math.cos(lat_a) * math.cos(lat_b) * sin_half_dlng**2
    return 2 * EARTH_RADIUS_METRES * math.asin(math.sqrt(min(1, haversine)))


def make_worldwide_stations():
    """Generate polar and antimeridian clusters, co-located stations and isolated outliers."""
    rng = random.Random(3)
    coordinates = [(90.0, 0.0), (-90.0, 77.0), (3.0, 180.0), (3.0, -180.0)] + [
        (45.0, 5.0)
    ] * 12
    for _ in range(40):
        coordinates += [
            (90 - rng.uniform(0, 0.02), rng.uniform(-180, 180)),
            (rng.gauss(-60, 0.005), rng.gauss(0, 0.01) % 360 - 180),
            (rng.gauss(0, 0.005), rng.gauss(0, 0.005)),
            (rng.uniform(-90, 90), rng.uniform(-180, 180)),
        ]
    small_contracts = [
        ("Brel", 1, 1.0, 1.0),
        ("Brel", 2, -2.0, -170.0),
        ("Corm", 1, 1.0, 1.0),
    ]
    return [
        ("Aven", number, *position) for number, position in enumerate(coordinates)
    ] + small_contracts


def make_imbalanced_stations(n_stations, seed):
    """Generate imbalanced stations on a coarse grid so that many locations and distances tie."""
    rng = random.Random(seed)

    def sample_coordinate():
        return 45 + rng.randrange(25) / 512

    surpluses = [surplus for surplus in range(-12, 13) if surplus]
    return [
        (
            "Aven",
            number,
            sample_coordinate(),
            sample_coordinate(),
            rng.choice(surpluses),
        )
        for number in range(n_stations)
    ]


def load_imbalances(data_dir):
    rows = run_sql(geography.IMBALANCES_SQL, data_dir).to_pylist()
    return sorted(tuple(row.values()) for row in rows)


def compute_expected_transfers(stations):
    remaining = {station: abs(station[4]) for station in stations}
    pairs = [
        (round(metres(source, target), 3), source, target)
        for source, target in product(stations, repeat=2)
        if source[0] == target[0]
        and source[4] > 0 > target[4]
        and metres(source, target) <= 1000
    ]
    for _, source, target in sorted(pairs):
        if bikes := min(remaining[source], remaining[target]):
            remaining[source] -= bikes
            remaining[target] -= bikes
            yield source[0], source[1], target[1], bikes


@pytest.mark.parametrize("reach", [0, 500, 3_000_000, 25_000_000])
def test_distance_join_returns_each_pair_within_radius_once(spark, reach):
    stations = make_worldwide_stations()
    left_df = make_df(spark, stations, STATION_LOCATION_SCHEMA)
    right_df = left_df.withColumnRenamed("stationcode", "other")
    joined_df = join_within_distance(left_df, right_df, reach, ["contract"])
    assert collect_sorted_tuples(
        joined_df, "contract", "stationcode", "other"
    ) == sorted(
        (a[0], a[1], b[1])
        for a, b in product(stations, repeat=2)
        if a[0] == b[0] and metres(a, b) <= reach
    )


def test_finds_nearest_stations_at_any_distance(spark):
    stations, expected = make_worldwide_stations(), []
    for a in stations:
        candidates = [b for b in stations if b[0] == a[0] and b != a]
        nearest = sorted((round(metres(a, b), 3), b[1]) for b in candidates)[:5]
        expected += [
            (*a[:2], rank, neighbour) for rank, (_, neighbour) in enumerate(nearest, 1)
        ]
    assert (
        collect_sorted_tuples(
            find_nearest_stations(
                make_df(spark, stations, STATION_LOCATION_SCHEMA)
            ).drop("metres")
        )
        == expected
    )


def test_outlier_candidate_count_is_bounded_regardless_of_cluster_size(spark):
    rng, stations = random.Random(5), []
    for size in (500, 8000):
        stations += [
            (str(size), n, rng.gauss(45, 0.02), rng.gauss(5, 0.02)) for n in range(size)
        ]
        stations.append((str(size), -1, 46.0, 6.0))
    candidates_df = find_neighbour_candidates(
        make_df(spark, stations, STATION_LOCATION_SCHEMA), wanted=6
    )
    counts = candidates_df.groupBy("contract", "lat").count().toArrow().to_pandas()
    assert len(counts) == len(stations) and counts["count"].mean() < 100
    assert counts[counts.lat == 46]["count"].max() < 200


def test_connected_components_are_merged_across_partitions_and_chunks(spark):
    ids = random.Random(7).sample(range(2**62), 900)
    chain = ids[:500]
    star = ids[500:800]
    isolated = ids[800:]
    edges = [*pairwise(chain), *((max(star), node) for node in star)]
    nodes_df = make_df(spark, zip(ids), "node bigint")
    labelled_df = with_component(
        nodes_df, make_df(spark, edges, "source bigint, target bigint"), 50
    )
    components = [chain, star, *zip(isolated)]
    assert dict(collect_sorted_tuples(labelled_df)) == {
        node: min(component) for component in components for node in component
    }


def test_walkable_zones_match_flood_fill_on_dense_clusters(spark):
    stations, expected = make_worldwide_stations(), []
    neighbours = {
        a: {b for b in stations if a[0] == b[0] and metres(a, b) <= 300}
        for a in stations
    }
    for station in stations:
        zone, frontier = set(), {station}
        while frontier:
            zone |= frontier
            frontier = set().union(*(neighbours[member] for member in frontier)) - zone
        expected.append(
            (*station[:2], min(zone)[1], len(zone), len(neighbours[station]) - 1)
        )
    assert (
        collect_sorted_tuples(
            walkable_zones(make_df(spark, stations, STATION_LOCATION_SCHEMA))
        )
        == expected
    )


def test_parallel_transfer_plan_matches_sequential_greedy_plan(spark):
    stations = make_imbalanced_stations(250, seed=1)
    transfers_df = plan_transfers(
        make_df(spark, stations, IMBALANCE_SCHEMA), stretch_pairs=200
    ).drop("metres")
    assert collect_sorted_tuples(transfers_df) == sorted(
        compute_expected_transfers(stations)
    )


def test_chain_of_dependent_pairs_takes_at_most_one_pass_per_chunk(spark, monkeypatch):
    monkeypatch.setattr(transfers, "_sweep", Mock(wraps=transfers._sweep))
    chain = [
        ("Aven", n, 0.006 * n + 1e-6 * n * n, 5.0, (-1) ** n * (1 + n))
        for n in range(600)
    ]
    transfers_df = plan_transfers(
        make_df(spark, chain, IMBALANCE_SCHEMA), stretch_pairs=200
    ).drop("metres")
    assert collect_sorted_tuples(transfers_df) == sorted(
        compute_expected_transfers(chain)
    )
    assert transfers._sweep.call_count <= 3


def test_colocated_station_transfers_match_sequential_greedy_plan(spark):
    epsilon = 1e-9
    coordinates = [
        (45.0, 45.0),
        (45.002, 45.0),
        (45.02, 45.02),
        (45.02 + epsilon, 45.02),
    ]
    stations = [
        (*station[:2], *coordinates[index % 4], station[4]) if index % 5 else station
        for index, station in enumerate(make_imbalanced_stations(200, seed=6))
    ]
    transfers_df = plan_transfers(make_df(spark, stations, IMBALANCE_SCHEMA)).drop(
        "metres"
    )
    assert collect_sorted_tuples(transfers_df) == sorted(
        compute_expected_transfers(stations)
    )


def test_balances_many_colocated_stations_without_pair_explosion(spark):
    colocated_stations = [
        ("Aven", number, 45.0, 5.0, 3 if number % 2 else -2) for number in range(60_000)
    ]
    transfers_df = plan_transfers(make_df(spark, colocated_stations, IMBALANCE_SCHEMA))
    assert transfers_df.groupBy().sum("bikes_moved").first()[0] == 60_000


@pytest.mark.parametrize("tables", ["medium_tables", "awkward_tables"])
def test_transfer_plan_uses_latest_reading_per_station(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    actual = collect_sorted_tuples(
        geography.rebalancing_plan(spark, data_dir).drop("metres")
    )
    assert actual and actual == sorted(
        compute_expected_transfers(load_imbalances(data_dir))
    )


def test_tours_serve_stations_at_pole_and_antimeridian(spark, awkward_tables):
    stops_df = geography.rebalancing_truck_routes(spark, awkward_tables)
    bikes_moved_df = stops_df.groupBy("contract", "stationcode").agg(
        F.sum(stops_df.bikes_loaded * stops_df.trips)
    )
    assert collect_sorted_tuples(bikes_moved_df) == [
        (*row[:2], row[4]) for row in load_imbalances(awkward_tables) if row[4]
    ]


def test_tours_balance_all_stations_within_capacity_and_stop_limits(spark):
    stations = [
        *make_imbalanced_stations(300, seed=2),
        ("Aven", 900, 45.0, 45.0, -95),
        ("Brel", 1, 9.0, 9.0, 60),
    ]
    bikes_moved, tours = Counter(), defaultdict(list)
    for stop in (
        plan_truck_tours(make_df(spark, stations, IMBALANCE_SCHEMA))
        .orderBy("stop")
        .collect()
    ):
        bikes_moved[stop.contract, stop.stationcode] += stop.bikes_loaded * stop.trips
        tours[stop.contract, stop.district, stop.tour].append(stop)

    assert bikes_moved == {station[:2]: station[4] for station in stations}
    for stops in tours.values():
        loads = [
            stops[0].load_after - stops[0].bikes_loaded,
            *(stop.load_after for stop in stops),
        ]
        assert [stop.stop for stop in stops] == list(range(1, len(stops) + 1))
        assert [b - a for a, b in pairwise(loads)] == [
            stop.bikes_loaded for stop in stops
        ]
        assert (
            len(stops) <= TOUR_STOPS
            and min(loads) == 0
            and max(loads) <= TRUCK_CAPACITY
        )


def test_stations_are_assigned_to_nearest_valid_depot(spark, awkward_tables):
    stops_df = geography.depot_truck_routes(spark, awkward_tables)
    grouped_stops = stops_df.groupBy("contract", "stationcode", "depot_id")
    assert collect_sorted_tuples(
        grouped_stops.agg(F.sum(stops_df.bikes_loaded * stops_df.trips))
    ) == [
        (
            contract,
            number,
            (1 if lat >= 0 else 3) if contract == "Brumevanne" else -1,
            surplus,
        )
        for contract, number, lat, _, surplus in load_imbalances(awkward_tables)
        if surplus
    ]
    for depot, load in collect_sorted_tuples(stops_df, "depot_id", "load_after"):
        assert (
            0
            <= load
            <= (TRUCK_CAPACITY if depot == CENTRAL_DEPOT else awkward.DEPOTS[depot][2])
        )


def test_partitioning_by_district_has_bounded_distance_overhead(spark):
    stations_df = make_df(
        spark, make_imbalanced_stations(1000, seed=8), IMBALANCE_SCHEMA
    )
    partitioned_metres, unpartitioned_metres = (
        plan_truck_tours(stations_df, district_stations=size)
        .agg(F.sum("metres"))
        .first()[0]
        for size in (200, 2000)
    )
    assert partitioned_metres < 1.15 * unpartitioned_metres


def test_tours_are_shorter_than_greedy_nearest_neighbour_baseline(spark):
    stations = make_imbalanced_stations(150, seed=4)
    depot = ("Aven", 0, 45.02, 45.02)
    unvisited, greedy_metres = set(stations), 0
    while unvisited:
        current, load, stops = depot, TRUCK_CAPACITY // 2, 0
        while stops < TOUR_STOPS:
            feasible = [
                station
                for station in unvisited
                if 0 <= load + station[4] <= TRUCK_CAPACITY
            ]
            if not feasible:
                break
            leg_metres, current = min(
                (metres(current, station), station) for station in feasible
            )
            greedy_metres, load, stops = (
                greedy_metres + leg_metres,
                load + current[4],
                stops + 1,
            )
            unvisited.remove(current)
        greedy_metres += metres(current, depot)

    depots_df = make_df(
        spark, [(1, "Aven", depot[2:], TRUCK_CAPACITY)], TRUCK_DEPOT_SCHEMA
    )
    stops = plan_truck_tours(
        make_df(spark, stations, IMBALANCE_SCHEMA), depots_df
    ).collect()
    assert sum(stop.metres * stop.trips for stop in stops) < 0.9 * greedy_metres
