"""Plan truck tours that rebalance every station to half capacity."""

from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    atan2,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    degrees,
    hypot,
    inline,
    lag,
    lead,
    least,
    lit,
    median,
    percentile_approx,
    signum,
    struct,
    transform,
    when,
)

from dockpulse.functions.geo import (
    to_cartesian,
    great_circle_metres,
    hilbert_index,
    is_valid_position,
    to_millimetres,
)
from dockpulse.operators.numbering import with_row_number
from dockpulse.session import pickle_module_by_value
from dockpulse.sources.scratch import materialize

TRUCK_CAPACITY = 30
TOUR_STOPS = 25
DISTRICT_STATIONS = 200

# ID of the fallback depot for contracts that have none.
CENTRAL_DEPOT = -1

_DEPOT_KEY = ("contract", "depot_id")
_PAIR_BATCH_SIZE = 128


def plan_truck_tours(
    imbalances: DataFrame,
    depots: DataFrame | None = None,
    *,
    truck_capacity: int = TRUCK_CAPACITY,
    max_stops: int = TOUR_STOPS,
    district_stations: int = DISTRICT_STATIONS,
) -> DataFrame:
    """Plan tours from depots that resolve every station's surplus or deficit.

    ``depots`` has ``depot_id``, ``contract``, ``position`` and ``truck_capacity``. Each station is
    assigned to its contract's nearest valid depot. A contract without one gets a fallback depot at
    the centre of its stations, which uses the ``truck_capacity`` argument. Trucks may leave and
    return with bikes on board.

    A depot's stations are partitioned along a Hilbert curve into districts of bounded size, which
    are planned in parallel. A second pass shifts the boundaries by half a district, assigns each
    tour to the district with most of its stops, and replans, so that tours can cross the original
    boundaries where that is shorter.

    Returns one row per stop. ``bikes_loaded`` is negative for drop-offs, ``load_after`` is the
    truck's load after the stop, and ``metres`` is the great-circle distance to the stop, plus the
    return leg at the last stop. Full truckloads become one-stop tours repeated ``trips`` times.
    """
    pickle_module_by_value(__name__)
    lat, lng = col("lat"), col("lng")
    assigned = _with_depot(materialize(imbalances), depots, truck_capacity)
    indexed = assigned.withColumn("curve", hilbert_index(lat, lng))
    stations = with_row_number(
        indexed, "place", ["curve", "stationcode"], within=_DEPOT_KEY
    )

    depot_xyz = to_cartesian(col("depot_lat"), col("depot_lng"))
    offsets = {
        axis: value - depot_xyz[axis] for axis, value in to_cartesian(lat, lng).items()
    }
    visits = _split_into_visits(stations).withColumns(
        {**offsets, "tour": lit(0), "stop": lit(1)}
    )

    def improve_district(district_visits: pd.DataFrame) -> pd.DataFrame:
        return _improve_tours(district_visits, max_stops)

    def plan_by_district(stops: DataFrame, district: Column) -> DataFrame:
        district_stops = stops.withColumns(
            {"former_district": col("district"), "district": district}
        )
        return district_stops.groupBy(*_DEPOT_KEY, "district").applyInPandas(
            improve_district, district_stops.schema
        )

    visits = visits.withColumn("district", ceil(col("place") / district_stations))
    median_rank = median("place").over(
        Window.partitionBy(*_DEPOT_KEY, "district", "tour")
    )
    initial_tours = plan_by_district(visits, col("district"))
    return _build_itinerary(
        plan_by_district(initial_tours, ceil(median_rank / district_stations + 0.5))
    )


def _with_depot(
    stations: DataFrame, depots: DataFrame | None, truck_capacity: int
) -> DataFrame:
    """Add the nearest depot's ``depot_id``, ``depot_lat``, ``depot_lng`` and ``truck_bikes``."""

    def build_depot_struct(*values: Column) -> Column:
        names = "depot_id", "depot_lat", "depot_lng", "truck_bikes"
        return struct(*(value.alias(name) for name, value in zip(names, values)))

    # Use the median position because it is robust to a few stations with bad coordinates.
    lat, lng = col("lat"), col("lng")
    x, y, z = (percentile_approx(axis, 0.5) for axis in to_cartesian(lat, lng).values())
    centre = degrees(atan2(z, hypot(x, y))), degrees(atan2(y, x))
    central_depot = build_depot_struct(
        lit(CENTRAL_DEPOT).cast("bigint"), *centre, lit(truck_capacity)
    )
    candidates = stations.groupBy("contract").agg(array(central_depot).alias("depots"))
    if depots is not None:
        valid_depots = depots.where(
            is_valid_position(col("position")) & (col("truck_capacity") > 0)
        )
        fields = map(
            col, ("depot_id", "position.lat", "position.lng", "truck_capacity")
        )
        contract_depots = valid_depots.groupBy("contract").agg(
            collect_list(build_depot_struct(*fields)).alias("real")
        )
        candidates = candidates.join(contract_depots, "contract", "left")
        candidates = candidates.select(
            "contract", coalesce("real", "depots").alias("depots")
        )

    def key_by_distance(depot: Column) -> Column:
        metres = great_circle_metres(lat, lng, depot["depot_lat"], depot["depot_lng"])
        return struct(to_millimetres(metres), depot.alias("depot"))

    nearest_depot = array_min(transform("depots", key_by_distance))["depot"]
    assigned = stations.join(materialize(candidates), "contract").withColumn(
        "depot", nearest_depot
    )
    return assigned.select(*stations.columns, "depot.*")


def _split_into_visits(stations: DataFrame) -> DataFrame:
    """Split each imbalance into one visit within truck capacity plus any extra full truckloads."""
    imbalance = F.abs("surplus")
    sign = signum("surplus").cast("bigint")
    capacity = col("truck_bikes")
    full_loads = call_function("div", imbalance - 1, capacity)
    visits = array(
        struct(sign * (imbalance - full_loads * capacity), lit(1).cast("bigint")),
        struct(sign * capacity, full_loads),
    )
    return stations.select("*", inline(visits).alias("bikes_loaded", "trips")).where(
        "trips > 0"
    )


def _improve_tours(visits: pd.DataFrame, max_stops: int) -> pd.DataFrame:
    """Merge a district's existing tours or replan from scratch, whichever is shorter."""
    sort_columns = [
        "former_district",
        "tour",
        "stop",
        "stationcode",
        "bikes_loaded",
        "trips",
    ]
    visits = visits.sort_values(sort_columns, ignore_index=True)
    points = visits[["x", "y", "z"]].to_numpy()

    def total_distance(tours: list[list[int]]) -> float:
        legs_by_tour = (
            np.diff(points[tour], axis=0, prepend=0, append=0) for tour in tours
        )
        return sum(np.linalg.norm(legs, axis=1).sum() for legs in legs_by_tour)

    current_tours = np.split(
        np.arange(len(visits)), np.flatnonzero(visits["stop"] == 1)[1:]
    )
    initial_solutions = [[tour.tolist() for tour in current_tours]]
    if len(current_tours) < len(visits):
        initial_solutions.append([[visit] for visit in range(len(visits))])
    best_tours = min(
        (
            _merge_tours_by_savings(tours, visits, max_stops)
            for tours in initial_solutions
        ),
        key=total_distance,
    )
    return visits.iloc[np.concatenate(best_tours)].assign(
        tour=np.repeat(np.arange(len(best_tours)) + 1, list(map(len, best_tours))),
        stop=np.concatenate([np.arange(len(tour)) + 1 for tour in best_tours]),
    )


def _merge_tours_by_savings(
    tours: list[list[int]], visits: pd.DataFrame, max_stops: int
) -> list[list[int]]:
    """Merge tours end to end, largest saving first (Clarke-Wright savings algorithm)."""
    loads = visits["bikes_loaded"].tolist()
    truck_capacity = visits["truck_bikes"].iloc[0]

    def is_feasible(tour: list[int]) -> bool:
        cumulative_loads = [0, *accumulate(loads[visit] for visit in tour)]
        return (
            len(tour) <= max_stops
            and max(cumulative_loads) - min(cumulative_loads) <= truck_capacity
        )

    tour_by_endpoint = {
        endpoint: tour for tour in tours for endpoint in (tour[0], tour[-1])
    }
    is_mergeable = np.isin(visits.index, list(tour_by_endpoint)) & (
        visits["trips"].to_numpy() == 1
    )
    pairs = _rank_pairs_by_savings(visits[["x", "y", "z"]].to_numpy())
    merged = True
    while merged:
        pairs = pairs[is_mergeable[pairs].all(axis=1)]
        merged = False
        for batch in np.split(
            pairs, range(_PAIR_BATCH_SIZE, len(pairs), _PAIR_BATCH_SIZE)
        ):
            for a, b in batch[is_mergeable[batch].all(axis=1)].tolist():
                head = tour_by_endpoint.get(a)
                tail = tour_by_endpoint.get(b)
                if not head or not tail or head is tail:
                    continue
                tour = (
                    head[:: 1 if head[-1] == a else -1]
                    + tail[:: 1 if tail[0] == b else -1]
                )
                if is_feasible(tour):
                    del tour_by_endpoint[a], tour_by_endpoint[b]
                    tour_by_endpoint[tour[0]] = tour_by_endpoint[tour[-1]] = tour
                    is_mergeable[tour[1:-1]], merged = False, True
    return [
        tour
        for endpoint, tour in sorted(tour_by_endpoint.items())
        if endpoint == tour[0]
    ]


def _rank_pairs_by_savings(points: np.ndarray) -> np.ndarray:
    """Return all visit pairs in descending order of distance saved by bypassing the depot."""
    a, b = np.triu_indices(len(points), 1)
    depot_distances = np.linalg.norm(points, axis=1)
    savings = (
        depot_distances[a]
        + depot_distances[b]
        - np.linalg.norm(points[a] - points[b], axis=1)
    )
    return np.column_stack([a, b])[np.argsort(-savings, kind="stable")]


def _build_itinerary(stops: DataFrame) -> DataFrame:
    """Add truck loads and leg distances. Each tour starts with the minimum feasible load."""
    tour_window = Window.partitionBy(*_DEPOT_KEY, "district", "tour")
    ordered_window = tour_window.orderBy("stop")
    position = (col("lat"), col("lng"))
    depot = (col("depot_lat"), col("depot_lng"))
    previous_position = [
        coalesce(lag(coord).over(ordered_window), default)
        for coord, default in zip(position, depot)
    ]
    return_metres = when(
        lead("stop").over(ordered_window).isNull(),
        great_circle_metres(*position, *depot),
    )
    legs = stops.withColumns(
        {
            "gained": F.sum("bikes_loaded").over(ordered_window),
            "metres": great_circle_metres(*previous_position, *position)
            + coalesce(return_metres, lit(0.0)),
        }
    )
    load_after = col("gained") - least(F.min("gained").over(tour_window), lit(0))
    return legs.select(
        *_DEPOT_KEY,
        "district",
        "tour",
        "stop",
        "stationcode",
        "bikes_loaded",
        load_after.alias("load_after"),
        "trips",
        "metres",
    )
