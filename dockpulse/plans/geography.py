"""Geospatial queries for neighbouring stations and bike rebalancing."""

from pyspark.sql import DataFrame, SparkSession

from dockpulse.operators import nearest, neighbourhoods
from dockpulse.operators.readings import (
    compute_imbalances,
    get_latest_positions,
    get_readings,
)
from dockpulse.operators.tours import plan_truck_tours
from dockpulse.operators.transfers import plan_transfers
from dockpulse.plans import sql_terms as sql
from dockpulse.sources.tables import read_snapshots, read_table

# Brute-force pairwise station distances per contract, used to verify the grid-based search.
_DISTANCES_CTE = f"""{sql.READINGS_CTE},
positions AS (
  SELECT contract, stationcode, lat, lng FROM snapshots
  WHERE stationcode IS NOT NULL AND {sql.VALID_POSITION}
  QUALIFY row_number() OVER (
    PARTITION BY contract, stationcode ORDER BY landed_at DESC, lat DESC, lng DESC) = 1),
distances AS (
  SELECT contract, a.stationcode, b.stationcode AS neighbour,
         2 * 6371000 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ** 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ** 2)))
           AS metres
  FROM positions a JOIN positions b USING (contract) WHERE a.stationcode <> b.stationcode)"""


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each station."""
    return nearest.find_nearest_stations(
        get_latest_positions(read_snapshots(spark, data_dir))
    )


NEAREST_STATIONS_SQL = f"""
WITH {_DISTANCES_CTE}
SELECT contract, stationcode, (row_number() OVER (
         PARTITION BY contract, stationcode ORDER BY round(metres, 3), neighbour))::INTEGER AS rank,
       neighbour, metres
FROM distances QUALIFY rank <= 5"""


def empty_station_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each empty-station reading, find the nearest station with a bike within 500 metres."""
    return neighbourhoods.empty_station_alternatives(
        *_load_readings_and_positions(spark, data_dir)
    )


ALTERNATIVES_SQL = f"""
WITH {_DISTANCES_CTE},
empties AS (
  SELECT contract, stationcode, ts
  FROM readings SEMI JOIN positions USING (contract, stationcode) WHERE bikes = 0),
asked AS (FROM empties JOIN distances USING (contract, stationcode) WHERE metres <= 500),
best AS (
  SELECT a.contract, a.stationcode, a.ts, neighbour AS alternative, metres,
         r.bikes AS alternative_bikes
  FROM asked a ASOF JOIN readings r
    ON r.contract = a.contract AND r.stationcode = a.neighbour AND r.ts <= a.ts
  WHERE r.bikes > 0 AND r.ts >= a.ts - INTERVAL 30 MINUTE
  QUALIFY row_number() OVER (
    PARTITION BY a.contract, a.stationcode, a.ts ORDER BY round(metres, 3), neighbour) = 1)
FROM empties LEFT JOIN best USING (contract, stationcode, ts)"""


def neighbour_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate hourly bike availability between stations within 500 metres of each other."""
    return neighbourhoods.neighbour_correlation(
        *_load_readings_and_positions(spark, data_dir)
    )


NEIGHBOUR_CORRELATION_SQL = f"""
WITH {_DISTANCES_CTE}
SELECT d.contract, d.stationcode AS station_a, d.neighbour AS station_b, count(*) AS common_hours,
       CASE WHEN min(a.bikes) < max(a.bikes) AND min(b.bikes) < max(b.bikes)
            THEN corr(a.bikes, b.bikes) END AS correlation
FROM distances d
JOIN hourly a ON a.contract = d.contract AND a.stationcode = d.stationcode
JOIN hourly b
  ON b.contract = d.contract AND b.stationcode = d.neighbour AND b.hour_start = a.hour_start
WHERE metres <= 500 AND d.stationcode < d.neighbour
GROUP BY ALL HAVING count(*) >= 24"""


def walkable_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into connected components, linking those at most 300 metres apart."""
    return neighbourhoods.walkable_zones(
        get_latest_positions(read_snapshots(spark, data_dir))
    )


WALKABLE_ZONES_SQL = f"""
WITH RECURSIVE {_DISTANCES_CTE},
walks AS (FROM distances WHERE metres <= 300),
reached AS (
  SELECT contract, stationcode AS origin, stationcode FROM positions
  UNION
  SELECT contract, origin, neighbour FROM reached JOIN walks USING (contract, stationcode))
SELECT contract, origin AS stationcode, min(r.stationcode) AS zone_id, count(*) AS zone_size,
       (SELECT count(*) FROM walks w WHERE w.contract = r.contract AND w.stationcode = r.origin)
         AS links
FROM reached r GROUP BY contract, origin"""


def shortage_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster bike shortages across neighbouring stations and consecutive hours."""
    return neighbourhoods.shortage_areas(*_load_readings_and_positions(spark, data_dir))


SHORTAGE_AREAS_SQL = f"""
WITH RECURSIVE {_DISTANCES_CTE},
short AS (
  SELECT *, row_number() OVER (ORDER BY contract, hour_start, stationcode) AS node
  FROM (SELECT DISTINCT contract, stationcode, date_trunc('hour', ts) AS hour_start
        FROM readings SEMI JOIN positions USING (contract, stationcode) WHERE bikes = 0)),
touches AS (
  SELECT a.node, b.node AS other FROM short a JOIN short b USING (contract, stationcode)
  WHERE abs(date_diff('hour', a.hour_start, b.hour_start)) = 1
  UNION ALL
  SELECT a.node, b.node FROM short a JOIN distances d USING (contract, stationcode)
  JOIN short b
    ON b.contract = a.contract AND b.stationcode = d.neighbour AND b.hour_start = a.hour_start
  WHERE metres <= 500),
reached AS (
  SELECT node AS origin, node FROM short
  WHERE node NOT IN (SELECT node FROM touches WHERE other < node)
  UNION
  SELECT origin, other FROM reached JOIN touches USING (node) WHERE other > origin),
areas AS (SELECT node, min(origin) AS area FROM reached GROUP BY node)
SELECT contract, min(hour_start) AS first_hour, arg_min(stationcode, node) AS first_station,
       max(hour_start) AS last_hour, count(DISTINCT stationcode) AS stations,
       count(*) AS station_hours
FROM short JOIN areas USING (node) GROUP BY contract, area"""


def rebalancing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan transfers of up to 1 km from surplus to deficit stations, nearest first."""
    return plan_transfers(
        compute_imbalances(*_load_readings_and_positions(spark, data_dir))
    )


# Covers only the transfer planner's input. Matching is sequential, so plain SQL cannot express it.
IMBALANCES_SQL = f"""
WITH {_DISTANCES_CTE}
SELECT contract, stationcode, lat, lng, arg_max(bikes - (bikes + stands) // 2, ts) AS surplus
FROM readings JOIN positions USING (contract, stationcode) GROUP BY ALL"""


def rebalancing_truck_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan truck tours that rebalance every station to half full, with one row per stop."""
    return plan_truck_tours(
        compute_imbalances(*_load_readings_and_positions(spark, data_dir))
    )


def depot_truck_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan rebalancing tours from each station's nearest depot, using that depot's trucks."""
    imbalances = compute_imbalances(*_load_readings_and_positions(spark, data_dir))
    return plan_truck_tours(imbalances, read_table(spark, data_dir, "truck_depots"))


def _load_readings_and_positions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    snapshots = read_snapshots(spark, data_dir)
    return get_readings(snapshots), get_latest_positions(snapshots)
