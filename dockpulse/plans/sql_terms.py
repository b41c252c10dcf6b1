"""DuckDB CTEs and expressions shared by the plans' SQL queries."""

POLL_TIME = r"""
CASE WHEN regexp_full_match(collection_timestamp, '\d{8}_([01]\d|2[0-3])[0-5]\d[0-5]\d')
      AND collection_timestamp NOT LIKE '0000%'
     THEN try_strptime(collection_timestamp, '%Y%m%d_%H%M%S') END"""

VALID_POSITION = (
    "coalesce(abs(lat) <= 90 AND abs(lng) <= 180 AND (lat <> 0 OR lng <> 0), false)"
)

SNAPSHOTS_CTE = f"""
snapshots AS (
  SELECT * REPLACE (make_timestamp(epoch_us(landed_at)) AS landed_at), number AS stationcode,
         "position".lat AS lat, "position".lng AS lng, {POLL_TIME} AS ts
  FROM station_snapshots),
sightings AS (SELECT * FROM snapshots WHERE stationcode IS NOT NULL AND ts IS NOT NULL)"""

READINGS_CTE = f"""{SNAPSHOTS_CTE},
readings AS (
  SELECT contract, stationcode, ts,
         max(available_bikes) AS bikes, max(available_bike_stands) AS stands
  FROM sightings WHERE status = 'OPEN' AND available_bikes >= 0 AND available_bike_stands >= 0
  GROUP BY ALL),
hourly AS (
  SELECT contract, stationcode, date_trunc('hour', ts) AS hour_start, avg(bikes) AS bikes
  FROM readings GROUP BY ALL)"""

STATION_WINDOW = "WINDOW station AS (PARTITION BY contract, stationcode ORDER BY ts)"

POLL_RECORDS_CTE = """
polls AS (
  SELECT *, strftime(make_timestamp(epoch_us(polled_at)), '%Y%m%d_%H%M%S') AS stamp,
         CASE WHEN json_type(try_cast(body AS JSON)) = 'ARRAY'
              THEN json_extract(try_cast(body AS JSON), '$[*]') END AS items,
         CASE WHEN http_status IS NULL THEN 'no_response'
              WHEN http_status >= 400 THEN 'http_error'
              WHEN items IS NULL OR len([i FOR i IN items IF json_type(i) = 'OBJECT']) < len(items)
                   THEN 'bad_body'
              WHEN len(items) = 0 THEN 'empty'
              ELSE 'landed' END AS outcome
  FROM poll_payloads),
documents AS (SELECT contract, stamp, unnest(items) AS doc FROM polls WHERE outcome = 'landed')"""

LINE_RECORDS_CTE = r"""
documents AS (
  SELECT *, CASE WHEN json_type(try_cast(line AS JSON)) = 'OBJECT' THEN line::JSON END AS doc,
         doc ->> 'collection_timestamp' AS stamp, NOT regexp_matches(line, '\S') AS blank
  FROM lake_lines)"""


def _extract_integer(field: str) -> str:
    return (
        f"CASE WHEN json_type(doc, '$.{field}') IN ('BIGINT', 'UBIGINT') "
        f"THEN try_cast(doc ->> '$.{field}' AS BIGINT) END AS {field}"
    )


def _extract_coordinate(axis: str) -> str:
    return (
        f"CASE WHEN json_type(doc, '$.position.{axis}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
        f"THEN try_cast(doc ->> '$.position.{axis}' AS DOUBLE) END AS {axis}"
    )


RECORD_FIELDS = f"""
  contract, {_extract_integer("number")}, doc ->> 'contract_name' AS contract_name,
  doc ->> 'name' AS name, doc ->> 'address' AS address, {_extract_integer("bike_stands")},
  {_extract_integer("available_bike_stands")}, {_extract_integer("available_bikes")}, doc ->> 'status' AS status,
  {_extract_integer("last_update")}, stamp AS collection_timestamp, {_extract_coordinate("lat")}, {_extract_coordinate("lng")}"""


def _measure(column: str) -> str:
    return (
        rf"CASE WHEN regexp_full_match({column}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') "
        f"AND isfinite(try_cast({column} AS DOUBLE)) THEN try_cast({column} AS DOUBLE) END "
        f"AS {column}"
    )


STORED_WINDOWS_CTE = f"""
windows AS (
  SELECT make_timestamp(epoch_us(time_window.start)) AS window_start,
         make_timestamp(epoch_us(time_window."end")) AS window_end, stationcode, name,
         {_measure("avg_available_bikes")}, {_measure("avg_available_stands")},
         hour(window_start)::INTEGER AS hour, object_id
  FROM window_docs)"""

# Assigns each row to its two sliding windows. Requires a relation named `feed`.
IN_WINDOWS_CTE = """
in_windows AS (
  SELECT *, window_start + INTERVAL 10 MINUTE AS window_end
  FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(unnest([0, 5])) AS window_start
        FROM feed WHERE ts IS NOT NULL))"""

WINDOW_MEANS = """
  SELECT window_start, window_end, stationcode, name, avg(available_bikes) AS avg_available_bikes,
         avg(available_bike_stands) AS avg_available_stands
  FROM in_windows"""

IS_FINAL = "window_end <= (SELECT max(ts) - INTERVAL 10 MINUTE FROM feed)"
