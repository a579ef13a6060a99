"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each constant computes one job's result directly from the landing tables,
registered as views under their names (``trip_csv_rows``,
``trip_csv_legacy``, ``feed_files``, ``weather_stations``,
``weather_daily``). They are written independently of the Spark code and
serve as its executable specification: the test suite runs both and
compares. Shared steps are common table expressions composed below.
"""

from __future__ import annotations

# --- shared steps ------------------------------------------------------------------------

_TIME_FORMATS = "['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M']"


def _num(x: str) -> str:
    return f"(CASE WHEN isfinite(try_cast({x} AS DOUBLE)) THEN try_cast({x} AS DOUBLE) END)"


def _render(ts: str) -> str:
    return (
        f"(strftime({ts}, '%Y-%m-%d %H:%M:%S') || CASE WHEN epoch_us({ts}) % 1000000 = 0 THEN '' "
        f"ELSE '.' || lpad(CAST(epoch_us({ts}) % 1000000 AS VARCHAR), 6, '0') END || '+00:00')"
    )


TRIP_ROWS_CTES = f"""
trip_src AS (
  SELECT started_at AS t0, ended_at AS t1, start_station_id AS ssid, start_station_name AS ssn,
         end_station_id AS esid, end_station_name AS esn, start_lat AS a, start_lng AS b, end_lat AS c,
         end_lng AS d, member_casual AS mc, rideable_type AS rt, source_file
  FROM trip_csv_rows
  UNION ALL
  SELECT starttime, stoptime, start_station_id, start_station_name, end_station_id, end_station_name,
         start_station_latitude, start_station_longitude, end_station_latitude, end_station_longitude,
         usertype, bikeid, source_file
  FROM trip_csv_legacy
),
trip_typed AS (
  SELECT try_strptime(t0, {_TIME_FORMATS}) AS started_at, try_strptime(t1, {_TIME_FORMATS}) AS ended_at,
         ssid AS start_station_id, ssn AS start_station_name, esid AS end_station_id, esn AS end_station_name,
         {_num('a')} AS start_lat, {_num('b')} AS start_lng, {_num('c')} AS end_lat, {_num('d')} AS end_lng,
         CASE lower(mc) WHEN 'subscriber' THEN 'member' WHEN 'customer' THEN 'casual' ELSE lower(mc) END AS member_casual,
         rt AS rideable_type, source_file,
         t0 AS raw_t0, t1 AS raw_t1, a AS raw_a, b AS raw_b, c AS raw_c, d AS raw_d
  FROM trip_src
),
trip_rows AS (
  SELECT md5(concat_ws('|', coalesce({_render('started_at')}, ''), coalesce({_render('ended_at')}, ''),
             coalesce(start_station_id, ''), coalesce(end_station_id, ''), coalesce(member_casual, ''),
             coalesce(rideable_type, ''))) AS trip_id,
         started_at, ended_at, start_station_id, start_station_name, end_station_id, end_station_name,
         start_lat, start_lng, end_lat, end_lng, member_casual, rideable_type,
         CAST(coalesce(trunc(epoch(ended_at - started_at)), 0) AS INTEGER) AS duration_seconds, source_file,
         raw_t0, raw_t1, raw_a, raw_b, raw_c, raw_d
  FROM trip_typed
),
raw_trips AS (
  SELECT trip_id, started_at, ended_at, start_station_id, start_station_name, end_station_id, end_station_name,
         start_lat, start_lng, end_lat, end_lng, member_casual, rideable_type, duration_seconds, last_file AS source_file
  FROM (
    SELECT *, max(source_file) OVER (PARTITION BY trip_id) AS last_file,
           row_number() OVER (PARTITION BY trip_id ORDER BY source_file, started_at NULLS FIRST,
             ended_at NULLS FIRST, start_station_id NULLS FIRST, start_station_name NULLS FIRST,
             end_station_id NULLS FIRST, end_station_name NULLS FIRST, start_lat NULLS FIRST,
             start_lng NULLS FIRST, end_lat NULLS FIRST, end_lng NULLS FIRST, member_casual NULLS FIRST,
             rideable_type NULLS FIRST, duration_seconds NULLS FIRST) AS rn
    FROM trip_rows
  ) WHERE rn = 1
)"""

FEED_CTES = """
files AS (
  SELECT path, landed_at, doc,
         string_split(path, '/')[-2] AS snapshot,
         regexp_replace(string_split(path, '/')[-1], '\\.json$', '') AS feed,
         strptime(string_split(path, '/')[-2], '%Y%m%dT%H%M%SZ') AS poll_time,
         json_valid(doc) AS parses
  FROM feed_files
),
described AS (
  SELECT *,
         CASE WHEN parses THEN timezone('UTC', to_timestamp(floor(try_cast(json_extract_string(doc, '$.last_updated') AS DOUBLE)))) END AS lu
  FROM files
),
all_log AS (
  SELECT feed, snapshot, coalesce(lu, poll_time) AS ts, doc, poll_time
  FROM described
  WHERE parses AND feed IN ('station_information', 'station_status', 'system_regions')
),
info_el AS (
  SELECT snapshot, ts, poll_time, unnest(generate_series(1, len(els))) AS pos, unnest(els) AS e
  FROM (SELECT snapshot, ts, poll_time, CAST(json_extract(doc, '$.data.stations') AS JSON[]) AS els
        FROM all_log WHERE feed = 'station_information')
),
status_el AS (
  SELECT snapshot, ts, poll_time, unnest(generate_series(1, len(els))) AS pos, unnest(els) AS e
  FROM (SELECT snapshot, ts, poll_time, CAST(json_extract(doc, '$.data.stations') AS JSON[]) AS els
        FROM all_log WHERE feed = 'station_status')
),
region_el AS (
  SELECT snapshot, ts, poll_time, unnest(generate_series(1, len(els))) AS pos, unnest(els) AS e
  FROM (SELECT snapshot, ts, poll_time, CAST(json_extract(doc, '$.data.regions') AS JSON[]) AS els
        FROM all_log WHERE feed = 'system_regions')
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


# --- trip loading ------------------------------------------------------------------------------

NORMALISE_TRIP_ROWS = _with(TRIP_ROWS_CTES) + """
SELECT trip_id, started_at, ended_at, start_station_id, start_station_name, end_station_id, end_station_name,
       start_lat, start_lng, end_lat, end_lng, member_casual, rideable_type, duration_seconds, source_file
FROM trip_rows"""

LOAD_RAW_TRIPS = _with(TRIP_ROWS_CTES) + "\nSELECT * FROM raw_trips"

TRIP_LOAD_COUNTS = """
SELECT source_file, count(*) AS rows_read
FROM (SELECT source_file FROM trip_csv_rows UNION ALL SELECT source_file FROM trip_csv_legacy)
GROUP BY source_file"""

STG_TRIPS = _with(TRIP_ROWS_CTES) + """
SELECT trip_id, rideable_type, started_at, ended_at, start_station_name, start_station_id, end_station_name,
       end_station_id, start_lat, start_lng, end_lat, end_lng, member_casual
FROM raw_trips WHERE CAST(started_at AS DATE) < DATE '2024-01-03'"""

DUPLICATE_TRIP_REPORT = _with(TRIP_ROWS_CTES) + """
SELECT trip_id, count(*) AS copies, count(DISTINCT source_file) AS files, min(source_file) AS first_file,
       max(source_file) AS last_file,
       count(DISTINCT (started_at, ended_at, start_station_id, start_station_name, end_station_id,
                       end_station_name, start_lat, start_lng, end_lat, end_lng, member_casual, rideable_type,
                       duration_seconds)) > 1 AS conflicting
FROM trip_rows GROUP BY trip_id HAVING count(*) > 1"""

VALIDATE_TRIP_ROWS = _with(TRIP_ROWS_CTES) + """
SELECT source_file, trip_id, reason FROM (
  SELECT source_file, trip_id, 'bad_time' AS reason FROM trip_rows
   WHERE (raw_t0 IS NOT NULL AND started_at IS NULL) OR (raw_t1 IS NOT NULL AND ended_at IS NULL)
  UNION ALL
  SELECT source_file, trip_id, 'missing_time' FROM trip_rows WHERE raw_t0 IS NULL OR raw_t1 IS NULL
  UNION ALL
  SELECT source_file, trip_id, 'bad_coordinate' FROM trip_rows
   WHERE (raw_a IS NOT NULL AND start_lat IS NULL) OR (raw_b IS NOT NULL AND start_lng IS NULL)
      OR (raw_c IS NOT NULL AND end_lat IS NULL) OR (raw_d IS NOT NULL AND end_lng IS NULL)
  UNION ALL
  SELECT source_file, trip_id, 'ends_before_start' FROM trip_rows WHERE ended_at < started_at
)"""

# --- trip reports -----------------------------------------------------------------------------------

HOURLY_STATION_FLOWS = _with(TRIP_ROWS_CTES) + """
SELECT station_id, hour, sum(d) AS departures, sum(a) AS arrivals, sum(a) - sum(d) AS net FROM (
  SELECT upper(trim(start_station_id, ' ')) AS station_id, date_trunc('hour', started_at) AS hour, 1 AS d, 0 AS a
  FROM raw_trips WHERE start_station_id IS NOT NULL AND started_at IS NOT NULL
  UNION ALL
  SELECT upper(trim(end_station_id, ' ')), date_trunc('hour', ended_at), 0, 1
  FROM raw_trips WHERE end_station_id IS NOT NULL AND ended_at IS NOT NULL
) GROUP BY station_id, hour"""

ORIGIN_DESTINATION_COUNTS = _with(TRIP_ROWS_CTES) + """
SELECT upper(trim(start_station_id, ' ')) AS start_station_id, upper(trim(end_station_id, ' ')) AS end_station_id,
       count(*) AS trips, avg(epoch(ended_at - started_at) / 60) AS avg_minutes
FROM raw_trips WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
GROUP BY 1, 2"""

TOP_ROUTES_PER_DAY = _with(TRIP_ROWS_CTES) + """
SELECT trip_date, CAST(rnk AS INTEGER) AS rank, start_station_id, end_station_id, trips FROM (
  SELECT *, row_number() OVER (PARTITION BY trip_date ORDER BY trips DESC, start_station_id, end_station_id) AS rnk
  FROM (
    SELECT CAST(started_at AS DATE) AS trip_date, upper(trim(start_station_id, ' ')) AS start_station_id,
           upper(trim(end_station_id, ' ')) AS end_station_id, count(*) AS trips
    FROM raw_trips WHERE started_at IS NOT NULL AND start_station_id IS NOT NULL AND end_station_id IS NOT NULL
    GROUP BY 1, 2, 3))
WHERE rnk <= 10"""

DURATION_PERCENTILES_BY_STATION = _with(TRIP_ROWS_CTES) + """
, v AS (
  SELECT upper(trim(start_station_id, ' ')) AS station_id, epoch(ended_at - started_at) / 60 AS minutes
  FROM raw_trips WHERE start_station_id IS NOT NULL AND started_at IS NOT NULL AND ended_at IS NOT NULL
), r AS (
  SELECT station_id, minutes, row_number() OVER (PARTITION BY station_id ORDER BY minutes) AS i,
         count(*) OVER (PARTITION BY station_id) AS n
  FROM v
)
SELECT station_id, max(n) AS trips,
       max(CASE WHEN i = (n + 1) // 2 THEN minutes END) AS p50_minutes,
       max(CASE WHEN i = (9 * n + 9) // 10 THEN minutes END) AS p90_minutes
FROM r GROUP BY station_id"""

RIDER_MIX_BY_HOUR = _with(TRIP_ROWS_CTES) + """
SELECT hour_of_day, member_casual, trips, trips / sum(trips) OVER (PARTITION BY hour_of_day) AS share FROM (
  SELECT CAST(hour(started_at) AS INTEGER) AS hour_of_day, member_casual, count(*) AS trips
  FROM raw_trips WHERE started_at IS NOT NULL GROUP BY 1, 2)"""

TRIP_DISTANCE_STATS = _with(TRIP_ROWS_CTES) + """
, r AS (
  SELECT rideable_type,
         2 * 6371.0 * asin(sqrt(least(1.0, greatest(0.0,
            pow(sin(radians(end_lat - start_lat) / 2), 2)
            + cos(radians(start_lat)) * cos(radians(end_lat)) * pow(sin(radians(end_lng - start_lng) / 2), 2))))) AS km,
         epoch(ended_at - started_at) / 3600 AS hours
  FROM raw_trips
  WHERE start_lat IS NOT NULL AND start_lng IS NOT NULL AND end_lat IS NOT NULL AND end_lng IS NOT NULL
    AND start_lat <> 0 AND start_lng <> 0 AND end_lat <> 0 AND end_lng <> 0
    AND started_at IS NOT NULL AND ended_at IS NOT NULL AND ended_at > started_at
)
SELECT rideable_type, count(*) AS trips, avg(km) AS avg_km, avg(km / hours) AS avg_kmh,
       count(*) FILTER (WHERE km = 0) AS round_trips
FROM r GROUP BY rideable_type"""

# --- feed files -----------------------------------------------------------------------------------------

SNAPSHOT_TIMES = _with(FEED_CTES) + """
SELECT path, snapshot, feed, poll_time, coalesce(lu, poll_time) AS ts,
       CASE WHEN lu IS NOT NULL THEN 'last_updated' ELSE 'poll_time' END AS ts_source, parses
FROM described"""

LOAD_ALL_SNAPSHOTS = _with(FEED_CTES) + "\nSELECT feed, snapshot, ts, doc FROM all_log"

LATEST_SNAPSHOT_DIR = _with(FEED_CTES) + """
SELECT snapshot, feed, timezone('UTC', landed_at) AS landed_at FROM files WHERE snapshot = (SELECT max(snapshot) FROM files)"""

SNAPSHOT_COMPLETENESS = _with(FEED_CTES) + """
SELECT snapshot, count(*) AS files,
       coalesce((SELECT string_agg(f, ',' ORDER BY f) FROM unnest(['station_information', 'station_status',
                 'system_information', 'system_regions']) t(f) WHERE NOT list_contains(list(feed), f)), '') AS missing,
       count(*) FILTER (WHERE NOT parses) AS unparsable,
       count(*) FILTER (WHERE timezone('UTC', landed_at) > poll_time + INTERVAL 1 HOUR) AS late_files
FROM files GROUP BY snapshot"""

STATION_AVAILABILITY_TIMELINE = _with(FEED_CTES) + """
, t AS (
  SELECT snapshot, poll_time, json_extract_string(e, '$.station_id') AS station_id,
         try_cast(nullif(json_extract_string(e, '$.num_bikes_available'), '') AS INTEGER) AS bikes,
         try_cast(nullif(json_extract_string(e, '$.num_ebikes_available'), '') AS INTEGER) AS ebikes,
         try_cast(nullif(json_extract_string(e, '$.num_docks_available'), '') AS INTEGER) AS docks,
         CASE lower(trim(json_extract_string(e, '$.is_renting'))) WHEN 'true' THEN true WHEN '1' THEN true
              WHEN 'false' THEN false WHEN '0' THEN false END AS is_renting
  FROM status_el
)
SELECT snapshot, poll_time, station_id, bikes, ebikes, docks, is_renting,
       CASE WHEN bikes + docks > 0 THEN bikes / (bikes + docks) END AS fill_ratio
FROM t WHERE station_id IS NOT NULL"""

STATION_RENTAL_METHODS = _with(FEED_CTES) + """
SELECT snapshot, station_id, short_name, CAST(p AS INTEGER) AS pos, method FROM (
  SELECT snapshot, json_extract_string(e, '$.station_id') AS station_id,
         nullif(json_extract_string(e, '$.short_name'), '') AS short_name,
         unnest(generate_series(1, len(m))) AS p, unnest(m) AS method
  FROM (SELECT snapshot, e, CAST(json_extract(e, '$.rental_methods') AS VARCHAR[]) AS m FROM info_el)
  WHERE json_extract_string(e, '$.station_id') IS NOT NULL
)"""

STATION_REGION_CHANGES = _with(FEED_CTES) + """
, f AS (
  SELECT station_id, snapshot, region FROM (
    SELECT json_extract_string(e, '$.station_id') AS station_id, snapshot,
           nullif(json_extract_string(e, '$.region_id'), '') AS region,
           row_number() OVER (PARTITION BY json_extract_string(e, '$.station_id'), snapshot ORDER BY pos) AS rn
    FROM info_el WHERE json_extract_string(e, '$.station_id') IS NOT NULL)
  WHERE rn = 1
), l AS (
  SELECT *, lag(region) OVER (PARTITION BY station_id ORDER BY snapshot) AS from_region,
         row_number() OVER (PARTITION BY station_id ORDER BY snapshot) AS k
  FROM f
)
SELECT station_id, snapshot, from_region, region AS to_region FROM l
WHERE k > 1 AND region IS DISTINCT FROM from_region"""

SAT_REGION_HISTORY_PER_KEY = _with(FEED_CTES) + """
, r AS (
  SELECT snapshot, pos, ts, md5(upper(trim(json_extract_string(e, '$.region_id'), ' '))) AS h_region_hashkey,
         json_extract_string(e, '$.name') AS region_name,
         md5(coalesce(json_extract_string(e, '$.name'), '')) AS hash_diff
  FROM region_el WHERE json_extract_string(e, '$.region_id') IS NOT NULL
), l AS (
  SELECT *, lag(hash_diff) OVER (PARTITION BY h_region_hashkey ORDER BY snapshot, pos) AS prev,
         row_number() OVER (PARTITION BY h_region_hashkey ORDER BY snapshot, pos) AS k
  FROM r
)
SELECT h_region_hashkey, region_name, ts AS load_dts, 'stg_system_regions' AS record_source, hash_diff
FROM l WHERE k = 1 OR hash_diff <> prev"""

# --- weather --------------------------------------------------------------------------------------------

UPSERT_WEATHER_DAILY = """
SELECT weather_station_id, time, tavg, tmin, tmax, prcp, snow, wdir, wspd, wpgt, pres, tsun,
       timezone('UTC', fetched_at) AS fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY weather_station_id, time ORDER BY fetched_at DESC) AS rn
  FROM weather_daily)
WHERE rn = 1"""

_CITY_STATION = """
city_station AS (
  SELECT weather_station_id FROM (
    SELECT weather_station_id,
           2 * 6371.0 * asin(sqrt(least(1.0, greatest(0.0,
              pow(sin(radians(latitude - 40.7128) / 2), 2)
              + cos(radians(40.7128)) * cos(radians(latitude)) * pow(sin(radians(longitude - (-74.0060)) / 2), 2))))) AS d
    FROM weather_stations WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
  ORDER BY d, weather_station_id LIMIT 1
),
city_weather AS (
  SELECT weather_station_id, time AS date_key, tavg AS tavg_c, tmin, tmax, prcp AS prcp_mm, snow, wdir,
         wspd AS wind_kph, wpgt, pres, tsun FROM (
    SELECT w.*, row_number() OVER (PARTITION BY w.weather_station_id, w.time ORDER BY w.fetched_at DESC) AS rn
    FROM weather_daily w JOIN city_station c USING (weather_station_id)
    WHERE w.time BETWEEN DATE '2024-01-01' AND DATE '2024-12-31')
  WHERE rn = 1
)"""

WEATHER_EXTRACT = _with(_CITY_STATION) + "\nSELECT * FROM city_weather"

TRIPS_WITH_WEATHER = _with(TRIP_ROWS_CTES, _CITY_STATION) + """
SELECT d.trip_date, d.trips, d.avg_minutes, w.tavg_c, w.prcp_mm, w.wind_kph FROM (
  SELECT CAST(started_at AS DATE) AS trip_date, count(*) AS trips, avg(epoch(ended_at - started_at) / 60) AS avg_minutes
  FROM raw_trips WHERE started_at IS NOT NULL GROUP BY 1) d
LEFT JOIN city_weather w ON w.date_key = d.trip_date"""

ALL = {
    "normalise_trip_rows": NORMALISE_TRIP_ROWS,
    "load_raw_trips": LOAD_RAW_TRIPS,
    "trip_load_counts": TRIP_LOAD_COUNTS,
    "stg_trips": STG_TRIPS,
    "duplicate_trip_report": DUPLICATE_TRIP_REPORT,
    "validate_trip_rows": VALIDATE_TRIP_ROWS,
    "hourly_station_flows": HOURLY_STATION_FLOWS,
    "origin_destination_counts": ORIGIN_DESTINATION_COUNTS,
    "top_routes_per_day": TOP_ROUTES_PER_DAY,
    "duration_percentiles_by_station": DURATION_PERCENTILES_BY_STATION,
    "rider_mix_by_hour": RIDER_MIX_BY_HOUR,
    "trip_distance_stats": TRIP_DISTANCE_STATS,
    "snapshot_times": SNAPSHOT_TIMES,
    "load_all_snapshots": LOAD_ALL_SNAPSHOTS,
    "latest_snapshot_dir": LATEST_SNAPSHOT_DIR,
    "snapshot_completeness": SNAPSHOT_COMPLETENESS,
    "station_availability_timeline": STATION_AVAILABILITY_TIMELINE,
    "station_rental_methods": STATION_RENTAL_METHODS,
    "station_region_changes": STATION_REGION_CHANGES,
    "sat_region_history_per_key": SAT_REGION_HISTORY_PER_KEY,
    "upsert_weather_daily": UPSERT_WEATHER_DAILY,
    "weather_extract": WEATHER_EXTRACT,
    "trips_with_weather": TRIPS_WITH_WEATHER,
}


# --- station history over all snapshots ------------------------------------------------------------


def _hash(x: str) -> str:
    return f"md5(upper(trim({x})))"


def _dbl(x: str) -> str:
    """Text of a double: whole numbers without a fraction."""
    return f"CASE WHEN {x} = trunc({x}) THEN CAST(CAST({x} AS BIGINT) AS VARCHAR) ELSE CAST({x} AS VARCHAR) END"


def _lbool(path: str) -> str:
    v = f"lower(trim(json_extract_string(e, '{path}')))"
    return f"(CASE WHEN {v} IN ('true', '1') THEN true WHEN {v} IN ('false', '0') THEN false END)"


HISTORY_CTES = f"""
versions_src AS (
  SELECT snapshot, pos, ts, short_name, {_hash('short_name')} AS h_station_hashkey, station_id, name, lat, lon,
         station_type, electric_bike_surcharge_waiver, has_kiosk, rental_methods, region_id,
         md5(coalesce(station_id, '') || coalesce(name, '') || coalesce({_dbl('lat')}, '') || coalesce({_dbl('lon')}, '')
             || coalesce(station_type, '') || coalesce(CAST(electric_bike_surcharge_waiver AS VARCHAR), '')
             || coalesce(CAST(has_kiosk AS VARCHAR), '')
             || coalesce(array_to_string(list_filter(rental_methods, lambda x: x IS NOT NULL), ','), '')) AS hash_diff
  FROM (
    SELECT snapshot, pos, ts, nullif(json_extract_string(e, '$.short_name'), '') AS short_name,
           json_extract_string(e, '$.station_id') AS station_id, json_extract_string(e, '$.name') AS name,
           try_cast(nullif(json_extract_string(e, '$.lat'), '') AS DOUBLE) AS lat,
           try_cast(nullif(json_extract_string(e, '$.lon'), '') AS DOUBLE) AS lon,
           nullif(json_extract_string(e, '$.station_type'), '') AS station_type,
           {_lbool('$.electric_bike_surcharge_waiver')} AS electric_bike_surcharge_waiver,
           {_lbool('$.has_kiosk')} AS has_kiosk,
           coalesce(CAST(json_extract(e, '$.rental_methods') AS VARCHAR[]), CAST([] AS VARCHAR[])) AS rental_methods,
           nullif(json_extract_string(e, '$.region_id'), '') AS region_id
    FROM info_el)
  WHERE short_name IS NOT NULL
),
station_history AS (
  SELECT * FROM (
    SELECT *, lag(hash_diff) OVER (PARTITION BY h_station_hashkey ORDER BY snapshot, pos) AS prev_hash,
           row_number() OVER (PARTITION BY h_station_hashkey ORDER BY snapshot, pos) AS k
    FROM versions_src)
  WHERE k = 1 OR hash_diff <> prev_hash
),
station_intervals AS (
  SELECT h_station_hashkey, name AS station_name, lat, lon, station_type, has_kiosk,
         strptime(snapshot, '%Y%m%dT%H%M%SZ') AS valid_from,
         lead(strptime(snapshot, '%Y%m%dT%H%M%SZ')) OVER (PARTITION BY h_station_hashkey ORDER BY snapshot, pos) AS valid_to,
         lead(1) OVER (PARTITION BY h_station_hashkey ORDER BY snapshot, pos) IS NULL AS is_current
  FROM station_history
),
known_regions AS (
  SELECT DISTINCT json_extract_string(e, '$.region_id') AS rid FROM region_el
  WHERE json_extract_string(e, '$.region_id') IS NOT NULL
),
station_current AS (
  SELECT c.h_station_hashkey, i.station_id, c.name AS station_name, c.lat, c.lon, c.station_type, c.has_kiosk,
         CASE WHEN c.region_id IN (SELECT rid FROM known_regions) THEN c.region_id END AS region_id
  FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY h_station_hashkey ORDER BY snapshot DESC, pos) AS rn
                       FROM versions_src) WHERE rn = 1) c
  JOIN (SELECT h_station_hashkey, min(short_name) AS station_id FROM versions_src GROUP BY 1) i USING (h_station_hashkey)
),
staged_trips AS (
  SELECT trip_id, rideable_type, started_at, ended_at, start_station_id, end_station_id, member_casual
  FROM raw_trips WHERE CAST(started_at AS DATE) < DATE '2024-01-03'
),
trips_current AS (
  SELECT {_hash('t.trip_id')} AS h_trip_hashkey, t.rideable_type, t.started_at, t.ended_at,
         epoch(t.ended_at - t.started_at) / 60 AS duration_minutes,
         {_hash('t.start_station_id')} AS h_start_station_hashkey, s.station_id AS start_station_id,
         s.station_name AS start_station_name_clean, s.lat AS start_station_lat, s.lon AS start_station_lng,
         {_hash('t.end_station_id')} AS h_end_station_hashkey, e.station_id AS end_station_id,
         e.station_name AS end_station_name_clean, e.lat AS end_station_lat, e.lon AS end_station_lng, t.member_casual
  FROM staged_trips t
  LEFT JOIN station_current s ON s.h_station_hashkey = {_hash('t.start_station_id')}
  LEFT JOIN station_current e ON e.h_station_hashkey = {_hash('t.end_station_id')}
)"""

_HISTORY = _with(TRIP_ROWS_CTES, FEED_CTES, HISTORY_CTES)

SAT_STATION_HISTORY_PER_KEY = _HISTORY + """
SELECT h_station_hashkey, station_id, name, lat, lon, station_type, electric_bike_surcharge_waiver, has_kiosk,
       rental_methods, ts AS load_dts, 'stg_station_information' AS record_source, hash_diff
FROM station_history"""

DIM_STATION_HISTORY = _HISTORY + "\nSELECT * FROM station_intervals"

DIM_STATION_CURRENT = _HISTORY + "\nSELECT * FROM station_current"

FCT_TRIPS_CURRENT = _HISTORY + "\nSELECT * FROM trips_current"

FCT_TRIPS_RIDER_FLAGS = _HISTORY + """
SELECT h_trip_hashkey, member_casual, member_casual = 'member' AS is_member, member_casual = 'casual' AS is_casual
FROM trips_current"""

FCT_TRIPS_POINT_IN_TIME = _HISTORY + f"""
SELECT {_hash('t.trip_id')} AS h_trip_hashkey, t.started_at, t.ended_at,
       {_hash('t.start_station_id')} AS h_start_station_hashkey, s.station_name AS start_station_name,
       s.lat AS start_station_lat, s.lon AS start_station_lng,
       {_hash('t.end_station_id')} AS h_end_station_hashkey, e.station_name AS end_station_name,
       e.lat AS end_station_lat, e.lon AS end_station_lng
FROM staged_trips t
LEFT JOIN station_intervals s ON s.h_station_hashkey = {_hash('t.start_station_id')}
     AND s.valid_from <= t.started_at AND (s.valid_to IS NULL OR t.started_at < s.valid_to)
LEFT JOIN station_intervals e ON e.h_station_hashkey = {_hash('t.end_station_id')}
     AND e.valid_from <= t.ended_at AND (e.valid_to IS NULL OR t.ended_at < e.valid_to)"""

DAILY_TRIPS_BY_REGION = _HISTORY + f"""
SELECT CAST(t.started_at AS DATE) AS trip_date, c.region_id, count(*) AS trips,
       count(*) FILTER (WHERE t.member_casual = 'member') AS member_trips,
       count(*) FILTER (WHERE t.member_casual = 'casual') AS casual_trips,
       coalesce(sum(epoch(t.ended_at - t.started_at) / 60), 0) AS total_minutes
FROM raw_trips t LEFT JOIN station_current c ON c.h_station_hashkey = {_hash('t.start_station_id')}
WHERE t.started_at IS NOT NULL
GROUP BY 1, 2"""

ORPHAN_TRIP_STATIONS = _HISTORY + """
SELECT station_id, sum(s) AS start_trips, sum(e) AS end_trips FROM (
  SELECT upper(trim(start_station_id, ' ')) AS station_id, 1 AS s, 0 AS e FROM raw_trips WHERE start_station_id IS NOT NULL
  UNION ALL
  SELECT upper(trim(end_station_id, ' ')), 0, 1 FROM raw_trips WHERE end_station_id IS NOT NULL
) WHERE md5(station_id) NOT IN (SELECT h_station_hashkey FROM versions_src)
GROUP BY station_id"""

SAT_STATION_STATUS = _HISTORY + f"""
, st AS (
  SELECT snapshot, pos, ts, json_extract_string(e, '$.station_id') AS station_id,
         try_cast(nullif(json_extract_string(e, '$.num_bikes_available'), '') AS INTEGER) AS num_bikes_available,
         try_cast(nullif(json_extract_string(e, '$.num_bikes_disabled'), '') AS INTEGER) AS num_bikes_disabled,
         try_cast(nullif(json_extract_string(e, '$.num_docks_available'), '') AS INTEGER) AS num_docks_available,
         try_cast(nullif(json_extract_string(e, '$.num_docks_disabled'), '') AS INTEGER) AS num_docks_disabled,
         {_lbool('$.is_installed')} AS is_installed, {_lbool('$.is_renting')} AS is_renting,
         {_lbool('$.is_returning')} AS is_returning,
         timezone('UTC', to_timestamp(try_cast(nullif(json_extract_string(e, '$.last_reported'), '') AS BIGINT))) AS last_reported,
         {_lbool('$.eightd_has_available_keys')} AS eightd_has_available_keys
  FROM status_el WHERE json_extract_string(e, '$.station_id') IS NOT NULL
), paired AS (
  SELECT st.*, {_hash('i.short')} AS h_station_hashkey
  FROM st JOIN (SELECT snapshot, json_extract_string(e, '$.station_id') AS sid,
                       nullif(json_extract_string(e, '$.short_name'), '') AS short FROM info_el) i
    ON i.snapshot = st.snapshot AND i.sid = st.station_id
  WHERE i.short IS NOT NULL
), l AS (
  SELECT *, row_number() OVER w AS k,
         lag(num_bikes_available) OVER w AS p1, lag(num_bikes_disabled) OVER w AS p2,
         lag(num_docks_available) OVER w AS p3, lag(num_docks_disabled) OVER w AS p4, lag(is_installed) OVER w AS p5,
         lag(is_renting) OVER w AS p6, lag(is_returning) OVER w AS p7, lag(last_reported) OVER w AS p8,
         lag(eightd_has_available_keys) OVER w AS p9
  FROM paired WINDOW w AS (PARTITION BY h_station_hashkey ORDER BY snapshot, pos)
)
SELECT h_station_hashkey, snapshot, num_bikes_available, num_bikes_disabled, num_docks_available, num_docks_disabled,
       is_installed, is_renting, is_returning, last_reported, eightd_has_available_keys, ts AS load_dts
FROM l
WHERE k = 1 OR num_bikes_available IS DISTINCT FROM p1 OR num_bikes_disabled IS DISTINCT FROM p2
   OR num_docks_available IS DISTINCT FROM p3 OR num_docks_disabled IS DISTINCT FROM p4
   OR is_installed IS DISTINCT FROM p5 OR is_renting IS DISTINCT FROM p6 OR is_returning IS DISTINCT FROM p7
   OR last_reported IS DISTINCT FROM p8 OR eightd_has_available_keys IS DISTINCT FROM p9"""

# --- availability --------------------------------------------------------------------------------------

OBSERVATIONS_CTES = """
observations AS (
  SELECT station_id, snapshot, poll_time, bikes, docks, is_renting FROM (
    SELECT json_extract_string(e, '$.station_id') AS station_id, snapshot, poll_time,
           try_cast(nullif(json_extract_string(e, '$.num_bikes_available'), '') AS INTEGER) AS bikes,
           try_cast(nullif(json_extract_string(e, '$.num_docks_available'), '') AS INTEGER) AS docks,
           CASE lower(trim(json_extract_string(e, '$.is_renting'))) WHEN 'true' THEN true WHEN '1' THEN true
                WHEN 'false' THEN false WHEN '0' THEN false END AS is_renting,
           row_number() OVER (PARTITION BY json_extract_string(e, '$.station_id'), snapshot ORDER BY pos) AS rn
    FROM status_el WHERE json_extract_string(e, '$.station_id') IS NOT NULL)
  WHERE rn = 1
)"""

STATION_EMPTY_FULL_TIME = _with(FEED_CTES, OBSERVATIONS_CTES) + """
, held AS (
  SELECT *, lead(poll_time) OVER (PARTITION BY station_id ORDER BY poll_time) AS until FROM observations
), pieces AS (
  SELECT station_id, bikes, docks, greatest(poll_time, d) AS s, least(until, d + INTERVAL 1 DAY) AS e,
         CAST(d AS DATE) AS day
  FROM (SELECT *, unnest(generate_series(date_trunc('day', poll_time), date_trunc('day', until - INTERVAL 1 MICROSECOND),
                                         INTERVAL 1 DAY)) AS d
        FROM held WHERE until IS NOT NULL)
)
SELECT station_id, day, CAST(sum(epoch(e - s)) AS BIGINT) AS observed_seconds,
       CAST(sum(CASE WHEN bikes = 0 THEN epoch(e - s) ELSE 0 END) AS BIGINT) AS empty_seconds,
       CAST(sum(CASE WHEN docks = 0 THEN epoch(e - s) ELSE 0 END) AS BIGINT) AS full_seconds
FROM pieces GROUP BY station_id, day"""

STATION_OUTAGE_EPISODES = _with(FEED_CTES, OBSERVATIONS_CTES) + """
, n AS (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY poll_time) AS rn,
         count(*) OVER (PARTITION BY station_id) AS total
  FROM observations
), down AS (
  SELECT *, rn - row_number() OVER (PARTITION BY station_id ORDER BY poll_time) AS grp FROM n WHERE is_renting = false
)
SELECT station_id, min(poll_time) AS first_poll, max(poll_time) AS last_poll, count(*) AS snapshots,
       max(rn) = max(total) AS ongoing
FROM down GROUP BY station_id, grp"""

STATION_CAPACITY_UTILISATION = _with(FEED_CTES, OBSERVATIONS_CTES) + """
, cap AS (
  SELECT snapshot, sid, capacity FROM (
    SELECT snapshot, json_extract_string(e, '$.station_id') AS sid,
           try_cast(nullif(json_extract_string(e, '$.capacity'), '') AS INTEGER) AS capacity,
           row_number() OVER (PARTITION BY snapshot, json_extract_string(e, '$.station_id') ORDER BY pos) AS rn
    FROM info_el WHERE json_extract_string(e, '$.station_id') IS NOT NULL)
  WHERE rn = 1
)
SELECT o.station_id, CAST(o.poll_time AS DATE) AS day, count(*) AS observations, avg(o.bikes) AS avg_bikes,
       max(c.capacity) AS capacity, avg(o.bikes / c.capacity) AS avg_utilisation
FROM observations o JOIN cap c ON c.snapshot = o.snapshot AND c.sid = o.station_id
WHERE o.bikes IS NOT NULL AND c.capacity IS NOT NULL AND c.capacity <> 0
GROUP BY 1, 2"""

# --- loading, freshness and landing ------------------------------------------------------------------

UPSERT_TRIP_BATCHES = _with(TRIP_ROWS_CTES) + """
, current_rows AS (
  SELECT *, source_file LIKE '%reexport%' AS first_batch FROM trip_rows
  WHERE source_file IN (SELECT DISTINCT source_file FROM trip_csv_rows)
), reduced AS (
  SELECT * EXCLUDE (rn, last_file), last_file AS final_file FROM (
    SELECT *, max(source_file) OVER (PARTITION BY first_batch, trip_id) AS last_file,
           row_number() OVER (PARTITION BY first_batch, trip_id ORDER BY source_file, started_at NULLS FIRST,
             ended_at NULLS FIRST, start_station_id NULLS FIRST, start_station_name NULLS FIRST,
             end_station_id NULLS FIRST, end_station_name NULLS FIRST, start_lat NULLS FIRST, start_lng NULLS FIRST,
             end_lat NULLS FIRST, end_lng NULLS FIRST, member_casual NULLS FIRST, rideable_type NULLS FIRST,
             duration_seconds NULLS FIRST) AS rn
    FROM current_rows) WHERE rn = 1
), a AS (SELECT * FROM reduced WHERE first_batch), b AS (SELECT * FROM reduced WHERE NOT first_batch)
SELECT coalesce(a.trip_id, b.trip_id) AS trip_id,
       CASE WHEN a.trip_id IS NOT NULL THEN a.started_at ELSE b.started_at END AS started_at,
       CASE WHEN a.trip_id IS NOT NULL THEN a.ended_at ELSE b.ended_at END AS ended_at,
       CASE WHEN a.trip_id IS NOT NULL THEN a.start_station_id ELSE b.start_station_id END AS start_station_id,
       CASE WHEN a.trip_id IS NOT NULL THEN a.start_station_name ELSE b.start_station_name END AS start_station_name,
       CASE WHEN a.trip_id IS NOT NULL THEN a.end_station_id ELSE b.end_station_id END AS end_station_id,
       CASE WHEN a.trip_id IS NOT NULL THEN a.end_station_name ELSE b.end_station_name END AS end_station_name,
       CASE WHEN a.trip_id IS NOT NULL THEN a.start_lat ELSE b.start_lat END AS start_lat,
       CASE WHEN a.trip_id IS NOT NULL THEN a.start_lng ELSE b.start_lng END AS start_lng,
       CASE WHEN a.trip_id IS NOT NULL THEN a.end_lat ELSE b.end_lat END AS end_lat,
       CASE WHEN a.trip_id IS NOT NULL THEN a.end_lng ELSE b.end_lng END AS end_lng,
       CASE WHEN a.trip_id IS NOT NULL THEN a.member_casual ELSE b.member_casual END AS member_casual,
       CASE WHEN a.trip_id IS NOT NULL THEN a.rideable_type ELSE b.rideable_type END AS rideable_type,
       CASE WHEN b.trip_id IS NOT NULL THEN b.duration_seconds ELSE a.duration_seconds END AS duration_seconds,
       CASE WHEN b.trip_id IS NOT NULL THEN b.final_file ELSE a.final_file END AS source_file
FROM a FULL OUTER JOIN b ON a.trip_id = b.trip_id"""

FEED_FRESHNESS = _with(FEED_CTES) + """
, now AS (SELECT max(timezone('UTC', landed_at)) AS t FROM feed_files),
latest AS (SELECT feed, max(ts) AS latest_ts FROM all_log GROUP BY feed),
feeds AS (SELECT unnest(['station_information', 'station_status', 'system_regions']) AS feed)
SELECT f.feed, l.latest_ts, CAST(trunc(epoch((SELECT t FROM now) - l.latest_ts)) AS BIGINT) AS age_seconds,
       CASE WHEN l.latest_ts IS NULL THEN 'error'
            WHEN trunc(epoch((SELECT t FROM now) - l.latest_ts)) > 86400 THEN 'error'
            WHEN trunc(epoch((SELECT t FROM now) - l.latest_ts)) > 7200 THEN 'warn' ELSE 'pass' END AS status
FROM feeds f LEFT JOIN latest l USING (feed)"""

LAND_SNAPSHOT_FILES = _with(FEED_CTES) + "\nSELECT snapshot, feed, CAST(strlen(doc) AS BIGINT) AS bytes FROM files"

ALL.update({
    "sat_station_history_per_key": SAT_STATION_HISTORY_PER_KEY,
    "dim_station_history": DIM_STATION_HISTORY,
    "dim_station_current": DIM_STATION_CURRENT,
    "fct_trips_current": FCT_TRIPS_CURRENT,
    "fct_trips_rider_flags": FCT_TRIPS_RIDER_FLAGS,
    "fct_trips_point_in_time": FCT_TRIPS_POINT_IN_TIME,
    "daily_trips_by_region": DAILY_TRIPS_BY_REGION,
    "orphan_trip_stations": ORPHAN_TRIP_STATIONS,
    "sat_station_status": SAT_STATION_STATUS,
    "station_empty_full_time": STATION_EMPTY_FULL_TIME,
    "station_outage_episodes": STATION_OUTAGE_EPISODES,
    "station_capacity_utilisation": STATION_CAPACITY_UTILISATION,
    "upsert_trip_batches": UPSERT_TRIP_BATCHES,
    "feed_freshness": FEED_FRESHNESS,
    "land_snapshot_files": LAND_SNAPSHOT_FILES,
})

NEAREST_WEATHER_STATION = _HISTORY + """
SELECT h_station_hashkey, station_id,
       arg_min(weather_station_id, (d, weather_station_id)) AS weather_station_id, min(d) AS distance_km
FROM (
  SELECT c.h_station_hashkey, c.station_id, w.weather_station_id,
         2 * 6371.0 * asin(sqrt(least(1.0, greatest(0.0,
            pow(sin(radians(w.latitude - c.lat) / 2), 2)
            + cos(radians(c.lat)) * cos(radians(w.latitude)) * pow(sin(radians(w.longitude - c.lon) / 2), 2))))) AS d
  FROM station_current c, weather_stations w
  WHERE c.lat IS NOT NULL AND c.lon IS NOT NULL AND w.latitude IS NOT NULL AND w.longitude IS NOT NULL
) x
GROUP BY h_station_hashkey, station_id"""

ALL["nearest_weather_station"] = NEAREST_WEATHER_STATION


# --- feed file validation ----------------------------------------------------------------------------


def _bad(leaf: str, kind: str) -> str:
    v = f"json_extract_string(e, '$.{leaf}')"
    present = f"({v} IS NOT NULL AND {v} <> '')"
    if kind == "bool":
        return f"({present} AND lower(trim({v})) NOT IN ('true', 'false', '1', '0'))"
    return f"({present} AND try_cast({v} AS {kind}) IS NULL)"


_INFO_BAD = " OR ".join(
    [_bad("lat", "DOUBLE"), _bad("lon", "DOUBLE"), _bad("capacity", "INTEGER"), _bad("has_kiosk", "bool"),
     _bad("eightd_has_key_dispenser", "bool"), _bad("electric_bike_surcharge_waiver", "bool")]
)
_STATUS_BAD = " OR ".join(
    [_bad(c, "INTEGER") for c in ("num_bikes_available", "num_bikes_disabled", "num_docks_available", "num_docks_disabled")]
    + [_bad(c, "bool") for c in ("is_installed", "is_renting", "is_returning", "eightd_has_available_keys")]
    + [_bad("last_reported", "BIGINT")]
)

VALIDATE_SNAPSHOT_FILES = _with(FEED_CTES) + f"""
, typed AS (
  SELECT path, feed, parses,
         CASE WHEN NOT parses THEN NULL
              WHEN feed IN ('station_information', 'station_status') THEN json_type(doc, '$.data.stations')
              WHEN feed = 'system_regions' THEN json_type(doc, '$.data.regions') END AS array_type,
         CASE WHEN parses AND feed IN ('station_information', 'station_status')
                   AND json_type(doc, '$.data.stations') = 'ARRAY'
              THEN CAST(json_extract(doc, '$.data.stations') AS JSON[]) END AS els
  FROM files
), flagged AS (
  SELECT path, feed,
         CASE WHEN NOT parses THEN 'not_json'
              WHEN feed IN ('station_information', 'station_status', 'system_regions')
                   AND array_type IS DISTINCT FROM 'ARRAY' THEN 'no_array'
              WHEN feed = 'station_information' AND list_bool_or(list_transform(els, lambda e: {_INFO_BAD})) THEN 'bad_value'
              WHEN feed = 'station_status' AND list_bool_or(list_transform(els, lambda e: {_STATUS_BAD})) THEN 'bad_value'
         END AS reason
  FROM typed
)
SELECT path, feed, reason FROM flagged WHERE reason IS NOT NULL"""

ALL["validate_snapshot_files"] = VALIDATE_SNAPSHOT_FILES


# --- incremental reload: batch A, then batch B --------------------------------------------------------
