"""Weather: nearest stations, the city's daily series, the raw weather log.

- ``latest_fetch``            one row per (station, day): the greatest
                              ``fetched_at`` wins, NULL measures included
- ``city_weather``            the 2024 daily series of the weather station
                              nearest the city centre, columns renamed
- ``nearest_weather_station`` each bike station's nearest weather station
- ``weather_log_documents``   one JSON document per distinct observation
- ``trips_with_weather`` and ``demand_weather_model`` relate daily trips to
  weather; the model is ordinary least squares solved from one aggregation
  of the normal-equation sums, so only a 5x5 moment matrix reaches the driver
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velovault.functions.parsing import seconds_between
from velovault.operators.nearest import nearest

# City centre used to choose the city's weather station (latitude, longitude).
CITY_CENTRE = (40.7128, -74.0060)
WEATHER_MEASURES = ["tavg", "tmin", "tmax", "prcp", "snow", "wdir", "wspd", "wpgt", "pres", "tsun"]
# Published names of the renamed measures.
WEATHER_RENAMES = {"time": "date_key", "tavg": "tavg_c", "prcp": "prcp_mm", "wspd": "wind_kph"}
CITY_WEATHER_COLUMNS = [
    "weather_station_id", "date_key", "tavg_c", "tmin", "tmax", "prcp_mm", "snow", "wdir", "wind_kph", "wpgt",
    "pres", "tsun",
]
MODEL_TERMS = ("intercept", "tavg_c", "prcp_mm", "wind_kph")


def latest_fetch(daily: DataFrame) -> DataFrame:
    """Keep the newest fetch of each (station, day); exact repeats collapse."""
    picked = daily.groupBy("weather_station_id", "time").agg(
        F.max(F.struct("fetched_at", *WEATHER_MEASURES)).alias("__r")
    )
    return picked.select(
        "weather_station_id", "time", *[F.col(f"__r.{m}").alias(m) for m in WEATHER_MEASURES],
        F.col("__r.fetched_at").alias("fetched_at"),
    )


def merge_latest(existing: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Order-independent merge into the keyed daily table."""
    rows = batch if existing is None else existing.unionByName(batch.select(*existing.columns))
    return latest_fetch(rows)


def nearest_station_to(spark: SparkSession, stations: DataFrame, lat: float, lon: float) -> DataFrame:
    """One row: the weather station nearest (lat, lon), ties to the smallest id."""
    point = spark.createDataFrame([("centre", float(lat), float(lon))], "pid string, lat double, lon double")
    return nearest(point, stations, "pid", "lat", "lon", "weather_station_id", "latitude", "longitude").select(
        "weather_station_id", "distance_km"
    )


def city_weather(
    spark: SparkSession,
    stations: DataFrame,
    daily: DataFrame,
    start: dt.date = dt.date(2024, 1, 1),
    end: dt.date = dt.date(2024, 12, 31),
    centre=CITY_CENTRE,
) -> DataFrame:
    """Daily weather of the station nearest ``centre``, both ends included."""
    chosen = nearest_station_to(spark, stations, *centre).select(F.col("weather_station_id").alias("__w"))
    rows = daily.where(F.col("time").between(F.lit(start), F.lit(end)))
    rows = rows.join(F.broadcast(chosen), F.col("weather_station_id") == F.col("__w")).drop("__w")
    latest = latest_fetch(rows)
    return latest.select(
        *[F.col(c).alias(WEATHER_RENAMES.get(c, c)) for c in ["weather_station_id", "time"] + WEATHER_MEASURES]
    ).select(*CITY_WEATHER_COLUMNS)


def nearest_weather_station(current: DataFrame, stations: DataFrame) -> DataFrame:
    """Nearest weather station for each bike station with a position."""
    bikes = current.select(F.struct("h_station_hashkey", "station_id").alias("bikes"), "lat", "lon")
    found = nearest(bikes, stations, "bikes", "lat", "lon", "weather_station_id", "latitude", "longitude")
    return found.select("bikes.*", "weather_station_id", "distance_km")


def iso_utc(c) -> F.Column:
    """ISO-8601 UTC text ``yyyy-MM-ddTHH:mm:ss[.ffffff]+00:00``."""
    col = F.col(c) if isinstance(c, str) else c
    micros = F.pmod(F.unix_micros(col), F.lit(1_000_000))
    frac = F.when(micros == 0, F.lit("")).otherwise(F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0")))
    return F.concat(F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss"), frac, F.lit("+00:00"))


def weather_log_documents(daily: DataFrame) -> DataFrame:
    """``(ts, doc)`` per distinct observation; NULLs kept as JSON null."""
    distinct = daily.distinct()
    fields = []
    for c in distinct.columns:
        if c == "time":
            fields.append(F.date_format("time", "yyyy-MM-dd").alias("time"))
        elif c == "fetched_at":
            fields.append(iso_utc("fetched_at").alias("fetched_at"))
        else:
            fields.append(F.col(c))
    doc = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return distinct.select(F.col("time").cast("timestamp").alias("ts"), doc.alias("doc"))


def daily_trips(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("started_at").isNotNull()).groupBy(F.to_date("started_at").alias("trip_date")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg(seconds_between("started_at", "ended_at") / 60.0).alias("avg_minutes")
    )


def trips_with_weather(raw: DataFrame, weather: DataFrame) -> DataFrame:
    w = weather.select(F.col("date_key").alias("trip_date"), "tavg_c", "prcp_mm", "wind_kph")
    return daily_trips(raw).join(w, "trip_date", "left").select(
        "trip_date", "trips", "avg_minutes", "tavg_c", "prcp_mm", "wind_kph"
    )


def demand_weather_model(spark: SparkSession, days: DataFrame) -> DataFrame:
    """OLS of daily trips on tavg_c, prcp_mm and wind_kph.

    Rows with any NULL regressor are left out. With fewer than four rows or a
    singular design there is no model and no rows.
    """
    rows = days.where(F.col("tavg_c").isNotNull() & F.col("prcp_mm").isNotNull() & F.col("wind_kph").isNotNull())
    xs = [F.lit(1.0), F.col("tavg_c"), F.col("prcp_mm"), F.col("wind_kph")]
    y = F.col("trips").cast("double")
    sums = [F.count(F.lit(1)).alias("n")]
    for i in range(4):
        for j in range(i, 4):
            sums.append(F.sum(xs[i] * xs[j]).alias(f"xx_{i}_{j}"))
        sums.append(F.sum(xs[i] * y).alias(f"xy_{i}"))
    moments = rows.agg(*sums).first()
    schema = "term string, coefficient double, n_days bigint"
    n = int(moments["n"] or 0)
    if n < 4:
        return spark.createDataFrame([], schema)
    xtx = np.zeros((4, 4))
    xty = np.zeros(4)
    for i in range(4):
        for j in range(i, 4):
            xtx[i, j] = xtx[j, i] = moments[f"xx_{i}_{j}"]
        xty[i] = moments[f"xy_{i}"]
    if np.linalg.matrix_rank(xtx) < 4:
        return spark.createDataFrame([], schema)
    beta = np.linalg.solve(xtx, xty)
    return spark.createDataFrame([(t, float(b), n) for t, b in zip(MODEL_TERMS, beta)], schema)
