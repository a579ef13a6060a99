"""Weather: latest-fetch merge, city series, raw log documents and the demand model."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np

from velovault.plans import weather
from velovault.session import prepare

DAILY = ("weather_station_id string, time date, tavg double, tmin double, tmax double, prcp double, snow double, "
         "wdir double, wspd double, wpgt double, pres double, tsun double, fetched_at timestamp")


def daily(spark, rows):
    return spark.createDataFrame(rows, DAILY)


def row(station, day, tavg, fetched, prcp=0.0):
    return (station, day, tavg, None, None, prcp, None, None, 5.0, None, None, None, fetched)


def test_latest_fetch_merge_is_order_independent(spark):
    d1, f1, f2 = dt.date(2024, 1, 1), dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    a = daily(spark, [row("W1", d1, 1.0, f1), row("W1", d1, 1.0, f1)])
    b = daily(spark, [row("W1", d1, None, f2), row("W2", d1, 3.0, f1)])
    once = weather.merge_latest(weather.merge_latest(None, a), b).collect()
    other = weather.merge_latest(weather.merge_latest(None, b), a).collect()
    again = weather.merge_latest(weather.merge_latest(None, b), b.unionByName(a)).collect()
    assert sorted(once) == sorted(other) == sorted(again)
    w1 = [r for r in once if r["weather_station_id"] == "W1"][0]
    assert w1["tavg"] is None and w1["fetched_at"] == f2


def test_city_weather_picks_nearest_station_even_without_rows(spark):
    prepare(spark)
    stations = spark.createDataFrame(
        [("B", 40.7128, -74.0060), ("A", 40.7128, -74.0060), ("C", 40.8, -74.0)],
        "weather_station_id string, latitude double, longitude double",
    )
    rows = daily(spark, [row("C", dt.date(2024, 1, 1), 1.0, dt.datetime(2025, 1, 1))])
    assert weather.city_weather(spark, stations, rows).count() == 0
    rows = daily(spark, [row("A", dt.date(2024, 1, 1), 1.0, dt.datetime(2025, 1, 1)),
                         row("A", dt.date(2023, 12, 31), 1.0, dt.datetime(2025, 1, 1))])
    out = weather.city_weather(spark, stations, rows).collect()
    assert [(r["weather_station_id"], r["date_key"], r["tavg_c"], r["wind_kph"]) for r in out] == [
        ("A", dt.date(2024, 1, 1), 1.0, 5.0)
    ]


def test_raw_log_documents(spark):
    prepare(spark)
    rows = daily(spark, [row("W1", dt.date(2024, 1, 2), 1.5, dt.datetime(2025, 1, 2, 6, 19, 40, 221134))] * 2)
    docs = weather.weather_log_documents(rows).collect()
    assert len(docs) == 1
    doc = json.loads(docs[0]["doc"])
    assert docs[0]["ts"] == dt.datetime(2024, 1, 2)
    assert doc["time"] == "2024-01-02" and doc["tavg"] == 1.5 and doc["tmin"] is None
    assert doc["fetched_at"] == "2025-01-02T06:19:40.221134+00:00"


def test_demand_model_matches_least_squares(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(40, 3)) * [5, 2, 3] + [5, 1, 10]
    y = 500 + 20 * x[:, 0] - 30 * x[:, 1] - 5 * x[:, 2] + rng.normal(scale=10, size=40)
    rows = [(dt.date(2024, 1, 1) + dt.timedelta(days=i), int(round(y[i])), None, float(x[i, 0]), float(x[i, 1]),
             float(x[i, 2])) for i in range(40)]
    rows.append((dt.date(2024, 3, 1), 999, None, None, 1.0, 1.0))
    days = spark.createDataFrame(
        rows, "trip_date date, trips bigint, avg_minutes double, tavg_c double, prcp_mm double, wind_kph double"
    )
    got = {r["term"]: r for r in weather.demand_weather_model(spark, days).collect()}
    design = np.column_stack([np.ones(40), x])
    expected, *_ = np.linalg.lstsq(design, np.round(y), rcond=None)
    for term, value in zip(weather.MODEL_TERMS, expected):
        assert abs(got[term]["coefficient"] - value) < 1e-6 * max(1.0, abs(value))
        assert got[term]["n_days"] == 40
    assert weather.demand_weather_model(spark, days.limit(3)).count() == 0
