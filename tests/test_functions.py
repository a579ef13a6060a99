"""Hash keys, change hashes, trip ids and parsing, against hand-worked values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, StringType, StructField, StructType

from velovault.functions import hash_diff, hash_key, link_key, parse_decimal, parse_trip_time, trip_id
from velovault.functions.parsing import strict_boolean, strict_int
from velovault.session import prepare


def one(spark, col, data=None, schema="x string"):
    df = spark.createDataFrame(data or [(None,)], schema)
    return df.select(col.alias("v")).first()["v"]


def test_hub_keys(spark):
    assert one(spark, hash_key(F.lit("5329.10"))) == "a1defdc80e7202a7fd077f480b1b796a"
    assert one(spark, hash_key(F.lit(" hb101"))) == "545c20dfb71d67a0ef2661e530835318"
    assert one(spark, hash_key(F.lit("71"))) == "e2c420d928d4bf8ce0ff2ec19b371514"
    assert one(spark, hash_key(F.lit(None).cast("string"))) is None


def test_trim_removes_spaces_only(spark):
    assert one(spark, hash_key(F.lit("\tHB101"))) != one(spark, hash_key(F.lit("HB101")))


def test_link_key_hashes_upper_cased_parent_keys(spark):
    assert one(spark, link_key(F.lit("5329.10"), F.lit("71"))) == "e416cc57c84feac4ac67bc602998a2a8"
    assert one(spark, link_key(F.lit("71"), F.lit("5329.10"))) != "e416cc57c84feac4ac67bc602998a2a8"


def test_region_change_hash(spark):
    df = spark.createDataFrame([("Manhattan",), (None,)], "region_name string")
    got = [r[0] for r in df.select(hash_diff(df.schema, ["region_name"])).collect()]
    assert got == ["1834cdf9bf35ea1d737c15eef72e18c7", "d41d8cd98f00b204e9800998ecf8427e"]


def test_station_change_hash_renders_types(spark):
    schema = StructType(
        [
            StructField("station_id", StringType()),
            StructField("name", StringType()),
            StructField("lat", DoubleType()),
            StructField("lon", DoubleType()),
            StructField("station_type", StringType()),
            StructField("electric_bike_surcharge_waiver", BooleanType()),
            StructField("has_kiosk", BooleanType()),
            StructField("rental_methods", ArrayType(StringType())),
        ]
    )
    df = spark.createDataFrame([("s1", "Alpha", 40.75, -74.0, "classic", False, True, ["KEY", "CREDITCARD"])], schema)
    cols = [f.name for f in schema.fields]
    assert df.select(hash_diff(df.schema, cols)).first()[0] == "5db9ce07c25c7bd33d29f1cb23ff924c"


def test_trip_id_of_example_row(spark):
    prepare(spark)
    df = spark.createDataFrame(
        [("2024-01-01 08:00:00", "2024-01-01 08:10:30.500", "5329.10", "HB101", "member", "classic_bike")],
        "s string, e string, a string, b string, m string, r string",
    )
    got = df.select(trip_id(parse_trip_time("s"), parse_trip_time("e"), "a", "b", "m", "r")).first()[0]
    assert got == "08885725f0a3d9fdfa887029e3df34e8"


def test_trip_time_formats(spark):
    prepare(spark)
    rows = [("2024-01-01 08:10:30.500",), ("2023-12-01 00:44:24.2766",), ("1/2/2024 3:04:05",), ("1/2/2024 3:04",),
            ("N/A",), (None,), ("2024-01-01T08:00:00",)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(parse_trip_time("s")).collect()]
    assert got == [
        dt.datetime(2024, 1, 1, 8, 10, 30, 500000),
        dt.datetime(2023, 12, 1, 0, 44, 24, 276600),
        dt.datetime(2024, 1, 2, 3, 4, 5),
        dt.datetime(2024, 1, 2, 3, 4),
        None,
        None,
        None,
    ]


def test_decimals_are_lenient(spark):
    df = spark.createDataFrame([("40.75",), ("junk",), ("NaN",), ("",), (None,), ("0",)], "s string")
    assert [r[0] for r in df.select(parse_decimal("s")).collect()] == [40.75, None, None, None, None, 0.0]


def test_strict_casts(spark):
    df = spark.createDataFrame([("7",), (None,)], "s string")
    assert [r[0] for r in df.select(strict_int("s")).collect()] == [7, None]
    flags = spark.createDataFrame([("1",), ("0",), ("true",), ("FALSE",)], "s string")
    assert [r[0] for r in flags.select(strict_boolean("s")).collect()] == [True, False, True, False]
    with pytest.raises(Exception):
        spark.createDataFrame([("x",)], "s string").select(strict_int("s")).collect()
    with pytest.raises(Exception):
        spark.createDataFrame([("maybe",)], "s string").select(strict_boolean("s")).collect()
