"""Flatten feed documents into one row per listed element.

Every scalar leaf is read as text (a typed ``from_json`` would turn ``1``
into a NULL boolean and ``"7"`` into a NULL int), then cast by the caller.
``posexplode`` keeps each element's position in its document, so "first in
document order" and per-key ordering are well defined. A document is parsed
inside the task that holds it; documents grow in number, not in size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATION_INFORMATION_SCHEMA = (
    "struct<data: struct<stations: array<struct<"
    "station_id: string, name: string, short_name: string, lat: string, lon: string, "
    "region_id: string, capacity: string, station_type: string, has_kiosk: string, "
    "eightd_has_key_dispenser: string, electric_bike_surcharge_waiver: string, "
    "rental_methods: array<string>, rental_uris: struct<android: string, ios: string>>>>>"
)

STATION_STATUS_SCHEMA = (
    "struct<data: struct<stations: array<struct<"
    "station_id: string, num_bikes_available: string, num_ebikes_available: string, "
    "num_bikes_disabled: string, num_docks_available: string, num_docks_disabled: string, "
    "is_installed: string, is_renting: string, is_returning: string, last_reported: string, "
    "eightd_has_available_keys: string>>>>"
)

SYSTEM_REGIONS_SCHEMA = "struct<data: struct<regions: array<struct<region_id: string, name: string>>>>"

# Raw JSON text of the array each feed lists, used to tell "no array" apart.
ARRAY_PATHS = {
    "station_information": "$.data.stations",
    "station_status": "$.data.stations",
    "system_regions": "$.data.regions",
}


def explode_elements(docs: DataFrame, schema: str, array_field: str, keep=("snapshot", "ts")) -> DataFrame:
    """One row per array element with its 1-based ``pos`` in the document.

    ``keep`` names columns of ``docs`` carried to each element row.
    """
    keep = [c for c in keep if c in docs.columns]
    parsed = docs.select(*keep, F.from_json("doc", schema).alias("__doc"))
    return parsed.select(
        *keep, F.posexplode(F.col(f"__doc.data.{array_field}")).alias("__pos", "e")
    ).select(*keep, (F.col("__pos") + 1).alias("pos"), "e")


def station_information_elements(docs: DataFrame, keep=("snapshot", "ts")) -> DataFrame:
    """Elements of ``data.stations`` in station information documents."""
    return explode_elements(docs, STATION_INFORMATION_SCHEMA, "stations", keep)


def station_status_elements(docs: DataFrame, keep=("snapshot", "ts")) -> DataFrame:
    return explode_elements(docs, STATION_STATUS_SCHEMA, "stations", keep)


def region_elements(docs: DataFrame, keep=("snapshot", "ts")) -> DataFrame:
    return explode_elements(docs, SYSTEM_REGIONS_SCHEMA, "regions", keep)
