"""Zone lookup that maps pickup and dropoff location IDs to zone attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from meterlake.operators.joins import Lookup

ZONE_ATTRIBUTES = ("borough", "zone_name", "service_zone")
ZONE_NAME_COLUMNS = ("pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone")
TRIP_ENDPOINTS = ("pickup", "dropoff")
LOCATION_ID_COLUMNS = {"pickup": "pulocationid", "dropoff": "dolocationid"}

_SUFFIX_TO_ATTRIBUTE = {
    "borough": "borough",
    "zone": "zone_name",
    "service_zone": "service_zone",
}


class Zones(Lookup):
    """Lookup of `borough`, `zone_name` and `service_zone` by `locationid`. Duplicate IDs are rejected."""

    def __init__(self, df: DataFrame) -> None:
        super().__init__(df.select("locationid", *ZONE_ATTRIBUTES), "locationid")

    def name(
        self,
        trips: DataFrame,
        ends: Sequence[str] = TRIP_ENDPOINTS,
        parts: Sequence[str] = ("borough", "zone"),
    ) -> DataFrame:
        """Enrich trips with an `<end>_<part>` column per endpoint and zone attribute, null for unmatched IDs."""
        for end in ends:
            trips = self.attach(
                trips,
                LOCATION_ID_COLUMNS[end],
                {f"{end}_{part}": _SUFFIX_TO_ATTRIBUTE[part] for part in parts},
            )
        return trips
