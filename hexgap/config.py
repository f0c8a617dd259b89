"""Thresholds and constants of the study, as frozen dataclasses.

Defaults are the values the study uses; every operator takes them as
parameters so a team can re-run the analysis with other bounds.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Columns of the normalised trip schema, with their Spark SQL types, in order.
TRIP_COLUMNS: tuple[tuple[str, str], ...] = (
    ("VendorID", "bigint"),
    ("tpep_pickup_datetime", "timestamp_ntz"),
    ("tpep_dropoff_datetime", "timestamp_ntz"),
    ("passenger_count", "double"),
    ("trip_distance", "double"),
    ("RatecodeID", "double"),
    ("store_and_fwd_flag", "string"),
    ("PULocationID", "bigint"),
    ("DOLocationID", "bigint"),
    ("payment_type", "bigint"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("congestion_surcharge", "double"),
    ("airport_fee", "double"),
)

# Landing partition columns carried next to the trip columns.
LANDING_PARTITION: tuple[tuple[str, str], ...] = (("year", "int"), ("month", "int"))

# Columns the enrichment adds.
ENRICHMENT_COLUMNS: tuple[tuple[str, str], ...] = (
    ("h3_pickup_res8", "string"),
    ("h3_dropoff_res8", "string"),
    ("day_of_week", "int"),
    ("hour_of_day", "int"),
)

# The three supply statuses, in report order.
STATUSES: tuple[str, ...] = ("UNDERSUPPLIED", "BALANCED", "OVERSUPPLIED")

# Drivable road classes of the street extract (OSM highway tag values).
DRIVABLE_CLASSES: tuple[str, ...] = (
    "motorway", "trunk", "primary", "secondary", "tertiary",
    "motorway_link", "trunk_link", "primary_link", "secondary_link", "tertiary_link",
    "residential", "unclassified", "living_street",
)

# Map fill colours (RGBA) per status, and the default for anything else.
STATUS_COLOURS: dict[str, tuple[int, int, int, int]] = {
    "UNDERSUPPLIED": (220, 30, 30, 200),
    "BALANCED": (234, 179, 8, 160),
    "OVERSUPPLIED": (30, 120, 220, 100),
}
DEFAULT_COLOUR: tuple[int, int, int, int] = (128, 128, 128, 100)


@dataclass(frozen=True)
class CleaningRules:
    """Inclusive plausibility bounds of a trip; NULL or NaN fails every bound."""

    max_duration_s: int = 10_800
    excluded_zones: tuple[int, ...] = (264, 265)
    min_passengers: int = 1
    max_passengers: int = 8
    min_distance: float = 0.1
    max_distance: float = 100.0
    min_amount: float = 2.50
    max_amount: float = 500.0


@dataclass(frozen=True)
class GapRules:
    """Volume floor, status band and pricing of the cell marts."""

    min_demand: int = 500
    low_ratio: float = 0.9
    high_ratio: float = 1.1
    fare_usd: str = "18.50"  # kept as text so it enters decimal arithmetic exactly
    rate_places: int = 4


@dataclass(frozen=True)
class LocalPlane:
    """Equirectangular plane around the city, in metres.

    x = (lng - origin_lng) * metres_per_degree * cos(ref_lat)
    y = (lat - ref_lat) * metres_per_degree
    """

    origin_lng: float = -73.94
    ref_lat: float = 40.71
    metres_per_degree: float = 111_320.0


@dataclass(frozen=True)
class HexGrid:
    """Regular pointy-top hexagons of the resolution-8 grid in the local plane."""

    circumradius_m: float = 532.6
    resolution: int = 8
    parent_resolution: int = 7
    plane: LocalPlane = field(default_factory=LocalPlane)


@dataclass(frozen=True)
class StudyArea:
    """Bounding box of the street extract (lng/lat degrees)."""

    min_lng: float = -74.26
    min_lat: float = 40.49
    max_lng: float = -73.70
    max_lat: float = 40.92


@dataclass(frozen=True)
class HubRules:
    radius_m: float = 800.0
    earth_radius_m: float = 6_371_008.8


@dataclass(frozen=True)
class LandingGates:
    """Ingest gates of landed files."""

    min_trip_file_bytes: int = 10_000_000
    min_zone_file_bytes: int = 500_000
    zone_marker: bytes = b"FeatureCollection"
    head_bytes: int = 200


# Largest dimension table (rows) that may be broadcast to every task.
MAX_BROADCAST_ROWS: int = 2_000_000
