"""Thresholds, bands and model settings, with the defaults the jobs use."""

from __future__ import annotations

from dataclasses import dataclass, field

# The nineteen fields of a delivered trip record, in file order.
TRIP_FIELDS: tuple[str, ...] = (
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "store_and_fwd_flag",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "Airport_fee",
)

PICKUP_RAW = "tpep_pickup_datetime"
DROPOFF_RAW = "tpep_dropoff_datetime"


@dataclass(frozen=True)
class CleaningRules:
    """Validation bounds. Lower bounds are exclusive, upper bounds inclusive."""

    required: tuple[str, ...] = (PICKUP_RAW, DROPOFF_RAW, "trip_distance", "total_amount")
    distance: tuple[float, float] = (0.0, 100.0)
    amount: tuple[float, float] = (0.0, 500.0)
    passengers: tuple[float, float] = (0.0, 9.0)
    pickup: str = PICKUP_RAW
    dropoff: str = DROPOFF_RAW


# Values that replace a missing optional field.
FILL_DEFAULTS: dict[str, object] = {
    "RatecodeID": 1.0,
    "store_and_fwd_flag": "N",
    "congestion_surcharge": 0.0,
    "Airport_fee": 0.0,
}

# Order in which cleaning rules are reported; a rejected row is tagged with the first it fails.
RULE_ORDER: tuple[str, ...] = (
    "required_fields",
    "distance_range",
    "amount_range",
    "passenger_range",
    "time_order",
)


@dataclass(frozen=True)
class Bands:
    """Edges of the distance bands and parts of the day."""

    short_max_miles: float = 2.0
    medium_max_miles: float = 10.0
    morning_start: int = 6
    afternoon_start: int = 12
    evening_start: int = 17
    night_start: int = 22
    weekend_days: tuple[int, ...] = (1, 7)  # Sunday and Saturday, with 1 = Sunday
    fare_per_mile_min_distance: float = 0.1


# Parts of the day in reporting order.
DAYPARTS: tuple[str, ...] = ("Morning", "Afternoon", "Evening", "Night")

# Payment codes and their labels, as the meter vendors define them.
PAYMENT_LABELS: tuple[tuple[int, str], ...] = (
    (1, "Credit Card"),
    (2, "Cash"),
    (3, "No Charge"),
    (4, "Dispute"),
    (5, "Unknown"),
    (6, "Voided Trip"),
)

# Rush periods as half-open hour spans [start, end).
RUSH_PERIODS: tuple[tuple[str, int, int], ...] = (
    ("Morning Rush", 7, 10),
    ("Evening Rush", 16, 19),
)

CLUSTER_FEATURES: tuple[str, ...] = (
    "trip_distance",
    "trip_duration_min",
    "total_amount",
    "fare_per_mile",
    "avg_speed_mph",
    "passenger_count",
)

REGRESSION_FEATURES: tuple[str, ...] = (
    "trip_distance",
    "trip_duration_min",
    "passenger_count",
    "pickup_hour",
    "pickup_weekday",
    "payment_type",
)


@dataclass(frozen=True)
class SegmentationParams:
    ks: tuple[int, ...] = (2, 3, 4, 5, 6)
    seed: int = 42
    max_iter: int = 50
    tol: float = 1e-4
    fallback_k: int = 3
    min_speed: float = 1.0
    max_speed: float = 80.0


@dataclass(frozen=True)
class ForestParams:
    num_trees: int = 30
    max_depth: int = 8
    seed: int = 42
    train_weight: float = 0.8
    test_weight: float = 0.2
    split_seed: int = 42
    min_amount: float = 2.0
    max_amount: float = 200.0


@dataclass(frozen=True)
class JobSettings:
    """Everything the end-to-end job needs besides its paths."""

    rules: CleaningRules = field(default_factory=CleaningRules)
    bands: Bands = field(default_factory=Bands)
    segmentation: SegmentationParams = field(default_factory=SegmentationParams)
    forest: ForestParams = field(default_factory=ForestParams)
    busiest_days: int = 10
    plausible_speed: tuple[float, float] = (0.0, 100.0)
