"""Column expressions shared by the operators: exact money arithmetic, zone-free
time handling and tolerant text parsing. All are built from Spark built-ins, so
they run inside whole-stage code generation."""

from meterflow.functions.rounding import (
    exact_mean,
    exact_sum,
    half_up_ratio,
    mean_from_units,
    round_half_up,
    to_units,
)
from meterflow.functions.timecols import (
    instant_date,
    instant_hour,
    instant_minute,
    instant_to_wall_clock,
    parse_wall_clock_text,
    wall_clock_to_instant,
)
from meterflow.functions.parsing import parse_double, parse_long

__all__ = [
    "exact_mean",
    "exact_sum",
    "half_up_ratio",
    "mean_from_units",
    "round_half_up",
    "to_units",
    "instant_date",
    "instant_hour",
    "instant_minute",
    "instant_to_wall_clock",
    "parse_wall_clock_text",
    "wall_clock_to_instant",
    "parse_double",
    "parse_long",
]
