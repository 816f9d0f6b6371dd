"""Column expressions shared by the operators. All are built-in Spark SQL functions, so they stay in
whole-stage code generation."""

from tempest.functions.columns import (
    FAHRENHEIT_TO_CELSIUS,
    celsius,
    digits_to_int,
    epoch_window_start,
    parse_coded_line,
    proper_sensor_id,
    sensor_number,
    tags_for,
    utc_day,
    utc_timestamp,
)

__all__ = [
    "FAHRENHEIT_TO_CELSIUS",
    "celsius",
    "digits_to_int",
    "epoch_window_start",
    "parse_coded_line",
    "proper_sensor_id",
    "sensor_number",
    "tags_for",
    "utc_day",
    "utc_timestamp",
]
