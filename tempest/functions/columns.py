"""Scalar column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fahrenheit to Celsius factor, computed in double precision exactly as 5.0 / 9.0.
FAHRENHEIT_TO_CELSIUS = 5.0 / 9.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def celsius(fahrenheit: str | Column = "temperature") -> Column:
    """(t - 32) * (5 / 9) in double precision, in that order of operations."""
    return (_col(fahrenheit) - F.lit(32.0)) * F.lit(FAHRENHEIT_TO_CELSIUS)


def epoch_window_start(ts_ms: str | Column, size_ms: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``size_ms`` holding ``ts_ms``.

    Uses a non-negative remainder, so negative times floor like every other time.
    """
    t = _col(ts_ms)
    return t - F.pmod(t, F.lit(size_ms).cast("bigint"))


def _only_ascii_digits(text: Column) -> Column:
    return (F.length(text) > 0) & (F.length(F.translate(text, "0123456789", "")) == 0)


def digits_to_int(text: Column) -> Column:
    """``text`` as a 32-bit int when it is one or more ASCII digits that fit, else null."""
    return F.when(_only_ascii_digits(text), text.try_cast("int"))


def sensor_number(sensor_id: str | Column = "id") -> Column:
    """Integer between the first '_' and the next '_' (or the end) of a sensor id.

    Null when the id has no '_' or that text is not only ASCII digits fitting 32 bits.
    Leading zeros are accepted, so 'sensor_007' gives 7.
    """
    part = F.split_part(_col(sensor_id), F.lit("_"), F.lit(2))
    has_sep = F.instr(_col(sensor_id), "_") > 0
    return F.when(has_sep, digits_to_int(part)).cast("int")


def tags_for(temperature: str | Column = "temperature", cutoff: float = 40.0) -> Column:
    """['cold', 'low'] strictly below the cut-off, otherwise ['hot', 'high']."""
    return F.when(
        _col(temperature) < F.lit(cutoff), F.array(F.lit("cold"), F.lit("low"))
    ).otherwise(F.array(F.lit("hot"), F.lit("high")))


def parse_coded_line(line: str | Column = "line") -> Column:
    """Parse ``CODE|TIMESTAMP`` into struct<status, code, ts_ms>.

    Trailing empty fields are dropped first. Fewer than two fields, or a second
    field that is not an optional sign and ASCII digits fitting a 64-bit integer,
    is 'malformed' with null code and time. Two fields are 'ok'; more are
    'extra_fields' and the rest is ignored. The code is kept exactly as written.
    """
    stripped = F.regexp_replace(_col(line), r"\|+\z", "")
    fields = F.split(stripped, r"\|", -1)
    n = F.size(fields)
    second = F.get(fields, 1)
    ts = F.when(second.rlike(r"^[+-]?[0-9]+\z"), second.try_cast("bigint"))
    good = (n >= 2) & ts.isNotNull()
    status = F.when(~good, F.lit("malformed")).when(n == 2, F.lit("ok")).otherwise(F.lit("extra_fields"))
    return F.struct(
        status.alias("status"),
        F.when(good, F.get(fields, 0)).alias("code"),
        F.when(good, ts).alias("ts_ms"),
    )


DAY_MS = 86_400_000


def utc_day(ts_ms: str | Column = "ts_ms") -> Column:
    """UTC calendar date of an epoch-millisecond time, whatever the session time zone."""
    t = _col(ts_ms)
    return F.date_from_unix_date(((t - F.pmod(t, F.lit(DAY_MS))) / F.lit(DAY_MS)).cast("int"))


def utc_timestamp(text: str | Column) -> Column:
    """Zone-less timestamp text read as UTC (null when it is not a valid timestamp)."""
    return F.concat(_col(text), F.lit("Z")).try_cast("timestamp")


def proper_sensor_id(sensor_id: str | Column = "id") -> Column:
    """The id as ``sensor_<number>`` when it differs from that only in outer spaces, case, '-' or leading zeros, else null."""
    spelled = r"^ *[sS][eE][nN][sS][oO][rR][_-]0*([0-9]+) *\z"
    return F.when(_col(sensor_id).rlike(spelled), F.concat(F.lit("sensor_"), F.regexp_extract(_col(sensor_id), spelled, 1)))
