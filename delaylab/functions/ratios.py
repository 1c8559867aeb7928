"""Delay label and ratio expressions, with three rules for handling division by zero.

Per-flight ratios return null, so cleaning drops the report. Delay-cause ratios use a denominator
of one. Quality metrics return zero. None of them raises, regardless of ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql.functions import try_divide, when

from delaylab.functions.columns import null_default

# A report is labelled as delayed above this many minutes of delay per flight.
DELAY_THRESHOLD_MINUTES = 15.0


def threshold_label(
    value: Column, threshold: float = DELAY_THRESHOLD_MINUTES
) -> Column:
    """Return 1 if ``value`` is strictly above the threshold, otherwise 0 (including for null)."""
    return when(value > threshold, 1).otherwise(0)


def avg_delay_per_flight(delay_minutes: Column, flights: Column) -> Column:
    """Compute delay minutes per flight. A null flight count defaults to 1; zero returns null."""
    return _per_flight_rate(delay_minutes, flights)


def cancellation_ratio(cancelled: Column, flights: Column) -> Column:
    """Compute the cancellation rate. A null flight count defaults to 1; zero returns null."""
    return _per_flight_rate(cancelled, flights)


def nas_delay_ratio(nas_delay: Column, total_delay: Column) -> Column:
    """Return the aviation system's share of delay, or ``nas_delay`` if the total is not positive."""
    return _delay_share(nas_delay, total_delay)


def carrier_delay_ratio(carrier_delay: Column, total_delay: Column) -> Column:
    """Return the carriers' share of delay, or ``carrier_delay`` if the total is not positive."""
    return _delay_share(carrier_delay, total_delay)


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or null."""
    return when(denominator != 0, try_divide(numerator, denominator)).otherwise(0.0)


def _per_flight_rate(amount: Column, flights: Column) -> Column:
    return try_divide(amount, null_default(flights, 1))


def _delay_share(cause_delay: Column, total_delay: Column) -> Column:
    return cause_delay / when(total_delay > 0, total_delay).otherwise(1)
