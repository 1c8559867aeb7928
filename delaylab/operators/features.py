"""Derive the label, regression target and model features from reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, isnan

from delaylab.functions import ratios
from delaylab.functions.columns import any_null, cast_columns
from delaylab.schemas import (
    AIRPORT,
    CANCELLED,
    CARRIER_MINUTES,
    CARRIERS,
    FLIGHTS,
    MINUTES,
    MONTH,
    NAS_MINUTES,
    RECORD_ID,
)

ORIGIN = "origin_airport"
CARRIER_LIST = "carrier_flight_id"
LABEL = "is_delayed"
TARGET = "delay_minutes_target"

CATEGORIES = (ORIGIN, CARRIER_LIST)
NUMERIC_FEATURES = (
    "avg_delay_per_flight",
    "cancellation_ratio",
    "nas_delay_ratio",
    "carrier_delay_ratio",
    "month_feature",
)
FEATURE_COLUMNS = (*CATEGORIES, LABEL, TARGET, *NUMERIC_FEATURES)


def get_id_columns(reports: DataFrame) -> list[str]:
    """Return the ``record_id`` column if present; files with an inferred schema may lack it."""
    return [RECORD_ID] if RECORD_ID in reports.columns else []


def delay_features(reports: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per report with the ``keep`` columns followed by ``FEATURE_COLUMNS``.

    The carrier list is treated as a single categorical value. ``is_delayed`` is a threshold on
    ``avg_delay_per_flight``, so that feature leaks the label: a classifier trained on it only
    learns the threshold.
    """
    numeric_columns = (MONTH, FLIGHTS, CANCELLED, MINUTES, NAS_MINUTES, CARRIER_MINUTES)
    column_types = {AIRPORT: "string", CARRIERS: "string"} | dict.fromkeys(
        numeric_columns, "double"
    )
    flights, minutes = col(FLIGHTS), col(MINUTES)
    delay_per_flight = ratios.avg_delay_per_flight(minutes, flights)
    feature_exprs = {
        ORIGIN: col(AIRPORT),
        CARRIER_LIST: col(CARRIERS),
        LABEL: ratios.threshold_label(delay_per_flight),
        TARGET: minutes,
        "avg_delay_per_flight": delay_per_flight,
        "cancellation_ratio": ratios.cancellation_ratio(col(CANCELLED), flights),
        "nas_delay_ratio": ratios.nas_delay_ratio(col(NAS_MINUTES), minutes),
        "carrier_delay_ratio": ratios.carrier_delay_ratio(
            col(CARRIER_MINUTES), minutes
        ),
        "month_feature": col(MONTH),
    }
    return (
        cast_columns(reports, column_types)
        .withColumns(feature_exprs)
        .select(*keep, *FEATURE_COLUMNS)
    )


def is_complete() -> Column:
    """Return whether :func:`clean_features` would keep a row of :func:`delay_features`."""
    return ~any_null(FEATURE_COLUMNS) & ~isnan(greatest(TARGET, *NUMERIC_FEATURES))


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any ``subset`` column (all columns by default)."""
    return df.dropna(how="any", subset=None if subset is None else list(subset))


def clean_features(reports: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Derive features and drop the rows where any feature is null or NaN.

    Reports with zero flights are dropped. A null flight count defaults to one, so it is kept.
    """
    return drop_incomplete(delay_features(reports, keep), FEATURE_COLUMNS)
