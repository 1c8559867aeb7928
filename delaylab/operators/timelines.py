"""Change detection between consecutive reported months or years for each airport.

Reports are reduced to distinct periods first, so a window partition holds at most one row per
calendar month, regardless of how many reports an airport has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lag,
    lead,
    min_by,
    struct,
    when,
)

from delaylab.functions.months import (
    is_month_label,
    label_to_number,
    label_year,
    number_to_label,
)
from delaylab.functions.spellings import parse_carrier_names
from delaylab.schemas import AIRPORT, AIRPORT_NAME, CARRIERS, TIME_LABEL


def find_reporting_gaps(reports: DataFrame) -> DataFrame:
    """Find the ranges of missing months between each airport's reported months."""
    month = col("month")
    prev_month = col("previous")
    return (
        _get_adjacent_periods(_parse_report_periods(reports), "month")
        .filter(month - prev_month > 1)
        .select(
            AIRPORT,
            number_to_label(prev_month + 1).alias("first_missing"),
            number_to_label(month - 1).alias("last_missing"),
            (month - prev_month - 1).alias("n_months"),
        )
    )


def build_name_history(reports: DataFrame) -> DataFrame:
    """Return one row per run of reported months in which an airport's name was unchanged.

    Each month uses its most frequently reported name, with ties broken by code point order.
    """
    airport_window = Window.partitionBy(AIRPORT).orderBy("month")
    name_changed = col(AIRPORT_NAME) != lag(AIRPORT_NAME).over(airport_window)
    return (
        _parse_report_periods(reports)
        .filter(isnotnull(AIRPORT_NAME))
        .groupBy(AIRPORT, "month", AIRPORT_NAME)
        .count()
        .groupBy(AIRPORT, "month")
        .agg(
            min_by(AIRPORT_NAME, struct(-col("count"), AIRPORT_NAME)).alias(
                AIRPORT_NAME
            )
        )
        .withColumn("renamed", name_changed)
        .withColumn("spell", count_if("renamed").over(airport_window))
        .groupBy(AIRPORT, "spell", AIRPORT_NAME)
        .agg(
            number_to_label(F.min("month")).alias("first_month"),
            number_to_label(F.max("month")).alias("last_month"),
            count("*").alias("n_months"),
        )
        .drop("spell")
    )


def carrier_changes(reports: DataFrame) -> DataFrame:
    """Find carriers that ``entered`` or ``left`` an airport since its previous year with carriers.

    Empty carrier lists are treated as missing, so years with only empty lists are skipped.
    """
    deduplicated_df = (
        _parse_report_periods(reports).select(AIRPORT, "year", CARRIERS).distinct()
    )
    carrier_lists = deduplicated_df.filter(col(CARRIERS).rlike("[^ ,]"))
    carrier_years = carrier_lists.select(
        AIRPORT, "year", explode(parse_carrier_names(col(CARRIERS))).alias("carrier")
    ).distinct()

    carrier_window = Window.partitionBy(AIRPORT, "carrier").orderBy("year")
    prev_year = col("previous")
    next_year = col("following")
    is_entry = prev_year.isNotNull() & ~prev_year.eqNullSafe(
        lag("year").over(carrier_window)
    )
    is_exit = ~next_year.eqNullSafe(lead("year").over(carrier_window))
    changes = {"entered": when(is_entry, col("year")), "left": when(is_exit, next_year)}
    return (
        carrier_years.join(
            _get_adjacent_periods(carrier_lists, "year"), [AIRPORT, "year"]
        )
        .withColumns(changes)
        .unpivot([AIRPORT, "carrier"], list(changes), "change", "report_year")
        .filter(isnotnull("report_year"))
        .select(AIRPORT, "report_year", "carrier", "change")
    )


def _parse_report_periods(reports: DataFrame) -> DataFrame:
    """Keep reports with an airport and a valid time label, adding ``year`` and a ``month`` index."""
    label = col(TIME_LABEL)
    valid_df = reports.filter(isnotnull(AIRPORT) & is_month_label(label))
    return valid_df.withColumns(
        {"year": label_year(label), "month": label_to_number(label)}
    )


def _get_adjacent_periods(df: DataFrame, period_col: str) -> DataFrame:
    """Return each airport's distinct periods with the ``previous`` and ``following`` period."""
    airport_window = Window.partitionBy(AIRPORT).orderBy(period_col)
    return (
        df.select(AIRPORT, period_col)
        .distinct()
        .withColumn("previous", lag(period_col).over(airport_window))
        .withColumn("following", lead(period_col).over(airport_window))
    )
