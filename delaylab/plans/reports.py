"""Flight delay reports by airport, time period and cause."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from delaylab.jobs.upkeep import (
    add_to_monthly_totals,
    merge_report,
    seed_monthly_totals,
)
from delaylab.models.effects import two_way_effects
from delaylab.models.forecast import backtest
from delaylab.models.segments import with_segments
from delaylab.operators import delay_reports, timelines
from delaylab.operators.delay_reports import AIRPORT_MONTH_KEYS, TRAFFIC_COLUMNS
from delaylab.operators.merges import OUTCOME
from delaylab.plans.inputs import load_delivered_records, history, resolve_output_dir
from delaylab.schemas import AIRPORT, CARRIERS
from delaylab.sources.stores import KeyedStore


def airport_month_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag airport-months averaging over 15 minutes of delay per flight, with shares by cause."""
    return delay_reports.airport_month_delays(history(spark, data_dir))


def monthly_totals_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery: str = "archive",
) -> DataFrame:
    """Merge delivered records into the stored airport-month totals; idempotent per ``delivery``."""
    store = KeyedStore(
        spark, f"{resolve_output_dir(spark, output_dir)}/totals", AIRPORT_MONTH_KEYS
    )
    seed_monthly_totals(history(spark, data_dir), store)
    add_to_monthly_totals(load_delivered_records(spark, data_dir), store, delivery)
    totals = delay_reports.with_delay_metrics(merge_report(store, delivery))
    return totals.select(*AIRPORT_MONTH_KEYS, *TRAFFIC_COLUMNS, "is_delayed", OUTCOME)


def cause_share_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delay minutes by cause for each airport and year, with subtotals."""
    return delay_reports.roll_up_cause_shares(history(spark, data_dir))


def worst_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten airports with the highest delay per flight in each month."""
    return delay_reports.worst_airports(history(spark, data_dir))


def carrier_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delays across the airports each carrier served, by year."""
    return delay_reports.compute_carrier_exposure(history(spark, data_dir))


def carrier_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the years in which a carrier entered or left an airport, creating new carrier lists."""
    return timelines.carrier_changes(history(spark, data_dir))


def airport_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's name history, with the first and last month of each name."""
    return timelines.build_name_history(history(spark, data_dir))


def delay_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months in which an airport's delay was far above its trailing two-year baseline."""
    return delay_reports.delay_anomalies(history(spark, data_dir))


def trailing_year_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's trailing 12-month delay, year-ago delay and delayed-month streak."""
    return delay_reports.trailing_year_delay(history(spark, data_dir))


def seasonal_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delay percentiles by airport and calendar month for planning schedule buffers."""
    return delay_reports.seasonal_delay_percentiles(history(spark, data_dir))


def airport_trend_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend per airport to show where delay per flight is rising or falling."""
    return delay_reports.fit_airport_trends(history(spark, data_dir))


def airport_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster airports into five peer groups by delays, cancellations and delay causes."""
    profiles = delay_reports.build_airport_profiles(history(spark, data_dir))
    return with_segments(profiles, delay_reports.PROFILE_COLUMNS)


def category_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the airport effect on delay per flight, controlling for the carrier list."""
    reports = history(spark, data_dir).filter(
        delay_reports.has_traffic() & isnotnull(CARRIERS)
    )
    return two_way_effects(
        reports, AIRPORT, CARRIERS, delay_reports.report_delay_per_flight()
    )


def next_month_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each airport's one-month-ahead delay forecast on the last three years of actuals."""
    return backtest(history(spark, data_dir))
