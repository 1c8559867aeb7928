"""Delay per flight by airport, month, cause and carrier.

Reports can be heavily skewed toward hub airports, so every query starts with a map-side partial
aggregation. Window functions then process at most one row per airport and calendar month.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    explode,
    grouping_id,
    lit,
    percentile_approx,
    regr_slope,
    row_number,
    stddev_samp,
    try_divide,
    when,
)

from delaylab.functions import months, ratios
from delaylab.functions.columns import null_default, sum_or_zero
from delaylab.functions.spellings import parse_carrier_names
from delaylab.schemas import (
    AIRPORT,
    CANCELLED,
    CARRIER_MINUTES,
    CARRIERS,
    FLIGHTS,
    MINUTES,
    MONTH,
    NAS_MINUTES,
    TIME_LABEL,
)

AIRPORT_MONTH_KEYS = (AIRPORT, TIME_LABEL)
TRAFFIC_COLUMNS = ("reports", "flights", "minutes")
PROFILE_COLUMNS = (
    "avg_delay",
    "cancellation_ratio",
    "nas_delay_ratio",
    "carrier_delay_ratio",
)

_CAUSE_COLUMNS = ("nas_minutes", "carrier_minutes")


def has_traffic() -> Column:
    """Return whether a report has an airport, a positive flight count and non-null minutes."""
    return col(AIRPORT).isNotNull() & (col(FLIGHTS) > 0) & col(MINUTES).isNotNull()


def traffic_aggs() -> list[Column]:
    """Return the ``reports``, ``flights`` and ``minutes`` aggregates over raw reports."""
    return [
        count("*").alias("reports"),
        F.sum(FLIGHTS).alias("flights"),
        F.sum(MINUTES).alias("minutes"),
    ]


def report_delay_per_flight() -> Column:
    """Return the delay per flight for a single report."""
    return ratios.avg_delay_per_flight(col(MINUTES), col(FLIGHTS))


def delayed_reports() -> Column:
    """Return an aggregate counting raw reports labelled delayed by their own delay per flight."""
    return F.sum(ratios.threshold_label(report_delay_per_flight())).alias(
        "delayed_reports"
    )


def avg_delay() -> Column:
    """Return the delay per flight for a row aggregated with :func:`traffic_aggs`."""
    return ratios.avg_delay_per_flight(col("minutes"), col("flights"))


def with_delay_metrics(totals: DataFrame) -> DataFrame:
    """Add ``avg_delay`` and ``is_delayed`` to rows aggregated with :func:`traffic_aggs`."""
    return totals.withColumns(
        {"avg_delay": avg_delay(), "is_delayed": ratios.threshold_label(avg_delay())}
    )


def aggregate_monthly_totals(reports: DataFrame) -> DataFrame:
    """Sum traffic, cancellations and delay minutes by cause per airport and valid month."""
    return (
        _filter_valid_reports(reports)
        .groupBy(*AIRPORT_MONTH_KEYS)
        .agg(*traffic_aggs(), sum_or_zero(CANCELLED).alias("cancelled"), *_cause_aggs())
    )


def airport_month_delays(reports: DataFrame) -> DataFrame:
    """Return each airport-month's delay metrics, cancellation ratio and delay ratios by cause."""
    cancellation_ratio = ratios.cancellation_ratio(col("cancelled"), col("flights"))
    return (
        with_delay_metrics(aggregate_monthly_totals(reports))
        .withColumns({"cancellation_ratio": cancellation_ratio, **_cause_ratios()})
        .drop("cancelled", *_CAUSE_COLUMNS)
    )


def build_airport_profiles(reports: DataFrame, min_months: int = 12) -> DataFrame:
    """Compute all-time ``PROFILE_COLUMNS`` for airports with at least ``min_months`` of data."""
    sums = [
        F.sum(name).alias(name)
        for name in ("flights", "minutes", "cancelled", *_CAUSE_COLUMNS)
    ]
    cancellation_ratio = ratios.cancellation_ratio(col("cancelled"), col("flights"))
    metrics = {
        "avg_delay": avg_delay(),
        "cancellation_ratio": cancellation_ratio,
        **_cause_ratios(),
    }
    return (
        aggregate_monthly_totals(reports)
        .groupBy(AIRPORT)
        .agg(count("*").alias("n_months"), *sums)
        .filter(col("n_months") >= min_months)
        .withColumns(metrics)
        .select(AIRPORT, *PROFILE_COLUMNS)
    )


def roll_up_cause_shares(reports: DataFrame) -> DataFrame:
    """Aggregate delay minutes by cause per airport and year, per airport, per year and overall."""
    yearly_totals = (
        _filter_valid_reports(reports)
        .groupBy(AIRPORT, _report_year())
        .agg(*traffic_aggs(), *_cause_aggs())
    )
    # Level names are indexed by Spark's grouping id for a cube over airport and year.
    level = lit(["airport_year", "airport", "year", "all"])[grouping_id().cast("int")]
    sum_columns = (*TRAFFIC_COLUMNS, *_CAUSE_COLUMNS)
    other_minutes = col("minutes") - col("nas_minutes") - col("carrier_minutes")
    return (
        yearly_totals.cube(AIRPORT, "report_year")
        .agg(level.alias("level"), *[F.sum(name).alias(name) for name in sum_columns])
        .select("level", AIRPORT, "report_year", *sum_columns)
        .withColumns({"other_minutes": other_minutes, **_cause_ratios()})
    )


def worst_airports(reports: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's ``top_n`` airports by delay per flight.

    Ties are broken by most flights, then by airport code. Spark keeps only ``top_n`` rows per
    month in each task before shuffling for the ranking.
    """
    rank_window = Window.partitionBy(TIME_LABEL).orderBy(
        desc("avg_delay"), desc("flights"), AIRPORT
    )
    return (
        with_delay_metrics(aggregate_monthly_totals(reports))
        .withColumn("delay_rank", row_number().over(rank_window))
        .filter(col("delay_rank") <= top_n)
        .select(TIME_LABEL, "delay_rank", AIRPORT, "flights", "minutes", "avg_delay")
    )


def compute_carrier_exposure(reports: DataFrame) -> DataFrame:
    """Sum the full traffic and delay of every report that lists a carrier, per carrier and year.

    An airport's carrier list repeats across months, so reports are pre-aggregated by list and each
    list is parsed once per airport and year.
    """
    carrier_list_totals = (
        _filter_valid_reports(reports)
        .filter(col(CARRIERS).isNotNull())
        .groupBy(AIRPORT, _report_year(), CARRIERS)
        .agg(*traffic_aggs(), delayed_reports())
    )
    return (
        carrier_list_totals.withColumn(
            "carrier", explode(parse_carrier_names(col(CARRIERS)))
        )
        .groupBy("carrier", "report_year")
        .agg(
            F.sum("reports").alias("reports"),
            F.sum("delayed_reports").alias("delayed_reports"),
            count_distinct(AIRPORT).alias("airports"),
            F.sum("flights").alias("flights"),
            F.sum("minutes").alias("minutes"),
        )
        .withColumn("avg_delay", avg_delay())
    )


def build_monthly_series(reports: DataFrame) -> DataFrame:
    """Return :func:`aggregate_monthly_totals` with delay metrics and a sequential ``month``."""
    totals = with_delay_metrics(aggregate_monthly_totals(reports))
    return totals.withColumn("month", months.label_to_number(col(TIME_LABEL)))


def trailing_year_delay(reports: DataFrame) -> DataFrame:
    """Compute each airport-month's trailing 12-month delay, year-ago delay and delayed streak.

    Windows range over calendar months, so a month without reports leaves a gap in the trailing
    window and resets the streak.
    """
    month = col("month")
    is_delayed = col("is_delayed") == 1
    airport_window = Window.partitionBy(AIRPORT).orderBy("month")
    trailing_window = airport_window.rangeBetween(-11, 0)
    prev_month_delayed = (
        null_default(F.max("is_delayed").over(airport_window.rangeBetween(-1, -1)), 0)
        == 1
    )
    return (
        build_monthly_series(reports)
        .withColumn("run_start", when(is_delayed & ~prev_month_delayed, month))
        .select(
            *AIRPORT_MONTH_KEYS,
            "avg_delay",
            (
                F.sum("minutes").over(trailing_window)
                / F.sum("flights").over(trailing_window)
            ).alias("trailing_avg_delay"),
            count("*").over(trailing_window).cast("int").alias("months_present"),
            F.max("avg_delay")
            .over(airport_window.rangeBetween(-12, -12))
            .alias("year_ago_avg_delay"),
            when(is_delayed, month - F.max("run_start").over(airport_window) + 1)
            .otherwise(0)
            .alias("delayed_streak"),
        )
    )


def delay_anomalies(
    reports: DataFrame,
    lookback_months: int = 24,
    min_months: int = 12,
    min_z_score: float = 3.0,
) -> DataFrame:
    """Return the airport-months whose delay z-score exceeds ``min_z_score``.

    The baseline is the airport's preceding ``lookback_months`` calendar months. It must contain at
    least ``min_months`` reported months and have non-zero variance.
    """
    baseline_window = (
        Window.partitionBy(AIRPORT).orderBy("month").rangeBetween(-lookback_months, -1)
    )
    excess_delay = col("avg_delay") - col("usual_delay")
    return (
        build_monthly_series(reports)
        .select(
            *AIRPORT_MONTH_KEYS,
            "avg_delay",
            count("*").over(baseline_window).alias("months_compared"),
            avg("avg_delay").over(baseline_window).alias("usual_delay"),
            stddev_samp("avg_delay").over(baseline_window).alias("deviation"),
        )
        .withColumn("z_score", try_divide(excess_delay, "deviation"))
        .filter((col("months_compared") >= min_months) & (col("z_score") > min_z_score))
    )


def seasonal_delay_percentiles(reports: DataFrame, accuracy: int = 500) -> DataFrame:
    """Compute the median and 90th percentile of delay per flight by airport and month of year.

    Percentiles come from a mergeable sketch with a relative rank error of at most ``1 / accuracy``.
    """
    percentiles = percentile_approx(report_delay_per_flight(), [0.5, 0.9], accuracy)
    return (
        reports.filter(has_traffic() & col(MONTH).between(1, 12))
        .groupBy(AIRPORT, MONTH)
        .agg(
            count("*").alias("reports"),
            percentiles[0].alias("p50"),
            percentiles[1].alias("p90"),
        )
    )


def fit_airport_trends(reports: DataFrame) -> DataFrame:
    """Fit a least-squares line to the monthly delays of each airport with at least two months."""
    x, y = col("month") / 12, col("avg_delay")
    slope = when(F.min(y) == F.max(y), 0.0).otherwise(regr_slope(y, x))
    return (
        build_monthly_series(reports)
        .groupBy(AIRPORT)
        .agg(
            count("*").alias("n_months"),
            slope.alias("slope_per_year"),
            avg(y).alias("mean_delay"),
            (avg(y) + slope * (F.max(x) - avg(x))).alias("fitted_latest"),
        )
        .filter(col("n_months") >= 2)
    )


def _filter_valid_reports(reports: DataFrame) -> DataFrame:
    return reports.filter(has_traffic() & months.is_month_label(col(TIME_LABEL)))


def _report_year() -> Column:
    return months.label_year(col(TIME_LABEL)).alias("report_year")


def _cause_aggs() -> list[Column]:
    return [
        sum_or_zero(NAS_MINUTES).alias("nas_minutes"),
        sum_or_zero(CARRIER_MINUTES).alias("carrier_minutes"),
    ]


def _cause_ratios() -> dict[str, Column]:
    minutes = col("minutes")
    return {
        "nas_delay_ratio": ratios.nas_delay_ratio(col("nas_minutes"), minutes),
        "carrier_delay_ratio": ratios.carrier_delay_ratio(
            col("carrier_minutes"), minutes
        ),
    }
