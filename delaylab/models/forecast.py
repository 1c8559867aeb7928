"""Forecast an airport's delay per flight one month ahead, using only its own history."""

from functools import partial, reduce

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, coalesce, col, collect_set, when

from delaylab.functions.months import label_year
from delaylab.models.preparation import FEATURES_COLUMN, assemble_features
from delaylab.operators.delay_reports import AIRPORT_MONTH_KEYS, build_monthly_series
from delaylab.parallel import run_concurrently
from delaylab.schemas import AIRPORT, TIME_LABEL
from delaylab.workspace import materialize, collect_aggregates

_HISTORY_FEATURES = (
    "previous",
    "quarter_mean",
    "year_mean",
    "lifetime_mean",
    "year_ago",
)
_RESULT_COLUMNS = (*AIRPORT_MONTH_KEYS, "actual", "previous", "prediction")
# A small ridge penalty keeps the fit well defined despite collinear features.
_REG_PARAM = 0.01


def build_forecast_dataset(reports: DataFrame) -> DataFrame:
    """Build the ``actual`` delay, lag features and rolling means for each airport-month.

    Rows with no data for the previous month are dropped.
    """
    airport_window = Window.partitionBy(AIRPORT).orderBy("month")

    def mean_delay(start: int, end: int = -1) -> Column:
        return avg("avg_delay").over(airport_window.rangeBetween(start, end))

    dataset = build_monthly_series(reports).select(
        *AIRPORT_MONTH_KEYS,
        "month",
        label_year(col(TIME_LABEL)).alias("year"),
        col("avg_delay").alias("actual"),
        mean_delay(-1).alias("previous"),
        mean_delay(-3).alias("quarter_mean"),
        mean_delay(-12).alias("year_mean"),
        mean_delay(Window.unboundedPreceding).alias("lifetime_mean"),
        mean_delay(-12, -12).alias("year_ago"),
    )
    return dataset.filter(col("previous").isNotNull()).withColumn(
        "year_ago", coalesce("year_ago", "year_mean")
    )


def backtest(reports: DataFrame, n_years: int = 3) -> DataFrame:
    """Backtest each of the latest ``n_years`` years with a model trained on all earlier years.

    A single linear regression covers all airports. Its features are the airport's historical means
    and the interaction of its yearly mean with the month of the year, so seasonality scales with
    the airport's delay level. A year with no earlier data uses the previous month as its forecast.
    """
    dataset = materialize(build_forecast_dataset(reports), "cases")
    # Safe to collect: four-digit years bound the size of this list.
    available_years = sorted(
        collect_aggregates(dataset, years=collect_set("year")).years
    )
    test_years = available_years[-n_years:]
    modelled_years = [year for year in test_years if year > available_years[0]]

    year_col = col("year")
    naive = dataset.filter(year_col.isin(test_years) & ~year_col.isin(modelled_years))
    inputs = _with_features(dataset)
    forecasts = run_concurrently(
        reports.sparkSession,
        [partial(_forecast_year, inputs, y) for y in modelled_years],
    )
    results = [naive.withColumn("prediction", col("previous")), *forecasts]
    return reduce(
        DataFrame.unionByName, [df.select(*_RESULT_COLUMNS) for df in results]
    )


def _with_features(df: DataFrame) -> DataFrame:
    seasonal = {
        f"season_{month}": when(col("month") % 12 == month, col("year_mean")).otherwise(
            0.0
        )
        for month in range(12)
    }
    return assemble_features([*_HISTORY_FEATURES, *seasonal]).transform(
        df.withColumns(seasonal)
    )


def _forecast_year(inputs: DataFrame, year: int) -> DataFrame:
    # Solve least squares in one pass; ``LinearRegression`` needs a second pass for its summary.
    learner = GeneralizedLinearRegression(
        featuresCol=FEATURES_COLUMN, labelCol="actual", regParam=_REG_PARAM
    )
    model = learner.fit(inputs.filter(col("year") < year))
    return model.transform(inputs.filter(col("year") == year))
