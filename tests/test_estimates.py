"""Check that approximate queries stay within their error bounds, using pandas for exact results."""

import random

import pandas as pd
import pytest

from delaylab.operators.features import NUMERIC_FEATURES
from delaylab.plans import features, quality, reports
from delaylab.schemas import AIRPORT, CARRIERS, FLIGHTS, MINUTES, MONTH, TIME_LABEL
from tests import made_up
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    """Write the edge-case reports plus a long tail too large for any sketch to store exactly."""
    rng = random.Random(8)
    long_tail = [
        made_up.report(
            record_id=2**40 + i,
            airport=f"P{int(rng.paretovariate(0.6))}",
            label=f"{rng.choice([2019, 2020])}/01",
            month=rng.choice([1, 2]),
            carriers=f"Air {int(rng.paretovariate(0.05))}",
            flights=rng.randrange(1, 5000),
            minutes=rng.randrange(90_000),
        )
        for i in range(30_000)
    ]
    rows = made_up.make_edge_case_tables()["delay_stats"] + long_tail
    return made_up.write_tables(tmp_path_factory.mktemp("long_tail"), delay_stats=rows)


@pytest.fixture(scope="module")
def history(tables) -> pd.DataFrame:
    return pd.read_parquet(f"{tables}/delay_stats.parquet")


def assert_near_quantile(estimate, values, quantile, rank_error):
    assert (values == estimate).any()
    assert (values < estimate).mean() <= quantile + rank_error
    assert (values <= estimate).mean() >= quantile - rank_error


def test_bin_edges(spark, tables):
    features_df = features.clean_features(spark, tables).toPandas()
    edges = quality.feature_bin_edges(spark, tables).toPandas()
    for name in NUMERIC_FEATURES:
        feature_edges = edges[edges.feature == name].sort_values("k")
        assert (
            list(feature_edges.k) == list(range(1, 32))
            and feature_edges.edge.is_monotonic_increasing
        )
        for k, edge in zip(feature_edges.k, feature_edges.edge):
            assert_near_quantile(edge, features_df[name], k / 32, 0.001)


def test_seasonal_percentiles(spark, tables, history):
    valid_df = history[(history[FLIGHTS] > 0) & history[MONTH].between(1, 12)].dropna(
        subset=MINUTES
    )
    delays = (valid_df[MINUTES] / valid_df[FLIGHTS]).groupby(
        [valid_df[AIRPORT], valid_df[MONTH]]
    )
    rows = reports.seasonal_delay_percentiles(spark, tables).collect()
    assert len(rows) == delays.ngroups
    for airport, month, count, median, p90 in rows:
        values = delays.get_group((airport, month))
        assert count == len(values)
        assert_near_quantile(median, values, 0.5, 0.01)
        assert_near_quantile(p90, values, 0.9, 0.01)


def test_distinct_counts(spark, tables, history):
    valid_df = history.dropna(subset=[AIRPORT, CARRIERS])
    years = (
        valid_df[TIME_LABEL]
        .astype(object)
        .str.extract(r"\A([0-9]{4})/(?:0[1-9]|1[0-2])\Z")[0]
    )
    periods = {"all": valid_df, **dict(list(valid_df.groupby(years)))}
    rows = quality.category_cardinality(spark, tables).collect()
    assert sorted(row.period for row in rows) == sorted(periods)
    for period, n_rows, *estimates in rows:
        pairs = periods[period][[AIRPORT, CARRIERS]]
        assert n_rows == len(pairs)
        exact_counts = [*pairs.nunique(), len(pairs.drop_duplicates())]
        assert estimates == pytest.approx(exact_counts, rel=0.05)


def test_frequent_values(spark, tables, history):
    rows = quality.frequent_categories(spark, tables).collect()
    for column in (AIRPORT, CARRIERS):
        counts = history[column].value_counts()
        frequencies = counts / counts.sum()
        estimates = {value: n for category, value, n in rows if category == column}
        assert set(frequencies[frequencies >= 0.01].index) <= set(estimates)
        for value, estimate in estimates.items():
            assert frequencies[value] >= 0.005
            assert abs(estimate - counts[value]) <= 0.005 * counts.sum()


def test_approximate_queries_handle_empty_input(spark, empty_tables):
    assert quality.feature_bin_edges(spark, empty_tables).isEmpty()
    assert quality.frequent_categories(spark, empty_tables).isEmpty()
    assert reports.seasonal_delay_percentiles(spark, empty_tables).isEmpty()
    assert_same_rows(
        quality.category_cardinality(spark, empty_tables), [("all", 0, 0, 0, 0)]
    )
