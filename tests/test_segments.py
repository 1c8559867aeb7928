"""Tests that airport segments satisfy the k-means convergence conditions."""

import os

import numpy as np
import pandas as pd
import pytest

from delaylab.models.segments import with_segments
from delaylab.operators.delay_reports import PROFILE_COLUMNS
from delaylab.plans.reports import airport_segments
from delaylab.sources.tables import create_local_table
from tests import made_up
from tests.comparing import assert_same_rows


def get_unexplained_variance_ratio(pdf: pd.DataFrame, feature_cols) -> float:
    """Assert nearest-centroid assignment and return the within-segment share of total variance."""
    points = (pdf[list(feature_cols)] / pdf[list(feature_cols)].std()).to_numpy()
    centroids = np.array(
        [points[pdf.segment == segment].mean(axis=0) for segment in range(1, 6)]
    )
    assert (np.diff(centroids[:, 0]) >= 0).all()
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(pdf)), pdf.segment - 1]
    assert (assigned_distances <= distances.min(axis=1) + 0.01).all()
    return (assigned_distances**2).sum() / ((points - points.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_five_segments_explain_most_variance(spark, scale):
    pdf = airport_segments(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], scale)
    ).toPandas()
    assert (
        pdf.airport_code.is_unique
        and get_unexplained_variance_ratio(pdf, PROFILE_COLUMNS) <= 0.3
    )


def test_centroids_initialized_from_small_sample_are_refined_on_all_rows(spark):
    rng = np.random.default_rng(6)
    points = rng.normal(0, 1, (400, 2)) + 3 * rng.integers(0, 3, (400, 2))
    df = create_local_table(spark, points.tolist(), "x double, y double")
    assert (
        get_unexplained_variance_ratio(
            with_segments(df, "xy", sample_rows=12).toPandas(), "xy"
        )
        < 0.35
    )


def test_airports_need_twelve_months_and_equal_profiles_share_a_segment(
    spark, tmp_path
):
    airports = {
        "LOW": (12, 1000),
        "SAME": (12, 1000),
        "HIGH": (12, 4000),
        "YOUNG": (11, 9000),
    }
    rows = [
        made_up.report(airport=code, label=f"2020/{month + 1:02d}", minutes=minutes)
        for code, (n_months, minutes) in airports.items()
        for month in [0, *range(n_months)]
    ]
    low_delay_profile = (10.0, 0.02, 0.5, 0.8, 1)
    assert_same_rows(
        airport_segments(spark, made_up.write_tables(tmp_path, delay_stats=rows)),
        [
            ("LOW", *low_delay_profile),
            ("SAME", *low_delay_profile),
            ("HIGH", 40.0, 0.02, 0.125, 0.2, 2),
        ],
    )


def test_empty_input_produces_no_segments(spark, empty_tables):
    assert airport_segments(spark, empty_tables).isEmpty()
