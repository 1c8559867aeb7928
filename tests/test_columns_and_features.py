"""Test the column helpers, and check report features against hand-calculated values."""

import pytest
from pyspark.sql.functions import lit

from delaylab.functions import columns
from delaylab.functions.ratios import divide_or_zero
from delaylab.operators import features
from delaylab.schemas import MINUTES, column_name
from delaylab.sources.tables import create_local_table
from tests.comparing import assert_same_rows
from tests.made_up import frame, report

# Inputs (flights, cancelled, total/NAS/carrier delay minutes), then the expected label and four ratios.
CASES = {
    "ordinary": ((100, 2, 2000, 500, 800), (1, 20.0, 0.02, 0.25, 0.4)),
    "on the threshold": ((100, 0, 1500, 300, 600), (0, 15.0, 0.0, 0.2, 0.4)),
    "just over": ((100, 0, 1501, 0, 1501), (1, 15.01, 0.0, 0.0, 1.0)),
    "null flights": ((None, 3, 40, 10, 20), (1, 40.0, 3.0, 0.25, 0.5)),
    "zero flights": ((0, 0, 40, 10, 20), (0, None, None, 0.25, 0.5)),
    "zero minutes": ((50, 1, 0, 7, 0), (0, 0.0, 0.02, 7.0, 0.0)),
    "negative minutes": ((50, 1, -100, 7, 4), (0, -2.0, 0.02, 7.0, 4.0)),
    "null minutes": ((50, 1, None, 7, 4), (0, None, 0.02, 7.0, 4.0)),
    "null cause": ((50, 1, 1000, None, 400), (1, 20.0, 0.02, None, 0.4)),
}


@pytest.fixture
def reports(spark):
    names = ("flights", "cancelled", "minutes", "nas", "carrier")
    rows = [
        report(airport=case, **dict(zip(names, inputs)))
        for case, (inputs, _) in CASES.items()
    ]
    return frame(spark, "delay_stats", rows)


def test_delay_features_apply_division_rules(reports):
    features_df = features.delay_features(reports)
    actual_df = features_df.select(
        features.ORIGIN, features.LABEL, *features.NUMERIC_FEATURES[:4]
    )
    assert_same_rows(
        actual_df, [(case, *expected) for case, (_, expected) in CASES.items()]
    )


def test_clean_features_drops_only_rows_with_null_features(reports):
    complete_cases = [
        (case,) for case, (_, expected) in CASES.items() if None not in expected
    ]
    assert_same_rows(
        features.clean_features(reports).select(features.ORIGIN), complete_cases
    )


@pytest.mark.parametrize("minutes, kept", [("12.5", 1), ("n/a", 0), ("NaN", 0)])
def test_numbers_inferred_as_strings_are_cast_when_valid(spark, minutes, kept):
    reports = frame(spark, "delay_stats", [report()]).withColumn(MINUTES, lit(minutes))
    assert features.clean_features(reports).count() == kept
    assert (
        features.delay_features(reports).filter(features.is_complete()).count() == kept
    )


def test_divide_or_zero(spark):
    df = create_local_table(spark, [(1, 4), (1, 0), (1, None)], "a int, b int")
    assert_same_rows(df.select(divide_or_zero(df.a, df.b)), [(0.25,), (0.0,), (0.0,)])


def test_column_helpers_escape_dots_and_backticks(spark):
    df = spark.range(1).select(
        lit(1).alias("a.b c"), lit(2).alias("`d"), lit(3).alias("e")
    )
    renamed_df = columns.select_rename(df, {"`d": "x", "a.b c": "y"})
    assert renamed_df.first().asDict() == {"x": 2, "y": 1}
    packed_df = df.select("e", columns.struct_pack(df, exclude=["e"]).alias("rest"))
    assert columns.struct_flatten(packed_df, "rest", keep=["e"]).columns == [
        "e",
        "a.b c",
        "`d",
    ]


def test_rename_all_rejects_name_collisions(spark):
    df = spark.range(1).select(lit(1).alias("A.B"), lit(2).alias("a b"))
    with pytest.raises(ValueError, match="same name"):
        columns.rename_all(df, column_name)
