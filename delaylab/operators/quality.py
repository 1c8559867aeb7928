"""Data quality checks for missing values, invalid values and duplicates in the raw reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    least,
    length,
    lit,
    min_by,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)
from pyspark.sql.types import IntegralType, StringType, StructField

from delaylab.functions import months
from delaylab.functions.columns import any_null, struct_pack, sum_or_zero
from delaylab.functions.spellings import normalize_airport_code, normalize_carrier_list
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
    TIME_LABEL,
)
from delaylab.sources.tables import create_local_table


def cleaning_loss(reports: DataFrame) -> DataFrame:
    """Count the reports dropped by cleaning per airport, by the first matching drop reason.

    ``kept_null_flights`` counts reports retained only because a null flight count defaults to 1,
    which makes their delay per flight equal to the whole month's delay minutes.
    """
    reasons = {
        "no_category": any_null([AIRPORT, CARRIERS]),
        "no_month": any_null([MONTH]),
        "zero_flights": col(FLIGHTS) == 0,
        "no_measure": any_null([CANCELLED, MINUTES, NAS_MINUTES, CARRIER_MINUTES]),
        "kept": lit(True),
    }
    first_reason = coalesce(
        *[when(condition, name) for name, condition in reasons.items()]
    )
    outcome = col("fate")
    return (
        reports.withColumn("fate", first_reason)
        .groupBy(AIRPORT)
        .agg(
            count("*").alias("raw_rows"),
            *[count_if(outcome == name).alias(name) for name in reasons],
            count_if((outcome == "kept") & col(FLIGHTS).isNull()).alias(
                "kept_null_flights"
            ),
        )
    )


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile integer and string columns in one scan: null, zero and exact distinct counts, range.

    For strings, the zero count and the range refer to the length in code points.
    """
    unpivoted_df = df.select(
        inline(array(*[_profile_value(df.schema[name]) for name in columns]))
    )
    value_counts = unpivoted_df.groupBy("column_name", "text", "number").agg(
        count("*").alias("n")
    )
    zero_counts = create_local_table(
        df.sparkSession, [(name, 0) for name in columns], "column_name string, n bigint"
    )
    value_or_length = coalesce("number", length("text"))
    n = col("n")
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(n).alias("n_rows"),
            sum_or_zero(when(value_or_length.isNull(), n)).alias("n_null"),
            sum_or_zero(when(value_or_length == 0, n)).alias("n_zero_or_empty"),
            count(value_or_length).alias("n_distinct"),
            F.min(value_or_length).alias("low"),
            F.max(value_or_length).alias("high"),
        )
    )


def implausible_records(reports: DataFrame) -> DataFrame:
    """Return one row per ``record_id`` and violated ``rule``. Rules that evaluate to null pass."""
    label = col(TIME_LABEL)
    is_valid_label = months.is_month_label(label)
    cause_minutes = col(NAS_MINUTES).cast("long") + col(CARRIER_MINUTES)
    rules = {
        "negative": least(FLIGHTS, CANCELLED, MINUTES, NAS_MINUTES, CARRIER_MINUTES)
        < 0,
        "cancelled_over_total": col(CANCELLED) > col(FLIGHTS),
        "causes_over_total": cause_minutes > col(MINUTES),
        "bad_label": ~is_valid_label,
        "month_mismatch": is_valid_label & (months.label_month(label) != col(MONTH)),
    }
    rule_results = array(
        *[when(is_violated, name) for name, is_violated in rules.items()]
    )
    violations = reports.select(RECORD_ID, explode(rule_results).alias("rule")).dropna()
    duplicates = find_duplicate_ids(reports, RECORD_ID).withColumn(
        "rule", lit("repeated")
    )
    return violations.unionByName(duplicates)


def find_duplicate_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Return the IDs of rows that match a row with a smaller ID on all other columns.

    Rows are compared by SHA-256 digest to avoid shuffling long strings. An anti join removes the
    smallest ID of each group. Its join key is the unique ID, so even a very large group of
    duplicates does not cause skew.
    """
    digest = unhex(sha2(to_json(struct_pack(df, exclude=[id_col])), 256))
    min_ids = df.groupBy(digest).agg(F.min(id_col).alias(id_col)).select(id_col)
    return df.select(id_col).join(min_ids, id_col, "left_anti")


def find_spelling_variants(reports: DataFrame) -> DataFrame:
    """Find airports and carrier lists with multiple spellings, which models treat as distinct.

    For each ``standard_value``, return the number of ``spellings``, ``n_rows``, the most frequent
    spelling (``usual_spelling``, ties broken by code point) and the count of other ``stray_rows``.
    """
    value, n = col("category_value"), col("count")
    normalized = when(
        col("category") == AIRPORT, normalize_airport_code(value)
    ).otherwise(normalize_carrier_list(value))
    return (
        reports.unpivot([], [AIRPORT, CARRIERS], "category", "category_value")
        .dropna()
        .groupBy("category", "category_value")
        .count()
        .groupBy("category", normalized.alias("standard_value"))
        .agg(
            count("*").alias("spellings"),
            F.sum(n).alias("n_rows"),
            min_by(value, struct(-n, value)).alias("usual_spelling"),
            (F.sum(n) - F.max(n)).alias("stray_rows"),
        )
        .filter(col("spellings") > 1)
    )


def _profile_value(column: StructField) -> Column:
    """Wrap a column's value in a struct with the same schema for integer and string columns."""
    if not isinstance(column.dataType, (IntegralType, StringType)):
        raise TypeError(
            f"Cannot profile {column.name} of type {column.dataType.simpleString()}"
        )
    value, null = col(column.name), lit(None)
    text, number = (
        (value, null) if isinstance(column.dataType, StringType) else (null, value)
    )
    return struct(
        lit(column.name).alias("column_name"),
        text.cast("string").alias("text"),
        number.cast("long").alias("number"),
    )
