"""Decode, validate and profile topic messages. Row-level transforms support streaming and batch."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    arrays_overlap,
    col,
    count,
    element_at,
    explode,
    get,
    json_object_keys,
    lit,
    lower,
    map_keys,
    map_values,
    octet_length,
    replace,
    reverse,
    size,
    transform,
    when,
)
from pyspark.sql.types import IntegralType, LongType, StructType

from delaylab.functions import json_codec, months
from delaylab.functions.columns import (
    null_default,
    rename_all,
    struct_flatten,
    with_computed_once,
)
from delaylab.functions.json_codec import BAD_NUMBER, ENTRIES, RECORD
from delaylab.functions.text_numbers import try_parse_as
from delaylab.schemas import DOCUMENT_MESSAGE_SCHEMA, TIME_LABEL, column_name

PAYLOAD = "payload"
REASON = "reason"


def payload_bytes() -> Column:
    """Return the payload size in bytes, or 0 for a null payload."""
    return null_default(octet_length(PAYLOAD), 0).cast("long")


def decode_documents(
    messages: DataFrame,
    schema: StructType = DOCUMENT_MESSAGE_SCHEMA,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Decode each message to a document with lower-case column names; all null if unparseable."""
    decoded = json_codec.json_decode(messages, schema, PAYLOAD, keep)
    return decoded.toDF(*keep, *map(column_name, schema.names))


def validate_messages(
    messages: DataFrame, schema: StructType = DOCUMENT_MESSAGE_SCHEMA
) -> DataFrame:
    """Add the decoded record, and a rejection ``reason`` if decoding would silently lose data."""
    record = col(RECORD)
    is_blank = reduce(and_, [record[name].isNull() for name in schema.names])
    keys = json_object_keys(col(PAYLOAD).cast("string"))
    reason = (
        when(payload_bytes() == 0, "empty")
        .when(record.isNull(), "not_object")
        .when(is_blank & ~arrays_overlap(keys, lit(schema.names)), "no_known_key")
        .when(col(BAD_NUMBER), "bad_number")
    )
    decoded = json_codec.with_record(messages, schema, PAYLOAD)
    return decoded.withColumn(REASON, reason).drop(BAD_NUMBER)


def get_valid_documents(validated: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the documents from the messages that passed validation."""
    valid_messages = validated.filter(col(REASON).isNull())
    return rename_all(struct_flatten(valid_messages, RECORD, keep), column_name)


def get_dead_letters(validated: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the messages that failed validation, with their rejection reason and raw payload."""
    return validated.filter(col(REASON).isNotNull()).select(
        *keep,
        "message_id",
        "published_at",
        REASON,
        payload_bytes().alias("payload_bytes"),
        PAYLOAD
    )


def recover_reports(
    messages: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Decode parseable messages leniently to recover values that strict decoding sets to null.

    Key matching is case-insensitive and treats dots, spaces and underscores as equivalent. Integers
    may be quoted and are widened to 64 bits. If several keys map to one column, the last is used.
    """
    entries = col(ENTRIES)
    reversed_keys = reverse(transform(map_keys(entries), _normalise_key))
    columns = []
    for field in schema:
        name = column_name(field.name)
        position_from_end = array_position("_names", name).cast("int")
        raw_value = get(map_values(entries), size(entries) - position_from_end)
        data_type = (
            LongType() if isinstance(field.dataType, IntegralType) else field.dataType
        )
        columns.append(try_parse_as(raw_value, data_type).alias(name))
    parsed = json_codec.with_entries(messages, PAYLOAD)
    return with_computed_once(parsed, "_names", reversed_keys).select(*keep, *columns)


def profile_message_keys(
    messages: DataFrame, schema: StructType = DOCUMENT_MESSAGE_SCHEMA
) -> DataFrame:
    """Count parseable messages per top-level key and JSON type, with first and last seen times.

    ``declared`` indicates whether the key is in ``schema``. Publishers use few distinct payload
    schemas, so messages are pre-aggregated by payload schema and only those rows are exploded.
    """
    keys = map_keys(ENTRIES).alias("keys")
    types = transform(map_values(ENTRIES), json_codec.json_type)
    schema_counts = (
        json_codec.with_entries(messages, PAYLOAD, marked=True)
        .groupBy(keys, types.alias("types"))
        .agg(
            count("*").alias("messages"),
            F.min("published_at").alias("first_seen"),
            F.max("published_at").alias("last_seen"),
        )
    )
    position_from_end = array_position(reverse("keys"), col("json_key")).cast("int")
    return (
        schema_counts.withColumn("json_key", explode(array_distinct("keys")))
        .groupBy("json_key", element_at("types", -position_from_end).alias("json_type"))
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("declared", col("json_key").isin(*schema.names))
    )


def compute_publication_lag(messages: DataFrame) -> DataFrame:
    """Count messages per reported month and ``lag_months``, with the cumulative share published."""
    lag = months.months_since(col(TIME_LABEL), months.utc_date(col("published_at")))
    month_window = Window.partitionBy(TIME_LABEL)
    cumulative_messages = F.sum("messages").over(month_window.orderBy("lag_months"))
    return (
        decode_documents(messages, keep=["published_at"])
        .select(TIME_LABEL, lag.alias("lag_months"))
        .dropna()
        .groupBy(TIME_LABEL, "lag_months")
        .agg(count("*").alias("messages"))
        .withColumn(
            "share_arrived", cumulative_messages / F.sum("messages").over(month_window)
        )
    )


def _normalise_key(key: Column) -> Column:
    underscore = lit("_")
    return replace(replace(lower(key), lit("."), underscore), lit(" "), underscore)
