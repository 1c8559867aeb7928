"""Statistics report schemas and the mapping between CSV headers, message keys and table columns.

``Statistics.Flights.Total`` in a file maps to ``Statistics_Flights_Total`` in a message and
``statistics_flights_total`` in a table. The publisher and consumer derive their keys from the same
headers because a key mismatch would make the consumer silently read nulls.
"""

import re

from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

# Statistics CSV columns in file order, with their target types.
CSV_SCHEMA = StructType(
    [
        StructField("Record.Id", LongType()),
        StructField("Airport.Code", StringType()),
        StructField("Airport.Name", StringType()),
        StructField("Time.Label", StringType()),
        StructField("Time.Month", IntegerType()),
        StructField("Statistics.Carriers.Names", StringType()),
        StructField("Statistics.Flights.Total", IntegerType()),
        StructField("Statistics.Flights.Cancelled", IntegerType()),
        StructField("Statistics.Minutes Delayed.Total", IntegerType()),
        StructField(
            "Statistics.Minutes Delayed.National Aviation System", IntegerType()
        ),
        StructField("Statistics.Minutes Delayed.Carrier", IntegerType()),
    ]
)

# Table column names for the same fields.
RECORD_ID = "record_id"
AIRPORT = "airport_code"
AIRPORT_NAME = "airport_name"
TIME_LABEL = "time_label"
MONTH = "time_month"
CARRIERS = "statistics_carriers_names"
FLIGHTS = "statistics_flights_total"
CANCELLED = "statistics_flights_cancelled"
MINUTES = "statistics_minutes_delayed_total"
NAS_MINUTES = "statistics_minutes_delayed_national_aviation_system"
CARRIER_MINUTES = "statistics_minutes_delayed_carrier"

# Report fields stored in the document collection.
DOCUMENT_COLUMNS = (AIRPORT, AIRPORT_NAME, TIME_LABEL, FLIGHTS, MINUTES, CARRIERS)


def message_key(header: str) -> str:
    """Convert a CSV header to a JSON key, collapsing runs of punctuation and spaces to ``_``."""
    return re.sub(r"[\W_]+", "_", header)


def column_name(header: str) -> str:
    """Convert a CSV header or message key to a table column name."""
    return message_key(header).lower()


def build_message_schema(csv_schema: StructType) -> StructType:
    """Derive the message schema from a CSV schema by converting its headers to message keys."""
    return StructType(
        [StructField(message_key(f.name), f.dataType) for f in csv_schema]
    )


REPORT_MESSAGE_SCHEMA = build_message_schema(CSV_SCHEMA)

_FIELD_BY_COLUMN = {column_name(field.name): field for field in REPORT_MESSAGE_SCHEMA}
DOCUMENT_MESSAGE_SCHEMA = StructType(
    [_FIELD_BY_COLUMN[name] for name in DOCUMENT_COLUMNS]
)
