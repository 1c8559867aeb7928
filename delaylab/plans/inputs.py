"""Load the tables in a data directory in the formats the jobs expect."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from delaylab.functions.columns import rename_all
from delaylab.functions.csv_codec import csv_decode
from delaylab.operators.features import clean_features
from delaylab.operators.sampling import with_split
from delaylab.schemas import CSV_SCHEMA, RECORD_ID, column_name
from delaylab.sources.csv_files import write_lines
from delaylab.sources.tables import load_table, get_table_path
from delaylab.sources.topics import FolderTopic
from delaylab.workspace import create_scratch_dir


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new scratch directory."""
    return output_dir or create_scratch_dir(spark, "output")


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all historical reports, typed but not cleaned."""
    return load_table(spark, data_dir, "delay_stats")


def load_split_history(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Load clean historical features with ``record_id`` and its train/test split (``side``)."""
    return with_split(
        clean_features(history(spark, data_dir), [RECORD_ID, *keep]), key=RECORD_ID
    )


def load_delivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the archived CSV lines of all deliveries directly into typed records."""
    return rename_all(
        csv_decode(load_table(spark, data_dir, "csv_lines"), CSV_SCHEMA), column_name
    )


def restore_delivered_files(spark: SparkSession, data_dir: str) -> str:
    """Restore all archived lines as CSV files in a scratch directory, and return its path."""
    path = f"{create_scratch_dir(spark, 'deliveries')}/csv"
    write_lines(load_table(spark, data_dir, "csv_lines"), path)
    return path


def open_archived_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    """Open the archived messages as a topic that consumers can subscribe to."""
    return FolderTopic(spark, get_table_path(data_dir, "topic_messages"))
