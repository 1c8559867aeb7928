"""Helpers for reading Parquet tables from a data folder and creating small local DataFrames."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

# Per-core input size limit for each micro-batch when processing a backlog of files.
BATCH_BYTES_PER_CORE = 512 * 1024 * 1024

_MAX_FILE_AGE = "3650000d"


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table, which may be a single file or a folder of files."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(get_table_path(data_dir, name))


def create_file_stream_reader(
    spark: SparkSession, max_files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a file stream reader with bounded micro-batches to limit reprocessing after a failure.

    The reader accepts files of any age. By default, Spark skips files more than a week older than
    the newest one, and moved or copied files often keep their original modification time.
    """
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    if max_files_per_batch:
        return reader.option("maxFilesPerTrigger", max_files_per_batch)
    cores = spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", cores * BATCH_BYTES_PER_CORE)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table as a stream of its existing and newly added files."""
    reader = create_file_stream_reader(spark).schema(
        load_table(spark, data_dir, name).schema
    )
    return reader.parquet(get_table_path(data_dir, name), recursiveFileLookup=True)


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from in-memory rows, such as fitted weights.

    Passing the rows as an Arrow table creates a local relation, which needs no Python worker.
    """
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
