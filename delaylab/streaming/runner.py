"""Run a streaming job once over the available data, or continuously."""

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def with_checkpoint(writer: DataStreamWriter, checkpoint_dir: str) -> DataStreamWriter:
    """Checkpoint the query's offsets and state so that later runs read only new data."""
    return writer.option("checkpointLocation", checkpoint_dir)


def run_available_now(writer: DataStreamWriter, timeout: float | None = None) -> None:
    """Process all currently available data, then stop.

    Propagates query failures and raises ``TimeoutError`` after ``timeout`` seconds. The query is
    stopped in either case.
    """
    _await_termination(writer.trigger(availableNow=True).start(), timeout)


def run_at_interval(writer: DataStreamWriter, interval: str = "1 minute") -> None:
    """Process new data at every ``interval`` until the stream fails or is stopped."""
    _await_termination(writer.trigger(processingTime=interval).start(), timeout=None)


def run_incremental(
    writer: DataStreamWriter, checkpoint_dir: str, timeout: float | None = None
) -> None:
    """Process the data that has arrived since the last run with this checkpoint, then stop."""
    run_available_now(with_checkpoint(writer, checkpoint_dir), timeout)


def _await_termination(query: StreamingQuery, timeout: float | None) -> None:
    try:
        if query.awaitTermination(timeout) is False:
            raise TimeoutError(f"The stream did not finish within {timeout} seconds")
    finally:
        query.stop()
