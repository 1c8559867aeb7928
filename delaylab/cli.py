"""Publish, ingest, analyse and report on airport delay statistics."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from delaylab.jobs import workflow
from delaylab.jobs.analysis import Analysis, analyze
from delaylab.jobs.upkeep import load_delivery
from delaylab.models.learners import random_forest, regression_tree, score
from delaylab.models.preparation import LEAK_FREE_INPUTS, MODEL_INPUTS
from delaylab.models.registry import ModelRegistry
from delaylab.operators.delay_reports import AIRPORT_MONTH_KEYS
from delaylab.operators.features import clean_features, get_id_columns
from delaylab.operators.gates import RowCountError
from delaylab.plans.catalog import get_queries, get_query_descriptions
from delaylab.schemas import (
    AIRPORT,
    CSV_SCHEMA,
    DOCUMENT_MESSAGE_SCHEMA,
    REPORT_MESSAGE_SCHEMA,
)
from delaylab.session import build_session
from delaylab.sources import csv_files
from delaylab.sources.addresses import open_store, open_topic
from delaylab.sources.csv_layouts import (
    BY_HEADER,
    LayoutError,
    layout_errors,
    refusing_other_headers,
)
from delaylab.sources.stores import KeyedStore, WriteConflictError
from delaylab.sources.topics import subscribe_to_topic
from delaylab.streaming import aggregates, ingest
from delaylab.streaming.retraining import MIN_GROWTH, Retrainer
from delaylab.streaming.runner import (
    run_available_now,
    run_at_interval,
    with_checkpoint,
)
from delaylab.streaming.scoring import classify_messages
from delaylab.streaming.sinks import upsert_sink

log = logging.getLogger("delaylab")

_MAX_DISPLAY_ROWS = 40
_MODEL_NAME = "model"
# Maps each monitor name to its streaming aggregation and upsert keys.
_MONITORS = {
    "airport-totals": (aggregates.airport_totals, AIRPORT_MONTH_KEYS),
    "daily-volume": (aggregates.daily_volume, ["publish_day"]),
    "latest-report": (aggregates.latest_reports, [AIRPORT]),
}
# Maps CLI options that only some queries accept to the corresponding query parameters.
_QUERY_PARAMETERS = {
    "state": "output_dir",
    "delivery": "delivery",
    "digits": "digits",
    "enforce": "enforce",
}
_USER_ERRORS = (
    AnalysisException,
    RowCountError,
    LayoutError,
    WriteConflictError,
    argparse.ArgumentError,
    csv_files.UnreadableInputError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return 1 for an invalid option, location or input, otherwise 0."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        with layout_errors():
            args.run(build_session(f"delaylab {args.command}"), args)
    except _USER_ERRORS as error:
        log.error("%s", error)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser, using each handler's docstring as its command's help text."""
    parser = argparse.ArgumentParser(prog="delaylab", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name, handler, *option_groups) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    add_command("publish", _publish, _add_csv_options, _add_topic_options)
    add_command(
        "feed", _feed, _add_csv_path_option, _add_topic_options, _add_stream_options
    )

    options = add_command(
        "ingest",
        _ingest,
        _add_topic_options,
        _add_collection_option,
        _add_stream_options,
    )
    _add_const_flag(
        options,
        "--all-fields",
        "fields",
        REPORT_MESSAGE_SCHEMA,
        DOCUMENT_MESSAGE_SCHEMA,
        "not just six",
    )
    mode_group = options.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--quarantine", help="divert messages that would lose data to this store"
    )
    mode_group.add_argument(
        "--drop-republished", action="store_true", help="store each payload once"
    )

    options = add_command("monitor", _monitor, _add_topic_options, _add_stream_options)
    options.add_argument("name", choices=_MONITORS)
    options.add_argument("--table", required=True, help="folder for the table")

    options = add_command("load", _load, _add_csv_path_option, _add_collection_option)
    options.add_argument(
        "--quarantine", required=True, help="store for the rejected lines"
    )
    options.add_argument(
        "--delivery", required=True, help="name under which to load them, once"
    )

    options = add_command(
        "distribute",
        _distribute,
        _add_csv_path_option,
        _add_collection_option,
        _add_topic_options,
    )
    options.add_argument(
        "--delivery", help="name under which folders take the files only once"
    )

    options = add_command("analyze", _analyze, _add_csv_options, _add_analysis_options)
    options.add_argument(
        "--fallback", action="append", default=[], help="read this if --csv fails"
    )
    add_command(
        "analyze-stored", _analyze_stored, _add_collection_option, _add_analysis_options
    )

    relay_options = (
        _add_csv_options,
        _add_topic_options,
        _add_collection_option,
        _add_checkpoint_option,
    )
    add_command("relay", _relay, *relay_options)
    add_command("run", _run, *relay_options, _add_analysis_options)

    add_command(
        "retrain",
        _retrain,
        _add_topic_options,
        _add_stream_options,
        _add_retraining_options,
    )
    add_command("refit", _refit, _add_retraining_options)

    options = add_command("score", _score, _add_csv_options, _add_models_option)
    options.add_argument(
        "--output", required=True, help="new folder for the predictions"
    )
    streaming_options = (
        _add_topic_options,
        _add_collection_option,
        _add_stream_options,
    )
    add_command("classify", _classify, *streaming_options, _add_models_option)

    options = add_command("query", _query)
    options.formatter_class = argparse.RawDescriptionHelpFormatter
    options.epilog = "\n".join(
        f"{name}\n    {description}"
        for name, description in get_query_descriptions().items()
    )
    options.add_argument(
        "name", choices=get_queries(), metavar="NAME", help="see the list below"
    )
    options.add_argument(
        "--data", required=True, help="folder that holds the input tables"
    )
    options.add_argument(
        "--state", help="folder in which the query keeps what it stores"
    )
    options.add_argument(
        "--output", help="new folder for the result; otherwise it is printed"
    )
    options.add_argument(
        "--delivery", help="name under which a load or merge is applied, once"
    )
    options.add_argument(
        "--digits", type=int, help="decimals of the classification report"
    )
    _add_const_flag(
        options, "--enforce", "enforce", True, None, "fail if a row gate does"
    )
    return parser


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish all records from CSV files to a topic."""
    workflow.publish_files(spark, args.csv, open_topic(spark, args.topic), args.schema)


def _feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the CSV files that have arrived in a directory since the last run."""
    lines = refusing_other_headers(csv_files.stream_lines(spark, args.csv), CSV_SCHEMA)
    _run_stream(ingest.publish_csv_lines(lines, open_topic(spark, args.topic)), args)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Consume new messages from a topic and append them to a collection."""
    messages = _subscribe_to_topic(spark, args)
    collection = open_store(spark, args.collection)
    if args.quarantine:
        quarantine = open_store(spark, args.quarantine)
        writer = ingest.append_validated(messages, args.fields, collection, quarantine)
    elif args.drop_republished:
        writer = ingest.append_deduplicated(messages, args.fields, collection)
    else:
        writer = ingest.append_documents(messages, args.fields, collection)
    _run_stream(writer, args)


def _monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute running aggregates over a topic and upsert them into a table."""
    aggregate, keys = _MONITORS[args.name]
    table = KeyedStore(spark, args.table, keys)
    _run_stream(upsert_sink(aggregate(_subscribe_to_topic(spark, args)), table), args)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load valid CSV records directly into a collection and quarantine the rest."""
    stores = (open_store(spark, args.collection), open_store(spark, args.quarantine))
    lines = refusing_other_headers(csv_files.read_lines(spark, args.csv), CSV_SCHEMA)
    _show_table("lines", load_delivery(lines, *stores, args.delivery))


def _distribute(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load CSV files of any layout into a collection and publish their records to a topic."""
    table = open_store(spark, args.collection)
    topic = open_topic(spark, args.topic)
    workflow.load_and_publish(spark, args.csv, table, topic, args.delivery)


def _analyze(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit and evaluate the three models on CSV files."""
    paths = [args.csv, *args.fallback]
    _output_analysis(
        spark,
        workflow.analyze_files(spark, paths, args.schema, args.inputs),
        args.output,
    )


def _analyze_stored(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit and evaluate the three models on a collection that contains all fields."""
    _output_analysis(
        spark,
        analyze(open_store(spark, args.collection).read(), args.inputs),
        args.output,
    )


def _relay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish CSV files and ingest them into a collection with all their fields."""
    topic = open_topic(spark, args.topic)
    collection = open_store(spark, args.collection)
    workflow.publish_and_ingest(
        spark, args.csv, topic, collection, args.checkpoint, args.schema
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish CSV files, ingest them, and analyse the collection."""
    topic = open_topic(spark, args.topic)
    collection = open_store(spark, args.collection)
    result = workflow.ingest_and_analyze(
        spark, args.csv, topic, collection, args.checkpoint, args.schema, args.inputs
    )
    _output_analysis(spark, result.analysis, args.output)


def _retrain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score a topic's messages with the live models, then refit unless --every is set."""
    retrainer = _build_retrainer(spark, args)
    _run_stream(retrainer.writer(_subscribe_to_topic(spark, args)), args)
    if not args.every:
        retrainer.refit()


def _refit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit new models on the reports scored so far and promote those that perform better."""
    _build_retrainer(spark, args).refit()


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score CSV files with the models saved by an analysis run."""
    reports = csv_files.csv_scan(spark, args.csv, args.schema)
    features = clean_features(reports, get_id_columns(reports))
    pipeline = ModelRegistry(spark, args.analysis).load(_MODEL_NAME)
    score(pipeline, features).write.parquet(args.output)


def _classify(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the saved random forest's predictions for a topic's new messages to a collection."""
    pipeline = ModelRegistry(spark, args.analysis).load(_MODEL_NAME)
    prediction_store = open_store(spark, args.collection)
    _run_stream(
        classify_messages(
            _subscribe_to_topic(spark, args), pipeline, "forest", prediction_store
        ),
        args,
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on the tables in a data directory."""
    query = get_queries()[args.name]
    query_kwargs = {}
    for option, parameter in _QUERY_PARAMETERS.items():
        if getattr(args, option) is None:
            continue
        if parameter not in inspect.signature(query).parameters:
            raise argparse.ArgumentError(None, f"{args.name} does not take --{option}")
        query_kwargs[parameter] = getattr(args, option)
    result = query(spark, args.data, **query_kwargs)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show_table(args.name, result)


def _subscribe_to_topic(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return subscribe_to_topic(open_topic(spark, args.topic))


def _build_retrainer(spark: SparkSession, args: argparse.Namespace) -> Retrainer:
    history = clean_features(open_store(spark, args.history).read())
    return Retrainer(
        history, [random_forest(), regression_tree()], args.state, args.min_growth
    )


def _run_stream(writer: DataStreamWriter, args: argparse.Namespace) -> None:
    checkpointed_writer = with_checkpoint(writer, args.checkpoint)
    if args.every:
        run_at_interval(checkpointed_writer, args.every)
    else:
        run_available_now(checkpointed_writer)


def _output_analysis(
    spark: SparkSession, analysis: Analysis, output_dir: str | None
) -> None:
    for title, df in {
        "summary": analysis.summary(),
        **analysis.classifier_reports(),
    }.items():
        _show_table(title, df)
    if output_dir:
        analysis.summary().write.parquet(f"{output_dir}/summary")
        analysis.write_classifier_reports(output_dir)
        ModelRegistry(spark, output_dir).save(_MODEL_NAME, analysis.pipeline)


def _show_table(title: str, df: DataFrame) -> None:
    print(title)
    df.orderBy(*df.columns[:2]).show(_MAX_DISPLAY_ROWS, truncate=60)


def _add_const_flag(
    options: argparse.ArgumentParser,
    flag: str,
    dest: str,
    const,
    default,
    help_text: str,
) -> None:
    options.add_argument(
        flag,
        dest=dest,
        action="store_const",
        const=const,
        default=default,
        help=help_text,
    )


def _add_csv_path_option(options: argparse.ArgumentParser) -> None:
    options.add_argument("--csv", required=True, help="CSV file, folder or glob")


def _add_csv_options(options: argparse.ArgumentParser) -> None:
    _add_csv_path_option(options)
    help_text = (
        "take the columns' types from the data; all files must have the same header"
    )
    _add_const_flag(options, "--infer-schema", "schema", None, BY_HEADER, help_text)


def _add_topic_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--topic", required=True, help="folder, or kafka://host:port/name"
    )


def _add_collection_option(options: argparse.ArgumentParser) -> None:
    help_text = "folder, or mongodb://host/database.collection"
    options.add_argument("--collection", required=True, help=help_text)


def _add_checkpoint_option(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--checkpoint", required=True, help="folder for the stream's progress"
    )


def _add_stream_options(options: argparse.ArgumentParser) -> None:
    _add_checkpoint_option(options)
    options.add_argument(
        "--every", help="keep running at this interval, such as '30 seconds'"
    )


def _add_retraining_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--history", required=True, help="reports for the first models"
    )
    options.add_argument(
        "--state", required=True, help="folder for models, scores and decisions"
    )
    help_text = "share by which the training rows must grow before a refit"
    options.add_argument("--min-growth", type=float, default=MIN_GROWTH, help=help_text)


def _add_models_option(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--analysis", required=True, help="the output folder of an analysis"
    )


def _add_analysis_options(options: argparse.ArgumentParser) -> None:
    help_text = "leave out the input that the label is a threshold on"
    _add_const_flag(
        options, "--leak-free", "inputs", LEAK_FREE_INPUTS, MODEL_INPUTS, help_text
    )
    options.add_argument(
        "--output", help="new folder for the reports and the fitted models"
    )
