"""Command-line interface with one subcommand per public function in ``rimewatch.commands``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType
from typing import get_args

from pyspark.sql import SparkSession

from rimewatch import commands
from rimewatch.jobs.warehouse import FAILED
from rimewatch.queries.registry import get_named_queries, get_public_functions
from rimewatch.session import build_session
from rimewatch.sources.folders import Folder

# These streams are long-running and never evict state, so store it on disk instead of the heap.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

OPTION_HELP = {
    "alpha": "significance level",
    "as_of": "ISO 8601 time at which to judge; the present by default",
    "batch_limit": "most files, or Kafka records, in one micro-batch",
    "batches": "Parquet table of batches",
    "counters": "folder of the counter table",
    "data": "folder that holds the input tables as <name>.parquet",
    "dead_letters": "folder of the dead-letter table",
    "documents": "folder of weather_*.json files",
    "end": "ISO 8601 time at which the range ends, included",
    "evidence": "folder for the JSON evidence of each run",
    "frames": "Parquet table of MQTT frames",
    "guess_event_times": "let the time of receipt stand in for an unreadable event time",
    "history": "Parquet table of earlier readings that the raw table continues",
    "interval": "keep running and look for data this often, such as '10 seconds'",
    "journal": "Parquet table of the capture journal",
    "kafka_servers": "bootstrap servers, if the log is a Kafka topic",
    "last": "how many of the newest events to take",
    "lines": "folder of JSON Lines files",
    "loaded_since": "ISO 8601 time from which loaded readings count as new in any case",
    "locations": "Parquet table of machine locations",
    "log": "folder of the envelope log, or its Kafka topic",
    "margin_c": "degrees beyond its range at which a temperature is impossible",
    "metrics": "folder to which the job appends samples of its own metrics",
    "name": "name of the query",
    "output": "folder that the result is stored in",
    "panel": "name of the panel, such as room-ranges; a wrong one lists them all",
    "products": "Parquet table of products",
    "profile": "Parquet table of the signal profile",
    "progress": "folder in which the stream remembers how far it has come",
    "raw": "folder of the raw table",
    "readings": "Parquet table of raw readings",
    "rejects": "folder for the rows that are set aside",
    "room": "id of the only room to show",
    "rule_sheet": "CSV file of the measurement rules",
    "rules": "measurement rules, as a .csv file or a Parquet table",
    "runs": "Parquet table of capture runs",
    "salt_file": "file whose first line is the secret salt",
    "samples": "Parquet table of metric samples",
    "site_id": "site under which the metrics are reported",
    "start": "ISO 8601 time at which the range starts",
    "topic_prefix": "only frames whose topic starts with this are heard",
    "trust_hashes": "only the bridge writes to the log, so look for copies on their own day only",
    "weather": "Parquet table of weather documents",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a subcommand, print its report as JSON, and return the exit code."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    if command is None:
        for name, query in get_named_queries().items():
            print(f"{name:34}{inspect.getdoc(query)}")
        return 0
    return run_command(command, options, spark)


def run_command(
    command: Callable[..., dict],
    options: dict[str, object],
    spark: SparkSession | None = None,
) -> int:
    """Call a command with its parsed options, print its report, and return the exit code."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = spark or build_session(
        f"rimewatch-{command.__name__}", settings=STREAM_SETTINGS
    )
    for option in _keyword_only_parameters(command):
        if _value_type(option) is Folder and options[option.name] is not None:
            options[option.name] = Folder(spark, options[option.name])
    report = command(spark, **options)
    if report:
        print(json.dumps(report))
    return int(report.get("status") == FAILED)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="rimewatch")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )
    add_subcommands(subparsers.add_parser, commands, OPTION_HELP)
    return parser


def add_subcommands(
    add_parser: Callable[..., argparse.ArgumentParser],
    module: ModuleType,
    option_help: Mapping[str, str],
) -> None:
    """Register each public function as a subcommand, with keyword-only parameters as options."""
    for name, command in get_public_functions(module).items():
        summary = inspect.getdoc(command)
        subparser = add_parser(
            name.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for option in _keyword_only_parameters(command):
            flag = "--" + option.name.replace("_", "-")
            subparser.add_argument(
                flag, help=option_help[option.name], **_argument_kwargs(option)
            )


def _argument_kwargs(option: inspect.Parameter) -> dict[str, object]:
    """Return ``add_argument`` kwargs. Folder options remain strings until a session exists."""
    value_type = _value_type(option)
    if value_type is bool:
        return {"action": "store_true"}
    kwargs = (
        {"required": True}
        if option.default is option.empty
        else {"default": option.default}
    )
    return {"type": str if value_type is Folder else value_type, **kwargs}


def _keyword_only_parameters(command: Callable[..., object]) -> list[inspect.Parameter]:
    parameters = inspect.signature(command).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _value_type(option: inspect.Parameter) -> type:
    """Return the annotated type, unwrapping ``T | None`` to ``T``."""
    return next(iter(get_args(option.annotation)), option.annotation)
