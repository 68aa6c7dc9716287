"""CLI entry point for the corpus operators: ``python -m rimewatch.llm --help``."""

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from rimewatch.cli import add_subcommands, run_command
from rimewatch.llm import commands

OPTION_HELP = {
    "containment": "share of a notice's words that a block of text must hold",
    "documents": "Parquet table with doc_id, text and, for mixing, source",
    "end_id": "token id that is appended to each document",
    "labelled": "Parquet table of text and is_random to train on; by default it is generated",
    "max_epochs": "how many times its own words a source may give at most",
    "model": "SentencePiece model file",
    "output": "new folder that the result is stored in",
    "samples": "length of a fingerprint",
    "seed": "seed of the random draws",
    "shards": "number of shards",
    "shingle_words": "words in a shingle",
    "similarity": "Jaccard similarity from which two texts are duplicates",
    "slack": "share by which a shard may exceed the mean, so that fewer rows move",
    "tokenizer": "JSON file of a byte-level byte-pair tokenizer",
    "volume": "words of the mix, as a multiple of the words of the corpus",
    "weights": "CSV file with the header source,weight",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a corpus job, print its report as JSON, and return the exit code."""
    parser = argparse.ArgumentParser(prog="python -m rimewatch.llm")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    add_subcommands(subparsers.add_parser, commands, OPTION_HELP)
    options = vars(parser.parse_args(argv))
    return run_command(options.pop("command"), options, spark)


if __name__ == "__main__":
    sys.exit(main())
