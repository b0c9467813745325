"""Run one corpus operator on a Parquet table or on web archives, and write its result into a new folder."""

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from orderlens import files
from orderlens.llm import (
    decontamination,
    languages,
    licenses,
    pieces,
    secret_scan,
    simhash,
    sketches,
    token_counts,
    token_shards,
    warc,
)
from orderlens.runtime import build_session

Command = Callable[[SparkSession, Namespace], None]

_COMMANDS: dict[Command, dict[str, dict]] = {}

_TOKENIZER_OPTION = {
    "required": True,
    "help": "a .json, .tiktoken or SentencePiece .model file",
}
_SENTENCEPIECE_OPTION = {
    "required": True,
    "help": "a merge-type SentencePiece .model file",
}


def _command(**options: dict) -> Callable[[Command], Command]:
    """Register a function as a subcommand with the given options in addition to ``--input`` and ``--output``."""

    def register(handler: Command) -> Command:
        _COMMANDS[handler] = options
        return handler

    return register


def _numeric_option(default: float, help_text: str) -> dict:
    return {
        "type": type(default),
        "default": default,
        "help": f"{help_text} (default: {default})",
    }


@_command(
    tokenizer=_TOKENIZER_OPTION,
    by={"nargs": "+", "default": [], "help": "columns to group by"},
)
def count_tokens(spark: SparkSession, args: Namespace) -> None:
    """Count documents by token length and report the tokens retained at each context limit."""
    token_counts.length_table(
        spark.read.parquet(args.input), args.tokenizer, args.by
    ).write.parquet(args.output)


@_command()
def scan_licenses(spark: SparkSession, args: Namespace) -> None:
    """Detect the license families in each document's notices."""
    docs = spark.read.parquet(args.input)
    licenses.scan(docs, licenses.train(docs)).write.parquet(args.output)


@_command(
    max_distance=_numeric_option(
        simhash.MAX_DISTANCE, "the most bits in which near duplicates differ"
    )
)
def deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Remove exact and near duplicates, keeping one document per cluster."""
    simhash.deduplicate(
        spark.read.parquet(args.input), max_distance=args.max_distance
    ).write.parquet(args.output)


@_command(
    benchmark={"required": True, "help": "a Parquet table with item_id and text"},
    threshold=_numeric_option(
        decontamination.Search.threshold,
        "the share of an item's shingles that makes a leak",
    ),
)
def decontaminate(spark: SparkSession, args: Namespace) -> None:
    """Remove documents that contain a benchmark item."""
    docs = spark.read.parquet(args.input)
    benchmark = spark.read.parquet(args.benchmark)
    decontamination.decontaminate(
        docs, benchmark, decontamination.Search(args.threshold)
    ).write.parquet(args.output)


@_command(
    labelled={
        "help": "a Parquet table with text and lang to learn from (default: the input)"
    },
    languages={
        "nargs": "+",
        "help": "the languages to keep (default: all that are learned)",
    },
    min_score=_numeric_option(languages.MIN_SCORE, "the lowest score that is kept"),
)
def keep_languages(spark: SparkSession, args: Namespace) -> None:
    """Filter documents to the selected languages."""
    docs = spark.read.parquet(args.input)
    profiles = languages.learn_profiles(spark.read.parquet(args.labelled or args.input))
    languages.filter_by_language(
        docs, profiles, args.languages, args.min_score
    ).write.parquet(args.output)


@_command()
def scan_secrets(spark: SparkSession, args: Namespace) -> None:
    """Report the types and positions of credentials in each document."""
    secret_scan.find_secrets(spark.read.parquet(args.input)).write.parquet(args.output)


@_command(
    length_column={"help": "a column that holds the text's length, to be corrected"}
)
def redact(spark: SparkSession, args: Namespace) -> None:
    """Replace credentials with a placeholder."""
    secret_scan.redact(
        spark.read.parquet(args.input), length=args.length_column
    ).write.parquet(args.output)


@_command(size=_numeric_option(sketches.SKETCH_SIZE, "the hashes in a sketch"))
def sketch(spark: SparkSession, args: Namespace) -> None:
    """Compute a bottom-k sketch of each document's shingle hashes."""
    sketches.sketch_texts(spark.read.parquet(args.input), size=args.size).write.parquet(
        args.output
    )


@_command(model=_SENTENCEPIECE_OPTION)
def encode_pieces(spark: SparkSession, args: Namespace) -> None:
    """Encode each text as SentencePiece ids."""
    pieces.encode(spark.read.parquet(args.input), args.model).write.parquet(args.output)


@_command(model=_SENTENCEPIECE_OPTION)
def decode_pieces(spark: SparkSession, args: Namespace) -> None:
    """Decode each row's SentencePiece ids to text."""
    pieces.decode(spark.read.parquet(args.input), args.model).write.parquet(args.output)


@_command(
    tokenizer=_TOKENIZER_OPTION,
    end_id={"type": int, "required": True, "help": "the id that ends each document"},
)
def write_tokens(spark: SparkSession, args: Namespace) -> None:
    """Write all documents' token ids as compressed shards."""
    token_shards.write_tokens(
        spark.read.parquet(args.input), args.output, args.tokenizer, args.end_id
    )


@_command(
    doc_ids={"type": int, "nargs": "+", "help": "the documents to read (default: all)"}
)
def read_tokens(spark: SparkSession, args: Namespace) -> None:
    """Read documents' token ids back from their shards."""
    token_shards.read_documents(spark, args.input, args.doc_ids).write.parquet(
        args.output
    )


@_command(
    min_revisit_bytes=_numeric_option(
        0, "the size from which a repeated payload is stored only once"
    )
)
def write_archives(spark: SparkSession, args: Namespace) -> None:
    """Write a table of page_id, url and html as WARC files."""
    warc.write_archives(
        spark.read.parquet(args.input), args.output, args.min_revisit_bytes
    )


@_command(
    salvage={
        "action": "store_true",
        "help": "read damaged archives as far as they go, instead of failing",
    }
)
def read_archives(spark: SparkSession, args: Namespace) -> None:
    """Read WARC files into a table of payload chunks."""
    warc.read_chunks(spark, args.input, strict=not args.salvage).write.parquet(
        args.output
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m orderlens.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--input", required=True, help="any path that Spark can read"
        )
        subparser.add_argument(
            "--output", required=True, help="a folder that does not exist yet"
        )
        for name, settings in options.items():
            subparser.add_argument(f"--{name.replace('_', '-')}", **settings)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, failing before any processing if the output path already exists."""
    parser = build_parser()
    args = parser.parse_args(argv)
    spark = build_session()
    if files.exists(spark, args.output):
        parser.error(f"{args.output} exists already.")
    args.run(spark, args)
