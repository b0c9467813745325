"""Order analytics and low-rating risk scoring on Spark."""

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date
from pathlib import PurePosixPath

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession

from orderlens import plans
from orderlens.jobs import analysis, ingest, refresh, release, scoring
from orderlens.jobs.campaign import Campaign
from orderlens.jobs.offers import CONCURRENT_CALLS
from orderlens.jobs.orders import OrderStore
from orderlens.models.ensemble import load_model, load_models, save_model
from orderlens.models.experiments import Experiment
from orderlens.models.imported import import_xgboost
from orderlens.models.registry import Registry
from orderlens.models.tuning import SearchSpace
from orderlens.plans.inputs import (
    AS_OF_SETTING,
    MODELS_SETTING,
    REQUESTS_SETTING,
    SERVED_VERSION_SETTING,
)
from orderlens.runtime import build_session, session_settings
from orderlens.schemas import SCHEMAS
from orderlens.serving.generators import ChatGenerator
from orderlens.shop import Shop
from orderlens.sources.exports import infer_column_types
from orderlens.sources.stored import StoredTable, read_table
from orderlens.streaming import orders, requests, reviews
from orderlens.streaming.feeds import StreamConfig

Arguments = argparse.Namespace

_MAX_DISPLAY_ROWS = 50

_OPTIONS = {
    "report": {
        "choices": plans.catalog(),
        "metavar": "REPORT",
        "help": "one of the names that 'reports' lists",
    },
    "statement": {"help": "SQL over the orderlens_* views"},
    "model_file": {"help": "a model in XGBoost's JSON format"},
    "table": {"help": "the folder of a table that a job has written"},
    "files": {"nargs": "+", "help": "CSV files or folders of part files"},
    "--csv": {"required": True, "help": "folder with the six CSV files of an export"},
    "--data": {
        "required": True,
        "help": "folder of typed tables: the output of 'ingest', or <table>.parquet files",
    },
    "--output": {"required": True, "help": "where to write"},
    "--save-to": {"help": "store all rows here instead of showing the first ones"},
    "--as-of": {
        "type": date.fromisoformat,
        "help": "the day, YYYY-MM-DD, that judges undated deliveries; else today",
    },
    "--trials": {
        "type": int,
        "default": SearchSpace.trials,
        "help": "number of settings to try",
    },
    "--trees": {
        "type": int,
        "nargs": 2,
        "default": SearchSpace.n_estimators,
        "help": "fewest and most trees to try",
    },
    "--attachments": {"help": "where to put copies of each run's files"},
    "--model": {
        "required": True,
        "help": "a saved model, a registered version's location or a table of trees",
    },
    "--models": {
        "help": "saved models to report on, instead of model_trees.parquet among the tables"
    },
    "--request-log": {
        "help": "requests to report on, instead of score_requests.parquet among the tables"
    },
    "--model-version": {
        "type": int,
        "help": "the version to use, where a table holds several",
    },
    "--registry": {"required": True, "help": "the registry's folder"},
    "--name": {"required": True, "help": "the model's name in the registry"},
    "--description": {"default": "", "help": "a note to keep with the version"},
    "--requests": {"required": True, "help": "files of logged scoring requests"},
    "--format": {
        "choices": ("parquet", "json"),
        "default": "parquet",
        "help": "the format of the input files",
    },
    "--request-files": {
        "required": True,
        "help": "folder of JSON-lines files, with one request body per line",
    },
    "--concurrent-calls": {
        "type": int,
        "default": CONCURRENT_CALLS,
        "help": "most calls to the offer service at once",
    },
    "--experiment": {
        "required": True,
        "help": "the experiment's folder in the log, such as log/low_ratings",
    },
    "--new-updates": {"help": "Parquet files of order updates to take in first"},
    "--new-review-files": {
        "help": "Parquet files of delivered review CSV texts to take in first"
    },
    "--updates": {"required": True, "help": "Parquet files of order updates"},
    "--review-files": {
        "required": True,
        "help": "Parquet files of delivered review CSV texts",
    },
    "--orders": {"required": True, "help": "folder in which files of orders arrive"},
    "--reviews": {"required": True, "help": "folder in which files of reviews arrive"},
    "--lines": {
        "required": True,
        "help": "folder in which files of order lines arrive",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on bad time text instead of setting it aside",
    },
    "--progress": {
        "required": True,
        "help": "where the stream keeps what it needs to resume",
    },
    "--files-per-batch": {
        "type": int,
        "default": StreamConfig.files_per_batch,
        "help": "most files to take at once",
    },
    "--interval": {
        "help": "keep running, with a batch this often, such as '1 minute'; by default end when caught up"
    },
}
_STREAM_OPTIONS = "--format --output --progress --files-per-batch --interval"

_COMMANDS: dict[str, tuple[Callable, list[str]]] = {}


def _command(name: str, options: str) -> Callable:
    def register(handler: Callable) -> Callable:
        _COMMANDS[name] = (handler, options.split())
        return handler

    return register


def _save_or_show(df: DataFrame, args: Arguments) -> None:
    if args.save_to:
        print(StoredTable(df.sparkSession, args.save_to).replace(df).path)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _read_source_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def _load_shop(spark: SparkSession, args: Arguments) -> Shop:
    return Shop.from_folder(spark, args.data, args.as_of)


def _build_stream_run(args: Arguments) -> StreamConfig:
    return StreamConfig(
        args.output, args.progress, args.files_per_batch, args.interval, args.format
    )


@_command("analyze", "--csv --output --as-of --trials --trees --attachments")
def _analyze(spark: SparkSession, args: Arguments) -> None:
    """Ingest a CSV export, compute delivery statistics, then tune, explain, save and log a model."""
    search_space = SearchSpace(args.trials, tuple(args.trees))
    run = analysis.analyze_export(
        spark, args.csv, args.output, args.as_of, search_space, args.attachments
    )
    print(json.dumps(run.record.first().asDict(), default=str))


@_command("ingest", "--csv --output --save-to")
def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Load a CSV export into typed tables, and report each column's source, type and counts."""
    ingest.ingest_export(spark, args.csv, args.output)
    _save_or_show(ingest.describe_stored_columns(spark, args.output), args)


@_command("detect-types", "files --save-to")
def _detect_types(spark: SparkSession, args: Arguments) -> None:
    """Infer the column types of CSV files that have no schema."""
    _save_or_show(
        infer_column_types(
            spark, {PurePosixPath(path).stem: path for path in args.files}
        ),
        args,
    )


@_command(
    "report", "report --data --as-of --models --model-version --request-log --save-to"
)
def _report(spark: SparkSession, args: Arguments) -> None:
    """Run a built-in report."""
    overrides = {
        AS_OF_SETTING: args.as_of,
        MODELS_SETTING: args.models,
        SERVED_VERSION_SETTING: args.model_version,
        REQUESTS_SETTING: args.request_log,
    }
    with session_settings(
        spark,
        {name: str(value) for name, value in overrides.items() if value is not None},
    ):
        _save_or_show(plans.catalog()[args.report](spark, args.data), args)


@_command("sql", "statement --data --as-of --save-to")
def _sql(spark: SparkSession, args: Arguments) -> None:
    """Query the source and cleaned tables with SQL."""
    _load_shop(spark, args).publish_views()
    _save_or_show(spark.sql(args.statement), args)


@_command("show", "table --save-to")
def _show(spark: SparkSession, args: Arguments) -> None:
    """Show the current rows of a stored table, or export them as plain Parquet."""
    _save_or_show(read_table(spark, args.table), args)


@_command("import-model", "model_file --output")
def _import_model(spark: SparkSession, args: Arguments) -> None:
    """Import an XGBoost model as a table of trees, so it can be served and explained like any other model."""
    print(save_model(spark, import_xgboost(spark, args.model_file), args.output))


@_command("register", "--model --model-version --registry --name --description")
def _register(spark: SparkSession, args: Arguments) -> None:
    """Register a saved model as the next version under the given name."""
    registration = Registry(spark, args.registry).register(
        args.model, args.name, args.description, args.model_version
    )
    print(json.dumps(asdict(registration)))


@_command("versions", "--registry --name --save-to")
def _versions(spark: SparkSession, args: Arguments) -> None:
    """List the registered versions of a model."""
    _save_or_show(
        Registry(spark, args.registry)
        .describe(args.name)
        .orderBy("registry_version", ascending=False),
        args,
    )


@_command("put-in-service", "--registry --name --model-version")
def _promote_version(spark: SparkSession, args: Arguments) -> None:
    """Promote a registered version (the latest by default) to serve requests."""
    registry = Registry(spark, args.registry)
    registry.put_in_service(
        args.name, registry.find(args.name, args.model_version).version
    )


@_command(
    "retrain", "--data --as-of --registry --name --requests --output --trials --trees"
)
def _retrain(spark: SparkSession, args: Arguments) -> None:
    """Tune and register a candidate, promote it if it outperforms the serving version, and score the requests."""
    registry = Registry(spark, args.registry)
    search_space = SearchSpace(args.trials, tuple(args.trees))
    release.retrain_and_serve(
        _load_shop(spark, args),
        registry,
        args.name,
        args.requests,
        args.output,
        search_space,
    )
    print(json.dumps(registry.decision(args.name).first().asDict(), default=str))


@_command("log-models", "--data --as-of --model --experiment")
def _log_models(spark: SparkSession, args: Arguments) -> None:
    """Log an experiment run for each model version in a table of trees."""
    analysis.log_saved_models(
        _load_shop(spark, args),
        load_models(spark, args.model),
        Experiment(spark, args.experiment),
    )


@_command("compare-runs", "--experiment --save-to")
def _compare_runs(spark: SparkSession, args: Arguments) -> None:
    """Compare the runs logged in an experiment or in an 'analyze' output folder."""
    comparison_df = Experiment(spark, args.experiment).compare(
        ["roc_auc", "p_value_mann_whitney"]
    )
    _save_or_show(comparison_df.orderBy("run_no", "importance_rank"), args)


@_command(
    "score", "--requests --format --model --model-version --output --concurrent-calls"
)
def _score(spark: SparkSession, args: Arguments) -> None:
    """Score a table of requests and write JSON responses, generating only offers that are not already stored."""
    options = (
        args.model_version,
        ChatGenerator.from_settings(spark),
        args.concurrent_calls,
        args.format,
    )
    responses = scoring.score_request_log(
        spark, args.requests, args.model, args.output, *options
    )
    print(responses.writes()[-1].path)


@_command("score-files", "--request-files --model --model-version --output")
def _score_files(spark: SparkSession, args: Arguments) -> None:
    """Score JSON Lines request files, recording the source file and line of each response and rejection."""
    responses = scoring.score_request_files(
        spark, args.request_files, args.model, args.output, args.model_version
    )
    print(responses.writes()[-1].path)


@_command(
    "campaign",
    "--data --as-of --model --model-version --new-updates --new-review-files --output",
)
def _campaign(spark: SparkSession, args: Arguments) -> None:
    """Add the buyers of high-risk, unreviewed orders to an outbox, at most once per buyer."""
    model = load_model(spark, args.model, args.model_version)
    updates_df = args.new_updates and _read_source_table(
        spark, args.new_updates, "order_updates"
    )
    review_files_df = args.new_review_files and _read_source_table(
        spark, args.new_review_files, "review_files"
    )
    Campaign(spark, _load_shop(spark, args), args.output).run(
        model, updates_df, review_files_df
    )


@_command("rescore", "--requests --model --model-version --output")
def _rescore(spark: SparkSession, args: Arguments) -> None:
    """Merge a model version's decisions into the stored decisions, flagging those newly eligible for an offer."""
    model = load_model(spark, args.model, args.model_version)
    scoring.rescore(scoring.read_requests(spark, args.requests), model, args.output)


@_command("load-reviews", "--review-files --output")
def _load_reviews(spark: SparkSession, args: Arguments) -> None:
    """Load incoming review files, quarantining invalid records."""
    ingest.ReviewStore(spark, args.output).load(
        _read_source_table(spark, args.review_files, "review_files")
    )


@_command("update-orders", "--data --updates --output --strict")
def _update_orders(spark: SparkSession, args: Arguments) -> None:
    """Merge a batch of order updates into the stored orders, quarantining invalid updates."""
    store = OrderStore(spark, args.output)
    store.start_from(Shop.from_folder(spark, args.data).orders)
    store.apply(_read_source_table(spark, args.updates, "order_updates"), args.strict)


@_command("refresh-features", "--data --as-of --updates --review-files --output")
def _refresh_features(spark: SparkSession, args: Arguments) -> None:
    """Refresh the stored feature table with order updates and late-arriving reviews."""
    input_dfs = _read_source_table(
        spark, args.updates, "order_updates"
    ), _read_source_table(spark, args.review_files, "review_files")
    refresh.refresh_features(spark, _load_shop(spark, args), *input_dfs, args.output)


@_command(
    "stream-scores",
    f"--requests --model --model-version --concurrent-calls {_STREAM_OPTIONS}",
)
def _stream_scores(spark: SparkSession, args: Arguments) -> None:
    """Score a stream of requests with exactly-once semantics."""
    options = (
        args.model_version,
        ChatGenerator.from_settings(spark),
        args.concurrent_calls,
    )
    requests.start_scoring(
        spark, args.requests, args.model, _build_stream_run(args), *options
    ).awaitTermination()


@_command("stream-monitor", f"--requests --model --model-version {_STREAM_OPTIONS}")
def _stream_monitor(spark: SparkSession, args: Arguments) -> None:
    """Maintain hourly metrics for the request stream."""
    requests.start_monitor(
        spark, args.requests, args.model, _build_stream_run(args), args.model_version
    ).awaitTermination()


@_command("stream-orders", f"--updates --data --as-of {_STREAM_OPTIONS}")
def _stream_orders(spark: SparkSession, args: Arguments) -> None:
    """Update the cleaned orders from the stream of order updates."""
    orders.start_clean_orders(
        spark, args.updates, _load_shop(spark, args), _build_stream_run(args)
    ).awaitTermination()


@_command("stream-features", f"--lines --data --as-of {_STREAM_OPTIONS}")
def _stream_features(spark: SparkSession, args: Arguments) -> None:
    """Update the feature table from the stream of order lines."""
    orders.start_features(
        spark, args.lines, _load_shop(spark, args), _build_stream_run(args)
    ).awaitTermination()


@_command("stream-statistics", f"--reviews --data --as-of {_STREAM_OPTIONS}")
def _stream_statistics(spark: SparkSession, args: Arguments) -> None:
    """Update the delivery statistics from the stream of reviews."""
    reviews.start_statistics(
        spark, args.reviews, _load_shop(spark, args), _build_stream_run(args)
    ).awaitTermination()


@_command("stream-pairs", f"--orders --reviews --as-of {_STREAM_OPTIONS}")
def _stream_pairs(spark: SparkSession, args: Arguments) -> None:
    """Run a stream-stream join of delivered orders and their reviews."""
    reviews.start_order_review_join(
        spark, args.orders, args.reviews, _build_stream_run(args), args.as_of
    ).awaitTermination()


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="orderlens", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("reports", help="List the ready-made reports.")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. On missing or invalid input, print a short error message and return exit code 1."""
    args = _parser().parse_args(argv)
    if args.command == "reports":
        print(
            "\n".join(
                f"{name:30} {report.__doc__}"
                for name, report in plans.catalog().items()
            )
        )
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("orderlens").setLevel(logging.INFO)
    try:
        _COMMANDS[args.command][0](build_session(), args)
    except (
        FileNotFoundError,
        ValueError,
        AnalysisException,
        SparkRuntimeException,
    ) as error:
        print(f"orderlens {args.command}: {error}", file=sys.stderr)
        return 1
    return 0
