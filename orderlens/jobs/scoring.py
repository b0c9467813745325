"""Score requests from a table or JSON Lines files, and rescore stored responses after a model change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from orderlens.functions.risk import decision
from orderlens.jobs.offers import CONCURRENT_CALLS, OfferStore
from orderlens.models.ensemble import Ensemble, load_model
from orderlens.models.predict import with_risk
from orderlens.schemas import SCHEMAS
from orderlens.serving.offers import TextGenerator
from orderlens.serving.requests import filter_valid_requests, validate_requests
from orderlens.serving.responses import (
    RESPONSE_SCHEMA,
    response_columns,
    score_requests,
)
from orderlens.sources.stored import KeyedTable, StoredTable
from orderlens.sources.text_lines import map_numbered_lines


def read_request_log(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a request log in ``parquet`` or ``json`` lines format. A malformed log record fails the read."""
    return spark.read.load(
        path, file_format, SCHEMAS["score_requests"], mode="FAILFAST"
    )


def read_requests(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read, validate and deduplicate a request log. Deduplication follows parsing to avoid shuffling payloads."""
    return validate_requests(read_request_log(spark, path, file_format)).distinct()


def score_request_log(
    spark: SparkSession,
    requests_path: str,
    model_path: str,
    output: str,
    version: int | None = None,
    generator: TextGenerator | None = None,
    concurrent_calls: int = CONCURRENT_CALLS,
    file_format: str = "parquet",
) -> StoredTable:
    """Overwrite the output with one JSON response per request. Fails before reading requests if the model is missing.

    Generated offers are persisted in ``offers`` under ``output``, so a rerun only pays for missing offers.
    """
    model = load_model(spark, model_path, version)
    scored = score_requests(read_requests(spark, requests_path, file_format), model)
    response_table = StoredTable(spark, output, "json", RESPONSE_SCHEMA)
    if generator:
        response_table.replace(
            OfferStore(spark, f"{output}/offers").respond(
                scored, generator, concurrent_calls
            )
        )
    else:
        response_table.replace(scored.select("request_id", *response_columns()))
    return response_table


def score_request_files(
    spark: SparkSession,
    folder: str,
    model_path: str,
    output: str,
    version: int | None = None,
) -> StoredTable:
    """Score a folder of JSON Lines files, overwriting the output. Fails before reading files if the model is missing.

    Each line is a raw request body, so responses are identified by ``file`` and ``line_no``. Invalid lines, including
    empty ones, are also written to ``quarantine`` under ``output`` with their text and rejection reason.
    """
    model = load_model(spark, model_path, version)

    def score_lines(lines: DataFrame) -> DataFrame:
        scored = score_requests(lines.withColumn("payload", col("line")), model)
        rejected_line = when(col("error").isNotNull(), col("line")).alias("line")
        return scored.select(
            *lines.drop("line").columns, *response_columns(), rejected_line
        )

    responses = map_numbered_lines(spark, folder, score_lines)
    keys = ("file", "line_no")
    StoredTable(spark, f"{output}/quarantine").replace(
        responses.dropna(subset="error").select(*keys, "line", "error")
    )
    response_table = StoredTable(spark, output, "json")
    response_table.replace(
        responses.select(*keys, *responses.drop(*keys, "line").columns)
    )
    return response_table


def rescore(requests: DataFrame, model: Ensemble, path: str) -> KeyedTable:
    """Upsert a model's predictions for valid requests, retaining the previous values in separate columns.

    ``needs_offer`` flags requests that are newly high risk. Requests already scored by this model are skipped, so
    rerunning is idempotent and also leaves the previous values unchanged.
    """
    table = KeyedTable(requests.sparkSession, path, "request_id")
    fingerprint = lit(model.fingerprint()).cast("bigint")
    previous_cols = {
        "previous_probability": lit(None).cast("double"),
        "was_high_risk": lit(None).cast("boolean"),
    }
    if table.exists():
        requests = requests.join(table.last_written(requests), "request_id", "left")
        requests = requests.where(~col("model_fingerprint").eqNullSafe(fingerprint))
        previous_cols = {
            "previous_probability": col("churn_probability"),
            "was_high_risk": col("is_high_risk"),
        }

    predictions = with_risk(
        filter_valid_requests(requests.withColumns(previous_cols)), model
    ).select(
        "request_id",
        lit(model.version).alias("model_version"),
        *decision(col("probability")),
        *previous_cols,
    )
    needs_offer = col("is_high_risk") & ~col("was_high_risk").eqNullSafe(True)
    table.merge(
        predictions.withColumns(
            {"needs_offer": needs_offer, "model_fingerprint": fingerprint}
        )
    )
    return table
