"""Streaming request scoring and monitoring.

Duplicate requests can arrive arbitrarily late, so there is no watermark: the state store retains every request ID.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderlens import files
from orderlens.jobs.offers import CONCURRENT_CALLS, OfferStore
from orderlens.models.ensemble import load_model
from orderlens.serving.monitoring import hourly_traffic
from orderlens.serving.offers import TextGenerator
from orderlens.serving.responses import RESPONSE_SCHEMA, respond, score_requests
from orderlens.sources.stored import StoredTable
from orderlens.streaming.feeds import StreamConfig
from orderlens.streaming.state import BatchLog, MergeLog


def start_scoring(
    spark: SparkSession,
    requests_path: str,
    model_path: str,
    config: StreamConfig,
    version: int | None = None,
    generator: TextGenerator | None = None,
    concurrent_calls: int = CONCURRENT_CALLS,
) -> StreamingQuery:
    """Start a query that appends one JSON response per request, exactly once. Fails fast if the model is missing.

    With a generator, each micro-batch persists its offers under ``offers`` in the output directory, so a batch replayed
    after a restart generates only the missing ones. Responses are then written to numbered subdirectories instead of
    a flat directory, so an existing output cannot be resumed in the other mode.
    """
    model = load_model(spark, model_path, version)
    requests_df = _deduplicate_requests(
        config.read(spark, requests_path, "score_requests")
    )
    if files.exists(
        spark, f"{config.output}/{'_spark_metadata' if generator else 'offers'}"
    ):
        raise ValueError(
            f"{config.output} was begun {'without' if generator else 'with'} a text generator."
        )
    if not generator:
        writer = respond(requests_df, model).writeStream.format("json")
        return config.start(
            spark, writer.options(path=config.output, ignoreNullFields=False)
        )

    response_log = BatchLog(spark, config.output, "json")

    def write_responses(scored_df: DataFrame, batch_label: str) -> None:
        if any(write.label == batch_label for write in response_log.writes()):
            # An already committed batch must still be recomputed to restore Spark's state.
            scored_df.write.format("noop").mode("append").save()
        else:
            offer_store = OfferStore(spark, f"{config.output}/offers/{batch_label}")
            response_log.append(
                offer_store.respond(scored_df, generator, concurrent_calls), batch_label
            )

    return config.for_each_batch(score_requests(requests_df, model), write_responses)


def read_responses(spark: SparkSession, output: str) -> DataFrame:
    """Read all responses written by ``start_scoring``, with or without a generator."""
    table = StoredTable(spark, output, "json", RESPONSE_SCHEMA)
    return (
        table.read()
        if files.exists(spark, f"{output}/offers")
        else spark.read.schema(RESPONSE_SCHEMA).json(output)
    )


def start_monitor(
    spark: SparkSession,
    requests_path: str,
    model_path: str,
    config: StreamConfig,
    version: int | None = None,
) -> StreamingQuery:
    """Start a query that upserts hourly traffic, error and risk metrics. Each batch rewrites only affected hours."""
    model = load_model(spark, model_path, version)
    scored_df = score_requests(
        _deduplicate_requests(config.read(spark, requests_path, "score_requests")),
        model,
    )
    hourly_table = MergeLog(spark, config.output, "hour_start")
    # Omit the batch label: a replayed batch must be recomputed to restore Spark's state, and the merge is idempotent.
    return config.for_each_batch(
        hourly_traffic(scored_df),
        lambda updates_df, _: hourly_table.merge(updates_df),
        "update",
    )


def _deduplicate_requests(requests_df: DataFrame) -> DataFrame:
    """Deduplicate requests by ``request_id``.

    Streaming deduplication shuffles all rows for an ID to one task, so deduplicate locally first to limit skew.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch["request_id"].to_numpy(), return_index=True)[1]
            )

    return requests_df.mapInArrow(
        deduplicate_within_batches, requests_df.schema
    ).dropDuplicates(["request_id"])
