"""Fetch offers from a paid, unreliable service and persist them to avoid duplicate calls."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, pmod, struct, when, xxhash64

from orderlens import files
from orderlens.functions.risk import is_high_risk
from orderlens.runtime import materialize, create_small_dataframe
from orderlens.serving.offers import TextGenerator, offer_outcome
from orderlens.serving.responses import response_columns
from orderlens.sources.stored import KeyedTable

CONCURRENT_CALLS = 32

_SCHEMA = """
    request_id BIGINT, offer_text STRING, offered_in_run INT, failure STRING, call_count INT, failure_message STRING,
    last_run INT"""

_CALLS_PER_TASK = 4
# Batch size per concurrent call. Each batch is committed, so an interruption or task retry repeats at most one batch.
_WAVE_LENGTH = 500


class OfferStore:
    """Stores each request's offer or latest failure, and its total call count across runs."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.table = KeyedTable(spark, folder, "request_id")

    def obtain(
        self,
        requests: DataFrame,
        generator: TextGenerator,
        concurrent_calls: int = CONCURRENT_CALLS,
    ) -> None:
        """Fetch offers, in one run, for the scored, deduplicated requests that have no stored offer.

        At most ``concurrent_calls`` calls are in flight across the cluster. An interrupted run resumes with the same
        run number, and its recorded failures are not retried until the next run.
        """
        if concurrent_calls < 1:
            raise ValueError(
                f"At least one call must be allowed at a time, not {concurrent_calls}."
            )
        if not self.table.exists():
            self.table.replace(create_small_dataframe(self.spark, [], _SCHEMA))
        run_number = len(files.glob_paths(self.spark, f"{self.folder}/_runs/*")) + 1

        joined = requests.join(self.table.last_written(requests), "request_id", "left")
        pending = materialize(
            joined.where(
                col("offer_text").isNull() & ~col("last_run").eqNullSafe(run_number)
            )
        )
        num_batches = math.ceil(pending.count() / (concurrent_calls * _WAVE_LENGTH))
        num_threads = math.gcd(concurrent_calls, _CALLS_PER_TASK)
        outcome = offer_outcome(lit(True), col("probability"), generator, num_threads)
        for batch_index in range(num_batches):
            batch = pending.where(
                pmod(xxhash64("request_id"), lit(num_batches)) == batch_index
            )
            results = batch.repartition(
                concurrent_calls // num_threads, "request_id"
            ).withColumn("outcome", outcome)
            self.table.merge(
                results.select(
                    "request_id",
                    "outcome.offer_text",
                    when(col("outcome.failure").isNull(), run_number).alias(
                        "offered_in_run"
                    ),
                    "outcome.failure",
                    (coalesce("call_count", lit(0)) + col("outcome.calls")).alias(
                        "call_count"
                    ),
                    "outcome.failure_message",
                    lit(run_number).alias("last_run"),
                )
            )
        files.try_create_marker(self.spark, f"{self.folder}/_runs/{run_number}")

    def respond(
        self,
        scored: DataFrame,
        generator: TextGenerator,
        concurrent_calls: int = CONCURRENT_CALLS,
    ) -> DataFrame:
        """Fetch missing offers for high-risk requests, then return a response per scored, deduplicated request."""
        scored = materialize(scored)
        needs_offer = is_high_risk(col("probability")).eqNullSafe(True)
        self.obtain(scored.where(needs_offer), generator, concurrent_calls)
        with_offers = scored.where(needs_offer).join(self.read(), "request_id")
        combined = with_offers.unionByName(
            scored.where(~needs_offer), allowMissingColumns=True
        )
        return combined.select(
            "request_id", *response_columns(struct("offer_text", "failure_message"))
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("last_run")
