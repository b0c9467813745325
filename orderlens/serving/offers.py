"""Retention offer generation with a pluggable text generator."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    format_string,
    lit,
    struct,
    when,
)

from orderlens.functions.text import evaluate_once
from orderlens.schemas import FEATURES
from orderlens.serving.requests import INTEGER_FEATURES

# Default generation parameters.
TEMPERATURE = 0.7
MAX_TOKENS = 150

FAILURE_PREFIX = "Offer could not be generated: "

_PROMPT_TEMPLATE = """\
Write to a customer of our online marketplace whom we are likely to lose (estimated risk: %s).
In two to three sentences, be personal and empathetic, and offer compensation or a discount on the next purchase.

Their last order:
- actual_delivery_days (from purchase to delivery): %.2f
- delivery_diff_days (after the announced day; negative is early): %.2f
- is_delayed (flag for a late delivery): %d
- items_count: %d
- total_order_value: %.2f BRL
- total_freight_value: %.2f BRL"""


@dataclass(frozen=True)
class OfferRequest:
    """Input to a text generator. Spark may retry a task, so ``request_id`` can serve as an idempotency key."""

    request_id: int
    prompt: str
    features: dict[str, float]
    temperature: float = TEMPERATURE
    max_tokens: int = MAX_TOKENS


class OfferOutcome(NamedTuple):
    """The offer text or ``failure`` type (``timeout``, ``refused`` or ``no_content``), and the number of calls made."""

    offer_text: str | None
    failure: str | None = None
    failure_message: str | None = None
    calls: int = 1


OUTCOME_SCHEMA = "offer_text STRING, failure STRING, failure_message STRING, calls INT"

# A generator returns text or raises. If it makes several calls per request, it may return an OfferOutcome instead.
TextGenerator = Callable[[OfferRequest], str | OfferOutcome]


def ask(generator: TextGenerator, request: OfferRequest) -> OfferOutcome:
    """Call a generator, trim its text, and convert exceptions and empty responses to failure outcomes."""
    try:
        response = generator(request)
    except Exception as error:
        response = failure_outcome(error)
    outcome = response if isinstance(response, tuple) else OfferOutcome(response)
    if outcome.failure:
        return outcome._replace(failure_message=_sanitize_utf8(outcome.failure_message))
    if isinstance(outcome.offer_text, str) and outcome.offer_text.strip():
        return outcome._replace(offer_text=_sanitize_utf8(outcome.offer_text.strip()))
    return OfferOutcome(None, "no_content", "the reply holds no text", outcome.calls)


def failure_outcome(error: Exception, calls: int = 1) -> OfferOutcome:
    timed_out = isinstance(getattr(error, "reason", error), TimeoutError)
    return OfferOutcome(None, "timeout" if timed_out else "refused", str(error), calls)


def _sanitize_utf8(text: str) -> str:
    """Replace lone surrogates left by truncation, which cannot be encoded as UTF-8 and would fail the whole batch."""
    return text.encode(errors="replace").decode()


def probability_text(probability: Column) -> Column:
    return format_string("%.2f%%", probability * 100)


def retention_prompt(probability: Column) -> Column:
    """Build the prompt for a validated request. Only numbers are interpolated, which prevents prompt injection."""
    feature_cols = (
        col(name).cast("bigint" if name in INTEGER_FEATURES else "double")
        for name in FEATURES[:6]
    )
    return format_string(_PROMPT_TEMPLATE, probability_text(probability), *feature_cols)


def offer_outcome(
    needs_offer: Column,
    probability: Column,
    generator: TextGenerator,
    calls_per_task: int,
) -> Column:
    """Call the generator only for rows where ``needs_offer`` is true and return its ``OfferOutcome`` as a struct."""

    @arrow_udf(OUTCOME_SCHEMA)
    def generate_offers(requests: pa.Array) -> pa.Array:
        with ThreadPoolExecutor(calls_per_task) as pool:
            futures = [
                row and pool.submit(ask, generator, OfferRequest(**row))
                for row in requests.to_pylist()
            ]
            fields = zip(
                OfferOutcome._fields,
                (pa.string(), pa.string(), pa.string(), pa.int32()),
                strict=True,
            )
            return pa.array(
                [future and future.result() for future in futures], pa.struct(fields)
            )

    prompt = retention_prompt(probability).alias("prompt")
    request_struct = struct("request_id", prompt, struct(*FEATURES).alias("features"))
    # Spark evaluates a UDF for every row even inside a CASE, so the condition has to go into its argument.
    return generate_offers.asNondeterministic()(when(needs_offer, request_struct))


def offer_or_failure_message(outcome: Column) -> Column:
    """Return the offer text, or the failure message if generation failed."""
    return evaluate_once(
        outcome,
        lambda result: coalesce(
            result.offer_text, concat(lit(FAILURE_PREFIX), result.failure_message)
        ),
    )
