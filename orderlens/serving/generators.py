"""Client for hosted language models. Any picklable callable mapping an ``OfferRequest`` to text can replace it."""

import json
import os
import time
from collections.abc import Callable
from dataclasses import dataclass
from http import HTTPStatus
from urllib.error import HTTPError
from urllib.request import Request, urlopen

from pyspark.sql import SparkSession

from orderlens.serving.offers import OfferRequest, OfferOutcome, failure_outcome

_SETTINGS_PREFIX = "spark.orderlens.offers."


@dataclass(frozen=True)
class ChatGenerator:
    """Text generator backed by a hosted chat-completions endpoint.

    The API key is read on each executor from the environment variable named by ``key_variable``, so it never appears
    in a query plan. Timeouts are retried with the backoff delays in ``retry_pauses``. Rate limits and server errors
    are also retried unless ``retry_overload`` is disabled.
    """

    url: str
    model: str
    key_variable: str | None = None
    timeout_seconds: float = 30.0
    retry_pauses: tuple[float, ...] = (2.0, 8.0)
    retry_overload: bool = True
    send: Callable = urlopen

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "ChatGenerator | None":
        """The generator named by ``spark.orderlens.offers.url``, ``.model`` and ``.keyVariable``, if any."""
        url, model, key = (
            spark.conf.get(_SETTINGS_PREFIX + name, None)
            for name in ("url", "model", "keyVariable")
        )
        if url and not model:
            raise ValueError(
                f"{_SETTINGS_PREFIX}url is set, but {_SETTINGS_PREFIX}model is not."
            )
        return cls(url, model, key) if url else None

    def __call__(self, request: OfferRequest) -> OfferOutcome:
        for attempt, delay in enumerate((*self.retry_pauses, None), 1):
            try:
                return OfferOutcome(self._ask(request), calls=attempt)
            except OSError as error:
                outcome = failure_outcome(error, attempt)
                if delay is None or not (
                    outcome.failure == "timeout"
                    or self.retry_overload
                    and _is_overload_error(error)
                ):
                    return outcome
            time.sleep(delay)

    def _ask(self, request: OfferRequest) -> str | None:
        body = {
            "model": self.model,
            "messages": [{"role": "user", "content": request.prompt}],
            "temperature": request.temperature,
            "max_tokens": request.max_tokens,
        }
        http_request = Request(
            self.url, json.dumps(body).encode(), {"Content-Type": "application/json"}
        )
        if self.key_variable:
            http_request.add_unredirected_header(
                "Authorization", f"Bearer {os.environ[self.key_variable]}"
            )
        with self.send(http_request, timeout=self.timeout_seconds) as response:
            try:
                return json.load(response)["choices"][0]["message"]["content"]
            except (ValueError, LookupError, TypeError):
                return None


def _is_overload_error(error: OSError) -> bool:
    code = error.code if isinstance(error, HTTPError) else HTTPStatus.OK
    return (
        code == HTTPStatus.TOO_MANY_REQUESTS or code >= HTTPStatus.INTERNAL_SERVER_ERROR
    )
