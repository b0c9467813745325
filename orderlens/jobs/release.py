"""Retrain the classifier, promote it only if it outperforms the production version, and serve requests."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from orderlens.jobs.analysis import train_and_log
from orderlens.jobs.scoring import read_requests
from orderlens.models.evaluation import compare_versions
from orderlens.models.registry import Registration, Registry
from orderlens.models.tuning import SearchSpace
from orderlens.runtime import materialize, meanwhile
from orderlens.serving.responses import respond
from orderlens.shop import Shop
from orderlens.sources.stored import StoredTable


def retrain(
    shop: Shop,
    registry: Registry,
    name: str,
    output: str,
    search: SearchSpace = SearchSpace(),
) -> Registration:
    """Tune and register a candidate model, and return the resulting production version.

    The candidate is promoted only if its validation AUC is strictly higher than the champion's. Both AUCs and the
    decision are committed in a single write, so any earlier failure leaves the champion in production.
    """
    champion = registry.in_service(name).version
    run = train_and_log(registry.spark, shop, output, search)
    candidate = registry.register(
        run.record.first().model_location, name, f"Challenger of version {champion}"
    ).version

    models = [
        replace(registry.load(name, version), version=version)
        for version in (champion, candidate)
    ]
    aucs = dict(
        compare_versions(run.validation, models)
        .select("model_version", "roc_auc")
        .collect()
    )
    best_version = candidate if aucs[candidate] > aucs[champion] else champion
    metadata = {
        "candidate_version": candidate,
        "incumbent_auc": aucs[champion],
        "candidate_auc": aucs[candidate],
    }
    registry.put_in_service(name, best_version, **metadata)
    return registry.find(name, best_version)


def serve_requests(
    registry: Registry, name: str, requests_path: str, output: str
) -> StoredTable:
    """Score a request log with the production version, recorded as ``served_version`` in each JSON response."""
    return _write_responses(
        registry, name, read_requests(registry.spark, requests_path), output
    )


def retrain_and_serve(
    shop: Shop,
    registry: Registry,
    name: str,
    requests_path: str,
    output: str,
    search: SearchSpace = SearchSpace(),
) -> StoredTable:
    """Retrain and then serve requests, writing to ``training`` and ``responses`` under ``output``.

    Validation needs no model, so requests already logged at the start are validated concurrently with training. If
    they cannot be read, the promotion decision is still made and recorded before the read error is raised.
    """
    spark = registry.spark
    with meanwhile(
        spark, lambda: materialize(read_requests(spark, requests_path))
    ) as requests_future:
        retrain(shop, registry, name, f"{output}/training", search)
    return _write_responses(
        registry, name, requests_future.result(), f"{output}/responses"
    )


def _write_responses(
    registry: Registry, name: str, requests: DataFrame, output: str
) -> StoredTable:
    version = registry.in_service(name).version
    responses = respond(requests, registry.load(name, version))
    response_table = StoredTable(registry.spark, output, "json")
    response_table.replace(responses.withColumn("served_version", lit(version)))
    return response_table
