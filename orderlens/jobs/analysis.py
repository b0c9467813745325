"""End-to-end analysis: ingest a CSV export, compute delivery statistics, then tune, explain, save and log a model.

Under the output folder, each run overwrites ``tables``, ``model``, ``attribution_summary`` and ``trials``, appends a
record to ``runs`` and adds a subfolder to ``attachments``.
"""

import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit

from orderlens.analytics.delivery import review_statistics
from orderlens.jobs.ingest import ingest_export
from orderlens.models import explain
from orderlens.models.ensemble import Ensemble, save_model
from orderlens.models.evaluation import compare_versions
from orderlens.models.experiments import Experiment, model_attachments
from orderlens.models.training import TRAIN, VALIDATION, filter_split, split
from orderlens.models.tuning import SearchSpace, Study, tune
from orderlens.runtime import materialize, meanwhile
from orderlens.shop import Shop
from orderlens.sources.stored import StoredTable

# Columns of the run record that identify the run, as opposed to its results.
RUN_METADATA_COLUMNS = ("run_id", "finished_at", "model_location")

# Columns logged for each saved model.
MODEL_METRICS = ("model_version", "roc_auc", "p_value_mann_whitney")


@dataclass(frozen=True)
class Run:
    """A completed run: its logged single-row ``record``, its tuning ``trials`` and their ``validation`` set."""

    record: DataFrame
    trials: DataFrame
    validation: DataFrame


def analyze_export(
    spark: SparkSession,
    csv_folder: str,
    output: str,
    as_of: date | None = None,
    search: SearchSpace = SearchSpace(),
    attachments: str | None = None,
) -> Run:
    """Ingest an export so that its CSV is parsed only once, publish its views, and run ``train_and_log`` on it."""
    shop = ingest_export(spark, csv_folder, f"{output}/tables", as_of)
    shop.publish_views()
    return train_and_log(spark, shop, output, search, attachments)


def train_and_log(
    spark: SparkSession,
    shop: Shop,
    output: str,
    search: SearchSpace = SearchSpace(),
    attachments: str | None = None,
) -> Run:
    """Compute the statistics, tune the classifier, then explain, save and log the best trial's model.

    The model is fitted on the training set only, and ``roc_auc`` is its AUC on the validation set. It is assigned the
    next version number in ``output``. Copies of the run's tables and its summary plot data are written to
    ``attachments``; a failure there does not roll back the saved model or the run record.
    """
    with meanwhile(
        spark, lambda: materialize(review_statistics(shop.review_sample))
    ) as stats_future:
        split_df = split(shop.features)
        validation_df = materialize(filter_split(split_df, VALIDATION))
    stats_df = stats_future.result()
    study = tune(filter_split(split_df, TRAIN), validation_df, search)

    model_path = f"{output}/model"
    model = study.best.classifier.to_ensemble(
        version=len(StoredTable(spark, model_path).writes()) + 1
    )
    points_df = materialize(explain.plot_points(validation_df, model))
    summary_df = _publish(
        explain.summary(validation_df, model, points_df),
        f"{output}/attribution_summary",
    )
    trials_df = _publish(study.to_frame(spark), f"{output}/trials")
    model_location = save_model(spark, model, model_path)

    record_fields = _build_run_results(study, summary_df, len(shop.features.columns))
    record_fields |= dict(
        zip(
            RUN_METADATA_COLUMNS,
            (uuid.uuid4().hex, current_timestamp(), model_location),
        )
    )
    record_df = stats_df.withColumns(
        {name: lit(value) for name, value in record_fields.items()}
    )
    beeswarm_df = explain.beeswarm_summary(validation_df, model, points=points_df)
    tables = {
        "attribution_summary": summary_df,
        "attribution_swarm": beeswarm_df,
        "trials": trials_df,
    }

    experiment = Experiment(spark, output, attachments)
    run_no = experiment.log_run(
        record_df, tables | model_attachments(validation_df, model, points_df)
    )
    return Run(
        experiment.runs().where(col("run_no") == run_no).select(record_df.columns),
        trials_df,
        validation_df,
    )


def log_saved_models(
    shop: Shop, models: Sequence[Ensemble], experiment: Experiment
) -> None:
    """Log a run per model with its AUC on all labelled orders, the delivery test's p-value, the model and its plot."""
    features_df = materialize(shop.features)
    p_value = lit(
        review_statistics(shop.review_sample).first().p_value_mann_whitney
    ).cast("double")
    metrics_df = compare_versions(features_df, models).withColumn(
        "p_value_mann_whitney", p_value
    )
    metrics_df = materialize(metrics_df.select(*MODEL_METRICS))
    for model in models:
        experiment.log_run(
            metrics_df.where(col("model_version") == model.version),
            model_attachments(features_df, model),
        )


def _publish(small_df: DataFrame, path: str) -> DataFrame:
    table = StoredTable(small_df.sparkSession, path)
    return table.read_writes(table.replace(small_df.repartition(1)))


def _build_run_results(
    study: Study, summary_df: DataFrame, feature_columns: int
) -> dict[str, object]:
    return {
        "feature_rows": lit(study.train_rows + study.validation_rows).cast("bigint"),
        "feature_columns": feature_columns,
        "train_rows": lit(study.train_rows).cast("bigint"),
        "validation_rows": lit(study.validation_rows).cast("bigint"),
        "trials": len(study.trials),
        **asdict(study.best.settings),
        "roc_auc": study.best.roc_auc,
        "top_feature": summary_df.where(col("importance_rank") == 1).first().feature,
    }
