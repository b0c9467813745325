"""Model training and validation."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from orderlens.analytics.features import with_purchase_month
from orderlens.functions.risk import is_high_risk
from orderlens.jobs import release
from orderlens.jobs.analysis import train_and_log
from orderlens.models import baseline, explain, holdout
from orderlens.models.ensemble import load_model, save_model
from orderlens.models.predict import with_risk
from orderlens.models.registry import Registry
from orderlens.models.training import (
    TRAIN,
    VALIDATION,
    Classifier,
    Hyperparameters,
    TrainingSet,
    filter_split,
    split,
)
from orderlens.models.tuning import SearchSpace, tune
from orderlens.plans.inputs import (
    read_logged_requests,
    models_path,
    open_shop,
    requests_path,
    served_version,
)
from orderlens.runtime import create_scratch_folder
from orderlens.schemas import LABEL
from orderlens.serving.requests import filter_valid_requests


def train_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically assign exactly 80% of the feature rows to training and the rest to validation."""
    return split(open_shop(spark, data_dir).features)


def _fit_classifier(
    spark: SparkSession, data_dir: str, settings: Hyperparameters
) -> tuple[DataFrame, Classifier]:
    split_df = train_validation_split(spark, data_dir)
    return split_df, TrainingSet(filter_split(split_df, TRAIN)).fit(settings)


def train_classifier(
    spark: SparkSession, data_dir: str, settings: Hyperparameters = Hyperparameters()
) -> DataFrame:
    """Fit a classifier on the training split and score both the training and validation splits."""
    split_df, classifier = _fit_classifier(spark, data_dir, settings)
    return classifier.predict(split_df)


def explain_trained_model(
    spark: SparkSession, data_dir: str, settings: Hyperparameters = Hyperparameters()
) -> DataFrame:
    """Fit a classifier and return per-feature Shapley values for each validation row."""
    split_df, classifier = _fit_classifier(spark, data_dir, settings)
    model = classifier.to_ensemble()
    explained = explain.with_attributions(
        classifier.predict(filter_split(split_df, VALIDATION)), model
    )
    return explained.select(
        "order_id",
        LABEL,
        "probability",
        "base_value",
        *explain.attribution_columns(model),
    )


def model_save_load(
    spark: SparkSession, data_dir: str, settings: Hyperparameters = Hyperparameters()
) -> DataFrame:
    """Fit, save and reload a classifier, then compare both models' scores on all valid requests before deployment."""
    _, classifier = _fit_classifier(spark, data_dir, settings)
    model_path = f"{create_scratch_folder(spark)}/model"
    save_model(spark, classifier.to_ensemble(), model_path)
    loaded_model = load_model(spark, model_path)

    requests = classifier.predict(
        filter_valid_requests(read_logged_requests(spark, data_dir))
    )
    fitted_prob = col("fitted_probability")
    loaded_prob = col("probability")
    return with_risk(
        requests.withColumnRenamed("probability", "fitted_probability"), loaded_model
    ).select(
        "request_id",
        fitted_prob,
        loaded_prob.alias("loaded_probability"),
        is_high_risk(loaded_prob).alias("is_high_risk"),
        (F.abs(fitted_prob - loaded_prob) <= 1e-12).alias("same_score"),
    )


def tune_classifier(
    spark: SparkSession, data_dir: str, search: SearchSpace = SearchSpace()
) -> DataFrame:
    """Return the ten hyperparameter search trials with their validation AUCs, without saving or logging anything."""
    split_df = train_validation_split(spark, data_dir)
    return tune(
        filter_split(split_df, TRAIN), filter_split(split_df, VALIDATION), search
    ).to_frame(spark)


def best_trial(
    spark: SparkSession, data_dir: str, search: SearchSpace = SearchSpace()
) -> DataFrame:
    """Return the hyperparameters with the highest validation AUC among the ten trials."""
    return tune_classifier(spark, data_dir, search).where("is_best").drop("is_best")


def train_and_log_model(
    spark: SparkSession, data_dir: str, search: SearchSpace = SearchSpace()
) -> DataFrame:
    """Run the full hyperparameter search, then explain, save and log the best model. Return the ten trials."""
    return train_and_log(
        spark, open_shop(spark, data_dir), create_scratch_folder(spark), search
    ).trials


def retrain_and_release(
    spark: SparkSession, data_dir: str, search: SearchSpace = SearchSpace()
) -> DataFrame:
    """Score all requests with the incumbent model, or with a newly tuned candidate if its validation AUC is higher."""
    folder = create_scratch_folder(spark)
    model_name = "low_rating_risk"
    registry = Registry(spark, f"{folder}/registry")
    incumbent = registry.register(
        models_path(spark, data_dir), model_name, version=served_version(spark)
    )
    registry.put_in_service(model_name, incumbent.version)

    shop = open_shop(spark, data_dir)
    requests = requests_path(spark, data_dir)
    responses = release.retrain_and_serve(
        shop, registry, model_name, requests, folder, search
    ).read()
    decision = registry.decision(model_name).first()
    return responses.withColumns(
        {auc: lit(decision[auc]) for auc in ("incumbent_auc", "candidate_auc")}
    )


def cross_validate_classifier(
    spark: SparkSession, data_dir: str, settings: Hyperparameters = Hyperparameters()
) -> DataFrame:
    """Return out-of-fold predictions from five-fold cross-validation grouped by order."""
    return holdout.cross_validate(open_shop(spark, data_dir).features, settings)


def out_of_time_backtest(
    spark: SparkSession,
    data_dir: str,
    months: Sequence[date] = (),
    settings: Hyperparameters = Hyperparameters(),
) -> DataFrame:
    """Score each month with a classifier refitted on earlier data. Defaults to the last three full months."""
    shop = open_shop(spark, data_dir)
    months = months or holdout.months_before(shop.as_of or date.today(), 3)
    return holdout.backtest(
        with_purchase_month(shop.features, shop.clean_orders), months, settings
    )


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic baseline for low ratings and return each feature's effect, controlling for the others."""
    return baseline.logistic_baseline(open_shop(spark, data_dir).features)
