"""Input loaders and configuration settings shared by the reports."""

import os
import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderlens.jobs.scoring import read_requests
from orderlens.models.ensemble import Ensemble, load_model, load_models
from orderlens.models.predict import with_risk
from orderlens.shop import Shop

AS_OF_SETTING = "spark.orderlens.asOf"
SERVED_VERSION_SETTING = "spark.orderlens.servedVersion"
MODELS_SETTING = "spark.orderlens.models"
REQUESTS_SETTING = "spark.orderlens.requests"
SWITCH_DATE_SETTING = "spark.orderlens.switchDate"


def get_setting(spark: SparkSession, key: str) -> str | None:
    """A setting of the session, else of the environment, where ``spark.orderlens.asOf`` is ``ORDERLENS_AS_OF``."""
    env_var = re.sub(r"\.|(?=[A-Z])", "_", key.removeprefix("spark.")).upper()
    return spark.conf.get(key, None) or os.environ.get(env_var)


def get_date_setting(spark: SparkSession, key: str) -> date | None:
    return date.fromisoformat(value) if (value := get_setting(spark, key)) else None


def open_shop(spark: SparkSession, data_dir: str) -> Shop:
    """Open the tables in ``data_dir`` as of the configured date, which defaults to today."""
    return Shop.from_folder(spark, data_dir, get_date_setting(spark, AS_OF_SETTING))


def requests_path(spark: SparkSession, data_dir: str) -> str:
    return get_setting(spark, REQUESTS_SETTING) or f"{data_dir}/score_requests.parquet"


def read_logged_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_requests(spark, requests_path(spark, data_dir))


def models_path(spark: SparkSession, data_dir: str) -> str:
    return get_setting(spark, MODELS_SETTING) or f"{data_dir}/model_trees.parquet"


def served_version(spark: SparkSession) -> int | None:
    """Return the configured model version, or None to use the latest."""
    return (
        int(version)
        if (version := get_setting(spark, SERVED_VERSION_SETTING))
        else None
    )


def load_served_model(spark: SparkSession, data_dir: str) -> Ensemble:
    return load_model(spark, models_path(spark, data_dir), served_version(spark))


def load_saved_models(spark: SparkSession, data_dir: str) -> list[Ensemble]:
    return load_models(spark, models_path(spark, data_dir))


def scored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return features with the served model's margin and probability. A missing model fails before orders are read."""
    model = load_served_model(spark, data_dir)
    return with_risk(open_shop(spark, data_dir).features, model)
