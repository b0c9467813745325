"""Out-of-sample predictions: k-fold cross-validation and expanding-window backtesting."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod

from orderlens.models.evaluation import roc_auc
from orderlens.models.training import SEED, Hyperparameters, TrainingSet
from orderlens.operators.rows import union_by_name
from orderlens.runtime import run_in_parallel, materialize, create_small_dataframe
from orderlens.schemas import LABEL

_REPORTED_COLUMNS = ("order_id", LABEL, "is_delayed")


def cross_validate(
    features: DataFrame, params: Hyperparameters = Hyperparameters(), num_folds: int = 5
) -> DataFrame:
    """Return out-of-fold predictions along with each fold's exact AUC.

    Folds are assigned by hashing the order ID, so an order never leaks between training and test data. Each fit caches
    only 14 bytes per row, so folds are fitted concurrently at any data size to use the idle time between jobs.
    """
    spark = features.sparkSession
    fold_no = col("fold_no")
    df = materialize(
        features.withColumn(
            "fold_no", pmod(F.hash(lit(SEED), "order_id"), lit(num_folds))
        )
    )

    def predict_fold(fold: int) -> DataFrame:
        return (
            TrainingSet(df.where(fold_no != fold))
            .fit(params)
            .predict(df.where(fold_no == fold))
        )

    predictions = union_by_name(run_in_parallel(spark, predict_fold, range(num_folds)))
    scored_df = materialize(
        predictions.select(*_REPORTED_COLUMNS, "fold_no", "probability")
    )
    fold_auc_df = roc_auc(scored_df, ["fold_no"]).withColumnRenamed(
        "roc_auc", "fold_auc"
    )
    return scored_df.join(broadcast(fold_auc_df), "fold_no").select(
        *scored_df.columns, "fold_auc"
    )


def months_before(day: date, count: int) -> list[date]:
    """Return the start dates of the last ``count`` full months before ``day``, in ascending order."""
    current_month = 12 * day.year + day.month - 1
    return [
        date(month // 12, month % 12 + 1, 1)
        for month in range(current_month - count, current_month)
    ]


def backtest(
    features: DataFrame,
    months: Sequence[date],
    params: Hyperparameters = Hyperparameters(),
) -> DataFrame:
    """Score each month with a model fitted on all rows with an earlier ``purchase_month``.

    Months are identified by their first day. A month is skipped if it is empty or its training data lacks a class.
    """
    spark = features.sparkSession
    df = materialize(features)
    month = col("purchase_month")
    month_labels = df.select("purchase_month", LABEL).dropna().distinct().collect()

    def can_test(test_month: date) -> bool:
        train_classes = {label for start, label in month_labels if start < test_month}
        return train_classes == {0, 1} and any(
            start == test_month for start, _ in month_labels
        )

    def predict_month(test_month: date) -> DataFrame:
        training_set = TrainingSet(df.where(month < test_month))
        scored_df = training_set.fit(params).predict(df.where(month == test_month))
        train_rows = lit(training_set.size).alias("train_rows")
        return scored_df.select(
            month.alias("test_month"), train_rows, *_REPORTED_COLUMNS, "probability"
        )

    predictions = run_in_parallel(
        spark, predict_month, filter(can_test, sorted(set(months)))
    )
    schema = f"test_month DATE, train_rows LONG, order_id STRING, {LABEL} INT, is_delayed INT, probability DOUBLE"
    return union_by_name([create_small_dataframe(spark, [], schema), *predictions])
