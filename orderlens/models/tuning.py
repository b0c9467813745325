"""Seeded random hyperparameter search. Trials are distributed fits that share passes over the data."""

import logging
import random
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, posexplode

from orderlens.models.evaluation import roc_auc
from orderlens.models.training import (
    SEED,
    SETTINGS_SCHEMA,
    Classifier,
    Hyperparameters,
    TrainingSet,
    require_both_classes,
)
from orderlens.runtime import create_small_dataframe
from orderlens.schemas import LABEL

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SearchSpace:
    """The number of trials and the inclusive range of each hyperparameter."""

    trials: int = 10
    n_estimators: tuple[int, int] = (50, 150)
    max_depth: tuple[int, int] = (3, 7)
    learning_rate: tuple[float, float] = (0.01, 0.2)
    subsample: tuple[float, float] = (0.6, 1.0)
    colsample_bytree: tuple[float, float] = (0.6, 1.0)
    seed: int = SEED

    def draw(self) -> list[Hyperparameters]:
        """Sample the hyperparameters for each trial, deterministically for a given seed."""
        rng = random.Random(self.seed)
        return [
            Hyperparameters(
                rng.randint(*self.n_estimators),
                rng.randint(*self.max_depth),
                rng.uniform(*self.learning_rate),
                rng.uniform(*self.subsample),
                rng.uniform(*self.colsample_bytree),
            )
            for _ in range(self.trials)
        ]


@dataclass(frozen=True)
class Trial:
    number: int
    settings: Hyperparameters
    classifier: Classifier
    roc_auc: float


@dataclass(frozen=True)
class Study:
    trials: tuple[Trial, ...]
    train_rows: int
    validation_rows: int

    @property
    def best(self) -> Trial:
        """The trial with the highest validation AUC. Ties go to the earliest trial."""
        return max(self.trials, key=lambda trial: trial.roc_auc)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        row_counts = (self.train_rows, self.validation_rows)
        return create_small_dataframe(
            spark,
            (
                (t.number, *astuple(t.settings), t.roc_auc, *row_counts, t is self.best)
                for t in self.trials
            ),
            f"trial INT, {SETTINGS_SCHEMA}, roc_auc DOUBLE, train_rows LONG, validation_rows LONG, is_best BOOLEAN",
        )


def tune(
    train_df: DataFrame,
    validation_df: DataFrame,
    search_space: SearchSpace = SearchSpace(),
) -> Study:
    """Fit every trial on the training set and evaluate its exact ROC AUC on the validation set.

    The best AUC is slightly optimistic because the same validation set is used for model selection.
    """
    validation_rows = require_both_classes(validation_df, "validation")
    training_set = TrainingSet(train_df)
    param_sets = search_space.draw()
    classifiers = training_set.fit_all(param_sets, search_space.seed)
    aucs = _validation_aucs(validation_df, classifiers)
    trials = tuple(
        Trial(i, param_sets[i], classifiers[i], aucs[i]) for i in range(len(param_sets))
    )
    for trial in trials:
        log.info(
            "Trial %d has a validation AUC of %.4f with %s.",
            trial.number,
            trial.roc_auc,
            trial.settings,
        )
    return Study(trials, training_set.size, validation_rows)


def _validation_aucs(df: DataFrame, classifiers: list[Classifier]) -> dict[int, float]:
    """Return the AUC of each trial, scoring all trials in one pass and ranking the scores in one shuffle."""
    score_cols = [f"probability_{i}" for i in range(len(classifiers))]
    for score_col, classifier in zip(score_cols, classifiers, strict=True):
        df = classifier.predict(df).withColumnRenamed("probability", score_col)
    scored_df = df.select(
        LABEL, posexplode(array(*score_cols)).alias("trial", "probability")
    )
    return dict(roc_auc(scored_df, ["trial"]).collect())
