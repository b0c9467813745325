"""Tests for the number of passes training makes over the data, which dominates runtime on large tables."""

import threading
import uuid
from functools import partial

from orderlens import plans
from orderlens.jobs import analysis
from orderlens.jobs.analysis import analyze_export
from orderlens.models import explain, training
from orderlens.models.tuning import SearchSpace
from orderlens.plans.inputs import open_shop
from tests.support import EXPORT_DATE, assert_same_rows, write_export

TREES, DEPTH = 4, 2


def count_extra_jobs(spark, run_search):
    """Return how many more Spark jobs a search triggers with five trials than with one."""
    sc, job_counts = spark.sparkContext, []
    for num_trials in (1, 5):
        sc.setLocalProperty("spark.jobGroup.id", group_id := uuid.uuid4().hex)
        try:
            run_search(
                SearchSpace(num_trials, (TREES, TREES), (DEPTH, DEPTH))
            ).collect()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        job_counts.append(len(sc.statusTracker().getJobIdsForGroup(group_id)))
    assert job_counts[0] > TREES
    return job_counts[1] - job_counts[0]


def require_concurrent_calls(monkeypatch, module, *function_names):
    """Patch the named functions to wait on a shared barrier, so they time out unless called concurrently."""
    barrier = threading.Barrier(len(function_names), timeout=120)

    def call_after_barrier(func, *args):
        barrier.wait()
        return func(*args)

    for name in function_names:
        monkeypatch.setattr(
            module, name, partial(call_after_barrier, getattr(module, name))
        )


def test_folds_are_fitted_concurrently_regardless_of_task_count(
    spark, messy_folder, monkeypatch
):
    barrier = threading.Barrier(5, timeout=120)
    original_fit = training.TrainingSet.fit

    def fit_after_barrier(training_set, settings):
        barrier.wait()
        return original_fit(training_set, settings)

    monkeypatch.setattr(
        training, "task_count", lambda _: 2 * spark.sparkContext.defaultParallelism
    )
    monkeypatch.setattr(training.TrainingSet, "fit", fit_after_barrier)
    predictions_df = plans.training.cross_validate_classifier(
        spark, messy_folder, training.Hyperparameters(1, 1)
    )
    assert (
        predictions_df.dropna(subset="probability").count()
        == plans.tables.order_features(spark, messy_folder).count()
    )


def test_logged_run_computes_validation_attributions_once(
    spark, messy_folder, monkeypatch
):
    explained_models = []
    explainer_cls = explain.Explainer
    monkeypatch.setattr(
        explain,
        "Explainer",
        lambda model: explained_models.append(model) or explainer_cls(model),
    )
    (trial,) = plans.training.train_and_log_model(
        spark, messy_folder, SearchSpace(1, (TREES, TREES))
    ).collect()
    assert [len(model.trees) for model in explained_models] == [trial.n_estimators]


def test_extra_trials_add_no_data_passes_to_release(spark, messy_folder):
    def run_release(search_space):
        return plans.training.retrain_and_release(spark, messy_folder, search_space)

    assert count_extra_jobs(spark, run_release) < TREES * DEPTH


def test_extra_trials_add_no_data_passes_to_full_analysis(
    spark, messy_folder, tmp_path
):
    export_dir = write_export(open_shop(spark, messy_folder), tmp_path / "csv")

    def run_analysis(search_space):
        return analyze_export(
            spark,
            export_dir,
            str(tmp_path / str(search_space.trials)),
            EXPORT_DATE,
            search_space,
        ).record

    assert count_extra_jobs(spark, run_analysis) < TREES * DEPTH


def test_extra_trials_add_no_data_passes_to_best_trial_search(spark, messy_folder):
    assert (
        count_extra_jobs(
            spark,
            lambda search_space: plans.training.best_trial(
                spark, messy_folder, search_space
            ),
        )
        < TREES * DEPTH
    )


def test_best_trial_search_samples_rows_once_per_tree(spark, messy_folder, generators):
    assert (
        plans.training.best_trial(
            spark, messy_folder, SearchSpace(2, (TREES, TREES))
        ).count()
        == 1
    )
    assert generators.value == 2 * (1 + TREES)


def test_release_samples_rows_once_per_tree(spark, messy_folder, generators):
    plans.training.retrain_and_release(
        spark, messy_folder, SearchSpace(1, (TREES, TREES))
    )
    assert generators.value == 1 + TREES


def test_full_analysis_samples_rows_once_per_tree(
    spark, messy_folder, tmp_path, generators
):
    export_dir = write_export(open_shop(spark, messy_folder), tmp_path / "csv")
    analyze_export(
        spark,
        export_dir,
        str(tmp_path / "output"),
        EXPORT_DATE,
        SearchSpace(1, (TREES, TREES)),
    )
    assert generators.value == 1 + TREES


def test_statistics_and_feature_split_run_concurrently(
    spark, messy_folder, monkeypatch
):
    require_concurrent_calls(monkeypatch, analysis, "review_statistics", "split")
    assert (
        plans.training.train_and_log_model(
            spark, messy_folder, SearchSpace(1, (1, 1))
        ).count()
        == 1
    )


def test_release_validates_requests_concurrently_with_training(
    spark, messy_folder, monkeypatch
):
    require_concurrent_calls(
        monkeypatch, plans.training.release, "read_requests", "train_and_log"
    )
    release_df = plans.training.retrain_and_release(
        spark, messy_folder, SearchSpace(1, (1, 1))
    )
    serving_df = plans.serving.score_with_retention(spark, messy_folder)
    assert_same_rows(
        *(
            responses_df.select("request_id", "status", "error").collect()
            for responses_df in (release_df, serving_df)
        )
    )
