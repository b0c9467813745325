from collections import defaultdict
from dataclasses import asdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from orderlens import plans
from orderlens.analytics.features import with_purchase_month
from orderlens.jobs import release
from orderlens.jobs.analysis import analyze_export
from orderlens.models import holdout
from orderlens.models.ensemble import load_model, save_model
from orderlens.models.experiments import Experiment
from orderlens.models.registry import Registry
from orderlens.models.training import (
    TRAIN,
    VALIDATION,
    Hyperparameters,
    TrainingSet,
    filter_split,
    split,
    task_count,
)
from orderlens.models.tuning import SearchSpace, Study, Trial, tune
from orderlens.plans import sql
from orderlens.plans.inputs import open_shop
from orderlens.schemas import FEATURES, LABEL
from orderlens.sources.stored import read_table
from tests import brute_force
from tests.made_up import make_stump
from tests.support import (
    EXPORT_DATE,
    assert_matches_sql,
    assert_same_rows,
    data_folder,
    write_export,
)

SMALL_MODEL_SETTINGS = Hyperparameters(n_estimators=4)


@pytest.fixture(scope="module")
def shop(spark):
    return open_shop(spark, data_folder("sf0.01"))


@pytest.fixture(scope="module")
def rows(shop):
    return split(shop.features)


def reference_auc(records, score_col):
    return brute_force.auc(
        [row[LABEL] for row in records], [row[score_col] for row in records]
    )


def test_split_is_exact_and_independent_of_partitioning_and_labels(shop, rows):
    feature_rows = shop.features.collect()
    split_rows = rows.collect()
    assert_same_rows((row[:-1] for row in split_rows), feature_rows)
    assert (
        sum(row.split_name == TRAIN for row in split_rows) == len(feature_rows) * 4 // 5
    )
    flipped_df = shop.features.withColumn(LABEL, 1 - col(LABEL)).repartition(5)
    assert_same_rows(
        split(flipped_df).drop(LABEL).collect(), rows.drop(LABEL).collect()
    )


def test_default_classifier_beats_delay_flag_baseline_on_validation_set(spark):
    predictions = plans.training.train_classifier(
        spark, data_folder("sf0.01")
    ).collect()
    validation_rows = [row for row in predictions if row.split_name == VALIDATION]
    assert all(0 <= row.probability <= 1 for row in predictions)
    assert reference_auc(validation_rows, "probability") > reference_auc(
        validation_rows, "is_delayed"
    )
    assert (
        abs(np.mean([row.probability - row[LABEL] for row in validation_rows])) < 0.04
    )


def test_training_is_deterministic_and_ensemble_matches_classifier(rows):
    classifier = TrainingSet(filter_split(rows, TRAIN)).fit(SMALL_MODEL_SETTINGS)
    model = classifier.to_ensemble()
    assert (
        TrainingSet(filter_split(rows, TRAIN).repartition(7))
        .fit(SMALL_MODEL_SETTINGS)
        .to_ensemble()
        == model
    )

    feature_index = model.trees[0].split_feature[0]
    threshold = model.trees[0].split_threshold[0]
    boundary_df = rows.withColumn(
        FEATURES[feature_index], lit(np.nextafter(threshold, -np.inf))
    )
    predictions = classifier.predict(rows.union(boundary_df)).toPandas()
    margins = brute_force.margins(model, predictions[list(FEATURES)].to_numpy(float))
    np.testing.assert_allclose(
        1 / (1 + np.exp(-margins)), predictions.probability, rtol=0, atol=1e-13
    )


def test_training_and_validation_sets_require_both_classes(rows):
    with pytest.raises(ValueError, match="training rows must hold both classes"):
        TrainingSet(rows.where(f"{LABEL} = 0"))
    with pytest.raises(ValueError, match="validation rows must hold both classes"):
        tune(rows, rows.where(f"{LABEL} = 1"))


def test_reloaded_model_scores_every_valid_request_identically(spark, messy_folder):
    comparisons = plans.training.model_save_load(
        spark, messy_folder, SMALL_MODEL_SETTINGS
    ).collect()
    assert (
        len(comparisons)
        == plans.serving.validate_requests(spark, messy_folder)
        .where("error IS NULL")
        .count()
    )
    assert all(
        row.same_score and row.is_high_risk == (row.loaded_probability >= 0.5)
        for row in comparisons
    )


def test_fitted_model_attributions_sum_to_log_odds(spark, rows):
    attributions = plans.training.explain_trained_model(
        spark, data_folder("sf0.01"), SMALL_MODEL_SETTINGS
    ).toPandas()
    assert (
        len(attributions) == filter_split(rows, VALIDATION).count()
        and attributions.base_value.nunique() == 1
    )
    log_odds = np.log(attributions.probability / (1 - attributions.probability))
    np.testing.assert_allclose(
        attributions.base_value + attributions.filter(like="phi_").sum(axis=1),
        log_odds,
        atol=1e-8,
    )


def test_search_space_samples_ten_distinct_configs_within_bounds():
    search_space = SearchSpace()
    assert (
        search_space.draw() == SearchSpace().draw()
        and len(set(search_space.draw())) == 10
    )
    for params in search_space.draw():
        for name, value in asdict(params).items():
            assert (
                getattr(search_space, name)[0]
                <= value
                <= getattr(search_space, name)[1]
            )


def test_best_trial_tie_resolves_to_earliest(spark):
    study = Study(
        tuple(
            Trial(i, SMALL_MODEL_SETTINGS, None, auc)
            for i, auc in enumerate([0.6, 0.8, 0.8])
        ),
        8,
        2,
    )
    assert [row.is_best for row in study.to_frame(spark).collect()] == [
        False,
        True,
        False,
    ]


def test_default_reports_run_full_search(spark, rows, monkeypatch):
    """Cache the study by its tuning inputs so the three reports share it, since the ten fits take a minute."""
    data_dir, study_cache = data_folder("sf0.01"), {}

    def tune_with_cache(train, validation, search):
        if (key := (train.count(), validation.count(), search)) not in study_cache:
            study_cache[key] = tune(train, validation, search)
        return study_cache[key]

    for module_name in ("orderlens.plans.training", "orderlens.jobs.analysis"):
        monkeypatch.setattr(f"{module_name}.tune", tune_with_cache)
    trials = plans.training.tune_classifier(spark, data_dir).collect()
    assert [trial.trial for trial in trials] == list(range(10))
    assert all(50 <= trial.n_estimators <= 150 for trial in trials)
    best_trial = max(trials, key=lambda trial: trial.roc_auc)
    assert best_trial.roc_auc > reference_auc(
        filter_split(rows, VALIDATION).collect(), "is_delayed"
    )
    assert plans.training.best_trial(spark, data_dir).collect() == [best_trial[:-1]]
    assert_same_rows(
        plans.training.train_and_log_model(spark, data_dir).collect(), trials
    )


def test_training_task_count_scales_linearly_with_row_count():
    assert (
        task_count(1) == 1
        and task_count(280_000_000) == 100 * task_count(2_800_000) > 1000
    )


def test_candidate_is_promoted_only_after_beating_incumbent(
    spark, shop, tmp_path, monkeypatch
):
    registry = Registry(spark, str(tmp_path / "registry"))
    search_space = SearchSpace(trials=1, n_estimators=(3, 3))
    registry.register(
        save_model(
            spark, make_stump("is_delayed", 1.0, 0.0, 0.0), str(tmp_path / "blind")
        ),
        "risk",
    )
    registry.put_in_service("risk", 1)
    retrain_args = (shop, registry, "risk", str(tmp_path / "training"), search_space)

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(release, "compare_versions", raise_interrupt)
        release.retrain(*retrain_args)
    assert (registry.find("risk").version, registry.in_service("risk").version) == (
        2,
        1,
    )

    assert release.retrain(*retrain_args).version == 3
    decision, (logged_trial,) = (
        registry.decision("risk").first(),
        read_table(spark, f"{retrain_args[3]}/trials").collect(),
    )
    assert (decision.incumbent_auc, decision.candidate_auc) == (
        0.5,
        pytest.approx(logged_trial.roc_auc),
    )


def test_rejected_candidate_leaves_responses_unchanged(spark):
    data_dir = data_folder("sf0.01")
    weak_search_space = SearchSpace(
        trials=1, n_estimators=(1, 1), max_depth=(1, 1), colsample_bytree=(0.1, 0.1)
    )
    responses_df = plans.training.retrain_and_release(
        spark, data_dir, weak_search_space
    )
    ((served_version, incumbent_auc, candidate_auc),) = (
        responses_df.select(responses_df.columns[6:]).distinct().collect()
    )
    assert served_version == 1 and candidate_auc <= incumbent_auc
    assert_matches_sql(
        responses_df.select(responses_df.columns[:6]),
        data_dir,
        sql.statement("score_with_retention"),
    )


def test_cross_validation_assigns_each_order_to_one_fold(spark, shop):
    predictions = plans.training.cross_validate_classifier(
        spark, data_folder("sf0.01"), SMALL_MODEL_SETTINGS
    ).collect()
    assert_same_rows(
        (row[:3] for row in predictions),
        shop.features.select("order_id", LABEL, "is_delayed").collect(),
    )
    assert len({(row.order_id, row.fold_no) for row in predictions}) == len(
        {row.order_id for row in predictions}
    )
    folds = defaultdict(list)
    for row in predictions:
        folds[row.fold_no, row.fold_auc].append(row)
    assert sorted(fold_no for fold_no, _ in folds) == [0, 1, 2, 3, 4]
    for (_, auc), fold_rows in folds.items():
        assert 0.15 < len(fold_rows) / len(predictions) < 0.25 and auc == pytest.approx(
            reference_auc(fold_rows, "probability")
        )
    assert np.mean([auc for _, auc in folds]) > reference_auc(predictions, "is_delayed")


def test_backtest_defaults_to_latest_complete_months():
    assert holdout.months_before(EXPORT_DATE, 3) == [
        date(2018, month, 1) for month in (3, 4, 5)
    ]
    assert holdout.months_before(date(2020, 2, 29), 2) == [
        date(2019, 12, 1),
        date(2020, 1, 1),
    ]


def test_backtest_does_not_leak_labels_from_test_month_or_later(shop):
    test_month = date(2018, 4, 1)
    features_df = with_purchase_month(shop.features, shop.clean_orders)
    predictions_df = holdout.backtest(
        features_df,
        [date(2016, 12, 1), test_month, date(2030, 1, 1)],
        SMALL_MODEL_SETTINGS,
    )
    assert predictions_df.select("test_month", "train_rows").distinct().collect() == [
        (test_month, features_df.where(features_df.purchase_month < test_month).count())
    ]
    assert (
        predictions_df.count()
        == features_df.where(features_df.purchase_month == test_month).count()
    )
    masked_df = features_df.withColumn(
        LABEL, when(features_df.purchase_month < test_month, col(LABEL)).otherwise(0)
    )
    assert_same_rows(
        holdout.backtest(masked_df, [test_month], SMALL_MODEL_SETTINGS)
        .drop(LABEL)
        .collect(),
        predictions_df.drop(LABEL).collect(),
    )


def test_full_analysis_matches_persisted_outputs_and_can_be_rerun(
    spark, shop, rows, tmp_path
):
    export_dir = write_export(shop, tmp_path / "csv")
    output_dir = str(tmp_path / "output")
    search_space = SearchSpace(trials=2, n_estimators=(2, 4))
    first_record = analyze_export(
        spark, export_dir, output_dir, EXPORT_DATE, search_space
    ).record.first()
    experiment = Experiment(spark, output_dir)
    assert load_model(spark, experiment.location(1, "model")) == load_model(
        spark, first_record.model_location
    )
    beeswarm_df = spark.read.parquet(experiment.location(1, "attribution_swarm"))
    assert (
        beeswarm_df.agg(F.sum("row_count")).first()[0]
        == 9 * first_record.validation_rows
    )
    assert [row.point_count for row in experiment.compare(["roc_auc"]).collect()] == [
        first_record.validation_rows
    ] * 9

    (tmp_path / "a file").touch()
    run = analyze_export(
        spark,
        export_dir,
        output_dir,
        EXPORT_DATE,
        search_space,
        attachments=str(tmp_path / "a file"),
    )
    record = run.record.first()
    model = load_model(spark, f"{output_dir}/model")
    assert_same_rows(
        read_table(spark, f"{output_dir}/runs").collect(), [first_record, record]
    )
    assert (
        record[:-3] == first_record[:-3]
        and model.version == 2
        and len(model.trees) == record.n_estimators
    )
    stats_df = run.record.select(run.record.columns[:6])
    assert_matches_sql(
        stats_df, data_folder("sf0.01"), sql.statement("delivery_review_stats")
    )

    validation_pdf = filter_split(rows, VALIDATION).toPandas()
    feature_matrix = validation_pdf[list(FEATURES)].to_numpy(float)
    assert (record.feature_rows, record.feature_columns, record.validation_rows) == (
        rows.count(),
        11,
        len(validation_pdf),
    )
    assert record.roc_auc == max(trial.roc_auc for trial in run.trials.collect())
    assert record.roc_auc == pytest.approx(
        brute_force.auc(
            validation_pdf[LABEL], brute_force.margins(model, feature_matrix)
        )
    )
    assert (
        record.top_feature
        == FEATURES[
            np.abs(brute_force.shapley_values(model, feature_matrix))
            .mean(axis=0)
            .argmax()
        ]
    )
    assert read_table(spark, f"{output_dir}/attribution_summary").count() == 9
