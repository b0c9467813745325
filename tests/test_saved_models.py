"""Tests for tree ensemble scoring, feature attribution, persistence and the model registry."""

import json
import random
from dataclasses import replace

import numpy as np
import pytest

from orderlens import plans
from orderlens.cli import main
from orderlens.models import ensemble, explain, interactions
from orderlens.models.ensemble import (
    LEAF,
    Ensemble,
    ModelNotFoundError,
    load_model,
    save_model,
)
from orderlens.models.evaluation import loss_by_tree
from orderlens.models.experiments import Experiment
from orderlens.models.predict import with_risk
from orderlens.models.registry import Registry
from orderlens.plans.inputs import load_served_model
from orderlens.runtime import session_settings, create_small_dataframe
from orderlens.schemas import FEATURES, LABEL
from tests import brute_force
from tests.made_up import random_feature_values, random_model, make_stump
from tests.support import assert_same_rows, data_folder

MODELS = {
    "uneven": random_model(1, trees=8, depth=5),
    "128 leaves": random_model(2, trees=3, depth=7, leaf_chance=0),
    "intercept only": random_model(3, trees=1),
}


def feature_rows(spark, values):
    schema = f"id INT, {LABEL} INT, " + ", ".join(f"{name} DOUBLE" for name in FEATURES)
    return create_small_dataframe(
        spark, ((i, i % 2, *row) for i, row in enumerate(values)), schema
    )


@pytest.fixture(scope="module")
def values():
    rng = random.Random(4)
    return np.array(
        [random_feature_values(rng) for _ in range(60)] + [[-1e308] * 9, [1e308] * 9],
        float,
    )


@pytest.mark.parametrize("name", MODELS)
def test_margins_and_attributions_match_brute_force(spark, values, name):
    model = MODELS[name]
    result = (
        explain.with_attributions(with_risk(feature_rows(spark, values), model), model)
        .orderBy("id")
        .toPandas()
    )
    attributions = result[explain.attribution_columns(model)].to_numpy()
    np.testing.assert_array_equal(result.margin, brute_force.margins(model, values))
    np.testing.assert_allclose(
        attributions, brute_force.shapley_values(model, values), atol=1e-12
    )
    np.testing.assert_allclose(
        result.base_value + attributions.sum(axis=1), result.margin, atol=1e-8
    )
    assert not attributions[:, -1].any()


def test_attributions_are_independent_of_arrow_batch_size(spark, values):
    attributions_df = explain.with_attributions(
        feature_rows(spark, values), MODELS["128 leaves"]
    )
    expected = attributions_df.collect()
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        assert attributions_df.select("*").collect() == expected


def test_null_feature_yields_null_score(spark):
    model = MODELS["uneven"]
    row = explain.with_attributions(
        with_risk(feature_rows(spark, [[None] + [1.0] * 8]), model), model
    ).first()
    assert row.probability is None and row.phi_is_delayed is None


def test_loss_curve_groups_by_tree_number_and_flags_earliest_best_iteration(spark):
    (predictive_tree,), (zero_tree,) = (
        make_stump("is_delayed", 1.0, -1.0, 1.0).trees,
        make_stump("is_delayed", 1.0, 0.0, 0.0).trees,
    )
    model = Ensemble(
        (
            zero_tree,
            replace(predictive_tree, tree_no=4),
            replace(predictive_tree, tree_no=4),
            replace(zero_tree, tree_no=5),
        )
    )
    loss_curve_df = loss_by_tree(
        feature_rows(spark, [[float(i % 2)] * 9 for i in range(30)]), model
    )
    loss = float(np.log1p(np.exp(-2)))
    assert_same_rows(
        loss_curve_df.collect(),
        [(0, float(np.log(2)), 30, False), (4, loss, 15, True), (5, loss, 15, False)],
    )


class ShapleyReference:
    """A dataset's feature rows and their reference Shapley values, computed by brute force."""

    def __init__(self, spark, folder):
        self.folder = folder
        self.model = load_served_model(spark, folder)
        self.rows = plans.tables.order_features(spark, folder).collect()
        self.values = np.array([row[2:] for row in self.rows], float)
        self.phi = brute_force.shapley_values(self.model, self.values)


@pytest.fixture(scope="module", params=["sample", "messy"])
def explained(request, spark, messy_folder):
    return ShapleyReference(
        spark, messy_folder if request.param == "messy" else data_folder("sf0.001")
    )


def test_attributions_for_all_orders(spark, explained):
    base_and_full_margins = (
        brute_force.expected_margin(explained.model, explained.values, feature_mask)
        for feature_mask in (0, 511)
    )
    expected_values = np.column_stack([*base_and_full_margins, explained.phi]).tolist()
    expected = [
        (*row[:2], *row_values)
        for row, row_values in zip(explained.rows, expected_values)
    ]
    assert_same_rows(
        plans.model_quality.tree_attributions(spark, explained.folder).collect(),
        expected,
    )


def test_attribution_summary(spark, explained):
    mean_abs_phi = np.abs(explained.phi).mean(axis=0)
    expected = []
    for rank, i in enumerate(np.argsort(-mean_abs_phi, kind="stable"), 1):
        feature_values = explained.values[:, i]
        phi = explained.phi[:, i]
        correlation = (
            np.corrcoef(feature_values, phi)[0, 1]
            if np.ptp(feature_values) and np.ptp(phi)
            else None
        )
        expected.append(
            (FEATURES[i], rank, mean_abs_phi[i], phi.min(), phi.max(), correlation)
        )
    assert_same_rows(
        plans.model_quality.attribution_summary(spark, explained.folder).collect(),
        expected,
    )


@pytest.mark.parametrize("sample_rows", [100, 2000])
def test_approx_attribution_summary_is_within_sampling_error(
    spark, explained, sample_rows
):
    abs_phi = np.abs(explained.phi)
    row_count = len(explained.rows)
    estimates = plans.model_quality.approx_attribution_summary(
        spark, explained.folder, sample_rows
    ).collect()
    assert sorted(row.importance_rank for row in estimates) == list(range(1, 10))
    for row in estimates:
        feature_abs_phi = abs_phi[:, FEATURES.index(row.feature)]
        tolerance = (
            5 * feature_abs_phi.std() / np.sqrt(sample_rows)
            if sample_rows < row_count
            else 0
        )
        assert (row.row_count, row.sample_rows) == (
            row_count,
            min(row_count, sample_rows),
        )
        assert row.mean_abs_estimate == pytest.approx(
            feature_abs_phi.mean(), abs=tolerance + 1e-12
        )


def test_attribution_dependence(spark, explained):
    expected = []
    for name, feature_values, phi in zip(FEATURES, explained.values.T, explained.phi.T):
        deciles = 1 + 10 * (feature_values[:, None] > feature_values).sum(
            axis=1
        ) // len(feature_values)
        for decile in set(deciles.tolist()):
            x = feature_values[deciles == decile]
            y = phi[deciles == decile]
            expected.append(
                (name, decile, len(x), x.min(), x.max(), y.mean(), y.min(), y.max())
            )
    assert_same_rows(
        plans.model_quality.attribution_dependence(spark, explained.folder).collect(),
        expected,
    )


def test_attribution_swarm(spark, explained):
    expected = []
    for name, feature_values, bin_centres in zip(
        FEATURES, explained.values.T, np.floor(explained.phi.T * 50 + 0.5) / 50
    ):
        for bin_centre in set(bin_centres.tolist()):
            x = feature_values[bin_centres == bin_centre]
            expected.append((name, bin_centre, len(x), x.min(), x.mean(), x.max()))
    assert_same_rows(
        plans.model_quality.attribution_swarm(spark, explained.folder).collect(),
        expected,
    )


def test_high_risk_reasons_are_top_positive_attributions(spark, explained):
    valid_rows = (
        plans.serving.validate_requests(spark, explained.folder)
        .where("error IS NULL")
        .collect()
    )
    values = np.array([row[1:10] for row in valid_rows], float)
    expected = []
    margins = brute_force.margins(explained.model, values)
    phi = brute_force.shapley_values(explained.model, values)
    for i in np.flatnonzero(margins >= 0):
        top_features = [
            f for f in np.argsort(-phi[i].round(9), kind="stable") if phi[i, f] > 0
        ][:3]
        expected += [
            (valid_rows[i][0], rank, FEATURES[f], values[i, f], phi[i, f])
            for rank, f in enumerate(top_features, 1)
        ]
    assert expected
    assert_same_rows(
        plans.serving.high_risk_reasons(spark, explained.folder).collect(), expected
    )


def test_top_reasons_breaks_ties_by_model_feature_order(spark):
    model = Ensemble(
        make_stump("items_count", 1.0, 0.0, 1.0).trees
        + make_stump("is_delayed", 1.0, 0.0, 1.0).trees
    )
    reasons = explain.top_reasons(
        feature_rows(spark, [[2.0] * 9]), model, "id"
    ).collect()
    assert_same_rows(
        reasons, [(0, 1, "is_delayed", 2.0, 0.75), (0, 2, "items_count", 2.0, 0.75)]
    )


@pytest.mark.parametrize(
    "name",
    [
        "tree_attributions",
        "attribution_summary",
        "approx_attribution_summary",
        "attribution_dependence",
        "high_risk_reasons",
    ],
)
def test_attribution_reports_are_empty_for_empty_input(spark, empty_folder, name):
    assert plans.catalog()[name](spark, empty_folder).collect() == []


def test_save_model_replaces_current_model_and_preserves_feature_order(
    spark, tmp_path, values
):
    first = MODELS["uneven"]
    second = replace(MODELS["128 leaves"], features=FEATURES[::-1], version=7)
    first_location = save_model(spark, first, str(tmp_path))
    save_model(spark, second, str(tmp_path))
    loaded = load_model(spark, str(tmp_path))
    assert (loaded, load_model(spark, first_location)) == (second, first)
    margins = (
        with_risk(feature_rows(spark, values), loaded).orderBy("id").toPandas().margin
    )
    np.testing.assert_array_equal(margins, brute_force.margins(second, values[:, ::-1]))


def test_missing_and_oversized_models_are_rejected(spark, tmp_path, monkeypatch):
    trees_path = f"{data_folder('sf0.001')}/model_trees.parquet"
    for path, version in (
        (tmp_path / "absent", None),
        (tmp_path, None),
        (trees_path, 99),
    ):
        with pytest.raises(ModelNotFoundError):
            load_model(spark, str(path), version)
    with pytest.raises(ModelNotFoundError):
        plans.model_quality.score_reviewed_orders(spark, str(tmp_path))
    monkeypatch.setattr(ensemble, "MAX_MODEL_BYTES", 100)
    with pytest.raises(ValueError, match="larger than"):
        load_model(spark, trees_path)


def test_model_size_limit_applies_per_version(spark, tmp_path, monkeypatch):
    small_model = make_stump("is_delayed", 1.0, 0.0, 1.0)
    large_model = replace(MODELS["128 leaves"], version=2)
    small_model.to_frame(spark).union(large_model.to_frame(spark)).write.parquet(
        str(tmp_path / "trees")
    )
    monkeypatch.setattr(ensemble, "MAX_MODEL_BYTES", 1000)
    assert load_model(spark, str(tmp_path / "trees"), 1) == small_model
    with pytest.raises(ValueError, match="larger than"):
        load_model(spark, str(tmp_path / "trees"))


def test_interaction_summary_matches_brute_force(spark, values):
    model = MODELS["uneven"]
    exact_interactions = brute_force.interaction_values(model, values)
    expected = [
        (
            FEATURES[a],
            FEATURES[b],
            *map(
                float,
                (
                    np.abs(pair_values := exact_interactions[:, a, b]).mean(),
                    pair_values.min(),
                    pair_values.max(),
                ),
            ),
        )
        for a, b in zip(*np.triu_indices(9))
    ]
    features_df = feature_rows(spark, values)
    assert_same_rows(
        interactions.interaction_summary(features_df.repartition(3), model).collect(),
        expected,
    )
    assert interactions.interaction_summary(features_df.limit(0), model).collect() == []


def test_logged_run_metrics_match_standalone_reports(spark):
    folder = data_folder("sf0.001")
    run_rows = plans.model_quality.track_model_runs(spark, folder).collect()
    auc_by_version = dict(
        plans.model_quality.model_roc_auc(spark, folder)
        .select("model_version", "roc_auc")
        .collect()
    )
    p_value = (
        plans.delivery.delivery_review_stats(spark, folder).first().p_value_mann_whitney
    )
    assert_same_rows(
        [(row.run_no, *row[2:5], row.is_best) for row in run_rows],
        [
            (version, version, auc, p_value, auc == max(auc_by_version.values()))
            for version, auc in auc_by_version.items()
        ]
        * 9,
    )
    assert_same_rows(
        [
            (row.feature, row.importance_rank, row.mean_abs_attribution)
            for row in run_rows
            if row.model_version == 3
        ],
        [
            row[:3]
            for row in plans.model_quality.attribution_summary(spark, folder).collect()
        ],
    )


def test_run_metrics_persist_when_artifact_write_fails(spark, tmp_path):
    experiment = Experiment(spark, str(tmp_path))
    valid_df = spark.range(2)
    for artifact_df in (
        valid_df.selectExpr("string(raise_error('lost')) AS id"),
        valid_df,
    ):
        experiment.log_run(
            create_small_dataframe(spark, [[0.5]], "roc_auc DOUBLE"),
            {"numbers": artifact_df},
        )
    assert_same_rows(experiment.runs().collect(), [(1, 0.5), (2, 0.5)])
    assert_same_rows(
        experiment.attached("numbers", "id BIGINT").collect(), [(2, 0), (2, 1)]
    )


@pytest.mark.parametrize("base_score", ["2E-1", "[2E-1]"])
def test_imported_model_compares_thresholds_in_float32(spark, tmp_path, base_score):
    # Synthetic XGBoost model file containing only the fields the importer reads.
    thresholds = [0.1, 0.3, 19.99]
    tree_structure = {
        "left_children": [1, -1, -1],
        "right_children": [2, -1, -1],
        "split_indices": [1, 0, 0],
    }
    trees = [
        tree_structure
        | {"split_conditions": [threshold, 0, 1], "sum_hessian": [3, 1, 2]}
        for threshold in thresholds
    ]
    learner = {
        "feature_names": ["items_count", "total_order_value"],
        "objective": {"name": "binary:logistic"},
        "learner_model_param": {"base_score": base_score},
        "gradient_booster": {"name": "gbtree", "model": {"trees": trees}},
    }
    (tmp_path / "model.json").write_text(json.dumps({"learner": learner}, indent=1))
    assert (
        main(
            [
                "import-model",
                str(tmp_path / "model.json"),
                "--output",
                str(tmp_path / "saved"),
            ]
        )
        == 0
    )

    amounts = np.outer(thresholds, 1 + np.linspace(-2e-7, 2e-7, 41)).ravel()
    features_df = feature_rows(
        spark, [[0.0] * 4 + [amount] + [0.0] * 4 for amount in amounts]
    )
    margins = (
        with_risk(features_df, load_model(spark, str(tmp_path / "saved")))
        .orderBy("id")
        .toPandas()
        .margin
    )
    right_branch_mask = np.float32(amounts)[:, None] >= np.float32(thresholds)
    np.testing.assert_allclose(
        margins, np.log(0.2 / 0.8) + right_branch_mask.sum(axis=1)
    )


def test_registry_versions_are_sequential_and_immutable(spark, tmp_path):
    registry = Registry(spark, str(tmp_path / "registry"))
    model_path = str(tmp_path / "model")
    old_model = MODELS["uneven"]
    new_model = replace(MODELS["128 leaves"], version=9)
    with pytest.raises(ModelNotFoundError):
        registry.load("risk")
    for model in (old_model, new_model):
        save_model(spark, model, model_path)
        registry.register(model_path, "risk")
    with pytest.raises(ModelNotFoundError):
        registry.register(str(tmp_path / "absent"), "risk")
    reregistered = registry.register(model_path, "risk", "unchanged")

    assert (
        reregistered.name,
        reregistered.version,
        load_model(spark, reregistered.location),
    ) == ("risk", 3, new_model)
    assert (registry.load("risk", 1), registry.load("risk")) == (old_model, new_model)
    assert registry.register(model_path, "other").version == 1
    leaf_count = sum(tree.split_feature.count(LEAF) for tree in old_model.trees)
    assert_same_rows(
        registry.describe("risk").drop("registered_at").collect(),
        [
            ("risk", 1, 1, 8, leaf_count, False, ""),
            ("risk", 2, 9, 3, 257, False, ""),
            ("risk", 3, 9, 3, 257, True, "unchanged"),
        ],
    )
    with pytest.raises(ValueError):
        registry.register(model_path, "../escape")
