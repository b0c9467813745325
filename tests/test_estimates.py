"""Check that sketches, resampling and iterative fits match exact results within their stated error bounds."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from orderlens import plans
from orderlens.analytics.customers import estimate_delayed_buyers
from orderlens.models import evaluation
from orderlens.models.baseline import logistic_baseline
from orderlens.models.calibration import recalibrate
from orderlens.models.promotion import compare_challengers
from orderlens.plans import sql
from orderlens.plans.inputs import open_shop, load_saved_models
from orderlens.runtime import materialize, session_settings, create_small_dataframe
from orderlens.schemas import FEATURES, LABEL
from tests import brute_force
from tests.made_up import make_stump
from tests.support import assert_same_rows, data_folder, connect_duckdb


class LabelledDataset:
    def __init__(self, spark, folder):
        self.folder = folder
        self.features = plans.tables.order_features(spark, folder)
        matrix = np.array([row[1:] for row in self.features.collect()], float)
        self.labels = matrix[:, 0]
        self.values = matrix[:, 1:]
        self.margins = {
            model.version: brute_force.margins(model, self.values)
            for model in load_saved_models(spark, folder)
        }


@pytest.fixture(scope="module", params=["sample", "messy"])
def shop(request, spark, messy_folder):
    return LabelledDataset(
        spark, messy_folder if request.param == "messy" else data_folder("sf0.01")
    )


def sigmoid(margins):
    return 1 / (1 + np.exp(-margins))


def delong_standard_error(labels, scores, minus=None):
    """Return the DeLong standard error of the AUC, or of its difference from the AUC of the ``minus`` scores."""
    outcomes = brute_force.pair_outcomes(labels, scores)
    if minus is not None:
        outcomes -= brute_force.pair_outcomes(labels, minus)
    return np.sqrt(
        sum(
            means.var(ddof=1) / len(means)
            for means in (outcomes.mean(axis=0), outcomes.mean(axis=1))
        )
    )


def test_auc_bounds_contain_exact_value(spark, shop):
    estimates = plans.model_quality.approx_roc_auc(spark, shop.folder).collect()
    assert sorted(row.model_version for row in estimates) == sorted(shop.margins)
    for row in estimates:
        assert (row.row_count, row.low_ratings) == (len(shop.labels), shop.labels.sum())
        assert (
            row.auc_lower
            <= brute_force.auc(shop.labels, shop.margins[row.model_version])
            <= row.auc_upper
        )
        assert (
            row.auc_lower <= row.auc_estimate <= row.auc_upper < row.auc_lower + 0.005
        )


def test_bootstrap_interval_agrees_with_delong(spark, shop):
    exact_auc = brute_force.auc(shop.labels, shop.margins[3])
    std_error = delong_standard_error(shop.labels, shop.margins[3])
    result = plans.model_quality.bootstrap_auc_interval(spark, shop.folder).first()
    assert (result.roc_auc, result.replicates) == pytest.approx(
        (exact_auc, 200), rel=1e-12
    )
    assert result[2:] == pytest.approx(
        (exact_auc - 1.96 * std_error, exact_auc + 1.96 * std_error),
        abs=0.7 * std_error,
    )


def test_bootstrap_handles_heavy_ties_and_ignores_partitioning(spark, as_if_large):
    rows = [(int(i % 7 < 1 + i % 3), i % 3 / 4) for i in range(4000)]
    scored = create_small_dataframe(spark, rows, f"{LABEL} INT, probability DOUBLE")
    result = evaluation.auc_interval(scored).first()
    std_error = delong_standard_error(*zip(*rows))
    assert result[2:] == pytest.approx(
        (result.roc_auc - 1.96 * std_error, result.roc_auc + 1.96 * std_error),
        abs=0.7 * std_error,
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert evaluation.auc_interval(scored.repartition(5)).first() == result
    assert evaluation.auc_interval(scored.where(f"{LABEL} = 0")).collect() == [
        (None, 200, None, None)
    ]


def test_promotion_test_matches_brute_force_pairwise_comparison(
    spark, shop, as_if_large
):
    expected = []
    for version in (1, 2):
        challenger_auc, served_auc = (
            brute_force.auc(shop.labels, shop.margins[v]) for v in (version, 3)
        )
        std_error = delong_standard_error(
            shop.labels, shop.margins[version], minus=shop.margins[3]
        )
        z = (challenger_auc - served_auc) / std_error
        expected.append(
            (
                version,
                3,
                challenger_auc,
                challenger_auc - served_auc,
                std_error,
                z,
                math.erfc(z / math.sqrt(2)) / 2,
            )
        )
    assert_same_rows(
        plans.model_quality.model_promotion_test(spark, shop.folder).collect(), expected
    )


def test_promotion_test_with_identical_ranking_or_no_challenger(spark, messy_folder):
    features = plans.tables.order_features(spark, messy_folder)
    served_model = make_stump("is_delayed", 1.0, -1.0, 1.0)
    result = compare_challengers(
        features, served_model, [make_stump("is_delayed", 1.0, 0.0, 3.0, version=2)]
    ).first()
    assert (result.auc_gain, result.standard_error, result.p_value) == (0, 0, None)
    assert compare_challengers(features, served_model, []).collect() == []


def test_approx_percentiles_are_within_rank_error(spark, shop):
    estimates = plans.tables.approx_feature_quantiles(spark, shop.folder).collect()
    assert len(estimates) == 2 * 8 * 7
    for row in estimates:
        cohort = shop.values[
            shop.values[:, FEATURES.index("is_delayed")] == row.is_delayed
        ]
        ranks = 1 + np.flatnonzero(
            np.sort(cohort[:, FEATURES.index(row.feature)]) == row.approx_value
        )
        assert row.row_count == len(cohort)
        assert (
            np.abs(ranks - len(cohort) * row.percentile_no / 100).min()
            <= 0.001 * len(cohort) + 1
        )


def test_approx_buyer_counts_are_within_tolerance(spark, shop):
    exact_sql = """
        SELECT ifnull(period, 'all'), count(DISTINCT buyer), count(DISTINCT buyer) FILTER (is_delayed = 1)
        FROM (SELECT strftime(purchase_time, '%Y-%m') AS period, customer_unique_id AS buyer, is_delayed
              FROM $clean_orders JOIN shop_customers USING (customer_id) WHERE period NOT NULL AND buyer NOT NULL)
        GROUP BY ROLLUP (period)"""
    expected = {
        period: counts
        for period, *counts in connect_duckdb(shop.folder)
        .sql(sql.expand(exact_sql))
        .fetchall()
    }
    estimates = plans.delivery.approx_delayed_customers(spark, shop.folder).collect()
    actual = {period: counts for period, *counts in estimates}
    assert actual == {
        period: pytest.approx(counts, rel=0.03) for period, counts in expected.items()
    }


def test_buyer_counts_ignore_duplicates_and_row_order(spark):
    shop = open_shop(spark, data_folder("sf0.1"))
    orders = shop.clean_orders
    estimates = estimate_delayed_buyers(orders, shop.customers).collect()
    for variant_df in (
        orders.union(orders),
        orders.repartition(1, "order_id").sortWithinPartitions("order_id"),
    ):
        assert_same_rows(
            estimate_delayed_buyers(materialize(variant_df), shop.customers).collect(),
            estimates,
        )


def test_recalibration_converges_to_zero_gradient(spark, shop):
    def log_loss(margins):
        return np.logaddexp(0, np.where(shop.labels == 1, -margins, margins)).mean()

    fits = plans.model_quality.recalibrate_probabilities(spark, shop.folder).collect()
    assert len(fits) == len(shop.margins)
    for fit in fits:
        margins = shop.margins[fit.model_version]
        calibrated = fit.intercept + fit.slope * margins
        residuals = sigmoid(calibrated) - shop.labels
        assert (residuals.mean(), (residuals * margins).mean()) == pytest.approx(
            (0, 0), abs=1e-11
        )
        assert (fit.log_loss_before, fit.log_loss_after) == pytest.approx(
            (log_loss(margins), log_loss(calibrated)), rel=1e-9
        )


def test_no_recalibration_under_quasi_complete_separation(spark, messy_folder):
    features = plans.tables.order_features(spark, messy_folder).where(
        f"is_delayed = 1 OR {LABEL} = 0"
    )
    fit = recalibrate(features, [make_stump("is_delayed", 1.0, -1.0, 1.0)]).first()
    assert (fit.intercept, fit.slope, fit.log_loss_after) == (
        None,
        None,
        None,
    ) and fit.log_loss_before > 0


def test_baseline_converges_to_zero_penalised_gradient(spark, shop):
    terms = {
        row.term: row
        for row in plans.training.logistic_baseline(spark, shop.folder).collect()
    }
    slopes = np.array([terms[name].coefficient for name in FEATURES])
    standardized = (shop.values - shop.values.mean(axis=0)) / shop.values.std(
        axis=0, ddof=1
    )
    residuals = (
        sigmoid(terms["intercept"].coefficient + standardized @ slopes) - shop.labels
    )
    gradient = [
        residuals.mean(),
        *(residuals @ standardized / len(residuals) + 0.01 * slopes),
    ]
    np.testing.assert_allclose(gradient, 0, atol=1e-10)
    assert all(
        row.odds_ratio == pytest.approx(np.exp(row.coefficient))
        for row in terms.values()
    )


def test_baseline_ignores_scale_and_constant_features_and_requires_both_classes(
    spark, messy_folder
):
    features = plans.tables.order_features(spark, messy_folder).withColumn(
        "avg_photos_qty", lit(0.1)
    )
    terms = logistic_baseline(features).collect()
    assert ("avg_photos_qty", 0.0, 1.0) in terms
    rescaled_df = features.withColumn(
        "avg_product_weight", features.avg_product_weight / 1e6
    )
    assert_same_rows(logistic_baseline(rescaled_df).collect(), terms)
    assert logistic_baseline(features.where(f"{LABEL} = 1")).collect() == []


@pytest.mark.parametrize(
    "name, expected",
    [
        (
            "approx_roc_auc",
            [(version, 0, 0, None, None, None) for version in (1, 2, 3)],
        ),
        (
            "recalibrate_probabilities",
            [(version, None, None, None, None) for version in (1, 2, 3)],
        ),
        ("bootstrap_auc_interval", [(None, 200, None, None)]),
        ("model_promotion_test", [(version, 3, *[None] * 5) for version in (1, 2)]),
        ("approx_feature_quantiles", []),
        ("approx_delayed_customers", []),
        ("logistic_baseline", []),
        ("train_validation_split", []),
        ("out_of_time_backtest", []),
    ],
)
def test_reports_handle_empty_tables(spark, empty_folder, name, expected):
    assert_same_rows(plans.catalog()[name](spark, empty_folder).collect(), expected)
