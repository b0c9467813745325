"""Test the booster on synthetic data against a reference implementation with exhaustive split search."""

import random
import socket
from types import SimpleNamespace

import numpy as np
import pytest

from orderlens.models import boosting, training
from orderlens.models.binning import MAX_BINS, find_thresholds
from orderlens.models.training import Hyperparameters, TrainingSet
from orderlens.runtime import materialize, create_small_dataframe
from orderlens.schemas import FEATURES, LABEL
from tests import brute_force, made_up

NUM_ROWS = 3000


@pytest.fixture(scope="module")
def rows(spark):
    rng, records = random.Random(0), []
    for i in range(NUM_ROWS):
        values = list(map(float, made_up.random_feature_values(rng)))
        records.append(
            (str(i), int(rng.random() < values[0] * values[4] / 36_000), *values)
        )
    schema = ", ".join(
        ["order_id STRING", f"{LABEL} INT", *(f"{name} DOUBLE" for name in FEATURES)]
    )
    return materialize(create_small_dataframe(spark, records, schema))


@pytest.fixture(scope="module")
def in_many_blocks(rows):
    with pytest.MonkeyPatch.context() as patched:
        patched.setattr(training, "_ROWS_PER_TASK", 250)
        return TrainingSet(rows)


def reference_tree_predictions(values, targets, thresholds, depth):
    """Fit a tree that greedily minimizes squared error and return each row's leaf mean."""
    left_masks = [
        values[:, feature] < edge
        for feature, bin_edges in enumerate(thresholds)
        for edge in bin_edges
    ]
    left_masks = [left for left in left_masks if 20 <= left.sum() <= len(left) - 20]
    means = np.full(len(targets), targets.mean())
    if depth and left_masks:
        best_split = min(
            left_masks,
            key=lambda left: sum(
                mask.sum() * targets[mask].var() for mask in (left, ~left)
            ),
        )
        for mask in (best_split, ~best_split):
            means[mask] = reference_tree_predictions(
                values[mask], targets[mask], thresholds, depth - 1
            )
    return means


def test_histogram_trees_match_exhaustive_split_search(rows, in_many_blocks):
    pdf = rows.toPandas()
    thresholds = find_thresholds(rows)
    values = pdf[list(FEATURES)].to_numpy(float)
    signs = 2.0 * pdf[LABEL].to_numpy() - 1
    scores = reference_tree_predictions(values, signs, thresholds, 3)
    for _ in range(5):
        scores += 0.1 * reference_tree_predictions(
            values, 4 * signs / (1 + np.exp(2 * signs * scores)), thresholds, 3
        )
    model = in_many_blocks.fit(Hyperparameters(6, 3, 0.1, 1.0, 1.0)).to_ensemble()
    assert [tree.node_cover[0] for tree in model.trees] == [NUM_ROWS] * 6
    np.testing.assert_allclose(
        brute_force.margins(model, values), 2 * scores, rtol=0, atol=1e-5
    )


def test_fit_all_matches_individual_fits(in_many_blocks):
    param_sets = [
        Hyperparameters(5, 2, 0.2, 0.6, 0.6),
        Hyperparameters(2, 5, 0.05, 0.9, 1.0),
    ]
    models = [fitted.to_ensemble() for fitted in in_many_blocks.fit_all(param_sets)]
    assert models == [in_many_blocks.fit(params).to_ensemble() for params in param_sets]
    for params, model in zip(param_sets, models):
        sample_rates = [tree.node_cover[0] / NUM_ROWS for tree in model.trees]
        assert (
            sample_rates
            == pytest.approx([params.subsample] * params.n_estimators, abs=0.04)
            and len(set(sample_rates)) > 1
        )


def test_bins_are_single_valued_or_roughly_equal_frequency(rows):
    pdf = rows.toPandas()
    for feature, bin_edges in zip(FEATURES, find_thresholds(rows)):
        sizes = np.bincount(np.searchsorted(bin_edges, pdf[feature], "right"))
        cardinality = pdf[feature].nunique()
        assert sizes.all() and len(sizes) <= MAX_BINS
        assert (
            len(sizes) == cardinality
            if cardinality <= MAX_BINS
            else sizes.max() < 2 * NUM_ROWS / MAX_BINS
        )


def test_rows_are_sampled_per_tree_not_per_level(in_many_blocks, generators):
    in_many_blocks.fit(Hyperparameters(4, 4))
    assert generators.value == 1 + 4 * NUM_ROWS // 250


def test_executor_side_aggregation_gives_same_model(in_many_blocks, monkeypatch):
    expected = in_many_blocks.fit(Hyperparameters(2, 3)).to_ensemble()
    monkeypatch.setattr(boosting, "_MOST_SUMS_AT_DRIVER", 0)
    assert in_many_blocks.fit(Hyperparameters(2, 3)).to_ensemble() == expected


def test_row_sampling_is_unchanged_when_trees_stop_before_max_depth(in_many_blocks):
    models = [
        in_many_blocks.fit(Hyperparameters(8, depth, subsample=0.02)).to_ensemble()
        for depth in (0, 9)
    ]
    root_only_covers, early_stop_covers = (
        [tree.node_cover[0] for tree in model.trees] for model in models
    )
    assert root_only_covers == early_stop_covers and len(set(root_only_covers)) > 1


@pytest.mark.parametrize("depth", [1, 7, 8, 9])
def test_leaf_routing_handles_codes_wider_than_one_byte(depth):
    rng = np.random.default_rng(depth)
    num_splits = 2**depth - 1
    bins = rng.integers(MAX_BINS, size=(len(FEATURES), 2000), dtype=np.uint8)
    splits = {
        node: ((node + 1).bit_length() - 1, int(rng.integers(20, 44)), 2 * node + 1)
        for node in range(num_splits)
    }
    target_leaves = dict.fromkeys(
        left + int(rng.integers(2)) for left in range(num_splits, 2 * num_splits, 2)
    )
    expected = np.zeros(2000, int)
    for node, (feature, last_bin, child) in splits.items():
        expected = np.where(
            expected == node, child + (bins[feature] > last_bin), expected
        )
    branches, leaf_by_code = boosting._mark_leaves(splits, target_leaves)
    leaf_codes = boosting._route_to_leaves(
        list(bins), branches, np.min_scalar_type(len(leaf_by_code)).type
    )
    assert np.take(leaf_by_code, leaf_codes).tolist() == expected.tolist()
    assert (leaf_codes % 2 == 1).tolist() == [
        node in target_leaves for node in expected
    ]


@pytest.mark.parametrize("nodes, additions", [(1, 4), (16, 6), (2000, 8)])
def test_joint_histogram_marginals_match_per_feature_histograms(nodes, additions):
    rng = np.random.default_rng(nodes)
    widths = [25, 30, 1, 8, 64, 64, 64, 29, 64]
    bins = np.array([rng.integers(width, size=5000) for width in widths], np.uint8)
    node_ids = rng.integers(nodes, size=5000).astype(boosting._cell_index_dtype(nodes))
    residuals = rng.integers(-(2**21), 2**21, size=5000)
    histograms = boosting._allocate_joint_histograms(widths, nodes)
    for group, histogram in histograms.items():
        np.add.at(
            histogram.ravel(),
            boosting._cell_indices(node_ids, bins, widths, group),
            1 + 1j * residuals,
        )
    expected = np.zeros((nodes, len(widths), MAX_BINS, 2))
    for feature, column in enumerate(bins):
        np.add.at(
            expected,
            (node_ids, feature, column),
            np.column_stack([np.ones(5000), residuals]),
        )
    assert len(histograms) == additions
    np.testing.assert_array_equal(
        boosting._unpack_by_feature(boosting._marginal_histograms(histograms), widths),
        expected,
    )


def test_nagle_is_disabled_only_for_loopback_connections(monkeypatch):
    calls = []

    def make_fake_socket(peer):
        def setsockopt(*option):
            calls.append((peer, *option))

        return SimpleNamespace(
            family=socket.AF_INET, getpeername=lambda: (peer, 1), setsockopt=setsockopt
        )

    monkeypatch.setattr(
        boosting,
        "socket",
        SimpleNamespace(**vars(socket) | {"socket": SimpleNamespace}),
    )
    boosting._disable_nagle(
        [make_fake_socket("192.0.2.1"), make_fake_socket("127.0.0.1"), "no connection"]
    )
    assert calls == [("127.0.0.1", socket.IPPROTO_TCP, socket.TCP_NODELAY, 1)]
