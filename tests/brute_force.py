"""Brute-force reference implementations used to verify the library's results."""

import csv
import io
import json
import math
import re
from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal
from itertools import permutations

import numpy as np

from orderlens.models.ensemble import LEAF, Ensemble, Tree
from orderlens.schemas import FEATURES


def auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    return float(pair_outcomes(labels, scores).mean())


def pair_outcomes(labels: Sequence[int], scores: Sequence[float]) -> np.ndarray:
    """Compare each (positive, negative) pair: 1 if the positive (low-rated) row scores higher, 0.5 if tied, else 0."""
    labels = np.array(labels)
    scores = np.array(scores, float)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]) + 1) / 2


def expected_margin(model: Ensemble, rows: np.ndarray, mask: int) -> np.ndarray:
    """Return each row's expected margin, conditioned only on the features in the bitmask ``mask``."""

    def visit(tree: Tree, node: int) -> np.ndarray:
        feature = tree.split_feature[node]
        left = tree.left_child[node]
        right = tree.right_child[node]
        if feature == LEAF:
            return tree.leaf_value[node]
        if mask >> feature & 1:
            return np.where(
                rows[:, feature] < tree.split_threshold[node],
                visit(tree, left),
                visit(tree, right),
            )
        return (
            sum(visit(tree, child) * tree.node_cover[child] for child in (left, right))
            / tree.node_cover[node]
        )

    return sum((visit(tree, 0) for tree in model.trees), np.zeros(len(rows)))


def margins(model: Ensemble, rows: np.ndarray) -> np.ndarray:
    return expected_margin(model, rows, 2 ** rows.shape[1] - 1)


def shapley_values(model: Ensemble, rows: np.ndarray) -> np.ndarray:
    """Compute exact Shapley values: each feature's weighted mean marginal contribution over all subsets of the rest."""
    num_features = rows.shape[1]
    subset_margins = [
        expected_margin(model, rows, mask) for mask in range(2**num_features)
    ]
    values = np.zeros(rows.shape)
    for mask, base_margin in enumerate(subset_margins):
        for feature in range(num_features):
            if not mask >> feature & 1:
                contribution = subset_margins[mask | 1 << feature] - base_margin
                values[:, feature] += contribution / (
                    num_features * math.comb(num_features - 1, mask.bit_count())
                )
    return np.where(np.abs(values) < 1e-9, 0.0, values)


def interaction_values(model: Ensemble, rows: np.ndarray) -> np.ndarray:
    """Compute exact SHAP interaction values for each feature pair, with main effects on the diagonal."""
    num_features = rows.shape[1]
    subset_margins = [
        expected_margin(model, rows, mask) for mask in range(2**num_features)
    ]
    values = np.zeros((len(rows), num_features, num_features))
    for a, b in permutations(range(num_features), 2):
        for mask in (
            mask for mask in range(2**num_features) if not mask & (1 << a | 1 << b)
        ):
            interaction = (
                subset_margins[mask | 1 << a | 1 << b]
                - subset_margins[mask | 1 << a]
                - subset_margins[mask | 1 << b]
                + subset_margins[mask]
            )
            values[:, a, b] += interaction / (
                2 * (num_features - 1) * math.comb(num_features - 2, mask.bit_count())
            )
    values[:, range(num_features), range(num_features)] = shapley_values(
        model, rows
    ) - values.sum(axis=2)
    return np.where(np.abs(values) < 1e-9, 0.0, values)


def parse_request(body: str) -> tuple:
    """Parse a request into its nine features and an error field using Python's ``json`` module."""
    payload = _parse_strict_json(body)
    if not isinstance(payload, dict):
        return (None,) * 9 + ("body",)
    values = [_parse_feature_value(name, payload.get(name)) for name in FEATURES]
    invalid_fields = ",".join(
        name for name, value in zip(FEATURES, values) if value is None
    )
    return (None,) * 9 + (invalid_fields,) if invalid_fields else (*values, None)


def _parse_strict_json(text: str) -> object:
    try:
        return json.loads(
            text, parse_int=Decimal, parse_float=Decimal, parse_constant=int
        )
    except ValueError:
        return None


def _parse_feature_value(name: str, value: object) -> float | int | None:
    if isinstance(value, str) and value.strip(" ") == value.strip():
        value = _parse_strict_json(value)
    if not isinstance(value, Decimal) or not math.isfinite(value):
        return None
    if name not in ("is_delayed", "items_count"):
        return float(value)
    return int(value) if -(2**63) <= value < 2**63 and value == int(value) else None


def parse_review_records(file_id: int, text: str) -> list[tuple]:
    """Parse a review file into typed records using Python's ``csv`` module."""
    header, *records = [
        row
        for row in csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
        if row
    ] or [[]]
    return [(file_id, *_parse_review_record(header, record)) for record in records]


def _parse_review_record(header: list[str], record: list[str]) -> tuple:
    get_field = {name: value for name, value in zip(header, record) if value}.get
    score = get_field("review_score")
    raw_timestamp = get_field("review_answer_timestamp")
    if len(record) != len(header):
        return (None,) * 6 + ("field_count",)
    if score and not re.fullmatch("[0-9]{1,9}", score):
        return (None,) * 6 + ("review_score",)
    try:
        timestamp = raw_timestamp and datetime.strptime(
            raw_timestamp, "%Y-%m-%d %H:%M:%S"
        )
    except ValueError:
        timestamp = None
    if raw_timestamp and str(timestamp) != raw_timestamp:
        return (None,) * 6 + ("review_answer_timestamp",)
    comment_fields = get_field("review_comment_title"), get_field(
        "review_comment_message"
    )
    return (
        get_field("review_id"),
        get_field("order_id"),
        score and int(score),
        *comment_fields,
        timestamp,
        None,
    )
