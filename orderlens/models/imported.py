"""Import a classifier trained with XGBoost and saved in its JSON format."""

import json
import math

import numpy as np
from pyspark.sql import SparkSession

from orderlens import files
from orderlens.models.ensemble import (
    LEAF,
    Ensemble,
    ModelNotFoundError,
    Tree,
    check_model_size,
)
from orderlens.runtime import estimate_input_bytes
from orderlens.schemas import FEATURES


def import_xgboost(spark: SparkSession, path: str, version: int = 1) -> Ensemble:
    """Load a logistic model with numeric splits on any subset of the nine features. Does not require XGBoost."""
    if not files.exists(spark, path):
        raise ModelNotFoundError(f"There is no model at {path}.")
    text_df = spark.read.text(path, wholetext=True)
    check_model_size(estimate_input_bytes(text_df))
    learner = json.loads("".join(row.value for row in text_df.collect()))["learner"]
    booster = learner["gradient_booster"]
    features = tuple(learner.get("feature_names") or FEATURES)
    if (learner["objective"]["name"], booster["name"]) != ("binary:logistic", "gbtree"):
        raise ValueError(
            f"{path} is not a tree model with the objective binary:logistic."
        )
    if unknown_features := [name for name in features if name not in FEATURES]:
        raise ValueError(
            f"{path} needs unknown features: {', '.join(unknown_features)}."
        )

    trees = [
        _parse_tree(tree_no, nodes)
        for tree_no, nodes in enumerate(booster["model"]["trees"], 1)
    ]
    base_rate = float(learner["learner_model_param"]["base_score"].strip("[]"))
    intercept = Tree(
        0, [LEAF], [0.0], [LEAF], [LEAF], [math.log(base_rate / (1 - base_rate))], [1.0]
    )
    return Ensemble((intercept, *trees), version, features)


def _parse_tree(tree_no: int, nodes: dict) -> Tree:
    """Parse one XGBoost tree. ``split_conditions`` holds thresholds for internal nodes and values for leaves."""
    if any(nodes.get("split_type", ())):
        raise ValueError("Splits on categories are not supported.")
    is_internal = np.array(nodes["left_children"]) >= 0
    conditions = np.array(nodes["split_conditions"], np.float32)
    return Tree(
        tree_no,
        np.where(is_internal, nodes["split_indices"], LEAF).tolist(),
        np.where(is_internal, _as_double_threshold(conditions), 0.0).tolist(),
        nodes["left_children"],
        nodes["right_children"],
        np.where(is_internal, 0.0, conditions).tolist(),
        list(map(float, nodes["sum_hessian"])),
    )


def _as_double_threshold(thresholds: np.ndarray) -> np.ndarray:
    """Return the smallest doubles that take the right branch, since XGBoost casts to float32 before comparing."""
    midpoints = (
        thresholds.astype(float) + np.nextafter(thresholds, np.float32("-inf"))
    ) / 2
    return np.where(
        midpoints.astype(np.float32) < thresholds,
        np.nextafter(midpoints, np.inf),
        midpoints,
    )
