"""Distributed, histogram-based training of gradient-boosted trees with logistic loss (Friedman, 2001).

Training data is cached as ``binning`` blocks along with each model's current scores. Each Spark job aggregates
residuals by node, feature and bin for the next tree level of every model, so a hyperparameter search needs no more
jobs than its longest fit. Only the histograms are collected to the driver; their size is independent of the row count.
"""

import gc
import math
import pickle
import socket
from collections.abc import Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import partial
from ipaddress import ip_address
from itertools import count

import numpy as np
from pyspark import Broadcast, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from orderlens.models.binning import MAX_BINS
from orderlens.models.ensemble import LEAF, Ensemble, Tree

# Regularises the trees in place of a penalty on leaf values.
_MIN_LEAF_ROWS = 20

# Residuals use fixed-point arithmetic, so their sums are exact and independent of aggregation order.
_FIXED_POINT_SCALE = 1 << 20

# Tasks stream their blocks, so this limits the cost of a task retry rather than memory usage.
_MAX_BLOCKS_PER_TASK = 64
_MOST_SUMS_AT_DRIVER = 64

# Features share a joint histogram, which takes one addition per row, as long as it fits in the CPU cache.
_MAX_CELLS_PER_NODE = MAX_BINS * MAX_BINS
_MAX_CELLS = 1 << 14

# Intervals for adding finished trees to the cached scores and for checkpointing to truncate the RDD lineage.
_JOBS_PER_UPDATE = 6
_UPDATES_PER_CHECKPOINT = 20

# A Python worker only exceeds this object count after importing large libraries.
_GC_FREEZE_THRESHOLD = 20_000


@dataclass(frozen=True)
class Hyperparameters:
    """Training parameters for one model: tree count, depth, learning rate, and row and feature sampling fractions."""

    n_estimators: int = 50
    max_depth: int = 3
    learning_rate: float = 0.1
    subsample: float = 0.8
    colsample_bytree: float = 0.8


def fit_boosted_trees(
    blocks: DataFrame,
    thresholds: Sequence[Sequence[float]],
    param_grid: Sequence[Hyperparameters],
    seed: int,
) -> list[Ensemble]:
    """Fit one model per hyperparameter set. ``blocks`` must come from ``binning.to_blocks`` with these thresholds."""
    sc, num_blocks, seed = (
        blocks.sparkSession.sparkContext,
        blocks.count(),
        seed % 2**64,
    )
    states = dict(
        enumerate(_TrainingState(params, thresholds, seed) for params in param_grid)
    )
    num_waves = math.ceil(num_blocks / (sc.defaultParallelism * _MAX_BLOCKS_PER_TASK))
    num_tasks = min(num_blocks, num_waves * sc.defaultParallelism)
    scored = blocks.repartitionById(num_tasks, col("block") % num_tasks).rdd.map(
        partial(_unpack_block, list(states))
    )
    widths = [len(edges) + 1 for edges in thresholds]
    cached_rdds = []
    pickled_func = cloudpickle.dumps(partial(_build_histograms, widths))
    try:
        for job in count():
            if not (
                active := {
                    key: state for key, state in states.items() if not state.is_done
                }
            ):
                return [Ensemble(tuple(state.trees)) for state in states.values()]
            if job % _JOBS_PER_UPDATE == 0:
                finished = sc.broadcast(
                    {key: state.take_finished() for key, state in active.items()}
                )
                draws = {
                    draw
                    for state in active.values()
                    for draw in state.next_draws(_JOBS_PER_UPDATE)
                }
                scored = scored.map(partial(_update_block, finished, draws)).persist(
                    StorageLevel.MEMORY_AND_DISK_DESER
                )
                cached_rdds.append(scored)
                if job % (_JOBS_PER_UPDATE * _UPDATES_PER_CHECKPOINT) == 0:
                    scored.checkpoint()
            levels = {key: state.next_level() for key, state in active.items()}
            histograms = scored.mapPartitions(
                partial(_call_pickled, pickled_func, levels)
            )
            merged = (
                histograms.reduce(_merge_histograms)
                if num_tasks <= _MOST_SUMS_AT_DRIVER
                else histograms.treeReduce(_merge_histograms)
            )
            for key, histogram in merged.items():
                states[key].grow(_unpack_by_feature(histogram, widths))
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()


class _TrainingState:
    """Training state of one model. Scores are half log-odds; ``_splits`` maps a node to (feature, bin, left child)."""

    def __init__(
        self, params: Hyperparameters, thresholds: Sequence[Sequence[float]], seed: int
    ):
        rates = (params.learning_rate, params.subsample, params.colsample_bytree)
        if (
            params.n_estimators < 1
            or params.max_depth < 0
            or not all(0 < rate <= 1 for rate in rates)
        ):
            raise ValueError(
                f"A model needs a tree, a depth of 0 or more, and a step and shares in (0, 1]: {params}"
            )
        self.trees, self._finished = [], []
        self._settings = params
        self._thresholds = thresholds
        self._seed = seed
        self._dice = np.random.default_rng(seed)
        self._start_tree()

    @property
    def is_done(self) -> bool:
        return len(self.trees) == self._settings.n_estimators

    def take_finished(self) -> list[tuple]:
        """Return and clear the finished trees that the caller still has to add to the cached scores."""
        finished, self._finished = self._finished, []
        return finished

    def next_draws(self, levels: int) -> list[tuple]:
        """Return the (seed, tree number, subsample fraction) of every tree the next ``levels`` levels could belong to.

        Any tree may finish early, so each level could start a new one.
        """
        tree_indices = range(len(self.trees), self._settings.n_estimators)[:levels]
        return [
            (self._seed, index + 1, self._settings.subsample) for index in tree_indices
        ]

    def next_level(self) -> tuple:
        """Return the inputs to ``_build_histograms`` for the next tree level.

        Only the smaller sibling is aggregated; the other's histogram is derived by subtraction from the parent's.
        """
        slot_by_node = {node: slot for slot, node in enumerate(self._level[::2])}
        tree, leaf_nodes = _mark_leaves(self._splits, slot_by_node)
        slots = np.array(
            [slot_by_node.get(node, 0) for node in leaf_nodes],
            _cell_index_dtype(len(slot_by_node)),
        )
        return (
            self._finished,
            self.next_draws(1)[0],
            tree if self._splits else None,
            slots,
        )

    def grow(self, histograms: np.ndarray) -> None:
        """Split each node in the current level on the sampled feature and bin with the largest variance reduction."""
        if self._splits:
            histograms = np.stack(
                [histograms, self._parents - histograms], axis=1
            ).reshape(-1, *histograms.shape[1:])
        else:
            self._totals.append(histograms[0, 0].sum(axis=0))
        left = histograms.cumsum(axis=2)
        right = left[:, :, -1:] - left
        left_mean, right_mean = (
            side[..., 1] / np.maximum(side[..., 0], 1) for side in (left, right)
        )
        gains = left[..., 0] * right[..., 0] * (left_mean - right_mean) ** 2
        gains[np.minimum(left[..., 0], right[..., 0]) < _MIN_LEAF_ROWS] = 0
        num_sampled_features = math.ceil(
            self._settings.colsample_bytree * len(self._thresholds)
        )
        gains[
            self._dice.random(gains.shape[:2]).argsort(axis=1) >= num_sampled_features
        ] = 0

        parents = np.flatnonzero(
            gains.any(axis=(1, 2)) & (self._depth < self._settings.max_depth)
        )
        children = []
        for index in parents:
            feature, split_bin = divmod(int(gains[index].argmax()), MAX_BINS)
            child = len(self._totals)
            self._splits[self._level[index]] = (feature, split_bin, child)
            self._totals += [
                left[index, feature, split_bin],
                right[index, feature, split_bin],
            ]
            children += sorted(
                (child, child + 1), key=lambda node: self._totals[node][0]
            )
        self._level, self._parents, self._depth = (
            children,
            histograms[parents],
            self._depth + 1,
        )
        if not children or self._depth >= self._settings.max_depth:
            self._finish_tree()
            self._start_tree()

    def _start_tree(self) -> None:
        self._splits, self._totals, self._level, self._parents, self._depth = (
            {},
            [],
            [0],
            None,
            0,
        )

    def _finish_tree(self) -> None:
        """Compute the leaf values and append the tree to the model.

        The first tree fits the labels directly; later trees take a gradient step, the gradient being twice the residual.
        """
        covers, residuals = np.array(self._totals).T
        values = (
            residuals
            / _FIXED_POINT_SCALE
            / np.maximum(covers, 1)
            * (2 * self._settings.learning_rate if self.trees else 1)
        )
        nodes = [(LEAF, 0.0, LEAF, LEAF, 2 * value) for value in values.tolist()]
        for node, (feature, split_bin, child) in self._splits.items():
            nodes[node] = (
                feature,
                self._thresholds[feature][split_bin],
                child,
                child + 1,
                0.0,
            )
        self.trees.append(
            Tree(len(self.trees), *map(list, zip(*nodes)), covers.tolist())
        )
        tree, leaf_nodes = _mark_leaves(self._splits)
        self._finished.append((tree, values[leaf_nodes].astype(np.float32)))


def _mark_leaves(
    splits: dict, target_nodes: dict | None = None
) -> tuple[tuple | int, list[int]]:
    """Return the tree as nested (feature, bin, left, right) tuples, and a list mapping leaf IDs to nodes.

    Leaf IDs increase from left to right. If ``target_nodes`` is given, exactly those leaves get odd IDs.
    """
    leaf_nodes = []

    def build_subtree(node: int) -> tuple | int:
        if node in splits:
            feature, split_bin, child = splits[node]
            return feature, split_bin, build_subtree(child), build_subtree(child + 1)
        leaf_nodes.extend(
            [node]
            * (
                2
                if target_nodes and len(leaf_nodes) % 2 != (node in target_nodes)
                else 1
            )
        )
        return len(leaf_nodes) - 1

    return build_subtree(0), leaf_nodes


def _call_pickled(code: bytes, *arguments: object) -> object:
    """Call a pre-pickled function. This avoids serialising it and its helpers again for each of many short jobs."""
    return pickle.loads(code)(*arguments)


def _unpack_block(keys: list[int], block: Row) -> tuple:
    """Decode a block into (ID, bins by feature and row, -1/+1 labels, initial scores per model, sample mask cache)."""
    labels = 2 * np.frombuffer(block.labels, np.int8) - 1
    bins = np.frombuffer(block.bins, np.uint8).reshape(-1, len(labels))
    return (
        block.block,
        bins,
        labels,
        dict.fromkeys(keys, np.zeros(len(labels), np.float32)),
        {},
    )


def _update_block(finished: Broadcast, draws: set[tuple], block: tuple) -> tuple:
    block_id, bins, labels, scores, _ = block
    scores = {
        key: _add_tree_scores(scores[key], trees, bins)
        for key, trees in finished.value.items()
    }
    return (
        block_id,
        bins,
        labels,
        scores,
        {draw: _sample_bitmask(block, draw) for draw in draws},
    )


def _sample_bitmask(block: tuple, draw: tuple) -> bytes:
    """Return a bitmask of the rows sampled for a tree.

    Masks are cached in the block for reuse across the tree's levels, and stored as bytes for fast unpickling.
    """
    (block_id, _, labels, _, cached_masks), (*seed, fraction) = block, draw
    if draw in cached_masks:
        return cached_masks[draw]
    return np.packbits(
        np.random.default_rng([*seed, block_id]).random(len(labels), np.float32)
        < fraction
    ).tobytes()


def _add_tree_scores(
    scores: np.ndarray, trees: list[tuple], bins: np.ndarray
) -> np.ndarray:
    for tree, values in trees:
        scores = scores + _take_last_axis(
            values,
            _route_to_leaves(list(bins), tree, np.min_scalar_type(len(values)).type),
        )
    return scores


def _route_to_leaves(
    columns: list[np.ndarray], tree: tuple | int, id_type: type
) -> np.ndarray:
    """Return the leaf ID for each row. Branches are selected arithmetically, which is much faster than ``np.where``."""
    if isinstance(tree, int):
        return id_type(tree)
    feature, split_bin, left, right = tree
    goes_right = (columns[feature] > split_bin).view(np.uint8)
    if isinstance(left, int) and right == left + 1:
        return goes_right + id_type(left)
    return np.maximum(
        _route_to_leaves(columns, left, id_type),
        goes_right * _route_to_leaves(columns, right, id_type),
    )


def _build_histograms(
    widths: list[int], levels: dict[int, tuple], blocks: Iterator[tuple]
) -> Iterator[dict]:
    """Aggregate a partition's packed counts and residuals into one histogram per model.

    Each histogram has one row per target node, with the bins of all features concatenated. Root-level cell indices are
    shared across models. Below the root, only sampled rows in the target nodes are scored.
    """
    _tune_worker()
    histograms = {
        key: _allocate_joint_histograms(widths, int(slots.max()) + 1)
        for key, (*_, slots) in levels.items()
    }
    for block in blocks:
        (_, bins, labels, scores, _), root_cells = block, None
        for key, (finished, draw, tree, slots) in levels.items():
            sample_mask = np.unpackbits(
                np.frombuffer(_sample_bitmask(block, draw), np.uint8), count=len(labels)
            )
            if tree is None:
                cells = root_cells = root_cells or [
                    _cell_indices(slots[0], bins, widths, group)
                    for group in histograms[key]
                ]
                weights = _pack_counts_and_residuals(
                    labels, _add_tree_scores(scores[key], finished, bins), sample_mask
                )
            else:
                leaf_ids = _route_to_leaves(
                    list(bins), tree, np.min_scalar_type(len(slots)).type
                )
                rows = np.flatnonzero((leaf_ids & sample_mask) > 0)
                row_bins, row_slots = _take_last_axis(bins, rows), _take_last_axis(
                    slots, _take_last_axis(leaf_ids, rows)
                )
                cells = (
                    _cell_indices(row_slots, row_bins, widths, group)
                    for group in histograms[key]
                )
                weights = _pack_counts_and_residuals(
                    _take_last_axis(labels, rows),
                    _add_tree_scores(
                        _take_last_axis(scores[key], rows), finished, row_bins
                    ),
                    1,
                )
            for histogram, indices in zip(histograms[key].values(), cells):
                np.add.at(histogram.ravel(), indices, weights)
    yield {
        key: _marginal_histograms(joint_histograms)
        for key, joint_histograms in histograms.items()
    }


def _tune_worker() -> None:
    """Avoid two per-task delays in a reused Python worker, each of which can take longer than the task itself.

    Freezing the garbage collector excludes loaded libraries from full collections. Setting ``TCP_NODELAY`` sends the
    last bytes of the histograms to the executor immediately instead of buffering them for about 40 ms.
    """
    _disable_nagle(gc.get_objects())
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()


def _disable_nagle(objects: list) -> None:
    """Disable Nagle's algorithm on every loopback TCP socket in ``objects``."""
    for connection in (obj for obj in objects if type(obj) is socket.socket):
        with suppress(OSError, ValueError):
            is_ip_socket = connection.family in (socket.AF_INET, socket.AF_INET6)
            if is_ip_socket and ip_address(connection.getpeername()[0]).is_loopback:
                connection.setsockopt(socket.IPPROTO_TCP, socket.TCP_NODELAY, 1)


def _pack_counts_and_residuals(
    labels: np.ndarray, scores: np.ndarray, sample_mask: np.ndarray | int
) -> np.ndarray:
    """Pack each row's count and residual into a complex number so one addition sums both. Labels are -1 or +1."""
    weights = np.empty(len(labels), complex)
    weights.real, weights.imag = (
        sample_mask,
        np.rint((labels - np.tanh(scores)) * _FIXED_POINT_SCALE) * sample_mask,
    )
    return weights


def _take_last_axis(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Index along the last axis. Indices are always in range, and wrap mode is faster than bounds checking."""
    return values.take(indices, axis=-1, mode="wrap")


def _allocate_joint_histograms(
    widths: list[int], num_nodes: int
) -> dict[tuple, np.ndarray]:
    """Group the features greedily and allocate a zeroed histogram per group, indexed by node and each feature's bin."""
    capacity = min(_MAX_CELLS_PER_NODE, _MAX_CELLS // num_nodes)
    groups = {}
    for feature in sorted(range(len(widths)), key=widths.__getitem__, reverse=True):
        group = next(
            (
                group
                for group, shape in groups.items()
                if math.prod(shape) * widths[feature] <= capacity
            ),
            (),
        )
        groups[(*group, feature)] = (*groups.pop(group, ()), widths[feature])
    return {
        group: np.zeros((num_nodes, *shape), complex) for group, shape in groups.items()
    }


def _cell_index_dtype(num_nodes: int) -> np.dtype:
    """Return a compact integer dtype that can index every cell of the joint histograms for ``num_nodes`` nodes."""
    return np.min_scalar_type(max(_MAX_CELLS, num_nodes * MAX_BINS))


def _cell_indices(
    slots: np.ndarray, bins: np.ndarray, widths: list[int], group: tuple
) -> np.ndarray:
    """Return each row's index into the flattened joint histogram of a feature group."""
    cells = slots
    for feature in group:
        cells = cells * widths[feature] + bins[feature].astype(slots.dtype)
    return cells.astype(np.intp)


def _marginal_histograms(tables: dict[tuple, np.ndarray]) -> np.ndarray:
    """Reduce joint histograms to per-feature histograms, concatenated in feature order for each node."""
    marginals = {
        feature: np.einsum(histogram, range(histogram.ndim), [0, axis])
        for group, histogram in tables.items()
        for axis, feature in enumerate(group, 1)
    }
    return np.hstack([marginals[feature] for feature in sorted(marginals)])


def _unpack_by_feature(marginals: np.ndarray, widths: list[int]) -> np.ndarray:
    """Unpack the output of ``_marginal_histograms`` into row counts and residual sums by node, feature and bin."""
    padded = np.zeros((len(marginals), len(widths), MAX_BINS), complex)
    padded[:, np.arange(MAX_BINS) < np.array(widths)[:, None]] = marginals
    return np.stack([padded.real, padded.imag], axis=-1)


def _merge_histograms(
    some: dict[int, np.ndarray], others: dict[int, np.ndarray]
) -> dict[int, np.ndarray]:
    return {key: histogram + others[key] for key, histogram in some.items()}
