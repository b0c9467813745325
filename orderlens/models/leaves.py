"""Lookup tables for scoring and explaining a batch of rows within a task.

Each leaf is defined by one interval per feature. The boundaries of a few adjacent leaves partition the feature space
into a small grid, and the contribution of those leaves is constant within each cell. Contributions are precomputed
per cell, so a row needs one lookup per grid instead of a traversal of every tree.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from orderlens.models.ensemble import LEAF, Ensemble, Tree

_MAX_CELLS_PER_GRID = 256

# Process rows in slices of about this many lookups so that intermediate arrays stay in the CPU cache.
_LOOKUPS_PER_SLICE = 1 << 16


class _FeatureInterval(NamedTuple):
    """A leaf's interval for one feature, and the share of training weight that passes its splits on that feature."""

    lower: float = -math.inf
    upper: float = math.inf
    share: float = 1.0


class _Leaf(NamedTuple):
    value: float
    sides: tuple[_FeatureInterval, ...]


class _Grid(NamedTuple):
    """A subset of one tree's leaves and, per feature, the lower edges of the bins formed by their boundaries."""

    tree_no: int
    leaves: list[_Leaf]
    starts: list[list[float]]

    def tabulate(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the leaf values, cover shares and an interval membership mask indexed by (feature, leaf, cell)."""
        bin_indices = np.indices(list(map(len, self.starts))).reshape(
            len(self.starts), 1, -1
        )
        corners = np.array(
            [np.array(edges)[bins] for edges, bins in zip(self.starts, bin_indices)]
        )
        values, intervals = zip(*self.leaves)
        lower, upper, share = np.array(intervals).T[..., None]
        return np.array(values), share, (lower <= corners) & (corners < upper)


def _iter_leaves(
    tree: Tree, node: int, intervals: tuple[_FeatureInterval, ...]
) -> Iterator[_Leaf]:
    feature = tree.split_feature[node]
    threshold = tree.split_threshold[node]
    if feature == LEAF:
        yield _Leaf(tree.leaf_value[node], intervals)
        return
    lower, upper, share = intervals[feature]
    left = (tree.left_child[node], lower, min(upper, threshold))
    right = (tree.right_child[node], max(lower, threshold), upper)
    for child, *bounds in (left, right):
        interval = _FeatureInterval(
            *bounds, share * tree.node_cover[child] / tree.node_cover[node]
        )
        yield from _iter_leaves(
            tree, child, (*intervals[:feature], interval, *intervals[feature + 1 :])
        )


def _build_grids(model: Ensemble) -> Iterator[_Grid]:
    """Group each tree's leaves from left to right, starting a new grid when a leaf would exceed the cell limit."""
    for tree in model.trees:
        leaves = []
        edges = [set() for _ in model.features]
        for leaf in _iter_leaves(tree, 0, (_FeatureInterval(),) * len(model.features)):
            leaf_edges = [
                {-math.inf, interval.lower, interval.upper} - {math.inf}
                for interval in leaf.sides
            ]
            merged_edges = list(map(set.union, edges, leaf_edges))
            if leaves and math.prod(map(len, merged_edges)) > _MAX_CELLS_PER_GRID:
                yield _Grid(tree.tree_no, leaves, list(map(sorted, edges)))
                leaves, merged_edges = [], leaf_edges
            leaves, edges = [*leaves, leaf], merged_edges
        yield _Grid(tree.tree_no, leaves, list(map(sorted, edges)))


class _CellLocator:
    """Maps each row to its cell in every grid. Cells are indexed consecutively across all grids."""

    def __init__(self, grids: list[_Grid]):
        shapes = np.array([list(map(len, grid.starts)) for grid in grids])
        sizes = shapes.prod(axis=1)
        strides = sizes[:, None] // shapes.cumprod(axis=1)
        self._starts, self._steps = [], []
        for feature, edges_by_grid in enumerate(zip(*(grid.starts for grid in grids))):
            all_edges = np.unique(np.concatenate(edges_by_grid))
            bin_indices = np.column_stack(
                [
                    np.searchsorted(edges, all_edges, "right") - 1
                    for edges in edges_by_grid
                ]
            )
            self._starts.append(all_edges)
            self._steps.append(
                (bin_indices * strides[:, feature]).astype(
                    np.min_scalar_type(sizes.max() - 1)
                )
            )
        self._first_cells = sizes.cumsum() - sizes

    def cells(self, columns: list[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield an array of cell indices with shape (rows, grids) for each slice of rows."""
        bin_indices = np.array(
            [
                np.searchsorted(edges, x, "right") - 1
                for edges, x in zip(self._starts, columns)
            ]
        )
        num_slices = (
            1 + bin_indices.shape[1] * len(self._first_cells) // _LOOKUPS_PER_SLICE
        )
        for slice_bins in np.array_split(bin_indices, num_slices, axis=1):
            yield self._first_cells + sum(
                offsets.take(bins, axis=0)
                for offsets, bins in zip(self._steps, slice_bins)
            )


class Scorer:
    """Computes each row's margin by summing the values of the leaves it reaches."""

    def __init__(self, model: Ensemble):
        grids = list(_build_grids(model))
        self._locator = _CellLocator(grids)
        tables = (grid.tabulate() for grid in grids)
        self._table = np.concatenate(
            [values @ in_interval.all(axis=0) for values, _, in_interval in tables]
        )
        grid_tree_numbers = np.array([grid.tree_no for grid in grids], np.int32)
        self.tree_numbers = np.unique(grid_tree_numbers)
        self._last_grids = (
            np.searchsorted(grid_tree_numbers, self.tree_numbers, "right") - 1
        )

    def margins(self, columns: list[np.ndarray]) -> np.ndarray:
        # Cell indices are always in range, and mode="wrap" is faster than bounds checking.
        leaf_values = (
            self._table.take(cells, mode="wrap")
            for cells in self._locator.cells(columns)
        )
        return np.concatenate([values.sum(axis=1) for values in leaf_values])

    def staged_margins(self, columns: list[np.ndarray]) -> np.ndarray:
        """Return each row's cumulative margin after each tree in ``tree_numbers``."""
        cumulative_margins = (
            self._table.take(cells).cumsum(axis=1)
            for cells in self._locator.cells(columns)
        )
        return np.concatenate(
            [margins[:, self._last_grids] for margins in cumulative_margins]
        )


class Explainer:
    """Computes exact path-dependent Shapley values (Lundberg et al., 2020), marginalising features by node cover.

    A leaf's weight has one factor per feature: its cover share if the feature is outside the coalition, else 1 or 0.
    The Shapley values of this product are polynomial integrals (Owen, 1972), so low-order Gaussian quadrature is exact.
    ``attribution_fn`` overrides how a grid's leaves are attributed, and takes the same arguments as ``shapley``.
    """

    def __init__(
        self, model: Ensemble, attribution_fn: Callable[..., np.ndarray] | None = None
    ):
        grids, attribution_fn = list(_build_grids(model)), attribution_fn or shapley
        quadrature = np.polynomial.legendre.leggauss((len(model.features) + 1) // 2)
        self._locator = _CellLocator(grids)
        self._table = np.ascontiguousarray(
            np.hstack([attribution_fn(*g.tabulate(), *quadrature) for g in grids]).T
        )
        leaves = (leaf for grid in grids for leaf in grid.leaves)
        self.base_value = math.fsum(
            leaf.value * math.prod(side.share for side in leaf.sides) for leaf in leaves
        )

    def attributions(self, columns: list[np.ndarray]) -> np.ndarray:
        """Return one row of Shapley values, in log-odds, per input row."""
        return np.concatenate(
            [
                self._table.take(cells.T, axis=0).sum(axis=0)
                for cells in self._locator.cells(columns)
            ]
        )


def shapley(
    values: np.ndarray,
    share: np.ndarray,
    admitted: np.ndarray,
    points: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Compute the Shapley values contributed by a grid's leaves, indexed by (feature, cell)."""
    delta, integral = admitted - share, 0.0
    for point, weight in zip((points + 1) / 2, weights / 2):
        factors = share + delta * point
        integral = integral + weight * factors.prod(axis=0) / factors
    return (values[:, None] * delta * integral).sum(axis=1)
