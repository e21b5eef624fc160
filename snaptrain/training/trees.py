"""Regression trees, grown one level per pass over the data."""

from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
import pandas as pd

from snaptrain.training.common import FEATURES
from snaptrain.training.learner import Learner, TrainingSpec

_ROOT_NODE_ID = 1


class _Bins(NamedTuple):
    """A feature histogram with the maximum value, row count and label sum of each bin.

    Values share a bin if they differ only in their lowest `dropped_bits` bits. These bins nest, so
    the result is independent of merge order.
    """

    highs: np.ndarray
    counts: np.ndarray
    sums: np.ndarray
    dropped_bits: int


@dataclass(frozen=True)
class RegressionTree(Learner):
    """A regression tree that greedily minimizes squared error and predicts each leaf's mean label.

    Split finding is exact if a feature has at most `max_bins` distinct values in a node; otherwise
    it uses a histogram of up to `max_bins` bins. Features must be finite. The children of node n
    are 2n and 2n + 1.
    """

    max_depth: int = 5
    min_leaf_rows: int = 5
    max_bins: int = 4096

    def summarize(self, state: Any, features: pd.DataFrame, labels: np.ndarray) -> dict:
        values = np.asarray_chkfinite(features.to_numpy(float))
        nodes = _descend(state["splits"] if state else [], values)
        summary = {}
        for node in state["growing"] if state else [_ROOT_NODE_ID]:
            idx = np.flatnonzero(nodes == node)
            for feature, column in enumerate(values[idx].T if len(idx) else ()):
                summary[node, feature] = self._binned(
                    column, np.ones(len(idx)), labels[idx], 0
                )
        return summary

    def merge(self, left: dict, right: dict) -> dict:
        merged = left | right
        for key in left.keys() & right.keys():
            *arrays, dropped_bits = zip(left[key], right[key])
            merged[key] = self._binned(*map(np.concatenate, arrays), max(dropped_bits))
        return merged

    def update(self, state: Any, summary: dict) -> tuple[dict[str, Any], bool]:
        splits, leaves = (
            (state["splits"], state["leaves"]) if state else self._stump(summary)
        )
        splits = list(splits)
        leaves = dict(leaves)
        frontier = []
        best_splits = {}
        for (node, feature), bins in sorted(summary.items()):
            gain, split_bin = self._best_cut(bins)
            if gain > best_splits.get(node, (0,))[0]:
                best_splits[node] = gain, feature, split_bin
        for node, (_, feature, split_bin) in best_splits.items():
            bins = summary[node, feature]
            splits.append((node, feature, bins.highs[split_bin]))
            del leaves[node]
            for child, bin_slice in (
                (2 * node, slice(split_bin + 1)),
                (2 * node + 1, slice(split_bin + 1, None)),
            ):
                n_rows = bins.counts[bin_slice].sum()
                leaves[child] = bins.sums[bin_slice].sum() / n_rows
                if n_rows >= 2 * self.min_leaf_rows and child < 2**self.max_depth:
                    frontier.append(child)
        tree = {"splits": splits, "leaves": sorted(leaves.items())}
        return (tree | {"growing": frontier}, False) if frontier else (tree, True)

    def apply(self, model: dict[str, Any], features: pd.DataFrame) -> np.ndarray:
        leaf_ids, means = zip(*model["leaves"])
        row_leaf_ids = _descend(model["splits"], features.to_numpy(float))
        return np.array(means)[np.searchsorted(leaf_ids, row_leaf_ids)]

    def _stump(self, summary: dict) -> tuple[list, list]:
        bins = summary[_ROOT_NODE_ID, 0]
        if bins.counts.sum() < 2 * self.min_leaf_rows:
            raise ValueError(f"fewer than {2 * self.min_leaf_rows} usable rows")
        return [], [(_ROOT_NODE_ID, bins.sums.sum() / bins.counts.sum())]

    def _binned(
        self,
        values: np.ndarray,
        counts: np.ndarray,
        sums: np.ndarray,
        dropped_bits: int,
    ) -> _Bins:
        order = np.argsort(values)
        # Adding zero normalizes -0.0 to 0.0.
        values = values[order] + 0.0
        bit_diffs = values[1:].view(np.uint64) ^ values[:-1].view(np.uint64)
        if len(values) > self.max_bins:
            cutoff_diff = np.partition(bit_diffs, -self.max_bins)[-self.max_bins]
            dropped_bits = max(dropped_bits, int(cutoff_diff).bit_length())
        bin_starts = np.append(0, np.flatnonzero(bit_diffs >> dropped_bits) + 1)
        totals = (np.add.reduceat(array[order], bin_starts) for array in (counts, sums))
        return _Bins(np.maximum.reduceat(values, bin_starts), *totals, dropped_bits)

    def _best_cut(self, bins: _Bins) -> tuple[float, int]:
        """Return the best valid split's squared error reduction and its last left bin index."""
        if len(bins.counts) == 1:
            return 0.0, 0
        n_left = bins.counts[:-1].cumsum()
        sum_left = bins.sums[:-1].cumsum()
        n_right = bins.counts.sum() - n_left
        sum_right = bins.sums.sum() - sum_left
        gains = (
            (sum_left / n_left - sum_right / n_right) ** 2
            * n_left
            * n_right
            / (n_left + n_right)
        )
        gains[np.minimum(n_left, n_right) < self.min_leaf_rows] = 0
        return gains.max(), gains.argmax()


def _descend(splits: list, values: np.ndarray) -> np.ndarray:
    """Return the leaf node ID for each row. Values equal to the threshold go left."""
    nodes = np.full(len(values), _ROOT_NODE_ID)
    for node, feature, threshold in splits:
        mask = nodes == node
        nodes[mask] = 2 * node + (values[mask, feature] > threshold)
    return nodes


TREE_RECIPE = TrainingSpec(RegressionTree(), FEATURES, "y")
