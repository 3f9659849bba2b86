"""Vectorized tree evaluation on one batch of rows, for use inside Spark tasks.

The module is pickled by value for the executors, so it must import nothing else from this package.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPLITS_AT_ONCE = 16


class Node:
    """A leaf, which has a `value`, or a split, which has children. `cover` is training weight."""

    def __init__(
        self, cover, *, value=0.0, number=0, feature=None, rule=None, yes=None, no=None
    ):
        self.cover = cover
        self.value = value
        self.number = number
        self.feature = feature
        self.rule = rule
        self.yes = yes
        self.no = no

    def goes_yes(self, columns: dict[int, np.ndarray]) -> np.ndarray:
        """Evaluate the split per row. `rule` is a numeric threshold or a mask by category code."""
        values = columns[self.feature]
        return (
            self.rule.take(values)
            if isinstance(self.rule, np.ndarray)
            else values < self.rule
        )

    def leaf_numbers(self, columns: dict[int, np.ndarray]) -> np.ndarray:
        """Return the index of the leaf that each row reaches, without per-row branching."""
        if self.yes is None:
            return self.number
        no_indices = self.no.leaf_numbers(columns)
        return no_indices + self.goes_yes(columns) * (
            self.yes.leaf_numbers(columns) - no_indices
        )

    def splits(self) -> list["Node"]:
        return [] if self.yes is None else [self, *self.yes.splits(), *self.no.splits()]

    def branches(self, max_splits: int) -> Iterator["Node"]:
        """Decompose the tree into smaller trees whose predictions sum to its own.

        Each is a subtree plus its path from the root, with zero-valued leaves off that path.
        """
        if len(self.splits()) <= max(max_splits, 1):
            yield self
            return
        split_kwargs = {"feature": self.feature, "rule": self.rule}
        for branch in self.yes.branches(max_splits - 1):
            yield Node(self.cover, **split_kwargs, yes=branch, no=Node(self.no.cover))
        for branch in self.no.branches(max_splits - 1):
            yield Node(self.cover, **split_kwargs, yes=Node(self.yes.cover), no=branch)

    def depth(self) -> int:
        return 0 if self.yes is None else 1 + max(self.yes.depth(), self.no.depth())

    def expected_value(self) -> float:
        if self.yes is None:
            return self.value
        return (
            sum(c.cover * c.expected_value() for c in (self.yes, self.no)) / self.cover
        )


class Ensemble:
    """A tree ensemble of (root, leaf values) pairs, evaluated on the batch columns in `inputs`.

    `inputs` maps a feature index to its column and, for a categorical feature, its known levels.
    """

    def __init__(
        self,
        base_margin: float,
        trees: Sequence[tuple[Node, np.ndarray]],
        inputs: dict[int, tuple[str, list[str] | None]],
        feature_count: int,
    ):
        self.base_margin, self.trees = base_margin, trees
        self.inputs = inputs
        self.feature_count = feature_count

    def base_value(self) -> float:
        """Return the expected margin when no feature is known."""
        return self.base_margin + sum(root.expected_value() for root, _ in self.trees)

    def staged_margins(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield the rows' cumulative log-odds after each tree."""
        columns = self._columns(batch)
        margins = np.full(batch.num_rows, self.base_margin)
        for root, leaf_values in self.trees:
            margins = margins + leaf_values.take(root.leaf_numbers(columns))
            yield margins

    def margins(self, batch: pa.RecordBatch) -> np.ndarray:
        final = np.full(batch.num_rows, self.base_margin)
        for staged in self.staged_margins(batch):
            final = staged
        return final

    def contributions(self, batch: pa.RecordBatch) -> np.ndarray:
        """Compute exact Shapley values in log-odds, as a matrix of rows by features.

        The values are additive over a tree's branches. Within a branch, rows with the same split
        pattern have the same values.
        """
        columns = self._columns(batch)
        totals = np.zeros((self.feature_count, batch.num_rows))
        for root, _ in self.trees:
            for branch in root.branches(_SPLITS_AT_ONCE):
                splits = branch.splits()
                unique_rows, inverse_indices = _deduplicate_by_split_pattern(
                    splits, columns
                )
                deduped = {
                    split.feature: columns[split.feature][unique_rows]
                    for split in splits
                }
                for feature, values in _tree_contributions(branch, deduped).items():
                    totals[feature] += values[inverse_indices]
        return totals.T

    def _columns(self, batch: pa.RecordBatch) -> dict[int, np.ndarray]:
        """Convert the input columns to NumPy arrays.

        Numeric nulls become NaN. Categories are index-encoded, with an extra code for unknowns.
        """
        columns = {}
        for feature, (name, levels) in self.inputs.items():
            values = batch.column(name)
            if levels is not None:
                codes = pc.index_in(values, pa.array(levels, values.type))
                values = codes.fill_null(len(levels)).cast(pa.int64())
            columns[feature] = values.to_numpy(zero_copy_only=False)
        return columns


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches so that all but the last have at least `min_rows` rows."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= min_rows:
            combined = pa.concat_batches(buffer) if buffer[1:] else batch
            buffer = []
            row_count = 0
            yield combined
    if buffer:
        yield pa.concat_batches(buffer)


def _deduplicate_by_split_pattern(
    splits: list[Node], columns: dict[int, np.ndarray]
) -> tuple:
    """Return one row index per distinct pattern of split outcomes, and the inverse indices.

    Rows with the same pattern get the same contributions. Only small trees are deduplicated, as
    larger ones have too many possible patterns.
    """
    if not 0 < len(splits) <= _SPLITS_AT_ONCE:
        return slice(None), slice(None)
    patterns = sum(
        s.goes_yes(columns) * np.uint16(1 << bit) for bit, s in enumerate(splits)
    )
    patterns = patterns.astype(np.intp)
    index_by_pattern = np.full(1 << len(splits), -1)
    index_by_pattern[patterns] = np.arange(len(patterns))
    unique_patterns = np.flatnonzero(index_by_pattern >= 0)
    unique_rows = index_by_pattern[unique_patterns]
    index_by_pattern[unique_patterns] = np.arange(len(unique_patterns))
    return unique_rows, index_by_pattern[patterns]


def _tree_contributions(
    root: Node, columns: dict[int, np.ndarray]
) -> dict[int, np.ndarray]:
    """Compute one tree's path-dependent Shapley values per feature, visiting each node once.

    Let every feature be known with probability t. A leaf's weight is then a product over the
    features on its path of `share + t * (on_path - share)`: `share` is the fraction of cover that
    takes the path at that feature's splits, and `on_path` is 1 if the row does. A feature's Shapley
    value is the integral over t of the derivative in its own factor (Owen, 1972). The integrand is
    a polynomial of degree below the depth, which Gauss-Legendre quadrature integrates exactly. A
    feature that recurs on a path telescopes, as in Linear TreeShap (Yu et al., 2022).
    """
    points, weights = np.polynomial.legendre.leggauss(max(1, (root.depth() + 1) // 2))
    t, weights = (points[:, None] + 1) / 2, weights / 2
    initial_state = (1.0, True, None, None)
    totals = dict.fromkeys(columns, 0.0)

    def sum_weighted_leaves(
        node: Node, path_weight: np.ndarray, path: dict
    ) -> np.ndarray:
        if node.yes is None:
            return node.value * path_weight
        prev_share, prev_on_path, prev_factor, prev_slope = path.get(
            node.feature, initial_state
        )
        if prev_factor is not None:
            path_weight = path_weight / prev_factor
        yes_mask = node.goes_yes(columns)
        child_sums = []
        for child, child_mask in ((node.yes, yes_mask), (node.no, ~yes_mask)):
            share = prev_share * child.cover / node.cover
            on_path = prev_on_path & child_mask
            derivative = on_path - share
            factor = share + t * derivative
            slope = derivative / factor
            child_path = {**path, node.feature: (share, on_path, factor, slope)}
            child_sums.append(
                sum_weighted_leaves(child, path_weight * factor, child_path)
            )
            slope_delta = slope if prev_slope is None else slope - prev_slope
            totals[node.feature] += np.einsum(
                "q,qn->n", weights, child_sums[-1] * slope_delta
            )
        return child_sums[0] + child_sums[1]

    sum_weighted_leaves(root, np.ones_like(t), {})
    return totals
