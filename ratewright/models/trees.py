"""Tree ensemble scoring with a vectorised Arrow UDF.

Hundreds of trees written as nested CASE expressions take seconds to compile and exceed the JVM's
JIT limits. Instead, each task scores Arrow batches with bitmask lookup tables, following QuickScorer
(Lucchese et al., 2015): each feature value eliminates some leaves of each tree until one remains.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, exp
from pyspark.sql.types import DataType, DoubleType

from ratewright.errors import TooLargeError
from ratewright.functions.features import CATEGORICAL, FEATURES

MAX_LEAVES = 64
UNKNOWN_CODE = -1
# Rows x trees processed per batch; small enough to fit in the CPU cache.
_CELLS_PER_BATCH = 1 << 16

Codes = dict[str, dict[str, int]]


class Node(NamedTuple):
    """A split or leaf node. Values <= ``threshold`` go left, and ``cover`` is the training row count."""

    feature: str | None = None
    threshold: float | None = None
    left_child: int | None = None
    right_child: int | None = None
    leaf_value: float | None = None
    cover: int = 0


# The root is at index 0; children are referenced by list index.
Tree = list[Node]


def get_leaf_indices(tree: Tree) -> list[int]:
    """Return the node indices of the leaves. A leaf's ID is its position in the returned list."""
    return [index for index, node in enumerate(tree) if node.feature is None]


class BinGrid:
    """Bin edges per feature. Bins are numbered consecutively across all features."""

    def __init__(self, cuts: dict[str, np.ndarray]):
        self.cuts = cuts
        ends = np.cumsum([len(edges) + 1 for edges in cuts.values()]).tolist()
        self.spans = {
            name: slice(end - len(cuts[name]) - 1, end)
            for name, end in zip(cuts, ends, strict=True)
        }
        self.n_bins = ends[-1]

    def bins(self, values: dict[str, np.ndarray]) -> np.ndarray:
        """Return each value's bin index within its feature, as a features x rows array."""
        bin_dtype = np.min_scalar_type(max(map(len, self.cuts.values())))
        return np.array(
            [edges.searchsorted(values[name]) for name, edges in self.cuts.items()],
            bin_dtype,
        )

    def reachable_leaves(self, tree: Tree) -> np.ndarray:
        """Return a bitmask per bin of the leaves that a row in that bin can reach."""
        leaf_bits = {
            index: 1 << leaf_id for leaf_id, index in enumerate(get_leaf_indices(tree))
        }
        if len(leaf_bits) > MAX_LEAVES:
            raise TooLargeError(f"A tree has more than {MAX_LEAVES} leaves.")
        unreachable = np.zeros(self.n_bins, np.uint64)

        def visit_subtree(index: int) -> int:
            node = tree[index]
            if node.feature is None:
                return leaf_bits[index]
            left_mask = visit_subtree(node.left_child)
            right_mask = visit_subtree(node.right_child)
            span = self.spans[node.feature]
            first_right_bin = (
                span.start + self.cuts[node.feature].searchsorted(node.threshold) + 1
            )
            unreachable[span.start : first_right_bin] |= right_mask
            unreachable[first_right_bin : span.stop] |= left_mask
            return left_mask | right_mask

        return visit_subtree(0) & ~unreachable


class LeafFinder:
    """Vectorised lookup of each row's leaf in every tree of an ensemble."""

    def __init__(
        self,
        grid: BinGrid,
        reachable: Sequence[np.ndarray],
        values: Sequence[Sequence[float]],
    ):
        max_leaves = max(map(len, values))
        self.grid = grid
        self.reachable = np.stack(reachable, axis=1).astype(
            np.min_scalar_type(2**max_leaves - 1)
        )
        self.values = np.array(
            [[*leaves, *[0.0] * (max_leaves - len(leaves))] for leaves in values]
        )

    @classmethod
    def of(cls, trees: Sequence[Tree]) -> "LeafFinder":
        """Build a finder that uses the trees' split thresholds as bin edges."""
        thresholds = {name: set() for name in (*FEATURES, None)}
        for tree in trees:
            for node in tree:
                thresholds[node.feature].add(node.threshold)
        grid = BinGrid(
            {name: np.array(sorted(thresholds[name]), float) for name in FEATURES}
        )
        values = [
            [tree[index].leaf_value for index in get_leaf_indices(tree)]
            for tree in trees
        ]
        return cls(grid, [grid.reachable_leaves(tree) for tree in trees], values)

    def leaves(self, bins: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each batch's row slice and its leaf IDs as a rows x trees array."""
        (first_table, first_keys), *other_lookups = self._lookups(bins)
        batch_size = max(1, _CELLS_PER_BATCH // len(self.values))
        for start in range(0, bins.shape[1], batch_size):
            row_slice = slice(start, start + batch_size)
            leaf_masks = first_table.take(first_keys[row_slice], axis=0)
            for table, keys in other_lookups:
                leaf_masks &= table.take(keys[row_slice], axis=0)
            yield row_slice, np.bitwise_count(leaf_masks - 1)

    def leaf_values(self, leaf_ids: np.ndarray) -> np.ndarray:
        """Look up leaf values by ID. ``leaf_ids`` may cover all trees or only the first n."""
        return self.values.take(
            leaf_ids + np.arange(leaf_ids.shape[1]) * self.values.shape[1]
        )

    def scores(self, bins: np.ndarray) -> np.ndarray:
        """Return each row's sum of leaf values over all trees."""
        scores = np.empty(bins.shape[1])
        for row_slice, leaf_ids in self.leaves(bins):
            scores[row_slice] = self.leaf_values(leaf_ids).sum(axis=1)
        return scores

    def _lookups(self, bins: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Build (leaf bitmask table, row keys) pairs. Features with few bins are merged into one table."""
        feature_lookups = zip(
            (self.reachable[span] for span in self.grid.spans.values()),
            bins,
            strict=True,
        )
        lookups = []
        for table, keys in sorted(feature_lookups, key=lambda lookup: len(lookup[0])):
            if lookups and len(lookups[-1][0]) * len(table) < 256:
                last_table, last_keys = lookups[-1]
                lookups[-1] = (
                    np.concatenate(last_table[:, None] & table),
                    last_keys * len(table) + keys,
                )
            else:
                lookups.append((table, keys))
        return lookups


@dataclass(frozen=True)
class TreeModel:
    """Tree ensemble that predicts exp(sum of leaf values). Categorical splits use the ordinal ``codes``."""

    trees: list[Tree]
    codes: Codes

    def predict(self) -> Column:
        """Compute the prediction for a full year of exposure from the feature columns."""
        finder = LeafFinder.of(self.trees)
        return exp(
            self.column(
                lambda values: pa.array(finder.scores(finder.grid.bins(values))),
                DoubleType(),
            )
        )

    def column(
        self, batch_fn: Callable[[dict[str, np.ndarray]], pa.Array], data_type: DataType
    ) -> Column:
        """Return a column that applies ``batch_fn`` to batches of encoded features in an Arrow UDF."""
        codes = self.codes

        def tree_model(*features: pa.Array) -> pa.Array:
            return batch_fn(
                encode_feature_batch(pa.record_batch(list(features), FEATURES), codes)
            )

        return arrow_udf(tree_model, data_type)(*FEATURES)


def encode_feature_batch(batch: pa.RecordBatch, codes: Codes) -> dict[str, np.ndarray]:
    """Convert a batch's features to numeric arrays, ordinal-encoding the categorical ones."""
    values = {}
    for name in FEATURES:
        if name in CATEGORICAL:
            column = batch[name].dictionary_encode(null_encoding="encode")
            values[name] = recode(
                column.indices.to_numpy(),
                column.dictionary.to_pylist(),
                codes.get(name, {}),
            )
        else:
            values[name] = batch[name].to_numpy(zero_copy_only=False)
    return values


def recode(
    indices: np.ndarray, levels: Sequence[str], codes: dict[str, int]
) -> np.ndarray:
    """Map indices into ``levels`` to ordinal codes, using ``UNKNOWN_CODE`` for unseen levels."""
    return np.array([codes.get(level, UNKNOWN_CODE) for level in levels], np.intp).take(
        indices
    )
