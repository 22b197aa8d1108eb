"""Task-local tree training: histogram construction and split finding over binned rows.

All randomness is derived by hashing a row key or node path, and all sums are exact. Trees are therefore
deterministic regardless of how rows are partitioned across tasks.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from copy import copy
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

MAX_BINS = 256
HISTOGRAM_CELLS = 1 << 19

# Number of rows or histogram cells that fit in the CPU cache along with their temporaries.
CACHED_VALUES = 1 << 15

# Filtering copies the arrays, so it only pays off when the fraction of rows still needed drops below this threshold.
_COPIED_SHARE = 0.8

_STRIDE = np.uint64(0x9E3779B97F4A7C15)


def _hash(values: np.ndarray) -> np.ndarray:
    values = (values + np.uint64(1)) * _STRIDE
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)


def _quantize(values: np.ndarray) -> np.ndarray:
    """Round to multiples of 2^-20 so that sums are order-independent."""
    return np.rint(values * 2.0**20) / 2.0**20


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the values at indices known to be in bounds. Wrap mode is much cheaper than NumPy's bounds check."""
    return values.take(indices, axis=-1, mode="wrap")


def _chunks(length: int) -> Iterator[slice]:
    return (
        slice(start, start + CACHED_VALUES) for start in range(0, length, CACHED_VALUES)
    )


def bin_features(vectors: pa.Array, edges: Sequence[Sequence[float]]) -> np.ndarray:
    """Return the bin index of every value, with one row per feature."""
    columns = vectors.flatten().to_numpy().reshape(len(vectors), len(edges)).T
    return np.array(
        [np.searchsorted(*pair) for pair in zip(edges, columns, strict=True)], np.uint8
    )


@dataclass
class Rows:
    """Binned rows: bin indices (``codes``), ``labels`` and row key hashes (``draws``)."""

    codes: np.ndarray
    labels: np.ndarray
    draws: np.ndarray

    @classmethod
    def join(cls, parts: Iterable[Sequence[np.ndarray]]) -> "Rows":
        """Concatenate subsets returned by :meth:`part`."""
        return cls(
            *(np.concatenate(arrays, axis=-1) for arrays in zip(*parts, strict=True))
        )

    def part(self, row_indices: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the bin indices, labels and key hashes of the selected rows."""
        return tuple(
            _take_unchecked(array, row_indices)
            for array in (self.codes, self.labels, self.draws)
        )


@dataclass
class SubtreeRoot:
    """A node from which tree ``number`` is grown, either by a single task or across all tasks."""

    number: int
    node: int
    path: int
    depth: int
    value: float


@dataclass
class Tree:
    """A decision tree stored as parallel arrays. ``gains`` holds the total split gain per feature.

    Node ``i`` routes rows with ``code[feature[i]] <= cut[i]`` to ``child[i]`` and the rest to ``child[i] + 1``.
    A leaf routes all rows to itself.
    """

    feature: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    value: np.ndarray
    gains: np.ndarray
    depth: int

    _STORED_TYPES = ("<i4", "u1", "<i4", "<f4", "<f8")

    def record(self) -> tuple:
        """Serialize the tree to a record for storage."""
        arrays = (self.feature, self.cut, self.child, self.value, self.gains)
        return (
            *(
                a.astype(dtype).tobytes()
                for a, dtype in zip(arrays, self._STORED_TYPES, strict=True)
            ),
            self.depth,
        )

    @classmethod
    def of_record(cls, record: Sequence) -> "Tree":
        """Deserialize a tree from the output of :meth:`record`."""
        return cls(*map(np.frombuffer, record[:-1], cls._STORED_TYPES), record[-1])

    def descend(
        self, codes: np.ndarray, rows: np.ndarray, nodes: np.ndarray, levels: int
    ) -> np.ndarray:
        """Return the node each row reaches after descending ``levels`` levels from its entry in ``nodes``."""
        offsets = self.feature.astype(np.intp) * codes.shape[1]
        child = self.child.astype(np.intp)
        flat_codes = codes.ravel()
        end_nodes = np.empty(len(rows), np.intp)
        for chunk in _chunks(len(rows)):
            row_nodes = nodes[chunk]
            for _ in range(levels):
                row_nodes = _take_unchecked(child, row_nodes) + (
                    _take_unchecked(
                        flat_codes, _take_unchecked(offsets, row_nodes) + rows[chunk]
                    )
                    > _take_unchecked(self.cut, row_nodes)
                )
            end_nodes[chunk] = row_nodes
        return end_nodes

    def leaves(self, codes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the leaf index for each of ``rows``."""
        return self.descend(codes, rows, np.zeros(len(rows), np.intp), self.depth)

    def predict(self, codes: np.ndarray, rows: np.ndarray | None = None) -> np.ndarray:
        """Return predictions for ``rows``, or for all rows by default."""
        return _take_unchecked(
            self.value,
            self.leaves(codes, np.arange(codes.shape[1]) if rows is None else rows),
        )

    def grafted(self, subtrees: Iterable[tuple[SubtreeRoot, "Tree"]]) -> "Tree":
        """Return a copy of this tree with each subtree attached at the leaf it was grown from."""
        segments = [
            [array.copy() for array in (self.feature, self.cut, self.child, self.value)]
        ]
        num_nodes = len(self.child)
        gains = self.gains
        depth = self.depth
        for root, subtree in sorted(subtrees, key=lambda pair: pair[0].node):
            child = np.where(
                subtree.child > 0, subtree.child + num_nodes - 1, root.node
            )
            arrays = (subtree.feature, subtree.cut, child, subtree.value)
            for base_array, array in zip(segments[0], arrays, strict=True):
                base_array[root.node] = array[0]
            segments.append([array[1:] for array in arrays])
            num_nodes = num_nodes + len(child) - 1
            gains = gains + subtree.gains
            depth = max(depth, root.depth + subtree.depth)
        return Tree(*map(np.concatenate, zip(*segments, strict=True)), gains, depth)


@dataclass
class TreeParams:
    """Sampling and split parameters for an ensemble. Each node considers ``tried`` of the ``features``."""

    features: int
    tried: int
    bins: int
    depth: int
    min_leaf_rows: int
    row_share: float
    label_weights: Sequence[float]
    seed: int

    def root(self, number: int, value: float = 0.0) -> SubtreeRoot:
        """Return the root of tree ``number``. ``value`` is the fallback prediction if no rows are sampled."""
        path_hash = _hash(
            _hash(np.array([self.seed % 2**64], np.uint64)) + np.uint64(number)
        )
        return SubtreeRoot(number, 0, int(path_hash[0]), 0, value)

    def uniform(self, row_hashes: np.ndarray, number: int) -> np.ndarray:
        """Return a pseudorandom value in [0, 1) per row for tree ``number``."""
        path_hash = np.array([self.root(number).path], np.uint64)
        random_values = np.empty(len(row_hashes))
        for chunk in _chunks(len(row_hashes)):
            random_values[chunk] = (
                _hash(row_hashes[chunk] ^ path_hash) >> np.uint64(11)
            ).view(np.int64) * 2.0**-53
        return random_values

    def in_bag(self, row_hashes: np.ndarray, number: int) -> np.ndarray:
        """Return a mask of the rows in the :meth:`bootstrap` sample of tree ``number``."""
        return self.uniform(row_hashes, number) >= math.exp(-self.row_share)

    def bootstrap(self, rows: Rows, number: int) -> "Sample":
        """Draw a Poisson bootstrap sample for fitting the labels (Oza and Russell, 2001)."""
        random_values = self.uniform(rows.draws, number)
        poisson_cdf = np.cumsum(
            [
                math.exp(-self.row_share) * self.row_share**n / math.factorial(n)
                for n in range(13)
            ]
        )
        row_indices = np.flatnonzero(random_values >= poisson_cdf[0])
        random_values, labels = _take_unchecked(
            random_values, row_indices
        ), _take_unchecked(rows.labels, row_indices)
        sample_counts = sum(
            (random_values >= threshold).view(np.uint8) for threshold in poisson_cdf
        )
        return Sample(
            rows.codes,
            row_indices,
            labels,
            sample_counts * _take_unchecked(np.array(self.label_weights), labels),
            self.bins,
        )

    def residuals(self, rows: Rows, margins: np.ndarray, number: int) -> "Sample":
        """Sample without replacement for fitting the negative gradient of the logistic loss (Friedman, 1999).

        Margins are half the log odds. The first tree fits the labels encoded as -1 and 1.
        """
        row_indices = np.flatnonzero(self.uniform(rows.draws, number) < self.row_share)
        labels = _take_unchecked(rows.labels, row_indices)
        weighted_targets = np.empty(len(row_indices))
        for chunk in _chunks(len(row_indices)):
            signed_labels = 2.0 * labels[chunk] - 1
            targets = (
                2
                * (
                    signed_labels
                    - np.tanh(_take_unchecked(margins, row_indices[chunk]))
                )
                if number
                else signed_labels
            )
            weighted_targets[chunk] = (
                _take_unchecked(np.array(self.label_weights), labels[chunk]) * targets
            )
        return Sample(
            rows.codes,
            row_indices,
            labels,
            weighted_targets,
            self.bins,
            self.label_weights,
        )


class Sample:
    """The training rows for one tree, tracking each row's current node as the tree grows.

    By default, ``amounts`` holds the row weights and the labels are the targets. If ``label_weights`` is given,
    it supplies the weights and ``amounts`` holds the weighted targets. In both cases, a count and a sum per label
    are sufficient statistics. Storing them as one complex number lets a single addition update both. When the
    count and weight fit in one integer, they are bit-packed instead, which halves memory use.
    """

    def __init__(
        self,
        codes: np.ndarray,
        row_indices: np.ndarray,
        labels: np.ndarray,
        amounts: np.ndarray,
        num_bins: int,
        label_weights: Sequence[float] | None = None,
    ):
        self._codes = codes
        self._chosen = row_indices
        self._labels = labels
        self._bins = num_bins
        self._label_weights = label_weights
        self._at = np.zeros(len(row_indices), np.uint8)
        self._depth = 0
        amounts = _quantize(amounts)
        self._count_bits = len(row_indices).bit_length()
        self._packed = label_weights is None and amounts.sum() * 2.0**20 < 2 ** (
            62 - self._count_bits
        )
        if self._packed:
            self._amounts = (amounts * 2.0 ** (20 + self._count_bits)).astype(
                np.int64
            ) + 1
        else:
            self._amounts = amounts + 1j

    def _unpacked(self, totals: np.ndarray, fraud: np.ndarray) -> np.ndarray:
        """Unpack row count, weight and weighted target from the overall and fraud-only packed sums."""
        stats = np.empty((3, *totals.shape))
        stats[0] = totals & (2**self._count_bits - 1)
        np.multiply(totals >> self._count_bits, 2.0**-20, out=stats[1])
        np.multiply(fraud >> self._count_bits, 2.0**-20, out=stats[2])
        return stats

    def _follow(self, tree: Tree, nodes: np.ndarray) -> np.ndarray:
        """Route rows to the leaves and return each tree node's position in ``nodes`` (``len(nodes)`` if absent)."""
        if tree.depth > self._depth:
            self._at = tree.descend(
                self._codes, self._chosen, self._at, tree.depth - self._depth
            )
            self._depth = tree.depth
        node_positions = np.full(len(tree.child), len(nodes))
        node_positions[nodes] = np.arange(len(nodes))
        return node_positions

    def narrowed(self, tree: Tree, nodes: np.ndarray, size: float) -> "Sample":
        """Filter the sample to the ``size`` rows in ``nodes``, if that drops enough rows to justify a copy."""
        if size >= _COPIED_SHARE * len(self._chosen):
            return self
        node_mask = self._follow(tree, nodes) < len(nodes)
        selected = np.flatnonzero(_take_unchecked(node_mask, self._at))
        subset = copy(self)
        arrays = (self._chosen, self._labels, self._amounts, self._at)
        subset._chosen, subset._labels, subset._amounts, subset._at = (
            _take_unchecked(array, selected) for array in arrays
        )
        return subset

    def splits(
        self, tree: Tree, nodes: np.ndarray, candidates: np.ndarray, min_leaf_rows: int
    ) -> np.ndarray:
        """Compute :func:`best_splits` for ``nodes``. All of their rows must be in this sample."""
        if not self._packed:
            return best_splits(
                self.histograms(tree, nodes, candidates), candidates, min_leaf_rows
            )
        sums = self._packed_sums(tree, nodes, candidates)
        chunk_size = max(1, CACHED_VALUES // (candidates.shape[1] * self._bins))
        chunks = (
            slice(start, start + chunk_size)
            for start in range(0, len(nodes), chunk_size)
        )
        return np.concatenate(
            [
                self._search(sums[chunk], candidates[chunk], min_leaf_rows)
                for chunk in chunks
            ]
        )

    def _packed_sums(
        self, tree: Tree, nodes: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Sum the packed counts and weights by node, label, candidate feature and bin."""
        node_positions = self._follow(tree, nodes)
        flat_codes = self._codes.ravel()
        stride = candidates.shape[1] * self._bins
        feature_offsets = _take_unchecked(
            np.concatenate([candidates, candidates[:1]]).T * self._codes.shape[1],
            node_positions,
        )
        sums = np.zeros((len(nodes) + 1, 2, candidates.shape[1], self._bins), np.int64)
        node_offsets = node_positions * (2 * stride)
        for chunk in _chunks(len(self._chosen)):
            row_nodes = self._at[chunk].astype(np.intp, copy=False)
            rows = self._chosen[chunk]
            histogram_offsets = _take_unchecked(node_offsets, row_nodes)
            histogram_offsets += np.multiply(self._labels[chunk], stride, dtype=np.intp)
            for feature_pos, offsets in enumerate(feature_offsets):
                cells = _take_unchecked(offsets, row_nodes)
                cells += rows
                np.add(histogram_offsets, _take_unchecked(flat_codes, cells), out=cells)
                np.add.at(
                    sums.ravel()[feature_pos * self._bins :],
                    cells,
                    self._amounts[chunk],
                )
        return sums[:-1]

    def _search(
        self, sums: np.ndarray, candidates: np.ndarray, min_leaf_rows: int
    ) -> np.ndarray:
        """Find each node's best split from packed sums, skipping empty bins.

        Most bins of a deep node are empty, and splitting after an empty bin duplicates the previous split.
        """
        label_totals = sums[:, :, 0].sum(axis=2)
        stride = candidates.shape[1] * self._bins
        # A feature's last bin is never a split point, so use it to reset the cumulative sums for the next feature.
        sums[..., -1] -= label_totals[..., None]
        bin_totals = (sums[:, 0] + sums[:, 1]).ravel()
        should_evaluate = bin_totals != 0
        should_evaluate[::stride] = True
        cells = np.flatnonzero(should_evaluate)
        cell_nodes = cells // stride
        gains = np.zeros((len(candidates), stride))
        left_stats = self._unpacked(
            _take_unchecked(bin_totals, cells).cumsum(),
            _take_unchecked(
                sums.ravel()[stride:], cells + cell_nodes * stride
            ).cumsum(),
        )
        parent_stats = self._unpacked(label_totals.sum(axis=1), label_totals[:, 1])
        gains.ravel()[cells] = cell_gains = _split_gains(
            left_stats, _take_unchecked(parent_stats, cell_nodes), min_leaf_rows
        )
        best_cells = gains.argmax(axis=1)
        best_indices = cells.searchsorted(best_cells + np.arange(0, gains.size, stride))
        return _build_split_records(
            parent_stats,
            left_stats[:, best_indices],
            cell_gains[best_indices],
            candidates,
            *np.divmod(best_cells, self._bins),
        )

    def histograms(
        self, tree: Tree, nodes: np.ndarray, candidates: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute row count, weight and weighted target by node, feature and bin.

        Uses each node's candidate features if ``candidates`` is given, otherwise all features.
        """
        node_positions = self._follow(tree, nodes)
        groups, rows, labels, amounts = (
            _take_unchecked(2 * node_positions, self._at),
            self._chosen,
            self._labels,
            self._amounts,
        )
        selected = groups < 2 * len(nodes)
        if np.count_nonzero(selected) < _COPIED_SHARE * len(rows):
            selected = np.flatnonzero(selected)
            groups, rows, labels, amounts = (
                _take_unchecked(array, selected)
                for array in (groups, rows, labels, amounts)
            )
        groups += labels
        (num_features, num_rows), flat_codes = self._codes.shape, self._codes.ravel()
        if candidates is not None:
            num_features = candidates.shape[1]
            feature_offsets = (
                np.concatenate([candidates, candidates[:1]]).T.repeat(2, axis=1)
                * num_rows
            )

        def get_bin_indices(feature_pos: int, chunk: slice) -> np.ndarray:
            if candidates is None:
                return _take_unchecked(self._codes[feature_pos], rows[chunk])
            return _take_unchecked(
                flat_codes,
                _take_unchecked(feature_offsets[feature_pos], groups[chunk])
                + rows[chunk],
            )

        sums = _sum_by_bin(
            get_bin_indices,
            groups,
            amounts,
            (num_features, 2 * len(nodes) + 2, self._bins),
        ).swapaxes(0, 1)
        non_fraud, fraud = sums[:-2:2], sums[1:-2:2]
        if self._packed:
            return self._unpacked(non_fraud + fraud, fraud)
        stats = np.empty((3, len(nodes), num_features, self._bins))
        np.add(non_fraud.imag, fraud.imag, out=stats[0])
        if self._label_weights is None:
            np.add(non_fraud.real, fraud.real, out=stats[1])
            stats[2] = fraud.real
        else:
            weights = _quantize(np.array(self._label_weights))
            np.add(non_fraud.imag * weights[0], fraud.imag * weights[1], out=stats[1])
            np.add(non_fraud.real, fraud.real, out=stats[2])
        return stats


def _sum_by_bin(
    get_bin_indices: Callable[[int, slice], np.ndarray],
    groups: np.ndarray,
    amounts: np.ndarray,
    shape: tuple[int, int, int],
) -> np.ndarray:
    """Sum ``amounts`` by feature, group and bin. For large groups, features are processed in pairs."""
    sums, (num_features, num_groups, num_bins) = np.zeros(shape, amounts.dtype), shape
    num_paired = (
        num_features - num_features % 2
        if num_groups * num_bins**2 <= min(len(groups) // 3, CACHED_VALUES)
        else 0
    )
    offsets = groups * num_bins**2 if num_paired else None
    for feature_pos in range(0, num_paired, 2):
        joint_histogram = np.zeros((num_groups, num_bins, num_bins), amounts.dtype)
        for chunk in _chunks(len(groups)):
            cells = (
                get_bin_indices(feature_pos, chunk).astype(np.uint16) * num_bins
                + get_bin_indices(feature_pos + 1, chunk)
                + offsets[chunk]
            )
            np.add.at(joint_histogram.ravel(), cells, amounts[chunk])
        sums[feature_pos], sums[feature_pos + 1] = joint_histogram.sum(
            axis=2
        ), joint_histogram.sum(axis=1)
    for chunk in _chunks(len(groups)):
        offsets = groups[chunk] * num_bins
        for feature_pos in range(num_paired, num_features):
            np.add.at(
                sums[feature_pos].ravel(),
                offsets + get_bin_indices(feature_pos, chunk),
                amounts[chunk],
            )
    return sums


def best_splits(
    histograms: np.ndarray, candidates: np.ndarray, min_leaf_rows: int
) -> np.ndarray:
    """Return each node's value and its best split's gain, feature, threshold, child sizes and child values.

    Gain is the reduction in weighted squared error, which for 0/1 labels is half the reduction in Gini impurity.
    """
    chunk_size = max(1, CACHED_VALUES // histograms[:, 0].size)
    chunks = (
        slice(start, start + chunk_size)
        for start in range(0, len(candidates), chunk_size)
    )
    return np.concatenate(
        [
            _best_splits(histograms[:, chunk], candidates[chunk], min_leaf_rows)
            for chunk in chunks
        ]
    )


def _best_splits(
    histograms: np.ndarray, candidates: np.ndarray, min_leaf_rows: int
) -> np.ndarray:
    # Multiplying by a triangular matrix of ones computes cumulative sums faster than cumsum.
    left_stats = (
        histograms.reshape(-1, histograms.shape[3]) @ np.tri(histograms.shape[3]).T
    ).reshape(3, len(candidates), -1)
    gains = _split_gains(left_stats, left_stats[:, :, -1:], min_leaf_rows)
    nodes = np.arange(len(candidates))
    best_cells = gains.argmax(axis=1)
    feature_pos, threshold = np.divmod(best_cells, histograms.shape[3])
    return _build_split_records(
        left_stats[:, :, -1],
        left_stats[:, nodes, best_cells],
        gains[nodes, best_cells],
        candidates,
        feature_pos,
        threshold,
    )


def _split_gains(
    left_stats: np.ndarray, parent_stats: np.ndarray, min_leaf_rows: int
) -> np.ndarray:
    (left_count, left_weight, left_sum), (parent_count, parent_weight, parent_sum) = (
        left_stats,
        parent_stats,
    )
    is_valid = (left_count >= min_leaf_rows) & (
        left_count <= parent_count - min_leaf_rows
    )
    denominator = np.maximum(
        left_weight * (parent_weight - left_weight) * parent_weight, 1e-300
    )
    return (
        np.square(left_sum * parent_weight - parent_sum * left_weight)
        * is_valid
        / denominator
    )


def _build_split_records(
    parent_stats: np.ndarray,
    first: np.ndarray,
    gain: np.ndarray,
    candidates: np.ndarray,
    feature_pos: np.ndarray,
    threshold: np.ndarray,
) -> np.ndarray:
    feature = candidates[np.arange(len(candidates)), feature_pos]
    with np.errstate(invalid="ignore"):
        parent_value, *child_values = (
            stats[2] / stats[1] for stats in (parent_stats, first, parent_stats - first)
        )
    return np.column_stack(
        [
            parent_value,
            gain,
            feature,
            threshold,
            first[0],
            parent_stats[0] - first[0],
            *child_values,
        ]
    )


class TreeBuilder:
    """Builds a tree level by level. ``nodes`` holds the nodes to split next and ``sizes`` their row counts."""

    def __init__(self, rules: TreeParams, root: SubtreeRoot):
        self.rules, self._bud = rules, root
        self.nodes = np.zeros(1, np.intp)
        self.sizes = np.array([np.inf])
        self._paths = np.array([root.path], np.uint64)
        self.tree = Tree(
            *self._as_leaves(np.array([root.value])), np.zeros(rules.features), 0
        )

    def _as_leaves(self, values: np.ndarray) -> tuple[np.ndarray, ...]:
        thresholds = np.full(len(values), MAX_BINS - 1, np.uint8)
        return (
            np.zeros_like(self.nodes),
            thresholds,
            self.nodes.copy(),
            _quantize(values),
        )

    def is_open(self) -> bool:
        """Return whether the tree can grow another level."""
        return (
            len(self.nodes) > 0 and self._bud.depth + self.tree.depth < self.rules.depth
        )

    def tried(self, chunk: slice = slice(None)) -> np.ndarray:
        """Return a random subset of candidate features for each node in ``nodes[chunk]``."""
        sort_keys = _hash(
            self._paths[chunk, None]
            + np.arange(2, self.rules.features + 2, dtype=np.uint64)
        )
        return sort_keys.argsort(axis=1)[:, : self.rules.tried]

    def split(self, splits: np.ndarray) -> np.ndarray:
        """Apply the output of :func:`best_splits`, advance to the children and return a mask of the split nodes."""
        tree, has_gain = self.tree, splits[:, 1] > 1e-12
        if not np.isnan(splits[:, 0]).any():
            tree.value[self.nodes] = _quantize(splits[:, 0])
        parents = self.nodes[has_gain]
        splits = splits[has_gain]
        self.nodes, self.sizes = (
            len(tree.child) + np.arange(2 * len(parents)),
            splits[:, 4:6].ravel(),
        )
        self._paths = _hash(
            self._paths[has_gain, None] + np.arange(2, dtype=np.uint64)
        ).ravel()
        tree.feature[parents], tree.cut[parents], tree.child[parents] = (
            splits[:, 2],
            splits[:, 3],
            self.nodes[::2],
        )
        leaves = self._as_leaves(splits[:, 6:].ravel())
        arrays = zip(
            (tree.feature, tree.cut, tree.child, tree.value), leaves, strict=True
        )
        gains = tree.gains + np.bincount(
            tree.feature[parents], splits[:, 1], self.rules.features
        )
        self.tree = Tree(*map(np.concatenate, arrays), gains, tree.depth + 1)
        return has_gain

    def _keep(self, mask: np.ndarray) -> None:
        self.nodes, self.sizes, self._paths = (
            self.nodes[mask],
            self.sizes[mask],
            self._paths[mask],
        )

    def close_settled(self) -> None:
        """Stop splitting nodes that are pure or have too few rows for two leaves."""
        values = self.tree.value[self.nodes]
        self._keep(
            (self.sizes >= 2 * self.rules.min_leaf_rows) & (values > 0) & (values < 1)
        )

    def hand_over(self, max_rows: int) -> list[SubtreeRoot]:
        """Stop splitting nodes with at most ``max_rows`` rows and return them as subtree roots to grow separately."""
        is_small = (self.sizes <= max_rows) & self.is_open()
        node_paths = zip(
            self.nodes[is_small].tolist(), self._paths[is_small].tolist(), strict=True
        )
        self._keep(~is_small)
        return [
            SubtreeRoot(
                self._bud.number, node, path, self.tree.depth, self.tree.value[node]
            )
            for node, path in node_paths
        ]


def grow_subtree(rules: TreeParams, root: SubtreeRoot, rows: Rows) -> Tree:
    """Grow the random forest subtree under ``root`` from the rows that reach it."""
    builder = TreeBuilder(rules, root)
    sample = rules.bootstrap(rows, root.number)
    chunk_size = max(
        1, HISTOGRAM_CELLS // max(rules.tried * rules.bins, rules.features)
    )
    while builder.is_open():
        sample = sample.narrowed(builder.tree, builder.nodes, builder.sizes.sum())
        splits = []
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(builder.nodes), chunk_size)
        ):
            subset = sample.narrowed(
                builder.tree, builder.nodes[chunk], builder.sizes[chunk].sum()
            )
            splits.append(
                subset.splits(
                    builder.tree,
                    builder.nodes[chunk],
                    builder.tried(chunk),
                    rules.min_leaf_rows,
                )
            )
        builder.split(np.concatenate(splits))
        builder.close_settled()
    return builder.tree


def grow_boosted_tree(
    rules: TreeParams,
    number: int,
    learning_rate: float,
    compute_histograms: Callable[[Tree, np.ndarray], np.ndarray],
) -> Tree:
    """Grow the tree for one boosting round. ``compute_histograms`` aggregates all rows for the given nodes.

    Uses histogram subtraction: only the smaller sibling is computed, and the other is derived from the parent.
    """
    builder = TreeBuilder(rules, rules.root(number))
    histograms = compute_histograms(builder.tree, builder.nodes)
    while builder.is_open():
        candidates = builder.tried()
        splits = best_splits(
            histograms[:, np.arange(len(candidates))[:, None], candidates],
            candidates,
            rules.min_leaf_rows,
        )
        split_mask = builder.split(splits)
        if builder.is_open():
            smaller_siblings = np.arange(
                0, len(builder.nodes), 2
            ) + builder.sizes.reshape(-1, 2).argmin(axis=1)
            parent_histograms = histograms[:, split_mask]
            smaller_histograms = compute_histograms(
                builder.tree, builder.nodes[smaller_siblings]
            )
            histograms = np.empty((3, len(builder.nodes), *histograms.shape[2:]))
            histograms[:, smaller_siblings], histograms[:, smaller_siblings ^ 1] = (
                smaller_histograms,
                parent_histograms - smaller_histograms,
            )
    builder.tree.value = _quantize(
        builder.tree.value * (learning_rate if number else 1)
    )
    return builder.tree
