"""Apply BPE merges using a segment tree over the ranks of adjacent pairs.

Leaf ``i`` of a word's tree packs the rank of the pair starting at symbol ``i`` into its high bits
and ``i`` into its low bits. Each internal node holds the minimum of its children, so the root is
the leftmost pair with the lowest rank. A merge updates three leaves and their paths to the root, so
a word of n symbols takes O(n log n). Each step is vectorised across the trees of many words.
"""

from collections.abc import Sequence

import numpy as np

from boxtally.llm.batches import slice_by_weight, lengths_to_offsets, concat_ranges

# Sentinel for an empty slot: either padding or a symbol that was merged into its neighbour.
GAP = (1 << 31) - 1
LEAVES_PER_BATCH = 1 << 17
_LOW_32_MASK = (1 << 32) - 1


class MinSegmentTrees:
    """A batch of min segment trees of equal power-of-two width. Leaves are indexed across all trees."""

    def __init__(self, leaves: np.ndarray) -> None:
        n_trees, self._width = leaves.shape
        self._depth = self._width.bit_length() - 1
        self._levels = np.arange(self._depth + 1)[:, None]
        nodes = np.empty((n_trees, 2 * self._width), np.int64)
        nodes[:, self._width :] = leaves
        for level in reversed(range(self._depth)):
            children = nodes[:, 2 << level : 4 << level]
            nodes[:, 1 << level : 2 << level] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        self._nodes = nodes.ravel()

    def roots(self, tree_indices: np.ndarray) -> np.ndarray:
        """Return the minimum leaf value of each given tree."""
        return self._nodes[tree_indices * 2 * self._width + 1]

    def update(self, leaf_indices: np.ndarray, values: np.ndarray | int) -> None:
        """Set at most one leaf per tree and recompute its ancestors."""
        tree_offsets = (leaf_indices >> self._depth) << (self._depth + 1)
        path = tree_offsets + (
            ((leaf_indices & (self._width - 1)) + self._width) >> self._levels
        )
        candidates = np.empty_like(path)
        candidates[0], candidates[1:] = values, self._nodes[path[:-1] ^ 1]
        self._nodes[path] = np.minimum.accumulate(candidates)


class Merges:
    """A tokenizer's BPE merge rules, given as (left id, right id, merged id) in ascending rank order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]) -> None:
        self._no_rank = len(merges)
        ranks = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(merges)
        }
        ranks[GAP << 32 | GAP] = self._no_rank
        self._pairs, self._ranks = np.array(sorted(ranks.items()), np.int64).T.copy()
        self._merged = np.array([merged for _, _, merged in merges], np.int64)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge pairs within each word until no rule applies; return the tokens and their offsets."""
        lengths = np.diff(offsets)
        widths = np.int64(1) << np.frexp(lengths)[1]
        tokens = symbols.astype(np.int32)
        for width in np.unique(widths[lengths > 1]).tolist():
            bucket = np.flatnonzero(widths == width)
            for batch_slice in slice_by_weight(widths[bucket], LEAVES_PER_BATCH):
                word_indices = bucket[batch_slice]
                token_indices = concat_ranges(
                    offsets[word_indices], lengths[word_indices]
                )
                leaf_indices = concat_ranges(
                    np.arange(len(word_indices)) * width, lengths[word_indices]
                )
                slots = np.full(len(word_indices) * width, GAP)
                slots[leaf_indices] = tokens[token_indices]
                self._merge_in_place(slots, leaf_indices, width)
                tokens[token_indices] = slots[leaf_indices]
        is_token = tokens != GAP
        return tokens[is_token], lengths_to_offsets(is_token)[offsets]

    def _merge_in_place(
        self, slots: np.ndarray, leaf_indices: np.ndarray, width: int
    ) -> None:
        """Merge each word in a circular linked list of ``width`` slots; padding prevents wraparound."""
        index_grid = np.arange(len(slots)).reshape(-1, width)
        next_idx = np.roll(index_grid, -1, 1).ravel()
        prev_idx = np.roll(index_grid, 1, 1).ravel()
        no_pair = self._no_rank << 32

        def compute_leaf_values(starts: np.ndarray) -> np.ndarray:
            return self._rank(slots[starts], slots[next_idx[starts]]) << 32 | starts

        values = np.full(len(slots), no_pair)
        values[leaf_indices] = compute_leaf_values(leaf_indices)
        trees = MinSegmentTrees(values.reshape(index_grid.shape))
        best_pairs = trees.roots(np.arange(len(index_grid)))
        while len(best_pairs := best_pairs[best_pairs < no_pair]):
            left = best_pairs & _LOW_32_MASK
            predecessor = prev_idx[left]
            right = next_idx[left]
            successor = next_idx[right]
            slots[left], slots[right] = self._merged[best_pairs >> 32], GAP
            next_idx[left], prev_idx[successor] = successor, left
            trees.update(right, no_pair)
            trees.update(left, compute_leaf_values(left))
            trees.update(predecessor, compute_leaf_values(predecessor))
            best_pairs = trees.roots(left // width)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(
            self._pairs[indices] == pairs, self._ranks[indices], self._no_rank
        )
