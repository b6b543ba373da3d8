"""Set similarity join within one tile, using prefix, length, positional and suffix filters.

The filters follow Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
Each set is represented by its ``size`` and its ``tokens``: the shingles it shares with at least one
other set, encoded as integers that sort rarest first. Its unique shingles implicitly precede these.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from boxtally.llm.batches import (
    get_lengths,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)

LINKS_SCHEMA = "set_id long, root long, n_links long"
SUFFIX_PARTS = 4


@dataclass(frozen=True)
class Threshold:
    """A Jaccard threshold of ``shared / total``, stored as integers for exact comparisons."""

    shared: int
    total: int

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        fraction = Fraction(similarity).limit_denominator(1_000_000)
        if not 0 < fraction <= 1:
            raise ValueError("The similarity must be above 0 and at most 1")
        return cls(fraction.numerator, fraction.denominator)

    def overlap(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the minimum number of shingles that two sets of these sizes must share."""
        return -(-self.shared * (size + other_size) // (self.shared + self.total))

    def needed_with_any(self, size_sql: str) -> str:
        """Return SQL for the minimum overlap required with a set of any size."""
        return _ceil_fraction_sql(size_sql, self.shared, self.total)

    def needed_with_larger(self, size_sql: str) -> str:
        """Return SQL for the minimum overlap required with a set of equal or greater size."""
        return _ceil_fraction_sql(size_sql, 2 * self.shared, self.shared + self.total)


def _ceil_fraction_sql(value_sql: str, numerator: int, denominator: int) -> str:
    return f"({value_sql} * {numerator} + {denominator - 1}) DIV {denominator}"


def link_tile(tile: pa.Table, threshold: Threshold) -> pa.Table:
    """Find the similar pairs assigned to this tile and aggregate them to one row per linked set.

    A pair is assigned to this tile if its smaller set is ``indexed`` here and its first common
    token is among the tile's ``own`` tokens. A two-block tile only compares sets across blocks.
    Pairs with the same or adjacent ``earlier_block`` were already compared and are skipped. As a
    result, no pair is verified twice in the job. ``root`` is the smallest set id in a set's
    connected component within the tile, and ``n_links`` counts the documents in its matching sets.
    """
    sets = _Tile(
        tile.sort_by([("size", "ascending"), ("set_id", "ascending")]), threshold
    )
    n_links = np.zeros(len(tile), np.int64)
    roots = sets.ids.copy()
    for probe in range(1, len(tile)):
        matches = sets.partners(probe)
        if len(matches):
            n_links[probe] += sets.copies[matches].sum()
            n_links[matches] += sets.copies[probe]
            merged_roots = np.unique(np.append(roots[matches], roots[probe]))
            roots[np.isin(roots, merged_roots, kind="sort")] = merged_roots[0]
    return pa.table({"set_id": sets.ids, "root": roots, "n_links": n_links}).filter(
        n_links > 0
    )


class _Tile:
    """Sets sorted by size, with an inverted index of their prefixes.

    All tokens are stored in one flat array. A *position* is an index into that array, and a set's
    *suffix* runs from a position to the end of the set.
    """

    def __init__(self, tile: pa.Table, threshold: Threshold) -> None:
        self._threshold = threshold
        (
            self.ids,
            self.copies,
            self._sizes,
            self._blocks,
            self._probed,
            indexed_lengths,
        ) = (
            tile[name].to_numpy()
            for name in ("set_id", "copies", "size", "block", "probed", "indexed")
        )
        self._across_blocks = tile["first_block"][0] != tile["second_block"][0]
        has_earlier_block = "earlier_block" in tile.column_names
        self._earlier_blocks = (
            tile["earlier_block"].to_numpy() if has_earlier_block else None
        )
        tokens, owned_tokens = (
            pc.list_flatten(tile[name]).to_numpy() for name in ("tokens", "own")
        )
        distinct_tokens, self._tokens = np.unique(tokens, return_inverse=True)
        self._offsets = lengths_to_offsets(get_lengths(tile["tokens"]))
        self._is_own, self._marks = np.zeros((2, len(distinct_tokens)), bool)
        self._is_own[distinct_tokens.searchsorted(owned_tokens)] = True

        # Index entries are sorted by token, then by set index, which follows set size.
        positions = concat_ranges(self._offsets[:-1], indexed_lengths)
        entries = self._tokens[positions] << 32 | offsets_to_row_indices(
            lengths_to_offsets(indexed_lengths)
        )
        order = np.argsort(entries)
        self._entries = entries[order]
        self._entry_places = positions[order]
        min_sizes = -(-threshold.shared * self._sizes // threshold.total)
        self._first_long_enough = self._sizes.searchsorted(min_sizes)

    def partners(self, probe: int) -> np.ndarray:
        """Return the indices of earlier sets that meet the similarity threshold with ``probe``."""
        candidates, positions, candidate_positions = self._candidates(probe)
        if not len(candidates):
            return candidates
        min_overlap = self._threshold.overlap(
            self._sizes[probe], self._sizes[candidates]
        )
        pairs = np.stack([candidates, positions, candidate_positions, min_overlap])
        for overlap_bound in (
            self._positional_bound,
            self._suffix_bound,
            self._exact_overlap,
        ):
            if pairs.size:
                pairs = pairs[:, overlap_bound(probe, *pairs[:3]) >= pairs[3]]
        return pairs[0]

    def _candidates(self, probe: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sets passing the prefix and length filters, with each pair's first match positions."""
        positions = self._offsets[probe] + np.arange(self._probed[probe])
        keys = self._tokens[positions] << 32
        starts = self._entries.searchsorted(keys | self._first_long_enough[probe])
        counts = self._entries.searchsorted(keys | probe) - starts
        hits = concat_ranges(starts, counts)
        candidates, first_hits = np.unique(
            self._entries[hits] & 0xFFFFFFFF, return_index=True
        )
        positions = np.repeat(positions, counts)[first_hits]
        is_assigned = self._is_own[self._tokens[positions]]
        if self._across_blocks:
            is_assigned &= self._blocks[candidates] != self._blocks[probe]
        if self._earlier_blocks is not None:
            is_assigned &= (
                np.abs(self._earlier_blocks[candidates] - self._earlier_blocks[probe])
                > 1
            )
        return (
            candidates[is_assigned],
            positions[is_assigned],
            self._entry_places[hits[first_hits[is_assigned]]],
        )

    def _positional_bound(
        self,
        probe: int,
        candidates: np.ndarray,
        positions: np.ndarray,
        candidate_positions: np.ndarray,
    ) -> np.ndarray:
        """Bound the overlap by the shorter suffix, starting at the first common token."""
        ends = self._offsets[1:]
        return np.minimum(
            ends[probe] - positions, ends[candidates] - candidate_positions
        )

    def _suffix_bound(
        self,
        probe: int,
        candidates: np.ndarray,
        positions: np.ndarray,
        candidate_positions: np.ndarray,
    ) -> np.ndarray:
        """Split both suffixes at the same pivot tokens and sum the shorter length of each part."""
        start, end = self._offsets[probe : probe + 2]
        suffix_lengths = self._offsets[candidates + 1] - candidate_positions
        candidate_splits = (
            candidate_positions
            + suffix_lengths * np.arange(SUFFIX_PARTS + 1)[:, None] // SUFFIX_PARTS
        )
        pivot_positions = start + self._tokens[start:end].searchsorted(
            self._tokens[candidate_splits[1:-1]]
        )
        probe_splits = np.vstack(
            [positions, pivot_positions, np.full(len(candidates), end)]
        )
        return np.minimum(
            np.diff(probe_splits, axis=0), np.diff(candidate_splits, axis=0)
        ).sum(axis=0)

    def _exact_overlap(
        self,
        probe: int,
        candidates: np.ndarray,
        positions: np.ndarray,
        candidate_positions: np.ndarray,
    ) -> np.ndarray:
        probe_tokens = self._tokens[positions.min() : self._offsets[probe + 1]]
        suffix_lengths = self._offsets[candidates + 1] - candidate_positions
        self._marks[probe_tokens] = True
        is_shared = self._marks[
            self._tokens[concat_ranges(candidate_positions, suffix_lengths)]
        ]
        self._marks[probe_tokens] = False
        return np.add.reduceat(
            is_shared, lengths_to_offsets(suffix_lengths)[:-1], dtype=np.int64
        )
