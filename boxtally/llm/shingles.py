"""Word shingling: represent each text as a set of 64-bit word n-gram hashes."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from boxtally.llm.batches import (
    to_list_array,
    batch_udf,
    lengths_to_offsets,
    concat_ranges,
)
from boxtally.llm.words import HASH_MULTIPLIER, Words, extend, hash_texts

BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class Shingler:
    """Builds ``n``-word shingles after ASCII lowercasing and splitting on ASCII whitespace.

    A text with fewer than ``n`` words produces one shingle, and a text with no words produces none.
    """

    n: int

    def shingles(self, text: Column) -> Column:
        """Return the distinct shingle hashes of each text."""

        def shingles(texts: pa.Array) -> pa.Array:
            hashes, offsets = self._sets(texts)
            return to_list_array(hashes.view(np.int64), offsets)

        return batch_udf(shingles, "array<long>", BATCH_BYTES)(text)

    def summary(self, text: Column) -> Column:
        """Return the shingle set's ``size`` and 128-bit digest (``fingerprint`` and ``check``)."""

        def shingle_summary(texts: pa.Array) -> pa.Array:
            hashes, offsets = self._sets(texts)
            rehashed = extend(hashes, hashes) * HASH_MULTIPLIER
            fields = [
                np.diff(offsets),
                _sum_hashes_per_row(hashes, offsets),
                _sum_hashes_per_row(rehashed, offsets),
            ]
            return pa.StructArray.from_arrays(fields, ["size", "fingerprint", "check"])

        return_type = "size long, fingerprint long, check long"
        return batch_udf(shingle_summary, return_type, BATCH_BYTES)(text)

    def lowest(self, text: Column, fraction: float) -> Column:
        """Return the ``shingles`` in the lowest ``fraction`` of the hash space.

        The result also includes the ``fingerprint`` of the full set.
        """
        max_hash = np.uint64(min(int(fraction * 2**64), 2**64 - 1))

        def lowest_shingles(texts: pa.Array) -> pa.Array:
            hashes, offsets = self._sets(texts)
            in_range = hashes <= max_hash
            sampled = to_list_array(
                hashes[in_range].view(np.int64), lengths_to_offsets(in_range)[offsets]
            )
            fields = [_sum_hashes_per_row(hashes, offsets), sampled]
            return pa.StructArray.from_arrays(fields, ["fingerprint", "shingles"])

        return_type = "fingerprint long, shingles array<long>"
        return batch_udf(lowest_shingles, return_type, BATCH_BYTES)(text)

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(pc.ascii_lower(texts))
        n_words = np.diff(words.offsets)
        # Zero-pad each text so that one with fewer than n words still forms a single shingle.
        starts = lengths_to_offsets(n_words + self.n)
        padded = np.zeros(starts[-1] + self.n, np.uint64)
        padded[concat_ranges(starts[:-1], n_words)] = hash_texts(words.vocabulary)[
            words.codes
        ]
        hashes = padded[: starts[-1]]
        for shift in range(1, self.n):
            hashes = extend(hashes, padded[shift : shift + starts[-1]])
        counts = np.maximum(n_words - self.n + 1, n_words > 0)
        hashes = extend(hashes[concat_ranges(starts[:-1], counts)], np.uint64(0))
        offsets = lengths_to_offsets(counts)
        for start, stop in pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        is_first_occurrence = hashes != np.roll(hashes, 1)
        is_first_occurrence[offsets[:-1][counts > 0]] = True
        return (
            hashes[is_first_occurrence],
            lengths_to_offsets(is_first_occurrence)[offsets],
        )


def _sum_hashes_per_row(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(hashes.view(np.int64))[offsets])
