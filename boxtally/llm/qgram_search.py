"""Find pattern passages in text within a maximum edit distance, using q-gram filtering.

A substring within k edits of a passage of m characters shares at least m + 1 - q (k + 1) of its
q-grams, and they lie on k + 1 adjacent diagonals. Shared q-grams are therefore counted in
overlapping bands of diagonals. In bands that meet this threshold, the filter is reapplied with
shorter q-grams to the passages at every offset, and only those that pass are aligned. There are no
false negatives. See Rasmussen, Stoye and Myers, "Efficient q-gram filters for finding all
epsilon-matches over a given length" (2006).
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from boxtally.llm.batches import (
    code_points,
    slice_by_weight,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)

# A q-gram is packed into a 64-bit integer, one byte per character.
MAX_Q = 8
HITS_AT_ONCE = 1 << 20
CELLS_PER_BATCH = 1 << 16
BAND_CELLS_PER_BATCH = 1 << 21

_FOREIGN, _SPACE = 0, 1
_SHORT_Q = 4
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_EDIT_COST = 1 << 32


def normalise(text: str) -> str:
    """Case-fold the text and collapse its whitespace for comparison."""
    return "".join(map(_normalise_char, " ".join(text.split())))


def _normalise_char(character: str) -> str:
    """Case-fold to a single character, mapping any whitespace to a space."""
    if character.isspace():
        return " "
    folded = character.casefold()
    return folded if len(folded) == 1 else character.lower()[0]


class QGramIndex:
    """A q-gram index of normalised patterns, allowing ``error_rate`` edits per passage character.

    A passage is any substring of at least ``passage_length`` characters. A pattern is matched as a
    whole if it is shorter than that, or if no length is given.
    """

    def __init__(
        self,
        patterns: Sequence[str],
        error_rate: float,
        q: int = MAX_Q,
        passage_length: int | None = None,
    ) -> None:
        alphabet = [" ", *sorted(set().union(*patterns) - {" "})]
        char_to_symbol = {
            character: symbol for symbol, character in enumerate(alphabet, _SPACE)
        }
        self._symbol_table = np.zeros(
            sys.maxunicode + 1, np.min_scalar_type(len(alphabet))
        )
        # Only the first two Unicode planes contain whitespace and cased letters.
        for code_point in (*range(0x20000), *map(ord, alphabet)):
            self._symbol_table[code_point] = char_to_symbol.get(
                _normalise_char(chr(code_point)), _FOREIGN
            )
        min_length = passage_length or max(map(len, patterns))
        # Any longer passage within the error rate has a half that is also within it.
        max_length = 2 * min_length - 1
        pattern_ids, sections = zip(*_sections(patterns, max_length))
        self._owners = np.array(pattern_ids)
        self._error_rate = error_rate
        points, self._starts = code_points(pa.array(sections, pa.string()))
        self._symbols = self._symbol_table[points]
        self._lengths = np.diff(self._starts)
        self._shortest = np.minimum(self._lengths, min_length)
        span_lengths = np.arange(min(max_length, self._lengths.max()) + 1)
        self._budgets = np.floor(span_lengths * error_rate + 1e-9).astype(np.int64)
        gram_sizes, self._bounds = np.empty((2, len(sections)), np.int64)
        for length in np.unique(self._lengths):
            has_length = self._lengths == length
            valid_lengths = span_lengths[min(length, min_length) : length + 1]
            # Use shorter q-grams for short passages to keep the hit threshold above zero.
            gram_sizes[has_length] = gram_size = min(
                q, (valid_lengths // (self._budgets[valid_lengths] + 1)).min()
            )
            self._bounds[has_length] = (
                valid_lengths + 1 - gram_size * (self._budgets[valid_lengths] + 1)
            ).min()
        self._step = int(self._budgets.max()) + 1
        # A match deviates by at most its edit budget from its lowest q-gram diagonal, which lies in
        # the first bin of its band.
        self._lanes = np.arange(3 * self._step)
        self._reach = int(self._lengths.max()) + 4 * self._step
        self._tables = [
            _GramTable(
                self._symbols,
                self._starts,
                np.flatnonzero(gram_sizes == gram_size),
                gram_size,
            )
            for gram_size in np.unique(gram_sizes).tolist()
        ]

    def search(self, texts: pa.Array) -> np.ndarray:
        """Return matches as five arrays: text index, pattern index, edit distance, start and end.

        For each text and pattern, the result includes the match with the fewest edits, with ties
        broken by earliest end. Positions are character offsets into the original text.
        """
        points, original_offsets = code_points(texts)
        symbols = self._symbol_table[points]
        keep_mask = np.ones(len(symbols), bool)
        keep_mask[1:] = (symbols[1:] != _SPACE) | (symbols[:-1] != _SPACE)
        keep_mask[original_offsets[original_offsets < len(keep_mask)]] = True
        original_positions = np.flatnonzero(keep_mask)
        symbols, offsets = symbols[keep_mask], np.searchsorted(
            original_positions, original_offsets
        )

        bands = np.concatenate(
            [self._bands(table, symbols, offsets) for table in self._tables], 1
        )
        bands = bands[:, np.argsort(-self._lengths[bands[1]], kind="stable")]
        passages = [np.empty((5, 0), np.int64)]
        cell_counts = np.full(bands.shape[1], self._reach * len(self._lanes))
        for batch in slice_by_weight(cell_counts, BAND_CELLS_PER_BATCH):
            passages.extend(self._closest_passages(symbols, offsets, *bands[:, batch]))
        passages = np.concatenate(passages, axis=1)
        passages = passages[:, np.argsort(-passages[-1], kind="stable")]
        matches = [np.empty((5, 0), np.int64)]
        for batch in slice_by_weight(
            np.full(passages.shape[1], len(self._lanes)), CELLS_PER_BATCH
        ):
            matches.append(self._align(symbols, offsets, *passages[:, batch]))
        text, pattern, edits, start, end = np.concatenate(matches, axis=1)
        text_start = original_offsets[text]
        start = original_positions[start] - text_start
        end = original_positions[end - 1] + 1 - text_start
        return np.stack([text, pattern, edits, start, end])

    def _bands(
        self, table: "_GramTable", symbols: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the text, section and first diagonal of bands meeting their section's threshold.

        Diagonals are binned by ``_step`` and a band is two adjacent bins. Texts are spaced
        ``_reach`` apart so that no band contains q-grams from more than one text.
        """
        positions, first_entries, counts = table.look_up(symbols)
        shifts = (np.arange(len(offsets)) + 1) * self._reach
        positions += np.repeat(
            shifts[:-1], np.diff(np.searchsorted(positions, offsets))
        )
        bands = [np.empty(0, np.int64)]
        for batch in slice_by_weight(counts, HITS_AT_ONCE):
            # Extend the batch, since a match may cross its end boundary.
            batch = slice(
                batch.start,
                np.searchsorted(positions, positions[batch.stop - 1] + self._reach),
            )
            entries = table.entries[concat_ranges(first_entries[batch], counts[batch])]
            diagonals = np.repeat(positions[batch], counts[batch]) - (
                entries & 0xFFFFFFFF
            )
            keys = entries >> 32 << 32 | diagonals // self._step
            bins, hits = np.unique(keys, return_counts=True)
            hits[:-1] += hits[1:] * (np.diff(bins) == 1)
            bands.append(bins[hits >= self._bounds[bins >> 32]])
        bands = np.unique(np.concatenate(bands))
        diagonals = (bands & 0xFFFFFFFF) * self._step
        text = np.searchsorted(offsets[1:] + shifts[:-1], diagonals, "right")
        return np.stack([text, bands >> 32, diagonals - shifts[text]])

    def _closest_passages(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        text: np.ndarray,
        section: np.ndarray,
        diagonal: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield the text, section, diagonal, offset and length of the best-matching passages.

        From each offset, extend every diagonal as far as possible with zero edits, then one, and so
        on, until the text matches a passage of the section long enough to allow that many edits.
        """
        lanes = self._lanes
        window_start = diagonal - self._step
        lengths = self._lengths[section]
        min_lengths = self._shortest[section]
        rows = np.arange(lengths.max() + 1, dtype=np.int32)
        pattern_symbols = _extract_windows(
            self._symbols, self._starts, section, self._starts[section], len(rows)
        )
        window = _extract_windows(
            symbols, offsets, text, window_start, len(rows) + len(lanes) - 1
        )
        band, offset = _find_candidate_passages(
            pattern_symbols, window, lengths, min_lengths, self._error_rate
        )
        unique_bands, band_index = np.unique(band, return_inverse=True)
        pattern_symbols = pattern_symbols[unique_bands, :, None]
        is_equal = (
            sliding_window_view(window[unique_bands], len(lanes), 1) == pattern_symbols
        ) & (pattern_symbols != _FOREIGN)
        mismatches = np.where(is_equal, rows[-1], rows[:, None])
        next_mismatch = np.minimum.accumulate(mismatches[:, ::-1], axis=1)[:, ::-1]
        _, pair_ids = np.unique(text << 32 | section, return_inverse=True)
        furthest = offset[:, None]
        for edits in range(self._step):
            if not len(band):
                return
            furthest = next_mismatch[band_index[:, None], furthest, lanes]
            length = np.maximum(
                min_lengths[band], np.searchsorted(self._budgets, edits)
            )
            reaches_end = furthest >= (offset + length)[:, None]
            is_match = reaches_end.any(axis=1)
            end = window_start[band] + offset + length + reaches_end.argmax(axis=1)
            earliest_end = np.full(len(text), end.max())
            np.minimum.at(earliest_end, pair_ids[band[is_match]], end[is_match])
            is_best = is_match & (end == earliest_end[pair_ids[band]])
            yield np.stack([text[band], section[band], diagonal[band], offset, length])[
                :, is_best
            ]

            is_pending = ~np.isin(pair_ids[band], pair_ids[band[is_match]])
            band = band[is_pending]
            offset = offset[is_pending]
            band_index = band_index[is_pending]
            previous = furthest[is_pending]
            furthest = previous + 1
            np.maximum(furthest[:, :-1], previous[:, 1:] + 1, out=furthest[:, :-1])
            np.maximum(furthest[:, 1:], previous[:, :-1], out=furthest[:, 1:])
            np.minimum(furthest, lengths[band, None], out=furthest)

    def _align(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        text: np.ndarray,
        section: np.ndarray,
        diagonal: np.ndarray,
        offset: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Align whole passages, longest first, within their bands widened by the edit budget.

        Each cell packs the edit count into its high 32 bits and the negated start into its low 32
        bits, so the minimum is the alignment with the fewest edits, with ties broken by latest start.
        """
        lanes = self._lanes
        window_start = diagonal - self._step + offset
        window = _extract_windows(
            symbols, offsets, text, window_start, lengths[0] + len(lanes)
        )
        cells = np.tile(len(lanes) - lanes, (len(text), 1))
        for row in range(lengths[0]):
            n_active = np.count_nonzero(lengths > row)
            pattern_symbols = self._symbols[
                self._starts[section[:n_active]] + offset[:n_active] + row, None
            ]
            costs = cells[:n_active] + _EDIT_COST * (
                window[:n_active, row : row + len(lanes)] != pattern_symbols
            )
            np.minimum(
                costs[:, :-1], cells[:n_active, 1:] + _EDIT_COST, out=costs[:, :-1]
            )
            costs -= _EDIT_COST * lanes
            cells[:n_active] = np.minimum.accumulate(costs, axis=1) + _EDIT_COST * lanes
        best_lane = (cells // _EDIT_COST).argmin(axis=1)
        edits, start_from_right = np.divmod(
            cells[np.arange(len(text)), best_lane], _EDIT_COST
        )
        start = np.maximum(window_start + len(lanes) - start_from_right, offsets[text])
        end = np.minimum(window_start + best_lane + lengths, offsets[text + 1])
        return np.stack([text, self._owners[section], edits, start, end])


def _sections(patterns: Sequence[str], max_length: int) -> Iterator[tuple[int, str]]:
    """Yield (pattern index, section), overlapping so any ``max_length`` span fits in one section."""
    for pattern_id, pattern in enumerate(patterns):
        for start in range(0, max(1, len(pattern) - max_length), 2 * max_length):
            yield pattern_id, pattern[start : start + 3 * max_length]


def _extract_windows(
    symbols: np.ndarray,
    offsets: np.ndarray,
    row: np.ndarray,
    window_start: np.ndarray,
    width: int,
) -> np.ndarray:
    """Extract ``width`` symbols from each ``window_start``, using ``_FOREIGN`` outside its row."""
    positions = window_start[:, None] + np.arange(width)
    in_bounds = (positions >= offsets[row, None]) & (positions < offsets[row + 1, None])
    return np.where(in_bounds, symbols.take(positions, mode="clip"), _FOREIGN)


def _find_candidate_passages(
    pattern: np.ndarray,
    window: np.ndarray,
    lengths: np.ndarray,
    min_lengths: np.ndarray,
    error_rate: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the band and start offset of each passage with enough short q-gram hits in its band.

    An edit affects at most q q-grams, so a passage of m characters may miss ``q * error_rate * m``.
    """
    pattern = _encode_short_qgrams(pattern)
    window = _encode_short_qgrams(window)
    rows = np.arange(pattern.shape[1])
    is_missing = np.ones(pattern.shape, bool)
    for lane in range(window.shape[1] - len(rows) + 1):
        is_missing &= window[:, lane : lane + len(rows)] != pattern
    excess = np.cumsum(is_missing, axis=1) - is_missing - _SHORT_Q * error_rate * rows
    suffix_min = np.minimum.accumulate(excess[:, ::-1], axis=1)[:, ::-1]
    stops = np.clip(rows + min_lengths[:, None] - _SHORT_Q + 1, rows, rows[-1])
    max_excess = excess + _SHORT_Q * error_rate * (_SHORT_Q - 1) + 1e-6
    has_enough_hits = np.take_along_axis(suffix_min, stops, axis=1) <= max_excess
    return np.nonzero(has_enough_hits & (rows <= (lengths - min_lengths)[:, None]))


def _encode_short_qgrams(symbols: np.ndarray) -> np.ndarray:
    """Pack the short q-gram at each position of each row into an integer, one byte per character."""
    padded = np.append(
        symbols.astype(np.uint8, copy=False), np.zeros(_SHORT_Q, np.uint8)
    )
    return np.ndarray(
        symbols.shape, f"<u{_SHORT_Q}", padded, strides=(symbols.shape[1], 1)
    ).copy()


class _GramTable:
    """A hash table from q-grams to their pattern and position. Collisions only inflate hit counts."""

    def __init__(
        self, symbols: np.ndarray, starts: np.ndarray, patterns: np.ndarray, q: int
    ):
        counts = np.diff(starts)[patterns] - q + 1
        positions = concat_ranges(starts[patterns], counts)
        pattern_ids = patterns[offsets_to_row_indices(lengths_to_offsets(counts))]
        self._q = q
        self._bits = min(len(positions).bit_length() + 4, 23)
        buckets = self._buckets(symbols)[positions]
        self.entries = (pattern_ids << 32 | positions - starts[pattern_ids])[
            np.argsort(buckets)
        ]
        bucket_sizes = np.bincount(buckets, minlength=1 << self._bits)
        self._used = bucket_sizes > 0
        self._offsets = lengths_to_offsets(bucket_sizes).astype(np.int32)

    def look_up(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the position, first entry index and entry count of each q-gram that has entries."""
        buckets = self._buckets(symbols)
        positions = np.flatnonzero(self._used[buckets])
        buckets = buckets[positions]
        first_entries = self._offsets[buckets]
        return positions, first_entries, self._offsets[buckets + 1] - first_entries

    def _buckets(self, symbols: np.ndarray) -> np.ndarray:
        padded = np.append(
            symbols.astype(np.uint8, copy=False), np.zeros(MAX_Q, np.uint8)
        )
        grams = np.ndarray(len(symbols), "<u8", padded, strides=1) << np.uint64(
            64 - 8 * self._q
        )
        grams *= _HASH_MULTIPLIER
        grams >>= np.uint64(64 - self._bits)
        return grams.view(np.int64)
