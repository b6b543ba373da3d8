"""Term extraction for batches of texts. Terms are lowercased words and their prefix stems."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from boxtally.llm.batches import (
    to_list_array,
    get_lengths,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)
from boxtally.llm.words import Words

STEM_LENGTHS = (4, 5, 6, 7)

_PUNCTUATION = r"[^\pL\pM\pN]+"


@dataclass(frozen=True)
class Sparse:
    """A sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def from_lists(cls, columns: pa.ChunkedArray, values: pa.ChunkedArray) -> "Sparse":
        """Build a matrix from per-row column indices and values. The inverse of ``to_lists``."""
        flattened = (pc.list_flatten(lists).to_numpy() for lists in (columns, values))
        return cls(
            len(columns),
            offsets_to_row_indices(lengths_to_offsets(get_lengths(columns))),
            *flattened
        )

    def to_lists(self) -> list[pa.ListArray]:
        """Return the column indices and values of each row's nonzero entries."""
        coords, inverse = np.unique(self.rows << 32 | self.columns, return_inverse=True)
        sums = np.bincount(inverse, self.values, len(coords)).astype(float)
        coords, sums = coords[sums != 0], sums[sums != 0]
        offsets = np.searchsorted(coords >> 32, np.arange(self.n_rows + 1))
        return [
            to_list_array(coords.astype(np.int32), offsets),
            to_list_array(sums, offsets),
        ]

    def dot(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * vector[self.columns], self.n_rows
        ).astype(float)

    def transposed_dot(self, vector: np.ndarray, n_columns: int) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * vector[self.rows], n_columns
        ).astype(float)


@dataclass(frozen=True)
class Terms:
    """Occurrences of ``lexicon`` terms in a batch of texts.

    ``counts`` is a document-term matrix with one entry per occurrence. ``places`` holds each
    entry's word position within its text, and ``n_words`` holds each text's word count.
    """

    lexicon: pa.Array
    counts: Sparse
    places: np.ndarray
    n_words: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lexicon: pa.Array | None = None) -> "Terms":
        """Find the terms in ``lexicon``, or all terms if it is None. Stems end with a hyphen."""
        words = Words.of(texts)
        terms, vocab_indices = _extract_terms(words.vocabulary)
        lexicon = terms.unique() if lexicon is None else lexicon
        columns = pc.index_in(terms, lexicon).fill_null(-1).to_numpy()
        vocab_indices = vocab_indices[columns >= 0]
        columns = columns[columns >= 0]
        terms_per_word = np.bincount(vocab_indices, minlength=len(words.vocabulary))
        matched_positions = np.flatnonzero(terms_per_word[words.codes])
        codes = words.codes[matched_positions]
        columns = columns[vocab_indices.argsort(kind="stable")]
        term_ids = columns[
            concat_ranges(
                lengths_to_offsets(terms_per_word)[codes], terms_per_word[codes]
            )
        ]
        term_positions = np.repeat(matched_positions, terms_per_word[codes])
        rows = offsets_to_row_indices(np.searchsorted(term_positions, words.offsets))
        counts = Sparse(len(texts), rows, term_ids, np.ones(len(term_ids)))
        return cls(
            lexicon,
            counts,
            term_positions - words.offsets[rows],
            np.diff(words.offsets),
        )


def _extract_terms(vocabulary: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all terms of the given words, and the vocabulary index of each term's source word."""
    split = pc.split_pattern_regex(pc.utf8_lower(vocabulary), _PUNCTUATION)
    tokens = split.values.cast(pa.string())
    parent_indices = offsets_to_row_indices(split.offsets.to_numpy())
    n_chars = pc.utf8_length(tokens).to_numpy()
    terms = [tokens.filter(n_chars > 0)]
    vocab_indices = [parent_indices[n_chars > 0]]
    for stem_length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(
            tokens.filter(n_chars > stem_length), 0, stem_length
        )
        terms.append(pc.binary_join_element_wise(stems, "-", ""))
        vocab_indices.append(parent_indices[n_chars > stem_length])
    return pa.concat_arrays(terms), np.concatenate(vocab_indices)
