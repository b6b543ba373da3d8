"""Word tokenization and n-gram hashing for batches of text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from boxtally.llm.batches import get_lengths, lengths_to_offsets

# Fibonacci hashing constant: the odd integer nearest to 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Tokens encoded as ``codes`` into a shared ``vocabulary``, so each word is processed once."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize non-null texts on ASCII whitespace (space, and tab through carriage return)."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.values.dictionary_encode()
        is_word = get_lengths(tokens.values) > 0
        offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy()[is_word], offsets)


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each text that is stable across processes."""
    raw_bytes = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, raw_bytes), np.uint64, len(raw_bytes)
    )


def extend(hashes: np.ndarray, next_word_hashes: np.ndarray | np.uint64) -> np.ndarray:
    """Return the n-gram hashes after appending one word to each n-gram."""
    mixed = hashes * HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed + next_word_hashes
