"""Pre-tokenisation: split pieces of text into the words that BPE merges are applied to.

The normaliser and pre-tokeniser of the tokenizers library, including their Unicode tables, define
the words, but calling them costs more than the merges. For standard tokeniser configurations, a
fast path applies the configured regex directly to pieces of visible Latin-1 characters, which
behave the same in all Unicode versions.
"""

import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from boxtally.llm.batches import to_list_array, lengths_to_offsets, utf8_bytes

# The default split pattern of the byte-level pre-tokeniser.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PLAIN_PIECE = "^ ?[!-~¡-ÿ]+$"
_LOWERCASE = {"type": "Lowercase"}
_PLAIN_SAFE_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]


def byte_characters() -> np.ndarray:
    """Map each byte to a code point: itself if visible, else the next unused one from U+0100."""
    code_points = np.arange(0x100, dtype="<u2")
    is_invisible = (
        (code_points <= 0x20)
        | ((code_points >= 0x7F) & (code_points <= 0xA0))
        | (code_points == 0xAD)
    )
    code_points[is_invisible] = 0x100 + np.arange(is_invisible.sum())
    return code_points


class PreTokenizer:
    """Splits text into words in the vocabulary's encoding. Each added token is a separate word."""

    def __init__(self, tokenizer: Tokenizer, description: dict) -> None:
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        added_tokens = sorted(
            (t["content"] for t in description["added_tokens"]), key=len, reverse=True
        )
        self._added = (
            re.compile(f"({'|'.join(map(re.escape, added_tokens))})")
            if added_tokens
            else None
        )
        normalizers = _get_steps(description["normalizer"], "normalizers")
        self._lowers = _LOWERCASE in normalizers
        supports_fast_path = all(
            step in (_LOWERCASE, *_PLAIN_SAFE_NORMALISERS) for step in normalizers
        )
        pattern = _get_word_pattern(
            _get_steps(description["pre_tokenizer"], "pretokenizers")
        )
        self._pattern = (
            regex.compile(pattern) if supports_fast_path and pattern else None
        )

    def split(self, pieces: pa.Array) -> pa.ListArray:
        """Split each piece into a list of words."""
        if self._pattern is None:
            return _to_string_lists(list(map(self._split_any, pieces.to_pylist())))
        is_plain = pc.match_substring_regex(pieces, _PLAIN_PIECE)
        if self._added:
            is_plain = pc.and_not(
                is_plain, pc.match_substring_regex(pieces, self._added.pattern)
            )
        fallback_words = list(
            map(self._split_any, pieces.filter(pc.invert(is_plain)).to_pylist())
        )
        words = pa.concat_arrays(
            [
                _to_string_lists(fallback_words),
                self._split_plain(pieces.filter(is_plain)),
            ]
        )
        return words.take(pc.rank(is_plain).to_numpy() - 1)

    def _split_plain(self, pieces: pa.Array) -> pa.ListArray:
        normalised = pc.utf8_lower(pieces) if self._lowers else pieces
        words = _to_string_lists(
            list(map(self._pattern.findall, normalised.to_numpy(zero_copy_only=False)))
        )
        data, offsets = utf8_bytes(words.values)
        code_points = byte_characters()[data]
        encoded_words = pa.StringArray.from_buffers(
            len(offsets) - 1,
            pa.py_buffer(
                lengths_to_offsets(1 + (code_points >= 0x80))[offsets].astype(np.int32)
            ),
            pa.py_buffer(code_points.tobytes().decode("utf-16-le").encode()),
        )
        return pa.ListArray.from_arrays(words.offsets, encoded_words)

    def _split_any(self, piece: str) -> list[str]:
        words = []
        for i, part in enumerate(self._added.split(piece) if self._added else [piece]):
            if i % 2:
                words.append(part)
            else:
                normalised = (
                    part
                    if self._normalizer is None
                    else self._normalizer.normalize_str(part)
                )
                words += [
                    word
                    for word, _ in self._splitter.pre_tokenize_str(normalised)
                    if word
                ]
        return words


def _get_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []


def _get_word_pattern(steps: list[dict]) -> str | None:
    """Return the word regex if the steps only extract and byte-encode its matches, else None."""
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern if regex.compile(pattern).groups == 0 else None
    return None


def _to_string_lists(words: list[list[str]]) -> pa.ListArray:
    offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64, len(words)))
    return to_list_array(
        pa.array(list(chain.from_iterable(words)), pa.string()), offsets
    )
