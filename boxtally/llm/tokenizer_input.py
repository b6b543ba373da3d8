"""Helpers to locate tokenizer files and split texts without changing their tokenization."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa

from boxtally.llm.batches import utf8_bytes

# Detects tokenizers whose tokens span spaces: they encode this text differently once it is split.
PROBE_TEXT = (
    "It's one of the  best , in the U.S. (1 000 €) .\n\n  New York isn't ; é è  \t x "
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def split_at_safe_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of segments with per-text offsets. Empty texts yield none.

    A safe boundary lies between a visible character and a space that is not the text's last
    character. Tokenizers that split on whitespace start a new word there, whether they drop the
    space or attach it to the next token. Runs of whitespace are never split.
    """
    data, offsets = utf8_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == 0x20) & (data[:-1] > 0x20)
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three starting with E1 to E3.
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    is_boundary[offsets[1:] - 1] = False
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary)
    segments = pa.LargeStringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
    )
    return segments, np.searchsorted(starts, offsets)
