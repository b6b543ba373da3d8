"""Token counting without transferring the tokens back to Spark.

Texts are split at safe boundaries and the segments are packed into batches of equal byte size, so a
long text spans several batches and many short texts share one. The tokenizer library batch-encodes
the distinct segments of each batch, and only their token counts are kept.
"""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from boxtally.llm.batches import (
    batch_udf,
    slice_by_weight,
    get_lengths,
    lengths_to_offsets,
)
from boxtally.llm.columns import as_valid_utf8
from boxtally.llm.tokenizer_input import PROBE_TEXT, split_at_safe_boundaries

BATCH_BYTES = 8 << 20
# Limit the input per tokenizer call, since the output takes about 100x as much memory.
CALL_BYTES = 128 << 10


def count_tokens(
    docs: DataFrame,
    tokenizer: str | Path,
    text: str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` columns for each full text, without a shuffle.

    ``tokenizer`` is a ``.json`` file for the tokenizers library or a SentencePiece ``.model``. No
    BOS or EOS token is added, and there is no truncation or padding. Special tokens that appear in
    a text follow the library's default handling.

    Null and empty texts have zero bytes and zero tokens. Duplicate rows are each counted. Existing
    ``n_bytes`` and ``n_tokens`` columns are overwritten, and all other columns are preserved. Empty
    input produces empty output.
    """
    text_col = as_valid_utf8(text)
    n_tokens = token_count(text_col, tokenizer, batch_bytes)
    return docs.withColumns(
        {"n_bytes": F.octet_length(text_col).cast("long"), "n_tokens": n_tokens}
    )


def token_count(
    text: Column, tokenizer: str | Path, batch_bytes: int = BATCH_BYTES
) -> Column:
    """Return the token count of each value in ``text``, which must not contain nulls."""
    return batch_udf(make_token_counter(tokenizer, batch_bytes), "long", batch_bytes)(
        text
    )


def make_token_counter(
    tokenizer: str | Path, batch_bytes: int = BATCH_BYTES
) -> Callable[[pa.Array], pa.Array]:
    """Build a function that counts tokens per text. Texts are not split if tokens span spaces."""
    path = Path(tokenizer)
    counter_classes = {".json": _JsonTokenCounter, ".model": _SentencePieceTokenCounter}
    if path.suffix not in counter_classes:
        raise ValueError(f"Expected a .json or .model tokenizer, not {path.name}")
    counter = counter_classes[path.suffix](path, batch_bytes)
    probe = pa.array([PROBE_TEXT])
    can_split = counter.count_in_pieces(probe) == counter.count_whole(probe)
    return counter.count_in_pieces if can_split else counter.count_whole


class _TokenCounter:
    """Base token counter. Subclasses implement ``_lengths`` with their library's batch encoder."""

    def __init__(self, batch_bytes: int) -> None:
        self._batch_bytes = batch_bytes

    def count_whole(self, texts: pa.Array) -> pa.Array:
        counts = np.zeros(len(texts), np.int64)
        for batch_slice in slice_by_weight(get_lengths(texts), CALL_BYTES):
            counts[batch_slice] = self._lengths(
                texts[batch_slice].to_numpy(zero_copy_only=False).tolist()
            )
        return pa.array(counts)

    def count_in_pieces(self, texts: pa.Array) -> pa.Array:
        segments, offsets = self._pieces(texts)
        counts = np.zeros(len(segments), np.int64)
        for batch_slice in slice_by_weight(get_lengths(segments), self._batch_bytes):
            encoded = segments[batch_slice].dictionary_encode()
            counts[batch_slice] = self.count_whole(encoded.dictionary).take(
                encoded.indices
            )
        return pa.array(np.diff(lengths_to_offsets(counts)[offsets]))

    def _pieces(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        return split_at_safe_boundaries(texts)

    def _lengths(self, texts: list[str]) -> list[int]:
        raise NotImplementedError


class _JsonTokenCounter(_TokenCounter):
    def __init__(self, path: Path, batch_bytes: int) -> None:
        super().__init__(batch_bytes)
        self._tokenizer = Tokenizer.from_file(str(path))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def _lengths(self, texts: list[str]) -> list[int]:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return list(
            map(len, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )


class _SentencePieceTokenCounter(_TokenCounter):
    def __init__(self, path: Path, batch_bytes: int) -> None:
        super().__init__(batch_bytes)
        self._model = SentencePieceProcessor(model_proto=path.read_bytes())

    def _pieces(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts, stripping the leading space from all but the first segment of each.

        SentencePiece prepends its own space to every input.
        """
        segments, offsets = split_at_safe_boundaries(texts)
        is_first_segment = np.isin(np.arange(len(segments)), offsets)
        return (
            pc.if_else(
                is_first_segment, segments, pc.utf8_slice_codeunits(segments, 1)
            ),
            offsets,
        )

    def _lengths(self, texts: list[str]) -> list[int]:
        return list(map(len, self._model.encode(texts, num_threads=1)))
