"""Byte-pair encoding and decoding with a vocabulary in the Hugging Face ``tokenizers`` format.

Texts are pre-tokenized into words, and merges are applied once per distinct word in a batch using
the segment trees in ``merge_trees``. No shuffle is required.
"""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from boxtally.llm.batches import (
    to_list_array,
    batch_udf,
    code_points,
    get_lengths,
    lengths_to_offsets,
    concat_ranges,
)
from boxtally.llm.columns import column, as_valid_utf8, make_temp_column_names
from boxtally.llm.merge_trees import GAP, Merges
from boxtally.llm.pre_tokenizer import PreTokenizer, byte_characters
from boxtally.llm.tokenizer_input import PROBE_TEXT, split_at_safe_boundaries

IDS_PER_BATCH = 1 << 20
UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "fuse_unk",
    "byte_fallback",
    "ignore_merges",
)
UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def encode(
    docs: DataFrame, tokenizer_path: str | Path, text_col: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column that matches the ``tokenizers`` library's encoding of each text.

    No special tokens are added and nothing is truncated or padded, but special tokens already in
    the text are recognized. Null or empty text yields an empty array. Ties in merge rank go to the
    leftmost pair. Duplicate rows are each encoded. An existing ``token_ids`` column is overwritten
    and all others are preserved. Empty input produces empty output.
    """
    encode_udf = batch_udf(BpeTokenizer(tokenizer_path).encode, "array<int>")
    return docs.withColumn("token_ids", encode_udf(as_valid_utf8(text_col)))


def decode(
    df: DataFrame, tokenizer_path: str | Path, ids_col: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column with the text of each token ID array, including special tokens.

    Null and unknown IDs are skipped, a null array yields an empty string, and invalid UTF-8 is
    replaced with U+FFFD. If the tokenizer has no decoder, tokens are joined with spaces. An
    existing ``decoded`` column is overwritten and all others are preserved.
    """
    decode_udf = batch_udf(BpeTokenizer(tokenizer_path).decode, "string", IDS_PER_BATCH)
    return df.withColumn("decoded", decode_udf(column(ids_col)))


def round_trip(
    docs: DataFrame, tokenizer_path: str | Path, text_col: str = "text"
) -> DataFrame:
    """Apply ``encode`` and then ``decode`` in a single Python UDF."""
    round_trip_udf = batch_udf(
        BpeTokenizer(tokenizer_path).round_trip, "token_ids array<int>, decoded string"
    )
    (result_col,) = make_temp_column_names(docs, "result")
    fields = {name: F.col(result_col)[name] for name in ("token_ids", "decoded")}
    return (
        docs.withColumn(result_col, round_trip_udf(as_valid_utf8(text_col)))
        .withColumns(fields)
        .drop(result_col)
    )


class BpeTokenizer:
    """BPE tokenizer for Arrow batches. Rejects configurations it cannot reproduce exactly."""

    def __init__(self, path: str | Path) -> None:
        hf_tokenizer = Tokenizer.from_file(str(path))
        hf_tokenizer.no_truncation()
        hf_tokenizer.no_padding()
        config = json.loads(hf_tokenizer.to_str())
        _validate_tokenizer_config(config)
        model = config["model"]
        vocab = model["vocab"]
        added_vocab = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

        self._pre_tokenizer = PreTokenizer(hf_tokenizer, config)
        self._added_tokens = pa.array(list(added_vocab), pa.string())
        self._added_ids = np.array(list(added_vocab.values()), np.int32)
        unk_id = vocab.get(model["unk_token"], GAP)
        self._inner_symbols = _symbol_table(vocab, "", unk_id)
        self._final_symbols = _symbol_table(
            vocab, model["end_of_word_suffix"] or "", unk_id
        )
        self._merges = Merges(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in model["merges"]]
        )
        byte_level = config["decoder"] is not None
        self._spellings = _spellings(vocab | added_vocab, byte_level)
        self._separator = b"" if byte_level else b" "

        expected_ids = hf_tokenizer.encode(PROBE_TEXT, add_special_tokens=False).ids
        if self.encode(pa.array([PROBE_TEXT])).to_pylist() != [expected_ids]:
            raise ValueError(
                "Unsupported tokenizer: its tokens depend on text across spaces"
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token IDs. Texts must be non-null."""
        chunks, chunk_offsets = split_at_safe_boundaries(texts)
        chunks = chunks.dictionary_encode()
        pre_tokenized = self._pre_tokenizer.split(chunks.dictionary)
        words = pre_tokenized.values.dictionary_encode()
        word_offsets = pre_tokenized.offsets.to_numpy()
        ids, offsets = self._merges.apply(*self._symbols(words.dictionary))
        ids, offsets = _concat_part_ids(
            ids, offsets, words.indices.to_numpy(), word_offsets
        )
        return to_list_array(
            *_concat_part_ids(ids, offsets, chunks.indices.to_numpy(), chunk_offsets)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to text."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        out_of_range = (flat_ids < 0) | (flat_ids >= len(self._spellings))
        tokens = self._spellings.take(pa.array(flat_ids, mask=out_of_range))
        offsets = lengths_to_offsets(get_lengths(ids))
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        joined = pc.binary_join(
            to_list_array(tokens.drop_null(), offsets), self._separator
        )
        return pa.array(
            [raw.decode(errors="replace") for raw in joined.to_pylist()], pa.string()
        )

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's token IDs and the string they decode to."""
        ids = self.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, self.decode(ids)], ["token_ids", "decoded"]
        )

    def _symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return per-character symbol IDs and word offsets. An added token is a single symbol."""
        codepoints, offsets = code_points(words)
        last_indices = offsets[1:] - 1
        symbols = self._inner_symbols.take(codepoints, mode="clip")
        symbols[last_indices] = self._final_symbols.take(
            codepoints[last_indices], mode="clip"
        )
        added_token_indices = (
            pc.index_in(words, self._added_tokens).fill_null(-1).to_numpy()
        )
        is_added = added_token_indices >= 0
        symbols[np.repeat(is_added, np.diff(offsets))] = GAP
        symbols[last_indices[is_added]] = self._added_ids[added_token_indices[is_added]]
        is_valid = symbols != GAP
        return symbols[is_valid], lengths_to_offsets(is_valid)[offsets]


def _concat_part_ids(
    ids: np.ndarray,
    offsets: np.ndarray,
    part_indices: np.ndarray,
    part_offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the token IDs of each row's parts, returning flat IDs and row offsets."""
    lengths = np.diff(offsets)[part_indices]
    return (
        ids[concat_ranges(offsets[part_indices], lengths)],
        lengths_to_offsets(lengths)[part_offsets],
    )


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"]
    unsupported = [name for name in UNSUPPORTED_OPTIONS if model.get(name)]
    for token in config["added_tokens"]:
        unsupported += [
            f"{name} token" for name in UNSUPPORTED_TOKEN_OPTIONS if token[name]
        ]
    if model["type"] != "BPE":
        unsupported.append(f"{model['type']} model")
    if decoder and decoder["type"] != "ByteLevel":
        unsupported.append(f"{decoder['type']} decoder")
    if not config["pre_tokenizer"]:
        unsupported.append("no pre-tokeniser")
    if unsupported:
        raise ValueError(f"Unsupported tokenizer: {', '.join(unsupported)}")


def _symbol_table(vocab: dict[str, int], suffix: str, unk_id: int) -> np.ndarray:
    """Build a lookup table from code point to the ID of that character followed by ``suffix``.

    The last entry is the fallback for all higher code points.
    """
    id_by_codepoint = {
        ord(token[0]): token_id
        for token, token_id in vocab.items()
        if token and token[1:] == suffix
    }
    table = np.full(max(id_by_codepoint, default=0) + 2, unk_id, np.int32)
    table[list(id_by_codepoint)] = list(id_by_codepoint.values())
    return table


def _spellings(vocab: dict[str, int], byte_level: bool) -> pa.Array:
    """Build a lookup array from token ID to token bytes, with null for unused IDs."""
    char_to_byte = {
        chr(codepoint): byte for byte, codepoint in enumerate(byte_characters())
    }
    token_bytes: list[bytes | None] = [None] * (max(vocab.values()) + 1)
    for token, token_id in vocab.items():
        is_byte_encoded = byte_level and char_to_byte.keys() >= set(token)
        token_bytes[token_id] = (
            bytes(map(char_to_byte.get, token)) if is_byte_encoded else token.encode()
        )
    return pa.array(token_bytes, pa.binary())
