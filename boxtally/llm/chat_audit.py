"""Audit formatted chat windows to verify that no turn was lost, altered or trained on twice."""

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from boxtally.llm.batches import split_batches_by_size
from boxtally.llm.chat_template import parse, unescape

ROWS_PER_BATCH = 10_000

_READ_COLUMNS = [
    "conv_id",
    "first_turn",
    "n_repeated",
    "text",
    "loss_spans",
    "n_windows",
]
_DIGEST_FIELDS = {
    "n_turns": pa.int64(),
    "turns_sha256": pa.string(),
    "loss_chars": pa.int64(),
    "loss_sha256": pa.string(),
    "formatted_chars": pa.int64(),
    "n_windows": pa.int64(),
}


def digest_chats(windows: DataFrame) -> DataFrame:
    """Compute a digest per conversation from the text and loss masks output by ``format_chats``.

    ``turns_sha256`` hashes the role and text of each new turn, each followed by a line feed.
    ``loss_chars`` and ``loss_sha256`` cover all text within the loss masks, after unescaping.

    If a conversation's windows are contiguous within a batch, it is digested map-side and only the
    digest is shuffled. Partial digests cannot be merged, so the windows of any other conversation
    are streamed through a single task in order, one batch at a time.
    """
    windows = windows.select(_READ_COLUMNS)
    field_types = {field.name: field.type for field in to_arrow_schema(windows.schema)}
    partial_schema = pa.schema(field_types | {"digest": pa.struct(_DIGEST_FIELDS)})
    output_schema = pa.schema({"conv_id": field_types["conv_id"]} | _DIGEST_FIELDS)

    def digest_map_side(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text"):
            yield pa.RecordBatch.from_pylist(
                list(_digest_complete_chats(batch.to_pylist())), partial_schema
            )

    def digest_reduce_side(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in split_batches_by_size(batches, "text")
            for row in batch.to_pylist()
        )
        chats = groupby(rows, itemgetter("conv_id"))
        digests = (
            {"conv_id": conv_id} | _finalise_digest(chat_rows)
            for conv_id, chat_rows in chats
        )
        for digest_batch in batched(digests, ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(digest_batch), output_schema)

    return (
        windows.mapInArrow(digest_map_side, from_arrow_schema(partial_schema))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
        .mapInArrow(digest_reduce_side, from_arrow_schema(output_schema))
    )


def _digest_complete_chats(windows: list[dict]) -> Iterator[dict]:
    """Collapse each complete, contiguous conversation to a ``digest`` row; pass other rows through."""
    for (conv_id, n_windows), group in groupby(
        windows, itemgetter("conv_id", "n_windows")
    ):
        chat_windows = sorted(group, key=itemgetter("first_turn"))
        if len(chat_windows) == n_windows:
            yield {"conv_id": conv_id, "digest": _compute_digest(chat_windows)}
        else:
            yield from chat_windows


def _finalise_digest(rows: Iterator[dict]) -> dict:
    """Return a conversation's precomputed digest, or compute it from its windows."""
    first_row = next(rows)
    return first_row["digest"] or _compute_digest(chain([first_row], rows))


def _compute_digest(windows: Iterable[dict]) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    counts = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars", "n_windows"], 0)
    for window in windows:
        for role, text in parse(window["text"])[window["n_repeated"] :]:
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        for span in window["loss_spans"]:
            target = unescape(window["text"][span["start"] : span["end"]])
            loss_hash.update(target.encode())
            counts["loss_chars"] += len(target)
        counts["formatted_chars"] += len(window["text"])
        counts["n_windows"] += 1
    return counts | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
