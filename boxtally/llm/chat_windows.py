"""Format conversations as training windows that fit within a token budget.

Binary searches over prefix sums of the turns' token counts determine how much history and how many
new turns fit in each window. Conversations longer than a few dozen windows are first split into
chunks (the ``stretch`` column) using the same prefix sums, computed in slices, so that no single
task has to collect a long conversation.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from boxtally.distributed.groups import broadcast_if_small, look_up
from boxtally.distributed.ordered import OrderedGroups
from boxtally.functions.expression import aliased_columns
from boxtally.llm.batches import slice_by_weight
from boxtally.llm.chat_template import ASSISTANT, BEGIN, MARKS, SYSTEM, render_turn
from boxtally.llm.columns import column, as_valid_utf8
from boxtally.llm.token_counts import token_count, make_token_counter
from boxtally.sources.scratch import stash

BUDGET = 2_048
HISTORY = 512
WINDOWS_PER_CHUNK = 32
TOKENS_PER_BATCH = 1 << 20

_WINDOW_FIELDS = {
    "first_turn": pa.int64(),
    "n_repeated": pa.int64(),
    "n_new": pa.int64(),
    "n_tokens": pa.int64(),
    "over_budget": pa.bool_(),
    "text": pa.string(),
    "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    "n_windows": pa.int64(),
}


def format_chats(
    turns: DataFrame,
    tokenizer: str | Path,
    budget: int = BUDGET,
    history: int = HISTORY,
    windows_per_stretch: int = WINDOWS_PER_CHUNK,
) -> DataFrame:
    """Pack rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per training window.

    A window's ``text`` follows ``chat_template``. It starts with ``n_repeated`` context turns: the
    system turn, if the conversation opens with one, and as many recent turns as fit in ``history``
    tokens. These are followed by ``n_new`` turns starting at the zero-based index ``first_turn``,
    as many as keep ``n_tokens`` within ``budget``. Every turn is new in exactly one window.
    ``loss_spans`` holds the character ranges of the new assistant texts, so repeated answers are
    never trained on twice. ``n_windows`` is the conversation's window count, or null if the
    conversation was packed in chunks.

    Tokens are counted per turn, including delimiters. Turns are never truncated: one that does not
    fit gets its own window, with only the system turn as context, flagged as ``over_budget``.

    A null text or role is treated as empty. Rows with a null ``conv_id`` form one conversation.
    Turns are ordered by ``turn`` (nulls first), then role and text; duplicate rows become duplicate
    turns. Other columns are ignored. Empty input produces empty output.
    """
    if not (0 <= history < budget and windows_per_stretch > 0):
        raise ValueError("Expected 0 <= history < budget and windows_per_stretch > 0")
    clean_turns = turns.select(
        column("conv_id").alias("conv_id"),
        column("turn").alias("turn"),
        as_valid_utf8("role").alias("role"),
        as_valid_utf8("text").alias("text"),
    )
    sorted_turns = F.expr(
        "sort_array(collect_list(struct(number, turn, role, text, tokens, is_new)))"
    )
    chunks = (
        _split_into_chunks(
            clean_turns, tokenizer, budget * windows_per_stretch, history
        )
        .groupBy("conv_id", "stretch")
        .agg(
            F.transform(sorted_turns, _with_rendered_text).alias("turns"),
            F.sum("tokens").alias("weight"),
        )
    )
    id_type = to_arrow_type(clean_turns.schema["conv_id"].dataType)
    schema = pa.schema({"conv_id": id_type} | _WINDOW_FIELDS)
    packer = _WindowPacker(budget, history, _count_text_tokens(BEGIN, tokenizer))

    def pack_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in slice_by_weight(
                batch["weight"].to_numpy(), TOKENS_PER_BATCH
            ):
                windows = [
                    w
                    for chunk in batch[batch_slice].to_pylist()
                    for w in packer.pack(chunk)
                ]
                yield pa.RecordBatch.from_pylist(windows, schema)

    return chunks.mapInArrow(pack_windows, from_arrow_schema(schema))


def _count_text_tokens(text: str, tokenizer: str | Path) -> int:
    return make_token_counter(tokenizer)(pa.array([text]))[0].as_py()


def _with_rendered_text(turn: Column) -> Column:
    return turn.withField("text", render_turn(turn["role"], turn["text"]))


def _split_into_chunks(
    turns: DataFrame, tokenizer: str | Path, chunk_size: int, history: int
) -> DataFrame:
    """Assign each turn to the chunk where it ``is_new``, and copy it to chunks that may repeat it.

    A chunk spans ``chunk_size`` tokens and is identified by ``stretch``. A conversation of at most
    ``chunk_size`` bytes is left as a single chunk. Only longer conversations are materialised and
    have a ``number`` assigned to their turns.
    """
    rendered = render_turn(F.col("role"), F.col("text"))
    tokens = token_count(rendered, tokenizer).alias("tokens")
    chat_sizes = turns.groupBy("conv_id").agg(
        F.sum(F.octet_length(rendered)).alias("total")
    )
    long_chat_ids = stash(chat_sizes.where(f"total > {chunk_size:d}").select("conv_id"))
    n_long_chats = long_chat_ids.count()
    long_chat_ids = broadcast_if_small(long_chat_ids, n_long_chats)
    short_chat_turns = look_up(turns, long_chat_ids, ["conv_id"], "left_anti").select(
        "*",
        tokens,
        *aliased_columns(number="bigint(NULL)", stretch="0L", is_new="true"),
    )
    if not n_long_chats:
        return short_chat_turns
    long_chat_turns = look_up(turns, long_chat_ids, ["conv_id"], "left_semi")
    numbered = _with_turn_offsets(stash(long_chat_turns.select("*", tokens)))
    chunk_index = f"before DIV {chunk_size:d}"
    with_history = numbered.withColumn(
        "stretch",
        F.expr(
            f"explode(sequence({chunk_index}, (before + {history:d}) DIV {chunk_size:d}))"
        ),
    ).withColumn("is_new", F.expr(f"stretch = {chunk_index}"))
    is_system = f"number = 0 AND role = '{SYSTEM}'"
    later_chunks = numbered.select(
        "conv_id", *aliased_columns(stretch=chunk_index, is_new="false")
    ).where("stretch > 0")
    system_turns = look_up(
        later_chunks.distinct(), numbered.where(is_system), ["conv_id"], "inner"
    )
    chunked_turns = with_history.where(f"is_new OR NOT ({is_system})").unionByName(
        system_turns
    )
    return short_chat_turns.unionByName(chunked_turns.select(short_chat_turns.columns))


def _with_turn_offsets(turns: DataFrame) -> DataFrame:
    """Add each turn's zero-based index (``number``) and token offset (``before``)."""
    # Slice conversations on a short text prefix; within a slice, the full text breaks ties.
    keyed = turns.withColumn("key", F.substring("text", 1, 16))
    sliced = OrderedGroups.of(keyed, ["conv_id"], ["turn", "role", "key"])
    ordered = replace(sliced, order=["turn", "role", "text"])
    running_totals = ordered.running_sums(place="1", through="tokens").rows()
    offset_cols = aliased_columns(number="place - 1", before="through - tokens")
    return stash(running_totals.select(*turns.columns, *offset_cols))


@dataclass(frozen=True)
class _WindowPacker:
    budget: int
    history: int
    begin_tokens: int

    def pack(self, chunk: dict) -> list[dict]:
        """Pack the turns of one chunk into windows."""
        windows = list(self._windows(chunk["turns"]))
        is_unchunked = chunk["turns"][0]["number"] is None
        common_fields = {
            "conv_id": chunk["conv_id"],
            "n_windows": len(windows) if is_unchunked else None,
        }
        return [window | common_fields for window in windows]

    def _windows(self, turns: list[dict]) -> Iterator[dict]:
        prefix_sums = list(accumulate((turn["tokens"] for turn in turns), initial=0))
        n_system = int(turns[0]["role"] == SYSTEM and not turns[0]["number"])
        start = sum(not turn["is_new"] for turn in turns)
        while start < len(turns):
            system_turns = turns[: min(start, n_system)]
            remaining_budget = (
                self.budget
                - self.begin_tokens
                - sum(turn["tokens"] for turn in system_turns)
            )
            history_budget = max(
                0, min(self.history, remaining_budget - turns[start]["tokens"])
            )
            history_start = min(
                start,
                max(
                    n_system,
                    bisect_left(prefix_sums, prefix_sums[start] - history_budget),
                ),
            )
            stop = max(
                start + 1,
                bisect_right(prefix_sums, prefix_sums[history_start] + remaining_budget)
                - 1,
            )
            window = self._window(
                system_turns + turns[history_start:start], turns[start:stop]
            )
            yield {"first_turn": turns[start]["number"] or start} | window
            start = stop

    def _window(self, context_turns: list[dict], new_turns: list[dict]) -> dict:
        parts = [BEGIN, *(turn["text"] for turn in context_turns + new_turns)]
        offsets = list(accumulate(map(len, parts)))[len(context_turns) :]
        open_tag_len, close_tag_len = map(len, MARKS[ASSISTANT])
        n_tokens = self.begin_tokens + sum(
            turn["tokens"] for turn in context_turns + new_turns
        )
        return {
            "n_repeated": len(context_turns),
            "n_new": len(new_turns),
            "n_tokens": n_tokens,
            "over_budget": n_tokens > self.budget,
            "text": "".join(parts),
            "loss_spans": [
                {"start": start + open_tag_len, "end": end - close_tag_len}
                for turn, start, end in zip(new_turns, offsets, offsets[1:])
                if turn["role"] == ASSISTANT
            ],
        }
