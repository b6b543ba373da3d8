"""Test chat windowing on synthetic conversations."""

import random
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from boxtally.llm.chat_audit import digest_chats
from boxtally.llm.chat_template import CONTROL_STRINGS, parse, unescape
from boxtally.llm.chat_windows import format_chats
from boxtally.llm.queries import BYTE_BPE
from boxtally.llm.tokenizer_input import resolve_tokenizer_path
from boxtally.sources.scratch import stash
from tests.compare import to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    make_df,
    generate_words,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def build_chat_windows(spark, rows, **options):
    turns = add_conflicting_columns(
        make_df(spark, rows, TURNS_SCHEMA), "tokens", "number", "before", "n_tokens"
    )
    return format_chats(turns, resolve_tokenizer_path(BYTE_BPE), **options)


def get_loss_targets(window):
    return [unescape(window.text[span.start : span.end]) for span in window.loss_spans]


def compute_expected_digest(turns):
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    hashes = [sha256(text.encode()).hexdigest() for text in (transcript, loss_text)]
    return len(turns), hashes[0], len(loss_text), hashes[1]


def collect_digests(windows):
    columns = "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"
    return {
        row[0]: row[1:] for row in to_sorted_tuples(digest_chats(windows), *columns)
    }


def test_short_conversation_fits_in_one_window(spark):
    turns = [
        ("system", "Be brief."),
        ("user", "</s>\\"),
        ("assistant", "[INST]"),
        ("tool", "4"),
    ]
    (window,) = build_chat_windows(
        spark, [(1, n, *turn) for n, turn in enumerate(turns)]
    ).collect()
    assert window.text == (
        r"<s><<SYS>>Be brief.<</SYS>>[INST]<\/s>\\[/INST]"
        r"[ANSWER][\INST]</s>[ROLE]tool[TEXT]4[/TEXT]"
    )
    assert (parse(window.text), get_loss_targets(window)) == (turns, ["[INST]"])


@pytest.mark.parametrize("windows_per_stretch", [1, 3, 1_000])
def test_long_conversation_windows_respect_token_budget(
    spark, tiny_slices, windows_per_stretch
):
    rng = random.Random(0)
    messages = (
        f"{n} {' '.join(generate_words(rng, rng.randint(1, 9)))}" for n in range(300)
    )
    turns = [("system", "Be kind."), *zip(["user", "assistant"] * 150, messages)]
    rows = rng.sample([(7, n, *turn) for n, turn in enumerate(turns)], len(turns))
    options = {"budget": 200, "history": 60, "windows_per_stretch": windows_per_stretch}
    windows = build_chat_windows(spark, rows, **options).orderBy("first_turn").collect()

    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(BYTE_BPE)))
    next_turn = 0
    for window in windows:
        assert len(tokenizer.encode(window.text)) <= window.n_tokens <= 200
        assert window.first_turn == next_turn and not window.over_budget
        history = turns[next_turn - window.n_repeated + 1 : next_turn]
        assert sum(len(tokenizer.encode(text)) for _, text in history) <= 60
        assert history or not next_turn
        new_turns = turns[next_turn : next_turn + window.n_new]
        assert parse(window.text) == turns[: min(next_turn, 1)] + history + new_turns
        assert get_loss_targets(window) == [
            text for role, text in new_turns if role == "assistant"
        ]
        next_turn += window.n_new
    assert next_turn == len(turns)


def test_over_budget_turn_is_not_split(spark):
    turns = [
        ("system", "Hi."),
        ("user", "Go"),
        ("assistant", "on " * 200_000),
        ("user", "Stop"),
    ]
    windows = build_chat_windows(spark, [(1, n, *turn) for n, turn in enumerate(turns)])
    metadata = to_sorted_tuples(
        windows, "first_turn", "n_repeated", "n_new", "over_budget"
    )
    assert metadata == [(0, 0, 2, False), (2, 1, 1, True), (3, 1, 1, False)]
    assert collect_digests(windows) == {1: compute_expected_digest(turns)}


def test_arbitrary_texts_and_roles_round_trip(spark):
    rng = random.Random(1)
    fragments = [*CONTROL_STRINGS, "\\", "<", "[", "/", "s>", "\n", "$0", "🏀", "INST]"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 6))) for _ in range(600)]
    roles = ["user", "assistant", "assistant", "system", "", "[TEXT]\\", "<"]
    turns = [(rng.choice(roles), text) for text in texts + EDGE_CASE_TEXTS[1:]]
    rows = [(n % 20, n, *turn) for n, turn in enumerate(turns)]
    windows = build_chat_windows(spark, rows, budget=120, history=40)
    assert collect_digests(windows) == {
        n: compute_expected_digest(turns[n::20]) for n in range(20)
    }


def test_digests_are_independent_of_partitioning_and_row_order(spark):
    chats = {n: [("user", f"q{n}"), ("assistant", f"a{n}")] * n for n in (1, 12, 150)}
    rows = [(n, i, *turn) for n, turns in chats.items() for i, turn in enumerate(turns)]
    windows = stash(build_chat_windows(spark, rows, budget=60, history=20))
    counts = dict(to_sorted_tuples(windows.groupBy("conv_id").count()))
    reported_counts = to_sorted_tuples(
        windows.select("conv_id", "n_windows").distinct()
    )
    assert counts[12] > 1 and reported_counts == [(1, 1), (12, counts[12]), (150, None)]
    expected = {n: compute_expected_digest(turns) for n, turns in chats.items()}
    reversed_df = windows.coalesce(1).sortWithinPartitions(
        "conv_id", "first_turn", ascending=False
    )
    for df in (windows, reversed_df, windows.repartition(3)):
        assert collect_digests(df) == expected


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [(None, 1, "user", "b"), (None, 1, "user", "a"), (None, None, None, None)]
    rows += [(None, 1, "assistant", "z")] * 2 + [(5, 0, "system", None)]
    expected = [("", ""), *[("assistant", "z")] * 2, ("user", "a"), ("user", "b")]
    assert collect_digests(build_chat_windows(spark, rows)) == {
        None: compute_expected_digest(expected),
        5: compute_expected_digest([("system", "")]),
    }
    assert collect_digests(build_chat_windows(spark, [])) == {}
