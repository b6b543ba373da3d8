"""Multi-pattern glob matching with a bit-parallel Shift-And automaton.

Each pattern has one start state bit and one bit for each byte it must consume. The bits of all
patterns are packed contiguously into 64-bit words. For each input byte, an active bit advances one
position if the next state accepts that byte, and stays set if its state has a wildcard self-loop:

    state = (state << 1) & advances[byte]  |  state & stays[byte]

The cost per byte depends only on the total pattern length. There is no backtracking.
"""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from boxtally.llm.batches import utf8_bytes

WORDS_PER_BATCH = 1 << 18

_BYTES = np.arange(256)
_NOTHING, _ANYTHING = _BYTES < 0, _BYTES >= 0
_IN_SEGMENT = _BYTES != ord("/")
_CONTINUATION = _BYTES >> 6 == 0b10
_ONE, _TOP = np.uint64(1), np.uint64(63)


def escape(literal: str) -> str:
    """Escape glob metacharacters so the pattern matches exactly ``literal``."""
    return re.sub(r"[*?\\]", r"\\\g<0>", literal)


class GlobAutomaton:
    """An automaton that matches glob patterns against entire strings.

    ``**`` matches any sequence of characters, ``*`` any sequence without a slash, and ``?`` one
    character other than a slash. A backslash escapes the next character.
    """

    def __init__(self, patterns: Sequence[str]) -> None:
        nfas = [_compile_states(pattern) for pattern in patterns]
        states = [state for nfa in nfas for state in nfa]
        self._pattern_of_bit = np.repeat(
            np.arange(len(nfas)), [len(nfa) for nfa in nfas]
        )
        self.words = len(states) // 64 + 1
        entry_masks = np.array([entry for entry, _ in states], bool).reshape(-1, 256)
        loop_masks = np.array([loop for _, loop in states], bool).reshape(-1, 256)
        is_last = np.diff(self._pattern_of_bit, append=-1) != 0
        self._advances, self._stays = self._pack(entry_masks.T), self._pack(
            loop_masks.T
        )
        self._start = self._pack(np.diff(self._pattern_of_bit, prepend=-1) != 0)
        self._accepting = self._pack(is_last)
        self._undecided = ~self._pack(is_last & loop_masks.all(axis=1))

    def first_match(self, texts: pa.Array) -> pa.Array:
        """Return the index of the first matching pattern for each text, or null if none match."""
        data, offsets = utf8_bytes(texts)
        pattern_indices = np.full(len(texts), -1, np.int32)
        batch_size = max(1, WORDS_PER_BATCH // self.words)
        for start in range(0, len(texts), batch_size):
            accepted = (
                self._run(data, offsets[start : start + batch_size + 1])
                & self._accepting
            )
            rows = np.flatnonzero(accepted.any(axis=1))
            word_indices = (accepted[rows] != 0).argmax(axis=1)
            bits = accepted[rows, word_indices]
            trailing_zeros = np.bitwise_count(~bits & (bits - _ONE))
            pattern_indices[start + rows] = self._pattern_of_bit[
                word_indices * 64 + trailing_zeros
            ]
        return pa.array(pattern_indices, mask=pattern_indices < 0)

    def _run(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each text's final state, stopping early once no further byte can change it."""
        final_states = np.tile(self._start, (len(offsets) - 1, 1))
        rows = np.flatnonzero(np.diff(offsets))
        state, cursor, end = final_states[rows], offsets[rows], offsets[rows + 1]
        while len(rows):
            byte = data[cursor]
            shifted = state << _ONE
            shifted[:, 1:] |= state[:, :-1] >> _TOP
            state = shifted & self._advances[byte] | state & self._stays[byte]
            cursor += 1
            is_active = (cursor < end) & (state & self._undecided).any(axis=1)
            if not is_active.all():
                final_states[rows[~is_active]] = state[~is_active]
                rows, state, cursor, end = (
                    arr[is_active] for arr in (rows, state, cursor, end)
                )
        return final_states

    def _pack(self, bits: np.ndarray) -> np.ndarray:
        padded = np.zeros((*bits.shape[:-1], self.words * 64), bool)
        padded[..., : bits.shape[-1]] = bits
        return np.packbits(padded, axis=-1, bitorder="little").view("<u8")


def _compile_states(pattern: str) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the byte masks for each state's incoming transition and self-loop."""
    states = [(_NOTHING, _NOTHING)]
    for token in re.findall(r"\\.|\*+|.", pattern, re.DOTALL):
        if token[0] == "*":
            entry, loop = states[-1]
            states[-1] = (entry, loop | (_IN_SEGMENT if token == "*" else _ANYTHING))
        elif token == "?":
            states.append((_IN_SEGMENT & ~_CONTINUATION, _CONTINUATION))
        else:
            states += [(_BYTES == byte, _NOTHING) for byte in token[-1].encode()]
    return states
