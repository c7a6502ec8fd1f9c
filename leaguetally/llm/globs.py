"""Match many glob patterns at once with a bit-parallel automaton (Shift-And; Baeza-Yates and Gonnet, 1992).

Each pattern has a start state plus one state per character it consumes, and the states of all patterns
are packed into a bit vector of 64-bit words. Each input character shifts the vector by one bit and
masks it, and wildcards are states with a self-loop. There is no backtracking, so matching takes linear time.

``**`` matches any sequence of characters, ``*`` any sequence without a slash, and ``?`` any single character
except a slash. A backslash escapes the next character. A pattern must match the whole text.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

STATE_WORDS_PER_BATCH = 1 << 17

_GLOB_TOKEN = re.compile(r"\\.|\*\*|.", re.DOTALL)


class GlobAutomaton(NamedTuple):
    """State bitmasks. ``enter`` and ``stay`` have one row per alphabet character and a final row for all others."""

    alphabet: np.ndarray
    enter: np.ndarray
    stay: np.ndarray
    start: np.ndarray
    accept: np.ndarray
    last_states: np.ndarray


def escape(text: str) -> str:
    """Escape glob metacharacters so that the pattern matches ``text`` literally."""
    return re.sub(r"[*?\\]", r"\\\g<0>", text)


def compile_globs(patterns: Sequence[str]) -> GlobAutomaton:
    """Compile patterns into a single automaton, preserving their order."""
    char_to_row = {
        char: row for row, char in enumerate(sorted({"/", *"".join(patterns)}))
    }
    num_words = sum(len(pattern) + 1 for pattern in patterns) // 64 + 1
    enter, stay = np.zeros((2, len(char_to_row) + 1, num_words), np.uint64)
    start, accept = np.zeros((2, num_words), np.uint64)
    not_slash = np.arange(len(char_to_row) + 1) != char_to_row["/"]

    state, last_states = 0, []
    for pattern in patterns:
        start[state // 64] |= _state_bit(state)
        for token in _GLOB_TOKEN.findall(pattern):
            if token in ("*", "**"):
                stay[not_slash | (token == "**"), state // 64] |= _state_bit(state)
            else:
                state += 1
                enter[
                    not_slash if token == "?" else char_to_row[token[-1]], state // 64
                ] |= _state_bit(state)
        accept[state // 64] |= _state_bit(state)
        last_states.append(state)
        state += 1
    return GlobAutomaton(
        np.array([*map(ord, char_to_row)]),
        enter,
        stay,
        start,
        accept,
        np.array(last_states),
    )


def find_first_matches(automaton: GlobAutomaton, texts: Sequence[str]) -> np.ndarray:
    """Return the index of the first matching pattern for each text, or -1 if none matches."""
    matches = np.empty(len(texts), np.int64)
    longest_first = np.argsort([-len(text) for text in texts])
    batch_size = max(STATE_WORDS_PER_BATCH // len(automaton.start), 1)
    for offset in range(0, len(texts), batch_size):
        batch = longest_first[offset : offset + batch_size]
        accepted = (
            _run_automaton(automaton, [texts[index] for index in batch])
            & automaton.accept
        )
        word_index = (accepted != 0).argmax(1)
        bits = accepted[np.arange(len(batch)), word_index]
        state = 64 * word_index + np.bitwise_count(~bits & (bits - 1))
        matches[batch] = np.where(
            bits != 0, np.searchsorted(automaton.last_states, state), -1
        )
    return matches


def _run_automaton(automaton: GlobAutomaton, sorted_texts: Sequence[str]) -> np.ndarray:
    """Return the final states of texts run in lockstep. Texts must be sorted longest first so active rows form a prefix."""
    code_points = np.frombuffer("".join(sorted_texts).encode("utf-32-le"), "<u4")
    mask_rows = np.where(
        np.isin(code_points, automaton.alphabet),
        np.searchsorted(automaton.alphabet, code_points),
        -1,
    )
    lengths = np.array([len(text) for text in sorted_texts])
    offsets = np.cumsum(lengths) - lengths
    states = np.tile(automaton.start, (len(lengths), 1))
    for position, num_active in enumerate(
        np.searchsorted(-lengths, -np.arange(lengths[0]))
    ):
        state = states[:num_active]
        current_rows = mask_rows[offsets[:num_active] + position]
        shifted = state << 1
        shifted[:, 1:] |= state[:, :-1] >> 63
        state &= automaton.stay[current_rows]
        state |= shifted & automaton.enter[current_rows]
    return states


def _state_bit(state: int) -> np.uint64:
    return np.uint64(1 << state % 64)
