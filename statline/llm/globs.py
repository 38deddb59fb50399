"""Multi-pattern glob matching with the Shift-And algorithm (Baeza-Yates and Gonnet, 1992).

Each pattern position is one bit in a state vector spanning as many 64-bit words as needed.
One shift and two masks advance all patterns by a character, vectorised with NumPy over a batch
of strings. Matching time is linear in the string length, regardless of the patterns.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from statline.llm.chunks import strings_to_bytes, start_offsets

_GLOB_TOKEN = re.compile(r"\*\*|\\.|\[[^\]]+\]|.", re.DOTALL)
_CHAR_CLASS_MEMBER = re.compile(r"(.)(?:-(.))?", re.DOTALL)

# Maximum state size for one batch of strings, in 64-bit words.
_STATE_WORDS = 1 << 18
_ONE, _TOP = np.uint64(1), np.uint64(63)


def escape(literal: str) -> str:
    """Escape glob metacharacters so that the resulting pattern matches only `literal`."""
    return re.sub(r"[*?\[\\]", r"\\\g<0>", literal)


class GlobAutomaton:
    """Matches entire strings against a list of glob patterns.

    `**` matches any characters, `*` any characters except `/`, `?` one character except `/`, and
    `[a-c.]` one character from the set. A backslash escapes the next character.
    """

    def __init__(self, patterns: Sequence[str]):
        # Each pattern has one start bit, plus one bit for each character it consumes.
        start_mask = non_slash_mask = globstar_mask = loop_mask = 0
        char_masks: dict[str, int] = {"/": 0}
        accept_bits, bit = [], -1
        for pattern in patterns:
            bit += 1
            start_mask |= 1 << bit
            for token in _GLOB_TOKEN.findall(pattern):
                if token in ("*", "**"):
                    loop_mask |= 1 << bit
                    globstar_mask |= (token == "**") << bit
                    continue
                bit += 1
                non_slash_mask |= (token == "?") << bit
                for character in _token_characters(token):
                    char_masks[character] = char_masks.get(character, 0) | 1 << bit
            accept_bits.append(bit)

        def to_words(mask: int) -> np.ndarray:
            return np.frombuffer(
                mask.to_bytes(8 * (max(bit, 0) // 64 + 1), "little"), "<u8"
            )

        # Row 0 of the mask tables is the default for characters that appear in no pattern.
        self._rows = np.zeros(ord(max(char_masks)) + 2, np.int32)
        self._rows[[ord(character) for character in char_masks]] = (
            np.arange(len(char_masks)) + 1
        )
        slash_mask, *other_masks = char_masks.values()
        transitions = [
            non_slash_mask,
            slash_mask,
            *(mask | non_slash_mask for mask in other_masks),
        ]
        self._steps = np.array([to_words(mask) for mask in transitions])
        self._stays = np.array(
            [
                to_words(loop_mask),
                to_words(globstar_mask),
                *[to_words(loop_mask)] * len(other_masks),
            ]
        )
        self._start = to_words(start_mask)
        self._final = to_words(sum(1 << end for end in accept_bits))
        self._ends = np.array(accept_bits, np.int64)

    def first_match(self, strings: pa.Array) -> np.ndarray:
        """Return the index of the first matching pattern for each string, or -1 if none match."""
        batch_size = max(1, _STATE_WORDS // len(self._start))
        batches = [
            strings.slice(start, batch_size)
            for start in range(0, len(strings), batch_size)
        ]
        matches = [self._lowest(self._run(batch) & self._final) for batch in batches]
        return np.concatenate([np.empty(0, np.int64), *matches])

    def _run(self, strings: pa.Array) -> np.ndarray:
        """Run the automaton and return the final state for each string."""
        decoded = strings_to_bytes(strings)[0].tobytes().decode()
        mask_rows = self._rows.take(
            np.frombuffer(decoded.encode("utf-32-le"), "<u4"), mode="clip"
        )
        lengths = pc.utf8_length(strings).to_numpy()
        # Sort by descending length so that the active strings always form a prefix of the batch.
        order = np.argsort(-lengths, kind="stable")
        starts = start_offsets(lengths)[order]
        states = np.tile(self._start, (len(strings), 1))
        for pos, num_active in enumerate(
            (-lengths[order]).searchsorted(-np.arange(lengths.max()))
        ):
            state = states[:num_active]
            mask_row = mask_rows[starts[:num_active] + pos]
            shifted = state << _ONE
            shifted[:, 1:] |= state[:, :-1] >> _TOP
            states[:num_active] = (shifted & self._steps[mask_row]) | (
                state & self._stays[mask_row]
            )
        return states[np.argsort(order)]

    def _lowest(self, accepted: np.ndarray) -> np.ndarray:
        word_idx = (accepted != 0).argmax(axis=1)
        word = accepted[np.arange(len(accepted)), word_idx]
        bit = word_idx * 64 + np.bitwise_count(~word & (word - _ONE))
        return np.where(word != 0, self._ends.searchsorted(bit), -1)


def _token_characters(token: str) -> list[str]:
    """Return the literal characters in a glob token, expanding character ranges."""
    if token == "?":
        return []
    if len(token) <= 2:
        return [token[-1]]
    ranges = _CHAR_CLASS_MEMBER.findall(token[1:-1])
    return [
        chr(code_point)
        for low, high in ranges
        for code_point in range(ord(low), ord(high or low) + 1)
    ]
