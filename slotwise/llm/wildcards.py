"""Match many glob patterns at once with a bit-parallel Shift-And automaton."""

import re
from collections.abc import Sequence

import numpy as np

from slotwise.llm.arrays import lengths_to_offsets

# Texts are matched in batches whose state vectors use at most this many 64-bit words.
_STATE_WORDS = 1 << 17

_ANY_BYTE = np.arange(256)
_NOT_SLASH = np.delete(_ANY_BYTE, ord("/"))
_UTF8_CONTINUATION_BYTES = np.arange(0x80, 0xC0)
_UTF8_LEAD_BYTES = np.setdiff1d(_NOT_SLASH, _UTF8_CONTINUATION_BYTES)


class WildcardAutomaton:
    """Glob matcher that packs all patterns into a single bit vector of 64-bit words.

    ``?`` matches one character and ``*`` zero or more, both excluding ``/``. ``**`` matches any sequence,
    and a backslash escapes the next character. A pattern must match the whole text.

    Each pattern has a start bit and one bit per byte to consume; a star adds a self-loop to the preceding
    bit. One shift and two mask lookups per input byte therefore advance all patterns at once.
    """

    def __init__(self, patterns: Sequence[str]):
        num_words = sum(len(pattern.encode()) + 1 for pattern in patterns) // 64 + 1
        self._advance, self._stay = np.zeros((2, 256, num_words), np.uint64)
        self._start, self._final = np.zeros((2, 1, num_words), np.uint64)
        self._pattern_of_bit = np.full(num_words * 64, -1)
        bit = 0
        for index, pattern in enumerate(patterns):
            bit = self._add(pattern, bit)
            self._pattern_of_bit[bit] = index
            bit += 1

    def first_matches(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the index of the first matching pattern for each UTF-8 text, or -1 if none matches."""
        longest_first = np.argsort([-len(text) for text in texts])
        batch_size = max(1, _STATE_WORDS // self._start.size)
        matches = np.empty(len(texts), np.int32)
        for start in range(0, len(texts), batch_size):
            rows = longest_first[start : start + batch_size]
            matches[rows] = self._first_accepted(
                self._run([texts[row] for row in rows]) & self._final
            )
        return matches

    def _add(self, pattern: str, bit: int) -> int:
        """Compile a pattern into the masks starting at ``bit``, and return its accepting bit."""
        _set_bit(self._start, 0, bit)
        for token in re.findall(r"\*+|\\?.", pattern, re.DOTALL):
            if token[0] == "*":
                _set_bit(self._stay, _NOT_SLASH if token == "*" else _ANY_BYTE, bit)
            elif token == "?":
                bit += 1
                _set_bit(self._advance, _UTF8_LEAD_BYTES, bit)
                _set_bit(self._stay, _UTF8_CONTINUATION_BYTES, bit)
            else:
                for byte in token[-1].encode():
                    bit += 1
                    _set_bit(self._advance, byte, bit)
        _set_bit(self._final, 0, bit)
        return bit

    def _run(self, texts: list[bytes]) -> np.ndarray:
        """Return each text's final state. Texts must be sorted longest first so the active ones form a prefix."""
        lengths = np.array([len(text) for text in texts])
        data = np.frombuffer(b"".join(texts), np.uint8)
        starts = lengths_to_offsets(lengths)
        states = np.repeat(self._start, len(texts), axis=0)
        for position, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0])).tolist()
        ):
            state = states[:num_active]
            byte = data[starts[:num_active] + position]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            state &= self._stay[byte]
            state |= shifted & self._advance[byte]
        return states

    def _first_accepted(self, accepted: np.ndarray) -> np.ndarray:
        bits = np.unpackbits(
            accepted.astype("<u8").view(np.uint8), axis=1, bitorder="little"
        )
        return np.where(
            accepted.any(axis=1), self._pattern_of_bit[bits.argmax(axis=1)], -1
        )


def escape_glob(text: str) -> str:
    """Escape glob metacharacters so that the text is matched literally."""
    return re.sub(r"[*?\\]", r"\\\g<0>", text)


def _set_bit(masks: np.ndarray, rows: np.ndarray | int, bit: int) -> None:
    masks[rows, bit // 64] |= np.uint64(1 << bit % 64)
