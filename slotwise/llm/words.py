"""Split batches of text into words. A word is a run of characters other than ASCII whitespace."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from slotwise.llm.arrays import null_if_empty, concat_ranges, iter_text_slices

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class EncodedWords:
    """The words of a batch of texts, dictionary-encoded as a flat array of indices into ``vocabulary``."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        word_lists = _split(
            texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
        )
        encoded = word_lists.flatten().dictionary_encode()
        self.vocabulary: pa.Array = encoded.dictionary
        self.codes: np.ndarray = encoded.indices.to_numpy()
        self.offsets: np.ndarray = word_lists.offsets.to_numpy().astype(np.int64)
        self.counts: np.ndarray = np.diff(self.offsets)

    def windows(
        self, width: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and flat start offset of every sliding window of ``width`` words within a text.

        With ``keep_short``, a text with at least one but fewer than ``width`` words yields a single window.
        """
        window_counts = np.maximum(
            self.counts - width + 1, (self.counts > 0) & keep_short
        )
        return np.repeat(np.arange(len(window_counts)), window_counts), concat_ranges(
            self.offsets[:-1], window_counts
        )

    def fingerprints(
        self, rows: np.ndarray, starts: np.ndarray, width: int
    ) -> np.ndarray:
        """Return a 64-bit hash of each window's words that is stable across batches."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        # Zero-pad each text so that a short text's window does not overlap the next text.
        padded = np.insert(hashes[self.codes], np.repeat(self.offsets[1:], width), 0)
        window_hashes = np.zeros(max(len(padded) - width, 0), np.uint64)
        for step in range(width):
            window_hashes += padded[step : step + len(window_hashes)]
            window_hashes *= np.uint64(0x9E3779B97F4A7C15)
            window_hashes ^= window_hashes >> 32
        return window_hashes[starts + rows * width]

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.diff(
            np.concatenate(([0], np.cumsum(word_values, dtype=np.int64)))[self.offsets]
        )


def count_words(texts: pa.Array) -> pa.Array:
    """Return the number of words in each text."""
    counts = np.zeros(len(texts), np.int64)
    for rows in iter_text_slices(texts):
        counts[rows] = np.diff(_split(texts[rows]).offsets.to_numpy())
    return pa.array(counts)


def _split(texts: pa.Array) -> pa.ListArray:
    return pc.ascii_split_whitespace(null_if_empty(pc.ascii_trim_whitespace(texts)))
