"""Plan how tokens are packed into context windows, given document lengths and a ranking for each seed."""

from array import array

import numpy as np

PIECE_DTYPE = np.dtype(
    [(name, np.int64) for name in ("doc", "start", "length", "sequence_id", "offset")]
)


class PackingLayout:
    """Tracks the windows packed so far. Documents are indexed from 0, and duplicates share a canonical ID.

    A document is free while it has unpacked tokens, unless they are a remainder reserved to seed a window.
    """

    def __init__(self, lengths: np.ndarray, canonical_ids: np.ndarray, window: int):
        self.window = window
        self.left = lengths.copy()
        self.total_left = int(lengths.sum())
        self._lengths = lengths
        self._origins = canonical_ids
        self._is_free = np.ones(len(lengths), bool)
        self._next_sequence: dict[int, int] = {}
        self._chains = 0
        self._pieces = array("q")

    def seeds(self, count: int) -> np.ndarray:
        """Return the next seed documents, remainders first. Remainders beyond ``count`` are marked free."""
        for doc in list(self._next_sequence)[count:]:
            del self._next_sequence[doc]
            self._is_free[doc] = True
        remainders = np.fromiter(self._next_sequence, np.int64)
        return np.concatenate(
            (remainders, np.flatnonzero(self._is_free)[: count - len(remainders)])
        )

    def free(self) -> np.ndarray:
        """Return a boolean mask of the free documents."""
        return self._is_free.copy()

    def fill(self, seed: int, ranking: np.ndarray) -> int | None:
        """Fill the seed's window with the top-ranked free documents, and return the ranking depth used.

        If the ranking has too few candidates, defer the seed and return None.
        """
        if not self.left[seed]:
            return 0
        candidates = ranking[self._is_free[ranking] & (ranking != seed)]
        selected = [seed]
        seen_ids = {self._origins[seed]}
        duplicates = []
        capacity = -int(self.left[seed]) % self.window
        for doc in map(int, candidates):
            if capacity <= 0:
                break
            if self._origins[doc] in seen_ids:
                duplicates.append(doc)
            else:
                selected.append(doc)
                seen_ids.add(self._origins[doc])
                capacity -= int(self.left[doc])
        if capacity > 0 and len(candidates) + self._is_free[seed] == np.count_nonzero(
            self._is_free
        ):
            for doc in sorted(duplicates):
                if capacity <= 0:
                    break
                selected.append(doc)
                capacity -= int(self.left[doc])
        if capacity > 0 and self.left[selected].sum() < self.total_left:
            return None
        self._place(selected, is_last=capacity > 0)
        return int(np.argmax(ranking == selected[-1])) + 1 if len(selected) > 1 else 0

    def pieces(self) -> np.ndarray:
        """Return the packed pieces as ``PIECE_DTYPE`` records, with sequences numbered from 0."""
        pieces = np.frombuffer(self._pieces, PIECE_DTYPE).copy()
        pieces["sequence_id"] = np.unique(pieces["sequence_id"], return_inverse=True)[1]
        return pieces

    def _place(self, docs: list[int], is_last: bool) -> None:
        """Pack documents. A remainder continues its chain of consecutive sequences; other seeds start a new one."""
        sequence_id = self._next_sequence.pop(docs[0], self._chains << 32)
        offset = 0
        self._chains += 1
        for doc in docs:
            while remaining := int(self.left[doc]):
                if (
                    offset == 0
                    and remaining < self.window
                    and doc == docs[-1]
                    and not is_last
                ):
                    self._next_sequence[doc] = sequence_id
                    break
                length = min(remaining, self.window - offset)
                self._pieces.extend(
                    (doc, self._lengths[doc] - remaining, length, sequence_id, offset)
                )
                self.left[doc] -= length
                self.total_left -= length
                offset = (offset + length) % self.window
                sequence_id += offset == 0
        self._is_free[docs] = False
