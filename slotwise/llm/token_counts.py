"""Count tokens under a unigram model, memoizing the Viterbi computation for shared prefixes.

The best segmentation of a prefix does not depend on what follows it, so each task inserts its distinct
pre-tokens into a trie that caches the forward score and token count of every prefix. A new pre-token only
scores the nodes it adds, and a known one is a trie lookup. No shuffle is required.
"""

import math
from array import array
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from slotwise.llm.arrays import (
    null_if_empty,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
)
from slotwise.llm.corpus import select_id_and_text

WORD_START = "▁"

# Subtracted from the lowest piece score to score an unknown character, as in SentencePiece.
_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class UnigramModel:
    """Piece log probabilities. An unknown character is one token, or one per byte with ``byte_fallback``."""

    scores: Mapping[str, float]
    byte_fallback: bool = False

    @classmethod
    def from_sentencepiece(cls, path: str) -> "UnigramModel":
        """Load the vocabulary from a SentencePiece model file.

        Unigram models store log probabilities. BPE models store integer merge ranks, which are converted
        to probabilities using Zipf's law, so the resulting token counts only approximate true BPE counts.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        scores = {
            model.id_to_piece(i): model.get_score(i)
            for i in ids
            if not any(check(i) for check in special_checks)
        }
        if all(score.is_integer() for score in scores.values()):
            harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
            ranked_pieces = enumerate(sorted(scores, key=scores.get, reverse=True), 1)
            scores = {
                piece: -math.log(rank * harmonic_sum) for rank, piece in ranked_pieces
            }
        return cls(scores, any(map(model.is_byte, ids)))


def count_tokens(
    docs: DataFrame, model: UnigramModel, max_nodes: int = 800_000
) -> DataFrame:
    """Return ``doc_id``, ``n_pretokens``, ``n_tokens`` and ``log_prob`` for each row's best segmentation.

    As in SentencePiece, a pre-token begins at the start of the text and at every space, marked by U+2581.
    Ties go to the segmentation with the longer last piece. Null and empty texts yield zeros. IDs,
    duplicate rows and other columns do not affect the counts. The trie is reset once it exceeds
    ``max_nodes``, which bounds memory without affecting the result.
    """
    schema = "doc_id long, n_pretokens long, n_tokens long, log_prob double"
    return select_id_and_text(docs).mapInArrow(
        lambda batches: _count(batches, PrefixTrie(model, max_nodes)), schema
    )


class PrefixTrie:
    """Character trie of pre-tokens that caches the Viterbi score and token count of every prefix."""

    def __init__(self, model: UnigramModel, max_nodes: int):
        self._max_nodes = max_nodes
        self._byte_fallback = model.byte_fallback
        self._unknown_score = min(model.scores.values(), default=0.0) - _UNKNOWN_PENALTY
        # Index piece suffixes too, so the backward search can stop as soon as no longer piece can match.
        suffixes = {
            piece[start:]: -math.inf
            for piece in model.scores
            for start in range(1, len(piece))
        }
        self._endings = suffixes | dict(model.scores)
        self._clear()

    def __len__(self) -> int:
        return len(self._scores)

    def insert(self, pretoken: str) -> tuple[int, float]:
        """Add a pre-token if it is new, and return its token count and log probability."""
        return next(self.insert_all([pretoken]))

    def insert_all(self, pretokens: Sequence[str]) -> Iterator[tuple[int, float]]:
        """Batch ``insert``. Traversal reuses the prefix shared with the previous item, so sorted input is fastest."""
        path = [0]
        for pretoken, prefix_length in zip(
            pretokens, _common_prefix_lengths(pretokens)
        ):
            if len(self._scores) > self._max_nodes:
                self._clear()
                prefix_length = 0
            del path[prefix_length + 1 :]
            children, node = self._children, path[-1]
            for char in pretoken[prefix_length:]:
                edge = ord(char) << 40 | node
                node = children.get(edge)
                if node is None:
                    node = children[edge] = self._add_node(pretoken, path)
                path.append(node)
            yield self._counts[node], self._scores[node]

    def _clear(self) -> None:
        self._children: dict[int, int] = {}
        self._scores, self._counts = array("d", [0.0]), array("q", [0])

    def _add_node(self, pretoken: str, path: list[int]) -> int:
        """Add the node that extends ``path`` by one character, scoring it from its ancestors' cached scores."""
        scores = self._scores
        suffix_scores = self._endings
        end = len(path)
        char = pretoken[end - 1]
        best_score = -math.inf
        predecessor = path[-1]
        num_tokens = 1
        if suffix_scores.get(char, best_score) == best_score:
            best_score = scores[predecessor] + self._unknown_score
            num_tokens = len(char.encode()) if self._byte_fallback else 1
        for start in range(end - 1, -1, -1):
            piece_score = suffix_scores.get(pretoken[start:end])
            if piece_score is None:
                break
            if (score := scores[path[start]] + piece_score) >= best_score:
                best_score = score
                predecessor = path[start]
                num_tokens = 1
        scores.append(best_score)
        self._counts.append(self._counts[predecessor] + num_tokens)
        return len(scores) - 1


def _common_prefix_lengths(words: Sequence[str]) -> list[int]:
    """Return the length of each word's longest common prefix with the previous word."""
    code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = lengths_to_offsets(lengths)[:-1]
    min_lengths = np.minimum(lengths[:-1], lengths[1:])
    is_mismatch = (
        code_points[concat_ranges(starts[:-1], min_lengths)]
        != code_points[concat_ranges(starts[1:], min_lengths)]
    )
    mismatches = np.flatnonzero(np.append(is_mismatch, True))
    pair_starts = lengths_to_offsets(min_lengths)[:-1]
    return [
        0,
        *np.minimum(
            mismatches[np.searchsorted(mismatches, pair_starts)] - pair_starts,
            min_lengths,
        ).tolist(),
    ]


def _count(
    batches: Iterable[pa.RecordBatch], trie: PrefixTrie
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        word_lists = pc.split_pattern(null_if_empty(batch["text"]), " ")
        pretokens = word_lists.flatten().dictionary_encode()
        sort_order = pc.sort_indices(pretokens.dictionary).to_numpy()
        distinct_pretokens = [
            WORD_START + word
            for word in pretokens.dictionary.take(sort_order).to_numpy(
                zero_copy_only=False
            )
        ]
        counts, scores = np.fromiter(trie.insert_all(distinct_pretokens), (float, 2))[
            np.argsort(sort_order)
        ].T
        pretoken_counts = np.diff(word_lists.offsets.to_numpy()).astype(np.int64)
        codes = pretokens.indices.to_numpy()
        rows = np.repeat(np.arange(len(batch)), pretoken_counts)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_pretokens": pretoken_counts,
                "n_tokens": np.bincount(rows, counts[codes], len(batch)).astype(
                    np.int64
                ),
                "log_prob": np.bincount(rows, scores[codes], len(batch)).astype(
                    np.float64
                ),
            }
        )
