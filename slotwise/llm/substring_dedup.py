"""Substring deduplication across documents using sharded Aho-Corasick automata.

1. Hash-partition the fingerprints of all word windows to find duplicate windows and their source documents.
2. Merge adjacent windows into passages and fetch their text from the earlier document.
3. Partition documents into fixed-size shards. Each shard builds an automaton from the candidate passages
   of its own documents and scans every document with it.

Each document is therefore matched against a small automaton that does not grow with the corpus, and text
is only removed on an exact word-for-word match with an earlier document.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from slotwise.llm.arrays import first_occurrence, splitmix64, slice_batches
from slotwise.llm.blocks import (
    BLOCK_SCHEMA,
    RadixPartitioner,
    build_records,
    unpack_blocks,
)
from slotwise.llm.corpus import (
    select_id_and_text,
    save,
    get_shard_count,
    shard_of,
    count_text_bytes,
)
from slotwise.llm.words import WORD_PATTERN, EncodedWords
from slotwise.operators.skew import join_lookup

# Passages are fetched in tiles of this many windows, so a tile's bitmask fits in one long.
_TILE_SIZE = 64

# An automaton uses about 80 bytes per character. Shards with more passage text than this build several.
_AUTOMATON_CHARS = 1 << 20

_WINDOW_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("doc_id", "<i8"), ("position", "<i4"), ("recurs", "?")]
)

_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    bucket_bytes: int = 8 << 20,
    shard_bytes: int = 1 << 20,
) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also occurs in a document with a smaller ``doc_id``.

    Returns one row per input row: ``doc_id``, the remaining ``text`` with its whitespace, ``n_words``,
    ``n_removed`` and the ``removed`` word ranges (end exclusive). Windows are matched against the original
    input, and duplicates within a document are kept. Null text is treated as empty. Rows with the same ID
    are not deduplicated against each other, and rows with a null ID are excluded from matching. Other
    columns are ignored.

    ``bucket_bytes`` and ``shard_bytes`` set the amount of text per fingerprint bucket and per automaton
    shard. They bound task memory and do not affect the result.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    total_bytes = count_text_bytes(docs)
    docs = select_id_and_text(docs)
    num_shards = get_shard_count(total_bytes, shard_bytes)
    repeats_df = save(
        _find_repeated_windows(
            docs, window, get_shard_count(total_bytes, bucket_bytes), num_shards
        ),
        "repeats",
    )
    passages_df = join_lookup(
        repeats_df, _extract_tile_texts(docs, repeats_df, window), ["source_id", "tile"]
    )
    return (
        docs.select(shard_of("doc_id", num_shards).alias("doc_shard"), "doc_id", "text")
        .groupBy("doc_shard")
        .cogroup(passages_df.groupBy("shard"))
        .applyInArrow(
            lambda shard_docs, tiles: _scan_shard(shard_docs, tiles, window),
            from_arrow_schema(_RESULT_SCHEMA),
        )
    )


def _find_repeated_windows(
    docs: DataFrame, window: int, num_buckets: int, num_shards: int
) -> DataFrame:
    """Return the source document windows that each shard must search for, as one bitmask per tile.

    Adjacent windows with the same ``shift`` between two documents are consecutive in both, so they merge
    into one passage. A window that repeats within the later document has no unique shift and is not merged.
    """
    # Sort so that slices are deterministic across task retries and the smallest doc_id comes first in each.
    sorted_df = docs.where(F.col("doc_id").isNotNull()).sortWithinPartitions("doc_id")
    partitioner = RadixPartitioner(
        _WINDOW_DTYPE, lambda records: records["fingerprint"] % num_buckets, num_buckets
    )

    def emit_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield from partitioner.post(
                _build_window_postings(batch, window)
            ).to_batches()

    return (
        partitioner.gather(sorted_df.mapInArrow(emit_postings, BLOCK_SCHEMA))
        .applyInArrow(
            _link_to_first_occurrence,
            "doc_id long, source_id long, position int, shift int",
        )
        .groupBy(
            "doc_id",
            "source_id",
            "shift",
            F.expr(f"int(position div {_TILE_SIZE})").alias("tile"),
        )
        .agg(F.bit_or(F.expr(f"shiftleft(1L, position % {_TILE_SIZE})")).alias("mask"))
        .select(
            shard_of("doc_id", num_shards).alias("shard"),
            "source_id",
            "tile",
            "mask",
            F.col("shift").isNotNull().alias("merged"),
        )
    )


def _build_window_postings(batch: pa.RecordBatch, window: int) -> np.ndarray:
    """Build a slice's window postings, salting duplicates so that frequent passages do not skew a bucket.

    Only a window's first occurrence in the slice is emitted unsalted. Later occurrences are grouped with it
    under a fingerprint salted with its ``doc_id``, since any earlier document is a valid passage source.
    """
    records = _distinct_windows(batch, window)
    first_indices = first_occurrence(records["fingerprint"])
    is_duplicated = np.bincount(first_indices)[first_indices] > 1
    salted = records[is_duplicated]
    salted["fingerprint"] ^= splitmix64(records["doc_id"][first_indices[is_duplicated]])
    return np.concatenate(
        (records[first_indices == np.arange(len(first_indices))], salted)
    )


def _distinct_windows(batch: pa.RecordBatch, window: int) -> np.ndarray:
    """Deduplicate windows within each document, keeping the first position and flagging those that repeat."""
    words = EncodedWords(batch["text"])
    rows, starts = words.windows(window)
    fingerprints = words.fingerprints(rows, starts, window)
    counts = np.bincount(first_occurrence(fingerprints + rows.astype(np.uint64)))
    first_indices = np.flatnonzero(counts)
    rows, positions = (
        rows[first_indices],
        starts[first_indices] - words.offsets[rows[first_indices]],
    )
    return build_records(
        _WINDOW_DTYPE,
        fingerprints[first_indices],
        batch["doc_id"].to_numpy()[rows],
        positions,
        counts[first_indices] > 1,
    )


def _link_to_first_occurrence(blocks: pa.Table) -> pa.Table:
    """Link each duplicate window in a bucket to its occurrence in the earliest document."""
    records = unpack_blocks(blocks, _WINDOW_DTYPE)
    first_indices = first_occurrence(records["fingerprint"])
    records = records[np.bincount(first_indices)[first_indices] > 1]
    records = records[np.argsort(records["doc_id"], kind="stable")]
    sources = records[first_occurrence(records["fingerprint"])]
    is_duplicate = records["doc_id"] > sources["doc_id"]
    duplicates = records[is_duplicate]
    sources = sources[is_duplicate]
    return pa.table(
        {
            "doc_id": duplicates["doc_id"].copy(),
            "source_id": sources["doc_id"].copy(),
            "position": sources["position"].copy(),
            "shift": pa.array(
                duplicates["position"] - sources["position"],
                mask=duplicates["recurs"].copy(),
            ),
        }
    )


def _extract_tile_texts(
    docs: DataFrame, repeats_df: DataFrame, window: int
) -> DataFrame:
    """Extract the text of each referenced tile once, regardless of how many shards need it."""
    required_tiles_df = repeats_df.groupBy("source_id").agg(
        F.collect_set("tile").alias("tiles")
    )
    tile_words = F.slice(
        "words", F.col("tile") * _TILE_SIZE + 1, _TILE_SIZE + window - 1
    )
    return (
        docs.toDF("source_id", "source_text")
        .join(required_tiles_df, "source_id")
        .select(
            "source_id",
            "tiles",
            F.regexp_extract_all("source_text", F.lit(WORD_PATTERN), 0).alias("words"),
        )
        .select("source_id", "words", F.explode("tiles").alias("tile"))
        .select(
            "source_id",
            "tile",
            F.array_join(tile_words, " ").cast("binary").alias("passage"),
        )
    )


def _scan_shard(docs: pa.Table, tiles: pa.Table, window: int) -> pa.Table:
    scans = list(
        map(_DocumentScan, docs["doc_id"].to_pylist(), docs["text"].to_pylist())
    )
    for automaton in _build_automata(_extract_passages(tiles, window)):
        for scan in scans:
            scan.stream_through(automaton)
    return pa.Table.from_pylist([scan.result() for scan in scans], _RESULT_SCHEMA)


def _extract_passages(tiles: pa.Table, window: int) -> dict[str, int]:
    """Map each passage selected by the tile masks to its smallest known source document ID."""
    source_ids: dict[str, int] = {}
    for tile in tiles.to_pylist():
        words = tile["passage"].split()
        bits = f"{tile['mask'] % 2**_TILE_SIZE:b}"[::-1]
        for run in re.finditer("1+" if tile["merged"] else "1", bits):
            passage_words = words[run.start() : run.end() + window - 1]
            if len(passage_words) >= window:
                passage = _to_space_delimited(passage_words)
                source_ids[passage] = min(
                    tile["source_id"], source_ids.get(passage, tile["source_id"])
                )
    return source_ids


def _build_automata(passages: dict[str, int]) -> Iterator[ahocorasick.Automaton]:
    pending = list(passages.items())
    while pending:
        automaton, num_chars = ahocorasick.Automaton(), 0
        while pending and num_chars < _AUTOMATON_CHARS:
            passage, source_id = pending.pop()
            automaton.add_word(passage, (passage.count(" ") - 1, source_id))
            num_chars += len(passage)
        automaton.make_automaton()
        yield automaton


def _to_space_delimited(words: list[bytes]) -> str:
    """Join and pad words with single spaces so that only whole words match, decoding one character per byte."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


class _DocumentScan:
    """Tracks which words to remove from a document as its shard's automata scan it."""

    def __init__(self, doc_id: int | None, text: str):
        words = text.encode().split()
        self.doc_id, self.text = doc_id, text
        self.spaced = _to_space_delimited(words)
        self.is_removed = np.zeros(len(words), bool)

    def stream_through(self, automaton: ahocorasick.Automaton) -> None:
        if self.doc_id is None:
            return
        word_end = prev_end = 0
        for end, (length, source_id) in automaton.iter(self.spaced):
            if source_id < self.doc_id:
                word_end += self.spaced.count(" ", prev_end, end)
                prev_end = end
                self.is_removed[word_end - length : word_end] = True

    def result(self) -> dict:
        text, spans = self.text, []
        if self.is_removed.any():
            words_with_whitespace = re.findall(WORD_PATTERN + r"\s*", text, re.ASCII)
            text = "".join(compress(words_with_whitespace, (~self.is_removed).tolist()))
            spans = (
                np.flatnonzero(np.diff(self.is_removed, prepend=False, append=False))
                .reshape(-1, 2)
                .tolist()
            )
        return {
            "doc_id": self.doc_id,
            "text": text,
            "n_words": len(self.is_removed),
            "n_removed": sum(end - start for start, end in spans),
            "removed": list(map(tuple, spans)),
        }
