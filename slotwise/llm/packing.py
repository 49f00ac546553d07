"""Pack documents into training sequences, using BM25 retrieval to put related documents in one context window.

The first document in a window is its seed. The window is filled with the unused documents from the whole corpus that
score highest for that seed. A document that overflows is split, and its remainder seeds the next window. Towards the
end, remainders are also packed together, so only the final window has padding.

All documents are indexed in blocks of similar documents, using corpus-wide term statistics. Each batch of seeds is
scored against every block, except where a score bound rules out a hit. The merged rankings are consumed in order, and
a seed that exhausts its ranking is queried again. The cost is therefore O(windows * documents), and the layout keeps
a few numbers per document on the driver.
"""

from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.llm.arrays import (
    binaries_of,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    slice_batches,
)
from slotwise.llm.blocks import BLOCK_SCHEMA, pack_blocks, unpack_blocks
from slotwise.llm.bm25 import Bags, Bm25Index, CorpusStats, build_bags_of_words
from slotwise.llm.bm25_blocks import (
    BLOCK_DTYPES,
    Block,
    QueryBatch,
    build_index_block,
    encode_hits,
    cluster_documents,
)
from slotwise.llm.corpus import (
    select_id_and_text,
    save,
    saved,
    get_shard_count,
    shard_of,
    count_text_bytes,
)
from slotwise.llm.encoding import Encoder, get_token_id_dtype
from slotwise.llm.memory import (
    with_memory_release,
    with_group_memory_release,
    small_batches,
)
from slotwise.llm.windows import PIECE_DTYPE, PackingLayout

# Approximate maximum hits per pass, and the initial hit count for a pass's last seed. Neither limits the search.
_HITS_PER_PASS, _HITS_PER_SEED = 1 << 24, 1 << 13

# A pass's rankings are staged in shared storage and fetched for the layout in chunks of about this many hits.
_HITS_PER_FETCH = 1 << 22

# Maximum seeds per merge group. A group gets fewer seeds if its expected hits would exceed the hit limit.
_SEEDS_PER_GROUP, _HITS_PER_GROUP = 128, 1 << 18

# Terms per band and per-document overhead in terms. Bands group documents of similar size and are split into blocks.
_BAND_TERMS, _DOCUMENT_TERMS = 1 << 21, 64

# A search task reads at most about this many bands' worth of blocks. Tasks are spread evenly across cores.
_BANDS_PER_TASK = 8

# Sample one in N unused documents, within these size limits, to estimate the score threshold for a ranking depth.
_SAMPLE_ONE_IN = 256
_SAMPLE_LIMITS = (1 << 10, 1 << 13)

# Encoding workers hold both a tokenizer and the text's words in memory, so they use smaller slices than other workers.
_SLICE_BYTES = 1 << 20

_BAGS_SCHEMA = "lengths binary, distinct binary, terms binary, frequencies binary"
_SHARD_SCHEMA = f"shard long, doc_ids array<long>, ids binary, {_BAGS_SCHEMA}"
_INDEX_SCHEMA = ", ".join(f"{name} binary" for name in BLOCK_DTYPES)
_PIECE_SCHEMA = "doc_id long, copy long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    window: int = 4096,
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and pack them into sequences of at most ``window`` tokens.

    Returns one row per document piece, with ``doc_id``, ``copy``, ``start`` in the document, ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and token ``ids`` as little-endian uint32. Every
    token belongs to exactly one piece, and the output is deterministic. Each seed queries all shards with all its
    terms; documents with no matching term rank last, and ties are broken by the smaller id.

    Null text is treated as empty and produces only ``end_id``. Rows with duplicate or null ids are all packed,
    numbered by ``copy`` from 0, and share a window only if nothing else is left. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    dtype = get_token_id_dtype(definition, end_id)
    with small_batches(docs.sparkSession), ExitStack() as exit_stack:
        n_shards = get_shard_count(count_text_bytes(docs), shard_bytes)
        shards = save(
            select_id_and_text(docs)
            .mapInArrow(
                with_memory_release(partial(_encode, definition, dtype, end_id)),
                "doc_id long, ids binary",
            )
            .withColumn("shard", shard_of("doc_id", n_shards))
            .groupBy("shard")
            .applyInArrow(
                with_group_memory_release(partial(_build_shard_row, dtype=dtype)),
                _SHARD_SCHEMA,
            ),
            "packing-shards",
        )
        if shards.isEmpty():
            return docs.sparkSession.createDataFrame([], _PIECE_SCHEMA)

        corpus = _ShardedCorpus(shards, dtype, exit_stack)
        pieces = _plan_layout(corpus, window, int(corpus.lengths.sum()) // n_shards)
    shard_ids, pieces["doc"] = (
        corpus.shard_of[pieces["doc"]],
        corpus.row_of[pieces["doc"]],
    )
    plans = docs.sparkSession.createDataFrame(
        pack_blocks(pieces, shard_ids), BLOCK_SCHEMA
    )
    return (
        shards.select("shard", "doc_ids", "ids", "lengths")
        .groupBy("shard")
        .cogroup(plans.groupBy("key"))
        .applyInArrow(
            lambda shard, plan: _split_shard_into_pieces(
                shard, unpack_blocks(plan, PIECE_DTYPE), dtype
            ),
            _PIECE_SCHEMA,
        )
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per training sequence, with its token ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


class _ShardedCorpus:
    """A corpus saved as one row per shard, with global document indices assigned in id order.

    Temporary tables written for searching are kept until ``exit_stack`` is closed.
    """

    def __init__(self, shards: DataFrame, dtype: np.dtype, exit_stack: ExitStack):
        self._spark = shards.sparkSession
        self._dtype = dtype
        self._files = exit_stack
        metadata = (
            shards.select("shard", "doc_ids", "lengths", "distinct")
            .toArrow()
            .sort_by("shard")
        )
        shard_sizes = pc.list_value_length(metadata["doc_ids"]).to_numpy()
        id_ranks = pc.rank(
            pc.list_flatten(metadata["doc_ids"]), tiebreaker="dense"
        ).to_numpy()
        order = np.argsort(id_ranks, kind="stable")
        self.origins = id_ranks[order]
        self.lengths = _values(metadata["lengths"], np.int32)[order]
        self.shard_of = np.repeat(metadata["shard"].to_numpy(), shard_sizes)[order]
        self.row_of = concat_ranges(np.zeros_like(shard_sizes), shard_sizes)[order]

        partial_counts = shards.select("terms").mapInArrow(
            partial(_count_document_frequencies, dtype), "term long, holders long"
        )
        totals = (
            partial_counts.groupBy("term")
            .agg(F.sum("holders").alias("holders"))
            .toArrow()
        )
        doc_freqs = np.bincount(totals["term"].to_numpy(), totals["holders"].to_numpy())
        self.statistics = CorpusStats(len(order), self.lengths.mean(), doc_freqs)

        doc_labels = np.array(
            (np.argsort(order), _assign_bands(_values(metadata["distinct"], np.int32))),
            np.uint32,
        )
        self._band_count = int(doc_labels[1].max()) + 1
        labels = self._spark.sparkContext.broadcast(
            dict(
                zip(
                    metadata["shard"].to_pylist(),
                    np.split(doc_labels, lengths_to_offsets(shard_sizes)[1:-1], axis=1),
                )
            )
        )
        exit_stack.callback(labels.destroy)
        doc_rows = shards.select("shard", *Bags._fields).mapInArrow(
            partial(_iter_document_rows, dtype, labels),
            f"doc long, band long, {_BAGS_SCHEMA}",
        )
        self._documents = exit_stack.enter_context(saved(doc_rows, "packing-documents"))
        self._blocks = self._sample = None

    def bags(self, docs: np.ndarray) -> Bags:
        """Return the bags of words for the given documents, preserving their order."""
        return _deserialize_bags(self._rows(docs, *Bags._fields), self._dtype)

    def rankings(
        self, seeds: np.ndarray, is_unused: np.ndarray, depths: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield an exact prefix of each seed's ranking of all unused documents, of roughly the requested depth.

        Stops after the last seed that fits within the pass's hit budget.
        """
        if not is_unused.any():
            yield from np.empty((len(seeds), 0), np.uint32)
            return
        sample = self._sampled(is_unused)
        n_unused = np.count_nonzero(is_unused)
        # Add two ranks as a margin for sampling error.
        sample_ranks = (
            np.ceil(np.minimum(depths, n_unused) * len(sample.docs) / n_unused).astype(
                np.int64
            )
            + 2
        )
        expected_hits = np.minimum(
            sample_ranks * n_unused // len(sample.docs), n_unused
        )
        n_queries = _count_fitting(expected_hits, _HITS_PER_PASS)

        seed_terms = self._rows(seeds[:n_queries], "terms")["terms"]
        distinct_counts = (
            pc.binary_length(seed_terms).to_numpy() // self._dtype.itemsize
        )
        query_args = (
            distinct_counts,
            _values(seed_terms, self._dtype),
            len(self.statistics.holders),
        )
        queries = QueryBatch(*query_args)
        min_scores = queries.floors(sample, sample_ranks[:n_queries])
        with ExitStack() as exit_stack:
            request = self._spark.sparkContext.broadcast(
                ((*query_args, queries.groups), min_scores, np.packbits(is_unused))
            )
            search = partial(
                _search_blocks, request, _find_group_starts(expected_hits[:n_queries])
            )
            exit_stack.callback(request.destroy)
            exit_stack.callback(pa.default_memory_pool().release_unused)
            merged = (
                self._index()
                .mapInArrow(
                    with_memory_release(search), "first long, seeds binary, hits binary"
                )
                .groupBy("first")
                .applyInArrow(
                    with_group_memory_release(_merge), "place long, ranking binary"
                )
            )
            if expected_hits[:n_queries].sum() > _HITS_PER_FETCH:
                merged = exit_stack.enter_context(saved(merged, "packing-rankings"))
            end = 0
            while end < n_queries:
                start, end = end, end + _count_fitting(
                    expected_hits[end:n_queries], _HITS_PER_FETCH
                )
                yield from _iter_rankings(merged, start, end)

    def _rows(self, docs: np.ndarray, *columns: str) -> pa.Table:
        lookup_df = self._spark.createDataFrame(
            pa.table({"doc": docs, "place": np.arange(len(docs))})
        )
        return (
            self._documents.join(F.broadcast(lookup_df), "doc")
            .select("place", *columns)
            .toArrow()
            .sort_by("place")
        )

    def _index(self) -> DataFrame:
        """Return the index of all documents, one row per block. Built lazily, as small corpora never need it.

        A pass's work is skewed towards a few bands, so each band's blocks are repartitioned across tasks.
        """
        if self._blocks is None:
            build_blocks = with_group_memory_release(
                partial(_blocks, dtype=self._dtype, statistics=self.statistics)
            )
            blocks = self._documents.groupBy("band").applyInArrow(
                build_blocks, _INDEX_SCHEMA
            )
            n_bands = self._band_count
            n_cores = self._spark.sparkContext.defaultParallelism
            n_tasks = min(
                n_bands, n_cores * get_shard_count(n_bands, n_cores * _BANDS_PER_TASK)
            )
            repartitioned = blocks.repartition(
                n_tasks * get_shard_count(n_bands, n_tasks)
            )
            self._blocks = self._files.enter_context(
                saved(repartitioned, "packing-index")
            ).coalesce(n_tasks)
        return self._blocks

    def _sampled(self, is_unused: np.ndarray) -> Block:
        """Return a deterministic random sample of unused documents, resampling once half of it has been used."""
        unused_docs = np.flatnonzero(is_unused)
        sample_size = min(
            len(unused_docs),
            np.clip(len(unused_docs) // _SAMPLE_ONE_IN, *_SAMPLE_LIMITS),
        )
        if (
            self._sample is None
            or 2 * np.count_nonzero(is_unused[self._sample.docs]) < sample_size
        ):
            docs = np.random.default_rng(len(unused_docs)).choice(
                unused_docs, sample_size, replace=False
            )
            self._sample = build_index_block(self.bags(docs), docs, self.statistics)
        return self._sample.only(is_unused)


def _plan_layout(corpus: _ShardedCorpus, window: int, shard_tokens: int) -> np.ndarray:
    """Fill windows in batches, then one at a time once the remaining documents fit in a single in-memory index."""
    layout = PackingLayout(corpus.lengths, corpus.origins, window)
    step = None
    while (remaining_tokens := layout.total_left) > shard_tokens:
        # Seed at most half of the remaining windows, so enough unused documents are left to fill them.
        seeds = layout.seeds(
            max(
                1,
                min(_HITS_PER_PASS // _HITS_PER_SEED, remaining_tokens // window // 2),
            )
        )
        # Seeds skip documents used by earlier seeds, so each fetches ``step`` more hits, tuned from the previous pass.
        ordinals = np.arange(1, len(seeds) + 1)
        step = step or _HITS_PER_SEED / len(seeds)
        step_estimates = []
        for i, ranking in enumerate(
            corpus.rankings(seeds, layout.free(), step * ordinals)
        ):
            depth = layout.fill(int(seeds[i]), ranking)
            step_estimates.append(
                2 * max(step, len(ranking) / ordinals[i])
                if depth is None
                else depth / ordinals[i]
            )
        step = max(1, 1.5 * np.quantile(step_estimates, 0.9))

    if layout.total_left:
        docs = np.flatnonzero(layout.left)
        index = Bm25Index(corpus.bags(docs), corpus.statistics)
        while layout.total_left:
            seed = int(layout.seeds(1)[0])
            layout.fill(
                seed,
                _rank_docs_by_score(
                    encode_hits(index.scores(np.searchsorted(docs, seed)), docs)
                ),
            )
    return layout.pieces()


def _assign_bands(distinct_counts: np.ndarray) -> np.ndarray:
    """Assign each document to a band by its distinct term count."""
    order = np.argsort(distinct_counts, kind="stable")
    bands = np.empty(len(distinct_counts), np.int64)
    bands[order] = (
        lengths_to_offsets(distinct_counts[order] + _DOCUMENT_TERMS)[:-1] // _BAND_TERMS
    )
    return bands


def _count_fitting(sizes: np.ndarray, capacity: int) -> int:
    """Return the number of leading items whose total size fits within ``capacity``, with a minimum of one."""
    return max(1, int(np.searchsorted(np.cumsum(sizes), capacity, side="right")))


def _find_group_starts(expected_hits: np.ndarray) -> np.ndarray:
    """Split seeds into merge groups by expected hit count, and return the start index of each seed's group."""
    groups = (
        lengths_to_offsets(
            np.maximum(expected_hits, _HITS_PER_GROUP // _SEEDS_PER_GROUP)
        )[:-1]
        // _HITS_PER_GROUP
    )
    return np.searchsorted(groups, groups)


def _iter_rankings(rankings: DataFrame, start: int, end: int) -> Iterator[np.ndarray]:
    table = rankings.filter(F.col("place").between(start, end - 1)).toArrow()
    ranking_by_seed = dict(zip(table["place"].to_pylist(), table["ranking"]))
    for seed_index in range(start, end):
        yield np.frombuffer(
            (
                ranking_by_seed[seed_index].as_py()
                if seed_index in ranking_by_seed
                else b""
            ),
            np.uint32,
        )


def _rank_docs_by_score(hits: np.ndarray) -> np.ndarray:
    return ~np.sort(hits)[::-1].astype(np.uint32)


def _values(column: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _cells(**arrays: np.ndarray) -> dict[str, list[bytes]]:
    return {name: [values.tobytes()] for name, values in arrays.items()}


def _deserialize_bags(rows: pa.Table | pa.RecordBatch, dtype: np.dtype) -> Bags:
    return Bags(
        *(
            _values(rows[name], dtype if name == "terms" else np.int32)
            for name in Bags._fields
        )
    )


def _encode(
    definition: str, dtype: np.dtype, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(definition, dtype)
    end_token_bytes = dtype.type(end_id).tobytes()
    for batch in slice_batches(batches, _SLICE_BYTES):
        ids = pc.binary_join_element_wise(
            encoder.encode(batch["text"]), end_token_bytes, b""
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})


def _build_shard_row(shard: pa.Table, dtype: np.dtype) -> pa.Table:
    shard = shard.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
    documents = [np.frombuffer(ids, dtype) for ids in shard["ids"].to_pylist()]
    doc_ids = to_list_array(shard["doc_id"].combine_chunks(), [len(documents)])
    binary_cols = _cells(
        ids=np.concatenate(documents), **build_bags_of_words(documents)._asdict()
    )
    return pa.table({"shard": shard["shard"][:1], "doc_ids": doc_ids, **binary_cols})


def _count_document_frequencies(
    dtype: np.dtype, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_freqs = np.bincount(_values(batch["terms"], dtype))
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )


def _iter_document_rows(
    dtype: np.dtype, labels: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, shard in enumerate(batch["shard"].to_pylist()):
            bags, (docs, bands) = _deserialize_bags(
                batch.slice(row, 1), dtype
            ), labels.value[shard].astype(np.int64)
            ones = np.ones_like(docs)
            binary_cols = map(
                binaries_of, bags, (ones, ones, bags.distinct, bags.distinct)
            )
            yield pa.record_batch(
                {"doc": docs, "band": bands, **dict(zip(Bags._fields, binary_cols))}
            )


def _blocks(band: pa.Table, dtype: np.dtype, statistics: CorpusStats) -> pa.Table:
    bags = _deserialize_bags(band, dtype)
    docs = band["doc"].to_numpy()
    blocks = (
        build_index_block(bags.take(rows), docs[rows], statistics)
        for rows in cluster_documents(bags)
    )
    return pa.concat_tables(pa.table(_cells(**block._asdict())) for block in blocks)


def _search_blocks(
    request: Broadcast, firsts: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield all unused documents that meet a seed's score threshold, as one row per block and seed group."""
    query_args, min_scores, unused_bitmap = request.value
    queries = QueryBatch(*query_args)
    is_unused = np.unpackbits(unused_bitmap).view(bool)
    for batch in batches:
        for row in range(len(batch)):
            block = Block(
                *(
                    np.frombuffer(batch[name][row].as_buffer(), dtype)
                    for name, dtype in BLOCK_DTYPES.items()
                )
            )
            if not is_unused[block.docs].any():
                continue
            seed_indices, hits = queries.hits(block.only(is_unused), min_scores)
            group_starts = firsts.take(seed_indices)
            seed_offsets, bounds = seed_indices - group_starts, find_run_offsets(
                group_starts
            )
            binary_cols = (
                binaries_of(values, np.diff(bounds))
                for values in (seed_offsets.astype(np.uint8), hits)
            )
            yield pa.record_batch(
                [group_starts[bounds[:-1]], *binary_cols], ["first", "seeds", "hits"]
            )


def _merge(found: pa.Table) -> pa.Table:
    seed_offsets = _values(found["seeds"], np.uint8)
    counts = np.bincount(seed_offsets)
    hits = _values(found["hits"], np.uint64)[np.argsort(seed_offsets, kind="stable")]
    rankings = [
        _rank_docs_by_score(seed_hits).tobytes()
        for seed_hits in np.split(hits, lengths_to_offsets(counts)[1:-1])
    ]
    return pa.table(
        {
            "place": found["first"][0].as_py() + np.arange(len(counts)),
            "ranking": rankings,
        }
    )


def _split_shard_into_pieces(
    shard: pa.Table, pieces: np.ndarray, dtype: np.dtype
) -> pa.Table:
    doc_ids = pc.list_flatten(shard["doc_ids"])
    lengths = _values(shard["lengths"], np.int32)
    rows = pieces["doc"]
    copy_counts = np.diff(
        find_run_offsets(pc.rank(doc_ids, tiebreaker="dense").to_numpy())
    )
    ids = np.frombuffer(shard["ids"][0].as_buffer(), dtype)
    starts = lengths_to_offsets(lengths)[rows] + pieces["start"]
    tokens = np.concatenate(
        [ids[start:end] for start, end in zip(starts, starts + pieces["length"])],
        dtype="<u4",
    )
    return pa.table(
        {
            "doc_id": doc_ids.take(rows),
            "copy": concat_ranges(np.zeros_like(copy_counts), copy_counts)[rows],
            "start": pieces["start"],
            "length": pieces["length"],
            "doc_tokens": lengths[rows].astype(np.int64),
            "sequence_id": pieces["sequence_id"],
            "offset": pieces["offset"],
            "ids": binaries_of(tokens, pieces["length"]),
        }
    )
