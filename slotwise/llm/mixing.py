"""Resample a corpus to a target word share per source, using Pareto order sampling (Rosén, 1997).

A source whose target is r times its size contributes floor(r) guaranteed copies of every document. The remainder
is a fixed-size sample without replacement. Each document has an inclusion probability proportional to its
importance, and is ranked by its random odds divided by its inclusion odds. Like the targets, the sample size is
measured in words, so a source misses its target by at most half a document.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.llm.corpus import save, saved, sanitize_text
from slotwise.llm.words import count_words
from slotwise.operators.skew import join_lookup

# Rank keys are first aggregated into this many histogram bins, so only rows near a source's cutoff need sorting.
_RANKING_BINS = 1 << 16


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence of weights
    assigned round-robin to the sources in code point order, nulls last. The total word budget is ``total`` times
    the corpus word count. Each source is capped at ``max_copies`` times its own word count, and any excess is
    redistributed to the others by weight. ``importance`` maps a document's size to its relative sampling
    probability; the default downweights very short documents.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total: float = 1.0
    max_copies: int = 4
    importance: Callable[[Column], Column] = F.log1p
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.total < 0 or self.max_copies < 1:
            raise ValueError(
                "need some weights, no negative weight or total, and max_copies of 1 or more"
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target`` and ``copies`` per input row.

    A null source is treated as its own source. A document with null text has size 0 and gets only its source's
    guaranteed copies. Random values depend only on the seed, id and text, so results are deterministic under any
    partitioning and ids may be null. Duplicate rows are counted separately but sampled together. Other columns
    are ignored.
    """
    return _with_copies(docs, config).select(
        "row.doc_id", "source", "size", "source_size", "target", "copies"
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the resampled corpus: each row, with all its columns, repeated by its ``plan_mix`` copy count."""
    copies = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return _with_copies(docs, config).select("row", copies).select("row.*")


def _with_copies(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Add the ``copies`` column. Per-source cutoffs are computed on a narrow projection to avoid sorting text."""
    sized_docs = docs.select(
        F.struct("*").alias("row"),
        F.col("source").cast("string"),
        F.arrow_udf(count_words, "long")(sanitize_text()).alias("size"),
        F.xxhash64(F.lit(config.seed), "doc_id", "text").alias("lot"),
    ).withColumn("importance", config.importance(F.col("size")))
    with saved(sized_docs.drop("row"), "sizes") as doc_sizes:
        sources = _allocate_targets(_assign_source_weights(doc_sizes, config), config)
        sources = save(
            sources.join(
                _compute_sampling_cutoffs(doc_sizes, sources), "place", "left"
            ),
            "cutoffs",
        )
    is_sampled = _is_sampling_candidate() & F.coalesce(
        _sampling_rank_key() < F.col("cutoff"), F.lit(True)
    )
    return join_lookup(sized_docs, sources, ["source"]).withColumn(
        "copies", F.col("whole") + is_sampled.cast("int")
    )


def _assign_source_weights(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return each source's sort index (``place``), size and weight. Source cardinality may be very high."""
    # Sum as decimal so the result does not depend on row order.
    weighted_size = F.sum(
        (F.col("importance") * F.col("size")).cast("decimal(38, 9)")
    ).cast("double")
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), weighted_size.alias("mass")
    )
    if isinstance(config.weights, Mapping):
        cases = [
            F.when(F.col("source").eqNullSafe(name), float(w))
            for name, w in config.weights.items()
        ]
        weight = F.coalesce(*cases, F.lit(0.0))
    else:
        weight = F.lit([float(w) for w in config.weights])[
            F.col("place") % len(config.weights)
        ]
    return _with_row_index(sources.orderBy(F.asc_nulls_last("source"))).withColumn(
        "weight", weight
    )


def _with_row_index(sorted_df: DataFrame) -> DataFrame:
    """Add a contiguous zero-based row index (``place``) to sorted rows, using cumulative partition offsets."""
    sorted_df = sorted_df.withColumns(
        {"partition": F.spark_partition_id(), "number": F.monotonically_increasing_id()}
    )
    sorted_df = save(sorted_df, "sources")
    partition_stats = sorted(
        sorted_df.groupBy("partition").agg(F.min("number"), F.count("*")).collect()
    )
    starts = accumulate((row_count for _, _, row_count in partition_stats), initial=0)
    offsets = {
        partition: start - min_id
        for (partition, min_id, _), start in zip(partition_stats, starts)
    }
    offset = F.lit(
        [offsets.get(partition, 0) for partition in range(max(offsets, default=0) + 1)]
    )[F.col("partition")]
    return sorted_df.withColumn("place", F.col("number") + offset).drop(
        "partition", "number"
    )


def _allocate_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's ``target``, guaranteed copies (``whole``) and remaining words to sample (``to_draw``)."""
    size = F.col("source_size")
    weight = F.col("weight")
    max_words = size * config.max_copies

    # Water-filling: raise the words per unit of weight until no more sources reach their cap.
    level = 0.0
    while True:
        is_capped = (weight > 0) & (weight * level >= max_words)
        total_words, capped_words, active_weight = sources.agg(
            F.sum(size),
            F.sum(F.when(is_capped, max_words)),
            F.sum(F.when(~is_capped, weight.cast("decimal(38, 18)"))),
        ).first()
        new_level = (
            (config.total * total_words - (capped_words or 0)) / float(active_weight)
            if active_weight
            else level
        )
        if new_level <= level:
            break
        level = new_level

    return (
        sources.withColumn("target", F.least(weight * level, max_words.cast("double")))
        .withColumn(
            "whole",
            F.coalesce(F.floor(F.try_divide("target", size)), F.lit(0)).cast("int"),
        )
        .withColumn("to_draw", F.col("target") - F.col("whole") * size)
    )


def _compute_sampling_cutoffs(doc_sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Return, per source, the first rank key whose inclusion would move the sampled word count away from ``to_draw``.

    The cutoff is in the bin that crosses the target, or is the first key of the next bin. A source has no cutoff
    if all its documents are sampled.
    """
    odds_ratio = F.col("ranking.odds_ratio")
    ranked = (
        join_lookup(doc_sizes, sources, ["source"])
        .filter(_is_sampling_candidate())
        .select("place", "size", "to_draw", _sampling_rank_key().alias("ranking"))
        .withColumn("bin", F.floor(odds_ratio / (1 + odds_ratio) * _RANKING_BINS))
    )
    bin_window = Window.partitionBy("place").orderBy("bin")
    boundary_bins = (
        ranked.groupBy("place", "to_draw", "bin")
        .agg(F.sum("size").alias("words"))
        .withColumn(
            "lacking",
            F.col("to_draw") - (F.sum("words").over(bin_window) - F.col("words")),
        )
        .filter(F.col("words") >= F.col("lacking"))
        .withColumn("nth", F.row_number().over(bin_window))
        .filter(F.col("nth") <= 2)
    )
    by_rank = Window.partitionBy("place").orderBy("ranking")
    return (
        ranked.join(boundary_bins.select("place", "bin", "lacking"), ["place", "bin"])
        .groupBy("place", "ranking", "lacking")
        .agg(F.sum("size").alias("words"))
        .withColumn(
            "overshoots",
            F.sum("words").over(by_rank) - F.col("words") / 2
            >= F.max("lacking").over(by_rank),
        )
        .filter("overshoots")
        .groupBy("place")
        .agg(F.min("ranking").alias("cutoff"))
    )


def _is_sampling_candidate() -> Column:
    return (F.col("to_draw") > 0) & (F.col("size") > 0) & (F.col("importance") > 0)


def _sampling_rank_key() -> Column:
    """Build the sort key: random odds over inclusion odds, then the ``lot`` hash. A probability of 1 ranks first."""
    uniform = (F.shiftrightunsigned("lot", 12) + 0.5) / 2**52
    probability = F.least(
        F.try_divide(F.col("importance") * F.col("to_draw"), "mass"), F.lit(1.0)
    )
    odds_ratio = F.try_divide(uniform * (1 - probability), (1 - uniform) * probability)
    return F.struct(odds_ratio.alias("odds_ratio"), "lot")
