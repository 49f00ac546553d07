"""An exact Jaccard self-join on word shingles, using prefix filtering with multiple global orderings.

The prefixes of two similar sets overlap under any global ordering (Rong et al., 2013). Candidate pairs are
generated from the first ordering's prefixes and filtered by each remaining ordering before their full sets
are compared.

Each document is represented by its distinct ``width``-word shingles, with A-Z lowercased; shorter documents
form a single shingle. Documents with no words or a null id never match. Rows with the same id are treated as
one document with the union of their matches. Columns other than ``doc_id`` and ``text`` are ignored.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.llm.components import connected_components
from slotwise.llm.corpus import (
    select_id_and_text,
    save,
    saved,
    get_shard_count,
    shard_of,
    count_text_bytes,
)
from slotwise.llm.shingles import shared_shingles, signatures
from slotwise.operators.skew import join_lookup


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria: ``width`` words per shingle and a Jaccard similarity of at least ``threshold``.

    The other fields only affect performance, never the result: the number of global orderings (``orders``),
    the text a task processes at once (``shard_bytes``), and the postings per salted join key (``holders_per_key``).
    """

    width: int = 5
    threshold: float = 0.8
    orders: int = 3
    shard_bytes: int = 6 << 20
    holders_per_key: int = 1000

    def __post_init__(self):
        if self.width < 1 or self.orders < 2 or not 0 < self.threshold <= 1:
            raise ValueError(
                "need a width of 1 or more, 2 or more orders, and a threshold above 0 and up to 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that boundary cases are compared with exact integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


class SimilarPairs(NamedTuple):
    """A similarity join result. Documents with identical shingle sets are represented by their smallest id."""

    links: DataFrame
    copies: DataFrame


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the connected component's smallest id) per input row.

    Avoids enumerating all pairs within a group. Documents are first compared with the leader (most
    representative document) of each prefix shingle, which connects most of a group in linear work. All
    candidate pairs that still span two components are then verified, so no edge that could merge them is missed.
    """
    with _build_prefix_index(docs, similarity) as index:
        leader_edges = index.verify(index.leader_candidates()).select(
            "left_id", "right_id"
        )
        roots = connected_components(leader_edges.union(index.copies))
        with saved(index.candidates(roots), "candidates") as candidates:
            if not candidates.isEmpty():
                roots = connected_components(
                    roots.union(index.verify(candidates).select("left_id", "right_id"))
                )
        groups = index.signatures.join(
            roots.toDF("doc_id", "root"), "doc_id", "left"
        ).select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("root", "doc_id").alias("component_id"),
        )
        return save(groups, "groups")


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> SimilarPairs:
    """Return all matches ``(left_id, right_id, jaccard)`` between distinct sets, and duplicates ``(doc_id, copy_of)``.

    A group of n near duplicates can produce n * (n - 1) / 2 pairs. To deduplicate, use ``find_near_duplicate_groups``.
    """
    with _build_prefix_index(docs, similarity) as index:
        empty_roots = docs.sparkSession.createDataFrame([], "node long, root long")
        pairs = index.verify(index.candidates(empty_roots)).distinct()
        return SimilarPairs(
            save(pairs, "links"), save(index.copies.distinct(), "copies")
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each group, with all its columns. Rows with a null id are all kept."""
    groups = find_near_duplicate_groups(docs, similarity)
    canonical_ids = groups.filter(F.col("doc_id") == F.col("component_id")).select(
        "doc_id"
    )
    # The join has already partitioned rows by doc_id, so dropDuplicates needs no extra shuffle.
    deduplicated = docs.join(canonical_ids, "doc_id", "left_semi").dropDuplicates(
        ["doc_id"]
    )
    return docs.filter(F.col("doc_id").isNull()).unionByName(deduplicated)


class _PrefixIndex(NamedTuple):
    """Signatures, exact duplicates, and prefix postings for the first global ordering."""

    similarity: SimilarityConfig
    signatures: DataFrame
    copies: DataFrame
    postings: DataFrame

    def leader_candidates(self) -> DataFrame:
        """Pair each document with the leaders of its prefix shingles, producing at most one pair per posting."""
        return _distinct_pairs(
            self.postings.filter(F.col("doc_id") != F.col("leader")), "leader", "doc_id"
        )

    def candidates(self, roots: DataFrame) -> DataFrame:
        """Return all cross-component pairs that pass the first ordering's prefix filter.

        The probe side excludes each shingle's largest component, so that component is never joined with
        itself. Frequent shingles are salted across several join keys to reduce skew.
        """
        postings = self.postings.join(
            roots.toDF("doc_id", "root"), "doc_id", "left"
        ).select(
            "shingle",
            "doc_id",
            "size",
            "remaining",
            "previous",
            F.coalesce("root", "doc_id").alias("root"),
        )
        cross_component_shingles = (
            postings.groupBy("shingle", "root")
            .count()
            .groupBy("shingle")
            .agg(
                F.count("*").alias("components"),
                F.max(F.struct("count", "root"))["root"].alias("largest"),
                F.ceil(F.sum("count") / self.similarity.holders_per_key).alias("salts"),
            )
            .filter(F.col("components") > 1)
        )
        postings = save(
            join_lookup(postings, cross_component_shingles, ["shingle"]), "contested"
        )
        probes = postings.filter(F.col("root") != F.col("largest"))
        probes = probes.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
        )
        salted_postings = postings.withColumn(
            "salt", F.pmod(F.xxhash64("doc_id"), "salts")
        )
        max_overlap = F.least("a.remaining", "b.remaining")
        pairs = (
            probes.alias("a")
            .join(salted_postings.alias("b").hint("merge"), ["shingle", "salt"])
            .filter(
                (F.col("b.root") == F.col("b.largest"))
                | (F.col("a.root") < F.col("b.root"))
            )
            .filter(F.col("a.previous") != F.col("b.previous"))
            .filter(
                _meets_jaccard_threshold(
                    max_overlap, F.col("a.size") + F.col("b.size"), self.similarity
                )
            )
        )
        return _distinct_pairs(pairs, "a.doc_id", "b.doc_id")

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that meet the Jaccard threshold.

        Full shingle sets are joined only for pairs that pass the prefix filters of all remaining orderings.
        """
        prefix_columns = [
            f"prefix_{order}" for order in range(1, self.similarity.orders)
        ]
        pairs = self._with_both_sides(pairs, prefix_columns)
        for prefix in prefix_columns:
            pairs = pairs.filter(F.arrays_overlap(f"left.{prefix}", f"right.{prefix}"))
        overlap = F.col("common")
        size_sum = F.col("left.size") + F.col("right.size")
        return (
            self._with_both_sides(pairs, ["size", "shared"])
            .withColumn(
                "common",
                F.size(F.array_intersect("left.shared", "right.shared")).cast("long"),
            )
            .filter(_meets_jaccard_threshold(overlap, size_sum, self.similarity))
            .select(
                "left_id", "right_id", (overlap / (size_sum - overlap)).alias("jaccard")
            )
        )

    def _with_both_sides(self, pairs: DataFrame, columns: list[str]) -> DataFrame:
        signature_lookup = self.signatures.filter(F.col("digest").isNotNull()).select(
            "doc_id", F.struct(*columns)
        )
        pairs = pairs.select("left_id", "right_id")
        for side in ("right", "left"):
            # Force a sort-merge join: duplicates compress so well that Spark could wrongly broadcast the arrays.
            pairs = pairs.join(
                signature_lookup.toDF(f"{side}_id", side).hint("merge"), f"{side}_id"
            )
        return pairs


@contextmanager
def _build_prefix_index(
    docs: DataFrame, similarity: SimilarityConfig
) -> Iterator[_PrefixIndex]:
    n_shards = get_shard_count(count_text_bytes(docs), similarity.shard_bytes)
    shards = (
        select_id_and_text(docs)
        .withColumn("shard", shard_of("doc_id", n_shards))
        .groupBy("shard")
    )
    with ExitStack() as stack:
        with saved(
            shared_shingles(shards, n_shards, similarity.width), "shared-shingles"
        ) as shared:
            doc_signatures = signatures(
                shards,
                n_shards,
                shared,
                similarity.width,
                similarity.ratio,
                similarity.orders,
            )
            doc_signatures = stack.enter_context(saved(doc_signatures, "signatures"))
        eligible = doc_signatures.filter(F.col("digest").isNotNull())
        canonical_ids = eligible.groupBy("digest").agg(F.min("doc_id").alias("copy_of"))
        eligible = join_lookup(eligible, canonical_ids, ["digest"])
        is_copy = F.col("doc_id") != F.col("copy_of")
        postings = stack.enter_context(
            saved(_build_postings(eligible.filter(~is_copy), similarity), "postings")
        )
        yield _PrefixIndex(
            similarity,
            doc_signatures,
            eligible.filter(is_copy).select("doc_id", "copy_of"),
            postings,
        )


def _build_postings(
    doc_signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the prefix postings that could be a matching pair's first common shingle, with each shingle's leader.

    Prunes shingles that have the same ``previous`` shingle in every posting, and postings with too few
    shingles ``remaining`` to match even the shingle's smallest document. The leader is the document with the
    lowest fraction of rarer shingles: in a group of near duplicates, the one closest to the original.
    """
    postings = doc_signatures.select(
        "doc_id",
        "size",
        "n_shared",
        "prefix_0",
        F.posexplode("prefix_0").alias("at", "shingle"),
    )
    postings = postings.select(
        "shingle",
        "doc_id",
        "size",
        (F.col("n_shared") - F.col("at")).alias("remaining"),
        F.coalesce(F.get("prefix_0", F.col("at") - 1), F.xxhash64("doc_id")).alias(
            "previous"
        ),
    )
    shingle_stats = (
        postings.groupBy("shingle")
        .agg(
            (F.min("previous") != F.max("previous")).alias("can_be_first"),
            F.min("size").alias("least_size"),
            F.min(F.struct(-F.col("remaining") / F.col("size"), "doc_id"))[
                "doc_id"
            ].alias("leader"),
        )
        .filter("can_be_first")
    )
    return (
        join_lookup(postings, shingle_stats, ["shingle"])
        .filter(
            _meets_jaccard_threshold(
                F.col("remaining"), F.col("size") + F.col("least_size"), similarity
            )
        )
        .select(*postings.columns, "leader")
    )


def _meets_jaccard_threshold(
    overlap: Column, size_sum: Column, similarity: SimilarityConfig
) -> Column:
    return (
        overlap * similarity.ratio.denominator
        >= (size_sum - overlap) * similarity.ratio.numerator
    )


def _distinct_pairs(df: DataFrame, col_a: str, col_b: str) -> DataFrame:
    return df.select(
        F.least(col_a, col_b).alias("left_id"),
        F.greatest(col_a, col_b).alias("right_id"),
    ).distinct()
