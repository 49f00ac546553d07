"""Evaluate document quality using basic counts and histogram distances from per-language references.

Two histograms are compared with their references by Jensen-Shannon distance. The character class histogram
detects all-caps text, symbol noise and numeric dumps. The common word histogram detects keyword lists and
gibberish. The references are fitted on the corpus, so no language needs a word list.
"""

import string
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.llm.arrays import (
    factorize,
    concat_ranges,
    find_run_offsets,
    slice_batches,
    iter_text_slices,
)
from slotwise.llm.corpus import save, saved, sanitize_text
from slotwise.llm.words import EncodedWords

CHARACTER_CLASSES = (
    "letter",
    "capital",
    "digit",
    "space",
    "punctuation",
    "symbol",
    "unprintable",
)

# ASCII punctuation used in ordinary prose. All other ASCII punctuation counts as symbols.
_PROSE_PUNCTUATION = ".,;:?!'\"()-"

_COUNTED_SYMBOLS = "[#*$%&|<>]"
_WORD_EDGE_PUNCTUATION = string.punctuation + "¡¿«»‘’‚“”„…"

# Shares are quantized into this many bins, which bounds the aggregation buffers of the exact medians.
_SHARE_BINS = 2000

# One count column for each of five panels (MinHash buckets of documents). References are medians across panels.
_PANEL_COLUMNS = [f"panel_{panel}" for panel in range(5)]

_VERDICT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, class_distance double, word_distance double"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    The base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` of them in repeated
    trigrams. The distance thresholds apply to long texts and are relaxed for short ones, by
    ``chance_allowance`` times the divergence expected from sampling noise. A language gets a reference over its
    top ``common_words`` words once ``min_reference_docs`` of its documents pass the base rules.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.25
    max_word_distance: float = 0.2
    chance_allowance: float = 1.5
    common_words: int = 20
    min_reference_docs: int = 10


@dataclass(frozen=True)
class ReferenceDistributions:
    """Per-language and corpus-wide reference distributions.

    ``languages`` has the columns ``lang``, ``classes``, ``words`` and ``shares``. ``classes`` is the
    character class distribution across all languages.
    """

    languages: DataFrame
    classes: tuple[float, ...]


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: ReferenceDistributions | None = None,
) -> DataFrame:
    """Return ``doc_id``, the base counts, ``base_failed``, ``kept`` and both distances for each input row.

    By default, ``references`` are fitted on ``docs``. Null text has no words and fails the base rules.
    A document whose ``lang`` is null or has no reference is compared only with the corpus-wide character class
    distribution. A distance that cannot be computed is null and never rejects a document. IDs, duplicate rows
    and other columns do not affect a verdict.
    """
    return _with_verdict(docs, rules, references).select("row.doc_id", "verdict.*")


def filter_by_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: ReferenceDistributions | None = None,
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their columns."""
    return _with_verdict(docs, rules, references).where("verdict.kept").select("row.*")


def fit_references(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> ReferenceDistributions:
    """Fit each language's reference distributions on all its documents that pass the base rules.

    Documents are bucketed into panels by MinHash, and each reference is the median across panels. A group of
    duplicates, however large, lands in one panel and so cannot dominate the reference. Within a panel, each
    character class uses its median share across documents, which is robust to a minority of low-quality ones.
    """
    schema = "lang string, word string, class int, step int, " + ", ".join(
        f"{name} long" for name in _PANEL_COLUMNS
    )
    counts = (
        docs.select(F.col("lang").cast("string"), sanitize_text())
        .mapInArrow(lambda batches: _count_words_and_classes(batches, rules), schema)
        .groupBy("lang", "word", "class", "step")
        .agg(*[F.sum(name).alias(name) for name in _PANEL_COLUMNS])
    )
    with saved(counts, "quality-counts") as counts:
        bin_counts = counts.where(F.col("word").isNull())
        word_counts = counts.where(F.col("word").isNotNull())
        languages = _compute_median_class_shares(bin_counts, ["lang"], rules).join(
            _select_top_words(word_counts, rules), "lang"
        )
        global_row = _compute_median_class_shares(bin_counts, [], rules).first()
        return ReferenceDistributions(
            save(languages, "quality-references"),
            tuple(global_row["classes"]) if global_row else (),
        )


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the Jensen-Shannon distance, from 0 to 1, between each row of counts and a reference histogram."""
    observed = counts / counts.sum(axis=1, keepdims=True)
    expected = reference / reference.sum()
    divergence = (
        _entropy((observed + expected) / 2)
        - (_entropy(observed) + _entropy(expected)) / 2
    )
    return np.sqrt(np.maximum(divergence, 0))


def _entropy(probs: np.ndarray) -> np.ndarray:
    return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)


def _compute_median_class_shares(
    steps: DataFrame, keys: list[str], rules: QualityRules
) -> DataFrame:
    median_share = _median(
        [
            F.percentile("step", 0.5, F.col(name)) / _SHARE_BINS
            for name in _PANEL_COLUMNS
        ]
    )
    return (
        steps.groupBy(*keys, "class")
        .agg(
            median_share.alias("share"),
            F.sum(sum(map(F.col, _PANEL_COLUMNS))).alias("docs"),
        )
        .where(F.col("docs") >= rules.min_reference_docs)
        .groupBy(*keys)
        .agg(
            F.sort_array(F.collect_list(F.struct("class", "share")))["share"].alias(
                "classes"
            )
        )
        .where(F.size("classes") > 0)
    )


def _select_top_words(words: DataFrame, rules: QualityRules) -> DataFrame:
    """Return each language's most common words and their median shares.

    Spark also applies the rank limit before the shuffle, so no task receives a language's whole vocabulary.
    """
    totals = save(
        words.groupBy("lang").agg(
            F.struct(*[F.sum(name).alias(name) for name in _PANEL_COLUMNS]).alias("all")
        ),
        "totals",
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("share"), "word")
    )
    return (
        words.where(F.col("word") != "")
        .join(totals, "lang")
        .select(
            "lang",
            "word",
            _median(
                [F.try_divide(name, f"all.{name}") for name in _PANEL_COLUMNS]
            ).alias("share"),
        )
        .withColumn("rank", rank)
        .where(F.col("rank") <= rules.common_words)
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "word", "share"))).alias("top")
        )
        .selectExpr("lang", "top.word AS words", "top.share AS shares")
    )


def _median(values: list[Column]) -> Column:
    """Return the median of the non-null values."""
    sorted_values = F.sort_array(F.array(*values), asc=False)
    count = sum(value.isNotNull().cast("int") for value in values)
    return (
        F.get(sorted_values, F.shiftright(count - 1, 1))
        + F.get(sorted_values, F.shiftright(count, 1))
    ) / 2


def _count_words_and_classes(
    batches: Iterable[pa.RecordBatch], rules: QualityRules
) -> Iterator[pa.RecordBatch]:
    """Yield word counts, and document counts per character class and share bin, for each language and panel."""
    for batch in slice_batches(batches):
        stats = _TextBatchStats(batch["text"], rules)
        panels = stats.panels()
        for lang, rows in _group_indices_by_language(batch["lang"], ~stats.base_failed):
            term_ids, term_counts = _count_by_panel(
                stats.terms_of(rows), np.repeat(panels[rows], stats.words.counts[rows])
            )
            yield _build_count_batch(
                lang, term_counts, words=stats.terms.take(term_ids)
            )

            counts = stats.class_counts[rows]
            num_classes = len(CHARACTER_CLASSES)
            share_bins = np.rint(
                counts / counts.sum(axis=1, keepdims=True) * _SHARE_BINS
            ).astype(np.int32)
            bin_keys, doc_counts = _count_by_panel(
                share_bins * num_classes + np.arange(num_classes), panels[rows, None]
            )
            yield _build_count_batch(
                lang,
                doc_counts,
                classes=bin_keys % num_classes,
                steps=bin_keys // num_classes,
            )


def _count_by_panel(
    items: np.ndarray, panels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct items and a row of per-panel counts for each."""
    flat_indices = (items.astype(np.int64) * len(_PANEL_COLUMNS) + panels).ravel()
    counts = np.bincount(
        flat_indices, minlength=(int(items.max()) + 1) * len(_PANEL_COLUMNS)
    ).reshape(-1, len(_PANEL_COLUMNS))
    distinct_items = np.flatnonzero(counts.any(axis=1)).astype(np.int32)
    return distinct_items, counts[distinct_items]


def _build_count_batch(
    lang: str | None, counts: np.ndarray, words=None, classes=None, steps=None
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "lang": pa.repeat(pa.scalar(lang, pa.string()), len(counts)),
            "word": pa.nulls(len(counts), pa.string()) if words is None else words,
            "class": pa.nulls(len(counts), pa.int32()) if classes is None else classes,
            "step": pa.nulls(len(counts), pa.int32()) if steps is None else steps,
            **dict(zip(_PANEL_COLUMNS, counts.T)),
        }
    )


def _with_verdict(
    docs: DataFrame, rules: QualityRules, references: ReferenceDistributions | None
) -> DataFrame:
    """Return each input row with its verdict, nesting the row in a struct to avoid column name collisions.

    The references are a saved table, so Spark broadcasts them if they are small and shuffles otherwise.
    """
    references = references or fit_references(docs, rules)
    global_reference = {"classes": references.classes, "words": None}

    @F.arrow_udf(_VERDICT_SCHEMA)
    def compute_verdict(
        texts: pa.Array, langs: pa.Array, lang_references: pa.Array
    ) -> pa.Array:
        chunks = [
            _evaluate_batch(
                texts[rows], langs[rows], lang_references[rows], global_reference, rules
            )
            for rows in iter_text_slices(texts)
        ]
        return pa.concat_arrays(chunks)

    languages = references.languages.select(
        "lang", F.struct("classes", "words", "shares").alias("usual")
    )
    return (
        docs.select(F.struct("*").alias("row"), F.col("lang").cast("string"))
        .join(languages, "lang", "left")
        .select(
            "row",
            compute_verdict(sanitize_text("row.text"), "lang", "usual").alias(
                "verdict"
            ),
        )
    )


def _evaluate_batch(
    texts: pa.Array,
    langs: pa.Array,
    lang_references: pa.Array,
    global_reference: dict,
    rules: QualityRules,
) -> pa.StructArray:
    stats = _TextBatchStats(texts, rules)
    keep_mask = ~stats.base_failed
    distances = {
        metric: np.full(len(texts), np.nan)
        for metric in ("class_distance", "word_distance")
    }

    def apply_distance_check(
        metric: str,
        rows: np.ndarray,
        counts: np.ndarray,
        reference: list[float],
        max_distance: float,
    ) -> None:
        distances[metric][rows] = jensen_shannon_distance(counts, np.array(reference))
        sampling_divergence = (len(reference) - 1) / (
            8 * np.log(2) * stats.words.counts[rows]
        )
        keep_mask[rows] &= (
            distances[metric][rows] ** 2
            <= max_distance**2 + rules.chance_allowance * sampling_divergence
        )

    for _, rows in _group_indices_by_language(langs, stats.is_long_enough):
        reference = lang_references[rows[0]].as_py() or global_reference
        if reference["classes"]:
            apply_distance_check(
                "class_distance",
                rows,
                stats.class_counts[rows],
                reference["classes"],
                rules.max_class_distance,
            )
        if reference["words"]:
            shares = [*reference["shares"], max(0.0, 1 - sum(reference["shares"]))]
            apply_distance_check(
                "word_distance",
                rows,
                stats.word_counts(rows, reference["words"]),
                shares,
                rules.max_word_distance,
            )

    distance_arrays = {
        metric: pa.array(values, from_pandas=True)
        for metric, values in distances.items()
    }
    verdicts = {
        **stats.base_counts(),
        "base_failed": stats.base_failed,
        "kept": keep_mask,
        **distance_arrays,
    }
    return pa.record_batch(verdicts).to_struct_array()


def _group_indices_by_language(
    langs: pa.Array, mask: np.ndarray
) -> Iterator[tuple[str | None, np.ndarray]]:
    encoded = langs.dictionary_encode(null_encoding="encode")
    codes = encoded.indices.to_numpy()
    for code in np.unique(codes[mask]):
        yield encoded.dictionary[code].as_py(), np.flatnonzero(mask & (codes == code))


class _TextBatchStats:
    """Counts and histograms for a batch of texts. A term is a lowercased word with surrounding punctuation stripped."""

    def __init__(self, texts: pa.Array, rules: QualityRules):
        self._texts = texts.to_pylist()
        self.words = EncodedWords(texts)
        terms = pc.utf8_trim(
            pc.utf8_lower(self.words.vocabulary), _WORD_EDGE_PUNCTUATION
        ).dictionary_encode()
        self.terms = terms.dictionary
        self._term_of_word = terms.indices.to_numpy()
        self._repeat_words = self._count_repeat_words()
        self.is_long_enough = self.words.counts >= max(rules.min_words, 1)
        is_repetitive = (
            100 * self._repeat_words > rules.max_repeat_percent * self.words.counts
        )
        self.base_failed = ~self.is_long_enough | is_repetitive
        self.class_counts = self._count_classes()

    def base_counts(self) -> dict[str, np.ndarray]:
        words = self.words
        symbol_counts = pc.count_substring_regex(
            words.vocabulary, _COUNTED_SYMBOLS
        ).to_numpy()
        lines_per_text = (
            [line for line in text.encode().split(b"\n") if line.strip()]
            for text in self._texts
        )
        return {
            "n_words": words.counts,
            "word_chars": words.totals(
                pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
            ),
            "n_symbols": words.totals(symbol_counts[words.codes]),
            "n_dup_lines": np.array(
                [len(lines) - len(set(lines)) for lines in lines_per_text], np.int64
            ),
            "n_repeat_words": self._repeat_words,
        }

    def panels(self) -> np.ndarray:
        """Assign each text to a panel by its minimum trigram fingerprint, which near-duplicates usually share."""
        rows, starts = self.words.windows(3, keep_short=True)
        row_offsets = find_run_offsets(rows)[:-1]
        panels = np.zeros(len(self._texts), np.int64)
        panels[rows[row_offsets]] = np.minimum.reduceat(
            self.words.fingerprints(rows, starts, 3), row_offsets
        ) % len(_PANEL_COLUMNS)
        return panels

    def terms_of(self, rows: np.ndarray) -> np.ndarray:
        return self._term_of_word[
            self.words.codes[
                concat_ranges(self.words.offsets[rows], self.words.counts[rows])
            ]
        ]

    def word_counts(self, rows: np.ndarray, common_words: list[str]) -> np.ndarray:
        """Return a histogram per row, with one bin for each common word and a final bin for all other words."""
        num_bins = len(common_words) + 1
        term_to_bin = (
            pc.index_in(self.terms, value_set=pa.array(common_words))
            .fill_null(len(common_words))
            .to_numpy()
        )
        flat_indices = (
            np.repeat(np.arange(len(rows)) * num_bins, self.words.counts[rows])
            + term_to_bin[self.terms_of(rows)]
        )
        return np.bincount(flat_indices, minlength=len(rows) * num_bins).reshape(
            -1, num_bins
        )

    def _count_repeat_words(self) -> np.ndarray:
        codes = self.words.codes
        vocab_size = len(self.words.vocabulary)
        rows, starts = self.words.windows(3)
        bigram_ids = factorize(
            (rows * vocab_size + codes[starts]) * vocab_size + codes[starts + 1]
        )
        trigram_ids = factorize(
            bigram_ids.astype(np.int64) * vocab_size + codes[starts + 2]
        )
        is_repeated = np.zeros(len(codes), bool)
        is_repeated[
            starts[np.bincount(trigram_ids)[trigram_ids] > 1, None] + np.arange(3)
        ] = True
        return self.words.totals(is_repeated)

    def _count_classes(self) -> np.ndarray:
        code_points = np.frombuffer("".join(self._texts).encode("utf-32-le"), "<u4")
        class_lookup = np.bincount(code_points).astype(bool).astype(np.uint8)
        for code_point in np.flatnonzero(class_lookup):
            class_lookup[code_point] = CHARACTER_CLASSES.index(
                classify_character(chr(code_point))
            )
        classes_per_text = np.split(
            class_lookup[code_points],
            np.cumsum([len(text) for text in self._texts])[:-1],
        )
        return np.array(
            [
                np.bincount(classes, minlength=len(CHARACTER_CLASSES))
                for classes in classes_per_text
            ]
        )


def classify_character(char: str) -> str:
    """Map a character to one of ``CHARACTER_CLASSES``. Caseless scripts and combining marks count as letters."""
    category = unicodedata.category(char)
    if char.isspace():
        return "space"
    if category == "Lu":
        return "capital"
    if category[0] == "P" and (char in _PROSE_PUNCTUATION or not char.isascii()):
        return "punctuation"
    return {"L": "letter", "M": "letter", "N": "digit", "C": "unprintable"}.get(
        category[0], "symbol"
    )
