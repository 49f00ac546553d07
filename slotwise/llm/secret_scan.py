"""Find and redact credentials using only built-in Spark functions, with no Python on executors and no shuffle.

Three regex patterns detect known secret formats. In addition, every long run of token characters that is not on
the allow-list is a candidate. A candidate is a secret if it has a window, within one character class, whose
Shannon entropy reaches that class's threshold.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.llm.corpus import sanitize_text


class SecretPattern(NamedTuple):
    """A regex whose capture ``group`` is a secret if it has at least ``min_length`` characters.

    The group must end where the match ends.
    """

    pattern: str
    group: int
    min_length: int


class CharacterClass(NamedTuple):
    """An alphabet used for keys, and the minimum entropy in bits per character at which a window is flagged."""

    alphabet: str
    min_entropy: float


SECRET_PATTERNS = {
    "assign": SecretPattern(
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": SecretPattern("AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": SecretPattern("[0-9a-f]{32,}", 0, 32),
}
ENTROPY_KIND = "entropy"

_DIGITS = "0123456789"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Random 20-character strings over these alphabets average 3.4, 3.8, 3.8 and 4.0 bits per character.
CHARACTER_CLASSES = (
    CharacterClass(_DIGITS + "abcdefABCDEF", 3.0),
    CharacterClass(_DIGITS + _LOWER, 3.55),
    CharacterClass(_DIGITS + _UPPER, 3.55),
    CharacterClass(_DIGITS + _LOWER + _UPPER + "+/_-", 3.75),
)

ALLOW_LIST = (
    # Words, numbers, and the identifiers, slugs and paths made of them.
    r"^(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}(?![a-z])|(?<![A-Za-z0-9])[A-Za-z]|[0-9]++(?![A-Za-z])|[-_/+=])++$",
    # UUIDs.
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    # Integrity checksums of web resources and packages.
    r"^sha(?:1|256|384|512)-",
    # Placeholders and sequential characters.
    r"(?i)example|placeholder|changeme|xxxxxxxx|abcdefgh|01234567|12345678",
)


@dataclass(frozen=True)
class EntropyRules:
    """Entropy detection settings: sliding window size, character classes to check, and allow-list of Java regexes."""

    window: int = 20
    classes: tuple[CharacterClass, ...] = CHARACTER_CLASSES
    allow_list: tuple[str, ...] = ALLOW_LIST


def find_secrets(
    docs: DataFrame, rules: EntropyRules = EntropyRules(), whole_matches: bool = False
) -> DataFrame:
    """Return ``doc_id`` and ``secrets``, an array of ``(kind, start, end)`` spans, for each input row.

    Offsets are zero-based code points with an exclusive end. Spans are sorted by start, then by kind in
    ``SECRET_PATTERNS`` order with ``entropy`` last. Spans of different kinds may overlap, and the allow-list never
    suppresses a known pattern. Null text has no secrets. IDs, duplicate rows and other columns do not affect detection.

    An assignment's span covers its value, or with ``whole_matches`` runs from the name to the end of the value.
    """
    return docs.select(
        "doc_id",
        _let(
            sanitize_text(), lambda text: _find_secret_spans(text, rules, whole_matches)
        ).alias("secrets"),
    )


def redact_secrets(
    docs: DataFrame, rules: EntropyRules = EntropyRules(), marker: str = "[REDACTED]"
) -> DataFrame:
    """Replace each contiguous range of secrets in ``text`` with ``marker``, and update ``n_chars`` if present.

    All rows and other columns are preserved, and null text stays null.
    """
    redacted = _let(
        sanitize_text(),
        lambda text: _let(
            _find_secret_spans(text, rules),
            lambda spans: _redact_spans(text, spans, marker),
        ),
    )
    docs = docs.withColumn("text", F.when(F.col("text").isNotNull(), redacted))
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", F.coalesce(length, "n_chars"))


def peak_entropy(text: Column, alphabet: str, window: int) -> Column:
    """Return the maximum sliding-window entropy in bits per character, or null if ``text`` is shorter than ``window``.

    Entropy is ``log2(window) - weight / window``, where the weight is the sum of ``c * log2(c)`` over the
    window's character counts. Each step updates only the counts of the incoming and outgoing characters.
    """

    def compute_weight(count: Column) -> Column:
        return count * F.log2(F.greatest(count, F.lit(1)))

    def slide_window(state: Column, step: Column) -> Column:
        counts = state["counts"]
        incoming = step["enters"]
        outgoing = step["leaves"]
        added_weight = compute_weight(counts[incoming] + 1) - compute_weight(
            counts[incoming]
        )
        removed_weight = F.when(
            outgoing >= 0,
            compute_weight(counts[outgoing]) - compute_weight(counts[outgoing] - 1),
        ).otherwise(0.0)
        weight = state["weight"] + F.when(
            incoming != outgoing, added_weight - removed_weight
        ).otherwise(0.0)
        updated_counts = F.transform(
            counts,
            lambda n, code: n
            + (code == incoming).cast("int")
            - (code == outgoing).cast("int"),
        )
        return _window_state(
            updated_counts,
            weight,
            F.when(step["is_full"], F.least(state["lightest"], weight)),
        )

    def build_steps(codes: Column) -> Column:
        return F.transform(
            codes,
            lambda code, index: F.struct(
                code.alias("enters"),
                F.coalesce(F.get(codes, index - window), F.lit(-1)).alias("leaves"),
                (index >= window - 1).alias("is_full"),
            ),
        )

    codes = F.transform(
        F.split(text, ""), lambda char: F.instr(F.lit(alphabet), char) - 1
    )
    initial_state = _window_state(
        F.array_repeat(F.lit(0), len(alphabet)), F.lit(0.0), F.lit(None).cast("double")
    )
    min_weight = F.aggregate(
        _let(codes, build_steps),
        initial_state,
        slide_window,
        lambda state: state["lightest"],
    )
    return F.round(F.log2(F.lit(window)) - min_weight / window, 9)


def _window_state(counts: Column, weight: Column, min_weight: Column) -> Column:
    return F.struct(
        counts.alias("counts"), weight.alias("weight"), min_weight.alias("lightest")
    )


def _find_secret_spans(
    text: Column, rules: EntropyRules, whole_matches: bool = False
) -> Column:
    def find_pattern_spans(spec: SecretPattern) -> Column:
        return _find_match_spans(
            text,
            spec.pattern,
            spec.group,
            lambda value: F.length(value) >= spec.min_length,
            whole_matches,
        )

    candidate_pattern = (
        _build_run_pattern(
            "".join(char_class.alphabet for char_class in rules.classes), rules.window
        )
        + "={0,2}"
    )
    spans_by_kind = [
        *map(find_pattern_spans, SECRET_PATTERNS.values()),
        _find_match_spans(
            text,
            candidate_pattern,
            0,
            lambda value: _is_high_entropy_secret(value, rules),
        ),
    ]
    ranked_spans = F.transform(
        F.array(*spans_by_kind),
        lambda spans, rank: F.transform(
            spans,
            lambda span: F.struct(
                span["start"].alias("start"),
                rank.alias("rank"),
                span["end"].alias("end"),
            ),
        ),
    )
    kinds = F.lit([*SECRET_PATTERNS, ENTROPY_KIND])
    return F.transform(
        F.sort_array(F.flatten(ranked_spans)),
        lambda span: F.struct(
            kinds[span["rank"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )


def _is_high_entropy_secret(candidate: Column, rules: EntropyRules) -> Column:
    def has_high_entropy_run(char_class: CharacterClass) -> Column:
        runs = F.regexp_extract_all(
            candidate, F.lit(_build_run_pattern(char_class.alphabet, rules.window)), 0
        )
        return F.exists(
            runs,
            lambda run: peak_entropy(run, char_class.alphabet, rules.window)
            >= char_class.min_entropy,
        )

    is_allowed = reduce(
        operator.or_, map(candidate.rlike, rules.allow_list), F.lit(False)
    )
    return ~is_allowed & reduce(operator.or_, map(has_high_entropy_run, rules.classes))


def _build_run_pattern(alphabet: str, min_length: int) -> str:
    escaped_chars = "".join(
        char if char.isalnum() else f"\\{char}" for char in sorted(set(alphabet))
    )
    return f"[{escaped_chars}]{{{min_length},}}"


def _find_match_spans(
    text: Column,
    pattern: str,
    group: int,
    predicate: Callable[[Column], Column],
    whole_matches: bool = False,
) -> Column:
    """Return a ``(start, end)`` span for each match whose capture ``group`` satisfies ``predicate``.

    The span covers the group, or the entire match with ``whole_matches``. The group must end where the match ends.
    Spark does not expose match offsets, so they are computed as a prefix sum of match and gap lengths.
    """

    def evaluate_match(match: Column) -> Column:
        span_length = _let(
            F.regexp_extract(match, pattern, group),
            lambda value: F.when(
                predicate(value), F.length(match if whole_matches else value)
            ),
        )
        return F.struct(F.length(match).alias("whole"), span_length.alias("accepted"))

    def compute_spans(matches: Column) -> Column:
        segment_lengths = F.zip_with(
            F.split(text, pattern),
            matches,
            lambda gap, match: F.length(gap) + match["whole"],
        )
        spans = F.zip_with(
            matches,
            _prefix_scan(segment_lengths, operator.add),
            lambda match, end: F.struct(
                (end - match["accepted"]).alias("start"), end.alias("end")
            ),
        )
        any_accepted = F.exists(matches, lambda match: match["accepted"].isNotNull())
        return F.when(
            any_accepted, F.filter(spans, lambda span: span["start"].isNotNull())
        ).otherwise(F.array())

    return _let(
        F.transform(F.regexp_extract_all(text, F.lit(pattern), 0), evaluate_match),
        compute_spans,
    )


def _redact_spans(text: Column, spans: Column, marker: str) -> Column:
    """Replace spans with ``marker``, merging those that overlap or are adjacent.

    Text is sliced from a character array because each ``substring`` call would rescan from the start.
    """

    def join_gaps(chars: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            sliced_chars = F.transform(
                F.sequence(start, end - 1), lambda index: chars[index]
            )
            return F.when(start < end, F.array_join(sliced_chars, "")).otherwise("")

        def get_preceding_gap(span: Column, index: Column) -> Column:
            start = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            return F.when(
                (index == 0) | (start < span["start"]), slice_text(start, span["start"])
            )

        return F.concat_ws(
            marker,
            F.transform(spans, get_preceding_gap),
            slice_text(F.element_at(max_ends, -1), F.size(chars)),
        )

    running_max_ends = _prefix_scan(spans["end"], F.greatest)
    redacted = _let(
        F.split(text, ""),
        lambda chars: _let(
            running_max_ends, lambda max_ends: join_gaps(chars, max_ends)
        ),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative numbers by recursive doubling.

    Appending one element at a time would be quadratic.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc,
            lambda value, index: combine(
                value, F.coalesce(F.get(acc, index - stride), F.lit(0))
            ),
        )

    return _let(
        values,
        lambda array: F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int")),
            array,
            scan_step,
        ),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and bind it in ``body``; Spark does not eliminate common subexpressions inside lambdas."""
    return F.transform(F.array(value), body)[0]
