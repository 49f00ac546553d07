"""Naive reference implementations of the corpus operators."""

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(items, width):
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def remove_duplicate_spans(docs, width):
    """Yield (doc_id, original word count, remaining words) after removing n-grams that occur under a lower doc_id."""
    min_doc_ids = {}
    for doc_id, text in docs:
        if doc_id is not None:
            for ngram in windows(words(text), width):
                min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    for doc_id, text in docs:
        doc_words, duplicate_positions = words(text), set()
        for start, ngram in enumerate(windows(doc_words, width)):
            if doc_id is not None and min_doc_ids[ngram] < doc_id:
                duplicate_positions.update(range(start, start + width))
        yield doc_id, len(doc_words), [
            word
            for position, word in enumerate(doc_words)
            if position not in duplicate_positions
        ]


def shingle_set(text, width):
    doc_words = words((text or "").encode().lower().decode())
    return (
        frozenset(windows(doc_words, min(width, len(doc_words))))
        if doc_words
        else frozenset()
    )


def links(shingle_sets, threshold):
    """Return the Jaccard similarity of each pair of document ids that meets the threshold."""
    inverted_index = defaultdict(list)
    for doc_id, shingles in sorted(shingle_sets.items()):
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    candidate_pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    similarities = {
        (a, b): Fraction(
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in candidate_pairs
    }
    return {
        pair: value
        for pair, value in similarities.items()
        if value >= Fraction(str(threshold))
    }


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def base_counts(text):
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)."""
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigram_counts = Counter(windows(doc_words, 3))
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(windows(doc_words, 3))
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(doc_words) < 50 or 100 * len(repeated_positions) > 50 * len(doc_words)
    return (
        len(doc_words),
        sum(map(len, doc_words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def known_secrets(text, whole_matches=False):
    """Return (kind, start, end) for each secret matching a known pattern, sorted by start offset."""
    secret_patterns = [
        (
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            8,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in secret_patterns
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def max_window_entropy(chars, width):
    def entropy(window):
        return -sum(
            count / width * math.log2(count / width)
            for count in Counter(window).values()
        )

    return max(map(entropy, windows(chars, width)), default=None)


def allocate_word_budget(sizes, weights, budget_ratio, max_copies):
    """Allocate the word budget by weight, redistributing the excess from sources that reach their cap."""
    capped = {}
    while True:
        remaining_budget = budget_ratio * sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        targets = {
            source: remaining_budget * weights[source] / (uncapped_weight or 1)
            for source in sizes
            if source not in capped
        }
        newly_capped = {
            s: max_copies * sizes[s]
            for s, target in targets.items()
            if target > max_copies * sizes[s]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def match_url_rule(url, rules):
    """Return the URL's host, path and longest matching site rule (None if no rule matches)."""
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    return (
        host,
        path,
        max(matching_rules, key=lambda rule: len(rule.name), default=None),
    )


def exact_top_k_neighbours(ids, vectors, query_ids, k):
    """Map each query id to its top-k (vec_id, score) pairs by inner product, excluding the query itself."""
    ids, vectors = np.asarray(ids), np.asarray(vectors, np.float64)
    neighbours = {}
    for query_id in query_ids:
        scores = (vectors * vectors[ids == query_id]).sum(axis=1)
        top_rows = [
            row for row in np.lexsort((ids, -scores))[: k + 1] if ids[row] != query_id
        ][:k]
        neighbours[query_id] = [(int(ids[row]), float(scores[row])) for row in top_rows]
    return neighbours
