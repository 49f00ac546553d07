"""Tests for secret scanning against a Python regex reference. All credentials here are fake test data."""

import random
import string
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from slotwise.llm import queries
from slotwise.llm.secret_scan import (
    CHARACTER_CLASSES,
    EntropyRules,
    find_secrets,
    peak_entropy,
    redact_secrets,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    get_executed_plan,
    generate_text,
    row_multiset,
)
from tests.support import create_df

FAKE_SECRET = "q7Zp2Lx9Vb4Nc8Rt1Yw6Hs3Dk5Mf0Gj"


def collect_secret_spans(spark, texts, rules=EntropyRules()):
    rows = sorted(
        find_secrets(create_docs_df(spark, enumerate(texts)), rules).collect()
    )
    return [list(map(tuple, row.secrets)) for row in rows]


def test_known_patterns_match_python_regex(spark):
    rng = random.Random(0)
    parts = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        ": ",
        "'",
        " ",
        "😀",
        "\n",
        "AKIA",
        "Q7Z2L9",
        "0a1b2c3d" * 2,
    ]
    texts = ["".join(rng.choices(parts, k=60)) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token:token: abcdefgh1",
        "é secret=hunter2hunter2 " * 5000,
    ]
    pattern_spans = [
        [span for span in spans if span[0] != "entropy"]
        for spans in collect_secret_spans(spark, texts)
    ]
    assert pattern_spans == list(map(brute_force.known_secrets, texts))
    assert {span[0] for spans in pattern_spans for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_incremental_entropy_matches_brute_force(spark):
    rng = random.Random(1)
    alphabet = CHARACTER_CLASSES[-1].alphabet
    runs = [
        "".join(rng.choices(alphabet[: rng.randint(1, 66)], k=rng.randint(1, 70)))
        for _ in range(120)
    ]
    df = create_df(spark, zip(runs), "run string")
    for run, entropy in df.select(
        "run", peak_entropy(F.col("run"), alphabet, 12)
    ).collect():
        assert entropy == pytest.approx(
            brute_force.max_window_entropy(run, 12), abs=1e-8
        )


@pytest.mark.parametrize(
    "letters", ["ABCDEF", string.ascii_lowercase, string.ascii_letters + "+/"]
)
def test_detects_random_keys_without_known_pattern(spark, letters):
    rng = random.Random(2)
    texts = [
        f"né 😀 {''.join(rng.choices(letters + string.digits, k=40))}, ok"
        for _ in range(100)
    ]
    assert collect_secret_spans(spark, texts).count([("entropy", 5, 45)]) >= 97


def test_detects_key_inside_low_entropy_run(spark):
    assert collect_secret_spans(
        spark, ["z0" * 200 + FAKE_SECRET + "z0" * 200, "z0" * 400]
    ) == [[("entropy", 0, 800 + len(FAKE_SECRET))], []]


def test_allow_list_suppresses_false_positives_but_not_known_patterns(spark):
    false_positives = [
        "Zwoelfboxkaempferjagenviktorquer",
        "QuickBrownFoxJumpsOverLazyDog2",
        "docs/quick-brown_fox/v2/2025/jumpy",
        "3f2b8c1e-9d47-4a60-b5e2-7c08d1f4a936",
        f"sha256-{FAKE_SECRET}",
        f"{FAKE_SECRET}EXAMPLE",
    ]
    assert all(
        collect_secret_spans(spark, false_positives, EntropyRules(allow_list=()))
    )
    *benign_spans, assignment_spans = collect_secret_spans(
        spark, [*false_positives, generate_text(1, 500), f"token={FAKE_SECRET}EXAMPLE"]
    )
    assert not any(benign_spans)
    assert assignment_spans == [("assign", 6, 13 + len(FAKE_SECRET))]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = [
        (
            1,
            f'é token = "{FAKE_SECRET}" 😀 passwd:hunter2hunter2',
            'é token = "[REDACTED]" 😀 passwd:[REDACTED]',
        ),
        (2, FAKE_SECRET, "[REDACTED]"),
        (2, FAKE_SECRET, "[REDACTED]"),
        (None, f"secret=a.{'0f' * 16}.AKIAQ7Z2L9Q7Z2L9.b!", "secret=[REDACTED]!"),
        *[(3, text, text) for text in EDGE_CASE_TEXTS],
    ]
    docs_df = create_docs_df(
        spark,
        [(doc_id, text, None) for doc_id, text, _ in cases],
        "doc_id long, text string, n_chars long",
    )
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    expected = Counter(
        (doc_id, text, None if text is None else len(text)) for doc_id, _, text in cases
    )
    assert row_multiset(redacted_df, "doc_id", "text", "n_chars") == expected
    assert not any(collect_secret_spans(spark, [text for _, _, text in cases]))


def test_empty_table(spark):
    assert (
        find_secrets(create_docs_df(spark, [])).collect()
        == redact_secrets(create_docs_df(spark, [])).collect()
        == []
    )


def test_query_hashes_known_pattern_spans_without_python_udfs_or_shuffle(
    spark, season_dir
):
    result_df = queries.secret_spans(spark, season_dir)
    assert not any(
        node in get_executed_plan(result_df) for node in ("Python", "Arrow", "Exchange")
    )
    texts = dict(
        queries.read_table(spark, season_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    for row in result_df.collect():
        spans = brute_force.known_secrets(texts.pop(row.doc_id), whole_matches=True)
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        kind_counts = Counter(span[0] for span in spans)
        assert (row.n_assign, row.n_access, row.n_hex) == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        )
        assert row.base_sha256 == sha256(",".join(formatted_spans).encode()).hexdigest()
        assert set(formatted_spans) <= set(row.spans.split(","))
    assert not texts


def test_query_detects_assignment_by_value_and_includes_name_in_span(spark, tmp_path):
    text = f'😀 Token = "{"0f" * 16}" password=short'
    create_docs_df(spark, [(1, text)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    row = queries.secret_spans(spark, str(tmp_path)).first()
    assert (row.n_assign, row.n_access, row.n_hex, row.spans) == (
        1,
        0,
        1,
        "assign:2:43,hex:11:43",
    )
    assert row.base_sha256 == sha256(b"assign:2:43,hex:11:43").hexdigest()
