"""Tests for secret scanning. All credentials in this module are fake."""

import hashlib
import random
import re
import string

import pyarrow as pa
import pytest

from tests.llm.samples import (
    documents,
    sort_rows,
    edge_case_rows,
    generate_text,
    load_test_rows,
    collect_sorted_tuples,
)
from tonelake.llm.jobs import secret_spans
from tonelake.llm.randomness import RandomnessModel, labelled_samples
from tonelake.llm.secret_scan import SecretScanner, mask_secrets, scan_secrets

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]
IDENTIFIERS = """
    AbstractSingletonProxyFactoryBean getElementsByTagName max_connection_retries
    MAX_BUFFER_SIZE_BYTES internationalization Donaudampfschifffahrtsgesellschaft
    /usr/local/lib/python3 application/x-www-form
    test_parse_iso8601_dates 2024-01-15-release-notes ---------------------- XMLHttpRequestUpload
    electroencephalographically UNCHARACTERISTICALLY state-of-the-art-results
    xxxxxxxxxxxxxxxxxxxxxxxx
""".split()


@pytest.fixture(scope="module")
def scanner(spark) -> SecretScanner:
    docs_df = documents(spark, [(n, generate_text(n, 200)) for n in range(20)])
    return SecretScanner(RandomnessModel.train(labelled_samples(docs_df)))


def pattern_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_job_reports_regex_matches_and_ignores_plain_words(spark, test_data):
    texts = dict(load_test_rows(test_data, "documents", "doc_id", "text"))
    rows = secret_spans(spark, str(test_data / "sf0.01")).collect()
    assert len(rows) == len(texts) and sum(row.n_assign for row in rows) > 0
    for row in rows:
        expected = pattern_spans(texts[row.doc_id])
        serialized = ",".join("%s:%d:%d" % span for span in expected)
        assert row.base_sha256 == hashlib.sha256(serialized.encode()).hexdigest()
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in expected) for kind, *_ in PATTERNS
        )
        assert [s for s in row.spans.split(",") if "random" not in s] in (
            serialized.split(","),
            [],
        )
        for start, end in re.findall(r"random:(\d+):(\d+)", row.spans):
            assert not texts[row.doc_id][int(start) : int(end)].isalpha()


def test_patterns_use_code_point_offsets_and_drop_short_matches(spark, scanner):
    texts = [
        "😀é API_KEY' :  'abcdefghijkl' apikey=abcdefghijk",
        "token=a.token: abcdefghijklmnop",
        "ſecret=abcdefghijklmnop to\u212aen=abcdefghijklmnop",
        "AKIA" + "A" * 13 + " AKIA" + "0" * 16 + " " + "f" * 15,
        "apikey=" + "ab" * 8 + "g" + "0" * 200_000,
    ]
    rows = [*edge_case_rows(), *enumerate(texts)]
    scanned = scan_secrets(documents(spark, rows), scanner).collect()
    actual = [
        (n, [tuple(span) for span in spans if span.kind != "random"])
        for n, spans in scanned
    ]
    assert sort_rows(actual) == sort_rows((n, pattern_spans(text)) for n, text in rows)


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits + "+/",
        string.ascii_uppercase + "234567",
        "0123456789ABCDEF",
    ],
)
def test_detects_unseen_random_keys(scanner, alphabet):
    rng = random.Random(1)
    texts = [f"use {''.join(rng.choices(alphabet, k=32))} here" for _ in range(400)]
    findings = scanner.find(pa.array(texts))
    assert sum(
        ("random", 4, 36, 4) in secrets for secrets in findings.values()
    ) >= 0.95 * len(texts)


@pytest.mark.parametrize(
    ("before", "signs", "length", "after"),
    [
        ("aws_secret_access_key=", "+/", 40, ""),
        ("storage_account_access_key=", "", 24, ""),
        (
            "https://example.com/api/services/account/download/",
            "",
            32,
            "/default/image",
        ),
    ],
)
def test_detects_keys_in_assignments_and_paths(scanner, before, signs, length, after):
    rng = random.Random(2)
    alphabet = string.ascii_letters + string.digits + signs
    texts = [
        before + "".join(rng.choices(alphabet, k=length)) + after for _ in range(400)
    ]
    n_detected = sum(
        any(
            start <= len(before) and len(before) + length <= end
            for _, start, end, _ in secrets
        )
        for secrets in scanner.find(pa.array(texts)).values()
    )
    assert n_detected >= 0.95 * len(texts)


def test_masks_every_key_in_long_path(spark, scanner):
    path = "/api/services/account/download/default/settings/" * 2
    # Both keys are fake test values.
    text_with_secrets = path.join(
        ["", "Zk8qPw3XvT9bLm2RyH7dQs5J", "x7Qm2Vz9KpW4nJ8cYt3LfB6h", ""]
    )
    masked_df = mask_secrets(documents(spark, [(1, text_with_secrets)]), scanner)
    assert masked_df.first().text == path.join(["", "[SECRET]", "[SECRET]", ""])


def test_unseen_identifiers_are_not_flagged(scanner):
    assert [IDENTIFIERS[index] for index in scanner.find(pa.array(IDENTIFIERS))] == []


def test_model_scores_reflect_training_labels(spark):
    rows = [
        ("abababab", True),
        ("aabbaabb", False),
        (None, True),
        ("bbbb", None),
        ("é", False),
    ] * 30
    model = RandomnessModel.train(
        spark.createDataFrame(rows, "sample string, is_random boolean")
    )
    assert model.score("ababab") > 0 > model.score("aabbaa")


def test_masking_changes_only_the_secrets(spark, scanner):
    text_with_secrets = 'é token = "0123456789abcdef0123" and Zk8qPw3XvT9bLm2RyH7dQs5J.'
    docs_df = documents(spark, [*edge_case_rows(), (1, text_with_secrets)])
    masked_df = mask_secrets(docs_df, scanner)
    assert masked_df.dtypes == docs_df.dtypes
    expected_df = documents(
        spark, [*edge_case_rows(), (1, 'é token = "[SECRET]" and [SECRET].')]
    )
    assert collect_sorted_tuples(masked_df) == collect_sorted_tuples(expected_df)


def test_empty_input(spark):
    empty_df = documents(spark, [])
    assert mask_secrets(
        empty_df, SecretScanner(RandomnessModel.train(labelled_samples(empty_df)))
    ).isEmpty()
